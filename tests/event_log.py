"""Helpers for reading per-task shuffle metrics from Spark's event log."""

import json
from collections import defaultdict
from pathlib import Path

from pyspark.sql import SparkSession

# Large events that no test needs.
_EXCLUDED_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


def event_log_settings(log_dir: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(_EXCLUDED_EVENTS),
    }


class EventLog:
    """Metrics for a session's tasks that finish after this object is created."""

    def __init__(self, spark: SparkSession):
        self._events = spark.sparkContext._jsc.sc().listenerBus()
        (self._file,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
        self._events.waitUntilEmpty()
        self._start = self._file.stat().st_size

    def shuffled_rows(self) -> list[list[int]]:
        """Return the number of shuffle records read by each task, grouped by stage."""
        stages = defaultdict(list)
        for task in self._tasks():
            stages[task["Stage ID"]].append(
                task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
        return list(stages.values())

    def sent(self, unit: str) -> list[int]:
        """Return each task's shuffle write size. `unit` is `Records` or `Bytes`."""
        return [
            task["Task Metrics"]["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
            for task in self._tasks()
        ]

    def _tasks(self) -> list[dict]:
        self._events.waitUntilEmpty()
        with self._file.open("rb") as log_file:
            log_file.seek(self._start)
            return [
                json.loads(line)
                for line in log_file
                if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
            ]
