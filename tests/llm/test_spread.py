"""Test that operators avoid task skew when a third of the rows are duplicates. All text is synthetic."""

import pytest

from starloom.llm import queries
from starloom.session import create_local_dataframe
from tests.event_log import EventLog
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support import explain_plan, session_settings

ROWS, TASKS = 6_000, 16


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write a skewed dataset: one third exact duplicates from one source, one third near duplicates of another text."""
    duplicate_text = generate_text(0, 30)
    base_text = generate_text(1, 60)
    text_factories = [
        lambda n: duplicate_text,
        lambda n: f"{base_text} own{n}",
        lambda n: generate_text(n, 30, 10**9),
    ]
    rows = [
        (n, text_factories[n % 3](n), f"source{n % 3 and n % 50}") for n in range(ROWS)
    ]
    docs = create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(TASKS)
    data_dir = tmp_path_factory.mktemp("alike")
    docs.write.parquet(str(data_dir / "documents.parquet"))
    pages = docs.selectExpr(
        "doc_id AS page_id",
        "'http://a.example.com/en/' || if(doc_id % 3 = 0, 0, doc_id) AS url",
    )
    pages.write.parquet(str(data_dir / "pages.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.exact_copies,
        queries.near_copies,
        queries.balanced_shards,
        queries.source_mix,
    ],
    ids=lambda query: query.__name__,
)
def test_avoids_task_skew_and_join_explosion(spark, skewed_dir, cluster_like, query):
    settings = {
        "spark.sql.shuffle.partitions": str(TASKS),
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with session_settings(spark, settings):
        log = EventLog(spark)
        result = query(spark, skewed_dir)
        result.write.format("noop").mode("append").save()
    stages = [(max(task_rows), sum(task_rows)) for task_rows in log.shuffled_rows()]
    assert [
        (max_rows, total)
        for max_rows, total in stages
        if max_rows > max(total / 5, 1_000)
    ] == []
    assert max(
        total for _, total in stages
    ) < 50 * ROWS and "Cartesian" not in explain_plan(result)
