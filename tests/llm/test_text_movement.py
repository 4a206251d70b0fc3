"""Test that applying decisions does not shuffle the text of unaffected documents. All text is synthetic."""

from pyspark.sql import functions as F

from starloom.llm.decisions import apply_decisions
from starloom.llm.documents import row_key
from starloom.scratch import pin
from tests.event_log import EventLog
from tests.llm.support import documents, generate_text
from tests.support import as_multiset, session_settings


def test_shuffles_text_of_affected_documents_only(spark):
    rows = [(n, generate_text(n, 2_000, 10**9)) for n in range(200)]
    docs = pin(documents(spark, rows), "documents")
    decisions = docs.select(row_key(docs), "doc_id")
    log = EventLog(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        result = apply_decisions(
            docs,
            decisions,
            F.expr("CASE doc_id WHEN 0 THEN 0 WHEN 1 THEN 2 ELSE 1 END"),
        )
        assert as_multiset(result.select("doc_id", "text")) == as_multiset(
            [rows[1], *rows[1:]]
        )
    assert sum(log.sent("Bytes")) < sum(len(text) for _, text in rows) / 10
