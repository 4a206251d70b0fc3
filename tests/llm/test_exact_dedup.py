"""Tests for sort-based exact deduplication against a dictionary-based reference implementation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from tests.llm.support import documents, edge_case_rows, sql_rows
from tests.support import as_multiset


def expected_groups(rows, select_id):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    expected = []
    for ids in groups.values():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        expected += [
            (doc_id, keep_id, len(ids), i == ids.index(keep_id))
            for i, doc_id in enumerate(ids)
        ]
    return Counter(expected)


def test_sample_matches_reference_sql(spark, sample_dir):
    assert as_multiset(queries.exact_copies(spark, sample_dir)) == as_multiset(
        sql_rows(sample_dir, "exact_copies")
    )


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_edge_cases_and_groups_spanning_range_partitions(spark, keep, pick):
    prefix = "the same long opening of every text "
    rows = (
        edge_case_rows()
        + [(10 + n, prefix + str(n % 2 and n % 401)) for n in range(3000)]
        + [(9, "twin")] * 900
    )
    assert as_multiset(
        duplicate_groups(documents(spark, rows), keep).drop("row_key")
    ) == expected_groups(rows, pick)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *columns: original_xxhash64(*columns) if len(columns) > 1 else F.lit(0),
    )
    rows = [(n, "the same long opening " + str(n % 7)) for n in range(2000)]
    assert as_multiset(
        duplicate_groups(documents(spark, rows)).drop("row_key")
    ) == expected_groups(rows, min)


def test_deduplicates_on_normalised_text_and_preserves_columns(spark):
    docs = documents(
        spark, [(3, "A"), (2, "a"), (2, "a"), (None, None), (None, None), (4, "b")]
    )
    deduplicated = drop_exact_duplicates(docs, normalise=F.lower)
    assert deduplicated.columns == docs.columns
    assert as_multiset(deduplicated) == as_multiset(
        docs.filter("NOT doc_id <=> 3").distinct()
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
