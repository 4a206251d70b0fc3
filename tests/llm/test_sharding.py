"""Test that shards are contiguous, balanced and numbered without gaps."""

import zlib
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from starloom.llm import queries
from starloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import documents, edge_case_rows, sample_rows, sql_rows
from tests.support import as_multiset


def test_sharding_matches_reference_sql_on_sample_data(spark, sample_dir):
    result = queries.balanced_shards(spark, sample_dir)
    assert as_multiset(result.select("doc_id", "size", "shard", "slot")) == as_multiset(
        sql_rows(sample_dir, "balanced_shards")
    )
    checksums = [
        (doc_id, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text, _ in sample_rows(sample_dir)
    ]
    assert as_multiset(
        result.select("doc_id", "text_crc32", "law", "grown_shard")
    ) == as_multiset(checksums)


@pytest.mark.parametrize(
    "rows",
    [
        edge_case_rows(),
        [(None, "same")] * 900 + [(n % 5, "x" * (n % 90)) for n in range(1800)],
    ],
)
def test_sharding_on_edge_cases_and_duplicate_keys(spark, rows):
    docs = documents(spark, rows)
    sharded = assign_shards(docs.selectExpr("*", "'old' AS shard"), 7)
    assert as_multiset(sharded.drop("shard", "slot")) == as_multiset(docs)

    sorted_rows = sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    ids = [(row.doc_id is not None, row.doc_id) for row in sorted_rows]
    assert ids == sorted(ids)
    for _, shard in groupby(sorted_rows, lambda row: row.shard):
        slots = [row.slot for row in shard]
        assert slots == list(range(len(slots)))

    sizes = [len((row.text or "").encode()) + 16 for row in sorted_rows]
    shard_sizes = Counter()
    for row, size in zip(sorted_rows, sizes):
        shard_sizes[row.shard] += size
    assert set(shard_sizes) <= set(range(7))
    assert all(
        abs(shard_sizes[shard] - sum(sizes) / 7) <= max(sizes) for shard in range(7)
    )


def test_shard_files_preserve_row_order(spark, tmp_path):
    write_shards(
        documents(spark, [(n, f"text {n}") for n in range(500)]),
        4,
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert len(files) == 4
    assert [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ] == [f"text {n}" for n in range(500)]


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
