"""Test both language models against dictionary-based reference counts, and the bigram model on held-out text."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from starloom.llm import language_model, queries
from starloom.llm.batches import mix
from starloom.llm.bloom import COUNT_BY_LEVEL, build_shard, read_levels
from starloom.llm.language_model import Smoothing, score_documents, train_bloom_model
from starloom.llm.unigrams import unigram_scores
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import as_multiset, session_settings

END_TOKEN = None


def tokenize_row(row):
    return [*split_words(row[1], lower=True), END_TOKEN]


def expected_unigram_stats(rows, training):
    counts = Counter(token for row in training for token in tokenize_row(row))
    total = counts.total()
    for row in rows:
        token_counts = [counts[token] for token in tokenize_row(row)]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield row[0], len(token_counts), sum(
            count > 0 for count in token_counts
        ), total, score


def expected_interpolated_scores(rows, training, order, smoothing=Smoothing()):
    def iter_ngrams(row):
        tokens = [END_TOKEN, *tokenize_row(row)]
        for stop in range(2, len(tokens) + 1):
            yield [
                tuple(tokens[stop - length : stop])
                for length in range(1, min(order, stop) + 1)
            ]

    counts = Counter(
        ngram for row in training for ngrams in iter_ngrams(row) for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    normaliser = sum(unigram_counts) + smoothing.alpha * (len(unigram_counts) + 1)
    trust_count = smoothing.trust_count

    def quantized_count(ngram):
        return COUNT_BY_LEVEL[counts[ngram].bit_length()]

    for row in rows:
        score = 0.0
        for unigram, *higher_order in iter_ngrams(row):
            probability = (quantized_count(unigram) + smoothing.alpha) / normaliser
            for ngram in higher_order:
                if context_count := quantized_count(ngram[:-1]):
                    weight = (
                        smoothing.least_trust * trust_count
                        + smoothing.most_trust * context_count
                    ) / (trust_count + context_count)
                    probability = (
                        weight * quantized_count(ngram) / context_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        yield row[0], len(tokenize_row(row)), score


def assert_close(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing the last value (the score) with a tolerance."""
    actual, expected = (
        sorted(rows, key=lambda row: (repr(row[:-1]), row[-1]))
        for rows in (actual, expected)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=tolerance, abs=1e-9
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = mix(np.arange(40_000, dtype=np.uint64))
    counts = 20_000 // np.arange(1, 20_001)
    words = build_shard(keys[:20_000], counts, bits_per_entry=8)
    levels = read_levels(words, np.array([0, len(words)]), keys)
    true_levels = np.array(
        [count.bit_length() for count in counts.tolist()] + [0] * 20_000
    )
    assert (levels >= true_levels).all() and (levels > true_levels).mean() < 0.04


def test_language_scores_on_sample_data(spark, sample_dir):
    rows = sample_rows(sample_dir)
    result = queries.language_scores(spark, sample_dir)
    training = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    assert_close(
        result.drop("held_out", "score").collect(),
        expected_unigram_stats(rows, training),
    )

    held_out = result.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {row[0] for row in rows} - {
        row[0] for row in training
    }
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )


@pytest.mark.parametrize("head_size", [0, 50, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_size(spark, head_size):
    rows = edge_case_rows()
    scores = unigram_scores(
        documents(spark, rows), documents(spark, rows[:-1]), head_size=head_size
    )
    actual = scores.select("row_key.doc_id", *scores.columns[1:]).collect()
    assert_close(actual, expected_unigram_stats(rows, rows[:-1]))


@pytest.mark.parametrize("order", [1, 3])
def test_overprovisioned_bloom_filter_matches_quantized_count_scores(spark, order):
    rows = edge_case_rows() + [
        (10, generate_text(5, 50) + " unseen words " + generate_text(9, 50))
    ]
    model = train_bloom_model(
        documents(spark, edge_case_rows()), order, bits_per_entry=1024
    )
    actual = score_documents(documents(spark, rows), model).drop("row_key").collect()
    assert_close(
        actual,
        expected_interpolated_scores(rows, edge_case_rows(), order),
        tolerance=1e-4,
    )


@pytest.mark.parametrize("training", [edge_case_rows(), [(1, "a" * 300_000)]])
def test_sharded_scoring_matches_broadcast_scoring(spark, monkeypatch, training):
    monkeypatch.setattr(language_model, "_SHARD_BYTES", 100_000)
    docs = documents(spark, edge_case_rows())
    model = train_bloom_model(documents(spark, training))
    assert model.shard_count > 4
    assert as_multiset(
        score_documents(docs, model, max_broadcast_bytes=0)
    ) == as_multiset(score_documents(docs, model))


def test_sharded_scoring_writes_small_rows_and_is_independent_of_input_splits(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_SHARD_BYTES", 100_000)
    docs = documents(
        spark, [(n, generate_text(n, 60)) for n in range(900)], partitions=1
    )
    model = train_bloom_model(docs)
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "32k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
    }
    spark.conf.set("parquet.block.size", "16384")
    try:
        with session_settings(spark, small_split_settings):
            scores = score_documents(docs, model, max_broadcast_bytes=0)
            assert as_multiset(scores) == as_multiset(score_documents(docs, model))
    finally:
        spark.conf.unset("parquet.block.size")
    for table_path in {file.rpartition("/")[0] for file in scores.inputFiles()}:
        assert (
            spark.read.parquet(table_path)
            .selectExpr("max(length(to_json(struct(*))))")
            .first()[0]
            < 20_000
        )


def test_empty_input(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "a b")])
    model = train_bloom_model(empty_docs)
    assert (
        score_documents(empty_docs, model).count()
        == unigram_scores(empty_docs, empty_docs).count()
        == 0
    )
    assert (
        score_documents(docs, model).first().score
        == unigram_scores(docs, empty_docs).first().base_score
        == 0
    )
