"""Test the quality rules against reference counts, and both n-gram ratio filters against held-out labels."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.documents import read_table
from starloom.llm.importance import importance_sample, resample
from starloom.llm.ngram_ratio import NgramRatio, fit_ngram_ratio
from starloom.llm.quality_rules import apply_quality_rules
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import as_multiset, explain_plan

NEUTRAL = NgramRatio([0])


def expected_quality_metrics(doc_id, text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_count = len(
        {
            pos + offset
            for pos, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * repeated_count > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        failed,
    )


def test_quality_metrics_on_sample_data(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    assert as_multiset(result.drop("kept", "score")) == as_multiset(
        expected_quality_metrics(*row[:2]) for row in sample_rows(sample_dir)
    )
    assert result.filter("base_failed AND kept").count() == 0
    assert "Exchange" not in explain_plan(result)


def test_quality_metrics_on_edge_cases(spark):
    texts = [
        "a " * 8,
        "a " * 9,
        "a b\r\na b\n \n \na b\n#<|>",
        generate_text(1, 300, 3),
        f"{generate_text(1, 8)} x {generate_text(1, 8)}",
    ]
    rows = edge_case_rows() + list(enumerate(texts, 10))
    result = apply_quality_rules(documents(spark, rows), NEUTRAL)
    expected = [expected_quality_metrics(*row[:2]) for row in rows]
    assert as_multiset(result) == as_multiset(
        (*row, not row[-1], 0.0) for row in expected
    )


def test_ngram_ratio_matches_ratio_of_smoothed_multinomials(spark):
    docs = documents(spark, [(1, "a b"), (2, "a c!"), (None, None)])
    model = fit_ngram_ratio(docs, docs.filter("doc_id = 1"), prior=1.0)
    # The target corpus contains 3 of the 8 n-grams.
    shared, target_only, raw_only = (
        math.log((target + 1) / (raw * 3 / 8 + 1))
        for target, raw in [(1, 2), (1, 1), (0, 1)]
    )
    actual = dict(
        docs.select("doc_id", model.evidence(F.coalesce("text", F.lit("")))).collect()
    )
    assert actual[1] == (3, pytest.approx(shared + 2 * target_only, abs=1e-3))
    assert actual[2] == (5, pytest.approx(shared + 4 * raw_only, abs=1e-3))
    assert actual[None] == (0, 0)


@pytest.mark.parametrize(
    "decide",
    [importance_sample, lambda *args: apply_quality_rules(*args, -0.25, 0, 100)],
)
def test_filter_accuracy_on_held_out_labels(spark, sample_dir, decide):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    decisions = decide(
        docs, fit_ngram_ratio(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    )
    held_out = decisions.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.1


def test_sampling_follows_importance_weights(spark):
    # Each n-gram has a log ratio of 1, so a one-word document has weight e and an empty one has weight 1.
    docs = documents(spark, [(n, "word" * (n % 2)) for n in range(20_000)])
    result = importance_sample(docs, NgramRatio([10_000]), k=1000, passage_grams=11)
    assert sorted(row.rank for row in result.collect()) == list(range(1, 20_001))
    assert result.filter("kept").count() == 1000
    assert result.filter("kept AND doc_id % 2 = 1").count() / 1000 == pytest.approx(
        math.e / (1 + math.e), abs=0.05
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    rows = [(n, "text") for n in range(300)]
    baseline, repartitioned, reseeded = (
        as_multiset(
            resample(documents(spark, rows, partitions), NEUTRAL, k=50, seed=seed)
        )
        for partitions, seed in [(1, 0), (7, 0), (1, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_empty_target_corpus_retains_all_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows())
    assert as_multiset(
        resample(docs, fit_ngram_ratio(docs, docs.limit(0)))
    ) == as_multiset(docs)


def test_empty_input(spark):
    docs = documents(spark, [])
    model = fit_ngram_ratio(docs, docs)
    assert (
        importance_sample(docs, model).count()
        == apply_quality_rules(docs, model).count()
        == 0
    )
