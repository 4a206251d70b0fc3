"""Test that source mixing meets its targets exactly and interleaves sources evenly."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import mixing, queries
from starloom.llm.mixing import capped_targets, mix_sources, build_schedule
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import as_multiset


def redistribute_targets(sizes, weights):
    """Cap each target at three times its source size, redistributing the excess until no target exceeds its cap."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[source] for source in uncapped
        )
        targets = {
            source: Fraction(remaining * weights[source], total_weight)
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(usage, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_targets(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert as_multiset(
        usage.select("doc_id", "size", "source_size", "target")
    ) == as_multiset(expected)

    sampled_words = Counter()
    for row in usage.collect():
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1, max_size=8)
)
def test_capped_targets_match_reference(sources):
    sizes, weights = (dict(enumerate(values)) for values in zip(*sources))
    assert capped_targets(
        sizes, weights, Fraction(sum(sizes.values())), 3
    ) == redistribute_targets(sizes, weights)


def test_mix_meets_targets_on_sample_data(spark, sample_dir):
    assert_meets_targets(queries.source_mix(spark, sample_dir), sample_rows(sample_dir))


@pytest.mark.parametrize("rows", [edge_case_rows(), [(1, None, "a")], []])
def test_mix_meets_targets_on_edge_cases(spark, rows):
    assert_meets_targets(queries.weighted_mix(documents(spark, rows)).usage(), rows)


def test_every_schedule_prefix_preserves_source_proportions(spark):
    block_counts = [5000, 0, 1, 1999, 1000]
    scheduled = Counter()
    slots = sorted(build_schedule(spark, block_counts).collect())
    for index, (slot, source, block) in enumerate(slots):
        assert (slot, block) == (index, scheduled[source])
        scheduled[source] += 1
        assert all(
            abs(scheduled[source_id] - count * (index + 1) / 8000) < 5
            for source_id, count in enumerate(block_counts)
        )
    assert [scheduled[source_id] for source_id in range(5)] == block_counts


def test_pieces_fill_blocks_regardless_of_partitioning(spark):
    rows = [(n, generate_text(n, n % 40), "abc"[min(n % 9, 2)]) for n in range(400)]
    single_partition, multi_partition = (
        mix_sources(
            documents(spark, rows, partitions),
            {"a": 2, "c": 1},
            share=0.4,
            block_words=16,
        ).pieces
        for partitions in (1, 5)
    )
    assert as_multiset(single_partition) == as_multiset(multi_partition)

    block_lengths = Counter()
    sources = defaultdict(set)
    for piece in sorted(single_partition.collect()):
        assert (
            piece.offset == block_lengths[piece.slot]
            and 0 <= piece.start < piece.start + piece.length <= piece.doc_id % 40
        )
        block_lengths[piece.slot] += piece.length
        sources[piece.slot].add(piece.source)
    assert list(block_lengths) == list(range(len(block_lengths)))
    assert sum(length != 16 for length in block_lengths.values()) <= 2
    assert {frozenset(names) for names in sources.values()} == {
        frozenset("a"),
        frozenset("c"),
    }


def test_whole_documents_are_upsampled_and_downsampled(spark):
    docs = documents(
        spark,
        [(n, generate_text(n, 10), "rare" if n < 10 else "common") for n in range(100)],
    )
    mixed = mix_sources(docs, {"rare": 1, "common": 1}).whole_documents(docs)
    assert set(as_multiset(mixed)) <= set(as_multiset(docs))
    assert Counter((row[2], copies) for row, copies in as_multiset(mixed).items()) == {
        ("rare", 3): 10,
        ("common", 1): 70,
    }


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        mix_sources(documents(spark, edge_case_rows()), {})
