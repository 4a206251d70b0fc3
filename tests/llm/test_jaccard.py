"""Tests for the prefix-filtered Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.batches import word_hashes
from starloom.llm.jaccard import drop_near_duplicates, similar_groups
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import as_multiset


def expected_components(rows, width, threshold_pct):
    shingle_sets = []
    for _, text, *_ in rows:
        words = split_words(text, lower=True)
        shingle_sets.append(
            {
                hash(tuple(words[i : i + width]))
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[left]), len(shingle_sets[right])])
        overlap = (
            len(shingle_sets[left] & shingle_sets[right])
            if 100 * min_size >= threshold_pct * max_size
            else 0
        )
        if overlap and 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    for (doc_id, *_), shingles, component in zip(rows, shingle_sets, components):
        yield doc_id, len(shingles), min(
            {rows[index][0] for index in component} - {None}, default=None
        )


def generate_near_duplicates(seed, count):
    """Apply small random edits to earlier texts to get clusters, transitive chains and pairs just below threshold."""
    rng = random.Random(seed)
    texts = [generate_text(n, rng.randrange(5, 90), 40).split() for n in range(12)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = [
                f"w{rng.randrange(40)}"
            ] * rng.randrange(2)
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@settings(deadline=None)
@given(st.lists(st.text("aAbÄä\0 \t\n\x0b\x1c\u00a0", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(pa.array(["skipped", *texts])[1:])
    words_per_text = [split_words(text, lower=True) for text in texts]
    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(words) for words in words_per_text
    ]
    pairs = set(
        zip(
            [word for words in words_per_text for word in words],
            hashes.tolist(),
            strict=True,
        )
    )
    assert len(pairs) == len({word for word, _ in pairs}) == len(set(hashes.tolist()))


def test_sample_matches_brute_force(spark, sample_dir):
    assert as_multiset(queries.near_copies(spark, sample_dir)) == as_multiset(
        expected_components(sample_rows(sample_dir), 3, 90)
    )


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 85), (2, 40)])
def test_near_duplicates_and_edge_cases_match_brute_force(spark, width, percent):
    texts = [
        *generate_near_duplicates(width, 400),
        "ONE",
        " one\n",
        "one two",
        "one  TWO",
        "two one",
    ]
    rows = edge_case_rows() + list(enumerate(texts, 10))
    groups = similar_groups(documents(spark, rows), width, percent)
    assert as_multiset(
        groups.select("doc_id", "n_shingles", "component_id")
    ) == as_multiset(expected_components(rows, width, percent))


def test_templated_documents_match_brute_force(spark, cluster_like):
    """With a small slot vocabulary, hundreds of groups share each prefix shingle, but few candidate pairs match."""
    rng = random.Random(0)
    short_template = " ".join(f"f{n}" for n in range(20))
    long_template = " ".join(f"l{n}" for n in range(100))
    texts = [
        " ".join(
            [short_template, *[f"s{slot}v{rng.randrange(2)}" for slot in range(14)]]
        )
        for _ in range(900)
    ]
    texts += [
        " ".join([long_template, *[f"own{n}x{i}" for i in range(4 + n % 9)]])
        for n in range(300)
    ]
    rows = list(enumerate(texts))
    expected = list(expected_components(rows, 1, 90))
    assert 300 < len({component_id for *_, component_id in expected}) < 900
    groups = similar_groups(documents(spark, rows), 1, 90)
    assert as_multiset(
        groups.select("doc_id", "n_shingles", "component_id")
    ) == as_multiset(expected)


def test_similarity_threshold_is_inclusive(spark, cluster_like):
    def make_text(start, count):
        return " ".join(map(str, range(start, start + count)))

    rows = list(
        enumerate(
            [
                make_text(0, 100),
                make_text(0, 90),
                make_text(200, 100),
                make_text(200, 89),
            ]
        )
    )
    groups = similar_groups(documents(spark, rows), 1, 90)
    assert dict(groups.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_keeps_one_complete_row_per_component(spark):
    rows = edge_case_rows()
    result = drop_near_duplicates(
        documents(
            spark, [*rows, (8, generate_text(2, 80) + " more"), (None, None, None)]
        )
    )
    expected = [
        row for row in dict.fromkeys(rows) if row != (None, generate_text(1, 70), "a")
    ] + [(None, None, None)]
    assert as_multiset(result) == as_multiset(documents(spark, expected))


def test_empty_input(spark):
    assert similar_groups(documents(spark, [])).count() == 0
