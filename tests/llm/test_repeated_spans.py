"""Test suffix arrays against sorted slices, and repeated span removal against brute-force window counts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries, repeated_spans, stretches
from starloom.llm.batches import lengths_to_offsets
from starloom.llm.repeated_spans import remove_repeated_spans
from starloom.llm.suffix_array import common_prefix_lengths, suffix_array
from tests.llm.support import documents, edge_case_rows, generate_text, sample_rows
from tests.support import as_multiset

SHORT_BYTE_STRINGS = st.lists(
    st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=80
).map(bytes)


def expected_removals(rows, width):
    texts = [(text or "").encode() for _, text, *_ in rows]
    counts = Counter(
        hash(text[pos : pos + width])
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    for (doc_id, *_), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for pos in range(len(text) - width + 1):
            if counts[hash(text[pos : pos + width])] > 1:
                removed[pos : pos + width] = True
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        yield doc_id, len(text), tuple(zip(bounds[::2], bounds[1::2])), np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()


def assert_removes_repeats(spark, rows, width, **options):
    actual = remove_repeated_spans(documents(spark, rows), width, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert as_multiset(actual) == as_multiset(expected_removals(rows, width))


@settings(max_examples=500, deadline=None)
@given(SHORT_BYTE_STRINGS | st.binary(min_size=1), st.integers(1, 30))
def test_suffixes_are_sorted_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    assert sorted(order) == list(range(len(text)))
    prefixes = [text[pos : pos + depth].ljust(depth, b"\0") for pos in order]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert common_prefix_lengths(data, order, depth).tolist() == expected_lcp


@settings(max_examples=300, deadline=None)
@given(
    st.lists(SHORT_BYTE_STRINGS, min_size=1, max_size=4),
    st.integers(1, 6),
    st.integers(0, 6),
)
def test_segments_cover_each_window_once_with_content_defined_anchors(
    texts, anchor_bytes, extra_bytes
):
    corpus = b"".join(texts)
    width = anchor_bytes + extra_bytes
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    starts, anchors = [], {}
    for segments in stretches.find_segments(
        np.frombuffer(corpus, np.uint8), offsets, width, anchor_bytes
    ):
        for _, start, count, anchor, may_have_duplicates in zip(*segments):
            starts += range(start, start + count)
            windows = [corpus[pos : pos + width] for pos in range(start, start + count)]
            assert all(
                anchors.setdefault(window, anchor) == anchor for window in windows
            )
            assert may_have_duplicates or len(set(windows)) == count
    assert starts == [
        pos
        for start, stop in zip(offsets, offsets[1:])
        for pos in range(start, stop - width + 1)
    ]


def test_span_removal_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in expected_removals(
            sample_rows(sample_dir), 200
        )
    ]
    assert as_multiset(queries.repeated_passages(spark, sample_dir)) == as_multiset(
        expected
    )


def test_span_removal_on_edge_cases_and_at_length_threshold(spark):
    text_a = generate_text(20, 100)
    text_b = generate_text(21, 100)
    text_c = generate_text(22, 100)
    texts = [
        f"<{text_a[:200]}>",
        f"({text_a[:200]})",
        f"<{text_b[:199]}>",
        f"({text_b[:199]})",
    ]
    texts += [
        text_c,
        text_c[:150],
        text_c[150:300],
        "x" * 200,
        "y" * 201,
        "é😀" * 40_000,
        "\0" * 700,
    ]
    assert_removes_repeats(spark, edge_case_rows() + list(enumerate(texts, 10)), 200)


@pytest.mark.parametrize("width", [1, 16, 33])
def test_splitting_skewed_anchors_preserves_result(spark, cluster_like, width):
    rng = random.Random(width)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(60)))

    passage = generate_text(0, 10)
    rows = [
        (n, generate_noise() + passage * (n % 3) + generate_noise()) for n in range(200)
    ]
    assert_removes_repeats(spark, rows, width, anchor_limit=200)


def test_merges_adjacent_runs(spark):
    runs = (
        spark.range(100)
        .filter("id != 60")
        .selectExpr("'a' AS key", "int(id) AS start", "1 AS windows")
    )
    assert repeated_spans._merge_runs_per_text(runs).collect() == [
        ("a", [(0, 60), (61, 39)])
    ]


def test_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
