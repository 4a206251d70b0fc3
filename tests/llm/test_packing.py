"""Test that sequence packing preserves the tokenizer's ids exactly and leaves little unused capacity."""

import json
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.packing import assemble_sequences, best_fit, pack
from starloom.llm.tokens import Encoder, token_pieces
from starloom.session import create_local_dataframe
from tests.llm.support import documents, edge_case_rows, sample_rows
from tests.support import as_multiset

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "a",
    "the",
    "É",
    "漢",
    "😀",
    "1",
    ".",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module", params=["by word", "whole"])
def encoders(request, tokenizer_file):
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    if request.param == "whole":
        config["normalizer"] = {"type": "Lowercase"}
    return Encoder(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


def expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stops = list(range(len(ids), 0, -capacity))[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, piece, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def sequence_lengths(packed, capacity):
    lengths = Counter()
    for sequence_id, offset, length in sorted(
        packed.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=12).map(
            "".join
        )
        | st.text()
    )
)
def test_encoder_matches_tokenizer_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bin_loads = {}
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 20)):
        assert (
            offset
            == bin_loads.get(bin_id, 0)
            == max([0, *(load for load in bin_loads.values() if load + length <= 20)])
        )
        bin_loads[bin_id] = offset + length


def test_packing_on_sample_data(spark, sample_dir, tokenizer_file):
    packed = queries.packed_pieces(spark, sample_dir)
    pieces = expected_pieces(sample_rows(sample_dir), tokenizer_file, 1024)
    assert as_multiset(packed.drop("sequence_id", "offset")) == as_multiset(
        (*piece, zlib.crc32(ids)) for *piece, ids in pieces
    )
    lengths = sequence_lengths(packed, 1024)
    assert sum(lengths) >= 0.98 * 1024 * len(lengths)


def test_edge_cases_round_trip_through_packed_sequences(spark, tokenizer_file):
    packed = pack(
        token_pieces(documents(spark, edge_case_rows()), tokenizer_file, 2, 64), 64
    )
    expected = list(expected_pieces(edge_case_rows(), tokenizer_file, 64))
    assert as_multiset(packed.drop("sequence_id", "offset")) == as_multiset(expected)

    unpacked = []
    for sequence in assemble_sequences(packed).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        unpacked += [
            (doc_id, ids.tobytes())
            for doc_id, ids in zip(sequence.doc_ids, parts, strict=True)
        ]
    assert as_multiset(unpacked) == as_multiset(
        (piece[0], piece[-1]) for piece in expected
    )


def test_underfilled_bins_are_merged_hierarchically(spark):
    rng = random.Random(0)
    rows = [(rng.randint(1, 9), "x", 0) for _ in range(800)]
    pieces = create_local_dataframe(spark, rows, "length long, item string, offset int")
    packed = pack(pieces, 1000, group_items=25, fan_in=4)
    assert packed.columns == ["length", "item", "sequence_id", "offset"]
    # Each of the 32 groups fills about an eighth of a bin.
    assert len(sequence_lengths(packed, 1000)) <= 6


def test_unmergeable_bins_are_not_shuffled_to_a_single_task(spark):
    packed = pack(spark.range(200).selectExpr("6L AS length"), 10, group_items=20)
    assert sequence_lengths(packed, 10) == [6] * 200


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack(create_local_dataframe(spark, [(length,)], "length long"), 10)


def test_empty_input(spark):
    assert queries.packing_plan(documents(spark, [])).count() == 0
