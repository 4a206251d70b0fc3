"""Token hashing for language models, and an exact unigram baseline model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.batches import (
    GOLDEN_GAMMA,
    Batches,
    blocks,
    to_long_list_array,
    lengths_to_offsets,
    word_hashes,
)
from starloom.llm.documents import keyed_texts, materialize, text_or_empty
from starloom.operators.joins import lookup_join

# End-of-text token, also used as the context for a text's first word.
END_TOKEN_HASH = GOLDEN_GAMMA


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes followed by an end token, with per-text offsets."""
    words, offsets = word_hashes(texts)
    return np.insert(words, offsets[1:], END_TOKEN_HASH), offsets + np.arange(
        len(offsets)
    )


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, alpha: float = 0.1, head_size: int = 1 << 20
) -> DataFrame:
    """Return `row_key`, `n_tokens`, `n_known`, `train_tokens` and `base_score` for each row of `docs`.

    The score sums log10((c + alpha) / (N + alpha * (V + 1))) over the tokens, where c is the token's count in
    `train_docs`, N is the total token count and V is the vocabulary size. Up to `head_size` of the most frequent tokens
    are broadcast so they never become hot join keys; the rest are looked up with a join.

    A null or empty text is a single end token. Null ids and duplicate rows are allowed; other columns are ignored. If
    `train_docs` is empty, every score is 0. Empty input returns an empty result.
    """
    vocabulary = materialize(_count_tokens(train_docs), "vocabulary")
    count_histogram = vocabulary.groupBy(F.length(F.bin("count"))).agg(
        F.max("count"), F.count("*"), F.sum("count")
    )
    vocab_size = total_tokens = max_rare_count = 0
    for _, max_count, num_distinct, occurrences in sorted(
        count_histogram.collect(), reverse=True
    ):
        vocab_size = vocab_size + num_distinct
        total_tokens = total_tokens + occurrences
        if vocab_size > head_size:
            max_rare_count = max(max_rare_count, max_count)

    is_rare = F.col("count") <= max_rare_count
    head_scores = _score_common_tokens(
        keyed_texts(docs), vocabulary.filter(~is_rare), alpha
    )
    head_scores = materialize(
        head_scores.withColumn("row", F.monotonically_increasing_id()), "unigram-scores"
    )
    tail_tokens = head_scores.select("row", F.explode("others").alias("token"))
    tail_scores = lookup_join(
        tail_tokens, vocabulary.filter(is_rare), "token", "token", ["count"]
    ).groupBy("row")
    tail_scores = tail_scores.agg(
        F.count("count").alias("known"),
        F.sum(F.log10(F.zeroifnull("count") + alpha)).alias("rest"),
    )
    normalizer = F.col("n_tokens") * F.log10(
        F.lit(total_tokens + alpha * (vocab_size + 1))
    )
    return head_scores.join(tail_scores, "row", "left").select(
        "row_key",
        "n_tokens",
        (F.col("n_common") + F.zeroifnull("known")).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.zeroifnull("rest") - normalizer).alias("base_score"),
    )


def _count_tokens(train_docs: DataFrame) -> DataFrame:
    def count_per_block(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", 1 << 22):
            tokens, counts = np.unique(
                token_hashes(block["text"])[0], return_counts=True
            )
            yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    partial_counts = train_docs.select(text_or_empty().alias("text")).mapInArrow(
        count_per_block, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _score_common_tokens(
    texts: DataFrame, head_vocab: DataFrame, alpha: float
) -> DataFrame:
    table = head_vocab.toArrow().sort_by("token")
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        (table["token"].to_numpy(), table["count"].to_numpy())
    )

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Append a zero-count sentinel for tokens that sort after the last vocabulary entry.
        vocab_tokens, vocab_counts = (
            np.append(values, 0) for values in broadcast_vocab.value
        )
        for block in blocks(batches, "text"):
            tokens, offsets = token_hashes(block["text"])
            unique_tokens, inverse = np.unique(
                tokens.view(np.int64), return_inverse=True
            )
            vocab_idx = np.searchsorted(vocab_tokens[:-1], unique_tokens)
            counts = np.where(
                vocab_tokens[vocab_idx] == unique_tokens, vocab_counts[vocab_idx], 0
            )[inverse]
            is_common = counts > 0
            yield pa.record_batch(
                {
                    "row_key": block["row_key"],
                    "n_tokens": np.diff(offsets),
                    "n_common": np.diff(lengths_to_offsets(is_common)[offsets]),
                    "log_counts": np.add.reduceat(
                        np.log10(counts + alpha) * is_common, offsets[:-1]
                    ),
                    "others": to_long_list_array(
                        tokens[~is_common], lengths_to_offsets(~is_common)[offsets]
                    ),
                }
            )

    fields = StructType.fromDDL(
        "n_tokens long, n_common long, log_counts double, others array<long>"
    )
    return texts.mapInArrow(
        score_batches, StructType([texts.schema["row_key"], *fields])
    )
