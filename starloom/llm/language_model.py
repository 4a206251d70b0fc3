"""An n-gram language model that stores its counts in a log-frequency Bloom filter, at about one byte per n-gram.

Rare n-grams are not pruned, so the filter grows with the corpus. A filter within the size threshold is broadcast.
Above the threshold, lookups are shuffled to the filter's shards instead. Both strategies produce the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.batches import (
    Batches,
    to_binary_array,
    blocks,
    byte_view,
    enumerate_lists,
    extend,
    groups,
    lengths_to_offsets,
    run_offsets,
)
from starloom.llm.bloom import COUNT_BY_LEVEL, build_shard, read_levels, get_shard_ids
from starloom.llm.documents import keyed_texts, materialize, text_or_empty
from starloom.llm.unigrams import token_hashes

# Bytes of text counted or looked up at once. A frequent n-gram yields one entry per block, which avoids hot keys.
_BLOCK_BYTES = 1 << 22
# Bytes of training text per shard and n-gram order. Limits each task to about two million keys.
_SHARD_BYTES = 1 << 24


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating each order with the next lower one, down to unigrams with add-`alpha` smoothing.

    A context seen once has an interpolation weight of about `least_trust`. The weight increases with the context's
    count and is halfway to `most_trust` at `trust_count`. An unseen context has weight 0.
    """

    alpha: float = 0.1
    least_trust: float = 0.1
    most_trust: float = 0.8
    trust_count: float = 2000.0


@dataclass(frozen=True)
class BloomModel:
    """A trained model. `shards` materializes each non-empty `shard` and its `words`, which total `size` bytes."""

    shards: DataFrame
    shard_count: int
    size: int
    order: int
    tokens: int
    vocabulary: int


def train_bloom_model(
    training_df: DataFrame, order: int = 2, bits_per_entry: int = 8
) -> BloomModel:
    """Train a model on all n-grams of up to `order` tokens in `text`. See `score_documents` for the tokenization.

    The false positive rate is about 3% with 8 bits per entry and about 0.5% with 16.
    """
    texts = training_df.select(text_or_empty().alias("text"))
    shard_count = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) * order // _SHARD_BYTES + 1

    def count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", _BLOCK_BYTES):
            for length, ngrams in enumerate(
                _Ngrams(*token_hashes(block["text"]), order).complete(), 1
            ):
                keys, counts = np.unique(ngrams, return_counts=True)
                shard_batch = _group_by_shard(
                    keys, shard_count, counts=counts.astype(np.uint32)
                )
                yield shard_batch.append_column(
                    "unigrams", pa.array(np.full(len(shard_batch), length == 1))
                )

    def build_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_rows(batches, "keys"), lambda row: row["shard"]):
            partial_counts = list(rows)
            words = build_shard(*_sum_counts_by_key(partial_counts), bits_per_entry)
            _, unigram_counts = _sum_counts_by_key(
                [row for row in partial_counts if row["unigrams"]]
            )
            stats = {
                "size": words.nbytes,
                "tokens": int(unigram_counts.sum()),
                "vocabulary": len(unigram_counts),
            }
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "words": words.tobytes(), **stats}]
            )

    counts_df = texts.mapInArrow(
        count_ngrams, "shard long, keys binary, counts binary, unigrams boolean"
    )
    by_shard = counts_df.repartitionById(shard_count, F.col("shard").cast("int"))
    shards = by_shard.mapInArrow(
        build_shards,
        "shard long, words binary, size long, tokens long, vocabulary long",
    )
    shards = materialize(shards, "bloom-filter")
    totals = shards.agg(
        *[F.zeroifnull(F.sum(name)) for name in ("size", "tokens", "vocabulary")]
    )
    size_bytes, token_count, vocab_size = totals.first()
    return BloomModel(shards, shard_count, size_bytes, order, token_count, vocab_size)


def score_documents(
    docs: DataFrame,
    model: BloomModel,
    smoothing: Smoothing = Smoothing(),
    max_broadcast_bytes: int = 96 << 20,
) -> DataFrame:
    """Return `row_key`, `doc_id`, `n_tokens` and `score` (the log10 probability of the full text) for each row.

    Tokens are the words with A-Z lowercased, followed by one end token. Counts are quantized and the filter can
    overestimate them, so probabilities sum to only approximately 1. An n-gram's count is capped at those of its parts.

    A null or empty text is a single end token. Rows are scored independently, regardless of ids or duplicates. Other
    columns are ignored. A model trained on no rows gives a score of 0. Empty input returns an empty DataFrame.
    """
    scorer = _Scorer(model.order, model.tokens, model.vocabulary, smoothing)
    score_fn = (
        _score_by_broadcast if model.size <= max_broadcast_bytes else _score_at_shards
    )
    return score_fn(keyed_texts(docs), model, scorer).select(
        "row_key", "row_key.doc_id", "n_tokens", "score"
    )


class _Ngrams:
    """Hashes of the n-grams of each length ending at each token. Each text is treated as following an end token."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, order: int):
        self.offsets = offsets
        self.place = enumerate_lists(np.diff(offsets))[1]
        self.keys = [tokens]
        for _ in range(1, order):
            self.keys.append(extend(np.roll(self.keys[-1], 1), tokens))

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the n-grams of this length that start no earlier than the end token before their text."""
        return self.place >= length - 2

    def complete(self) -> list[np.ndarray]:
        return [keys[self.fits(length)] for length, keys in enumerate(self.keys, 1)]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted unique keys and the inverse indices that map each original key to them."""
        return np.unique(np.concatenate(self.keys), return_inverse=True)


@dataclass(frozen=True)
class _Scorer:
    order: int
    tokens: int
    vocabulary: int
    smoothing: Smoothing

    def scores(
        self, row_keys: pa.Array, ngrams: _Ngrams, levels: np.ndarray
    ) -> pa.RecordBatch:
        """Score a batch of documents. `levels` holds the Bloom filter lookup result for each key in `ngrams`."""
        params = self.smoothing
        levels = levels.reshape(self.order, -1)
        count = COUNT_BY_LEVEL[levels[0]]
        probability = np.minimum(
            (count + params.alpha)
            / (self.tokens + params.alpha * (self.vocabulary + 1)),
            1,
        )
        for length in range(2, self.order + 1):
            context_count = np.roll(count, 1) * ngrams.fits(length)
            count = np.minimum(
                COUNT_BY_LEVEL[levels[length - 1]], np.minimum(context_count, count)
            )
            boost = (
                (params.most_trust - params.least_trust)
                * context_count
                / (context_count + params.trust_count)
            )
            weight = (params.least_trust + boost) * (context_count > 0)
            probability += weight * (count / np.maximum(context_count, 1) - probability)
        score = np.add.reduceat(np.log10(probability), ngrams.offsets[:-1])
        return pa.record_batch(
            {"row_key": row_keys, "n_tokens": np.diff(ngrams.offsets), "score": score}
        )


def _score_schema(texts: DataFrame) -> StructType:
    return StructType(
        [texts.schema["row_key"], *StructType.fromDDL("n_tokens long, score double")]
    ).toNullable()


def _score_by_broadcast(
    texts: DataFrame, model: BloomModel, scorer: _Scorer
) -> DataFrame:
    shard_sizes = dict(model.shards.select("shard", "size").collect())
    offsets = lengths_to_offsets(
        np.array([shard_sizes.get(shard, 0) // 8 for shard in range(model.shard_count)])
    )
    words = np.empty(offsets[-1], np.uint64)
    for shard, shard_words in model.shards.select("shard", "words").toLocalIterator(
        prefetchPartitions=True
    ):
        words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
            shard_words, np.uint64
        )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast((words, offsets))

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", _BLOCK_BYTES // 4):
            ngrams = _Ngrams(*token_hashes(block["text"]), scorer.order)
            keys, inverse = ngrams.distinct()
            yield scorer.scores(
                block["row_key"],
                ngrams,
                read_levels(*broadcast_filter.value, keys)[inverse],
            )

    return texts.mapInArrow(score_batches, _score_schema(texts))


def _score_at_shards(texts: DataFrame, model: BloomModel, scorer: _Scorer) -> DataFrame:
    """Score documents by shuffling one lookup request per block to each shard. Results return in sorted key order.

    Documents are tagged with a block id rather than collected into one row per block. Parquet and Spark buffer by row
    count, so with one row per block a task would hold several copies of all its text in memory.
    """
    shard_count = model.shard_count

    def add_block_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            blocks(batches, "data", _BLOCK_BYTES), TaskContext.get().partitionId() << 32
        ):
            yield block.append_column("block", pa.array(np.full(len(block), block_id)))

    def build_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, "block"):
            keys = np.sort(
                np.concatenate(_Ngrams(*token_hashes(block["data"]), scorer.order).keys)
            )
            request_batch = _group_by_shard(keys[run_offsets(keys)[:-1]], shard_count)
            for name in ("block", "row"):
                request_batch = request_batch.append_column(
                    name, pa.repeat(block[name][0], len(request_batch))
                )
            yield request_batch

    def probe_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        words = np.zeros(0, np.uint64)
        for batch in blocks(batches, "keys"):
            if batch["block"].null_count:
                words = np.frombuffer(batch["keys"][0].as_py(), np.uint64)
                batch = batch[1:]
            if len(batch):
                keys, offsets = byte_view(batch["keys"])
                levels = read_levels(
                    words, np.array([0, len(words)]), keys.view(np.uint64)
                )
                yield batch.drop_columns("keys").append_column(
                    "data", to_binary_array(levels, offsets // 8)
                )

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, "block"):
            bounds = run_offsets(
                block["shard"].is_null().to_numpy(zero_copy_only=False)
            )
            for start, docs_start, stop in zip(bounds[::2], bounds[1::2], bounds[2::2]):
                (levels, _), docs = (
                    byte_view(block["data"][start:docs_start]),
                    block[docs_start:stop],
                )
                ngrams = _Ngrams(*token_hashes(docs["data"]), scorer.order)
                yield scorer.scores(
                    docs["row_key"], ngrams, levels[ngrams.distinct()[1]]
                )

    raw = texts.select("row_key", F.col("text").cast("binary").alias("data"))
    indexed = raw.mapInArrow(
        add_block_ids,
        StructType([*raw.schema, *StructType.fromDDL("block long")]).toNullable(),
    )
    indexed = materialize(
        indexed.withColumn("row", F.monotonically_increasing_id()), "blocks"
    )
    requests = indexed.drop("row_key").mapInArrow(
        build_requests, "shard long, keys binary, block long, row long"
    )
    # A shard's filter row has a null block, so it sorts before the lookup requests in its partition.
    filter_shards = model.shards.select("shard", F.col("words").alias("keys"))
    by_shard = requests.unionByName(filter_shards, allowMissingColumns=True)
    by_shard = by_shard.repartitionById(
        shard_count, F.col("shard").cast("int")
    ).sortWithinPartitions("block")
    results = materialize(
        by_shard.mapInArrow(
            probe_shard, "shard long, block long, row long, data binary"
        ),
        "levels",
    )
    # A scan may split a block. Each split's requests carry its first row id, so results sort just before its documents.
    by_block = indexed.unionByName(results, allowMissingColumns=True).repartition(
        "block"
    )
    sorted_df = by_block.sortWithinPartitions("block", "row", F.asc_nulls_last("shard"))
    return sorted_df.mapInArrow(score_batches, _score_schema(texts))


def _group_by_shard(
    keys: np.ndarray, shard_count: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Serialize sorted `keys` and their corresponding `values` into one row of binary columns per shard."""
    shard_ids = get_shard_ids(keys, shard_count)
    bounds = run_offsets(shard_ids)
    binary_columns = {
        name: to_binary_array(array, bounds)
        for name, array in {"keys": keys, **values}.items()
    }
    return pa.record_batch({"shard": shard_ids[bounds[:-1]], **binary_columns})


def _rows(batches: Batches, column: str) -> Iterator[dict]:
    for block in blocks(batches, column):
        yield from block.to_pylist()


def _sum_counts_by_key(partial_counts: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(row["keys"] for row in partial_counts), np.uint64)
    counts = np.frombuffer(b"".join(row["counts"] for row in partial_counts), np.uint32)
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    run_starts = run_offsets(keys)[:-1]
    return keys[run_starts], np.add.reduceat(
        counts[sort_indices], run_starts, dtype=np.int64
    )
