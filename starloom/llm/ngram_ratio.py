"""Compute a text's likelihood ratio between trusted documents and the raw corpus, using only DataFrame functions.

Both distributions are multinomials over hashed unigrams and bigrams, as in Xie et al., "Data Selection for Language
Models via Importance Resampling" (2023). The model stores one weight per hash bucket, regardless of corpus size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import let, text_or_empty
from starloom.llm.ranges import long_array

# A token is a run of letters and digits, or of other visible characters. Case is kept: all caps is a quality signal.
_TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+|[^\p{L}\p{N}\p{M}\s]+"
# All bigrams of two identical tokens share this hash. Hashed separately, each would be too rare to learn a weight for.
_REPEATED_TOKEN_HASH = 0
# Fixed-point scale. Weights are integer multiples of this, so their sums don't depend on the order of addition.
_UNIT = 1e-4
_MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class NgramRatio:
    """The log ratio of target probability to raw corpus probability for each hash bucket."""

    weights: list[int]

    def evidence(self, text: Column) -> Column:
        """Return a struct of the text's `n_grams` count and summed `log_ratio`. Both are 0 if it has no tokens."""
        weights = long_array(self.weights)

        def add_weight(acc: Column, ngram: Column) -> Column:
            return acc + F.get(weights, _bucket(ngram, len(self.weights)))

        def aggregate_ngrams(ngrams: Column) -> Column:
            log_ratio = F.aggregate(ngrams, F.lit(0).cast("long"), add_weight) * _UNIT
            return F.struct(
                F.size(ngrams).cast("long").alias("n_grams"),
                log_ratio.alias("log_ratio"),
            )

        return let(_ngram_hashes(text), aggregate_ngrams)


def fit_ngram_ratio(
    docs: DataFrame, trusted: DataFrame, bucket_count: int = 1 << 15, prior: float = 4.0
) -> NgramRatio:
    """Fit the model in one pass by counting n-grams in all `docs` and in those whose `doc_id` is in `trusted`.

    Each target bucket is smoothed with `prior` pseudo-counts, scaled in proportion to corpus size for the raw buckets.
    If there is no trusted text, all weights are 0.
    """
    trusted_ids = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    if trusted.count() <= _MAX_BROADCAST_IDS:
        trusted_ids = F.broadcast(trusted_ids)
    labeled_docs = docs.select("doc_id", "text").join(trusted_ids, "doc_id", "left")
    ngrams = labeled_docs.select(
        "trusted", F.explode(_ngram_hashes(text_or_empty())).alias("gram")
    )
    counts = (
        ngrams.groupBy(_bucket(F.col("gram"), bucket_count))
        .agg(F.count("trusted"), F.count("*"))
        .collect()
    )

    target_fraction = sum(n_target for _, n_target, _ in counts) / max(
        sum(n_raw for _, _, n_raw in counts), 1
    )
    weights = [0] * bucket_count
    for bucket, n_target, n_raw in counts:
        weights[bucket] = round(
            math.log((n_target + prior) / (n_raw * target_fraction + prior)) / _UNIT
        )
    return NgramRatio(weights)


def mean_log_ratio(evidence: Column, pseudo_count: int = 10) -> Column:
    """Return the mean log ratio per n-gram.

    Adding `pseudo_count` neutral n-grams prevents one unusual word from dominating the score of a very short text.
    """
    return evidence["log_ratio"] / (evidence["n_grams"] + pseudo_count)


def _bucket(ngram: Column, bucket_count: int) -> Column:
    return F.pmod(ngram, F.lit(bucket_count))


def _ngram_hashes(text: Column) -> Column:
    def hash_pair(first: Column, second: Column) -> Column:
        return F.when(first == second, _REPEATED_TOKEN_HASH).otherwise(
            F.hash(first, second)
        )

    def add_bigrams(unigrams: Column) -> Column:
        n_pairs = F.greatest(F.size(unigrams) - 1, F.lit(0))
        return F.concat(
            unigrams,
            F.zip_with(
                F.slice(unigrams, 1, n_pairs), F.slice(unigrams, 2, n_pairs), hash_pair
            ),
        )

    return let(
        F.transform(
            F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
            lambda token: F.hash(token),
        ),
        add_bigrams,
    )
