"""Importance resampling of a raw corpus to match a trusted target distribution.

Uses the Gumbel top-k trick: adding Gumbel noise to the log importance weights and taking the k largest samples k
documents without replacement, each draw in proportion to the weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.decisions import apply_decisions
from starloom.llm.documents import let, row_key, materialize, text_or_empty
from starloom.llm.ngram_ratio import NgramRatio, mean_log_ratio
from starloom.llm.ranges import prefix_sums
from starloom.scratch import release

# Minimum mean log ratio for a text to be plausible under the target distribution.
_PLAUSIBILITY_THRESHOLD = -0.25


def importance_sample(
    docs: DataFrame,
    model: NgramRatio,
    k: int | None = None,
    passage_grams: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return `row_key`, `doc_id`, `log_weight`, the 1-based sampling `rank` and a `kept` flag for every row.

    The top `k` rows are kept. `k` defaults to the number of documents plausible under the target distribution, so a
    clean corpus is kept in full and a noisy one shrinks by roughly its low-quality share. Weights are normalised to a
    length of `passage_grams` n-grams so that length doesn't dominate quality. The noise is a hash of the row and `seed`.

    Null and empty texts provide no evidence and have a log weight of 0. Null ids and duplicate rows are sampled like
    any other row; identical rows get consecutive ranks. Empty input returns an empty result.
    """
    mean = let(model.evidence(text_or_empty()), mean_log_ratio)
    weighted = materialize(
        docs.select(row_key(docs), (mean * passage_grams).alias("log_weight")),
        "importance",
    )
    if k is None:
        k = weighted.filter(
            F.col("log_weight") >= _PLAUSIBILITY_THRESHOLD * passage_grams
        ).count()

    perturbed_weight = F.col("log_weight") + _gumbel(F.xxhash64("row_key", F.lit(seed)))
    ranked, _ = prefix_sums(weighted, [-perturbed_weight], {"rows": F.lit(1)})
    release(weighted)
    rank = F.col("before.rows") + 1
    return ranked.select(
        "row.row_key",
        "row.row_key.doc_id",
        "row.log_weight",
        rank.alias("rank"),
        (rank <= k).alias("kept"),
    )


def resample(
    docs: DataFrame, model: NgramRatio, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows selected by `importance_sample`, with all columns unchanged."""
    return apply_decisions(
        docs, importance_sample(docs, model, k, seed=seed), F.col("kept")
    )


def _gumbel(random_bits: Column) -> Column:
    uniform = (F.shiftrightunsigned(random_bits, 12) + 0.5) / 2**52
    return -F.log(-F.log(uniform))
