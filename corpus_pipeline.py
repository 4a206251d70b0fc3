"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last return
input rows unmodified and preserve the input schema. See each stage's operator for how it handles nulls, empty text and
duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.documents import read_table, materialize
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.importance import resample
from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.queries import packing_plan, quality_model, weighted_mix
from starloom.scratch import release, temporary_pins


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling toward documents labeled high quality. Null and empty texts score as neutral."""
    return resample(docs, quality_model(docs, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard >= 0.8) and all texts with no words."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Texts with no words are dropped."""
    return weighted_mix(docs).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into sequences. Null or empty text is one EOS token."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_quality),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the checkpoint directory."""
    source_docs = docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_pins(spark) as retain:
            previous_docs, docs = docs, retain(
                materialize(stage(spark, docs, sf_dir), name)
            )
        if previous_docs is not source_docs:
            release(previous_docs)
    return docs
