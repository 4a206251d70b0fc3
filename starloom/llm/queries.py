"""Queries that run each corpus operator on the tables in a data directory, using the pipeline's settings."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.documents import read_table, materialize, text_or_empty
from starloom.llm.exact_dedup import duplicate_groups
from starloom.llm.importance import importance_sample
from starloom.llm.jaccard import similar_groups
from starloom.llm.language_model import score_documents, train_bloom_model
from starloom.llm.mixing import Mix, list_sources, mix_sources
from starloom.llm.ngram_ratio import NgramRatio, fit_ngram_ratio
from starloom.llm.packing import pack
from starloom.llm.quality_rules import apply_quality_rules
from starloom.llm.repeated_spans import remove_repeated_spans
from starloom.llm.sharding import assign_shards, record_bytes
from starloom.llm.tokens import token_pieces
from starloom.llm.unigrams import unigram_scores
from starloom.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from starloom.session import create_local_dataframe

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_LENGTH = 1024
SHARDS = 40


def quality_model(docs: DataFrame, data_dir: str) -> NgramRatio:
    """Fit an n-gram ratio model on `docs`, targeting those that the `labels` table marks as good and not toxic."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_ngram_ratio(
        docs, labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    )


def weighted_mix(docs: DataFrame) -> Mix:
    """Plan a mix with the same word count as `docs`, using `SOURCE_WEIGHTS` and at most three epochs per source."""
    return mix_sources(
        docs, dict(zip(list_sources(docs), cycle(SOURCE_WEIGHTS))), max_epochs=3
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's sequence assignment, with its token ids replaced by a checksum.

    `tokenizer_dir` defaults to `$TOKENIZER_DIR`.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = token_pieces(docs, tokenizer_file, END_ID, SEQUENCE_LENGTH)
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page and return the allow or block verdict with the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 1,024 tokens."""
    return packing_plan(_read_texts(spark, data_dir))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled, with trusted documents as the target."""
    docs = _read_texts(spark, data_dir)
    return importance_sample(docs, quality_model(docs, data_dir)).drop("row_key")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, choosing the largest id as the one to keep."""
    digest = {"text_sha256": F.sha2(text_or_empty(), 256)}
    return duplicate_groups(
        _read_texts(spark, data_dir), keep="largest", carry=digest
    ).drop("row_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 200 bytes and return per-document stats and a hash of the remaining text."""
    return remove_repeated_spans(_read_texts(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using a Jaccard threshold of 0.9 on three-word shingles."""
    groups = similar_groups(_read_texts(spark, data_dir), shingle_words=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to 40 shards of nearly equal byte size.

    `law` names the balancing metric. `grown_shard` is null because adding a shard would move every shard boundary.
    """
    checksum = F.crc32(text_or_empty().cast("binary"))
    sizes = _read_texts(spark, data_dir).select(
        "doc_id", record_bytes().alias("size"), checksum.alias("text_crc32")
    )
    assignments = assign_shards(
        sizes.withColumn("law", F.lit("bytes")), SHARDS, F.col("size")
    )
    return assignments.withColumn("grown_shard", F.lit(None).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `weighted_mix` samples from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return (
        weighted_mix(docs)
        .usage()
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a bigram model and a unigram baseline, trained on a 90% split."""
    docs = _read_texts(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10).eqNullSafe(
        0
    )
    training_df = docs.filter(~held_out)
    scores = score_documents(docs, train_bloom_model(training_df, order=2)).select(
        "row_key", "doc_id", "score"
    )
    scores = materialize(scores.dropDuplicates(["row_key"]), "scores")
    joined = (
        unigram_scores(docs, training_df)
        .join(scores, "row_key")
        .withColumn("held_out", held_out)
    )
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = _read_texts(spark, data_dir)
    return apply_quality_rules(docs, quality_model(docs, data_dir))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
