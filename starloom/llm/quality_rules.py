"""Rule-based document quality filtering that uses only DataFrame functions and does not shuffle the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import WORD_PATTERN, let, text_or_empty, words
from starloom.llm.ngram_ratio import NgramRatio, mean_log_ratio

# Characters that are frequent in markup and spam but rare in prose.
_SYMBOL_PATTERN = "[#*$%&|<>]"


def apply_quality_rules(
    docs: DataFrame,
    model: NgramRatio,
    min_score: float = -0.25,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    repeat_window: int = 8,
) -> DataFrame:
    """Compute quality metrics on each row's full text and flag the rows to keep. Returns `doc_id` and:

    - `n_words`, `word_chars` (code points in words) and `n_symbols`;
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: words covered by a window of `repeat_window` words that occurs more than once in the text;
    - `base_failed`: true if there are fewer than `min_words` words, or more than `max_repeat_percent` are repeated;
    - `score`: the model's log-likelihood ratio per n-gram, near or above 0 for text similar to the trusted documents;
    - `kept`: true if `base_failed` is false and the score is at least `min_score`.

    All metrics are 0 for null and empty texts, so they fail the word count check. Rows are evaluated independently,
    regardless of ids or duplicates. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(doc_words: Column) -> Column:
        return F.struct(
            F.size(doc_words).cast("long").alias("n_words"),
            F.length(F.array_join(doc_words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN))
            .cast("long")
            .alias("n_symbols"),
            let(lines, _count_duplicates).cast("long").alias("n_dup_lines"),
            _count_repeated_words(doc_words, repeat_window)
            .cast("long")
            .alias("n_repeat_words"),
            let(model.evidence(text), mean_log_ratio).alias("score"),
        )

    # Wrap the metrics in a generator function so they are computed only once, even if a caller filters on them.
    metrics = docs.select(
        "doc_id", F.inline(F.array(let(words(text), compute_metrics)))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    base_columns = [name for name in metrics.columns if name != "score"]
    is_kept = ~base_failed & (F.col("score") >= min_score)
    return metrics.select(
        *base_columns, base_failed.alias("base_failed"), is_kept.alias("kept"), "score"
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(doc_words: Column, window_size: int) -> Column:
    """Count the words covered by sliding windows that occur more than once.

    Windows are compared by a 64-bit hash, and are sorted only for texts that contain duplicates.
    """

    def hash_windows(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(word_hashes) - window_size + 1)
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, window_size))
        )

    def count_covered_words(window_hashes: Column) -> Column:
        covered_count = let(
            _duplicate_positions(window_hashes),
            lambda starts: _union_length(starts, window_size),
        )
        return F.when(_count_duplicates(window_hashes) > 0, covered_count).otherwise(0)

    window_hashes = let(
        F.transform(doc_words, lambda word: F.xxhash64(word)), hash_windows
    )
    return F.when(
        F.size(doc_words) > window_size, let(window_hashes, count_covered_words)
    ).otherwise(0)


def _duplicate_positions(values: Column) -> Column:
    """Return the sorted indices of all values that occur more than once."""

    def find_duplicate_indices(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["value"].isin(
                F.get(ordered, index - 1)["value"], F.get(ordered, index + 1)["value"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["place"])

    entries = F.transform(
        values,
        lambda value, index: F.struct(value.alias("value"), index.alias("place")),
    )
    return let(F.sort_array(entries), find_duplicate_indices)


def _union_length(starts: Column, window_size: int) -> Column:
    lengths = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(window_size)
        ),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)
