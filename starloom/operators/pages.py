"""Lookups on a gapless surrogate key that avoid shuffling the input, even for a dimension with millions of rows.

A gapless key can serve as an array index. The requested columns are packed into arrays, one row per page of consecutive
keys, so each entry takes a few bytes instead of the dozens it would take as a separate broadcast row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.rows import drop_null_keys
from starloom.scratch import pin, release
from starloom.session import broadcast_threshold

_PAGE_BITS = 10
# Per-page limits for compact encoding: the number of distinct strings and the range of numeric values.
_MOST_TEXTS, _WIDEST_SPAN = 127, 32_767
# Memory budget for pages: a multiple of Spark's broadcast threshold (meant for compressed files), and a hard cap.
_TIMES_THRESHOLD, _MOST_BYTES = 16, 1 << 28
_SUPPORTED_TYPES = {"string", "bigint", "int", "date"}


def lookup_by_position(
    df: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame | None:
    """Add `columns` from the `dimension` row with the same `key`, without shuffling `df`. Unmatched rows get nulls.

    Returns None if a regular join is required: a column type is unsupported, the dimension's keys have gaps or
    duplicates, its pages are too large to broadcast, or broadcasting is disabled for the session.
    """
    dtypes = dict(dimension.select(*columns).dtypes)
    if {dict(table.dtypes)[key] for table in (df, dimension)} != {
        "bigint"
    } or not _SUPPORTED_TYPES.issuperset(dtypes.values()):
        return None
    pages = _build_lookup_pages(drop_null_keys(dimension, [key]), key, dtypes)
    if pages is None:
        return None
    offset = (F.col(key) - F.col("_first")).cast("int")
    joined = df.join(
        F.broadcast(pages), F.shiftright(key, _PAGE_BITS) == F.col("_page"), "left"
    )
    return joined.select(
        *df.columns,
        *[
            _decode_entry(name, dtype, offset).alias(name)
            for name, dtype in dtypes.items()
        ],
    )


def _build_lookup_pages(
    dimension: DataFrame, key: str, dtypes: dict[str, str]
) -> DataFrame | None:
    max_bytes = min(
        _TIMES_THRESHOLD * broadcast_threshold(dimension.sparkSession), _MOST_BYTES
    )
    if max_bytes <= 0:
        return None
    count, min_key, max_key = dimension.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    if not count or count != max_key - min_key + 1 or count * len(dtypes) > max_bytes:
        return None

    entries = F.sort_array(F.collect_list(F.struct(key, *dtypes)))
    pages = dimension.groupBy(F.shiftright(key, _PAGE_BITS).alias("_page")).agg(
        F.min(key).alias("_first"),
        (F.size(F.array_distinct(entries[key])) == F.count("*")).alias("_unique"),
        *[
            array
            for name, dtype in dtypes.items()
            for array in _dictionary_encode(name, dtype, entries[name])
        ],
    )
    pages = pin(pages, "pages")
    page_bytes = sum(
        _estimate_page_bytes(name, dtype) for name, dtype in dtypes.items()
    )
    is_unique, total_bytes = pages.agg(F.every("_unique"), F.sum(page_bytes)).first()
    if is_unique and total_bytes <= max_bytes:
        return pages
    release(pages)
    return None


def _dictionary_encode(name: str, dtype: str, entries: Column) -> tuple[Column, Column]:
    """Encode one column of a page as codes and reference values, falling back to null codes and the raw entries."""
    if dtype == "string":
        values = F.collect_set(name)
        is_encoded = F.size(values) <= _MOST_TEXTS
        codes = F.transform(
            entries, lambda entry: (F.array_position(values, entry) - 1).cast("tinyint")
        )
    elif dtype == "bigint":
        values = F.array(F.min(name))
        is_encoded = F.try_subtract(F.max(name), F.min(name)) <= _WIDEST_SPAN
        codes = F.transform(
            entries, lambda entry: (entry - F.min(name)).cast("smallint")
        )
    else:
        values, is_encoded, codes = (
            entries,
            F.lit(False),
            F.array().cast("array<tinyint>"),
        )
    return (
        F.when(is_encoded, codes).alias(f"_{name}_codes"),
        F.when(is_encoded, values).otherwise(entries).alias(f"_{name}_values"),
    )


def _decode_entry(name: str, dtype: str, offset: Column) -> Column:
    codes = F.col(f"_{name}_codes")
    values = F.col(f"_{name}_values")
    code = F.get(codes, offset)
    decoded = (
        F.get(values, 0) + code
        if dtype == "bigint"
        else F.get(values, code.cast("int"))
    )
    return F.when(codes.isNull(), F.get(values, offset)).otherwise(decoded)


def _estimate_page_bytes(name: str, dtype: str) -> Column:
    """Estimate the in-memory size of one column of a page, with strings padded to 8-byte words."""
    num_codes = F.zeroifnull(F.array_size(f"_{name}_codes"))
    values = F.col(f"_{name}_values")
    if dtype != "string":
        return 2 * num_codes + 8 * F.size(values)
    word_counts = F.transform(
        values, lambda text: 1 + F.ceil(F.zeroifnull(F.octet_length(text)) / 8)
    )
    return num_codes + 8 * F.aggregate(
        word_counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
