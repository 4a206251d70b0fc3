"""Skew-tolerant joins that preserve every row of the left side."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.rows import drop_null_keys
from starloom.operators.skew import (
    ROW_POSITION_HASH_SQL,
    HotKeys,
    find_hot_keys,
    null_safe_isin,
    is_broadcastable,
    deterministic_columns,
    salt,
    compute_salt_count,
)
from starloom.scratch import is_pinned

# Row count assumed for a hot key when the caller doesn't provide one.
_ASSUMED_ROWS = 4096


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    columns: Sequence[str],
    *,
    hot: Mapping[str, Collection] | None = None,
    spread_by: Sequence[str | Column] | None = None,
    require_unique: bool = False,
) -> DataFrame:
    """Left join `columns` from `right` onto `left`. Unmatched rows get nulls.

    Null keys never match. Duplicate keys in `right` fan out the matching rows, or raise a `ValueError` if
    `require_unique` is set.

    Each hot key is salted according to its row count, and only the other side's rows with that key are replicated
    across the salts. This keeps the replicas fewer than the joined rows, regardless of the number of tasks. No
    broadcast is forced: Spark chooses one when `right` is small enough, and splits any remaining skewed partitions.

    The salt of a `left` row is a hash of `spread_by`, so later filters can still be pushed down to the scan. It
    defaults to the row position for a pinned table, and to all columns otherwise. Pass a few columns to allow column
    pruning, or an empty sequence to spread identical rows by their input partition.

    `left` is probed for hot keys unless `right` is broadcastable. To skip the probe, pass the hot keys of either side
    as `hot`, computed from a cheaper plan or known in advance. `hot` never affects which rows are returned.
    """
    lookup = drop_null_keys(right, [right_on]).select(
        F.col(right_on).alias("_key"), *columns
    )
    if require_unique:
        _check_unique(lookup, right_on)
    if hot is None:
        hot = {} if is_broadcastable(right) else find_hot_keys(left, left_on)
    left_key = F.col(left_on)
    right_key = F.col("_key")
    hot_left, hot_right = hot.get(left_on, {}), {}
    if not isinstance(hot_left, Mapping):
        hot_left = dict.fromkeys(hot_left, _ASSUMED_ROWS)
    if hinted_keys := [
        value for value in hot.get(right_on, {}) if value not in (*hot_left, None)
    ]:
        hot_right = dict(
            lookup.filter(right_key.isin(hinted_keys))
            .groupBy(right_key)
            .count()
            .collect()
        )
    if not hot_left and not hot_right:
        return left.join(lookup, left_key == right_key, "left").drop("_key")

    if spread_by is None:
        spread_by = (
            [F.expr(ROW_POSITION_HASH_SQL)]
            if is_pinned(left)
            else deterministic_columns(left.drop(left_on))
        )
    right_by = [*deterministic_columns(lookup), F.spark_partition_id()]
    left = left.withColumn(
        "_salt", _salt_column(left_key, spread_by, spread=hot_left, copied=hot_right)
    )
    lookup = lookup.withColumn(
        "_lookup_salt",
        _salt_column(right_key, right_by, spread=hot_right, copied=hot_left),
    )
    joined = left.join(
        lookup,
        (left_key == right_key) & (F.col("_salt") == F.col("_lookup_salt")),
        "left",
    )
    if hot_right:
        # These keys are known to match, so a replica with no match for its salt is not an unmatched row.
        joined = joined.filter(
            right_key.isNotNull() | ~null_safe_isin(left_key, hot_right)
        )
    return joined.drop("_key", "_salt", "_lookup_salt")


def lookup_join_and_cluster(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    columns: Sequence[str],
    *,
    by: str,
    hot: HotKeys,
    spread_by: Sequence[str | Column],
) -> DataFrame:
    """Like `lookup_join` for a `right` with unique keys, but range-partition the result on the column `by`.

    Joining and then repartitioning would shuffle `left` twice. Instead, only its distinct (`by`, key) pairs are joined,
    and the results are merged with its rows in the repartitioning shuffle. A frequent `by` value spans many partitions.
    """
    range_cols = [by, left_on, "_share"]
    salted = left.withColumn(
        "_share",
        _salt_column(F.col(left_on), spread_by, spread=hot.get(left_on, {}), copied={}),
    )
    left_keys = drop_null_keys(salted, [left_on]).select(*range_cols).distinct()
    lookup = lookup_join(
        left_keys, right, left_on, right_on, columns, hot=hot
    ).withColumn("_is_answer", F.lit(True))
    window = (
        Window.partitionBy(*range_cols)
        .orderBy(F.desc("_is_answer"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted.unionByName(lookup, allowMissingColumns=True)
        .repartitionByRange(*range_cols)
        .withColumns({name: F.first(name).over(window) for name in columns})
        .filter(F.isnull("_is_answer"))
        .select(*left.columns, *columns)
    )


def split_by_key_match(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `left` by whether its `key` occurs in `right`: a semi and an anti join, salted if needed.

    Null keys never match.
    """
    right_keys = right.select(key).distinct().withColumn("_occurs", F.lit(True))
    flagged = lookup_join(left, right_keys, key, key, ["_occurs"])
    return flagged.filter(F.isnotnull("_occurs")).drop("_occurs"), flagged.filter(
        F.isnull("_occurs")
    ).drop("_occurs")


def as_of_join(
    left: DataFrame,
    versions: DataFrame,
    left_on: tuple[str, str],
    right_on: tuple[str, str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from the latest version starting on or before each left row's date.

    `left_on` and `right_on` name a key and a date, and `versions` must be unique on that pair. Joining on the key
    alone would compare every row of a hot key with its entire history. Instead, each distinct (key, date) is resolved
    once, in a window bounded by the number of dates, and the result is joined back to `left`.
    """
    left_keys = (
        drop_null_keys(left, left_on).select(*left_on).distinct().toDF("_key", "_day")
    )
    history = (
        drop_null_keys(versions, right_on)
        .select(*right_on, F.struct(*columns))
        .toDF("_key", "_day", "_started")
    )
    window = Window.partitionBy("_key").orderBy("_day", F.isnull("_started"))
    effective_version = F.last("_started", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    lookup = (
        history.unionByName(left_keys, allowMissingColumns=True)
        .withColumn("_version", effective_version)
        .filter(F.isnull("_started") & F.isnotnull("_version"))
        .select(_key_date_composite("_key", "_day").alias("_question"), "_version.*")
    )
    keyed_left = left.withColumn("_question", _key_date_composite(*left_on))
    return lookup_join(keyed_left, lookup, "_question", "_question", columns).drop(
        "_question"
    )


def _key_date_composite(key_col: str, date_col: str) -> Column:
    """Combine a key and a date into a single join key that can be salted; null if either is null."""
    return F.concat(
        F.unix_date(date_col).cast("string"), F.lit(" "), F.col(key_col).cast("string")
    )


def _salt_column(
    key: Column, by: Sequence[str | Column], spread: Mapping, copied: Mapping
) -> Column:
    row_salt = (
        F.when(
            null_safe_isin(key, spread), salt(_salt_count(key, spread), *by)
        ).otherwise(0)
        if spread
        else F.lit(0)
    )
    if not copied:
        return row_salt
    all_salts = F.sequence(F.lit(0), _salt_count(key, copied) - 1)
    return F.explode(
        F.when(null_safe_isin(key, copied), all_salts).otherwise(F.array(row_salt))
    )


def _salt_count(key: Column, hot: Mapping[object, int]) -> Column:
    keys_by_salt_count = defaultdict(list)
    for value, row_count in hot.items():
        keys_by_salt_count[compute_salt_count(row_count)].append(value)
    return F.coalesce(
        *[
            F.when(null_safe_isin(key, values), count)
            for count, values in keys_by_salt_count.items()
        ]
    )


def _check_unique(lookup: DataFrame, key_name: str) -> None:
    duplicate = lookup.groupBy("_key").count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"{key_name} is not unique: {duplicate['_key']!r} occurs {duplicate['count']} times"
        )
