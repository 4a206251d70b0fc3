"""SQL generation for salted lookup joins in catalog views, which can't detect hot keys at query time."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import find_hot_keys, compute_salt_count


class JoinKey(NamedTuple):
    """One side of a join: its key column, salt counts by hot key hash, and a SQL expression for a numeric row ID."""

    column: str
    hot: dict[int, int]
    row_id: str


def find_hot_key_hashes(df: DataFrame, column: str) -> dict[int, int]:
    """Map each hot key's hash to its salt count. Hashing handles nulls and keeps data out of the view definition."""
    hot_keys = find_hot_keys(df.select(F.xxhash64(column).alias(column)), column)[
        column
    ]
    return {key_hash: compute_salt_count(count) for key_hash, count in hot_keys.items()}


def truncated_row_id_sql(row_id: str, keys: Sequence[JoinKey]) -> str:
    """Build SQL that reduces `row_id` to the range needed to salt `keys`, or to 0 for rows without a hot key.

    A full hash would add eight incompressible bytes to every shuffled row. Salt counts are powers of two, so taking
    the ID modulo the largest count yields the same salts.
    """
    return f"pmod({row_id}, greatest(1, {', '.join(_salts(key, key.hot) for key in keys)}))"


def lookup(table: str, alias: str, left: JoinKey, right: JoinKey) -> str:
    """Build a LEFT JOIN clause that salts hot keys on both sides. Results stay correct even if the hot keys are stale.

    Right rows matching a left hot key are replicated to each of its salts. Left rows matching a right hot key are
    replicated to the salts observed for that key, using a broadcast table with at most one row per hot key and salt.
    """
    join_condition = f"{left.column} = {alias}.{right.column}"
    if not left.hot and not right.hot:
        return f"LEFT JOIN {table} AS {alias} ON {join_condition}"

    left_only_hot = {
        key_hash: num_salts
        for key_hash, num_salts in left.hot.items()
        if key_hash not in right.hot
    }
    left_salt = _salt(left, left_only_hot)
    right_salt = _salt(right, right.hot)
    observed_salts_join = ""
    if right.hot:
        left_salt = f"coalesce({alias}_salts.salt, {_salt(left, left_only_hot, nulls=left.hot)})"
        observed_salts_join = f"""
            LEFT JOIN (
                SELECT /*+ BROADCAST(occurring) */ * FROM (
                    SELECT DISTINCT {right.column} AS key, {right_salt} AS salt FROM {table}
                    WHERE {_salts(right, right.hot)} > 1
                ) AS occurring
            ) AS {alias}_salts ON {left.column} = {alias}_salts.key
        """
    salt_range = (
        f"sequence({right_salt}, {right_salt} + {_salts(right, left_only_hot)} - 1)"
    )
    return f"""
        {observed_salts_join}
        LEFT JOIN (SELECT *, explode({salt_range}) AS salt FROM {table}) AS {alias}
        ON {join_condition} AND {alias}.salt = {left_salt}
    """


def _salt(
    key: JoinKey, hot: dict[int, int], nulls: dict[int, int] | None = None
) -> str:
    """Build SQL for a row's salt. Null keys never match, so they are salted per `nulls` even if hot on both sides."""
    num_salts = (
        f"if({key.column} IS NULL, {_salts(key, nulls)}, {_salts(key, hot)})"
        if nulls
        else _salts(key, hot)
    )
    return f"int(pmod({key.row_id}, {num_salts}))"


def _salts(key: JoinKey, hot: dict[int, int]) -> str:
    entries = ", ".join(
        f"{key_hash}L, {num_salts}" for key_hash, num_salts in sorted(hot.items())
    )
    return (
        f"coalesce(try_element_at(map({entries}), xxhash64({key.column})), 1)"
        if hot
        else "1"
    )
