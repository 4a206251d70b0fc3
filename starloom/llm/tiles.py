"""A skew-resistant many-to-many join that salts both sides to spread hot keys across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import materialize
from starloom.operators.joins import lookup_join
from starloom.operators.skew import salt
from starloom.session import shuffle_partitions


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_salt_col: str,
    right_salt_col: str,
    tile_rows: int = 256,
) -> DataFrame:
    """Inner join on `key`, splitting each hot key into tiles of about `tile_rows` rows per side.

    Rows with a hot key are salted into bands by hashing `left_salt_col` or `right_salt_col`. Each combination of a left
    and a right band forms one tile, so every matching pair is produced exactly once. Null keys never match.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    band_counts = tagged_keys.groupBy(key).agg(
        F.ceil(F.count_if("is_left") / tile_rows).cast("int").alias("_left_bands"),
        F.ceil(F.count_if(~F.col("is_left")) / tile_rows)
        .cast("int")
        .alias("_right_bands"),
    )
    hot_keys = materialize(
        band_counts.filter("_left_bands > 1 OR _right_bands > 1"), "crowded-keys"
    )
    if hot_keys.isEmpty():
        return left.join(right, key)

    def salt_and_replicate(
        df: DataFrame, salt_col: str, side: str, other_side: str
    ) -> DataFrame:
        count_cols = ["_left_bands", "_right_bands"]
        df = (
            lookup_join(df, hot_keys, key, key, count_cols, spread_by=[salt_col])
            .fillna(1, count_cols)
            .filter(f"_{other_side}_bands > 0")
        )
        other_bands = F.explode(
            F.sequence(F.lit(0), F.col(f"_{other_side}_bands") - 1)
        ).alias(f"_{other_side}_band")
        return df.select(
            "*",
            salt(F.col(f"_{side}_bands"), salt_col).alias(f"_{side}_band"),
            other_bands,
        ).drop(*count_cols)

    tile_cols = ["_left_band", "_right_band"]
    num_partitions = shuffle_partitions(left.sparkSession)
    # A tile is far more expensive than its size suggests. An explicit partition count stops AQE from coalescing by size.
    left = salt_and_replicate(left, left_salt_col, "left", "right").repartition(
        num_partitions, key, *tile_cols
    )
    right = salt_and_replicate(right, right_salt_col, "right", "left").repartition(
        num_partitions, key, *tile_cols
    )
    return left.join(right, [key, *tile_cols]).drop(*tile_cols)
