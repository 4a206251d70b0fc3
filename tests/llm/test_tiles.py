"""Test that the tiled join matches a regular inner join and distributes a hot key across tasks."""

import pytest
from pyspark.sql import functions as F

from starloom.llm.tiles import tiled_join
from starloom.session import create_local_dataframe
from tests.support import as_multiset


@pytest.mark.parametrize("tile_rows", [3, 1000])
def test_emits_each_matching_pair_once(spark, tile_rows):
    counts = {
        "both": (20, 11),
        "left": (20, 1),
        "right": (2, 20),
        "alone": (20, 0),
        "absent": (0, 9),
        None: (9, 9),
    }
    left, right = [
        [(key, n // 2) for key, sizes in counts.items() for n in range(sizes[side])]
        for side in (0, 1)
    ]
    dfs = create_local_dataframe(
        spark, left, "key string, a long"
    ), create_local_dataframe(spark, right, "key string, b long")
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key is not None and key == right_key
    ]
    assert as_multiset(tiled_join(*dfs, "key", "a", "b", tile_rows)) == as_multiset(
        expected
    )


def test_distributes_hot_key_across_partitions(spark):
    numbers = spark.range(1000, numPartitions=1)
    left, right = [
        numbers.selectExpr("id div 1000 AS key", f"id AS {name}") for name in "ab"
    ]
    joined = tiled_join(left, right, "key", "a", "b", tile_rows=50)
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 1000**2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
