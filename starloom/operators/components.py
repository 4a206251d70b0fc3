"""Connected components for graphs of any size and shape.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The edge count never grows, and a chain of n nodes takes about log n iterations rather than n.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.rows import drop_null_keys
from starloom.operators.skew import HotKeys, find_hot_keys
from starloom.scratch import pin, release
from starloom.session import run_concurrently


def link_to_smallest(df: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Build an edge from each node to the smallest node with the same non-null `keys`.

    This gives the same connectivity as linking all pairs in a group, with only one edge per member.
    """
    key = F.col(keys[0]) if len(keys) == 1 else F.to_json(F.struct(*keys))
    members = drop_null_keys(df, [*keys, node_col]).select(
        key.alias("key"), F.col(node_col).alias("node")
    )
    groups = members.groupBy("key").agg(
        F.min("node").alias("parent"), F.max("node").alias("largest")
    )
    shared_keys = groups.filter("parent < largest")
    return (
        lookup_join(members, shared_keys, "key", "key", ["parent"])
        .filter("parent < node")
        .select("node", "parent")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the smallest node in its component.

    Nodes absent from the result are their own root. Each iteration is materialized, so losing an executor costs at
    most one iteration.
    """
    links = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    links = pin(links.filter("parent < node").distinct(), "links")
    while True:
        neighbours = _symmetrize_edges(links)
        converged, hot = run_concurrently(
            edges.sparkSession,
            lambda: _is_star_forest(neighbours),
            lambda: find_hot_keys(neighbours, "node"),
        )
        if converged:
            return links.withColumnRenamed("parent", "root")
        previous_links = links
        links = pin(_small_star(_large_star(neighbours, links, hot), hot), "links")
        release(previous_links)


def replace_by_root(
    df: DataFrame, node_col: str, roots: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Replace each value of `node_col` with its root from `connected_components`."""
    return (
        lookup_join(df, roots, node_col, "node", ["root"], hot=hot)
        .withColumn(node_col, F.coalesce("root", node_col))
        .drop("root")
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _is_star_forest(neighbours: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = neighbours.groupBy("node").agg(
        F.min("neighbour").alias("smallest"), F.count("*").alias("degree")
    )
    return nodes.filter("smallest < node AND degree > 1").isEmpty()


def _with_smallest_parent(df: DataFrame, links: DataFrame, hot: HotKeys) -> DataFrame:
    min_parents = links.groupBy("node").agg(F.min("parent").alias("smallest"))
    return lookup_join(df, min_parents, "node", "node", ["smallest"], hot=hot)


def _large_star(neighbours: DataFrame, links: DataFrame, hot: HotKeys) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = _with_smallest_parent(neighbours.filter("neighbour > node"), links, hot)
    return joined.select(
        F.col("neighbour").alias("node"), F.coalesce("smallest", "node").alias("parent")
    ).distinct()


def _small_star(links: DataFrame, hot: HotKeys) -> DataFrame:
    """Keep each node's link to its smallest parent, and link its other parents to that parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        _with_smallest_parent(links, links, hot)
        .select(child, "smallest")
        .toDF("node", "parent")
        .distinct()
    )
