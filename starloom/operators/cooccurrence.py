"""Exact support counts for items, item pairs and larger itemsets across baskets."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.rows import union_all
from starloom.scratch import pin
from starloom.session import shuffle_partitions

CHUNK_SIZE = 256


class Baskets:
    """Baskets of items built from non-null (`basket`, `item`) rows. Duplicate rows don't affect the results.

    A basket of up to `chunk_size` rows is stored as an array. Larger baskets stay as one row per item, so no single
    task processes an entire large basket.
    """

    def __init__(self, rows: DataFrame, chunk_size: int = CHUNK_SIZE):
        self._chunk_size = chunk_size
        sizes = _basket_sizes(rows)
        self.count, max_size = sizes.agg(
            F.count("*"), F.zeroifnull(F.max("size"))
        ).first()
        self._large = None
        if max_size > chunk_size:
            sized_df = _with_basket_size(
                rows, pin(sizes.filter(F.col("size") > chunk_size), "sizes")
            )
            self._large = pin(
                sized_df.filter("size IS NOT NULL").select("basket", "item").distinct(),
                "large-baskets",
            )
            rows = sized_df.filter("size IS NULL")
        self._small = pin(
            rows.groupBy("basket")
            .agg(F.collect_set("item").alias("items"))
            .drop("basket"),
            "baskets",
        )

    @cached_property
    def support(self) -> DataFrame:
        """Each `item` with the number of `baskets` that contain it."""
        items = self._small.select(F.explode("items").alias("item"))
        if self._large is not None:
            items = items.union(self._large.select("item"))
        return pin(items.groupBy("item").agg(F.count("*").alias("baskets")), "support")

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return the pairs `item_a` < `item_b` that co-occur in at least `min_baskets`, with their `baskets` count.

        Pairs are only generated from arrays of about the chunk size. Three optimizations avoid a quadratic cost for
        large baskets without changing the result:

        - Items below the support threshold are pruned from large baskets.
        - Each item is excluded from the `min_baskets` - 1 largest of its large baskets. A frequent pair is still
          generated from the smallest basket it shares (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006),
          and only these candidate pairs are then looked up in the excluded baskets.
        - The remaining items are split into chunks, which are distributed across tasks.
        """
        is_frequent = F.col("baskets") >= min_baskets
        array_pairs = self._small.select("items", F.col("items").alias("others"))
        if self._large is None:
            return _count_pairs(array_pairs).filter(is_frequent)

        large_df = _with_basket_size(self._large, _basket_sizes(self._large)).join(
            self.support.filter(is_frequent), "item", "left_semi"
        )
        size_rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("size"), "basket")
        )
        excluded = large_df.withColumn("place", size_rank).filter(
            F.col("place") < min_baskets
        )
        excluded = pin(excluded.select("basket", "item"), "sat-out")
        included = pin(
            large_df.select("basket", "item").join(
                excluded, ["basket", "item"], "left_anti"
            ),
            "taking-part",
        )
        candidates = pin(
            _count_pairs(array_pairs.union(self._chunk_meetings(included))), "pairs"
        )

        def find_uncounted(
            excluded_col: str, other_col: str, other_df: DataFrame
        ) -> DataFrame:
            """Return a row per pair and basket where one item was excluded and `other_df` contains the other."""
            skipped = lookup_join(
                candidates, excluded, excluded_col, "item", ["basket"]
            ).filter(F.isnotnull("basket"))
            matched = skipped.join(
                other_df.toDF("basket", other_col), ["basket", other_col], "left_semi"
            )
            return matched.select("item_a", "item_b", F.lit(1))

        uncounted = find_uncounted("item_a", "item_b", self._large).union(
            find_uncounted("item_b", "item_a", included)
        )
        return (
            candidates.union(uncounted)
            .groupBy("item_a", "item_b")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(is_frequent)
        )

    def _chunk_meetings(self, rows: DataFrame) -> DataFrame:
        chunks = (
            _with_basket_size(rows, _basket_sizes(rows))
            .withColumn("chunks", F.ceil(F.col("size") / self._chunk_size))
            .groupBy(
                "basket", "chunks", F.pmod(F.xxhash64("item"), "chunks").alias("chunk")
            )
            .agg(F.collect_list("item").alias("items"))
            # Set the partition count explicitly, because AQE would coalesce partitions with few but expensive rows.
            .repartition(shuffle_partitions(rows.sparkSession), "basket", "chunk")
        )
        all_chunk_ids = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias(
            "chunk"
        )
        replicated = chunks.select(
            "basket", all_chunk_ids, F.col("items").alias("others")
        )
        return chunks.join(replicated.hint("merge"), ["basket", "chunk"]).select(
            "items", "others"
        )


def frequent_sets(basket_counts: DataFrame, min_baskets: int) -> DataFrame:
    """Return every set of `items`, of any size, that occurs in at least `min_baskets`, with its `baskets` count.

    `basket_counts` has one row per distinct basket, with a sorted `items` array and a `baskets` count, and should be
    pinned. Each pass extends only the frequent itemsets by one item, using a scan with a partial aggregation.
    MLlib's FP-growth would instead collect all distinct baskets containing an item in a single task's memory.
    """
    prefixes = basket_counts.select(
        F.slice("items", 1, 0).alias("items"), F.col("items").alias("rest"), "baskets"
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        candidates = prefixes.select(
            "*", F.posexplode("rest").alias("index", "item")
        ).select(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
            "baskets",
        )
        support = candidates.groupBy("items").agg(F.sum("baskets").alias("baskets"))
        levels.append(
            pin(support.filter(F.col("baskets") >= min_baskets), "frequent-sets")
        )
        prefixes = candidates.join(levels[-1], "items", "left_semi")
    return union_all(levels)


def _basket_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("basket").agg(F.count("*").alias("size"))


def _with_basket_size(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    return lookup_join(rows, sizes, "basket", "basket", ["size"])


def _count_pairs(array_pairs: DataFrame) -> DataFrame:
    return (
        array_pairs.select(F.explode("items").alias("item_a"), "others")
        .select("item_a", F.explode("others").alias("item_b"))
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )
