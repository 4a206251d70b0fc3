"""Product recommendations from a latent class mixture model.

Each latent class (`taste`) is a probability distribution over products, and each customer is assumed to belong to
one class. Expectation maximisation (EM) fits the distributions and memberships from all purchases. Products are then
ranked once per class, and each customer gets the top unpurchased products in their class. This avoids both
item-item pairs and a customer-product cross join.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import integer_divide
from starloom.operators.joins import lookup_join
from starloom.operators.numbering import assign_surrogate_key
from starloom.operators.rows import drop_null_keys, union_all
from starloom.operators.skew import find_hot_keys
from starloom.scratch import pin, release

# Strength of each class's smoothing toward global popularity, as a fraction of the average class weight.
_COMMON_WEIGHT = 0.3
# Accounts with longer histories, such as resellers, are down-weighted so that one account can't dominate a class.
_TYPICAL_HISTORY_SIZE = 20
# Number of ranks covered by one bitmask of purchased items, at one bit per rank.
_PAGE_SIZE = 32


def product_recommendations(
    sales: DataFrame, cutoff: date, count: int = 10, tastes: int = 16, passes: int = 3
) -> DataFrame:
    """Recommend up to `count` top unpurchased products to each customer who bought before `cutoff`.

    The `score` is the product's probability in the customer's latent class.
    """
    purchases = _Purchases(sales, cutoff)
    class_cols = [f"taste_{index}" for index in range(tastes)]
    memberships = _init_memberships(purchases, class_cols)
    probabilities = None
    for _ in range(passes):
        previous_probabilities = probabilities
        probabilities, class_sizes = _fit_latent_classes(
            purchases, memberships, class_cols
        )
        memberships = _fit_memberships(purchases, probabilities, class_sizes)
        if previous_probabilities is not None:
            release(previous_probabilities)

    # Floating-point sums depend on summation order, so round them to keep tie-breaking deterministic.
    posteriors = F.array(*[F.round(name, 6) for name in class_cols])
    customers = memberships.select(
        "customer_id",
        (F.array_position(posteriors, F.array_max(posteriors)) - 1).alias("taste"),
    )
    scores = F.posexplode(F.array(*[F.round(name, 9) for name in class_cols])).alias(
        "taste", "score"
    )
    return _top_unpurchased_items(
        purchases, pin(customers, "buyers"), probabilities.select("item", scores), count
    )


def recommend_best_sellers(
    sales: DataFrame, cutoff: date, count: int = 10
) -> DataFrame:
    """Recommend each customer's unpurchased products with the most buyers, as a popularity baseline."""
    purchases = _Purchases(sales, cutoff)
    class_id = F.lit(0).alias("taste")
    scores = purchases.products.select(
        "item", class_id, F.col("buyers").cast("double").alias("score")
    )
    # Materialize these narrow rows, or Spark coalesces them into one task when joining the larger purchases table.
    customers = pin(
        purchases.owned.select("customer_id", class_id).distinct(), "buyers"
    )
    return _top_unpurchased_items(purchases, customers, scores, count)


class _Purchases:
    """Distinct customer-product purchases before a cutoff date.

    `products` holds each product's buyer count (`buyers`) and popularity rank (`item`). `owned` has one row per
    customer and item, with the item's `buyers` and the customer's distinct item count (`history`).
    """

    def __init__(self, sales: DataFrame, cutoff: date):
        pairs = sales.filter(F.col("sls_order_dt") < cutoff).select(
            "sls_cust_id", "sls_prd_key"
        )
        pairs = pin(
            drop_null_keys(pairs, pairs.columns)
            .distinct()
            .toDF("customer_id", "product_number"),
            "purchases",
        )
        buyer_counts = pairs.groupBy("product_number").agg(
            F.count("*").alias("buyers"), (-F.count("*")).alias("rarity")
        )
        self.products = assign_surrogate_key(
            buyer_counts, ["rarity", "product_number"], "item"
        )

        hot_keys = find_hot_keys(pairs, "customer_id", "product_number")
        history_sizes = pairs.groupBy("customer_id").agg(F.count("*").alias("history"))
        purchased = lookup_join(
            pairs,
            self.products,
            "product_number",
            "product_number",
            ["item", "buyers"],
            hot=hot_keys,
        )
        purchased = lookup_join(
            purchased,
            history_sizes,
            "customer_id",
            "customer_id",
            ["history"],
            hot=hot_keys,
        )
        self.owned = pin(purchased.drop("product_number"), "owned")
        self._hot = find_hot_keys(self.owned, "customer_id", "item")
        release(pairs)

    def joined(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Join purchases to `lookup_df` on the customer or item key."""
        return lookup_join(
            self.owned, lookup_df, key, key, lookup_df.drop(key).columns, hot=self._hot
        )

    def with_totals(self, totals: DataFrame) -> DataFrame:
        """Join purchases to a per-customer aggregate, reusing the aggregate's partitioning.

        Aggregate rows for the few hot customers are recomputed and broadcast instead.
        """
        hot_customers = self._hot["customer_id"]
        if not hot_customers:
            return self.owned.join(totals, "customer_id")
        is_hot = F.col("customer_id").isin(list(hot_customers))
        regular_purchases = self.owned.filter(~is_hot).join(totals, "customer_id")
        return regular_purchases.union(
            self.owned.join(F.broadcast(totals.filter(is_hot)), "customer_id")
        )


def _normalize_weights(rows: DataFrame, weights: dict[str, Column]) -> DataFrame:
    total_weight = sum(F.col(name) for name in weights)
    return rows.withColumns(weights).withColumns(
        {name: F.col(name) / total_weight for name in weights}
    )


def _init_memberships(purchases: _Purchases, class_cols: list[str]) -> DataFrame:
    """Assign products to classes round-robin by popularity, and initialize memberships from customers' purchases."""
    initial_class = (F.col("item") - 1) % len(class_cols)
    weights = [
        F.sum(F.when(initial_class == index, F.col("buyers"))).alias(name)
        for index, name in enumerate(class_cols)
    ]
    return _normalize_weights(
        purchases.owned.groupBy("customer_id").agg(*weights),
        {name: F.zeroifnull(name) for name in class_cols},
    )


def _fit_latent_classes(
    purchases: _Purchases, memberships: DataFrame, class_cols: list[str]
) -> tuple[DataFrame, dict[str, float]]:
    """Estimate each class's item probabilities and total purchase weight (M-step)."""
    weight = F.least(F.sqrt(_TYPICAL_HISTORY_SIZE / F.col("history")), F.lit(1.0))
    by_item = purchases.with_totals(memberships).groupBy("item")
    counts = pin(
        by_item.agg(*[F.sum(weight * F.col(name)).alias(name) for name in class_cols]),
        "taste-counts",
    )
    totals = counts.agg(
        *[F.coalesce(F.sum(name), F.lit(1.0)) for name in class_cols]
    ).first()

    smoothing = _COMMON_WEIGHT / len(class_cols)
    pseudo_count = smoothing * sum(F.col(name) for name in class_cols)
    class_sizes = {
        name: total + smoothing * sum(totals) for name, total in zip(class_cols, totals)
    }
    probabilities = pin(
        counts.withColumns(
            {
                name: (F.col(name) + pseudo_count) / class_sizes[name]
                for name in class_cols
            }
        ),
        "tastes",
    )
    release(counts)
    return probabilities, class_sizes


def _fit_memberships(
    purchases: _Purchases, probabilities: DataFrame, class_sizes: dict[str, float]
) -> DataFrame:
    """Compute each customer's posterior class probabilities given their purchases (E-step)."""
    log_scores = [
        (F.sum(F.log(name)) + math.log(size)).alias(name)
        for name, size in class_sizes.items()
    ]
    customers = (
        purchases.joined(probabilities, "item").groupBy("customer_id").agg(*log_scores)
    )
    return _normalize_weights(
        customers,
        {
            name: F.exp(F.col(name) - F.array_max(F.array(*class_sizes)))
            for name in class_sizes
        },
    )


def _top_unpurchased_items(
    purchases: _Purchases, customers: DataFrame, scores: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top unpurchased products, given their class (`taste`) and each item's `score` per class.

    Candidates fall within the first `count` ranks, or within `count` ranks after a highly ranked purchased item.
    Purchased ranks are packed into one bitmask per page, so most customers take a single row until final selection.
    """
    num_products = purchases.products.count()
    class_id = F.col("taste").cast("long")
    rank = F.col("place")
    scored_products = scores.join(purchases.products, "item").withColumn(
        "unlikeliness", -F.col("score")
    )
    rankings = assign_surrogate_key(
        scored_products, ["taste", "unlikeliness", "item"], "entry"
    )
    join_key = {"listing": class_id * num_products + F.col("item")}
    item_ranks = rankings.withColumns(
        join_key | {"place": F.col("entry") - class_id * num_products}
    )
    purchased = purchases.joined(customers, "customer_id").withColumns(join_key)
    purchased = lookup_join(purchased, item_ranks, "listing", "listing", ["place"])

    top_purchased = purchased.filter(rank < F.col("history") + count).select(
        "customer_id", "taste", "place"
    )
    # Add a sentinel purchase at rank 0 for every customer, so the top of the ranking is always considered.
    excluded = union_all([top_purchased, customers.withColumn("place", F.lit(0))])
    page, bitmask = F.col("page"), F.col("marks")
    candidate_pages = F.sequence(
        *[integer_divide(bound, F.lit(_PAGE_SIZE)) for bound in (rank, rank + count)]
    )
    rank_bit = F.when(
        F.col("step") == 0, F.expr(f"shiftleft(1L, int(place % {_PAGE_SIZE}))")
    ).otherwise(0)
    ranks_in_page = F.sequence(page * _PAGE_SIZE, (page + 1) * _PAGE_SIZE - 1)
    candidates = F.filter(
        ranks_in_page,
        lambda pos: (F.bit_get(bitmask, (pos % _PAGE_SIZE).cast("int")) == 0)
        & (pos <= num_products),
    )
    top_candidates = F.slice(
        F.sort_array(F.flatten(F.collect_list(F.slice(candidates, 1, count)))), 1, count
    )
    recommendations = (
        excluded.select("*", F.posexplode(candidate_pages).alias("step", "page"))
        .groupBy("customer_id", "taste", "page")
        .agg(F.bit_or(rank_bit).alias("marks"))
        .filter(F.bit_count(bitmask) < _PAGE_SIZE)
        .withColumn(
            "page_rank",
            F.row_number().over(Window.partitionBy("customer_id").orderBy(page)),
        )
        .filter(F.col("page_rank") <= count)
        .groupBy("customer_id", "taste")
        .agg(top_candidates.alias("places"))
        .select("customer_id", "taste", F.posexplode("places").alias("index", "place"))
        .select(
            "customer_id",
            (F.col("index") + 1).alias("list_rank"),
            (class_id * num_products + rank).alias("entry"),
        )
    )
    return lookup_join(
        pin(recommendations, "recommended"),
        rankings,
        "entry",
        "entry",
        ["product_number", "score"],
    ).drop("entry")
