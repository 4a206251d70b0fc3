"""Market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.cooccurrence import Baskets, frequent_sets
from starloom.operators.joins import lookup_join
from starloom.operators.rows import drop_null_keys
from starloom.operators.skew import find_hot_keys
from starloom.plans.gold import lookup_product_key
from starloom.scratch import pin


def products_bought_together(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_orders` orders, with confidence and lift."""
    lines = drop_null_keys(sales, ["sls_ord_num", "sls_prd_key"])
    baskets = Baskets(lines.select("sls_ord_num", "sls_prd_key").toDF("basket", "item"))
    pairs = baskets.frequent_pairs(min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    # Best sellers pair with most other products, which skews the joins below.
    hot_keys = find_hot_keys(lines, "sls_prd_key")["sls_prd_key"]
    for product_col, count_col in [
        ("product_a", "orders_a"),
        ("product_b", "orders_b"),
    ]:
        support = baskets.support.toDF(product_col, count_col)
        pairs = lookup_join(
            pairs,
            support,
            product_col,
            product_col,
            [count_col],
            hot={product_col: hot_keys},
        )
    confidence = F.col("pair_orders") / F.col("orders_a")
    return pairs.withColumns(
        {
            "confidence": confidence,
            "lift": confidence * baskets.count / F.col("orders_b"),
        }
    )


def frequent_subcategory_sets(
    sales: DataFrame,
    products: DataFrame,
    min_orders: int = 5,
    inverse_min_support: int = 500,
) -> DataFrame:
    """Mine subcategory itemsets found in at least `min_orders` orders, with support >= `1 / inverse_min_support`.

    `products` is the product dimension, with or without its surrogate key. Basket size is bounded by the number of
    subcategories regardless of order size, and identical baskets are mined as one weighted row.
    """
    items = (
        drop_null_keys(products, ["subcategory"])
        .select("product_number", "subcategory")
        .distinct()
    )
    lines = lookup_product_key(sales, pin(items, "subcategories"), ["subcategory"])
    orders = drop_null_keys(lines, ["sls_ord_num", "subcategory"]).groupBy(
        "sls_ord_num"
    )
    baskets = orders.agg(F.sort_array(F.collect_set("subcategory")).alias("items"))
    weighted_baskets = pin(
        baskets.groupBy("items").agg(F.count("*").alias("baskets")), "baskets"
    )

    (basket_count,) = weighted_baskets.agg(total("baskets")).first()
    min_support_count = max(
        min_orders, (basket_count + inverse_min_support - 1) // inverse_min_support
    )
    return frequent_sets(weighted_baskets, min_support_count).select(
        F.col("items").alias("subcategories"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        F.try_divide("baskets", F.lit(basket_count)).alias("support"),
    )
