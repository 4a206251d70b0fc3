"""Rank orders by how far they deviate from their product and customer baselines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import UNKNOWN
from starloom.functions.measures import default_if_null, total
from starloom.operators.joins import lookup_join
from starloom.operators.numbering import running_totals
from starloom.operators.rows import drop_null_keys
from starloom.operators.skew import HotKeys, find_hot_keys, null_safe_isin
from starloom.scratch import pin

# Anomaly signals computed per order. Each is an output column.
SIGNALS = ("price_gap", "quantity_gap", "value_gap", "size_gap", "mix_surprise")

# Pseudo-count of orders or lines that smooths the baseline of a customer or product with little history.
_PRIOR_WEIGHT = 5


def sales_anomaly_scores(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each order with its signals, `anomaly_score`, dominant signal (`main_reason`) and rank.

    `products` and `customers` are the dimensions, with or without surrogate keys. The signals are on a log scale:

    - `price_gap` and `quantity_gap`: the largest deviation of any order line from other lines for the same product.
    - `value_gap` and `size_gap`: the deviation of revenue and line count from the customer's other orders, smoothed
      toward the country mean for customers with few orders.
    - `mix_surprise`: how unlikely the category mix is, given the customer's other orders.

    Baselines are leave-one-out, so an outlier can't mask itself by shifting its own baseline.
    The score is the Mahalanobis distance of the signals, which accounts for correlation between them.
    """
    lines = drop_null_keys(sales, ["sls_ord_num"])
    baselines = _product_baselines(lines, products)
    hot_keys = find_hot_keys(lines, "sls_prd_key", "sls_ord_num")
    orders = pin(
        _aggregate_orders(_compare_with_products(lines, baselines, hot_keys), hot_keys),
        "orders",
    )
    total_lines = baselines.agg(total("lines")).first()[0]
    compared = _compare_with_customers(orders, _customer_baselines(orders, customers))
    signals = compared.withColumn("mix_surprise", _mix_surprise(total_lines)).select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        "line_count",
        "revenue",
        *SIGNALS,
    )
    return _rank_orders(pin(signals, "signals"))


def _price_and_quantity() -> tuple[Column, Column]:
    return F.log("sls_price"), F.asinh("sls_quantity")


def _value_and_size() -> tuple[Column, Column]:
    return F.asinh("revenue"), F.log("line_count")


def _leave_one_out_mean(
    group_sum: Column,
    group_count: Column,
    value: Column,
    prior: Column | float,
    weight: float,
) -> Column:
    """Return the group mean excluding `value`, smoothed with `weight` pseudo-observations of `prior`."""
    return F.coalesce(
        F.try_divide(group_sum - value + weight * prior, group_count - 1 + weight),
        F.lit(prior),
    )


def _product_baselines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold product's price, quantity and line totals, with its category's ID and line count."""
    price, quantity = _price_and_quantity()
    baselines = lines.groupBy("sls_prd_key").agg(
        F.sum(price).alias("price_sum"),
        F.count(price).alias("prices"),
        F.sum(quantity).alias("quantity_sum"),
        F.count(quantity).alias("quantities"),
        F.count("*").alias("lines"),
    )
    categories = products.groupBy(F.col("product_number").alias("sls_prd_key")).agg(
        F.min("category").alias("category")
    )
    # The category is nullable, so derive a non-null join key from it.
    category_key = F.coalesce(F.concat(F.lit("+"), "category"), F.lit("-"))
    baselines = pin(
        baselines.join(categories, "sls_prd_key", "left").select(
            *baselines.columns, category_key.alias("kind")
        ),
        "norms",
    )
    category_totals = baselines.groupBy("kind").agg(F.sum("lines").alias("in_category"))
    # A numeric ID takes less space than the category name on every line and order.
    category_totals = pin(
        category_totals.withColumn("kind_no", F.monotonically_increasing_id()), "kinds"
    )
    return lookup_join(
        baselines, category_totals, "kind", "kind", ["kind_no", "in_category"]
    ).drop("kind")


def _compare_with_products(
    lines: DataFrame, baselines: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add each line's `kind_no`, `in_category`, `price_gap` and `quantity_gap`."""
    price, quantity = _price_and_quantity()
    expected_price = _leave_one_out_mean(
        F.col("price_sum"), F.col("prices"), price, prior=price, weight=0
    )
    expected_quantity = _leave_one_out_mean(
        F.col("quantity_sum"),
        F.col("quantities"),
        quantity,
        np.arcsinh(1),
        _PRIOR_WEIGHT,
    )
    compared = lookup_join(
        lines,
        baselines,
        "sls_prd_key",
        "sls_prd_key",
        baselines.drop("sls_prd_key").columns,
        hot=hot_keys,
    )
    # Lines with a null product key match no baseline, but still count as uncategorized.
    if (
        null_key_rows := baselines.filter(F.isnull("sls_prd_key"))
        .select("kind_no", "in_category")
        .collect()
    ):
        compared = compared.fillna(null_key_rows[0].asDict())
    gaps = {
        "price_gap": F.abs(price - expected_price),
        "quantity_gap": F.abs(quantity - expected_quantity),
    }
    return compared.withColumns(gaps)


def _aggregate_orders(lines: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Aggregate to one row per order, with line counts by category in `mix`. Uncategorized products form one group.

    Regular orders are shuffled once for both aggregations. Hot orders are pre-aggregated map-side to avoid skew.
    """

    def summarize(df: DataFrame) -> DataFrame:
        with_measures = df.withColumns(
            {"line_count": F.lit(1), "revenue": F.col("sls_sales")}
        )
        by_category = with_measures.groupBy(
            "sls_ord_num", "kind_no", "in_category"
        ).agg(*_order_aggregates())
        mix = F.collect_list(
            F.struct("in_category", F.col("line_count").alias("lines"), "kind_no")
        )
        return by_category.groupBy("sls_ord_num").agg(
            *_order_aggregates(), F.sort_array(mix).alias("mix")
        )

    is_hot = null_safe_isin(F.col("sls_ord_num"), hot_keys["sls_ord_num"])
    regular_orders = summarize(lines.filter(~is_hot).repartition("sls_ord_num"))
    return (
        regular_orders.union(summarize(lines.filter(is_hot)))
        if hot_keys["sls_ord_num"]
        else regular_orders
    )


def _order_aggregates() -> list[Column]:
    return [
        *[F.min(name).alias(name) for name in ("sls_cust_id", "sls_order_dt")],
        *[total(name).alias(name) for name in ("line_count", "revenue")],
        *[F.zeroifnull(F.max(gap)).alias(gap) for gap in ("price_gap", "quantity_gap")],
    ]


def _customer_baselines(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's order totals, line counts by category (`by_kind`) and country-level order means."""
    value, size = _value_and_size()
    baselines = orders.groupBy("sls_cust_id").agg(
        F.count("*").alias("orders"),
        F.sum(value).alias("value_sum"),
        F.sum(size).alias("size_sum"),
        F.sum("line_count").alias("of_customer"),
    )
    countries = customers.groupBy(F.col("customer_id").alias("sls_cust_id")).agg(
        F.min("country").alias("country")
    )
    exploded_mix = drop_null_keys(orders, ["sls_cust_id"]).select(
        "sls_cust_id", F.inline("mix")
    )
    category_counts = exploded_mix.groupBy("sls_cust_id", "kind_no").agg(
        F.sum("lines").alias("lines")
    )
    # The map size is bounded by the number of categories, regardless of the customer's order count.
    category_map = F.map_from_entries(
        F.collect_list(F.struct("kind_no", "lines"))
    ).alias("by_kind")
    baselines = baselines.join(
        category_counts.groupBy("sls_cust_id").agg(category_map), "sls_cust_id", "left"
    )
    baselines = pin(
        baselines.join(countries, "sls_cust_id", "left").fillna(UNKNOWN, ["country"]),
        "habits",
    )
    means = {
        f"market_{name}": F.sum(f"{name}_sum") / F.sum("orders")
        for name in ("value", "size")
    }
    country_means = pin(
        baselines.groupBy("country").agg(
            *[mean.alias(name) for name, mean in means.items()]
        ),
        "markets",
    )
    return lookup_join(
        baselines, country_means, "country", "country", list(means)
    ).drop("country")


def _compare_with_customers(orders: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `value_gap` and `size_gap`. Orders without a customer are compared with the global mean."""
    value, size = _value_and_size()
    mean_value, mean_size = orders.agg(F.avg(value), F.avg(size)).first()

    def compute_gap(observed: Column, name: str, global_mean: float | None) -> Column:
        prior = default_if_null(F.col(f"market_{name}"), global_mean)
        return observed - _leave_one_out_mean(
            F.col(f"{name}_sum"), F.col("orders"), observed, prior, _PRIOR_WEIGHT
        )

    return lookup_join(
        orders,
        baselines,
        "sls_cust_id",
        "sls_cust_id",
        baselines.drop("sls_cust_id").columns,
    ).withColumns(
        {
            "value_gap": compute_gap(value, "value", mean_value),
            "size_gap": compute_gap(size, "size", mean_size),
        }
    )


def _mix_surprise(total_lines: int) -> Column:
    """Return the mean negative log probability of an order's line categories, given the customer's other orders."""
    other_lines = F.col("of_customer") - F.col("line_count") + _PRIOR_WEIGHT

    def add_log_likelihood(acc: Column, entry: Column) -> Column:
        line_count = entry["lines"]
        global_share = entry["in_category"] / total_lines
        smoothed_count = (
            F.try_element_at("by_kind", entry["kind_no"])
            - line_count
            + _PRIOR_WEIGHT * global_share
        )
        return acc + line_count * F.log(
            F.coalesce(smoothed_count / other_lines, global_share)
        )

    return -F.aggregate("mix", F.lit(0.0), add_log_likelihood) / F.col("line_count")


def _rank_orders(orders: DataFrame) -> DataFrame:
    """Add the score, main reason and rank. Only distinct scores are sorted, rather than all orders."""
    score, reason = _mahalanobis_score(orders)
    scored = orders.withColumn("anomaly_score", score)
    score_counts = scored.groupBy("anomaly_score").agg(F.count("*").alias("tied"))
    ranks = running_totals(
        score_counts, [], [F.desc("anomaly_score")], {"so_far": F.col("tied")}
    )
    ranks = ranks.withColumn("anomaly_rank", F.col("so_far") - F.col("tied") + 1)
    ranked = lookup_join(
        scored,
        ranks,
        "anomaly_score",
        "anomaly_score",
        ["anomaly_rank"],
        spread_by=["order_number"],
    )
    return ranked.select(*scored.columns, reason.alias("main_reason"), "anomaly_rank")


def _mahalanobis_score(orders: DataFrame) -> tuple[Column, Column]:
    """Return the score and main reason columns. Only signal means and covariances are collected to the driver."""
    means = F.array(*[F.zeroifnull(F.avg(name)) for name in SIGNALS])
    covariances = F.array(
        *[F.zeroifnull(F.covar_pop(x, y)) for x in SIGNALS for y in SIGNALS]
    )
    means, covariances = orders.agg(means, covariances).first()
    # Regularize the diagonal so that a constant signal doesn't cause division by zero.
    covariance = np.reshape(covariances, (len(SIGNALS), -1)) + 1e-9 * np.eye(
        len(SIGNALS)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()

    centred = [F.col(name) - mean for name, mean in zip(SIGNALS, means)]
    whitened = [
        sum(signal * weight for signal, weight in zip(centred, row) if weight)
        for row in whitening
    ]
    deviations = [
        F.struct(
            (F.abs(signal) / stddev).alias("deviation"), F.lit(name).alias("signal")
        )
        for name, signal, stddev in zip(
            SIGNALS, centred, np.sqrt(np.diag(covariance)).tolist()
        )
    ]
    distance = F.sqrt(sum(F.pow(component, 2) for component in whitened))
    return F.round(distance, 6), F.greatest(*deviations)["signal"]
