"""Test that the models beat simple baselines on held-out data, avoid leakage past the cutoff, and handle edge cases."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.clock import TODAY
from starloom.models import queries
from starloom.models.anomalies import sales_anomaly_scores
from starloom.models.categories import predict_product_category
from starloom.models.evaluation import (
    evaluate_categories,
    evaluate_forecast,
    evaluate_recommendations,
    evaluate_scores,
)
from starloom.models.forecast import demand_forecast
from starloom.models.propensity import late_shipment_scores, repeat_purchase_scores
from starloom.models.recommendations import (
    product_recommendations,
    recommend_best_sellers,
)
from starloom.models.segments import customer_segments
from starloom.plans.extracts import build_silver_sales, build_star_schema
from starloom.plans.silver import silver_sales
from starloom.plans.star import StoredStar
from starloom.session import create_local_dataframe
from starloom.sources.feeds import SALES
from tests.support import as_multiset, day, extract, run_sql

MID_2024 = day("2024-07-01")


def area_under_curve(scored, label_col):
    pdf = scored.toPandas()
    positives = pdf[label_col].sum()
    rank_sum = pdf.score.rank()[pdf[label_col]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(pdf) - positives)
    )


def with_transformed_fact(star, transform):
    return StoredStar(star.dim_customers, star.dim_products, transform(star.fact_sales))


def test_segments_have_low_inertia_and_converge(spark, sample_dir):
    pdf = queries.customer_segments(spark, sample_dir).toPandas()
    expected_rfm = run_sql(
        sample_dir,
        "SELECT customer_id, recency_days, order_count, revenue FROM $rfm_scores",
    )
    assert as_multiset(
        pdf.drop(columns="segment_no").itertuples(index=False)
    ) == as_multiset(expected_rfm)
    features = np.log1p(
        pdf[["recency_days", "order_count", "revenue"]].clip(lower=0).to_numpy()
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[pdf.segment_no == segment_no].mean(0) for segment_no in range(1, 6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert distances[pdf.index, pdf.segment_no - 1].sum() <= 0.4 * (features**2).sum()
    assert (distances.argmin(1) + 1 == pdf.segment_no).mean() >= 0.95


@pytest.mark.parametrize("prices", [[], [1], [1, 1, 2], [1] * 300 + [2, 3, 4, 10**9]])
def test_segments_handle_few_distinct_feature_vectors(spark, prices):
    raw = extract(
        spark,
        SALES,
        [
            ("SO", "P", n, 20250101, 0, 0, price, 1, price)
            for n, price in enumerate(prices)
        ],
    )
    assignments = {
        (row.revenue, row.segment_no)
        for row in customer_segments(silver_sales(raw), TODAY).collect()
    }
    assert (
        len(assignments)
        == len({segment_no for _, segment_no in assignments})
        == len(set(prices))
    )


def test_repeat_purchase_scores(spark, sample_dir):
    scored = queries.repeat_purchase_scores(spark, sample_dir)
    labels_sql = """
        SELECT sls_cust_id, bool_or(sls_order_dt BETWEEN '2024-12-01' AND '2025-05-29') FROM $silver_sales
        WHERE sls_cust_id NOTNULL GROUP BY 1 HAVING min(sls_order_dt) < '2024-12-01'
    """
    assert as_multiset(scored.drop("score")) == as_multiset(
        run_sql(sample_dir, labels_sql)
    )
    assert area_under_curve(scored, "bought_again") >= 0.75
    pdf = scored.toPandas()
    assert ((pdf.score - pdf.bought_again) ** 2).mean() < pdf.bought_again.var(ddof=0)

    leakage_free = repeat_purchase_scores(
        build_silver_sales(spark, sample_dir).where("sls_order_dt < '2024-12-01'"),
        day("2024-12-01"),
    )
    assert dict(leakage_free.drop("bought_again").collect()) == pytest.approx(
        dict(scored.drop("bought_again").collect())
    )


def test_late_shipment_scores(spark, sample_dir):
    scored = queries.late_shipment_scores(spark, sample_dir)
    labels_sql = """
        SELECT order_number, min(order_date), bool_or(ship_date > due_date) FROM $fact_sales
        WHERE COLUMNS('order_number|_date') NOTNULL GROUP BY 1 HAVING min(order_date) >= '2024-07-01'
    """
    assert as_multiset(scored.drop("score")) == as_multiset(
        run_sql(sample_dir, labels_sql)
    )
    assert area_under_curve(scored, "is_late") >= 0.78

    delayed_ship_date = F.when(
        F.col("order_date") >= MID_2024, F.date_add("ship_date", 99)
    ).otherwise(F.col("ship_date"))
    star = with_transformed_fact(
        build_star_schema(spark, sample_dir),
        lambda fact: fact.withColumn("ship_date", delayed_ship_date),
    )
    rescored = late_shipment_scores(star, MID_2024).select("order_number", "score")
    assert dict(rescored.collect()) == pytest.approx(
        dict(scored.select(*rescored.columns).collect())
    )


@pytest.mark.parametrize(
    "query", [queries.repeat_purchase_scores, queries.late_shipment_scores]
)
@pytest.mark.parametrize("cutoff", ["2023-01-31", "2023-02-15", "2024-12-01"])
def test_scores_are_probabilities_with_little_or_no_training_data(
    spark, messy_dir, query, cutoff
):
    assert all(
        0 <= row.score <= 1 for row in query(spark, messy_dir, day(cutoff)).collect()
    )


def purchases(data_dir, comparison_op):
    sql = f"""
        SELECT sls_cust_id, list(DISTINCT sls_prd_key) FROM $silver_sales
        WHERE sls_cust_id NOTNULL AND sls_prd_key NOTNULL AND sls_order_dt {comparison_op} '2024-07-01' GROUP BY 1
    """
    return defaultdict(
        set, {customer: set(products) for customer, products in run_sql(data_dir, sql)}
    )


def validate_recommendations(recommendations, purchased):
    """Assert that recommendations are complete, ranked and exclude past purchases; return the products per customer."""
    rows = defaultdict(list)
    candidates = set().union(*purchased.values())
    for row in sorted(recommendations.collect()):
        rows[row.customer_id].append(row)
    recommended_products = {
        customer: {row.product_number for row in rows[customer]}
        for customer in purchased
    }
    assert set(rows) == set(purchased)
    for customer, products in recommended_products.items():
        eligible = candidates - purchased[customer]
        assert products <= eligible and len(products) == min(10, len(eligible))
        assert [row.list_rank for row in rows[customer]] == list(
            range(1, len(products) + 1)
        )
        scores = [row.score for row in rows[customer]]
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return recommended_products


def test_recommendations_beat_best_seller_baseline(spark, sample_dir):
    purchased = purchases(sample_dir, "<")
    holdout = purchases(sample_dir, ">=")
    recommendations = queries.product_recommendations(spark, sample_dir)
    recommended_products = validate_recommendations(recommendations, purchased)

    buyer_counts = as_multiset(
        (product,) for products in purchased.values() for product in products
    )
    best_sellers = [
        product
        for (product,) in sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
    ]
    baseline = {
        customer: set([p for p in best_sellers if p not in purchased[customer]][:10])
        for customer in purchased
    }
    hits, baseline_hits = [
        sum(len(products[c] & holdout[c]) for c in purchased)
        for products in (recommended_products, baseline)
    ]
    assert hits > 1.2 * baseline_hits

    sales = build_silver_sales(spark, sample_dir)
    baseline_df = recommend_best_sellers(sales, MID_2024)
    holdout_sales = sales.where(F.col("sls_order_dt") >= MID_2024)
    assert validate_recommendations(baseline_df, purchased) == baseline
    assert evaluate_recommendations(
        recommendations, baseline_df, holdout_sales
    ).first() == ("hits", hits, baseline_hits, True)

    leakage_free = product_recommendations(
        build_silver_sales(spark, sample_dir).where("sls_order_dt < '2024-07-01'"),
        MID_2024,
    )
    assert as_multiset(leakage_free) == as_multiset(recommendations)


def test_recommendations_for_customers_who_purchased_most_products(
    spark, messy_dir, cluster_like
):
    validate_recommendations(
        queries.product_recommendations(spark, messy_dir), purchases(messy_dir, "<")
    )


def test_forecast_beats_trailing_mean_baseline(spark, sample_dir):
    rows = queries.demand_forecast(spark, sample_dir).collect()
    weekly_sql = "SELECT category, date_trunc('week', order_date)::DATE, sum(quantity) FROM $wide_sales GROUP BY ALL"
    weekly_units = {
        (category, week): total
        for category, week, total in run_sql(sample_dir, weekly_sql)
        if category and week
    }
    baseline = defaultdict(float)
    for (category, week), total in weekly_units.items():
        baseline[category] += (
            total / 13 if day("2024-10-07") <= week < day("2025-01-06") else 0
        )

    assert len({row[:2] for row in rows}) == len(rows) == 13 * len(baseline)
    assert all(row.actual_units == weekly_units.get(row[:2], 0) for row in rows)
    error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    baseline_error = sum(abs(baseline[row.category] - row.actual_units) for row in rows)
    assert error < 0.8 * baseline_error
    metrics = evaluate_forecast(
        queries.demand_forecast(spark, sample_dir),
        build_star_schema(spark, sample_dir),
        day("2025-01-06"),
    )
    assert tuple(metrics.first()) == pytest.approx(
        ("absolute_error", error, baseline_error, True)
    )

    star = with_transformed_fact(
        build_star_schema(spark, sample_dir),
        lambda fact: fact.where("order_date < '2025-01-06'"),
    )
    leakage_free = demand_forecast(star, day("2025-01-06")).collect()
    assert {row[:2]: row[3] for row in leakage_free} == pytest.approx(
        {row[:2]: row[3] for row in rows}
    )


@pytest.mark.parametrize("cutoff", ["2023-02-06", "2025-01-06"])
def test_forecast_is_finite_with_short_or_sparse_history(spark, messy_dir, cutoff):
    forecasts = [
        row.forecast_units
        for row in queries.demand_forecast(spark, messy_dir, day(cutoff)).collect()
    ]
    assert forecasts and all(0 <= units < float("inf") for units in forecasts)


def test_categories_are_predicted_from_names(spark, sample_dir):
    predicted = queries.predict_product_category(spark, sample_dir)
    holdout_sql = """
        SELECT product_key, product_number, category FROM $dim_products
        WHERE category ISNULL OR start_date ISNULL OR start_date >= '2024-01-01'
    """
    assert as_multiset(predicted.drop("predicted_category")) == as_multiset(
        run_sql(sample_dir, holdout_sql)
    )
    rows = predicted.collect()
    assert all(row.predicted_category for row in rows)
    assert (
        np.mean(
            [row.category == row.predicted_category for row in rows if row.category]
        )
        >= 0.7
    )


@pytest.mark.parametrize(
    ("cutoff", "expected"), [("2020-01-01", {None}), ("2021-01-01", {" Camp"})]
)
def test_category_prediction_with_zero_or_one_training_example(spark, cutoff, expected):
    products = create_local_dataframe(
        spark,
        [
            (1, "P", "", " Camp", day("2020-06-01")),
            (2, "Q", None, None, None),
            (3, "R", "🚲", "Ride", None),
        ],
        "product_key bigint, product_number string, product_name string, category string, start_date date",
    )
    assert {
        row.predicted_category
        for row in predict_product_category(products, day(cutoff)).collect()
    } == expected


def test_auc_and_mse_match_brute_force(spark, cluster_like):
    positives = [0.0, 0.5, 0.5, 0.9, 1.0]
    negatives = [0.0, 0.1, 0.5, 0.6]
    scored = create_local_dataframe(
        spark,
        [(s, True) for s in positives] + [(s, False) for s in negatives],
        "score double, hit boolean",
    )
    auc = np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives]
    )
    mse = np.mean([(1 - pos) ** 2 for pos in positives] + [neg**2 for neg in negatives])
    assert [tuple(row) for row in evaluate_scores(scored, "hit").collect()] == [
        pytest.approx(("area_under_curve", auc, 0.5, True)),
        pytest.approx(("mean_squared_error", mse, 5 / 9 * 4 / 9, True)),
    ]
    assert evaluate_scores(scored.where("hit"), "hit").first().value is None
    assert {
        row.beats_baseline for row in evaluate_scores(scored.limit(0), "hit").collect()
    } == {None}


def test_category_evaluation_ignores_unlabeled_rows(spark):
    rows = [("A", "A"), ("A", "a"), ("A", None), ("", ""), (None, "A")]
    predicted = create_local_dataframe(
        spark, rows, "category string, predicted_category string"
    )
    assert evaluate_categories(predicted).first() == ("accuracy", 0.5, 0.75, False)


def test_every_model_beats_its_baseline_on_the_scorecard(spark, sample_dir):
    rows = queries.model_scorecard(spark, sample_dir).collect()
    assert len({row.model for row in rows}) == 5 and all(
        row.beats_baseline for row in rows
    )


def test_injected_anomalies_rank_first_with_expected_reason(spark, sample_dir):
    ((product, price),) = run_sql(
        sample_dir,
        "SELECT sls_prd_key, mode(sls_price) FROM $silver_sales GROUP BY 1 ORDER BY count(*) DESC LIMIT 1",
    )
    # Inject two synthetic orders: one at 100x the most common price, one for 50,000 units.
    injected = [
        ("DEAR", product, None, 20250101, 0, 0, None, 1, 100 * price),
        ("BULK", product, None, 20250101, 0, 0, None, 50_000, price),
    ]
    star = build_star_schema(spark, sample_dir)
    sales = build_silver_sales(spark, sample_dir).union(
        silver_sales(extract(spark, SALES, injected))
    )
    ranked = sales_anomaly_scores(
        sales, star.product_attributes(), star.customer_attributes()
    )
    top = ranked.where("anomaly_rank <= 2").select("order_number", "main_reason")
    assert as_multiset(top) == as_multiset(
        [("DEAR", "price_gap"), ("BULK", "quantity_gap")]
    )


def test_mix_surprise_distinguishes_rare_categories(spark):
    # Category n is ordered 2n + 1 times, each time by a different customer.
    orders = [(n, i) for n in range(20) for i in range(2 * n + 1)]
    rows = [
        (f"{n}-{i}", f"P{n}", 100 * n + i, 20250101, 0, 0, 1, 1, 1) for n, i in orders
    ]
    products = create_local_dataframe(
        spark,
        [(f"P{n}", f"C{n}") for n in range(20)],
        "product_number string, category string",
    )
    customers = create_local_dataframe(spark, [], "customer_id long, country string")
    ranked = sales_anomaly_scores(
        silver_sales(extract(spark, SALES, rows)), products, customers
    )
    expected = {f"{n}-{i}": -np.log((2 * n + 1) / len(orders)) for n, i in orders}
    assert dict(
        ranked.select("order_number", "mix_surprise").collect()
    ) == pytest.approx(expected)


def test_late_shipment_scores_distinguish_long_promised_lead_times(spark):
    fact = spark.range(400).selectExpr(
        "string(id) order_number",
        "1L product_key",
        "1L customer_key",
        "if(id < 398, DATE '2023-07-01', DATE '2024-07-01') order_date",
        "order_date + 50 ship_date",
        "order_date + if(id % 2 = 0, 40, 60) due_date",
        "1 sales_amount",
        "1 quantity",
        "1 price",
    )
    dimensions = spark.sql("SELECT 1L customer_key, 'A' country"), spark.sql(
        "SELECT 1L product_key, 'A' category"
    )
    scores = dict(
        late_shipment_scores(StoredStar(*dimensions, fact), MID_2024)
        .select("is_late", "score")
        .collect()
    )
    assert scores[False] < 0.1 and scores[True] > 0.9


def test_every_order_gets_one_finite_anomaly_score(spark, messy_dir, cluster_like):
    ranked = queries.sales_anomaly_scores(spark, messy_dir)
    columns = ["order_number", "customer_id", "order_date", "line_count", "revenue"]
    assert as_multiset(ranked.select(*columns)) == as_multiset(
        run_sql(messy_dir, f"SELECT {', '.join(columns)} FROM $order_summary")
    )
    rows = ranked.collect()
    assert np.isfinite([row.anomaly_score for row in rows]).all()
    assert all(
        row.anomaly_rank
        == 1 + sum(other.anomaly_score > row.anomaly_score for other in rows)
        for row in rows
    )
