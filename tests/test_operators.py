"""Test the distributed operators against brute-force results, using inputs with many partitions and hot keys."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.calendar import daily_levels
from starloom.operators.components import connected_components
from starloom.operators.cooccurrence import Baskets, frequent_sets
from starloom.operators.history import (
    drop_one_per_key,
    close_validity_ranges,
    latest_per_key,
)
from starloom.operators.joins import as_of_join, lookup_join
from starloom.operators.numbering import (
    assign_surrogate_key,
    rank_from_top,
    running_totals,
)
from starloom.operators.profiling import fingerprint, profile_columns
from starloom.operators.quantiles import lower_median, quantile_scores
from starloom.operators.similarity import pairs_within_one_edit
from starloom.operators.skew import find_hot_keys, is_broadcastable
from starloom.session import create_local_dataframe
from tests.event_log import EventLog
from tests.support import as_multiset, day, session_settings

pytestmark = pytest.mark.usefixtures("cluster_like")

DAYS = [day("2024-02-27") + timedelta(days) for days in (0, 1, 2, 3, 9, 40)]


def nulls_last_key(*values):
    return [(value is None, value) for value in values]


@pytest.fixture
def events():
    """Return (key, day, value) rows. About half share one hot key, and many are exact duplicates."""
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, "", "a", "b", "é", "🚲"]
    return [
        (
            rng.choice(keys),
            rng.choice([*DAYS, None]),
            rng.choice([None, -1, 0, 0, 0, 5]),
        )
        for _ in range(400)
    ]


@pytest.fixture
def table(spark, events):
    return create_local_dataframe(
        spark, events, "key string, day date, value int"
    ).repartition(7)


def test_latest_per_key_prefers_null_dates_and_breaks_ties_by_value(table, events):
    expected = {}
    by_value = sorted(events, key=lambda row: nulls_last_key(row[2]))
    for row in sorted(by_value, key=lambda row: nulls_last_key(row[1]), reverse=True):
        expected.setdefault(row[0], row)
    assert as_multiset(latest_per_key(table, ["key"], "day")) == as_multiset(
        expected.values()
    )


def test_drop_one_per_key_returns_remaining_duplicates(table, events):
    assert as_multiset(drop_one_per_key(table, table.columns)) == as_multiset(
        events
    ) - as_multiset(set(events))


def test_validity_ranges_match_window_function(table):
    next_start = F.lead("day").over(
        Window.partitionBy("key").orderBy(
            F.asc_nulls_last("day"), F.asc_nulls_last("value")
        )
    )
    assert as_multiset(
        close_validity_ranges(table, ["key"], "day", "end")
    ) == as_multiset(table.withColumn("end", next_start - 1))


def test_surrogate_keys_are_gapless_and_follow_sort_order(table, events):
    expected = [
        (key, *row)
        for key, row in enumerate(
            sorted(events, key=lambda row: nulls_last_key(*row)), start=2**40
        )
    ]
    assert as_multiset(
        assign_surrogate_key(table, table.columns, "id", first=2**40)
    ) == as_multiset(expected)


def test_surrogate_keys_for_duplicate_rows_are_assigned_across_tasks(spark):
    keyed = assign_surrogate_key(
        spark.range(0, 800, 1, 8).select(F.lit("copy").alias("text")), ["text"], "id"
    )
    assert sorted(row.id for row in keyed.collect()) == list(range(1, 801))
    assert len(keyed.inputFiles()) > 4


@pytest.mark.parametrize("keys", [[], ["key"], ["key", "day"]])
def test_running_totals_match_window_function(spark, events, keys):
    df = create_local_dataframe(
        spark,
        [(*row, n) for n, row in enumerate(events)],
        "key string, day date, value int, n int",
    )
    window = Window.partitionBy(*keys).orderBy(F.desc("n"))
    expected = df.select(
        "*", F.zeroifnull(F.sum("value").over(window)), F.lag("day").over(window)
    )
    assert as_multiset(
        running_totals(
            df, keys, [F.desc("n")], {"sum": F.col("value")}, {"before": "day"}
        )
    ) == as_multiset(expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rank_handles_ties_across_partitions(table, keys):
    expected = table.withColumn(
        "rank", F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("value")))
    )
    assert as_multiset(rank_from_top(table, keys, "value", "rank")) == as_multiset(
        expected
    )


def test_numbering_operators_handle_empty_input(table):
    empty = table.limit(0)
    assert assign_surrogate_key(empty, ["key"], "id").collect() == []
    assert running_totals(empty, [], ["key"], {"sum": F.col("value")}).collect() == []
    assert rank_from_top(empty, [], "value", "rank").collect() == []


@pytest.mark.parametrize(
    "hot",
    [
        {"key": ["hot", "b", "absent"]},
        {"key": [None]},
        {"id": ["hot", None]},
        {"id": ["hot", "b"]},
        {"key": ["a"], "id": ["a", "hot"]},
    ],
)
def test_salted_lookup_join_matches_left_join(spark, table, hot):
    lookup = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "id string, label int",
    )
    expected = as_multiset(
        table.join(lookup, table.key == lookup.id, "left").drop("id")
    )
    assert (
        as_multiset(lookup_join(table, lookup, "key", "id", ["label"], hot=hot))
        == expected
    )
    with pytest.raises(ValueError, match="'hot' occurs 2 times"):
        lookup_join(table, lookup, "key", "id", ["label"], require_unique=True)


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_key_is_detected_and_salted_across_tasks(spark, hot_side):
    skewed = spark.range(0, 90_000, 1, 16).select(
        F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id")).alias("key")
    )
    hot_keys = find_hot_keys(skewed, "key")
    unique = spark.range(-1, 90_000)
    assert hot_keys == {"key": {-1: 60_000}}
    join_args = (
        (skewed, unique, "key", "id")
        if hot_side == "left"
        else (unique, skewed, "id", "key")
    )
    hot_rows = lookup_join(*join_args, [], hot=hot_keys).toDF("key").filter("key = -1")
    rows_per_task = hot_rows.groupBy(F.spark_partition_id()).count().collect()
    assert (
        sum(count for _, count in rows_per_task) == 60_000
        and max(count for _, count in rows_per_task) < 30_000
    )


def test_hot_key_in_single_input_partition_is_salted_across_tasks(spark):
    skewed = spark.range(0, 30_000, 1, 1).selectExpr(
        "id AS value", "if(id % 3 = 0, id, 0) AS key"
    )
    hot_rows = lookup_join(skewed, spark.range(30_000), "key", "id", []).filter(
        "key = 0"
    )
    rows_per_task = [
        count for _, count in hot_rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 4


def test_hot_lookup_key_replication_is_independent_of_partition_count(spark):
    left = spark.range(10_000).selectExpr("if(id < 100, 0, id) AS key")
    right = spark.range(10_000).selectExpr("if(id < 100, 0, id) AS id")
    shuffled_row_counts = []
    for num_partitions in ("8", "200"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            joined, log = lookup_join(
                left, right, "key", "id", [], hot={"id": [0]}
            ), EventLog(spark)
            joined.write.format("noop").mode("append").save()
            shuffled_row_counts.append(sum(map(sum, log.shuffled_rows())))
    assert shuffled_row_counts[0] == shuffled_row_counts[1] < 22_000


def test_find_hot_keys_falls_back_to_exact_count_for_small_samples(spark, monkeypatch):
    monkeypatch.setattr("starloom.operators.skew._EXACT_PROBE_BYTES", 0)
    assert find_hot_keys(
        spark.range(60).selectExpr("if(id % 3 = 0, -1, id) AS key"), "key"
    ) == {"key": {-1: 20}}


def test_is_broadcastable_requires_known_size_within_threshold(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "100% small"))
    parquet_df = spark.read.parquet(str(tmp_path / "100% small"))
    unknown_size_df = spark.createDataFrame([(1,)], "id long")
    for threshold, expected in [("10MB", True), ("100", False), ("-1", False)]:
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert (
                is_broadcastable(parquet_df)
                == is_broadcastable(parquet_df.join(parquet_df, "id"))
                == expected
            )
            assert not is_broadcastable(
                parquet_df.union(unknown_size_df)
            ) and not is_broadcastable(parquet_df.union(spark.range(10**9)))


def test_as_of_join(spark, table, events):
    versions = [
        ("hot", DAYS[1], 1),
        ("hot", DAYS[3], None),
        ("hot", DAYS[5], 3),
        ("a", None, 4),
        (None, DAYS[0], 5),
    ]

    def get_effective_cost(key, as_of):
        costs = [
            cost
            for version_key, start, cost in versions
            if key and version_key == key and as_of and start and start <= as_of
        ]
        return costs[-1] if costs else None

    history = create_local_dataframe(spark, versions, "id string, start date, cost int")
    joined = as_of_join(table, history, ("key", "day"), ("id", "start"), ["cost"])
    assert as_multiset(joined) == as_multiset(
        (key, as_of, value, get_effective_cost(key, as_of))
        for key, as_of, value in events
    )


def test_lower_median_across_bucket_boundaries(spark):
    rng = random.Random(5)
    choices = [-(2**31), -65_537, -1, 0, 1, 65_535, 65_536, 65_537, 2**31 - 1]
    groups = {key: rng.choices(choices, k=1 + key % 9) for key in range(60)}
    df = create_local_dataframe(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key int, value int",
    )
    assert as_multiset(lower_median(df, "key", "value", "median")) == as_multiset(
        (key, median_low(groups[key])) for key in groups
    )


def test_quantile_scores_give_equal_values_equal_scores(spark):
    values = [0] * 11 + list(range(-3, 9))
    scored = quantile_scores(
        create_local_dataframe(spark, [(value,) for value in values], "v int"),
        {"score": F.col("v")},
        5,
    )
    assert as_multiset(scored) == as_multiset(
        (value, 1 + 5 * sorted(values).index(value) // len(values)) for value in values
    )


def test_daily_levels(spark):
    intervals = [
        (DAYS[0], DAYS[2], 1),
        (DAYS[1], None, 10),
        (DAYS[2], DAYS[0], 100),
        (DAYS[4], DAYS[5], 1_000),
    ]
    df = create_local_dataframe(spark, intervals, "start date, end date, weight int")
    levels = daily_levels(
        df, F.col("start"), level=(F.col("start"), F.col("end"), F.col("weight"))
    )
    assert as_multiset(levels) == as_multiset(
        (DAYS[0] + timedelta(n), level)
        for n, level in enumerate([1, 11, *[10] * 7, 1_010])
    )


def test_connected_components_of_chains_hubs_and_cycles(spark):
    rng = random.Random(7)
    chain = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 900)],
        (40, 41),
        (41, 42),
        (42, 40),
        (41, 40),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)] + [
        (50, 50)
    ]

    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    roots = connected_components(
        create_local_dataframe(spark, [*edges, (51, None)], "a bigint, b bigint")
    )
    assert as_multiset(roots) == as_multiset(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, right_char in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left_char != right_char)
            )
    return row[-1]


def test_pairs_within_one_edit_match_brute_force(spark):
    rng = random.Random(11)
    rows = [
        (rng.choice([1, 1, 2]), "".join(rng.choices("aé🚲", k=rng.randrange(7))), n)
        for n in range(200)
    ]
    expected = [
        (a[0], a[2], b[2], edit_distance(a[1], b[1]))
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and edit_distance(a[1], b[1]) <= 1
    ]
    actual = pairs_within_one_edit(
        create_local_dataframe(spark, rows, "block int, text string, id int"),
        lane_size=3,
    )
    assert as_multiset(actual) == as_multiset(expected)


def test_long_strings_are_compared_without_truncation(spark):
    prefix = "x" * 200_000
    rows = [
        (1, text, n)
        for n, text in enumerate([prefix, prefix + "x", prefix + "y", prefix + "yz"])
    ]
    actual = pairs_within_one_edit(
        create_local_dataframe(spark, rows, "block int, text string, id int")
    )
    assert as_multiset(actual.select("id_a", "id_b")) == as_multiset(
        [(0, 1), (0, 2), (1, 2), (2, 3)]
    )


@pytest.mark.parametrize(
    ("min_baskets", "chunk_size"), [(3, 100), (3, 4), (1, 4), (5, 1)]
)
def test_frequent_pairs_match_brute_force(spark, min_baskets, chunk_size):
    rng = random.Random(13)
    baskets = [
        rng.sample(range(30), size)
        for size in [30, 30, 22, 9, 9, 9, 5, *[1, 2, 3, 4] * 10]
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    basket_items = create_local_dataframe(spark, rows, "basket int, item int")
    actual = Baskets(
        basket_items.union(basket_items.filter("basket % 3 = 0")), chunk_size
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert as_multiset(actual.frequent_pairs(min_baskets)) == as_multiset(expected)
    assert (actual.count, dict(actual.support.collect())) == (
        len(baskets),
        Counter(sum(baskets, [])),
    )


@pytest.mark.parametrize("min_baskets", [1, 6, 100])
def test_frequent_itemsets_match_brute_force(spark, min_baskets):
    rng = random.Random(17)
    baskets = [
        tuple(sorted(rng.sample(["", " ", "a", "B", "é", "🚲"], rng.randrange(1, 6))))
        for _ in range(40)
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 6)
        for subset in combinations(basket, size)
    )
    basket_counts = create_local_dataframe(
        spark, Counter(baskets).items(), "items array<string>, baskets bigint"
    )
    actual = [
        (tuple(items), count)
        for items, count in frequent_sets(basket_counts, min_baskets).collect()
    ]
    assert as_multiset(actual) == as_multiset(
        entry for entry in counts.items() if entry[1] >= min_baskets
    )


def test_frequent_pairs_avoid_self_join_of_large_basket(spark):
    items = spark.range(200_000).withColumnRenamed("id", "item")
    pair_id = F.floor(F.col("item") / 2)
    basket_items = items.withColumn(
        "basket", F.explode(F.array(F.lit(-1), pair_id * 2, pair_id * 2 + 1))
    )
    assert as_multiset(
        Baskets(basket_items).frequent_pairs(3).groupBy("baskets").count()
    ) == as_multiset([(3, 100_000)])


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def fingerprint_rows(*rows):
        return fingerprint(create_local_dataframe(spark, rows, "a int, b int"))

    assert fingerprint_rows((1, 2), (3, None)) == fingerprint_rows((3, None), (1, 2))
    assert (
        len(
            {
                fingerprint_rows(),
                fingerprint_rows((3, None)),
                fingerprint_rows((None, 3)),
                fingerprint_rows((3, None), (3, None)),
            }
        )
        == 4
    )


def test_profile_columns_handles_empty_input(spark):
    profile = profile_columns({"empty": create_local_dataframe(spark, [], "a int")})
    assert as_multiset(profile) == as_multiset(
        [("empty", "a", 0, 0, 0, 0, 0, 0, None, None, None, 0)]
    )
