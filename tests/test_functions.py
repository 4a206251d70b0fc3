"""Tests for column transformations against expected results defined in plain Python."""

from datetime import date
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.functions import codes, dates, keys
from starloom.functions.measures import INT_MAX, INT_MIN
from starloom.plans.silver import validate_sales, silver_sales
from starloom.session import create_local_dataframe
from starloom.sources.feeds import SALES
from tests.support import as_multiset, day, extract, session_settings


def apply(spark, rule, data_type, values):
    """Apply a column rule and return a mapping from each input value to its result."""
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(df.select("value", rule(F.col("value"))).collect())


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            codes.decode_marital_status,
            {
                " s ": "Single",
                "M": "Married",
                "Single": "n/a",
                "\tS": "n/a",
                None: "n/a",
            },
        ),
        (
            codes.decode_gender_code,
            {"f": "Female", " M": "Male", "Male": "n/a", "": "n/a", None: "n/a"},
        ),
        (
            codes.normalize_gender,
            {
                "f": "Female",
                " mAle ": "Male",
                "FEMALE": "Female",
                "x": "n/a",
                None: "n/a",
            },
        ),
        (
            codes.decode_product_line,
            {
                "m": "Mountain",
                "R ": "Road",
                "S": "Other Sales",
                "t": "Toruing",
                "Z": "n/a",
            },
        ),
        (
            codes.normalize_country,
            {
                " DE ": "Germany",
                "de": "de",
                "US": "United States",
                "USA": "United States",
                " ": "n/a",
                None: "n/a",
            },
        ),
        (
            lambda code: codes.decode_product_line(code, {"t": "Touring"}),
            {"T": "Touring", "M": "n/a"},
        ),
        (
            lambda key: keys.strip_prefix(key, "NAS"),
            {"NASNAS7": "NAS7", "nas7": "nas7", " NAS7": " NAS7", "NAS": ""},
        ),
        (
            lambda key: keys.remove_separator(key, "-"),
            {"C-0-1": "C01", "C–1": "C–1", "-": "", None: None},
        ),
        (keys.loose_key, {" cu1 ": "CU1", "é": "é", "\ta": "\tA"}),
        (
            lambda key: F.array(*keys.split_composite_key(key)),
            {
                "AA-BB-P-1": ["AA_BB", "P-1"],
                "A-": ["A_", ""],
                "🚲BCDEFG": ["🚲BCDE", "G"],
                None: [None, None],
            },
        ),
    ],
)
def test_string_transformations(spark, rule, expected):
    assert apply(spark, rule, "string", expected) == expected


def test_int_to_date_handles_common_leap_and_boundary_years(spark):
    def parse_date(date_int):
        try:
            return (
                date(date_int // 10_000, date_int // 100 % 100, date_int % 100)
                if len(str(date_int)) == 8
                else None
            )
        except ValueError:
            return None

    years = (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10_000, -202)
    date_ints = [
        year * 10_000 + month * 100 + d
        for year, month, d in product(years, range(14), range(33))
    ]
    parsed = apply(
        spark, lambda column: dates.int_to_date(column, "null"), "int", date_ints
    )
    assert parsed == {date_int: parse_date(date_int) for date_int in date_ints}


def test_age_increments_on_birthday(spark):
    birthdate = F.lit(day("2000-02-29"))
    expected = {
        day("2023-02-28"): 22,
        day("2023-03-01"): 23,
        day("2024-02-29"): 24,
        day("2000-01-01"): -1,
        None: None,
    }
    assert (
        apply(spark, lambda as_of: dates.age_on(as_of, birthdate), "date", expected)
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sales_repair_and_overflow_for_all_boundary_value_combinations(spark, ansi):
    boundary_values = [None, 0, 1, -1, 2, -3, 7, 2**30, INT_MAX, INT_MIN]
    expected_valid, expected_rejected = [], []
    for amount, quantity, price in product(boundary_values, repeat=3):
        computed_amount = None if None in (quantity, price) else quantity * abs(price)
        needs_price_repair = price is None or price <= 0
        intermediates = [
            abs(price or 0),
            computed_amount or 0,
            abs(amount or 0) if needs_price_repair else 0,
        ]
        if not all(INT_MIN <= value <= INT_MAX for value in intermediates):
            expected_rejected.append((amount, quantity, price, "overflow"))
            continue
        is_amount_valid = (
            amount is not None and amount > 0 and computed_amount in (None, amount)
        )
        unit_price = (
            int(abs(amount) / quantity) if amount is not None and quantity else None
        )
        expected_valid.append(
            (
                amount if is_amount_valid else computed_amount,
                quantity,
                unit_price if needs_price_repair else price,
            )
        )

    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = extract(
            spark,
            SALES,
            [
                ("SO", "P", 1, 0, 0, 0, *measures)
                for measures in product(boundary_values, repeat=3)
            ],
        )
        valid_df, rejected_df = validate_sales(raw_df)
        assert as_multiset(row[6:] for row in valid_df.collect()) == as_multiset(
            expected_valid
        )
        assert as_multiset(row[6:] for row in rejected_df.collect()) == as_multiset(
            expected_rejected
        )
        assert as_multiset(
            silver_sales(raw_df.exceptAll(rejected_df.drop("reason")))
        ) == as_multiset(valid_df)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("line", "reason", "message"),
    [
        ((20230231, 99999999, 0, 1, 1, 1), "order_date", "20230231 is not a"),
        ((0, -2025061, 0, 1, 1, 1), "ship_date", "-2025061 is not a"),
        ((0, 0, 20241301, 1, 1, 1), "due_date", "20241301 is not a"),
        ((0, 0, 0, 1, 2, INT_MAX), "overflow", "overflow 32 bits"),
        ((0, 0, 0, 1, None, INT_MIN), "overflow", "overflow 32 bits"),
    ],
)
def test_validation_rejects_rows_that_fail_strict_load(
    spark, ansi, line, reason, message
):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = extract(spark, SALES, [("SO", "P", 1, *line)])
        with pytest.raises(PySparkException, match=message):
            silver_sales(raw_df).collect()
        assert validate_sales(raw_df)[1].first().reason == reason
