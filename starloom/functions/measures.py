"""Repair and aggregate amounts, quantities and prices.

Measures are stored as 32-bit integers. Repairs use 64-bit arithmetic and leave overflow detection to `overflows`,
so they behave the same with and without Spark's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def default_if_null(value: Column, default: object) -> Column:
    """Replace null with `default`."""
    return F.coalesce(value, F.lit(default))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def expected_line_amount(quantity: Column, price: Column) -> Column:
    """Compute `quantity * abs(price)`. The price's sign is meaningless; returns have a negative quantity."""
    return quantity * F.abs(price.cast("bigint"))


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Recompute the line amount from quantity and price, falling back to the source amount if it is positive."""
    return F.coalesce(expected_line_amount(quantity, price), F.when(amount > 0, amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the source price if it is positive, otherwise `abs(amount) / quantity` truncated to an integer."""
    derived_price = integer_divide(F.abs(amount.cast("bigint")), F.nullifzero(quantity))
    return F.coalesce(F.when(price > 0, price), derived_price)


def overflows(amount: Column, quantity: Column, price: Column) -> Column:
    """Return true if any step of the amount or price repair overflows a 32-bit integer, otherwise false or null."""
    price_is_derived = default_if_null(price, 0) <= 0
    amount_overflows = ~expected_line_amount(quantity, price).between(INT_MIN, INT_MAX)
    return (
        (price == INT_MIN) | amount_overflows | (price_is_derived & (amount == INT_MIN))
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return default_if_null(F.sum(value), 0)
