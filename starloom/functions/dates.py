"""Parse and validate source system dates."""

from __future__ import annotations

from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.measures import integer_divide


def int_to_date(
    number: Column, on_invalid: Literal["error", "null"] = "error"
) -> Column:
    """Convert a yyyymmdd integer to a date.

    The sources encode a missing date as null, 0 or any other number that is not eight characters long; all return null.
    Invalid eight-character values, such as 20250231, fail the query unless `on_invalid` is "null".
    """
    if on_invalid not in ("error", "null"):
        raise ValueError(f"on_invalid must be 'error' or 'null', not {on_invalid!r}")
    parsed_date = F.when(_has_eight_digits(number), _parse_yyyymmdd(number))
    if on_invalid == "null":
        return parsed_date
    parse_error = F.raise_error(
        F.format_string("%s is not a yyyymmdd calendar day", number)
    )
    return F.coalesce(parsed_date, F.when(has_eight_characters(number), parse_error))


def has_eight_characters(number: Column) -> Column:
    """Return whether an integer is eight characters long, including any minus sign."""
    return _has_eight_digits(number) | number.between(-9_999_999, -1_000_000)


def null_future_dates(day: Column, as_of: date) -> Column:
    """Replace dates on or after `as_of` with null."""
    return F.when(day < F.lit(as_of), day)


def age_on(day: Column, birthdate: Column) -> Column:
    """Return the age in whole years on `day`. A February 29 birthday falls on March 1 in non-leap years."""
    is_before_birthday = _month_and_day(day) < _month_and_day(birthdate)
    return F.year(day) - F.year(birthdate) - is_before_birthday.cast("int")


def _month_and_day(day: Column) -> Column:
    return F.month(day) * 100 + F.dayofmonth(day)


def _has_eight_digits(number: Column) -> Column:
    return number.between(10_000_000, 99_999_999)


def _parse_yyyymmdd(number: Column) -> Column:
    # Spark has no try_ variant of make_date. Casting from a timestamp is still twice as fast as parsing a string.
    year = integer_divide(number, F.lit(10_000))
    month = integer_divide(number, F.lit(100)) % 100
    day = number % 100
    midnight = [F.lit(0)] * 3
    return F.try_make_timestamp_ntz(year, month, day, *midnight).cast("date")
