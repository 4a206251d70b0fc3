"""Column expressions that parse and validate a raw record in the source systems' CSV dialect.

Fields are delimited by commas outside double quotes. Quotes are stripped; inside them, a doubled quote is an escaped
quote. An unquoted empty field is null and a quoted one is an empty string. Backslash is not an escape character.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Required format for each non-string type. Spark's cast alone would also accept "2020" as a date.
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "date": r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z",
}

# Fields that a regex alone can validate: integers too short to overflow, and dates other than February 29.
_NON_LEAP_MONTH_DAY_PATTERN = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_FAST_PATH_FIELD_PATTERNS = {
    "string": r'(?:"[^"]*+"|[^",]*+)',
    "int": "(?:-?[0-9]{1,9}+)?",
    "bigint": "(?:-?[0-9]{1,18}+)?",
    "date": f"(?:[1-9][0-9]{{3}}-(?:{_NON_LEAP_MONTH_DAY_PATTERN}))?",
}

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long fields.
_FIELD_AND_COMMA_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'
_QUOTED_SEGMENT_PATTERN = r'"([^"]*+)"(?=("?))'


def has_open_quote(text: Column) -> Column:
    """Return whether the text contains an odd number of double quotes."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1


def split_fields(text: Column) -> Column:
    """Split a record into an array of string fields. Quotes must be balanced."""

    def unquote(field: Column) -> Column:
        return F.when(
            field.contains('"'),
            F.regexp_replace(field, _QUOTED_SEGMENT_PATTERN, "$1$2"),
        ).when(field != "", field)

    quote_aware_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.transform(
        F.when(text.contains('"'), quote_aware_fields).otherwise(F.split(text, ",")),
        unquote,
    )


def parse_field(field: Column, type_name: str) -> Column:
    """Parse a field as a string, int, bigint or date, returning null if it is invalid."""
    if type_name == "string":
        return field
    if type_name not in _TYPE_PATTERNS:
        raise ValueError(f"CSV columns of type {type_name} are not supported")
    return F.when(field.rlike(_TYPE_PATTERNS[type_name]), field.try_cast(type_name))


def get_record_error(text: Column, schema: Mapping[str, str]) -> Column:
    """Validate a record against `schema` (column name to type), returning an error struct or null if it is valid.

    The struct has a `reason` (open_quote, field_count or bad_value) and, for bad_value, the first invalid
    `column_name`. A single fast-path regex accepts most records; only the rest are split and validated field by field.
    """

    def validate_fields(fields: Column) -> Column:
        error = F.when(F.size(fields) != len(schema), _error_struct("field_count"))
        for index, (name, dtype) in enumerate(schema.items()):
            if dtype != "string":
                field = F.get(fields, index)
                error = error.when(
                    field.isNotNull() & parse_field(field, dtype).isNull(),
                    _error_struct("bad_value", name),
                )
        return error

    # Binding the fields to a lambda argument splits the record once instead of once per field.
    field_error = F.transform(F.array(split_fields(text)), validate_fields)[0]
    fast_path_pattern = ",".join(
        _FAST_PATH_FIELD_PATTERNS[dtype] for dtype in schema.values()
    )
    return F.when(
        ~text.rlike(rf"\A{fast_path_pattern}\z"),
        F.when(has_open_quote(text), _error_struct("open_quote")).otherwise(
            field_error
        ),
    )


def _error_struct(reason: str, column_name: str | None = None) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"),
        F.lit(column_name).cast("string").alias("column_name"),
    )
