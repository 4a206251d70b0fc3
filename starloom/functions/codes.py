"""Map source system codes to business labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"

# Code-to-label mappings. Existing reports filter on these exact spellings, including the "Toruing" typo.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Toruing"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def lookup_value(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    map_col = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.try_element_at(map_col, key)


def map_codes(
    code: Column,
    labels: Mapping[str, str],
    *,
    fold_case: bool = True,
    default: str = UNKNOWN,
    passthrough: bool = False,
) -> Column:
    """Trim a code and map it to its label, case-insensitively if `fold_case` is set.

    Null, blank and unmapped codes return `default`. With `passthrough`, unmapped codes are returned trimmed instead.
    """
    trimmed = F.trim(code)
    if fold_case:
        label = lookup_value(
            F.upper(trimmed), {key.upper(): value for key, value in labels.items()}
        )
    else:
        label = lookup_value(trimmed, labels)
    fallbacks = [F.nullif(trimmed, F.lit(""))] if passthrough else []
    return F.coalesce(label, *fallbacks, F.lit(default))


def decode_marital_status(code: Column) -> Column:
    """Map a marital status code to Single, Married or n/a."""
    return map_codes(code, MARITAL_STATUSES)


def decode_gender_code(code: Column) -> Column:
    """Map a one-letter CRM gender code to its label. Full words are treated as unknown."""
    return map_codes(code, CRM_GENDERS)


def normalize_gender(text: Column) -> Column:
    """Normalize an ERP gender value, which may be a one-letter code or a full word."""
    return map_codes(text, ERP_GENDERS)


def decode_product_line(
    code: Column, labels: Mapping[str, str] = PRODUCT_LINES
) -> Column:
    """Map a product line code to its name."""
    return map_codes(code, labels)


def normalize_country(text: Column) -> Column:
    """Expand known uppercase country codes to names. Any other text is assumed to be a name already."""
    return map_codes(text, COUNTRIES, fold_case=False, passthrough=True)


def prefer_source(primary: Column, fallback: Column, unknown: str = UNKNOWN) -> Column:
    """Return `primary` unless it is null or `unknown`; otherwise return `fallback`, defaulting to `unknown`."""
    return F.coalesce(F.nullif(primary, F.lit(unknown)), fallback, F.lit(unknown))
