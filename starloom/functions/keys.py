"""Normalize join keys across source systems."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_composite_key(
    key: Column, prefix_len: int = 5, suffix_start: int = 7
) -> tuple[Column, Column]:
    """Split a CRM product key by position into its category id (in ERP format) and product number.

    `CM-TE-R001` returns `CM_TE` and `R001`. The product number is empty if the key ends before `suffix_start`.
    """
    return F.replace(F.substring(key, 1, prefix_len), F.lit("-"), F.lit("_")), F.substr(
        key, F.lit(suffix_start)
    )


def strip_prefix(key: Column, prefix: str) -> Column:
    """Remove one leading occurrence of `prefix`, if present. The match is case-sensitive."""
    return F.when(
        key.startswith(prefix), F.substr(key, F.lit(len(prefix) + 1))
    ).otherwise(key)


def remove_separator(key: Column, separator: str) -> Column:
    """Remove every occurrence of `separator`."""
    return F.replace(key, F.lit(separator), F.lit(""))


def loose_key(key: Column) -> Column:
    """Trim a key and uppercase its ASCII letters so that inconsistently entered keys match."""
    return F.translate(F.trim(key), ascii_lowercase, ascii_uppercase)
