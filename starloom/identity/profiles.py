"""Unify the three customer sources into one schema and define the survivorship rules for merging their records."""

from __future__ import annotations

from unicodedata import normalize

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import UNKNOWN
from starloom.identity.duplicates import PLACEHOLDER_BIRTHDATE
from starloom.operators.joins import lookup_join
from starloom.operators.rows import drop_null_keys, select_rename, union_all
from starloom.operators.skew import find_hot_keys
from starloom.plans.silver import DEMOGRAPHICS_ID_PREFIX, standardize_customers
from starloom.sources.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS

# Per-source mapping of unified column names to source column names.
_COLUMN_MAPPINGS = {
    CUSTOMERS: {
        "customer_id": "cst_id",
        "source_number": "cst_key",
        "first_name": "cst_firstname",
        "last_name": "cst_lastname",
        "marital_status": "cst_marital_status",
        "gender": "cst_gndr",
        "saved_on": "cst_create_date",
    },
    DEMOGRAPHICS: {"source_number": "cid", "erp_gender": "gen", "birthdate": "bdate"},
    LOCATIONS: {"source_number": "cid", "country": "cntry"},
}
_NAME_FIELDS = ("first_name", "last_name")
_CRM_FIELDS = ("customer_number", *_NAME_FIELDS, "marital_status", "gender")
_ERP_FIELDS = ("erp_gender", "birthdate", "country")
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]"
# Non-ASCII Latin letters and their unaccented equivalents.
_ACCENTED = "".join(map(chr, range(0xC0, 0x250)))
_UNACCENTED = "".join(normalize("NFD", letter)[0] for letter in _ACCENTED)


def normalize_customer_number(number: Column) -> Column:
    """Uppercase a customer number and strip padding, dashes and ERP prefixes. Placeholders (`n/a`, `0`) become null."""
    cleaned = F.regexp_replace(F.upper(number), _NON_ALPHANUMERIC_PATTERN, "")
    return F.when(
        number.rlike("[1-9]"),
        F.regexp_replace(cleaned, f"^({DEMOGRAPHICS_ID_PREFIX})+", ""),
    )


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents (composed or decomposed) and non-alphanumerics. Return null if empty."""
    unaccented = F.translate(F.lower(name), _ACCENTED, _UNACCENTED)
    return F.nullif(
        F.regexp_replace(unaccented, _NON_ALPHANUMERIC_PATTERN, ""), F.lit("")
    )


def source_records(
    raw_customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Union the sources, adding `source` and a normalized `customer_number`. Placeholder values become null."""
    sources = {
        CUSTOMERS: standardize_customers(raw_customers),
        DEMOGRAPHICS: demographics,
        LOCATIONS: locations,
    }
    source_dfs = [
        select_rename(df, _COLUMN_MAPPINGS[name]).withColumn("source", F.lit(name))
        for name, df in sources.items()
    ]
    return (
        union_all(source_dfs, fill_missing=True)
        .withColumn(
            "customer_number", normalize_customer_number(F.col("source_number"))
        )
        .withColumn("birthdate", F.nullif("birthdate", F.lit(PLACEHOLDER_BIRTHDATE)))
        .withColumns(
            {
                name: F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
                for name in _NAME_FIELDS
            }
        )
        .replace(["", UNKNOWN], [None, None], [*_CRM_FIELDS, "erp_gender", "country"])
    )


def latest_crm_values() -> list[Column]:
    """Return aggregate expressions for the latest non-null value of each CRM field."""
    return [
        F.max(F.when(F.isnotnull(name), F.struct("saved_on", name)))[name].alias(name)
        for name in _CRM_FIELDS
    ]


def most_frequent_erp_values() -> list[Column]:
    """Return aggregate expressions for the mode of each ERP field, since ERP records have no date to order by."""
    return [F.mode(name, deterministic=True).alias(name) for name in _ERP_FIELDS]


def build_account_profiles(records: DataFrame) -> DataFrame:
    """Return one row per customer id with the attributes used for matching."""
    crm = (
        drop_null_keys(records, ["customer_id"])
        .groupBy("customer_id")
        .agg(*latest_crm_values())
    )
    erp = (
        records.filter(F.col("source") != CUSTOMERS)
        .groupBy("customer_number")
        .agg(*most_frequent_erp_values())
    )
    first_name, last_name = [normalize_name(F.col(name)) for name in _NAME_FIELDS]
    hot_keys = find_hot_keys(records, "customer_number")
    return lookup_join(
        crm, erp, "customer_number", "customer_number", _ERP_FIELDS, hot=hot_keys
    ).select(
        "customer_id",
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        F.concat(first_name, F.lit(" "), last_name).alias("name"),
        "birthdate",
        F.lower("country").alias("country"),
    )
