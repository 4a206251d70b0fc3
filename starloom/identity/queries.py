"""Identity resolution jobs that run on a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.clock import TODAY
from starloom.identity import duplicates
from starloom.identity.linkage import Linkage
from starloom.plans.extracts import build_silver_tables
from starloom.sources.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, read_extracts


def duplicate_customer_candidates(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return pairs of customers with the same birth date and nearly identical names."""
    silver = build_silver_tables(spark, data_dir, today)
    return duplicates.duplicate_customer_candidates(
        silver[CUSTOMERS], silver[DEMOGRAPHICS]
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids into connected components linked by shared customer numbers."""
    return duplicates.customer_identity_groups(
        read_extracts(spark, data_dir)[CUSTOMERS]
    )


def link_customer_records(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return a crosswalk from every id and number in the three customer sources to its master record."""
    return _build_linkage(spark, data_dir, today).crosswalk()


def customer_match_rules(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each match rule's estimated precision and whether the linkage accepts the rule."""
    return _build_linkage(spark, data_dir, today).rules()


def _build_linkage(spark: SparkSession, data_dir: str, today: date) -> Linkage:
    silver = build_silver_tables(spark, data_dir, today)
    return Linkage(
        read_extracts(spark, data_dir)[CUSTOMERS],
        silver[DEMOGRAPHICS],
        silver[LOCATIONS],
    )
