"""Audits of the join keys between the silver tables.

The two sides of a lookup are unioned and counted per key instead of joined, so partial aggregation reduces a
hot key to a single row before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import loose_key
from starloom.operators.history import current_rows
from starloom.operators.rows import union_all
from starloom.plans.star import DerivedStar
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Tables,
)


def join_key_audit(silver: Tables) -> DataFrame:
    """Return the duplicate lookup keys, which cause join fan-out in the rows that reference them."""
    star = DerivedStar(silver)
    customer_numbers = silver[CUSTOMERS].select("cst_key")
    counts = _count_keys(
        demographics=(customer_numbers, silver[DEMOGRAPHICS].select("cid")),
        location=(customer_numbers, silver[LOCATIONS].select("cid")),
        category=(_current_category_ids(silver), silver[CATEGORIES].select("id")),
        product=(
            silver[SALES].select("sls_prd_key"),
            star.product_attributes().select("product_number"),
        ),
        customer=(
            silver[SALES].select("sls_cust_id"),
            star.customer_attributes().select("customer_id"),
        ),
    )
    return counts.filter(F.col("copies") > 1)


def orphan_key_audit(silver: Tables) -> DataFrame:
    """Return orphan foreign keys. `near_match` flags those that differ from a known key only in case or padding."""
    counts = _count_keys(
        # Every product number has a current version, so the full history has the same numbers as the dimension.
        product=(
            silver[SALES].select("sls_prd_key"),
            silver[PRODUCTS].select("prd_key"),
        ),
        customer=(
            silver[SALES].select("sls_cust_id"),
            silver[CUSTOMERS].select("cst_id"),
        ),
        category=(_current_category_ids(silver), silver[CATEGORIES].select("id")),
    )
    key_window = Window.partitionBy("lookup_name", loose_key(F.col("key_value")))
    return (
        counts.withColumn("near_match", F.max("copies").over(key_window) > 0)
        .filter("copies = 0")
        .drop("copies")
    )


def crm_erp_coverage(silver: Tables) -> DataFrame:
    """Return the customer numbers that appear in some, but not all, of the three customer sources."""
    null_id = F.lit(None).cast("bigint")
    sources = {
        "crm_rows": silver[CUSTOMERS].select("cst_key", "cst_id"),
        "demographic_rows": silver[DEMOGRAPHICS].select("cid", null_id),
        "location_rows": silver[LOCATIONS].select("cid", null_id),
    }
    tagged_dfs = [
        df.toDF("customer_number", "id").withColumn("source", F.lit(name))
        for name, df in sources.items()
    ]
    counts = [F.count_if(F.col("source") == name).alias(name) for name in sources]
    return (
        union_all(tagged_dfs)
        .filter(F.isnotnull("customer_number"))
        .groupBy("customer_number")
        .agg(*counts, F.min("id").alias("customer_id"))
        .filter(F.least(*sources) == 0)
    )


def _current_category_ids(silver: Tables) -> DataFrame:
    return current_rows(silver[PRODUCTS], "prd_end_dt").select("cat_id")


def _count_keys(**lookups: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Count the occurrences of each key on both sides of each lookup, given as (foreign keys, lookup keys)."""
    tagged_dfs = [
        keys.select(F.lit(name), keys[0].cast("string"), F.lit(is_foreign_key)).toDF(
            "lookup_name", "key_value", "refers"
        )
        for name, key_dfs in lookups.items()
        for keys, is_foreign_key in zip(key_dfs, (True, False))
    ]
    is_foreign_key = F.col("refers")
    return (
        union_all(tagged_dfs)
        .groupBy("lookup_name", "key_value")
        .agg(
            F.count(F.when(~is_foreign_key, F.col("key_value"))).alias("copies"),
            F.count_if(is_foreign_key).alias("referring_rows"),
        )
    )
