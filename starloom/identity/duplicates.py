"""Two deterministic rules for detecting duplicate customer registrations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import loose_key
from starloom.operators.components import (
    connected_components,
    link_to_smallest,
    replace_by_root,
)
from starloom.operators.joins import lookup_join
from starloom.operators.rows import drop_null_keys
from starloom.operators.similarity import pairs_within_one_edit
from starloom.operators.skew import find_hot_keys
from starloom.scratch import pin

# Sentinel value the ERP uses for an unknown birth date.
PLACEHOLDER_BIRTHDATE = date(1900, 1, 1)


def duplicate_customer_candidates(
    customers: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Return pairs of cleansed customers with the same birth date and full names within an edit distance of 1."""
    first_name = F.col("cst_firstname")
    last_name = F.col("cst_lastname")
    birthdates = (
        demographics.filter(F.col("bdate") != PLACEHOLDER_BIRTHDATE)
        .select("cid", "bdate")
        .distinct()
    )
    names = customers.filter((first_name != "") & (last_name != ""))
    names = pin(
        names.select(
            "cst_id",
            "cst_key",
            F.lower(F.concat_ws(" ", first_name, last_name)).alias("name"),
        ),
        "names",
    )
    with_birthdates = lookup_join(names, birthdates, "cst_key", "cid", ["bdate"])
    candidates = (
        drop_null_keys(with_birthdates, ["bdate"])
        .select("bdate", "name", "cst_id")
        .toDF("block", "text", "id")
    )
    pairs = (
        pairs_within_one_edit(pin(candidates, "people"))
        .groupBy("id_a", "id_b", "distance")
        .agg(F.min("block"))
    )
    return pairs.toDF("customer_id_a", "customer_id_b", "name_distance", "birthdate")


def customer_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Group customer ids into connected components, linked by shared current or historical customer numbers."""
    normalized = raw_customers.withColumn(
        "number", F.nullif(loose_key(F.col("cst_key")), F.lit(""))
    )
    roots = connected_components(link_to_smallest(normalized, ["number"], "cst_id"))
    group_sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("group_size"))

    customer_ids = (
        drop_null_keys(raw_customers, ["cst_id"])
        .select(F.col("cst_id").alias("customer_id"))
        .distinct()
    )
    members = replace_by_root(
        customer_ids.withColumn("group_id", F.col("customer_id")),
        "group_id",
        roots,
        hot={},
    )
    hot_keys = {"group_id": find_hot_keys(roots, "root")["root"]}
    return lookup_join(
        members, group_sizes, "group_id", "root", ["group_size"], hot=hot_keys
    ).fillna(1, ["group_size"])
