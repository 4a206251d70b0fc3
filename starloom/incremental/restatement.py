"""Reconcile previously reported revenue with the revenue after a merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.incremental.star import ADDED_IN, read_stored_star
from starloom.operators.joins import lookup_join
from starloom.operators.rows import select_rename, union_all
from starloom.plans.gold import FACT_COLUMNS
from starloom.scratch import pin
from starloom.sources.feeds import SALES
from starloom.sources.snapshots import Snapshot

_MEASURES = (
    "old_revenue",
    "new_order_effect",
    "restated_effect",
    "reclassified_effect",
    "new_revenue",
)
_REQUIRED_COLUMNS = (
    "order_number",
    "order_date",
    "product_key",
    "customer_key",
    "sales_amount",
)
_LINE_COLUMNS = {name: FACT_COLUMNS[name] for name in _REQUIRED_COLUMNS} | {
    ADDED_IN: ADDED_IN
}


def revenue_restatement(before: Snapshot, after: Snapshot) -> DataFrame:
    """Reconcile revenue by order month, country and category between two snapshots of an incremental star schema.

    - `new_order_effect`: added lines whose order number is null or absent from the old snapshot.
    - `restated_effect`: all other added lines, minus the lines they replaced.
    - `reclassified_effect`: unchanged lines that moved between groups because their customer or product changed.

    The three effects sum to the change in revenue, and `reclassified_effect` nets to 0 within each month.
    """
    is_added = F.col(ADDED_IN) > before.version
    # A merge rewrites every folder it deletes a line from, so retained folders contain no restated orders.
    old_folders = set(before.tables[SALES].folders)
    new_folders = set(after.tables[SALES].folders)
    retained, replaced = [
        before.read_folders(SALES, sorted(folders))
        for folders in (old_folders & new_folders, old_folders - new_folders)
    ]
    added = after.read(SALES).filter(is_added)
    unchanged = after.read(SALES).filter(~is_added)

    incoming_orders = added.select("sls_ord_num").distinct()
    restated_orders = incoming_orders.join(
        replaced.select("sls_ord_num").distinct(), "sls_ord_num", "left_semi"
    )
    restated_orders = pin(
        restated_orders.withColumn("restated", F.lit(1)), "restated-orders"
    )

    def enrich_lines(
        snapshot: Snapshot, changed_lines: DataFrame, other_lines: DataFrame
    ) -> DataFrame:
        """Add country and category to a snapshot's lines. Only `changed_lines` are joined to the restated orders."""
        changed_lines, other_lines = [
            select_rename(df, _LINE_COLUMNS) for df in (changed_lines, other_lines)
        ]
        flagged_lines = lookup_join(
            changed_lines, restated_orders, "order_number", "sls_ord_num", ["restated"]
        )
        all_lines = union_all([flagged_lines, other_lines], fill_missing=True)
        return read_stored_star(snapshot, F.lit(True)).with_attributes(
            all_lines, "country", "category"
        )

    added_flag = is_added.cast("int")
    restated_flag = F.zeroifnull("restated")
    effects = {
        "restated_effect": restated_flag,
        "new_order_effect": added_flag - restated_flag,
        "reclassified_effect": 1 - added_flag,
    }
    contributions = [
        _signed_amounts(
            enrich_lines(before, replaced, retained),
            old_revenue=1,
            restated_effect=-restated_flag,
            reclassified_effect=restated_flag - 1,
        ),
        _signed_amounts(
            enrich_lines(after, added, unchanged), new_revenue=1, **effects
        ),
    ]
    grouped = union_all(contributions).groupBy("order_month", "country", "category")
    return grouped.agg(*[total(name).alias(name) for name in _MEASURES])


def _signed_amounts(lines: DataFrame, **signs: Column | int) -> DataFrame:
    """Return each line's grouping columns and its signed contribution to each measure."""
    amounts = [
        (F.col("sales_amount").cast("bigint") * signs.get(name, 0)).alias(name)
        for name in _MEASURES
    ]
    return lines.select(
        F.trunc("order_date", "month").alias("order_month"),
        "country",
        "category",
        *amounts,
    )
