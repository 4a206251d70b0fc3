"""The star schema as catalog views over the silver layer, for SQL users and tools.

Assigning surrogate keys sorts the whole dimension, which is too expensive to do for every query. So once the views
exist, each silver load also materializes both dimensions and publishes them with its six tables. The dimension views
select directly from those stored dimensions, and the fact view joins to them for its surrogate keys.

The fact view's joins are salted for the keys that are hot at publish time. It remains correct for any later silver
load, and is republished on every refresh.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starloom.operators.skew import ROW_POSITION_HASH_SQL
from starloom.operators.view_sql import (
    JoinKey,
    find_hot_key_hashes,
    lookup,
    truncated_row_id_sql,
)
from starloom.plans import gold
from starloom.plans.star import DerivedStar
from starloom.sources.catalog import scan_table
from starloom.sources.feeds import SALES

# Maps each stored dimension to the function that builds it from the silver tables.
DIMENSIONS = {
    "dim_customers": lambda silver: DerivedStar(silver).dim_customers,
    "dim_products": lambda silver: DerivedStar(silver).dim_products,
}
GOLD_VIEWS = (*DIMENSIONS, "fact_sales")

# Each entry is (dimension, sales foreign key, natural key, surrogate key).
_LOOKUPS = (
    ("dim_products", "sls_prd_key", "product_number", "product_key"),
    ("dim_customers", "sls_cust_id", "customer_id", "customer_key"),
)


def publish_gold_views(
    spark: SparkSession, silver_schema: str, gold_schema: str
) -> None:
    """Create or replace the three views in `gold_schema`, over the sales and dimension tables in `silver_schema`."""
    for name in DIMENSIONS:
        spark.sql(
            f"CREATE OR REPLACE VIEW `{gold_schema}`.{name} AS SELECT * FROM `{silver_schema}`.{name}"
        )

    def build_join_key(table: str, column: str, row_id: str) -> JoinKey:
        return JoinKey(
            column,
            find_hot_key_hashes(scan_table(spark, silver_schema, table), column),
            row_id,
        )

    sales_keys = [
        build_join_key(SALES, foreign_key, "line_id")
        for _, foreign_key, _, _ in _LOOKUPS
    ]
    joins = [
        lookup(
            f"`{silver_schema}`.{name}",
            name,
            sales_key,
            build_join_key(name, natural_key, surrogate_key),
        )
        for sales_key, (name, _, natural_key, surrogate_key) in zip(
            sales_keys, _LOOKUPS
        )
    ]
    columns = ", ".join(
        f"{source} AS {name}" for name, source in gold.FACT_COLUMNS.items()
    )
    sales_sql = f"(SELECT *, {truncated_row_id_sql(ROW_POSITION_HASH_SQL, sales_keys)} AS line_id FROM `{silver_schema}`.{SALES})"
    spark.sql(
        f"CREATE OR REPLACE VIEW `{gold_schema}`.fact_sales AS SELECT {columns} FROM {sales_sql} {' '.join(joins)}"
    )
