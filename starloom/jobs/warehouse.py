"""Warehouse layout: medallion layers, persisted star schemas, streaming tables and a load log under one root path."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.load_log import LoadLog
from starloom.operators.profiling import profile_columns, table_totals
from starloom.operators.rows import union_all
from starloom.plans.star import StoredStar
from starloom.plans.views import DIMENSIONS, GOLD_VIEWS, publish_gold_views
from starloom.scratch import is_scratch, pin, scratch_path
from starloom.session import create_local_dataframe, run_concurrently
from starloom.sources.catalog import Layer, create_schema, describe_tables, scan_table
from starloom.sources.feeds import BRONZE_COLUMNS, FEEDS, SALES, SILVER_COLUMNS
from starloom.sources.snapshots import TableSet

_LAYER_TABLES = {"bronze": FEEDS, "silver": FEEDS, "gold": GOLD_VIEWS}


class Warehouse:
    """A warehouse persisted under `root`. The catalog only references that data and can be rebuilt with `attach`.

    The catalog schemas are `bronze`, `silver` and `gold`. A `schema_prefix` lets warehouses share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        self.spark = spark
        self.root = root
        self.schema_prefix = schema_prefix
        self.bronze = Layer(
            spark, f"{root}/bronze", self.schema("bronze"), BRONZE_COLUMNS
        )
        self.silver = Layer(
            spark, f"{root}/silver", self.schema("silver"), SILVER_COLUMNS, DIMENSIONS
        )
        self.export = TableSet(spark, f"{root}/export")
        self.incremental = TableSet(spark, f"{root}/incremental")
        self.log = LoadLog(spark, f"{root}/load_log")

    def stream_tables(self, name: str) -> TableSet:
        """Return the tables maintained by the named streaming load."""
        return TableSet(self.spark, f"{self.root}/streams/{name}")

    def schema(self, layer: str) -> str:
        """Return the catalog schema name for a layer."""
        return self.schema_prefix + layer

    def create_layers(self) -> None:
        """Create the three schemas and twelve empty tables, replacing existing tables."""
        self.bronze.define_tables()
        self.silver.define_tables()
        self._create_gold_schema()

    def attach(self) -> None:
        """Register the stored tables in this session's catalog. Missing tables are created; none are truncated."""
        self.bronze.register()
        self.silver.register()
        self._create_gold_schema()

    def publish_gold_views(self) -> None:
        """Publish the star schema as views that reflect subsequent silver loads."""
        self._create_gold_schema()
        self.silver.store_derived()
        publish_gold_views(self.spark, self.schema("silver"), self.schema("gold"))

    def gold_star(self) -> StoredStar:
        """Return the published views as a star schema whose surrogate key joins are salted where needed."""
        return StoredStar(*[self.scan("gold", name) for name in GOLD_VIEWS])

    def scan(self, layer: str, name: str) -> DataFrame:
        """Read a table or view as SQL users see it."""
        return scan_table(self.spark, self.schema(layer), name)

    def row_counts(self, *layers: str) -> DataFrame:
        """Return the current row count of each table or view in `layers`. Later loads don't alter the result."""
        return union_all(
            [
                self.scan(layer, name).selectExpr(
                    f"'{layer}' layer", f"'{name}' table_name", "count(*) row_count"
                )
                for layer in layers
                for name in _LAYER_TABLES[layer]
            ]
        )

    def column_counts(self, layer: str) -> DataFrame:
        """Return row, null, distinct and character counts per bronze or silver column, for validating a load."""
        profile = profile_columns({feed: self.scan(layer, feed) for feed in FEEDS})
        return profile.select(
            "table_name",
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "char_count",
        )

    def describe(self, *layers: str) -> DataFrame:
        """Return one row of catalog metadata per column of the bronze or silver tables. Defaults to both layers."""
        layers = layers or ("bronze", "silver")
        columns_df = create_local_dataframe(
            self.spark,
            [
                (layer, feed, name, position, data_type)
                for layer in layers
                for feed in FEEDS
                for position, (name, data_type) in enumerate(
                    self.scan(layer, feed).dtypes, start=1
                )
            ],
            "layer string, table_name string, column_name string, column_no int, data_type string",
        )
        return columns_df.join(self.row_counts(*layers), ["layer", "table_name"])

    def control_totals(self) -> DataFrame:
        """Return row, distinct row and null counts and total sales per table and view, for reconciling a refresh."""
        amount_columns = {SALES: "sls_sales", "fact_sales": "sales_amount"}

        def compute_totals(layer: str, name: str) -> DataFrame:
            df = self.scan(layer, name)
            # The fact is the only view with joins, so pin it to run them only once.
            totals = table_totals(
                pin(df, name) if name == "fact_sales" else df, amount_columns.get(name)
            )
            return totals.select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*"
            )

        steps = [
            partial(compute_totals, layer, name)
            for layer, names in _LAYER_TABLES.items()
            for name in names
        ]
        return union_all(run_concurrently(self.spark, *steps))

    def _create_gold_schema(self) -> None:
        create_schema(self.spark, self.schema("gold"), f"{self.root}/gold/managed")


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create a temporary warehouse that lasts for the lifetime of the application.

    Unprefixed schema names are used only when they can't conflict: the catalog is private to the session and has no
    persistent warehouse attached. Otherwise the schemas are prefixed with `scratch_`.
    """
    is_private = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    tables = [
        *describe_tables(spark, "bronze").values(),
        *describe_tables(spark, "silver").values(),
    ]
    can_omit_prefix = is_private and all(map(is_scratch, tables))
    return Warehouse(
        spark, scratch_path(spark, "warehouse"), "" if can_omit_prefix else "scratch_"
    )
