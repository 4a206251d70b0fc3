"""The reporting interface to the star schema, whether derived from silver on demand or read from stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join, split_by_key_match
from starloom.operators.pages import lookup_by_position
from starloom.operators.rows import select_rename
from starloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    repartition_by_input_size,
    null_safe_isin,
    is_broadcastable,
)
from starloom.plans import gold
from starloom.scratch import pin
from starloom.session import run_concurrently
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Tables,
)

# Cap on row count: duplicate keys compress so well that a table of only duplicates would look small at any length.
_MAX_DUPLICATE_ROWS = 1_000_000
_FACT_SALT_COLUMNS = ("product_key", "customer_key", "order_date")

# An inclusive (start, end) range of order dates.
Period = tuple[date, date]


class Star(ABC):
    """Two dimensions and a fact table with consistent surrogate keys."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    @abstractmethod
    def lines(self, *attributes: str, during: Period | None = None) -> DataFrame:
        """Return each fact row's order number, dates and measures, plus the requested dimension attributes.

        Lines with an order date outside `during` are filtered out before any lookup, and their partitions are pruned.
        """

    @abstractmethod
    def per_customer(self, *measures: Column) -> DataFrame:
        """Return the customer dimension with aggregated `measures`, which are null for customers without sales."""

    @abstractmethod
    def per_product(self, *measures: Column) -> DataFrame:
        """Return the product dimension with aggregated `measures`, which are null for products without sales."""

    def customer_attributes(self) -> DataFrame:
        """Return the customer dimension without its surrogate key."""
        return self.dim_customers.drop("customer_key")

    def product_attributes(self) -> DataFrame:
        """Return the product dimension without its surrogate key."""
        return self.dim_products.drop("product_key")


class DerivedStar(Star):
    """A star schema derived lazily from the silver layer, building only what a report needs.

    A dimension is sorted and assigned surrogate keys at most once, and only if its key is requested. Sales aggregated
    per customer or product are joined to that dimension after aggregation, which saves a shuffle.
    """

    def __init__(self, silver: Tables):
        self._silver = silver

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(*self._customer_sources())

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(*self._product_sources())

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(
            self._silver[SALES], *self._lookups(["product_key"], ["customer_key"])
        )

    def customer_attributes(self) -> DataFrame:
        return gold.customer_attributes(*self._customer_sources())

    def product_attributes(self) -> DataFrame:
        return gold.product_attributes(*self._product_sources())

    def lines(self, *attributes: str, during: Period | None = None) -> DataFrame:
        product_cols, customer_cols = _split_attributes_by_dimension(attributes)
        products, customers, hot = self._lookups(product_cols, customer_cols, during)
        joined_df = gold.lookup_product_key(
            self._sales(during), products, product_cols, hot
        )
        joined_df = gold.lookup_customer_key(joined_df, customers, customer_cols, hot)
        return select_rename(
            joined_df, gold.SALES_COLUMNS | {name: name for name in attributes}
        )

    def per_customer(self, *measures: Column) -> DataFrame:
        products, customers, hot = self._lookups(["product_key"], ["customer_key"])
        joined_df = gold.lookup_product_key(self._silver[SALES], products, hot=hot)
        keys = {"product_key": "product_key", "customer_id": "sls_cust_id"}
        sales = _repartition_with_salt(
            select_rename(joined_df, gold.SALES_COLUMNS | keys),
            "customer_id",
            hot["sls_cust_id"],
        )
        return _join_totals(customers, sales, "customer_id", measures, hot)

    def per_product(self, *measures: Column) -> DataFrame:
        products, customers, hot = self._lookups(["product_key"], ["customer_key"])
        joined_df = gold.lookup_customer_key(self._silver[SALES], customers, hot=hot)
        keys = {"customer_key": "customer_key", "product_number": "sls_prd_key"}
        sales = _repartition_with_salt(
            select_rename(joined_df, gold.SALES_COLUMNS | keys),
            "product_number",
            hot["sls_prd_key"],
        )
        return _join_totals(products, sales, "product_number", measures, hot)

    def _sales(self, during: Period | None) -> DataFrame:
        return _filter_by_period(self._silver[SALES], "sls_order_dt", during)

    def _lookups(
        self,
        product_cols: list[str],
        customer_cols: list[str],
        during: Period | None = None,
    ) -> tuple[DataFrame, DataFrame, HotKeys]:
        """Return product and customer lookups with the requested columns, plus the hot keys of both and of sales."""

        def build_products() -> tuple[DataFrame, HotKeys]:
            if "product_key" in product_cols:
                return self.dim_products, find_hot_keys(
                    self.dim_products, "product_number"
                )
            return _materialize_lookup(
                self.product_attributes(), "product_number", product_cols
            )

        def build_customers() -> tuple[DataFrame, HotKeys]:
            if "customer_key" in customer_cols:
                return self.dim_customers, find_hot_keys(
                    self.dim_customers, "customer_id"
                )
            return _materialize_lookup(
                self.customer_attributes(), "customer_id", customer_cols
            )

        sales = self._sales(during)
        (products, product_hot), (customers, customer_hot), sales_hot = (
            run_concurrently(
                sales.sparkSession,
                build_products,
                build_customers,
                lambda: find_hot_keys(sales, "sls_prd_key", "sls_cust_id"),
            )
        )
        return products, customers, product_hot | customer_hot | sales_hot

    def _customer_sources(self) -> list[DataFrame]:
        return [self._silver[feed] for feed in (CUSTOMERS, DEMOGRAPHICS, LOCATIONS)]

    def _product_sources(self) -> list[DataFrame]:
        return [self._silver[feed] for feed in (PRODUCTS, CATEGORIES)]


class StoredStar(Star):
    """A star schema backed by existing tables. A dimension is joined only if non-key columns are requested."""

    def __init__(
        self, dim_customers: DataFrame, dim_products: DataFrame, fact_sales: DataFrame
    ):
        self.dim_customers = dim_customers
        self.dim_products = dim_products
        self.fact_sales = fact_sales
        self._probed: dict[Period | None, HotKeys] = {}

    def lines(self, *attributes: str, during: Period | None = None) -> DataFrame:
        joined_df = self.with_attributes(
            _filter_by_period(self.fact_sales, "order_date", during),
            *attributes,
            during=during,
        )
        return joined_df.select(*gold.SALES_COLUMNS, *attributes)

    def with_attributes(
        self, df: DataFrame, *attributes: str, during: Period | None = None
    ) -> DataFrame:
        """Add the requested dimension attributes to `df`, which must have the fact table's keys and order date."""
        dimensions = {
            "product_key": self.dim_products,
            "customer_key": self.dim_customers,
        }
        for (key, dimension), requested_cols in zip(
            dimensions.items(), _split_attributes_by_dimension(attributes)
        ):
            if columns := [name for name in requested_cols if name != key]:
                df = self._look_up(df, dimension, key, columns, during)
        return df

    def per_customer(self, *measures: Column) -> DataFrame:
        sales = _repartition_with_salt(
            self.fact_sales, "customer_key", self._hot_keys(None)["customer_key"]
        )
        return _join_totals(self.dim_customers, sales, "customer_key", measures, hot={})

    def per_product(self, *measures: Column) -> DataFrame:
        sales = _repartition_with_salt(
            self.fact_sales, "product_key", self._hot_keys(None)["product_key"]
        )
        return _join_totals(self.dim_products, sales, "product_key", measures, hot={})

    def _look_up(
        self,
        df: DataFrame,
        dimension: DataFrame,
        key: str,
        columns: list[str],
        during: Period | None,
    ) -> DataFrame:
        if is_broadcastable(dimension):
            return lookup_join(df, dimension, key, key, columns, hot={})
        if (joined_df := lookup_by_position(df, dimension, key, columns)) is not None:
            return joined_df
        return lookup_join(
            df,
            dimension,
            key,
            key,
            columns,
            hot=self._hot_keys(during),
            spread_by=_FACT_SALT_COLUMNS,
        )

    def _hot_keys(self, during: Period | None) -> HotKeys:
        if during not in self._probed:
            sales = _filter_by_period(self.fact_sales, "order_date", during)
            self._probed[during] = find_hot_keys(sales, "product_key", "customer_key")
        return self._probed[during]


def _filter_by_period(
    sales: DataFrame, date_col: str, period: Period | None
) -> DataFrame:
    if period is None:
        return sales
    start, end = period
    # Spark can't prune year or month partitions from a date filter alone, so filter the partition columns too.
    bounds = {
        date_col: period,
        "order_year": (start.year, end.year),
        "order_month": (start.replace(day=1), end),
    }
    for name in bounds.keys() & sales.columns:
        sales = sales.filter(F.col(name).between(*bounds[name]))
    return sales


def _repartition_with_salt(sales: DataFrame, key: str, hot: Collection) -> DataFrame:
    """Split sales into small partitions by `key`. Hot keys are salted; every other key is aggregated by one task."""
    salt = F.when(
        null_safe_isin(F.col(key), hot), F.xxhash64("order_number", "order_date")
    )
    return repartition_by_input_size(sales, key, salt)


def _join_totals(
    dimension: DataFrame,
    sales: DataFrame,
    key: str,
    measures: Sequence[Column],
    hot: HotKeys,
) -> DataFrame:
    totals_df = sales.groupBy(key).agg(*measures)
    return lookup_join(
        dimension, totals_df, key, key, totals_df.drop(key).columns, hot=hot
    )


def _materialize_lookup(
    dimension: DataFrame, key: str, columns: list[str]
) -> tuple[DataFrame, HotKeys]:
    """Materialize a dimension's natural key and `columns`, and return the result with its hot keys.

    Materializing this projection gives Spark its actual size before planning the join, which avoids shuffling the
    sales if the lookup is small enough to broadcast. Without `columns`, the join's only effect is fan-out on
    duplicate keys, so a large dimension with few duplicates is reduced to just those rows.
    """
    lookup_df = pin(dimension.select(*dict.fromkeys([key, *columns])), "lookup")
    if not columns and not is_broadcastable(lookup_df):
        duplicates_df, _ = split_by_key_match(
            lookup_df, lookup_df.groupBy(key).count().filter("count > 1"), key
        )
        duplicates_df = pin(duplicates_df, "repeated-keys")
        if duplicates_df.count() <= _MAX_DUPLICATE_ROWS:
            return duplicates_df, {}
    return lookup_df, find_hot_keys(lookup_df, key)


def _split_attributes_by_dimension(
    attributes: Sequence[str],
) -> tuple[list[str], list[str]]:
    product_cols = [
        name for name in attributes if name in ("product_key", *gold.PRODUCT_COLUMNS)
    ]
    customer_cols = [
        name for name in attributes if name in ("customer_key", *gold.CUSTOMER_COLUMNS)
    ]
    if unknown_cols := set(attributes) - {*product_cols, *customer_cols}:
        raise ValueError(f"No dimension has the columns {sorted(unknown_cols)}")
    return product_cols, customer_cols
