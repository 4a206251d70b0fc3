"""Exact statistics on every column of a set of tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.rows import union_all
from starloom.operators.skew import repartition_by_input_size, is_broadcastable
from starloom.scratch import pin
from starloom.session import create_local_dataframe

# Maximum number of hashes to broadcast (about 100 MB of memory).
_MOST_REPEATED_HASHES = 2_000_000


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its row, null, blank, padded, distinct and character counts,
    and its min, max and most frequent value. Spark prunes the statistics that the caller doesn't select.

    Cells are pre-aggregated by value, so even a value that dominates a column shuffles only one row per task.
    Integers and dates use their natural order; other types compare as strings.
    """
    columns = [
        (table, name, dtype)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    spark = next(iter(tables.values())).sparkSession
    column_metadata = create_local_dataframe(
        spark,
        [(index, *column) for index, column in enumerate(columns)],
        "column_id int, table_name string, column_name string, kind string",
    )
    cells = union_all(
        [
            df.selectExpr(
                _unpivot_sql(
                    {
                        i: (name, dtype)
                        for i, (source, name, dtype) in enumerate(columns)
                        if source == table
                    }
                )
            )
            for table, df in tables.items()
        ]
    )
    frequencies = cells.groupBy("column_id", "number", "text").agg(
        F.count("*").alias("cells")
    )

    text, frequency = F.col("text"), F.col("cells")
    has_value = text.isNotNull() | F.isnotnull("number")
    value = F.when(has_value, F.struct("number", "text"))
    count_aggs = {
        "row_count": F.sum(frequency),
        "null_count": F.sum(F.when(~has_value, frequency)),
        "blank_count": F.sum(F.when(F.trim(text) == "", frequency)),
        "padded_count": F.sum(
            F.when((F.trim(text) != "") & (F.trim(text) != text), frequency)
        ),
        "distinct_count": F.count_if(has_value),
        "char_count": F.sum(F.length(text) * frequency),
    }
    value_aggs = {
        "min_value": F.min(value),
        "max_value": F.max(value),
        "top_value": F.min(
            F.when(has_value, F.struct(-frequency, "number", "text", "cells"))
        ),
    }
    stats = frequencies.groupBy("column_id").agg(
        *[agg.alias(name) for name, agg in (count_aggs | value_aggs).items()]
    )
    string_char_count = F.when(F.col("kind") == "string", F.col("char_count"))
    profile = column_metadata.join(stats, "column_id", "left").withColumn(
        "char_count", string_char_count
    )
    return profile.select(
        "table_name",
        "column_name",
        *[F.zeroifnull(name).alias(name) for name in count_aggs],
        *[_as_text(F.col(name)).alias(name) for name in value_aggs],
        F.zeroifnull("top_value.cells").alias("top_count"),
    )


def table_totals(rows: DataFrame, amount_col: str | None = None) -> DataFrame:
    """Return one row of control totals: row count, distinct rows, null cells and the sum of `amount_col`, if given.

    `rows` is scanned three times, so pin it if it is expensive to compute.
    """
    candidates = _candidate_duplicates(rows)
    groups = candidates.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    duplicate_count = groups.agg(total(F.col("_copies") - 1)).scalar()
    totals = rows.agg(
        F.count("*").alias("row_count"),
        total(sum(F.isnull(name).cast("int") for name in rows.columns)).alias(
            "null_cells"
        ),
        (total(amount_col) if amount_col else F.lit(None).cast("bigint")).alias(
            "amount_total"
        ),
    )
    distinct_rows = (F.col("row_count") - duplicate_count).alias("distinct_rows")
    return totals.select("row_count", distinct_rows, "null_cells", "amount_total")


def fingerprint(rows: DataFrame) -> str:
    """Return a short, order-independent checksum of all rows, including duplicates."""
    # Spark's hash skips nulls, so each value is prefixed with a null flag.
    cells = [cell for name in sorted(rows.columns) for cell in (F.isnull(name), name)]
    count, checksum = rows.agg(
        F.count("*"), total(F.xxhash64(*cells).cast("decimal(20)"))
    ).first()
    return f"{count}:{checksum}"


def _candidate_duplicates(rows: DataFrame) -> DataFrame:
    """Return a superset of the duplicate rows. Rows with a unique hash don't need to be shuffled and compared."""
    if not is_broadcastable(rows):
        row_hash = F.xxhash64(*rows.columns)
        hashes = repartition_by_input_size(
            rows.select(row_hash.alias("_hash")), "_hash"
        )
        duplicate_hashes = pin(
            hashes.groupBy("_hash").count().filter("count > 1").drop("count"),
            "repeated-hashes",
        )
        if duplicate_hashes.count() <= _MOST_REPEATED_HASHES:
            return rows.join(
                F.broadcast(duplicate_hashes),
                row_hash == duplicate_hashes["_hash"],
                "left_semi",
            )
    return repartition_by_input_size(rows, *rows.columns)


def _unpivot_sql(columns: Mapping[int, tuple[str, str]]) -> str:
    """Build a SQL expression that unpivots each row into one (column_id, number, text) row per cell."""
    cells = []
    for index, (name, dtype) in columns.items():
        number, text = "NULL", f"`{name}`"
        if dtype in ("tinyint", "smallint", "int", "bigint"):
            number, text = text, number
        elif dtype == "date":
            number, text = f"unix_date({text})", number
        cells.append(f"{index}, bigint({number}), string({text})")
    return f"stack({len(cells)}, {', '.join(cells)}) AS (column_id, number, text)"


def _as_text(value: Column) -> Column:
    date_value = F.when(
        F.col("kind") == "date", F.date_from_unix_date(value["number"].try_cast("int"))
    )
    return F.coalesce(
        value["text"], date_value.cast("string"), value["number"].cast("string")
    )
