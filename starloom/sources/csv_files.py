"""A strict, typed and splittable CSV reader, and a writer whose output round-trips exactly.

Spark's CSV reader is fast but permissive: it skips empty records and accepts unclosed quotes. Its multiline mode
also reads each file in a single task. An initial scan therefore classifies the files. Those in which every line is
one well-formed record use Spark's reader. The others are read as text and their lines are reassembled into records,
still in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.csv_fields import has_open_quote, split_fields, parse_field
from starloom.functions.measures import total
from starloom.scratch import pin
from starloom.session import input_bytes
from starloom.sources.feeds import Columns, to_ddl

# Above this many irregular files, use the multiline parser for all files instead of filtering by file name.
_MOST_NAMED_FILES = 1_000
_PLAIN_FIELD = r'(?:"(?:[^"\r\x00]++|"")*+"|[^",\r\x00]*+)'


def read_typed_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a CSV file or directory using the declared schema.

    The first record of each file is skipped as its header, and fields map to `columns` by position. A malformed
    record or value fails the action that reads it, so writing the result validates every field.
    """
    file_path = F.col("_metadata.file_path")
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    if input_bytes(lines) == 0 and not lines.inputFiles():
        raise FileNotFoundError(f"{path} is a folder without files")
    plain_line_regex = rf"(?s)\A(?=.*?[^\x00-\x20]){_PLAIN_FIELD}(?:,{_PLAIN_FIELD}){{{len(columns) - 1}}}\r?\z"
    is_plain = F.is_valid_utf8("value") & F.col("value").rlike(plain_line_regex)
    irregular = [
        name
        for (name,) in lines.filter(~is_plain)
        .select(file_path)
        .distinct()
        .take(_MOST_NAMED_FILES + 1)
    ]

    if len(irregular) > _MOST_NAMED_FILES:
        raw_df = _parse_multiline_fields(lines, columns)
    elif irregular:
        plain_df = _read_plain_fields(spark, path, columns).filter(
            ~F.col("_file").isin(irregular)
        )
        raw_df = plain_df.union(
            _parse_multiline_fields(lines.filter(file_path.isin(irregular)), columns)
        )
    else:
        raw_df = _read_plain_fields(spark, path, columns)
    return raw_df.select(
        *[
            name if dtype == "string" else _cast_or_fail(name, dtype)
            for name, dtype in columns.items()
        ]
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new directory of CSV files with headers. The output round-trips through `read_typed_csv`."""
    rows.write.csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _cast_or_fail(name: str, kind: str) -> Column:
    field = F.col(name)
    parse_error = F.when(
        field.isNotNull(), _raise_parse_error(f"bad_value in {name}", field)
    )
    return F.coalesce(parse_field(field, kind), parse_error).alias(name)


def _raise_parse_error(reason: str | Column, text: Column) -> Column:
    return F.raise_error(
        F.format_string("%s: [%.200s] in %s", F.lit(reason), text, "_file")
    )


def _read_plain_fields(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    reader = spark.read.schema(to_ddl(dict.fromkeys(columns, "string")))
    # Use a null marker that cannot occur in a plain line, so quoted empty strings are not read as null.
    raw_df = reader.csv(
        path,
        header=True,
        escape='"',
        nullValue="\0",
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    return raw_df.withColumn("_file", F.col("_metadata.file_path"))


def _parse_multiline_fields(lines: DataFrame, columns: Columns) -> DataFrame:
    text, fields = F.col("text"), F.col("fields")
    without_trailing_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    # An unclosed quote or bare CR line endings cause the file's data to be parsed as part of the header.
    is_bad_header = has_open_quote(text) | text.rlike(r"(?s)\r[^\n]")
    is_data = F.when(~F.col("is_header"), True).when(
        is_bad_header, _raise_parse_error("bad_header", text)
    )
    return (
        _records(lines)
        .filter(is_data)
        .withColumn("text", F.validate_utf8(text))
        .withColumn("text", without_trailing_cr)
        .withColumn(
            "fields",
            F.when(
                has_open_quote(text), _raise_parse_error("open_quote", text)
            ).otherwise(split_fields(text)),
        )
        .withColumn(
            "fields",
            F.when(
                F.size(fields) != len(columns), _raise_parse_error("field_count", text)
            ).otherwise(fields),
        )
        .select(
            *[fields[index].alias(name) for index, name in enumerate(columns)], "_file"
        )
    )


def _records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into CSV records and flag each file's header.

    A line with an odd number of quotes toggles the quote state (the `switch` column): it opens or closes a multiline
    record. The number of preceding toggles determines which multiline record, if any, a line belongs to. Toggles are
    counted per file split, so no task holds more than one split, and only splits containing a header or part of a
    multiline record are shuffled. An odd number of toggles in a file means its last quote is unclosed, which raises
    an error before the lines are aggregated. The lines are materialized because a second scan may be split differently.
    """
    lines = pin(
        lines.select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line"),
            F.col("value").alias("text"),
            has_open_quote(F.col("value")).cast("int").alias("switch"),
        ),
        "csv-lines",
    )
    toggle = F.col("switch")
    toggles = F.col("switches")
    splits = lines.groupBy("_file", "split").agg(total(toggle).alias("switches"))
    cumulative_toggles = F.sum(toggles).over(
        Window.partitionBy("_file").orderBy("split")
    )
    needs_sort = (F.col("split") == 0) | (toggles > 0) | (F.col("earlier") % 2 == 1)
    counts = {
        "earlier": cumulative_toggles - toggles,
        "in_file": F.sum(toggles).over(Window.partitionBy("_file")),
    }
    splits = pin(splits.withColumns(counts).filter(needs_sort), "csv-splits")
    passthrough = lines.join(splits, ["_file", "split"], "left_anti").withColumn(
        "is_header", F.lit(False)
    )

    split_window = (
        Window.partitionBy("_file", "split")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    annotated_lines = lines.join(splits, ["_file", "split"]).withColumns(
        {
            "before": F.col("earlier") + F.sum(toggle).over(split_window) - toggle,
            "is_header": (F.col("split") == 0)
            & (F.row_number().over(split_window) == 1),
        }
    )

    is_fragment = (F.col("before") % 2 == 1) | (toggle == 1)
    is_unclosed = (F.col("in_file") % 2 == 1) & (
        F.col("before") + toggle == F.col("in_file")
    )
    reason = F.when(F.col("is_header"), "bad_header").otherwise("open_quote")
    should_merge = F.when(~is_unclosed, is_fragment).when(
        toggle == 1, _raise_parse_error(reason, F.col("text"))
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "line", "text")))
    merged = (
        annotated_lines.filter(should_merge)
        .groupBy("_file", F.shiftright("before", 1).alias("record_id"))
        .agg(
            F.array_join(sorted_fragments["text"], "\n").alias("text"),
            F.max("is_header").alias("is_header"),
        )
        .drop("record_id")
    )
    return merged.union(
        annotated_lines.filter(~is_fragment).select(*merged.columns)
    ).union(passthrough[merged.columns])
