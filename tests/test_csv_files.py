"""Tests for reading and writing CSV files. All data is synthetic, and much of it is deliberately malformed."""

import random
from calendar import monthrange

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.functions.csv_fields import get_record_error, split_fields
from starloom.session import create_local_dataframe
from starloom.sources import csv_files
from starloom.sources.csv_files import read_typed_csv, write_csv
from tests.support import as_multiset, day, explain_plan, session_settings

COLUMNS = {"i": "int", "v": "string"}
VALID_RECORDS = {
    "1,": (1, None),
    '2,""': (2, ""),
    '3," a "': (3, " a "),
    '4,"p""q"': (4, 'p"q'),
    '5,"a,b"': (5, "a,b"),
    "6 , a": (6, " a"),
    ",a": (None, "a"),
    ",": (None, None),
    '"+07",NULL': (7, "NULL"),
    '8,"\\"': (8, "\\"),
    '9,""""': (9, '"'),
}
# This record forces the whole file through the multiline parsing path.
MULTILINE_RECORD = ('0,"a\n\nb"', (0, "a\n\nb"))


def read(spark, tmp_path, content, columns=COLUMNS):
    csv_path = tmp_path / "feed.csv"
    csv_path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return read_typed_csv(spark, str(csv_path), columns)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "records",
    [VALID_RECORDS, VALID_RECORDS | dict([MULTILINE_RECORD])],
    ids=["plain", "stitched"],
)
def test_parses_valid_records(spark, tmp_path, records, line_end):
    assert as_multiset(
        read(spark, tmp_path, line_end.join(["other,names", *records]))
    ) == as_multiset(records.values())


@pytest.mark.parametrize(
    "first", ["1,a", MULTILINE_RECORD[0]], ids=["plain", "stitched"]
)
@pytest.mark.parametrize(
    ("record", "problem"),
    [
        ("zz,a", "bad_value in i"),
        ("1.5,a", "bad_value in i"),
        ('"",a', "bad_value in i"),
        ("2147483648,a", "bad_value in i"),
        ("7", "field_count"),
        ("", "field_count"),
        ("8,a,b", "field_count"),
        ('9,"a', "open_quote"),
    ],
)
def test_read_fails_on_single_malformed_record(spark, tmp_path, first, record, problem):
    with pytest.raises(PySparkException, match=problem):
        read(spark, tmp_path, f"i,v\n{first}\n{record}\n2,b\n").collect()


def test_read_fails_on_invalid_utf8(spark, tmp_path):
    with pytest.raises(PySparkException, match="UTF8"):
        read(spark, tmp_path, b"i,v\n1,caf\xe9\n").collect()


def test_only_first_record_is_treated_as_header(spark, tmp_path):
    columns = {"a": "string", "b": "string"}
    assert as_multiset(read(spark, tmp_path, "a,b\n", columns)) == as_multiset([])
    assert as_multiset(
        read(spark, tmp_path, "a,b\na,b\n#c,d\n", columns)
    ) == as_multiset([("a", "b"), ("#c", "d")])
    assert as_multiset(
        read(spark, tmp_path, '"two\nlines"\nc,d\n', columns)
    ) == as_multiset([("c", "d")])


@pytest.mark.parametrize("text", ['i,"v\n1,a\n2,b\n', "i,v\r1,a\r2,b\r"])
def test_read_fails_on_unterminated_header(spark, tmp_path, text):
    with pytest.raises(PySparkException, match="bad_header"):
        read(spark, tmp_path, text).collect()


def test_empty_directory_raises_but_empty_file_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_typed_csv(spark, str(tmp_path), COLUMNS)
    assert read(spark, tmp_path, "").collect() == []


def test_single_line_records_are_read_without_shuffle(spark, tmp_path):
    assert "Exchange" not in explain_plan(
        read(spark, tmp_path, "\n".join(["i,v", *VALID_RECORDS]))
    )


@pytest.mark.parametrize("split_bytes", ["64k", "128m"])
def test_large_multiline_field_loads_at_any_split_size(spark, tmp_path, split_bytes):
    field = "2,b\n" * 100_001
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert as_multiset(
            read(spark, tmp_path, f'i,v\n1,"{field}"\n3,c\n')
        ) == as_multiset([(1, field), (3, "c")])


def test_unclosed_quote_does_not_merge_remaining_lines(spark, tmp_path):
    # The error message includes the record as assembled so far.
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        with pytest.raises(PySparkException, match=r'open_quote: \[1,"a\]'):
            read(spark, tmp_path, 'i,v\n0,"x\ny"\n1,"a\n' + "2,b\n" * 20_000).collect()


@pytest.mark.parametrize("named_files", [1_000, 1])
@pytest.mark.parametrize(
    "alphabet", ['a ,"\\#\té🚲', 'a ,"\\\n\r\0'], ids=["one line", "line breaks"]
)
def test_round_trip_preserves_rows_across_small_splits(
    spark, tmp_path, monkeypatch, alphabet, named_files
):
    monkeypatch.setattr(csv_files, "_MOST_NAMED_FILES", named_files)
    rng = random.Random(0)

    def random_text():
        return rng.choice(
            [
                None,
                *[
                    "".join(rng.choices(alphabet, k=size))
                    for size in (0, 1, 2, 3, 8, 400)
                ],
            ]
        )

    rows = [
        (
            random_text(),
            rng.choice([None, -(2**63)]),
            rng.choice([None, day("0001-01-01")]),
            random_text(),
        )
        for _ in range(300)
    ]
    columns = {"a": "string", "n": "bigint", "d": "date", "z": "string"}
    write_csv(
        create_local_dataframe(
            spark, rows, "a string, n bigint, d date, z string"
        ).repartition(3),
        str(tmp_path / "a feed"),
    )
    (tmp_path / "a feed" / "plain.csv").write_text("a,n,d,z\nx,1,,\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert as_multiset(
            read_typed_csv(spark, str(tmp_path / "a feed"), columns)
        ) == as_multiset([*rows, ("x", 1, None, None)])


def reference_parse_fields(record):
    """Parse a record character by character, as a reference implementation of the CSV dialect."""
    fields, in_quotes, prev_char = [None], False, ""
    for char in record:
        if char == '"':
            fields[-1] = (fields[-1] or "") + (
                '"' if prev_char == '"' and not in_quotes else ""
            )
            in_quotes = not in_quotes
        elif char == "," and not in_quotes:
            fields.append(None)
        else:
            fields[-1] = (fields[-1] or "") + char
        prev_char = char
    if in_quotes or len(fields) != 2:
        return ("open_quote" if in_quotes else "field_count", None), None
    return None, fields


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text('a"",\n\\$', max_size=9), min_size=100, max_size=200))
def test_split_fields_matches_reference_parser(spark, records):
    error_col = get_record_error(F.col("text"), {"a": "string", "b": "string"})
    records_df = create_local_dataframe(
        spark, [(text,) for text in records], "text string"
    )
    for text, *parsed in records_df.select(
        "text", error_col, F.when(error_col.isNull(), split_fields(F.col("text")))
    ).collect():
        assert tuple(parsed) == reference_parse_fields(text), text


def test_accepts_only_valid_dates_and_in_range_integers(spark):
    def get_valid_values(texts, data_type):
        df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
        return {
            text
            for (text,) in df.filter(
                get_record_error(F.col("text"), {"value": data_type}).isNull()
            ).collect()
        }

    candidate_dates = [
        (year, month, d)
        for year in (0, 1, 1900, 2000, 2023, 2024)
        for month in range(14)
        for d in range(33)
    ]
    valid_dates = [
        (year, month, d)
        for year, month, d in candidate_dates
        if year and 0 < month < 13 and 0 < d <= monthrange(year, month)[1]
    ]
    format_date = "{:04}-{:02}-{:02}".format
    assert get_valid_values(
        [format_date(*parts) for parts in candidate_dates], "date"
    ) == {format_date(*parts) for parts in valid_dates}

    boundary_values = [
        sign * magnitude + offset
        for sign in (1, -1)
        for magnitude in (10**9, 2**31, 10**18, 2**63)
        for offset in (-1, 0)
    ]
    for data_type, limit in [("int", 2**31), ("bigint", 2**63)]:
        assert get_valid_values(["-", *map(str, boundary_values)], data_type) == {
            str(n) for n in boundary_values if -limit <= n < limit
        }
