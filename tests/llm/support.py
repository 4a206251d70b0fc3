"""Small test corpora and naive reference implementations for the corpus operators. All text here is synthetic."""

import random
import re
import string

import duckdb
import pyarrow.parquet as pq

from starloom.definitions import definition
from starloom.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key key range size kept content data copies rank own before part node trusted position length item `a.b`"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def generate_text(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank, short and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c ", None),
        (4, "one", "b"),
        (5, "ÄÖ Straße 漢字\u00a0😀 \x00 É é\nÄÖ Straße 漢字\u00a0😀 \x00 É é", "b"),
        (None, generate_text(1, 70), "a"),
        (None, None, None),
        (6, generate_text(2, 80), "é"),
        (6, generate_text(2, 80), "é"),
        (7, generate_text(3, 60), "B"),
        (7, generate_text(4, 60), "B"),
        (-(2**63), generate_text(1, 70), None),
        (2**63 - 1, generate_text(5, 60_000), "a"),
    ]


def documents(spark, rows, partitions: int = 3):
    """Build a DataFrame from (doc_id, text[, source]) rows, with extra columns to expose name collisions."""
    docs = create_local_dataframe(
        spark, [(*row, None)[:3] for row in rows], DOCUMENT_SCHEMA
    )
    return docs.selectExpr(
        "*", *[f"'other' AS {name}" for name in CONFLICTING_COLUMNS]
    ).repartition(partitions)


def sample_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def sql_rows(data_dir: str, query_name: str) -> list[tuple]:
    conn = duckdb.connect()
    for table in ("documents", "pages"):
        conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return conn.sql(definition(query_name)).fetchall()
