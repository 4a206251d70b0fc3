"""Generate synthetic extracts dominated by edge cases.

Every value is sampled from a short list, so key collisions, tied dates and duplicate rows are common. The first value
of each list appears in about a third of the rows, and every column has nulls.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources import feeds

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
}

_DAYS = [
    date(2023, 1, 31) + timedelta(days)
    for days in (0, 1, 28, 29, 150, 394, 395, 520, 700, 865, 866, 900)
]
_DAY_NUMBERS = [int(f"{day:%Y%m%d}") for day in _DAYS] + [0, -1, 2024011, 202401011]
_IDS = [7, -3, 0, 2**40, *range(10, 50)]
_NUMBERS = ["C1", "c1", " C1", "", " ", "É2", "é2", *[f"C{n}" for n in range(2, 40)]]
_FIRST_NAMES = [
    "Ann",
    " Ann ",
    "ann",
    "Anne",
    "Nan",
    "\tAnn",
    "Ann ",
    "",
    " ",
    "Zoë",
    "Zoë",
    "Zo😀",
]
_LAST_NAMES = ["Lee", "Le", "Lea", "eLe", 'O"Lee, Jr', "", "x" * 300, "x" * 301]
_PRODUCTS = ["P-1", "p-1", " P-1", "", *[f"P-{n}" for n in range(2, 14)]]
_PRODUCT_KEYS = [
    f"{code}-P-{n}" for n in range(1, 12) for code in ("AA-BB", "CC-DD", "X-Y-Z")
]
_PRODUCT_NAMES = [
    "Tent",
    " Tent",
    "",
    'Wheel 28"',
    "Two\nlines",
    "Three\r\n\nlines",
    "a,b",
    "back\\slash",
    "🚲",
    "ﬁ",
]

_SALES = [
    ["SO1", "so1", "", *[f"SO{n}" for n in range(2, 120)]],
    _PRODUCTS,
    [*_IDS, 60, 61, 999],
    _DAY_NUMBERS,
    _DAY_NUMBERS,
    _DAY_NUMBERS,
    [20, 0, -20, 7, 50, 2**31 - 1],
    [2, 1, 0, -2, 3],
    [10, 0, -10, 3, 31, 100, 70_000, 200_000],
]
_CUSTOMERS = [
    _IDS,
    _NUMBERS,
    _FIRST_NAMES,
    _LAST_NAMES,
    ["S", " m ", "Single", ""],
    ["f", "M", "Male", "\tF"],
    _DAYS,
]
_PRODUCT_LINES = ["M", "r ", "S", "t", "?"]
_VERSIONS = [
    range(40),
    [*_PRODUCT_KEYS, "AA-BB", "AA"],
    _PRODUCT_NAMES,
    [5, 0, -5, 9],
    _PRODUCT_LINES,
    _DAYS,
    _DAYS,
]
_BIRTHDATES = [
    date(1994, 1, 31),
    date(1980, 2, 29),
    date(1900, 1, 1),
    date(1964, 3, 1),
    *_DAYS[-3:],
]
_INVALID_DATES = [20230229, 99999999, -2025061]

# Row count and candidate values per column for each extract.
_EXTRACT_SPECS = {
    feeds.CUSTOMERS: (90, _CUSTOMERS),
    feeds.CUSTOMER_DELTA: (50, [[*_IDS, 60, 61, -9], *_CUSTOMERS[1:]]),
    feeds.PRODUCTS: (70, _VERSIONS),
    feeds.PRODUCT_DELTA: (
        12,
        [range(30, 50), [*_PRODUCT_KEYS[::-1], "AA-BB-NEW"], *_VERSIONS[2:]],
    ),
    feeds.SALES: (600, _SALES),
    feeds.SALES_DELTA: (
        60,
        [
            [f"SO{n}" for n in range(100, 140)],
            *_SALES[1:3],
            *[_DAY_NUMBERS + _INVALID_DATES] * 3,
            [20, 0, -(2**31)],
            [2, 1, 0, -2],
            [10, 5, 4, 0, 2**30, -(2**31)],
        ],
    ),
    feeds.DEMOGRAPHICS: (
        40,
        [
            ["NASC2", "nasC3", "NASNASC4", "NAS", *_NUMBERS],
            _BIRTHDATES,
            ["F", " male", "FEMALE ", "", "x"],
        ],
    ),
    feeds.LOCATIONS: (
        40,
        [
            ["C-3", "C-1", "C–4", "-", *_NUMBERS],
            ["DE", " US", "USA", "de", " ", "Peru ", "n/a"],
        ],
    ),
    feeds.CATEGORIES: (
        7,
        [
            ["AA_BB", "CC_DD", "cc_dd", "x_y_z "],
            ["Camp", "Ride", ""],
            ["A", "B", "C", "a"],
            ["Yes", "No"],
        ],
    ),
}

_ERP_DELTA_ROWS = {feeds.DEMOGRAPHICS: 15, feeds.LOCATIONS: 25, feeds.CATEGORIES: 3}

# Synthetic fields for deliberately malformed CSV: (valid values, invalid values) for each data type.
_FIELDS = {
    "string": (
        ["a", "", '""', '" a, ""b"" "', 'x"y,z"', "NULL", "\\", '"two\nlines"', "é"],
        ['"open', "a,b"],
    ),
    "int": (
        ["1", "", " +07 ", '"-2147483648"', "-0"],
        ["1.0", '""', "2147483648", "\t1", "١", " "],
    ),
    "bigint": (
        ["1", "", "9223372036854775807", '"0"'],
        ["9223372036854775808", "1e3", "--1"],
    ),
    "date": (
        ["2024-02-29", "", ' "2020-01-01" ', "1000-01-01"],
        ["2023-02-29", "2020", "2020-1-1", "0000-01-01"],
    ),
}


def write_messy_extracts(output_dir: Path, seed: int, scale: float = 1.0) -> str:
    """Write all extracts to a directory. A scale of 0 produces empty extracts."""
    rng = random.Random(seed)
    for name, (row_count, choices) in _EXTRACT_SPECS.items():
        rows = [
            tuple(_sample_value(rng, values) for values in choices)
            for _ in range(int(row_count * scale))
        ]
        write_extract(output_dir, name, rows + rng.sample(rows, len(rows) // 8))
    write_extract(output_dir, feeds.CSV_RECORDS, _records(rng) if scale else [])
    for feed, row_count in _ERP_DELTA_ROWS.items():
        rows = [
            tuple(_sample_value(rng, values) for values in _EXTRACT_SPECS[feed][1])
            for _ in range(int(row_count * scale))
        ]
        write_extract(output_dir, feeds.DELTAS[feed], rows)
    return str(output_dir)


def write_extract(
    output_dir: Path, name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    """Write rows to a single Parquet file using the named extract's schema."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in feeds.EXTRACT_COLUMNS[name].items()
        ]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, output_dir / (file_name or f"{name}.parquet"))


def _sample_value(rng: random.Random, values):
    return rng.choices([values[0], None, rng.choice(values)], weights=[3, 1, 6])[0]


def _records(rng: random.Random) -> list[tuple]:
    """Generate four CSV deliveries: one malformed, one valid, one missing a file, and one with only an unknown file."""
    records = [
        (date(2025, 6, 4), "notes.txt", record_number, '"') for record_number in (1, 2)
    ]
    for day_of_month, error_rate, delivered_feeds in [
        (1, 0.2, feeds.FEEDS),
        (2, 0, feeds.FEEDS),
        (3, 0, feeds.FEEDS[1:]),
    ]:
        for feed in delivered_feeds:
            dtypes = feeds.BRONZE_COLUMNS[feed].values()
            row_count = 0 if feed == feeds.LOCATIONS and not error_rate else 25
            rows = [
                [
                    rng.choice(_FIELDS[dtype][rng.random() < error_rate])
                    for dtype in dtypes
                ]
                for _ in range(row_count)
            ]
            numbered = enumerate(
                ["any header", *map(",".join, rows), *([""] if error_rate else [])]
            )
            records += [
                (date(2025, 6, day_of_month), feeds.FEED_FILES[feed], 1 + 2 * n, text)
                for n, text in numbered
            ]
    return records
