"""A small synthetic golden dataset with hand-computed results for every layer. Each row exercises one rule."""

from datetime import datetime
from pathlib import Path

from starloom.sources.feeds import (
    BRONZE_COLUMNS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEED_FILES,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import day

LOADED_AT = datetime(2025, 6, 15, 12)

BRONZE = {
    CUSTOMERS: [
        (1, "C001", "Old", "Row", "S", "F", day("2024-01-01")),
        (1, "C001", " Ada ", "Lane ", " m ", "f", day("2024-03-01")),
        (2, "C002", "Dated", "Row", "M", "M", day("2024-05-01")),
        (2, "C002", "Bo", "Reed", "S", None, None),
        (3, "C003", "Cy", None, "X", "Male", day("2024-02-01")),
        (5, "C005", "\tDi", "Moss", None, "M", day("2024-02-02")),
        (None, "C009", "No", "Id", "S", "F", day("2024-02-03")),
    ],
    PRODUCTS: [
        (10, "AA-BB-P-1", "Frame v1", None, "r ", day("2020-01-01"), day("2019-01-01")),
        (11, "AA-BB-P-1", "Frame v2", 12, "T", day("2020-03-01"), day("2020-12-31")),
        (20, "AA-BB-P-2", "Seat ", 5, "M", day("2019-01-01"), None),
        (21, "CC-DD-P-2", "Seat moved", -5, "S", day("2021-01-01"), None),
        (30, "AA-BB-P-3", "Bell", 1, None, day("2022-01-01"), None),
        (31, "AA-BB-P-3", "Bell again", 2, "Z", None, None),
    ],
    SALES: [
        ("SO01", "P-1", 1, 20240229, 20240301, 20240310, 20, 2, 10),
        ("SO02", "P-1", 2, 0, 2024011, None, None, 2, 10),
        ("SO03", "P-1", 3, 202401011, 0, -1, -20, 2, 10),
        ("SO04", "P-1", 5, 0, 0, 0, 25, 2, 10),
        ("SO05", "P-1", 1, 0, 0, 0, 7, 2, None),
        ("SO06", "P-1", 1, 0, 0, 0, 20, 2, -10),
        ("SO07", "P-1", 1, 0, 0, 0, 50, 2, 0),
        ("SO08", "P-1", 1, 0, 0, 0, 50, 2, -10),
        ("SO09", "P-1", 1, 0, 0, 0, None, 2, -10),
        ("SO10", "P-1", 1, 0, 0, 0, 10, 0, None),
        ("SO11", "P-1", 1, 0, 0, 0, -8, 2, None),
        ("SO12", "P-2", 1, 0, 0, 0, 5, 1, 5),
        ("SO13", "P-9", 99, 0, 0, 0, 5, 1, 5),
    ],
    DEMOGRAPHICS: [
        ("NASC001", day("1990-01-01"), "Male"),
        ("C002", day("2025-06-15"), " female "),
        ("nasC003", day("2025-06-14"), "M"),
        ("NASC005", day("1910-01-01"), ""),
        ("NASNAS7", day("2999-01-01"), "f"),
    ],
    LOCATIONS: [
        ("C-001", " DE "),
        ("C-0-02", "USA"),
        ("C-005", "de "),
        ("C-007", " "),
        ("C-008", None),
        ("C009", "US"),
    ],
    CATEGORIES: [
        ("AA_BB", "Parts", "Frames", "Yes"),
        ("EE_FF", " Unused ", None, "No"),
    ],
}

_NO_DATES = (None, None, None)
_SO01_DATES = (day("2024-02-29"), day("2024-03-01"), day("2024-03-10"))

SILVER = {
    CUSTOMERS: [
        (1, "C001", "Ada", "Lane", "Married", "Female", day("2024-03-01")),
        (2, "C002", "Bo", "Reed", "Single", "n/a", None),
        (3, "C003", "Cy", None, "n/a", "n/a", day("2024-02-01")),
        (5, "C005", "\tDi", "Moss", "n/a", "Male", day("2024-02-02")),
    ],
    PRODUCTS: [
        (
            10,
            "AA_BB",
            "P-1",
            "Frame v1",
            0,
            "Road",
            day("2020-01-01"),
            day("2020-02-29"),
        ),
        (11, "AA_BB", "P-1", "Frame v2", 12, "Toruing", day("2020-03-01"), None),
        (20, "AA_BB", "P-2", "Seat ", 5, "Mountain", day("2019-01-01"), None),
        (21, "CC_DD", "P-2", "Seat moved", -5, "Other Sales", day("2021-01-01"), None),
        (30, "AA_BB", "P-3", "Bell", 1, "n/a", day("2022-01-01"), None),
        (31, "AA_BB", "P-3", "Bell again", 2, "n/a", None, None),
    ],
    SALES: [
        ("SO01", "P-1", 1, *_SO01_DATES, 20, 2, 10),
        ("SO02", "P-1", 2, *_NO_DATES, 20, 2, 10),
        ("SO03", "P-1", 3, *_NO_DATES, 20, 2, 10),
        ("SO04", "P-1", 5, *_NO_DATES, 20, 2, 10),
        ("SO05", "P-1", 1, *_NO_DATES, 7, 2, 3),
        ("SO06", "P-1", 1, *_NO_DATES, 20, 2, 10),
        ("SO07", "P-1", 1, *_NO_DATES, 0, 2, 25),
        ("SO08", "P-1", 1, *_NO_DATES, 20, 2, 25),
        ("SO09", "P-1", 1, *_NO_DATES, 20, 2, None),
        ("SO10", "P-1", 1, *_NO_DATES, 10, 0, None),
        ("SO11", "P-1", 1, *_NO_DATES, None, 2, 4),
        ("SO12", "P-2", 1, *_NO_DATES, 5, 1, 5),
        ("SO13", "P-9", 99, *_NO_DATES, 5, 1, 5),
    ],
    DEMOGRAPHICS: [
        ("C001", day("1990-01-01"), "Male"),
        ("C002", None, "Female"),
        ("nasC003", day("2025-06-14"), "Male"),
        ("C005", day("1910-01-01"), "n/a"),
        ("NAS7", None, "Female"),
    ],
    LOCATIONS: [
        ("C001", "Germany"),
        ("C002", "United States"),
        ("C005", "de"),
        ("C007", "n/a"),
        ("C008", "n/a"),
        ("C009", "United States"),
    ],
    CATEGORIES: BRONZE[CATEGORIES],
}

GOLD = {
    "dim_customers": [
        (
            1,
            1,
            "C001",
            "Ada",
            "Lane",
            "Germany",
            "Married",
            "Female",
            day("1990-01-01"),
            day("2024-03-01"),
        ),
        (2, 2, "C002", "Bo", "Reed", "United States", "Single", "Female", None, None),
        (3, 3, "C003", "Cy", None, None, "n/a", "n/a", None, day("2024-02-01")),
        (
            4,
            5,
            "C005",
            "\tDi",
            "Moss",
            "de",
            "n/a",
            "Male",
            day("1910-01-01"),
            day("2024-02-02"),
        ),
    ],
    "dim_products": [
        (
            1,
            20,
            "P-2",
            "Seat ",
            "AA_BB",
            "Parts",
            "Frames",
            "Yes",
            5,
            "Mountain",
            day("2019-01-01"),
        ),
        (
            2,
            11,
            "P-1",
            "Frame v2",
            "AA_BB",
            "Parts",
            "Frames",
            "Yes",
            12,
            "Toruing",
            day("2020-03-01"),
        ),
        (
            3,
            21,
            "P-2",
            "Seat moved",
            "CC_DD",
            None,
            None,
            None,
            -5,
            "Other Sales",
            day("2021-01-01"),
        ),
        (
            4,
            30,
            "P-3",
            "Bell",
            "AA_BB",
            "Parts",
            "Frames",
            "Yes",
            1,
            "n/a",
            day("2022-01-01"),
        ),
        (5, 31, "P-3", "Bell again", "AA_BB", "Parts", "Frames", "Yes", 2, "n/a", None),
    ],
    "fact_sales": [
        ("SO01", 2, 1, *_SO01_DATES, 20, 2, 10),
        ("SO02", 2, 2, *_NO_DATES, 20, 2, 10),
        ("SO03", 2, 3, *_NO_DATES, 20, 2, 10),
        ("SO04", 2, 4, *_NO_DATES, 20, 2, 10),
        ("SO05", 2, 1, *_NO_DATES, 7, 2, 3),
        ("SO06", 2, 1, *_NO_DATES, 20, 2, 10),
        ("SO07", 2, 1, *_NO_DATES, 0, 2, 25),
        ("SO08", 2, 1, *_NO_DATES, 20, 2, 25),
        ("SO09", 2, 1, *_NO_DATES, 20, 2, None),
        ("SO10", 2, 1, *_NO_DATES, 10, 0, None),
        ("SO11", 2, 1, *_NO_DATES, None, 2, 4),
        ("SO12", 1, 1, *_NO_DATES, 5, 1, 5),
        ("SO12", 3, 1, *_NO_DATES, 5, 1, 5),
        ("SO13", None, None, *_NO_DATES, 5, 1, 5),
    ],
}


def write_delivery(output_dir: Path, tables: dict[str, list[tuple]] = BRONZE) -> str:
    """Write tables as CSV files in the source systems' format, with quoted strings and empty fields for nulls."""

    def format_field(value: object) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    for feed, rows in tables.items():
        path = output_dir / FEED_FILES[feed]
        path.parent.mkdir(parents=True, exist_ok=True)
        lines = [
            ",".join(BRONZE_COLUMNS[feed]),
            *[",".join(map(format_field, row)) for row in rows],
        ]
        path.write_text("\n".join(lines) + "\n")
    return str(output_dir)
