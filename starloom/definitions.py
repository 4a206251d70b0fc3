"""Reference SQL that defines the expected result of each query.

The statements live in each package's `sql` directory and run on DuckDB, over views named after the extracts. They
favor clarity over scalability. The tests compare the output of the Spark jobs against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def definition(name: str) -> str:
    """Load `<name>.sql` and inline the definitions it references."""
    return expand_sql(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace each `$name` placeholder with its definition as a subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{definition(match[1])})", sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
