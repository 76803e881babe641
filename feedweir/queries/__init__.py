"""Jobs and reports as functions that take a SparkSession and a data directory (`<table>.parquet` inputs or a warehouse).

The data directory is never modified. Queries that write use a new warehouse in the shared checkpoint directory.
Queries expressible in SQL have a DuckDB reference implementation in `sql/<query>.sql`, and the tests compare the two.
"""

from __future__ import annotations

import re
from datetime import date, datetime
from importlib import resources

# The default business date for queries and its end-of-day timestamp.
TODAY = date(2024, 3, 30)
TODAY_TEXT = "30032024"
NOW = datetime(2024, 3, 31)

PRICES = "monthlyprice"

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def load_query_sql(name: str) -> str:
    """Load a query's reference SQL, replacing each `-- include x` line with the contents of `sql/shared/x.sql`."""
    sql = (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return _INCLUDE_PATTERN.sub(lambda match: load_query_sql(f"shared/{match[1]}"), sql)
