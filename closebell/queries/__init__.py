"""Predefined queries over a dataset folder, each a function of ``(spark, data_dir)``.

Queries are thin wrappers that pass the dataset's tables to the library. The dataset folder is read-only:
jobs that produce output write it to a new scratch folder and return the data read back from there.

Where a result can be expressed in SQL, ``sql/<query>.sql`` provides a DuckDB reference implementation
that is independent of the Spark code, and the tests compare the two.
"""

from datetime import date
from importlib.resources import files

# Defaults for queries that take a date or a ticker.
AS_OF = date(2026, 6, 10)
VALUATION_AS_OF = date(2026, 6, 1)
HOLDOUT_START = date(2026, 1, 1)
DEFAULT_TICKER = "OZMERIK.QV"


def expected_sql(query_name: str) -> str:
    """Return the DuckDB reference SQL for a query, prefixed with the shared definitions it depends on."""
    sql_dir = files(__name__) / "sql"
    definitions, statement = (
        (sql_dir / f"{stem}.sql").read_text("utf-8")
        for stem in ("_definitions", query_name)
    )
    return f"{definitions}SELECT * FROM (\n{statement})"
