"""Preconfigured runs of the library's jobs, each a function of ``(spark, data_dir)``.

``data_dir`` contains one ``<table>.parquet`` per input table. A plan sets a job's parameters,
writes to a new scratch directory and returns the result. If SQL can express that result, a
``.sql`` file of the same name is stored next to the plan, and the tests compare the two in DuckDB.
"""

import re
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

# Plans use a fixed reference time and seed so that their results are reproducible.
AS_OF = datetime(2025, 12, 1)
SEED = 42


def has_expected_sql(name: str) -> bool:
    """Return whether the named plan has a SQL file defining its expected result."""
    return bool(_find_sql_files(name))


def load_expected_sql(name: str) -> str:
    """Load the DuckDB query in ``<name>.sql``, recursively expanding ``{{other}}`` includes."""
    (path,) = _find_sql_files(name)
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_expected_sql(match[1]), sql)


def _find_sql_files(name: str) -> list[Path]:
    return list(Path(__file__).parent.glob(f"*/{name}.sql"))
