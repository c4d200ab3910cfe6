"""Reference SQL for validating query results against DuckDB.

Each ``<query>.sql`` file is stored next to its query and may use the CTEs that ``shared_tables.sql`` defines
over views of the archive.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_TABLES_PATH = Path(__file__).with_name("shared_tables.sql")


def with_shared_tables(select_sql: str) -> str:
    """Wrap a ``SELECT`` in a complete statement that defines the shared CTEs."""
    return f"WITH\n{SHARED_TABLES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"


def get_sql_path(query: Callable) -> Path:
    """Return the path of a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def build_check_sql(query: Callable) -> str:
    """Build the complete SQL statement that computes the expected result of ``query``."""
    return with_shared_tables(get_sql_path(query).read_text(encoding="utf-8"))
