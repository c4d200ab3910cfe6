"""Scalar and aggregate column expressions.

Each function takes columns or column names and returns a column. Only built-in functions are used, so rows
stay in the JVM, and no result depends on the session's time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value
