"""Compare Spark results with each other and with DuckDB results over the same archive."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from pedalflow.schemas import ARCHIVE_SCHEMAS
from pedalflow.sql_checks import with_shared_tables


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over views of the archive tables, each backed by a Parquet file or directory."""
    with duckdb.connect() as connection:
        for name in ARCHIVE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def select(data_dir: str, query: str) -> pd.DataFrame:
    """Run a SELECT over the shared tables and return a pandas DataFrame."""
    return run_sql(data_dir, with_shared_tables(query)).to_pandas()


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, preserving date types, and sort by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, as a tuple of the given columns (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def values(df: DataFrame) -> list:
    """Collect a single-column DataFrame into a list, preserving row order."""
    return [value for (value,) in df.collect()]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name
