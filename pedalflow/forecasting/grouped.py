"""Fit a NumPy model to each series of a DataFrame in parallel."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalflow import forecasting
from pedalflow.operators.series import repartition_by_series

ColumnArrays = dict[str, np.ndarray]

# Pickle the fitting code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(forecasting)


def fit_each_series(
    series: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fit_fn: Callable[[ColumnArrays], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Call ``fit_fn`` once per series and return the rows it yields, prefixed with the key columns.

    ``fit_fn`` receives ``day`` (days since the Unix epoch) and the given columns as float arrays, sorted by
    date so the result does not depend on row order or partitioning. A series has one row per day, which
    bounds task memory regardless of the number of trips.
    """
    value_cols = (F.col(name).cast("double") for name in columns)
    inputs = series.select(*keys, F.unix_date("ds").alias("day"), *value_cols)
    output_schema = StructType(
        [*(inputs.schema[key] for key in keys), *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def fit_group(group: pa.Table) -> pa.Table:
        order = np.argsort(group["day"].to_numpy())
        group_key = {name: group[name][0].as_py() for name in keys}
        model_rows = fit_fn(
            {name: group[name].to_numpy()[order] for name in ("day", *columns)}
        )
        return pa.Table.from_pylist(
            [group_key | row for row in model_rows], arrow_schema
        )

    return (
        repartition_by_series(inputs, keys)
        .groupBy(*keys)
        .applyInArrow(fit_group, output_schema)
    )
