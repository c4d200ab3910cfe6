"""Forecast accuracy metrics. Aggregates ignore rows where the actual or predicted value is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions import ColumnOrName, as_column


def symmetric_percent_error(
    actual: ColumnOrName = "y", predicted: ColumnOrName = "yhat"
) -> Column:
    """Absolute error as a percentage of the two values' mean magnitude: 0 to 200, and 0 when both are 0."""
    denominator = F.abs(actual) + F.abs(predicted)
    return F.when(denominator == 0, 0.0).otherwise(
        200 * (_absolute_error(actual, predicted) / denominator)
    )


def smape(actual: ColumnOrName = "y", predicted: ColumnOrName = "yhat") -> Column:
    """Symmetric mean absolute percentage error."""
    return F.avg(symmetric_percent_error(actual, predicted))


def mae(actual: ColumnOrName = "y", predicted: ColumnOrName = "yhat") -> Column:
    """Mean absolute error."""
    return F.avg(_absolute_error(actual, predicted))


def rmse(actual: ColumnOrName = "y", predicted: ColumnOrName = "yhat") -> Column:
    """Root mean squared error."""
    return F.sqrt(F.avg(F.pow(_absolute_error(actual, predicted), 2)))


def _absolute_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    return F.abs(as_column(actual) - as_column(predicted))
