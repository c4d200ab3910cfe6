"""Linear models stored as a table with one row per feature."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.sources.tables import Table

COEFFICIENTS_SCHEMA = "feature string, coef double"
INTERCEPT = "intercept"


def linear_predictor(coefficients: Table, features: Mapping[str, Column]) -> Column:
    """Build a prediction expression from saved coefficients. It is 0 if the model had no training data."""
    features = {INTERCEPT: F.lit(1.0), **features}
    terms = (
        coef * features[name]
        for name, coef in coefficients.read(COEFFICIENTS_SCHEMA).collect()
    )
    return sum(terms, F.lit(0.0))
