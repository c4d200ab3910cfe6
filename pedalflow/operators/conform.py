"""Validate rows against a declared table schema."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def has_required_fields(schema: StructType) -> Column:
    """Return whether a row has a value for every non-nullable field of ``schema``."""
    not_null_checks = (
        F.isnotnull(field.name) for field in schema if not field.nullable
    )
    return reduce(operator.and_, not_null_checks, F.lit(True))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in order. A null in a non-nullable field fails the job."""
    missing_cols = [name for name in schema.names if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"The rows lack the declared fields {', '.join(missing_cols)}."
        )
    return df.select(*map(_cast_field, schema))


def _cast_field(field: StructField) -> Column:
    value = F.col(field.name).cast(field.dataType)
    if not field.nullable:
        value = F.coalesce(
            value, F.raise_error(f"The required field {field.name} is null.")
        )
    return value.alias(field.name)
