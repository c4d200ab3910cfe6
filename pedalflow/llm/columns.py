"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def document_key() -> Column:
    """Build a sortable key that identifies a document even when ids are null or duplicated.

    Keys sort by ``doc_id`` with nulls last. Rows share a key if they have both the same id and the same text.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        F.coalesce(doc_id, F.lit(MAX_ID)).alias("doc"),
        F.xxhash64(doc_id, "text").alias("variant"),
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1), so a retried task produces the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it for each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal with one JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name."""
    temp_name = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
