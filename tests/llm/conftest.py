"""Fixtures providing small test corpora. All texts are synthetic."""

from collections.abc import Callable, Iterator

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm import staging
from pedalflow.runtime import session_settings
from tests.llm.corpora import CLASHING_NAMES, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def corpus(rows) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda *texts: rows(
        "doc_id bigint, text string", *enumerate(texts)
    ).coalesce(2)


@pytest.fixture(scope="session")
def odd_docs(rows) -> DataFrame:
    """Return the edge-case documents with extra columns that collide with the operators' internal names."""
    docs_df = rows(DOCUMENTS_SCHEMA, *EDGE_CASE_DOCUMENTS).coalesce(2)
    return docs_df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


@pytest.fixture(scope="session")
def no_docs(rows) -> DataFrame:
    return rows(DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def sample_docs(small_archive) -> pd.DataFrame:
    return pd.read_parquet(f"{small_archive}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )


@pytest.fixture
def shuffle_joins(spark, monkeypatch) -> Iterator[None]:
    """Disable size-based broadcasting to force the shuffle joins used for large corpora."""
    monkeypatch.setattr(staging, "BROADCAST_ROWS", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
