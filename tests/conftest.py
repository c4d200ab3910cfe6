"""Shared pytest fixtures for the Spark session and test archives."""

import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from pedalflow.registry import QUERIES
from pedalflow.session import build_session
from pedalflow.sources.tables import Table
from tests import archives, history, sample_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local Spark session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "pedalflow tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def rows(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and tuples."""
    return lambda schema, *records: spark.createDataFrame(
        archives.to_arrow_table(schema, records), schema
    )


@pytest.fixture
def folder(spark, tmp_path) -> Table:
    """Provide a temporary root location for one test's tables."""
    return Table(spark, str(tmp_path / "tables"))


@pytest.fixture
def files(tmp_path) -> sample_files.SampleFiles:
    """Provide a sample station list, a weather file and a directory for extracts."""
    return sample_files.SampleFiles(tmp_path)


@pytest.fixture(scope="session")
def small_archive() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session", params=["sample", "made up"])
def long_archive(request, spark, tmp_path_factory) -> str:
    """Provide an archive with enough history and demand for model fitting."""
    if request.param == "sample":
        return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
    return archives.write_archive(
        tmp_path_factory.mktemp("history"), **history.history_tables()
    )


@pytest.fixture(scope="session")
def odd_archive(spark, tmp_path_factory) -> str:
    return archives.write_archive(
        tmp_path_factory.mktemp("odd"), **archives.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_archive(spark, tmp_path_factory) -> str:
    return archives.write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def result(spark, long_archive) -> Callable[[str], pd.DataFrame]:
    """Return a function that runs a named query on ``long_archive``, caching results across tests."""
    return cache(
        lambda query_name: QUERIES[query_name](spark, long_archive)
        .toArrow()
        .to_pandas()
    )
