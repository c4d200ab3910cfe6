"""Registry of the queries and streams that can be run by name on an archive."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pedalflow.analytics import queries as analytics
from pedalflow.forecasting import queries as forecasting
from pedalflow.plans import queries as plans
from pedalflow.plans.datasets import Datasets
from pedalflow.quality import queries as quality
from pedalflow.sources.tables import Table
from pedalflow.streaming import jobs
from pedalflow.streaming.runner import StreamRun


def _collect_public_functions(*modules) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = (
    _collect_public_functions(plans, quality, analytics, forecasting)
)
STREAMS: dict[str, Callable[[Datasets, Table, StreamRun], StreamingQuery]] = (
    _collect_public_functions(jobs)
)
