"""Tests for the registered queries against sample, dirty and empty archives."""

import math
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from pedalflow.registry import QUERIES
from pedalflow.sql_checks import build_check_sql, get_sql_path
from tests.comparison import assert_same_table, run_sql
from tests.executed_plans import UNSCALABLE_OPERATORS, executed_operators

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_path(query).exists()
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


class QueryRuns(NamedTuple):
    """Results keyed by (query, archive), and the physical operators each query executed on `odd_archive`."""

    results: dict[tuple[str, str], Future]
    operators: dict[str, Counter]


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory) -> QueryRuns:
    """Run the queries for the selected tests concurrently, since a single query leaves most cores idle."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = {
        (case["name"], case["archive"]): request.getfixturevalue(case["archive"])
        for case in test_params
    }

    def run_query(name: str, archive: str) -> pa.Table:
        spark.sparkContext.setJobDescription(name)
        return QUERIES[name](spark, cases[name, archive]).toArrow()

    def run_on_archives(*archives: str) -> dict[tuple[str, str], Future]:
        with ThreadPoolExecutor(4) as pool:
            return {
                case: pool.submit(run_query, *case)
                for case in cases
                if case[1] in archives
            }

    with executed_operators(spark, tmp_path_factory.mktemp("events")) as operators:
        odd_archive_results = run_on_archives("odd_archive")
    return QueryRuns(
        odd_archive_results | run_on_archives("small_archive", "empty_archive"),
        operators,
    )


@pytest.mark.parametrize("archive", ["small_archive", "odd_archive", "empty_archive"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(runs, request, name, archive):
    table = runs.results[name, archive].result()
    assert_same_table(
        table, run_sql(request.getfixturevalue(archive), build_check_sql(QUERIES[name]))
    )


@pytest.mark.parametrize("archive", ["odd_archive"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_are_finite_on_dirty_input(runs, name, archive):
    table = runs.results[name, archive].result()
    values = (value for column in table.columns for value in column.to_pylist())
    assert all(math.isfinite(value) for value in values if isinstance(value, float))


@pytest.mark.parametrize("archive", ["empty_archive"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_estimates(runs, name, archive):
    table = runs.results[name, archive].result()
    assert table.num_rows == 0


@pytest.mark.parametrize("archive", ["odd_archive"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_cross_joins_or_row_wise_python(runs, name, archive):
    assert any(operator.startswith("Scan parquet") for operator in runs.operators[name])
    assert not runs.operators[name].keys() & UNSCALABLE_OPERATORS


@pytest.mark.parametrize("name, archive", [("city_demand_series", "odd_archive")])
def test_operators_upstream_of_materialized_result_are_captured(runs, name, archive):
    assert {"WriteFiles", "BroadcastHashJoin"} <= runs.operators[name].keys()
