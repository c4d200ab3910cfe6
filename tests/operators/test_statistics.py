"""Tests for descriptive statistics and grouped regression against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from pedalflow.operators.profile import describe, describe_by, count_missing_values
from pedalflow.operators.regression import fit_least_squares
from tests.comparison import row_multiset, to_sorted_pandas

NAN = float("nan")


@pytest.mark.parametrize("block_width", [0.5, 40, 65536])
def test_describe_by_matches_pandas_regardless_of_block_width(spark, block_width):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"key": rng.zipf(2, 600).clip(max=20), "v": rng.normal(0, 50, 600).round()}
    )
    actual = to_sorted_pandas(
        describe_by(spark.createDataFrame(pdf), ["key"], "v", block_width), "key"
    )
    np.testing.assert_allclose(
        actual.set_index("key"), pdf.groupby("key").v.describe(), atol=1e-9
    )


def test_describe_skips_null_and_nan_per_column(rows):
    df = rows(
        "a double, b int, c int",
        (1, 5, None),
        *((a, None, None) for a in (2, 3, 10, NAN, None))
    )
    assert sorted(row_multiset(describe(df, ["a", "b", "c"]))) == [
        ("a", 4, 4, pytest.approx(4.082483), 1, 1.75, 2.5, 4.75, 10),
        ("b", 1, 5, None, 5, 5, 5, 5, 5),
        ("c", 0, *[None] * 7),
    ]


def test_missing_value_counts_distinguish_nulls_from_parse_failures(rows):
    df = rows(
        "rain double, text string, name string",
        (1, "1", ""),
        (NAN, "x", " "),
        *[(None,) * 3] * 2
    )
    counts = count_missing_values(df, parsed_from={"rain": "text"})
    assert set(row_multiset(counts)) == {
        ("rain", 4, 3, 1, 0.75),
        ("name", 4, 2, 0, 0.5),
    }


@pytest.mark.parametrize(
    "make_row, expected",
    [
        pytest.param(
            lambda x: (1 + 2 * x - 3 * x * x, x, x * x), (1, 2, -3, 1), id="exact fit"
        ),
        pytest.param(
            lambda x: (1 + 2 * x, x, 0.1), (1, 2, 0, 1), id="constant regressor"
        ),
        pytest.param(lambda x: (4, x, x * x), (4, 0, 0, None), id="constant target"),
        pytest.param(
            lambda x: (x % 3, x, 0.1 * x + 7), (None,) * 4, id="dependent regressors"
        ),
    ],
)
def test_least_squares_handles_degenerate_groups(rows, make_row, expected):
    df = rows("y double, a double, b double", *map(make_row, range(12)))
    assert tuple(fit_least_squares(df, [], "y", ["a", "b"]).first()) == pytest.approx(
        (12, *expected)
    )
