"""Tests for kernel density estimation: edge-case accuracy, a single input shuffle and no shuffle of grid points."""

import math
import re

import numpy as np
import pytest

from curbpulse.operators.distribution import kernel_density
from curbpulse.queries import distributions
from curbpulse.sources.tables import create_small_table
from tests.support import get_physical_plan, collect_tuples

SCHEMA = "key string, value double"
GROUPS_WITH_CURVE = {
    None: [1.0, 2.0],
    "": [None, math.nan, -0.0, 0.0, 3.0, 3.0, 3.0, -7.5],
    "far from zero": [1e6 + number**2 % 7 for number in range(50)],
    "spike": [1.0] * 500 + [2.0**32],
}
GROUPS_WITHOUT_CURVE = {
    "single": [1.0],
    "constant": [0.9] * 49,
    "missing": [None, math.nan],
}


def expected_curve(values: list) -> np.ndarray:
    samples = np.array(
        [value for value in values if value is not None and not math.isnan(value)]
    )
    bandwidth = samples.std(ddof=1) * len(samples) ** -0.2
    x = np.linspace(samples.min() - 2 * bandwidth, samples.max() + 2 * bandwidth, 100)
    kernels = np.exp(-0.5 * ((x[:, None] - samples) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    return np.column_stack([np.arange(100), x, kernels.mean(axis=1)])


def test_density_shuffles_input_once_and_does_not_join_grid_points(
    spark, small, plans_run
):
    final_plan = get_physical_plan(distributions.kernel_density(spark, small))
    assert "".join([*plans_run, final_plan]).count("REPARTITION_BY_COL") == 1
    assert len(re.findall(r"Join ", final_plan)) == 1 and not re.search(
        r"Exchange .*\bpoint#", final_plan
    )


def test_density_matches_numpy_on_edge_cases(spark):
    rows = [
        (key, value)
        for key, values in (GROUPS_WITH_CURVE | GROUPS_WITHOUT_CURVE).items()
        for value in values
    ]
    actual = collect_tuples(
        kernel_density(create_small_table(spark, rows, SCHEMA), ["key"], "value")
    )
    assert {row[0] for row in actual} == set(GROUPS_WITH_CURVE)
    for key, values in GROUPS_WITH_CURVE.items():
        curve = np.array([row[1:] for row in actual if row[0] == key])
        assert curve == pytest.approx(expected_curve(values), rel=1e-8, abs=1e-20)
    assert [
        density for key, point, _, density in actual if (key, point) == ("spike", 50)
    ] == [0.0]


def test_density_without_grouping_keys_returns_one_curve(spark):
    df = create_small_table(
        spark, [(value,) for value in GROUPS_WITH_CURVE[""]], "value double"
    )
    assert np.array(collect_tuples(kernel_density(df, [], "value"))) == pytest.approx(
        expected_curve(GROUPS_WITH_CURVE[""])
    )


def test_density_is_nan_for_infinite_value_and_empty_for_empty_input(spark):
    df = create_small_table(spark, [("a", 1.0), ("a", 1.0), ("a", math.inf)], SCHEMA)
    actual = collect_tuples(kernel_density(df, ["key"], "value").select("x", "density"))
    assert len(actual) == 100 and np.isnan(actual).all()
    assert kernel_density(df.limit(0), ["key"], "value").isEmpty()
