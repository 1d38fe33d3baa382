"""Tests that selection-based summary statistics are exact and need frequency counts for only a small share of values."""

import numpy as np
import pyarrow as pa
import pytest

from curbpulse.operators import selection
from curbpulse.operators.profile import describe
from tests.support import approx_row

NUM_ROWS = 200_000
RNG = np.random.default_rng(0)
KEYS = np.where(np.arange(NUM_ROWS) < 3, 2, np.arange(NUM_ROWS) % 7 == 0)
COLUMNS = {
    "unique": RNG.lognormal(size=NUM_ROWS),
    "sorted": np.arange(NUM_ROWS, dtype=float),
    "few": RNG.integers(0, 4, NUM_ROWS).astype(float),
    "constant": np.full(NUM_ROWS, 0.9),
    "sparse": np.where(
        np.arange(NUM_ROWS) % 5000 < 2, RNG.normal(size=NUM_ROWS), np.nan
    ),
}


def statistics(values: np.ndarray) -> tuple:
    values = values[np.isfinite(values)]
    return approx_row(
        (
            len(values),
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        )
    )


@pytest.fixture
def table(spark):
    return spark.createDataFrame(pa.table({"key": KEYS, **COLUMNS})).repartition(4)


@pytest.fixture
def tally_sizes(monkeypatch) -> list[int]:
    sizes, original_fn = [], selection._read_off

    def record_size(value_counts_df, *args):
        sizes.append(value_counts_df.count())
        return original_fn(value_counts_df, *args)

    monkeypatch.setattr(selection, "_read_off", record_size)
    return sizes


def test_describe_matches_numpy_in_one_scan_with_small_frequency_table(
    table, tally_sizes
):
    actual = {row[0]: row[1:] for row in describe(table, list(COLUMNS)).collect()}
    assert actual == {name: statistics(values) for name, values in COLUMNS.items()}
    assert len(tally_sizes) == 1 and tally_sizes[0] < 0.15 * 2 * NUM_ROWS


def test_missed_quantiles_retry_with_wider_bounds_for_any_group_size(
    table, tally_sizes, monkeypatch
):
    monkeypatch.setattr(selection, "BRACKET_ERRORS", 0.5)
    actual = {
        row[:2]: row[2:] for row in describe(table, list(COLUMNS), ["key"]).collect()
    }
    assert actual == {
        (key, name): statistics(COLUMNS[name][KEYS == key])
        for name in COLUMNS
        for key in range(3)
    }
    assert len(tally_sizes) > 1
