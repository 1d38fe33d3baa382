"""The augmented Dickey-Fuller test (Said and Dickey, 1984), with a constant and the lag chosen by AIC.

Every candidate regression uses the leading columns of the same design matrix, so all of them can be solved
from the R factor of that matrix's QR decomposition. Each block of a series is factored locally, and the
factors are merged by tree reduction (TSQR; Demmel et al., 2012). Unlike sums of cross products, the factors
remain numerically stable with extreme outliers and make singular fits easy to detect.
"""

import functools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.operators.groups import (
    GroupStats,
    GroupKeys,
    null_safe_join,
    dispatch_by_group_size,
)
from curbpulse.operators.packing import (
    apply_kernel,
    collect_ordered,
    select_valid_values,
    pack_blocks,
    pack_series,
)
from curbpulse.operators.windows import BLOCK
from curbpulse.schema import PASSENGER_DEMAND, PICKUP

SIGNIFICANCE = 0.05
CRITICAL_STAT = -2.8616

# MacKinnon (1994), constant only: the valid range of the approximation, the cutoff between its two
# polynomials, and their coefficients in order of increasing degree.
STAT_RANGE = (-18.83, 2.74)
STAT_SWITCH = -1.61
SMALL_P_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
LARGE_P_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)

# A column is linearly dependent on earlier ones if its orthogonal component is at most this fraction of its norm.
RANK_TOLERANCE = 1e-11
MERGE_FAN_IN = 32
CHUNK_ROWS = 1024

# origin is the offset subtracted from the levels; head holds the initial values, which only shorter lags can use.
_SUMMARY_SCHEMA = (
    "_summary struct<origin double, head array<double>, factor array<double>>"
)
_RESULT_SCHEMA = "_result struct<stat double, p_value double, used_lag int>"


def schwert_max_lag(n: int) -> int:
    """Return the maximum lag for ``n`` observations (Schwert, 1989); negative if there are too few to test."""
    return min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)


def p_value(stat: float) -> float:
    """Return the approximate p-value of an ADF statistic under the unit root null hypothesis."""
    if not STAT_RANGE[0] <= stat <= STAT_RANGE[1]:
        return float(stat > 0)
    polynomial = SMALL_P_POLYNOMIAL if stat <= STAT_SWITCH else LARGE_P_POLYNOMIAL
    z_score = sum(
        coefficient * stat**power for power, coefficient in enumerate(polynomial)
    )
    return math.erfc(-z_score / math.sqrt(2)) / 2


def adf_test(
    series: DataFrame,
    by: GroupKeys = (),
    value: str = PASSENGER_DEMAND,
    time: str = PICKUP,
) -> DataFrame:
    """Test each series for stationarity using its ``n`` non-null values in time order.

    The results are null if there are fewer than four values, or if the fit is singular or perfect.
    """
    counts_df = series.groupBy(*by).agg(
        F.count_if(F.isnotnull(time) & F.isnotnull(value)).alias("n")
    )
    return null_safe_join(
        counts_df, _run_adf_tests(series, by, value, time, 0), by
    ).select(
        *by,
        "n",
        "stat",
        "p_value",
        "used_lag",
        (F.col("n") - F.col("used_lag") - 1).alias("n_obs"),
        (F.col("p_value") < SIGNIFICANCE).alias("is_stationary"),
    )


def differencing_order(
    series: DataFrame,
    by: GroupKeys = (),
    value: str = PASSENGER_DEMAND,
    time: str = PICKUP,
    max_differences: int = 2,
) -> DataFrame:
    """Find the lowest differencing order at which each series is either ``stationary`` or ``untestable``.

    All orders are tested in a single pass. A series that still fails at ``max_differences`` is ``not_stationary``.
    """
    results_df = _run_adf_tests(series, by, value, time, max_differences)
    stats_df = results_df.groupBy(*by).agg(
        collect_ordered("stat", "n_differences").alias("_stats")
    )
    all_series_df = series.groupBy(*by).agg(F.count("*").alias("_size"))

    def is_stationary_or_untestable(order: int) -> Column:
        return F.coalesce(F.get("_stats", order) < CRITICAL_STAT, F.lit(True))

    order = F.coalesce(
        *(
            F.when(is_stationary_or_untestable(order), order)
            for order in range(max_differences)
        ),
        F.lit(max_differences),
    )
    stat = F.get("_stats", order)
    outcome = (
        F.when(stat.isNull(), "untestable")
        .when(stat < CRITICAL_STAT, "stationary")
        .otherwise("not_stationary")
    )
    return null_safe_join(all_series_df, stats_df, by).select(
        *by, outcome.alias("outcome"), order.alias("n_differences"), stat.alias("stat")
    )


def _run_adf_tests(
    series: DataFrame, by: GroupKeys, value: str, time: str, max_differences: int
) -> DataFrame:
    """Run an ADF test for each series and differencing order that leaves at least four values."""
    groups = GroupStats.of(series, by)
    adf_kwargs = {"value": value, "time": time, "max_differences": max_differences}
    results_df = dispatch_by_group_size(
        select_valid_values(series, groups, value, time),
        groups,
        small=functools.partial(_run_adf_per_series, **adf_kwargs),
        large=functools.partial(_run_adf_blockwise, **adf_kwargs),
    )
    return results_df.select(*groups, "n_differences", "_result.*")


def _run_adf_per_series(
    known: DataFrame, groups: GroupStats, value: str, time: str, max_differences: int
) -> DataFrame:
    def run_adf(values: np.ndarray, n: int, differences: int) -> tuple:
        return _compute_adf_result(_summarize_block(values, 0, n, differences), n)

    packed_df = _explode_differencing_orders(
        pack_series(known, groups, value, time), max_differences
    )
    return apply_kernel(
        packed_df,
        groups,
        run_adf,
        ["values", "_n_left", "n_differences"],
        _RESULT_SCHEMA,
    )


def _run_adf_blockwise(
    known: DataFrame, groups: GroupStats, value: str, time: str, max_differences: int
) -> DataFrame:
    lookback = max(schwert_max_lag(groups.largest), 0) + 1 + max_differences
    block_size = max(groups.limit // 4, lookback)
    blocks_df = _explode_differencing_orders(
        pack_blocks(known, groups, value, time, block_size, lookback), max_differences
    )
    input_columns = ["values", "borrowed", "_n_left", "n_differences"]
    summaries_df = apply_kernel(
        blocks_df,
        [*groups, "n", BLOCK],
        _summarize_block,
        input_columns,
        _SUMMARY_SCHEMA,
    )
    keys = [*groups, "n", "n_differences", "_n_left"]
    block_count = math.ceil(groups.largest / block_size)
    while block_count > 1:
        parent_block = F.floor(F.col(BLOCK) / MERGE_FAN_IN).alias(BLOCK)
        grouped_df = summaries_df.groupBy(*keys, parent_block).agg(
            collect_ordered("_summary", BLOCK).alias("_parts")
        )
        summaries_df = apply_kernel(
            grouped_df, [*keys, BLOCK], _merge, ["_parts"], _SUMMARY_SCHEMA
        )
        block_count = math.ceil(block_count / MERGE_FAN_IN)
    return apply_kernel(
        summaries_df.drop(BLOCK, "borrowed"),
        keys,
        _compute_adf_result,
        ["_summary", "_n_left"],
        _RESULT_SCHEMA,
    )


def _explode_differencing_orders(
    packed_df: DataFrame, max_differences: int
) -> DataFrame:
    """Explode each row by differencing order, keeping orders with at least four remaining values (``_n_left``)."""
    return (
        packed_df.withColumn(
            "n_differences", F.explode(F.sequence(F.lit(0), F.lit(max_differences)))
        )
        .withColumn("_n_left", F.col("n") - F.col("n_differences"))
        .filter(F.col("_n_left") >= 4)
    )


def _design_matrix(levels: np.ndarray, lags: int) -> np.ndarray:
    """Build the regression matrix: a constant, the lagged level, ``lags`` lagged differences and the current difference."""
    if len(levels) < lags + 2:
        return np.empty((0, lags + 3))
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(levels), lags + 1)[:, ::-1]
    return np.column_stack(
        [np.ones(len(diffs)), levels[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )


def _triangular_factor(*parts: np.ndarray) -> np.ndarray:
    """Compute the square R factor of the stacked matrices, in chunks that fit in the CPU cache."""
    matrix = np.vstack(parts)
    factor = np.zeros((matrix.shape[1],) * 2)
    for start in range(0, len(matrix), CHUNK_ROWS):
        factor = np.linalg.qr(
            np.vstack([matrix[start : start + CHUNK_ROWS], factor]), mode="r"
        )
    return factor


def _to_square_matrix(flat_values: Sequence[float]) -> np.ndarray:
    return np.array(flat_values).reshape(math.isqrt(len(flat_values)), -1)


def _summarize_block(
    values: np.ndarray, borrowed: int, n: int, differences: int
) -> dict:
    """Factor a block's design matrix, using the first ``borrowed`` values only as lookback."""
    lags = schwert_max_lag(n)
    levels = np.diff(values, differences)[max(borrowed - differences - lags - 1, 0) :]
    origin = np.median(levels)
    return {
        "origin": origin,
        "head": levels[: lags + 1],
        "factor": _triangular_factor(_design_matrix(levels - origin, lags)).ravel(),
    }


def _merge(parts: Sequence[dict]) -> dict:
    """Merge consecutive block summaries, re-centring their levels on the first block's origin."""
    factors = [_to_square_matrix(summary["factor"]) for summary in parts]
    for summary, factor in zip(parts, factors):
        factor[:, 1] += (
            np.float64(summary["origin"]) - np.float64(parts[0]["origin"])
        ) * factor[:, 0]
    return {**parts[0], "factor": _triangular_factor(*factors).ravel()}


def _compute_adf_result(summary: dict, n: int) -> tuple:
    """Select the lag by AIC, refit on all usable rows, and return the ADF statistic, p-value and lag."""
    origin = summary["origin"]
    head = summary["head"]
    factor = _to_square_matrix(summary["factor"])
    if (
        np.abs(np.diag(factor)) <= RANK_TOLERANCE * np.linalg.norm(factor, axis=0)
    ).any():
        return None, None, None
    rss_by_lag = np.cumsum(factor[::-1, -1] ** 2)[::-1][2:]
    n_common_rows = n - len(rss_by_lag)
    lag = int(
        np.argmin(n_common_rows * np.log(rss_by_lag) + 2 * np.arange(len(rss_by_lag)))
    )

    # With the level as the last regressor, its t-statistic follows from the factor's bottom-right 2x2 block.
    columns = [0, *range(2, lag + 2), 1, -1]
    refit_factor = _triangular_factor(
        factor[:, columns],
        _design_matrix(np.asarray(head) - np.float64(origin), lag)[:, columns],
    )
    degrees_of_freedom = (n - lag - 1) - (lag + 2)
    stat = (
        np.sign(refit_factor[-2, -2])
        * refit_factor[-2, -1]
        / abs(refit_factor[-1, -1])
        * math.sqrt(degrees_of_freedom)
    )
    return stat, p_value(stat), lag
