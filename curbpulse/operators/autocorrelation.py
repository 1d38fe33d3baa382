"""Autocorrelation: the sum of ``(y[t] - mean) * (y[t + lag] - mean)`` divided by the sum of ``(y[t] - mean) ** 2``.

Direct computation is quadratic in the series length, so the sums for all lags are computed as the inverse
FFT of the power spectrum. Small series are transformed within a single task. Large series use the
four-step FFT of Bailey (1990), with the transposes implemented as Spark shuffles.
"""

import functools
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.functions.clock import add_hours, hours_between
from curbpulse.functions.values import has_multiple_values
from curbpulse.operators.grid import RANGE_END, RANGE_START, time_ranges
from curbpulse.operators.groups import (
    GroupStats,
    GroupKeys,
    null_safe_join,
    dispatch_by_group_size,
    with_group_aggregates,
)
from curbpulse.operators.ordering import POSITION, with_position
from curbpulse.operators.packing import (
    apply_kernel,
    collect_ordered,
    select_valid_values,
    pack_series,
)
from curbpulse.operators.windows import with_hour_lags
from curbpulse.schema import PASSENGER_DEMAND, PICKUP

# Two-sided 95% and 99% critical values of the standard normal distribution.
Z_95 = 1.959964
Z_99 = 2.575829


def autocorrelations(
    series: DataFrame,
    by: GroupKeys = (),
    value: str = PASSENGER_DEMAND,
    time: str = PICKUP,
    max_lag: Column | int | None = None,
) -> DataFrame:
    """Compute each series' ``acf`` at every ``lag`` from 0 to ``n``, its number of valid observations.

    Lags are measured in observations, not hours. ``max_lag`` caps the lag and may be an expression of ``n``.
    The ACF of a constant series is null at every lag.
    """
    groups = GroupStats.of(series, by)
    last_lag = F.col("n") if max_lag is None else F.least(F.lit(max_lag), F.col("n"))
    kwargs = {"value": value, "time": time, "last_lag": last_lag}
    return dispatch_by_group_size(
        select_valid_values(series, groups, value, time),
        groups,
        small=functools.partial(_correlate_within_tasks, **kwargs),
        large=functools.partial(_correlate_across_tasks, **kwargs),
    )


def with_white_noise_bands(correlations: DataFrame) -> DataFrame:
    """Drop lag 0 and add the 95% and 99% white noise confidence bands."""
    bands = {"band95": Z_95 / F.sqrt("n"), "band99": Z_99 / F.sqrt("n")}
    return correlations.filter(F.col("lag") > 0).withColumns(bands).drop("n")


def max_correlogram_lag() -> Column:
    """Return the maximum lag shown in a correlogram of ``n`` observations."""
    return F.least(F.ceil(10 * F.log10("n")), F.col("n") - 1)


def with_bartlett_band(correlations: DataFrame, by: GroupKeys = ()) -> DataFrame:
    """Keep the correlogram lags and add Bartlett's 95% confidence band, which widens with the ACF at lower lags."""
    preceding_lags_window = (
        Window.partitionBy(*by)
        .orderBy("lag")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The sum includes lag 0, whose squared ACF is 1. At lag 0 the window frame is empty, so the sum is null.
    variance = (
        2 * F.sum(F.col("acf") * F.col("acf")).over(preceding_lags_window) - 1
    ) / F.col("n")
    band = F.when(F.isnotnull("acf"), F.coalesce(Z_95 * F.sqrt(variance), F.lit(0.0)))
    return (
        correlations.filter(F.col("lag") <= max_correlogram_lag())
        .withColumn("band", band)
        .drop("n")
    )


def _correlate_within_tasks(
    known: DataFrame, groups: GroupStats, value: str, time: str, last_lag: Column
) -> DataFrame:
    def compute_acf(values: np.ndarray, max_lag: int) -> np.ndarray:
        if np.ptp(values) == 0:
            return np.full(max_lag + 1, np.nan)
        fft_size = 1 << (len(values) + int(max_lag)).bit_length()
        lag_sums = np.fft.irfft(
            np.abs(np.fft.rfft(values - values.mean(), fft_size)) ** 2
        )
        return lag_sums[: max_lag + 1] / lag_sums[0]

    packed_df = pack_series(known, groups, value, time).withColumn(
        "_last_lag", last_lag
    )
    acf_df = apply_kernel(
        packed_df, groups, compute_acf, ["values", "_last_lag"], "values array<double>"
    )
    return _clean_correlations(
        acf_df.select(*groups, "n", F.posexplode_outer("values").alias("lag", "acf")),
        groups,
    )


def _correlate_across_tasks(
    known: DataFrame, groups: GroupStats, value: str, time: str, last_lag: Column
) -> DataFrame:
    """Compute the ACF of large series with a distributed four-step FFT.

    Each series is split into interleaved subsequences (``_strand``), with value ``t`` assigned to subsequence
    ``t mod num_subseqs``. Each subsequence is transformed independently and split into frequency bands. Each band
    is then transformed across subsequences, converted to a power spectrum and inverse-transformed. Finally, each
    subsequence is inverse-transformed. Complex numbers are serialized as pairs of doubles.
    """
    subseq_length = 1 << max(groups.limit // 4, 1).bit_length()

    def twiddle_factors(subseq_index: int, num_subseqs: int) -> np.ndarray:
        return np.exp(
            -1j
            * np.pi
            * subseq_index
            / (num_subseqs * subseq_length)
            * np.arange(subseq_length + 1)
        )

    def forward_fft(
        values: np.ndarray, subseq_index: int, num_subseqs: int
    ) -> list[np.ndarray]:
        spectrum = np.fft.rfft(values, 2 * subseq_length) * twiddle_factors(
            subseq_index, num_subseqs
        )
        return [
            band.view(float)
            for band in np.array_split(spectrum, min(num_subseqs, subseq_length))
        ]

    def autocorrelate_band(tiles: np.ndarray) -> list[np.ndarray]:
        power = np.abs(np.fft.fft(np.stack(tiles).view(complex), axis=0)) ** 2
        return list(np.ascontiguousarray(np.fft.ifft(power, axis=0)).view(float))

    def inverse_fft(
        tiles: np.ndarray, subseq_index: int, num_subseqs: int
    ) -> np.ndarray:
        return np.fft.irfft(
            np.concatenate(tiles).view(complex)
            / twiddle_factors(subseq_index, num_subseqs)
        )[: subseq_length + 1]

    series_cols = [*groups, "n", "_variance", "_strands"]

    def apply_and_transpose(
        df: DataFrame,
        kernel: Callable,
        input_cols: Sequence[str],
        old_axis: str,
        new_axis: str,
    ) -> DataFrame:
        tiled_df = apply_kernel(
            df,
            [*series_cols, old_axis],
            kernel,
            input_cols,
            "_tiles array<array<double>>",
        )
        exploded_df = tiled_df.select(
            *series_cols,
            old_axis,
            F.posexplode_outer("_tiles").alias(new_axis, "_tile"),
        )
        return exploded_df.groupBy(*series_cols, new_axis).agg(
            collect_ordered("_tile", old_axis).alias("_tiles")
        )

    variance = F.when(has_multiple_values(value), F.var_pop(value))
    with_stats_df = with_group_aggregates(
        known, groups, n=F.count("*"), _mean=F.avg(value), _variance=variance
    )
    subseqs_df = (
        with_position(with_stats_df, groups, [time])
        .withColumn("_strands", F.ceil(F.col("n") / subseq_length))
        .groupBy(*series_cols, (F.col(POSITION) % F.col("_strands")).alias("_strand"))
        .agg(collect_ordered(F.col(value) - F.col("_mean"), POSITION).alias("values"))
    )
    bands_df = apply_and_transpose(
        subseqs_df, forward_fft, ["values", "_strand", "_strands"], "_strand", "_band"
    )
    correlated_df = apply_and_transpose(
        bands_df, autocorrelate_band, ["_tiles"], "_band", "_strand"
    )
    lag_sums_df = apply_kernel(
        correlated_df,
        [*series_cols, "_strand"],
        inverse_fft,
        ["_tiles", "_strand", "_strands"],
        "_sums array<double>",
    )
    acf_df = lag_sums_df.select(
        *series_cols, "_strand", F.posexplode_outer("_sums").alias("_turn", "_sum")
    ).withColumns(
        {
            "lag": F.col("_turn") * F.col("_strands") + F.col("_strand"),
            "acf": F.try_divide("_sum", F.col("n") * F.col("_variance")),
        }
    )
    return _clean_correlations(acf_df.filter(F.col("lag") <= last_lag), groups)


def _clean_correlations(acf_df: DataFrame, groups: GroupStats) -> DataFrame:
    """Set undefined correlations to null and the correlation at lag ``n``, which has no pairs, to exactly 0."""
    acf = F.when(F.col("lag") < F.col("n"), F.col("acf")).otherwise(0.0)
    is_defined = F.isnotnull("acf") & ~F.isnan("acf")
    return acf_df.select(
        *groups, "n", F.col("lag").cast("int"), F.when(is_defined, acf).alias("acf")
    )


def sparse_autocorrelations(
    counts_df: DataFrame,
    by: GroupKeys,
    value: str,
    lags: Sequence[int],
    time: str = PICKUP,
) -> DataFrame:
    """Compute the ACF at a few lags, in hours, for sparse hourly counts where a missing hour means zero.

    All series span the same ``n`` hours, from the table's first hour to its last. Missing hours are
    accounted for in closed form and never materialized.
    """
    y, hour = F.col(value).cast("double"), F.col(time)
    lagged_df = null_safe_join(
        with_hour_lags(counts_df, by, value, lags, time),
        time_ranges(counts_df, [], time),
        [],
    )
    n = hours_between(RANGE_START, RANGE_END) + 1
    mean = F.sum(y) / n
    observed_hours = F.count("*")
    sum_squares = (
        observed_hours * (F.var_pop(y) + F.pow(F.avg(y) - mean, 2))
        + (n - observed_hours) * mean * mean
    )
    sum_squares = F.when(has_multiple_values(y) | (observed_hours < n), sum_squares)

    def sum_or_zero(term: Column) -> Column:
        return F.coalesce(F.sum(term), F.lit(0.0))

    def acf_at_lag(lag: int) -> Column:
        leading_sum = sum_or_zero(F.when(add_hours(hour, lag) <= F.col(RANGE_END), y))
        trailing_sum = sum_or_zero(
            F.when(add_hours(hour, -lag) >= F.col(RANGE_START), y)
        )
        num_pairs = F.greatest(n - lag, F.lit(0))
        sum_products = sum_or_zero(y * F.col(f"lag_{lag}")) - mean * (
            leading_sum + trailing_sum - num_pairs * mean
        )
        return F.struct(
            F.lit(lag).alias("lag"),
            F.try_divide(sum_products, sum_squares).alias("acf"),
        )

    summary_df = lagged_df.groupBy(*by, RANGE_START, RANGE_END).agg(
        n.alias("n"),
        mean.alias("mean_demand"),
        F.array(*map(acf_at_lag, lags)).alias("_lags"),
    )
    return summary_df.select(*by, "n", "mean_demand", F.inline("_lags")).select(
        *by, "lag", "n", "mean_demand", "acf"
    )
