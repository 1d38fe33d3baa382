"""Statistics for box, letter-value and violin plots. All functions ignore null values."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.functions.values import has_multiple_values
from curbpulse.operators.groups import GroupStats, GroupKeys, null_safe_join
from curbpulse.operators.outliers import fence_columns, is_outlier
from curbpulse.operators.quantiles import QUARTILES, quantiles, with_quantiles
from curbpulse.workspace import materialize

DENSITY_POINTS = 100
# The evaluation grid extends this many bandwidths beyond the data range.
DENSITY_MARGIN = 2
# Kernel cutoff in bandwidths. Beyond it, a Gaussian kernel is below 2e-22 of its peak.
KERNEL_RADIUS = 10
# Grid points aggregated and shuffled per row. A single row for the whole grid would be too wide for Spark codegen.
POINTS_PER_ROW = 20


def box_summary(rows: DataFrame, by: GroupKeys, value: str) -> DataFrame:
    """Compute each group's quartiles, fences, whiskers (most extreme values within the fences) and outlier count."""
    value_col = F.col(value).cast("double")
    fences_df = with_quantiles(
        rows.dropna(subset=[value]), by, value, QUARTILES
    ).withColumns(fence_columns())
    box_columns = [*QUARTILES, "iqr", "lower", "upper"]
    summary_df = fences_df.groupBy(*by, *box_columns).agg(
        F.count("*").alias("n"),
        F.least(F.min(F.when(value_col >= F.col("lower"), value_col)), "q1").alias(
            "whisker_low"
        ),
        F.greatest(F.max(F.when(value_col <= F.col("upper"), value_col)), "q3").alias(
            "whisker_high"
        ),
        F.count_if(is_outlier(value_col)).alias("n_outliers"),
    )
    return summary_df.select(
        *by, "n", *box_columns, "whisker_low", "whisker_high", "n_outliers"
    )


def letter_values(rows: DataFrame, by: GroupKeys, value: str) -> DataFrame:
    """Compute each group's nested quantile intervals, excluding 1/4, 1/8, 1/16, ... of the values in each tail.

    A group of n values gets ``max(floor(log2(n)) - 3, 1)`` levels (Hofmann, Wickham and Kafadar, 2017).
    """
    rows = rows.dropna(subset=[value])
    groups = GroupStats.of(rows, by)
    levels = range(1, max(groups.largest.bit_length() - 4, 1) + 1)
    probabilities = {f"lower_{level}": 0.5 ** (level + 1) for level in levels}
    probabilities |= {f"upper_{level}": 1 - 0.5 ** (level + 1) for level in levels}
    intervals = [
        F.struct(
            F.lit(level).alias("level"),
            F.col(f"lower_{level}").alias("lower"),
            F.col(f"upper_{level}").alias("upper"),
        )
        for level in levels
    ]
    levels_df = quantiles(rows, groups, value, probabilities, n=F.count("*")).select(
        *groups, "n", F.inline(F.array(*intervals))
    )
    return levels_df.filter(
        (F.col("level") == 1) | (F.col("n") >= F.pow(2, F.col("level") + 3))
    ).drop("n")


def kernel_density(
    rows: DataFrame, by: GroupKeys, value: str, bins_per_bandwidth: int | None = None
) -> DataFrame:
    """Compute each group's Gaussian KDE at 100 evenly spaced points, using Scott's (1992) bandwidth rule.

    Equal values are pre-aggregated into weights before the kernels are summed. For high-cardinality data,
    set ``bins_per_bandwidth`` to replace nearby values with their bin mean instead; 64 bins keep the error
    under 0.2% of the peak density. Groups with fewer than two distinct values are omitted.
    """
    values_df = rows.select(*by, F.col(value).cast("double").alias("_value")).dropna(
        subset=["_value"]
    )
    value_col, bandwidth, start, step = (
        F.col(name) for name in ("_value", "_bandwidth", "_start", "_step")
    )

    weight = F.count("*").alias("_weight")
    if bins_per_bandwidth is None:
        weighted_df = materialize(values_df.groupBy(*by, "_value").agg(weight))
        grid_params_df = materialize(_kde_grid_params(weighted_df, by))
    else:
        grid_params_df = materialize(
            _kde_grid_params(values_df.withColumn("_weight", F.lit(1)), by)
        )
        binned = null_safe_join(values_df, grid_params_df, by).groupBy(
            *by, F.floor((value_col - start) / bandwidth * bins_per_bandwidth)
        )
        weighted_df = binned.agg(F.avg(value_col).alias("_value"), weight).select(
            *by, "_value", "_weight"
        )

    def sum_kernels(point: Column) -> Column:
        z = (start + step * point - value_col) / bandwidth
        return F.sum(
            F.when(
                point.between(F.col("_from"), F.col("_to")),
                F.col("_weight") * F.exp(-0.5 * z * z),
            )
        )

    # Explode each value to all rows of its grid, so no join is needed to fill points outside every kernel's radius.
    kernel_sums_df = (
        null_safe_join(weighted_df, grid_params_df, by)
        .filter(bandwidth.isNotNull())
        .withColumn(
            "_from", F.floor((value_col - start - KERNEL_RADIUS * bandwidth) / step)
        )
        .withColumn(
            "_to", F.ceil((value_col - start + KERNEL_RADIUS * bandwidth) / step)
        )
        .withColumn(
            "_first", F.explode(F.lit(list(range(0, DENSITY_POINTS, POINTS_PER_ROW))))
        )
        .groupBy(*grid_params_df.columns, "_first")
        .agg(
            F.array(
                *(
                    sum_kernels(F.col("_first") + offset)
                    for offset in range(POINTS_PER_ROW)
                )
            ).alias("_sums")
        )
        .select("*", F.posexplode("_sums").alias("_place", "_sum"))
    )
    point = F.col("_first") + F.col("_place")
    density = F.coalesce("_sum", F.lit(0.0)) / (
        F.col("_n") * bandwidth * math.sqrt(2 * math.pi)
    )
    return kernel_sums_df.select(
        *by,
        point.alias("point"),
        (start + step * point).alias("x"),
        density.alias("density"),
    )


def _kde_grid_params(weighted_df: DataFrame, by: GroupKeys) -> DataFrame:
    """Compute the sample size, bandwidth, grid start and grid step for each group with a positive bandwidth.

    Spark has no weighted variance, and the sum-of-squares formula is numerically unstable far from zero. Instead,
    compute the built-in variance per weight and pool the results. A group of n values has fewer than sqrt(2n)
    distinct weights.
    """
    weight_stats_df = weighted_df.groupBy(*by, "_weight").agg(
        F.sum("_weight").alias("_n"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.avg("_value").alias("_centre"),
        F.when(has_multiple_values("_value"), F.var_pop("_value"))
        .otherwise(0.0)
        .alias("_variance"),
    )
    n = F.sum("_n")
    low = F.min("_low")
    high = F.max("_high")
    window = Window.partitionBy(*by)
    offset = F.col("_centre") - F.sum(F.col("_n") * F.col("_centre")).over(
        window
    ) / n.over(window)
    sum_of_squares = F.sum(
        F.col("_n") * (F.col("_variance") + F.col("_offset") * F.col("_offset"))
    )
    bandwidth = F.when(
        low < high, F.sqrt(F.try_divide(sum_of_squares, n - 1)) * F.pow(n, -0.2)
    )
    centred_df = weight_stats_df.withColumn("_offset", offset)
    grid_params_df = centred_df.groupBy(*by).agg(
        n.alias("_n"),
        bandwidth.alias("_bandwidth"),
        (low - DENSITY_MARGIN * bandwidth).alias("_start"),
        ((high - low + 2 * DENSITY_MARGIN * bandwidth) / (DENSITY_POINTS - 1)).alias(
            "_step"
        ),
    )
    return grid_params_df.filter(F.col("_bandwidth") > 0)
