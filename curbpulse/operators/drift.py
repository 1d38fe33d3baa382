"""Distribution drift detection across source files, relative to a baseline file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.values import count_true, finite_or_null
from curbpulse.operators.profile import column_name_from_position, unpivot_numeric
from curbpulse.operators.quantiles import ranked_values, value_at_rank
from curbpulse.schema import SOURCE_FILE
from curbpulse.workspace import materialize

NUM_BINS = 10
# Missing and non-finite values go into an extra bin after the regular ones.
MISSING_BIN = NUM_BINS
MIN_BIN_PROPORTION = 0.0001
DRIFT_THRESHOLD = 0.1


def population_stability(
    df: DataFrame,
    columns: Sequence[str],
    file_col: str = SOURCE_FILE,
    baseline: str | None = None,
) -> DataFrame:
    """Compute the population stability index (PSI) per file and column, binned by the baseline file's deciles.

    The baseline defaults to the first file by name.
    """
    if baseline is None:
        baseline = df.select(file_col).distinct().agg(F.min(file_col)).first()[0]
    is_baseline = F.col(file_col) == F.lit(baseline)
    edges = _decile_edges(df.filter(is_baseline), columns)
    bins = F.array(
        *(
            _bin_index(name, edges.get(position, []))
            for position, name in enumerate(columns)
        )
    )
    counts_df = (
        df.select(file_col, F.posexplode(bins).alias("position", "_bin"))
        .groupBy(file_col, "position", "_bin")
        .count()
    )

    def compute_proportion(bin_index: int) -> Column:
        bin_count = F.sum(F.when(F.col("_bin") == bin_index, F.col("count")))
        return F.greatest(bin_count / F.sum("count"), F.lit(MIN_BIN_PROPORTION))

    proportions_df = materialize(
        counts_df.groupBy(file_col, "position").agg(
            F.sum("count").alias("n_rows"),
            F.array(*map(compute_proportion, range(MISSING_BIN + 1))).alias("_shares"),
        )
    )
    expected_df = proportions_df.filter(is_baseline).select(
        "position", F.col("_shares").alias("_expected")
    )
    terms = F.zip_with(
        "_shares",
        "_expected",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    psi_df = proportions_df.join(expected_df, "position").select(
        file_col, column_name_from_position(columns), "n_rows", psi.alias("psi")
    )
    return psi_df.withColumn("drifted", F.col("psi") > DRIFT_THRESHOLD)


def _decile_edges(df: DataFrame, columns: Sequence[str]) -> dict[int, list[float]]:
    """Return each column's distinct decile cut points (at most nine), keyed by column position."""
    ranked_df = ranked_values(unpivot_numeric(df, columns), ["position"], "number")
    deciles = [
        value_at_rank(F.ceil(decile * F.col("n") / NUM_BINS) - 1)
        for decile in range(1, NUM_BINS)
    ]
    return dict(
        ranked_df.groupBy("position").agg(F.array_distinct(F.array(*deciles))).collect()
    )


def _bin_index(name: str, edges: Sequence[float]) -> Column:
    return F.when(finite_or_null(name).isNull(), MISSING_BIN).otherwise(
        count_true(F.col(name) > edge for edge in edges)
    )
