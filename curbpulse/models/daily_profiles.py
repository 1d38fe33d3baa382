"""Daily demand profiles: each hour's share of a day's trips, with k-means clustering and PCA of those shares."""

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.clock import (
    HOURS_PER_DAY,
    MICROS_PER_HOUR,
    to_calendar_date,
    epoch_micros,
)
from curbpulse.models.features import select_observed_demand
from curbpulse.operators.groups import GroupKeys
from curbpulse.reporting import step
from curbpulse.schema import PICKUP, TAXI_DEMAND
from curbpulse.sources.sinks import write_parquet
from curbpulse.sources.tables import create_small_table
from curbpulse.workspace import materialize

PROFILE_DATE = "profile_date"
SHARES = "shares"
CLUSTER = "cluster_id"
SEED = 7
# Clustering has converged when no profile is closer to another centroid than to its own by more than this margin.
CONVERGENCE_MARGIN = 0.0005
# The mean of identical profiles can differ from them by this much due to floating-point error.
PROFILE_EQUALITY_TOLERANCE = 1e-12

_CENTROIDS_SCHEMA = f"{CLUSTER} int, n_profiles bigint, centre array<double>"
_PROJECTION_SCHEMA = (
    "component int, hour int, loading double, explained_variance double, explained_ratio double, "
    "n_profiles bigint, mean_share double"
)


def daily_profiles(series: DataFrame, by: GroupKeys = ()) -> DataFrame:
    """Compute the hourly ``shares`` of each day with all 24 on-the-hour demand values and a positive total."""
    is_on_the_hour = epoch_micros(PICKUP) % MICROS_PER_HOUR == 0
    hourly_df = (
        select_observed_demand(series, by)
        .where(is_on_the_hour)
        .withColumn("_hour", F.hour(PICKUP))
    )
    trips = F.col(TAXI_DEMAND).cast("double")
    trips_by_hour = F.array(
        *(F.max(F.when(F.col("_hour") == hour, trips)) for hour in range(HOURS_PER_DAY))
    )
    daily_df = hourly_df.groupBy(*by, to_calendar_date(PICKUP).alias(PROFILE_DATE)).agg(
        F.count("*").alias("_hours"),
        F.sum(trips).alias("_total"),
        trips_by_hour.alias("_trips"),
    )
    complete_df = daily_df.where(
        (F.col("_hours") == HOURS_PER_DAY) & (F.col("_total") > 0)
    )
    return complete_df.select(
        *by,
        PROFILE_DATE,
        F.transform("_trips", lambda x: x / F.col("_total")).alias(SHARES),
    )


def _with_feature_vectors(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(SHARES))


def _distances_to_centroids(centroids: np.ndarray) -> Column:
    @F.pandas_udf("array<double>")
    def compute_distances(shares: pd.Series) -> pd.Series:
        return pd.Series(
            list(np.linalg.norm(np.stack(shares)[:, None, :] - centroids, axis=2))
        )

    return compute_distances(SHARES)


def _assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    distances_df = profiles.withColumn("_distances", _distances_to_centroids(centroids))
    nearest_cluster = (
        F.array_position("_distances", F.array_min("_distances")) - 1
    ).cast("int")
    return distances_df.withColumn(CLUSTER, nearest_cluster).drop("_distances")


def _fit_initial_centroids(profiles: DataFrame, clusters: int) -> np.ndarray:
    """Fit centroids with Spark ML, or use the distinct profiles if there are too few. Unused centroids are ``inf``."""
    distinct_df = materialize(profiles.groupBy(SHARES).count())
    centroids = [row[SHARES] for row in distinct_df.take(clusters + 1)]
    if len(centroids) > clusters:
        k_means = KMeans(
            k=clusters,
            initMode="random",
            seed=SEED,
            maxIter=200,
            tol=1e-4,
            weightCol="count",
        )
        centroids = k_means.fit(_with_feature_vectors(distinct_df)).clusterCenters()
    return np.array(
        [*centroids, *[[np.inf] * HOURS_PER_DAY] * (clusters - len(centroids))]
    )


def _refine_centroids(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[DataFrame, list[Row]]:
    """Continue Lloyd's algorithm until each centroid is the mean of the profiles closest to it.

    Spark ML stops based on centroid movement and may leave a cluster empty. Here an empty cluster is reinitialized
    at the profile farthest from its centroid. Returns the cluster members, and each cluster's size and centroid.
    """
    mean_shares = F.array(
        *(F.avg(F.get(SHARES, hour)) for hour in range(HOURS_PER_DAY))
    )
    while True:
        assigned_df = _assign_clusters(profiles, centroids)
        cluster_stats = (
            assigned_df.groupBy(CLUSTER).agg(F.count("*"), mean_shares).collect()
        )
        centroids = np.full_like(centroids, np.inf)
        for cluster_id, _, centroid in cluster_stats:
            centroids[cluster_id] = centroid
        members_df = assigned_df.withColumn(
            "_distances", _distances_to_centroids(centroids.copy())
        )
        members_df = members_df.withColumn("distance", F.get("_distances", CLUSTER))
        max_distance_gap, max_distance, farthest_profile = members_df.agg(
            F.max(F.col("distance") - F.array_min("_distances")),
            F.max("distance"),
            F.max_by(SHARES, "distance"),
        ).first()
        if (
            0 < len(cluster_stats) < len(centroids)
            and max_distance > PROFILE_EQUALITY_TOLERANCE
        ):
            centroids[np.isinf(centroids[:, 0]).argmax()] = farthest_profile
        elif not cluster_stats or max_distance_gap <= CONVERGENCE_MARGIN:
            return members_df, cluster_stats


@step("profile clustering")
def run_clustering(
    series: DataFrame, output: str, by: Sequence[str] = (), clusters: int = 4
) -> DataFrame:
    """Cluster the daily profiles of all series with k-means. Write ``members``, and ``centres`` with cluster sizes."""
    spark = series.sparkSession
    profiles = materialize(daily_profiles(series, by))
    members_df, centroids = _refine_centroids(
        profiles, _fit_initial_centroids(profiles, clusters)
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: write_parquet(
            members_df.select(*by, PROFILE_DATE, CLUSTER, "distance"),
            f"{output}/members.parquet",
        ),
        lambda: write_parquet(
            create_small_table(spark, centroids, _CENTROIDS_SCHEMA),
            f"{output}/centres.parquet",
        ),
    )
    return written_df


@step("profile PCA")
def run_pca(
    series: DataFrame, output: str, by: Sequence[str] = (), components: int = 3
) -> DataFrame:
    """Fit PCA on the daily profiles of all series. Write the components as ``projection``, and each day's ``scores``.

    Each component's sign is chosen so that its largest-magnitude loading is positive. Both tables are empty
    unless there are more distinct profiles than components.
    """
    spark = series.sparkSession
    profiles = materialize(daily_profiles(series, by))
    rows = []
    if len(profiles.select(SHARES).distinct().take(components + 1)) > components:
        vectors_df = _with_feature_vectors(profiles)
        summary = Summarizer.metrics("count", "mean", "variance").summary(
            F.col("features")
        )
        model, (count, mean, variance) = run_concurrently(
            spark,
            lambda: PCA(k=components, inputCol="features").fit(vectors_df),
            lambda: vectors_df.select(summary).first()[0],
        )
        for component, (axis, ratio) in enumerate(
            zip(model.pc.toArray().T, model.explainedVariance), start=1
        ):
            loadings = axis * np.sign(axis[np.abs(axis).argmax()])
            explained = ratio * sum(variance)
            rows += [
                (component, hour, loadings[hour], explained, ratio, count, mean[hour])
                for hour in range(len(axis))
            ]
    projection = create_small_table(spark, rows, _PROJECTION_SCHEMA)
    written_df, _ = run_concurrently(
        spark,
        lambda: write_parquet(projection, f"{output}/projection.parquet"),
        lambda: write_parquet(
            project_profiles(profiles, projection), f"{output}/scores.parquet"
        ),
    )
    return written_df


def project_profiles(profiles: DataFrame, projection: DataFrame) -> DataFrame:
    """Apply a saved projection to :func:`daily_profiles` output, replacing the shares with ``score_<component>``."""
    scores = {
        f"score_{component}": sum(
            (F.get(SHARES, row.hour) - row.mean_share) * row.loading for row in rows
        )
        for component, rows in itertools.groupby(
            sorted(projection.collect()), lambda row: row.component
        )
    }
    return profiles.where(F.lit(bool(scores))).withColumns(scores).drop(SHARES)
