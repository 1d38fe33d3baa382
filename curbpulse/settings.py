"""Job defaults and the Spark config keys that override them."""

from pyspark.sql import SparkSession

# History starts strictly after HISTORY_CUTOFF. Hours after FUTURE_CUTOFF are considered implausible.
HISTORY_CUTOFF = "2024-12-31 23:00:00"
FUTURE_CUTOFF = "2025-12-31 00:00:00"

SOURCE_SETTING = "spark.curbpulse.source"
DEFAULT_SOURCE = "data/raw"

GROUP_LIMIT_SETTING = "spark.curbpulse.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000


def get_default_source(spark: SparkSession) -> str:
    """Return the default source path for the monthly trip files."""
    return spark.conf.get(SOURCE_SETTING, DEFAULT_SOURCE)


def group_limit(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum rows per group (series, file or zone) that one task may process without splitting.

    For smaller tables, the limit drops to a quarter of the row count to avoid idle tasks. It never drops
    below a fifth of the configured limit, where the extra stages outweigh the benefit of splitting.
    """
    configured_limit = int(
        spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
    )
    return min(configured_limit, max(total_rows // 4, configured_limit // 5, 1))


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle on this cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
