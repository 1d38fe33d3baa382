"""Table writers. Each overwrites its target, logs the row count and returns a DataFrame of the written data.

A target is a folder of part files whose names sort in row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbpulse.reporting import log
from curbpulse.sources.folders import SUCCESS_MARKER, literally, glob_entries
from curbpulse.sources.tables import CSV_DIALECT, read_csv

FOLDER_KEY = "part"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite a folder unless it holds a table or the partial output of an interrupted write."""
    if glob_entries(spark, f"{literally(path)}/{SUCCESS_MARKER}"):
        return
    for entry in glob_entries(spark, f"{literally(path)}/*"):
        if not (
            entry.name.startswith(("part-", "_", "."))
            or (entry.is_folder and "=" in entry.name)
        ):
            raise FileExistsError(
                f"{path} holds {entry.name}, which is no part of a table, so it was not replaced."
            )


def _save(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    _require_replaceable(df.sparkSession, path)
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.save(
        path, file_format, "overwrite", list(partition_by), **options
    )
    log.info(
        "wrote %d rows of %d columns to %s",
        observation.get["rows"],
        len(df.columns),
        path,
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Snappy-compressed Parquet, partitioned by the ``partition_by`` columns."""
    _save(
        df,
        path,
        "parquet",
        partition_by,
        compression="snappy",
        partitionOverwriteMode="static",
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(literally(path))
        .select(df.columns)
    )


def write_parquet_split(
    df: DataFrame, path: str, partition_col: str, folders: int
) -> DataFrame:
    """Write Parquet partitioned by a low-cardinality column with at most ``folders`` distinct values.

    By default each task would sort all its rows by that column. To avoid the sort, a session setting is overridden
    for the duration of the write so that each task keeps one file open per output partition.
    """
    conf = df.sparkSession.conf
    previous_limit = conf.get(OPEN_FILES_SETTING)
    # Spark falls back to sorting as soon as it reaches the concurrent writer limit, so allow one extra.
    conf.set(OPEN_FILES_SETTING, max(int(previous_limit), folders + 1))
    try:
        return write_parquet(df, path, [partition_col])
    finally:
        conf.set(OPEN_FILES_SETTING, previous_limit)


def write_parquet_per_key(
    df: DataFrame, path: str, keys_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Overwrite one sorted Parquet partition per value in the single string column of ``keys_df``.

    Other partitions are left untouched. The existing partition of a key with no rows is replaced by an empty table.
    Keys may contain arbitrary text, so partition names combine the sanitized key with its hash.
    """
    spark, [key] = df.sparkSession, keys_df.columns
    sanitized_key = F.left(F.regexp_replace(key, r"[^A-Za-z0-9-]+", "_"), F.lit(64))
    partition_col = F.concat_ws("-", sanitized_key, F.hex(F.xxhash64(key))).alias(
        FOLDER_KEY
    )
    existing_dirs = {
        entry.name for entry in glob_entries(spark, f"{literally(path)}/{FOLDER_KEY}=*")
    }
    output_df = df.select("*", partition_col)
    options = {"compression": "snappy", "partitionOverwriteMode": "dynamic"}
    _save(
        output_df.orderBy(FOLDER_KEY, *order_by),
        path,
        "parquet",
        [FOLDER_KEY],
        **options,
    )
    for (name,) in (
        keys_df.subtract(df.select(key)).select(partition_col).toLocalIterator()
        if existing_dirs
        else ()
    ):
        if f"{FOLDER_KEY}={name}" in existing_dirs:
            _save(df.limit(0), f"{path}/{FOLDER_KEY}={name}", "parquet")
    return (
        spark.read.schema(output_df.schema).parquet(literally(path)).select(df.columns)
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header. Timestamps use ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only if nonzero."""
    timestamp_cols = {
        name: F.col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    _save(df.withColumns(timestamp_cols), path, "csv", **CSV_DIALECT)
    # Multiline mode makes files unsplittable, so enable it only when a string column could contain line breaks.
    return read_csv(
        df.sparkSession,
        literally(path),
        df.schema,
        multi_line="string" in dict(df.dtypes).values(),
    )


def has_supported_suffix(path: str | None) -> bool:
    """Return whether ``path`` has a suffix that :func:`write_by_suffix` supports."""
    return bool(path) and path.rstrip("/").endswith((".csv", ".parquet"))


def write_by_suffix(df: DataFrame, path: str | None) -> DataFrame:
    """Write CSV or Parquet based on the path's suffix. Skip the write if the path is missing or unsupported."""
    if has_supported_suffix(path):
        return (
            write_csv(df, path)
            if path.rstrip("/").endswith(".csv")
            else write_parquet(df, path)
        )
    if path:
        log.warning("wrote nothing: %s ends in neither .csv nor .parquet", path)
    return df
