"""Predefined queries over a data directory, each with the signature ``(spark, data_dir)``.

The directory contains ``trips``, ``hourly_raw``, ``hourly_series``, ``hourly_files``, ``zones`` and ``weather_obs``
as ``<name>.parquet``. Queries that run a job use a new output directory under ``spark.checkpoint.dir``.

Queries that can be expressed in plain SQL have an equivalent DuckDB statement named ``<NAME>_SQL``, and
the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
