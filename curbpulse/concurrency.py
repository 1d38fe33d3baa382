"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in a thread pool and return their results in order.

    Each action inherits the caller's context variables, job group and scheduler pool.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit(action))
            for action in actions
        ]
    return [future.result() for future in futures]
