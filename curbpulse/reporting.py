"""Logging helpers for job progress and reports. All output goes to the ``curbpulse`` logger."""

import contextlib
import logging
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame

from curbpulse.workspace import temporary_tables

log = logging.getLogger("curbpulse")

PREVIEW_ROWS = 100


@contextlib.contextmanager
def step(name: str, stores_result: bool = True) -> Iterator[None]:
    """Log a step's start and completion. Exceptions are logged and re-raised.

    If ``stores_result`` is set, the step's intermediate tables are no longer needed and are dropped on exit.
    """
    start_time = time.monotonic()
    log.info("%s: started", name)
    try:
        with temporary_tables() if stores_result else contextlib.nullcontext():
            yield
    except Exception as error:
        log.error("%s: failed: %s", name, error)
        raise
    log.info("%s: finished in %.1f s", name, time.monotonic() - start_time)


def log_rows(
    title: str, report: DataFrame, level: int = logging.INFO, is_stored: bool = True
) -> None:
    """Log a report row by row, limited to ``PREVIEW_ROWS`` if it is also stored as a table."""
    if not log.isEnabledFor(level):
        return
    for index, row in enumerate(
        report.take(PREVIEW_ROWS + 1) if is_stored else report.toLocalIterator()
    ):
        if is_stored and index == PREVIEW_ROWS:
            log.log(level, "%s: the stored table has the further lines", title)
        else:
            log.log(
                level,
                "%s: %s",
                title,
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )
