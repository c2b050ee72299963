"""Shared job helpers for running independent steps concurrently and reporting small results."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from failwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 20


def run_concurrently(spark: SparkSession, steps: Iterable[Callable]) -> list:
    """Run steps concurrently, so that a step's small final stages do not leave the cluster idle.

    Returns the results in input order. If a step fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def report(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Write a result to a table and log its first rows."""
    stored_df = warehouse.replace(name, rows)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s\n%s",
            name,
            stored_df.limit(_MAX_LOGGED_ROWS).toPandas().to_string(index=False),
        )
    return stored_df
