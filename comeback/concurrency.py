"""Utilities for running independent Spark jobs concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_SETTING = "spark.comeback.maxConcurrentJobs"
DEFAULT_MAX_CONCURRENT = 8


def run_concurrently[T](
    spark: SparkSession, tasks: Iterable[Callable[[], T]]
) -> list[T]:
    """Run tasks in a thread pool and return their results in input order.

    If a task fails, the others finish before its exception is raised. Fitting a model runs many short Spark jobs and
    leaves most cores idle between them, so fitting several at once improves utilization.
    """
    max_workers = int(
        spark.conf.get(MAX_CONCURRENT_SETTING, str(DEFAULT_MAX_CONCURRENT))
    )
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


class WeightedSemaphore:
    """Semaphore that limits the total weight held across threads."""

    def __init__(self):
        self._held = 0
        self._changed = threading.Condition()

    @contextmanager
    def holding(self, weight: int, limit: int) -> Iterator[None]:
        """Acquire `weight` for the duration of the context, blocking until the total fits within `limit`.

        A weight that exceeds the limit is acquired once nothing else is held.
        """
        with self._changed:
            self._changed.wait_for(
                lambda: not self._held or self._held + weight <= limit
            )
            self._held += weight
        try:
            yield
        finally:
            with self._changed:
                self._held -= weight
                self._changed.notify_all()
