"""Fault injection helpers that simulate node failures: interrupted writes and executor loss."""

import itertools
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

from comeback.sources import files


class Stop(Exception):
    """Raised to simulate a job failure."""


class _UnfinishedWriter:
    def __init__(self, df: DataFrame):
        self._rows = df

    def parquet(self, path: str) -> None:
        self._rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
        raise Stop


@contextmanager
def stop_at_write(number: int) -> Iterator[None]:
    """Make the `number`th table write leave its data files without a `_SUCCESS` marker, then raise `Stop`."""
    write_counter = itertools.count(1)
    original_writer = files.marked_writer

    def create_writer(df: DataFrame):
        return (
            _UnfinishedWriter(df)
            if next(write_counter) == number
            else original_writer(df)
        )

    with mock.patch.object(files, "marked_writer", create_writer):
        yield


@contextmanager
def losing_executors(
    spark: SparkSession, times: int = 3, every_seconds: float = 1.0
) -> Iterator[None]:
    """Simulate executor loss by periodically dropping cached partitions and shuffle output while the block runs."""
    stop_event = threading.Event()
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()

    def drop_executor_data() -> None:
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            for rdd_id in java_context.getPersistentRDDs().keySet().toArray():
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_executor_data)
        try:
            yield
        finally:
            stop_event.set()
            future.result()
