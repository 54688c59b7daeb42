"""Spark session setup and helpers for checkpointing, staging and caching intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from comeback.errors import StorageError
from comeback.sources import files

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("comeback").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise StorageError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="comeback-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return `work_dir`, defaulting to a new warehouse directory so that results survive scratch storage cleanup.

    Local-mode sessions are treated as trial runs and default to a temporary directory.
    """
    if work_dir:
        return work_dir.rstrip("/")
    if _is_local_mode(spark):
        return tempfile.mkdtemp(prefix="comeback-results-")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/comeback-{uuid.uuid4().hex}"


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint_result(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small result to shared storage so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


class Staging:
    """Manages a new staging directory for intermediate tables under the checkpoint directory.

    The directory is removed when the `with` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = files.ManagedFolder(
            spark, shared_folder(spark), "comeback-staged"
        )

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def stage(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize `rows` as Parquet, which survives executor loss and allows column pruning on later reads."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path, compression=compression)
        return self._spark.read.schema(rows.schema).parquet(path)


def stage_table(rows: DataFrame) -> DataFrame:
    """Stage a table that a job's returned DataFrame depends on. It is removed when the application ends."""
    return Staging(rows.sparkSession).stage(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Partitions are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_rdd[T](values: RDD[T]) -> Iterator[RDD[T]]:
    """Cache an RDD for the duration of the `with` block. Partitions that do not fit in memory spill to disk."""
    values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield values
    finally:
        values.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session setting for the duration of the `with` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
