"""Helpers for streaming queries that process all available data exactly once and then stop."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from comeback.operators.frames import create_small_dataframe
from comeback.session import cached, session_setting
from comeback.sources.stored_table import StoredTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_query_start_lock = threading.Lock()


def empty_dataframe_like(stream: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the stream's schema."""
    return create_small_dataframe(stream.sparkSession, [], stream.schema.toDDL())


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream regardless of how late duplicates arrive. Intended for use with `process_available`.

    Spark's streaming deduplication shuffles every duplicate to the task that owns its key, whereas partial aggregation
    collapses hot keys before the shuffle. A row is new if its first and latest micro-batch timestamps are equal.
    """
    timed_df = stream.withColumn("_batch", F.current_timestamp())
    seen_df = timed_df.groupBy(*stream.columns).agg(
        F.min("_batch").alias("_first"), F.max("_batch").alias("_latest")
    )
    return seen_df.filter(F.col("_first") == F.col("_latest")).drop("_first", "_latest")


def process_available(
    stream: DataFrame, job_dir: str, process_batch: Callable[[DataFrame, str], None]
) -> None:
    """Call `process_batch` with each new micro-batch and its identifying tag, checkpointing under `job_dir`.

    After a restart, an interrupted batch is replayed with the same rows and tag.
    """

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Materialize the whole batch to commit the streaming state and let Spark decide whether it is small
            # enough to broadcast.
            batch.count()
            process_batch(batch, f"batch_{batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_cached_batch)
        .option("checkpointLocation", f"{job_dir}/progress")
        .trigger(availableNow=True)
    )
    query = _start_with_state_store(writer, stream.sparkSession)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_sums(
    stream: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
    job_dir: str,
    key: list[str],
) -> DataFrame:
    """Incrementally maintain a table equal to `agg_fn` over the whole stream. All non-key columns must be additive."""
    table = StoredTable(stream.sparkSession, f"{job_dir}/table", key)

    def upsert_totals(batch: DataFrame, tag: str) -> None:
        totals = agg_fn(batch)
        if table.exists():
            sum_exprs = [F.sum(name).alias(name) for name in totals.drop(*key).columns]
            totals = (
                totals.unionByName(table.lookup(totals)).groupBy(key).agg(*sum_exprs)
            )
        table.upsert(totals, tag)

    process_available(stream, job_dir, upsert_totals)
    return table.read() if table.exists() else agg_fn(empty_dataframe_like(stream))


def _start_with_state_store(
    writer: DataStreamWriter, spark: SparkSession
) -> StreamingQuery:
    """Start the query with RocksDB unless a state store is configured, since state is unbounded without a watermark."""
    with _query_start_lock, session_setting(
        spark, STATE_STORE_SETTING, spark.conf.get(STATE_STORE_SETTING, ROCKS_DB)
    ):
        return writer.start()
