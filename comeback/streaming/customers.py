"""Streaming jobs that maintain per-customer order counts, failure counts and baseline predictions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.functions.time import order_time
from comeback.operators.cleaning import clean_orders
from comeback.operators.customers import baseline_prediction
from comeback.operators.incremental import with_stored_id
from comeback.schemas import ORDER_COLUMNS
from comeback.session import resolve_work_dir
from comeback.sources.inputs import folder_for_input, read_table, stream_table
from comeback.sources.stored_table import StoredTable
from comeback.streaming.orders import deduplicate_orders
from comeback.streaming.runner import (
    deduplicate_stream,
    empty_dataframe_like,
    process_available,
)

CUSTOMER = ["customer_id"]


def stream_baseline_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the order count and baseline prediction of each customer in the feed, seeded from the order log."""
    job_dir = folder_for_input(
        spark, data_dir, "order_log", work_dir, "streamed_baseline"
    )
    history = StoredTable(spark, f"{job_dir}/history", ORDER_COLUMNS)
    history.replace(clean_orders(read_table(spark, data_dir, "order_log")), "log")
    table = StoredTable(spark, f"{job_dir}/table", CUSTOMER)
    table.replace(
        _aggregate_order_counts(
            _to_order_counts(history.read(), F.lit(True), in_feed=False)
        ),
        "log",
    )

    def upsert_counts(batch: DataFrame, tag: str) -> None:
        counts = _to_order_counts(
            with_stored_id(batch, history.near(batch)),
            F.col("stored_id").isNull(),
            in_feed=True,
        )
        stored_counts = table.lookup(batch.select(CUSTOMER).distinct()).select(
            counts.columns
        )
        table.upsert(_aggregate_order_counts(counts.unionByName(stored_counts)), tag)

    process_available(
        deduplicate_orders(stream_table(spark, data_dir, "order_feed")),
        job_dir,
        upsert_counts,
    )
    return table.read().filter("in_feed").drop("in_feed")


def stream_repeat_failures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag each customer as of the time their second failed order was received, and maintain their order counts."""
    job_dir = f"{resolve_work_dir(spark, work_dir)}/streamed_failures"
    orders = stream_table(spark, data_dir, "order_feed").select(
        "order_id", "customer_id", "is_failed", "received_at"
    )
    table = StoredTable(spark, f"{job_dir}/table", CUSTOMER)

    def upsert_counts(batch: DataFrame, tag: str) -> None:
        counts = _compute_failure_counts(batch)
        if table.exists():
            counts = _merge_failure_counts(counts.unionByName(table.lookup(counts)))
        table.upsert(counts, tag)

    process_available(deduplicate_stream(orders), job_dir, upsert_counts)
    customers = (
        table.read()
        if table.exists()
        else _compute_failure_counts(empty_dataframe_like(orders))
    )
    return customers.filter(F.col("failed_count") > 1).select(
        "customer_id",
        "order_count",
        "failed_count",
        F.get("first_failures", 1).alias("flagged_at"),
    )


def _to_order_counts(orders: DataFrame, is_new: Column, in_feed: bool) -> DataFrame:
    return orders.select(
        "customer_id",
        is_new.cast("long").alias("order_count"),
        order_time().alias("last_order_time"),
        F.lit(in_feed).alias("in_feed"),
    )


def _aggregate_order_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(CUSTOMER).agg(
        F.sum("order_count").alias("order_count"),
        F.max("last_order_time").alias("last_order_time"),
        baseline_prediction(F.sum("order_count")).alias("prediction"),
        F.bool_or("in_feed").alias("in_feed"),
    )


def _compute_failure_counts(orders: DataFrame) -> DataFrame:
    """Return each customer's counts and first two failure arrival times. The limit is applied before the shuffle."""
    failed = F.col("is_failed") == 1
    first_failures = (
        orders.filter(failed)
        .withColumn(
            "number",
            F.row_number().over(Window.partitionBy(CUSTOMER).orderBy("received_at")),
        )
        .filter(F.col("number") <= 2)
        .groupBy(CUSTOMER)
        .agg(F.sort_array(F.collect_list("received_at")).alias("first_failures"))
    )
    counts = orders.groupBy(CUSTOMER).agg(
        F.count("*").alias("order_count"), F.count_if(failed).alias("failed_count")
    )
    return counts.join(first_failures, CUSTOMER, "left")


def _merge_failure_counts(counts: DataFrame) -> DataFrame:
    """Merge each customer's stored and new counts, keeping the two earliest failure times."""
    return counts.groupBy(CUSTOMER).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("failed_count").alias("failed_count"),
        F.slice(F.sort_array(F.flatten(F.collect_list("first_failures"))), 1, 2).alias(
            "first_failures"
        ),
    )
