"""Streaming job that detects customers who were inactive for the full horizon, which finalizes a negative label."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions.time import add_hours
from comeback.operators.cleaning import filter_eligible_orders
from comeback.operators.targets import is_last_order, is_mature, get_latest_epoch_hour
from comeback.rules import HORIZON_HOURS
from comeback.session import resolve_work_dir
from comeback.sources.inputs import stream_table
from comeback.sources.ledger import OrderLedger
from comeback.sources.stored_table import StoredTable
from comeback.streaming.runner import empty_dataframe_like, process_available


def stream_lapsed_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the order log and maintain a row for each time a customer went 180 days without a successful order.

    The current time is the latest event time across all customers. A late-arriving order retracts any lapse it voids.
    """
    job_dir = f"{resolve_work_dir(spark, work_dir)}/lapses"
    orders = filter_eligible_orders(stream_table(spark, data_dir, "order_log")).select(
        "customer_id", "order_date", "order_hour"
    )
    ledger = OrderLedger(f"{job_dir}/visits", empty_dataframe_like(orders))
    table = StoredTable(spark, f"{job_dir}/table", ["customer_id", "last_order_time"])
    event_time_table = StoredTable(spark, f"{job_dir}/clock")

    def update_lapses(updated_orders: DataFrame) -> None:
        previous_hour = F.lit(
            event_time_table.read().first().hour if event_time_table.exists() else None
        ).cast("long")
        latest_hour = F.greatest(previous_hour, get_latest_epoch_hour(updated_orders))
        newly_lapsed = ledger.between(
            previous_hour - HORIZON_HOURS, latest_hour - HORIZON_HOURS
        ).filter(is_last_order())
        is_or_was_negative = (F.col("is_returning_customer") == 0) | (
            F.col("previous_label") == 0
        )
        changes = updated_orders.filter(
            is_mature(latest_hour) & is_or_was_negative
        ).unionByName(
            newly_lapsed.join(
                updated_orders, ["customer_id", "order_time"], "left_anti"
            )
        )
        table.upsert(
            changes.select(_lapse_columns()),
            remove=F.col("came_back_at") <= F.col("lapsed_at"),
        )
        event_time_table.replace(
            spark.range(1, numPartitions=1).select(latest_hour.alias("hour"))
        )

    process_available(
        orders, job_dir, lambda batch, _: ledger.receive(batch, update_lapses)
    )
    return table.read() if table.exists() else ledger.read().select(_lapse_columns())


def _lapse_columns() -> list[Column]:
    order_time = F.col("order_time")
    return [
        F.col("customer_id"),
        order_time.alias("last_order_time"),
        add_hours(order_time, F.lit(HORIZON_HOURS)).alias("lapsed_at"),
        add_hours(order_time, F.col("time_to_next_order")).alias("came_back_at"),
    ]
