"""Streaming jobs that output one row per order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.operators.cleaning import filter_from_start_date
from comeback.operators.features import ID_COLUMNS
from comeback.operators.targets import TARGET_COLUMNS, rank_by_position, with_int_rank
from comeback.schemas import AMOUNT_COLUMNS, ORDER_COLUMNS
from comeback.session import resolve_work_dir
from comeback.sources.inputs import stream_table
from comeback.sources.ledger import OrderLedger
from comeback.sources.stored_table import StoredTable
from comeback.streaming.runner import (
    deduplicate_stream,
    empty_dataframe_like,
    process_available,
)


def deduplicate_orders(feed: DataFrame) -> DataFrame:
    """Drop orders before the start date and deduplicate the stream, regardless of how late duplicates arrive."""
    # The state store compares keys as bytes, so normalize -0.0 to 0.0 to match batch semantics.
    normalized_amounts = {name: F.col(name) + 0.0 for name in AMOUNT_COLUMNS}
    return deduplicate_stream(
        filter_from_start_date(feed)
        .select(*ORDER_COLUMNS)
        .withColumns(normalized_amounts)
    )


def stream_clean_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append incoming orders to a table, dropping redeliveries, duplicates and orders before the start date."""
    job_dir = f"{resolve_work_dir(spark, work_dir)}/streamed_orders"
    orders = deduplicate_orders(stream_table(spark, data_dir, "order_feed"))
    table = StoredTable(spark, f"{job_dir}/table")
    process_available(orders, job_dir, table.append)
    return table.read() if table.exists() else empty_dataframe_like(orders)


def stream_order_targets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each order's rank, time gaps and label, updating existing rows on out-of-order arrivals.

    Orders are stored in a table because per-customer streaming state would grow too large for a shared account.
    """
    job_dir = f"{resolve_work_dir(spark, work_dir)}/streamed_targets"
    orders = filter_from_start_date(stream_table(spark, data_dir, "order_feed")).drop(
        "received_at"
    )
    ledger = OrderLedger(
        f"{job_dir}/table", empty_dataframe_like(orders), positions=True
    )
    process_available(orders, job_dir, lambda batch, _: ledger.receive(batch))
    return with_int_rank(rank_by_position(ledger.read())).select(
        *ID_COLUMNS, "customer_order_rank", *TARGET_COLUMNS
    )
