"""Filters and deduplicates the order log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.rules import START_DATE
from comeback.schemas import ORDER_COLUMNS


def filter_from_start_date(
    orders: DataFrame, start_date: date = START_DATE
) -> DataFrame:
    return orders.filter(F.col("order_date") >= F.lit(start_date))


def filter_successful(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("is_failed") == 0)


def filter_eligible_orders(
    order_log: DataFrame,
    count_failed_orders: bool = False,
    start_date: date = START_DATE,
) -> DataFrame:
    """Return orders on or after `start_date`, optionally including failed ones. Does not deduplicate."""
    valid_orders = filter_from_start_date(order_log, start_date)
    return valid_orders if count_failed_orders else filter_successful(valid_orders)


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order, keeping the smallest order_id among duplicates if that column exists.

    Partial aggregation collapses even a very large group of duplicates before the shuffle.
    """
    if "order_id" not in orders.columns:
        return orders.distinct()
    return (
        orders.groupBy(*ORDER_COLUMNS)
        .agg(F.min("order_id").alias("order_id"))
        .select("order_id", *ORDER_COLUMNS)
    )


def clean_orders(order_log: DataFrame, start_date: date = START_DATE) -> DataFrame:
    """Drop duplicates and orders dated before `start_date`. Failed orders are kept."""
    return deduplicate_orders(filter_from_start_date(order_log, start_date))


def with_content_id(orders: DataFrame) -> DataFrame:
    """Add a deterministic content hash as order_id to input that lacks one, to break ties within the same hour.

    Deduplication compares the order columns, never this hash, so a collision cannot drop an order.
    """
    return orders.withColumn(
        "order_id", F.xxhash64(F.to_json(F.struct(*ORDER_COLUMNS)))
    )


def summarize_cleaning(
    order_log: DataFrame, start_date: date = START_DATE
) -> DataFrame:
    """Return a single row of counts for each cleaning step: early dates, then duplicates, then failed orders."""
    row_count = F.col("count")
    is_valid = F.col("order_date") >= F.lit(start_date)
    count_exprs = {
        "total_rows": row_count,
        "early_rows": F.when(~is_valid, row_count),
        "surplus_copies": F.when(is_valid, row_count - 1),
    }
    return (
        order_log.groupBy(*ORDER_COLUMNS)
        .count()
        .agg(
            *[
                F.coalesce(F.sum(expr), F.lit(0)).alias(name)
                for name, expr in count_exprs.items()
            ],
            F.count_if(is_valid).alias("clean_rows"),
            F.count_if(is_valid & (F.col("is_failed") == 1)).alias("failed_rows"),
            F.count_if(is_valid & (F.col("is_failed") == 0)).alias("successful_rows"),
        )
    )
