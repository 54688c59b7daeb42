"""Puts each customer's orders in sequence, and derives the gaps between them and the return label."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.columns import flag
from comeback.functions.time import order_hour_number, order_time, to_hour_number
from comeback.operators.cleaning import (
    filter_eligible_orders,
    deduplicate_orders,
    filter_from_start_date,
)
from comeback.operators.ordered import OrderedGroups, ScanSpec
from comeback.rules import HORIZON_HOURS, MISSING_GAP_HOURS, START_DATE

GAP_COLUMNS = ("time_since_last_order", "time_to_next_order")
TARGET_COLUMNS = (*GAP_COLUMNS, "is_returning_customer")

MAX_RANK_SENTINEL = 2**31


def sequence_key(orders: DataFrame) -> list[Column]:
    """How a customer's orders run: by time, then source rank (missing last), then order_id, where those exist."""
    tie_breakers = {
        "customer_order_rank": F.coalesce(
            F.col("customer_order_rank").cast("long"), F.lit(MAX_RANK_SENTINEL)
        ),
        "order_id": F.col("order_id"),
    }
    return [
        order_hour_number(),
        *[key for name, key in tie_breakers.items() if name in orders.columns],
    ]


def returning_label(
    hours_to_next: Column, horizon_hours: int = HORIZON_HOURS
) -> Column:
    """1 if the next order comes within the horizon, inclusive. A last order has 0, however recent it is."""
    return flag(hours_to_next <= horizon_hours)


def fill_missing_gap(gap: str, missing_gap_hours: float = MISSING_GAP_HOURS) -> Column:
    return F.coalesce(gap, F.lit(missing_gap_hours))


def sequence_orders(
    orders: DataFrame,
    *,
    without_copies: bool = False,
    among: Column | None = None,
    places: str | None = None,
    totals: Mapping[str, str] | None = None,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Add `order_time`, the order's `position` among the customer's, both gaps in hours, and the return label.

    `orders` is sampled for very large accounts, so it should be a stored table or a filter of one. Dropping copies
    here and not beforehand saves a shuffle. With `among`, only the rows that meet it have gaps and bound them.
    `places` names a column with the positions that each row takes up, and `totals` adds sums per customer.
    """
    scan = ScanSpec(
        position=None if places else "position",
        running={"position": places} if places else {},
        totals=totals or {},
        previous={"_previous_hour": "_hour"},
        following={"_next_hour": "_hour"},
    )
    hours = {
        "_hour": (
            order_hour_number() if among is None else F.when(among, order_hour_number())
        )
    }
    hours_to_next = F.col("_next_hour") - F.col("_hour")
    return (
        scan_customers(orders, hours, scan, without_copies)
        .withColumns(
            {
                "order_time": order_time(),
                "time_since_last_order": F.col("_hour") - F.col("_previous_hour"),
                "time_to_next_order": hours_to_next,
                "is_returning_customer": returning_label(hours_to_next, horizon_hours),
            }
        )
        .drop("_hour", "_previous_hour", "_next_hour")
    )


def scan_customers(
    orders: DataFrame,
    inputs: Mapping[str, Column],
    scan: ScanSpec,
    without_copies: bool,
) -> DataFrame:
    """Add the `inputs` to the orders, and then the columns that `scan` computes along each customer's sequence."""
    groups = OrderedGroups(orders, ["customer_id"], sequence_key(orders))
    if without_copies:
        return groups.scan(
            orders,
            scan,
            merge=lambda rows: deduplicate_orders(rows).withColumns(inputs),
        )
    return groups.scan(orders.withColumns(inputs), scan)


def rank_by_position(sequenced: DataFrame) -> DataFrame:
    """Replace the source's rank, which skips failed orders, with the 64-bit position among all attempts."""
    return sequenced.withColumn("customer_order_rank", F.col("position")).drop(
        "position"
    )


def with_int_rank(rows: DataFrame) -> DataFrame:
    """The rank in the log's own 32-bit type, for results that show it. One that does not fit raises an error."""
    return rows.withColumn(
        "customer_order_rank", F.col("customer_order_rank").cast("int")
    )


def compute_order_targets(
    orders: DataFrame, count_failed_orders: bool, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Every given row with its time, gaps and label; nothing is cleaned away.

    If failed orders count, all attempts form one sequence and are ranked anew. If not, gaps are measured between
    successful orders, the source's rank stays, and a failed order has no gaps and the label 0.
    """
    if count_failed_orders:
        return rank_by_position(sequence_orders(orders, horizon_hours=horizon_hours))
    return sequence_orders(
        orders, among=F.col("is_failed") == 0, horizon_hours=horizon_hours
    ).drop("position")


def compute_clean_targets(
    log: DataFrame,
    count_failed_orders: bool = False,
    start_date: date = START_DATE,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """The clean orders that count in the given mode, with their time, gaps and label."""
    rows = filter_eligible_orders(log, count_failed_orders, start_date)
    sequenced = sequence_orders(rows, without_copies=True, horizon_hours=horizon_hours)
    return (
        rank_by_position(sequenced)
        if count_failed_orders
        else sequenced.drop("position")
    )


def compute_dual_mode_targets(log: DataFrame) -> DataFrame:
    """Each clean order's rank, previous gap and label with and without failed orders, from one pass."""
    hours = {
        "attempt": order_hour_number(),
        "success": F.when(F.col("is_failed") == 0, order_hour_number()),
    }
    scan = ScanSpec(
        position="position",
        previous={f"previous_{kind}": kind for kind in hours},
        following={f"next_{kind}": kind for kind in hours},
    )
    gaps = {kind: F.col(kind) - F.col(f"previous_{kind}") for kind in hours}
    labels = {
        kind: returning_label(F.col(f"next_{kind}") - F.col(kind)) for kind in hours
    }
    return scan_customers(
        filter_from_start_date(log), hours, scan, without_copies=True
    ).select(
        "order_id",
        F.col("position").cast("int").alias("rank_with_failed"),
        F.col("customer_order_rank").alias("rank_without_failed"),
        gaps["attempt"].alias("gap_with_failed"),
        gaps["success"].alias("gap_without_failed"),
        labels["attempt"].alias("label_with_failed"),
        labels["success"].alias("label_without_failed"),
        (labels["attempt"] != labels["success"]).alias("labels_differ"),
    )


def is_last_order() -> Column:
    """Among sequenced orders, a customer's last is the one that nothing follows, so finding it needs no shuffle."""
    return F.col("time_to_next_order").isNull()


def get_latest_epoch_hour(orders: DataFrame) -> Column:
    """The time of the latest order, in hours since 1970, as a constant; null without orders. Runs a job."""
    latest = (
        F.max(order_hour_number())
        if "order_date" in orders.columns
        else to_hour_number(F.max("order_time"))
    )
    return F.lit(orders.agg(latest).first()[0]).cast("long")


def is_mature(latest_hour: Column, horizon_hours: int = HORIZON_HOURS) -> Column:
    """Whether the data reaches far enough past an order for a missing return to mean that there was none."""
    return latest_hour - to_hour_number(F.col("order_time")) >= horizon_hours
