"""Validates orders against the source's data contract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.columns import unpivot_columns
from comeback.operators.ordered import ScanSpec
from comeback.operators.targets import scan_customers
from comeback.rules import START_DATE
from comeback.schemas import AMOUNT_COLUMNS


def find_rule_violations(order_log: DataFrame) -> DataFrame:
    """Return one row per distinct order and violated rule.

    The source rank should number each customer's successful orders consecutively from 1 and be null for failed orders.
    """
    rank = F.col("customer_order_rank").cast("long")
    is_failed = F.col("is_failed") == 1
    is_ranked = ~is_failed & rank.isNotNull()
    ranks = {"counted_rank": F.when(is_ranked, rank)}
    orders = scan_customers(
        order_log,
        ranks,
        ScanSpec(previous={"previous_rank": "counted_rank"}),
        without_copies=True,
    )
    rules = {
        "early_date": F.col("order_date") < F.lit(START_DATE),
        "negative_amount": F.least(*AMOUNT_COLUMNS) < 0,
        "rank_on_failed": is_failed & rank.isNotNull(),
        "rank_missing": ~is_failed & rank.isNull(),
        "rank_out_of_step": is_ranked
        & (rank != F.coalesce("previous_rank", F.lit(0)) + 1),
    }
    return (
        orders.select(
            "order_id", "customer_id", unpivot_columns(rules, "rule_name", "is_broken")
        )
        .filter("is_broken")
        .select("order_id", "rule_name", "customer_id")
    )
