"""Point-in-time customer features, computed as of each order or a given date."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from comeback.functions.columns import flag
from comeback.operators.ordered import OrderedGroups, ScanSpec
from comeback.operators.targets import sequence_key
from comeback.rules import HORIZON_DAYS, HORIZON_HOURS
from comeback.session import stage_table

SEQUENCE_COLUMNS = ("hour", "rank", "order_id")
MIN_RANK_SENTINEL = -(2**32)

SAME_CODE_COUNT_COLUMNS = {
    "same_payment_orders": "payment_id",
    "same_platform_orders": "platform_id",
}
COUNT_COLUMNS = (
    "earlier_failures",
    "earlier_orders",
    "recent_orders",
    "voucher_orders",
)

# Small enough for a task to sort its partition several times without spilling.
ORDERS_PER_TASK = 250_000


def compute_history_features(orders: DataFrame) -> DataFrame:
    """For each order, aggregate the customer's prior failed and successful orders.

    `orders` must be materialized and deduplicated. Most customers' orders are shuffled once; only skewed customers
    that are too large for one task need several shuffles.
    """
    keyed = orders.withColumns(
        dict(zip(SEQUENCE_COLUMNS, sequence_key(orders)))
        | {"success": 1 - F.col("is_failed")}
    )
    unskewed, skewed = OrderedGroups(
        keyed, ["customer_id"], _columns(*SEQUENCE_COLUMNS)
    ).by_size(keyed)
    num_partitions = max(
        orders.count() // ORDERS_PER_TASK + 1,
        orders.sparkSession.sparkContext.defaultParallelism,
    )
    history = _history_by_windows(unskewed.repartition(num_partitions, "customer_id"))
    return (
        history
        if skewed is None
        else history.unionByName(_history_by_events(stage_table(skewed)))
    )


def _history_by_windows(orders: DataFrame) -> DataFrame:
    """Compute history features with window functions that all reuse the partitioning by customer."""
    success, hour = F.col("success"), F.col("hour")

    def prior_window(*extra_keys: str) -> WindowSpec:
        return (
            Window.partitionBy("customer_id", *extra_keys)
            .orderBy(*SEQUENCE_COLUMNS)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def sum_over(value: Column, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    same_code_counts = {
        name: sum_over(success * flag(F.col(code).isNotNull()), prior_window(code))
        for name, code in SAME_CODE_COUNT_COLUMNS.items()
    }
    first_visit = success * flag(sum_over(success, prior_window("restaurant_id")) == 0)
    sum_inputs = {
        "earlier_failures": F.col("is_failed"),
        "earlier_orders": success,
        "voucher_orders": success * flag(F.col("voucher_amount") > 0),
        "distinct_restaurants": F.col("first_visit"),
        "paid": success * F.col("amount_paid"),
    }
    first_success_hour = F.min(F.when(success == 1, hour)).over(prior_window())
    expired_window = (
        Window.partitionBy("customer_id")
        .orderBy(hour)
        .rangeBetween(Window.unboundedPreceding, -HORIZON_HOURS - 1)
    )
    return _select_history_features(
        orders.withColumns(same_code_counts | {"first_visit": first_visit})
        .withColumns(
            {
                name: sum_over(value, prior_window())
                for name, value in sum_inputs.items()
            }
            | {"since": first_success_hour}
        )
        .withColumn(
            "recent_orders", F.col("earlier_orders") - sum_over(success, expired_window)
        )
    )


def _history_by_events(orders: DataFrame) -> DataFrame:
    """Compute history features as running sums over delta events, so a skewed customer can be split across tasks.

    An order's deltas apply just after its position in the sequence. A first visit to a restaurant increments the
    distinct restaurant count, and a successful order expires from the recent count after the horizon.
    """
    successes = orders.filter(F.col("success") == 1)
    first_key = F.min(F.struct(*SEQUENCE_COLUMNS)).alias("first")
    deltas = [
        orders.select(
            "customer_id",
            *SEQUENCE_COLUMNS,
            F.col("is_failed").alias("earlier_failures"),
            F.col("success").alias("earlier_orders"),
            F.col("success").alias("recent_orders"),
            (F.col("success") * flag(F.col("voucher_amount") > 0)).alias(
                "voucher_orders"
            ),
            (F.col("success") * F.col("amount_paid")).alias("paid"),
        ),
        successes.groupBy(
            "customer_id", (F.col("hour") + HORIZON_HOURS + 1).alias("hour")
        ).agg(
            F.lit(MIN_RANK_SENTINEL).alias("rank"),
            (-F.count("*")).alias("recent_orders"),
        ),
        successes.groupBy("customer_id", "restaurant_id")
        .agg(first_key)
        .select("customer_id", "first.*", F.lit(1).alias("distinct_restaurants")),
        successes.groupBy("customer_id")
        .agg(first_key)
        .selectExpr("customer_id", "first.*", "first.hour AS since"),
    ]
    query_rows = _with_same_code_counts(orders).select(
        "customer_id",
        *SEQUENCE_COLUMNS,
        *SAME_CODE_COUNT_COLUMNS,
        F.lit(False).alias("is_effect"),
    )
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        deltas,
        query_rows,
    )

    sum_cols = (*COUNT_COLUMNS, "distinct_restaurants", "paid", "since")
    groups = OrderedGroups(
        orders.withColumn("is_effect", F.lit(False)),
        ["customer_id"],
        _columns(*SEQUENCE_COLUMNS, "is_effect"),
    )
    running_totals = groups.scan(
        events.fillna(0).fillna(True),
        ScanSpec(running={name: name for name in sum_cols}),
    )
    return _select_history_features(running_totals.filter(~F.col("is_effect")))


def _select_history_features(running_totals: DataFrame) -> DataFrame:
    has_history = F.col("earlier_orders") > 0
    return running_totals.select(
        "order_id",
        "customer_id",
        *COUNT_COLUMNS,
        *SAME_CODE_COUNT_COLUMNS,
        "distinct_restaurants",
        F.when(has_history, F.col("paid") / F.col("earlier_orders")).alias(
            "mean_order_value"
        ),
        F.when(has_history, F.col("hour") - F.col("since")).alias("hours_since_first"),
    )


def build_customer_snapshot(orders: DataFrame, cutoff_date: Column) -> DataFrame:
    """Aggregate each customer's orders before `cutoff_date` and flag whether they order again on or after it.

    `orders` must be deduplicated.
    """
    prior_order_date = F.when(F.col("order_date") < cutoff_date, F.col("order_date"))
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count(prior_order_date).alias("order_count"),
            F.count_if(F.datediff(cutoff_date, prior_order_date) <= HORIZON_DAYS).alias(
                "recent_orders"
            ),
            F.datediff(cutoff_date, F.min(prior_order_date)).alias("days_since_first"),
            F.datediff(cutoff_date, F.max(prior_order_date)).alias("days_since_last"),
            F.avg(F.when(prior_order_date.isNotNull(), F.col("amount_paid"))).alias(
                "mean_order_value"
            ),
            F.max(flag(prior_order_date.isNull())).alias("orders_again"),
        )
        .filter(F.col("order_count") > 0)
    )


def _with_same_code_counts(orders: DataFrame) -> DataFrame:
    """For each code column, count the customer's prior successful orders with the same code. Null codes get 0."""
    filled = orders.withColumns(
        {
            code: F.coalesce(F.col(code).cast("string"), F.lit(""))
            for code in SAME_CODE_COUNT_COLUMNS.values()
        }
    )
    rows = filled.select(
        "customer_id", *SEQUENCE_COLUMNS, "success", *SAME_CODE_COUNT_COLUMNS.values()
    )
    for name, code in SAME_CODE_COUNT_COLUMNS.items():
        rows = OrderedGroups(
            filled, ["customer_id", code], _columns(*SEQUENCE_COLUMNS)
        ).scan(rows, ScanSpec(running={name: "success"}))
        rows = stage_table(
            rows.withColumn(
                name,
                F.when(F.col(code) == "", 0).otherwise(F.col(name) - F.col("success")),
            )
        )
    return rows


def _columns(*names: str) -> list[Column]:
    return [F.col(name) for name in names]
