"""Customer-level aggregations of the order log, and the baseline that predicts repeat customers will return.

Summaries use aggregates rather than windows, so partial aggregation reduces even the largest customer to one row per
task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions import metrics
from comeback.functions.columns import explode_rows, flag
from comeback.operators.cleaning import filter_eligible_orders, deduplicate_orders
from comeback.operators.targets import (
    compute_order_targets,
    rank_by_position,
    sequence_key,
    sequence_orders,
)
from comeback.rules import HORIZON_DAYS, START_DATE
from comeback.session import checkpoint_result, stage_table


def baseline_prediction(last_rank: Column) -> Column:
    """Predict that a customer returns if their last order was not their first."""
    return flag(last_rank > 1)


def last_order_value(
    orders: DataFrame, column: str, condition: Column | None = None
) -> Column:
    """Return an aggregate that takes `column` from each group's last order, or the last one matching `condition`."""
    sort_key = F.struct(*sequence_key(orders))
    return F.max_by(
        column, sort_key if condition is None else F.when(condition, sort_key)
    )


def with_labels(
    customers: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each customer's true outcome as `label`."""
    outcomes = labels.select(
        "customer_id", F.col("is_returning_customer").alias("label")
    )
    # Force a sort-merge join, as both sides scale with the number of customers. Labels compress so well that Spark
    # would otherwise broadcast a million rows.
    return customers.join(outcomes.hint("merge"), "customer_id", how)


def predict_baseline_from_successful_orders(order_log: DataFrame) -> DataFrame:
    """Return the baseline `prediction` for each customer with a successful order.

    Duplicates cannot affect the result, so deduplication is skipped.
    """
    orders = filter_eligible_orders(order_log).drop("order_id")
    last_rank = last_order_value(orders, "customer_order_rank")
    return orders.groupBy("customer_id").agg(
        baseline_prediction(last_rank).alias("prediction")
    )


def predict_baseline_by_mode(order_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one baseline prediction per labelled customer and failed-order mode, in a single pass over the log."""
    orders = deduplicate_orders(
        filter_eligible_orders(order_log, count_failed_orders=True)
    ).drop("order_id")
    is_successful = F.col("is_failed") == 0
    customers = orders.groupBy("customer_id").agg(
        F.count("*").cast("int").alias("attempts"),
        F.bool_or(is_successful).alias("has_success"),
        last_order_value(orders, "customer_order_rank", is_successful).alias(
            "source_rank"
        ),
    )
    modes = explode_rows(
        [
            {"count_failed_orders": F.lit(True), "last_rank": F.col("attempts")},
            {"count_failed_orders": F.lit(False), "last_rank": F.col("source_rank")},
        ]
    )
    return (
        with_labels(customers, labels)
        .select("customer_id", "label", "has_success", modes)
        .filter(F.col("count_failed_orders") | F.col("has_success"))
        .select("count_failed_orders", "customer_id", "label", "last_rank")
        .withColumn("prediction", baseline_prediction(F.col("last_rank")))
    )


def with_default_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a prediction for every labelled customer, imputing missing ones with the median (0 on a tie)."""
    customers = stage_table(with_labels(predictions, labels, "right"))
    num_positive, num_predicted = customers.agg(
        F.count_if(F.col("prediction") == 1), F.count("prediction")
    ).first()
    return customers.select(
        "customer_id",
        "label",
        F.coalesce("prediction", F.lit(int(2 * num_positive > num_predicted))).alias(
            "prediction"
        ),
        F.col("prediction").isNull().alias("is_default"),
    )


def customers_with_repeat_failures(order_log: DataFrame) -> DataFrame:
    """Return the total and failed row counts of customers with more than one failed row."""
    return (
        order_log.groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("is_failed") == 1).alias("failed_count"),
        )
        .filter(F.col("failed_count") > 1)
    )


def get_order_histories(
    order_log: DataFrame, customer_ids: Sequence[str], count_failed_orders: bool = True
) -> DataFrame:
    """Return all rows for the given customers, with their targets."""
    return compute_order_targets(
        order_log.filter(F.col("customer_id").isin(list(customer_ids))),
        count_failed_orders,
    )


def get_histories_with_repeat_failures(order_log: DataFrame) -> DataFrame:
    """Return all rows for customers with more than one failure, counting failures in the same pass as the targets."""
    sequenced = sequence_orders(order_log, totals={"failed_count": "is_failed"})
    return (
        rank_by_position(sequenced)
        .filter(F.col("failed_count") > 1)
        .drop("failed_count")
    )


def customer_spending(orders: DataFrame) -> DataFrame:
    """Return each customer's order count, mean order value and last order date."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.avg("amount_paid").alias("mean_order_value"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_cities(orders: DataFrame) -> DataFrame:
    """Return the city of each customer's last order."""
    return orders.groupBy("customer_id").agg(
        last_order_value(orders, "city_id").alias("city_id")
    )


def order_count_distribution(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distribution of customers by order count, with the observed return rate for each count."""
    order_counts = orders.groupBy("customer_id").agg(F.count("*").alias("order_count"))
    histogram = checkpoint_result(
        with_labels(order_counts, labels, "left")
        .groupBy("order_count")
        .agg(
            F.count("*").alias("customers"),
            F.count("label").alias("labelled_customers"),
            F.avg("label").alias("return_rate"),
        )
    )
    share = F.col("customers") / F.lit(histogram.agg(F.sum("customers")).first()[0])
    return histogram.select(
        "order_count",
        "customers",
        share.alias("customer_share"),
        "labelled_customers",
        "return_rate",
    )


def coverage_counts(order_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the customers in either table by their best order status and their label status."""
    is_valid = F.col("order_date") >= F.lit(START_DATE)
    customers = order_log.groupBy("customer_id").agg(
        F.when(F.bool_or(is_valid & (F.col("is_failed") == 0)), "successful")
        .when(F.bool_or(is_valid), "failed_only")
        .otherwise("early_only")
        .alias("best_order")
    )
    label = F.col("label")
    label_status = (
        F.when(label == 1, "returning")
        .when(label == 0, "not_returning")
        .otherwise("unlabelled")
    )
    return (
        with_labels(customers, labels, "full")
        .groupBy(
            F.coalesce("best_order", F.lit("no_orders")).alias("order_status"),
            label_status.alias("label_status"),
        )
        .agg(F.count("*").alias("customers"))
    )


def backtest_baseline(orders: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Compute the baseline's confusion counts at each month-start cutoff followed by a full horizon of orders.

    A customer's state is constant from one active month to the next. These validity intervals are pre-aggregated
    before being exploded into cutoffs, so the row count is bounded by the date range, not the number of customers.
    """
    orders = orders.drop("order_id")
    max_order_date = F.lit(orders.agg(F.max("order_date")).first()[0]).cast("date")
    last_cutoff = F.trunc(F.date_sub(max_order_date, horizon_days - 1), "month")
    intervals = (
        orders.groupBy(
            "customer_id",
            F.add_months(F.trunc("order_date", "month"), 1).alias("known_from"),
        )
        .agg(
            F.min("order_date").alias("first_date"),
            baseline_prediction(last_order_value(orders, "customer_order_rank")).alias(
                "prediction"
            ),
        )
        .withColumn(
            "next_date",
            F.lead("first_date").over(
                Window.partitionBy("customer_id").orderBy("known_from")
            ),
        )
        .groupBy("known_from", "next_date", "prediction")
        .count()
        .withColumn("known_until", F.least(F.trunc("next_date", "month"), last_cutoff))
    )
    cutoffs = F.sequence("known_from", "known_until", F.expr("INTERVAL 1 MONTH"))
    return (
        intervals.filter(F.col("known_from") <= F.col("known_until"))
        .withColumn("cutoff_date", F.explode(cutoffs))
        .withColumn(
            "label", flag(F.datediff("next_date", "cutoff_date") < horizon_days)
        )
        .groupBy("cutoff_date")
        .agg(*metrics.confusion_count_aggs(F.col("count")))
        .withColumns({"accuracy": metrics.accuracy(), "f1_1": metrics.f1(1)})
    )
