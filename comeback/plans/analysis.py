"""Jobs that analyze customer retention, baseline performance and bias in the training data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.operators import customers, retention
from comeback.operators.cleaning import filter_eligible_orders, deduplicate_orders
from comeback.operators.profiling import moments_by_subset
from comeback.operators.splits import split_by_time
from comeback.operators.targets import (
    compute_clean_targets,
    is_last_order,
    get_latest_epoch_hour,
)
from comeback.schemas import AMOUNT_COLUMNS
from comeback.session import stage_table
from comeback.sources.inputs import read_table

DRIFT_FEATURES = ("customer_order_rank", *AMOUNT_COLUMNS, "time_since_last_order")


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict that labelled customers with more than one order will return, with and without failed orders."""
    return customers.predict_baseline_by_mode(*_read_log_and_labels(spark, data_dir))


def default_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline prediction for each labelled customer, using a default if they have no eligible orders."""
    order_log, labels = _read_log_and_labels(spark, data_dir)
    return customers.with_default_predictions(
        customers.predict_baseline_from_successful_orders(order_log), labels
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline at the start of each month against the following 180 days."""
    return customers.backtest_baseline(
        filter_eligible_orders(read_table(spark, data_dir, "order_log"))
    )


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of orders per customer and the actual return rate for each order count."""
    order_log, labels = _read_log_and_labels(spark, data_dir)
    return customers.order_count_distribution(
        deduplicate_orders(filter_eligible_orders(order_log)), labels
    )


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class distributions of training orders and scored customers."""
    order_log, labels = _read_log_and_labels(spark, data_dir)
    scoring_labels = labels.join(
        filter_eligible_orders(order_log).select("customer_id").distinct(),
        "customer_id",
    )
    training, scoring = (
        df.select(
            F.lit(dataset).alias("dataset"),
            F.col("is_returning_customer").alias("label"),
        )
        for dataset, df in {
            "training": compute_clean_targets(order_log),
            "scoring": scoring_labels,
        }.items()
    )
    counts = (
        training.unionByName(scoring)
        .groupBy("dataset", "label")
        .agg(F.count("*").alias("row_count"))
    )
    return counts.withColumn(
        "share",
        F.col("row_count") / F.sum("row_count").over(Window.partitionBy("dataset")),
    )


def return_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate and median time to next order for each value of the code and calendar features."""
    return retention.compute_return_rates(
        compute_clean_targets(read_table(spark, data_dir, "order_log"))
    )


def label_maturity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative labels per month that are right-censored by the end of the data."""
    order_log = read_table(spark, data_dir, "order_log")
    return retention.compute_label_maturity(
        compute_clean_targets(order_log),
        get_latest_epoch_hour(filter_eligible_orders(order_log)),
    )


def reorder_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier survival curves for days until the next order, accounting for right-censoring."""
    order_log = read_table(spark, data_dir, "order_log")
    return retention.compute_survival_curves(
        compute_clean_targets(order_log),
        get_latest_epoch_hour(filter_eligible_orders(order_log)),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by monthly acquisition cohort to compare newer customers with older ones."""
    return retention.compute_cohort_activity(
        filter_eligible_orders(read_table(spark, data_dir, "order_log"))
    )


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether customers retry or churn after a failed order, to decide if failures should count as orders."""
    return retention.compute_recovery_stats(read_table(spark, data_dir, "order_log"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training, validation and scoring feature statistics, since models train on orders but score customers."""
    order_log, labels = _read_log_and_labels(spark, data_dir)
    required_columns = (
        "order_id",
        "customer_id",
        "order_time",
        "time_to_next_order",
        *DRIFT_FEATURES,
    )
    orders = stage_table(compute_clean_targets(order_log).select(*required_columns))
    split_filters = {
        "train": ~F.col("is_validation"),
        "validation": F.col("is_validation"),
    }
    scoring = orders.filter(is_last_order()).join(labels, "customer_id", "left_semi")
    return moments_by_subset(
        split_by_time(orders), split_filters, DRIFT_FEATURES
    ).unionByName(moments_by_subset(scoring, {"scoring": F.lit(True)}, DRIFT_FEATURES))


def _read_log_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_log"), read_table(
        spark, data_dir, "return_labels"
    )
