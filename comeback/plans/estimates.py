"""Approximate jobs that accept a bounded error to run much more cheaply than their exact counterparts."""

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import sketches
from comeback.operators.cleaning import filter_eligible_orders, deduplicate_orders
from comeback.operators.evaluation import join_predictions_with_labels
from comeback.operators.profiling import CATEGORY_COLUMNS, NUMERIC_COLUMNS
from comeback.operators.roc import estimate_roc_auc
from comeback.operators.targets import compute_order_targets
from comeback.sources.inputs import read_table


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the numeric columns with a rank error of at most 0.05%."""
    attempts = compute_order_targets(
        read_table(spark, data_dir, "order_log"), count_failed_orders=True
    )
    return sketches.estimate_percentiles(attempts, NUMERIC_COLUMNS, (25, 50, 75))


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and overall cardinality of each categorical column to within 5%."""
    return sketches.estimate_monthly_cardinalities(
        read_table(spark, data_dir, "order_log"), CATEGORY_COLUMNS
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily count of customers with a successful order in the trailing 180 days to within 5%."""
    return sketches.estimate_active_customers(
        filter_eligible_orders(read_table(spark, data_dir, "order_log"))
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored run's ROC AUC, with guaranteed lower and upper bounds less than 0.01 apart."""
    predictions = read_table(spark, data_dir, "run_predictions")
    labels = read_table(spark, data_dir, "return_labels")
    return estimate_roc_auc(
        join_predictions_with_labels(predictions, labels, "score"), ["run_id"]
    )


def approx_chronological_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an hour-aligned cutoff time with about 80% of the training orders before it."""
    return sketches.estimate_time_cut(
        deduplicate_orders(
            filter_eligible_orders(read_table(spark, data_dir, "order_log"))
        )
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, restaurants and cities that each account for at least 1% of the order log."""
    order_log = read_table(spark, data_dir, "order_log")
    return sketches.frequent_values(
        order_log, ("customer_id", "restaurant_id", "city_id")
    )
