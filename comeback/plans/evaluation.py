"""Jobs that evaluate the stored predictions of all previous runs in one batch.

Predictions are deduplicated, and unlabelled customers are excluded from all metrics.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions import metrics
from comeback.functions.time import order_time
from comeback.operators import evaluation, roc
from comeback.operators.cleaning import filter_eligible_orders, deduplicate_orders
from comeback.operators.customers import (
    predict_baseline_from_successful_orders,
    customer_cities,
    customer_spending,
    with_labels,
)
from comeback.operators.frames import skew_safe_join
from comeback.operators.horizon import horizon_after, with_return_decision
from comeback.session import checkpoint_result, stage_table, resolve_work_dir
from comeback.sources import files
from comeback.sources.inputs import read_table
from comeback.sources.reports import write_class_reports, write_confusion_matrices
from comeback.sources.stored_table import StoredTable

RUN = ["run_id"]

# Misclassification costs as (false positive cost, false negative cost) pairs.
PRICE_LISTS = ((1, 1), (1, 5), (5, 1))


def confusion_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute and write the confusion matrix for each run."""
    counts = checkpoint_result(
        evaluation.compute_confusion_counts(
            _read_labelled_predictions(spark, data_dir, "prediction"), RUN
        )
    )
    path = files.next_numbered_folder(
        spark, f"{resolve_work_dir(spark, work_dir)}/confusion_matrices"
    )
    write_confusion_matrices(counts, RUN, path)
    return evaluation.unpivot_confusion_counts(counts, RUN)


def classification_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each run, and write the reports."""
    counts = checkpoint_result(
        evaluation.compute_confusion_counts(
            _read_labelled_predictions(spark, data_dir, "prediction"), RUN
        )
    )
    write_class_reports(
        counts,
        RUN,
        files.next_numbered_folder(
            spark, f"{resolve_work_dir(spark, work_dir)}/reports"
        ),
    )
    return evaluation.build_classification_report(counts, RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return roc.compute_roc_auc(
        _read_labelled_predictions(spark, data_dir, "score"), RUN
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's false and true positive rates at every distinct score threshold."""
    return roc.compute_roc_curve(
        _read_labelled_predictions(spark, data_dir, "score"), RUN
    )


def cost_optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's minimum-cost score threshold for each pair of misclassification costs."""
    return roc.find_min_cost_thresholds(
        _read_labelled_predictions(spark, data_dir, "score"), RUN, PRICE_LISTS
    )


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative gains (share of returning customers captured) by descending score decile."""
    return roc.compute_cumulative_gains(
        _read_labelled_predictions(spark, data_dir, "score"), RUN
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration bins for each run, since class balancing can bias predicted probabilities."""
    return roc.compute_calibration_bins(
        _read_labelled_predictions(spark, data_dir, "score"), RUN
    )


def experiment_results(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each run's settings and metrics into the results table, removing deleted runs."""
    predictions = read_table(spark, data_dir, "run_predictions").select(
        "run_id", "customer_id", "prediction", "score"
    )
    labels = read_table(spark, data_dir, "return_labels")
    labelled_predictions = stage_table(
        with_labels(predictions.distinct(), labels).drop("customer_id")
    )
    counts = evaluation.compute_confusion_counts(
        labelled_predictions.filter(F.col("prediction").isNotNull()), RUN
    )
    auc_by_run = roc.compute_roc_auc(
        labelled_predictions.filter(F.col("score").isNotNull()), RUN
    )
    runs = read_table(spark, data_dir, "model_runs").drop("started_at", "ended_at")
    results = (
        runs.join(counts.withColumns(evaluation.summary_metric_columns()), RUN, "left")
        .join(auc_by_run, RUN, "left")
        .select(*runs.columns, "scored_customers", "accuracy", "f1_0", "f1_1", "auc")
        .fillna({"scored_customers": 0})
    )
    table = StoredTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/experiment_results", RUN
    )
    table.upsert(results, remove=F.col("is_deleted"))
    return table.read().drop("is_deleted")


def return_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored `predicted_hours` value to a predicted order time and a binary return prediction."""
    orders = filter_eligible_orders(read_table(spark, data_dir, "order_log"))
    last_order_times = orders.groupBy("customer_id").agg(
        F.max(order_time()).alias("order_time")
    )
    predictions = evaluation.deduplicate_predictions(
        read_table(spark, data_dir, "run_predictions"), "predicted_hours"
    )
    return with_return_decision(
        predictions.join(last_order_times, "customer_id"), horizon_after(orders)
    ).select(
        "run_id",
        "customer_id",
        "order_time",
        "predicted_order_time",
        "horizon_end",
        "prediction",
    )


def run_versus_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the baseline on the same customers."""
    baseline = predict_baseline_from_successful_orders(
        read_table(spark, data_dir, "order_log")
    )
    return evaluation.compare_with_baseline(
        _read_labelled_predictions(spark, data_dir, "prediction"), baseline, RUN
    )


def metrics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and ROC AUC by city of the customer's last order, to find where it underperforms."""
    group_keys = [*RUN, "city_id"]
    cities = customer_cities(
        deduplicate_orders(
            filter_eligible_orders(read_table(spark, data_dir, "order_log"))
        )
    )
    labelled_predictions = stage_table(
        _read_labelled_predictions(spark, data_dir, "prediction", "score")
        .join(cities, "customer_id")
        .drop("customer_id")
    )
    return (
        evaluation.compute_confusion_counts(labelled_predictions, group_keys)
        .join(roc.compute_roc_auc(labelled_predictions, group_keys), group_keys)
        .select(
            *group_keys,
            metrics.total_support().alias("customers"),
            "positives",
            metrics.accuracy().alias("accuracy"),
            "auc",
        )
    )


def voucher_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers each finished run predicts will churn, with their spending and actual outcome."""
    runs = read_table(spark, data_dir, "model_runs").filter(
        (F.col("run_status") == "finished") & ~F.col("is_deleted")
    )
    churn_predictions = evaluation.deduplicate_predictions(
        read_table(spark, data_dir, "run_predictions").filter("prediction = 0")
    )
    spending = customer_spending(
        deduplicate_orders(
            filter_eligible_orders(read_table(spark, data_dir, "order_log"))
        )
    )
    targets = skew_safe_join(
        churn_predictions, runs.select(RUN), RUN, row_bytes=100
    ).join(spending, "customer_id")
    return with_labels(
        targets, read_table(spark, data_dir, "return_labels"), "left"
    ).select(
        "run_id", *spending.columns, (F.col("label") == 1).alias("returned_anyway")
    )


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, *outputs: str
) -> DataFrame:
    predictions = read_table(spark, data_dir, "run_predictions")
    labels = read_table(spark, data_dir, "return_labels")
    return evaluation.join_predictions_with_labels(predictions, labels, *outputs)
