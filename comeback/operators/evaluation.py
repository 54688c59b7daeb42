"""Evaluation of binary predictions against labels, grouped by run or any other columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions import metrics
from comeback.functions.columns import explode_rows
from comeback.operators.customers import with_labels

REPORT_LINES = ("class_0", "class_1", "accuracy", "macro_avg", "weighted_avg")


def deduplicate_predictions(predictions: DataFrame, *output_cols: str) -> DataFrame:
    """Return the distinct outputs per run and customer, dropping rows with a null in any of `output_cols`.

    This removes the duplicates left by retried writes.
    """
    outputs = predictions.select("run_id", "customer_id", *output_cols)
    for name in output_cols:
        outputs = outputs.filter(F.col(name).isNotNull())
    return outputs.distinct()


def join_predictions_with_labels(
    predictions: DataFrame, labels: DataFrame, *output_cols: str
) -> DataFrame:
    """Deduplicate predictions and add `label`, keeping only labelled customers."""
    return with_labels(deduplicate_predictions(predictions, *output_cols), labels)


def compute_confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group with the four confusion matrix counts of `label` against `prediction`."""
    return predictions.groupBy(*group_cols).agg(*metrics.confusion_count_aggs())


def unpivot_confusion_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot the output of `compute_confusion_counts` to one row per matrix cell, including zero counts."""
    cells = explode_rows(
        {
            "label": F.lit(label),
            "prediction": F.lit(prediction),
            "customers": F.col(name),
        }
        for (label, prediction), name in metrics.CONFUSION_COLUMNS.items()
    )
    return counts.select(*group_cols, cells)


def build_classification_report(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build a classification report from the output of `compute_confusion_counts`.

    The report has precision, recall, F1 and support per class, then accuracy and the macro and weighted averages.
    """
    metric_fns = {
        "precision": metrics.precision,
        "recall": metrics.recall,
        "f1": metrics.f1,
    }
    total = metrics.total_support()
    support = metrics.support
    # For each report line: a function that combines the per-class values of a metric, and the line's support.
    line_specs = [
        (lambda metric: metric(0), support(0)),
        (lambda metric: metric(1), support(1)),
        (lambda _: metrics.accuracy(), total),
        (lambda metric: (metric(0) + metric(1)) / 2, total),
        (
            lambda metric: F.try_divide(
                metric(0) * support(0) + metric(1) * support(1), total
            ),
            total,
        ),
    ]
    report = explode_rows(
        {
            "report_line": F.lit(line),
            **{name: combine(metric) for name, metric in metric_fns.items()},
            "support": size,
        }
        for line, (combine, size) in zip(REPORT_LINES, line_specs, strict=True)
    )
    return counts.select(*group_cols, report)


def summary_metric_columns() -> dict[str, Column]:
    """Return the metrics used to compare runs, as expressions over the output of `compute_confusion_counts`."""
    return {
        "scored_customers": metrics.total_support(),
        "returning_customers": metrics.support(1),
        "accuracy": metrics.accuracy(),
        "f1_0": metrics.f1(0),
        "f1_1": metrics.f1(1),
    }


def compare_with_baseline(
    predictions: DataFrame, baseline: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count the customers scored by both a run and the baseline, broken down by which predictions are correct."""
    run_correct = F.col("prediction") == F.col("label")
    baseline_correct = F.col("baseline") == F.col("label")
    return (
        predictions.join(
            baseline.select("customer_id", F.col("prediction").alias("baseline")),
            "customer_id",
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("customers"),
            F.count_if(run_correct & baseline_correct).alias("both_right"),
            F.count_if(run_correct & ~baseline_correct).alias("only_run_right"),
            F.count_if(~run_correct & baseline_correct).alias("only_baseline_right"),
            F.count_if(~run_correct & ~baseline_correct).alias("both_wrong"),
        )
        .withColumn(
            "accuracy_gain",
            (F.col("only_run_right") - F.col("only_baseline_right"))
            / F.col("customers"),
        )
    )
