"""Binary classification metrics as column expressions over confusion matrix counts. The positive class is 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each (label, prediction) pair to its count column.
CONFUSION_COLUMNS = {
    (0, 0): "true_negatives",
    (0, 1): "false_positives",
    (1, 0): "false_negatives",
    (1, 1): "true_positives",
}
CLASSES = (0, 1)


def confusion_count_aggs(weight: Column | int = 1) -> list[Column]:
    """Return aggregates for the confusion matrix of `label` and `prediction`, weighting each row by `weight`."""
    return [
        F.sum(
            F.when(
                (F.col("label") == label) & (F.col("prediction") == prediction), weight
            ).otherwise(0)
        ).alias(name)
        for (label, prediction), name in CONFUSION_COLUMNS.items()
    ]


def confusion_cell(label: int, prediction: int) -> Column:
    return F.col(CONFUSION_COLUMNS[label, prediction])


def support(label: int) -> Column:
    return confusion_cell(label, 0) + confusion_cell(label, 1)


def total_support() -> Column:
    return support(0) + support(1)


def accuracy() -> Column:
    """Return the fraction of correct predictions, or null if there are no samples."""
    return F.try_divide(confusion_cell(0, 0) + confusion_cell(1, 1), total_support())


def precision(label: int) -> Column:
    return _safe_divide(
        confusion_cell(label, label),
        confusion_cell(0, label) + confusion_cell(1, label),
    )


def recall(label: int) -> Column:
    return _safe_divide(confusion_cell(label, label), support(label))


def f1(label: int) -> Column:
    numerator = 2 * confusion_cell(label, label)
    return _safe_divide(
        numerator, numerator + confusion_cell(0, 1) + confusion_cell(1, 0)
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
