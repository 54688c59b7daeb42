"""Evens out the two classes of a 0/1 label, or prices them, by weighting or resampling rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.operators.splits import is_sampled
from comeback.rules import SEED


class MisclassificationCosts(NamedTuple):
    """What the business pays for each kind of mistake, and so what a row labelled 0 and a row labelled 1 weigh."""

    false_positive_cost: int
    false_negative_cost: int

    def cost(self) -> Column:
        """The price of a row's `prediction`, given its `label`."""
        mistake = F.when(F.col("prediction") == 1, self.false_positive_cost).otherwise(
            self.false_negative_cost
        )
        return F.when(F.col("prediction") == F.col("label"), 0).otherwise(mistake)


def class_counts(rows: DataFrame, label: str) -> DataFrame:
    """One row with the numbers of negatives and positives, and the weight that makes a positive even them out.

    With only one class there is nothing to balance, and the weight is 1.
    """
    negatives = F.count_if(F.col(label) == 0)
    positives = F.count_if(F.col(label) == 1)
    weight = F.when((negatives > 0) & (positives > 0), negatives / positives).otherwise(
        1.0
    )
    return rows.agg(
        negatives.alias("negatives"),
        positives.alias("positives"),
        weight.alias("positive_weight"),
    )


def balancing_weight(rows: DataFrame, label: str) -> Column:
    """Each row's weight: 1 for a negative, and negatives over positives for a positive. Runs a job."""
    return F.when(
        F.col(label) == 1, class_counts(rows, label).first().positive_weight
    ).otherwise(1.0)


def with_resampling_counts(rows: DataFrame, label: str, seed: int = SEED) -> DataFrame:
    """Add how often each stored row occurs once the training part is balanced. A row with `is_validation` occurs once.

    `undersampled_copies` keeps as many random rows of the commoner label as the rarer has. `oversampled_copies` repeats
    the rarer label's rows, as evenly as can be, until they are as many as the commoner's.
    """
    training = rows.filter(~F.col("is_validation"))
    sizes = class_counts(training, label).first()[:2]
    (rare, common), rarer = sorted(sizes), int(sizes[1] < sizes[0])
    under = over = F.lit(1)
    if 0 < rare < common:
        drawn = is_sampled(
            training, label, {rarer: common % rare, 1 - rarer: rare}, seed
        ).cast("int")
        under = F.when(F.col("is_validation") | (F.col(label) == rarer), 1).otherwise(
            drawn
        )
        over = F.when(F.col("is_validation") | (F.col(label) != rarer), 1).otherwise(
            common // rare + drawn
        )
    return rows.withColumns(
        {
            "undersampled_copies": under.cast("long"),
            "oversampled_copies": over.cast("long"),
        }
    )
