"""Logistic regression on unscaled features, with an L2 penalty chosen by cross-validation.

A model with inverse regularization strength C minimizes C times the total log loss plus half the sum of squared
coefficients. The intercept is not penalized.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.errors import NoTrainingRowsError
from comeback.models.fitted import FittedModel
from comeback.models.shared_passes import (
    fit_all_rows,
    fit_batched,
    count_held_out_correct,
)
from comeback.models.training_rows import (
    BLOCK_ROWS,
    to_arrow_blocks,
    block_table,
    rebalance_blocks,
    reserve_row_capacity,
    num_training_partitions,
)
from comeback.operators.features import FeatureLayout
from comeback.operators.splits import with_folds
from comeback.operators.weights import class_counts
from comeback.session import cached_rdd
from comeback.settings import RunSettings

LABEL = "is_returning_customer"

# Inverse regularization strengths, evenly spaced on a log scale.
C_VALUES = tuple(np.logspace(-4, 4, 10).tolist())
FOLDS = 5

# A cached partition of this many rows takes about 40 MB.
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class PenaltySearch:
    """Grid search results: the mean held-out accuracy for each C value, or None if there were no rows."""

    training_rows: int
    c_values: Sequence[float]
    accuracies: Sequence[float | None]

    @property
    def best_c_value(self) -> float:
        """The C value with the highest accuracy. Ties go to the first."""
        accuracies = [accuracy or 0.0 for accuracy in self.accuracies]
        return self.c_values[accuracies.index(max(accuracies))]


def search_penalties(
    features: DataFrame,
    settings: RunSettings,
    c_values: Sequence[float] = C_VALUES,
    num_folds: int = FOLDS,
) -> PenaltySearch:
    """Evaluate the accuracy of each C value using k-fold cross-validation stratified by label."""
    if features.isEmpty():
        return PenaltySearch(0, c_values, [None] * len(c_values))
    with _cached_blocks(
        with_folds(features, num_folds, LABEL, settings.random_state), settings
    ) as blocks:
        search, _ = _cross_validate(
            blocks, _zero_weights(features), c_values, num_folds
        )
    return search


def fit_logistic(
    features: DataFrame, settings: RunSettings, c_value: float | None = None
) -> FittedModel:
    """Fit an unweighted model on all rows, selecting `c_value` by cross-validation if it is not given."""
    negatives, positives, _ = class_counts(features, LABEL).first()
    if not negatives and not positives:
        raise NoTrainingRowsError("There are no orders to train on")
    weights = _zero_weights(features)
    if not negatives or not positives:
        weights[0] = np.inf if positives else -np.inf
    elif c_value is None:
        with _cached_blocks(
            with_folds(features, FOLDS, LABEL, settings.random_state), settings
        ) as blocks:
            search, warm_start = _cross_validate(blocks, weights, C_VALUES, FOLDS)
            weights = fit_all_rows(blocks, search.best_c_value, warm_start)
    else:
        with _cached_blocks(features.withColumn("fold", F.lit(0)), settings) as blocks:
            weights = fit_all_rows(blocks, c_value, weights)
    return FittedModel(_to_mllib_model(weights), FeatureLayout.of(features), settings)


def coefficients(model: FittedModel) -> dict[str, float]:
    """Return the intercept and each feature's effect on the log odds of returning, in the feature's original units."""
    named_coefs = zip(
        model.layout.names, model.predictor.coefficients.toArray().tolist(), strict=True
    )
    return {"intercept": model.predictor.intercept, **dict(named_coefs)}


def _cross_validate(
    blocks: RDD, start: np.ndarray, c_values: Sequence[float], num_folds: int
) -> tuple[PenaltySearch, np.ndarray]:
    """Return the search results and the best candidate's weights averaged across folds."""
    # The fits share most of their optimization path, so warm-start them from a single fit on all rows.
    start = fit_all_rows(blocks, np.median(c_values), start)
    held_out = np.tile(np.arange(num_folds), len(c_values))
    weights = fit_batched(blocks, np.repeat(c_values, num_folds), held_out, start)
    correct, total = count_held_out_correct(blocks, weights, held_out).reshape(
        2, len(c_values), num_folds
    )
    nonempty = total[0] > 0
    search = PenaltySearch(
        int(total[0].sum()),
        c_values,
        (correct[:, nonempty] / total[:, nonempty]).mean(axis=1).tolist(),
    )
    return search, weights.reshape(len(c_values), num_folds, -1)[
        c_values.index(search.best_c_value)
    ].mean(axis=0)


def _zero_weights(features: DataFrame) -> np.ndarray:
    return np.zeros(1 + len(FeatureLayout.of(features).names))


@contextmanager
def _cached_blocks(folded: DataFrame, settings: RunSettings) -> Iterator[RDD]:
    with reserve_row_capacity(folded.sparkSession, folded.count()), cached_rdd(
        _blocks(folded, settings)
    ) as blocks:
        yield blocks


def _blocks(folded: DataFrame, settings: RunSettings) -> RDD:
    layout = FeatureLayout.of(folded)
    values = layout.filled(settings.inf_time_to_next_order)
    numeric_count = len(layout.numeric_names)
    numbers = F.array(F.lit(1.0), *values[:numeric_count]).alias("numbers")
    indicators = (
        F.array(*values[numeric_count:]).cast("array<tinyint>").alias("indicators")
    )
    rows = folded.select("fold", F.col(LABEL).alias("label"), numbers, indicators)
    row_count = folded.count()
    if row_count > ROWS_PER_TASK:
        return rebalance_blocks(block_table(rows, BLOCK_ROWS), row_count, ROWS_PER_TASK)
    return to_arrow_blocks(rows.coalesce(num_training_partitions(row_count)))


def _to_mllib_model(weights: np.ndarray) -> LogisticRegressionModel:
    """Build an MLlib model for scoring and persistence. Only the JVM API can construct one from existing weights."""
    intercept, *coefs = weights.tolist()
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    return LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(
            java_class, "logistic", Vectors.dense(coefs), intercept
        )
    )
