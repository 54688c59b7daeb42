"""Gradient-boosted trees as MLlib models, with patience-based early stopping.

MLlib's built-in early stopping ends at the first round without improvement, and a fit cannot be resumed. This module
instead fits a fixed number of trees, evaluates every round in one pass, and refits with more trees if patience is not
yet exhausted. Fits are deterministic, so the result matches a single fit with patience-based early stopping.

Refitting is too expensive for large datasets, so `histogram_trees` trains on those one round at a time with the same
algorithm. The two can differ only when splits tie on gain, where MLlib's choice depends on floating-point rounding.
"""

import logging
import math
import re
from collections import Counter
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.concurrency import run_concurrently
from comeback.errors import NoTrainingRowsError
from comeback.models.bins import MAX_BINS, Bins
from comeback.models.bundles import FeatureBundler
from comeback.models.fitted import FittedModel, training_target
from comeback.models.histogram_trees import Booster
from comeback.models.training_rows import (
    to_arrow_blocks,
    repartition_deterministically,
    reserve_row_capacity,
    sum_over_blocks,
)
from comeback.operators.features import FeatureLayout
from comeback.operators.frames import create_small_dataframe
from comeback.operators.splits import split_rows
from comeback.operators.weights import MisclassificationCosts, class_counts
from comeback.session import cached, shared_folder
from comeback.settings import BOOSTED_CLASSIFIER, RunSettings
from comeback.sources import files

logger = logging.getLogger(__name__)

LABEL = "is_returning_customer"

MAX_ROUNDS = 100
MAX_DEPTH = 6
LEARNING_RATE = 0.3

# Number of trees in the initial fit, as a multiple of the patience. This affects only runtime. MLlib gives the first
# tree full weight, so a regressor gets close to its best error immediately.
FIRST_ATTEMPT_CLASSIFIER = 1.75
FIRST_ATTEMPT_REGRESSOR = 1.25

# On small datasets, job startup dominates training time, and MLlib jobs avoid launching Python workers.
MAX_MLLIB_ROWS_SETTING = "spark.comeback.maxMllibRows"
DEFAULT_MAX_MLLIB_ROWS = 500_000

SPLIT_SCHEMA = "model_name string, feature string, importance long, tree_count int"

Ensemble = GBTClassificationModel | GBTRegressionModel


@dataclass(frozen=True)
class ValidationCurve:
    """Unweighted error after each boosting round: the misclassification rate, or RMSE in hours."""

    train_rows: int
    validation_rows: int
    train_errors: list[float]
    validation_errors: list[float | None]

    @classmethod
    def from_sums(cls, sums: np.ndarray, is_classifier: bool) -> Self:
        """Build the curve from training and validation totals, each a row count followed by per-round error sums."""

        def compute_mean_errors(
            split_sums: np.ndarray,
        ) -> tuple[int, list[float | None]]:
            count = round(split_sums[0])
            totals = split_sums[1:]
            if count == 0:
                return count, [None] * len(totals)
            return (
                count,
                (
                    totals.round() / count if is_classifier else np.sqrt(totals / count)
                ).tolist(),
            )

        (train_rows, train_errors), (validation_rows, validation_errors) = map(
            compute_mean_errors, sums
        )
        return cls(train_rows, validation_rows, train_errors, validation_errors)

    def best_round(self, patience: int) -> int:
        """Return the lowest-error round before early stopping. Use training error if there are no validation rows."""
        errors = self.validation_errors if self.validation_rows else self.train_errors
        best_index = 0
        for index, error in enumerate(errors):
            if index - best_index > patience:
                break
            if error < errors[best_index]:
                best_index = index
        return best_index + 1

    def last_round(self, patience: int, max_rounds: int) -> int:
        """Return the round at which training stops, assuming no further improvement."""
        return min(self.best_round(patience) + patience, max_rounds)


@dataclass(frozen=True)
class BoostedFit:
    """Training result: the model truncated to `best_round`, and its error curve, valid through `last_round`."""

    model: FittedModel
    curve: ValidationCurve
    best_round: int
    last_round: int
    patience: int
    trained_on_validation: bool

    def score(self, df: DataFrame) -> DataFrame:
        return self.model.score(df)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model with its validation curve and split counts, so they can be reported without refitting."""
        tables = {
            "curve": self.curve_table(spark),
            "split_counts": self.split_table(spark),
        }
        writes = [
            partial(df.coalesce(1).write.parquet, f"{path}/{name}")
            for name, df in tables.items()
        ]
        with files.storage_errors(f"save the model to {path}"):
            run_concurrently(spark, [partial(self.model.save, spark, path), *writes])

    def curve_table(self, spark: SparkSession) -> DataFrame:
        curve = self.curve
        errors = zip(
            range(1, self.last_round + 1), curve.train_errors, curve.validation_errors
        )
        points = [
            (
                round_no,
                curve.train_rows,
                curve.validation_rows,
                train_error,
                val_error,
                round_no == self.best_round,
            )
            for round_no, train_error, val_error in errors
        ]
        return create_small_dataframe(spark, points, curve_schema(self.model.settings))

    def split_table(self, spark: SparkSession) -> DataFrame:
        counts = split_counts(self.model).most_common()
        model_name = self.model.settings.model_name
        return create_small_dataframe(
            spark,
            [(model_name, *count, self.best_round) for count in counts],
            SPLIT_SCHEMA,
        )


def curve_schema(settings: RunSettings) -> str:
    metric = "error" if settings.model_name == BOOSTED_CLASSIFIER else "rmse"
    metric_fields = f"train_{metric} double, validation_{metric} double"
    return f"round_no int, train_rows long, validation_rows long, {metric_fields}, is_best boolean"


def fit_boosted(
    features: DataFrame,
    settings: RunSettings,
    max_rounds: int = MAX_ROUNDS,
    prices: MisclassificationCosts | None = None,
) -> BoostedFit:
    """Fit a classifier on the returning-customer label, or a regressor on the hours until the next order.

    The misclassification costs in `prices` override class balancing. Null feature values get a dedicated bin.
    """
    spark = features.sparkSession
    layout = FeatureLayout.of(features)
    is_classifier = settings.model_name == BOOSTED_CLASSIFIER
    split_args = (
        settings.split_data,
        settings.validation_data_size,
        settings.random_state,
    )
    class_stats, split_df, bins = run_concurrently(
        spark,
        [
            class_counts(features, LABEL).first,
            partial(
                split_rows, features, *split_args, LABEL if is_classifier else None
            ),
            partial(Bins.learn, features, layout.numeric_names),
        ],
    )
    row_count = class_stats.negatives + class_stats.positives
    if not row_count:
        raise NoTrainingRowsError("There are no orders to train on")
    positive_weight = (
        class_stats.positive_weight if is_classifier and settings.balance_classes else 1
    )
    class_weights = tuple(map(float, prices or (1, positive_weight)))
    if trained_on_validation := split_df.filter(~F.col("is_validation")).isEmpty():
        logger.warning(
            "The validation share leaves no orders to train on; training on all of them."
        )
    is_train = F.lit(True) if trained_on_validation else ~F.col("is_validation")
    target = training_target(is_classifier, settings)
    labeled_df = split_df.withColumns(
        {"trains": is_train, "label": target, "kind": F.col(LABEL)}
    )
    estimator = build_gbt_estimator(is_classifier, row_count, settings.random_state)
    patience = max(1, min(settings.early_stopping_rounds, max_rounds))

    feature_names = layout.names
    if row_count <= int(
        spark.conf.get(MAX_MLLIB_ROWS_SETTING, str(DEFAULT_MAX_MLLIB_ROWS))
    ):
        weight = (
            F.when(F.col("kind") == 0, class_weights[0])
            .otherwise(class_weights[1])
            .alias("weight")
        )
        assembled_df = bins.with_vector(
            repartition_deterministically(labeled_df, row_count), feature_names
        )
        examples = assembled_df.select(
            "trains", "is_validation", "label", weight, "features"
        )
        ensemble, curve = _fit_with_mllib(examples, estimator, patience, max_rounds)
    else:
        bundler = FeatureBundler({name: bins.edges.get(name) for name in feature_names})
        booster = Booster(
            bundler,
            is_classifier,
            class_weights,
            estimator.getMaxDepth(),
            estimator.getStepSize(),
        )
        ensemble, curve = _fit_with_histograms(
            labeled_df, row_count, booster, patience, max_rounds
        )
    best_round = curve.best_round(patience)
    model = FittedModel(ensemble, layout, settings, bins)
    return BoostedFit(
        model,
        curve,
        best_round,
        curve.last_round(patience, max_rounds),
        patience,
        trained_on_validation,
    )


def _fit_with_mllib(
    examples: DataFrame,
    estimator: GBTClassifier | GBTRegressor,
    patience: int,
    max_rounds: int,
) -> tuple[Ensemble, ValidationCurve]:
    spark = examples.sparkSession
    is_classifier = isinstance(estimator, GBTClassifier)
    num_rounds = 1 + math.ceil(
        patience
        * (FIRST_ATTEMPT_CLASSIFIER if is_classifier else FIRST_ATTEMPT_REGRESSOR)
    )

    # MLlib checkpoints intermediate predictions every ten trees to truncate lineage, but needs a checkpoint directory.
    shared_folder(spark)
    with cached(examples) as cached_df:
        while True:
            ensemble = estimator.setMaxIter(min(num_rounds, max_rounds)).fit(
                cached_df.filter("trains")
            )
            curve = compute_validation_curve(ensemble, cached_df)
            if curve.last_round(patience, max_rounds) <= num_rounds:
                return (
                    truncate_ensemble(spark, ensemble, curve.best_round(patience)),
                    curve,
                )
            num_rounds *= 2


def _fit_with_histograms(
    examples: DataFrame, count: int, booster: Booster, patience: int, max_rounds: int
) -> tuple[Ensemble, ValidationCurve]:
    trees, error_sums = [], []
    with reserve_row_capacity(examples.sparkSession, count), closing(
        booster.rounds(examples, count)
    ) as rounds:
        while True:
            tree, (row_counts, errors) = next(rounds)
            trees.append(tree)
            error_sums.append(errors)
            curve = ValidationCurve.from_sums(
                np.column_stack([row_counts, *error_sums]), booster.is_classifier
            )
            if curve.last_round(patience, max_rounds) <= len(trees):
                return (
                    booster.as_mllib_model(
                        examples.sparkSession, trees[: curve.best_round(patience)]
                    ),
                    curve,
                )


def build_gbt_estimator(
    is_classifier: bool, row_count: int, seed: int
) -> GBTClassifier | GBTRegressor:
    """Build an MLlib GBT estimator for binned features, using this library's learning rate.

    MLlib's squared-error gradient is twice the residual, so the regressor's step size is halved. MLlib also samples
    `maxBins` squared rows to find split candidates, so `maxBins` is sized to cover all rows, up to the 2^31 limit.
    """
    return (GBTClassifier if is_classifier else GBTRegressor)(
        weightCol="weight",
        maxDepth=MAX_DEPTH,
        stepSize=LEARNING_RATE if is_classifier else LEARNING_RATE / 2,
        maxBins=max(MAX_BINS, min(math.isqrt(row_count) + 1, math.isqrt(2**31 - 1))),
        seed=seed % 2**62,
    )


def compute_validation_curve(ensemble: Ensemble, df: DataFrame) -> ValidationCurve:
    """Compute the training and validation error after each tree in a single pass over the data."""
    is_classifier = isinstance(ensemble, GBTClassificationModel)
    contributions = _leaf_contributions(ensemble)

    def sum_errors(block):
        leaves = block["leaves"].astype(int)
        margins = contributions[np.arange(len(contributions)), leaves].cumsum(axis=1)
        label = block["label"][:, None]
        errors = (margins > 0) != label if is_classifier else (margins - label) ** 2
        split_masks = (~block["is_validation"], block["is_validation"])
        return np.array(
            [[mask.sum(), *errors[mask].sum(axis=0)] for mask in split_masks]
        )

    leaves_df = ensemble.transform(df, {ensemble.leafCol: "leaves"})
    leaf_indices = vector_to_array(F.col("leaves"), "float32").alias("leaves")
    blocks = to_arrow_blocks(leaves_df.select("is_validation", "label", leaf_indices))
    return ValidationCurve.from_sums(
        sum_over_blocks(blocks, sum_errors, 2 * len(contributions)), is_classifier
    )


def truncate_ensemble(spark: SparkSession, ensemble: Ensemble, count: int) -> Ensemble:
    """Return an ensemble of the first `count` trees. Only MLlib's JVM API can build one without refitting."""
    java_model = ensemble._java_obj
    constructor = getattr(spark._jvm, java_model.getClass().getName())
    trees = java_model.trees()[:count]
    weights = java_model.treeWeights()[:count]
    extra_args = (
        [ensemble.numClasses] if isinstance(ensemble, GBTClassificationModel) else []
    )
    return type(ensemble)(
        constructor(java_model.uid(), trees, weights, ensemble.numFeatures, *extra_args)
    )


def split_counts(model: FittedModel) -> Counter[str]:
    """Count the splits on each feature across all trees. MLlib's built-in feature importances measure gain instead."""
    feature_indices = re.findall(r"If \(feature (\d+) ", model.predictor.toDebugString)
    return Counter(model.layout.names[int(index)] for index in feature_indices)


def _leaf_contributions(ensemble: Ensemble) -> np.ndarray:
    """Return weighted leaf values indexed by tree and leaf. `toDebugString` lists the leaves in that order."""
    contributions = np.zeros((ensemble.getNumTrees, 2**MAX_DEPTH))
    for tree_index, tree in enumerate(
        re.split(r"Tree \d+ ", ensemble.toDebugString)[1:]
    ):
        leaf_values = [float(value) for value in re.findall(r"Predict: (\S+)", tree)]
        contributions[tree_index, : len(leaf_values)] = leaf_values
    return contributions * np.array(ensemble.treeWeights)[:, None]
