"""A fitted model and the metadata required for scoring."""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.errors import NoTrainingRowsError, StorageError
from comeback.functions.columns import flag
from comeback.models.bins import Bins
from comeback.models.training_rows import num_training_partitions
from comeback.models.tree_scores import sum_tree_predictions
from comeback.operators.encoding import Vocabulary
from comeback.operators.features import FeatureLayout
from comeback.operators.frames import create_small_dataframe
from comeback.operators.targets import fill_missing_gap
from comeback.settings import RunSettings
from comeback.sources import files

DECISION_THRESHOLD = 0.5
METADATA_SCHEMA = (
    "settings string, features array<string>, category_values string, bin_edges string"
)


def feature_vector(layout: FeatureLayout, settings: RunSettings) -> Column:
    return array_to_vector(layout.as_array(settings.inf_time_to_next_order))


def training_target(is_classifier: bool, settings: RunSettings) -> Column:
    """Return the returning-customer label for a classifier, or the hours until the next order for a regressor."""
    if is_classifier:
        return F.col("is_returning_customer")
    return fill_missing_gap(
        "time_to_next_order", float(settings.inf_time_to_next_order)
    )


def with_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("prediction", flag(F.col("score") > DECISION_THRESHOLD))


@dataclass(frozen=True)
class FittedModel:
    """An MLlib model with its training settings and the features, category values and bins it expects.

    `bins` is set only for this library's boosted tree models.
    """

    predictor: Transformer
    layout: FeatureLayout
    settings: RunSettings
    bins: Bins | None = None

    @property
    def is_classifier(self) -> bool:
        return self.predictor.hasParam("probabilityCol")

    def score(self, df: DataFrame) -> DataFrame:
        """Score feature rows, adding `score` and `prediction` for a classifier or `predicted_hours` for a regressor."""
        if self.bins:
            raw_prediction = sum_tree_predictions(
                self.predictor, self.layout.names, self.bins
            )
            if not self.is_classifier:
                return df.withColumn("predicted_hours", raw_prediction)
            return with_prediction(
                df.withColumn("score", 1 - 1 / (1 + F.exp(2 * raw_prediction)))
            )
        scored_df = self.predictor.transform(
            df.withColumn("features", feature_vector(self.layout, self.settings))
        )
        if not self.is_classifier:
            return scored_df.select(
                *df.columns, F.col("prediction").alias("predicted_hours")
            )
        return with_prediction(
            scored_df.select(
                *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The metadata is written last and serves as the completion marker."""
        encodings = json.dumps(self.layout.vocabulary.values), self.bins and json.dumps(
            self.bins.edges
        )
        metadata_df = create_small_dataframe(
            spark,
            [(self.settings.to_json(), self.layout.names, *encodings)],
            METADATA_SCHEMA,
        )
        with files.storage_errors(f"save the model to {path}"):
            PipelineModel([self.predictor]).save(f"{path}/predictor")
            files.marked_writer(metadata_df).json(f"{path}/description")

    @classmethod
    def is_saved(cls, spark: SparkSession, path: str) -> bool:
        return files.is_complete(spark, f"{path}/description")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        if not cls.is_saved(spark, path):
            raise StorageError(f"There is no complete model in {path}")
        with files.storage_errors(f"load the model from {path}"):
            metadata = (
                spark.read.schema(METADATA_SCHEMA)
                .json(f"{path}/description", mode="FAILFAST")
                .first()
            )
            (predictor,) = PipelineModel.load(f"{path}/predictor").stages
        settings = RunSettings.from_json(metadata.settings)
        layout = FeatureLayout(
            Vocabulary(json.loads(metadata.category_values)),
            settings.count_failed_orders,
        )
        if layout.names != metadata.features:
            raise StorageError(
                f"The model in {path} expects other features than this version builds"
            )
        return cls(
            predictor,
            layout,
            settings,
            metadata.bin_edges and Bins(json.loads(metadata.bin_edges)),
        )


def fit_estimator(
    features: DataFrame, estimator: Estimator, settings: RunSettings
) -> FittedModel:
    """Fit any MLlib regressor or probabilistic classifier on all rows of a persisted feature table."""
    row_count = features.count()
    layout = FeatureLayout.of(features)
    if row_count == 0:
        raise NoTrainingRowsError("There are no orders to train on")
    train_df = features.coalesce(num_training_partitions(row_count)).select(
        training_target(estimator.hasParam("probabilityCol"), settings).alias("label"),
        feature_vector(layout, settings).alias("features"),
    )
    return FittedModel(estimator.fit(train_df), layout, settings)
