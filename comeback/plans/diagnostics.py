"""Model diagnostics jobs: regularization search, coefficients, validation curves and feature importance."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from comeback.concurrency import run_concurrently
from comeback.models.boosting import SPLIT_SCHEMA, BoostedFit, curve_schema
from comeback.models.experiment import recorded_model_dir
from comeback.models.logistic import coefficients, fit_logistic, search_penalties
from comeback.models.selection import fit_model
from comeback.operators.frames import create_small_dataframe
from comeback.plans.training import CLASSIFIER_RUN, LOGISTIC_RUN, REGRESSOR_RUN
from comeback.session import resolve_work_dir
from comeback.settings import RunSettings
from comeback.sources.feature_store import FeatureStore, get_training_features


def logistic_penalty_search(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cross-validate ten regularization strengths for the logistic model and flag the most accurate."""
    search = search_penalties(
        get_training_features(spark, data_dir, work_dir), LOGISTIC_RUN
    )
    candidates = [
        (index, c_value, search.training_rows, accuracy, c_value == search.best_c_value)
        for index, (c_value, accuracy) in enumerate(
            zip(search.c_values, search.accuracies, strict=True)
        )
    ]
    return create_small_dataframe(
        spark,
        candidates,
        "candidate_no int, c_value double, training_rows long, mean_accuracy double, is_best boolean",
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each feature's log-odds coefficient at C=1, or an empty DataFrame if either class is missing."""
    features = get_training_features(spark, data_dir, work_dir)
    feature_coefficients = {}
    if features.select("is_returning_customer").distinct().count() == 2:
        feature_coefficients = coefficients(
            fit_logistic(features, LOGISTIC_RUN, c_value=1.0)
        )
    return create_small_dataframe(
        spark, feature_coefficients.items(), "feature string, coefficient double"
    )


def classifier_validation_curve(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the classifier's error rate per boosting round, up to early stopping."""
    return _get_or_create_fit_reports(spark, data_dir, work_dir, CLASSIFIER_RUN)[
        0
    ].curve


def regressor_validation_curve(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the regressor's error in hours per boosting round, up to early stopping."""
    return _get_or_create_fit_reports(spark, data_dir, work_dir, REGRESSOR_RUN)[0].curve


def feature_importance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the split count per feature for the boosted classifier and regressor."""
    classifier, regressor = _get_or_create_fit_reports(
        spark, data_dir, work_dir, CLASSIFIER_RUN, REGRESSOR_RUN
    )
    return classifier.split_counts.union(regressor.split_counts)


class FitReport(NamedTuple):
    curve: DataFrame
    split_counts: DataFrame


def _get_or_create_fit_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None, *runs: RunSettings
) -> list[FitReport]:
    """Load the saved fit report for each run configuration, fitting a model only if no matching run is recorded."""
    base_dir = resolve_work_dir(spark, work_dir)
    store = FeatureStore.for_order_log(spark, data_dir, base_dir)
    features = store.features()

    def get_or_create_report(settings: RunSettings) -> FitReport:
        if model_dir := recorded_model_dir(spark, base_dir, store.log_id, settings):
            return FitReport(
                *[
                    spark.read.parquet(f"{model_dir}/{table}")
                    for table in FitReport._fields
                ]
            )
        fit = fit_model(features, settings)
        if isinstance(fit, BoostedFit):
            return FitReport(fit.curve_table(spark), fit.split_table(spark))
        return FitReport(
            create_small_dataframe(spark, [], curve_schema(settings)),
            create_small_dataframe(spark, [], SPLIT_SCHEMA),
        )

    return run_concurrently(
        spark, [partial(get_or_create_report, settings) for settings in runs]
    )
