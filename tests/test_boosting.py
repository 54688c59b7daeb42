"""Tests for boosted trees: early stopping, validation curves, split counts and model persistence."""

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from comeback.errors import NoTrainingRowsError, StorageError
from comeback.models import boosting, training_rows
from comeback.models.boosting import (
    ValidationCurve,
    build_gbt_estimator,
    fit_boosted,
    split_counts,
)
from comeback.models.fitted import FittedModel
from comeback.operators.features import build_feature_table
from comeback.operators.splits import split_by_time
from comeback.operators.targets import fill_missing_gap
from comeback.session import stage_table
from comeback.settings import BOOSTED_MODELS, BOOSTED_REGRESSOR, RunSettings
from comeback.sources.inputs import read_table
from tests.builders import order, create_orders_df
from tests.comparison import assert_same_rows, collect_sorted_rows

PATIENCE = 3


@pytest.fixture(scope="module", params=BOOSTED_MODELS)
def fit(request, small_features):
    return fit_boosted(
        small_features, RunSettings(request.param, early_stopping_rounds=PATIENCE)
    )


@pytest.mark.parametrize(
    ("errors", "best"),
    [
        ([5, 4, 4, 4, 1], 2),
        ([5, 4, 4, 3, 9], 4),
        ([5, 5, 5], 1),
        ([3, 2, 1], 3),
        ([7], 1),
    ],
)
def test_early_stopping_after_two_rounds_without_improvement(errors, best):
    assert (
        ValidationCurve(1, 1, [0] * len(errors), errors).best_round(patience=2) == best
    )


def test_model_is_truncated_at_lowest_validation_error(fit):
    errors = fit.curve.validation_errors[: fit.last_round]
    assert len(errors) == fit.best_round + PATIENCE
    assert (
        fit.model.predictor.getNumTrees
        == fit.best_round
        == 1 + errors.index(min(errors))
    )


def test_validation_curve_matches_prediction_errors(fit, small_features):
    scored_df = fit.model.score(split_by_time(small_features))
    if "score" in scored_df.columns:
        error = F.avg(
            (F.col("prediction") != F.col("is_returning_customer")).cast("int")
        )
    else:
        error = F.sqrt(
            F.avg(
                (F.col("predicted_hours") - fill_missing_gap("time_to_next_order")) ** 2
            )
        )
    train, validation = collect_sorted_rows(
        scored_df.groupBy("is_validation").agg(F.count("*"), error)
    )
    curve, index = fit.curve, fit.best_round - 1
    assert train[1:] == pytest.approx((curve.train_rows, curve.train_errors[index]))
    assert validation[1:] == pytest.approx(
        (curve.validation_rows, curve.validation_errors[index])
    )


def test_split_counts_cover_every_internal_node(fit):
    predictor = fit.model.predictor
    counts = split_counts(fit.model)
    assert counts.total() == sum(tree.numNodes // 2 for tree in predictor.trees)
    assert set(counts) == {
        fit.model.layout.names[index] for index in predictor.featureImportances.indices
    }


def test_model_save_load_round_trip(spark, fit, small_features, tmp_path):
    fit.model.save(spark, str(tmp_path))
    loaded = FittedModel.load(spark, str(tmp_path))
    assert (loaded.layout, loaded.settings, loaded.bins) == (
        fit.model.layout,
        fit.model.settings,
        fit.model.bins,
    )
    assert collect_sorted_rows(loaded.score(small_features)) == collect_sorted_rows(
        fit.model.score(small_features)
    )


def test_missing_model_raises_storage_error(spark, tmp_path):
    with pytest.raises(StorageError, match="no complete model"):
        FittedModel.load(spark, str(tmp_path))


def test_training_in_multiple_attempts_matches_single_attempt(
    small_features, monkeypatch
):
    settings = RunSettings(split_data="normal", early_stopping_rounds=2)
    single_attempt = fit_boosted(small_features, settings, max_rounds=6)
    monkeypatch.setattr(boosting, "FIRST_ATTEMPT_CLASSIFIER", 0)
    multi_attempt = fit_boosted(small_features.repartition(3), settings, max_rounds=6)
    assert (multi_attempt.best_round, multi_attempt.last_round) == (
        single_attempt.best_round,
        single_attempt.last_round,
    )
    assert collect_sorted_rows(
        multi_attempt.model.score(small_features)
    ) == collect_sorted_rows(single_attempt.model.score(small_features))


@pytest.mark.parametrize("model_name", BOOSTED_MODELS)
@pytest.mark.parametrize("split_data", ["chronological", "normal"])
def test_trains_on_single_order(spark, model_name, split_data):
    features_df = build_feature_table(
        create_orders_df(
            spark, [order(1, "a", "2016-01-01", rank=None, voucher_amount=None)]
        )
    )
    settings = RunSettings(
        model_name,
        split_data=split_data,
        early_stopping_rounds=0,
        random_state=-(10**30),
    )
    fit = fit_boosted(features_df, settings)
    assert (fit.patience, fit.trained_on_validation) == (1, split_data == "normal")
    scored_row = fit.score(features_df).first().asDict()
    assert math.isfinite(scored_row.get("score", scored_row.get("predicted_hours")))


@pytest.fixture(scope="module")
def medium_features(spark, medium_dir):
    """Return a feature table with more rows than MLlib samples to compute split thresholds."""
    return stage_table(build_feature_table(read_table(spark, medium_dir, "order_log")))


def collect_model_outputs(features_df, model_name):
    scored_df = fit_boosted(features_df, RunSettings(model_name), max_rounds=6).score(
        features_df
    )
    return collect_sorted_rows(scored_df.drop(*features_df.drop("order_id").columns))


@pytest.mark.parametrize("model_name", BOOSTED_MODELS)
def test_predictions_are_independent_of_parallelism(
    medium_features, configure, monkeypatch, model_name
):
    monkeypatch.setattr(training_rows, "MIN_TREE_PARTITION_ROWS", 5_000)
    expected = collect_model_outputs(medium_features.coalesce(1), model_name)
    configure("spark.sql.shuffle.partitions", 3)
    assert collect_model_outputs(medium_features.repartition(5), model_name) == expected


def test_regressor_is_independent_of_training_partition_count(
    medium_features, monkeypatch
):
    expected = collect_model_outputs(medium_features, BOOSTED_REGRESSOR)
    monkeypatch.setattr(training_rows, "MIN_TREE_PARTITION_ROWS", 5_000)
    assert_same_rows(
        collect_model_outputs(medium_features, BOOSTED_REGRESSOR), expected
    )


def test_regressor_applies_learning_rate_after_first_tree(spark):
    # The first stump splits on x1 and leaves residuals of 5, which x2 explains. The learning rate is 0.3.
    samples = [
        (Vectors.dense(x1, x2), 100.0 * x1 + 10.0 * x2, 1.0)
        for x1 in (0, 1)
        for x2 in (0, 1)
    ]
    train_df = spark.createDataFrame(samples * 10, ["features", "label", "weight"])
    model = (
        build_gbt_estimator(is_classifier=False, row_count=40, seed=1)
        .setMaxDepth(1)
        .setMaxIter(2)
        .fit(train_df)
    )
    assert [
        abs(row.label - row.prediction) for row in model.transform(train_df).collect()
    ] == pytest.approx([3.5] * 40)


def test_distinguishes_null_from_non_null_values(spark):
    orders = [
        order(i, f"c{i}", "2016-01-01", voucher_amount=[None, 0.0][i % 2])
        for i in range(40)
    ]
    is_missing = F.col("voucher_amount").isNull().cast("int")
    features_df = build_feature_table(create_orders_df(spark, orders)).withColumn(
        "is_returning_customer", is_missing
    )
    scored_df = fit_boosted(features_df, RunSettings(), max_rounds=1).score(features_df)
    assert all(
        row.prediction == row.is_returning_customer for row in scored_df.collect()
    )


def test_empty_input_raises_no_training_rows_error(small_features):
    with pytest.raises(NoTrainingRowsError):
        fit_boosted(small_features.limit(0), RunSettings())
