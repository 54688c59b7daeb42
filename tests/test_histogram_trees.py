"""Tests that histogram-based trees match MLlib's trees and work as a drop-in replacement."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from comeback.models import boosting, histogram_trees
from comeback.models.boosting import MAX_MLLIB_ROWS_SETTING, fit_boosted
from comeback.models.fitted import FittedModel
from comeback.operators.features import build_feature_table
from comeback.operators.weights import MisclassificationCosts
from comeback.settings import BOOSTED_MODELS, BOOSTED_REGRESSOR, RunSettings
from tests.builders import order, create_orders_df
from tests.comparison import collect_sorted_rows


@pytest.fixture
def as_large(configure, monkeypatch):
    """Return a function that makes subsequent fits treat every table as too large for MLlib."""

    def force_histogram_training():
        configure(MAX_MLLIB_ROWS_SETTING, 0)
        for estimator in (GBTClassifier, GBTRegressor):
            monkeypatch.setattr(estimator, "fit", None)

    return force_histogram_training


@pytest.fixture
def shallow(monkeypatch):
    """Limit tree depth to avoid small nodes, where several splits can tie on gain."""
    monkeypatch.setattr(boosting, "MAX_DEPTH", 3)


def collect_predictions(model, features):
    return np.array(
        collect_sorted_rows(
            model.score(features).drop(*features.drop("order_id").columns)
        )
    )[:, 1:]


def assert_same_predictions(actual, expected, features):
    assert (actual.best_round, actual.last_round) == (
        expected.best_round,
        expected.last_round,
    )
    curves = [
        np.array(collect_sorted_rows(fit.curve_table(features.sparkSession)))
        for fit in (actual, expected)
    ]
    np.testing.assert_allclose(*curves, rtol=1e-9)
    np.testing.assert_allclose(
        collect_predictions(actual, features),
        collect_predictions(expected, features),
        rtol=1e-7,
    )


@pytest.mark.usefixtures("shallow")
@pytest.mark.parametrize("model_name", BOOSTED_MODELS)
def test_histogram_trees_match_mllib(spark, small_features, as_large, model_name):
    expected = fit_boosted(small_features, RunSettings(model_name), max_rounds=4)
    as_large()
    actual = fit_boosted(small_features, RunSettings(model_name), max_rounds=4)
    assert_same_predictions(actual, expected, small_features)
    assert collect_sorted_rows(actual.split_table(spark)) == collect_sorted_rows(
        expected.split_table(spark)
    )
    importances = [
        fit.model.predictor.featureImportances.toArray() for fit in (actual, expected)
    ]
    np.testing.assert_allclose(*importances, atol=1e-9)


def test_trees_are_independent_of_partitioning_and_lineage_truncation(
    small_features, as_large, monkeypatch
):
    as_large()
    expected = fit_boosted(small_features, RunSettings(), max_rounds=3)
    monkeypatch.setattr(histogram_trees, "ROUNDS_PER_LINEAGE", 2)
    monkeypatch.setattr(histogram_trees, "ROWS_PER_TASK", 300)
    actual = fit_boosted(small_features.repartition(3), RunSettings(), max_rounds=3)
    assert actual.curve == expected.curve
    assert (
        actual.model.predictor.toDebugString == expected.model.predictor.toDebugString
    )


def test_single_order_produces_tree_without_splits(spark, as_large):
    as_large()
    features = build_feature_table(
        create_orders_df(
            spark, [order(1, "a", "2016-01-01", rank=None, voucher_amount=None)]
        )
    )
    fit = fit_boosted(
        features, RunSettings(split_data="normal", early_stopping_rounds=1)
    )
    assert fit.trained_on_validation and fit.split_table(spark).isEmpty()
    assert fit.score(features).first().prediction == 0


@pytest.mark.usefixtures("shallow")
def test_misclassification_cost_weighting_matches_mllib(small_features, as_large):
    fit_args = small_features, RunSettings(), 3, MisclassificationCosts(5, 1)
    expected = fit_boosted(*fit_args)
    as_large()
    assert_same_predictions(fit_boosted(*fit_args), expected, small_features)


def test_fit_does_not_leak_cached_rdds(spark, small_features, as_large):
    as_large()
    cached_before = set(spark._jsc.getPersistentRDDs())
    fit_boosted(small_features, RunSettings(), max_rounds=1)
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before


def test_no_trees_are_trained_after_early_stopping(small_features, as_large):
    as_large()
    fit = fit_boosted(small_features, RunSettings(early_stopping_rounds=2))
    assert (
        len(fit.curve.validation_errors)
        == fit.last_round
        == fit.model.predictor.getNumTrees + 2
    )


def test_save_and_load_preserves_predictions(spark, small_features, as_large, tmp_path):
    as_large()
    fit = fit_boosted(small_features, RunSettings(), max_rounds=2)
    fit.save(spark, str(tmp_path))
    assert collect_sorted_rows(
        FittedModel.load(spark, str(tmp_path)).score(small_features)
    ) == collect_sorted_rows(fit.score(small_features))


def test_regressor_trains_no_rounds_beyond_its_validation_curve(
    spark, small_features, as_large
):
    as_large()
    fit = fit_boosted(
        small_features, RunSettings(BOOSTED_REGRESSOR, early_stopping_rounds=2)
    )
    assert (
        len(fit.curve.validation_errors)
        == fit.curve_table(spark).count()
        == fit.best_round + 2
    )


def test_node_bits_skips_bundles_without_splits():
    codebook = [np.array([[0, 1]]), np.array([[2, 3]]), np.array([[4, 5]])]
    code_masks = histogram_trees._build_code_masks(
        np.array([3, 3, 1, 2, 3, 3], np.uint8), codebook
    )
    assert histogram_trees._node_bits(
        code_masks, [None, np.array([1, 0, 1]), None]
    ).tolist() == [2, 1, 2]


def test_root_row_counts_are_computed_only_for_first_tree():
    block = {
        "trains": True,
        "kind": 0,
        "codebook": [np.array([[0, 1]])],
        "codes": np.array([[0, 1, 1]]),
    }
    block["label"] = np.array([1, 2, 3])

    def compute_root_histogram(block):
        ((histograms, _),) = histogram_trees._compute_partition_histograms(
            False, 1.0, np.ones(2, np.uint8), 1, [block]
        )
        return histograms[0, :, 0].tolist()

    assert compute_root_histogram(block) == [[1, 2], [1, 5]]
    assert compute_root_histogram(block | {"prediction": np.ones(3)}) == [
        [0, 0],
        [0, 6],
    ]
