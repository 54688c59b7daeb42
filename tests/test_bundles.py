"""Tests that feature bundling keeps rows compact without affecting the trained trees."""

from unittest import mock

import numpy as np
import pytest

from comeback.models import bundles, histogram_trees
from comeback.models.boosting import MAX_MLLIB_ROWS_SETTING, fit_boosted
from comeback.models.histogram_trees import Booster
from comeback.operators.features import NUMERIC_FEATURES, build_feature_table
from comeback.settings import BOOSTED_MODELS, RunSettings
from tests.builders import order, create_orders_df


@pytest.fixture(autouse=True)
def by_histograms(configure):
    configure(MAX_MLLIB_ROWS_SETTING, 0)


@pytest.mark.parametrize("model_name", BOOSTED_MODELS)
def test_training_pass_reads_at_most_twenty_bytes_per_row(
    small_features, monkeypatch, model_name
):
    original_measure = Booster._measure
    bytes_per_pass = []

    def measure_spy(booster, blocks, *args):
        arrays = blocks.flatMap(dict.values).filter(
            lambda value: isinstance(value, np.ndarray)
        )
        bytes_per_pass.append(arrays.map(lambda array: array.nbytes).sum())
        return original_measure(booster, blocks, *args)

    monkeypatch.setattr(Booster, "_measure", measure_spy)
    fit_boosted(small_features, RunSettings(model_name), max_rounds=1)
    assert 0 < max(bytes_per_pass) <= 20 * small_features.count()


def test_trees_are_independent_of_bundling_limits(small_features, monkeypatch):
    expected = fit_boosted(small_features, RunSettings(), max_rounds=2)
    limits = {"MAX_CODES": 20, "BINS_PER_CODEBOOK": 1, "BUNDLED_BLOCK_ROWS": 50}
    for name, limit in limits.items():
        monkeypatch.setattr(bundles, name, limit)
    actual = fit_boosted(small_features.repartition(12), RunSettings(), max_rounds=2)
    assert actual.curve == expected.curve
    assert (
        actual.model.predictor.toDebugString == expected.model.predictor.toDebugString
    )


@pytest.mark.parametrize(
    "labels", [[1, -1], [0.0, 20_000.0], [0.5, 3.0], [1.0, 1e30], [-128.0, 40_000.0]]
)
def test_bundling_preserves_labels_and_bins(labels):
    flags = {name: np.zeros(2, bool) for name in bundles.TRAITS}
    bin_indices = {
        "amount": np.array([2, 0], np.uint8),
        "is_cash": np.array([0, 1], np.uint8),
    }
    bundler = bundles.FeatureBundler({"amount": [5.0], "is_cash": None})
    (block,) = bundler.bundled([flags | bin_indices | {"label": np.array(labels)}])
    (codebook,), (codes,) = block["codebook"], block["codes"]
    assert block["label"].tolist() == labels
    assert codebook[:, codes].tolist() == [[2, 0], [3, 4]]


def test_bundling_handles_all_null_categorical_columns(spark):
    null_categories = dict.fromkeys(("payment_id", "platform_id", "transmission_id"))
    orders = [
        order(i, f"c{i // 2}", "2016-01-01", hour=i % 2, **null_categories)
        for i in range(20)
    ]
    features_df = build_feature_table(create_orders_df(spark, orders))
    scored_df = fit_boosted(features_df, RunSettings(), max_rounds=1).score(features_df)
    assert all(
        row.prediction == row.is_returning_customer for row in scored_df.collect()
    )


def test_indicators_are_sent_to_python_bit_packed_in_single_array(spark):
    orders = [
        order(i, f"c{i // 2}", "2016-01-01", i % 2, payment_id=i) for i in range(40)
    ]
    with mock.patch.object(
        histogram_trees, "block_table", wraps=histogram_trees.block_table
    ) as block_table_spy:
        fit_boosted(
            build_feature_table(create_orders_df(spark, orders)),
            RunSettings(),
            max_rounds=1,
        )
    (values,) = block_table_spy.call_args.args[0].first()
    # The label and numeric features, then two bit-packed words for the 42 indicators and the row flags.
    assert len(values) == 1 + len(NUMERIC_FEATURES) + 2
