"""Tests that vectorized tree scoring matches MLlib and reads only the features used in splits."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from comeback.models.boosting import MAX_MLLIB_ROWS_SETTING, fit_boosted
from comeback.models.handover import PackedFeatureLayout
from comeback.operators.features import build_feature_table
from comeback.operators.frames import create_small_dataframe
from comeback.session import stage_table
from comeback.settings import BOOSTED_CLASSIFIER, BOOSTED_REGRESSOR, RunSettings
from tests.builders import order, create_orders_df
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def features(spark):
    orders = [
        order(i, f"c{i % 170}", f"2016-{i % 12 + 1:02}-{i % 28 + 1:02}", i % 23)
        | {
            "voucher_amount": [None, 0.0, 2.5][i % 3],
            "amount_paid": i % 41 / 2,
            "payment_id": i % 5 - 1,
        }
        for i in range(400)
    ]
    return stage_table(build_feature_table(create_orders_df(spark, orders)))


@pytest.mark.parametrize("model_name", [BOOSTED_CLASSIFIER, BOOSTED_REGRESSOR])
@pytest.mark.parametrize("max_mllib_rows", [0, 1_000])
def test_scores_match_mllib(features, configure, model_name, max_mllib_rows):
    configure(MAX_MLLIB_ROWS_SETTING, max_mllib_rows)
    model = fit_boosted(
        features, RunSettings(model_name, validation_data_size=0.001), max_rounds=3
    ).model
    test_amounts = F.explode(
        F.array(F.col("amount_paid"), F.lit(None), F.lit(-1e9), F.lit(float("inf")))
    )
    input_df = features.withColumn("amount_paid", test_amounts)
    mllib_df = model.predictor.transform(
        model.bins.with_vector(input_df, model.layout.names)
    )
    expected = mllib_df.select(
        "order_id",
        vector_to_array("probability")[1] if model.is_classifier else "prediction",
    )
    actual = model.score(input_df).select(
        "order_id", "score" if model.is_classifier else "predicted_hours"
    )
    assert model.predictor.getNumTrees > 1
    np.testing.assert_allclose(
        collect_sorted_rows(actual), collect_sorted_rows(expected), rtol=1e-12
    )


def test_scoring_reads_only_features_used_in_splits(features, capsys):
    labelled_df = features.withColumn(
        "is_returning_customer", F.col("voucher_amount").isNull().cast("int")
    )
    fit_boosted(labelled_df, RunSettings(), max_rounds=1).score(features).select(
        "score"
    ).explain("formatted")
    assert "ReadSchema: struct<voucher_amount:double>" in capsys.readouterr().out


def test_packed_layout_round_trips_flags_spanning_multiple_words(spark):
    flag_names = [f"flag_{i}" for i in range(70)]
    flags = np.random.default_rng(0).integers(2, size=(3, 70))
    rows = [
        (amount, *row_flags)
        for amount, row_flags in zip([0.1, None, -1e300], flags.tolist())
    ]
    df = create_small_dataframe(
        spark,
        rows,
        ", ".join(["amount double", *(f"{name} int" for name in flag_names)]),
    )
    layout = PackedFeatureLayout(["amount"], flag_names)
    columns = layout.columns(
        df.select(layout.as_array()).toArrow().column(0).combine_chunks()
    )
    np.testing.assert_array_equal(columns["amount"], [0.1, np.nan, -1e300])
    np.testing.assert_array_equal([columns[name] for name in flag_names], flags.T)
