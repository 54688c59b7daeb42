"""End-to-end training tests, from raw orders to recorded metrics, evaluated on held-out labels."""

import json
from dataclasses import asdict

import numpy as np
import pytest
from comeback.plans import diagnostics
from comeback.plans.analysis_sql import BASELINE_PREDICTIONS
from comeback.plans.common_sql import (
    SUCCESSFUL_SEQUENCE,
    LABELS,
    LAST_SUCCESSFUL_ORDERS,
    f1_sql,
)
from comeback.plans.preparation_sql import CHRONOLOGICAL_SPLIT
from comeback.settings import RunSettings
from tests.comparison import assert_matches_sql, run_sql

SCORED_CUSTOMERS = (
    f"SELECT * FROM {LAST_SUCCESSFUL_ORDERS} JOIN {LABELS} USING (customer_id)"
)


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory):
    """Return a shared work directory so that single-run jobs can reuse the model comparison's runs."""
    return tmp_path_factory.mktemp("experiment")


def compute_pairwise_auc(rows, score_fn):
    positive_scores, negative_scores = (
        np.array([score_fn(row) for row in rows if row.label == label])
        for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def make_training_request(request_id, **overrides):
    return {
        "request_id": request_id,
        "settings": json.dumps(
            asdict(RunSettings(early_stopping_rounds=1)) | overrides
        ),
    }


def test_regressor_curve_ends_twenty_rounds_after_best_round(spark, small_dir):
    curve = (
        diagnostics.regressor_validation_curve(spark, small_dir)
        .orderBy("round_no")
        .collect()
    )
    (best,) = [row for row in curve if row.is_best]
    assert best == min(curve, key=lambda row: row.validation_rmse)
    assert [row.round_no for row in curve] == list(range(1, best.round_no + 21))
    assert all(np.diff([row.train_rmse for row in curve]) <= 0)


def test_classifier_curve_validates_on_latest_20_percent(spark, medium_dir, work_dir):
    curve_df = diagnostics.classifier_validation_curve(spark, medium_dir, str(work_dir))
    split_sizes_sql = f"""
        SELECT count(*) FILTER (NOT is_validation) AS train_rows, count(*) FILTER (is_validation) AS validation_rows
        FROM ({CHRONOLOGICAL_SPLIT})
    """
    assert_matches_sql(
        curve_df.select("train_rows", "validation_rows").distinct(),
        split_sizes_sql,
        medium_dir,
    )
    assert curve_df.filter("is_best").first().validation_error <= 0.35


def test_both_boosted_models_split_on_customer_history_features(
    spark, medium_dir, work_dir
):
    rows = diagnostics.feature_importance(spark, medium_dir, str(work_dir)).collect()
    models_using_history = {
        row.model_name
        for row in rows
        if row.feature in ("customer_order_rank", "time_since_last_order")
    }
    assert models_using_history == {"boosted_classifier", "boosted_regressor"}
    assert all(1 <= row.importance <= 63 * row.tree_count for row in rows)


def test_penalty_search_evaluates_ten_candidates(spark, small_dir):
    candidates = (
        diagnostics.logistic_penalty_search(spark, small_dir)
        .orderBy("candidate_no")
        .collect()
    )
    assert [row.c_value for row in candidates] == pytest.approx(
        [10 ** (-4 + 8 * i / 9) for i in range(10)]
    )
    assert [row for row in candidates if row.is_best] == [
        max(candidates, key=lambda row: row.mean_accuracy)
    ]
    ((positive_rate,),) = run_sql(
        f"SELECT avg(is_returning_customer) FROM {SUCCESSFUL_SEQUENCE}", small_dir
    )[1]
    assert (
        max(row.mean_accuracy for row in candidates)
        >= max(positive_rate, 1 - positive_rate) + 0.04
    )
