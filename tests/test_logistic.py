"""Tests for logistic regression convergence and the shared-pass regularization search."""

from unittest import mock

import numpy as np
import pytest
from comeback.models import logistic, shared_passes
from comeback.models.logistic import PenaltySearch, coefficients, fit_logistic
from comeback.plans.diagnostics import logistic_coefficients
from comeback.plans.preparation_sql import FEATURE_MATRIX
from tests.builders import order
from tests.comparison import run_sql

ONE_TIME_CUSTOMERS = [order(i, f"c{i}", "2016-01-01", hour=i) for i in range(3)]


def regularized_log_loss(weights, features, labels):
    margins = features @ weights
    return (np.logaddexp(0, margins) - labels * margins).sum() + weights[1:] @ weights[
        1:
    ] / 2


def fit_reference_weights(features, labels):
    """Fit reference weights using damped Newton steps on the full feature matrix."""
    weights = np.zeros(features.shape[1])
    penalty_mask = np.arange(features.shape[1]) > 0
    for _ in range(200):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.diag(penalty_mask)
        weights -= (
            np.linalg.solve(
                hessian, features.T @ (probabilities - labels) + penalty_mask * weights
            )
            / 4
        )
    return weights


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_coefficients_minimize_regularized_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, rows = run_sql(
        f"SELECT [1.0] || features, label FROM ({FEATURE_MATRIX})", data_dir
    )
    features, labels = (np.array(column) for column in zip(*rows))
    weights = np.array(
        [row.coefficient for row in logistic_coefficients(spark, data_dir).collect()]
    )
    assert regularized_log_loss(
        weights, features, labels
    ) <= 1.001 * regularized_log_loss(
        fit_reference_weights(features, labels), features, labels
    )
    assert not weights[~features.any(axis=0)].any()


def test_accuracy_tie_selects_strongest_regularization():
    assert PenaltySearch(10, [0.1, 1.0, 10.0], [0.6, 0.7, 0.7]).best_c_value == 1.0


def test_candidates_with_same_initial_weights_share_loss_sums(monkeypatch):
    fold_ids = np.arange(4) % 2
    block = {
        "fold": fold_ids,
        "label": fold_ids,
        "numbers": np.ones((4, 1)),
        "indicators": np.eye(4),
    }
    monkeypatch.setattr(
        shared_passes,
        "sum_over_blocks",
        lambda blocks, statistics, size: statistics(block),
    )
    with mock.patch.object(np, "logaddexp", wraps=np.logaddexp) as logaddexp_spy:
        sums = list(
            shared_passes._loss_sums(None, np.zeros((6, 5)), np.array([0, 1] * 3))
        )
    assert [gradient[0] for _, gradient, _ in sums] == pytest.approx([-1, 1] * 3)
    assert logaddexp_spy.call_count == 2


def test_batched_fits_converge_with_single_hessian_pass(monkeypatch):
    rng, num_folds = np.random.default_rng(1), 5
    features = np.column_stack([np.ones(5_000), rng.normal(size=(5_000, 3))])
    labels = (features @ [0.5, 1, -1, 0] > rng.logistic(size=5_000)).astype(int)
    fold_ids = np.arange(5_000) % num_folds
    block = {
        "fold": fold_ids,
        "label": labels,
        "numbers": features,
        "indicators": np.zeros((5_000, 0)),
    }
    monkeypatch.setattr(
        shared_passes,
        "sum_over_blocks",
        lambda blocks, statistics, size: statistics(block),
    )
    initial_weights = fit_reference_weights(features, labels)
    held_out_folds = np.tile(np.arange(num_folds), 10)
    with mock.patch.object(
        shared_passes, "_loss_sums", wraps=shared_passes._loss_sums
    ) as loss_sums_spy:
        weights = shared_passes.fit_batched(
            None, np.ones(len(held_out_folds)), held_out_folds, initial_weights
        )
    reference_weights = np.array(
        [
            fit_reference_weights(features[fold_ids != fold], labels[fold_ids != fold])
            for fold in range(num_folds)
        ]
    )
    np.testing.assert_allclose(weights, reference_weights[held_out_folds], atol=1e-5)
    assert loss_sums_spy.call_count == 1
