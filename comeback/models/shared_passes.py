"""Fits a batch of logistic regression models that share each pass over the training data.

Each pass is one Spark job that aggregates the loss, gradient and Hessian of every model, after which each model takes
a Newton step. MLlib's trainer is avoided for two reasons. It fits each model separately, so cross-validating ten
penalties scans the table thousands of times instead of twenty or thirty. It also stops well short of the optimum once
a shared account's order rank reaches the hundreds of millions.

The Hessian is by far the most expensive aggregate. With many models, most passes skip it and approximate it with a
BFGS update from the change in the gradient. This changes the optimization path but not the optimum.

Input blocks have the columns `fold`, `label`, `numbers` and `indicators`. The first element of `numbers` is a constant
1 for the intercept.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD

from comeback.errors import ConvergenceError
from comeback.models.training_rows import sum_over_blocks

NO_FOLD = -1
MAX_PASSES = 200
# A fit has converged when the next step's expected decrease is below this fraction of its objective. The tolerance must
# be tiny: while rows with extreme values limit the step size, each expected decrease is only about their reciprocal.
TOLERANCE = 1e-12
# Maximum number of values aggregated per job (64 MB). With very many features, the fits are split across jobs.
MAX_SUMS_PER_JOB = 8_000_000
# The exact Hessian is recomputed at this interval, or on every pass once at most FEW_FITS fits remain active.
PASSES_PER_CURVATURE = 12
FEW_FITS = 4


def fit_batched(
    blocks: RDD, c_values: np.ndarray, held_out: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Fit a model per (C value, held-out fold) pair and return one row of weights for each, intercept first."""
    penalty = np.outer(1 / c_values, np.arange(len(start)) > 0)
    weights = np.tile(start, (len(c_values), 1))
    steps = np.zeros_like(weights)
    objectives = np.full(len(c_values), np.inf)
    expected_decreases = np.full(len(c_values), np.inf)
    gradients, hessians = np.zeros_like(weights), {}
    active_fits = list(range(len(c_values)))

    for iteration in range(MAX_PASSES):
        candidates = weights[active_fits] + steps[active_fits]
        use_bfgs = (
            FEW_FITS < len(active_fits)
            and len(c_values) * len(start) ** 2 <= MAX_SUMS_PER_JOB
        )
        aggregate = (
            _gradient_sums
            if use_bfgs and iteration % PASSES_PER_CURVATURE
            else _loss_sums
        )
        results = zip(
            list(active_fits),
            candidates,
            aggregate(blocks, candidates, held_out[active_fits]),
        )
        for fit, candidate, (loss, loss_gradient, hessian) in results:
            objective = loss + penalty[fit] @ candidate**2 / 2
            if objective <= objectives[fit] * (1 + TOLERANCE):
                gradient = loss_gradient + penalty[fit] * candidate
                if hessian is None:
                    hessian = _update_hessian(
                        hessians[fit], steps[fit], gradient - gradients[fit]
                    )
                else:
                    hessian = hessian + np.diag(penalty[fit])
                if use_bfgs:
                    gradients[fit], hessians[fit] = gradient, hessian
                weights[fit], objectives[fit] = candidate, objective
                steps[fit] = -_solve_scaled_system(hessian, gradient)
                expected_decreases[fit] = -gradient @ steps[fit]
            else:
                steps[fit] /= 2
                expected_decreases[fit] /= 2
            if expected_decreases[fit] <= TOLERANCE * max(objectives[fit], 1.0):
                active_fits.remove(fit)
        if not active_fits:
            return weights
    raise ConvergenceError(
        f"{len(active_fits)} logistic fits had not converged after {MAX_PASSES} passes"
    )


def fit_all_rows(blocks: RDD, c_value: float, start: np.ndarray) -> np.ndarray:
    """Fit a single model with no held-out fold and return its weights."""
    return fit_batched(blocks, np.array([c_value]), np.array([NO_FOLD]), start)[0]


def count_held_out_correct(
    blocks: RDD, weights: np.ndarray, held_out: np.ndarray
) -> np.ndarray:
    """Count the correct predictions and total rows in each model's held-out fold."""

    def count_block(block):
        is_held_out = block["fold"][:, None] == held_out
        is_correct = (
            np.hstack([block["numbers"], block["indicators"]]) @ weights.T > 0
        ) == block["label"][:, None]
        return np.array(
            [(is_held_out & is_correct).sum(axis=0), is_held_out.sum(axis=0)]
        )

    return sum_over_blocks(blocks, count_block, 2 * len(weights))


def _solve_scaled_system(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve a symmetric system after scaling its diagonal to 1, since feature scales vary widely.

    A small damping term keeps the system nonsingular when features are collinear.
    """
    scale = np.sqrt(np.maximum(np.diag(matrix), 1e-30))
    return (
        np.linalg.solve(
            matrix / np.outer(scale, scale) + 1e-14 * np.eye(len(scale)), vector / scale
        )
        / scale
    )


def _update_hessian(
    hessian: np.ndarray, step: np.ndarray, change: np.ndarray
) -> np.ndarray:
    """Apply a BFGS update for a step's gradient `change`, unless rounding error violates the curvature condition."""
    expected = hessian @ step
    if min(change @ step, expected @ step) <= 0:
        return hessian
    return (
        hessian
        + np.outer(change, change) / (change @ step)
        - np.outer(expected, expected) / (expected @ step)
    )


def _gradient_sums(
    blocks: RDD, weights: np.ndarray, held_out: np.ndarray
) -> Iterator[tuple]:
    """Like `_loss_sums`, but yield None for the Hessian, so two matrix products cover all the models."""

    def aggregate_block(block):
        inputs = np.hstack([block["numbers"], block["indicators"]])
        signs = 1.0 - 2 * block["label"]
        inputs *= signs[:, None]
        # Log odds of the wrong label. Held-out rows are masked with -inf so they contribute nothing.
        error_logits = weights @ inputs.T
        np.putmask(error_logits, held_out[:, None] == block["fold"], -np.inf)
        losses = np.abs(error_logits)
        np.log1p(np.exp(np.negative(losses, losses), losses), losses)
        losses += np.maximum(error_logits, 0)
        error_logits -= losses
        return np.column_stack(
            [losses.sum(axis=1), np.exp(error_logits, error_logits) @ inputs]
        )

    for sums in sum_over_blocks(blocks, aggregate_block, weights.size):
        yield sums[0], sums[1:], None


def _loss_sums(
    blocks: RDD, weights: np.ndarray, held_out: np.ndarray
) -> Iterator[tuple]:
    """Yield each model's log loss, gradient and Hessian, summed over its training rows."""
    num_weights = weights.shape[1]
    tril_mask = np.tri(num_weights, dtype=bool)

    def sum_stats(inputs, label, is_train, fit_weights):
        margins = inputs @ fit_weights
        softplus = np.logaddexp(0, margins)
        probs = np.exp(margins - softplus)
        weighted_inputs = inputs * np.sqrt(is_train * probs * (1 - probs))[:, None]
        loss = is_train @ (softplus - label * margins)
        gradient = (is_train * (probs - label)) @ inputs
        return np.concatenate(
            [[loss], gradient, (weighted_inputs.T @ weighted_inputs)[tril_mask]]
        )

    def aggregate_block(fits, block):
        inputs = np.hstack([block["numbers"], block["indicators"]])
        # The sums do not depend on the penalty, so deduplicate fits by held-out fold and weights.
        unique_fits = {(fold, w.tobytes()): w for fold, w in fits}
        sums = {
            key: sum_stats(inputs, block["label"], block["fold"] != key[0], w)
            for key, w in unique_fits.items()
        }
        return np.array([sums[fold, w.tobytes()] for fold, w in fits])

    for fits in batched(
        zip(held_out, weights), max(1, MAX_SUMS_PER_JOB // int(tril_mask.sum()))
    ):
        for sums in sum_over_blocks(
            blocks, partial(aggregate_block, fits), len(fits) * int(tril_mask.sum())
        ):
            hessian = np.empty((num_weights, num_weights))
            hessian[tril_mask] = hessian.T[tril_mask] = sums[1 + num_weights :]
            yield sums[0], sums[1 : 1 + num_weights], hessian
