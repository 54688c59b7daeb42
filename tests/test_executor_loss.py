"""Tests that results are unchanged when cached partitions and shuffle output are lost during a job."""

import pytest

from comeback.models.boosting import fit_boosted
from comeback.plans.preparation import stratified_split
from comeback.settings import RunSettings
from tests.comparison import collect_sorted_rows
from tests.faults import losing_executors


@pytest.mark.usefixtures("sliced")
def test_stratified_split_is_deterministic_under_executor_loss(spark, small_dir):
    with losing_executors(spark):
        recovered_rows = collect_sorted_rows(stratified_split(spark, small_dir))
    assert recovered_rows == collect_sorted_rows(stratified_split(spark, small_dir))


def test_training_is_deterministic_under_executor_loss(spark, small_features):
    with losing_executors(spark):
        recovered_fit = fit_boosted(small_features, RunSettings(), max_rounds=10)
    assert (
        recovered_fit.curve
        == fit_boosted(small_features, RunSettings(), max_rounds=10).curve
    )
