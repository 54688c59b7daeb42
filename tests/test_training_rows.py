"""Tests that concurrent fits stay within the cluster's cache capacity and keep task overhead low."""

import gc
import threading
from contextlib import contextmanager
from functools import partial

import pytest

from comeback.concurrency import WeightedSemaphore, run_concurrently
from comeback.models import histogram_trees, logistic
from comeback.models.boosting import MAX_MLLIB_ROWS_SETTING, fit_boosted
from comeback.models.training_rows import (
    CACHED_ROWS_SETTING,
    reduced,
    reserve_row_capacity,
)
from comeback.session import cached_rdd
from comeback.settings import RunSettings


def track_open_cache_counts(monkeypatch, module):
    """Return a list that records the module's number of open caches each time it caches an RDD."""
    active_rdds, counts = [], []

    @contextmanager
    def cached_rdd_spy(rdd):
        active_rdds.append(rdd)
        counts.append(len(active_rdds))
        try:
            with cached_rdd(rdd) as cached:
                yield cached
        finally:
            active_rdds.remove(rdd)

    monkeypatch.setattr(module, "cached_rdd", cached_rdd_spy)
    return counts


def test_boosted_fits_exceeding_cache_capacity_run_sequentially(
    spark, small_features, configure, monkeypatch
):
    configure(MAX_MLLIB_ROWS_SETTING, 0)
    configure(CACHED_ROWS_SETTING, 1)
    counts = track_open_cache_counts(monkeypatch, histogram_trees)
    first_fit, second_fit = run_concurrently(
        spark, [partial(fit_boosted, small_features, RunSettings(), max_rounds=1)] * 2
    )
    assert counts == [1, 1]
    assert first_fit.curve == second_fit.curve
    assert (
        first_fit.curve.train_rows + first_fit.curve.validation_rows
        == small_features.count()
    )


def test_five_small_fits_reserve_capacity_concurrently(spark):
    barrier = threading.Barrier(5)

    def reserve_and_wait():
        with reserve_row_capacity(spark, 1_000):
            return barrier.wait(timeout=30)

    assert sorted(run_concurrently(spark, [reserve_and_wait] * 5)) == [0, 1, 2, 3, 4]


def test_semaphore_is_released_on_exception():
    semaphore = WeightedSemaphore()
    with pytest.raises(ValueError), semaphore.holding(5, 1):
        raise ValueError
    assert semaphore._held == 0


def test_logistic_fits_exceeding_cache_capacity_run_sequentially(
    spark, small_features, configure, monkeypatch
):
    configure(CACHED_ROWS_SETTING, 1)
    counts = track_open_cache_counts(monkeypatch, logistic)
    first_fit, second_fit = run_concurrently(
        spark,
        [partial(logistic.fit_logistic, small_features, RunSettings(), c_value=1.0)]
        * 2,
    )
    assert counts == [1, 1]
    assert logistic.coefficients(first_fit) == logistic.coefficients(second_fit)


def test_reduce_keeps_worker_gc_object_count_low(spark):
    gc_object_counts = spark.sparkContext.parallelize(range(4), 4).map(
        lambda _: len(gc.get_objects())
    )
    assert reduced(gc_object_counts, max, 1) < 25_000


def test_small_fit_uses_single_partition(small_features, configure, monkeypatch):
    configure(MAX_MLLIB_ROWS_SETTING, 0)
    partition_counts = set()

    def reduce_spy(rdd, *args):
        partition_counts.add(rdd.getNumPartitions())
        return reduced(rdd, *args)

    monkeypatch.setattr(histogram_trees, "reduced", reduce_spy)
    fit = fit_boosted(small_features, RunSettings(), max_rounds=1)
    assert partition_counts == {1}
    assert fit.curve.train_rows + fit.curve.validation_rows == small_features.count()
