"""Tests for train/validation splits, cross-validation folds and class weights."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from comeback.operators import splits
from comeback.operators.frames import create_small_dataframe
from comeback.operators.ordered import MIN_SLICE_ROWS_SETTING
from comeback.operators.splits import (
    split_randomly,
    split_by_time,
    split_rows,
    with_folds,
)
from comeback.operators.weights import balancing_weight
from comeback.plans.preparation import random_split, stratified_split
from comeback.plans.preparation_sql import FEATURE_MATRIX
from comeback.session import stage_table
from tests.comparison import assert_matches_sql


def make_orders(spark, count, positives=0):
    """Create three orders per hour, with smaller IDs in later hours."""
    rows = [
        (n, datetime(2016, 1, 1) - timedelta(hours=n // 3), int(n < positives))
        for n in range(count)
    ]
    return create_small_dataframe(
        spark, rows, "order_id long, order_time timestamp_ntz, label int"
    )


def get_validation_ids(split_df):
    return {row.order_id for row in split_df.filter("is_validation").collect()}


@pytest.mark.parametrize(
    ("count", "share", "expected"),
    [
        (5, 0.5, {0, 1, 2}),
        (10, 0.2, {1, 2}),
        (1, 0.2, set()),
        (1, 0.9, {0}),
        (0, 0.2, set()),
    ],
)
def test_time_split_assigns_latest_rows_to_validation(spark, count, share, expected):
    assert (
        get_validation_ids(split_by_time(make_orders(spark, count), share)) == expected
    )


@pytest.mark.parametrize(
    ("count", "share", "expected"), [(11, 0.2, 3), (100, 0.07, 7), (1, 0.2, 1)]
)
def test_random_split_rounds_validation_size_up(spark, count, share, expected):
    assert (
        len(get_validation_ids(split_randomly(make_orders(spark, count), share)))
        == expected
    )


def test_random_split_depends_only_on_seed(spark, configure):
    orders_df = make_orders(spark, 300, positives=70)
    validation_ids = get_validation_ids(split_randomly(orders_df, stratify="label"))
    assert sum(order_id < 70 for order_id in validation_ids) == 14
    assert (
        get_validation_ids(split_randomly(orders_df, seed=1, stratify="label"))
        != validation_ids
    )
    configure(MIN_SLICE_ROWS_SETTING, 2)
    assert (
        get_validation_ids(split_randomly(orders_df.repartition(7), stratify="label"))
        == validation_ids
    )


@pytest.mark.usefixtures("sliced")
def test_folds_are_stratified_by_class(spark):
    sizes = Counter(
        (row.label, row.fold)
        for row in with_folds(make_orders(spark, 105, 3), 5, "label").collect()
    )
    assert sorted(sizes[0, fold] for fold in range(5)) == [20, 20, 20, 21, 21]
    assert sorted(sizes[1, fold] for fold in range(5)) == [0, 0, 1, 1, 1]


@pytest.mark.parametrize(
    ("method", "share"), [("by_date", 0.2), ("normal", 0), ("chronological", 1)]
)
def test_invalid_split_arguments_are_rejected(spark, method, share):
    with pytest.raises(ValueError, match="must"):
        split_rows(make_orders(spark, 5), method, share)


@pytest.mark.parametrize(
    ("job", "target"), [(random_split, "target_hours"), (stratified_split, "label")]
)
def test_random_splits_are_complete_exactly_sized_and_uniform_over_time(
    spark, medium_dir, job, target
):
    split_df = job(spark, medium_dir)
    expected_sql = f"SELECT order_id, {target} FROM ({FEATURE_MATRIX})"
    assert_matches_sql(split_df.select("order_id", target), expected_sql, medium_dir)
    rows = split_df.collect()
    assert sum(row.is_validation for row in rows) == math.ceil(len(rows) / 5)
    flags_by_month = defaultdict(list)
    for row in rows:
        flags_by_month[row.order_time.year, row.order_time.month].append(
            row.is_validation
        )
    assert all(
        abs(sum(flags) / len(flags) - 0.2) <= 2 / math.sqrt(len(flags))
        for flags in flags_by_month.values()
    )


@pytest.mark.parametrize(
    ("positives", "weights"), [(2, {0: 1.0, 1: 3.0}), (0, {0: 1.0}), (8, {1: 1.0})]
)
def test_weights_balance_observed_classes(spark, positives, weights):
    orders_df = make_orders(spark, 8, positives)
    assert (
        dict(orders_df.select("label", balancing_weight(orders_df, "label")).collect())
        == weights
    )


@pytest.mark.parametrize("method", splits.SPLIT_METHODS)
def test_only_rows_near_split_cutoff_are_ranked(spark, method):
    order_time = F.expr("TIMESTAMP_NTZ '2016-01-01 00:00:00' + INTERVAL 1 HOUR * id")
    orders_df = spark.range(10_000).select(
        F.col("id").alias("order_id"), order_time.alias("order_time")
    )
    with mock.patch.object(
        splits, "OrderedGroups", wraps=splits.OrderedGroups
    ) as ordered_groups_spy:
        split_df = splits.split_rows(orders_df, method)
    assert split_df.filter("is_validation").count() == 2_000
    assert ordered_groups_spy.call_args.args[0].count() <= 128


@pytest.mark.parametrize("share", [0.2, 0.5, 0.7, 0.9])
def test_timestamps_are_compared_to_cutoff_without_conversion(spark, capsys, share):
    minutes_by_id = dict(enumerate(range(180, -220, -20)))
    rows = [
        (order_id, datetime(1970, 1, 1) + timedelta(minutes=minute))
        for order_id, minute in minutes_by_id.items()
    ]
    split_df = split_by_time(
        stage_table(
            create_small_dataframe(
                spark, rows, "order_id long, order_time timestamp_ntz"
            )
        ),
        share,
    )
    sorted_ids = sorted(
        minutes_by_id,
        key=lambda order_id: (int(minutes_by_id[order_id] / 60), order_id),
    )
    assert {row.order_id for row in split_df.collect() if row.is_validation} == set(
        sorted_ids[-round(20 * share) :]
    )
    split_df.explain()
    assert "interval" not in capsys.readouterr().out.lower()
