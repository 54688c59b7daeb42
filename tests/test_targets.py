"""Tests for per-customer order ranks, time gaps between orders and labels."""

from datetime import datetime
from unittest import mock

import pytest

from comeback.operators.customers import get_order_histories
from comeback.operators.frames import create_small_dataframe
from comeback.operators.targets import (
    TARGET_COLUMNS,
    compute_clean_targets,
    get_latest_epoch_hour,
    compute_order_targets,
)
from tests.builders import (
    generate_edge_case_tables,
    failed_order,
    order,
    create_orders_df,
)
from tests.comparison import collect_sorted_rows

# The last gap spans the end of European daylight saving time.
SIX_ORDERS = [
    failed_order(1, "a", "2016-09-01", 14),
    order(2, "a", "2016-09-02", 20, 1),
    order(3, "a", "2016-09-04", 14, 2),
    failed_order(4, "a", "2016-09-05", 11),
    order(5, "a", "2016-09-14", 15, 3),
    order(6, "a", "2016-10-31", 19, 4),
]

EDGE_CASE_ORDERS = [
    order(11, "b", "2016-01-01", 0, 1),
    order(12, "b", "2016-06-29", 0, 2),
    order(13, "b", "2016-12-26", 1, 3),
    failed_order(14, "c", "2016-05-01", 12),
    order(15, "c", "2016-05-01", 12, 2),
    order(16, "c", "2016-05-01", 12, 1),
    failed_order(17, "d", "2016-03-31", 23),
    order(18, "e", "2015-03-01", 0, 2),
]


def collect_targets(df, sort_col="order_id"):
    """Collect the rank, previous gap, next gap and label of each row."""
    return [
        tuple(row)
        for row in df.orderBy(sort_col)
        .select("customer_order_rank", *TARGET_COLUMNS)
        .collect()
    ]


@pytest.mark.usefixtures("berlin")
def test_failed_orders_are_ranked_when_included(spark):
    assert collect_targets(
        compute_order_targets(create_orders_df(spark, SIX_ORDERS), True)
    ) == [
        (1, None, 30, 1),
        (2, 30, 42, 1),
        (3, 42, 21, 1),
        (4, 21, 220, 1),
        (5, 220, 1132, 1),
        (6, 1132, None, 0),
    ]


@pytest.mark.usefixtures("berlin")
def test_gaps_skip_failed_orders_when_excluded(spark):
    assert collect_targets(
        compute_order_targets(create_orders_df(spark, SIX_ORDERS), False)
    ) == [
        (None, None, None, 0),
        (1, None, 42, 1),
        (2, 42, 241, 1),
        (None, None, None, 0),
        (3, 241, 1132, 1),
        (4, 1132, None, 0),
    ]


def test_targets_require_only_five_input_columns(spark):
    full_df = create_orders_df(spark, SIX_ORDERS)
    minimal_df = full_df.select(
        "customer_id", "order_date", "order_hour", "customer_order_rank", "is_failed"
    )
    assert collect_targets(
        compute_order_targets(minimal_df, True), "order_time"
    ) == collect_targets(compute_order_targets(full_df, True))


def test_horizon_is_inclusive_and_source_rank_breaks_ties(spark):
    boundary_targets = [(1, None, 4320, 1), (2, 4320, 4321, 0), (3, 4321, None, 0)]
    assert collect_targets(
        compute_order_targets(create_orders_df(spark, EDGE_CASE_ORDERS), True)
    ) == [
        *boundary_targets,
        *[(3, 0, None, 0), (2, 0, 0, 1), (1, None, 0, 1)],
        *[(1, None, None, 0), (1, None, None, 0)],
    ]
    assert collect_targets(
        compute_order_targets(create_orders_df(spark, EDGE_CASE_ORDERS), False)
    ) == [
        *boundary_targets,
        *[(None, None, None, 0), (2, 0, None, 0), (1, None, 0, 1)],
        *[(None, None, None, 0), (2, None, None, 0)],
    ]


def test_labels_respect_custom_horizon(spark):
    labels = [
        row[-1]
        for row in collect_targets(
            compute_order_targets(
                create_orders_df(spark, SIX_ORDERS), True, horizon_hours=30
            )
        )
    ]
    assert labels == [1, 0, 1, 0, 0, 0]


def test_orders_are_cleaned_before_computing_gaps(spark):
    order_log = [
        order(1, "a", "2015-02-28", 12, 1),
        order(3, "a", "2015-03-01", 12, 2),
        order(2, "a", "2015-03-01", 12, 2),
        order(4, "a", "2015-03-01", 12, 2, restaurant_id=999),
    ]
    cleaned_df = compute_clean_targets(create_orders_df(spark, order_log))
    assert collect_sorted_rows(cleaned_df.select("order_id")) == [(2,), (4,)]
    assert collect_targets(cleaned_df) == [(2, None, 0, 1), (2, 0, None, 0)]


def test_targets_are_independent_of_row_order_and_partitioning(spark):
    order_log = generate_edge_case_tables()["order_log"]
    shuffled_df = create_orders_df(spark, order_log[::-1]).repartition(5)
    assert collect_sorted_rows(
        compute_order_targets(shuffled_df, True)
    ) == collect_sorted_rows(
        compute_order_targets(create_orders_df(spark, order_log), True)
    )


def test_order_histories_include_only_requested_customers(spark):
    histories_df = get_order_histories(
        create_orders_df(spark, SIX_ORDERS + EDGE_CASE_ORDERS), ["c", "A"]
    )
    assert collect_targets(histories_df) == [
        (3, 0, None, 0),
        (2, 0, 0, 1),
        (1, None, 0, 1),
    ]


@pytest.mark.parametrize(
    ("times", "hour"),
    [
        ([datetime(1969, 5, 1), None, datetime(1970, 1, 2, 3, 59)], 27),
        ([None], None),
        ([], None),
    ],
)
def test_only_max_timestamp_is_converted_to_epoch_hour(spark, times, hour):
    orders_df = create_small_dataframe(spark, zip(times), "order_time timestamp_ntz")
    with mock.patch.object(orders_df, "agg", wraps=orders_df.agg) as agg_spy:
        assert (
            spark.range(1).select(get_latest_epoch_hour(orders_df)).first()[0] == hour
        )
    assert "max(order_time)" in str(agg_spy.call_args.args[0])
