"""Tests against hand-computed results for ten synthetic orders covering boundaries, ties and null handling.

Noon on 1 January, 29 June and 26 December 2016 are each exactly 4,320 hours apart.
"""

from datetime import date, datetime
from math import sqrt

import pytest

from comeback.plans import analysis, evaluation, exploration, preparation
from tests.builders import delivered, failed_order, label, order, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows

ORDER_LOG = [
    order(1, "a", "2016-01-01", amount_paid=10.0),
    order(2, "a", "2016-06-29", rank=2, amount_paid=30.0, payment_id=2, city_id=11),
    order(3, "a", "2016-06-29", rank=2, amount_paid=30.0, payment_id=2, city_id=11),
    order(4, "b", "2016-01-01", hour=11, voucher_amount=None),
    failed_order(5, "b", "2016-03-01", payment_id=9),
    order(6, "b", "2016-06-29", rank=3, amount_paid=-4.0, payment_id=None),
    order(7, "c", "2016-12-26", rank=None),
    order(8, "d", "2016-06-29", hour=13, is_failed=1),
    order(9, "e", "2015-02-28", payment_id=5),
    order(10, "A", "2016-06-29", hour=13),
]
LABELS = [label(*entry) for entry in {"a": 1, "b": 0, "c": 1, "d": 0, "z": 1}.items()]
ORDER_FEED = [
    *[failed_order(20, "a", "2017-01-01", payment_id=9)] * 2,
    order(21, "f", "2012-01-01", payment_id=5, platform_id=None),
]
MODEL_OUTPUTS = [
    *[("r", "a", 1, 0.9)] * 2,
    ("r", "b", 0, 0.5),
    ("r", "c", 0, 0.5),
    ("r", "d", None, 1.0),
    ("r", "A", 0, 0.1),
    ("r", "z", 1, 0.0),
    ("gone", "b", 0, None),
]
JANUARY, JUNE, DECEMBER = (date(2016, month, 1) for month in (1, 6, 12))

EXPECTED = {
    analysis.class_shares: [
        ("training", 0, 5, 5 / 6),
        ("training", 1, 1, 1 / 6),
        ("scoring", 0, 1, 1 / 3),
        ("scoring", 1, 2, 2 / 3),
    ],
    analysis.orders_per_customer: [(1, 2, 0.5, 1, 1.0), (2, 2, 0.5, 2, 0.5)],
    analysis.default_predictions: [
        ("a", 1, 1, False),
        ("b", 0, 1, False),
        ("c", 1, 0, False),
        ("d", 0, 1, True),
        ("z", 1, 1, True),
    ],
    analysis.label_maturity_by_month: [
        (JANUARY, 2, 1, 1, 0, 0.5),
        (JUNE, 3, 0, 2, 1, 0.0),
        (DECEMBER, 1, 0, 0, 1, None),
    ],
    analysis.reorder_survival: [
        ("first", 0, 4, 0, 1, 1.0),
        ("first", 179, 3, 0, 1, 1.0),
        ("first", 180, 2, 2, 0, 0.0),
        ("repeat", 180, 2, 0, 2, 1.0),
    ],
    analysis.cohort_retention: [
        (JANUARY, 0, 2, 1.0),
        (JANUARY, 5, 2, 1.0),
        (JUNE, 0, 1, 1.0),
        (DECEMBER, 0, 1, 1.0),
    ],
    analysis.failure_recovery: [
        (0, False, 2, 0.0, 0.0, 0.5),
        (0, True, 2, 0.0, 0.0, 0.0),
        (1, True, 1, 0.0, 0.0, 1.0),
    ],
    exploration.label_coverage: [
        ("successful", "returning", 2),
        ("successful", "not_returning", 1),
        ("successful", "unlabelled", 1),
        ("failed_only", "not_returning", 1),
        ("early_only", "unlabelled", 1),
        ("no_orders", "returning", 1),
    ],
    exploration.order_log_audit: [
        (6, "negative_amount", "b"),
        (6, "rank_out_of_step", "b"),
        (7, "rank_missing", "c"),
        (8, "rank_on_failed", "d"),
        (9, "early_date", "e"),
    ],
    preparation.dual_mode_features: [
        (1, 1, 1, None, None, 1, 1, False),
        (2, 2, 2, 4320, 4320, 0, 0, False),
        (4, 1, 1, None, None, 1, 0, True),
        (5, 2, None, 1441, None, 1, 0, True),
        (6, 3, 3, 2880, 4321, 0, 0, False),
        (7, 1, None, None, None, 0, 0, False),
        (8, 1, 1, None, None, 0, 0, False),
        (10, 1, 1, None, None, 0, 0, False),
    ],
    preparation.encode_new_orders: [(20, "00111", 0), (21, "00001", 1)],
    evaluation.run_versus_baseline: [
        ("r", 3, 1, 1, 0, 1, 1 / 3),
        ("gone", 1, 0, 1, 0, 0, 1.0),
    ],
    evaluation.metrics_by_city: [("r", 10, 2, 1, 0.5, 0.5), ("r", 11, 1, 1, 1.0, None)],
    evaluation.voucher_targets: [
        ("r", "b", 2, 8.0, date(2016, 6, 29), False),
        ("r", "c", 1, 20.0, date(2016, 12, 26), True),
        ("r", "A", 1, 20.0, date(2016, 6, 29), None),
    ],
    evaluation.score_calibration: [
        ("r", 0, 1, 0.0, 1.0, 1.0),
        ("r", 5, 2, 0.5, 0.5, 0.25),
        ("r", 9, 2, 0.95, 0.5, 0.505),
    ],
}

# For jobs with large outputs: a filter condition and the expected rows that match it.
EXPECTED_SUBSETS = {
    analysis.return_rate_by_feature: (
        "feature IN ('payment_id', 'day_of_week')",
        [
            ("payment_id", 1, 4, 0.25, 4320.5),
            ("payment_id", 2, 1, 0.0, None),
            ("day_of_week", 0, 1, 0.0, None),
            ("day_of_week", 2, 3, 0.0, None),
            ("day_of_week", 4, 2, 0.5, 4320.5),
        ],
    ),
    analysis.feature_drift: (
        "feature = 'time_since_last_order'",
        [
            ("train", "time_since_last_order", 5, 3, 4320.5, sqrt(0.5)),
            ("validation", "time_since_last_order", 1, 1, None, None),
            ("scoring", "time_since_last_order", 3, 1, 4320.5, sqrt(0.5)),
        ],
    ),
    evaluation.score_gains: (
        "step IN (2, 3, 6, 10)",
        [
            ("r", 2, 0.2, 0.0, 0.0),
            ("r", 3, 0.3, 1 / 6, 5 / 9),
            ("r", 6, 0.6, 0.5, 5 / 6),
            ("r", 10, 1.0, 1.0, 1.0),
        ],
    ),
    preparation.customer_history_features: (
        "order_id IN (1, 2, 6)",
        [
            (1, "a", 0, 0, 0, 0, 0, 0, 0, None, None),
            (2, "a", 0, 1, 1, 0, 0, 1, 1, 10.0, 4320),
            (6, "b", 1, 1, 0, 0, 0, 1, 1, 20.0, 4321),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    timestamp = datetime(2017, 1, 1)
    columns = ("run_id", "customer_id", "prediction", "score")
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        order_log=ORDER_LOG,
        return_labels=LABELS,
        order_feed=map(delivered, ORDER_FEED),
        run_predictions=[
            dict(zip(columns, output), scored_at=timestamp) for output in MODEL_OUTPUTS
        ],
        model_runs=[
            {
                "run_id": run_id,
                "run_status": "finished",
                "is_deleted": run_id == "gone",
                "started_at": timestamp,
            }
            for run_id in ("r", "gone")
        ],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_full_output_matches_expected(spark, data_dir, job):
    assert_same_rows(collect_sorted_rows(job(spark, data_dir)), EXPECTED[job])


@pytest.mark.parametrize("job", EXPECTED_SUBSETS)
def test_filtered_output_matches_expected(spark, data_dir, job):
    condition, expected = EXPECTED_SUBSETS[job]
    assert_same_rows(
        collect_sorted_rows(job(spark, data_dir).filter(condition)), expected
    )


def test_backtest_window_includes_cutoff_and_next_179_days(spark, tmp_path):
    orders = [
        order(1, "in time", "2015-12-31", rank=2),
        order(2, "in time", "2016-06-28", rank=3),
        order(3, "a day late", "2015-12-31", rank=2),
        order(4, "a day late", "2016-06-29", rank=3),
        order(5, "on the cutoff", "2015-12-01", rank=None),
        order(6, "on the cutoff", "2016-01-01", rank=2),
    ]
    actual = analysis.baseline_backtest(spark, write_tables(tmp_path, order_log=orders))
    assert_same_rows(collect_sorted_rows(actual), [(JANUARY, 0, 1, 1, 1, 1 / 3, 0.5)])
