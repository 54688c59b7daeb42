"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from comeback.plans import estimates
from comeback.plans.common_sql import SUCCESSFUL_SEQUENCE
from comeback.plans.evaluation_sql import ROC_AUC
from comeback.plans.exploration_sql import NUMERIC_VALUES
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def is_within_five_percent(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_quartiles(spark, data_dir):
    values = defaultdict(list)
    for row in query_exact_results(
        f"SELECT * FROM ({NUMERIC_VALUES}) WHERE x IS NOT NULL ORDER BY x", data_dir
    ):
        values[row["column_name"]].append(row["x"])
    rows = estimates.approx_numeric_quartiles(spark, data_dir).collect()
    assert len(rows) == 18
    for name, percentile, count, estimate in rows:
        assert count == len(values[name])
        assert (estimate is None) == (count == 0)
        assert bisect_left(values[name], estimate) <= (percentile / 100 + 0.001) * count
        assert (
            bisect_right(values[name], estimate) >= (percentile / 100 - 0.001) * count
        )


def test_cardinalities(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in query_exact_results("SELECT * FROM order_log", data_dir):
        for period in ("all", f"{row['order_date']:%Y-%m}"):
            rows_by_period[period].append(row)
    rows = estimates.approx_cardinalities(spark, data_dir).collect()
    assert len(rows) == 7 * len(rows_by_period)
    for period, name, count, estimate in rows:
        non_null_values = [
            row[name] for row in rows_by_period[period] if row[name] is not None
        ]
        assert count == len(non_null_values)
        assert is_within_five_percent(estimate, len(set(non_null_values)))
        assert (estimate == 0) == (count == 0)


def test_active_customers(spark, data_dir):
    customers_by_day = defaultdict(set)
    for row in query_exact_results(f"SELECT * FROM {SUCCESSFUL_SEQUENCE}", data_dir):
        customers_by_day[row["order_date"]].add(row["customer_id"])
    actual = dict(estimates.approx_active_customers(spark, data_dir).collect())
    date_range = (
        [
            min(customers_by_day) + timedelta(n)
            for n in range((max(customers_by_day) - min(customers_by_day)).days + 1)
        ]
        if customers_by_day
        else []
    )
    assert sorted(actual) == date_range
    for day, estimate in actual.items():
        assert is_within_five_percent(
            estimate,
            len(
                set().union(*(customers_by_day[day - timedelta(n)] for n in range(180)))
            ),
        )


def test_roc_auc(spark, data_dir):
    exact_by_run = {
        row["run_id"]: row for row in query_exact_results(ROC_AUC, data_dir)
    }
    rows = estimates.approx_roc_auc(spark, data_dir).collect()
    assert sorted(row.run_id for row in rows) == sorted(exact_by_run)
    for run_id, positives, negatives, estimate, lower_bound, upper_bound in rows:
        exact = exact_by_run[run_id]
        assert (positives, negatives) == (exact["positives"], exact["negatives"])
        if exact["auc"] is None:
            assert (estimate, lower_bound, upper_bound) == (None, None, None)
        else:
            assert (
                0
                <= lower_bound
                <= estimate
                <= upper_bound
                <= min(1, lower_bound + 0.01)
            )
            assert lower_bound - 1e-9 <= exact["auc"] <= upper_bound + 1e-9


def test_chronological_cutoff(spark, data_dir):
    order_times = [
        row["order_time"]
        for row in query_exact_results(
            f"SELECT * FROM {SUCCESSFUL_SEQUENCE} ORDER BY order_time", data_dir
        )
    ]
    ((total, cutoff, train_count, validation_count),) = (
        estimates.approx_chronological_cut(spark, data_dir).collect()
    )
    assert (total, train_count, validation_count) == (
        len(order_times),
        bisect_right(order_times, cutoff),
        len(order_times) - train_count,
    )
    assert cutoff in order_times if order_times else cutoff is None
    assert bisect_left(order_times, cutoff) <= 0.801 * total
    assert train_count >= 0.799 * total


def test_frequent_values(spark, data_dir):
    orders = query_exact_results(
        "SELECT customer_id, restaurant_id, city_id FROM order_log", data_dir
    )
    counts = Counter(
        (name, str(value)) for row in orders for name, value in row.items()
    )
    actual = {
        row[:2]: row.count_estimate
        for row in estimates.approx_frequent_values(spark, data_dir).collect()
    }
    assert actual == {
        value: count for value, count in counts.items() if count >= 0.01 * len(orders)
    }
