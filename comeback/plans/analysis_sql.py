"""DuckDB reference queries for the analysis jobs."""

from comeback.plans.common_sql import (
    ACCURACY,
    BASELINE,
    CELL_COUNTS,
    CLEAN_ORDERS,
    CLEAN_SEQUENCE,
    SUCCESSFUL_ORDERS,
    SUCCESSFUL_SEQUENCE,
    LABELS,
    LAST_SUCCESSFUL_ORDERS,
    f1_sql,
)
from comeback.plans.preparation_sql import CHRONOLOGICAL_SPLIT

_HOURS_TO_END = f"date_diff('hour', order_time, (SELECT max(order_time) FROM {SUCCESSFUL_SEQUENCE}))"

BASELINE_PREDICTIONS = f"""
SELECT count_failed_orders, customer_id, label, last_rank, coalesce(last_rank > 1, false)::INT AS prediction
FROM (
    SELECT true AS count_failed_orders, customer_id, count(*)::INT AS last_rank FROM {CLEAN_ORDERS} GROUP BY customer_id
    UNION ALL
    SELECT false, customer_id, customer_order_rank FROM {LAST_SUCCESSFUL_ORDERS}
) JOIN {LABELS} USING (customer_id)
"""

DEFAULT_PREDICTIONS = f"""
SELECT customer_id, label, coalesce(baseline, (avg(baseline) OVER () > 0.5)::INT, 0) AS prediction,
    baseline IS NULL AS is_default
FROM {LABELS} LEFT JOIN {BASELINE} USING (customer_id)
"""

BASELINE_BACKTEST = f"""
WITH kept AS MATERIALIZED {SUCCESSFUL_SEQUENCE},
cutoffs AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(order_date))::TIMESTAMP, (max(order_date) - 179)::TIMESTAMP, INTERVAL 1 MONTH
    ))::DATE AS cutoff_date
    FROM kept
),
replayed AS (
    SELECT cutoff_date, customer_id,
        arg_max(coalesce(customer_order_rank > 1, false)::INT, place) FILTER (order_date < cutoff_date) AS prediction,
        bool_or(order_date >= cutoff_date)::INT AS label
    FROM cutoffs JOIN kept ON order_date <= cutoff_date + 179
    GROUP BY cutoff_date, customer_id
)
SELECT cutoff_date, {CELL_COUNTS}, {ACCURACY} AS accuracy, {f1_sql(1)} AS f1_1
FROM replayed WHERE prediction IS NOT NULL GROUP BY cutoff_date
"""

ORDERS_PER_CUSTOMER = f"""
SELECT order_count, count(*) AS customers, count(*) / sum(count(*)) OVER () AS customer_share,
    count(label) AS labelled_customers, avg(label) AS return_rate
FROM (SELECT customer_id, count(*) AS order_count FROM {SUCCESSFUL_ORDERS} GROUP BY customer_id)
LEFT JOIN {LABELS} USING (customer_id)
GROUP BY order_count
"""

CLASS_SHARES = f"""
SELECT dataset, label, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM (
    SELECT 'training' AS dataset, is_returning_customer AS label FROM {SUCCESSFUL_SEQUENCE}
    UNION ALL
    SELECT 'scoring', label FROM {LABELS} JOIN {LAST_SUCCESSFUL_ORDERS} USING (customer_id)
)
GROUP BY dataset, label
"""

_FEATURE_VALUES = {
    "payment_id": "payment_id",
    "platform_id": "platform_id",
    "transmission_id": "transmission_id",
    "order_hour": "order_hour",
    "day_of_week": "isodow(order_date) - 1",
    "month": "month(order_date)",
    "year": "year(order_date)",
}

RETURN_RATE_BY_FEATURE = f"WITH kept AS MATERIALIZED {SUCCESSFUL_SEQUENCE} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, ({expr})::BIGINT AS feature_value, count(*) AS order_count,
        avg(is_returning_customer) AS return_rate, median(time_to_next_order::DOUBLE) AS median_next_hours
    FROM kept WHERE feature_value IS NOT NULL GROUP BY feature_value
    """ for name, expr in _FEATURE_VALUES.items()
)

LABEL_MATURITY_BY_MONTH = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
    count(*) FILTER (is_returning_customer = 1) AS positives,
    count(*) FILTER (is_returning_customer = 0 AND mature) AS settled_negatives,
    count(*) FILTER (is_returning_customer = 0 AND NOT mature) AS open_negatives,
    avg(is_returning_customer) FILTER (mature) AS mature_return_rate
FROM (SELECT *, {_HOURS_TO_END} >= 4320 AS mature FROM {SUCCESSFUL_SEQUENCE}) GROUP BY 1
"""

REORDER_SURVIVAL = f"""
WITH waits AS (
    SELECT if(place = 1, 'first', 'repeat') AS order_kind, time_to_next_order,
        (coalesce(time_to_next_order, {_HOURS_TO_END}) // 24)::INT AS wait_days
    FROM {SUCCESSFUL_SEQUENCE}
),
days AS (
    SELECT order_kind, wait_days,
        (sum(count(*)) OVER (PARTITION BY order_kind ORDER BY wait_days DESC))::BIGINT AS at_risk,
        count(time_to_next_order) AS reordered, count(*) - count(time_to_next_order) AS censored
    FROM waits GROUP BY order_kind, wait_days
)
SELECT *, product(1 - reordered / at_risk) OVER (PARTITION BY order_kind ORDER BY wait_days) AS survival FROM days
"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM {SUCCESSFUL_ORDERS} GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_later,
    count(DISTINCT customer_id) AS active_customers, active_customers / any_value(cohort_size) AS active_share
FROM {SUCCESSFUL_ORDERS} JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts)
USING (customer_id)
GROUP BY 1, 2
"""

FAILURE_RECOVERY = f"""
WITH attempts AS (
    SELECT is_failed, count(*) FILTER (is_failed = 0) OVER earlier > 0 AS had_success,
        date_diff('hour', order_time, min(order_time) FILTER (is_failed = 0) OVER later) AS hours,
        date_diff('hour', order_time, max(order_time) OVER ()) >= 4320 AS mature
    FROM {CLEAN_SEQUENCE}
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY customer_id ORDER BY place ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT is_failed, had_success, count(*) AS attempts, count(*) FILTER (hours = 0) / count(*) AS same_hour_rate,
    count(*) FILTER (hours <= 24) / count(*) AS one_day_rate, count(*) FILTER (hours <= 4320) / count(*) AS return_rate
FROM attempts WHERE mature GROUP BY is_failed, had_success
"""

_DATASETS = {
    "train": f"order_id IN (SELECT order_id FROM ({CHRONOLOGICAL_SPLIT}) WHERE NOT is_validation)",
    "validation": f"order_id IN (SELECT order_id FROM ({CHRONOLOGICAL_SPLIT}) WHERE is_validation)",
    "scoring": f"order_id IN (SELECT order_id FROM {LAST_SUCCESSFUL_ORDERS} JOIN {LABELS} USING (customer_id))",
}
_DATASET_ROWS = ", ".join(
    f"{dataset}_rows AS MATERIALIZED (SELECT * FROM {SUCCESSFUL_SEQUENCE} WHERE {condition})"
    for dataset, condition in _DATASETS.items()
)

FEATURE_DRIFT = f"WITH {_DATASET_ROWS} " + " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{name}' AS feature, count(*) AS row_count, count(*) - count({name}) AS null_count,
        avg({name}) AS mean, stddev_samp({name}) AS std_dev
    FROM {dataset}_rows
    """
    for dataset in _DATASETS
    for name in (
        "customer_order_rank",
        "voucher_amount",
        "delivery_fee",
        "amount_paid",
        "time_since_last_order",
    )
)
