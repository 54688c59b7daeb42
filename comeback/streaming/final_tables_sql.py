"""DuckDB SQL equivalents of the streaming jobs' final tables, each written as a batch query over the full input."""

from comeback.plans.common_sql import (
    ACCURACY,
    CELL_COUNTS,
    IS_VALID_SUCCESSFUL,
    IS_VALID,
    LOG_AND_FEED,
    ORDER_FIELDS,
    ORDER_TIME,
    LABELLED_PREDICTIONS,
    distinct_orders_sql,
    f1_sql,
    sequence_orders_sql,
)

CLEAN_ORDERS = f"SELECT DISTINCT {ORDER_FIELDS} FROM order_feed WHERE {IS_VALID}"

ORDER_TARGETS = f"""
SELECT order_id, customer_id, order_time, place AS customer_order_rank, time_since_last_order, time_to_next_order,
    is_returning_customer
FROM {sequence_orders_sql(distinct_orders_sql("order_feed", IS_VALID))}
"""

DAILY_ORDERS = f"""
SELECT order_date, count(*) AS order_count, count(*) FILTER (is_failed = 1) AS failed_count,
    count(*) FILTER (received_at > {ORDER_TIME} + INTERVAL 24 HOUR) AS late_count,
    count(*) FILTER (
        voucher_amount IS NULL OR delivery_fee IS NULL
        OR payment_id IS NULL OR platform_id IS NULL OR transmission_id IS NULL
    ) AS incomplete_count,
    coalesce(sum(amount_paid) FILTER (is_failed = 0), 0) AS total_paid
FROM (SELECT DISTINCT * FROM order_feed) GROUP BY order_date
"""

RUN_METRICS = f"""
SELECT run_id, date_trunc('hour', scored_at) AS hour_start, {CELL_COUNTS}, {ACCURACY} AS accuracy, {f1_sql(1)} AS f1_1
FROM {LABELLED_PREDICTIONS} WHERE prediction IS NOT NULL GROUP BY 1, 2
"""

BASELINE_PREDICTIONS = f"""
SELECT customer_id, count(*) AS order_count, max({ORDER_TIME}) AS last_order_time, (count(*) > 1)::INT AS prediction
FROM {distinct_orders_sql(LOG_AND_FEED, IS_VALID)}
WHERE customer_id IN (SELECT customer_id FROM order_feed WHERE {IS_VALID})
GROUP BY customer_id
"""

REPEAT_FAILURES = """
SELECT customer_id, count(*) AS order_count, count(*) FILTER (is_failed = 1) AS failed_count,
    (list(received_at ORDER BY received_at) FILTER (is_failed = 1))[2] AS flagged_at
FROM (SELECT DISTINCT * FROM order_feed) GROUP BY customer_id HAVING failed_count > 1
"""

LAPSED_CUSTOMERS = f"""
SELECT customer_id, last_order_time, last_order_time + INTERVAL 4320 HOUR AS lapsed_at,
    lead(last_order_time) OVER (PARTITION BY customer_id ORDER BY last_order_time) AS came_back_at
FROM (SELECT DISTINCT customer_id, {ORDER_TIME} AS last_order_time FROM order_log WHERE {IS_VALID_SUCCESSFUL})
QUALIFY coalesce(came_back_at > lapsed_at, true) AND max(last_order_time) OVER () >= lapsed_at
"""
