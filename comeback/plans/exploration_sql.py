"""DuckDB reference queries for the exploration jobs."""

from comeback.plans.common_sql import (
    ALL_ATTEMPTS,
    CLEAN_ORDERS,
    IS_VALID_SUCCESSFUL,
    IS_VALID,
    LABELS,
    distinct_orders_sql,
)
from comeback.schemas import ORDER

_NUMERIC = {
    "order_hour": "order_hour",
    "customer_order_rank": "place",
    "voucher_amount": "voucher_amount",
    "delivery_fee": "delivery_fee",
    "amount_paid": "amount_paid",
    "time_to_next_order": "time_to_next_order",
}
_CODES = ("payment_id", "platform_id", "transmission_id")

NUMERIC_VALUES = " UNION ALL ".join(
    f"SELECT order_id, '{name}' AS column_name, {expr}::DOUBLE AS x FROM {ALL_ATTEMPTS}"
    for name, expr in _NUMERIC.items()
)

EXPLORATION_REPORT = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type, count(*) AS total_rows,
        count({field.name}) AS non_null_rows, count(*) FILTER ({field.name} IS NULL) AS null_rows
    FROM order_log
    """ for field in ORDER)

NUMERIC_SUMMARY = f"""
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM ({NUMERIC_VALUES} UNION ALL SELECT NULL, unnest({list(_NUMERIC)}), NULL) GROUP BY column_name
"""

NUMERIC_HISTOGRAMS = f"""
WITH numbers AS (SELECT * FROM ({NUMERIC_VALUES}) WHERE x IS NOT NULL),
ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS range_low,
        max(x) + if(min(x) = max(x), 0.5, 0) AS range_high
    FROM numbers GROUP BY column_name
),
binned AS (
    SELECT column_name, x, least(floor(100 * (x - range_low) / (range_high - range_low)), 99)::INT AS bin_no
    FROM numbers JOIN ranges USING (column_name)
)
SELECT column_name, bin_no, range_low, range_high, count(x) AS value_count
FROM (SELECT *, unnest(range(100))::INT AS bin_no FROM ranges) LEFT JOIN binned USING (column_name, bin_no)
GROUP BY ALL
"""

NUMERIC_CORRELATIONS = f"WITH attempts AS MATERIALIZED {ALL_ATTEMPTS} " + " UNION ALL ".join(
    f"""
    SELECT '{name_a}' AS column_a, '{name_b}' AS column_b, count(*) AS pair_count,
        CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS correlation
    FROM attempts WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for name_a, a in _NUMERIC.items() for name_b, b in _NUMERIC.items()
)

CATEGORY_CARDINALITIES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_values FROM order_log"
    for name in ("customer_id", "is_failed", "restaurant_id", "city_id", *_CODES)
)

CATEGORY_VALUE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name}::BIGINT AS category_value, count(*) AS order_count
    FROM {ALL_ATTEMPTS} WHERE {name} IS NOT NULL GROUP BY {name}
    """ for name in ("is_failed", *_CODES, "is_returning_customer"))

_CALENDAR = {
    "day_of_month": "day(order_date)",
    "day_of_week": "isodow(order_date) - 1",
    "month": "month(order_date)",
    "year": "year(order_date)",
}

CALENDAR_COUNTS = " UNION ALL ".join(
    f"SELECT '{part}' AS calendar_part, ({expr})::INT AS part_value, count(*) AS order_count FROM order_log GROUP BY 2"
    for part, expr in _CALENDAR.items()
)

REPEAT_FAILURES = """
SELECT customer_id, count(*) AS order_count, count(*) FILTER (is_failed = 1) AS failed_count
FROM order_log GROUP BY customer_id HAVING order_count > 1 AND failed_count > 1
"""

CUSTOMER_HISTORIES = f"""
SELECT order_id, customer_id, order_time, is_failed, payment_id, amount_paid, place AS customer_order_rank,
    time_since_last_order, time_to_next_order, is_returning_customer
FROM {ALL_ATTEMPTS} WHERE customer_id IN (SELECT customer_id FROM ({REPEAT_FAILURES}))
"""

CLEANING_REPORT = f"""
SELECT (SELECT count(*) FROM order_log) AS total_rows,
    (SELECT count(*) FROM order_log WHERE NOT {IS_VALID}) AS early_rows,
    (SELECT count(*) FROM order_log WHERE {IS_VALID}) - count(*) AS surplus_copies,
    count(*) AS clean_rows,
    count(*) FILTER (is_failed = 1) AS failed_rows,
    count(*) FILTER (is_failed = 0) AS successful_rows
FROM {CLEAN_ORDERS}
"""

ORDER_LOG_AUDIT = f"""
WITH examined AS {distinct_orders_sql("order_log", "true")}
SELECT order_id, 'early_date' AS rule_name, customer_id FROM examined WHERE NOT {IS_VALID}
UNION ALL
SELECT order_id, 'negative_amount', customer_id FROM examined
WHERE voucher_amount < 0 OR delivery_fee < 0 OR amount_paid < 0
UNION ALL
SELECT order_id, 'rank_on_failed', customer_id FROM examined WHERE is_failed = 1 AND customer_order_rank IS NOT NULL
UNION ALL
SELECT order_id, 'rank_missing', customer_id FROM examined WHERE is_failed = 0 AND customer_order_rank IS NULL
UNION ALL
SELECT order_id, 'rank_out_of_step', customer_id FROM examined WHERE is_failed = 0 AND customer_order_rank IS NOT NULL
QUALIFY customer_order_rank <> 1 + lag(customer_order_rank::BIGINT, 1, 0)
    OVER (PARTITION BY customer_id ORDER BY order_date, order_hour, customer_order_rank, order_id)
"""

LABEL_COVERAGE = f"""
SELECT CASE
        WHEN customer_id IN (SELECT customer_id FROM order_log WHERE {IS_VALID_SUCCESSFUL}) THEN 'successful'
        WHEN customer_id IN (SELECT customer_id FROM order_log WHERE {IS_VALID}) THEN 'failed_only'
        WHEN customer_id IN (SELECT customer_id FROM order_log) THEN 'early_only'
        ELSE 'no_orders'
    END AS order_status,
    CASE label WHEN 1 THEN 'returning' WHEN 0 THEN 'not_returning' ELSE 'unlabelled' END AS label_status,
    count(*) AS customers
FROM (SELECT customer_id FROM order_log UNION SELECT customer_id FROM return_labels)
LEFT JOIN {LABELS} USING (customer_id)
GROUP BY 1, 2
"""
