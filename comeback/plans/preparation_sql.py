"""DuckDB SQL reference queries for the preparation jobs."""

from comeback.plans.common_sql import (
    ALL_ATTEMPTS,
    CLEAN_ORDERS,
    CLEAN_SEQUENCE,
    SUCCESSFUL_SEQUENCE,
    LABELS,
    LAST_SUCCESSFUL_ORDERS,
    ORDER_TIME,
    sequence_orders_sql,
)

_CODES = ("payment_id", "platform_id", "transmission_id")
_CYCLE_FRACTIONS = {
    "hour": "order_hour / 24",
    "day_of_month": "(day(order_date) - 1) / 30",
    "day_of_week": "(isodow(order_date) - 1) / 7",
    "month": "(month(order_date) - 1) / 12",
}
_CYCLIC = {
    f"{date_part}_{trig_func}": f"round({trig_func}(2 * pi() * {fraction}), 6) + 0.0"
    for date_part, fraction in _CYCLE_FRACTIONS.items()
    for trig_func in ("sin", "cos")
}
_LEVELS = {
    column: f"(SELECT coalesce(list_sort(list(DISTINCT {column})), []) FROM {CLEAN_ORDERS} WHERE {column} IS NOT NULL)"
    for column in _CODES
}


def _with_levels(source: str) -> str:
    return f"(SELECT *, {', '.join(f'{levels} AS {column}_levels' for column, levels in _LEVELS.items())} FROM {source})"


_INDICATORS = " || ".join(
    f"[(level IS NOT DISTINCT FROM {column})::INT FOR level IN {column}_levels]"
    for column in _CODES
)
_INDICATOR_TEXT = f"coalesce(array_to_string({_INDICATORS}, ''), '') AS indicators"
_FEATURES = f"""voucher_amount, delivery_fee, amount_paid, time_since_last_order, year(order_date)::INT AS year,
    {", ".join(f"{expr} AS {name}" for name, expr in _CYCLIC.items())}, {_INDICATOR_TEXT}"""

CLEAN_ORDER_LOG = f"SELECT * FROM {CLEAN_ORDERS}"

ORDER_TARGETS_WITH_FAILED = f"""
SELECT order_id, customer_id, order_time, is_failed, place AS customer_order_rank,
    time_since_last_order, time_to_next_order, is_returning_customer
FROM {ALL_ATTEMPTS}
"""

ORDER_TARGETS_WITHOUT_FAILED = f"""
SELECT order_id, customer_id, order_time, is_failed, customer_order_rank,
    time_since_last_order, time_to_next_order, is_returning_customer
FROM {sequence_orders_sql("(SELECT * FROM order_log WHERE is_failed = 0)")}
UNION ALL
SELECT order_id, customer_id, {ORDER_TIME}, is_failed, customer_order_rank, NULL, NULL, 0
FROM order_log WHERE is_failed = 1
"""

DUAL_MODE_FEATURES = f"""
SELECT order_id, every.place AS rank_with_failed, every.customer_order_rank AS rank_without_failed,
    every.time_since_last_order AS gap_with_failed, kept.time_since_last_order AS gap_without_failed,
    every.is_returning_customer AS label_with_failed, coalesce(kept.is_returning_customer, 0) AS label_without_failed,
    label_with_failed <> label_without_failed AS labels_differ
FROM {CLEAN_SEQUENCE} AS every LEFT JOIN {SUCCESSFUL_SEQUENCE} AS kept USING (order_id)
"""

FEATURE_TABLE_WITHOUT_FAILED = f"""
SELECT order_id, customer_id, order_time, customer_order_rank, {_FEATURES}, time_to_next_order, is_returning_customer
FROM {_with_levels(SUCCESSFUL_SEQUENCE)}
"""

EXPORT_FEATURE_TABLE = FEATURE_TABLE_WITHOUT_FAILED

FEATURE_TABLE_WITH_FAILED = f"""
SELECT order_id, customer_id, order_time, is_failed, place AS customer_order_rank, {_FEATURES},
    time_to_next_order, is_returning_customer
FROM {_with_levels(CLEAN_SEQUENCE)}
"""

_RECENT_SEQUENCE = sequence_orders_sql(
    f"(SELECT * FROM {CLEAN_ORDERS} WHERE is_failed = 0 AND order_date >= DATE '2016-01-01')"
)

CACHED_FEATURE_TABLES = " UNION ALL ".join(
    f"""
    SELECT {request_no} AS request_no, {request_no in (3, 4)} AS was_reused, count(*) AS feature_rows,
        count(DISTINCT customer_id) AS customers, count(*) FILTER (is_returning_customer = 1) AS positives,
        coalesce(sum(time_to_next_order), 0)::BIGINT AS next_gap_hours
    FROM {source}
    """
    for request_no, source in enumerate(
        (
            SUCCESSFUL_SEQUENCE,
            CLEAN_SEQUENCE,
            SUCCESSFUL_SEQUENCE,
            CLEAN_SEQUENCE,
            _RECENT_SEQUENCE,
        ),
        1,
    )
)

SCORING_TABLE = f"""
SELECT customer_id, label AS is_returning_customer, order_id, order_time, customer_order_rank, {_FEATURES}
FROM {_with_levels(LAST_SUCCESSFUL_ORDERS)} JOIN {LABELS} USING (customer_id)
"""

FEATURE_MATRIX = f"""
SELECT order_id,
    ([coalesce(customer_order_rank, 0), coalesce(voucher_amount, 0), coalesce(delivery_fee, 0), amount_paid,
      coalesce(time_since_last_order, 20000), year(order_date), {", ".join(_CYCLIC.values())}]
     || {_INDICATORS})::DOUBLE[] AS features,
    is_returning_customer AS label, coalesce(time_to_next_order, 20000) AS target_hours
FROM {_with_levels(SUCCESSFUL_SEQUENCE)}
"""

_CODE_VALUES = " UNION ALL ".join(
    f"SELECT {index} AS place, '{column}' AS column_name, {column} AS category_value, is_failed FROM {CLEAN_ORDERS}"
    for index, column in enumerate(_CODES)
)

CATEGORY_VOCABULARY = f"""
SELECT column_name, category_value, column_name || '_' || category_value AS indicator_name,
    (row_number() OVER (ORDER BY place, category_value) - 1)::INT AS indicator_no,
    count(*) AS order_count, count(*) FILTER (is_failed = 0) AS successful_count
FROM ({_CODE_VALUES}) WHERE category_value IS NOT NULL GROUP BY place, column_name, category_value
"""

_UNSEEN = " + ".join(
    f"({column} IS NOT NULL AND NOT list_contains({column}_levels, {column}))::INT"
    for column in _CODES
)

ENCODE_NEW_ORDERS = f"""
SELECT DISTINCT order_id, {_INDICATOR_TEXT}, {_UNSEEN} AS unseen_values FROM {_with_levels("order_feed")}
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT order_id, order_time, is_returning_customer AS label,
    row_number() OVER (ORDER BY order_time, order_id) > round(0.8 * count(*) OVER ()) AS is_validation
FROM {SUCCESSFUL_SEQUENCE}
"""

CLASS_BALANCE = f"""
SELECT count(*) FILTER (is_returning_customer = 0) AS negatives,
    count(*) FILTER (is_returning_customer = 1) AS positives,
    CASE WHEN least(negatives, positives) > 0 THEN negatives / positives ELSE 1 END AS positive_weight
FROM {SUCCESSFUL_SEQUENCE}
"""

CLASS_WEIGHTS = f"""
SELECT order_id, is_returning_customer AS label,
    CASE WHEN is_returning_customer = 1 THEN (SELECT positive_weight FROM ({CLASS_BALANCE})) ELSE 1 END AS weight
FROM {SUCCESSFUL_SEQUENCE}
"""

_ORDERS_WITH_EPOCH_HOUR = f"""(
    SELECT *, epoch(order_time)::BIGINT // 3600 AS hour_no FROM {CLEAN_SEQUENCE}
)"""

CUSTOMER_HISTORY_FEATURES = f"""
SELECT this.order_id, this.customer_id,
    this.place - 1 - count(past.order_id) AS earlier_failures,
    count(past.order_id) AS earlier_orders,
    count(*) FILTER (this.hour_no - past.hour_no <= 4320) AS recent_orders,
    count(*) FILTER (past.voucher_amount > 0) AS voucher_orders,
    count(*) FILTER (past.payment_id = this.payment_id) AS same_payment_orders,
    count(*) FILTER (past.platform_id = this.platform_id) AS same_platform_orders,
    count(DISTINCT past.restaurant_id) AS distinct_restaurants,
    avg(past.amount_paid) AS mean_order_value,
    max(this.hour_no - past.hour_no) AS hours_since_first
FROM {_ORDERS_WITH_EPOCH_HOUR} this
LEFT JOIN {_ORDERS_WITH_EPOCH_HOUR} past
    ON past.customer_id = this.customer_id AND past.place < this.place AND past.is_failed = 0
GROUP BY this.order_id, this.customer_id, this.place
"""
