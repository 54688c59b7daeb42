"""Subqueries shared by the reference queries. They target small tables and favour readability over performance."""

ORDER_FIELDS = """customer_id, order_date, order_hour, customer_order_rank, is_failed, voucher_amount, delivery_fee,
    amount_paid, restaurant_id, city_id, payment_id, platform_id, transmission_id"""

ORDER_TIME = "(order_date::TIMESTAMP + to_hours(order_hour))"
IS_VALID = "order_date >= DATE '2015-03-01'"
IS_VALID_SUCCESSFUL = f"{IS_VALID} AND is_failed = 0"

CELL_COUNTS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS true_negatives,
    count(*) FILTER (label = 0 AND prediction = 1) AS false_positives,
    count(*) FILTER (label = 1 AND prediction = 0) AS false_negatives,
    count(*) FILTER (label = 1 AND prediction = 1) AS true_positives"""
ACCURACY = "avg((label = prediction)::INT)"


def f1_sql(label: int) -> str:
    true_positives = f"count(*) FILTER (label = {label} AND prediction = {label})"
    return f"coalesce(2 * {true_positives} / nullif(2 * {true_positives} + count(*) FILTER (label <> prediction), 0), 0)"


def distinct_orders_sql(source: str, condition: str) -> str:
    return f"(SELECT min(order_id) AS order_id, {ORDER_FIELDS} FROM {source} WHERE {condition} GROUP BY ALL)"


def sequence_orders_sql(source: str) -> str:
    return f"""(
    SELECT *, coalesce(time_to_next_order <= 4320, false)::INT AS is_returning_customer
    FROM (
        SELECT *,
            (row_number() OVER history)::INT AS place,
            date_diff('hour', lag(order_time) OVER history, order_time) AS time_since_last_order,
            date_diff('hour', order_time, lead(order_time) OVER history) AS time_to_next_order
        FROM (SELECT *, {ORDER_TIME} AS order_time FROM {source})
        WINDOW history AS (PARTITION BY customer_id ORDER BY order_time, customer_order_rank NULLS LAST, order_id)
    ))"""


def last_orders_sql(sequenced_orders: str) -> str:
    return f"(SELECT * FROM {sequenced_orders} QUALIFY place = max(place) OVER (PARTITION BY customer_id))"


LOG_AND_FEED = "(SELECT * FROM order_log UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM order_feed)"
CLEAN_ORDERS = distinct_orders_sql("order_log", IS_VALID)
SUCCESSFUL_ORDERS = distinct_orders_sql("order_log", IS_VALID_SUCCESSFUL)
ALL_ATTEMPTS = sequence_orders_sql("order_log")
CLEAN_SEQUENCE = sequence_orders_sql(CLEAN_ORDERS)
SUCCESSFUL_SEQUENCE = sequence_orders_sql(SUCCESSFUL_ORDERS)
LAST_SUCCESSFUL_ORDERS = last_orders_sql(SUCCESSFUL_SEQUENCE)

LABELS = "(SELECT customer_id, is_returning_customer AS label FROM return_labels)"
LABELLED_PREDICTIONS = f"(SELECT * FROM (SELECT DISTINCT * FROM run_predictions) JOIN {LABELS} USING (customer_id))"
BASELINE = f"(SELECT customer_id, coalesce(customer_order_rank > 1, false)::INT AS baseline FROM {LAST_SUCCESSFUL_ORDERS})"
