"""DuckDB SQL reference queries for the maintenance jobs, each expressed as a full rebuild."""

from comeback.plans.common_sql import (
    IS_VALID_SUCCESSFUL,
    IS_VALID,
    SUCCESSFUL_SEQUENCE,
    LABELS,
    LAST_SUCCESSFUL_ORDERS,
    LOG_AND_FEED,
    distinct_orders_sql,
    last_orders_sql,
    sequence_orders_sql,
)
from comeback.plans.ingestion_sql import LATEST_LABELS

MERGED_SEQUENCE = sequence_orders_sql(
    distinct_orders_sql(LOG_AND_FEED, IS_VALID_SUCCESSFUL)
)

MERGE_FEED_INTO_LOG = f"""
SELECT *, if(order_id IN (SELECT order_id FROM order_log), 'log', 'feed') AS origin
FROM {distinct_orders_sql(LOG_AND_FEED, IS_VALID)}
"""

REFRESH_ORDER_TARGETS = f"""
SELECT order_id, merged.customer_id, merged.order_time, merged.time_since_last_order, merged.time_to_next_order,
    merged.is_returning_customer, logged.is_returning_customer AS previous_label,
    if(logged.place IS NULL, 'insert', 'update') AS change_kind
FROM {MERGED_SEQUENCE} AS merged LEFT JOIN {SUCCESSFUL_SEQUENCE} AS logged USING (order_id)
WHERE logged.place IS NULL
    OR merged.time_since_last_order IS DISTINCT FROM logged.time_since_last_order
    OR merged.time_to_next_order IS DISTINCT FROM logged.time_to_next_order
"""

UPSERT_LAST_ORDERS = f"""
SELECT customer_id, merged.order_id, merged.order_time, merged.customer_order_rank, merged.amount_paid,
    merged.time_since_last_order,
    CASE WHEN logged.order_id IS NULL THEN 'inserted' WHEN logged.order_id = merged.order_id THEN 'retained'
        ELSE 'replaced' END AS change_kind
FROM {last_orders_sql(MERGED_SEQUENCE)} AS merged LEFT JOIN {LAST_SUCCESSFUL_ORDERS} AS logged USING (customer_id)
"""

UPSERT_RETURN_LABELS = f"""
SELECT customer_id, coalesce(incoming.is_returning_customer, label) AS is_returning_customer,
    CASE WHEN label IS NULL THEN 'inserted' WHEN label <> incoming.is_returning_customer THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM {LABELS} FULL JOIN {LATEST_LABELS} AS incoming USING (customer_id)
"""
