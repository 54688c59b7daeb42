"""DuckDB SQL reference queries for export line validation."""

_ORDER_HEADER = (
    "customer_id,order_date,order_hour,customer_order_rank,is_failed,voucher_amount,delivery_fee,amount_paid,"
    "restaurant_id,city_id,payment_id,platform_id,transmission_id"
)


def _is_valid_integer_sql(index: int, sql_type: str) -> str:
    return f"(regexp_full_match(f[{index}], '-?[0-9]+') AND TRY_CAST(f[{index}] AS {sql_type}) IS NOT NULL)"


def _is_valid_amount_sql(index: int) -> str:
    return rf"(regexp_full_match(f[{index}], '-?[0-9]+(\.[0-9]+)?') AND isfinite(TRY_CAST(f[{index}] AS DOUBLE)))"


VALIDATED_ORDER_LINES = f"""(
SELECT *, CASE
    WHEN len(f) <> 13 THEN 'wrong_field_count'
    WHEN f[1] = '' THEN 'customer_id'
    WHEN NOT regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR TRY_CAST(f[2] AS DATE) IS NULL
        OR f[2] LIKE '0000%' THEN 'order_date'
    WHEN NOT ({_is_valid_integer_sql(3, "INT")} AND TRY_CAST(f[3] AS INT) BETWEEN 0 AND 23) THEN 'order_hour'
    WHEN NOT (f[4] = '' OR {_is_valid_integer_sql(4, "INT")}) THEN 'customer_order_rank'
    WHEN NOT ({_is_valid_integer_sql(5, "INT")} AND TRY_CAST(f[5] AS INT) IN (0, 1)) THEN 'is_failed'
    WHEN NOT (f[6] = '' OR {_is_valid_amount_sql(6)}) THEN 'voucher_amount'
    WHEN NOT (f[7] = '' OR {_is_valid_amount_sql(7)}) THEN 'delivery_fee'
    WHEN NOT {_is_valid_amount_sql(8)} THEN 'amount_paid'
    WHEN NOT {_is_valid_integer_sql(9, "BIGINT")} THEN 'restaurant_id'
    WHEN NOT {_is_valid_integer_sql(10, "BIGINT")} THEN 'city_id'
    WHEN NOT (f[11] = '' OR {_is_valid_integer_sql(11, "BIGINT")}) THEN 'payment_id'
    WHEN NOT (f[12] = '' OR {_is_valid_integer_sql(12, "BIGINT")}) THEN 'platform_id'
    WHEN NOT (f[13] = '' OR {_is_valid_integer_sql(13, "BIGINT")}) THEN 'transmission_id'
END AS fault
FROM (SELECT *, string_split(line_text, ',') AS f FROM order_files WHERE line_text NOT IN ('', '{_ORDER_HEADER}'))
)"""

ORDER_FILE_REJECTS = f"""
SELECT file_name, line_no, len(f)::INT AS field_count, fault FROM {VALIDATED_ORDER_LINES} WHERE fault IS NOT NULL
"""

LATEST_LABELS = """(
WITH valid AS (
    SELECT file_name, f[1] AS customer_id, TRY_CAST(f[2] AS INT) AS label,
        max(file_name) OVER (PARTITION BY f[1]) AS latest_file
    FROM (SELECT file_name, string_split(line_text, ',') AS f FROM label_files)
    WHERE len(f) = 2 AND f[1] <> '' AND f[2] IN ('0', '1')
)
SELECT customer_id, max(label) FILTER (file_name = latest_file) AS is_returning_customer,
    max(file_name) AS file_name, count(*) AS valid_lines, count(DISTINCT label) = 2 AS has_conflict
FROM valid GROUP BY customer_id
)"""
