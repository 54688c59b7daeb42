"""Input table schemas and column groups."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One order attempt, as exported by the source system.
ORDER = StructType(
    [
        StructField("customer_id", StringType(), nullable=False),
        StructField("order_date", DateType(), nullable=False),
        StructField("order_hour", IntegerType(), nullable=False),
        # Running count of the customer's successful orders; expected to be null for failed orders.
        StructField("customer_order_rank", IntegerType()),
        StructField("is_failed", IntegerType(), nullable=False),
        StructField("voucher_amount", DoubleType()),
        StructField("delivery_fee", DoubleType()),
        # Order total after applying the voucher and delivery fee.
        StructField("amount_paid", DoubleType(), nullable=False),
        StructField("restaurant_id", LongType(), nullable=False),
        StructField("city_id", LongType(), nullable=False),
        # Low-cardinality categorical codes for how the order was paid, placed, and sent to the restaurant.
        StructField("payment_id", LongType()),
        StructField("platform_id", LongType()),
        StructField("transmission_id", LongType()),
    ]
)

ORDER_LOG = StructType([StructField("order_id", LongType(), nullable=False), *ORDER])

ORDER_FEED = StructType(
    [*ORDER_LOG, StructField("received_at", TimestampNTZType(), nullable=False)]
)

RETURN_LABELS = StructType(
    [
        StructField("customer_id", StringType(), nullable=False),
        StructField("is_returning_customer", IntegerType(), nullable=False),
    ]
)

EXPORT_LINES = StructType(
    [
        StructField("file_name", StringType(), nullable=False),
        StructField("line_no", LongType(), nullable=False),
        StructField("line_text", StringType(), nullable=False),
    ]
)

RUN_PREDICTIONS = StructType(
    [
        StructField("run_id", StringType(), nullable=False),
        StructField("customer_id", StringType(), nullable=False),
        StructField("scored_at", TimestampNTZType(), nullable=False),
        StructField("prediction", IntegerType()),
        StructField("score", DoubleType()),
        StructField("predicted_hours", DoubleType()),
    ]
)

MODEL_RUNS = StructType(
    [
        StructField("run_id", StringType(), nullable=False),
        StructField("model_name", StringType()),
        StructField("count_failed_orders", BooleanType()),
        StructField("split_data", StringType()),
        StructField("validation_data_size", DoubleType()),
        StructField("early_stopping_rounds", IntegerType()),
        StructField("balance_classes", BooleanType()),
        StructField("run_status", StringType(), nullable=False),
        StructField("is_deleted", BooleanType(), nullable=False),
        StructField("started_at", TimestampNTZType(), nullable=False),
        StructField("ended_at", TimestampNTZType()),
    ]
)

RUN_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), nullable=False),
        StructField("settings", StringType()),
    ]
)

# Deduplication key: rows that match on all of these columns are duplicates, regardless of order_id.
ORDER_COLUMNS = tuple(ORDER.names)
AMOUNT_COLUMNS = ("voucher_amount", "delivery_fee", "amount_paid")
CODE_COLUMNS = ("payment_id", "platform_id", "transmission_id")
