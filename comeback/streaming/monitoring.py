"""Streaming jobs that maintain running metrics for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions import metrics
from comeback.functions.time import add_hours, hour_start, order_time
from comeback.operators.customers import with_labels
from comeback.operators.evaluation import compute_confusion_counts
from comeback.schemas import CODE_COLUMNS
from comeback.session import resolve_work_dir
from comeback.sources.inputs import read_table, stream_table
from comeback.streaming.runner import deduplicate_stream, maintain_sums

LATE_AFTER_HOURS = 24
EXPECTED_COLUMNS = ("voucher_amount", "delivery_fee", *CODE_COLUMNS)


def stream_daily_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain revenue and the total, failed, late and incomplete order counts for each order date."""
    orders = stream_table(spark, data_dir, "order_feed").select(
        "order_id",
        "order_date",
        "amount_paid",
        (F.col("is_failed") == 1).alias("failed"),
        (F.col("received_at") > add_hours(order_time(), F.lit(LATE_AFTER_HOURS))).alias(
            "late"
        ),
        F.greatest(*[F.col(name).isNull() for name in EXPECTED_COLUMNS]).alias(
            "incomplete"
        ),
    )

    def aggregate_by_date(batch: DataFrame) -> DataFrame:
        return batch.groupBy("order_date").agg(
            F.count("*").alias("order_count"),
            *[
                F.count_if(flag).alias(f"{flag}_count")
                for flag in ("failed", "late", "incomplete")
            ],
            F.sum(F.when(F.col("failed"), 0.0).otherwise(F.col("amount_paid"))).alias(
                "total_paid"
            ),
        )

    job_dir = f"{resolve_work_dir(spark, work_dir)}/daily_orders"
    return maintain_sums(
        deduplicate_stream(orders), aggregate_by_date, job_dir, ["order_date"]
    )


def stream_run_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain hourly confusion matrix counts, accuracy and F1 for each model run as its predictions arrive."""
    key = ["run_id", "hour_start"]
    predictions = (
        stream_table(spark, data_dir, "run_predictions")
        .filter(F.col("prediction").isNotNull())
        .select(
            "run_id",
            "customer_id",
            "prediction",
            hour_start(F.col("scored_at")).alias("hour_start"),
        )
    )
    labels = read_table(spark, data_dir, "return_labels")
    job_dir = f"{resolve_work_dir(spark, work_dir)}/run_metrics"
    hourly_counts = maintain_sums(
        deduplicate_stream(predictions),
        lambda batch: compute_confusion_counts(with_labels(batch, labels), key),
        job_dir,
        key,
    )
    return hourly_counts.withColumns(
        {"accuracy": metrics.accuracy(), "f1_1": metrics.f1(1)}
    )
