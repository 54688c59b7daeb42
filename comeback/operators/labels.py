"""Deduplication and change detection for customer labels across repeated or corrected exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL = "is_returning_customer"


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each customer's label from their latest export, preferring 1 if that export contains both values."""
    latest = F.max(F.struct("file_name", LABEL))
    return labels.groupBy("customer_id").agg(
        latest[LABEL].alias(LABEL),
        latest["file_name"].alias("file_name"),
        F.count("*").alias("valid_lines"),
        (F.min(LABEL) != F.max(LABEL)).alias("has_conflict"),
    )


def detect_label_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming labels that are new (`inserted`) or differ from the stored label (`updated`)."""
    stored_label = F.col("stored_label")
    return (
        incoming.join(
            stored.select("customer_id", F.col(LABEL).alias("stored_label")),
            "customer_id",
            "left",
        )
        .filter(~stored_label.eqNullSafe(F.col(LABEL)))
        .select(
            "customer_id",
            LABEL,
            F.when(stored_label.isNull(), "inserted")
            .otherwise("updated")
            .alias("change_kind"),
        )
    )
