"""Jobs that ingest CSV exports and report invalid lines."""

from pyspark.sql import DataFrame, SparkSession

from comeback.operators.labels import get_latest_labels
from comeback.session import resolve_work_dir
from comeback.sources.exports import (
    LABEL_EXPORT,
    ORDER_EXPORT,
    ingest,
    filter_invalid_lines,
)
from comeback.sources.inputs import read_table
from comeback.sources.stored_table import StoredTable


def store_orders(spark: SparkSession, export_dir: str, folder: str) -> StoredTable:
    """Incrementally load order exports into `folder` and return the typed orders table."""
    return ingest(spark, ORDER_EXPORT, export_dir, f"{folder}/order_exports")


def store_labels(spark: SparkSession, export_dir: str, folder: str) -> StoredTable:
    """Incrementally load label exports into `folder` and return a table of the latest label per customer."""
    valid_labels = ingest(spark, LABEL_EXPORT, export_dir, f"{folder}/label_exports")
    latest_labels = StoredTable(spark, f"{folder}/label_exports/per_customer")
    latest_labels.replace(
        get_latest_labels(valid_labels.read()), tag=valid_labels.state()
    )
    return latest_labels


def ingest_orders(
    spark: SparkSession, export_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest order exports, storing valid lines as typed rows and quarantining invalid lines."""
    return (
        store_orders(spark, export_dir, resolve_work_dir(spark, work_dir))
        .read()
        .drop("file_name")
    )


def ingest_labels(
    spark: SparkSession, export_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest label exports, storing the latest label per customer and quarantining invalid lines."""
    return store_labels(spark, export_dir, resolve_work_dir(spark, work_dir)).read()


def order_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first validation error of each invalid archived order line, so it can be fixed upstream."""
    parsed_df = ORDER_EXPORT.parse(read_table(spark, data_dir, "order_files"))
    return filter_invalid_lines(parsed_df).select(
        "file_name", "line_no", "field_count", "fault"
    )
