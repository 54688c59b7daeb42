"""Profiling and data quality jobs for the raw order log. Invalid and duplicate rows are included unless noted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.concurrency import run_concurrently
from comeback.functions.time import calendar_parts
from comeback.operators import profiling
from comeback.operators.audit import find_rule_violations
from comeback.operators.cleaning import summarize_cleaning
from comeback.operators.customers import (
    coverage_counts,
    customers_with_repeat_failures,
    get_histories_with_repeat_failures,
)
from comeback.operators.features import ID_COLUMNS
from comeback.operators.profiling import CATEGORY_COLUMNS, NUMERIC_COLUMNS
from comeback.operators.targets import (
    TARGET_COLUMNS,
    compute_order_targets,
    with_int_rank,
)
from comeback.schemas import CODE_COLUMNS, ORDER_COLUMNS
from comeback.session import Staging, stage_table, resolve_work_dir
from comeback.sources.inputs import read_table
from comeback.sources.stored_table import StoredTable

SMALL_CATEGORIES = ("is_failed", *CODE_COLUMNS, "is_returning_customer")


def exploration_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all profile tables under `profile/`, and return each column's type and null count.

    The order log is sequenced once and reused across the profiles.
    """
    order_log = read_table(spark, data_dir, "order_log")
    profile_dir = f"{resolve_work_dir(spark, work_dir)}/profile"
    with Staging(spark) as staging:
        attempts = staging.stage(
            _sequence_attempts(order_log).select(*NUMERIC_COLUMNS, *SMALL_CATEGORIES)
        )
        numeric_counts = staging.stage(_numeric_value_counts(attempts))
        profiles = {
            "column_check": profiling.null_counts(order_log.select(*ORDER_COLUMNS)),
            "numeric_summary": profiling.summarize(numeric_counts, NUMERIC_COLUMNS),
            "numeric_histograms": profiling.histograms(numeric_counts),
            "numeric_correlations": profiling.correlations(attempts, NUMERIC_COLUMNS),
            "category_cardinalities": profiling.distinct_counts(
                order_log, CATEGORY_COLUMNS
            ),
            "category_value_counts": _category_counts(attempts),
            "calendar_counts": _calendar_counts(order_log),
        }
        tables = {
            name: StoredTable(spark, f"{profile_dir}/{name}") for name in profiles
        }
        run_concurrently(
            spark,
            [
                partial(tables[name].replace, profile)
                for name, profile in profiles.items()
            ],
        )
    return tables["column_check"].read()


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    numeric_counts = stage_table(
        _numeric_value_counts(
            _sequence_attempts(read_table(spark, data_dir, "order_log"))
        )
    )
    return profiling.summarize(numeric_counts, NUMERIC_COLUMNS)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 100 equal-width bins for each numeric column."""
    return profiling.histograms(
        stage_table(
            _numeric_value_counts(
                _sequence_attempts(read_table(spark, data_dir, "order_log"))
            )
        )
    )


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric columns."""
    return profiling.correlations(
        _sequence_attempts(read_table(spark, data_dir, "order_log")), NUMERIC_COLUMNS
    )


def category_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per categorical column to identify low-cardinality columns suitable for encoding."""
    return profiling.distinct_counts(
        read_table(spark, data_dir, "order_log"), CATEGORY_COLUMNS
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders for each value of the failure flag, the three code columns and the return label."""
    return _category_counts(
        _sequence_attempts(read_table(spark, data_dir, "order_log"))
    )


def calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by day of month, day of week, month and year to reveal seasonality and outlier dates."""
    return _calendar_counts(read_table(spark, data_dir, "order_log"))


def repeat_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with more than one failed order."""
    return customers_with_repeat_failures(read_table(spark, data_dir, "order_log"))


def customer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full labelled order history of each customer with repeated failures, for review."""
    return with_int_rank(
        get_histories_with_repeat_failures(read_table(spark, data_dir, "order_log"))
    ).select(
        *ID_COLUMNS,
        "is_failed",
        "payment_id",
        "amount_paid",
        "customer_order_rank",
        *TARGET_COLUMNS,
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every row that cleaning removes."""
    return summarize_cleaning(read_table(spark, data_dir, "order_log"))


def order_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct orders with a date before the valid range, a negative amount or an inconsistent source rank."""
    return find_rule_violations(read_table(spark, data_dir, "order_log"))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile labels with orders: how many customers can be scored, and why the others cannot."""
    return coverage_counts(
        read_table(spark, data_dir, "order_log"),
        read_table(spark, data_dir, "return_labels"),
    )


def _sequence_attempts(order_log: DataFrame) -> DataFrame:
    return compute_order_targets(order_log, count_failed_orders=True)


def _numeric_value_counts(attempts: DataFrame) -> DataFrame:
    numeric_exprs = {name: F.col(name).cast("double") for name in NUMERIC_COLUMNS}
    return profiling.value_counts(attempts, numeric_exprs)


def _category_counts(attempts: DataFrame) -> DataFrame:
    category_exprs = {name: F.col(name).cast("long") for name in SMALL_CATEGORIES}
    return profiling.value_counts(attempts, category_exprs).toDF(
        "column_name", "category_value", "order_count"
    )


def _calendar_counts(order_log: DataFrame) -> DataFrame:
    counts = profiling.value_counts(order_log, calendar_parts(F.col("order_date")))
    return counts.toDF("calendar_part", "part_value", "order_count")
