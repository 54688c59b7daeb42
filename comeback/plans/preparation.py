"""Jobs that turn the raw order log into clean orders, targets, features and training sets."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.operators.cleaning import clean_orders, filter_from_start_date
from comeback.operators.encoding import Vocabulary, compute_vocabulary_usage
from comeback.operators.features import (
    ID_COLUMNS,
    OUTCOME_COLUMNS,
    FeatureLayout,
    build_feature_table,
    build_scoring_table,
)
from comeback.operators.history import compute_history_features
from comeback.operators.splits import split_randomly, split_by_time
from comeback.operators.targets import (
    TARGET_COLUMNS,
    compute_clean_targets,
    fill_missing_gap,
    is_last_order,
    compute_order_targets,
    compute_dual_mode_targets,
    with_int_rank,
)
from comeback.operators.weights import (
    balancing_weight,
    class_counts,
    with_resampling_counts,
)
from comeback.rules import START_DATE
from comeback.schemas import CODE_COLUMNS
from comeback.session import stage_table, resolve_work_dir
from comeback.sources import files
from comeback.sources.feature_store import FeatureStore, get_training_features
from comeback.sources.inputs import read_table
from comeback.sources.reports import read_csv, write_csv
from comeback.sources.stored_table import StoredTable

ORDER_TARGET_COLUMNS = (
    *ID_COLUMNS,
    "is_failed",
    "customer_order_rank",
    *TARGET_COLUMNS,
)

# (count_failed_orders, start_date) pairs: each mode twice to exercise the cache, then a later start date.
FEATURE_REQUESTS = (
    (False, START_DATE),
    (True, START_DATE),
    (False, START_DATE),
    (True, START_DATE),
    (False, date(2016, 1, 1)),
)


def clean_order_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the order log, drop orders before the start date and store the result."""
    table = StoredTable(spark, f"{resolve_work_dir(spark, work_dir)}/clean_orders")
    table.replace(clean_orders(read_table(spark, data_dir, "order_log")))
    return table.read()


def order_targets_with_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank, time gaps and return label for every log row, counting failed orders."""
    return with_int_rank(
        compute_order_targets(read_table(spark, data_dir, "order_log"), True)
    ).select(*ORDER_TARGET_COLUMNS)


def order_targets_without_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time gaps and return label for every log row, measured between successful orders only."""
    return compute_order_targets(
        read_table(spark, data_dir, "order_log"), False
    ).select(*ORDER_TARGET_COLUMNS)


def dual_mode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clean order's rank, time since the previous order and label, with and without failed orders."""
    return compute_dual_mode_targets(read_table(spark, data_dir, "order_log"))


def customer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time customer features for each clean order: frequency, spend, failures and preferences."""
    return compute_history_features(
        stage_table(clean_orders(read_table(spark, data_dir, "order_log")))
    )


def feature_table_without_failed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the feature table for successful orders and return it with one-hot indicators packed into a string."""
    return _get_stored_features(spark, data_dir, work_dir, count_failed_orders=False)


def feature_table_with_failed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the feature table for all order attempts and return it with one-hot indicators packed into a string."""
    return _get_stored_features(spark, data_dir, work_dir, count_failed_orders=True)


def export_feature_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the feature table for successful orders as CSV for other tools, and read it back in compact form."""
    features_df = build_feature_table(read_table(spark, data_dir, "order_log"))
    path = files.next_numbered_folder(
        spark, f"{resolve_work_dir(spark, work_dir)}/feature_exports"
    )
    write_csv(features_df, path)
    # CSV reads empty strings back as null. customer_id is never null, so restore the empty string.
    return _compact(
        read_csv(spark, path, features_df.schema).fillna({"customer_id": ""})
    )


def cached_feature_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    requests: Sequence[tuple[bool, date]] = FEATURE_REQUESTS,
) -> DataFrame:
    """Serve feature table requests in order, reporting summary statistics and whether each was a cache hit."""
    store = FeatureStore.for_order_log(
        spark, data_dir, resolve_work_dir(spark, work_dir)
    )
    reports = []
    for request_no, request in enumerate(requests, start=1):
        is_cache_hit = store.holds(*request)
        reports.append(
            store.features(*request).agg(
                F.lit(request_no).alias("request_no"),
                F.lit(is_cache_hit).alias("was_reused"),
                F.count("*").alias("feature_rows"),
                F.count_if(is_last_order()).alias("customers"),
                F.count_if(F.col("is_returning_customer") == 1).alias("positives"),
                F.coalesce(F.sum("time_to_next_order"), F.lit(0)).alias(
                    "next_gap_hours"
                ),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each labelled customer to the features of their last successful order."""
    features_df = build_feature_table(read_table(spark, data_dir, "order_log"))
    return build_scoring_table(
        features_df, read_table(spark, data_dir, "return_labels")
    ).select(
        "customer_id",
        "is_returning_customer",
        "order_id",
        "order_time",
        *FeatureLayout.of(features_df).compact_columns(),
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training order's features as a numeric array with nulls imputed, along with both targets."""
    features_df = build_feature_table(read_table(spark, data_dir, "order_log"))
    return features_df.select(
        "order_id",
        FeatureLayout.of(features_df).as_array().alias("features"),
        F.col("is_returning_customer").alias("label"),
        fill_missing_gap("time_to_next_order").alias("target_hours"),
    )


def category_vocabulary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the one-hot encoding vocabulary with the number of clean orders in each category."""
    log_df = read_table(spark, data_dir, "order_log")
    table = StoredTable(spark, f"{resolve_work_dir(spark, work_dir)}/vocabulary")
    table.replace(
        compute_vocabulary_usage(
            clean_orders(log_df), Vocabulary.learn(filter_from_start_date(log_df))
        )
    )
    return table.read()


def encode_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode feed orders with the log's vocabulary, so the columns match those of a saved model."""
    vocabulary = Vocabulary.learn(
        filter_from_start_date(read_table(spark, data_dir, "order_log"))
    )
    orders_df = (
        read_table(spark, data_dir, "order_feed")
        .select("order_id", *CODE_COLUMNS)
        .distinct()
    )
    encoded_df = vocabulary.encode(
        orders_df.withColumn("unseen_values", vocabulary.unseen_count())
    )
    return encoded_df.select(
        "order_id", vocabulary.indicator_text().alias("indicators"), "unseen_values"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the most recent 20% of training orders to the validation set."""
    return split_by_time(_stage_training_orders(spark, data_dir, "order_time", "label"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 20% of training orders to the regressor's validation set."""
    return split_randomly(
        _stage_training_orders(spark, data_dir, "order_time", "target_hours")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 20% of training orders to the validation set, stratified by label."""
    return split_randomly(
        _stage_training_orders(spark, data_dir, "order_time", "label"), stratify="label"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative and positive training orders and compute the positive class weight that balances them."""
    return class_counts(
        compute_clean_targets(read_table(spark, data_dir, "order_log")),
        "is_returning_customer",
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training orders so that both classes have the same total weight."""
    orders_df = _stage_training_orders(spark, data_dir, "label")
    return orders_df.withColumn("weight", balancing_weight(orders_df, "label"))


def resampled_training_sets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store balanced undersampled and oversampled training sets, and return each order's row count in both."""
    output_dir = resolve_work_dir(spark, work_dir)
    label_col = "is_returning_customer"
    split_df = split_by_time(get_training_features(spark, data_dir, output_dir))
    orders_df = with_resampling_counts(split_df, label_col)
    for strategy in ("undersampled", "oversampled"):
        copies = F.explode(
            F.array_repeat(F.lit(0), F.col(f"{strategy}_copies").cast("int"))
        )
        StoredTable(spark, f"{output_dir}/training_sets/{strategy}").replace(
            orders_df.select("*", copies).select(split_df.columns)
        )
    return orders_df.select(
        "order_id",
        F.col(label_col).alias("label"),
        "is_validation",
        "undersampled_copies",
        "oversampled_copies",
    )


def _get_stored_features(
    spark: SparkSession, data_dir: str, work_dir: str | None, count_failed_orders: bool
) -> DataFrame:
    store = FeatureStore.for_order_log(
        spark, data_dir, resolve_work_dir(spark, work_dir)
    )
    return _compact(store.features(count_failed_orders))


def _compact(features_df: DataFrame) -> DataFrame:
    return with_int_rank(features_df).select(
        *ID_COLUMNS, *FeatureLayout.of(features_df).compact_columns(), *OUTCOME_COLUMNS
    )


def _stage_training_orders(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    targets_df = compute_clean_targets(
        read_table(spark, data_dir, "order_log")
    ).withColumns(
        {
            "label": F.col("is_returning_customer"),
            "target_hours": fill_missing_gap("time_to_next_order"),
        }
    )
    return stage_table(targets_df.select("order_id", *columns))
