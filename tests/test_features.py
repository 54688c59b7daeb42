"""Tests for the feature table, its categorical vocabulary and the feature store."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from comeback.errors import StorageError
from comeback.operators import encoding
from comeback.operators.encoding import MAX_INDICATORS_SETTING, Vocabulary
from comeback.operators.features import (
    FeatureLayout,
    build_feature_table,
    build_scoring_table,
)
from comeback.operators.frames import create_small_dataframe
from comeback.schemas import RETURN_LABELS
from comeback.sources.feature_store import FeatureStore
from tests.builders import failed_order, order, create_orders_df, write_tables
from tests.comparison import collect_sorted_rows

ORDER_LOG = [
    order(1, "a", "2016-05-01", 12, 1, payment_id=112),
    order(2, "a", "2016-05-02", 12, 2, payment_id=7, voucher_amount=None),
    failed_order(3, "a", "2016-05-03", payment_id=-4),
    failed_order(4, "b", "2016-05-03", payment_id=None),
    order(5, "c", "2014-01-01", payment_id=55),
]


def create_feature_store(spark, tmp_path):
    return FeatureStore.for_order_log(
        spark, str(tmp_path / "data"), str(tmp_path / "work")
    )


@pytest.fixture
def store(spark, tmp_path):
    write_tables(tmp_path / "data", order_log=ORDER_LOG)
    return create_feature_store(spark, tmp_path)


def test_vocabulary_includes_failed_orders_and_excludes_orders_before_start_date(spark):
    features_df = build_feature_table(create_orders_df(spark, ORDER_LOG))
    payment_columns = [
        name for name in features_df.columns if name.startswith("payment_id")
    ]
    assert payment_columns == ["payment_id_-4", "payment_id_7", "payment_id_112"]
    assert collect_sorted_rows(features_df.select("order_id", *payment_columns)) == [
        (1, 0, 0, 1),
        (2, 0, 1, 0),
    ]


@pytest.mark.parametrize("count_failed_orders", [False, True])
def test_features_exclude_ids_and_targets(spark, count_failed_orders):
    features_df = build_feature_table(
        create_orders_df(spark, ORDER_LOG), count_failed_orders
    )
    feature_names = FeatureLayout.of(features_df).names
    non_feature_columns = [
        "order_id",
        "customer_id",
        "order_time",
        "time_to_next_order",
        "is_returning_customer",
    ]
    assert [
        name for name in features_df.columns if name not in feature_names
    ] == non_feature_columns
    assert ("is_failed" in feature_names) == count_failed_orders


@pytest.mark.parametrize(
    ("count_failed_orders", "expected"),
    [(False, [("a", 1, 2)]), (True, [("a", 1, 3), ("b", 0, 4)])],
)
def test_scoring_table_joins_latest_order_with_label(
    spark, count_failed_orders, expected
):
    labels_df = create_small_dataframe(
        spark, [("a", 1), ("b", 0), ("c", 1), ("A", 0)], RETURN_LABELS.toDDL()
    )
    scoring_df = build_scoring_table(
        build_feature_table(create_orders_df(spark, ORDER_LOG), count_failed_orders),
        labels_df,
    )
    assert (
        collect_sorted_rows(
            scoring_df.select("customer_id", "is_returning_customer", "order_id")
        )
        == expected
    )


def test_high_cardinality_column_raises_value_error(spark, configure):
    configure(MAX_INDICATORS_SETTING, 3)
    with pytest.raises(ValueError, match="too many"):
        Vocabulary.learn(create_orders_df(spark, ORDER_LOG))


def test_stored_table_round_trips_and_is_reused_across_sessions(spark, tmp_path, store):
    expected_df = build_feature_table(store.log)
    stored_df = store.features()
    assert (stored_df.dtypes, collect_sorted_rows(stored_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )
    reopened_store = create_feature_store(spark.newSession(), tmp_path)
    assert reopened_store.holds()
    assert reopened_store.features().inputFiles() == stored_df.inputFiles()


def test_stored_tables_are_keyed_by_mode_start_date_and_input(spark, tmp_path, store):
    store.features()
    assert not store.holds(count_failed_orders=True)
    assert not store.holds(start_date=date(2016, 5, 2))
    write_tables(tmp_path / "data", order_log=[order(6, "d", "2016-06-01")])
    assert create_feature_store(spark, tmp_path).features().count() == 3


def test_partially_written_table_is_rebuilt_and_never_served(tmp_path, store):
    partial_files = store.features().inputFiles()
    next(tmp_path.glob("work/**/_SUCCESS")).unlink()
    assert not store.holds()
    assert set(store.features().inputFiles()).isdisjoint(partial_files)


def test_unreadable_table_raises_storage_error(store):
    for uri in store.features().inputFiles():
        Path(uri.removeprefix("file://")).write_bytes(b"not parquet")
    with pytest.raises(StorageError, match="Could not read the table"):
        store.features()


def test_unwritable_store_raises_storage_error(tmp_path, store):
    (tmp_path / "work").write_text("a file where the folder should be")
    with pytest.raises(StorageError, match="Could not write the table"):
        store.features()


def test_missing_order_log_raises_storage_error(spark, tmp_path):
    with pytest.raises(StorageError, match="order_log"):
        create_feature_store(spark, tmp_path)


def test_category_combinations_are_deduplicated_before_unpivoting(spark):
    orders = [
        order(i, "a", "2016-05-01", payment_id=[7, None, -4][i % 3]) for i in range(30)
    ]
    with mock.patch.object(encoding, "_codes", wraps=encoding._codes) as codes_spy:
        vocabulary = Vocabulary.learn(create_orders_df(spark, orders))
    assert vocabulary.values == {
        "payment_id": [-4, 7],
        "platform_id": [2],
        "transmission_id": [3],
    }
    assert codes_spy.call_args.args[0].count() == 3
