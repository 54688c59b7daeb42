"""Tests for alternative training strategies, evaluated on held-out labels."""

from collections import Counter

import numpy as np
import pytest
from comeback.operators.weights import with_resampling_counts
from comeback.plans import preparation
from comeback.plans.preparation_sql import CHRONOLOGICAL_SPLIT
from comeback.sources.stored_table import StoredTable
from tests.builders import order
from tests.comparison import assert_matches_sql
from tests.test_training_jobs import compute_pairwise_auc


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("alternatives"))


def brute_force_auc(rows, column="score"):
    return compute_pairwise_auc(rows, lambda row: row[column])


@pytest.mark.parametrize(
    "job",
    [
        preparation.resampled_training_sets,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_resampled_sets_are_balanced_and_preserve_validation_orders(
    spark, small_dir, tmp_path
):
    resampling_df = preparation.resampled_training_sets(spark, small_dir, str(tmp_path))
    split_sql = f"SELECT order_id, label, is_validation FROM ({CHRONOLOGICAL_SPLIT})"
    assert_matches_sql(
        resampling_df.select("order_id", "label", "is_validation"), split_sql, small_dir
    )
    rows = resampling_df.collect()
    minority_count, majority_count = sorted(
        Counter(row.label for row in rows if not row.is_validation).values()
    )
    for strategy, class_size in (
        ("undersampled", minority_count),
        ("oversampled", majority_count),
    ):
        stored_rows = (
            StoredTable(spark, f"{tmp_path}/training_sets/{strategy}").read().collect()
        )
        assert Counter(row.order_id for row in stored_rows) == Counter(
            {row.order_id: row[f"{strategy}_copies"] for row in rows}
        )
        assert Counter(
            row.is_returning_customer for row in stored_rows if not row.is_validation
        ) == {0: class_size, 1: class_size}
        assert all(row[f"{strategy}_copies"] == 1 for row in rows if row.is_validation)


@pytest.mark.parametrize(("ones", "repeats"), [(0, []), (3, [2, 2, 3]), (5, [1] * 5)])
def test_minority_class_is_oversampled_evenly(spark, ones, repeats):
    df = spark.range(10).selectExpr(
        "id AS order_id", f"int(id < {ones}) AS label", "false AS is_validation"
    )
    minority_rows = with_resampling_counts(df, "label").filter("label = 1").collect()
    assert sorted(row.oversampled_copies for row in minority_rows) == repeats
