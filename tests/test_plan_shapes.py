"""Tests that physical plans retain the properties required to scale."""

import re

import pytest

from comeback import catalog
from comeback.operators.customers import with_labels
from comeback.operators.features import build_feature_table
from comeback.plans import analysis, exploration, preparation
from comeback.sources.inputs import read_table

READ_ONLY_JOBS = {
    name: job
    for name, job in catalog.get_jobs().items()
    if not catalog.accepts_work_dir(job)
}


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cross_join_python_udf_or_single_partition_sort(
    spark, small_dir, plan_of, name
):
    plan = plan_of(READ_ONLY_JOBS[name](spark, small_dir))
    assert not re.search(r"CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan)


def test_feature_table_uses_one_shuffle_and_predicate_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(build_feature_table(read_table(spark, small_dir, "order_log")))
    assert (plan.count("Exchange"), plan.count("Window [")) == (1, 1)
    assert "GreaterThanOrEqual(order_date,2015-03-01), EqualTo(is_failed,0)" in plan


def test_label_join_reuses_customer_partitioning(spark, small_dir, plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert plan_of(preparation.scoring_table(spark, small_dir)).count("Exchange") == 2


def test_unused_columns_are_pruned(spark, small_dir, plan_of):
    assert "ReadSchema: struct<order_date:date>" in plan_of(
        exploration.calendar_counts(spark, small_dir)
    )
    assert "amount_paid" not in plan_of(
        preparation.order_targets_with_failed(spark, small_dir)
    )


def test_baseline_uses_no_window(spark, small_dir, plan_of):
    assert "Window" not in plan_of(analysis.baseline_predictions(spark, small_dir))


def test_customer_history_uses_one_shuffle_without_skew(spark, small_dir, plan_of):
    assert (
        plan_of(preparation.customer_history_features(spark, small_dir)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_labels_are_not_broadcast(spark, small_dir, plan_of, how):
    labels_df = read_table(spark, small_dir, "return_labels")
    assert "Broadcast" not in plan_of(
        with_labels(labels_df.select("customer_id"), labels_df, how)
    )
