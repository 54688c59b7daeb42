"""Tests that sliced windows match regular windows and distribute skewed groups across tasks."""

from itertools import groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comeback.operators.frames import create_small_dataframe
from comeback.operators.ordered import OrderedGroups, ScanSpec
from tests.comparison import assert_same_rows, collect_sorted_rows

SCHEMA = "owner string, time int, id int, amount long, note int"
SCAN = ScanSpec(
    "position",
    {"so_far": "amount"},
    {"total": "amount"},
    {"before": "note"},
    {"after": "note"},
)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "warm", "cold", None]),
        st.integers(0, 3),
        st.integers(-5, 5),
        st.sampled_from([None, None, None, 1, 2, 3]),
    ),
    min_size=12,
    max_size=60,
)


def group_by_owner_ordered_by_time(df):
    return OrderedGroups(df, ["owner"], [F.col("time"), F.col("id")])


def compute_expected_scan(rows):
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1], row[2])),
        key=lambda row: row[0],
    ):
        group = list(group_rows)
        amounts = [row[3] for row in group]
        for index, row in enumerate(group):
            previous_note = next(
                (other[4] for other in reversed(group[:index]) if other[4] is not None),
                None,
            )
            next_note = next(
                (other[4] for other in group[index + 1 :] if other[4] is not None), None
            )
            expected.append(
                (
                    *row,
                    index + 1,
                    sum(amounts[: index + 1]),
                    sum(amounts),
                    previous_note,
                    next_note,
                )
            )
    return expected


def make_skewed_rows(spark, num_rows):
    """Create a skewed DataFrame in which a third of the rows share the same owner and time."""
    is_hot_key = F.col("id") % 3 == 0
    return spark.range(num_rows).select(
        F.when(is_hot_key, "hot").otherwise(F.col("id").cast("string")).alias("owner"),
        F.lit(0).alias("time"),
        "id",
    )


@pytest.mark.usefixtures("sliced")
@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows_strategy)
def test_scan_matches_brute_force(spark, generated_rows):
    rows = [
        (owner, time, row_id, amount, note)
        for row_id, (owner, time, amount, note) in enumerate(generated_rows)
    ]
    df = create_small_dataframe(spark, rows, SCHEMA)
    assert_same_rows(
        collect_sorted_rows(group_by_owner_ordered_by_time(df).scan(df, SCAN)),
        compute_expected_scan(rows),
    )


@pytest.mark.usefixtures("sliced")
def test_scan_is_exact_with_slice_boundaries_from_unrelated_data(spark):
    rows = [("hot", i % 7, i, 1, i if i % 9 == 0 else None) for i in range(50)]
    unrelated_df = create_small_dataframe(
        spark, [("hot", 3, -i, 0, 0) for i in range(30)], SCHEMA
    )
    assert_same_rows(
        collect_sorted_rows(
            group_by_owner_ordered_by_time(unrelated_df).scan(
                create_small_dataframe(spark, rows, SCHEMA), SCAN
            )
        ),
        compute_expected_scan(rows),
    )


@pytest.mark.usefixtures("sliced")
def test_skewed_group_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = make_skewed_rows(spark, 60_000)
    scanned_df = (
        group_by_owner_ordered_by_time(skewed_df)
        .scan(skewed_df, ScanSpec("position"))
        .withColumn("task", F.spark_partition_id())
    )
    partition_stats = (
        scanned_df.filter("owner = 'hot'")
        .groupBy("task")
        .agg(F.count("*"), F.sum("position"))
        .collect()
    )
    assert max(stats[1] for stats in partition_stats) < 20_000 / 3
    assert sum(stats[2] for stats in partition_stats) == 20_000 * 20_001 // 2


@pytest.mark.usefixtures("sliced")
def test_query_planning_handles_many_shuffle_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 20_000)
    configure("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 8)
    skewed_df = make_skewed_rows(spark, 120_000)
    result_df = group_by_owner_ordered_by_time(skewed_df).rows_at(
        skewed_df, F.lit([2, 40_000])
    )
    assert collect_sorted_rows(result_df.select("position", "id")) == [
        (2, 3),
        (40_000, 119_997),
    ]
