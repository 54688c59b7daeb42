"""Tests for the DataFrame helpers: binning, skew-safe joins and Bloom filters."""

from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from comeback.operators import frames
from comeback.operators.frames import (
    KeyBloomFilter,
    skew_safe_join,
    create_small_dataframe,
    apply_bloom_filter,
    with_bin_number,
)
from tests.comparison import collect_sorted_rows


def test_bin_number_matches_bisect_right(spark):
    edges = [1, 3, 3, 4, 8]
    values_df = create_small_dataframe(
        spark,
        [(value, edges) for value in range(10)] + [(-1, None)],
        "value int, edges array<int>",
    )
    binned_df = with_bin_number(
        values_df, "bin", F.col("value"), F.col("edges"), len(edges)
    )
    expected = {value: bisect_right(edges, value) for value in range(-1, 10)}
    assert dict(binned_df.select("value", "bin").collect()) == expected


def test_salted_join_fallback_matches_broadcast_join(spark, monkeypatch):
    skewed_df = spark.range(90).withColumn("owner", F.least("id", F.lit(60)))
    counts_df = skewed_df.groupBy("owner").count()
    broadcast_result = collect_sorted_rows(
        skew_safe_join(skewed_df, counts_df, ["owner"], row_bytes=8)
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    assert (
        collect_sorted_rows(
            skew_safe_join(skewed_df, counts_df, ["owner"], row_bytes=8)
        )
        == broadcast_result
    )
    assert len(broadcast_result) == 90


def test_spark_does_not_auto_broadcast_above_size_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    skew_safe_join(spark.range(900), spark.range(90), ["id"], row_bytes=8).explain()
    (join_node,) = [
        line for line in capsys.readouterr().out.splitlines() if "Inner" in line
    ]
    assert "Broadcast" not in join_node


def test_bloom_filter_matches_nulls_and_signed_zeros(spark):
    keys = [(None,), *[(float(i),) for i in range(20)]]
    df = create_small_dataframe(
        spark, [(None,), (-0.0,), *[(i,) for i in range(1, 1_000)]], "amount double"
    )
    matched_rows = collect_sorted_rows(
        apply_bloom_filter(df, create_small_dataframe(spark, keys * 2, "amount double"))
    )
    assert set(keys) <= set(matched_rows)
    assert len(matched_rows) <= 21


# With 1,000 blocks, the load factor matches 100 million keys in the largest filter. With 100, the filter saturates.
@pytest.mark.parametrize(
    ("max_blocks", "slipping"),
    [(frames.MAX_FILTER_BLOCKS, 0.001), (1_000, 0.015), (100, 1)],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_blocks, slipping
):
    monkeypatch.setattr(frames, "MAX_FILTER_BLOCKS", max_blocks)
    member_count, non_member_count = 24_000, 100_000
    df = spark.range(member_count + non_member_count)
    bloom_filter = KeyBloomFilter(spark.range(member_count))
    matched_df = bloom_filter.passed(df)
    assert matched_df.filter(F.col("id") < member_count).count() == member_count
    assert matched_df.count() <= member_count + slipping * non_member_count
    assert (
        matched_df.count() + bloom_filter.stopped(df).count()
        == member_count + non_member_count
    )
