"""Exact quantiles for groups of any size.

Spark's built-in `percentile` collects every distinct value of a group in one task. This module keeps the distinct
values distributed and uses a cumulative count to find the two that each quantile lies between.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.operators.ordered import OrderedGroups, ScanSpec


def rank_values(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the cumulative and total counts per group that `quantile` requires. Null values are not counted.

    `counts` is a materialized DataFrame of distinct `value`s and their `count`s.
    """
    non_null_count = F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)
    scan = ScanSpec(
        running={"values_so_far": "_valued"}, totals={"value_count": "_valued"}
    )
    groups = OrderedGroups(counts, group_cols, [F.col("value")])
    return groups.scan(counts.withColumn("_valued", non_null_count), scan).drop(
        "_valued"
    )


def quantile(probability: float) -> Column:
    """Return an aggregate over `rank_values` output that linearly interpolates the value at `probability * (n - 1)`."""
    position = (F.col("value_count") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("values_so_far") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
