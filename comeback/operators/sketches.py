"""Approximate aggregations with bounded error, for order logs where exact results would need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.columns import explode_rows, unpivot_columns
from comeback.functions.time import from_hour_number, order_hour_number
from comeback.operators.frames import limit_partitions
from comeback.operators.profiling import value_counts
from comeback.operators.quantiles import rank_values
from comeback.rules import HORIZON_DAYS, VALIDATION_SHARE
from comeback.session import checkpoint_result

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / 2,000.
PERCENTILE_ACCURACY = 2_000


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HLL sketch of the distinct non-null values, hashing them first so that empty strings count."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles and the exact non-null count of each column in a single pass."""
    fractions = [percent / 100 for percent in percents]
    aggregated = limit_partitions(df).agg(
        *[F.count(name).alias(f"{name}_count") for name in columns],
        *[
            F.percentile_approx(
                F.col(name).cast("double"), fractions, PERCENTILE_ACCURACY
            ).alias(name)
            for name in columns
        ],
    )
    return aggregated.select(
        explode_rows(
            {
                "column_name": F.lit(name),
                "percent": F.lit(percent),
                "value_count": F.col(f"{name}_count"),
                "estimate": F.get(name, index),
            }
            for name in columns
            for index, percent in enumerate(percents)
        )
    )


def estimate_monthly_cardinalities(
    orders: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts per column and month. The `all` period merges the monthly sketches."""
    monthly_sketches = orders.groupBy(
        F.trunc("order_date", "month").alias("month")
    ).agg(
        *[F.count(name).alias(f"{name}_count") for name in columns],
        *[distinct_sketch(name).alias(name) for name in columns],
    )
    column_sketches = explode_rows(
        {
            "column_name": F.lit(name),
            "value_count": F.col(f"{name}_count"),
            "sketch": F.col(name),
        }
        for name in columns
    )
    year_month = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    return (
        monthly_sketches.select("month", column_sketches)
        .withColumn("period", F.explode(F.array(year_month, F.lit("all"))))
        .groupBy("period", "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_active_customers(
    orders: DataFrame, window_days: int = HORIZON_DAYS
) -> DataFrame:
    """Estimate the distinct customers who ordered in the rolling `window_days` window ending on each calendar day.

    Orders are aggregated to one sketch per day. The date range is then split into blocks of `window_days` days, so
    any window is a suffix of one block plus a prefix of the next. This takes two cumulative unions instead of one
    union per day in the window.
    """
    activity = orders.select(F.unix_date("order_date").alias("day"), "customer_id")
    first_day, last_day = activity.agg(
        F.coalesce(F.min("day"), F.lit(0)), F.coalesce(F.max("day"), F.lit(-1))
    ).first()
    date_spine = orders.sparkSession.range(first_day, last_day + 1, numPartitions=1)
    daily_sketches = (
        activity.unionByName(
            date_spine.select(F.col("id").cast("int").alias("day")),
            allowMissingColumns=True,
        )
        .groupBy("day")
        .agg(distinct_sketch("customer_id").alias("sketch"))
    )

    day = F.col("day")
    sketch_union = F.hll_union_agg("sketch")
    block_window = Window.partitionBy(F.floor((day - first_day) / window_days))
    cumulative_sketches = daily_sketches.select(
        day,
        sketch_union.over(block_window.orderBy(day)).alias("block_start"),
        sketch_union.over(block_window.orderBy(day.desc())).alias("block_end"),
    )
    window_parts = explode_rows(
        [
            {"day": day, "sketch": F.col("block_start")},
            {"day": day + (window_days - 1), "sketch": F.col("block_end")},
        ]
    )
    return (
        cumulative_sketches.select(window_parts)
        .filter(day <= last_day)
        .groupBy(F.date_from_unix_date(day).alias("as_of_date"))
        .agg(F.hll_sketch_estimate(sketch_union).alias("active_customers"))
    )


def estimate_time_cut(
    orders: DataFrame, validation_share: float = VALIDATION_SHARE
) -> DataFrame:
    """Return the earliest cutoff hour that covers the training share of orders, with train and validation row counts.

    Orders are aggregated to hourly counts first, so only those counts are ranked.
    """
    hourly = rank_values(
        checkpoint_result(value_counts(orders, {"hour": order_hour_number()})),
        ["column_name"],
    )
    covers_train_share = F.col("values_so_far") >= (1 - validation_share) * F.col(
        "value_count"
    )
    return hourly.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("total_rows"),
        from_hour_number(F.min(F.when(covers_train_share, F.col("value")))).alias(
            "cut_time"
        ),
        F.coalesce(
            F.min(F.when(covers_train_share, F.col("values_so_far"))), F.lit(0)
        ).alias("train_rows"),
    ).withColumn("validation_rows", F.col("total_rows") - F.col("train_rows"))


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return the values that occur in at least a `min_support` fraction of the rows, with their counts.

    The first pass finds a bounded list of candidates per column; the second counts only those candidates.
    """
    candidates = limit_partitions(df).freqItems(list(columns), min_support / 2).first()
    candidate_cols = {
        name: F.when(F.col(name).isin(values), F.col(name).cast("string"))
        for name, values in zip(columns, candidates)
    }
    total_rows = F.sum("count_estimate").over(Window.partitionBy("column_name"))
    return (
        df.select(unpivot_columns(candidate_cols, "column_name", "value_text"))
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("count_estimate"))
        .withColumn("share", F.col("count_estimate") / total_rows)
        .filter(F.col("value_text").isNotNull() & (F.col("share") >= min_support))
        .drop("share")
    )
