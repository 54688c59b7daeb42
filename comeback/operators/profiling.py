"""Exact column profiling statistics, returned as small DataFrames ready for plotting.

The broadcast DataFrames in this module have one row per profiled column.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.columns import explode_rows, alias_columns, unpivot_columns
from comeback.operators.frames import limit_partitions, create_small_dataframe
from comeback.operators.quantiles import quantile, rank_values

NUMERIC_COLUMNS = (
    "order_hour",
    "customer_order_rank",
    "voucher_amount",
    "delivery_fee",
    "amount_paid",
    "time_to_next_order",
)
CATEGORY_COLUMNS = (
    "customer_id",
    "is_failed",
    "restaurant_id",
    "city_id",
    "payment_id",
    "platform_id",
    "transmission_id",
)
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's data type and its total, non-null and null row counts."""
    counts = df.agg(
        F.count("*").alias("_rows"), *[F.count(name).alias(name) for name in df.columns]
    )
    return counts.select(
        explode_rows(
            {
                "column_name": F.lit(name),
                "data_type": F.lit(data_type),
                "total_rows": F.col("_rows"),
                "non_null_rows": F.col(name),
                "null_rows": F.col("_rows") - F.col(name),
            }
            for name, data_type in df.dtypes
        )
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct non-null values in each column."""
    counts = df.agg(*[F.count_distinct(name).alias(name) for name in columns])
    return counts.select(
        unpivot_columns(
            {name: F.col(name) for name in columns}, "column_name", "distinct_values"
        )
    )


def value_counts(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Count each non-null `value` per `column_name` in a single pass. The columns must have the same type."""
    unpivoted = df.select(unpivot_columns(columns, "column_name", "value"))
    return (
        unpivoted.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .count()
    )


def summarize(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles.

    `counts` is the materialized output of `value_counts`.
    """
    value, count = F.col("value"), F.col("count")
    means = counts.groupBy("column_name").agg(
        (F.sum(value * count) / F.sum(count)).alias("mean")
    )
    summaries = (
        rank_values(counts, ["column_name"])
        .join(F.broadcast(means), "column_name")
        .groupBy("column_name", "mean")
        .agg(
            F.sum(count).alias("value_count"),
            F.sqrt(
                F.try_divide(
                    F.sum(count * (value - F.col("mean")) ** 2), F.sum(count) - 1
                )
            ).alias("std_dev"),
            F.min(value).alias("min_value"),
            *[
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
    )
    return (
        create_small_dataframe(
            counts.sparkSession, [(name,) for name in columns], "column_name string"
        )
        .join(summaries, "column_name", "left")
        .fillna({"value_count": 0})
        .select(
            "column_name",
            "value_count",
            "mean",
            "std_dev",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def histograms(counts: DataFrame, bins: int = 100) -> DataFrame:
    """Build an equal-width histogram per column from materialized `value_counts`. The last bin includes the maximum."""
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = counts.groupBy("column_name").agg(
        (F.min("value") - margin).alias("range_low"),
        (F.max("value") + margin).alias("range_high"),
    )
    low = F.col("range_low")
    high = F.col("range_high")
    bin_no = F.least(
        F.floor(F.try_divide(bins * (F.col("value") - low), high - low)),
        F.lit(bins - 1),
    ).cast("int")
    binned = counts.join(F.broadcast(ranges), "column_name").select(
        *ranges.columns, bin_no.alias("bin_no"), "count"
    )
    empty = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).withColumn("count", F.lit(0))
    return (
        binned.unionByName(empty)
        .groupBy("column_name", "bin_no", "range_low", "range_high")
        .agg(F.sum("count").alias("value_count"))
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using rows where both are non-null.

    The correlation is null if either column is constant on those rows.
    """

    def has_variance(value: Column, other: Column) -> Column:
        paired = F.when(other.isNotNull(), value)
        return F.min(paired) < F.max(paired)

    def build_pair_stats(first: str, second: str) -> Column:
        # Sort the names so that (a, b) and (b, a) share aggregates, which Spark computes only once.
        a, b = (F.col(name).cast("double") for name in sorted((first, second)))
        pearson_r = F.try_divide(
            F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b))
        )
        coefficient = F.when(
            has_variance(a, b) & has_variance(b, a),
            F.lit(1.0) if first == second else pearson_r,
        )
        fields = {
            "column_a": F.lit(first),
            "column_b": F.lit(second),
            "pair_count": F.regr_count(a, b),
        }
        return F.struct(*alias_columns(fields | {"correlation": coefficient}))

    pair_stats = F.array(
        *[build_pair_stats(*pair) for pair in product(columns, repeat=2)]
    )
    return limit_partitions(df).agg(pair_stats.alias("lines")).select(F.inline("lines"))


def moments_by_subset(
    df: DataFrame, subsets: Mapping[str, Column], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's null count, mean and sample standard deviation per named subset.

    Subsets may overlap or be empty.
    """
    subset_stats = []
    for (dataset, predicate), name in product(subsets.items(), columns):
        value = F.when(predicate, F.col(name))
        subset_stats.append(
            F.struct(
                F.lit(dataset).alias("dataset"),
                F.lit(name).alias("feature"),
                F.count_if(predicate).alias("row_count"),
                (F.count_if(predicate) - F.count(value)).alias("null_count"),
                F.avg(value).alias("mean"),
                F.stddev_samp(value).alias("std_dev"),
            )
        )
    return df.agg(F.array(*subset_stats).alias("lines")).select(F.inline("lines"))
