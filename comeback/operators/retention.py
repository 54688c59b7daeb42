"""Customer retention and survival metrics. `targets` are sequenced orders, as returned by `compute_clean_targets`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.columns import alias_columns, unpivot_columns
from comeback.functions.time import (
    calendar_parts,
    order_hour_number,
    order_time,
    to_hour_number,
)
from comeback.operators.cleaning import filter_from_start_date
from comeback.operators.ordered import ScanSpec
from comeback.operators.quantiles import quantile, rank_values
from comeback.operators.targets import (
    is_last_order,
    is_mature,
    get_latest_epoch_hour,
    returning_label,
    scan_customers,
)
from comeback.rules import HORIZON_HOURS
from comeback.schemas import CODE_COLUMNS
from comeback.session import checkpoint_result


def compute_return_rates(targets: DataFrame) -> DataFrame:
    """Compute the return rate and median time to next order per value of each code column and calendar feature."""
    date_parts = calendar_parts(F.col("order_date"))
    features = {name: F.col(name) for name in (*CODE_COLUMNS, "order_hour")}
    features |= {name: date_parts[name] for name in ("day_of_week", "month", "year")}
    group_cols = ["feature", "feature_value"]
    gap_counts = checkpoint_result(
        targets.select(
            F.col("time_to_next_order").alias("value"),
            unpivot_columns(
                {name: value.cast("long") for name, value in features.items()},
                *group_cols
            ),
        )
        .filter(F.col("feature_value").isNotNull())
        .groupBy(*group_cols, "value")
        .count()
    )
    return (
        rank_values(gap_counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("order_count"),
            (
                F.sum(F.col("count") * returning_label(F.col("value"))) / F.sum("count")
            ).alias("return_rate"),
            quantile(0.5).alias("median_next_hours"),
        )
    )


def compute_label_maturity(targets: DataFrame, latest_hour: Column) -> DataFrame:
    """Count labels per month, separating mature negatives from those censored by the end of the data."""
    label = F.col("is_returning_customer")
    mature = is_mature(latest_hour)
    return targets.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("*").alias("order_count"),
        F.count_if(label == 1).alias("positives"),
        F.count_if((label == 0) & mature).alias("settled_negatives"),
        F.count_if((label == 0) & ~mature).alias("open_negatives"),
        F.avg(F.when(mature, label)).alias("mature_return_rate"),
    )


def compute_cohort_activity(orders: DataFrame) -> DataFrame:
    """Count monthly active customers per cohort (month of first order). Months with no activity are omitted."""
    month = F.trunc("order_date", "month")
    activity = (
        orders.groupBy("customer_id")
        # collect_set is safe here: its size is bounded by the number of months in the data.
        .agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("months"))
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_later"),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.withColumn("active_share", F.col("active_customers") / cohort_size)


def compute_recovery_stats(order_log: DataFrame) -> DataFrame:
    """Measure how soon a successful order follows an attempt, grouped by failure status and prior success.

    Only attempts followed by a full horizon of data are included, so recent ones are not mistaken for churn.
    """
    orders = filter_from_start_date(order_log)
    hour = order_hour_number()
    scan_inputs = {
        "success": F.when(F.col("is_failed") == 0, hour),
        "order_time": order_time(),
    }
    scan = ScanSpec(
        previous={"previous_success": "success"}, following={"next_success": "success"}
    )
    horizons = {"same_hour_rate": 0, "one_day_rate": 24, "return_rate": HORIZON_HOURS}
    rates = {
        name: F.avg(returning_label(F.col("next_success") - hour, horizon))
        for name, horizon in horizons.items()
    }
    return (
        scan_customers(orders, scan_inputs, scan, without_copies=True)
        .filter(is_mature(get_latest_epoch_hour(orders)))
        .groupBy(
            "is_failed", F.col("previous_success").isNotNull().alias("had_success")
        )
        .agg(F.count("*").alias("attempts"), *alias_columns(rates))
    )


def wait_days(latest_hour: Column) -> Column:
    """Return the whole days until the customer's next order, or until the end of the data for their last order."""
    hours = F.coalesce(
        "time_to_next_order", latest_hour - to_hour_number(F.col("order_time"))
    )
    return F.floor(hours / 24).cast("int")


def build_life_table(targets: DataFrame, group: str, latest_hour: Column) -> DataFrame:
    """Build a life table of at-risk, reordered and censored order counts per group and duration in days.

    An order is at risk until the customer reorders or the data ends (censoring). The number of rows per group is
    bounded by the number of days in the data.
    """
    daily_counts = targets.groupBy(
        group, wait_days(latest_hour).alias("wait_days")
    ).agg(
        F.count_if(~is_last_order()).alias("reordered"),
        F.count_if(is_last_order()).alias("censored"),
    )
    at_risk = F.sum(F.col("reordered") + F.col("censored")).over(
        Window.partitionBy(group).orderBy(F.desc("wait_days"))
    )
    return daily_counts.select(
        group, "wait_days", at_risk.alias("at_risk"), "reordered", "censored"
    )


def survival_probability() -> Column:
    """Return an aggregate over `build_life_table` rows: the Kaplan-Meier probability of no reorder on those days."""
    return F.product(1 - F.col("reordered") / F.col("at_risk"))


def compute_survival_curves(targets: DataFrame, latest_hour: Column) -> DataFrame:
    """Compute Kaplan-Meier curves (probability of no reorder by each day) for first and repeat orders."""
    order_kind = F.when(F.col("time_since_last_order").isNull(), "first").otherwise(
        "repeat"
    )
    life_table = build_life_table(
        targets.withColumn("order_kind", order_kind), "order_kind", latest_hour
    )
    return life_table.withColumn(
        "survival",
        survival_probability().over(
            Window.partitionBy("order_kind").orderBy("wait_days")
        ),
    )
