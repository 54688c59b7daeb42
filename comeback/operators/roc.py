"""Binary classification metrics: ROC curves, AUC, minimum-cost thresholds, cumulative gains and calibration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.columns import explode_rows, alias_columns
from comeback.operators.frames import limit_partitions, skew_safe_join, with_bin_number
from comeback.operators.ordered import OrderedGroups, ScanSpec
from comeback.operators.sketches import PERCENTILE_ACCURACY
from comeback.session import checkpoint_result, stage_table

AUC_BINS = 256


def label_count_columns() -> list[Column]:
    """Return aggregates that count a group's positive (`ones`) and negative (`zeros`) labels."""
    return [
        F.count_if(F.col("label") == 1).alias("ones"),
        F.count_if(F.col("label") == 0).alias("zeros"),
    ]


def compute_threshold_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count labels per group and distinct score, numbering rows with `point_no` in descending `threshold` order.

    `ones` and `zeros` count the labels with exactly that score, `true_positives` and `false_positives` count those
    at or above it, and `positives` and `negatives` are the group totals.
    """
    counts = stage_table(
        predictions.groupBy(*by, F.col("score").alias("threshold")).agg(
            *label_count_columns()
        )
    )
    scan = ScanSpec(
        position="point_no",
        running={"true_positives": "ones", "false_positives": "zeros"},
        totals={"positives": "ones", "negatives": "zeros"},
    )
    return OrderedGroups(counts, by, [-F.col("threshold")]).scan(counts, scan)


def compute_roc_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group, counting ties as half. It is null unless both classes are present."""
    return (
        compute_threshold_counts(predictions, by)
        .groupBy(*by)
        .agg(
            *_class_totals(),
            _concordant_pair_fraction(
                F.col("true_positives") - F.col("ones") / 2
            ).alias("auc"),
        )
    )


def compute_roc_curve(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC curve at every threshold, starting from (0, 0), for each group that has both classes."""
    counts = compute_threshold_counts(predictions, by).filter(
        (F.col("positives") > 0) & (F.col("negatives") > 0)
    )
    return _with_start_point(counts, by).select(
        *by,
        "point_no",
        "threshold",
        (F.col("false_positives") / F.col("negatives")).alias("false_positive_rate"),
        (F.col("true_positives") / F.col("positives")).alias("true_positive_rate"),
    )


def find_min_cost_thresholds(
    predictions: DataFrame, by: Sequence[str], costs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Find the minimum-cost threshold for each group and (false positive, false negative) cost pair.

    Ties go to the highest threshold. A null threshold means that predicting 0 for every row has the lowest cost.
    """
    cost_scenarios = explode_rows(
        {"false_positive_cost": F.lit(fp_cost), "false_negative_cost": F.lit(fn_cost)}
        for fp_cost, fn_cost in costs
    )
    false_negatives = F.col("positives") - F.col("true_positives")
    cost = F.col("false_positives") * F.col(
        "false_positive_cost"
    ) + false_negatives * F.col("false_negative_cost")
    candidate = F.struct(
        cost.alias("total_cost"),
        "point_no",
        "threshold",
        "false_positives",
        false_negatives.alias("false_negatives"),
    )
    group_cols = [*by, "false_positive_cost", "false_negative_cost"]
    return (
        _with_start_point(compute_threshold_counts(predictions, by), by)
        .select("*", cost_scenarios)
        .groupBy(*group_cols)
        .agg(F.min(candidate).alias("best"))
        .select(
            *group_cols,
            "best.threshold",
            "best.false_positives",
            "best.false_negatives",
            "best.total_cost",
        )
    )


def compute_cumulative_gains(
    predictions: DataFrame, by: Sequence[str], steps: int = 10
) -> DataFrame:
    """Compute each group's cumulative share of returning customers by descending score quantile (decile by default).

    Customers tied at a step boundary count proportionally. `lift` is relative to random selection.
    """
    selected = F.col("true_positives") + F.col("false_positives")
    tied = F.col("ones") + F.col("zeros")
    total = F.col("positives") + F.col("negatives")
    step = F.col("step")
    first_step = F.floor((selected - tied) * steps / total) + 1
    last_step = F.floor(selected * steps / total)
    captured = (
        F.col("true_positives")
        - F.col("ones") * (selected - total * step / steps) / tied
    )
    return (
        compute_threshold_counts(predictions, by)
        .filter((first_step <= last_step) & (F.col("positives") > 0))
        .withColumn(
            "step", F.explode(F.sequence(first_step.cast("int"), last_step.cast("int")))
        )
        .select(
            *by,
            "step",
            (step / steps).alias("customer_share"),
            (captured / F.col("positives")).alias("found_share"),
        )
        .withColumn("lift", F.col("found_share") / F.col("customer_share"))
    )


def compute_calibration_bins(
    predictions: DataFrame, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed return rate and Brier score for each non-empty equal-width score bin."""
    bin_no = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return predictions.groupBy(*by, bin_no.alias("band_no")).agg(
        F.count("*").alias("customers"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("return_rate"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("brier_score"),
    )


def estimate_roc_auc(
    predictions: DataFrame, by: Sequence[str], bins: int = AUC_BINS
) -> DataFrame:
    """Approximate `compute_roc_auc` without sorting the scores, with guaranteed bounds at most about `1 / bins` apart.

    Bin edges are percentiles of the positive-class scores, and a score equal to an edge gets its own bin. Only pairs
    strictly between the same two edges have an unknown order, and each such interval contains few positives
    regardless of the score distribution.
    """
    score = F.col("score")
    probabilities = [step / bins for step in range(1, bins)]
    percentiles = F.percentile_approx(
        F.when(F.col("label") == 1, score), probabilities, PERCENTILE_ACCURACY
    )
    scores = stage_table(predictions)
    edges = checkpoint_result(
        limit_partitions(scores)
        .groupBy(*by)
        .agg(F.array_distinct(percentiles).alias("edges"))
    )
    binned = with_bin_number(
        skew_safe_join(scores, edges, by, row_bytes=8 * bins),
        "bin",
        score,
        F.col("edges"),
        bins,
    )
    on_edge = F.get("edges", F.col("bin") - 1).eqNullSafe(score)
    descending_window = Window.partitionBy(*by).orderBy(F.desc("bin"), "on_edge")

    ones = F.col("ones")
    positives_above = F.col("ones_so_far") - ones / 2
    max_error = F.when(F.col("on_edge"), 0).otherwise(ones / 2)
    return (
        binned.groupBy(*by, "bin", on_edge.alias("on_edge"))
        .agg(*label_count_columns())
        .withColumn("ones_so_far", F.sum(ones).over(descending_window))
        .groupBy(*by)
        .agg(
            *_class_totals(),
            _concordant_pair_fraction(positives_above).alias("auc_estimate"),
            _concordant_pair_fraction(positives_above - max_error).alias("auc_low"),
            _concordant_pair_fraction(positives_above + max_error).alias("auc_high"),
        )
    )


def _class_totals() -> list[Column]:
    return [F.sum("ones").alias("positives"), F.sum("zeros").alias("negatives")]


def _concordant_pair_fraction(positives_above: Column) -> Column:
    """Return the fraction of concordant pairs, given the number of positives ranked above each row's negatives."""
    return F.try_divide(
        F.sum(F.col("zeros") * positives_above),
        F.sum("ones").cast("double") * F.sum("zeros"),
    )


def _with_start_point(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Prepend the ROC origin to each group: point 0, with a null threshold and no predicted positives."""
    zero = F.lit(0).cast("long")
    start = {
        "point_no": zero,
        "threshold": F.lit(None).cast("double"),
        "true_positives": zero,
        "false_positives": zero,
    }
    point = F.struct(*start)
    points = F.when(
        F.col("point_no") == 1, F.array(F.struct(*alias_columns(start)), point)
    ).otherwise(F.array(point))
    return counts.select(*by, "positives", "negatives", F.inline(points))
