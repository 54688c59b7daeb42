"""Deterministic, exactly sized train/validation splits and cross-validation folds.

To avoid a global sort, each method finds the few rows at the split boundaries and compares every row with them.
The input is scanned several times, so it should be materialized, and its order_id must be unique.
"""

import math
import operator
from bisect import bisect_left
from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from comeback.functions.columns import flag
from comeback.functions.time import is_after_hour, to_hour_number
from comeback.operators.ordered import OrderedGroups
from comeback.rules import SEED, VALIDATION_SHARE

CHRONOLOGICAL = "chronological"
RANDOM = "normal"
SPLIT_METHODS = (CHRONOLOGICAL, RANDOM)

# Rows are first counted per span, a range bucket formed by dropping this many low bits of the sort key.
# A span covers 128 hours, or 1/1,024 of the hash space.
HOUR_SPAN_BITS = 7
LOT_SPAN_BITS = 54
NULL_SPAN = -(2**62)

# Maps the row count of each stratum to the positions in that stratum after which a new split begins.
SplitBoundariesFn = Callable[[Mapping[int, int]], Mapping[int, list[int]]]


def split_rows(
    rows: DataFrame,
    method: str,
    share: float = VALIDATION_SHARE,
    seed: int = SEED,
    stratify: str | None = None,
) -> DataFrame:
    """Add `is_validation` using the given split method. A chronological split ignores `seed` and `stratify`."""
    if method == CHRONOLOGICAL:
        return split_by_time(rows, share)
    if method == RANDOM:
        return split_randomly(rows, share, seed, stratify)
    raise ValueError(f"method must be one of {SPLIT_METHODS}, not {method!r}")


def split_by_time(rows: DataFrame, share: float = VALIDATION_SHARE) -> DataFrame:
    """Assign the earliest `1 - share` of the rows (rounded half to even) to training and the rest to validation."""
    train_share = 1 - _to_exact_fraction(share)
    split_index = _split_index(
        rows,
        to_hour_number(F.col("order_time")),
        HOUR_SPAN_BITS,
        None,
        lambda sizes: {
            stratum: [round(size * train_share)] for stratum, size in sizes.items()
        },
        partial(is_after_hour, F.col("order_time")),
    )
    return rows.withColumn("is_validation", split_index == 1)


def split_randomly(
    rows: DataFrame,
    share: float = VALIDATION_SHARE,
    seed: int = SEED,
    stratify: str | None = None,
) -> DataFrame:
    """Assign a random `share` of the rows (rounded up) to validation, preserving class proportions in `stratify`."""
    validation_share = _to_exact_fraction(share)
    split_index = _split_index(
        rows,
        _random_sort_key(seed),
        LOT_SPAN_BITS,
        stratify,
        lambda sizes: _allocate_validation_quotas(sizes, validation_share),
    )
    return rows.withColumn("is_validation", split_index == 0)


def with_folds(
    rows: DataFrame, folds: int, stratify: str, seed: int = SEED
) -> DataFrame:
    """Add a random zero-based `fold`. Within each class of `stratify`, fold sizes differ by at most one row."""
    fold_index = _split_index(
        rows,
        _random_sort_key(seed),
        LOT_SPAN_BITS,
        stratify,
        lambda sizes: {
            stratum: [size * fold // folds for fold in range(1, folds)]
            for stratum, size in sizes.items()
        },
    )
    return rows.withColumn("fold", fold_index)


def is_sampled(
    rows: DataFrame, stratify: str, quotas: Mapping[int, int], seed: int = SEED
) -> Column:
    """Return a predicate that selects exactly `quotas[value]` random rows for each value of `stratify`."""
    split_index = _split_index(
        rows,
        _random_sort_key(seed),
        LOT_SPAN_BITS,
        stratify,
        lambda sizes: {value: [quotas[value]] for value in sizes},
    )
    return split_index == 0


def _to_exact_fraction(share: float) -> Fraction:
    """Convert `share` to a Fraction without floating-point error, so that 0.07 of 100 rows is exactly 7."""
    if not 0 < share < 1:
        raise ValueError(
            f"the validation share must lie strictly between 0 and 1, not {share}"
        )
    return Fraction(str(share))


def _random_sort_key(seed: int) -> Column:
    """Return a seeded hash of `order_id`, which is stable across repartitioning and task retries."""
    return F.xxhash64(F.lit(str(seed)), "order_id")


def _allocate_validation_quotas(
    sizes: Mapping[int, int], share: Fraction
) -> dict[int, list[int]]:
    """Allocate validation rows across strata using the largest remainder method."""
    total = sum(sizes.values())
    validation_size = math.ceil(total * share)
    quotas = {
        stratum: validation_size * size // total for stratum, size in sizes.items()
    }
    by_remainder = sorted(
        sizes,
        key=lambda stratum: (-(validation_size * sizes[stratum] % total), stratum),
    )
    rounded_up = by_remainder[: validation_size - sum(quotas.values())]
    return {
        stratum: [quota + (stratum in rounded_up)] for stratum, quota in quotas.items()
    }


def _split_index(
    rows: DataFrame,
    sort_key: Column,
    span_bits: int,
    stratify: str | None,
    get_boundaries: SplitBoundariesFn,
    is_above: Callable[[int], Column] | None = None,
) -> Column:
    """Return an expression for each row's zero-based split index when its stratum is ordered by `sort_key`.

    `is_above` is an optional, cheaper predicate for whether the integer `sort_key` exceeds a constant.
    """
    is_above = is_above or partial(operator.gt, sort_key)
    # Use a non-literal expression for a single stratum: a constant join key would cause nested loop joins.
    stratum = F.col(stratify) if stratify else flag(F.col("order_id").isNull())
    keys = rows.select(stratum.alias("stratum"), sort_key.alias("major"), "order_id")
    keys = keys.withColumn(
        "span", F.coalesce(F.shiftright("major", span_bits), F.lit(NULL_SPAN))
    )
    spans = {}
    for value, span, count in keys.groupBy("stratum", "span").count().collect():
        spans.setdefault(value, {})[span] = count
    boundaries = get_boundaries(
        {value: sum(counts.values()) for value, counts in spans.items()}
    )
    if not boundaries:
        return F.lit(0)
    boundary_rows = _get_rows_at_positions(keys, spans, boundaries)

    def is_after(value: int, position: int) -> Column:
        if position == 0:
            return stratum == value
        boundary_row = boundary_rows[value, position]
        if boundary_row.major is None:
            return F.lit(False)
        is_after_on_tie = is_above(boundary_row.major - 1) & (
            F.col("order_id") > boundary_row.order_id
        )
        return (stratum == value) & (is_above(boundary_row.major) | is_after_on_tie)

    return sum(
        flag(is_after(value, position))
        for value, positions in boundaries.items()
        for position in positions
    )


def _get_rows_at_positions(
    keys: DataFrame,
    spans: Mapping[int, Mapping[int, int]],
    positions: Mapping[int, list[int]],
) -> dict[tuple[int, int], Row]:
    """Collect the rows at each stratum's nonzero `positions`, ranking only the `spans` that contain them."""
    locations = {}
    for value, counts in spans.items():
        sorted_spans = sorted(counts)
        offsets = list(accumulate(map(counts.get, sorted_spans), initial=0))
        for position in filter(None, positions[value]):
            index = bisect_left(offsets, position) - 1
            locations[value, position] = (
                value,
                sorted_spans[index],
                position - offsets[index],
            )
    if not locations:
        return {}

    lookups = [
        ((F.col("stratum") == value) & (F.col("span") == span), rank)
        for value, span, rank in locations.values()
    ]
    candidates = keys.filter(
        reduce(operator.or_, [is_in_span for is_in_span, _ in lookups])
    )
    ranks = F.array(*[F.when(is_in_span, rank) for is_in_span, rank in lookups])
    groups = OrderedGroups(
        candidates, ["stratum", "span"], [F.col("major"), F.col("order_id")]
    )
    matches = {
        (row.stratum, row.span, row.position): row
        for row in groups.rows_at(candidates, ranks).collect()
    }
    return {position: matches[location] for position, location in locations.items()}
