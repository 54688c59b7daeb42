"""Cyclic (sine/cosine) encoding of periodic features, so that 23:00 and 01:00 are equally close to midnight."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from comeback.functions.time import calendar_parts

TRIG_FUNCTIONS = {"sin": math.sin, "cos": math.cos}
DECIMALS = 6

# Period of each feature. Months are treated as 30 days, so day 31 has the same encoding as day 1.
PERIODS = {"hour": 24, "day_of_month": 30, "day_of_week": 7, "month": 12}

CYCLIC_COLUMNS = tuple(
    f"{part}_{func_name}" for part in PERIODS for func_name in TRIG_FUNCTIONS
)


def cyclic_encoding(step: Column, period: int, wave: str) -> Column:
    """Return the sine or cosine of `2 * pi * step / period` for an integer step.

    There are only `period` possible results, so a lookup table avoids computing and rounding them for every row.
    """
    if wave not in TRIG_FUNCTIONS:
        raise ValueError(f"wave must be one of {sorted(TRIG_FUNCTIONS)}, not {wave!r}")
    values = [TRIG_FUNCTIONS[wave](2 * math.pi * i / period) for i in range(period)]
    lookup = F.expr(
        f"array({', '.join(f'{value:z.{DECIMALS}f}D' for value in values)})"
    )
    return F.get(lookup, F.pmod(step, F.lit(period)).cast("int"))


def cyclic_features(date: Column, hour: Column) -> dict[str, Column]:
    """Return sine and cosine encodings of the zero-based hour, day of month, day of week and month."""
    parts = calendar_parts(date)
    steps = {
        "hour": hour,
        "day_of_month": parts["day_of_month"] - 1,
        "day_of_week": parts["day_of_week"],
        "month": parts["month"] - 1,
    }
    return {
        f"{part}_{func_name}": cyclic_encoding(steps[part], period, func_name)
        for part, period in PERIODS.items()
        for func_name in TRIG_FUNCTIONS
    }
