"""Tests for time arithmetic and cyclic encoding."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from comeback.functions.cyclic import cyclic_encoding, cyclic_features
from comeback.functions.time import (
    add_hours,
    calendar_parts,
    horizon_end,
    hour_start,
    hours_between,
    to_hour_number,
)

pytestmark = pytest.mark.usefixtures("berlin")


def timestamp_literal(text):
    return F.lit(text).cast("timestamp_ntz")


def values(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_time_arithmetic_ignores_session_timezone_dst_gap(spark):
    dst_gap_timestamp = timestamp_literal("2016-03-27 02:30:00")
    assert values(
        spark,
        hours_between(timestamp_literal("2016-03-27 01:30:00"), dst_gap_timestamp),
        hour_start(dst_gap_timestamp),
        add_hours(timestamp_literal("2016-03-27 01:00:00"), F.lit(1)),
    ) == [1, datetime(2016, 3, 27, 2), datetime(2016, 3, 27, 2)]


def test_add_hours_handles_fractional_negative_and_overflowing_values(spark):
    shifted = [
        add_hours(timestamp_literal("2017-01-01 00:00:00"), F.lit(hours))
        for hours in (-1.5, 1 / 7, 1e300)
    ]
    assert values(spark, *shifted) == [
        datetime(2016, 12, 31, 22, 30),
        datetime(2017, 1, 1, 0, 8, 34, 285714),
        None,
    ]


@pytest.mark.parametrize(
    ("latest", "end"),
    [
        ("2017-02-27 11:00:00", date(2017, 8, 26)),
        ("2017-02-27 23:00:00", date(2017, 8, 27)),
        ("2017-02-27 12:00:00", date(2017, 8, 26)),
        ("2017-02-26 12:00:00", date(2017, 8, 26)),
    ],
)
def test_horizon_end_rounds_to_nearest_midnight(spark, latest, end):
    assert values(spark, horizon_end(to_hour_number(timestamp_literal(latest)))) == [
        end
    ]


def test_sunday_is_weekday_six(spark):
    assert values(spark, *calendar_parts(F.lit(date(2016, 9, 4))).values()) == [
        4,
        6,
        9,
        2016,
    ]


@pytest.mark.parametrize("wave", [math.sin, math.cos])
def test_cyclic_encoding_matches_sin_and_cos(spark, wave):
    encoded_df = spark.range(-3, 30).select(
        "id", cyclic_encoding(F.col("id"), 24, wave.__name__)
    )
    assert dict(encoded_df.collect()) == {
        step: round(wave(2 * math.pi * step / 24), 6) for step in range(-3, 30)
    }


def test_day_31_is_encoded_like_day_1(spark):
    first_day, last_day = (
        cyclic_features(F.lit(date(2016, 1, day)), F.lit(0)) for day in (1, 31)
    )
    names = ("day_of_month_sin", "day_of_month_cos")
    assert (
        values(spark, *map(first_day.get, names))
        == values(spark, *map(last_day.get, names))
        == [0.0, 1.0]
    )


def test_unsupported_trig_function_raises_value_error():
    with pytest.raises(ValueError, match="tan"):
        cyclic_encoding(F.lit(1), 24, "tan")
