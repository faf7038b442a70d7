"""Value coercion and time-window helpers on small hand-built inputs."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from daylake.functions.periods import parse_lookback, previous_week, resolve_period
from daylake.functions.values import finite_number_from_text, number_from_text, value_class


def test_number_from_text(spark):
    cases = [
        ("1.5", 1.5), (" 226.4 ", 226.4), ("-3e2", -300.0), ("+7", 7.0), ("1,5", None), ("", None),
        ("unavailable", None), (None, None), ("NaN", "nan"), ("-Infinity", -math.inf),
        ("infinity", math.inf), ("1.5d", None), ("0x1p3", None), ("1_000", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(number_from_text("v")).collect()]
    for (text, want), g in zip(cases, got):
        if want == "nan":
            assert g is not None and math.isnan(g), text
        else:
            assert g == want, text


def test_finite_and_classes(spark):
    vals = ["12", " 3.5", "NaN", "Infinity", "unknown", "unavailable", "  ", "", None, "5,2", "1e999"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = df.select(finite_number_from_text("v").alias("f"), value_class("v").alias("k")).collect()
    assert [r.f for r in rows] == [12.0, 3.5, None, None, None, None, None, None, None, None, None]
    assert [r.k for r in rows] == [
        "numeric", "numeric", "special", "special", "sentinel", "sentinel", "empty", "empty", "null", "other",
        "numeric",
    ]


@pytest.mark.parametrize("bad", ["5", "1.5h", "-1h", "1h30m", "", " 5h", "5H"])
def test_bad_lookbacks_raise(bad):
    with pytest.raises(ValueError):
        parse_lookback(bad)


def test_lookbacks():
    assert parse_lookback("5h") == timedelta(hours=5)
    assert parse_lookback("90m") == timedelta(minutes=90)
    assert parse_lookback("250ms") == timedelta(milliseconds=250)
    assert parse_lookback("2w") == timedelta(days=14)


def test_default_week():
    assert previous_week(date(2024, 1, 14)) == (date(2024, 1, 1), date(2024, 1, 7))
    assert previous_week(date(2024, 1, 15)) == (date(2024, 1, 8), date(2024, 1, 14))
    assert resolve_period("2024-01-02", None, date(2024, 1, 17)) == (date(2024, 1, 8), date(2024, 1, 14))
    assert resolve_period("2024-02-01", "2024-01-01") == (date(2024, 2, 1), date(2024, 1, 1))


def test_week_start_is_monday(spark):
    from daylake.functions.periods import week_start

    df = spark.createDataFrame([(date(2024, 1, 14),), (date(2024, 1, 15),)], "d date")
    assert [r[0] for r in df.select(week_start(F.col("d"))).collect()] == [date(2024, 1, 8), date(2024, 1, 15)]
