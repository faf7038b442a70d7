"""Filters and projections over stored sensor readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.functions.periods import as_utc, parse_lookback
from daylake.functions.values import finite_number_from_text, number_from_text, strict_number_from_text

# Device classes the electricity layer keeps; matched exactly (case and spaces matter).
ELECTRICAL_CLASSES = ("voltage", "power", "energy", "current")


def keep_classes(df: DataFrame, classes: Sequence[str] = ELECTRICAL_CLASSES, col: str = "device_class_str") -> DataFrame:
    """Rows whose class is exactly one of ``classes``; null classes are dropped."""
    return df.where(F.col(col).isin(*classes))


def between_dates(df: DataFrame, start: date, end: date, col: str = "date") -> DataFrame:
    """Rows whose day lies in ``[start, end]``; a reversed range keeps nothing.

    Filtering the bare partition column lets Spark prune partitions and push the range
    into the Parquet scan.
    """
    return df.where((F.col(col) >= F.lit(start)) & (F.col(col) <= F.lit(end)))


def within_lookback(df: DataFrame, lookback: str, now: datetime | str, col: str = "timestamp") -> DataFrame:
    """Rows strictly newer than ``now - lookback``; there is no upper bound.

    The lookback text is validated before any row is read.
    """
    start = as_utc(now) - parse_lookback(lookback)
    return df.where(F.col(col) > F.lit(start))


def numeric_value(df: DataFrame, strict: bool = False, col: str = "value") -> DataFrame:
    """Text readings as doubles (NaN and Infinity kept, other text null); strict fails instead."""
    conv = strict_number_from_text(col) if strict else number_from_text(col)
    return df.withColumn(col, conv)


def sensor_readings(
    points: DataFrame,
    classes: Sequence[str] | None = ELECTRICAL_CLASSES,
    dedupe: bool = True,
) -> DataFrame:
    """Usable numeric readings of identified sensors.

    Keeps rows with an entity, a class in ``classes`` (exact match; ``None`` keeps all) and a
    value that is a finite decimal or exponent number. Readings equal in entity, class,
    instant and value count once. The result has ``entity_id``, ``device_class_str``,
    ``timestamp``, ``value`` (double) and ``date`` (UTC day of the timestamp).

    The de-duplication shuffles on the full reading key, which spreads even a sensor holding a
    large share of all rows over many tasks, and it is combined map-side first.
    """
    df = points.where(F.col("entity_id").isNotNull())
    if classes is not None:
        df = keep_classes(df, classes)
    df = df.select(
        "entity_id",
        "device_class_str",
        "timestamp",
        finite_number_from_text("value").alias("value"),
    ).where(F.col("value").isNotNull())
    if dedupe:
        df = df.dropDuplicates(["entity_id", "device_class_str", "timestamp", "value"])
    return df.withColumn("date", F.to_date("timestamp"))
