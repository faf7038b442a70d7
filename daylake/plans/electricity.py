"""Electricity silver: a period's electrical readings from stored bronze, as numbers.

Stored bronze holds ``value`` as text in newer files and as DOUBLE in older ones. The silver
job reads both layouts without losing a file, keeps the period's voltage, power, energy and
current rows, converts values to doubles and replaces the silver days it produced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.periods import resolve_period
from daylake.operators.readings import ELECTRICAL_CLASSES, between_dates, keep_classes, within_lookback
from daylake.operators.sink import replace_partitions
from daylake.session import run_dir, use_utc
from daylake.sources.lake import read_drifted
from daylake.sources.tables import POINT_COLUMNS, SILVER_SCHEMA, read_points, table_path
from daylake.sources.stored import read_stored


@dataclass
class SilverLoad:
    start: date
    end: date
    rows: int
    skipped_files: list[str]


def electricity_silver(bronze: DataFrame, start: date, end: date, classes: Sequence[str] = ELECTRICAL_CLASSES) -> DataFrame:
    """The period's rows of the given classes, in silver column order (pure transformation)."""
    df = keep_classes(between_dates(bronze, start, end), classes)
    return df.select(*SILVER_SCHEMA.fieldNames())


def load_electricity_silver(
    spark: SparkSession,
    bronze_roots: Sequence[str],
    silver_path: str,
    start: str | date | None = None,
    end: str | date | None = None,
    today: date | None = None,
    classes: Sequence[str] = ELECTRICAL_CLASSES,
    skip_corrupt: bool = False,
    strict: bool = False,
    footer_index: str | None = None,
) -> SilverLoad:
    """Read bronze across value layouts and replace the silver days of the period.

    The period is ``start``..``end`` when both are given, else the full Monday-to-Sunday week
    before ``today``. Unreadable bronze files fail the job unless ``skip_corrupt`` is set.
    With ``strict`` a non-numeric text value fails the job instead of becoming null. The data
    is scanned once: rows written are counted during the write, and a period without rows
    writes no partition. A regular load over a large store can name a folder as ``footer_index``,
    so that each run opens the footers of new files only.
    """
    use_utc(spark)
    s, e = resolve_period(start, end, today)
    bronze = read_drifted(spark, bronze_roots, SILVER_SCHEMA, skip_corrupt=skip_corrupt, strict=strict, days=(s, e), index=footer_index)
    silver = electricity_silver(bronze.frame, s, e, classes)
    rows = replace_partitions(silver, silver_path, "date")
    return SilverLoad(s, e, rows, bronze.skipped)


def electricity_last_week(spark: SparkSession, root: str) -> DataFrame:
    """Silver for the week before 2024-01-17 (8 to 14 January), read back from the store."""
    out = run_dir(spark, "electricity_last_week")
    load_electricity_silver(spark, [table_path(root, "bronze_points")], out, today=date(2024, 1, 17))
    return read_stored(spark, out, SILVER_SCHEMA)


def electricity_silver_load(spark: SparkSession, root: str) -> DataFrame:
    """Silver for 2023-12-01 to 2024-03-31 over text and double bronze files, read back."""
    out = run_dir(spark, "electricity_silver")
    roots = [table_path(root, "bronze_points"), table_path(root, "legacy_points")]
    load_electricity_silver(spark, roots, out, start="2023-12-01", end="2024-03-31")
    return read_stored(spark, out, SILVER_SCHEMA)


def drifted_read(spark: SparkSession, root: str) -> DataFrame:
    """Both bronze layouts as one table with a double ``value``; no file or row lost."""
    use_utc(spark)
    roots = [table_path(root, "bronze_points"), table_path(root, "legacy_points")]
    return read_drifted(spark, roots, SILVER_SCHEMA).frame


def partition_inventory_of(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Rows per day and per stored value layout of a bronze dataset."""
    use_utc(spark)
    read = read_drifted(spark, roots, SILVER_SCHEMA, layout_column="layout").frame
    return read.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("layout") == "text").alias("text_rows"),
        F.count_if(F.col("layout") == "double").alias("double_rows"),
    )


def partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows per day of stored bronze, split by stored value layout."""
    roots = [table_path(root, "bronze_points"), table_path(root, "legacy_points")]
    return partition_inventory_of(spark, roots)


def lookback_rows(points: DataFrame, lookback: str, now: datetime | str) -> DataFrame:
    """Readings newer than ``lookback`` before ``now``, in stored column order."""
    return within_lookback(points, lookback, now).select(*POINT_COLUMNS)


def lookback_window(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings newer than five hours before 2024-03-31T12:00Z."""
    use_utc(spark)
    return lookback_rows(read_points(spark, root), "5h", "2024-03-31T12:00:00Z")
