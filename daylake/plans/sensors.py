"""Sensor health and inventory reports over stored bronze readings.

All reports read the stored text layout of bronze and aggregate with partial (map-side)
aggregation on fine keys, so no sensor, however busy, lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.functions.periods import as_utc, seconds_between
from daylake.functions.values import finite_number_from_text, trim_ws, value_class
from daylake.operators.sequence import time_segment, with_previous
from daylake.session import use_utc
from daylake.sources.tables import read_points

def value_quality_profile_of(points: DataFrame) -> DataFrame:
    """How each (class, measurement) group's values parse: counts per value class."""
    k = value_class("value")
    return points.groupBy("device_class_str", "measurement").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(k == "numeric").alias("numeric"),
        F.count_if(k == "special").alias("special"),
        F.count_if(k == "sentinel").alias("sentinel"),
        F.count_if(k == "empty").alias("empty"),
        F.count_if(k == "null").alias("null_values"),
        F.count_if(k == "other").alias("other"),
    )


def value_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """How stored reading values parse, per device class and measurement."""
    return value_quality_profile_of(read_points(spark, root))


def sensor_gaps_of(points: DataFrame, min_gap_seconds: float = 6 * 3600, segment_seconds: int | None = None) -> DataFrame:
    """Outages: consecutive distinct reading instants of a sensor more than ``min_gap`` apart."""
    instants = points.where(F.col("entity_id").isNotNull()).select("entity_id", "timestamp").distinct()
    seg = time_segment("timestamp", segment_seconds) if segment_seconds else None
    seq = with_previous(instants, ["entity_id"], ["timestamp"], ["timestamp"], seg)
    gap = seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    return seq.where(gap > min_gap_seconds).select(
        "entity_id",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def sensor_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods of more than six hours without any reading, per sensor."""
    use_utc(spark)
    return sensor_gaps_of(read_points(spark, root))


def stale_sensors_of(points: DataFrame, as_of: datetime | str, silent_hours: float = 24.0) -> DataFrame:
    """Sensors whose latest reading at or before ``as_of`` is older than ``silent_hours``."""
    t = as_utc(as_of)
    last = (
        points.where(F.col("entity_id").isNotNull() & (F.col("timestamp") <= F.lit(t)))
        .groupBy("entity_id")
        .agg(F.max("timestamp").alias("last_seen"))
    )
    silent = seconds_between(F.lit(t), F.col("last_seen")) / 3600.0
    return last.where(silent > silent_hours).select("entity_id", "last_seen", silent.alias("hours_silent"))


def stale_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Sensors silent for the 24 hours before 2024-04-01T00:00Z."""
    use_utc(spark)
    return stale_sensors_of(read_points(spark, root), "2024-04-01T00:00:00Z")


def latest_reading_of(points: DataFrame) -> DataFrame:
    """Most recent stored value per sensor: latest instant, then greatest text (null lowest)."""
    latest = (
        points.where(F.col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(F.max(F.struct("timestamp", "value")).alias("m"))
    )
    return latest.select("entity_id", F.col("m.timestamp").alias("timestamp"), F.col("m.value").alias("value"))


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """The most recent stored value of every sensor."""
    return latest_reading_of(read_points(spark, root))


def point_repeats_of(points: DataFrame) -> DataFrame:
    """Sensor instants stored more than once: all rows, distinct rows and distinct values."""
    cols = points.columns
    per_row = points.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("entity_id", "timestamp")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values"),
        )
        .where(F.col("rows") > 1)
    )


def point_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Sensor instants stored more than once, exact copies told from conflicting values."""
    return point_repeats_of(read_points(spark, root))


def unavailable_share_daily_of(points: DataFrame) -> DataFrame:
    """Share of rows per sensor and day whose value is not a finite number."""
    bad = finite_number_from_text("value").isNull()
    return (
        points.where(F.col("entity_id").isNotNull())
        .groupBy("entity_id", "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("unusable"))
        .withColumn("share", F.col("unusable") / F.col("rows"))
    )


def unavailable_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of unusable readings per sensor and day."""
    return unavailable_share_daily_of(read_points(spark, root))


def entity_directory_of(points: DataFrame) -> DataFrame:
    """A sensor dimension: usual class, current display name, first and last seen, volume."""
    ids = points.where(F.col("entity_id").isNotNull())
    name = trim_ws("friendly_name_str")
    named = F.when(name != "", F.struct((-F.unix_micros("timestamp")).alias("t"), name.alias("n")))
    base = ids.groupBy("entity_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
        F.min(named).alias("latest_name"),
    )
    cls = F.lower(trim_ws("device_class_str"))
    classes = (
        ids.where(F.col("device_class_str").isNotNull())
        .groupBy("entity_id", cls.alias("cls"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("entity_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("cls"))).alias("top"))
    )
    return base.join(classes, "entity_id", "left").select(
        "entity_id",
        F.col("top.cls").alias("device_class"),
        F.col("latest_name.n").alias("friendly_name"),
        "first_seen",
        "last_seen",
        "rows",
    )


def entity_directory(spark: SparkSession, root: str) -> DataFrame:
    """A sensor dimension built from stored readings."""
    return entity_directory_of(read_points(spark, root))


def approx_distinct_entities_daily_of(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct sensors per day (HyperLogLog++, ~1% error)."""
    return points.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("entity_id", rsd).cast("double").alias("entities"),
    )


def approx_distinct_entities_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows and an estimate of distinct sensors per day."""
    return approx_distinct_entities_daily_of(read_points(spark, root))


def top_entities_daily_of(points: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sensors with most stored rows per day; ties by sensor id."""
    counts = (
        points.where(F.col("entity_id").isNotNull())
        .groupBy("date", "entity_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("date").orderBy(F.desc("rows"), F.asc("entity_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "entity_id", "rows")


def top_entities_daily(spark: SparkSession, root: str) -> DataFrame:
    """The five sensors with most stored rows per day."""
    return top_entities_daily_of(read_points(spark, root))


def reading_sample_of(points: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """An independent Bernoulli sample of usable electrical readings (repeats included).

    Every candidate row is kept with probability ``fraction`` by a per-row draw; the seed makes
    the sample repeatable for the same input files. Rows come out unchanged.
    """
    from daylake.operators.readings import ELECTRICAL_CLASSES

    cand = points.where(F.col("device_class_str").isin(*ELECTRICAL_CLASSES) & finite_number_from_text("value").isNotNull())
    return cand.where(F.rand(seed) < fraction).select(*points.columns)


def reading_sample_by_class(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable one-percent sample of usable electrical readings."""
    return reading_sample_of(read_points(spark, root))


def sensor_daily_coverage_of(points: DataFrame) -> DataFrame:
    """How much of each UTC day a sensor covered: hours with any row and with a usable value.

    Rows are first reduced to one per (sensor, day, hour) with partial aggregation, so the
    per-day step sees at most 24 rows per sensor.
    """
    usable = finite_number_from_text("value").isNotNull()
    hourly = (
        points.where(F.col("entity_id").isNotNull())
        .groupBy("entity_id", "date", F.hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.max(usable).alias("usable"))
    )
    return hourly.groupBy("entity_id", "date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).cast("int").alias("hours_with_rows"),
        F.count_if("usable").cast("int").alias("hours_with_values"),
        (F.count_if("usable") / 24.0).alias("coverage"),
    )


def sensor_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Hours of each day a sensor covered with rows and with usable values."""
    use_utc(spark)
    return sensor_daily_coverage_of(read_points(spark, root))
