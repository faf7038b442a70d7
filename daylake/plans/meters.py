"""Electrical measures per sensor: daily summaries, energy counters, power resampling.

Readings are usable numeric rows of one or more electrical classes, de-duplicated on
(sensor, class, instant, value). Ordered calculations (counter increases, power integrals)
use the segmented previous-row operator so a hot sensor is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.functions.periods import floor_time, seconds_between, week_start
from daylake.operators.readings import ELECTRICAL_CLASSES, sensor_readings
from daylake.operators.sequence import time_segment, with_previous
from daylake.session import use_utc
from daylake.sources.tables import read_points

# The nominal 230 V supply and its +/-10% tolerance band.
VOLTAGE_LOW, VOLTAGE_HIGH = 207.0, 253.0


def electricity_daily_summary_of(points: DataFrame) -> DataFrame:
    """Count, minimum, maximum and mean of electrical readings per sensor, class and day."""
    r = sensor_readings(points, ELECTRICAL_CLASSES)
    return r.groupBy("entity_id", "device_class_str", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )


def electricity_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary of each electrical sensor's numeric readings."""
    use_utc(spark)
    return electricity_daily_summary_of(read_points(spark, root))


def counter_steps(points: DataFrame, segment_seconds: int | None = None) -> DataFrame:
    """Energy counter readings, each with the previous reading of the same meter.

    Each meter's series is cut into segments sized from its own reading rate, unless a fixed
    ``segment_seconds`` is given.
    """
    r = sensor_readings(points, ["energy"]).drop("device_class_str")
    seg = time_segment("timestamp", segment_seconds) if segment_seconds else None
    return with_previous(r, ["entity_id"], ["timestamp", "value"], ["timestamp", "value"], seg)


def energy_daily_consumption_of(points: DataFrame) -> DataFrame:
    """Daily use per meter: increases of the cumulative counter, a drop counting as a reset."""
    s = counter_steps(points)
    reset = F.col("value") < F.col("prev_value")
    increase = F.when(F.col("prev_value").isNull(), None).when(reset, F.col("value")).otherwise(
        F.col("value") - F.col("prev_value")
    )
    return s.groupBy("entity_id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum(increase), F.lit(0.0)).alias("consumption"),
        F.count_if(reset).alias("resets"),
    )


def energy_daily_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy used per meter from its cumulative counter."""
    use_utc(spark)
    return energy_daily_consumption_of(read_points(spark, root))


def weekly_energy_report_of(points: DataFrame) -> DataFrame:
    """Monday-to-Sunday energy use per meter, summed from its daily use."""
    daily = energy_daily_consumption_of(points)
    return daily.groupBy("entity_id", week_start(F.col("date")).alias("week_start")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("readings").alias("readings"),
        F.sum("consumption").alias("consumption"),
        F.sum("resets").alias("resets"),
    )


def weekly_energy_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly energy use per meter."""
    use_utc(spark)
    return weekly_energy_report_of(read_points(spark, root))


def site_energy_daily_of(points: DataFrame) -> DataFrame:
    """Energy use per site and day, and the site's share of the day's total.

    A meter belongs to the site that its rows name most often (the smallest name on ties); meters
    that never name one are summed under a null site.
    """
    named = points.where(F.col("tag_site").isNotNull() & F.col("entity_id").isNotNull())
    counts = named.groupBy("entity_id", "tag_site").agg(F.count(F.lit(1)).alias("n"))
    sites = counts.groupBy("entity_id").agg(F.min(F.struct(-F.col("n"), "tag_site"))["tag_site"].alias("site"))
    daily = energy_daily_consumption_of(points).join(sites, "entity_id", "left")
    per_site = daily.groupBy("site", "date").agg(F.count(F.lit(1)).alias("meters"), F.sum("consumption").alias("consumption"))
    total = F.sum("consumption").over(Window.partitionBy("date"))
    return per_site.withColumn("share", F.when(total != 0, F.col("consumption") / total))


def site_energy_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy use per site, from its meters' counters."""
    use_utc(spark)
    return site_energy_daily_of(read_points(spark, root))


def counter_resets_of(points: DataFrame) -> DataFrame:
    """Every reading of a cumulative counter below the reading before it."""
    s = counter_steps(points)
    return s.where(F.col("value") < F.col("prev_value")).select(
        "entity_id",
        "timestamp",
        "value",
        F.col("prev_value").alias("previous_value"),
        (F.col("prev_value") - F.col("value")).alias("fall"),
    )


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Drops of cumulative energy counters (restarts or replaced meters)."""
    use_utc(spark)
    return counter_resets_of(read_points(spark, root))


def power_windows(points: DataFrame, minutes: int = 15) -> DataFrame:
    """Power readings averaged over fixed windows aligned to UTC midnight."""
    r = sensor_readings(points, ["power"])
    ws = floor_time(F.col("timestamp"), minutes * 60)
    return r.groupBy("entity_id", ws.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def power_15min_average(spark: SparkSession, root: str) -> DataFrame:
    """15-minute power averages per sensor."""
    use_utc(spark)
    return power_windows(read_points(spark, root), 15)


def peak_power_daily_of(points: DataFrame) -> DataFrame:
    """Per sensor and day, the 15-minute window with the highest mean power (earliest on ties)."""
    w = power_windows(points, 15)
    return (
        w.groupBy("entity_id", F.to_date("window_start").alias("date"))
        .agg(
            F.min(F.struct((-F.col("avg_value")).alias("neg"), F.col("window_start"))).alias("peak"),
            F.count(F.lit(1)).cast("int").alias("windows"),
        )
        .select(
            "entity_id",
            "date",
            F.col("peak.window_start").alias("peak_window_start"),
            (-F.col("peak.neg")).alias("peak_avg"),
            "windows",
        )
    )


def peak_power_daily(spark: SparkSession, root: str) -> DataFrame:
    """The 15-minute window of highest mean power per sensor and day."""
    use_utc(spark)
    return peak_power_daily_of(read_points(spark, root))


def hourly_load_profile_of(points: DataFrame) -> DataFrame:
    """Mean power per UTC hour of day across all days, with how many days contributed."""
    r = sensor_readings(points, ["power"]).withColumn("hour", F.hour("timestamp"))
    per_day = r.groupBy("entity_id", "hour", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("s")
    )
    return per_day.groupBy("entity_id", "hour").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).cast("int").alias("days"),
        (F.sum("s") / F.sum("n")).alias("avg_value"),
    ).select("entity_id", F.col("hour").cast("int").alias("hour"), "readings", "days", "avg_value")


def hourly_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean power per UTC hour of day per sensor."""
    use_utc(spark)
    return hourly_load_profile_of(read_points(spark, root))


def voltage_excursions_of(points: DataFrame, low: float = VOLTAGE_LOW, high: float = VOLTAGE_HIGH) -> DataFrame:
    """Readings outside the ``low``..``high`` band per sensor and day, with the day's extremes."""
    r = sensor_readings(points, ["voltage"])
    return r.groupBy("entity_id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("value") < low).alias("below"),
        F.count_if(F.col("value") > high).alias("above"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def voltage_excursions(spark: SparkSession, root: str) -> DataFrame:
    """Voltage readings outside 230 V +/- 10% per sensor and day."""
    use_utc(spark)
    return voltage_excursions_of(read_points(spark, root))


def power_energy_integral_of(points: DataFrame, max_step_hours: float = 1.0) -> DataFrame:
    """Daily watt-hours per power sensor by the trapezoid rule over consecutive readings.

    A pair of consecutive readings adds only when both fall on the same UTC day and are at
    most ``max_step_hours`` apart; longer silences are not bridged.
    """
    r = sensor_readings(points, ["power"]).drop("device_class_str")
    s = with_previous(r, ["entity_id"], ["timestamp", "value"], ["timestamp", "value"])
    hours = seconds_between(F.col("timestamp"), F.col("prev_timestamp")) / 3600.0
    adds = (
        F.col("prev_timestamp").isNotNull()
        & (F.to_date("prev_timestamp") == F.col("date"))
        & (hours <= max_step_hours)
    )
    return s.groupBy("entity_id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum(F.when(adds, hours * (F.col("value") + F.col("prev_value")) / 2.0)), F.lit(0.0)).alias("energy_wh"),
        F.coalesce(F.sum(F.when(adds, hours)), F.lit(0.0)).alias("covered_hours"),
    )


def power_energy_integral(spark: SparkSession, root: str) -> DataFrame:
    """Daily watt-hours per power sensor integrated from its power readings."""
    use_utc(spark)
    return power_energy_integral_of(read_points(spark, root))


def approx_power_quantiles_of(points: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of power per sensor and day."""
    r = sensor_readings(points, ["power"])
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return r.groupBy("entity_id", "date").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "entity_id",
        "date",
        "readings",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


def approx_power_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of power per sensor and day."""
    use_utc(spark)
    return approx_power_quantiles_of(read_points(spark, root))


def sigma_clipped_mean_of(points: DataFrame, sigmas: float = 3.0, min_readings: int = 3) -> DataFrame:
    """Robust daily mean voltage per sensor by iterative sigma clipping.

    Each pass computes the mean and population deviation of the readings still kept in a
    (sensor, day) group and drops those farther than ``sigmas`` deviations. A group stops when
    a pass drops nothing or when fewer than ``min_readings`` remain. The kept set is always
    the readings inside an interval, so a pass is one aggregation of the readings joined to a
    small table of per-group intervals; groups that have stopped leave the loop. The readings
    are staged once so every pass re-reads files instead of re-running the whole lineage.
    """
    from daylake.session import stage

    spark = points.sparkSession
    r = sensor_readings(points, ["voltage"]).select("entity_id", "date", "value")
    r = stage(spark, r, "sigma_clip_readings")
    keys = ["entity_id", "date"]

    def stats(kept: DataFrame) -> DataFrame:
        return kept.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
        )

    cur = stats(r).withColumn("lo", F.lit(float("-inf"))).withColumn("hi", F.lit(float("inf")))
    cur = cur.withColumn("total", F.col("n")).withColumn("rounds", F.lit(0))
    done = None
    while True:
        stop = (F.col("n") < min_readings) | (F.col("std") == 0) | F.col("std").isNull()
        finished = cur.where(stop)
        active = cur.where(~stop)
        band_lo = F.greatest(F.col("lo"), F.col("mean") - sigmas * F.col("std"))
        band_hi = F.least(F.col("hi"), F.col("mean") + sigmas * F.col("std"))
        active = active.withColumn("nlo", band_lo).withColumn("nhi", band_hi)
        active = stage(spark, active, "sigma_clip_groups")
        inside = r.join(active.select(*keys, "nlo", "nhi"), keys).where(
            (F.col("value") >= F.col("nlo")) & (F.col("value") <= F.col("nhi"))
        )
        nxt = stats(inside)
        step = active.join(nxt.withColumnsRenamed({"n": "n2", "mean": "m2", "std": "s2"}), keys, "left")
        removed_nothing = F.coalesce(F.col("n2"), F.lit(0)) == F.col("n")
        converged = step.where(removed_nothing).select(*cur.columns)
        progressed = step.where(~removed_nothing).select(
            *keys,
            F.coalesce(F.col("n2"), F.lit(0)).alias("n"),
            F.col("m2").alias("mean"),
            F.col("s2").alias("std"),
            F.col("nlo").alias("lo"),
            F.col("nhi").alias("hi"),
            "total",
            (F.col("rounds") + 1).alias("rounds"),
        )
        closed = finished.unionByName(converged)
        done = closed if done is None else done.unionByName(closed)
        done = stage(spark, done, "sigma_clip_done")
        progressed = stage(spark, progressed, "sigma_clip_groups")
        if progressed.limit(1).count() == 0:
            break
        cur = progressed
    return done.select(
        *keys,
        F.col("n").alias("kept"),
        (F.col("total") - F.col("n")).alias("removed"),
        F.col("rounds").cast("int").alias("rounds"),
        "mean",
        "std",
    )


def sigma_clipped_voltage_mean(spark: SparkSession, root: str) -> DataFrame:
    """Sigma-clipped daily mean voltage per sensor."""
    use_utc(spark)
    return sigma_clipped_mean_of(read_points(spark, root))


def hourly_grid_of(points: DataFrame, start: str = "2024-01-01 00:00:00", end: str = "2024-04-01 00:00:00") -> DataFrame:
    """Hourly mean power per sensor on a regular grid, empty hours carried forward.

    The grid of a sensor runs from its first hour with readings to the last hour before
    ``end``; it grows with hours, not with readings, so the fill window per sensor is small.
    """
    r = sensor_readings(points, ["power"])
    r = r.where((F.col("timestamp") >= F.lit(start).cast("timestamp")) & (F.col("timestamp") < F.lit(end).cast("timestamp")))
    hourly = r.groupBy("entity_id", floor_time(F.col("timestamp"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean")
    )
    last_hour = F.lit(end).cast("timestamp") - F.expr("INTERVAL 1 HOUR")
    first = hourly.groupBy("entity_id").agg(F.min("hour_start").alias("first"))
    grid = first.select(
        "entity_id", F.explode(F.sequence("first", last_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    g = grid.join(hourly, ["entity_id", "hour_start"], "left")
    w = Window.partitionBy("entity_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.last("mean", ignorenulls=True).over(w)
    return g.select(
        "entity_id",
        "hour_start",
        F.coalesce(F.col("readings"), F.lit(0)).alias("readings"),
        F.when(F.col("readings") > 0, F.col("mean")).otherwise(filled).alias("value"),
        (F.coalesce(F.col("readings"), F.lit(0)) == 0).alias("filled"),
    )


def hourly_grid_fill(spark: SparkSession, root: str) -> DataFrame:
    """Hourly power per sensor on a regular grid, empty hours carried forward."""
    use_utc(spark)
    return hourly_grid_of(read_points(spark, root))
