"""Learned views of sensor behaviour: next-day energy forecasts, load-shape clusters, anomalies.

All three fit on Spark: per-meter regressions are SQL aggregates, clustering is Spark ML
k-means over one 24-value profile per sensor, and anomaly scores join readings to a small
per-(sensor, hour) table of learned means and deviations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.operators.readings import ELECTRICAL_CLASSES, sensor_readings
from daylake.plans.meters import energy_daily_consumption_of, hourly_load_profile_of
from daylake.session import broadcast_if_small, use_utc
from daylake.sources.tables import read_points

# Largest learned (sensor, class, hour) table joined to readings by broadcast.
NORMAL_BROADCAST_MAX_ROWS = 2_000_000


def energy_forecast_of(points: DataFrame) -> DataFrame:
    """Next-day consumption per meter from a linear trend over its daily use.

    Each meter's daily consumption is fitted with least squares
    (``regr_slope``/``regr_intercept``) against the day number; the forecast for the day after
    its last day is the trend value, floored at zero, falling back to the mean when a
    trend cannot be fitted. ``mean_kwh`` is returned as the naive baseline.
    """
    daily = energy_daily_consumption_of(points).withColumn("d", F.unix_date("date"))
    ends = daily.groupBy("entity_id").agg(F.min("d").alias("first_d"), F.max("d").alias("last_d"))
    # the first day lacks what was used before its first reading
    whole = daily.join(ends, "entity_id").where("d > first_d or first_d = last_d")
    fit = whole.groupBy("entity_id", "last_d").agg(
        F.count(F.lit(1)).cast("int").alias("days_used"),
        F.regr_slope("consumption", "d").alias("slope"),
        F.regr_intercept("consumption", "d").alias("intercept"),
        F.avg("consumption").alias("mean_kwh"),
    )
    trend = F.col("intercept") + F.col("slope") * (F.col("last_d") + 1)
    return fit.select(
        "entity_id",
        F.date_from_unix_date(F.col("last_d") + 1).alias("forecast_date"),
        F.greatest(F.coalesce(trend, F.col("mean_kwh")), F.lit(0.0)).alias("forecast_kwh"),
        "mean_kwh",
        "slope",
        "days_used",
    )


def energy_forecast_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Next-day energy forecast per meter."""
    use_utc(spark)
    return energy_forecast_of(read_points(spark, root))


def load_profile_clusters_of(points: DataFrame, k: int = 3, seed: int = 11) -> DataFrame:
    """Cluster power sensors by the shape of their mean hourly load (each profile scaled by
    its own mean, so shape rather than size decides), with Spark ML k-means."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    prof = hourly_load_profile_of(points)
    shaped = prof.groupBy("entity_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "avg_value"))).alias("m"),
        F.avg("avg_value").alias("level"),
    )
    # Hours without readings take the sensor's mean level, i.e. a flat contribution.
    vec = F.array(*[F.coalesce(F.col("m")[h], F.col("level")) / F.when(F.col("level") != 0, F.col("level")).otherwise(1.0) for h in range(24)])
    feats = shaped.select("entity_id", "level", array_to_vector(vec).alias("features"))
    n = feats.count()
    kk = max(1, min(k, n))
    model = KMeans(k=kk, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    out = model.transform(feats)
    centers = model.clusterCenters()
    peak_hours = {i: int(max(range(24), key=lambda h: c[h])) for i, c in enumerate(centers)}
    peak = F.create_map(*[x for i, h in peak_hours.items() for x in (F.lit(i), F.lit(h))])
    return out.select(
        "entity_id",
        F.col("cluster").cast("int").alias("cluster"),
        peak[F.col("cluster")].alias("cluster_peak_hour"),
        F.col("level").alias("mean_power"),
    )


def load_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Power sensors grouped by the shape of their daily load."""
    use_utc(spark)
    return load_profile_clusters_of(read_points(spark, root))


def anomaly_flags_of(points: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each electrical reading against its sensor's normal level for that hour of day.

    Normal behaviour is the mean and deviation of the sensor's readings per (class, UTC hour);
    a reading's score is its distance from that mean in deviations, and readings beyond
    ``threshold`` are flagged. The learned table has at most 24 rows per sensor and class.
    """
    r = sensor_readings(points, ELECTRICAL_CLASSES).withColumn("hour", F.hour("timestamp"))
    normal = r.groupBy("entity_id", "device_class_str", "hour").agg(
        F.avg("value").alias("expected"), F.stddev_pop("value").alias("spread"), F.count(F.lit(1)).alias("n")
    )
    # At most 24 rows per sensor and class; broadcast when that is proven small.
    normal = broadcast_if_small(points.sparkSession, normal, NORMAL_BROADCAST_MAX_ROWS, "anomaly_normals")
    j = r.join(normal, ["entity_id", "device_class_str", "hour"])
    score = F.when(F.col("spread") > 0, F.abs(F.col("value") - F.col("expected")) / F.col("spread")).otherwise(0.0)
    return j.select(
        "entity_id",
        "device_class_str",
        "timestamp",
        "value",
        "expected",
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
    )


def reading_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Electrical readings scored against their sensor's usual level for the hour."""
    use_utc(spark)
    return anomaly_flags_of(read_points(spark, root))
