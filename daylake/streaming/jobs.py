"""Structured Streaming versions of the loads: landed files in, keyed or appended tables out.

Every job reads the landing folder as a file stream, keeps its progress and operator state in
a checkpoint under the shared folder, and can stop and restart at any point without losing or
repeating input. Appending jobs use Spark's transactional file sink; keyed tables are merged
per micro-batch by rewriting only the partitions the batch touches, and a replayed batch gives
the same table because every merge keeps the greatest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daylake.functions.periods import floor_time
from daylake.operators.merge import merge_keyed
from daylake.operators.price_payloads import ERROR, FORMAT_ERROR, with_status, candle_records_of
from daylake.operators.readings import sensor_readings
from daylake.operators.series_payloads import KNOWN_FIELDS, known_field_rows, with_time_choice
from daylake.operators.sink import replace_partitions
from daylake.session import run_dir, stage, use_utc
from daylake.sources.stored import path_exists
from daylake.sources.tables import POINT_SCHEMA


def landing_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Files named ``<name>*.parquet`` landing in ``root``, or in folders of such a name, read as a stream."""
    use_utc(spark)
    path = f"{root}/{name}*.parquet"
    if name == "bronze_points":
        schema = POINT_SCHEMA
    else:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an available-now query to drain its input; surface its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- appending jobs ------------------------------------------------------------------------


def stream_series_bronze_into(spark: SparkSession, root: str, base: str, max_files: int | None = None) -> None:
    """Flatten each newly landed series response once into date-partitioned bronze.

    Request ids are remembered in the checkpointed state, so a response landed again later is
    skipped. Rejected responses go to a side table with the reason.
    """
    landed = landing_stream(spark, root, "series_responses", max_files).dropDuplicates(["request_id"])
    rows = known_field_rows(landed)
    q1 = (
        rows.writeStream.format("parquet")
        .option("path", f"{base}/bronze")
        .option("checkpointLocation", f"{base}/_checkpoints/bronze")
        .partitionBy("date")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q1)
    rejected = with_time_choice(landed).where("rejected").select("request_id", "fetched_at", "reason")
    q2 = (
        rejected.writeStream.format("parquet")
        .option("path", f"{base}/rejected")
        .option("checkpointLocation", f"{base}/_checkpoints/rejected")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q2)


def stream_series_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Series bronze built by the streaming job, read from its sink."""
    base = run_dir(spark, "stream_series_bronze")
    stream_series_bronze_into(spark, root, base)
    return spark.read.parquet(f"{base}/bronze").select(*KNOWN_FIELDS)


def stream_point_dedupe_into(spark: SparkSession, root: str, base: str, max_files: int | None = None) -> None:
    """Pass each distinct stored row once; the seen rows live in the checkpointed state."""
    points = landing_stream(spark, root, "bronze_points", max_files)
    q = (
        points.dropDuplicates()
        .writeStream.format("parquet")
        .option("path", f"{base}/points")
        .option("checkpointLocation", f"{base}/_checkpoints/points")
        .partitionBy("date")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def stream_point_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored readings passed by the streaming de-duplication, read from its sink."""
    base = run_dir(spark, "stream_point_dedupe")
    stream_point_dedupe_into(spark, root, base)
    return spark.read.schema(POINT_SCHEMA).parquet(f"{base}/points").select(*POINT_SCHEMA.fieldNames())


def stream_response_quarantine_into(spark: SparkSession, root: str, base: str, max_files: int | None = None) -> None:
    """Route error and malformed price responses to a quarantine table, good ones onward."""
    landed = landing_stream(spark, root, "price_responses", max_files).dropDuplicates(["request_id"])
    s = with_status(landed)
    bad = s.where(F.col("status").isin(ERROR, FORMAT_ERROR)).select(
        "request_id", "pair", "fetched_at", "status", "message", "payload"
    )
    good = s.where(~F.col("status").isin(ERROR, FORMAT_ERROR)).select("request_id", "pair", "fetched_at", "payload")
    for name, df in (("quarantine", bad), ("accepted", good)):
        q = (
            df.writeStream.format("parquet")
            .option("path", f"{base}/{name}")
            .option("checkpointLocation", f"{base}/_checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(q)


def stream_response_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Failed price responses routed to quarantine by the streaming job."""
    base = run_dir(spark, "stream_response_quarantine")
    stream_response_quarantine_into(spark, root, base)
    return spark.read.parquet(f"{base}/quarantine")


def stream_late_point_drop_into(
    spark: SparkSession, root: str, base: str, delay: str = "1 hour", max_files: int | None = None
) -> None:
    """15-minute power windows, each written once to ``<base>/windows`` when it is final.

    A window is final once the greatest reading time seen minus ``delay`` has passed its end;
    readings that arrive after that are dropped. Spark keeps the watermark and the open windows in
    the checkpoint.
    """
    points = landing_stream(spark, root, "bronze_points", max_files)
    readings = sensor_readings(points, ["power"], dedupe=False).withWatermark("timestamp", delay)
    windows = readings.groupBy("entity_id", F.window("timestamp", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("value").alias("total"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    start = F.col("w.start")
    q = (
        windows.select("entity_id", start.alias("window_start"), "readings", "total", "min_value", "max_value", F.to_date(start).alias("date"))
        .writeStream.format("parquet")
        .option("path", f"{base}/windows")
        .option("checkpointLocation", f"{base}/_checkpoints/windows")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def stream_late_point_drop(spark: SparkSession, root: str) -> DataFrame:
    """Watermarked 15-minute power windows from the streaming job."""
    base = run_dir(spark, "stream_late_point_drop")
    stream_late_point_drop_into(spark, root, base)
    return spark.read.parquet(f"{base}/windows")


# --- keyed tables --------------------------------------------------------------------------

CANDLE_TABLE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": n, "type": t, "nullable": True, "metadata": {}}
            for n, t in [
                ("pair", "string"), ("precio_cierre", "double"), ("maximo", "double"), ("minimo", "double"),
                ("volumen_btc", "double"), ("time", "long"), ("request_id", "long"), ("position", "integer"),
                ("fecha", "date"),
            ]
        ],
    }
)


def stream_candle_upsert_into(spark: SparkSession, root: str, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Upsert landed price responses into the daily candle table keyed by (pair, day)."""
    landed = landing_stream(spark, root, "price_responses", max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        recs = candle_records_of(batch).where(F.col("fecha").isNotNull())
        cand = recs.select(
            "pair", "fecha", "time", "request_id", "position",
            F.col("close").alias("precio_cierre"), F.col("high").alias("maximo"),
            F.col("low").alias("minimo"), F.col("volumefrom").alias("volumen_btc"),
        )
        merge_keyed(spark, cand, table, CANDLE_TABLE, ["pair", "fecha"], "fecha", ["time", "request_id", "position"])

    q = (
        landed.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def stream_candle_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The daily candle table kept by the streaming upsert."""
    base = run_dir(spark, "stream_candle_upsert")
    stream_candle_upsert_into(spark, root, f"{base}/candles", f"{base}/_checkpoints/candles")
    t = spark.read.schema(CANDLE_TABLE).parquet(f"{base}/candles")
    return t.select("pair", "fecha", "precio_cierre", "maximo", "minimo", "volumen_btc")


LATEST_TABLE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "entity_id", "type": "string", "nullable": True, "metadata": {}},
            {"name": "timestamp", "type": "timestamp", "nullable": True, "metadata": {}},
            {"name": "value", "type": "string", "nullable": True, "metadata": {}},
            {"name": "bucket", "type": "integer", "nullable": True, "metadata": {}},
        ],
    }
)
# Hash buckets partitioning the latest-value table, so a batch rewrites only its buckets.
LATEST_BUCKETS = 64


def stream_entity_latest_into(spark: SparkSession, root: str, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep each sensor's latest (timestamp, value) as readings stream in."""
    points = landing_stream(spark, root, "bronze_points", max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = (
            batch.where(F.col("entity_id").isNotNull())
            .groupBy("entity_id")
            .agg(F.max(F.struct("timestamp", "value")).alias("m"))
            .select("entity_id", "m.timestamp", "m.value")
            .withColumn("bucket", F.pmod(F.xxhash64("entity_id"), F.lit(LATEST_BUCKETS)).cast("int"))
        )
        merge_keyed(spark, latest, table, LATEST_TABLE, ["entity_id"], "bucket", ["timestamp", "value"])

    q = points.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(q)


def stream_entity_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest-value table kept by the streaming upsert."""
    base = run_dir(spark, "stream_entity_latest")
    stream_entity_latest_into(spark, root, f"{base}/latest", f"{base}/_checkpoints/latest")
    return spark.read.schema(LATEST_TABLE).parquet(f"{base}/latest").select("entity_id", "timestamp", "value")


WINDOW_TABLE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": n, "type": t, "nullable": True, "metadata": {}}
            for n, t in [
                ("entity_id", "string"), ("window_start", "timestamp"), ("readings", "long"),
                ("total", "double"), ("min_value", "double"), ("max_value", "double"), ("date", "date"),
            ]
        ],
    }
)


def stream_power_windows_into(spark: SparkSession, root: str, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Maintain 15-minute power windows; late readings update their window, none is dropped.

    The streaming aggregation keeps every window's running count, sum, minimum and maximum in
    checkpointed state (after de-duplicating readings in state as well); each micro-batch
    emits the windows it changed, which replace their rows in the keyed table.
    """
    points = landing_stream(spark, root, "bronze_points", max_files)
    r = sensor_readings(points, ["power"])
    w = r.groupBy("entity_id", floor_time(F.col("timestamp"), 900).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("value").alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("date", F.to_date("window_start"))
        merge_keyed(spark, b, table, WINDOW_TABLE, ["entity_id", "window_start"], "date")

    q = (
        w.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def stream_power_windows(spark: SparkSession, root: str) -> DataFrame:
    """The 15-minute power window table kept by the streaming aggregation."""
    base = run_dir(spark, "stream_power_windows")
    stream_power_windows_into(spark, root, f"{base}/windows", f"{base}/_checkpoints/windows")
    t = spark.read.schema(WINDOW_TABLE).parquet(f"{base}/windows")
    return t.select(
        "entity_id", "window_start", "readings", (F.col("total") / F.col("readings")).alias("avg_value"),
        "min_value", "max_value",
    )
