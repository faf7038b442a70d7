"""Streaming jobs give the batch answer whatever the batch boundaries, and survive restarts."""

from __future__ import annotations

import os

from compare import same_rows

from daylake.operators.price_payloads import ERROR, FORMAT_ERROR, once_per_request, with_status
from daylake.plans import candles, meters, sensors
from daylake.sources.tables import read_points, read_table
from daylake.streaming import jobs


def _split(spark, root, name, out, parts=3):
    """Land a table as several files, with one part landed twice."""
    df = read_table(spark, root, name)
    pieces = df.randomSplit([1.0] * parts, seed=3)
    for i, p in enumerate(pieces):
        p.coalesce(1).write.parquet(os.path.join(out, f"stage{i}"))
        src = [f for f in os.listdir(os.path.join(out, f"stage{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(out, f"stage{i}", src), os.path.join(out, f"{name}_{i}.parquet"))
    pieces[0].coalesce(1).write.parquet(os.path.join(out, "again"))
    src = [f for f in os.listdir(os.path.join(out, "again")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(out, "again", src), os.path.join(out, f"{name}_{parts}.parquet"))
    return out


def test_candle_upsert_equals_silver(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    land = _split(spark, root, "price_responses", os.path.join(scratch, "land"))
    base = os.path.join(scratch, "out")
    jobs.stream_candle_upsert_into(spark, land, f"{base}/t", f"{base}/cp", max_files=1)
    got = spark.read.parquet(f"{base}/t").select("pair", "fecha", "precio_cierre", "maximo", "minimo", "volumen_btc")
    want = candles.candle_silver_load(spark, root)
    assert same_rows(got.toPandas(), want.toPandas()) is None


def test_point_streams_equal_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    land = _split(spark, root, "bronze_points", os.path.join(scratch, "land"))
    base = os.path.join(scratch, "out")
    jobs.stream_power_windows_into(spark, land, f"{base}/w", f"{base}/cpw", max_files=1)
    w = spark.read.parquet(f"{base}/w").selectExpr(
        "entity_id", "window_start", "readings", "total / readings AS avg_value", "min_value", "max_value"
    )
    assert same_rows(w.toPandas(), meters.power_15min_average(spark, root).toPandas()) is None
    jobs.stream_entity_latest_into(spark, land, f"{base}/l", f"{base}/cpl", max_files=1)
    latest = spark.read.parquet(f"{base}/l").select("entity_id", "timestamp", "value")
    assert same_rows(latest.toPandas(), sensors.latest_reading(spark, root).toPandas()) is None
    jobs.stream_point_dedupe_into(spark, land, f"{base}/d", max_files=1)
    dedup = spark.read.parquet(f"{base}/d/points").count()
    assert dedup == read_points(spark, root).distinct().count()


def test_quarantine_holds_failed_responses_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    land = _split(spark, root, "price_responses", os.path.join(scratch, "land"))
    base = os.path.join(scratch, "out")
    jobs.stream_response_quarantine_into(spark, land, base, max_files=1)
    got = sorted(r.request_id for r in spark.read.parquet(f"{base}/quarantine").collect())
    s = with_status(once_per_request(read_table(spark, root, "price_responses")))
    want = sorted(r.request_id for r in s.where(s.status.isin(ERROR, FORMAT_ERROR)).collect())
    assert got == want


def test_watermark_drops_late_readings(spark, scratch):
    from datetime import datetime

    from daylake.sources.tables import POINT_COLUMNS, POINT_SCHEMA

    def land(name, rows):
        full = [tuple(r.get(c) for c in POINT_COLUMNS) for r in rows]
        df = spark.createDataFrame(full, POINT_SCHEMA).coalesce(1)
        tmp = os.path.join(scratch, "tmp_" + name)
        df.write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, src), os.path.join(scratch, "land", f"bronze_points_{name}.parquet"))

    def reading(ts, v):
        # made-up power readings for the test
        return {"entity_id": "sensor.p_power", "device_class_str": "power", "timestamp": ts, "value": v, "date": ts.date()}

    os.makedirs(os.path.join(scratch, "land"))
    land("a", [reading(datetime(2024, 1, 1, 12, 5), "100"), reading(datetime(2024, 1, 1, 13, 5), "200")])
    land("b", [reading(datetime(2024, 1, 1, 15, 5), "300")])
    land("c", [reading(datetime(2024, 1, 1, 10, 5), "999"), reading(datetime(2024, 1, 1, 15, 6), "500")])
    base = os.path.join(scratch, "out")
    jobs.stream_late_point_drop_into(spark, os.path.join(scratch, "land"), base, max_files=1)
    got = {r.window_start.isoformat(): r.total / r.readings for r in spark.read.parquet(f"{base}/windows").collect()}
    assert got == {"2024-01-01T12:00:00": 100.0, "2024-01-01T13:00:00": 200.0}


def test_a_table_stored_as_a_folder_streams_like_one_file(spark, data_dir, scratch):
    points = read_points(spark, os.path.join(data_dir, "sf0.001"))
    points.repartition(3).write.parquet(os.path.join(scratch, "land", "bronze_points.parquet"))
    jobs.stream_point_dedupe_into(spark, os.path.join(scratch, "land"), os.path.join(scratch, "out"))
    assert spark.read.parquet(os.path.join(scratch, "out", "points")).count() == points.distinct().count()
