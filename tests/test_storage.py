"""Storage round trips: partition replacement, drifted layouts and unreadable files."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from daylake.operators.sink import replace_partitions
from daylake.plans.electricity import load_electricity_silver


def _days(spark, path):
    return sorted((r.date, r.v) for r in spark.read.parquet(path).collect())


def test_replace_only_batch_days(spark, scratch):
    path = os.path.join(scratch, "t")
    first = spark.createDataFrame([(date(2024, 1, 1), "old1"), (date(2024, 1, 2), "old2")], "date date, v string")
    assert replace_partitions(first, path, "date") == 2
    batch = spark.createDataFrame(
        [(date(2024, 1, 2), "new2"), (date(2024, 1, 3), "new3"), (None, "lost")], "date date, v string"
    )
    assert replace_partitions(batch, path, "date") == 2
    assert _days(spark, path) == [(date(2024, 1, 1), "old1"), (date(2024, 1, 2), "new2"), (date(2024, 1, 3), "new3")]
    replace_partitions(batch, path, "date")
    assert _days(spark, path) == [(date(2024, 1, 1), "old1"), (date(2024, 1, 2), "new2"), (date(2024, 1, 3), "new3")]
    empty = spark.createDataFrame([(None, "x")], "date date, v string")
    assert replace_partitions(empty, path, "date") == 0
    assert len(_days(spark, path)) == 3


def test_failed_write_keeps_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_partitions(spark.createDataFrame([(date(2024, 1, 1), "1")], "date date, v string"), path, "date")
    bad = spark.createDataFrame([(date(2024, 1, 1), "x")], "date date, v string").withColumn(
        "v", F.raise_error(F.lit("boom")).cast("string")
    )
    with pytest.raises(Exception):
        replace_partitions(bad, path, "date")
    assert _days(spark, path) == [(date(2024, 1, 1), "1")]


def _bronze_files(spark, scratch):
    root = os.path.join(scratch, "bronze")
    ts = datetime(2024, 1, 10, 12)
    text = spark.createDataFrame(
        [(ts, "power", "e1", " 2.5", "W", date(2024, 1, 10)), (ts, "Power", "e1", "3", "W", date(2024, 1, 10))],
        "timestamp timestamp, device_class_str string, entity_id string, value string, measurement string, date date",
    )
    text.write.partitionBy("date").parquet(root)
    old = spark.createDataFrame(
        [(ts, "voltage", "e2", 1.5, date(2024, 1, 9)), (ts, "voltage", "e2", float("nan"), date(2024, 1, 9))],
        "timestamp timestamp, device_class_str string, entity_id string, value double, date date",
    )
    old.write.mode("append").partitionBy("date").parquet(root)
    return root


def test_silver_load_period_and_classes(spark, scratch):
    root = _bronze_files(spark, scratch)
    out = os.path.join(scratch, "silver")
    load = load_electricity_silver(spark, [root], out, start="2024-01-09", end="2024-01-10")
    assert load.rows == 3
    got = sorted((r.entity_id, r.device_class_str) for r in spark.read.parquet(out).collect())
    assert got == [("e1", "power"), ("e2", "voltage"), ("e2", "voltage")]
    strict_out = os.path.join(scratch, "strict")
    bad = spark.createDataFrame(
        [(datetime(2024, 1, 10), "power", "e3", "unavailable", date(2024, 1, 10))],
        "timestamp timestamp, device_class_str string, entity_id string, value string, date date",
    )
    bad_root = os.path.join(scratch, "bad")
    bad.write.partitionBy("date").parquet(bad_root)
    with pytest.raises(Exception):
        load_electricity_silver(spark, [bad_root], strict_out, start="2024-01-10", end="2024-01-10", strict=True)


def test_strict_candle_load_writes_nothing_on_error(spark, scratch):
    import json

    from daylake.plans.candles import load_candle_bronze

    ok = {"Data": {"Data": [{"time": 1704067200, "close": 1.0}]}}
    bad = {"Response": "Error", "Message": "rate limit"}  # made-up API error for the test
    landed = spark.createDataFrame(
        [(1, "A-USD", datetime(2024, 1, 2), json.dumps(ok)), (2, "A-USD", datetime(2024, 1, 2), json.dumps(bad))],
        "request_id bigint, pair string, fetched_at timestamp, payload string",
    )
    path = os.path.join(scratch, "bronze")
    with pytest.raises(Exception, match="rate limit"):
        load_candle_bronze(landed, path, strict=True)
    assert not os.path.exists(os.path.join(path, "pair=A-USD"))
    load = load_candle_bronze(landed, path)
    assert load.rows == 1 and [r.request_id for r in load.failed.collect()] == [2]


def test_pairs_of_a_day_share_folders_and_are_replaced_one_by_one(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = lambda pairs, v: spark.createDataFrame([(f"P{p}", date(2024, 1, d), v) for p in pairs for d in (1, 2)], "pair string, fecha date, v string")
    assert replace_partitions(rows(range(40), "old"), path, ["pair", "fecha"]) == 80
    assert sum(len(folders) == 0 for _, folders, _ in os.walk(path)) <= 8
    for _ in range(2):
        assert replace_partitions(rows([7], "new").where("fecha = '2024-01-02'"), path, ["pair", "fecha"]) == 1
    held = spark.read.parquet(path).collect()
    assert len(held) == 80 and [(r.pair, str(r.fecha)) for r in held if r.v == "new"] == [("P7", "2024-01-02")]
    assert replace_partitions(rows([7], "x").limit(0), path, ["pair", "fecha"]) == 0


def test_days_of_a_long_history_share_folders(spark, scratch):
    path = os.path.join(scratch, "t")
    day = "date_add(date'2023-01-01', cast(id % 400 as int)) fecha"
    rows = lambda v: spark.range(1200).selectExpr("concat('P', id div 400) pair", day, f"'{v}' v")
    assert replace_partitions(rows("old"), path, ["pair", "fecha"]) == 1200
    assert sum(len(folders) == 0 for _, folders, _ in os.walk(path)) <= 14 * 4
    assert replace_partitions(rows("new").where("pair = 'P1' AND fecha = '2023-03-31'"), path, ["pair", "fecha"]) == 1
    held = spark.read.parquet(path).select("pair", "fecha", "v")
    expected = rows("old").selectExpr("pair", "fecha", "if(pair = 'P1' AND fecha = '2023-03-31', 'new', v) v")
    assert sorted(held.collect()) == sorted(expected.collect())
