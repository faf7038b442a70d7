"""The segmented previous-row operator equals a plain per-key lag (brute force)."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from daylake.operators.sequence import time_segment, with_previous


def test_with_previous_equals_lag(spark):
    rng = random.Random(7)
    start = datetime(2024, 1, 1)
    rows = []
    for key in ["a", "b", "hot"]:
        n = 400 if key == "hot" else 30
        for i in range(n):
            # gaps of minutes to days, so segments are sometimes empty
            rows.append((key, start + timedelta(minutes=rng.choice([1, 7, 90, 2000]) * i), float(i)))
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    got = with_previous(df, ["k"], ["ts", "v"], ["ts", "v"], time_segment("ts", 3600))
    w = Window.partitionBy("k").orderBy("ts", "v")
    want = df.select("k", "ts", "v", F.lag("ts").over(w).alias("prev_ts"), F.lag("v").over(w).alias("prev_v"))
    assert sorted(got.select("k", "ts", "v", "prev_ts", "prev_v").collect()) == sorted(want.collect())


def test_adaptive_segments_equal_lag(spark):
    rng = random.Random(11)
    start = datetime(2024, 1, 1)
    rows = []
    for key, n, step in [("busy", 3000, 1), ("quiet", 40, 600), ("one", 1, 1)]:
        t = start
        for i in range(n):
            t += timedelta(seconds=rng.randint(1, step * 3))
            rows.append((key, t, float(rng.randint(0, 5))))
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double").dropDuplicates(["k", "ts", "v"])
    got = with_previous(df, ["k"], ["ts", "v"], ["ts", "v"], target_rows=50)
    w = Window.partitionBy("k").orderBy("ts", "v")
    want = df.select("k", "ts", "v", F.lag("ts").over(w).alias("prev_ts"), F.lag("v").over(w).alias("prev_v"))
    assert sorted(got.select("k", "ts", "v", "prev_ts", "prev_v").collect()) == sorted(want.collect())
