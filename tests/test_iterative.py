"""Iterative and gap-filling reports against brute-force pandas versions of their rules."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from daylake.operators.readings import sensor_readings
from daylake.plans import meters, sensors
from daylake.sources.tables import read_points


def _clip(values: np.ndarray) -> tuple[int, int, int, float, float]:
    kept = values.copy()
    rounds = 0
    while len(kept) >= 3:
        m, s = kept.mean(), kept.std()
        nxt = kept[np.abs(kept - m) <= 3 * s]
        if len(nxt) == len(kept):
            break
        kept, rounds = nxt, rounds + 1
    return len(kept), len(values) - len(kept), rounds, kept.mean(), kept.std()


def test_sigma_clipping_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = meters.sigma_clipped_voltage_mean(spark, root).toPandas().set_index(["entity_id", "date"]).sort_index()
    r = sensor_readings(read_points(spark, root), ["voltage"]).toPandas()
    assert len(got) == r.groupby(["entity_id", "date"]).ngroups
    for (e, d), g in r.groupby(["entity_id", "date"]):
        kept, removed, rounds, mean, std = _clip(g["value"].to_numpy())
        row = got.loc[(e, d)]
        assert (row.kept, row.removed, row.rounds) == (kept, removed, rounds), (e, d)
        assert math.isclose(row["mean"], mean, rel_tol=1e-9) and math.isclose(row["std"], std, rel_tol=1e-6, abs_tol=1e-9)


def test_hourly_grid_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = meters.hourly_grid_fill(spark, root).toPandas()
    r = sensor_readings(read_points(spark, root), ["power"]).toPandas()
    r = r[(r.timestamp >= "2024-01-01") & (r.timestamp < "2024-04-01")]
    r["hour_start"] = r.timestamp.dt.floor("h")
    hourly = r.groupby(["entity_id", "hour_start"]).value.agg(["count", "mean"])
    rows = []
    for e, g in hourly.groupby(level=0):
        first = g.index.get_level_values(1).min()
        last = None
        for h in pd.date_range(first, "2024-03-31 23:00", freq="h"):
            if (e, h) in g.index:
                n, m = g.loc[(e, h)]
                last = m
                rows.append((e, h, int(n), m, False))
            else:
                rows.append((e, h, 0, last, True))
    want = pd.DataFrame(rows, columns=["entity_id", "hour_start", "readings", "value", "filled"])
    got = got.sort_values(["entity_id", "hour_start"]).reset_index(drop=True)
    want = want.sort_values(["entity_id", "hour_start"]).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got.readings.to_numpy() == want.readings.to_numpy()).all()
    assert (got.filled.to_numpy() == want.filled.to_numpy()).all()
    assert np.allclose(got.value.to_numpy(dtype=float), want.value.to_numpy(dtype=float), equal_nan=True)


def test_sample_is_about_one_percent_per_class(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    pts = read_points(spark, root)
    sample = sensors.reading_sample_by_class(spark, root).groupBy("device_class_str").count().toPandas()
    cand = sensor_readings(pts, dedupe=False).groupBy("device_class_str").count().toPandas()
    cand = cand.set_index("device_class_str")["count"]
    for _, row in sample.iterrows():
        n = cand[row.device_class_str]
        assert abs(row["count"] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    again = sensors.reading_sample_by_class(spark, root).count()
    assert again == int(sample["count"].sum())


def test_power_quantiles_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = meters.approx_power_quantiles(spark, root).toPandas().set_index(["entity_id", "date"])
    r = sensor_readings(read_points(spark, root), ["power"]).toPandas()
    groups = r.groupby(["entity_id", "date"])
    assert len(got) == groups.ngroups
    for key, g in groups:
        vals = np.sort(g["value"].to_numpy())
        n = len(vals)
        row = got.loc[key]
        assert row.readings == n
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            want_rank = math.ceil(q * n)
            ranks = np.nonzero(vals == row[col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - want_rank)) <= 0.01 * n + 1e-9, (key, col)
