"""Learned views on small readings built by the test (made up: steady meters with known use)."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from daylake.plans.models import anomaly_flags_of, energy_forecast_of, load_profile_clusters_of
from daylake.sources.tables import POINT_COLUMNS, POINT_SCHEMA


def _points(spark, rows):
    full = [tuple(r.get(c) for c in POINT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, POINT_SCHEMA)


def _reading(entity, cls, ts, value):
    return {"entity_id": entity, "device_class_str": cls, "timestamp": ts, "value": value, "date": ts.date()}


def test_forecast_follows_a_steady_counter(spark):
    # a meter using exactly 2 kWh a day, read every six hours over 40 days
    start = datetime(2024, 1, 1)
    rows = [
        _reading("sensor.m_energy", "energy", start + timedelta(hours=6 * i), str(100 + 0.5 * i))
        for i in range(40 * 4)
    ]
    out = energy_forecast_of(_points(spark, rows)).collect()
    assert len(out) == 1
    assert out[0].forecast_date == date(2024, 2, 10)
    assert abs(out[0].forecast_kwh - 2.0) < 1e-6


def test_clusters_split_day_and_night_profiles(spark):
    start = datetime(2024, 1, 1)
    rows = []
    for s in range(6):
        night = s % 2 == 0
        for d in range(3):
            for h in range(24):
                busy = (h < 6) if night else (8 <= h < 18)
                ts = start + timedelta(days=d, hours=h)
                rows.append(_reading(f"sensor.p{s}_power", "power", ts, str(1000.0 if busy else 100.0 + s)))
    out = {r.entity_id: r.cluster for r in load_profile_clusters_of(_points(spark, rows), k=2).collect()}
    assert len(set(out.values())) == 2
    assert len({out[f"sensor.p{s}_power"] for s in (0, 2, 4)}) == 1
    assert len({out[f"sensor.p{s}_power"] for s in (1, 3, 5)}) == 1


def test_anomaly_flags_the_spike(spark):
    start = datetime(2024, 1, 1, 10)
    rows = [_reading("sensor.v_voltage", "voltage", start + timedelta(days=d), str(230.0 + (d % 3) * 0.5)) for d in range(60)]
    rows.append(_reading("sensor.v_voltage", "voltage", start + timedelta(days=61), "400"))
    flagged = [r.value for r in anomaly_flags_of(_points(spark, rows), threshold=4.0).collect() if r.is_anomaly]
    assert flagged == [400.0]
