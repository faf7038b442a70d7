"""Price and series payloads taken apart, on small hand-written responses (made up for the tests)."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from daylake.operators.price_payloads import candle_records_of, fail_on_bad, with_status
from daylake.plans.candles import silver_candles

CANDLES = {"Response": "Success", "Data": {"Data": [
    {"time": 1704067200, "close": 100.5, "high": 110, "low": 90, "open": 95, "volumefrom": 2,
     "volumeto": 201, "conversionType": "direct", "conversionSymbol": "", "extra": 1},
    {"time": 1704070800, "close": "101.5", "high": 111, "low": 91, "volumefrom": 3},
    {"time": "1704153600", "close": "", "high": "abc", "low": None, "volumefrom": [1]},
    {"time": "12.7", "close": 1},
]}}


def _landed(spark, payloads, pair="TEST-USD"):
    rows = [(i + 1, pair, datetime(2024, 1, 3), p if isinstance(p, str) else json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "request_id bigint, pair string, fetched_at timestamp, payload string")


def test_candle_records_and_silver(spark):
    recs = candle_records_of(_landed(spark, [CANDLES])).orderBy("position").collect()
    assert len(recs) == 4
    assert recs[0].time == 1704067200 and recs[0].close == 100.5 and recs[0].fecha == date(2024, 1, 1)
    assert recs[1].close == 101.5 and recs[1].open is None
    assert recs[2].time == 1704153600 and recs[2].close is None and recs[2].high is None
    assert recs[2].volumefrom is None
    assert recs[3].time is None and recs[3].fecha is None
    silver = silver_candles(candle_records_of(_landed(spark, [CANDLES]))).orderBy("fecha").collect()
    assert [(r.fecha, r.precio_cierre, r.maximo, r.minimo, r.volumen_btc) for r in silver] == [
        (date(2024, 1, 1), 101.5, 111.0, 91.0, 3.0),
        (date(2024, 1, 2), None, None, None, None),
    ]


def test_number_time_truncates_but_text_fraction_does_not(spark):
    p = {"Data": {"Data": [{"time": 12.7}, {"time": "12.7"}, {"time": " -42 "}, {"time": True}, 5]}}
    recs = candle_records_of(_landed(spark, [p])).orderBy("position").collect()
    assert [r.time for r in recs] == [12, None, -42, None, None]


@pytest.mark.parametrize(
    "payload,status,message",
    [
        ({"Response": "Error", "Message": "limit"}, "error", "limit"),
        ({"Response": "Error"}, "error", None),
        ({}, "empty", None),
        ({"Data": []}, "empty", None),
        ({"Data": {}}, "empty", None),
        ({"Data": {"Data": []}}, "empty", None),
        ({"Data": {"Data": "x"}}, "format_error", None),
        ({"Data": {"Data": None}}, "format_error", None),
        ("not json", "format_error", None),
        ("[1, 2]", "format_error", None),
        (CANDLES, "ok", None),
    ],
)
def test_response_status(spark, payload, status, message):
    row = with_status(_landed(spark, [payload])).collect()[0]
    assert (row.status, row.message) == (status, message)
    assert row.records == (4 if status == "ok" else 0)


def test_strict_mode_fails_on_error_response(spark):
    df = fail_on_bad(with_status(_landed(spark, [CANDLES, {"Response": "Error", "Message": "limit"}])))
    with pytest.raises(Exception, match="limit"):
        df.collect()


SERIES = {"series": [
    {"name": "V", "tags": {"site": "a"},
     "columns": ["time", "device_class_str", "entity_id", "value", "table"],
     "values": [["2024-01-08T00:00:00Z", "voltage", "m1", 230.5, 0],
                ["2024-01-08T23:30:00-06:00", "voltage"]]},
    {"name": "W", "columns": ["time", "value", "measurement"],
     "values": [["2024-01-14T23:59:59.123456789Z", "unavailable", "old", "surplus"]]},
]}


def _series(spark, payloads):
    rows = [(i + 1, datetime(2024, 1, 15), "5h", None, p if isinstance(p, str) else json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "request_id bigint, fetched_at timestamp, lookback string, query string, payload string"
    )


def test_only_a_single_json_object_is_a_payload(spark):
    from daylake.operators.price_payloads import with_status

    good = '{"Response": "Success", "Data": {"Data": [{"time": 1}]}}'
    cases = {"\n\t" + good: "ok", good + " x": "format_error", good + good: "format_error", good + "," + good: "format_error", f"[{good}]": "format_error", "{}": "empty"}
    rows = spark.createDataFrame([(p,) for p in cases], "payload string")
    assert {r.payload: r.status for r in with_status(rows).collect()} == cases


def test_a_far_time_keeps_its_day(spark):
    from daylake.functions.values import epoch_date

    days = spark.createDataFrame([(1704067200000,), (-1,), (None,)], "t long").select(epoch_date("t").cast("string").alias("d"))
    assert [r.d for r in days.collect()] == ["+55969-09-28", "1969-12-31", None]


def test_labels_keep_the_digits_they_came_with(spark):
    from daylake.operators.price_payloads import candle_records_of

    record = '{"time": 86400, "conversionType": 1861.0, "conversionSymbol": {"a": 1.5}}'
    body = '{"Response": "Success", "Data": {"Data": [%s, 7, {"conversionType": ""}]}}' % record
    landed = spark.createDataFrame([(1, "A-B", None, body)], "request_id long, pair string, fetched_at timestamp, payload string")
    rows = candle_records_of(landed).orderBy("position").collect()
    assert [(r.conversionType, r.conversionSymbol) for r in rows] == [("1861.0", '{"a":1.5}'), (None, None), ("", None)]
