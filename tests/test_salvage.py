"""Damaged files keep their sound row groups; a stored index saves opening known footers."""

from __future__ import annotations

import os
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from daylake.sources.salvage import damage_report, read_salvaged
from daylake.sources.tables import SILVER_SCHEMA


def _write(path, day, values):
    folder = os.path.join(path, f"date={day}")
    os.makedirs(folder, exist_ok=True)
    n = len(values)
    rows = {"entity_id": [f"s{i}" for i in range(n)], "timestamp": [datetime(2024, 1, 9, 1)] * n, "value": values}
    name = os.path.join(folder, f"part-{len(os.listdir(folder))}.parquet")
    pq.write_table(pa.table(rows), name, row_group_size=10, write_page_checksum=True, use_dictionary=False)
    return name


def _damage(name, group):
    """Overwrite the middle of a row group's values, as a broken transfer would (made up for the test)."""
    footer = pq.read_metadata(name)
    chunk = footer.row_group(group).column(2)
    with open(name, "r+b") as file:
        file.seek(chunk.data_page_offset + chunk.total_compressed_size - 8)
        file.write(b"\x55\xaa" * 3)


def test_only_damaged_row_groups_are_lost(spark, scratch):
    root = os.path.join(scratch, "bronze")
    _write(root, "2024-01-09", [str(i) for i in range(20)])
    text = _write(root, "2024-01-10", [str(i) for i in range(35)])
    number = _write(root, "2024-01-11", [float(i) for i in range(20)])
    _damage(text, 1)
    _damage(number, 0)
    # made-up unreadable file
    with open(os.path.join(root, "date=2024-01-11", "junk.parquet"), "w") as file:
        file.write("not parquet")
    read = read_salvaged(spark, root, SILVER_SCHEMA)
    got = read.frame.groupBy("date").agg(F.sort_array(F.collect_list("value")).alias("v"), F.min("timestamp").alias("t")).collect()
    assert {r.date: r.v for r in got} == {
        date(2024, 1, 9): [float(i) for i in range(20)],
        date(2024, 1, 10): [float(i) for i in range(35) if not 10 <= i < 20],
        date(2024, 1, 11): [float(i) for i in range(10, 20)],
    }
    assert {r.t for r in got} == {datetime(2024, 1, 9, 1)}
    report = {os.path.basename(os.path.dirname(r.path)) + r.status: (r.rows, r.rows_lost, r.row_groups_lost) for r in damage_report(read.groups).collect()}
    assert report == {
        "date=2024-01-09read": (20, 0, 0),
        "date=2024-01-10partly": (25, 10, 1),
        "date=2024-01-11partly": (10, 10, 1),
        "date=2024-01-11skipped": (0, None, 0),
    }
