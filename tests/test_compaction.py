"""Packing small files of a stored table (made-up readings)."""

from __future__ import annotations

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from daylake.plans import compaction
from daylake.sources.footers import partition_sizes

SCHEMA = StructType([StructField("id", LongType()), StructField("value", StringType()), StructField("date", DateType())])


def _stored(spark, path):
    rows = spark.range(600).selectExpr("id % 500 as id", "if(id % 7 = 0, null, string(id % 500)) as value", "date_add(date'2024-01-01', int(id % 3)) as date")
    rows.where("date < '2024-01-03'").repartition(5, "id").write.partitionBy("date").parquet(path)
    rows.where("date = '2024-01-03'").coalesce(1).write.mode("append").partitionBy("date").parquet(path)
    return sorted(map(str, spark.read.schema(SCHEMA).parquet(path).collect()))


def _sizes(spark, path):
    return {str(r.date): (r.rows, r.files) for r in partition_sizes(spark, path).collect()}


def test_small_files_are_packed_once_and_rows_stay(spark, scratch):
    path = f"{scratch}/table"
    rows = _stored(spark, path)
    assert _sizes(spark, path) == {"2024-01-01": (200, 5), "2024-01-02": (200, 5), "2024-01-03": (200, 1)}
    assert [str(d) for d in compaction.pack_files(spark, path, f"{scratch}/notes", SCHEMA)] == ["2024-01-01", "2024-01-02"]
    assert _sizes(spark, path) == {f"2024-01-0{d}": (200, 1) for d in (1, 2, 3)}
    assert sorted(map(str, spark.read.schema(SCHEMA).parquet(path).collect())) == rows
    assert compaction.pack_files(spark, path, f"{scratch}/notes", SCHEMA) == []


def test_a_stopped_run_is_finished_by_the_next(spark, scratch, monkeypatch):
    import pytest

    path = f"{scratch}/table"
    rows = _stored(spark, path)

    def stop(*args):
        # the job dies while one day is gone and the other still has its old files
        spark.range(1).selectExpr("-1L as id", "'half' as value", "date'2024-01-01' as date").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("date").parquet(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "_replace_from", stop)
        with pytest.raises(RuntimeError):
            compaction.pack_files(spark, path, f"{scratch}/notes", SCHEMA)
    assert compaction.finish_packing(spark, path, f"{scratch}/notes", SCHEMA) == 1
    assert sorted(map(str, spark.read.schema(SCHEMA).parquet(path).collect())) == rows
    assert set(_sizes(spark, path).values()) == {(200, 1)}


def test_partition_sizes_scan_no_data(spark, scratch):
    _stored(spark, f"{scratch}/table")
    plan = partition_sizes(spark, f"{scratch}/table")._jdf.queryExecution().executedPlan().toString()
    assert "binaryFile" in plan and "FileScan parquet" not in plan
