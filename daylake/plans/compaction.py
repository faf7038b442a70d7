"""Packing the many small files that frequent loads leave in a stored table into few large ones.

A partition's rows are first written in full to a folder of their own, which is noted beside the table.
Only then do they replace the partition's files, by Spark's partition overwrite. A job that stops in
between finds the note on its next run and finishes from the complete copy, so no row is lost or
stored twice. Nothing else may write to the table meanwhile.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from daylake.operators.merge import stored_partitions
from daylake.operators.sink import touched_partitions
from daylake.session import run_dir, stage
from daylake.sources.footers import FILE_BYTES, partition_sizes
from daylake.sources.stored import read_stored

NOTE_SCHEMA = StructType([StructField("copy", StringType()), StructField("state", StringType())])


def _note(spark: SparkSession, notes_path: str, copy: str, state: str) -> None:
    spark.createDataFrame([(copy, state)], NOTE_SCHEMA).coalesce(1).write.mode("append").parquet(notes_path)


def _replace_from(spark: SparkSession, copy: str, path: str, schema: StructType, partition: str) -> None:
    """Put the packed copy in place. Its files are one task each, so they stay as they are."""
    rows = spark.read.schema(StructType([*schema.fields, StructField("_file", IntegerType())])).parquet(copy)
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    packed = rows.repartition(tasks, partition, "_file").drop("_file")
    packed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def finish_packing(spark: SparkSession, path: str, notes_path: str, schema: StructType, partition: str = "date") -> int:
    """Finish what a stopped run had begun; returns the number of copies put in place."""
    notes = read_stored(spark, notes_path, NOTE_SCHEMA).groupBy("copy").agg(F.max(F.col("state") == "done").alias("done"))
    left = [r[0] for r in notes.where("not done").select("copy").collect()]
    for copy in left:
        _replace_from(spark, copy, path, schema, partition)
        _note(spark, notes_path, copy, "done")
    return len(left)


def pack_files(spark: SparkSession, path: str, notes_path: str, schema: StructType, partition: str = "date") -> list[date]:
    """Pack each partition that has small files into files of about ``FILE_BYTES``; returns the packed partitions.

    A partition whose files hold less than half of that together ends up with one file. Others are packed
    when two or more of their files are small. Packed partitions are left alone by the next run.
    """
    finish_packing(spark, path, notes_path, schema, partition)
    worth = (F.col("files") > 1) & ((F.col("bytes") < FILE_BYTES // 2) | (F.col("small_files") > 1))
    sizes = partition_sizes(spark, path, partition).where(worth)
    todo = stage(spark, sizes.select(partition, F.ceil(F.col("bytes") / FILE_BYTES).cast("int").alias("_files")), "packing")
    values = touched_partitions(todo, partition)
    if not values:
        return []
    copy = f"{run_dir(spark, 'packed')}/rows"
    stored = stored_partitions(spark, path, schema, partition, values)
    file = F.pmod(F.xxhash64(*schema.fieldNames()), F.col("_files")).cast("int").alias("_file")
    stored.join(todo, partition).select(*schema.fieldNames(), file).write.parquet(copy)
    _note(spark, notes_path, copy, "begun")
    finish_packing(spark, path, notes_path, schema, partition)
    return values
