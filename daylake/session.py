"""Session-level helpers: UTC time zone and the shared folder for stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All days and hours in this library are UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that keep tables between steps (stores, checkpoints, stream state) put them here, so
    every executor and a restarted driver see the same files. The setting comes from the
    cluster; this function never invents one.
    """
    value = spark.conf.get(CHECKPOINT_SETTING, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set: point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/daylake/{job}/{uuid.uuid4().hex}"


def stage(spark: SparkSession, df, job: str):
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Used where a result feeds several later steps (so it is computed once) or where an
    iterative job must cut its lineage; the files survive lost executors, unlike a cache.
    """
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(spark: SparkSession, df, max_rows: int, job: str):
    """``df`` staged once, marked for broadcast only when its staged row count is at most ``max_rows``.

    The count is taken from the staged files, so the size bound is checked on the data itself
    rather than on an estimate; above the bound the caller's join falls back to a shuffle join.
    """
    from pyspark.sql import functions as F

    staged = stage(spark, df, job)
    return F.broadcast(staged) if staged.count() <= max_rows else staged
