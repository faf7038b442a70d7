"""Writing date-partitioned Parquet tables by replacing only the partitions a batch touches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from daylake.session import stage
from daylake.sources.stored import path_exists, read_stored

# Folders that the small partitions of one month share, and the columns that name them.
KEY_GROUPS, MONTH, KEY_GROUP = 4, "key_month", "key_group"


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a null partition key have no partition to land in; leave them out."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def cluster_for_write(df: DataFrame, keys: Sequence[str], many_small: bool = False) -> DataFrame:
    """Bring each partition's rows together before writing, so each gets few files.

    By default a rebalance lets adaptive execution split a very large partition (a hot day)
    over several tasks and merge small ones. When a table has many small partitions, merging
    by bytes would leave one task opening hundreds of files; ``many_small`` hashes the keys
    into the session's shuffle partition count instead, so the files are written by that many
    tasks in parallel, still one file per partition. The hash is taken of an expression over
    the keys, so the exchange is kept even when the input is already partitioned by them (an
    upstream aggregation whose shuffle adaptive execution would otherwise merge into a single
    writing task).
    """
    if many_small:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(n, F.xxhash64(*keys))
    return df.hint("rebalance", *keys)


def touched_partitions(batch: DataFrame, partition: str) -> list:
    """The partitions a batch has rows for, ascending; one value per partition reaches the driver."""
    found = batch.select(partition).where(F.col(partition).isNotNull()).distinct()
    return sorted(row[0] for row in found.collect())


def replace_partitions(
    df: DataFrame,
    path: str,
    keys: Sequence[str] | str,
    cluster: bool = True,
    many_small: bool = False,
    order: Sequence[str] = (),
) -> int:
    """Replace exactly the partitions present in ``df`` under ``path``; leave all others.

    Rows with a null key are dropped. An empty batch changes nothing. Rerunning the same batch
    gives the same table. Files are staged and committed by Spark's dynamic partition
    overwrite, so a failed task leaves the stored partitions as they were, and ``df`` may read
    the table it replaces. Returns the number of rows written, counted during the write (no
    separate pass over the data). For ``many_small`` see ``cluster_for_write``. Rows are stored
    sorted by ``order``: similar rows side by side take less room here and in later shuffles.
    With several keys, see ``_replace_small_partitions``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    batch = drop_null_keys(df, keys)
    if len(keys) > 1:
        return _replace_small_partitions(batch, path, keys)
    if cluster:
        batch = cluster_for_write(batch, keys, many_small)
    if order:
        batch = batch.sortWithinPartitions(*keys, *order)
    seen = Observation("written")
    _overwrite(batch.observe(seen, F.count(F.lit(1)).alias("rows")), path, keys)
    return int(seen.get.get("rows", 0) or 0)


def _overwrite(rows: DataFrame, path: str, folders: Sequence[str]) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)


def _replace_small_partitions(batch: DataFrame, path: str, keys: Sequence[str]) -> int:
    """Replace partitions of several keys, such as (pair, day), that hold a few rows each.

    The last key is a day. A folder for every combination would be a file of a few rows for each,
    and one for every day still makes thousands of tiny files of a long history. So the
    combinations of a month share ``KEY_GROUPS`` folders, by a hash of the other keys. Stored
    rows of other combinations in the same folders are written again unchanged.
    """
    spark = batch.sparkSession
    *others, last = keys
    folders = [MONTH, KEY_GROUP]
    group = F.pmod(F.xxhash64(*others), F.lit(KEY_GROUPS)).cast("int")
    batch = stage(spark, batch.withColumns({MONTH: F.trunc(last, "month"), KEY_GROUP: group}), "small_partitions")
    rows = batch.count()
    if not rows:
        return 0
    merged = batch
    if path_exists(spark, path):
        stored = read_stored(spark, path, batch.schema).where(F.col(MONTH).isin(touched_partitions(batch, MONTH)))
        stored = stored.join(batch.select(*folders).distinct(), folders, "left_semi")
        kept = stored.join(batch.select(*keys).distinct(), list(keys), "left_anti")
        merged = kept.select(*batch.columns).unionByName(batch)
    _overwrite(cluster_for_write(merged, folders, many_small=True).sortWithinPartitions(*folders, last, *others), path, folders)
    return rows
