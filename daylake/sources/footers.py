"""What the footers of a stored Parquet table tell: files, rows and bytes per partition, without a data scan."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.sources.lake import list_parquet_files, open_file

FOOTER_FIELDS = "path string, rows long, bytes long"
# Files are packed to about this size; those below the smaller bound are worth packing.
FILE_BYTES = 128 * 1024 * 1024
SMALL_BYTES = FILE_BYTES * 3 // 8


def _row_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq

    for pdf in batches:
        rows, sizes = [], []
        for path in pdf["path"]:
            with open_file(path) as file:
                rows.append(pq.read_metadata(file).num_rows)
                sizes.append(file.size())
        yield pd.DataFrame({"path": pdf["path"], "rows": rows, "bytes": sizes})


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """(path, rows, bytes) of every file of a stored table; footers are read on the executors."""
    return list_parquet_files(spark, [path]).select("path").mapInPandas(_row_counts, FOOTER_FIELDS)


def partition_sizes(spark: SparkSession, path: str, partition: str = "date", kind: str = "date") -> DataFrame:
    """Per partition of a stored table: its ``rows``, ``files``, ``bytes`` and ``small_files``, read from footers.

    A partition is listed if it has a row. ``small_files`` counts those below ``SMALL_BYTES``.
    """
    value = F.url_decode(F.regexp_extract("path", f"/{partition}=([^/]+)/", 1)).cast(kind)
    files = file_sizes(spark, path).withColumn(partition, value)
    return files.groupBy(partition).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).cast("int").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.count_if(F.col("bytes") < SMALL_BYTES).cast("int").alias("small_files"),
    ).where("rows > 0")
