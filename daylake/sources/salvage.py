"""Reading what is left of damaged Parquet files, row group by row group.

A file can have a sound footer and still hold pages that no longer decode, for example after a
broken transfer. Every row group is therefore decoded once on the executors, checksums included.
Files without damage are then read by Spark's own scan; of damaged ones, the sound row groups are
read one by one, and the lost ones are listed with the number of rows they held.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from daylake.session import stage
from daylake.sources.lake import cast_stored, list_parquet_files, open_file, read_drifted, spark_type, stored_type_name

GROUP_SCHEMA = "path string, row_group int, rows long, stored_type string, reason string"
# rows decoded at a time
BATCH_ROWS = 16_384


@dataclass
class SalvagedRead:
    """The rows that could be read, and every row group with the reason why it was lost, if it was."""

    frame: DataFrame
    groups: DataFrame


def _listed_groups(column: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq

        names = ["path", "row_group", "rows", "stored_type", "reason"]
        for pdf in batches:
            for path in pdf["path"]:
                try:
                    with open_file(path) as file:
                        footer = pq.read_metadata(file)
                    schema = footer.schema.to_arrow_schema()
                    kind = stored_type_name(schema.field(column).type) if column in schema.names else "absent"
                    found = [(path, g, footer.row_group(g).num_rows, kind, None) for g in range(footer.num_row_groups)]
                except (OSError, pa.ArrowException) as error:
                    found = [(path, None, None, None, f"footer: {error}")]
                yield pd.DataFrame(found, columns=names).astype({"row_group": "Int32", "rows": "Int64"})

    return run


def _batches_of(path: str, group: int, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The wanted columns of one row group; fails on a damaged page."""
    import pyarrow.parquet as pq

    with open_file(path) as file:
        stored = pq.ParquetFile(file, page_checksum_verification=True)
        present = [c for c in columns if c in stored.schema_arrow.names]
        yield from stored.iter_batches(BATCH_ROWS, row_groups=[group], columns=present)


def _decoded(columns: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            reasons = []
            for path, group, reason in zip(pdf["path"], pdf["row_group"], pdf["reason"]):
                if pd.notna(group):
                    try:
                        for _ in _batches_of(path, int(group), columns):
                            pass
                    except (OSError, pa.ArrowException) as error:
                        reason = str(error)
                reasons.append(reason)
            yield pdf.assign(reason=reasons)

    return run


def check_row_groups(spark: SparkSession, root: str, columns: list[str], column: str = "value") -> DataFrame:
    """(path, row_group, rows, stored_type, reason) of every row group under ``root``.

    ``reason`` is null where ``columns`` decode. A file whose footer can't be read is one row without
    a row group or a number of rows. Row groups are dealt out singly, so a large file is no single task.
    """
    groups = list_parquet_files(spark, [root]).select("path").mapInPandas(_listed_groups(column), GROUP_SCHEMA)
    dealt = groups.repartition(F.xxhash64("path", "row_group"))
    return stage(spark, dealt.mapInPandas(_decoded(columns), GROUP_SCHEMA), "row_groups")


def _sound_rows(groups: DataFrame, schema: StructType) -> DataFrame:
    """Rows of the given row groups with ``schema`` and their path; columns that a file lacks are null."""
    with_path = StructType([*schema.fields, StructField("_path", spark_type("string"))])
    target = to_arrow_schema(with_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for wanted in batches:
            for path, group in zip(wanted["path"].to_pylist(), wanted["row_group"].to_pylist()):
                for batch in _batches_of(path, group, schema.fieldNames()):
                    held = dict(zip(batch.schema.names, batch.columns)) | {"_path": pa.repeat(path, batch.num_rows)}
                    columns = [
                        held[f.name].cast(f.type, safe=False) if f.name in held else pa.nulls(batch.num_rows, f.type)
                        for f in target
                    ]
                    yield pa.RecordBatch.from_arrays(columns, schema=target)

    return groups.select("path", "row_group").mapInArrow(run, with_path)


def read_salvaged(spark: SparkSession, root: str, schema: StructType, column: str = "value") -> SalvagedRead:
    """Read a stored dataset with ``schema``, losing no more than its damaged row groups.

    As in ``read_drifted``, ``column`` may have another type in each file, undeclared columns are
    ignored and those that a file lacks are null, unless its folders name them (``date=...``).
    Everything is decoded once more than in a plain read, so use this where damage is known or feared.
    The names of damaged files reach the driver, the rows don't.
    """
    groups = check_row_groups(spark, root, schema.fieldNames(), column)
    damaged = groups.where("reason IS NOT NULL").select("path").distinct()
    paths = [r.path for r in damaged.collect()]
    parts = [read_drifted(spark, root, schema, column, without=paths).frame]
    left = groups.join(damaged, "path", "left_semi").where("reason IS NULL")
    for (kind,) in left.select("stored_type").distinct().collect():
        wanted = schema[column].dataType
        stored = wanted if kind == "absent" else spark_type(kind)
        as_stored = StructType([StructField(f.name, stored) if f.name == column else f for f in schema.fields])
        rows = _sound_rows(left.where(F.col("stored_type") == kind).repartition("path", "row_group"), as_stored)
        columns = []
        for field in schema.fields:
            value = cast_stored(F.col(field.name), kind, wanted) if field.name == column else F.col(field.name)
            folder = F.url_decode(F.regexp_extract("_path", f"/{field.name}=([^/]+)/", 1))
            named = F.when(~folder.isin("", "__HIVE_DEFAULT_PARTITION__"), folder).cast(field.dataType)
            columns.append(F.coalesce(value, named).alias(field.name))
        parts.append(rows.select(*columns))
    return SalvagedRead(reduce(DataFrame.unionByName, parts), groups)


def damage_report(groups: DataFrame) -> DataFrame:
    """Per file: ``status`` (read, partly, lost, skipped), rows read, rows lost, row groups lost, and one reason.

    A file is ``lost`` if its footer is sound but none of its row groups is, and ``skipped`` without a footer.
    Rows lost are null where the footer is gone, since nothing else tells how many there were.
    """
    lost = F.col("reason").isNotNull()
    kept = F.count_if(~lost)
    return groups.groupBy("path").agg(
        F.when(F.count_if(lost) == 0, "read").when(kept > 0, "partly").when(F.max("row_group").isNotNull(), "lost").otherwise("skipped").alias("status"),
        F.coalesce(F.sum(F.when(~lost, F.col("rows"))), F.lit(0)).alias("rows"),
        F.when(F.count_if(lost & F.col("row_group").isNull()) == 0, F.coalesce(F.sum(F.when(lost, F.col("rows"))), F.lit(0))).alias("rows_lost"),
        F.count_if(lost & F.col("row_group").isNotNull()).alias("row_groups_lost"),
        F.min("reason").alias("reason"),
    )
