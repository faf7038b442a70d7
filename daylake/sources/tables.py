"""Landed and stored tables, addressed as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Stored sensor readings: every field as text, columns sorted by name, ``date`` last.
POINT_COLUMNS = [
    "device_class_str",
    "domain",
    "entity_id",
    "friendly_name",
    "friendly_name_str",
    "latitude",
    "longitude",
    "measurement",
    "state_class_str",
    "tag_site",
    "timestamp",
    "unit_of_measurement_str",
    "value",
    "date",
]

POINT_SCHEMA = StructType(
    [
        StructField(c, TimestampType() if c == "timestamp" else DateType() if c == "date" else StringType())
        for c in POINT_COLUMNS
    ]
)

# Columns the electricity silver layer keeps, in order, then ``date``.
SILVER_COLUMNS = [
    "timestamp",
    "device_class_str",
    "domain",
    "entity_id",
    "friendly_name_str",
    "friendly_name",
    "state_class_str",
    "value",
    "measurement",
    "latitude",
    "longitude",
]

SILVER_SCHEMA = StructType(
    [
        StructField(
            c,
            TimestampType() if c == "timestamp" else DoubleType() if c == "value" else StringType(),
        )
        for c in SILVER_COLUMNS
    ]
    + [StructField("date", DateType())]
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def read_points(spark: SparkSession, root: str, name: str = "bronze_points") -> DataFrame:
    """Stored readings with the declared text layout (value as text)."""
    return spark.read.schema(POINT_SCHEMA).parquet(table_path(root, name))
