"""Batch table sources: Parquet tables read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daypulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    The schema is given, never inferred, so a partitioned copy (``dt=...``
    folders) reads back with string days and the scan only reads the
    columns a plan asks for.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
