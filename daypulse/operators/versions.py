"""Stores kept as whole versions, so that readers never see half a change.

Each version is a folder of its own. Spark marks it finished with ``_SUCCESS`` once all its files are
in place; readers take the newest finished one and keep it while later ones are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daypulse.operators import files


def newest(spark: SparkSession, store_dir: str) -> int:
    """Number of the newest finished version; 0 when there is none."""
    path, fs = files.file_system(spark, store_dir)
    if not fs.exists(path):
        return 0
    numbers = [int(f.getPath().getName()) for f in fs.listStatus(path) if f.getPath().getName().isdigit()]
    return max((n for n in numbers if files.path_exists(spark, f"{store_dir}/{n}/_SUCCESS")), default=0)


def read_newest(spark: SparkSession, store_dir: str, schema) -> DataFrame | None:
    """The newest finished version, or None when there is none."""
    version = newest(spark, store_dir)
    if not version:
        return None
    return spark.read.schema(schema).parquet(f"{store_dir}/{version}").select([f.name for f in schema.fields])


def write_next(spark: SparkSession, rows: DataFrame, store_dir: str, partition_col: str) -> None:
    """Write ``rows`` as the next version; what a crashed writer left of it is written over."""
    with files.writer_lock(spark, store_dir):
        target = f"{store_dir}/{newest(spark, store_dir) + 1}"
        rows.write.mode("overwrite").partitionBy(partition_col).parquet(target)
