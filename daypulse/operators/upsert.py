"""Keyed upserts into Parquet stores: a put replaces a document whole.

Parquet has no MERGE, so a merge rewrites only the partitions a batch
touches: surviving stored rows (anti join on the key) plus the new rows. All
of them change at once (see ``partitioned_table``). A lock file admits one writer at a time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.operators import files
from daypulse.operators.partitioned_table import PartitionedTable


def last_per_key(changes: DataFrame, key: list[str], order: list[str],
                 values: list[str]) -> DataFrame:
    """One row per key: the values of its last change in ``order``.

    ``max`` over a struct led by the order columns, combined map-side, so a
    key that changes constantly still ships one row per map task.
    """
    last = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_last")
    return changes.groupBy(*key).agg(last).select(*key, *[F.col("_last")[c].alias(c) for c in order + values])


def clustered(rows: DataFrame, partition_col: str) -> DataFrame:
    """Rows grouped by ``partition_col`` for a partitioned write.

    The rebalance hint lets adaptive execution pack small partitions into
    one task and split a very large one across several, so each output
    partition gets a few right-sized files however skewed the data.
    """
    return rows.hint("rebalance", partition_col)


def replace_partitions(spark: SparkSession, new_rows: DataFrame, store_dir: str,
                       partition_col: str, key: list[str], schema, owner: str = "") -> None:
    """Merge ``new_rows`` into a partitioned store, replacing rows by ``key``.

    Only partitions holding new rows are read and rewritten. Readers see
    the store as it was until all of them are in place.
    """
    columns = [f.name for f in schema.fields]
    new_rows = new_rows.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = [r[0] for r in new_rows.select(partition_col).distinct().collect()]
        if touched:
            with files.writer_lock(spark, store_dir, owner):
                store = PartitionedTable(spark, store_dir, schema, partition_col)
                kept = store.read(touched).join(new_rows.select(*key), key, "left_anti").select(*columns)
                store.replace(kept.unionByName(new_rows))
    finally:
        new_rows.unpersist()
