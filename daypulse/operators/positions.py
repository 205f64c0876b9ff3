"""1-based positions over a global sort, without a single-task window.

The rows are range-partitioned on the sort key (ties broken by a unique
column), numbered inside each partition by one streaming pass, and shifted
by the sizes of all earlier partitions. Only the per-partition sizes, one
row per partition, are collected into a broadcast side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypulse.session import shared_dir


def with_positions(rows: DataFrame, order: list[Column], partitions: int, pos_col: str = "pos") -> DataFrame:
    """``rows`` with ``pos``, its 1-based place in ``order`` (a total order)."""
    shared_dir(rows.sparkSession)
    ranged = (rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
                  .withColumn("_pid", F.spark_partition_id()))
    # The low 33 bits of this id number the rows of a partition from 0.
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    numbered = ranged.withColumn("_local", local).checkpoint(eager=True)
    sizes = numbered.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (numbered.join(F.broadcast(bases), "_pid")
                    .withColumn(pos_col, (F.col("_base") + F.col("_local")).cast("bigint"))
                    .drop("_pid", "_local", "_base"))
