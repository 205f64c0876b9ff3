"""Stored summaries of active devices that add up over any range of days.

One sketch per day, attribute and value stands for the distinct devices seen. Sketches of the
same devices merge into the same sketch, so records can come late, twice and in any order,
and the devices of a longer time are those of the merged days.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypulse.operators import dedup, files
from daypulse.operators.partitioned_table import PartitionedTable

SUMMARY = T.StructType([*(T.StructField(name, T.StringType()) for name in ("dt", "attribute", "value")), T.StructField("devices", T.BinaryType())])
# 2^14 slots of a byte: a standard error of 0.8%.
LOG_SLOTS = 14


def summarised(device_days: DataFrame, attributes: list[str]) -> DataFrame:
    """A sketch of the devices per ``dt``, attribute and its value; null is a value of its own."""
    pairs = F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes))
    # Sketches pass over empty text, which is a device too; its hash is a number like any other.
    rows = device_days.select("dt", F.xxhash64("mid").alias("device"), F.inline(pairs))
    return rows.groupBy("dt", "attribute", "value").agg(F.hll_sketch_agg("device", F.lit(LOG_SLOTS)).alias("devices"))


def summary_table(spark: SparkSession, store_dir: str) -> PartitionedTable:
    return PartitionedTable(spark, store_dir, SUMMARY, "dt")


def add_devices(spark: SparkSession, device_days: DataFrame, attributes: list[str], store_dir: str) -> None:
    """Merge new or late ``device_days`` into the stored summaries. Only the days they belong to are read and rewritten."""
    new = summarised(device_days, attributes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = dedup.batch_days(new)
        if days:
            with files.writer_lock(spark, store_dir):
                table = summary_table(spark, store_dir)
                both = table.read(days).unionByName(new)
                table.replace(both.groupBy("dt", "attribute", "value").agg(F.hll_union_agg("devices").alias("devices")))
    finally:
        new.unpersist()


def estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("devices")).cast("double").alias("devices_estimate")


def devices_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Devices per attribute and value from day ``first`` to day ``last``, both included."""
    return summaries.where(F.to_date("dt").between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).groupBy("attribute", "value").agg(estimate())


def month_to_date(summaries: DataFrame) -> DataFrame:
    """For every summarised day, the devices per attribute and value since the first of its month."""
    # Days of one month differ in their last two digits only, so they compare as text.
    month = F.expr("left(dt, length(dt) - 3)").alias("month")
    days = summaries.select(month, F.col("dt").alias("upto")).distinct()
    so_far = summaries.select("*", month).join(days, "month").where("dt <= upto")
    return so_far.groupBy(F.col("upto").alias("dt"), "attribute", "value").agg(estimate())
