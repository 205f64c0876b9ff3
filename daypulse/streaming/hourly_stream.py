"""Per-day, per-hour first-visit counts kept up to date from the DAU table.

A streaming aggregation reads the stored daily-device table as it grows
(new files only) and counts rows per (dt, hr) in the state store. In update
mode each micro-batch emits the changed (dt, hr) totals, which replace
their rows in a dt-partitioned counts table. The totals are absolute, so a
replayed micro-batch writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from daypulse import schemas
from daypulse.operators import upsert
from daypulse.operators.partitioned_table import PartitionedTable

HOURLY = T.StructType([T.StructField("dt", T.StringType()), T.StructField("hr", T.StringType()),
                       T.StructField("devices", T.LongType())])


def start_hourly_stream(spark: SparkSession, table_dir: str, hourly_dir: str, checkpoint_dir: str,
                        trigger: str = "5 seconds") -> StreamingQuery:
    # Appended rows only: files that a compaction wrote hold the same rows again.
    rows = spark.readStream.schema(schemas.DAU_ROW).parquet(f"{table_dir}/rows/*/in_partition=*")
    counts = rows.groupBy("dt", "hr").agg(F.count("*").alias("devices"))

    def replace(batch: DataFrame, batch_id: int) -> None:
        upsert.replace_partitions(batch.sparkSession, batch.select("dt", "hr", "devices"), hourly_dir,
                                  "dt", ["dt", "hr"], HOURLY, owner=checkpoint_dir)

    writer = (counts.writeStream.outputMode("update").foreachBatch(replace)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)
    return writer.start()


def read_hourly(spark: SparkSession, hourly_dir: str) -> DataFrame:
    return PartitionedTable(spark, hourly_dir, HOURLY, "dt").read().select("dt", "hr", "devices")
