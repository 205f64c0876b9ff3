"""Totals of days that are over, with a set of seen devices per day that is forgotten as a whole.

Every valid start-up record of an event day keeps that day's set alive, also one of a device
seen before. When none has arrived for a day's length, the set is closed: its total is published
and its devices are dropped. A record that arrives later opens a new set. Arrival times
are the clock, so catching up after a stop gives the same sets as running all the time.

The devices lie in a table with one partition per set, so dropping a set touches no other, and a
micro-batch reads only the sets that it adds to. What is known about open sets is written
anew by every micro-batch under its number. A repeated micro-batch starts from the number
before its own and finds its devices written under its name, so it counts nothing twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from daypulse.operators import files, parsing
from daypulse.operators.partitioned_table import PartitionedTable
from daypulse.session import shared_dir

IDLE = "24 hours"
SETS_SCHEMA = "dt string, opened_at timestamp, last_at timestamp, day_set string, is_open boolean"
TOTALS_SCHEMA = "dt string, opened_at timestamp, last_at timestamp, devices bigint"
DEVICES_SCHEMA = T.StructType([T.StructField("day_set", T.StringType()), T.StructField("mid", T.StringType())])


def after(moment: Column, idle: str) -> Column:
    return moment + F.expr(f"INTERVAL {idle}")


def day_sets(rows: DataFrame, before: DataFrame, idle: str = IDLE) -> DataFrame:
    """Sets (``dt``, ``opened_at``, ``last_at``) after ``rows`` arrived while the sets ``before`` were open."""
    # A session ends just before its gap does, and a record exactly that late still belongs to the set.
    runs = (rows.groupBy("dt", F.session_window("arrived_at", f"{idle} 1 microsecond")).agg(F.max("arrived_at").alias("last_at"))
                .select("dt", F.col("session_window.start").alias("opened_at"), "last_at"))
    # From here on there is one row per set and batch, however many records it has.
    in_order = Window.partitionBy("dt").orderBy("opened_at")
    upto = F.max("last_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("opened_at") > after(upto, idle), F.lit(True)).cast("int")
    numbered = before.select("dt", "opened_at", "last_at").unionByName(runs).withColumn("opens", opens)
    return (numbered.withColumn("number", F.sum("opens").over(in_order)).groupBy("dt", "number")
                    .agg(F.min("opened_at").alias("opened_at"), F.max("last_at").alias("last_at")).drop("number"))


class DayCloser:
    """The ``foreachBatch`` body. Its state lives with the checkpoint, since batch numbers do."""

    def __init__(self, out_dir: str, checkpoint_dir: str, idle: str = IDLE):
        self.closed, self.state, self.idle = f"{out_dir}/closed", f"{checkpoint_dir}/day-sets", idle
        self._devices: PartitionedTable | None = None

    def devices(self, spark: SparkSession) -> PartitionedTable:
        if self._devices is None:
            self._devices = PartitionedTable(spark, f"{self.state}/devices", DEVICES_SCHEMA, "day_set", owner=self.state)
        return self._devices

    def sets(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The sets as micro-batch ``batch_id`` left them."""
        if batch_id < 0:
            return spark.createDataFrame([], SETS_SCHEMA)
        return spark.read.schema(SETS_SCHEMA).parquet(f"{self.state}/sets/{batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        seen = self.devices(spark)
        if not files.path_exists(spark, f"{self.state}/sets/{batch_id}/_SUCCESS"):
            rows = parsing.device_days(batch, ["arrived_at"]).select("dt", "mid", "arrived_at").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self._add(spark, rows, batch_id, batch.agg(F.max("arrived_at")).first()[0])
            finally:
                rows.unpersist()
        seen.drop([r["day_set"] for r in self.sets(spark, batch_id).where("not is_open").collect()])  # one row per closed day

    def _add(self, spark: SparkSession, rows: DataFrame, batch_id: int, clock) -> None:
        seen = self.devices(spark)
        name = F.concat_ws("_", "dt", F.unix_micros("opened_at"))
        is_open = F.coalesce(after(F.col("last_at"), self.idle) >= F.lit(clock), F.lit(True))
        before = self.sets(spark, batch_id - 1).where("is_open")
        sets = day_sets(rows, before, self.idle).select("dt", "opened_at", "last_at", name.alias("day_set"), is_open.alias("is_open"))
        sets = sets.checkpoint(eager=True)
        own = rows.withColumnRenamed("dt", "of_dt").join(
            sets, (F.col("of_dt") == F.col("dt")) & F.col("arrived_at").between(F.col("opened_at"), F.col("last_at")))
        devices = own.select("day_set", "mid").distinct().checkpoint(eager=True)
        touched = [r[0] for r in devices.select("day_set").distinct().collect()]  # one row per event day
        seen.append(devices.join(seen.read(touched), ["day_set", "mid"], "left_anti"), name=f"batch-{batch_id}")
        totals(sets.where("not is_open"), seen).write.mode("overwrite").parquet(f"{self.closed}/batch_id={batch_id}")
        # Written last, it marks the micro-batch as done.
        sets.write.mode("overwrite").parquet(f"{self.state}/sets/{batch_id}")


def totals(sets: DataFrame, seen: PartitionedTable) -> DataFrame:
    """``sets`` with their number of ``devices``."""
    counts = seen.read([r[0] for r in sets.select("day_set").collect()]).groupBy("day_set").agg(F.count("*").alias("devices"))
    return sets.join(counts, "day_set").select("dt", "opened_at", "last_at", "devices")


def start_closing_stream(records: DataFrame, out_dir: str, checkpoint_dir: str, trigger: str = "5 seconds",
                         idle: str = IDLE) -> StreamingQuery:
    """Start the job on start-up records with ``arrived_at``, delivered in that order."""
    writer = records.writeStream.foreachBatch(DayCloser(out_dir, checkpoint_dir, idle)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)
    return writer.start()


def read_totals(spark: SparkSession, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """The published totals, and those of the sets still open."""
    closer = DayCloser(out_dir, checkpoint_dir)
    path, fs = files.file_system(spark, f"{closer.state}/sets")
    done = [int(f.getPath().getName()) for f in fs.listStatus(path)] if fs.exists(path) else []
    done = [n for n in done if files.path_exists(spark, f"{closer.state}/sets/{n}/_SUCCESS")]
    still_open = closer.sets(spark, max(done, default=-1)).where("is_open")
    published = (spark.read.schema(TOTALS_SCHEMA).parquet(*(f"{closer.closed}/batch_id={n}" for n in done)) if done
                 else spark.createDataFrame([], TOTALS_SCHEMA))
    return published.unionByName(totals(still_open, closer.devices(spark)))
