"""Continuous daily-active-device job over the start-up topic.

Each micro-batch is parsed once; invalid records are quarantined with their
reason; the batch's first visit per (dt, mid) is anti-joined against the
stored table (only the days the batch touches) and the new rows are
appended under their dt. No late row is ever dropped: the seen-device set
is the table itself, so lateness has no limit.

Exactly once: Structured Streaming commits the read positions only after
``foreachBatch`` returns, and every write of a batch is idempotent - the
anti-join makes a replayed batch append nothing, and per-batch side outputs
(rejects, consumed offset ranges, metrics) overwrite their own folder. The
metrics come last and mark the batch complete. Batch numbers start at 0 again
with a new checkpoint, so that folder is named by the stream's id as well.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daypulse import schemas
from daypulse.functions import timecols
from daypulse.operators import dedup, files, offsets, parsing
from daypulse.operators.partitioned_table import PartitionedTable
from daypulse.plans.dau import TOPIC_KEYS, TOPIC_ORDER, device_days_table
from daypulse.session import shared_dir

METRICS_SCHEMA = "records bigint, valid bigint, kept bigint, written bigint"


class DauStreamWriter:
    """The ``foreachBatch`` body; holds the output folders."""

    def __init__(self, out_dir: str, checkpoint_dir: str | None = None, compact_every: int = 0):
        self.compact_every = compact_every
        self.checkpoint = checkpoint_dir
        self.table = f"{out_dir}/dau"
        self.rejects = f"{out_dir}/rejects"
        self.metrics = f"{out_dir}/metrics"
        self.positions = f"{out_dir}/positions"
        self.late = f"{out_dir}/late"
        self._device_days: PartitionedTable | None = None

    def stream_id(self, spark: SparkSession) -> str:
        """The id that the stream keeps in its checkpoint for life."""
        if self.checkpoint is None:
            return "none"
        return json.loads(spark.read.text(f"{self.checkpoint}/metadata").first()[0])["id"]

    @staticmethod
    def arrival(batch: DataFrame) -> list[str]:
        """The column of arrival times if the records have one."""
        return [c for c in batch.columns if c == "arrived_at"]

    def device_days(self, spark: SparkSession) -> PartitionedTable:
        """The stored table; one object for life, as it removes the files that it replaced."""
        if self._device_days is None:
            self._device_days = device_days_table(spark, self.table, self.checkpoint or "")
        return self._device_days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        part = f"stream={self.stream_id(spark)}/batch_id={batch_id}"
        done = f"{self.metrics}/{part}"
        if files.path_exists(spark, done):
            return  # every write of this batch finished before; metrics come last
        checked = parsing.with_reject_reason(batch)
        slim = checked.select("topic", *TOPIC_KEYS, *self.arrival(batch), "reason",
                              F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
                              *parsing.device_columns()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            slim.where(F.col("reason").isNotNull()).select(*TOPIC_KEYS, "reason", "value") \
                .write.mode("overwrite").parquet(f"{self.rejects}/{part}")
            order = [*self.arrival(batch), *TOPIC_KEYS] if self.arrival(batch) else TOPIC_ORDER
            firsts = dedup.with_doc_id(dedup.first_per_key(slim.where(F.col("reason").isNull()), dedup.DEVICE_DAY, order, dedup.PAYLOAD)) \
                .persist(StorageLevel.MEMORY_AND_DISK)
            table = self.device_days(spark)
            name = part.replace("/", "-")
            # Fixed before the append, so later reads of `new` never see it. What a stopped attempt at this
            # batch has stored is no history, so a replay keeps the same rows.
            new = dedup.new_against_history(firsts, table.read(dedup.batch_days(firsts), without=name)).checkpoint(eager=True)
            if self.arrival(batch) and not files.path_exists(spark, f"{self.late}/{part}/_SUCCESS"):
                # Counted before the append: a replay that finds the rows stored keeps the first count.
                late_rows(new).write.mode("overwrite").parquet(f"{self.late}/{part}")
            stored = table.append(new, name=name)
            # The consumed range of each partition, saved with this batch's writes.
            offsets.offset_ranges(slim).write.mode("overwrite").parquet(f"{self.positions}/{part}")
            records, valid = slim.agg(F.count("*"), F.count(F.when(F.col("reason").isNull(), 1))).first()
            metrics = spark.createDataFrame([(records, valid, new.count(), stored.count())], METRICS_SCHEMA)
            metrics.write.mode("overwrite").parquet(done)
            firsts.unpersist()
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                table.compact()
        finally:
            slim.unpersist()


def late_rows(stored: DataFrame) -> DataFrame:
    """Per day of arrival and earlier event day: rows stored after their day was over."""
    days = stored.select(timecols.utc_day(F.col("arrived_at")).alias("arrived_dt"), F.col("dt"))
    # Years beyond 9999 have a sign and more digits, so days are compared as dates.
    return days.where(F.to_date("dt") < F.to_date("arrived_dt")).groupBy("arrived_dt", "dt").agg(F.count("*").alias("late_rows"))


def start_dau_stream(records: DataFrame, out_dir: str, checkpoint_dir: str,
                     trigger: str = "5 seconds", compact_every: int = 0) -> StreamingQuery:
    """Start the job on a streaming frame of start-up topic records.

    ``trigger`` is a processing-time interval, or ``"available_now"`` to
    process everything available and stop (backfill, catch-up, tests). Records with
    ``arrived_at`` are stored by arrival, and late ones are counted. Every ``compact_every``
    micro-batches the table's small files are put together; 0 leaves that to others.
    """
    writer = records.writeStream.foreachBatch(DauStreamWriter(out_dir, checkpoint_dir, compact_every)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)
    return writer.start()


def read_dau(spark: SparkSession, out_dir: str) -> DataFrame:
    return device_days_table(spark, f"{out_dir}/dau").read().select(*schemas.DAU_FIELDS)


def read_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA + ", stream string, batch_id bigint") \
        .parquet(f"{out_dir}/metrics").select("batch_id", "records", "valid", "kept", "written")


def read_positions(spark: SparkSession, out_dir: str, group: str) -> DataFrame:
    """Next offset per topic partition after every completed batch, as a
    read-positions table for ``group`` (one row per topic and partition)."""
    ranges = spark.read.schema("topic string, partition int, from_offset bigint, until_offset bigint, "
                               "records bigint, stream string, batch_id bigint").parquet(f"{out_dir}/positions")
    done = spark.read.schema(METRICS_SCHEMA + ", stream string, batch_id bigint").parquet(f"{out_dir}/metrics")
    return (ranges.join(done, ["stream", "batch_id"], "left_semi").groupBy("topic", "partition")
                  .agg(F.max("until_offset").alias("next_offset"))
                  .select("topic", F.lit(group).alias("group_id"), "partition", "next_offset"))


def read_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """Late rows per day of arrival and event day, over all micro-batches."""
    counts = spark.read.schema("arrived_dt string, dt string, late_rows bigint").parquet(f"{out_dir}/late/*/*")
    return counts.groupBy("arrived_dt", "dt").agg(F.sum("late_rows").alias("late_rows"))
