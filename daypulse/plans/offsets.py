"""Consumer positions over the topic records: ranges, resume and commit."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse import schemas
from daypulse.operators import files, offsets
from daypulse.plans import dau
from daypulse.session import run_dir
from daypulse.sources.tables import read_table

DEFAULT_TOPIC, DEFAULT_GROUP = "app_start", "daily_devices"


def offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumed range of each topic partition, the whole table being one batch."""
    return offsets.offset_ranges(read_table(spark, tables_dir, "topic_records"))


RANGES_SQL = """
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS records
FROM topic_records GROUP BY topic, partition
"""


def offset_resume(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                  group: str = DEFAULT_GROUP) -> DataFrame:
    """What resuming ``group`` on ``topic`` reads: the range per partition."""
    unread = offsets.unread_records(read_table(spark, tables_dir, "topic_records"),
                                    read_table(spark, tables_dir, "read_positions"), topic, group)
    return offsets.offset_ranges(unread)


_UNREAD_CTE = """
saved AS (
  SELECT partition, max(next_offset) AS start FROM read_positions
  WHERE topic = 'app_start' AND group_id = 'daily_devices' GROUP BY partition
), unread AS (
  SELECT r.* FROM topic_records r LEFT JOIN saved s ON s.partition = r.partition
  WHERE r.topic = 'app_start' AND (s.start IS NULL OR r."offset" >= s.start)
)"""

RESUMED_RANGES_SQL = "WITH " + _UNREAD_CTE + """
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS records
FROM unread GROUP BY topic, partition
"""


def position_commit(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                    group: str = DEFAULT_GROUP, out_dir: str | None = None) -> DataFrame:
    """Consume ``group``'s unread records as one batch, then save its positions.

    With the ``out_dir`` of earlier commits, the batch starts at the positions
    saved last. Its new devices are added to ``dau/`` first. Only then is a
    complete new version of the positions table written to a folder of its
    own; readers take the newest finished version, so they see the old or the
    new positions, never a mix, and a crash before the commit replays the batch.
    """
    out = out_dir or run_dir(spark, "positions")
    records = read_table(spark, tables_dir, "topic_records")
    version = saved_version(spark, out)
    positions = (read_positions(spark, out, version) if version else read_table(spark, tables_dir, "read_positions"))
    unread = offsets.unread_records(records, positions, topic, group).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dau.append_new_devices(spark, dau.first_visits(unread), f"{out}/dau")
        consumed = offsets.offset_ranges(unread)
        new_positions = offsets.committed_positions(positions, consumed, topic, group)
        # An unfinished version of a crashed commit is written over.
        new_positions.coalesce(1).write.mode("overwrite").parquet(f"{out}/positions/{version + 1}")
    finally:
        unread.unpersist()
    return read_positions(spark, out, version + 1)


def saved_version(spark: SparkSession, out_dir: str) -> int:
    """Number of the newest finished positions table under ``out_dir``; 0 if there is none."""
    version = 0
    while files.path_exists(spark, f"{out_dir}/positions/{version + 1}/_SUCCESS"):
        version += 1
    return version


def read_positions(spark: SparkSession, out_dir: str, version: int) -> DataFrame:
    return spark.read.schema(schemas.READ_POSITIONS).parquet(f"{out_dir}/positions/{version}")


COMMITTED_POSITIONS_SQL = "WITH " + _UNREAD_CTE + """,
moved AS (SELECT partition, max("offset") + 1 AS next_offset FROM unread GROUP BY partition),
ours AS (
  SELECT DISTINCT partition, next_offset FROM read_positions WHERE topic = 'app_start' AND group_id = 'daily_devices'
)
SELECT DISTINCT topic, group_id, partition, next_offset FROM read_positions
WHERE NOT (topic = 'app_start' AND group_id = 'daily_devices')
UNION ALL
SELECT 'app_start', 'daily_devices', coalesce(m.partition, o.partition), coalesce(m.next_offset, o.next_offset)
FROM moved m FULL OUTER JOIN ours o ON o.partition = m.partition
"""


def stream_start_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and consumer group, the JSON document from which a live stream of the topic resumes.

    It names every partition with its saved position, or -2 (earliest) where the group has none,
    and is what ``sources.streams.topic_kafka_stream`` takes as ``starting_offsets``.
    """
    saved = read_table(spark, tables_dir, "read_positions").select("topic", "group_id", "partition", "next_offset")
    known = read_table(spark, tables_dir, "topic_records").select("topic", "partition").distinct()
    unsaved = saved.select("topic", "group_id").distinct().join(known, "topic") \
                   .select("topic", "group_id", "partition", F.lit(None).cast("bigint").alias("next_offset"))
    starts = saved.unionByName(unsaved).groupBy("topic", "group_id", "partition").agg(
        F.coalesce(F.max("next_offset"), F.lit(-2)).alias("next_offset"))
    in_order = F.sort_array(F.collect_list(F.struct("partition", "next_offset")))
    by_partition = F.map_from_entries(F.transform(in_order, lambda p: F.struct(p["partition"].cast("string"), p["next_offset"])))
    return starts.groupBy("topic", "group_id").agg(by_partition.alias("starts")) \
                 .select("topic", "group_id", F.to_json(F.create_map("topic", "starts")).alias("start"))


START_DOCUMENTS_SQL = """
WITH named AS (
  SELECT topic, group_id, partition, next_offset FROM read_positions
  UNION ALL
  SELECT g.topic, g.group_id, r.partition, NULL
  FROM (SELECT DISTINCT topic, group_id FROM read_positions) g JOIN (SELECT DISTINCT topic, partition FROM topic_records) r USING (topic)
), starts AS (
  SELECT topic, group_id, partition, coalesce(max(next_offset), -2) AS n FROM named GROUP BY ALL
)
SELECT topic, group_id,
       '{' || CAST(to_json(topic) AS VARCHAR) || ':{' || string_agg('"' || partition || '":' || n, ',' ORDER BY partition) || '}}' AS start
FROM starts GROUP BY topic, group_id
"""
