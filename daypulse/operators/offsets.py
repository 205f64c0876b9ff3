"""Topic read positions: consumed ranges, resume points and commits.

A position is the next offset to read, inclusive. Positions are one row
per (topic, group, partition), so joining them to records is a join with a
partition-count-sized side.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per (topic, partition): first offset, exclusive end offset, records."""
    return (records.groupBy("topic", "partition")
                   .agg(F.min("offset").alias("from_offset"),
                        (F.max("offset") + 1).alias("until_offset"),
                        F.count("*").alias("records")))


def unread_records(records: DataFrame, positions: DataFrame, topic: str, group: str) -> DataFrame:
    """Records of ``topic`` at or after ``group``'s saved position.

    A partition without a saved position is read from its smallest offset;
    positions of other groups or topics have no effect. The positions become plain
    conditions on the records, so the scan leaves out what was read before.
    """
    saved = (positions.where((F.col("topic") == topic) & (F.col("group_id") == group))
                      .groupBy("partition").agg(F.max("next_offset").alias("start")).where("start is not null").collect())  # one row per topic partition
    wanted = F.col("topic") == topic
    if saved:
        at_or_after = reduce(or_, ((F.col("partition") == r["partition"]) & (F.col("offset") >= r["start"]) for r in saved))
        wanted &= at_or_after | ~F.col("partition").isin([r["partition"] for r in saved])
    return records.where(wanted)


def committed_positions(positions: DataFrame, consumed: DataFrame, topic: str, group: str) -> DataFrame:
    """The full positions table after a batch has been written.

    Partitions the batch read move to their exclusive end offset; other
    partitions of the group keep their position, and other groups and
    topics are returned unchanged.
    """
    moved = (consumed.select("partition", F.col("until_offset").alias("_moved")))
    ours = positions.where((F.col("topic") == topic) & (F.col("group_id") == group)).dropDuplicates(["partition"])
    others = positions.where(~((F.col("topic") == topic) & (F.col("group_id") == group))).dropDuplicates(
        ["topic", "group_id", "partition"])
    kept = (ours.join(moved, "partition", "full_outer")
                .select(F.lit(topic).alias("topic"), F.lit(group).alias("group_id"), "partition",
                        F.coalesce("_moved", "next_offset").alias("next_offset")))
    return others.select("topic", "group_id", "partition", "next_offset").unionByName(kept)
