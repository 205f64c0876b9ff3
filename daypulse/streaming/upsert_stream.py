"""Keyed document changes as a stream, merged into the store per micro-batch.

Each micro-batch is merged with the versioned upsert: the newest
(batch_id, pos) per id wins, so a change batch delivered twice, or a
micro-batch replayed after a restart, leaves the store unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daypulse.plans import upserts


def start_upsert_stream(changes: DataFrame, store_dir: str, checkpoint_dir: str,
                        trigger: str = "5 seconds", buckets: int = 64) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        upserts.merge_changes(batch.sparkSession, batch, store_dir, buckets, owner=checkpoint_dir)

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)
    return writer.start()
