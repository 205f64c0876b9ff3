"""Log collection as a stream: two queries over one line source.

The archive query writes every raw line, unchanged, partitioned by arrival
day; the routing query writes start and event lines to their topic outputs
and rejected lines to a quarantine, partitioned by route. File sinks log
their committed files next to the data, and each query has its own
checkpoint, so a restart neither loses nor repeats a line. Published to live
topics instead, a line can arrive a second time after a crash, but none is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daypulse.operators import routing


def _trigger(writer, trigger: str):
    return writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)


def _archive_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: str) -> StreamingQuery:
    archive = routing.with_ingest_day(lines).select(*routing.ARCHIVE_COLUMNS)
    return _trigger(archive.writeStream.format("parquet").partitionBy("ingest_dt")
                    .option("checkpointLocation", f"{checkpoint_dir}/archive"), trigger).start(f"{out_dir}/archive")


def start_collect_streams(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                          trigger: str = "5 seconds") -> list[StreamingQuery]:
    routed = (routing.routed(routing.with_ingest_day(lines))
                     .select("line_id", "received_at", "value", "ingest_dt", "route"))
    routes = _trigger(routed.writeStream.format("parquet").partitionBy("route")
                      .option("checkpointLocation", f"{checkpoint_dir}/routes"), trigger).start(f"{out_dir}/routes")
    return [_archive_stream(lines, out_dir, checkpoint_dir, trigger), routes]


def start_publish_streams(lines: DataFrame, out_dir: str, checkpoint_dir: str, servers: str | None = None,
                          trigger: str = "5 seconds") -> list[StreamingQuery]:
    """Archive every line and publish start-up and event lines to their topics, with the value unchanged and no key.

    ``servers`` are those of the live topics. Without them the same messages go to files in ``messages/``, by topic.
    """
    messages = routing.topic_messages(lines).writeStream.option("checkpointLocation", f"{checkpoint_dir}/messages")
    if servers:
        published = _trigger(messages.format("kafka").option("kafka.bootstrap.servers", servers), trigger).start()
    else:
        published = _trigger(messages.format("parquet").partitionBy("topic"), trigger).start(f"{out_dir}/messages")
    return [_archive_stream(lines, out_dir, checkpoint_dir, trigger), published]
