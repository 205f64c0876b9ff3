"""Collector steps: archive raw lines verbatim and route them to topics.

The archive is written before any parsing, so malformed lines are kept
byte for byte. Routing reads the raw text: a start-up log is any JSON
object whose ``start`` member is neither JSON null nor ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypulse import schemas
from daypulse.functions import jsonlog, timecols
from daypulse.operators.parsing import _OBJ, _P, device_columns, with_parsed
from daypulse.operators.files import path_exists

ARCHIVE_COLUMNS = ["line_id", "received_at", "value", "ingest_dt"]


def with_ingest_day(lines: DataFrame) -> DataFrame:
    """Add ``ingest_dt``, the UTC day each line arrived."""
    return lines.withColumn("ingest_dt", timecols.utc_day(F.col("received_at")))


def routed(lines: DataFrame) -> DataFrame:
    """Lines with the parsed log (``_log``), ``route`` and start-up ``reason``.

    ``reason`` is set only for start-up lines that cannot become a device
    day; event and rejected lines carry null.
    """
    parsed = with_parsed(lines, "value", schemas.ROUTE_JSON)
    with_route = parsed.withColumn("route", jsonlog.route(F.col(_OBJ), F.col(_P)["start"]))
    reason = F.when(F.col("route") == jsonlog.START, jsonlog.reject_reason(F.col(_OBJ), F.col(_P)))
    return with_route.withColumn("reason", reason)


def route_counts(lines: DataFrame) -> DataFrame:
    """Lines per arrival day by route; start + event + rejected = lines."""
    r = routed(with_ingest_day(lines))
    count_of = lambda name: F.count(F.when(F.col("route") == name, 1)).alias(name)
    return (r.groupBy("ingest_dt")
             .agg(F.count("*").alias("lines"), count_of(jsonlog.START), count_of(jsonlog.EVENT),
                  count_of(jsonlog.REJECTED)))


def start_lines(lines: DataFrame, zone: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """(valid start-up lines as DAU fields, invalid start-up lines with reason).

    Both keep ``line_id`` and ``received_at``.
    """
    r = routed(lines).where(F.col("route") == jsonlog.START)
    valid = r.where(F.col("reason").isNull()).select("line_id", "received_at", *device_columns(zone))
    bad = r.where(F.col("reason").isNotNull()).select("line_id", "received_at", "reason", "value")
    return valid, bad


def archive_new_lines(spark: SparkSession, lines: DataFrame, archive_dir: str) -> None:
    """Append lines to a Parquet archive partitioned by ``ingest_dt``.

    Values stay unchanged, line breaks included. Lines whose ``line_id`` the
    archive already holds for their day are skipped, so re-running over the
    same lines adds no second copy.
    """
    staged = unwritten_lines(spark, with_ingest_day(lines).select(*ARCHIVE_COLUMNS), archive_dir)
    # Lines arrive in time order, so each input split spans few days and
    # writes few files: no shuffle of the raw lines is needed to cluster them.
    staged.write.mode("append").partitionBy("ingest_dt").parquet(archive_dir)


ARCHIVE_SCHEMA = T.StructType(schemas.LOG_LINES.fields + [T.StructField("ingest_dt", T.StringType())])
ROUTES_SCHEMA = T.StructType(ARCHIVE_SCHEMA.fields + [T.StructField("route", T.StringType())])


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_dir)


def read_routes(spark: SparkSession, routes_dir: str) -> DataFrame:
    """Routed lines; ``route=start`` and ``route=event`` are the topic outputs."""
    return spark.read.schema(ROUTES_SCHEMA).parquet(routes_dir)


def unwritten_lines(spark: SparkSession, lines: DataFrame, written_dir: str) -> DataFrame:
    """``lines`` whose ``line_id`` the table in ``written_dir`` lacks for their arrival day."""
    if not path_exists(spark, written_dir):
        return lines
    days = [r["ingest_dt"] for r in lines.select("ingest_dt").distinct().collect()]
    held = spark.read.schema("line_id bigint, ingest_dt string").parquet(written_dir).where(F.col("ingest_dt").isin(days))
    return lines.join(held, ["ingest_dt", "line_id"], "left_anti")


def write_routes(spark: SparkSession, lines: DataFrame, routes_dir: str) -> None:
    """Write each line under its route: ``route=start`` and ``route=event``
    are the two topic outputs, ``route=rejected`` is a quarantine that feeds
    no topic. One parse and one pass over the lines; those routed before are skipped.
    """
    r = routed(unwritten_lines(spark, with_ingest_day(lines), routes_dir)).select("line_id", "received_at", "value", "ingest_dt", "route")
    r.write.mode("append").partitionBy("route").parquet(routes_dir)


def topic_messages(lines: DataFrame, start_topic: str = "app_start", event_topic: str = "app_event") -> DataFrame:
    """Routed lines as (topic, value) messages for a Kafka sink.

    Start-up lines go to ``start_topic`` and event lines to ``event_topic``
    with the value unchanged and no key; rejected lines are not sent.
    """
    r = routed(lines).where(F.col("route") != jsonlog.REJECTED)
    topic = F.when(F.col("route") == jsonlog.START, F.lit(start_topic)).otherwise(F.lit(event_topic))
    return r.select(topic.alias("topic"), "value")


def send_to_topics(lines: DataFrame, servers: str, start_topic: str = "app_start",
                   event_topic: str = "app_event") -> None:
    """Send routed lines to Kafka (batch); each message carries its topic."""
    (topic_messages(lines, start_topic, event_topic).write.format("kafka")
        .option("kafka.bootstrap.servers", servers).save())
