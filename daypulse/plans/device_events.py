"""Event logs of devices: the sessions they belong to and the items they list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypulse import schemas
from daypulse.functions import jsonlog
from daypulse.operators import parsing
from daypulse.plans.dau import _LINE_ROUTE_START, _REASON_SQL, TOPIC_KEYS, start_records
from daypulse.session import run_dir
from daypulse.sources.tables import read_table

EVENT_TOPIC = "app_event"


def device_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One session per start-up of a device: its events up to the next start-up, and its end.

    Resent copies of a line count once. Each device's time is cut into hours, so a busy
    device is many small groups; an hour learns from one row per earlier hour which session was open when it began.
    """
    lines = parsing.with_reject_reason(read_table(spark, tables_dir, "log_lines"), schema=schemas.ROUTE_JSON).where("reason is null")
    log = F.col("_log")
    starts = jsonlog.route(F.lit(True), log["start"]) == jsonlog.START
    marks = lines.select(log["common"]["mid"].alias("mid"), jsonlog.event_time_ms(log["ts"]).alias("ts"), starts.alias("starts"),
                         F.when(~starts, F.unhex(F.sha2("value", 256))).alias("event"))
    moments = marks.groupBy("mid", "ts").agg(F.bool_or("starts").alias("starts"), F.count_distinct("event").alias("events"))
    moments = moments.withColumn("hour", F.expr("ts div 3600000"))
    # Written once, since both steps below read it.
    written = f"{out_dir or run_dir(spark, 'device-sessions')}/moments"
    moments.write.mode("overwrite").parquet(written)
    moments = spark.read.schema(moments.schema).parquet(written)

    start_ts = F.when(F.col("starts"), F.col("ts"))
    earlier = Window.partitionBy("mid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("mid", "hour").agg(F.max(start_ts).alias("last_start"))
    hours = hours.select("mid", "hour", F.max("last_start").over(earlier).alias("open_start"))
    so_far = Window.partitionBy("mid", "hour").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    placed = moments.join(hours, ["mid", "hour"]).select(
        "mid", "ts", "events", F.coalesce(F.max(start_ts).over(so_far), "open_start").alias("start_ts"))
    return (placed.where("start_ts is not null").groupBy("mid", "start_ts")
                  .agg(F.sum("events").alias("events"), F.max("ts").alias("last_ts")))


SESSIONS_SQL = f"""
WITH logs AS (
  SELECT value, j, {_REASON_SQL} AS reason
  FROM (SELECT DISTINCT value, CASE WHEN json_valid(value) THEN value END AS j FROM log_lines)
), valid AS (
  SELECT json_extract_string(j, '$.common.mid') AS mid, CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts,
         {_LINE_ROUTE_START} AS starts
  FROM logs WHERE reason IS NULL
), sessions AS (
  SELECT DISTINCT mid, ts AS start_ts FROM valid WHERE starts
), placed AS (
  SELECT e.mid, s.start_ts, e.ts FROM (SELECT * FROM valid WHERE NOT starts) e
  ASOF JOIN sessions s ON e.mid = s.mid AND e.ts >= s.start_ts
)
SELECT s.mid, s.start_ts, count(p.ts) AS events, coalesce(max(p.ts), s.start_ts) AS last_ts
FROM sessions s LEFT JOIN placed p ON p.mid = s.mid AND p.start_ts = s.start_ts GROUP BY s.mid, s.start_ts
"""


def event_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per displayed item and per user action of the event topic.

    Valid and invalid records are written in the same pass: items to ``checked/rejected=false``, and
    records that fail a check, with the reason, to ``checked/rejected=true``.
    """
    checked = parsing.with_reason(parsing.with_parsed_events(start_records(spark, tables_dir, EVENT_TOPIC)))
    log = F.col("_log")

    def listed(member: str, kind: str, type_field: str):
        return F.transform(parsing.elements(log[member], type_field, "item"), lambda e, i: F.struct(
            F.lit(kind).alias("kind"), (i + 1).alias("pos"), e[type_field].alias("type"), e["item"].alias("item")))

    no_item = F.array(F.lit(None).cast("struct<kind:string,pos:int,type:string,item:string>"))
    items = F.when(F.col("reason").isNull(), F.concat(listed("displays", "display", "display_type"), listed("actions", "action", "action_id")))
    rows = checked.select(
        *TOPIC_KEYS, "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), log["common"]["mid"].alias("mid"),
        F.try_variant_get(log["page"], "$.page_id", "string").alias("page_id"), jsonlog.event_time_ms(log["ts"]).alias("ts"),
        F.explode(F.coalesce(items, no_item)).alias("i"))
    out = f"{out_dir or run_dir(spark, 'event-items')}/checked"
    rows = rows.select(*TOPIC_KEYS, "i.kind", "i.pos", "mid", "page_id", "i.type", "i.item", "ts", "reason", "value",
                       F.col("reason").isNotNull().alias("rejected"))
    rows.write.mode("overwrite").partitionBy("rejected").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).where("not rejected").drop("reason", "value", "rejected")


EVENT_ITEMS_SQL = f"""
WITH valid AS (
  SELECT * FROM (SELECT *, {_REASON_SQL} AS reason
                 FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM topic_records WHERE topic = 'app_event'))
  WHERE reason IS NULL
), members AS (
  SELECT *, 'display' AS kind, 'display_type' AS type_field, json_extract(j, '$.displays') AS listed FROM valid
  UNION ALL SELECT *, 'action', 'action_id', json_extract(j, '$.actions') FROM valid
), elements AS (
  SELECT *, unnest(range(CAST(json_array_length(listed) AS BIGINT))) AS idx FROM members WHERE json_type(listed) = 'ARRAY'
)
SELECT partition, "offset", kind, CAST(idx + 1 AS INTEGER) AS pos, json_extract_string(j, '$.common.mid') AS mid,
       json_extract_string(j, '$.page.page_id') AS page_id,
       json_extract_string(json_extract(listed, '$[' || idx || ']'), '$.' || type_field) AS type,
       json_extract_string(json_extract(listed, '$[' || idx || ']'), '$.item') AS item,
       CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts
FROM elements
"""
