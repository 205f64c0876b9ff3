"""What devices do after they see something: actions on displayed items, and pages reached in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.functions import jsonlog, timecols
from daypulse.operators import parsing
from daypulse.plans.dau import _LINE_ROUTE_START, _REASON_SQL
from daypulse.session import run_dir
from daypulse.sources.tables import read_table

BUYING_PATH = ("good_detail", "cart", "trade", "payment")


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid event lines as ``mid``, ``ts`` and the parsed log ``_log``."""
    checked = parsing.with_reason(parsing.with_parsed_events(read_table(spark, tables_dir, "log_lines")))
    log = F.col("_log")
    events = checked.where(F.col("reason").isNull() & (jsonlog.route(F.lit(True), log["start"]) == jsonlog.EVENT))
    return events.select(log["common"]["mid"].alias("mid"), jsonlog.event_time_ms(log["ts"]).alias("ts"), log)


def item_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per displayed item, the devices that saw it and those that acted on it then or later.

    A device acted after it saw an item if its last action on it is no earlier than the first display. Both
    times come from one aggregate, so popular items and busy devices are combined before the shuffle.
    """
    def marks(member: str, shown: bool):
        return F.transform(parsing.elements(F.col("_log")[member], "item"),
                           lambda e: F.struct(e["item"].alias("item"), F.lit(shown).alias("shown")))

    seen = event_lines(spark, tables_dir).select("mid", "ts", F.inline(F.concat(marks("displays", True), marks("actions", False))))
    devices = seen.where("item is not null").groupBy("item", "mid").agg(
        F.min(F.when(F.col("shown"), F.col("ts"))).alias("first_shown"), F.max(F.when(~F.col("shown"), F.col("ts"))).alias("last_action"))
    return (devices.where("first_shown is not null").groupBy("item")
                   .agg(F.count("*").alias("viewers"), F.count_if(F.col("last_action") >= F.col("first_shown")).alias("actors")))


_EVENT_LINES_CTE = f"""
events AS (
  SELECT j, json_extract_string(j, '$.common.mid') AS mid, CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts
  FROM (SELECT j, {_REASON_SQL} AS reason FROM (SELECT CASE WHEN json_valid(value) THEN value END AS j FROM log_lines))
  WHERE reason IS NULL AND NOT ({_LINE_ROUTE_START})
)"""

ITEM_CONVERSION_SQL = f"""
WITH {_EVENT_LINES_CTE}, members AS (
  SELECT mid, ts, true AS shown, json_extract(j, '$.displays') AS listed FROM events
  UNION ALL SELECT mid, ts, false, json_extract(j, '$.actions') FROM events
), marks AS (
  SELECT mid, ts, shown, json_extract_string(unnest(json_extract(listed, '$[*]')), '$.item') AS item
  FROM members WHERE json_type(listed) = 'ARRAY'
), displays AS (
  SELECT item, mid, min(ts) AS ts FROM marks WHERE shown AND item IS NOT NULL GROUP BY item, mid
)
SELECT d.item, count(*) AS viewers, count(*) FILTER (WHERE a.ts >= d.ts) AS actors
FROM displays d LEFT JOIN (SELECT item, mid, max(ts) AS ts FROM marks WHERE NOT shown GROUP BY item, mid) a
  ON a.item = d.item AND a.mid = d.mid
GROUP BY d.item
"""


def page_funnel(spark: SparkSession, tables_dir: str, pages: tuple[str, ...] = BUYING_PATH, out_dir: str | None = None) -> DataFrame:
    """Per day, how many devices reach each of ``pages`` in order.

    A step is reached at the first view of its page after the step before. The views are parsed and written once; each
    step then joins them with one row per device and day, so no device's views are gathered in memory.
    """
    page = F.try_variant_get(F.col("_log")["page"], "$.page_id", "string")
    viewed = event_lines(spark, tables_dir).select(timecols.day_of(timecols.utc_wallclock_ms(F.col("ts"))).alias("dt"), "mid", "ts", page.alias("page_id"))
    # Of other pages only the day matters.
    of_path = lambda c: F.when(F.col("page_id").isin(*pages), F.col(c)).alias(c)
    views = viewed.where("page_id is not null").select("dt", of_path("mid"), of_path("ts"), of_path("page_id")).distinct()
    written = f"{out_dir or run_dir(spark, 'page-funnel')}/views"
    views.write.mode("overwrite").parquet(written)
    views = spark.read.schema(views.schema).parquet(written)

    at_page = lambda name: views.where(F.col("page_id") == name)
    reached = at_page(pages[0]).groupBy("dt", "mid").agg(F.min("ts").alias("at")).withColumn("steps", F.lit(1))
    for name in pages[1:]:
        later = at_page(name).select("dt", "mid", "ts")
        # A device that misses a step has no time any more, and no view is later than that.
        reached = (reached.join(later, (reached["dt"] == later["dt"]) & (reached["mid"] == later["mid"]) & (later["ts"] > reached["at"]), "left")
                          .groupBy(reached["dt"], reached["mid"], "steps").agg(F.min("ts").alias("at"))
                          .select("dt", "mid", "at", (F.col("steps") + F.col("at").isNotNull().cast("int")).alias("steps")))
    days = views.select("dt", F.lit(0).alias("steps")).distinct().unionByName(reached.select("dt", "steps"))
    counts = days.groupBy("dt").agg(*(F.count_if(F.col("steps") >= k).alias(f"reached_{k}") for k in range(1, len(pages) + 1)))
    rows = (F.struct(F.lit(k).alias("step"), F.lit(name).alias("page_id"), F.col(f"reached_{k}").alias("devices")) for k, name in enumerate(pages, 1))
    return counts.select("dt", F.inline(F.array(*rows)))


BUYING_PATH_SQL = f"""
WITH {_EVENT_LINES_CTE}, views AS (
  SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS dt, mid, ts, json_extract_string(j, '$.page.page_id') AS page_id
  FROM events WHERE json_extract_string(j, '$.page.page_id') IS NOT NULL
), first AS (
  SELECT dt, mid, min(ts) AS ts FROM views WHERE page_id = 'good_detail' GROUP BY dt, mid
), second AS (
  SELECT dt, mid, min(v.ts) AS ts FROM views v JOIN first s USING (dt, mid) WHERE page_id = 'cart' AND v.ts > s.ts GROUP BY dt, mid
), third AS (
  SELECT dt, mid, min(v.ts) AS ts FROM views v JOIN second s USING (dt, mid) WHERE page_id = 'trade' AND v.ts > s.ts GROUP BY dt, mid
), fourth AS (
  SELECT dt, mid, min(v.ts) AS ts FROM views v JOIN third s USING (dt, mid) WHERE page_id = 'payment' AND v.ts > s.ts GROUP BY dt, mid
), reached AS (
  SELECT 1 AS step, dt, mid FROM first UNION ALL SELECT 2, dt, mid FROM second
  UNION ALL SELECT 3, dt, mid FROM third UNION ALL SELECT 4, dt, mid FROM fourth
)
SELECT d.dt, p.step, p.page_id, count(r.mid) AS devices
FROM (SELECT DISTINCT dt FROM views) d
CROSS JOIN (VALUES (1, 'good_detail'), (2, 'cart'), (3, 'trade'), (4, 'payment')) p(step, page_id)
LEFT JOIN reached r ON r.dt = d.dt AND r.step = p.step
GROUP BY d.dt, p.step, p.page_id
"""
