"""Reports over the start-up topic: rolling active devices and start-up times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypulse.functions import jsonlog
from daypulse.operators import parsing
from daypulse.plans.dau import CHECKED_START_RECORDS_CTE, start_records


def dau_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices of each day, of the 7 days and of the 28 days that end with it.

    A device that is active on a day counts in every window that ends from then
    until the window has passed the day or the device is active again. So each device-day adds one where
    that stretch starts and takes one away where it ends, and running sums over the days give the counts.
    """
    active = parsing.device_days(start_records(spark, tables_dir), []) \
        .select(F.expr("(ts - pmod(ts, 86400000)) div 86400000").alias("at"), "dt", "mid").distinct()
    again = F.lead("at").over(Window.partitionBy("mid").orderBy("at"))
    step = lambda at, dt, day, week, month: F.struct(at.alias("at"), dt.alias("dt"), F.lit(day).alias("day"),
                                                     F.lit(week).alias("week"), F.lit(month).alias("month"))
    at, none = F.col("at"), F.lit(None).cast("string")
    steps = active.withColumn("again", again).select(F.inline(F.array(
        step(at, F.col("dt"), 1, 1, 1), step(F.least(at + 7, "again"), none, 0, -1, 0),
        step(F.least(at + 28, "again"), none, 0, 0, -1))))
    by_day = steps.groupBy("at").agg(F.max("dt").alias("dt"), *(F.sum(c).alias(c) for c in ("day", "week", "month")))
    # One row per calendar day is left, few enough for one ordered pass.
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (by_day.select("dt", "day", F.sum("week").over(so_far).alias("week"), F.sum("month").over(so_far).alias("month"))
                  .where("dt is not null"))


ROLLING_DEVICES_SQL = f"""
WITH {CHECKED_START_RECORDS_CTE}, seen AS (
  SELECT DISTINCT dt, mid, (ts - ((ts % 86400000) + 86400000) % 86400000) // 86400000 AS day_no FROM days
)
SELECT d.dt, count(DISTINCT mid) FILTER (WHERE s.day_no = d.day_no) AS day,
       count(DISTINCT mid) FILTER (WHERE s.day_no > d.day_no - 7) AS week, count(DISTINCT mid) AS month
FROM (SELECT DISTINCT dt, day_no FROM seen) d JOIN seen s ON s.day_no BETWEEN d.day_no - 27 AND d.day_no
GROUP BY d.dt
"""


def startup_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th-percentile loading time of start-ups per app version, both values that occur.

    Equal times are counted before they are put in order, so a version in wide use adds no more rows than it has times.
    """
    log = F.col("_log")
    times = parsing.with_parsed(start_records(spark, tables_dir)).where("_is_object").select(
        log["common"]["vc"].alias("vc"), jsonlog.integer_or_null(log["start"]["loading_time"]).alias("ms"))
    counts = times.where("ms is not null").groupBy("vc", "ms").agg(F.count("*").alias("n"))
    ranked = counts.select("vc", "ms", "n", F.sum("n").over(Window.partitionBy("vc").orderBy("ms")).alias("upto"),
                           F.sum("n").over(Window.partitionBy("vc")).alias("total"))
    reached = lambda percent: F.min(F.when(100 * F.col("upto") >= percent * F.col("total"), F.col("ms")))
    return ranked.groupBy("vc").agg(F.sum("n").alias("starts"), reached(50).alias("median_ms"), reached(95).alias("p95_ms"))


LOADING_TIMES_SQL = """
WITH logs AS (
  SELECT CASE WHEN json_valid(value) THEN value END AS j FROM topic_records WHERE topic = 'app_start'
), times AS (
  SELECT CASE WHEN json_type(j, '$.common') = 'OBJECT' THEN json_extract_string(j, '$.common.vc') END AS vc,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.start.loading_time'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.start.loading_time') AS BIGINT) END AS ms
  FROM logs WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.start') = 'OBJECT'
), ranked AS (
  SELECT vc, ms, count(*) OVER (PARTITION BY vc ORDER BY ms) AS upto, count(*) OVER (PARTITION BY vc) AS total
  FROM times WHERE ms IS NOT NULL
)
SELECT vc, count(*) AS starts, min(ms) FILTER (WHERE 100 * upto >= 50 * total) AS median_ms,
       min(ms) FILTER (WHERE 100 * upto >= 95 * total) AS p95_ms
FROM ranked GROUP BY vc
"""
