"""Active-device counts: per day, per first-visit hour, against yesterday.

All counts are exact. Per-device work groups by ``(dt, mid)`` with partial
aggregation, so hot devices are combined map-side; the day x hour results
are at most 24 rows per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypulse.functions import timecols


def devices_per_day(rows: DataFrame) -> DataFrame:
    """Distinct ``mid`` per ``dt`` (dt, devices)."""
    return rows.groupBy("dt").agg(F.count_distinct("mid").alias("devices"))


def first_hour(rows: DataFrame) -> DataFrame:
    """Per ``(dt, mid)``: the ``hr`` of its row with the smallest ``ts``."""
    first = F.min(F.struct("ts", "hr"))
    return rows.groupBy("dt", "mid").agg(first["hr"].alias("hr"))


def devices_per_hour(rows: DataFrame) -> DataFrame:
    """Devices per day and hour of their first start-up that day.

    A device counts once per day, in the hour of its earliest row, so the
    hours of a day sum to its distinct devices.
    """
    return first_hour(rows).groupBy("dt", "hr").agg(F.count("*").alias("devices"))


def hours_with_previous(hourly: DataFrame) -> DataFrame:
    """Per day and hour, the devices of that day and of the calendar day before: (dt, hr, today, yesterday).

    Every count goes out twice, once for its own day and once for the next, so ``hourly`` is
    worked out once and joined with nothing. A day with devices only on the day before has rows too.
    """
    none, devices = F.lit(0).cast("bigint"), F.col("devices")
    entry = lambda day, today, yesterday: F.struct(day.alias("dt"), "hr", today.alias("today"), yesterday.alias("yesterday"))
    both = hourly.select(F.inline(F.array(entry(F.col("dt"), devices, none), entry(timecols.next_day(F.col("dt")), none, devices))))
    return both.groupBy("dt", "hr").agg(F.sum("today").alias("today"), F.sum("yesterday").alias("yesterday"))


def beside_previous_day(hourly: DataFrame) -> DataFrame:
    """Hours beside those of the day before, for days with devices of their own: (dt, prev_date, hr, today, yesterday)."""
    busiest = F.max("today").over(Window.partitionBy("dt"))  # over at most 24 rows
    return (hours_with_previous(hourly).withColumn("busiest", busiest).where("busiest > 0")
                .select("dt", timecols.day_before(F.col("dt")).alias("prev_date"), "hr", "today", "yesterday"))


def top_hours(hourly: DataFrame, n: int = 24) -> DataFrame:
    """Per day, the ``n`` hours with most devices, ties by hour ascending.

    A ranking window over at most 24 rows per day.
    """
    w = Window.partitionBy("dt").orderBy(F.desc("devices"), F.asc("hr"))
    return (hourly.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= n)
                  .select("dt", F.col("rank").cast("int").alias("rank"), "hr", "devices"))


def devices_by_attribute(rows: DataFrame, attribute: str) -> DataFrame:
    """Distinct devices per day and value of ``attribute`` (null is a group)."""
    if attribute not in ("ar", "ch", "vc"):
        raise ValueError("attribute must be one of ar, ch, vc")
    return (rows.groupBy("dt", F.col(attribute).alias("value"))
                .agg(F.count_distinct("mid").alias("devices")))


def approx_devices_per_day(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day.

    The sketch is a fixed-size partial aggregate, so the shuffle carries one
    sketch per day and map task whatever the number of devices.
    """
    return rows.groupBy("dt").agg(F.approx_count_distinct("mid", rsd).cast("double").alias("devices_estimate"))


def first_active_days(rows: DataFrame) -> DataFrame:
    """Devices per day on which they were first ever active.

    ``min(dt)`` per device combines map-side, so a device active every day
    ships one row per task, then days are counted.
    """
    firsts = rows.groupBy("mid").agg(F.min("dt").alias("dt"))
    return firsts.groupBy("dt").agg(F.count("*").alias("new_devices"))


def next_day_retention(rows: DataFrame) -> DataFrame:
    """Per day: devices active that day and how many were active the next day.

    The distinct (dt, mid) pairs meet themselves shifted by one day in an
    equi-join on (dt, mid); both sides are one row per device-day. What follows the
    last stored day isn't known yet, so its figures are null.
    """
    pairs = rows.select("dt", "mid").distinct()
    following = pairs.select(timecols.day_before(F.col("dt")).alias("dt"), "mid", F.lit(1).alias("_next"))
    joined = pairs.join(following, ["dt", "mid"], "left")
    last_day = F.max("dt").over(Window.partitionBy())  # over one row per day
    return (joined.groupBy("dt")
                  .agg(F.count("*").alias("devices"), F.count("_next").alias("retained"))
                  .withColumn("retained", F.when(F.col("dt") < last_day, F.col("retained")))
                  .select("dt", "devices", "retained",
                          F.round(F.col("retained") / F.col("devices"), 6).alias("retention")))


def records_and_devices(rows: DataFrame) -> DataFrame:
    """Per day: valid records before the dedup and distinct devices after."""
    return rows.groupBy("dt").agg(F.count("*").alias("records"),
                                  F.count_distinct("mid").alias("devices"))
