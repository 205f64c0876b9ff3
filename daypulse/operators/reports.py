"""Report requests: validate dates, answer totals and hourly comparisons.

Requests are joined to day-sized aggregates (one row per day, or per day
and hour), never to device rows, so the join sides stay small however many
devices a day has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypulse.functions import timecols
from daypulse.operators import aggregates

METRIC_ID, METRIC_NAME = "dau", "new_dau"


def _empty_hours():
    return F.create_map().cast("map<string,bigint>")


def dated_requests(requests: DataFrame, kind: str | None = None) -> DataFrame:
    """Requests with ``valid`` and ``prev_date`` (null unless valid)."""
    if kind is not None:
        requests = requests.where(F.col("kind") == kind)
    return requests.select("*", timecols.valid_date(F.col("date")).alias("valid"),
                           timecols.previous_day(F.col("date")).alias("prev_date"))


def requested_days(requests: DataFrame, kind: str, with_previous: bool) -> list[str]:
    """Distinct valid dates of ``kind`` requests (and the days before them).

    A list of calendar days, so it stays small however many requests there
    are; it becomes a pushed-down filter on the store's ``dt``.
    """
    dated = dated_requests(requests, kind).where(F.col("valid"))
    cols = [F.col("date")] + ([F.col("prev_date")] if with_previous else [])
    days = dated.select(F.explode(F.array(*cols)).alias("d")).distinct().collect()
    return sorted(r["d"] for r in days)


def request_errors(requests: DataFrame, kind: str | None = None) -> DataFrame:
    """Requests whose date is null or not a real ``yyyy-MM-dd`` day."""
    checked = dated_requests(requests, kind)
    return (checked.where(~F.col("valid"))
                   .select("request_id", "kind", "date",
                           F.when(F.col("date").isNull(), F.lit("date is null"))
                            .otherwise(F.lit("date is not a valid yyyy-MM-dd day")).alias("error")))


def metric_json(value) -> F.Column:
    """``[{"id":"dau","name":"new_dau","value":N}]`` with no spaces."""
    return F.to_json(F.array(F.struct(F.lit(METRIC_ID).alias("id"), F.lit(METRIC_NAME).alias("name"),
                                      value.alias("value"))))


def total_answers(requests: DataFrame, per_day: DataFrame) -> DataFrame:
    """Valid total requests with the day's distinct devices (0 if none)."""
    valid = dated_requests(requests, "total").where(F.col("valid"))
    joined = valid.join(per_day.withColumnRenamed("dt", "date"), "date", "left")
    value = F.coalesce(F.col("devices"), F.lit(0).cast("bigint"))
    return joined.select("request_id", "date", F.lit(METRIC_ID).alias("id"),
                         F.lit(METRIC_NAME).alias("name"), value.alias("value"),
                         metric_json(value).alias("json"))


def hour_answers(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """Valid hour requests x hour: today's and the previous day's devices.

    Hours with devices on neither day give no row.
    """
    valid = dated_requests(requests, "hour").where(F.col("valid")).select("request_id", "date", "prev_date")
    hours = aggregates.hours_with_previous(hourly).withColumnRenamed("dt", "date")
    return valid.join(hours, "date").select("request_id", "date", "prev_date", "hr", "today", "yesterday")


def hour_map(devices: str) -> Column:
    """The sparse hour -> devices map of a day's rows, with hours ascending."""
    entries = F.array_sort(F.collect_list(F.when(F.col(devices) > 0, F.struct("hr", devices))))
    return F.map_from_entries(entries).alias(devices)


def hour_documents(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """Valid hour requests as ``{"today":{..},"yesterday":{..}}`` documents."""
    valid = dated_requests(requests, "hour").where(F.col("valid")).select("request_id", "date")
    maps = (aggregates.hours_with_previous(hourly).withColumnRenamed("dt", "date")
                      .groupBy("date").agg(hour_map("today"), hour_map("yesterday")))
    doc = F.struct(*(F.coalesce(F.col(c), _empty_hours()).alias(c) for c in ("today", "yesterday")))
    return valid.join(maps, "date", "left").select("request_id", "date", F.to_json(doc).alias("json"))
