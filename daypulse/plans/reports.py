"""Reports over the stored daily-device table.

The table holds one row per device first start-up per event day (``dt``),
written under a wall-clock ``index_day``. A device stored twice for a day
(late write and rewrite) still counts once: every report groups by
``(dt, mid)`` rather than counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.functions import timecols
from daypulse.operators import aggregates, reports
from daypulse.sources.tables import read_table


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dau_docs")


def dau_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active devices for every stored day: (dt, devices)."""
    return aggregates.devices_per_day(_store(spark, tables_dir))


DEVICES_PER_DAY_SQL = """
SELECT dt, count(DISTINCT mid) AS devices FROM dau_docs GROUP BY dt
"""


def dau_index_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per wall-clock index day, and how many are late writes.

    This is what counting a whole day's index returns: a rewrite of the same
    document id on one index day counts once.
    """
    docs = _store(spark, tables_dir).select("index_day", "doc_id", "dt").dropDuplicates(["index_day", "doc_id"])
    return docs.groupBy("index_day").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("dt") != F.col("index_day"), 1)).alias("late_rows"))


ROWS_PER_INDEX_DAY_SQL = """
SELECT index_day, count(*) AS rows, count(*) FILTER (WHERE dt <> index_day) AS late_rows
FROM (SELECT DISTINCT ON (index_day, doc_id) index_day, doc_id, dt FROM dau_docs)
GROUP BY index_day
"""


def dau_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per day and hour of their first stored start-up that day."""
    return aggregates.devices_per_hour(_store(spark, tables_dir))


FIRST_HOURS_CTE = """
first_hours AS (
  SELECT dt, mid, arg_min(hr, ts) AS hr FROM dau_docs GROUP BY dt, mid
), hourly AS (
  SELECT dt, hr, count(*) AS devices FROM first_hours GROUP BY dt, hr
)"""

DEVICES_PER_HOUR_SQL = "WITH " + FIRST_HOURS_CTE + "\nSELECT dt, hr, devices FROM hourly"


def dau_vs_yesterday_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored day, hourly devices beside the previous day's."""
    return aggregates.beside_previous_day(aggregates.devices_per_hour(_store(spark, tables_dir)))


HOURS_BESIDE_PREVIOUS_DAY_SQL = "WITH " + FIRST_HOURS_CTE + """,
days AS (SELECT DISTINCT dt FROM dau_docs),
pairs AS (
  SELECT d.dt, strftime(CAST(d.dt AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') AS prev_date FROM days d
), both_days AS (
  SELECT p.dt, p.prev_date, h.hr, h.devices AS today, 0 AS yesterday FROM pairs p JOIN hourly h ON h.dt = p.dt
  UNION ALL
  SELECT p.dt, p.prev_date, h.hr, 0, h.devices FROM pairs p JOIN hourly h ON h.dt = p.prev_date
)
SELECT dt, prev_date, hr, CAST(sum(today) AS BIGINT) AS today, CAST(sum(yesterday) AS BIGINT) AS yesterday
FROM both_days GROUP BY dt, prev_date, hr
"""


def top_hours(spark: SparkSession, tables_dir: str, n: int = 24) -> DataFrame:
    """Per day, the ``n`` busiest first-visit hours, ties by hour."""
    return aggregates.top_hours(aggregates.devices_per_hour(_store(spark, tables_dir)), n)


TOP_HOURS_SQL = "WITH " + FIRST_HOURS_CTE + """
SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY devices DESC, hr) AS INTEGER) AS rank, hr, devices
FROM hourly QUALIFY rank <= 24
"""


def dau_by_attribute(spark: SparkSession, tables_dir: str, attribute: str = "ch") -> DataFrame:
    """Daily devices per value of area (ar), channel (ch) or version (vc)."""
    return aggregates.devices_by_attribute(_store(spark, tables_dir), attribute)


DEVICES_PER_CHANNEL_SQL = """
SELECT dt, ch AS value, count(DISTINCT mid) AS devices FROM dau_docs GROUP BY dt, ch
"""


def new_devices_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose first stored day is ``dt``: (dt, new_devices)."""
    return aggregates.first_active_days(_store(spark, tables_dir))


NEW_DEVICES_PER_DAY_SQL = """
SELECT dt, count(*) AS new_devices FROM (SELECT mid, min(dt) AS dt FROM dau_docs GROUP BY mid) GROUP BY dt
"""


def dau_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day retention: devices of ``dt`` also active on the day after; null for the last stored day."""
    return aggregates.next_day_retention(_store(spark, tables_dir))


NEXT_DAY_RETENTION_SQL = """
WITH pairs AS (SELECT DISTINCT dt, mid FROM dau_docs)
SELECT p.dt, count(*) AS devices, CASE WHEN p.dt < (SELECT max(dt) FROM pairs) THEN count(n.mid) END AS retained,
       CASE WHEN p.dt < (SELECT max(dt) FROM pairs) THEN round(count(n.mid) / count(*), 6) END AS retention
FROM pairs p LEFT JOIN pairs n
  ON n.mid = p.mid AND n.dt = strftime(CAST(p.dt AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d')
GROUP BY p.dt
"""


def dau_history_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices stored more than once for one event day.

    Groups hold at most a handful of rows (one per write of the key), so the
    sorted list of index days is small.
    """
    rows = _store(spark, tables_dir).dropDuplicates()
    return (rows.groupBy("dt", "mid")
                .agg(F.count("*").alias("rows"),
                     F.array_sort(F.collect_set("index_day")).alias("index_days"),
                     F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
                .where(F.col("rows") >= 2))


STORED_TWICE_SQL = """
SELECT dt, mid, count(*) AS rows, list_sort(list_distinct(list(index_day))) AS index_days,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM dau_docs) GROUP BY dt, mid HAVING count(*) >= 2
"""


def dau_total_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored day's total as the labelled JSON metric."""
    per_day = aggregates.devices_per_day(_store(spark, tables_dir))
    return per_day.select("dt", reports.metric_json(F.col("devices")).alias("json"))


TOTAL_JSON_PER_DAY_SQL = """
SELECT dt, '[{"id":"dau","name":"new_dau","value":' || count(DISTINCT mid) || '}]' AS json
FROM dau_docs GROUP BY dt
"""


def report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report request's date check and previous calendar day."""
    requests = read_table(spark, tables_dir, "report_requests")
    return reports.dated_requests(requests).select("request_id", "date", "valid", "prev_date")


# DuckDB's strptime is strict about calendar days; the shape is checked apart.
_VALID_DATE_SQL = ("(date IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                   "AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)")

REQUEST_DATES_SQL = f"""
SELECT request_id, date, coalesce({_VALID_DATE_SQL}, false) AS valid,
       CASE WHEN {_VALID_DATE_SQL}
            THEN strftime(CAST(try_strptime(date, '%Y-%m-%d') AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') END AS prev_date
FROM report_requests
"""


def dau_total_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to total requests: labelled metric and its JSON document."""
    requests = read_table(spark, tables_dir, "report_requests")
    days = reports.requested_days(requests, "total", with_previous=False)
    store = _store(spark, tables_dir).where(F.col("dt").isin(days))
    return reports.total_answers(requests, aggregates.devices_per_day(store))


def dau_total_report_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total requests refused for an invalid or missing date."""
    return reports.request_errors(read_table(spark, tables_dir, "report_requests"), "total")


TOTAL_ANSWERS_SQL = f"""
WITH per_day AS (SELECT dt, count(DISTINCT mid) AS devices FROM dau_docs GROUP BY dt)
SELECT r.request_id, r.date, 'dau' AS id, 'new_dau' AS name, coalesce(p.devices, 0) AS value,
       '[{{"id":"dau","name":"new_dau","value":' || coalesce(p.devices, 0) || '}}]' AS json
FROM report_requests r LEFT JOIN per_day p ON p.dt = r.date
WHERE r.kind = 'total' AND {_VALID_DATE_SQL}
"""


def dau_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to hourly requests: devices per hour on the date and the day before."""
    requests = read_table(spark, tables_dir, "report_requests")
    days = reports.requested_days(requests, "hour", with_previous=True)
    store = _store(spark, tables_dir).where(F.col("dt").isin(days))
    return reports.hour_answers(requests, aggregates.devices_per_hour(store))


def dau_hour_report_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests refused for an invalid or missing date."""
    return reports.request_errors(read_table(spark, tables_dir, "report_requests"), "hour")


_HOUR_REQUESTS_CTE = f""",
req AS (
  SELECT request_id, date,
         strftime(CAST(try_strptime(date, '%Y-%m-%d') AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') AS prev_date
  FROM report_requests WHERE kind = 'hour' AND {_VALID_DATE_SQL}
)"""

HOUR_ANSWERS_SQL = "WITH " + FIRST_HOURS_CTE + _HOUR_REQUESTS_CTE + """,
both_days AS (
  SELECT r.request_id, r.date, r.prev_date, h.hr, h.devices AS today, 0 AS yesterday
  FROM req r JOIN hourly h ON h.dt = r.date
  UNION ALL
  SELECT r.request_id, r.date, r.prev_date, h.hr, 0, h.devices FROM req r JOIN hourly h ON h.dt = r.prev_date
)
SELECT request_id, date, prev_date, hr, CAST(sum(today) AS BIGINT) AS today, CAST(sum(yesterday) AS BIGINT) AS yesterday
FROM both_days GROUP BY request_id, date, prev_date, hr
"""


def dau_hour_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests rendered as sparse today / yesterday hour maps."""
    requests = read_table(spark, tables_dir, "report_requests")
    days = reports.requested_days(requests, "hour", with_previous=True)
    store = _store(spark, tables_dir).where(F.col("dt").isin(days))
    return reports.hour_documents(requests, aggregates.devices_per_hour(store))


HOUR_DOCUMENTS_SQL = "WITH " + FIRST_HOURS_CTE + _HOUR_REQUESTS_CTE + """,
maps AS (
  SELECT dt, '{' || string_agg('"' || hr || '":' || devices, ',' ORDER BY hr) || '}' AS m FROM hourly GROUP BY dt
)
SELECT r.request_id, r.date,
       '{"today":' || coalesce(t.m, '{}') || ',"yesterday":' || coalesce(y.m, '{}') || '}' AS json
FROM req r LEFT JOIN maps t ON t.dt = r.date LEFT JOIN maps y ON y.dt = r.prev_date
"""


def total_for_date(spark: SparkSession, store: DataFrame, date: str) -> int:
    """One day's distinct devices; raises ``ValueError`` for a bad date."""
    _check_date(spark, date)
    return store.where(F.col("dt") == date).agg(F.count_distinct("mid")).first()[0]


def hours_for_date(spark: SparkSession, store: DataFrame, date: str) -> DataFrame:
    """(hr, today, yesterday) for one date; raises ``ValueError`` for a bad date."""
    prev = _check_date(spark, date)
    days = store.where(F.col("dt").isin(date, prev))
    hourly = aggregates.devices_per_hour(days)
    return (hourly.groupBy("hr")
                  .agg(F.sum(F.when(F.col("dt") == date, F.col("devices")).otherwise(0)).cast("bigint").alias("today"),
                       F.sum(F.when(F.col("dt") == prev, F.col("devices")).otherwise(0)).cast("bigint").alias("yesterday")))


def _check_date(spark: SparkSession, date: str) -> str:
    row = (spark.range(1).select(timecols.valid_date(F.lit(date)).alias("ok"),
                                 timecols.previous_day(F.lit(date)).alias("prev")).first())
    if date is None or not row["ok"]:
        raise ValueError(f"not a valid yyyy-MM-dd date: {date!r}")
    return row["prev"]
