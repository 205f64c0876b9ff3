"""Log collection: archive raw lines by arrival day and route them.

The collector keeps every raw line, malformed ones included, in a
day-partitioned archive before parsing, then sends start-up logs and event
logs to their topic outputs. Lines that are not JSON objects go to no topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.operators import routing
from daypulse.session import run_dir
from daypulse.sources.tables import read_table


def raw_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every line under its UTC arrival day; report lines and bytes per day.

    The figures are read back from the written archive.
    """
    out = out_dir or run_dir(spark, "raw-archive")
    archive = f"{out}/archive"
    routing.archive_new_lines(spark, read_table(spark, tables_dir, "log_lines"), archive)
    return (routing.read_archive(spark, archive).groupBy("ingest_dt")
                   .agg(F.count("*").alias("lines"),
                        F.sum(F.octet_length("value")).cast("bigint").alias("bytes")))


LINES_AND_BYTES_PER_DAY_SQL = """
SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS ingest_dt, count(*) AS lines,
       CAST(sum(octet_length(encode(value))) AS BIGINT) AS bytes
FROM log_lines GROUP BY 1
"""


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines per arrival day by route: start-up, event or rejected."""
    return routing.route_counts(read_table(spark, tables_dir, "log_lines"))


# A line is a JSON object when DuckDB parses it as one; j is null otherwise.
_JSON_OR_NULL = "CASE WHEN json_valid(value) THEN value END"
_ROUTE_SQL = """CASE WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'rejected'
     WHEN coalesce(json_type(j, '$.start'), 'NULL') <> 'NULL'
          AND NOT (json_type(j, '$.start') = 'VARCHAR' AND json_extract_string(j, '$.start') = '')
     THEN 'start' ELSE 'event' END"""

ROUTES_PER_DAY_SQL = f"""
WITH r AS (
  SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS ingest_dt, {_ROUTE_SQL} AS route
  FROM (SELECT *, {_JSON_OR_NULL} AS j FROM log_lines)
)
SELECT ingest_dt, count(*) AS lines, count(*) FILTER (WHERE route = 'start') AS start,
       count(*) FILTER (WHERE route = 'event') AS event, count(*) FILTER (WHERE route = 'rejected') AS rejected
FROM r GROUP BY ingest_dt
"""


def log_collect(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive and route every raw line; return each line's day and route.

    Writes ``archive/`` (every line, by ``ingest_dt``) and ``routes/``
    (``route=start`` and ``route=event`` topic outputs and the
    ``route=rejected`` quarantine), then reads the routes back.
    """
    out = out_dir or run_dir(spark, "log-collect")
    lines = read_table(spark, tables_dir, "log_lines")
    routing.archive_new_lines(spark, lines, f"{out}/archive")
    routing.write_routes(spark, lines, f"{out}/routes")
    return routing.read_routes(spark, f"{out}/routes").select("line_id", "ingest_dt", "route")


LINE_ROUTES_SQL = f"""
SELECT line_id, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS ingest_dt, {_ROUTE_SQL} AS route
FROM (SELECT *, {_JSON_OR_NULL} AS j FROM log_lines)
"""

PUBLISHED_MESSAGES_SQL = f"""
SELECT CASE route WHEN 'start' THEN 'app_start' ELSE 'app_event' END AS topic, value
FROM (SELECT value, {_ROUTE_SQL} AS route FROM (SELECT *, {_JSON_OR_NULL} AS j FROM log_lines)) WHERE route <> 'rejected'
"""
