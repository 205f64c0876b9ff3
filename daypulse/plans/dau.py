"""Daily active devices from the start-up topic and from raw lines.

A device is ``mid`` (exact text; a JSON number becomes its digits, ``""``
is a device), never ``uid``. Each device counts once per event day
(``dt``, the day of ``ts``), through its first start-up that day.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse import schemas
from daypulse.functions import jsonlog, timecols
from daypulse.operators import aggregates, dedup, parsing, routing, upsert
from daypulse.operators.partitioned_table import PartitionedTable
from daypulse.session import run_dir, shared_dir
from daypulse.sources.tables import read_table

START_TOPIC = "app_start"
TOPIC_ORDER = ["ts", "partition", "offset"]
TOPIC_KEYS = ["partition", "offset"]


def start_records(spark: SparkSession, tables_dir: str, topic: str = START_TOPIC) -> DataFrame:
    """Records of the start-up topic (the topic filter reaches the scan)."""
    return read_table(spark, tables_dir, "topic_records").where(F.col("topic") == topic)


def valid_device_days(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Valid start-up records as (partition, offset, mid, uid, ar, ch, vc, dt, hr, ts)."""
    return parsing.device_days(records, TOPIC_KEYS, zone)


def log_parse(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Valid start-up records with typed common and start fields and UTC day/hour.

    Records that fail a check are written with their reason to
    ``rejects_dir`` (a fresh folder under the shared folder by default).
    """
    records = start_records(spark, tables_dir)
    out = rejects_dir or f"{run_dir(spark, 'log-parse')}/rejects"
    parsing.rejects(records, TOPIC_KEYS).write.mode("overwrite").parquet(out)
    return parsing.typed_start_logs(records, TOPIC_KEYS)


def log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-up records that cannot become a device day, with the first reason."""
    return parsing.rejects(start_records(spark, tables_dir), TOPIC_KEYS)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected start-up records per partition and reason."""
    return (log_rejects(spark, tables_dir).groupBy("partition", "reason")
                                          .agg(F.count("*").alias("records")))


def local_day_hour(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Each valid start-up record's day and hour in ``zone``."""
    rows = valid_device_days(start_records(spark, tables_dir), zone)
    return rows.select("partition", "offset", "ts", "dt", "hr")


def dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: valid records before the device dedup, devices after it."""
    return aggregates.records_and_devices(valid_device_days(start_records(spark, tables_dir)))


def dau_approx_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices per UTC day (HyperLogLog++, ~1% error)."""
    return aggregates.approx_devices_per_day(valid_device_days(start_records(spark, tables_dir)))


def dau_hour_local(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Devices per local day and hour of first start-up, in ``zone``."""
    return aggregates.devices_per_hour(valid_device_days(start_records(spark, tables_dir), zone))


def first_visits(records: DataFrame) -> DataFrame:
    """First start-up per (dt, mid), smallest (ts, partition, offset)."""
    return dedup.first_visits(valid_device_days(records), TOPIC_ORDER)


def dau_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily active devices in batch, written as a dt-partitioned table.

    One JSON parse feeds both outputs: the checked records are persisted,
    valid ones deduplicated into ``dau/`` (dt partitions replaced
    dynamically, so a re-run rewrites the same days) and invalid ones
    written with their reason to ``rejects/``. Returns the table read back.
    """
    out = out_dir or run_dir(spark, "dau-batch")
    checked = parsing.with_reject_reason(start_records(spark, tables_dir))
    slim = checked.select(*TOPIC_KEYS, "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
                          *parsing.device_columns()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        slim.where(F.col("reason").isNotNull()).select(*TOPIC_KEYS, "reason", "value") \
            .write.mode("overwrite").parquet(f"{out}/rejects")
        firsts = dedup.first_visits(slim.where(F.col("reason").isNull()), TOPIC_ORDER)
        write_dau_days(firsts, f"{out}/dau")
    finally:
        slim.unpersist()
    return read_dau_table(spark, f"{out}/dau")


def by_day_files(rows: DataFrame) -> DataFrame:
    """Cluster rows by ``dt`` before a dt-partitioned write (see ``upsert.clustered``)."""
    return upsert.clustered(rows, "dt")


def write_dau_days(rows: DataFrame, table_dir: str) -> None:
    """Replace exactly the dt partitions present in ``rows``."""
    (by_day_files(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt").parquet(table_dir))


def read_dau_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(schemas.DAU_ROW).parquet(table_dir).select(*schemas.DAU_FIELDS)


def dau_incremental(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add a batch of start-up records to the stored device history.

    The history is the store's (dt, mid) pairs over all index days, loaded
    into a dt-partitioned table. New rows are the batch's first visits whose
    key the history lacks; they are checkpointed, appended under their dt
    and returned. Re-running the same batch appends nothing.
    """
    out = out_dir or run_dir(spark, "dau-incremental")
    history = device_days_table(spark, f"{out}/history")
    if not history.newest():
        history.append(read_table(spark, tables_dir, "dau_docs").select(*schemas.DAU_FIELDS), name="stored")
    return append_new_devices(spark, first_visits(start_records(spark, tables_dir)), f"{out}/history")


def device_days_table(spark: SparkSession, table_dir: str, owner: str = "") -> PartitionedTable:
    """The table of device-days in ``table_dir``, which may not exist yet."""
    return PartitionedTable(spark, table_dir, schemas.DAU_ROW, "dt", owner)


def append_new_devices(spark: SparkSession, batch_firsts: DataFrame, history_dir: str) -> DataFrame:
    """Append the batch rows whose (dt, mid) the history lacks; return them."""
    shared_dir(spark)
    batch_firsts = batch_firsts.checkpoint(eager=True)
    history = device_days_table(spark, history_dir)
    new = dedup.new_against_history(batch_firsts, history.read(dedup.batch_days(batch_firsts))).checkpoint(eager=True)
    history.append(new)
    return new


def dau_store_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge a batch's first start-ups into the store keyed by (index_day, doc_id).

    The store is partitioned by ``index_day``; the batch's rows carry
    ``index_day = dt`` and replace stored rows with the same key whole.
    Only touched index days are rewritten. Returns the whole store.
    """
    out = out_dir or run_dir(spark, "dau-store")
    store = f"{out}/store"
    table = PartitionedTable(spark, store, schemas.DAU_DOCS, "index_day")
    if not table.newest():
        table.append(read_table(spark, tables_dir, "dau_docs").dropDuplicates(["index_day", "doc_id"]), name="stored")
    new_rows = first_visits(start_records(spark, tables_dir)).withColumn("index_day", F.col("dt"))
    upsert.replace_partitions(spark, new_rows, store, "index_day", ["index_day", "doc_id"], schemas.DAU_DOCS)
    return table.read().select(*[f.name for f in schemas.DAU_DOCS.fields])


# ---- raw lines ----

def _valid_start_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = routing.start_lines(read_table(spark, tables_dir, "log_lines"))
    return valid


def dau_by_receive_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A store filed by arrival day: first start-up per (dt, mid) in arrival
    order, kept under the UTC day it arrived; rows per arrival day.

    This is the layout of a store written by wall-clock day; comparing
    ``stored`` with ``own_day`` shows how many first visits land elsewhere.
    """
    valid = _valid_start_lines(spark, tables_dir).withColumn("ingest_dt", timecols.utc_day(F.col("received_at")))
    firsts = dedup.first_per_key(valid, dedup.DEVICE_DAY, ["line_id"], ["ingest_dt"])
    return firsts.groupBy("ingest_dt").agg(
        F.count("*").alias("stored"),
        F.count(F.when(F.col("dt") == F.col("ingest_dt"), 1)).alias("own_day"))


def late_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid start-up lines by event day and arrival day, with days late."""
    valid = _valid_start_lines(spark, tables_dir).withColumn("ingest_dt", timecols.utc_day(F.col("received_at")))
    return (valid.groupBy("dt", "ingest_dt")
                 .agg(F.count("*").alias("lines"), F.count_distinct("mid").alias("devices"))
                 .select("dt", "ingest_dt",
                         timecols.days_between(F.col("ingest_dt"), F.col("dt")).cast("int").alias("days_late"),
                         "lines", "devices"))


def future_ts_guard(spark: SparkSession, tables_dir: str, ahead: str = "24 hours", out_dir: str | None = None) -> DataFrame:
    """Valid start-up lines whose event time is more than ``ahead`` past arrival.

    Such lines must be held back before an event-time dedup: one of them
    would move the watermark days ahead and close open days early. They are
    written to the quarantine ``future/``, each line once however often this runs; the quarantine is returned.
    """
    held = f"{out_dir or run_dir(spark, 'future-lines')}/future"
    valid = _valid_start_lines(spark, tables_dir)
    event_time = F.timestamp_millis(F.col("ts"))
    bound = F.col("received_at") + F.expr(f"INTERVAL '{ahead}'")
    ahead_of_time = routing.with_ingest_day(valid.where(event_time > bound)).select(
        "line_id", "received_at", event_time.alias("event_time"), "ts", "ingest_dt")
    routing.unwritten_lines(spark, ahead_of_time, held).write.mode("append").partitionBy("ingest_dt").parquet(held)
    return spark.read.schema(ahead_of_time.schema).parquet(held).drop("ingest_dt")


def dau_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the daily-device table from the raw log archive.

    Lines are archived, then read back from the archive, routed and parsed;
    invalid start-up lines go to ``rejects/`` with their reason and the first
    valid start-up line per (dt, mid) in arrival order replaces the dt
    partitions of ``dau/``.
    """
    out = out_dir or run_dir(spark, "dau-backfill")
    routing.archive_new_lines(spark, read_table(spark, tables_dir, "log_lines"), f"{out}/archive")
    archived = routing.read_archive(spark, f"{out}/archive").drop("ingest_dt")
    checked = routing.routed(archived).where(F.col("route") == jsonlog.START)
    slim = checked.select("line_id", "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
                          *parsing.device_columns()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        slim.where(F.col("reason").isNotNull()).select("line_id", "reason", "value") \
            .write.mode("overwrite").parquet(f"{out}/rejects")
        firsts = dedup.first_visits(slim.where(F.col("reason").isNull()), ["line_id"])
        write_dau_days(firsts, f"{out}/dau")
    finally:
        slim.unpersist()
    return read_dau_table(spark, f"{out}/dau")


# ---- DuckDB statements of the same results, used as tests ----

# Checks of one JSON log held in j (null when the text is not valid JSON).
_REASON_SQL = """CASE
  WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'malformed'
  WHEN coalesce(json_type(j, '$.common'), '') <> 'OBJECT' THEN 'no_common'
  WHEN coalesce(json_type(j, '$.common.mid'), 'NULL') = 'NULL' THEN 'no_mid'
  WHEN coalesce(json_type(j, '$.ts'), 'NULL') = 'NULL' THEN 'no_ts'
  WHEN NOT (json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
            OR (json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '-?[0-9]+')))
       THEN 'bad_ts'
END"""

CHECKED_START_RECORDS_CTE = f"""
checked AS (
  SELECT topic, partition, "offset", value, j, {_REASON_SQL} AS reason
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM topic_records WHERE topic = 'app_start')
), valid AS (
  SELECT partition, "offset",
         json_extract_string(j, '$.common.mid') AS mid, json_extract_string(j, '$.common.uid') AS uid,
         json_extract_string(j, '$.common.ar') AS ar, json_extract_string(j, '$.common.ch') AS ch,
         json_extract_string(j, '$.common.vc') AS vc,
         CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts
  FROM checked WHERE reason IS NULL
), days AS (
  SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS dt, strftime(epoch_ms(ts), '%H') AS hr FROM valid
)"""

REJECTED_RECORDS_SQL = "WITH " + CHECKED_START_RECORDS_CTE + """
SELECT partition, "offset", reason, value FROM checked WHERE reason IS NOT NULL
"""

REJECTS_PER_REASON_SQL = "WITH " + CHECKED_START_RECORDS_CTE + """
SELECT partition, reason, count(*) AS records FROM checked WHERE reason IS NOT NULL GROUP BY partition, reason
"""

LOCAL_DAY_HOUR_UTC_SQL = "WITH " + CHECKED_START_RECORDS_CTE + """
SELECT partition, "offset", ts, dt, hr FROM days
"""

RECORDS_AND_DEVICES_PER_DAY_SQL = "WITH " + CHECKED_START_RECORDS_CTE + """
SELECT dt, count(*) AS records, count(DISTINCT mid) AS devices FROM days GROUP BY dt
"""

DEVICES_PER_LOCAL_HOUR_UTC_SQL = "WITH " + CHECKED_START_RECORDS_CTE + """
SELECT dt, hr, count(*) AS devices FROM (SELECT dt, mid, arg_min(hr, ts) AS hr FROM days GROUP BY dt, mid)
GROUP BY dt, hr
"""

FIRST_VISITS_SQL = "WITH " + CHECKED_START_RECORDS_CTE + """
SELECT dt || '_' || mid AS doc_id, mid, uid, ar, ch, vc, dt, hr, ts FROM days
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, partition, "offset") = 1
"""

NEW_DEVICES_SQL = "WITH " + CHECKED_START_RECORDS_CTE + """,
firsts AS (
  SELECT dt || '_' || mid AS doc_id, mid, uid, ar, ch, vc, dt, hr, ts FROM days
  QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, partition, "offset") = 1
)
SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM dau_docs d WHERE d.dt = f.dt AND d.mid = f.mid)
"""

STORE_AFTER_MERGE_SQL = "WITH " + CHECKED_START_RECORDS_CTE + """,
firsts AS (
  SELECT dt || '_' || mid AS doc_id, dt AS index_day, mid, uid, ar, ch, vc, dt, hr, ts FROM days
  QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, partition, "offset") = 1
), stored AS (SELECT DISTINCT ON (index_day, doc_id) * FROM dau_docs)
SELECT doc_id, index_day, mid, uid, ar, ch, vc, dt, hr, ts FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM firsts f WHERE f.index_day = s.index_day AND f.doc_id = s.doc_id)
UNION ALL SELECT * FROM firsts
"""

# Typed start fields: integers or integer strings, else null.
_INT_FIELD = ("CASE WHEN json_type(j, '$.start.{f}') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.start.{f}') = 'VARCHAR' "
              "AND regexp_full_match(json_extract_string(j, '$.start.{f}'), '-?[0-9]+')) "
              "THEN TRY_CAST(json_extract_string(j, '$.start.{f}') AS BIGINT) END AS {f}")

TYPED_START_RECORDS_SQL = "WITH " + CHECKED_START_RECORDS_CTE + """
SELECT partition, "offset", """ + ", ".join(
    f"json_extract_string(j, '$.common.{f}') AS {f}" for f in schemas.COMMON_OUTPUT) + """,
       CASE WHEN json_type(j, '$.start') = 'OBJECT' THEN json_extract_string(j, '$.start.entry') END AS entry, """ + ", ".join(
    "CASE WHEN json_type(j, '$.start') = 'OBJECT' THEN " + _INT_FIELD.format(f=f).rsplit(" AS ", 1)[0] + f" END AS {f}"
    for f in schemas.START_FIELDS[1:]) + """,
       CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts,
       strftime(epoch_ms(CAST(json_extract_string(j, '$.ts') AS BIGINT)), '%Y-%m-%d') AS dt,
       strftime(epoch_ms(CAST(json_extract_string(j, '$.ts') AS BIGINT)), '%H') AS hr
FROM checked WHERE reason IS NULL
"""

# Start-up lines of the raw log: route start and all device-day checks.
_LINE_ROUTE_START = """coalesce(json_type(j, '$.start'), 'NULL') <> 'NULL'
      AND NOT (json_type(j, '$.start') = 'VARCHAR' AND json_extract_string(j, '$.start') = '')"""

VALID_START_LINES_CTE = f"""
lines AS (
  SELECT line_id, received_at, value, CASE WHEN json_valid(value) THEN value END AS j FROM log_lines
), start_lines AS (
  SELECT *, {_REASON_SQL} AS reason FROM lines
  WHERE coalesce(json_type(j), '') = 'OBJECT' AND {_LINE_ROUTE_START}
), valid_lines AS (
  SELECT line_id, received_at, json_extract_string(j, '$.common.mid') AS mid,
         json_extract_string(j, '$.common.uid') AS uid, json_extract_string(j, '$.common.ar') AS ar,
         json_extract_string(j, '$.common.ch') AS ch, json_extract_string(j, '$.common.vc') AS vc,
         CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts,
         strftime(epoch_ms(CAST(json_extract_string(j, '$.ts') AS BIGINT)), '%Y-%m-%d') AS dt,
         strftime(epoch_ms(CAST(json_extract_string(j, '$.ts') AS BIGINT)), '%H') AS hr,
         strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS ingest_dt
  FROM start_lines WHERE reason IS NULL
)"""

STORED_PER_ARRIVAL_DAY_SQL = "WITH " + VALID_START_LINES_CTE + """,
kept AS (SELECT * FROM valid_lines QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY line_id) = 1)
SELECT ingest_dt, count(*) AS stored, count(*) FILTER (WHERE dt = ingest_dt) AS own_day FROM kept GROUP BY ingest_dt
"""

LATE_LINES_SQL = "WITH " + VALID_START_LINES_CTE + """
SELECT dt, ingest_dt, CAST(datediff('day', CAST(dt AS DATE), CAST(ingest_dt AS DATE)) AS INTEGER) AS days_late,
       count(*) AS lines, count(DISTINCT mid) AS devices
FROM valid_lines GROUP BY dt, ingest_dt
"""

FUTURE_LINES_SQL = "WITH " + VALID_START_LINES_CTE + """
SELECT line_id, received_at AT TIME ZONE 'UTC' AS received_at, epoch_ms(ts) AS event_time, ts FROM valid_lines
WHERE ts * 1000 > epoch_us(received_at) + 86400000000
"""

BACKFILL_SQL = "WITH " + VALID_START_LINES_CTE + """
SELECT dt || '_' || mid AS doc_id, mid, uid, ar, ch, vc, dt, hr, ts FROM valid_lines
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY line_id) = 1
"""


# ---- logs delivered as (order column, JSON value) frames ----

def logs_first_visits(logs: DataFrame, order_col: str, zone: str = "UTC") -> DataFrame:
    """First start-up per (dt, mid) of a log frame in ``order_col`` order.

    ``logs`` holds one JSON log per row in ``value`` and an arrival order
    column; event logs and invalid start-up logs are dropped.
    """
    r = routing.routed(logs).where((F.col("route") == jsonlog.START) & F.col("reason").isNull())
    rows = r.select(order_col, *parsing.device_columns(zone))
    return dedup.first_visits(rows, [order_col]).select("mid", "uid", "ar", "ch", "vc", "dt", "hr", "ts")


def logs_devices_per_day(logs: DataFrame) -> DataFrame:
    """Distinct devices per day over the start-up logs of a log frame."""
    r = routing.routed(logs).where((F.col("route") == jsonlog.START) & F.col("reason").isNull())
    return aggregates.devices_per_day(r.select(*parsing.device_columns()))


def logs_hours_beside_previous_day(logs: DataFrame, order_col: str, date: str) -> DataFrame:
    """(hr, today, yesterday) for ``date``: first visits by hour on the date
    and on the day before, from a log frame."""
    firsts = logs_first_visits(logs, order_col)
    prev = (firsts.sparkSession.range(1)
            .select(timecols.previous_day(F.lit(date)).alias("p")).first()["p"])
    if prev is None:
        raise ValueError(f"not a valid yyyy-MM-dd date: {date!r}")
    both = firsts.where(F.col("dt").isin(date, prev))
    return (both.groupBy("hr")
                .agg(F.count(F.when(F.col("dt") == date, 1)).alias("today"),
                     F.count(F.when(F.col("dt") == prev, 1)).alias("yesterday")))
