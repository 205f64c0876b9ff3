"""Care of the daily-device store: audit against the start-up topic, and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse import schemas
from daypulse.operators import upsert, versions
from daypulse.plans.dau import CHECKED_START_RECORDS_CTE, start_records, valid_device_days
from daypulse.session import run_dir
from daypulse.sources.tables import read_table


def dau_store_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per day: devices in both the store and the topic, in one only, and filed under another hour.

    Every device-day is written to ``devices/`` by its ``difference`` (``none``, ``only_topic``,
    ``only_store`` or ``other_hour``), so those behind a count can be looked up. Both sides meet in one aggregate, not a join.
    """
    first = F.struct(F.col("ts").isNull(), "ts", "hr")
    nothing = F.lit(None).cast("struct<late:boolean,ts:bigint,hr:string>")
    topic = valid_device_days(start_records(spark, tables_dir)).select("dt", "mid", first.alias("topic"), nothing.alias("store"))
    stored = read_table(spark, tables_dir, "dau_docs").select("dt", "mid", nothing.alias("topic"), first.alias("store"))
    sides = topic.union(stored).groupBy("dt", "mid").agg(F.min("topic").alias("topic"), F.min("store").alias("store"))
    difference = (F.when(F.col("store").isNull(), "only_topic").when(F.col("topic").isNull(), "only_store")
                   .when(~F.col("topic.hr").eqNullSafe(F.col("store.hr")), "other_hour").otherwise("none"))
    devices = sides.select("dt", "mid", F.col("topic.hr").alias("topic_hr"), F.col("store.hr").alias("store_hr"),
                           difference.alias("difference"))
    out = f"{out_dir or run_dir(spark, 'store-audit')}/devices"
    devices.write.mode("overwrite").partitionBy("difference").parquet(out)
    is_one_of = lambda *kinds: F.count_if(F.col("difference").isin(*kinds))
    return spark.read.schema(devices.schema).parquet(out).groupBy("dt").agg(
        is_one_of("none", "other_hour").alias("in_both"), is_one_of("only_topic").alias("only_topic"),
        is_one_of("only_store").alias("only_store"), is_one_of("other_hour").alias("other_hour"))


STORE_AGAINST_TOPIC_SQL = "WITH " + CHECKED_START_RECORDS_CTE + """,
topic AS (
  SELECT dt, mid, hr FROM days QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts NULLS LAST, hr NULLS FIRST) = 1
), store AS (
  SELECT dt, mid, hr FROM dau_docs QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts NULLS LAST, hr NULLS FIRST) = 1
), sides AS (
  SELECT dt, mid, hr AS topic_hr, NULL AS store_hr, 1 AS in_topic, 0 AS in_store FROM topic
  UNION ALL SELECT dt, mid, NULL, hr, 0, 1 FROM store
), devices AS (
  SELECT dt, mid, max(topic_hr) AS topic_hr, max(store_hr) AS store_hr, max(in_topic) AS in_topic, max(in_store) AS in_store
  FROM sides GROUP BY dt, mid
)
SELECT dt, count(*) FILTER (WHERE in_topic + in_store = 2) AS in_both, count(*) FILTER (WHERE in_store = 0) AS only_topic,
       count(*) FILTER (WHERE in_topic = 0) AS only_store,
       count(*) FILTER (WHERE in_topic + in_store = 2 AND topic_hr IS DISTINCT FROM store_hr) AS other_hour
FROM devices GROUP BY dt
"""


def repaired(store: DataFrame) -> DataFrame:
    """One row per device and event day: the earliest stored one, filed under that day."""
    columns = [f.name for f in schemas.DAU_DOCS.fields]
    order = [F.col("ts").isNull().alias("late"), "ts", "index_day", "doc_id"]
    rest = [c for c in columns if c not in ("ts", "index_day", "doc_id", "dt", "mid")]
    kept = store.groupBy("dt", "mid").agg(F.min(F.struct(*order, *rest)).alias("row")).select("dt", "mid", "row.ts", *(f"row.{c}" for c in rest))
    return (kept.withColumn("index_day", F.col("dt")).withColumn("doc_id", F.concat("dt", F.lit("_"), "mid")).select(columns))


def dau_store_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired store as a new version with few files per day, and return it.

    With the ``out_dir`` of an earlier repair, its newest version is repaired instead of the table.
    """
    store = f"{out_dir or run_dir(spark, 'store-repair')}/store"
    before = versions.read_newest(spark, store, schemas.DAU_DOCS)
    if before is None:
        before = read_table(spark, tables_dir, "dau_docs")
    versions.write_next(spark, upsert.clustered(repaired(before), "index_day"), store, "index_day")
    return versions.read_newest(spark, store, schemas.DAU_DOCS)


REPAIRED_STORE_SQL = """
SELECT dt || '_' || mid AS doc_id, dt AS index_day, mid, uid, ar, ch, vc, dt, hr, ts FROM dau_docs
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts NULLS LAST, index_day NULLS FIRST, doc_id NULLS FIRST, uid NULLS FIRST,
                           ar NULLS FIRST, ch NULLS FIRST, vc NULLS FIRST, hr NULLS FIRST) = 1
"""
