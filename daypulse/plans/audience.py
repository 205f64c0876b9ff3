"""Who is active: people behind devices, and devices of the month so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.operators import linked, parsing, summaries
from daypulse.plans.dau import CHECKED_START_RECORDS_CTE, start_records
from daypulse.session import run_dir

ATTRIBUTES = ["ar", "ch", "vc"]


def active_people(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Active devices per day beside the people they belong to.

    Devices that ever used the same account are one person, also through other devices. The device without
    a name is sent by unrelated devices, so it links none. Every device is written with its person to ``people/``.
    """
    out = out_dir or run_dir(spark, "active-people")
    used = parsing.device_days(start_records(spark, tables_dir), []).select("dt", "mid", "uid").distinct()
    # Written once, since devices, accounts and days are all read from it.
    used.write.mode("overwrite").parquet(f"{out}/used")
    used = spark.read.schema(used.schema).parquet(f"{out}/used")

    accounts = used.where("uid != '' and mid != ''").select("mid", "uid").distinct()
    # One device stands for an account, so an account of many devices gives one link for each.
    first = accounts.groupBy("uid").agg(F.min("mid").alias("b"))
    groups = linked.members_of_groups(accounts.join(first, "uid").select(F.col("mid").alias("a"), "b"))
    people = used.select("mid").distinct().join(groups.withColumnRenamed("node", "mid"), "mid", "left") \
        .select("mid", F.coalesce("head", "mid").alias("person"))
    people.write.mode("overwrite").parquet(f"{out}/people")
    people = spark.read.schema(people.schema).parquet(f"{out}/people")
    return (used.select("dt", "mid").distinct().join(people, "mid").groupBy("dt")
                .agg(F.count("*").alias("devices"), F.count_distinct("person").alias("people")))


def month_to_date_devices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Devices per area, channel and app version from the first of the month to each day, within 5%.

    The start-up records are merged into the stored daily summaries, which answer the report; ``operators.summaries``
    answers any other range of days from them.
    """
    store = f"{out_dir or run_dir(spark, 'device-summaries')}/summaries"
    summaries.add_devices(spark, parsing.device_days(start_records(spark, tables_dir), []), ATTRIBUTES, store)
    return summaries.month_to_date(summaries.summary_table(spark, store).read())


# The exact numbers that the estimates approximate.
MONTH_TO_DATE_SQL = f"""
WITH {CHECKED_START_RECORDS_CTE}, seen AS (
  SELECT DISTINCT dt, mid, 'ar' AS attribute, ar AS value FROM days
  UNION SELECT dt, mid, 'ch', ch FROM days
  UNION SELECT dt, mid, 'vc', vc FROM days
)
SELECT d.dt, attribute, value, count(DISTINCT mid) AS devices
FROM (SELECT DISTINCT dt FROM days) d JOIN seen s ON s.dt[:-4] = d.dt[:-4] AND s.dt <= d.dt
GROUP BY d.dt, attribute, value
"""
