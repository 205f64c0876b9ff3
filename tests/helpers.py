"""Small tables built by tests, written where the jobs read tables."""

import json

from daypulse import schemas


def write_table(spark, tables_dir, name, rows):
    schema = schemas.TABLES[name]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{tables_dir}/{name}.parquet")


def start_log(mid, ts, **common):
    body = {"common": {"mid": mid, **common}, "start": {"entry": "icon"}, "ts": ts}
    return json.dumps(body)


def topic_rows(values, topic="app_start", partition=0):
    return [(topic, partition, i, v) for i, v in enumerate(values)]
