"""Keyed document store: each put replaces the document under its id whole.

Changes arrive in batches (``batch_id``, applied in ascending order; ``pos``
orders rows within a batch). The store keeps, per id, the last change's
values together with that change's (batch_id, pos) version, so merging is
order-free and idempotent: a replayed or older batch never beats a newer
version, and an empty batch writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypulse.operators import files, upsert
from daypulse.operators.partitioned_table import PartitionedTable
from daypulse.session import run_dir
from daypulse.sources.tables import read_table

# Stored documents with their version and a hash bucket of the id, so a
# merge rewrites only the buckets a batch touches.
STORE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in [
    ("id", T.StringType()), ("ip", T.StringType()), ("method", T.StringType()),
    ("batch_id", T.LongType()), ("pos", T.LongType()), ("bucket", T.IntegerType())]])
VERSION = ["batch_id", "pos"]
VALUES = ["ip", "method"]


def with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))


def merge_changes(spark: SparkSession, changes: DataFrame, store_dir: str, buckets: int = 64,
                  owner: str = "") -> None:
    """Merge a set of change batches into the store at ``store_dir``.

    Only the hash buckets holding changed ids are read and rewritten, so a
    batch touching k buckets rewrites about k / ``buckets`` of the store.
    Size ``buckets`` with the store (about one per gigabyte) so that small
    batches rewrite little; it is recorded beside the store and must stay the same for its life.
    ``owner`` names a stream that may take back the lock it left when it was killed.
    """
    latest = with_bucket(upsert.last_per_key(changes, ["id"], VERSION, VALUES), buckets).persist()
    try:
        if not latest.isEmpty():
            # Versions are compared under the lock, so that no other writer changes them in between.
            with files.writer_lock(spark, store_dir, owner):
                _check_buckets(spark, store_dir, buckets)
                _merge_latest(spark, latest, store_dir, buckets)
    finally:
        latest.unpersist()


def _check_buckets(spark: SparkSession, store_dir: str, buckets: int) -> None:
    record = store_dir.rstrip("/") + "._buckets"
    if not files.path_exists(spark, f"{record}/_SUCCESS"):
        spark.range(1).select(F.lit(str(buckets))).write.mode("overwrite").text(record)
    written = int(spark.read.text(record).first()[0])
    if written != buckets:
        raise ValueError(f"the store at {store_dir} was written with {written} buckets, not {buckets}")


def _merge_latest(spark: SparkSession, latest: DataFrame, store_dir: str, buckets: int) -> None:
    store = PartitionedTable(spark, store_dir, STORE_SCHEMA, "bucket")
    stored = store.read([r[0] for r in latest.select("bucket").distinct().collect()])
    # The newer of stored and incoming version wins per id.
    store.replace(with_bucket(upsert.last_per_key(stored.unionByName(latest).drop("bucket"), ["id"], VERSION, VALUES), buckets))


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return PartitionedTable(spark, store_dir, STORE_SCHEMA, "bucket").read().select("id", "ip", "method")


def keyed_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every change batch to a fresh store; return the documents."""
    store = f"{out_dir or run_dir(spark, 'keyed-store')}/store"
    merge_changes(spark, read_table(spark, tables_dir, "doc_changes"), store)
    return read_store(spark, store)


LAST_CHANGE_PER_ID_SQL = """
SELECT id, ip, method FROM doc_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, pos DESC) = 1
"""
