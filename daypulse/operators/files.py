"""Files and locks on whatever storage a path names."""

from __future__ import annotations

import contextlib
import time

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """``path`` as the storage layer sees it, and its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return fs.exists(p)


@contextlib.contextmanager
def writer_lock(spark: SparkSession, store_dir: str, owner: str = "", patience: float = 0):
    """Hold ``<store>._lock`` while writing; a second writer fails after ``patience`` seconds.

    The lock names its ``owner``. A stream that was killed while it wrote takes its
    own lock back when it restarts; a lock without an owner is never taken over.
    """
    p, fs = file_system(spark, store_dir.rstrip("/") + "._lock")
    give_up = time.monotonic() + patience
    while not fs.createNewFile(p) and not (owner and _lock_owner(p, fs) == owner):
        if time.monotonic() >= give_up:
            raise RuntimeError(f"another writer holds {store_dir}")
        time.sleep(0.05)
    try:
        named = fs.create(p, True)
        named.writeUTF(owner)
        named.close()
        yield
    finally:
        fs.delete(p, False)


def _lock_owner(p, fs) -> str:
    if not fs.exists(p) or fs.getFileStatus(p).getLen() == 0:
        return ""  # released just now, or its writer was killed before it could sign
    lock = fs.open(p)
    try:
        return lock.readUTF()
    finally:
        lock.close()
