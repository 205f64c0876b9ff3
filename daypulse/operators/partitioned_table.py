"""Partitioned tables that change all at once.

Rows lie in folders that are written once and never changed. A listing names the folders
that make up each partition. A change first writes its new folders and then the next
listing, which appears under its final name in one step. A reader keeps to the newest
listing it finds, so it sees all of a change or nothing of it, and what a crashed writer
left behind is never read.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypulse.operators import files

# How Spark names the folder of rows without a partition value; empty texts share it.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
FOLDER = "in_partition"
LISTINGS_KEPT = 10


class PartitionedTable:
    """A table in ``folder``, partitioned by ``partition_col``.

    ``replace`` is for a writer that holds the table's lock while it reads, merges and
    writes; ``append`` and ``compact`` only take the lock for the moment of the switch. Files that
    an object of this class wrote and later replaced are removed at the replacement after that,
    so that readers of the last listing can finish.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, partition_col: str, owner: str = ""):
        self.spark, self.folder, self.schema, self.partition_col, self.owner = spark, folder.rstrip("/"), schema, partition_col, owner
        self.written: set[str] = set()
        self.replaced: set[str] = set()
        self.listings: list[int] = []

    def newest(self) -> int:
        """Number of the newest listing; 0 when nothing was ever written."""
        path, fs = files.file_system(self.spark, f"{self.folder}/listings")
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return max((int(name) for name in names if name.isdigit()), default=0)

    def listing(self) -> dict[str, list[str]]:
        """The folders of every partition by its value."""
        number = self.newest()
        if not number:
            return {}
        path, fs = files.file_system(self.spark, f"{self.folder}/listings/{number}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, values: list | None = None, without: str | None = None) -> DataFrame:
        """All rows, or those of the partitions with the given ``values``; other folders aren't even opened.

        Rows appended under the name ``without`` are left out.
        """
        listed = self.listing()
        keys = listed if values is None else {NO_VALUE if v in (None, "") else str(v) for v in values}
        return self._read(path for key in sorted(keys) for path in listed.get(key, ())
                          if not path.startswith(f"rows/{without}/"))

    def _read(self, folders) -> DataFrame:
        paths = [f"{self.folder}/{path}" for path in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Add ``rows`` and return them as stored. Rows written before under the same ``name`` are taken as they are, so a repeated write adds nothing."""
        new = self._write(rows, f"rows/{name or uuid.uuid4().hex}")
        self._change(new, keep=True)
        return self._read(path for paths in new.values() for path in paths)

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of the partitions they belong to. The caller holds the lock."""
        new = self._write(rows, f"rows/{uuid.uuid4().hex}")
        self._switch(self.listing() | new)

    def compact(self, most_folders: int = 1) -> None:
        """Rewrite partitions of more than ``most_folders`` folders into one; others may append meanwhile."""
        scattered = {key: paths for key, paths in self.listing().items() if len(paths) > most_folders}
        if not scattered:
            return
        rows = self._read(path for paths in scattered.values() for path in paths)
        new = self._write(rows, f"compacted/{uuid.uuid4().hex}")
        self._change(new, old=scattered)

    def drop(self, values: list) -> None:
        """Take partitions out of the table."""
        with files.writer_lock(self.spark, self.folder, self.owner, patience=600):
            gone = {NO_VALUE if v in (None, "") else str(v) for v in values}
            listed = self.listing()
            if gone & set(listed):
                self._switch({key: paths for key, paths in listed.items() if key not in gone})

    def _write(self, rows: DataFrame, name: str) -> dict[str, list[str]]:
        path, fs = files.file_system(self.spark, f"{self.folder}/{name}")
        if not files.path_exists(self.spark, f"{self.folder}/{name}/_SUCCESS"):
            # The value is also kept in the files, which are read without their folders' names.
            rows = rows.select(*self.schema.fieldNames(), F.col(self.partition_col).alias(FOLDER))
            rows.hint("rebalance", FOLDER).write.mode("overwrite").partitionBy(FOLDER).parquet(f"{self.folder}/{name}")
        found = [f.getPath().getName() for f in fs.listStatus(path) if f.isDirectory() and f.getPath().getName().startswith(f"{FOLDER}=")]
        new = {unquote(part[len(FOLDER) + 1:]): [f"{name}/{part}"] for part in found}
        self.written.update(path for paths in new.values() for path in paths)
        return new

    def _change(self, new: dict[str, list[str]], keep: bool = False, old: dict[str, list[str]] | None = None) -> None:
        """Add folders to the partitions, in place of the ``old`` ones if all of these are still in use."""
        if not new:
            return
        with files.writer_lock(self.spark, self.folder, self.owner, patience=600):
            listed = self.listing()
            for key, paths in new.items():
                held, gone = listed.get(key, []), [] if keep else old[key]
                if set(gone) <= set(held):
                    listed[key] = [p for p in held if p not in gone and p not in paths] + paths
            self._switch(listed)

    def _switch(self, listed: dict[str, list[str]]) -> None:
        before = self.listing()
        number = self.newest() + 1
        draft, fs = files.file_system(self.spark, f"{self.folder}/listings/_{uuid.uuid4().hex}")
        stream = fs.create(draft, True)
        stream.write(json.dumps(listed).encode())
        stream.close()
        final, _ = files.file_system(self.spark, f"{self.folder}/listings/{number}")
        if not fs.rename(draft, final):
            raise RuntimeError(f"another writer changed {self.folder}")
        self.listings.append(number)
        dropped = {p for paths in before.values() for p in paths} - {p for paths in listed.values() for p in paths}
        if dropped:
            self._remove(self.replaced)
            self.replaced = dropped & self.written
        if len(self.listings) > LISTINGS_KEPT:
            self._remove({f"listings/{self.listings.pop(0)}"})

    def _remove(self, paths: set[str]) -> None:
        """Remove folders and listings that this object wrote itself."""
        for name in paths:
            path, fs = files.file_system(self.spark, f"{self.folder}/{name}")
            fs.delete(path, True)
        self.written -= paths
