"""Tables that change all at once: readers, crashes and compaction."""

import os

import pytest
from pyspark.sql import types as T

from daypulse.operators import files
from daypulse.operators.partitioned_table import PartitionedTable
from daypulse.plans import dau

SCHEMA = T.StructType([T.StructField("day", T.StringType()), T.StructField("n", T.LongType())])


@pytest.fixture
def table(spark, tmp_dir):
    return PartitionedTable(spark, f"{tmp_dir}/table", SCHEMA, "day")


def put(table, rows, **how):
    table.append(table.spark.createDataFrame(rows, SCHEMA), **how)


def held(frame):
    return sorted((r["day"], r["n"]) for r in frame.collect())


def test_values_of_any_kind_name_partitions(table):
    assert held(table.read()) == []
    rows = [("2024-03-01", 1), ("a/b=c d%", 2), ("é", 3)]
    put(table, rows)
    put(table, [(None, 4)])
    for day, n in rows:
        assert held(table.read([day])) == [(day, n)]
    assert [r["n"] for r in table.read([None]).collect()] == [4]
    assert table.read(["2024-03-01"]).inputFiles()[0].count("in_partition=") == 1 and len(table.read(["2024-03-01"]).inputFiles()) == 1


def test_readers_see_all_of_a_change_or_nothing(spark, table, monkeypatch):
    put(table, [("x", 1), ("y", 1)])
    old = table.read()
    new = spark.createDataFrame([("x", 2), ("y", 2)], SCHEMA)
    seen = []
    switch = PartitionedTable._switch
    # Just before the switch all new files are in place, and readers still get the old rows.
    monkeypatch.setattr(PartitionedTable, "_switch", lambda self, listed: (seen.append(held(table.read())), switch(self, listed)))
    table.replace(new)
    assert seen == [[("x", 1), ("y", 1)]] and held(table.read()) == [("x", 2), ("y", 2)]
    assert held(old) == [("x", 1), ("y", 1)]


def test_a_crashed_writer_leaves_no_trace(spark, table, monkeypatch):
    put(table, [("x", 1)])
    with monkeypatch.context() as broken:
        broken.setattr(PartitionedTable, "_switch", lambda self, listed: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            put(table, [("x", 2)], name="batch-7")
    assert held(table.read()) == [("x", 1)]
    for _ in range(2):  # repeated after the crash, and once more
        put(table, [("x", 2)], name="batch-7")
    assert held(table.read()) == [("x", 1), ("x", 2)]


def test_compaction_leaves_few_files_and_every_row(spark, table, monkeypatch):
    for n in range(6):
        put(table, [("x", n), ("y", n)] if n else [("z", 0)])
    write = PartitionedTable._write

    def write_slowly(self, rows, name):
        new = write(self, rows, name)
        monkeypatch.setattr(PartitionedTable, "_write", write)
        put(table, [("x", 99)])  # arrives while the compaction runs
        return new

    monkeypatch.setattr(PartitionedTable, "_write", write_slowly)
    table.compact()
    want = sorted([("x", n) for n in (*range(1, 6), 99)] + [("y", n) for n in range(1, 6)] + [("z", 0)])
    assert held(table.read()) == want and len(table.read(["x"]).inputFiles()) == 2 and len(table.read(["y"]).inputFiles()) == 1
    table.compact()
    assert held(table.read()) == want and len(table.read(["x"]).inputFiles()) == 1
    # Files replaced by the first compaction are gone after the second.
    assert len([d for d, _, names in os.walk(table.folder) if "in_partition=" in d and any(f.endswith(".parquet") for f in names)]) == 5


def test_a_compaction_gives_way_to_a_merge(spark, table, monkeypatch):
    put(table, [("x", 1)])
    put(table, [("x", 2)])
    write = PartitionedTable._write

    def merged_meanwhile(self, rows, name):
        new = write(self, rows, name)
        monkeypatch.setattr(PartitionedTable, "_write", write)
        with files.writer_lock(spark, table.folder):
            table.replace(spark.createDataFrame([("x", 3)], SCHEMA))
        return new

    monkeypatch.setattr(PartitionedTable, "_write", merged_meanwhile)
    table.compact()
    assert held(table.read()) == [("x", 3)]


def test_a_first_load_cut_short_is_done_again(spark, data_root, tmp_dir):
    tables = f"{data_root}/sf0.001"
    want = dau.dau_store_upsert(spark, tables, f"{tmp_dir}/a").count(), dau.dau_incremental(spark, tables, f"{tmp_dir}/a").count()
    for started in ("store/rows/stored/_temporary/0", "history/rows/stored/_temporary/0"):
        os.makedirs(f"{tmp_dir}/b/{started}")
    assert (dau.dau_store_upsert(spark, tables, f"{tmp_dir}/b").count(), dau.dau_incremental(spark, tables, f"{tmp_dir}/b").count()) == want
