"""Search, keyed upsert and read-position rules on small hand-made tables."""

import pytest

from daypulse.operators import files, upsert, versions
from daypulse.operators.partitioned_table import PartitionedTable
from daypulse.plans import dau, offsets, search, store_care, upserts
from tests.conftest import rows_of
from tests.helpers import start_log, topic_rows, write_table

MOVIES = [
    (1, "Operation Red Sea", 8.5, ["zhang yi", "hai qing"]),
    (2, "Red Dust", 8.5, ["zhang yi"]),
    (3, "The RED, Red Line", 9.0, ["zhang yi"]),
    (4, "Red Cliff", 7.0, ["Zhang Yi"]),
    (5, "Hundred Bridges", 9.5, ["zhang yi"]),
    (6, "Red Harbour", None, ["zhang yi"]),
    (7, "Red Lantern", 8.8, ["zhang yimou"]),
    (8, "Red Shift", 6.0, None),
    (9, "Red Echo", 6.5, []),
    (10, None, 9.9, ["zhang yi"]),
    (11, "red00 Café", 5.0, ["zhang yi ", None, "zhang yi"]),
]


@pytest.fixture
def movies(spark, tmp_dir):
    rows = [(i, n, s, None if a is None else [(x,) for x in a]) for i, n, s, a in MOVIES]
    write_table(spark, tmp_dir, "movie_docs", rows)
    return tmp_dir


def _ids(df):
    return [r["id"] for r in df.orderBy("pos").collect()]


@pytest.mark.parametrize("text,skip,size,want", [
    ("red", 0, 20, [3, 1, 2, 6]),
    ("red", 1, 2, [1, 2]),
    ("red bridges", 0, 20, [5, 3, 1, 2, 6]),
    ("red00", 0, 20, [11]),
    ("RED, red!", 0, 20, [3, 1, 2, 6]),
    ("red", 0, 0, []),
    ("red", 10, 5, []),
    ("", 0, 20, []),
])
def test_search_page(spark, movies, text, skip, size, want):
    page = search.search_page(spark, movies, text, "zhang yi", skip, size)
    assert _ids(page) == want
    assert [r["pos"] for r in page.orderBy("pos").collect()] == list(range(skip + 1, skip + 1 + len(want)))


def test_highlight_marks_whole_tokens_in_original_case(spark, movies):
    got = {r["id"]: r["highlight"] for r in search.highlight(spark, movies, "red").collect()}
    assert got[3] == "The <em>RED</em>, <em>Red</em> Line"
    assert 11 not in got and 5 not in got


def test_term_filter_is_exact(spark, movies):
    got = {r["id"]: r["occurrences"] for r in search.term_filter(spark, movies, "zhang yi").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 1, 6: 1, 10: 1, 11: 1}


def test_text_match_counts_distinct_query_tokens(spark, movies):
    got = {r["id"]: r["matched"] for r in search.text_match(spark, movies, "red line RED").collect()}
    assert got[3] == 2 and got[1] == 1 and 5 not in got
    assert {r["id"] for r in search.text_match(spark, movies, "cafe").collect()} == set()
    assert {r["id"] for r in search.text_match(spark, movies, "CAFÉ").collect()} == {11}


def test_requests_page_and_count(spark, movies):
    write_table(spark, movies, "search_requests", [
        (1, "red", "zhang yi", 0, 20), (2, "red", "zhang yi", 1, 2), (3, "red bridges", "zhang yi", 0, 20),
        (4, "red00", "nobody", 0, 20), (5, "", "zhang yi", 0, 20), (6, "red", "zhang yi", 0, 0)])
    pages = {}
    for r in search.movie_search(spark, movies).collect():
        pages.setdefault(r["request_id"], []).append((r["pos"], r["id"]))
    assert [i for _, i in sorted(pages[1])] == [3, 1, 2, 6]
    assert sorted(pages[2]) == [(2, 1), (3, 2)]
    assert [i for _, i in sorted(pages[3])] == [5, 3, 1, 2, 6]
    assert set(pages) == {1, 2, 3}
    hits = {r["request_id"]: r["hits"] for r in search.search_hit_counts(spark, movies).collect()}
    assert hits == {1: 4, 2: 4, 3: 5, 4: 0, 5: 0, 6: 4}


def test_field_sort_positions(spark, movies):
    got = [r["id"] for r in search.field_sort(spark, movies).orderBy("pos").collect()]
    assert got == [10, 5, 3, 7, 1, 2, 4, 9, 8, 11, 6]


def test_keyed_upsert_replaces_whole_documents(spark, tmp_dir):
    base = [("k1", "10.0.0.1", "get", 1, 0), ("k2", "10.0.0.2", "get", 1, 1)]
    batch = [("k1", "10.0.0.8", "put", 2, 0), ("k3", "10.0.0.3", "get", 2, 1), ("k1", "10.0.0.9", None, 2, 2)]
    store = f"{tmp_dir}/store"
    write_table(spark, tmp_dir, "doc_changes", base)
    upserts.merge_changes(spark, spark.read.parquet(f"{tmp_dir}/doc_changes.parquet"), store)
    changes = spark.createDataFrame(batch, "id string, ip string, method string, batch_id bigint, pos bigint")
    want = [("k1", "10.0.0.9", None), ("k2", "10.0.0.2", "get"), ("k3", "10.0.0.3", "get")]
    for _ in range(2):
        upserts.merge_changes(spark, changes, store)
        assert sorted(tuple(r) for r in upserts.read_store(spark, store).collect()) == want
    upserts.merge_changes(spark, changes.limit(0), store)
    upserts.merge_changes(spark, spark.read.parquet(f"{tmp_dir}/doc_changes.parquet"), store)
    assert sorted(tuple(r) for r in upserts.read_store(spark, store).collect()) == want


def test_store_upsert_merging_again_changes_nothing(spark, data_root, tmp_dir):
    tables = f"{data_root}/sf0.001"
    first = sorted(dau.dau_store_upsert(spark, tables, tmp_dir).collect())
    again = sorted(dau.dau_store_upsert(spark, tables, tmp_dir).collect())
    assert first == again
    keys = [(r["index_day"], r["doc_id"]) for r in first]
    assert len(keys) == len(set(keys))


def test_incremental_rerun_appends_nothing(spark, data_root, tmp_dir):
    tables = f"{data_root}/sf0.001"
    first = dau.dau_incremental(spark, tables, tmp_dir).count()
    assert first > 0
    assert dau.dau_incremental(spark, tables, tmp_dir).count() == 0


def test_offsets_resume_and_commit(spark, tmp_dir):
    records = [("app_start", 0, o, "{}") for o in range(5)] + [("app_start", 1, o, "{}") for o in range(2)] + [
        ("app_start", 2, 0, "{}")]
    write_table(spark, tmp_dir, "topic_records", records)
    write_table(spark, tmp_dir, "read_positions", [("app_start", "g", 0, 3), ("app_start", "g", 1, 2),
                                                   ("app_event", "g", 0, 9), ("app_start", "other", 0, 1)])
    resumed = {r["partition"]: (r["from_offset"], r["until_offset"], r["records"])
               for r in offsets.offset_resume(spark, tmp_dir, "app_start", "g").collect()}
    assert resumed == {0: (3, 5, 2), 2: (0, 1, 1)}
    committed = {(r["topic"], r["group_id"], r["partition"]): r["next_offset"]
                 for r in offsets.position_commit(spark, tmp_dir, "app_start", "g", f"{tmp_dir}/pos").collect()}
    assert dau.device_days_table(spark, f"{tmp_dir}/pos/dau").read().count() == 0
    assert committed == {("app_start", "g", 0): 5, ("app_start", "g", 1): 2, ("app_start", "g", 2): 1,
                         ("app_event", "g", 0): 9, ("app_start", "other", 0): 1}
    ranges = {r["partition"]: (r["from_offset"], r["until_offset"]) for r in offsets.offset_ranges(spark, tmp_dir).collect()}
    assert ranges == {0: (0, 5), 1: (0, 2), 2: (0, 1)}


def test_partition_replace_works_for_any_keyed_schema(spark, tmp_dir):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("score", T.LongType()),
                           T.StructField("part", T.StringType())])
    store = f"{tmp_dir}/docs"
    first = spark.createDataFrame([("a", 1, "x"), ("b", 2, "x"), ("c", 3, "y")], schema)
    upsert.replace_partitions(spark, first, store, "part", ["part", "name"], schema)
    second = spark.createDataFrame([("a", 9, "x"), ("d", 4, "x")], schema)
    upsert.replace_partitions(spark, second, store, "part", ["part", "name"], schema)
    got = sorted(tuple(r) for r in PartitionedTable(spark, store, schema, "part").read().select("name", "score", "part").collect())
    assert got == [("a", 9, "x"), ("b", 2, "x"), ("c", 3, "y"), ("d", 4, "x")]


def test_keyed_store_refuses_a_different_bucket_count(spark, tmp_dir):
    changes = spark.createDataFrame([(f"k{i}", "ip", "get", 1, i) for i in range(50)],
                                    "id string, ip string, method string, batch_id bigint, pos bigint")
    store = f"{tmp_dir}/store"
    upserts.merge_changes(spark, changes, store, buckets=16)
    for other in (4, 64):
        with pytest.raises(ValueError):
            upserts.merge_changes(spark, changes, store, buckets=other)
    upserts.merge_changes(spark, changes, store, buckets=16)
    assert upserts.read_store(spark, store).count() == 50


def test_only_its_own_stream_takes_a_leftover_lock_back(spark, tmp_dir):
    changes = spark.createDataFrame([("k", "ip", "get", 1, 0)], "id string, ip string, method string, batch_id bigint, pos bigint")
    store = f"{tmp_dir}/store"
    killed = files.writer_lock(spark, store, "stream-a")
    killed.__enter__()
    for owner in ("", "stream-b"):
        with pytest.raises(RuntimeError):
            upserts.merge_changes(spark, changes, store, owner=owner)
    upserts.merge_changes(spark, changes, store, owner="stream-a")
    upserts.merge_changes(spark, changes, store)
    assert upserts.read_store(spark, store).count() == 1


def test_each_commit_starts_where_the_last_one_ended(spark, tmp_dir):
    write_table(spark, tmp_dir, "read_positions", [("app_start", "daily_devices", 0, 0), ("app_event", "other", 1, 5)])
    values = [start_log(d, 1710000000000) for d in "abc"]
    for upto in (2, 3):
        write_table(spark, tmp_dir, "topic_records", topic_rows(values[:upto]))
        saved = offsets.position_commit(spark, tmp_dir, out_dir=f"{tmp_dir}/out").collect()
        assert sorted(tuple(r) for r in saved) == [("app_event", "other", 1, 5), ("app_start", "daily_devices", 0, upto)]
    stored = dau.device_days_table(spark, f"{tmp_dir}/out/dau").read().collect()
    assert sorted(r["mid"] for r in stored) == ["a", "b", "c"]


def test_repairing_a_repaired_store_changes_nothing(spark, data_root, tmp_dir):
    first = store_care.dau_store_repair(spark, f"{data_root}/sf0.001", tmp_dir)
    rows = rows_of(first.collect())
    again = store_care.dau_store_repair(spark, f"{data_root}/sf0.001", tmp_dir)
    assert versions.newest(spark, f"{tmp_dir}/store") == 2
    assert rows_of(again.collect()) == rows
    # A reader of the first version still sees all of it.
    assert rows_of(first.collect()) == rows
