"""Streaming jobs: micro-batches, restarts, lateness and state."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daypulse import schemas
from daypulse.streaming import dau_stream, day_closing
from tests.helpers import start_log, write_table

# (mid, April 2020 day, time) per batch; one file and one restart per batch.
BATCHES = [
    [("a", 1, "10:00"), ("b", 1, "23:59")],
    [("a", 1, "08:00"), ("a", 2, "00:01")],
    [("c", 1, "23:00"), ("a", 2, "23:00")],
    [("a", 3, "09:00")],
    [("d", 1, "12:00"), ("e", 2, "12:00")],
]


def _ts(day, hhmm):
    h, m = map(int, hhmm.split(":"))
    return int(dt.datetime(2020, 4, day, h, m, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _land(landing, batch_no, rows, first_offset):
    values = [json.dumps({"common": {"mid": mid, "uid": "u"}, "start": {"entry": "icon"}, "ts": _ts(day, t)})
              for mid, day, t in rows]
    table = pa.table({"topic": ["app_start"] * len(values), "partition": pa.array([0] * len(values), pa.int32()),
                      "offset": pa.array(range(first_offset, first_offset + len(values)), pa.int64()),
                      "value": values})
    pq.write_table(table, f"{landing}/batch-{batch_no:03d}.parquet")


def _totals(rows):
    out = {}
    for r in rows:
        out[r["dt"]] = out.get(r["dt"], 0) + 1
    return out


def test_replayed_batch_appends_nothing(spark, tmp_dir):
    values = [json.dumps({"common": {"mid": m}, "ts": _ts(1, "10:00")}) for m in "xyz"]
    batch = spark.createDataFrame([("app_start", 0, i, v) for i, v in enumerate(values)], schemas.TOPIC_RECORDS)
    writer = dau_stream.DauStreamWriter(tmp_dir)
    writer(batch, 0)
    writer(batch, 0)
    writer(batch, 1)
    assert dau_stream.read_dau(spark, tmp_dir).count() == 3
    assert sorted(r["written"] for r in dau_stream.read_metrics(spark, tmp_dir).collect()) == [0, 3]


def test_batch_that_stopped_after_its_append_counts_the_same_rows_again(spark, tmp_dir, monkeypatch):
    batch = spark.createDataFrame([("app_start", 0, i, json.dumps({"common": {"mid": m}, "ts": _ts(1, "10:00")}))
                                   for i, m in enumerate("xyx")], schemas.TOPIC_RECORDS)
    with monkeypatch.context() as stopped:
        stopped.setattr(dau_stream.offsets, "offset_ranges", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            dau_stream.DauStreamWriter(tmp_dir)(batch, 0)
    dau_stream.DauStreamWriter(tmp_dir)(batch, 0)
    assert [tuple(r) for r in dau_stream.read_metrics(spark, tmp_dir).collect()] == [(0, 3, 3, 2, 2)]
    assert dau_stream.read_dau(spark, tmp_dir).count() == 2


def test_a_day_is_forgotten_as_a_whole_after_idle_time(spark, tmp_dir):
    at = lambda hour: dt.datetime(2020, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    closer = day_closing.DayCloser(f"{tmp_dir}/out", f"{tmp_dir}/ck")
    # Device a is idle for 30 hours while b keeps the day alive, so it isn't counted again; after another 25 hours all are.
    for batch_id, (hour, mids) in enumerate([(0, "ab"), (20, "b"), (30, "a"), (54, "b"), (79, "ab")]):
        rows = [("app_start", 0, i, at(hour), start_log(mid, _ts(1, "10:00"))) for i, mid in enumerate(mids)]
        closer(spark.createDataFrame(rows, schemas.TIMED_RECORDS), batch_id)
    got = sorted((r["opened_at"], r["last_at"], r["devices"]) for r in day_closing.read_totals(spark, f"{tmp_dir}/out", f"{tmp_dir}/ck").collect())
    local = lambda hour: at(hour).astimezone().replace(tzinfo=None)
    assert got == [(local(0), local(54), 2), (local(79), local(79), 2)]
