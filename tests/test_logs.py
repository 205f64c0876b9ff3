"""Routing, parsing and reject rules on hand-made logs and on whole tables."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from daypulse import schemas
from daypulse.functions import jsonlog
from daypulse.operators import parsing
from daypulse.plans import collect, dau, device_events
from tests.helpers import topic_rows, write_table

UTC = dt.timezone.utc
T0 = dt.datetime(2020, 4, 1, 8, 0, tzinfo=UTC)

ROUTES = [
    ('{"start":{"entry":"x"}}', "start"), ('{"start":{}}', "start"),
    ('{"start":"x"}', "start"), ('{"start":" "}', "start"), ('{"start":0}', "start"),
    ('{"start":false}', "start"), ('{"start":[]}', "start"),
    ('{"start":""}', "event"), ('{"start":null}', "event"), ('{"page":1}', "event"),
    ('{"Start":{}}', "event"),
    ("{oops", "rejected"), ("null", "rejected"), ("[1]", "rejected"), ("", "rejected"),
    ("   ", "rejected"), ('"start"', "rejected"), ("5", "rejected"), ('{"start":{}', "rejected"),
    # A value with a line break stays one line.
    ('{"start":{},\n"ts":1}', "start"),
]


def test_routes_of_hand_made_lines(spark, tmp_dir):
    rows = [(i, T0, v) for i, (v, _) in enumerate(ROUTES)]
    write_table(spark, tmp_dir, "log_lines", rows)
    for _ in range(2):  # collecting the same lines again adds none
        got = sorted((r["line_id"], r["route"]) for r in collect.log_collect(spark, tmp_dir, f"{tmp_dir}/out").collect())
        assert got == [(i, route) for i, (_, route) in enumerate(ROUTES)]


def test_archive_keeps_values_byte_for_byte_and_once(spark, tmp_dir):
    values = [v for v, _ in ROUTES] + ["éé \\u00e9", "x" * 40000]
    rows = [(i, T0 + dt.timedelta(hours=20 * i), v) for i, v in enumerate(values)]
    write_table(spark, tmp_dir, "log_lines", rows)
    out = f"{tmp_dir}/out"
    first = collect.raw_archive(spark, tmp_dir, out).collect()
    again = collect.raw_archive(spark, tmp_dir, out).collect()
    assert sorted(first) == sorted(again)
    assert sum(r["lines"] for r in first) == len(values)
    stored = spark.read.parquet(f"{out}/archive").select("line_id", "value").collect()
    assert sorted((r[0], r[1]) for r in stored) == sorted(enumerate(values))
    assert sum(r["bytes"] for r in first) == sum(len(v.encode("utf-8")) for v in values)


def _python_route(value):
    try:
        obj = json.loads(value)
    except ValueError:
        return "rejected"
    if not isinstance(obj, dict):
        return "rejected"
    start = obj.get("start")
    return "event" if start is None or start == "" else "start"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_routes_equal_python_json_on_whole_table(spark, data_root, scale):
    table = pq.read_table(f"{data_root}/{scale}/log_lines.parquet", columns=["line_id", "value"]).to_pylist()
    expected = {r["line_id"]: _python_route(r["value"]) for r in table}
    got = collect.route_counts(spark, f"{data_root}/{scale}").collect()
    assert sum(r["lines"] for r in got) == len(table)
    for route in ("start", "event", "rejected"):
        assert sum(r[route] for r in got) == sum(1 for v in expected.values() if v == route)


def _python_reason(value):
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    common = obj.get("common")
    if not isinstance(common, dict):
        return "no_common"
    if common.get("mid") is None:
        return "no_mid"
    ts = obj.get("ts")
    if ts is None:
        return "no_ts"
    if isinstance(ts, bool) or not (isinstance(ts, int) or (isinstance(ts, str) and ts.lstrip("-").isdigit())):
        return "bad_ts"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reject_reasons_equal_python_json(spark, data_root, scale):
    table = pq.read_table(f"{data_root}/{scale}/topic_records.parquet").to_pylist()
    expected = {(r["partition"], r["offset"]): _python_reason(r["value"])
                for r in table if r["topic"] == "app_start"}
    got = {(r["partition"], r["offset"]): r["reason"] for r in dau.log_rejects(spark, f"{data_root}/{scale}").collect()}
    assert got == {k: v for k, v in expected.items() if v is not None}


PARSE_CASES = [
    ('{"common":{"mid":"a"},"ts":1585728677000}', ("a", "2020-04-01", "08", 1585728677000)),
    ('{"common":{"mid":"a"},"ts":"1585728677000"}', ("a", "2020-04-01", "08", 1585728677000)),
    ('{"common":{"mid":11},"ts":1585728677000}', ("11", "2020-04-01", "08", 1585728677000)),
    ('{"common":{"mid":""},"ts":1585728677000}', ("", "2020-04-01", "08", 1585728677000)),
    ('{"common":{"mid":"a"},"start":{"loading_time":"slow"},"ts":1585728677000}',
     ("a", "2020-04-01", "08", 1585728677000)),
    ('{"ts":0,"common":{"mid":"far past"}}', ("far past", "1970-01-01", "00", 0)),
]
REJECT_CASES = [
    ('{"common":{"mid":"a"}}', "no_ts"), ('{"common":{"mid":"a"},"ts":null}', "no_ts"),
    ('{"ts":1}', "no_common"), ('{"common":null,"ts":1}', "no_common"), ('{"common":"x","ts":1}', "no_common"),
    ('{"common":{},"ts":1}', "no_mid"), ('{"common":{"mid":null},"ts":1}', "no_mid"),
    ('{"common":{"mid":"a"},"ts":"soon"}', "bad_ts"), ('{"common":{"mid":"a"},"ts":1.5}', "bad_ts"),
    ('{"common":{"mid":"a"},"ts":" 1"}', "bad_ts"), ("{oops", "malformed"), ("[1]", "malformed"),
]


def test_parse_and_reject_hand_made_records(spark, tmp_dir):
    values = [v for v, _ in PARSE_CASES] + [v for v, _ in REJECT_CASES]
    write_table(spark, tmp_dir, "topic_records", topic_rows(values))
    parsed = {r["offset"]: (r["mid"], r["dt"], r["hr"], r["ts"]) for r in dau.log_parse(spark, tmp_dir).collect()}
    assert parsed == {i: want for i, (_, want) in enumerate(PARSE_CASES)}
    rejected = {r["offset"]: r["reason"] for r in dau.log_rejects(spark, tmp_dir).collect()}
    assert rejected == {len(PARSE_CASES) + i: reason for i, (_, reason) in enumerate(REJECT_CASES)}


def test_local_zone_day_and_hour(spark, tmp_dir):
    write_table(spark, tmp_dir, "topic_records", topic_rows(['{"common":{"mid":"a"},"ts":1585728677000}']))
    shanghai = dau.local_day_hour(spark, tmp_dir, "Asia/Shanghai").first()
    assert (shanghai["dt"], shanghai["hr"]) == ("2020-04-01", "16")


def test_day_and_hour_ignore_session_zone(spark, tmp_dir):
    # 2024-03-10 02:30 UTC falls in the daylight-saving gap of Los Angeles.
    values = ['{"common":{"mid":"a"},"ts":1585728677000}', '{"common":{"mid":"b"},"ts":1710037800000}']
    write_table(spark, tmp_dir, "topic_records", topic_rows(values))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = {r["offset"]: (r["dt"], r["hr"]) for r in dau.local_day_hour(spark, tmp_dir).collect()}
        shanghai = {r["offset"]: (r["dt"], r["hr"]) for r in dau.local_day_hour(spark, tmp_dir, "Asia/Shanghai").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == {0: ("2020-04-01", "08"), 1: ("2024-03-10", "02")}
    assert shanghai == {0: ("2020-04-01", "16"), 1: ("2024-03-10", "10")}


def test_typed_start_fields(spark, tmp_dir):
    value = ('{"common":{"mid":"m","md":"Tamsa \\u00c9clat ","uid":"7"},"start":{"entry":"push","loading_time":"12",'
             '"open_ad_id":3,"open_ad_ms":"slow","open_ad_skip_ms":1.5},"ts":1585728677000}')
    write_table(spark, tmp_dir, "topic_records", topic_rows([value, '{"common":{"mid":"n"},"start":"x","ts":1}']))
    rows = {r["offset"]: r for r in dau.log_parse(spark, tmp_dir).collect()}
    r = rows[0]
    assert (r["md"], r["uid"], r["entry"]) == ("Tamsa Éclat ", "7", "push")
    assert (r["loading_time"], r["open_ad_id"], r["open_ad_ms"], r["open_ad_skip_ms"]) == (12, 3, None, None)
    assert rows[1]["entry"] is None and rows[1]["loading_time"] is None


def test_future_lines_are_held_back(spark, tmp_dir):
    ahead = int((T0 + dt.timedelta(hours=24)).timestamp() * 1000)
    lines = [(0, T0, f'{{"common":{{"mid":"a"}},"start":{{}},"ts":{ahead}}}'),
             (1, T0, f'{{"common":{{"mid":"a"}},"start":{{}},"ts":{ahead + 1}}}'),
             (2, T0, f'{{"common":{{"mid":"a"}},"start":"","ts":{ahead + 1}}}')]
    write_table(spark, tmp_dir, "log_lines", lines)
    for _ in range(2):
        assert [r["line_id"] for r in dau.future_ts_guard(spark, tmp_dir, out_dir=f"{tmp_dir}/held").collect()] == [1]


def test_start_event_and_rejected_sum_to_lines(spark, data_root):
    for r in collect.route_counts(spark, f"{data_root}/sf0.01").collect():
        assert r["start"] + r["event"] + r["rejected"] == r["lines"]


def test_routing_plan_has_no_python(spark, data_root):
    plan = collect.route_counts(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("zone", ["Asia/Shanghai", "America/New_York", "Europe/Berlin"])
def test_local_day_hour_equals_zoneinfo(spark, data_root, zone):
    from zoneinfo import ZoneInfo

    tables = f"{data_root}/sf0.01"
    got = {(r["partition"], r["offset"]): (r["dt"], r["hr"]) for r in dau.local_day_hour(spark, tables, zone).collect()}
    assert got
    tz = ZoneInfo(zone)
    by_key = {(r["partition"], r["offset"]): r["ts"] for r in dau.local_day_hour(spark, tables, "UTC").collect()}
    for key, ts in by_key.items():
        local = dt.datetime.fromtimestamp(ts / 1000, tz)
        assert got[key] == (local.strftime("%Y-%m-%d"), local.strftime("%H"))


def test_topic_messages_carry_route_topics(spark):
    from daypulse.operators import routing

    lines = spark.createDataFrame([(0, T0, v) for v, _ in ROUTES], "line_id bigint, received_at timestamp, value string")
    got = sorted((r["topic"], r["value"]) for r in routing.topic_messages(lines).collect())
    want = sorted(("app_start" if route == "start" else "app_event", v) for v, route in ROUTES if route != "rejected")
    assert got == want


def test_parse_sends_invalid_records_to_rejects(spark, tmp_dir):
    values = [v for v, _ in PARSE_CASES] + [v for v, _ in REJECT_CASES]
    write_table(spark, tmp_dir, "topic_records", topic_rows(values))
    valid = dau.log_parse(spark, tmp_dir, f"{tmp_dir}/rejects").count()
    rejected = spark.read.parquet(f"{tmp_dir}/rejects").count()
    assert (valid, rejected) == (len(PARSE_CASES), len(REJECT_CASES))


def test_only_strict_json_objects_pass(spark):
    # Deliberately malformed logs, made up for the test.
    bad = ['{"start":{}} junk', "{'start':{}}", '{"start":"a\tb"}', '{"a":1},{"b":2}', '{"a":1}]', '{},{"ts":"x"}]', "{}}", "[{}", "[1]", "1", "null", "", " ",
           '{"a":1', '{"a":"x', '{"a":[1', '{"a":{"b":1}', "{a:1}", '{"a":1,}', '{"a":01}', '{"a":NaN}', '{"a":"\\x"}', "{}/*note*/", None]
    good = [' {"start":{}} ', "{}", '{"a":"\\u00e9"}', '{"a":1,"a":2}', '{"a":' + "[" * 1100 + "]" * 1100 + "}", '{"a":' + "9" * 1100 + "}",
            '{"a":"' + "long " * 4_200_000 + '"}']
    rows = spark.createDataFrame([(v,) for v in bad + good], "value string")
    for schema in (schemas.ROUTE_JSON, schemas.START_LOG_JSON):
        got = [r[0] for r in parsing.with_parsed(rows, schema=schema).select("_is_object").collect()]
        assert got == [False] * len(bad) + [True] * len(good)


def test_event_items_of_unusual_logs(spark, tmp_dir):
    # Made-up event logs: odd list elements, a member named twice, a very long text.
    common = '"common":{"mid":"m"},"ts":1'
    values = ['{%s,"displays":[5,{"item":"a","item":"b"},null,"x",{"item":7}],"actions":"none","page":"home"}' % common,
              '{%s,"displays":[{"item":"c","note":"%s"}]}' % (common, "long " * 4_200_000)]
    write_table(spark, tmp_dir, "topic_records", topic_rows(values, topic="app_event"))
    got = sorted((r["offset"], r["pos"], r["item"]) for r in device_events.event_items(spark, tmp_dir, f"{tmp_dir}/out").collect())
    assert got == [(0, 1, None), (0, 2, "b"), (0, 3, None), (0, 4, None), (0, 5, "7"), (1, 1, "c")]


def test_event_times_are_whole_numbers_of_any_year(spark):
    rows = spark.createDataFrame([("1710000000000\n",), ("1710000000000000",), ("-1",), ("1.5",)], "ts string")
    assert [r[0] for r in rows.select(jsonlog.event_time_ms(F.col("ts"))).collect()] == [None, 1710000000000000, -1, None]
