"""People behind devices, summaries that add up, and what devices do after they see something."""

import json

import pytest
from pyspark.sql import functions as F

from daypulse.operators import linked, parsing, summaries
from daypulse.plans import audience, paths
from daypulse.plans.dau import CHECKED_START_RECORDS_CTE, start_records
from tests.conftest import duck_rows
from tests.helpers import start_log, topic_rows, write_table

DAY = 86_400_000


def find(parent, x):
    while parent.setdefault(x, x) != x:
        x = parent[x]
    return x


def groups_one_by_one(links):
    parent = {}
    for a, b in links:
        low, high = sorted((find(parent, a), find(parent, b)))
        parent[high] = low
    return {node: find(parent, node) for node in parent}


def test_groups_of_chains_stars_and_rings(spark):
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(40)]
    zigzag = [(f"z{i * 17 % 41:02}", f"z{(i + 1) * 17 % 41:02}") for i in range(40)]
    links = chain + zigzag + [("s0", f"s{i}") for i in range(1, 9)] + [("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("r1", "r2")]
    found = linked.members_of_groups(spark.createDataFrame(links, "a string, b string"))
    assert {r["node"]: r["head"] for r in found.collect()} == groups_one_by_one(links)
    assert linked.members_of_groups(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_people_of_all_days(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    _, used = duck_rows(tables, f"WITH {CHECKED_START_RECORDS_CTE} SELECT DISTINCT dt, mid, uid FROM days")
    person = groups_one_by_one([(("device", mid), ("account", uid)) for _, mid, uid in used if mid and uid])
    expected = {}
    for dt, mid, _ in used:
        devices, people = expected.setdefault(dt, (set(), set()))
        devices.add(mid)
        people.add(person.get(("device", mid), ("device", mid)))
    found = {r["dt"]: (r["devices"], r["people"]) for r in audience.active_people(spark, tables).collect()}
    assert found == {dt: (len(devices), len(people)) for dt, (devices, people) in expected.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_month_to_date_is_close_to_the_exact_numbers(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    exact = {row[:3]: row[3] for row in duck_rows(tables, audience.MONTH_TO_DATE_SQL)[1]}
    found = {tuple(r[:3]): r["devices_estimate"] for r in audience.month_to_date_devices(spark, tables).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= 0.05 * n for key, n in exact.items())


def test_summaries_take_late_and_repeated_records(spark, data_root, tmp_dir):
    days = parsing.device_days(start_records(spark, f"{data_root}/sf0.01"), ["offset"])
    for part in (F.col("offset") % 2 == 0, F.col("offset") % 2 == 1, F.col("offset") % 3 == 0):
        summaries.add_devices(spark, days.where(part), ["ch"], f"{tmp_dir}/parts")
    stored = summaries.summary_table(spark, f"{tmp_dir}/parts").read()
    assert stored.count() == stored.select("dt", "attribute", "value").distinct().count()
    found = {r["value"]: r["devices_estimate"] for r in summaries.devices_between(stored, "2024-03-05", "2024-03-19").collect()}
    exact = {r["ch"]: r["n"] for r in days.where("dt between '2024-03-05' and '2024-03-19'").groupBy("ch").agg(F.count_distinct("mid").alias("n")).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[value] - n) <= 0.05 * n for value, n in exact.items())


def test_device_without_a_name_counts_and_links_nobody(spark, tmp_dir):
    logs = [start_log("", 5, uid="u1"), start_log("a", 5, uid="u1"), start_log("b", 5, uid=""), start_log("c", 5), start_log("d", DAY, uid="u1")]
    write_table(spark, tmp_dir, "topic_records", topic_rows(logs))
    assert {tuple(r) for r in audience.active_people(spark, tmp_dir).collect()} == {("1970-01-01", 4, 4), ("1970-01-02", 1, 1)}
    first_day = [r for r in audience.month_to_date_devices(spark, tmp_dir).collect() if r["dt"] == "1970-01-01" and r["attribute"] == "ch"]
    assert [(r["value"], r["devices_estimate"]) for r in first_day] == [(None, 4.0)]


def write_events(spark, tables_dir, events):
    """Event lines made up for a test, in the given order of arrival."""
    lines = [json.dumps({"common": {"mid": mid}, "ts": ts, **members}) for mid, ts, members in events]
    stamp = spark.sql("select timestamp '2024-03-01 00:00:00'").first()[0]
    write_table(spark, tables_dir, "log_lines", [(i, stamp, line) for i, line in enumerate(lines)])


def test_actions_count_from_the_first_display_on(spark, tmp_dir):
    shown, acted = {"displays": [{"item": "1"}]}, {"actions": [{"item": 1}, "odd", {"item": None}]}
    write_events(spark, tmp_dir, [("same", 5, shown | acted), ("before", 4, acted), ("before", 5, shown), ("later", 9 * DAY, acted),
                                  ("later", 5, shown), ("later", 5, shown), ("only", 5, acted), ("none", 5, {"displays": {"item": "1"}})])
    assert [tuple(r) for r in paths.item_conversion(spark, tmp_dir).collect()] == [("1", 3, 2)]


def test_steps_need_later_views_of_the_same_day(spark, tmp_dir):
    view = lambda mid, ts, page: (mid, ts, {"page": {"page_id": page}})
    write_events(spark, tmp_dir, [view("all", 3, "c"), view("all", 2, "b"), view("all", 1, "a"), view("tie", 1, "a"), view("tie", 1, "b"), view("tie", 2, "c"),
                                  view("back", 1, "b"), view("back", 2, "a"), view("back", 3, "b"), view("night", DAY - 1, "a"), view("night", DAY, "b"),
                                  view("other", 2 * DAY, "home")])
    found = sorted(tuple(r) for r in paths.page_funnel(spark, tmp_dir, ("a", "b", "c")).collect())
    assert found == [("1970-01-01", 1, "a", 4), ("1970-01-01", 2, "b", 2), ("1970-01-01", 3, "c", 1)] + [
        (dt, step, page, 0) for dt in ("1970-01-02", "1970-01-03") for step, page in ((1, "a"), (2, "b"), (3, "c"))]
