"""Report rules: date checks, JSON shapes and the counting laws."""

import pytest
from pyspark.sql import functions as F

from daypulse.plans import reports
from daypulse.sources.tables import read_table
from tests.helpers import write_table

DOCS = [
    # doc_id, index_day, mid, uid, ar, ch, vc, dt, hr, ts
    ("2020-02-29_a", "2020-02-29", "a", "1", "x", "c1", "v1", "2020-02-29", "23", 1583017200000),
    ("2020-03-01_a", "2020-03-01", "a", "1", "x", "c1", "v1", "2020-03-01", "05", 1583039000000),
    ("2020-03-01_b", "2020-03-02", "b", None, None, None, None, "2020-03-01", "07", 1583046000000),
    ("2020-03-01_b", "2020-03-01", "b", None, None, None, None, "2020-03-01", "09", 1583053200000),
    ("2020-03-01_", "2020-03-01", "", "2", "y", "c2", "v2", "2020-03-01", "05", 1583039100000),
]


@pytest.fixture
def store(spark, tmp_dir):
    write_table(spark, tmp_dir, "dau_docs", DOCS)
    write_table(spark, tmp_dir, "report_requests", [
        (1, "total", "2020-03-01", None), (2, "hour", "2020-03-01", "x"), (3, "total", "2020-02-30", None),
        (4, "hour", "2020-3-1", None), (5, "total", None, None), (6, "hour", "2020-01-01", None),
        (7, "total", " 2020-03-01", None), (8, "total", "2020-03-05", None)])
    return tmp_dir


def test_totals_count_devices_once(spark, store):
    got = {r["request_id"]: (r["value"], r["json"]) for r in reports.dau_total_report(spark, store).collect()}
    assert got == {1: (3, '[{"id":"dau","name":"new_dau","value":3}]'),
                   8: (0, '[{"id":"dau","name":"new_dau","value":0}]')}
    errors = {r["request_id"] for r in reports.dau_total_report_errors(spark, store).collect()}
    assert errors == {3, 5, 7}


def test_hour_documents_are_sparse_and_sorted(spark, store):
    got = {r["request_id"]: r["json"] for r in reports.dau_hour_json(spark, store).collect()}
    assert got == {2: '{"today":{"05":2,"07":1},"yesterday":{"23":1}}', 6: '{"today":{},"yesterday":{}}'}
    rows = sorted((r["hr"], r["today"], r["yesterday"]) for r in reports.dau_hour_report(spark, store).collect()
                  if r["request_id"] == 2)
    assert rows == [("05", 2, 0), ("07", 1, 0), ("23", 0, 1)]
    assert {r["request_id"] for r in reports.dau_hour_report_errors(spark, store).collect()} == {4}


def test_single_date_reports_raise_on_bad_dates(spark, store):
    docs = read_table(spark, store, "dau_docs")
    assert reports.total_for_date(spark, docs, "2020-03-01") == 3
    hours = {r["hr"]: (r["today"], r["yesterday"]) for r in reports.hours_for_date(spark, docs, "2020-03-01").collect()}
    assert hours == {"05": (2, 0), "07": (1, 0), "23": (0, 1)}
    for bad in ["2020-02-30", "2020-4-1", "", "2020/03/01", None]:
        with pytest.raises(ValueError):
            reports.total_for_date(spark, docs, bad)


def test_prev_date_crosses_leap_day(spark, store):
    got = {r["request_id"]: (r["valid"], r["prev_date"]) for r in reports.report_dates(spark, store).collect()}
    assert got[1] == (True, "2020-02-29") and got[3] == (False, None) and got[5] == (False, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hours_sum_to_day_totals(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    totals = {r["dt"]: r["devices"] for r in reports.dau_by_day(spark, tables).collect()}
    hourly = reports.dau_by_hour(spark, tables).groupBy("dt").agg(F.sum("devices").alias("n")).collect()
    assert {r["dt"]: r["n"] for r in hourly} == totals
    beside = reports.dau_vs_yesterday_all(spark, tables).collect()
    today = {(r["dt"], r["hr"]): r["today"] for r in beside}
    for r in beside:
        if r["yesterday"]:
            assert today.get((r["prev_date"], r["hr"])) == r["yesterday"]


def test_index_day_counts(spark, store):
    got = {r["index_day"]: (r["rows"], r["late_rows"]) for r in reports.dau_index_count(spark, store).collect()}
    assert got == {"2020-02-29": (1, 0), "2020-03-01": (3, 0), "2020-03-02": (1, 1)}
    conflicts = reports.dau_history_conflicts(spark, store).collect()
    assert [(r["mid"], r["rows"], r["index_days"]) for r in conflicts] == [("b", 2, ["2020-03-01", "2020-03-02"])]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_devices_within_five_percent(spark, data_root, scale):
    from daypulse.plans import dau

    tables = f"{data_root}/{scale}"
    exact = {r["dt"]: r["devices"] for r in dau.dedup_counts(spark, tables).collect()}
    approx = {r["dt"]: r["devices_estimate"] for r in dau.dau_approx_by_day(spark, tables).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_new_devices_and_retention(spark, store):
    new = {r["dt"]: r["new_devices"] for r in reports.new_devices_by_day(spark, store).collect()}
    assert new == {"2020-02-29": 1, "2020-03-01": 2}
    kept = {r["dt"]: (r["devices"], r["retained"], r["retention"]) for r in reports.dau_retention(spark, store).collect()}
    assert kept == {"2020-02-29": (1, 1, 1.0), "2020-03-01": (3, None, None)}


def test_only_invalid_requests_give_no_answers(spark, tmp_dir):
    write_table(spark, tmp_dir, "dau_docs", DOCS)
    write_table(spark, tmp_dir, "report_requests", [(1, "total", "2020-02-30", None), (2, "hour", None, None)])
    assert reports.dau_total_report(spark, tmp_dir).count() == 0
    assert reports.dau_hour_report(spark, tmp_dir).count() == 0
    assert reports.dau_hour_json(spark, tmp_dir).count() == 0
    assert reports.dau_total_report_errors(spark, tmp_dir).count() == 1
