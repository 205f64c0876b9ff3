"""Physical plans: pushdown, pruning, partial aggregation, no Python rows."""

from pyspark.sql import functions as F

from daypulse.plans import collect, dau, offsets, reports, search


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_topic_filter_and_columns_reach_the_scan(spark, data_root):
    text = _formatted(dau.dedup_counts(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,app_start)]" in text
    assert "ReadSchema: struct<topic:string,value:string>" in text


def test_saved_positions_reach_the_scan(spark, data_root):
    text = _formatted(offsets.offset_resume(spark, f"{data_root}/sf0.001", "app_start", "daily_devices"))
    pushed = [line for line in text.split("\n") if "PushedFilters" in line]
    assert len(pushed) == 1 and "GreaterThanOrEqual(offset," in pushed[0] and "Join" not in text


def test_hourly_report_reads_only_needed_columns(spark, data_root):
    text = _formatted(reports.dau_by_hour(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<mid:string,dt:string,hr:string,ts:bigint>" in text


def test_day_filter_prunes_partitions(spark, data_root, tmp_dir):
    dau.dau_batch(spark, f"{data_root}/sf0.001", tmp_dir)
    table = dau.read_dau_table(spark, f"{tmp_dir}/dau").where(F.col("dt") == "2024-03-05")
    text = _formatted(table.groupBy("dt").count())
    assert "PartitionFilters: [isnotnull(dt" in text and "(dt" in text and "= 2024-03-05)" in text


def test_dedup_combines_before_the_shuffle(spark, data_root):
    plan = _plan(dau.first_visits(dau.start_records(spark, f"{data_root}/sf0.001")))
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2


def test_search_pages_limit_rows_before_the_shuffle(spark, data_root):
    text = _formatted(search.movie_search(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_batch_jobs_run_without_python(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for df in [collect.route_counts(spark, tables), dau.dedup_counts(spark, tables), dau.log_parse(spark, tables),
               reports.dau_vs_yesterday_all(spark, tables), search.movie_search(spark, tables),
               dau.dau_by_receive_day(spark, tables)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_report_requests_read_only_requested_days(spark, data_root):
    text = _formatted(reports.dau_hour_report(spark, f"{data_root}/sf0.001"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "In(dt, [" in line]
    assert pushed
