"""Tables stored as folders of part files, late platforms, error logs and report plans."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from oracle import assert_same_rows
from scrapewatch.functions.json_errors import error_count, explode_error_log
from scrapewatch.operators import social
from scrapewatch.plans import ingest, jobs
from scrapewatch.schemas import SOCIAL_MONITORING
from scrapewatch.sources.tables import read_table
from scrapewatch.streaming import jobs as streams

STREAMS = {
    "totals": streams.stream_platform_totals,
    "hours": streams.stream_hourly_mentions,
    "status": streams.stream_platform_status,
    "credits": streams.stream_daily_credits,
    "dedup": streams.stream_dedup_counters,
    "failures": streams.stream_news_failures,
    "edits": streams.stream_apply_target_edits,
    "ingest": ingest.ingest_social_counters_job,
    "rollup": ingest.incremental_social_rollup_job,
}


@pytest.fixture(scope="module")
def folders(spark, odd, tmp_path_factory) -> str:
    """The odd tables, each as a folder of three part files."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("social_monitoring", "news_status", "news_status_history", "api_calls", "scrape_targets", "target_edits"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", STREAMS)
def test_folder_tables_stream_like_single_files(spark, odd, folders, name):
    assert_same_rows(STREAMS[name](spark, folders).collect(), STREAMS[name](spark, odd).collect(), name)


@pytest.mark.parametrize("name", sorted(set(STREAMS) - {"edits"}))
def test_streams_start_before_any_file_lands(spark, scratch, name):
    assert STREAMS[name](spark, scratch).count() == 0


def test_second_batch_leaves_other_days_alone(spark, scratch):
    row = lambda k, day: (k, "Reddit", day.date(), day, k, 1, "a", None, day, "SUCCESS")
    landing, out = f"{scratch}/in", f"{scratch}/out"
    first, second = datetime(2024, 3, 1, 5), datetime(2024, 3, 2, 5)
    save = lambda rows, name: spark.createDataFrame(rows, SOCIAL_MONITORING).write.parquet(f"{landing}/{name}.parquet")
    save([row(1, first), row(2, second)], "social_a")
    ingest.incremental_social_rollup(spark, landing, out, "social*.parquet")
    save([row(2, second), row(3, second)], "social_b")
    rollup = ingest.incremental_social_rollup(spark, landing, out, "social*.parquet")
    assert sorted((r.mention_date.day, r.total_scraped, r.row_count) for r in rollup.collect()) == [(1, 1, 1), (2, 5, 2)]
    assert os.listdir(f"{out}/rollup/epoch=000000000001") != os.listdir(f"{out}/rollup/epoch=000000000000")
    assert not any("2024-03-01" in d for d in os.listdir(f"{out}/rollup/epoch=000000000001"))
    stored = spark.read.schema("id long, mention_date date, epoch long").option("basePath", f"{out}/seen").parquet(f"{out}/seen")
    days = ingest._touched_dates(spark.createDataFrame([row(9, second)], SOCIAL_MONITORING))
    plan = stored.where(days)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "mention_date" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_share_counts_unknown_platforms(spark, sf0001):
    now = datetime(2024, 5, 1)
    rows = spark.createDataFrame([(1, "Reddit", now.date(), now, 10, 4, "a", None, now, "SUCCESS")], SOCIAL_MONITORING)
    platforms = read_table(spark, sf0001, "platforms")
    assert [r.scraped_share for r in social.platform_overview(rows, platforms, now).collect()] == [0.0] * 5
    assert [r.scraped_share for r in social.platform_overview(rows.limit(0), platforms, now).collect()] == [None] * 5


def test_status_reports_sort_no_raw_rows(spark, sf0001):
    counters = read_table(spark, sf0001, "social_monitoring")
    for report in (social.platform_status, social.latest_platform_status):
        plan = report(counters, "2024-06-01 00:00:00")._jdf.queryExecution().sparkPlan().toString()
        scans = plan.split("FileScan")[0].splitlines()
        assert "HashAggregate" in plan
        assert "SortAggregate" not in scans[-3]


# Error logs made up for the test: the text, its number of entries and the time of the first.
LOGS = [
    ('[{"at":"2024-05-01T07:50:00Z"}]', 1, datetime(2024, 5, 1, 7, 50)),
    ('[{"at":"2024-05-01T07:50:00+02:00"}]', 1, datetime(2024, 5, 1, 7, 50)),
    ('[{"at":"2024-05-01T07:50"}, 3]', 2, datetime(2024, 5, 1, 7, 50)),
    ('[{"at":"2024-05-01T07:50:00.125"}]', 1, datetime(2024, 5, 1, 7, 50, 0, 125000)),
    ("[]", 0, None),
    ('[{"a":1}] junk', None, None),
    ("[{'a':1}]", None, None),
    ("[1]}", None, None),
    ("[1]]", None, None),
    ("[1],[2]", None, None),
    ('[{"a":1,"a":2}]', None, None),
    ('{"a":1}', None, None),
    ("[1, ", None, None),
    (None, None, None),
]


def test_error_logs(spark):
    df = spark.createDataFrame([(k, log) for k, (log, _, _) in enumerate(LOGS)], "id long, log string")
    counts = {r.id: r.n for r in df.select("id", error_count(F.col("log")).alias("n")).collect()}
    assert counts == {k: n for k, (_, n, _) in enumerate(LOGS)}
    entries = explode_error_log(df, "log", ["id"]).collect()
    for k, (_, n, at) in enumerate(LOGS):
        mine = [r for r in entries if r.id == k]
        assert len(mine) == (n or 0)
        assert not mine or mine[0].at == at


def test_trends_take_any_platform_names(spark, sf0001):
    got = jobs.social_trends_report(spark, sf0001, names=["Reddit"])
    assert got.columns == ["date", "reddit_daily", "reddit_cumulative"]
    assert [r.date for r in got.collect()] == sorted(r.date for r in got.collect())


def test_streams_resume_after_a_stop(spark, odd, scratch):
    """Two landings with a stop between them give the same views as one."""
    counters = spark.read.parquet(f"{odd}/social_monitoring.parquet")
    early = F.coalesce(F.col("id") % 2 == 0, F.lit(False))
    for number, part in enumerate((early, ~early)):
        counters.where(part).coalesce(1).write.parquet(f"{scratch}/in/social_monitoring_{number}.parquet")
        views = {name: STREAMS[name](spark, f"{scratch}/in", state_dir=f"{scratch}/{name}") for name in ("totals", "hours", "status", "dedup")}
    for name, view in views.items():
        assert_same_rows(view.collect(), STREAMS[name](spark, odd).collect(), name)
    assert len([d for d in os.listdir(f"{scratch}/totals/changes-current") if d.startswith("epoch=")]) == 2


def test_reports_come_in_order(spark, sf0001):
    status = [r.last_updated for r in jobs.platform_status(spark, sf0001).collect()]
    assert status == sorted(status, key=lambda t: (t is not None, -(t.timestamp() if t else 0)))
    trend = [(r.date is None, str(r.date), r.platform is None, (r.platform or "").encode()) for r in jobs.daily_trend(spark, sf0001).collect()]
    assert trend == sorted(trend)
    hours = [r.mention_datetime for r in jobs.mention_rollup(spark, sf0001).collect()]
    assert hours == sorted(hours, reverse=True)


def test_registry_sql_and_search_export(spark, sf0001, scratch):
    with pytest.raises(PySparkException):
        jobs.scan_registry_table(spark, sf0001, label="No such table")
    got = jobs.run_parameterized_sql(spark, sf0001, "SELECT count(*) AS n FROM platforms WHERE ord > :least", {"least": 3}).collect()
    assert [r.n for r in got] == [2]
    exported = jobs.export_search_results(spark, sf0001, term="ferry", out_dir=scratch).first()
    assert exported["rows"] == jobs.search_records_report(spark, sf0001, term="ferry").count() < exported["total"]
    assert os.path.isdir(f"{scratch}/{exported.file_name}")
