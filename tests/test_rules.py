"""Edge cases of the reporting rules on small hand-built rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scrapewatch.functions.display import format_percent, usage_band
from scrapewatch.operators import credits, news, profile, search, social
from scrapewatch.operators.mutate import normalize_blanks
from scrapewatch.schemas import NEWS_STATUS, PLATFORMS, SCRAPE_TARGETS, SOCIAL_MONITORING

AS_OF = datetime(2024, 6, 1)


def counters(spark, rows):
    full = [
        (r.get("id", i), r.get("platform", "Facebook"), r.get("mention_date"), r.get("mention_datetime"),
         r.get("scraped_count"), r.get("filtered_count"), r.get("keywords"), r.get("filter_criteria"),
         r.get("last_updated"), r.get("scraping_status"))
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(full, SOCIAL_MONITORING)


def test_window_bounds_are_inclusive_and_recent_has_no_upper_bound(spark):
    df = counters(spark, [
        {"mention_datetime": datetime(2024, 5, 2), "scraped_count": 1},
        {"mention_datetime": AS_OF, "scraped_count": 10},
        {"mention_datetime": datetime(2024, 5, 1, 23, 59), "scraped_count": 100},
        {"mention_datetime": datetime(2024, 6, 2), "scraped_count": 1000},
        {"mention_datetime": None, "scraped_count": 10000},
    ])
    assert social.platform_totals(df, AS_OF).collect()[0]["total_scraped"] == 11
    assert social.filter_recent(df, AS_OF, 30).agg(F.sum("scraped_count")).first()[0] == 1011


def test_status_is_alphabetical_maximum(spark):
    df = counters(spark, [
        {"mention_datetime": datetime(2024, 5, 30), "last_updated": datetime(2024, 5, 30), "scraping_status": "SUCCESS"},
        {"mention_datetime": datetime(2024, 5, 31), "last_updated": datetime(2024, 5, 31), "scraping_status": "FAILED"},
    ])
    row = social.platform_status(df, AS_OF).first()
    assert row["status"] == "SUCCESS"
    latest = social.latest_platform_status(df, AS_OF).first()
    assert latest["status"] == "FAILED"


def test_latest_status_breaks_ties_by_time_then_id(spark):
    same = datetime(2024, 5, 31, 12)
    df = counters(spark, [
        {"id": 1, "mention_datetime": datetime(2024, 5, 31, 10), "last_updated": same, "scraping_status": "A"},
        {"id": 2, "mention_datetime": datetime(2024, 5, 31, 11), "last_updated": same, "scraping_status": "B"},
        {"id": 3, "mention_datetime": datetime(2024, 5, 31, 11), "last_updated": same, "scraping_status": "C"},
    ])
    assert social.latest_platform_status(df, AS_OF).first()["status"] == "C"


def test_keep_rate_zero_without_scraped_and_share_null_without_total(spark):
    df = counters(spark, [{"mention_datetime": datetime(2024, 5, 20), "scraped_count": 0, "filtered_count": 0}])
    platforms = spark.createDataFrame([("Facebook", "X", 10, 1), ("Twitter", "Y", 5, 2)], PLATFORMS)
    rows = {r["platform"]: r for r in social.platform_overview(df, platforms, AS_OF).collect()}
    assert rows["Facebook"]["filter_rate"] == 0.0
    assert rows["Facebook"]["scraped_share"] is None
    assert rows["Twitter"]["total_scraped"] == 0


def test_percent_display_rounds_half_to_even_on_binary_value(spark):
    df = spark.createDataFrame([(6.25,), (0.35,), (41.5929,)], "x double")
    got = [r[0] for r in df.select(format_percent(F.col("x"))).collect()]
    assert got == ["6.2%", "0.3%", "41.6%"]


def test_usage_band_edges(spark):
    df = spark.createDataFrame([(50.0,), (75.0,), (120.0,), (None,)], "p double")
    assert [r[0] for r in df.select(usage_band(F.col("p"))).collect()] == ["ok", "warning", "critical", None]


def test_credit_usage_counts_each_call_once_and_zero_limit_gives_null(spark):
    calls = spark.createDataFrame(
        [(1, "Facebook", datetime(2024, 5, 31, 0, 0), 5, "a"), (1, "Facebook", datetime(2024, 5, 31, 0, 0), 5, "a"),
         (2, "Facebook", datetime(2024, 6, 1, 0, 0), 7, "a"), (3, "Zero", datetime(2024, 5, 31, 3), 2, "a")],
        "call_id long, platform string, called_at timestamp_ntz, credits long, endpoint string",
    )
    platforms = spark.createDataFrame([("Facebook", "X", 10, 1), ("Zero", "Z", 0, 2)], PLATFORMS)
    rows = {r["platform"]: r for r in credits.credit_usage(calls, platforms, date(2024, 5, 31)).collect()}
    assert rows["Facebook"]["used_today"] == 5 and rows["Facebook"]["band"] == "ok"
    assert rows["Zero"]["usage_pct"] is None and rows["Zero"]["band"] is None and rows["Zero"]["remaining"] == -2


def news_rows(spark, rows):
    return spark.createDataFrame(rows, NEWS_STATUS)


def test_news_kpis_on_empty_table_and_exact_status(spark):
    empty = news_rows(spark, [])
    row = news.news_kpis(empty).first()
    assert (row["total_sources"], row["total_success"], row["total_failed"], row["last_updated"], row["last_updated_display"]) == (
        0, 0, 0, None, "N/A")
    df = news_rows(spark, [(1, None, "success", None, None, None), (2, "u", "FAILED ", "NO_PORTAL", None,
                                                                        datetime(2024, 1, 2, 5, 3))])
    row = news.news_kpis(df).first()
    assert (row["total_success"], row["total_failed"], row["last_updated_display"]) == (0, 0, "02/01/24 05:03")


def test_error_log_parsing_rejects_truncated_and_non_arrays(spark):
    df = news_rows(spark, [
        (1, "u", "FAILED", "BAD_SEL", '[{"article_url": "a", "http_status": "404", "error": 5, "at": "2024-03-09T07:50:00"}]', None),
        (2, "u", "FAILED", "BAD_SEL", '[{"article_url": "a"', None),
        (3, "u", "FAILED", "BAD_SEL", '{"article_url": "a"}', None),
        (4, "u", "FAILED", "BAD_SEL", "[]", None),
    ])
    counts = {r["id"]: r["error_count"] for r in news.failure_details(df).collect()}
    assert counts == {1: 1, 2: None, 3: None, 4: 0}
    entries = news.parse_error_details(df).collect()
    assert len(entries) == 1
    e = entries[0]
    assert (e["article_url"], e["http_status"], e["error"], e["at"]) == ("a", None, None, datetime(2024, 3, 9, 7, 50))


def test_host_and_source_key(spark):
    df = news_rows(spark, [
        (1, "https://WWW.Example.org/Path/", "FAILED", None, None, None),
        (2, "https://www.example.org/Path", "SUCCESS", None, None, None),
        (3, "no-scheme/x", "FAILED", None, None, None),
        (4, "", "FAILED", None, None, None),
    ])
    dups = news.duplicate_news_sources(df).collect()
    assert [(r["source_key"], r["ids"], r["statuses"]) for r in dups] == [("https://www.example.org/Path", [1, 2], 2)]
    hosts = {r["host"]: r["failed_rows"] for r in news.news_failures_by_host(df).collect()}
    assert hosts == {"www.example.org": 1, None: 2}


def targets(spark, rows):
    full = [
        (r["id"], r.get("name"), r.get("platform"), r.get("target_url"), r.get("owner_id"), r.get("priority"),
         r.get("daily_quota"), r.get("weight"), r.get("is_active"), r.get("start_date"), r.get("notes"),
         r.get("checked_at"), r.get("created_at"), None)
        for r in rows
    ]
    return spark.createDataFrame(full, SCRAPE_TARGETS)


def test_search_rules(spark):
    # Made-up target rows for the test.
    df = targets(spark, [
        {"id": 7, "name": "ÉCOLE watch", "daily_quota": Decimal("1.50")},
        {"id": 8, "name": "none", "notes": "a.b here"},
        {"id": 9, "name": None, "is_active": True},
        {"id": 10, "name": "axb"},
    ])
    assert search.search_records(df, "école").count() == 1
    assert search.search_records(df, "").count() == 4
    assert search.search_records(df, "none").count() == 1
    assert search.search_records(df, "a.b").count() == 2
    assert search.search_records(df, "1.50", "daily_quota").count() == 1
    assert search.search_records(df, "true").count() == 1
    assert search.search_summary(df, "watch").first().asDict() == {"shown": 1, "total": 4}
    with pytest.raises(Exception):
        search.search_records(df, "(").collect()


def test_lookup_outcomes(spark):
    df = targets(spark, [{"id": 7, "name": "ferry"}, {"id": 8, "name": "ferry two"}, {"id": 9, "name": None}])
    def look(term):
        r = search.lookup_record(df, term).first()
        return r["outcome"], r["match_count"], r["id"], r["label"]
    assert look("007") == ("unique", 1, 7, "ferry")
    assert look("009") == ("unique", 1, 9, "9")
    assert look("ferry") == ("ambiguous", 2, None, None)
    assert look("") == ("not_found", 0, None, None)
    assert look("-1") == ("not_found", 0, None, None)
    assert look("99999999999999999999") == ("not_found", 0, None, None)
    assert look("two") == ("unique", 1, 8, "ferry two")


def test_normalize_blanks_rules(spark):
    df = spark.createDataFrame(
        [(0, 0.0, False, 0, "", " ", "0"), (1, 2.0, True, 0, "x", None, "")],
        "a_id long, b_id double, c_id boolean, x_ID long, name string, pad string, t_id string",
    )
    got = [tuple(r) for r in normalize_blanks(df).collect()]
    assert got == [(None, None, None, 0, None, " ", "0"), (1, 2.0, True, 0, "x", None, None)]


def test_profiles_follow_schema(spark):
    df = targets(spark, [{"id": 2, "name": "b", "priority": 1}, {"id": 1, "name": None, "priority": 3}])
    assert profile.select_numeric(df).columns == ["id", "owner_id", "priority", "daily_quota", "weight"]
    prof = profile.table_profile(df, AS_OF).first()
    assert (prof["total_records"], prof["total_columns"], prof["numeric_columns"]) == (2, 14, 5)
    form = {r["column_name"]: r for r in profile.add_form_columns(df).collect()}
    assert form["priority"]["example"] == "3" and form["name"]["example"] is None
    assert form["daily_quota"]["data_type"] == "decimal(12,2)" and form["daily_quota"]["input_class"] == "float"
    assert form["checked_at"]["input_class"] == "date" and form["is_active"]["input_class"] == "boolean"
    assert [r["position"] for r in profile.add_form_columns(df).collect()] == list(range(1, 12))
