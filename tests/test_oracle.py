"""Every job with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

from datetime import timedelta

import pytest

from oracle import assert_same_rows, duckdb_rows
from scrapewatch.operators import attention, credits, incidents, keywords, mutate, news, quality, ranking, silences, social, trends
from scrapewatch.plans import ingest, jobs
from scrapewatch.streaming import jobs as stream_jobs
from scrapewatch.sqltext import DATA_END, LAST_CALL_DAY, LAST_NEWS_UPDATE, render

WINDOW = {"as_of": DATA_END, "days": social.REPORT_DAYS}
STATUS = {"as_of": DATA_END, "days": social.STATUS_DAYS}

CASES = {
    "ranked_target_search": (jobs.ranked_target_search, ranking.RANKED_SEARCH_SQL),
    "mention_rollup": (jobs.mention_rollup, render(social.MENTION_ROLLUP_SQL, **WINDOW)),
    "platform_totals": (jobs.platform_totals, render(social.PLATFORM_TOTALS_SQL, **WINDOW)),
    "scrape_kpis": (jobs.scrape_kpis, render(social.SCRAPE_KPIS_SQL, **WINDOW)),
    "social_overview_report": (jobs.social_overview_report, render(social.PLATFORM_OVERVIEW_SQL, **WINDOW)),
    "scraped_vs_kept": (jobs.scraped_vs_kept, render(social.SCRAPED_VS_KEPT_SQL, **WINDOW)),
    "daily_trend": (jobs.daily_trend, render(social.DAILY_TREND_SQL, **WINDOW)),
    "social_trends_report": (jobs.social_trends_report, render(social.SOCIAL_TRENDS_SQL, **WINDOW)),
    "platform_status": (jobs.platform_status, render(social.PLATFORM_STATUS_SQL, **STATUS)),
    "latest_platform_status": (jobs.latest_platform_status, render(social.LATEST_PLATFORM_STATUS_SQL, **STATUS)),
    "news_health_report": (jobs.news_health_report, news.NEWS_KPIS_SQL),
    "failures_by_code": (jobs.failures_by_code, news.FAILURES_BY_CODE_SQL),
    "news_failure_report": (jobs.news_failure_report, news.FAILURE_DETAILS_SQL),
    "parse_error_details": (jobs.parse_error_details, news.PARSE_ERROR_DETAILS_SQL),
    "news_error_breakdown": (jobs.news_error_breakdown, news.NEWS_ERROR_BREAKDOWN_SQL),
    "news_failures_by_host": (jobs.news_failures_by_host, news.NEWS_FAILURES_BY_HOST_SQL),
    "duplicate_news_sources": (jobs.duplicate_news_sources, news.DUPLICATE_NEWS_SOURCES_SQL),
    "stale_news_sources": (
        jobs.stale_news_sources,
        render(news.STALE_NEWS_SOURCES_SQL, as_of=LAST_NEWS_UPDATE, max_age=timedelta(days=7)),
    ),
    "credits_status_report": (jobs.credits_status_report, render(credits.CREDIT_USAGE_SQL, day=LAST_CALL_DAY)),
    "daily_credit_history": (jobs.daily_credit_history, credits.DAILY_CREDIT_HISTORY_SQL),
    "credit_overrun_days": (jobs.credit_overrun_days, credits.CREDIT_OVERRUN_DAYS_SQL),
    "endpoint_credit_breakdown": (jobs.endpoint_credit_breakdown, credits.ENDPOINT_CREDIT_BREAKDOWN_SQL),
    "keyword_totals": (jobs.keyword_totals, render(keywords.KEYWORD_TOTALS_SQL, **WINDOW)),
    "top_keywords_per_platform": (
        jobs.top_keywords_per_platform,
        render(keywords.TOP_KEYWORDS_PER_PLATFORM_SQL, k=10, **WINDOW),
    ),
    "keyword_daily_trend": (jobs.keyword_daily_trend, keywords.KEYWORD_DAILY_TREND_SQL),
    "keyword_term_totals": (jobs.keyword_term_totals, render(keywords.KEYWORD_TERM_TOTALS_SQL, **WINDOW)),
    "counter_validation_report": (jobs.counter_validation_report, quality.COUNTER_VALIDATION_REPORT_SQL),
    "redelivered_counter_rows": (jobs.redelivered_counter_rows, quality.REDELIVERED_COUNTER_ROWS_SQL),
    "late_arrival_report": (jobs.late_arrival_report, render(quality.LATE_ARRIVAL_REPORT_SQL, lag_micros=86_400_000_000)),
    "platform_failure_rate_daily": (jobs.platform_failure_rate_daily, quality.PLATFORM_FAILURE_RATE_DAILY_SQL),
    "missing_platform_days": (jobs.missing_platform_days, quality.MISSING_PLATFORM_DAYS_SQL),
    "daily_keep_rate": (jobs.daily_keep_rate, trends.DAILY_KEEP_RATE_SQL),
    "filter_keep_rates": (jobs.filter_keep_rates, render(trends.FILTER_KEEP_RATES_SQL, **WINDOW)),
    "hourly_volume_profile": (jobs.hourly_volume_profile, render(trends.HOURLY_VOLUME_PROFILE_SQL, **WINDOW)),
    "kpi_period_change": (
        jobs.kpi_period_change,
        render(trends.KPI_PERIOD_CHANGE_SQL, days2=2 * social.REPORT_DAYS, **WINDOW),
    ),
    "rolling_30d_platform_totals": (
        jobs.rolling_30d_platform_totals,
        render(trends.ROLLING_30D_PLATFORM_TOTALS_SQL, days=social.REPORT_DAYS),
    ),
    "target_edit_history": (jobs.target_edit_history, mutate.TARGET_EDIT_HISTORY_SQL),
    "owner_target_summary": (jobs.owner_target_summary, mutate.OWNER_TARGET_SUMMARY_SQL),
    "target_quality_report": (jobs.target_quality_report, mutate.TARGET_QUALITY_REPORT_SQL),
    "delete_target_records": (jobs.delete_target_records, mutate.DELETE_RECORDS_SQL),
    "normalize_blanks": (jobs.normalize_blanks, mutate.NORMALIZE_BLANKS_SQL),
    "edit_form_values": (jobs.edit_form_values, mutate.EDIT_FORM_VALUES_SQL),
    "update_target_records": (jobs.update_target_records, render(mutate.UPDATE_RECORDS_SQL)),
    "merge_table_changes": (jobs.merge_table_changes, mutate.MERGE_SNAPSHOTS_SQL),
    "platform_delivery_latency": (jobs.platform_delivery_latency, attention.DELIVERY_LATENCY_SQL),
    "news_recovery_times": (jobs.news_recovery_times, attention.RECOVERY_TIMES_SQL),
    "target_coverage_report": (jobs.target_coverage_report, render(attention.TARGET_COVERAGE_SQL, **STATUS)),
    "volume_drop_report": (jobs.volume_drop_report, render(attention.VOLUME_DROPS_SQL, days=7, drop=0.5)),
    "credit_alert_times": (jobs.credit_alert_times, attention.CREDIT_ALERT_TIMES_SQL),
    "credit_efficiency_report": (jobs.credit_efficiency_report, attention.CREDIT_EFFICIENCY_SQL),
    "redundant_keyword_searches": (jobs.redundant_keyword_searches, attention.REDUNDANT_SEARCHES_SQL),
    "enrich_platforms": (jobs.enrich_platforms, attention.ENRICH_PLATFORMS_SQL),
    "keyword_lag_report": (jobs.keyword_lag_report, render(keywords.KEYWORD_LAGS_SQL, lag_micros=86_400_000_000)),
    "host_outage_windows": (jobs.host_outage_windows, incidents.HOST_OUTAGES_SQL),
    "keyword_credit_cost": (jobs.keyword_credit_cost, credits.KEYWORD_COSTS_SQL),
    "apply_partial_edits": (jobs.apply_partial_edits, mutate.APPLY_PATCHES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001).collect(), duckdb_rows(sf001, sql), name)


@pytest.mark.parametrize(
    "name",
    ["mention_rollup", "latest_platform_status", "parse_error_details", "redelivered_counter_rows",
     "duplicate_news_sources", "update_target_records", "keyword_term_totals", "rolling_30d_platform_totals", "target_edit_history",
     "merge_table_changes", "platform_delivery_latency", "news_recovery_times", "target_coverage_report", "volume_drop_report",
     "credit_alert_times", "credit_efficiency_report", "redundant_keyword_searches", "enrich_platforms", "host_outage_windows", "keyword_credit_cost", "apply_partial_edits", "keyword_lag_report",
     "ranked_target_search"],
)
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd).collect(), duckdb_rows(odd, sql), name)


STREAM_CASES = {
    "stream_platform_totals": (stream_jobs.stream_platform_totals, stream_jobs.STREAM_PLATFORM_TOTALS_SQL),
    "stream_hourly_mentions": (stream_jobs.stream_hourly_mentions, stream_jobs.STREAM_HOURLY_MENTIONS_SQL),
    "stream_platform_status": (stream_jobs.stream_platform_status, stream_jobs.STREAM_PLATFORM_STATUS_SQL),
    "stream_daily_credits": (stream_jobs.stream_daily_credits, stream_jobs.STREAM_DAILY_CREDITS_SQL),
    "stream_dedup_counters": (stream_jobs.stream_dedup_counters, stream_jobs.STREAM_DEDUP_COUNTERS_SQL),
    "stream_silent_platforms": (stream_jobs.stream_silent_platforms, render(silences.SILENCES_SQL, gap=silences.DELIVERY_GAP)),
    "stream_news_failures": (stream_jobs.stream_news_failures, news.FAILURES_BY_CODE_SQL),
    "ingest_social_counters": (ingest.ingest_social_counters_job, ingest.CLEAN_COUNTERS_SQL),
    "incremental_social_rollup": (ingest.incremental_social_rollup_job, ingest.HOURLY_ROLLUP_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_results_match_batch_sql(spark, odd, name):
    job, sql = STREAM_CASES[name]
    assert_same_rows(job(spark, odd).collect(), duckdb_rows(odd, sql), name)
