"""Runnable jobs: each reads the stored tables under ``tables_dir`` and returns its result.

Every job takes ``(spark, tables_dir)`` plus optional parameters. Time
parameters default to the end of the data (the latest recorded time), which is
what a monitoring page means by "now" when it replays stored tables; pass
``as_of`` explicitly for a live clock. Jobs with files or side tables write
under ``out_dir``, by default a fresh folder below the session's shared
checkpoint folder.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapewatch.operators import (
    attention,
    budgets,
    credits,
    incidents,
    keywords,
    levels,
    matching,
    mutate,
    news,
    profile,
    quality,
    ranking,
    search,
    social,
    trends,
)
from scrapewatch.plans import reports
from scrapewatch.schemas import KNOWN_PLATFORMS
from scrapewatch.session import new_run_dir
from scrapewatch.sources import csv_export, sql
from scrapewatch.sources.tables import TableRegistry, read_table, register_tables, scan_table, table_path
from scrapewatch.sources import versions

TABLE_NAMES = ("social_monitoring", "news_status", "platforms", "api_calls", "scrape_targets", "target_edits", "target_patches", "news_status_history", "news_error_log", "search_log")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


#: The time of a table without any: a window that ends then is empty.
NO_TIME = datetime(1970, 1, 1)


def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def data_end(spark: SparkSession, tables_dir: str) -> datetime:
    """Latest ``mention_datetime`` of the counters: the default report time."""
    return _scalar(_t(spark, tables_dir, "social_monitoring").agg(F.max("mention_datetime"))) or NO_TIME


def last_call_day(spark: SparkSession, tables_dir: str) -> date:
    return _scalar(_t(spark, tables_dir, "api_calls").agg(F.max(F.to_date("called_at")))) or NO_TIME.date()


def last_news_update(spark: SparkSession, tables_dir: str) -> datetime:
    return _scalar(_t(spark, tables_dir, "news_status").agg(F.max("updated_at"))) or NO_TIME


def _as_of(spark, tables_dir, as_of):
    return as_of if as_of is not None else data_end(spark, tables_dir)


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir if out_dir is not None else new_run_dir(spark, label)


# ------------------------------------------------------------------ social

def mention_rollup(spark, tables_dir, as_of=None, days=social.REPORT_DAYS):
    return social.mention_rollup(_t(spark, tables_dir, "social_monitoring"), _as_of(spark, tables_dir, as_of), days)


def platform_totals(spark, tables_dir, as_of=None, days=social.REPORT_DAYS):
    return social.platform_totals(_t(spark, tables_dir, "social_monitoring"), _as_of(spark, tables_dir, as_of), days)


def scrape_kpis(spark, tables_dir, as_of=None, days=social.REPORT_DAYS):
    return social.scrape_kpis(_t(spark, tables_dir, "social_monitoring"), _as_of(spark, tables_dir, as_of), days)


def kpi_display(spark, tables_dir, as_of=None, days=social.REPORT_DAYS):
    from scrapewatch.functions.display import format_count, format_percent

    kpis = scrape_kpis(spark, tables_dir, as_of, days)
    return kpis.select(
        format_count(F.col("total_scraped")).alias("scraped_text"),
        format_count(F.col("total_filtered")).alias("kept_text"),
        format_percent(F.col("filter_rate")).alias("rate_text"),
    )


def daily_trend(spark, tables_dir, as_of=None, days=social.REPORT_DAYS):
    return social.daily_trend(_t(spark, tables_dir, "social_monitoring"), _as_of(spark, tables_dir, as_of), days)


def scraped_vs_kept(spark, tables_dir, as_of=None, days=social.REPORT_DAYS):
    return social.scraped_vs_kept(_t(spark, tables_dir, "social_monitoring"), _as_of(spark, tables_dir, as_of), days)


def platform_status(spark, tables_dir, as_of=None, days=social.STATUS_DAYS):
    return social.platform_status(_t(spark, tables_dir, "social_monitoring"), _as_of(spark, tables_dir, as_of), days)


def latest_platform_status(spark, tables_dir, as_of=None, days=social.STATUS_DAYS):
    return social.latest_platform_status(
        _t(spark, tables_dir, "social_monitoring"), _as_of(spark, tables_dir, as_of), days
    )


def social_overview_report(spark, tables_dir, as_of=None, days=social.REPORT_DAYS, out_dir=None):
    """Writes the per-platform overview and the KPI row; returns the overview."""
    outputs = reports.social_overview_report(
        _t(spark, tables_dir, "social_monitoring"), _t(spark, tables_dir, "platforms"), _as_of(spark, tables_dir, as_of), days
    )
    return reports.write_outputs(outputs, _out(spark, out_dir, "social_overview"))["overview"]


def social_trends_report(spark, tables_dir, as_of=None, days=social.REPORT_DAYS, names=KNOWN_PLATFORMS):
    return social.social_trends(_t(spark, tables_dir, "social_monitoring"), _as_of(spark, tables_dir, as_of), days, names)


def credits_status_report(spark, tables_dir, day=None, as_of=None, out_dir=None):
    """Writes credit use, the seven-day status table and the row-count probe; returns credit use."""
    day = day if day is not None else last_call_day(spark, tables_dir)
    outputs = reports.credits_status_report(
        _t(spark, tables_dir, "api_calls"),
        _t(spark, tables_dir, "platforms"),
        _t(spark, tables_dir, "social_monitoring"),
        day,
        _as_of(spark, tables_dir, as_of),
    )
    return reports.write_outputs(outputs, _out(spark, out_dir, "credits_status"))["credits"]


def table_profile(spark, tables_dir, table="social_monitoring", as_of=None):
    return profile.table_profile(_t(spark, tables_dir, table), _as_of(spark, tables_dir, as_of))


def rolling_30d_platform_totals(spark, tables_dir, days=social.REPORT_DAYS):
    return trends.rolling_30d_platform_totals(
        _t(spark, tables_dir, "social_monitoring"), _t(spark, tables_dir, "platforms"), days
    )


def daily_keep_rate(spark, tables_dir):
    return trends.daily_keep_rate(_t(spark, tables_dir, "social_monitoring"), _t(spark, tables_dir, "platforms"))


def hourly_volume_profile(spark, tables_dir, as_of=None, days=social.REPORT_DAYS):
    return trends.hourly_volume_profile(
        _t(spark, tables_dir, "social_monitoring"), _t(spark, tables_dir, "platforms"), _as_of(spark, tables_dir, as_of), days
    )


def filter_keep_rates(spark, tables_dir, as_of=None, days=social.REPORT_DAYS):
    return trends.filter_keep_rates(
        _t(spark, tables_dir, "social_monitoring"), _t(spark, tables_dir, "platforms"), _as_of(spark, tables_dir, as_of), days
    )


def kpi_period_change(spark, tables_dir, as_of=None):
    return trends.kpi_period_change(
        _t(spark, tables_dir, "social_monitoring"), _t(spark, tables_dir, "platforms"), _as_of(spark, tables_dir, as_of)
    )


def keyword_totals(spark, tables_dir, as_of=None, days=social.REPORT_DAYS):
    return keywords.keyword_totals(_t(spark, tables_dir, "social_monitoring"), _as_of(spark, tables_dir, as_of), days)


def keyword_term_totals(spark, tables_dir, as_of=None, days=social.REPORT_DAYS):
    return keywords.keyword_term_totals(_t(spark, tables_dir, "social_monitoring"), _as_of(spark, tables_dir, as_of), days)


def keyword_lag_report(spark, tables_dir, lag=timedelta(days=1)):
    return keywords.keyword_lags(_t(spark, tables_dir, "social_monitoring"), lag)


def keyword_change_points(spark, tables_dir):
    """Days on which a search term's scraped volume moved to another level for a week or longer."""
    return levels.keyword_level_changes(_t(spark, tables_dir, "social_monitoring"))


def top_keywords_per_platform(spark, tables_dir, as_of=None, days=social.REPORT_DAYS, k=10):
    return keywords.top_keywords_per_platform(
        _t(spark, tables_dir, "social_monitoring"), _t(spark, tables_dir, "platforms"), _as_of(spark, tables_dir, as_of), days, k
    )


def keyword_daily_trend(spark, tables_dir):
    return keywords.keyword_daily_trend(_t(spark, tables_dir, "social_monitoring"))


def approx_distinct_keywords(spark, tables_dir):
    return keywords.approx_distinct_keywords(_t(spark, tables_dir, "social_monitoring"), _t(spark, tables_dir, "platforms"))


def counter_validation_report(spark, tables_dir):
    return quality.counter_validation_report(_t(spark, tables_dir, "social_monitoring"))


def redelivered_counter_rows(spark, tables_dir):
    return quality.redelivered_counter_rows(_t(spark, tables_dir, "social_monitoring"))


def late_arrival_report(spark, tables_dir, lag=timedelta(days=1)):
    return quality.late_arrival_report(_t(spark, tables_dir, "social_monitoring"), lag)


def platform_failure_rate_daily(spark, tables_dir):
    return quality.platform_failure_rate_daily(_t(spark, tables_dir, "social_monitoring"))


def missing_platform_days(spark, tables_dir):
    return quality.missing_platform_days(_t(spark, tables_dir, "social_monitoring"), _t(spark, tables_dir, "platforms"))


# ------------------------------------------------------------------ credits

def daily_credit_history(spark, tables_dir):
    return credits.daily_credit_history(_t(spark, tables_dir, "api_calls"), _t(spark, tables_dir, "platforms"))


def credit_overrun_days(spark, tables_dir):
    return credits.credit_overrun_days(_t(spark, tables_dir, "api_calls"), _t(spark, tables_dir, "platforms"))


def endpoint_credit_breakdown(spark, tables_dir):
    return credits.endpoint_credit_breakdown(_t(spark, tables_dir, "api_calls"))


def keyword_credit_cost(spark, tables_dir):
    return credits.keyword_costs(_t(spark, tables_dir, "api_calls"), _t(spark, tables_dir, "social_monitoring"))


def credit_use_forecast(spark, tables_dir):
    return credits.credit_forecast(_t(spark, tables_dir, "api_calls"), _t(spark, tables_dir, "platforms"))


# ------------------------------------------------------------------ news

def host_outage_windows(spark, tables_dir):
    return incidents.host_outages(_t(spark, tables_dir, "news_status"), _t(spark, tables_dir, "news_status_history"))


def news_error_templates(spark, tables_dir):
    return incidents.error_templates(_t(spark, tables_dir, "news_error_log"))


def news_health_report(spark, tables_dir, out_dir=None):
    """Writes the KPI row, failures by code and failing rows; returns the KPI row."""
    outputs = reports.news_health_report(_t(spark, tables_dir, "news_status"))
    return reports.write_outputs(outputs, _out(spark, out_dir, "news_health"))["kpis"]


def news_failure_report(spark, tables_dir):
    return news.failure_details(_t(spark, tables_dir, "news_status"))


def failures_by_code(spark, tables_dir, codes=None):
    df = _t(spark, tables_dir, "news_status")
    return news.failures_by_code(df) if codes is None else news.failures_by_code(df, codes)


def parse_error_details(spark, tables_dir):
    return news.parse_error_details(_t(spark, tables_dir, "news_status"))


def news_error_breakdown(spark, tables_dir):
    return news.news_error_breakdown(_t(spark, tables_dir, "news_status"))


def news_failures_by_host(spark, tables_dir):
    return news.news_failures_by_host(_t(spark, tables_dir, "news_status"))


def duplicate_news_sources(spark, tables_dir):
    return news.duplicate_news_sources(_t(spark, tables_dir, "news_status"))


def stale_news_sources(spark, tables_dir, as_of=None, max_age=timedelta(days=7)):
    as_of = as_of if as_of is not None else last_news_update(spark, tables_dir)
    return news.stale_news_sources(_t(spark, tables_dir, "news_status"), as_of, max_age)


def news_status_snapshot_export(spark, tables_dir, as_of=None, out_dir=None):
    as_of = as_of if as_of is not None else last_news_update(spark, tables_dir)
    return csv_export.export_csv(_t(spark, tables_dir, "news_status"), _out(spark, out_dir, "exports"), "news_status", as_of)


# ------------------------------------------------------------------ managed tables

def default_registry(tables_dir: str) -> TableRegistry:
    """Labels shown on the data-management page, mapped to the stored tables."""
    return TableRegistry(
        labels={"Scrape targets": "public.scrape_targets", "News scrapers": "public.news_status"},
        locations={f"public.{n}": table_path(tables_dir, n) for n in TABLE_NAMES},
    )


def scan_registry_table(spark, tables_dir, label="Scrape targets", registry=None):
    return scan_table(spark, registry or default_registry(tables_dir), label)


def run_parameterized_sql(spark, tables_dir, query=sql.SCRAPED_SINCE_SQL, params=None):
    register_tables(spark, tables_dir, TABLE_NAMES)
    if params is None and query is sql.SCRAPED_SINCE_SQL:
        end = data_end(spark, tables_dir)
        params = {"since": end - timedelta(days=social.REPORT_DAYS), "until": end}
    return sql.run_sql(spark, query, params)


def search_records_report(spark, tables_dir, term="ferry", column=None, out_dir=None):
    """Writes the shown/total counts; returns the matching rows."""
    outputs = reports.search_records_report(_t(spark, tables_dir, "scrape_targets"), term, column)
    return reports.write_outputs(outputs, _out(spark, out_dir, "search"))["rows"]


def lookup_record(spark, tables_dir, term="ferry watch"):
    return search.lookup_record(_t(spark, tables_dir, "scrape_targets"), term)


def find_records(spark, tables_dir, term="ferry watch"):
    return search.find_records(_t(spark, tables_dir, "scrape_targets"), term)


def resolve_many_records(spark, tables_dir):
    return search.resolve_many(
        _t(spark, tables_dir, "scrape_targets"), search.insert_name_terms(_t(spark, tables_dir, "target_edits"))
    )


def fuzzy_record_lookup(spark, tables_dir):
    """The record that each looked-up name means, despite up to two typing errors."""
    return matching.fuzzy_lookup(_t(spark, tables_dir, "scrape_targets"), matching.searched_records(_t(spark, tables_dir, "search_log")))


def ranked_target_search(spark, tables_dir, k=10):
    """The scrape targets that fit each phrase ever searched best."""
    return ranking.ranked_search(_t(spark, tables_dir, "scrape_targets"), ranking.table_searches(_t(spark, tables_dir, "search_log")), k)


def select_numeric(spark, tables_dir, table="scrape_targets"):
    return profile.select_numeric(_t(spark, tables_dir, table))


def select_categorical(spark, tables_dir, table="news_status"):
    return profile.select_categorical(_t(spark, tables_dir, table))


def normalize_blanks(spark, tables_dir, table="scrape_targets"):
    return mutate.normalize_blanks(_t(spark, tables_dir, table))


def add_form_columns(spark, tables_dir, table="scrape_targets"):
    return profile.add_form_columns(_t(spark, tables_dir, table))


def edit_form_values(spark, tables_dir, table="scrape_targets"):
    return mutate.edit_form_values(_t(spark, tables_dir, table))


def _edit_as_of(spark, tables_dir):
    return _scalar(_t(spark, tables_dir, "target_edits").agg(F.max("edited_at"))) or NO_TIME


def insert_target_records(spark, tables_dir, as_of=None, out_dir=None):
    as_of = as_of if as_of is not None else _edit_as_of(spark, tables_dir)
    new = mutate.insert_records(_t(spark, tables_dir, "scrape_targets"), _t(spark, tables_dir, "target_edits"), as_of)
    return versions.write_table_version(new, f"{_out(spark, out_dir, 'scrape_targets')}/inserted")


def update_target_records(spark, tables_dir, out_dir=None):
    new = mutate.update_records(_t(spark, tables_dir, "scrape_targets"), _t(spark, tables_dir, "target_edits"))
    return versions.write_table_version(new, f"{_out(spark, out_dir, 'scrape_targets')}/updated")


def delete_target_records(spark, tables_dir, out_dir=None):
    new = mutate.delete_records(_t(spark, tables_dir, "scrape_targets"), _t(spark, tables_dir, "target_edits"))
    return versions.write_table_version(new, f"{_out(spark, out_dir, 'scrape_targets')}/deleted")


def apply_target_edits(spark, tables_dir, out_dir=None):
    """Writes the quarantined edits and the new table version; returns the new version."""
    root = _out(spark, out_dir, "scrape_targets")
    new, quarantined = mutate.apply_edits(_t(spark, tables_dir, "scrape_targets"), _t(spark, tables_dir, "target_edits"))
    versions.write_table_version(quarantined, f"{root}/quarantined_edits")
    return versions.write_table_version(new, f"{root}/merged")


def apply_partial_edits(spark, tables_dir, out_dir=None):
    """Merges edits that carry only some columns and writes the new table version."""
    new = mutate.apply_patches(_t(spark, tables_dir, "scrape_targets"), _t(spark, tables_dir, "target_patches"))
    return versions.write_table_version(new, f"{_out(spark, out_dir, 'scrape_targets')}/patched")


def target_version_diff(spark, tables_dir):
    old = _t(spark, tables_dir, "scrape_targets")
    new, _ = mutate.apply_edits(old, _t(spark, tables_dir, "target_edits"))
    return mutate.version_diff(old, new)


def write_table_version(spark, tables_dir, out_dir=None):
    """Stores the scrape target table as a new version and returns it read back."""
    return versions.write_table_version(
        _t(spark, tables_dir, "scrape_targets"), f"{_out(spark, out_dir, 'scrape_targets')}/version"
    )


def export_table_csv(spark, tables_dir, table="scrape_targets", as_of=None, out_dir=None):
    as_of = as_of if as_of is not None else _edit_as_of(spark, tables_dir)
    return csv_export.export_csv(_t(spark, tables_dir, table), _out(spark, out_dir, "exports"), table, as_of)


def export_search_results(spark, tables_dir, term="ferry", as_of=None, out_dir=None):
    as_of = as_of if as_of is not None else _edit_as_of(spark, tables_dir)
    targets = _t(spark, tables_dir, "scrape_targets")
    summary = search.search_summary(targets, term).first()
    exported = csv_export.export_csv(
        search.search_records(targets, term), _out(spark, out_dir, "exports"), "scrape_targets", as_of
    )
    return exported.select("file_name", "rows", F.lit(summary["total"]).cast("bigint").alias("total"))


def target_edit_history(spark, tables_dir):
    return mutate.target_edit_history(_t(spark, tables_dir, "target_edits"))


def owner_target_summary(spark, tables_dir):
    return mutate.owner_target_summary(_t(spark, tables_dir, "scrape_targets"))


def target_quality_report(spark, tables_dir):
    return mutate.target_quality_report(_t(spark, tables_dir, "scrape_targets"))


def merge_table_changes(spark, tables_dir, out_dir=None):
    """Merges the latest scraper snapshots into the news status table and writes its new version."""
    changes = mutate.latest_snapshots(_t(spark, tables_dir, "news_status_history"))
    new = mutate.merge_changes(_t(spark, tables_dir, "news_status"), changes)
    return versions.write_table_version(new, f"{_out(spark, out_dir, 'news_status')}/merged")


def managed_table_forms(spark, tables_dir, tables=("news_status", "platforms", "scrape_targets")):
    return profile.managed_table_forms({name: _t(spark, tables_dir, name) for name in tables})


def target_budget_report(spark, tables_dir):
    names = ("scrape_targets", "target_edits", "social_monitoring", "platforms")
    return budgets.daily_budgets(*[_t(spark, tables_dir, name) for name in names])


# ------------------------------------------------------------------ attention

def platform_delivery_latency(spark, tables_dir):
    return attention.delivery_latency(_t(spark, tables_dir, "social_monitoring"))


def news_recovery_times(spark, tables_dir):
    return attention.recovery_times(_t(spark, tables_dir, "news_status_history"))


def target_coverage_report(spark, tables_dir, as_of=None, days=social.STATUS_DAYS):
    return attention.target_coverage(
        _t(spark, tables_dir, "scrape_targets"), _t(spark, tables_dir, "social_monitoring"), _t(spark, tables_dir, "platforms"), _as_of(spark, tables_dir, as_of), days
    )


def volume_drop_report(spark, tables_dir, days=7, drop=0.5):
    return attention.volume_drops(_t(spark, tables_dir, "social_monitoring"), _t(spark, tables_dir, "platforms"), days, drop)


def credit_alert_times(spark, tables_dir):
    return attention.credit_alert_times(_t(spark, tables_dir, "api_calls"), _t(spark, tables_dir, "platforms"))


def credit_efficiency_report(spark, tables_dir):
    return attention.credit_efficiency(_t(spark, tables_dir, "api_calls"), _t(spark, tables_dir, "social_monitoring"), _t(spark, tables_dir, "platforms"))


def redundant_keyword_searches(spark, tables_dir):
    return attention.redundant_searches(_t(spark, tables_dir, "social_monitoring"))


def enrich_platforms(spark, tables_dir):
    return attention.enrich_platforms(_t(spark, tables_dir, "social_monitoring"), _t(spark, tables_dir, "platforms"))
