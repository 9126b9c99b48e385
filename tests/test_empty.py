"""Jobs that take their time from a table have a defined result when that table is empty."""

from __future__ import annotations

import pytest

from scrapewatch.plans import jobs
from scrapewatch.sources.tables import read_table
from scrapewatch.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def silent(spark, sf0001, tmp_path_factory):
    """Tables without any row but for the platforms and scrape targets."""
    folder = str(tmp_path_factory.mktemp("silent"))
    for name in jobs.TABLE_NAMES:
        table = read_table(spark, sf0001, name)
        (table if name in ("platforms", "scrape_targets") else table.limit(0)).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (jobs.scrape_kpis, 1), (jobs.platform_totals, 0), (jobs.social_overview_report, 5), (jobs.credits_status_report, 5), (jobs.stale_news_sources, 0),
        (jobs.target_coverage_report, 5), (jobs.volume_drop_report, 0), (jobs.host_outage_windows, 0), (jobs.news_error_templates, 0),
        (jobs.keyword_credit_cost, 0), (jobs.credit_use_forecast, 0), (jobs.fuzzy_record_lookup, 0), (jobs.keyword_lag_report, 0),
        (jobs.target_budget_report, 0), (stream_jobs.stream_silent_platforms, 0),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_rows_without_data(spark, silent, job, rows):
    assert job(spark, silent).count() == rows


def test_inserts_without_edits_keep_the_table(spark, silent):
    assert jobs.insert_target_records(spark, silent).count() == read_table(spark, silent, "scrape_targets").count()


def test_forms_of_managed_tables(spark, sf0001):
    forms = jobs.managed_table_forms(spark, sf0001).collect()
    assert {r[0] for r in forms} == {"news_status", "platforms", "scrape_targets"}
