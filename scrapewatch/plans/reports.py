"""Dashboard-style report jobs with several outputs.

Each report returns a dict of named DataFrames; ``write_outputs`` stores every
one as its own all-or-nothing Parquet version under a folder and returns them
read back, so callers and later jobs read the stored result instead of
recomputing the plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapewatch.operators import credits, news, social
from scrapewatch.operators.search import search_records, search_summary
from scrapewatch.sources.versions import write_version


def social_overview_report(
    social_df: DataFrame, platforms: DataFrame, as_of: str | datetime, days: float = social.REPORT_DAYS
) -> dict[str, DataFrame]:
    """Per-platform overview (totals, keep rate, share) and the one-row KPI table."""
    return {
        "overview": social.platform_overview(social_df, platforms, as_of, days),
        "kpis": social.scrape_kpis(social_df, as_of, days),
    }


def credits_status_report(
    calls: DataFrame,
    platforms: DataFrame,
    social_df: DataFrame,
    day: str | date,
    as_of: str | datetime,
) -> dict[str, DataFrame]:
    """Credit use on ``day`` per platform, the seven-day platform status and a row-count probe."""
    return {
        "credits": credits.credit_usage(calls, platforms, day),
        "status": social.platform_status(social_df, as_of, social.STATUS_DAYS),
        "probe": social_df.agg(F.count(F.lit(1)).alias("social_monitoring_rows")),
    }


def news_health_report(news_df: DataFrame) -> dict[str, DataFrame]:
    """KPI row, failures by code and failing source rows with their error details."""
    return {
        "kpis": news.news_kpis(news_df),
        "failures_by_code": news.failures_by_code(news_df),
        "failure_details": news.failure_details(news_df),
    }


def search_records_report(df: DataFrame, term: str, column: str | None = None) -> dict[str, DataFrame]:
    """Matching rows and the shown/total counts."""
    return {"rows": search_records(df, term, column), "summary": search_summary(df, term, column)}


def write_outputs(outputs: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Store each output at ``<out_dir>/<name>`` and return them read back."""
    stored = {}
    for name, df in outputs.items():
        location = f"{out_dir.rstrip('/')}/{name}"
        write_version(df, location)
        stored[name] = df.sparkSession.read.schema(df.schema).parquet(location)
    return stored
