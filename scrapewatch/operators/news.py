"""News-portal scraper health: KPIs, failure breakdowns, error logs and stale sources.

Input is ``news_status``, one row per scraper. Status and failure codes are
compared exactly (case and spaces matter). The KPI's failed count tests
``status`` while the breakdown tests only ``failure_code``, so the two can
disagree; both rules are kept as users know them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapewatch.functions.display import format_updated
from scrapewatch.functions.json_errors import error_count, explode_error_log
from scrapewatch.functions.text import source_key, url_host
from scrapewatch.functions.timeutil import MICROS_PER_HOUR, micros_between, shifted, ts_lit
from scrapewatch.schemas import DEFAULT_FAILURE_CODES, FAILED, SUCCESS


def news_kpis(news: DataFrame) -> DataFrame:
    """One row: sources (rows), exact 'SUCCESS' and 'FAILED' counts, latest update and its display."""
    if "updated_at" in news.columns:
        latest = F.max("updated_at")
    else:
        latest = F.lit(None).cast("timestamp_ntz")
    return news.agg(
        F.count(F.lit(1)).alias("total_sources"),
        F.count_if(F.col("status") == SUCCESS).alias("total_success"),
        F.count_if(F.col("status") == FAILED).alias("total_failed"),
        latest.alias("last_updated"),
    ).select("*", format_updated(F.col("last_updated")).alias("last_updated_display"))


NEWS_KPIS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_sources,
       CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS total_success,
       CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS total_failed,
       MAX(updated_at) AS last_updated,
       COALESCE(strftime(MAX(updated_at), '%d/%m/%y %H:%M'), 'N/A') AS last_updated_display
FROM news_status
"""


def failure_rows(news: DataFrame, codes: Sequence[str] = DEFAULT_FAILURE_CODES) -> DataFrame:
    """Rows whose ``failure_code`` is one of ``codes`` exactly, whatever their status."""
    return news.where(F.col("failure_code").isin(*codes))


def failures_by_code(news: DataFrame, codes: Sequence[str] = DEFAULT_FAILURE_CODES) -> DataFrame:
    """Rows per listed failure code; codes without rows are absent."""
    return failure_rows(news, codes).groupBy("failure_code").agg(F.count(F.lit(1)).alias("total_failures"))


FAILURES_BY_CODE_SQL = """
SELECT failure_code, CAST(COUNT(*) AS BIGINT) AS total_failures
FROM news_status
WHERE failure_code IN ('NO_PORTAL', 'NO_ARTICLE', 'BAD_SEL')
GROUP BY failure_code
"""


def failure_details(news: DataFrame, codes: Sequence[str] = DEFAULT_FAILURE_CODES) -> DataFrame:
    """Failing rows unchanged, plus ``error_count``: entries of the JSON error log (NULL if unusable)."""
    return failure_rows(news, codes).select(
        "id",
        "portal_url",
        "status",
        "failure_code",
        "article_errors",
        "updated_at",
        error_count(F.col("article_errors")).cast("int").alias("error_count"),
    )


FAILURE_DETAILS_SQL = """
SELECT id, portal_url, status, failure_code, article_errors, updated_at,
       CASE WHEN json_valid(article_errors) AND json_type(article_errors) = 'ARRAY'
            THEN CAST(json_array_length(article_errors) AS INTEGER) END AS error_count
FROM news_status
WHERE failure_code IN ('NO_PORTAL', 'NO_ARTICLE', 'BAD_SEL')
"""


def parse_error_details(news: DataFrame, codes: Sequence[str] = DEFAULT_FAILURE_CODES) -> DataFrame:
    """One row per logged article error of failing scrapers."""
    return explode_error_log(failure_rows(news, codes), "article_errors", ["id", "failure_code"])


PARSE_ERROR_DETAILS_SQL = """
WITH f AS (
  SELECT id, failure_code, article_errors AS log FROM news_status
  WHERE failure_code IN ('NO_PORTAL', 'NO_ARTICLE', 'BAD_SEL')
    AND json_valid(article_errors) AND json_type(article_errors) = 'ARRAY'),
e AS (
  SELECT id, failure_code, CAST(g.i AS INTEGER) AS entry_index, json_extract(log, '$[' || g.i || ']') AS el
  FROM f, generate_series(0, CAST(json_array_length(log) AS BIGINT) - 1) AS g(i))
SELECT id, failure_code, entry_index,
  CASE WHEN json_type(el, '$.article_url') = 'VARCHAR' THEN el ->> '$.article_url' END AS article_url,
  CASE WHEN json_type(el, '$.http_status') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(el ->> '$.http_status' AS INTEGER) END AS http_status,
  CASE WHEN json_type(el, '$.error') = 'VARCHAR' THEN el ->> '$.error' END AS error,
  CASE WHEN json_type(el, '$.at') = 'VARCHAR' THEN TRY_CAST(el ->> '$.at' AS TIMESTAMP) END AS at
FROM e
"""


def news_error_breakdown(news: DataFrame, codes: Sequence[str] = DEFAULT_FAILURE_CODES) -> DataFrame:
    """Logged errors counted by failure code, HTTP status and message, with contributing sources."""
    entries = parse_error_details(news, codes)
    return entries.groupBy("failure_code", "http_status", "error").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("id").alias("sources")
    )


NEWS_ERROR_BREAKDOWN_SQL = """
WITH d AS (""" + PARSE_ERROR_DETAILS_SQL + """)
SELECT failure_code, http_status, error, CAST(COUNT(*) AS BIGINT) AS entries,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS sources
FROM d GROUP BY ALL
"""


def news_failures_by_host(news: DataFrame, codes: Sequence[str] = DEFAULT_FAILURE_CODES) -> DataFrame:
    """Failing scrapers (status 'FAILED' or a listed code) grouped by lower-cased portal host."""
    failing = news.where((F.col("status") == FAILED) | F.col("failure_code").isin(*codes))
    return failing.groupBy(url_host(F.col("portal_url")).alias("host")).agg(
        F.count(F.lit(1)).alias("failed_rows"),
        F.count_if(F.col("failure_code") == "NO_PORTAL").alias("no_portal"),
        F.count_if(F.col("failure_code") == "NO_ARTICLE").alias("no_article"),
        F.count_if(F.col("failure_code") == "BAD_SEL").alias("bad_sel"),
        F.count_distinct("portal_url").alias("sources"),
    )


NEWS_FAILURES_BY_HOST_SQL = """
SELECT CASE WHEN strpos(portal_url, '://') > 0
            THEN lower(regexp_extract(portal_url, '://([^/]*)', 1)) END AS host,
       CAST(COUNT(*) AS BIGINT) AS failed_rows,
       CAST(COUNT(*) FILTER (WHERE failure_code = 'NO_PORTAL') AS BIGINT) AS no_portal,
       CAST(COUNT(*) FILTER (WHERE failure_code = 'NO_ARTICLE') AS BIGINT) AS no_article,
       CAST(COUNT(*) FILTER (WHERE failure_code = 'BAD_SEL') AS BIGINT) AS bad_sel,
       CAST(COUNT(DISTINCT portal_url) AS BIGINT) AS sources
FROM news_status
WHERE status = 'FAILED' OR failure_code IN ('NO_PORTAL', 'NO_ARTICLE', 'BAD_SEL')
GROUP BY 1
"""


def duplicate_news_sources(news: DataFrame) -> DataFrame:
    """Source keys (host case and one trailing '/' ignored) held by two or more scraper rows."""
    keyed = news.where(F.col("portal_url").isNotNull() & (F.col("portal_url") != "")).select(
        source_key(F.col("portal_url")).alias("source_key"), "id", "status"
    )
    return (
        keyed.groupBy("source_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.count_distinct("status").alias("statuses"),
        )
        .where(F.col("rows") >= 2)
    )


DUPLICATE_NEWS_SOURCES_SQL = """
WITH k AS (
  SELECT id, status,
    CASE WHEN regexp_matches(portal_url, '^.*?://[^/]*')
         THEN lower(regexp_extract(portal_url, '^(.*?://[^/]*)', 1))
              || substr(portal_url, length(regexp_extract(portal_url, '^(.*?://[^/]*)', 1)) + 1)
         ELSE portal_url END AS k0
  FROM news_status WHERE portal_url IS NOT NULL AND portal_url <> ''),
k2 AS (SELECT id, status, CASE WHEN suffix(k0, '/') THEN substr(k0, 1, length(k0) - 1) ELSE k0 END AS source_key FROM k)
SELECT source_key, CAST(COUNT(*) AS BIGINT) AS rows, list_sort(list(id)) AS ids,
       CAST(COUNT(DISTINCT status) AS BIGINT) AS statuses
FROM k2 GROUP BY source_key HAVING COUNT(*) >= 2
"""


def stale_news_sources(
    news: DataFrame, as_of: str | datetime, max_age: timedelta = timedelta(days=7)
) -> DataFrame:
    """Scrapers never run, or last run before ``as_of - max_age``; with age in hours."""
    limit = shifted(as_of, 0, seconds=max_age.total_seconds())
    stale = news.where(F.col("updated_at").isNull() | (F.col("updated_at") < ts_lit(limit)))
    return stale.select(
        "id",
        "portal_url",
        "status",
        "updated_at",
        (micros_between(F.col("updated_at"), ts_lit(as_of)) / F.lit(float(MICROS_PER_HOUR))).alias("age_hours"),
    )


STALE_NEWS_SOURCES_SQL = """
SELECT id, portal_url, status, updated_at,
       CAST(date_diff('microsecond', updated_at, {as_of}) AS DOUBLE) / 3600000000.0 AS age_hours
FROM news_status
WHERE updated_at IS NULL OR updated_at < {as_of} - {max_age}
"""
