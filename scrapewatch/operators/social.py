"""Scrape-counter reports: volumes, keep rates, trends and platform status.

Input is the ``social_monitoring`` counter table (one row per platform, hour,
keyword set and filter; re-delivered rows repeat) and the small ``platforms``
dimension. Every report filters on ``mention_datetime`` first, so the bounds
reach the Parquet scan as pushed filters, and aggregates with partial
(map-side) aggregation before the only shuffle. Platform names are compared
exactly: 'facebook' and 'YouTube ' are their own values, not known platforms.

Spark broadcasts the ``platforms`` dimension when it is small; all other joins happen after aggregation, when both sides are small.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrapewatch.functions.display import rate_pct, share_pct
from scrapewatch.functions.timeutil import shifted, ts_lit
from scrapewatch.schemas import KNOWN_PLATFORMS, SUCCESS

REPORT_DAYS = 30
STATUS_DAYS = 7


# ---------------------------------------------------------------- windows

def in_window(c: Column, as_of: str | datetime, days: float = REPORT_DAYS) -> Column:
    """``c`` in ``[as_of - days, as_of]``, both ends included; NULL is out."""
    return c.between(ts_lit(shifted(as_of, days)), ts_lit(as_of))


def filter_window(df: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS) -> DataFrame:
    return df.where(in_window(F.col("mention_datetime"), as_of, days))


def filter_recent(df: DataFrame, as_of: str | datetime, days: float = STATUS_DAYS) -> DataFrame:
    """``mention_datetime >= as_of - days`` with no upper bound: later rows stay."""
    return df.where(F.col("mention_datetime") >= ts_lit(shifted(as_of, days)))


def known_platforms(df: DataFrame, platforms: DataFrame) -> DataFrame:
    """Rows whose platform equals a ``platforms`` entry exactly ."""
    return df.join(platforms.select("platform"), "platform", "left_semi")


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _sum0_over(c: str) -> Column:
    """The sum over all rows of an aggregated frame, 0 when there is none."""
    return F.coalesce(F.sum(c).over(Window.partitionBy()), F.lit(0))


# ---------------------------------------------------------------- rollups

def mention_rollup(social: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS) -> DataFrame:
    """Window rows grouped by platform, day, hour, keywords and filter; newest hour first."""
    keys = ["platform", "mention_date", "mention_datetime", "keywords", "filter_criteria"]
    return (
        filter_window(social, as_of, days)
        .groupBy(*keys)
        .agg(
            F.sum("scraped_count").cast("bigint").alias("total_scraped"),
            F.sum("filtered_count").cast("bigint").alias("total_filtered"),
            F.max("last_updated").alias("last_updated"),
            F.count_if(F.col("scraping_status") == SUCCESS).alias("success_count"),
        )
        .orderBy(F.col("mention_datetime").desc_nulls_first())
    )


MENTION_ROLLUP_SQL = """
SELECT platform, mention_date, mention_datetime, keywords, filter_criteria,
       CAST(SUM(scraped_count) AS BIGINT) AS total_scraped,
       CAST(SUM(filtered_count) AS BIGINT) AS total_filtered,
       MAX(last_updated) AS last_updated,
       CAST(COUNT(*) FILTER (WHERE scraping_status = 'SUCCESS') AS BIGINT) AS success_count
FROM social_monitoring
WHERE mention_datetime BETWEEN {as_of} - INTERVAL ({days}) DAY AND {as_of}
GROUP BY ALL
"""


def platform_totals(social: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS) -> DataFrame:
    """Window sums per exact non-NULL platform value, known or not."""
    return (
        filter_window(social, as_of, days)
        .where(F.col("platform").isNotNull())
        .groupBy("platform")
        .agg(_sum0("scraped_count").alias("total_scraped"), _sum0("filtered_count").alias("total_filtered"))
    )


PLATFORM_TOTALS_SQL = """
SELECT platform,
       CAST(COALESCE(SUM(scraped_count), 0) AS BIGINT) AS total_scraped,
       CAST(COALESCE(SUM(filtered_count), 0) AS BIGINT) AS total_filtered
FROM social_monitoring
WHERE mention_datetime BETWEEN {as_of} - INTERVAL ({days}) DAY AND {as_of}
  AND platform IS NOT NULL
GROUP BY platform
"""


def _kpi_row(totals: DataFrame) -> DataFrame:
    return totals.agg(
        _sum0("total_scraped").alias("total_scraped"), _sum0("total_filtered").alias("total_filtered")
    ).select(
        "total_scraped", "total_filtered", rate_pct(F.col("total_filtered"), F.col("total_scraped")).alias("filter_rate")
    )


def scrape_kpis(social: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS) -> DataFrame:
    """One row: window totals over non-NULL platforms and the keep rate (0.0 unless scraped > 0)."""
    return _kpi_row(platform_totals(social, as_of, days))


SCRAPE_KPIS_SQL = """
WITH t AS (
  SELECT CAST(COALESCE(SUM(scraped_count), 0) AS BIGINT) AS s,
         CAST(COALESCE(SUM(filtered_count), 0) AS BIGINT) AS f
  FROM social_monitoring
  WHERE mention_datetime BETWEEN {as_of} - INTERVAL ({days}) DAY AND {as_of}
    AND platform IS NOT NULL)
SELECT s AS total_scraped, f AS total_filtered,
       CASE WHEN s > 0 THEN CAST(f AS DOUBLE) / CAST(s AS DOUBLE) * 100.0 ELSE 0.0 END AS filter_rate
FROM t
"""


def platform_overview(
    social: DataFrame, platforms: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS
) -> DataFrame:
    """One row per ``platforms`` row: totals, keep rate and share of all scraped content.

    The share's denominator sums every non-NULL platform value, unknown ones
    included; it is NULL when that sum is 0.
    """
    # The denominator is a window over the aggregated totals (one row per
    # platform value), so the counter table is scanned once. The full join keeps
    # unknown platforms until their content is part of it.
    totals = platform_totals(social, as_of, days)
    known = platforms.select("platform", "api", "ord", F.lit(True).alias("known"))
    joined = known.join(totals, "platform", "full").withColumn("all_scraped", _sum0_over("total_scraped"))
    return joined.where("known").select(
        "platform",
        "api",
        "ord",
        F.coalesce("total_scraped", F.lit(0)).cast("bigint").alias("total_scraped"),
        F.coalesce("total_filtered", F.lit(0)).cast("bigint").alias("total_filtered"),
        "all_scraped",
    ).select(
        "platform",
        "api",
        "ord",
        "total_scraped",
        "total_filtered",
        rate_pct(F.col("total_filtered"), F.col("total_scraped")).alias("filter_rate"),
        share_pct(F.col("total_scraped"), F.col("all_scraped")).alias("scraped_share"),
    )


PLATFORM_OVERVIEW_SQL = """
WITH t AS (
  SELECT platform, CAST(COALESCE(SUM(scraped_count), 0) AS BIGINT) AS s,
         CAST(COALESCE(SUM(filtered_count), 0) AS BIGINT) AS f
  FROM social_monitoring
  WHERE mention_datetime BETWEEN {as_of} - INTERVAL ({days}) DAY AND {as_of}
    AND platform IS NOT NULL
  GROUP BY platform),
a AS (SELECT CAST(COALESCE(SUM(s), 0) AS BIGINT) AS total FROM t),
k AS (SELECT p.platform, p.api, p.ord, CAST(COALESCE(t.s, 0) AS BIGINT) AS s,
             CAST(COALESCE(t.f, 0) AS BIGINT) AS f
      FROM platforms p LEFT JOIN t ON p.platform = t.platform)
SELECT platform, api, ord, s AS total_scraped, f AS total_filtered,
       CASE WHEN s > 0 THEN CAST(f AS DOUBLE) / CAST(s AS DOUBLE) * 100.0 ELSE 0.0 END AS filter_rate,
       CASE WHEN a.total <> 0 THEN CAST(s AS DOUBLE) * 100.0 / CAST(a.total AS DOUBLE) END AS scraped_share
FROM k, a
"""


def scraped_vs_kept(social: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS) -> DataFrame:
    """Two rows per platform: 'Total Scraped' and 'Filtered & Stored' with their sums."""
    totals = platform_totals(social, as_of, days)
    return totals.select(
        "platform",
        F.inline(
            F.array(
                F.struct(F.lit("Total Scraped").alias("content_type"), F.col("total_scraped").alias("count")),
                F.struct(F.lit("Filtered & Stored").alias("content_type"), F.col("total_filtered").alias("count")),
            )
        ),
    )


SCRAPED_VS_KEPT_SQL = """
WITH t AS (""" + PLATFORM_TOTALS_SQL + """)
SELECT platform, 'Total Scraped' AS content_type, total_scraped AS count FROM t
UNION ALL
SELECT platform, 'Filtered & Stored' AS content_type, total_filtered AS count FROM t
"""


# ---------------------------------------------------------------- trends

def daily_trend(social: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS) -> DataFrame:
    """Scraped content per stored ``mention_date`` and exact platform value, date then platform order."""
    return (
        filter_window(social, as_of, days)
        .groupBy(F.col("mention_date").alias("date"), "platform")
        .agg(F.sum("scraped_count").cast("bigint").alias("count"))
        .orderBy(F.col("date").asc_nulls_last(), F.col("platform").asc_nulls_last())
    )


DAILY_TREND_SQL = """
SELECT mention_date AS date, platform, CAST(SUM(scraped_count) AS BIGINT) AS count
FROM social_monitoring
WHERE mention_datetime BETWEEN {as_of} - INTERVAL ({days}) DAY AND {as_of}
GROUP BY ALL
"""


def daily_pivot(social: DataFrame, names: Sequence[str], as_of: str | datetime, days: float = REPORT_DAYS) -> DataFrame:
    """One row per stored day with window rows, one ``<p>_daily`` column per platform (gaps are 0)."""
    window_rows = filter_window(social, as_of, days).where(F.col("mention_date").isNotNull())
    daily = [
        F.coalesce(F.sum(F.when(F.col("platform") == p, F.col("scraped_count"))), F.lit(0))
        .cast("bigint")
        .alias(f"{p.lower()}_daily")
        for p in names
    ]
    return window_rows.groupBy(F.col("mention_date").alias("date")).agg(*daily)


def cumulative_trend(pivot: DataFrame, names: Sequence[str]) -> DataFrame:
    """Adds ``<p>_cumulative``: running sum of ``<p>_daily`` in date order.

    The window has no partition key, which is safe because its input holds
    one row per day of the report window.
    """
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = [F.sum(f"{p.lower()}_daily").over(upto).cast("bigint").alias(f"{p.lower()}_cumulative") for p in names]
    return pivot.select("date", *[f"{p.lower()}_daily" for p in names], *cumulative).orderBy("date")


def social_trends(
    social: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS, names: Sequence[str] = KNOWN_PLATFORMS
) -> DataFrame:
    """Daily and cumulative scraped content, a column pair for each of ``names``."""
    return cumulative_trend(daily_pivot(social, names, as_of, days), names)


SOCIAL_TRENDS_SQL = """
WITH d AS (
  SELECT mention_date AS date,
    CAST(COALESCE(SUM(scraped_count) FILTER (WHERE platform = 'Facebook'), 0) AS BIGINT) AS facebook_daily,
    CAST(COALESCE(SUM(scraped_count) FILTER (WHERE platform = 'Twitter'), 0) AS BIGINT) AS twitter_daily,
    CAST(COALESCE(SUM(scraped_count) FILTER (WHERE platform = 'Instagram'), 0) AS BIGINT) AS instagram_daily,
    CAST(COALESCE(SUM(scraped_count) FILTER (WHERE platform = 'TikTok'), 0) AS BIGINT) AS tiktok_daily,
    CAST(COALESCE(SUM(scraped_count) FILTER (WHERE platform = 'YouTube'), 0) AS BIGINT) AS youtube_daily
  FROM social_monitoring
  WHERE mention_datetime BETWEEN {as_of} - INTERVAL ({days}) DAY AND {as_of}
    AND mention_date IS NOT NULL
  GROUP BY mention_date)
SELECT date, facebook_daily, twitter_daily, instagram_daily, tiktok_daily, youtube_daily,
  CAST(SUM(facebook_daily) OVER w AS BIGINT) AS facebook_cumulative,
  CAST(SUM(twitter_daily) OVER w AS BIGINT) AS twitter_cumulative,
  CAST(SUM(instagram_daily) OVER w AS BIGINT) AS instagram_cumulative,
  CAST(SUM(tiktok_daily) OVER w AS BIGINT) AS tiktok_cumulative,
  CAST(SUM(youtube_daily) OVER w AS BIGINT) AS youtube_cumulative
FROM d
WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# ---------------------------------------------------------------- status

def platform_status(social: DataFrame, as_of: str | datetime, days: float = STATUS_DAYS) -> DataFrame:
    """Per exact platform value (NULL included): latest write and the greatest status text.

    The status is the maximum in binary string order, not the latest one: a
    single 'SUCCESS' hides a later 'FAILED' and 'success' beats 'SUCCESS'.
    Ordered by ``last_updated`` descending, NULL first.
    """
    # Text can't be a hash aggregate's buffer, so it is a key of the first step and only few rows are sorted.
    return (
        filter_recent(social, as_of, days)
        .groupBy("platform", "scraping_status")
        .agg(F.max("last_updated").alias("last_updated"))
        .groupBy("platform")
        .agg(F.max("last_updated").alias("last_updated"), F.max("scraping_status").alias("status"))
        .orderBy(F.col("last_updated").desc_nulls_first())
    )


PLATFORM_STATUS_SQL = """
SELECT platform, MAX(last_updated) AS last_updated, MAX(scraping_status) AS status
FROM social_monitoring
WHERE mention_datetime >= {as_of} - INTERVAL ({days}) DAY
GROUP BY platform
"""


def latest_platform_status(social: DataFrame, as_of: str | datetime, days: float = STATUS_DAYS) -> DataFrame:
    """Per exact platform value: status of the most recently written row.

    Ties on ``last_updated`` go to the greatest ``mention_datetime`` (NULL
    lowest), then the greatest ``id``; only the rows written last are compared.
    """
    written = filter_recent(social, as_of, days).where(F.col("last_updated").isNotNull())
    last = written.groupBy(F.col("platform").alias("p")).agg(F.max("last_updated").alias("last"))
    newest = written.join(last, F.col("platform").eqNullSafe(F.col("p")) & (F.col("last_updated") == F.col("last")), "left_semi")
    return (
        newest.groupBy("platform")
        .agg(F.max(F.struct("last_updated", "mention_datetime", "id", "scraping_status")).alias("m"))
        .select("platform", F.col("m.last_updated").alias("last_updated"), F.col("m.scraping_status").alias("status"))
    )


LATEST_PLATFORM_STATUS_SQL = """
SELECT platform, MAX(last_updated) AS last_updated,
       arg_max(scraping_status, (last_updated, COALESCE(mention_datetime, TIMESTAMP '0001-01-01 00:00:00'), id)) AS status
FROM social_monitoring
WHERE mention_datetime >= {as_of} - INTERVAL ({days}) DAY AND last_updated IS NOT NULL
GROUP BY platform
"""
