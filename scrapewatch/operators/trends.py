"""Per-day and per-period views of scraped and kept content for the known platforms."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrapewatch.functions.display import change_pct, rate_pct, share_pct
from scrapewatch.functions.timeutil import shifted, ts_lit
from scrapewatch.operators.social import REPORT_DAYS, filter_window, known_platforms


def _sum0(c: Column | str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def daily_keep_rate(social: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per (stored day, known platform) with rows: scraped, kept, keep rate and rows."""
    rows = known_platforms(social.where(F.col("mention_date").isNotNull()), platforms)
    sums = rows.groupBy("mention_date", "platform").agg(
        _sum0("scraped_count").alias("scraped"), _sum0("filtered_count").alias("kept"), F.count(F.lit(1)).alias("rows")
    )
    return sums.select(
        "mention_date", "platform", "scraped", "kept", rate_pct(F.col("kept"), F.col("scraped")).alias("keep_rate"), "rows"
    )


DAILY_KEEP_RATE_SQL = """
WITH s AS (
  SELECT mention_date, platform, CAST(COALESCE(SUM(scraped_count), 0) AS BIGINT) AS scraped,
         CAST(COALESCE(SUM(filtered_count), 0) AS BIGINT) AS kept, CAST(COUNT(*) AS BIGINT) AS rows
  FROM social_monitoring
  WHERE mention_date IS NOT NULL AND platform IN (SELECT platform FROM platforms)
  GROUP BY ALL)
SELECT mention_date, platform, scraped, kept,
       CASE WHEN scraped > 0 THEN CAST(kept AS DOUBLE) / CAST(scraped AS DOUBLE) * 100.0 ELSE 0.0 END AS keep_rate, rows
FROM s
"""


def filter_keep_rates(
    social: DataFrame, platforms: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS
) -> DataFrame:
    """Per (known platform, exact filter_criteria) over the window: scraped, kept and keep rate."""
    rows = known_platforms(filter_window(social, as_of, days), platforms)
    sums = rows.groupBy("platform", "filter_criteria").agg(
        _sum0("scraped_count").alias("scraped"), _sum0("filtered_count").alias("kept")
    )
    return sums.select("*", rate_pct(F.col("kept"), F.col("scraped")).alias("keep_rate"))


FILTER_KEEP_RATES_SQL = """
WITH s AS (
  SELECT platform, filter_criteria, CAST(COALESCE(SUM(scraped_count), 0) AS BIGINT) AS scraped,
         CAST(COALESCE(SUM(filtered_count), 0) AS BIGINT) AS kept
  FROM social_monitoring
  WHERE mention_datetime BETWEEN {as_of} - INTERVAL ({days}) DAY AND {as_of}
    AND platform IN (SELECT platform FROM platforms)
  GROUP BY ALL)
SELECT *, CASE WHEN scraped > 0 THEN CAST(kept AS DOUBLE) / CAST(scraped AS DOUBLE) * 100.0 ELSE 0.0 END AS keep_rate
FROM s
"""


def hourly_volume_profile(
    social: DataFrame, platforms: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS
) -> DataFrame:
    """Per known platform and hour of day (all 24): scraped, rows and share of the platform's total."""
    rows = known_platforms(filter_window(social, as_of, days), platforms)
    cells = rows.groupBy("platform", F.hour("mention_datetime").alias("hour")).agg(
        F.sum("scraped_count").alias("s"), F.count(F.lit(1)).alias("n")
    )
    grid = platforms.select("platform", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    filled = grid.join(cells, ["platform", "hour"], "left").select(
        "platform",
        F.col("hour").cast("int").alias("hour"),
        F.coalesce("s", F.lit(0)).cast("bigint").alias("scraped"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"),
    )
    platform_total = F.sum("scraped").over(Window.partitionBy("platform"))
    return filled.select("*", share_pct(F.col("scraped"), platform_total).alias("share"))


HOURLY_VOLUME_PROFILE_SQL = """
WITH c AS (
  SELECT platform, CAST(hour(mention_datetime) AS INTEGER) AS hour, SUM(scraped_count) AS s, COUNT(*) AS n
  FROM social_monitoring
  WHERE mention_datetime BETWEEN {as_of} - INTERVAL ({days}) DAY AND {as_of}
    AND platform IN (SELECT platform FROM platforms)
  GROUP BY ALL),
g AS (SELECT p.platform, CAST(h.hour AS INTEGER) AS hour FROM platforms p, range(24) AS h(hour)),
f AS (SELECT g.platform, g.hour, CAST(COALESCE(c.s, 0) AS BIGINT) AS scraped, CAST(COALESCE(c.n, 0) AS BIGINT) AS rows
      FROM g LEFT JOIN c ON c.platform = g.platform AND c.hour = g.hour)
SELECT *, CASE WHEN SUM(scraped) OVER (PARTITION BY platform) <> 0
               THEN CAST(scraped AS DOUBLE) * 100.0 / CAST(SUM(scraped) OVER (PARTITION BY platform) AS DOUBLE) END AS share
FROM f
"""


def kpi_period_change(social: DataFrame, platforms: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS) -> DataFrame:
    """Per ``platforms`` row: sums for ``(as_of - 30d, as_of]`` and the 30 days before, with changes.

    One scan covers both periods: the filter spans both and each sum is
    conditional on its period.
    """
    t = F.col("mention_datetime")
    start_before, start_now, end = ts_lit(shifted(as_of, 2 * days)), ts_lit(shifted(as_of, days)), ts_lit(as_of)
    rows = known_platforms(social.where((t > start_before) & (t <= end)), platforms)
    now = t > start_now
    sums = rows.groupBy("platform").agg(
        _sum0(F.when(now, F.col("scraped_count"))).alias("scraped_now"),
        _sum0(F.when(~now, F.col("scraped_count"))).alias("scraped_before"),
        _sum0(F.when(now, F.col("filtered_count"))).alias("kept_now"),
        _sum0(F.when(~now, F.col("filtered_count"))).alias("kept_before"),
    )
    filled = platforms.select("platform").join(sums, "platform", "left").select(
        "platform", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("scraped_now", "scraped_before", "kept_now", "kept_before")]
    )
    return filled.select(
        "*",
        change_pct(F.col("scraped_now"), F.col("scraped_before")).alias("scraped_change_pct"),
        change_pct(F.col("kept_now"), F.col("kept_before")).alias("kept_change_pct"),
        rate_pct(F.col("kept_now"), F.col("scraped_now")).alias("rate_now"),
        rate_pct(F.col("kept_before"), F.col("scraped_before")).alias("rate_before"),
    )


KPI_PERIOD_CHANGE_SQL = """
WITH s AS (
  SELECT p.platform,
    CAST(COALESCE(SUM(m.scraped_count) FILTER (WHERE m.mention_datetime > {as_of} - INTERVAL ({days}) DAY), 0) AS BIGINT) AS scraped_now,
    CAST(COALESCE(SUM(m.scraped_count) FILTER (WHERE m.mention_datetime <= {as_of} - INTERVAL ({days}) DAY), 0) AS BIGINT) AS scraped_before,
    CAST(COALESCE(SUM(m.filtered_count) FILTER (WHERE m.mention_datetime > {as_of} - INTERVAL ({days}) DAY), 0) AS BIGINT) AS kept_now,
    CAST(COALESCE(SUM(m.filtered_count) FILTER (WHERE m.mention_datetime <= {as_of} - INTERVAL ({days}) DAY), 0) AS BIGINT) AS kept_before
  FROM platforms p LEFT JOIN social_monitoring m
    ON m.platform = p.platform AND m.mention_datetime > {as_of} - INTERVAL ({days2}) DAY AND m.mention_datetime <= {as_of}
  GROUP BY p.platform)
SELECT platform, scraped_now, scraped_before, kept_now, kept_before,
  CASE WHEN scraped_before <> 0 THEN CAST(scraped_now - scraped_before AS DOUBLE) * 100.0 / CAST(scraped_before AS DOUBLE) END AS scraped_change_pct,
  CASE WHEN kept_before <> 0 THEN CAST(kept_now - kept_before AS DOUBLE) * 100.0 / CAST(kept_before AS DOUBLE) END AS kept_change_pct,
  CASE WHEN scraped_now > 0 THEN CAST(kept_now AS DOUBLE) / CAST(scraped_now AS DOUBLE) * 100.0 ELSE 0.0 END AS rate_now,
  CASE WHEN scraped_before > 0 THEN CAST(kept_before AS DOUBLE) / CAST(scraped_before AS DOUBLE) * 100.0 ELSE 0.0 END AS rate_before
FROM s
"""


END_OF_DAY_MICROS = 86_400_000_000 - 1


def rolling_30d_platform_totals(social: DataFrame, platforms: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Window totals per known platform as they stood at the end of every day of the data.

    For day ``d`` the window is ``[d 23:59:59.999999 - days, d 23:59:59.999999]``.
    A row at time ``t`` therefore counts for days ``date(t) .. date(t) + days - 1``,
    and also for ``date(t) + days`` when ``t`` is exactly the last microsecond
    of its day. Rows are summed per (date, platform) once, then a sliding
    window over the complete day grid adds up ``days`` daily sums per platform:
    the work grows with the number of rows plus days, never rows times days.
    """
    t = F.col("mention_datetime")
    timed = known_platforms(social.where(t.isNotNull()), platforms)
    at_day_end = F.timestamp_diff("MICROSECOND", F.date_trunc("DAY", t).cast("timestamp_ntz"), t) == END_OF_DAY_MICROS
    daily = timed.groupBy(F.to_date(t).alias("day"), "platform").agg(
        F.sum("scraped_count").alias("s"),
        F.sum("filtered_count").alias("f"),
        F.sum(F.when(at_day_end, F.col("scraped_count"))).alias("s_edge"),
        F.sum(F.when(at_day_end, F.col("filtered_count"))).alias("f_edge"),
    )
    all_times = social.where(t.isNotNull())
    lo = all_times.agg(F.min(F.to_date(t))).scalar()
    hi = all_times.agg(F.max(F.to_date(t))).scalar()
    grid = platforms.select("platform", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("day"))
    filled = grid.join(daily, ["day", "platform"], "left").select(
        "day", "platform", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("s", "f", "s_edge", "f_edge")]
    )
    ordered = Window.partitionBy("platform").orderBy("day")
    recent = ordered.rowsBetween(-(days - 1), 0)
    edge = ordered.rowsBetween(-days, -days)
    totals = filled.select(
        "day",
        "platform",
        (F.sum("s").over(recent) + F.coalesce(F.sum("s_edge").over(edge), F.lit(0))).cast("bigint").alias("total_scraped"),
        (F.sum("f").over(recent) + F.coalesce(F.sum("f_edge").over(edge), F.lit(0))).cast("bigint").alias("total_filtered"),
    )
    return totals.select("*", rate_pct(F.col("total_filtered"), F.col("total_scraped")).alias("filter_rate"))


ROLLING_30D_PLATFORM_TOTALS_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(MIN(mention_datetime) AS DATE), CAST(MAX(mention_datetime) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM social_monitoring),
g AS (SELECT d.day, p.platform, CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS as_of
      FROM days d CROSS JOIN platforms p),
s AS (
  SELECT g.day, g.platform, CAST(COALESCE(SUM(m.scraped_count), 0) AS BIGINT) AS total_scraped,
         CAST(COALESCE(SUM(m.filtered_count), 0) AS BIGINT) AS total_filtered
  FROM g LEFT JOIN social_monitoring m
    ON m.platform = g.platform AND m.mention_datetime BETWEEN g.as_of - INTERVAL ({days}) DAY AND g.as_of
  GROUP BY g.day, g.platform)
SELECT day, platform, total_scraped, total_filtered,
  CASE WHEN total_scraped > 0 THEN CAST(total_filtered AS DOUBLE) / CAST(total_scraped AS DOUBLE) * 100.0 ELSE 0.0 END AS filter_rate
FROM s
"""
