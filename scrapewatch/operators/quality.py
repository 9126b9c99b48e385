"""Data-quality reports over the scrape counters: validity rules, re-deliveries,
late arrivals, delivery gaps and failure rates.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapewatch.functions.timeutil import MICROS_PER_HOUR, interval_micros, micros_between
from scrapewatch.schemas import FAILED, SOCIAL_MONITORING, SUCCESS


def counter_validation_report(social: DataFrame) -> DataFrame:
    """Per exact platform value (NULL included): rows breaking each validity rule."""
    s, f = F.col("scraped_count"), F.col("filtered_count")
    t, d = F.col("mention_datetime"), F.col("mention_date")
    status = F.col("scraping_status")
    return social.groupBy("platform").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("null_time"),
        F.count_if((s < 0) | (f < 0)).alias("negative_count"),
        F.count_if(s.isNotNull() & f.isNotNull() & (f > s)).alias("kept_above_scraped"),
        F.count_if(s.isNull() | f.isNull()).alias("null_counts"),
        F.count_if(d.isNotNull() & t.isNotNull() & (d != F.to_date(t))).alias("date_mismatch"),
        F.count_if(status.isNull() | ~status.isin(SUCCESS, FAILED)).alias("unknown_status"),
    )


COUNTER_VALIDATION_REPORT_SQL = """
SELECT platform, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE mention_datetime IS NULL) AS BIGINT) AS null_time,
  CAST(COUNT(*) FILTER (WHERE scraped_count < 0 OR filtered_count < 0) AS BIGINT) AS negative_count,
  CAST(COUNT(*) FILTER (WHERE scraped_count IS NOT NULL AND filtered_count IS NOT NULL AND filtered_count > scraped_count) AS BIGINT) AS kept_above_scraped,
  CAST(COUNT(*) FILTER (WHERE scraped_count IS NULL OR filtered_count IS NULL) AS BIGINT) AS null_counts,
  CAST(COUNT(*) FILTER (WHERE mention_date IS NOT NULL AND mention_datetime IS NOT NULL AND mention_date <> CAST(mention_datetime AS DATE)) AS BIGINT) AS date_mismatch,
  CAST(COUNT(*) FILTER (WHERE scraping_status IS NULL OR scraping_status NOT IN ('SUCCESS', 'FAILED')) AS BIGINT) AS unknown_status
FROM social_monitoring GROUP BY platform
"""


def redelivered_counter_rows(social: DataFrame) -> DataFrame:
    """Row values (all ten columns equal, NULLs equal) delivered two or more times."""
    columns = [f.name for f in SOCIAL_MONITORING.fields]
    # Few rows repeat, so counting before the exchange would hold almost the whole input part in memory.
    return (
        social.repartition("id").groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(
            "id",
            "platform",
            "mention_datetime",
            "copies",
            ((F.col("copies") - 1) * F.col("scraped_count")).alias("extra_scraped"),
        )
    )


REDELIVERED_COUNTER_ROWS_SQL = """
WITH g AS (
  SELECT id, platform, mention_date, mention_datetime, scraped_count, filtered_count, keywords,
         filter_criteria, last_updated, scraping_status, COUNT(*) AS copies
  FROM social_monitoring GROUP BY ALL)
SELECT id, platform, mention_datetime, CAST(copies AS BIGINT) AS copies,
       CAST((copies - 1) * scraped_count AS BIGINT) AS extra_scraped
FROM g WHERE copies >= 2
"""


def late_arrival_report(social: DataFrame, lag: timedelta = timedelta(days=1)) -> DataFrame:
    """Per (event day, platform value): rows written more than ``lag`` after their hour."""
    delay = micros_between(F.col("mention_datetime"), F.col("last_updated"))
    late = delay > F.lit(interval_micros(lag))
    rows = social.where(F.col("mention_datetime").isNotNull() & F.col("last_updated").isNotNull())
    return rows.groupBy(F.to_date("mention_datetime").alias("day"), "platform").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("scraped_count"))), F.lit(0)).cast("bigint").alias("late_scraped"),
        (F.max(delay) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT CAST(mention_datetime AS DATE) AS day, platform, scraped_count,
         date_diff('microsecond', mention_datetime, last_updated) AS delay
  FROM social_monitoring WHERE mention_datetime IS NOT NULL AND last_updated IS NOT NULL)
SELECT day, platform, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE delay > {lag_micros}) AS BIGINT) AS late_rows,
       CAST(COALESCE(SUM(scraped_count) FILTER (WHERE delay > {lag_micros}), 0) AS BIGINT) AS late_scraped,
       CAST(MAX(delay) AS DOUBLE) / 3600000000.0 AS max_delay_hours
FROM r GROUP BY ALL
"""


def platform_failure_rate_daily(social: DataFrame) -> DataFrame:
    """Per (stored day, platform value): success, failure and other rows and the failure rate."""
    status = F.col("scraping_status")
    counted = (
        social.where(F.col("mention_date").isNotNull())
        .groupBy("mention_date", "platform")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(status == SUCCESS).alias("success_rows"),
            F.count_if(status == FAILED).alias("failed_rows"),
        )
    )
    return counted.select(
        "*",
        (F.col("rows") - F.col("success_rows") - F.col("failed_rows")).alias("other_rows"),
        (F.col("failed_rows").cast("double") * 100.0 / F.col("rows").cast("double")).alias("failure_rate"),
    )


PLATFORM_FAILURE_RATE_DAILY_SQL = """
WITH c AS (
  SELECT mention_date, platform, CAST(COUNT(*) AS BIGINT) AS rows,
         CAST(COUNT(*) FILTER (WHERE scraping_status = 'SUCCESS') AS BIGINT) AS success_rows,
         CAST(COUNT(*) FILTER (WHERE scraping_status = 'FAILED') AS BIGINT) AS failed_rows
  FROM social_monitoring WHERE mention_date IS NOT NULL GROUP BY ALL)
SELECT *, rows - success_rows - failed_rows AS other_rows,
       CAST(failed_rows AS DOUBLE) * 100.0 / CAST(rows AS DOUBLE) AS failure_rate
FROM c
"""


def missing_platform_days(social: DataFrame, platforms: DataFrame) -> DataFrame:
    """(day, known platform) pairs in the data's date span with no counter row at all.

    The calendar (span days for each of the few ``platforms`` rows) is built
    from two scalar subqueries; delivered pairs are a map-side-combined
    distinct, so the anti join runs between two small tables.
    """
    dates = social.where(F.col("mention_date").isNotNull())
    lo = dates.agg(F.min("mention_date")).scalar()
    hi = dates.agg(F.max("mention_date")).scalar()
    calendar = platforms.select("platform", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("day"))
    delivered = dates.select(F.col("mention_date").alias("day"), "platform").distinct()
    return calendar.join(delivered, ["day", "platform"], "left_anti").select("day", "platform")


MISSING_PLATFORM_DAYS_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(MIN(mention_date), MAX(mention_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM social_monitoring),
present AS (SELECT DISTINCT mention_date AS day, platform FROM social_monitoring WHERE mention_date IS NOT NULL)
SELECT d.day, p.platform FROM days d CROSS JOIN platforms p
WHERE NOT EXISTS (SELECT 1 FROM present x WHERE x.day = d.day AND x.platform = p.platform)
"""
