"""Keyword reports over scrape counters, built for a heavily skewed keyword.

A single keyword value can hold a large share of all counter rows. Every
report here aggregates with Spark's partial (map-side) aggregation before the
shuffle, so a hot key ships one partial row per task instead of its raw rows.
Top-k ranking runs in two stages over salted buckets, so no single task sorts
every keyword of a platform. Keywords are compared exactly: case, spaces and
Unicode form matter and a comma-separated list is one value.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrapewatch.functions.timeutil import MICROS_PER_HOUR, interval_micros, micros_between
from scrapewatch.operators.sequence import exact_percentiles
from scrapewatch.operators.social import REPORT_DAYS, filter_window, known_platforms

# Salt buckets of the first top-k stage; each holds a share of a platform's keywords.
TOP_K_BUCKETS = 64

# Relative standard deviation of the distinct-keyword estimate; the estimate
# must stay within 5% of the exact count.
DISTINCT_RSD = 0.01


def keyword_totals(social: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS) -> DataFrame:
    """Window sums per exact keywords value (NULL is one row), with rows and distinct platforms.

    Two explicit aggregation levels: (keywords, platform) then keywords. Both
    combine map-side, so the hot keyword never reaches a reducer as raw rows.
    """
    per_platform = (
        filter_window(social, as_of, days)
        .groupBy("keywords", "platform")
        .agg(
            F.sum("scraped_count").alias("s"),
            F.sum("filtered_count").alias("f"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    return per_platform.groupBy("keywords").agg(
        F.sum("s").cast("bigint").alias("total_scraped"),
        F.sum("f").cast("bigint").alias("total_filtered"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count("platform").alias("platforms"),
    )


KEYWORD_TOTALS_SQL = """
SELECT keywords, CAST(SUM(scraped_count) AS BIGINT) AS total_scraped,
       CAST(SUM(filtered_count) AS BIGINT) AS total_filtered, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT platform) AS BIGINT) AS platforms
FROM social_monitoring
WHERE mention_datetime BETWEEN {as_of} - INTERVAL ({days}) DAY AND {as_of}
GROUP BY keywords
"""


def top_k_per_group(
    df: DataFrame, group: str, order: list, tiebreak: str, k: int, buckets: int = TOP_K_BUCKETS
) -> DataFrame:
    """The first ``k`` rows per ``group`` by ``order`` then ``tiebreak``, exactly.

    Stage one keeps the top ``k`` within each (group, hash bucket of
    ``tiebreak``); stage two ranks the at most ``buckets * k`` survivors per
    group. Any row of the global top ``k`` is in its bucket's top ``k``.
    """
    bucket = F.pmod(F.xxhash64(tiebreak), F.lit(buckets))
    local = Window.partitionBy(group, "_bucket").orderBy(*order, F.col(tiebreak).asc())
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_bucket", "_local")
    )
    final = Window.partitionBy(group).orderBy(*order, F.col(tiebreak).asc())
    return survivors.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def top_keywords_per_platform(
    social: DataFrame, platforms: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS, k: int = 10
) -> DataFrame:
    """The ``k`` keyword values with the most scraped content per known platform."""
    rows = known_platforms(filter_window(social, as_of, days).where(F.col("keywords").isNotNull()), platforms)
    sums = rows.groupBy("platform", "keywords").agg(
        F.sum(F.coalesce("scraped_count", F.lit(0))).cast("bigint").alias("scraped")
    )
    ranked = top_k_per_group(sums, "platform", [F.col("scraped").desc()], "keywords", k)
    return ranked.select("platform", F.col("rank").cast("int").alias("rank"), "keywords", "scraped")


TOP_KEYWORDS_PER_PLATFORM_SQL = """
WITH s AS (
  SELECT platform, keywords, CAST(SUM(COALESCE(scraped_count, 0)) AS BIGINT) AS scraped
  FROM social_monitoring
  WHERE mention_datetime BETWEEN {as_of} - INTERVAL ({days}) DAY AND {as_of}
    AND keywords IS NOT NULL AND platform IN (SELECT platform FROM platforms)
  GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY platform ORDER BY scraped DESC, keywords ASC) AS INTEGER) AS rank FROM s)
SELECT platform, rank, keywords, scraped FROM r WHERE rank <= {k}
"""


def keyword_daily_trend(social: DataFrame) -> DataFrame:
    """Per (stored day, keywords) over the whole table: scraped, rows and the keyword's running total.

    The running total is a window per keyword over its days; after the daily
    aggregate a keyword has at most one row per day, so even the hot keyword's
    window partition stays small.
    """
    daily = (
        social.where(F.col("mention_date").isNotNull() & F.col("keywords").isNotNull())
        .groupBy("mention_date", "keywords")
        .agg(F.sum("scraped_count").cast("bigint").alias("scraped"), F.count(F.lit(1)).alias("rows"))
    )
    upto = Window.partitionBy("keywords").orderBy("mention_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "mention_date",
        "keywords",
        "scraped",
        "rows",
        F.sum(F.coalesce("scraped", F.lit(0))).over(upto).cast("bigint").alias("cumulative_scraped"),
    )


KEYWORD_DAILY_TREND_SQL = """
WITH d AS (
  SELECT mention_date, keywords, CAST(SUM(scraped_count) AS BIGINT) AS scraped, CAST(COUNT(*) AS BIGINT) AS rows
  FROM social_monitoring WHERE mention_date IS NOT NULL AND keywords IS NOT NULL
  GROUP BY ALL)
SELECT mention_date, keywords, scraped, rows,
       CAST(SUM(COALESCE(scraped, 0)) OVER (PARTITION BY keywords ORDER BY mention_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_scraped
FROM d
"""


def approx_distinct_keywords(social: DataFrame, platforms: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct keyword values per (stored day, known platform), with exact row counts.

    HyperLogLog++ sketches merge map-side, so memory per group is fixed no
    matter how many keywords a day holds.
    """
    rows = known_platforms(
        social.where(F.col("mention_date").isNotNull() & F.col("keywords").isNotNull()), platforms
    )
    return rows.groupBy("mention_date", "platform").agg(
        F.approx_count_distinct("keywords", rsd).cast("double").alias("distinct_keywords"),
        F.count(F.lit(1)).alias("rows"),
    )


EXACT_DISTINCT_KEYWORDS_SQL = """
SELECT mention_date, platform, CAST(COUNT(DISTINCT keywords) AS DOUBLE) AS distinct_keywords,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM social_monitoring
WHERE mention_date IS NOT NULL AND keywords IS NOT NULL AND platform IN (SELECT platform FROM platforms)
GROUP BY ALL
"""


def keyword_term_totals(social: DataFrame, as_of: str | datetime, days: float = REPORT_DAYS) -> DataFrame:
    """Window sums per single search term, splitting each comma-separated keywords list.

    Terms are trimmed of surrounding spaces and keep their case; empty terms
    are dropped and a term listed twice in one row counts once for that row.
    The explode multiplies rows by the list length only inside each task;
    partial aggregation then combines a hot term map-side.
    """
    terms = F.array_distinct(
        F.filter(F.transform(F.split("keywords", ","), lambda t: F.trim(t)), lambda t: t != "")
    )
    exploded = filter_window(social, as_of, days).where(F.col("keywords").isNotNull()).select(
        F.explode(terms).alias("term"), "scraped_count", "filtered_count"
    )
    return exploded.groupBy("term").agg(
        F.coalesce(F.sum("scraped_count"), F.lit(0)).cast("bigint").alias("total_scraped"),
        F.coalesce(F.sum("filtered_count"), F.lit(0)).cast("bigint").alias("total_filtered"),
        F.count(F.lit(1)).alias("rows"),
    )


KEYWORD_TERM_TOTALS_SQL = """
WITH t AS (
  SELECT DISTINCT id_row, trim(term) AS term, scraped_count, filtered_count
  FROM (SELECT row_number() OVER () AS id_row, scraped_count, filtered_count,
               unnest(string_split(keywords, ',')) AS term
        FROM social_monitoring
        WHERE mention_datetime BETWEEN {as_of} - INTERVAL ({days}) DAY AND {as_of}
          AND keywords IS NOT NULL)
  WHERE trim(term) <> '')
SELECT term, CAST(COALESCE(SUM(scraped_count), 0) AS BIGINT) AS total_scraped,
       CAST(COALESCE(SUM(filtered_count), 0) AS BIGINT) AS total_filtered, CAST(COUNT(*) AS BIGINT) AS rows
FROM t GROUP BY term
"""


def search_terms(keywords: Column) -> Column:
    """The distinct terms of a comma-separated list, without white space around them; empty ones are dropped."""
    trimmed = F.transform(F.split(keywords, ","), lambda t: F.regexp_replace(t, r"\A[ \t\r\n]+|[ \t\r\n]+\z", ""))
    return F.array_distinct(F.filter(trimmed, lambda t: t != ""))


def keyword_lags(social: DataFrame, lag: timedelta = timedelta(days=1)) -> DataFrame:
    """Per search term: rows, rows later than ``lag``, and exact median and 95th percentile of their hours until written."""
    timed = social.where(F.col("keywords").isNotNull() & F.col("mention_datetime").isNotNull() & F.col("last_updated").isNotNull())
    delay = micros_between(F.col("mention_datetime"), F.col("last_updated"))
    delays = timed.select((delay / F.lit(float(MICROS_PER_HOUR))).alias("delay"), (delay > interval_micros(lag)).alias("late"), F.explode(search_terms(F.col("keywords"))).alias("term"))
    late = delays.groupBy("term").agg(F.count_if("late").alias("late_rows"))
    spread = exact_percentiles(delays, ["term"], "delay", F.floor("delay"), {"median_delay_hours": 0.5, "p95_delay_hours": 0.95})
    return spread.join(late, "term").select("term", "rows", "late_rows", "median_delay_hours", "p95_delay_hours")


KEYWORD_LAGS_SQL = r"""
WITH r AS (SELECT date_diff('microsecond', mention_datetime, last_updated) AS d, list_distinct(list_filter(list_transform(string_split(keywords, ','),
             lambda t: trim(t, E' \t\r\n')), lambda t: t <> '')) AS terms
           FROM social_monitoring WHERE keywords IS NOT NULL AND mention_datetime IS NOT NULL AND last_updated IS NOT NULL),
t AS (SELECT d, UNNEST(terms) AS term FROM r)
SELECT term, COUNT(*) AS rows, COUNT(*) FILTER (WHERE d > {lag_micros}) AS late_rows,
       quantile_cont(d / 3600000000.0, 0.5) AS median_delay_hours, quantile_cont(d / 3600000000.0, 0.95) AS p95_delay_hours
FROM t GROUP BY term
"""
