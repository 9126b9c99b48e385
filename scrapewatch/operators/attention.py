"""Reports that show where scraping needs attention: lag, gaps, drops, recoveries and wasted calls.

Counters are aggregated per day and platform before any join or window. Where single rows
must be put in order, a platform or scraper with very many of them is spread over slices of
time. Platform names compare exactly. Each report's reference SQL stands beside it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrapewatch.functions.display import CRITICAL_ABOVE, WARNING_ABOVE
from scrapewatch.functions.timeutil import MICROS_PER_HOUR, micros_between
from scrapewatch.operators.sequence import exact_percentiles, running_totals
from scrapewatch.operators.social import filter_recent


def _hours(start: str, end: str):
    return micros_between(F.col(start), F.col(end)) / F.lit(float(MICROS_PER_HOUR))


def delivery_latency(social: DataFrame) -> DataFrame:
    """Per day and platform: rows, and exact median and 95th percentile of their hours until written."""
    timed = social.where(F.col("mention_datetime").isNotNull() & F.col("last_updated").isNotNull())
    delays = timed.select(F.to_date("mention_datetime").alias("day"), "platform", _hours("mention_datetime", "last_updated").alias("delay"))
    return exact_percentiles(delays, ["day", "platform"], "delay", F.floor("delay"), {"median_delay_hours": 0.5, "p95_delay_hours": 0.95})


DELIVERY_LATENCY_SQL = """
SELECT CAST(mention_datetime AS DATE) AS day, platform, COUNT(*) AS rows,
       quantile_cont(date_diff('microsecond', mention_datetime, last_updated) / 3600000000.0, 0.5) AS median_delay_hours,
       quantile_cont(date_diff('microsecond', mention_datetime, last_updated) / 3600000000.0, 0.95) AS p95_delay_hours
FROM social_monitoring WHERE mention_datetime IS NOT NULL AND last_updated IS NOT NULL GROUP BY ALL
"""


def recovery_times(history: DataFrame) -> DataFrame:
    """One row per failure period of a news scraper, from its first FAILED snapshot to the next SUCCESS."""
    known = history.where(F.col("scraper_id").isNotNull() & F.col("observed_at").isNotNull() & F.col("status").isin("FAILED", "SUCCESS"))
    failed = F.col("status") == "FAILED"
    success = (~failed).cast("int")
    # The successes before a snapshot number the period that it falls into.
    counted = running_totals(known.dropDuplicates(["snapshot_id"]), ["scraper_id"], F.to_date("observed_at"), ["observed_at", "snapshot_id"], {"successes": success})
    numbered = counted.withColumn("period", F.col("successes") - success)
    place = F.struct("observed_at", "snapshot_id")
    return (
        numbered.groupBy("scraper_id", "period")
        .agg(
            F.min_by(F.when(failed, F.struct("snapshot_id", "failure_code", "observed_at")), F.when(failed, place)).alias("start"),
            F.count_if(failed).alias("failed_snapshots"),
            F.max(F.when(~failed, F.col("observed_at"))).alias("recovered_at"),
        )
        .where("failed_snapshots > 0")
        .select("start.snapshot_id", "scraper_id", "start.failure_code", F.col("start.observed_at").alias("failed_at"), "failed_snapshots", "recovered_at")
        .withColumn("recovery_hours", _hours("failed_at", "recovered_at"))
    )


RECOVERY_TIMES_SQL = """
WITH s AS (SELECT DISTINCT * FROM news_status_history
           WHERE scraper_id IS NOT NULL AND observed_at IS NOT NULL AND status IN ('FAILED', 'SUCCESS')),
p AS (SELECT *, COUNT(*) FILTER (WHERE status = 'SUCCESS') OVER (
        PARTITION BY scraper_id ORDER BY observed_at, snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS period FROM s),
g AS (SELECT scraper_id, period, arg_min(snapshot_id, (observed_at, snapshot_id)) FILTER (WHERE status = 'FAILED') AS snapshot_id,
        COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_snapshots,
        MAX(observed_at) FILTER (WHERE status = 'SUCCESS') AS recovered_at
      FROM p GROUP BY ALL HAVING COUNT(*) FILTER (WHERE status = 'FAILED') > 0)
SELECT g.snapshot_id, g.scraper_id, s.failure_code, s.observed_at AS failed_at, failed_snapshots, recovered_at,
       date_diff('microsecond', s.observed_at, recovered_at) / 3600000000.0 AS recovery_hours
FROM g JOIN s ON g.snapshot_id = s.snapshot_id
"""


def target_coverage(targets: DataFrame, social: DataFrame, platforms: DataFrame, as_of: str | datetime, days: float = 7) -> DataFrame:
    """Per known platform: active targets, recent counter rows, and whether it is silent though it has targets."""
    active = targets.where("is_active").groupBy("platform").agg(F.count("*").alias("active"))
    recent = filter_recent(social, as_of, days).groupBy("platform").agg(F.count("*").alias("delivered"), F.max("mention_datetime").alias("last_delivery"))
    both = platforms.select("platform").join(active, "platform", "left").join(recent, "platform", "left").fillna(0, ["active", "delivered"])
    return both.select(
        "platform",
        F.col("active").alias("active_targets"),
        F.col("delivered").alias("counter_rows"),
        "last_delivery",
        (F.col("delivered") > 0).alias("delivering"),
        ((F.col("active") > 0) & (F.col("delivered") == 0)).alias("silent"),
    )


TARGET_COVERAGE_SQL = """
WITH a AS (SELECT platform, COUNT(*) AS n FROM scrape_targets WHERE is_active GROUP BY 1),
c AS (SELECT platform, COUNT(*) AS n, MAX(mention_datetime) AS last FROM social_monitoring
      WHERE mention_datetime >= {as_of} - INTERVAL ({days}) DAY GROUP BY 1)
SELECT p.platform, COALESCE(a.n, 0) AS active_targets, COALESCE(c.n, 0) AS counter_rows, c.last AS last_delivery,
       COALESCE(c.n, 0) > 0 AS delivering, COALESCE(a.n, 0) > 0 AND COALESCE(c.n, 0) = 0 AS silent
FROM platforms p LEFT JOIN a ON p.platform = a.platform LEFT JOIN c ON p.platform = c.platform
"""


def volume_drops(social: DataFrame, platforms: DataFrame, days: int = 7, drop: float = 0.5) -> DataFrame:
    """Per day and known platform: scraped content against the mean of the ``days`` days before."""
    daily = social.where(F.col("mention_date").isNotNull()).groupBy(F.col("mention_date").alias("day"), "platform").agg(F.sum("scraped_count").alias("n"))
    span = daily.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    grid = platforms.select("platform", F.explode(F.sequence(span["first"], span["last"])).alias("day"), span["first"].alias("first"))
    filled = grid.join(daily, ["platform", "day"], "left").withColumn("scraped", F.coalesce("n", F.lit(0)).cast("long"))
    before = Window.partitionBy("platform").orderBy("day").rowsBetween(-days, -1)
    known = filled.withColumn("baseline", F.avg("scraped").over(before)).where(F.date_diff("day", "first") >= days)
    return known.select(
        "day",
        "platform",
        "scraped",
        "baseline",
        F.when(F.col("baseline") > 0, (F.col("scraped") - F.col("baseline")) * 100 / F.col("baseline")).alias("change_pct"),
        (F.col("scraped") < drop * F.col("baseline")).alias("is_drop"),
    )


VOLUME_DROPS_SQL = """
WITH d AS (SELECT mention_date AS day, platform, SUM(scraped_count) AS n FROM social_monitoring WHERE mention_date IS NOT NULL GROUP BY ALL),
s AS (SELECT MIN(day) AS first, MAX(day) AS last FROM d),
g AS (SELECT platform, CAST(UNNEST(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day, first FROM platforms, s),
f AS (SELECT g.*, CAST(COALESCE(n, 0) AS BIGINT) AS scraped FROM g LEFT JOIN d ON g.platform = d.platform AND g.day = d.day),
b AS (SELECT *, AVG(scraped) OVER (PARTITION BY platform ORDER BY day ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING) AS baseline FROM f)
SELECT day, platform, scraped, baseline,
       CASE WHEN baseline > 0 THEN (scraped - baseline) * 100 / baseline END AS change_pct, scraped < {drop} * baseline AS is_drop
FROM b WHERE day - first >= {days}
"""


def _known_calls(calls: DataFrame, platforms: DataFrame) -> DataFrame:
    """Each call of a known platform once, with its day and daily limit."""
    once = calls.where(F.col("called_at").isNotNull()).dropDuplicates(["call_id"])
    return once.join(platforms.select("platform", "daily_limit"), "platform").withColumn("day", F.to_date("called_at"))


def credit_alert_times(calls: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per day and known platform: credits used and when they passed the warning level, the critical level and the limit."""
    running = running_totals(_known_calls(calls, platforms), ["day", "platform"], F.date_trunc("minute", "called_at"), ["called_at", "call_id"], {"running": F.col("credits")})

    def passed(percent: int):
        return F.min(F.when(F.col("running") * 100 > F.col("daily_limit") * percent, F.col("called_at")))

    return running.groupBy("day", "platform", "daily_limit").agg(
        F.coalesce(F.sum("credits"), F.lit(0)).alias("used"),
        passed(WARNING_ABOVE).alias("warning_at"),
        passed(CRITICAL_ABOVE).alias("critical_at"),
        passed(100).alias("exhausted_at"),
    )


CREDIT_ALERT_TIMES_SQL = """
WITH c AS (SELECT DISTINCT a.*, CAST(called_at AS DATE) AS day, daily_limit FROM api_calls a JOIN platforms p ON a.platform = p.platform
           WHERE called_at IS NOT NULL),
r AS (SELECT *, COALESCE(SUM(credits) OVER (PARTITION BY day, platform ORDER BY called_at, call_id ROWS UNBOUNDED PRECEDING), 0) AS s FROM c)
SELECT day, platform, daily_limit, CAST(COALESCE(SUM(credits), 0) AS BIGINT) AS used,
       MIN(called_at) FILTER (WHERE s > daily_limit * 0.5) AS warning_at,
       MIN(called_at) FILTER (WHERE s > daily_limit * 0.75) AS critical_at,
       MIN(called_at) FILTER (WHERE s > daily_limit) AS exhausted_at
FROM r GROUP BY ALL
"""


def credit_efficiency(calls: DataFrame, social: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per day and known platform: credits, scraped and kept content, and credits per kept item."""
    spent = _known_calls(calls, platforms).groupBy("day", "platform").agg(F.sum("credits").alias("credits"))
    made = social.where(F.col("mention_date").isNotNull()).join(platforms.select("platform"), "platform", "left_semi")
    made = made.groupBy(F.col("mention_date").alias("day"), "platform").agg(F.sum("scraped_count").alias("scraped"), F.sum("filtered_count").alias("kept"))
    both = spent.join(made, ["day", "platform"], "full").fillna(0, ["credits", "scraped", "kept"])
    return both.select("day", "platform", "credits", "scraped", "kept", F.when(F.col("kept") > 0, F.col("credits") / F.col("kept")).alias("credits_per_kept"))


CREDIT_EFFICIENCY_SQL = """
WITH c AS (SELECT CAST(called_at AS DATE) AS day, platform, SUM(credits) AS n FROM (SELECT DISTINCT * FROM api_calls)
           WHERE called_at IS NOT NULL AND platform IN (SELECT platform FROM platforms) GROUP BY ALL),
m AS (SELECT mention_date AS day, platform, SUM(scraped_count) AS s, SUM(filtered_count) AS k FROM social_monitoring
      WHERE mention_date IS NOT NULL AND platform IN (SELECT platform FROM platforms) GROUP BY ALL)
SELECT day, platform, CAST(COALESCE(n, 0) AS BIGINT) AS credits, CAST(COALESCE(s, 0) AS BIGINT) AS scraped,
       CAST(COALESCE(k, 0) AS BIGINT) AS kept, CASE WHEN k > 0 THEN CAST(COALESCE(n, 0) AS DOUBLE) / k END AS credits_per_kept
FROM c FULL JOIN m USING (day, platform)
"""


def redundant_searches(social: DataFrame) -> DataFrame:
    """Keyword lists with the same set of terms on one platform, written in two or more ways."""
    # Few values hold most rows, so they are counted before their terms are compared.
    values = social.where(F.col("keywords").isNotNull()).groupBy("platform", "keywords").agg(F.count("*").alias("n"), F.sum("scraped_count").alias("s"))
    clean = lambda term: F.trim(F.regexp_replace(F.lower(term), r"[ \t\r\n]+", " "))
    terms = F.array_sort(F.array_distinct(F.filter(F.transform(F.split("keywords", ","), clean), lambda t: t != "")))
    searches = values.withColumn("search", F.array_join(terms, ", ")).where("search <> ''")
    return (
        searches.groupBy("platform", "search")
        .agg(F.array_sort(F.collect_list("keywords")).alias("spellings"), F.sum("n").alias("rows"), F.coalesce(F.sum("s"), F.lit(0)).alias("scraped"))
        .where(F.size("spellings") > 1)
    )


REDUNDANT_SEARCHES_SQL = r"""
WITH v AS (SELECT platform, keywords, COUNT(*) AS n, SUM(scraped_count) AS s FROM social_monitoring WHERE keywords IS NOT NULL GROUP BY ALL),
t AS (SELECT *, array_to_string(list_sort(list_distinct(list_filter(list_transform(string_split(keywords, ','),
        lambda x: trim(regexp_replace(lower(x), '[ \t\r\n]+', ' ', 'g'))), lambda x: x <> ''))), ', ') AS search FROM v)
SELECT platform, search, list_sort(list(keywords)) AS spellings, CAST(SUM(n) AS BIGINT) AS rows, CAST(COALESCE(SUM(s), 0) AS BIGINT) AS scraped
FROM t WHERE search <> '' GROUP BY ALL HAVING COUNT(*) > 1
"""


def enrich_platforms(social: DataFrame, platforms: DataFrame) -> DataFrame:
    """Every counter row with its platform's api and ord, NULL for unknown platforms."""
    return social.join(platforms.select("platform", "api", "ord"), "platform", "left").select(*social.columns, "api", "ord")


ENRICH_PLATFORMS_SQL = "SELECT s.*, p.api, p.ord FROM social_monitoring s LEFT JOIN platforms p ON s.platform = p.platform"
