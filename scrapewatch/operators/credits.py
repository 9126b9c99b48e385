"""Paid API credit usage against each platform's daily limit.

``api_calls`` logs a retried call twice as an exact repeat, so every report
counts each ``call_id`` once. Deduplication is a grouping on
``(call_id, day, platform)`` with map-side combining, followed by a small
aggregate per day and platform.
Days run from midnight to midnight.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapewatch.functions.display import usage_band
from scrapewatch.functions.timeutil import as_date, ts_lit
from scrapewatch.operators.sequence import last_known


def _usage_columns(used: str = "used"):
    pct = F.try_divide(F.col(used).cast("double"), F.nullif(F.col("daily_limit"), F.lit(0)).cast("double")) * 100.0
    return [
        (F.col("daily_limit") - F.col(used)).alias("remaining"),
        pct.alias("usage_pct"),
        usage_band(pct).alias("band"),
    ]


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per ``call_id`` with its day, platform and credits (copies are identical)."""
    return calls.where(F.col("called_at").isNotNull()).groupBy(
        "call_id", F.to_date("called_at").alias("day"), "platform"
    ).agg(F.max("credits").alias("credits"))


def credits_per_day(calls: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per (day, known platform) with calls: credits used and distinct calls with credits."""
    known = calls.join(platforms.select("platform"), "platform", "left_semi")
    return distinct_calls(known).groupBy("day", "platform").agg(
        F.coalesce(F.sum("credits"), F.lit(0)).cast("bigint").alias("used"),
        F.count("credits").alias("calls"),
    )


def credit_usage(calls: DataFrame, platforms: DataFrame, day: str | date | datetime) -> DataFrame:
    """Per ``platforms`` row: credits used on ``day``, remaining, usage percent and alert band."""
    d = as_date(day)
    start = datetime(d.year, d.month, d.day)
    # Bounds on the raw column so they reach the Parquet scan as pushed filters.
    on_day = calls.where((F.col("called_at") >= ts_lit(start)) & (F.col("called_at") < ts_lit(start + timedelta(days=1))))
    used = credits_per_day(on_day, platforms).select("platform", F.col("used").alias("used_today"))
    return (
        platforms.select("platform", "api", "daily_limit")
        .join(used, "platform", "left")
        .select("platform", "api", "daily_limit", F.coalesce("used_today", F.lit(0)).cast("bigint").alias("used_today"))
        .select("*", *_usage_columns("used_today"))
    )


CREDIT_USAGE_SQL = """
WITH c AS (SELECT DISTINCT call_id, platform, credits FROM api_calls
           WHERE CAST(called_at AS DATE) = {day}),
u AS (SELECT platform, CAST(SUM(credits) AS BIGINT) AS used FROM c GROUP BY platform)
SELECT p.platform, p.api, p.daily_limit, CAST(COALESCE(u.used, 0) AS BIGINT) AS used_today,
       p.daily_limit - CAST(COALESCE(u.used, 0) AS BIGINT) AS remaining,
       CASE WHEN p.daily_limit <> 0 THEN CAST(COALESCE(u.used, 0) AS DOUBLE) / CAST(p.daily_limit AS DOUBLE) * 100.0 END AS usage_pct,
       CASE WHEN p.daily_limit = 0 THEN NULL
            WHEN CAST(COALESCE(u.used, 0) AS DOUBLE) / CAST(p.daily_limit AS DOUBLE) * 100.0 > 75 THEN 'critical'
            WHEN CAST(COALESCE(u.used, 0) AS DOUBLE) / CAST(p.daily_limit AS DOUBLE) * 100.0 > 50 THEN 'warning'
            ELSE 'ok' END AS band
FROM platforms p LEFT JOIN u ON p.platform = u.platform
"""


def _day_grid(calls: DataFrame, platforms: DataFrame) -> DataFrame:
    """Every day from the first to the last call day, for every ``platforms`` row."""
    span = calls.agg(F.min(F.to_date("called_at")).alias("lo"), F.max(F.to_date("called_at")).alias("hi"))
    lo = span.select("lo").scalar()
    hi = span.select("hi").scalar()
    return platforms.select(
        "platform", "daily_limit", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def daily_credit_history(calls: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per day of the call log and ``platforms`` row (days without calls included): usage and band."""
    used = credits_per_day(calls, platforms).select("day", "platform", "used")
    return (
        _day_grid(calls, platforms)
        .join(used, ["day", "platform"], "left")
        .select("day", "platform", "daily_limit", F.coalesce("used", F.lit(0)).cast("bigint").alias("used"))
        .select("*", *_usage_columns("used"))
    )


DAILY_CREDIT_HISTORY_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM (
    SELECT unnest(generate_series(CAST(MIN(called_at) AS DATE), CAST(MAX(called_at) AS DATE), INTERVAL 1 DAY)) AS d
    FROM api_calls)),
c AS (SELECT DISTINCT call_id, CAST(called_at AS DATE) AS day, platform, credits FROM api_calls
      WHERE called_at IS NOT NULL),
u AS (SELECT day, platform, CAST(SUM(credits) AS BIGINT) AS used FROM c GROUP BY ALL),
g AS (SELECT days.day, p.platform, p.daily_limit, CAST(COALESCE(u.used, 0) AS BIGINT) AS used
      FROM days CROSS JOIN platforms p LEFT JOIN u ON u.day = days.day AND u.platform = p.platform)
SELECT day, platform, daily_limit, used, daily_limit - used AS remaining,
       CASE WHEN daily_limit <> 0 THEN CAST(used AS DOUBLE) / CAST(daily_limit AS DOUBLE) * 100.0 END AS usage_pct,
       CASE WHEN daily_limit = 0 THEN NULL
            WHEN CAST(used AS DOUBLE) / CAST(daily_limit AS DOUBLE) * 100.0 > 75 THEN 'critical'
            WHEN CAST(used AS DOUBLE) / CAST(daily_limit AS DOUBLE) * 100.0 > 50 THEN 'warning'
            ELSE 'ok' END AS band
FROM g
"""


def credit_overrun_days(calls: DataFrame, platforms: DataFrame) -> DataFrame:
    """(day, known platform) pairs whose credits used exceed the daily limit."""
    used = credits_per_day(calls, platforms)
    return (
        used.join(platforms.select("platform", "daily_limit"), "platform")
        .where(F.col("used") > F.col("daily_limit"))
        .select(
            "day",
            "platform",
            "daily_limit",
            "used",
            (F.col("used") - F.col("daily_limit")).alias("over_by"),
            "calls",
        )
    )


CREDIT_OVERRUN_DAYS_SQL = """
WITH c AS (SELECT DISTINCT call_id, CAST(called_at AS DATE) AS day, platform, credits FROM api_calls
           WHERE called_at IS NOT NULL),
u AS (SELECT day, platform, CAST(COALESCE(SUM(credits), 0) AS BIGINT) AS used,
             CAST(COUNT(credits) AS BIGINT) AS calls FROM c GROUP BY ALL)
SELECT u.day, u.platform, p.daily_limit, u.used, u.used - p.daily_limit AS over_by, u.calls
FROM u JOIN platforms p ON p.platform = u.platform
WHERE u.used > p.daily_limit
"""


def endpoint_credit_breakdown(calls: DataFrame) -> DataFrame:
    """Per exact (platform, endpoint), NULL included: distinct calls, credits and mean credits."""
    once = calls.groupBy("call_id", "platform", "endpoint").agg(F.max("credits").alias("credits"))
    return once.groupBy("platform", "endpoint").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("credits").cast("bigint").alias("credits"),
        F.try_divide(F.sum("credits").cast("double"), F.nullif(F.count("credits"), F.lit(0)).cast("double")).alias(
            "avg_credits"
        ),
    )


ENDPOINT_CREDIT_BREAKDOWN_SQL = """
WITH c AS (SELECT DISTINCT call_id, platform, endpoint, credits FROM api_calls)
SELECT platform, endpoint, CAST(COUNT(*) AS BIGINT) AS calls, CAST(SUM(credits) AS BIGINT) AS credits,
       CASE WHEN COUNT(credits) > 0 THEN CAST(SUM(credits) AS DOUBLE) / CAST(COUNT(credits) AS DOUBLE) END AS avg_credits
FROM c GROUP BY ALL
"""


def keyword_costs(calls: DataFrame, social: DataFrame) -> DataFrame:
    """Per keywords value: the calls charged to its counter rows, and their credits.

    A call is charged to the counter row that its platform wrote next, at the same moment or
    later. Calls without such a row are left out; retried calls and repeated rows count once.
    """
    paid = calls.where(F.col("platform").isNotNull() & F.col("called_at").isNotNull()).dropDuplicates(["call_id"])
    paid = paid.select("platform", F.col("called_at").alias("at"), F.lit(0).alias("written"), F.col("call_id").alias("id"), "credits", F.lit(None).cast("struct<keywords:string>").alias("row"))
    rows = social.where(F.col("platform").isNotNull() & F.col("last_updated").isNotNull())
    rows = rows.select("platform", F.col("last_updated").alias("at"), F.lit(1).alias("written"), "id", F.lit(None).cast("bigint").alias("credits"), F.struct("keywords").alias("row"))
    # Both logs in one order, a call before the rows of its moment; the next row is then the last one seen from the end.
    events = last_known(paid.union(rows), ["platform"], F.date_trunc("hour", "at"), ["at", "written", "id"], F.col("row"), "next", backwards=True)
    charged = events.where((F.col("written") == 0) & F.col("next").isNotNull())
    return charged.groupBy("next.keywords").agg(F.count("*").alias("calls"), F.coalesce(F.sum("credits"), F.lit(0)).alias("credits"))


KEYWORD_COSTS_SQL = """
WITH c AS (SELECT DISTINCT call_id, platform, called_at, credits FROM api_calls WHERE platform IS NOT NULL AND called_at IS NOT NULL),
w AS (SELECT platform, last_updated, arg_min({'k': keywords}, id).k AS keywords FROM social_monitoring
      WHERE platform IS NOT NULL AND last_updated IS NOT NULL GROUP BY ALL)
SELECT keywords, COUNT(*) AS calls, CAST(COALESCE(SUM(credits), 0) AS BIGINT) AS credits
FROM c ASOF JOIN w ON c.platform = w.platform AND c.called_at <= w.last_updated GROUP BY keywords
"""

#: Weights of the newest day in the level and in the weekday effect of a forecast.
LEVEL_WEIGHT, WEEKDAY_WEIGHT = 0.3, 0.2


def credit_forecast(calls: DataFrame, platforms: DataFrame) -> DataFrame:
    """Credit use of each known platform on the seven days after the log, and whether it passes the limit.

    Exponential smoothing with a weekly season: each day in order moves the level and the
    effect of its weekday. The first seven days set both, so a shorter log gives no rows.
    """
    days = calls.where(F.col("called_at").isNotNull()).agg(F.struct(F.min(F.to_date("called_at")).alias("first"), F.max(F.to_date("called_at")).alias("last"))).scalar()
    grid = platforms.select("platform", "daily_limit", F.explode(F.sequence(days["first"], days["last"])).alias("day"))
    used = credits_per_day(calls, platforms).select("day", "platform", "used")
    filled = grid.join(used, ["platform", "day"], "left").groupBy("platform", "daily_limit")
    series = filled.agg(F.array_sort(F.collect_list(F.struct("day", F.coalesce("used", F.lit(0)).cast("double").alias("y")))).alias("days")).where(F.size("days") >= 7)
    level = F.aggregate(F.slice("days", 1, 7), F.lit(0.0), lambda total, d: total + d["y"]) / 7
    start = F.struct(level.alias("level"), F.transform(F.slice("days", 1, 7), lambda d: d["y"] - level).alias("week"))

    def step(state, day):
        """The level and the last seven weekday effects, oldest first, after one more day."""
        now = LEVEL_WEIGHT * (day["y"] - state["week"][0]) + (1 - LEVEL_WEIGHT) * state["level"]
        effect = WEEKDAY_WEIGHT * (day["y"] - now) + (1 - WEEKDAY_WEIGHT) * state["week"][0]
        return F.struct(now.alias("level"), F.concat(F.slice(state["week"], 2, 6), F.array(effect)).alias("week"))

    later = F.slice("days", F.lit(8), F.greatest(F.size("days") - 7, F.lit(0)))
    ahead = series.select("platform", "daily_limit", F.element_at("days", -1)["day"].alias("last"), F.aggregate(later, start, step).alias("state"))
    ahead = ahead.select("*", F.posexplode("state.week").alias("ahead", "effect"))
    forecast = F.greatest(F.col("state.level") + F.col("effect"), F.lit(0.0))
    return ahead.select("platform", F.date_add("last", F.col("ahead") + 1).alias("day"), forecast.alias("forecast"), "daily_limit", (forecast > F.col("daily_limit")).alias("over_limit"))
