"""Platforms that stop delivering, told from the runs of deliveries that they leave behind.

A run is a stretch of time in which one delivery follows the other within the allowed gap;
what lies between a platform's runs is silence. Runs of two sets of deliveries merge into
those of both, in any order, so a stream only has to keep one small row for each run.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrapewatch.functions.timeutil import interval_micros

DELIVERY_GAP = timedelta(hours=24)
RUN_SCHEMA = "platform string, started_at timestamp_ntz, ended_at timestamp_ntz"


def delivery_runs(social: DataFrame, gap: timedelta = DELIVERY_GAP) -> DataFrame:
    """Runs of ``last_updated`` per exact platform value; rows without either are left out.

    Deliveries in one slice of the gap's length always belong together, so a busy platform
    is down to one row for each slice before its rows meet.
    """
    known = social.where(F.col("platform").isNotNull() & F.col("last_updated").isNotNull())
    micros = F.expr("CAST(CAST(last_updated - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(20, 6)) * 1000000 AS BIGINT)")
    slices = known.groupBy("platform", (micros - F.pmod(micros, F.lit(interval_micros(gap)))).alias("slice"))
    return merge_runs(slices.agg(F.min("last_updated").alias("started_at"), F.max("last_updated").alias("ended_at")).drop("slice"), gap)


def merge_runs(runs: DataFrame, gap: timedelta = DELIVERY_GAP) -> DataFrame:
    """The runs that are left when those that overlap or lie within the gap are joined."""
    ordered = Window.partitionBy("platform").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("started_at") > before + F.lit(gap), F.lit(True)).cast("int")
    numbered = runs.withColumn("opens", opens).withColumn("run", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("platform", "run").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")).drop("run")


def silences(runs: DataFrame, gap: timedelta = DELIVERY_GAP) -> DataFrame:
    """platform, silent_from and resumed_at of every silence; NULL while it goes on.

    The latest delivery of any platform is the clock, so a platform is silent once the
    others are more than the gap ahead of it.
    """
    clock = runs.agg(F.max("ended_at")).scalar()
    following = F.lead("started_at").over(Window.partitionBy("platform").orderBy("started_at"))
    ends = runs.select("platform", F.col("ended_at").alias("silent_from"), following.alias("resumed_at"))
    return ends.where(F.col("resumed_at").isNotNull() | (clock > F.col("silent_from") + F.lit(gap)))


SILENCES_SQL = """
WITH t AS (SELECT DISTINCT platform, last_updated FROM social_monitoring WHERE platform IS NOT NULL AND last_updated IS NOT NULL),
n AS (SELECT *, LEAD(last_updated) OVER (PARTITION BY platform ORDER BY last_updated) AS resumed_at FROM t)
SELECT platform, last_updated AS silent_from, resumed_at FROM n
WHERE COALESCE(resumed_at, (SELECT MAX(last_updated) FROM t)) > last_updated + {gap}
"""
