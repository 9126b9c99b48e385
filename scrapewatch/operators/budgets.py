"""Daily item budgets of the scrape targets, as the table stood at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrapewatch.operators.mutate import target_versions


def daily_budgets(targets: DataFrame, edits: DataFrame, social: DataFrame, platforms: DataFrame) -> DataFrame:
    """Active targets, their budget and the content scraped, per day and known platform.

    Days run from the first to the last ``mention_date``. A target counts while it is active
    and has started. Each of its versions adds to the budget on its first day and takes that
    back on the day after its last, so no target is repeated for every day.
    """
    span = social.agg(F.min("mention_date").alias("first"), F.max("mention_date").alias("last"))
    first = span.select("first").scalar()
    versions = target_versions(targets, edits, ["platform", "daily_quota", "is_active", "start_date"]).where("is_active")
    versions = versions.withColumn("from_day", F.greatest("from_day", "start_date", first)).where("to_day IS NULL OR from_day < to_day")
    quota = F.coalesce("daily_quota", F.lit(0).cast("decimal(12,2)"))
    steps = F.array(
        F.struct(F.col("from_day").alias("day"), F.lit(1).alias("targets"), quota.alias("quota")),
        F.struct(F.col("to_day").alias("day"), F.lit(-1).alias("targets"), (-quota).alias("quota")),
    )
    changes = versions.select("platform", F.inline(steps)).groupBy("day", "platform").agg(F.sum("targets").alias("targets"), F.sum("quota").alias("quota"))

    scraped = social.groupBy(F.col("mention_date").alias("day"), "platform").agg(F.sum("scraped_count").alias("scraped"))
    last = span.select("last").scalar()
    days = platforms.select("platform", F.explode(F.sequence(first, last)).alias("day"))
    joined = days.join(changes, ["day", "platform"], "left").join(scraped, ["day", "platform"], "left")
    so_far = Window.partitionBy("platform").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    budget = F.coalesce(F.sum("quota").over(so_far), F.lit(0)).cast("decimal(22,2)")
    report = joined.select(
        "day", "platform", F.coalesce(F.sum("targets").over(so_far), F.lit(0)).alias("active_targets"), budget.alias("budget"), F.coalesce("scraped", F.lit(0)).cast("bigint").alias("scraped")
    )
    return report.withColumn("used_pct", F.when(F.col("budget") != 0, F.col("scraped") * 100.0 / F.col("budget").cast("double")))
