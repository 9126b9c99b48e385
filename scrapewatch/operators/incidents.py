"""Telling whole incidents from single faults: outages of a host, and kinds of error.

An outage is a sweep over the moments at which scrapers of a host fail or recover. Kinds of
error are found by mining templates from log lines, without a list of known messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapewatch.functions.text import url_host
from scrapewatch.operators.links import components
from scrapewatch.operators.sequence import last_known, running_totals
from scrapewatch.schemas import FAILED
from scrapewatch.session import shared_dir


def host_outages(news: DataFrame, history: DataFrame, share: float = 0.5) -> DataFrame:
    """Spans in which more than ``share`` of a host's news scrapers were FAILED at once.

    A scraper's state is that of its latest snapshot, by time and then by id. ended_at is
    NULL while a span goes on. Repeated snapshots change nothing.
    """
    shared_dir(news.sparkSession)  # checkpoints need it
    scrapers = news.select(url_host(F.col("portal_url")).alias("host"), F.col("id").alias("scraper_id")).where("host <> ''").distinct()
    seen = history.where(F.col("scraper_id").isNotNull() & F.col("observed_at").isNotNull())
    state = F.coalesce(F.max_by("status", "snapshot_id") == FAILED, F.lit(False))
    states = seen.groupBy("scraper_id", "observed_at").agg(state.alias("failed"))
    changes = last_known(states, ["scraper_id"], F.to_date("observed_at"), ["observed_at"], F.col("failed"), "earlier", before=True)
    changes = changes.where(F.col("failed") != F.coalesce("earlier", F.lit(False)))

    # One row for each moment at which the number of a host's failed scrapers changes.
    moments = changes.join(scrapers, "scraper_id").groupBy("host", F.col("observed_at").alias("at")).agg(F.sum(F.when(F.col("failed"), 1).otherwise(-1)).alias("change"))
    moments = moments.where("change <> 0").checkpoint()
    counted = running_totals(moments, ["host"], F.to_date("at"), ["at"], {"failed": F.col("change")})
    counted = counted.join(scrapers.groupBy("host").agg(F.count("*").alias("scrapers")), "host")
    out = F.col("failed") > share * F.col("scrapers")
    was_out = F.col("failed") - F.col("change") > share * F.col("scrapers")
    inside = counted.withColumn("out", out).withColumn("opens", (out & ~was_out).cast("int")).where(out | was_out).checkpoint()
    spans = running_totals(inside, ["host"], F.to_date("at"), ["at"], {"span": F.col("opens")})
    return (
        spans.groupBy("host", "span", "scrapers")
        .agg(F.min("at").alias("started_at"), F.max(F.when(~F.col("out"), F.col("at"))).alias("ended_at"), F.max(F.when(F.col("out"), F.col("failed"))).alias("most_failed"))
        .select("host", "started_at", "ended_at", "scrapers", "most_failed")
    )


HOST_OUTAGES_SQL = """
WITH s AS (SELECT DISTINCT lower(regexp_extract(portal_url, '://([^/]*)', 1)) AS host, id FROM news_status WHERE regexp_extract(portal_url, '://([^/]*)', 1) <> ''),
h AS (SELECT scraper_id AS id, observed_at AS moment, COALESCE(arg_max({'s': status}, snapshot_id).s = 'FAILED', false) AS failed
      FROM news_status_history WHERE scraper_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY ALL),
c AS (SELECT *, LAG(failed, 1, false) OVER (PARTITION BY id ORDER BY moment) AS earlier FROM h),
m AS (SELECT host, moment, SUM(CASE WHEN failed THEN 1 ELSE -1 END) AS change FROM c JOIN s USING (id) WHERE failed <> earlier GROUP BY ALL HAVING change <> 0),
n AS (SELECT host, COUNT(*) AS scrapers FROM s GROUP BY 1),
r AS (SELECT m.*, scrapers, SUM(change) OVER (PARTITION BY host ORDER BY moment) AS failed FROM m JOIN n USING (host)),
o AS (SELECT *, failed * 2 > scrapers AS out, (failed - change) * 2 > scrapers AS was_out FROM r),
p AS (SELECT *, SUM(CASE WHEN out AND NOT was_out THEN 1 ELSE 0 END) OVER (PARTITION BY host ORDER BY moment) AS span FROM o WHERE out OR was_out)
SELECT host, MIN(moment) AS started_at, MAX(moment) FILTER (WHERE NOT out) AS ended_at, scrapers, CAST(MAX(failed) FILTER (WHERE out) AS BIGINT) AS most_failed
FROM p GROUP BY host, span, scrapers
"""

#: Stands for a variable part of a message.
ANY = "<*>"
#: Shorter messages are alike only when they are equal.
LEAST_WORDS = 4


def error_templates(log: DataFrame) -> DataFrame:
    """Templates of the logged messages, with their errors, scrapers and first and last time.

    Words with a digit are variable. Messages of at least four words that then differ in one
    word only are alike, and chains of alike messages share a template, which keeps the words
    that all of them have. The result doesn't depend on the order of the log.
    """
    words = F.filter(F.split("message", r"[ \t\r\n]+"), lambda w: w != "")
    words = F.transform(words, lambda w: F.when(w.rlike("[0-9]"), ANY).otherwise(w))
    lines = log.groupBy("log_id").agg(F.first(F.struct("scraper_id", "logged_at", "message")).alias("line")).select("line.*")
    lines = lines.where(F.col("message").isNotNull()).withColumn("pattern", F.array_join(words, " ")).where("pattern <> ''")
    # Few patterns stand for many lines, so only they are compared.
    patterns = lines.groupBy("pattern", "scraper_id").agg(F.count("*").alias("errors"), F.min("logged_at").alias("first"), F.max("logged_at").alias("last")).checkpoint()
    distinct = patterns.select("pattern", F.split("pattern", " ").alias("words")).distinct()

    # Patterns that differ in one word are equal once it is left out; the double space marks its place.
    places = F.sequence(F.lit(1), F.size("words"))
    left_out = F.transform(places, lambda k: F.concat_ws(" ", F.slice("words", F.lit(1), k - 1), F.lit(""), F.slice("words", k + 1, F.size("words"))))
    shown = distinct.where(F.size("words") >= LEAST_WORDS).select("pattern", F.explode(left_out).alias("rest"))
    hubs = shown.groupBy("rest").agg(F.min("pattern").alias("hub"), F.max("pattern").alias("other")).where("hub < other").select("rest", "hub")
    groups = components(shown.join(hubs, "rest").select(F.col("hub").alias("a"), F.col("pattern").alias("b")))

    grouped = distinct.join(groups.withColumnRenamed("node", "pattern"), "pattern", "left").withColumn("component", F.coalesce("component", "pattern"))
    agreed = grouped.select("component", F.posexplode("words").alias("at", "word")).groupBy("component", "at").agg(F.min("word").alias("word"), F.max("word").alias("other"))
    word = F.struct("at", F.when(F.col("word") == F.col("other"), F.col("word")).otherwise(ANY).alias("word"))
    templates = agreed.groupBy("component").agg(F.array_join(F.array_sort(F.collect_list(word)).getField("word"), " ").alias("template"))
    named = grouped.select("pattern", "component").join(templates, "component").select("pattern", "template")
    return (
        patterns.join(named, "pattern")
        .groupBy("template")
        .agg(F.sum("errors").alias("errors"), F.count_distinct("scraper_id").alias("scrapers"), F.min("first").alias("first_logged_at"), F.max("last").alias("last_logged_at"))
    )
