"""Streaming and incremental jobs: final results equal their batch counterparts,
whatever the file split, and a rerun or resume changes nothing."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from oracle import assert_same_rows
from scrapewatch.operators import mutate, search
from scrapewatch.plans import ingest, jobs
from scrapewatch.schemas import SOCIAL_MONITORING
from scrapewatch.sources.tables import read_table
from scrapewatch.streaming import jobs as stream_jobs


def _split_files(spark, odd, name, folder, parts=3):
    """Write the table as several files landing in ``folder`` (later files hold later rows)."""
    df = read_table(spark, odd, name).withColumn("_part", F.pmod(F.xxhash64(*read_table(spark, odd, name).columns), F.lit(parts)))
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp_{p}")
        (part_file,) = [f for f in os.listdir(f"{folder}/tmp_{p}") if f.endswith(".parquet")]
        os.rename(f"{folder}/tmp_{p}/{part_file}", f"{folder}/{name}_{p}.parquet")


def test_stream_views_equal_batch(spark, odd, scratch):
    social = read_table(spark, odd, "social_monitoring")
    totals = stream_jobs.stream_platform_totals(spark, odd, state_dir=f"{scratch}/a")
    expected = social.where(F.col("platform").isNotNull()).groupBy("platform").agg(
        F.coalesce(F.sum("scraped_count"), F.lit(0)), F.coalesce(F.sum("filtered_count"), F.lit(0)), F.count("*"), F.max("last_updated")
    )
    assert_same_rows(totals.collect(), expected.collect(), "stream totals")
    status = stream_jobs.stream_platform_status(spark, odd, state_dir=f"{scratch}/b")
    batch_status = (
        social.where(F.col("last_updated").isNotNull())
        .groupBy("platform")
        .agg(F.max(F.struct("last_updated", "mention_datetime", "id", "scraping_status")).alias("m"))
        .select("platform", "m.last_updated", "m.scraping_status")
    )
    assert_same_rows(status.collect(), batch_status.collect(), "stream status")
    failures = stream_jobs.stream_news_failures(spark, odd, state_dir=f"{scratch}/c")
    assert_same_rows(failures.collect(), jobs.failures_by_code(spark, odd).collect(), "stream failures")


def test_stream_daily_credits_counts_calls_once(spark, odd, scratch):
    got = stream_jobs.stream_daily_credits(spark, odd, state_dir=f"{scratch}/d")
    calls = read_table(spark, odd, "api_calls").where(F.col("called_at").isNotNull()).dropDuplicates(["call_id"])
    expected = calls.groupBy(F.to_date("called_at"), "platform").agg(F.count("*"), F.coalesce(F.sum("credits"), F.lit(0)))
    assert_same_rows(got.collect(), expected.collect(), "stream credits")


def test_incremental_jobs_resume_over_split_files(spark, odd, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _split_files(spark, odd, "social_monitoring", landing)
    files = sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))
    # First run sees only the first file; later files land afterwards.
    staged = f"{scratch}/later"
    os.makedirs(staged)
    for f in files[1:]:
        os.rename(f"{landing}/{f}", f"{staged}/{f}")
    out_ingest, out_rollup = f"{scratch}/ingest", f"{scratch}/rollup"
    ingest.ingest_social_counters(spark, landing, out_ingest, glob="social_monitoring*.parquet")
    ingest.incremental_social_rollup(spark, landing, out_rollup, glob="social_monitoring*.parquet")
    for f in files[1:]:
        os.rename(f"{staged}/{f}", f"{landing}/{f}")
    clean = ingest.ingest_social_counters(spark, landing, out_ingest, glob="social_monitoring*.parquet")
    rollup = ingest.incremental_social_rollup(spark, landing, out_rollup, glob="social_monitoring*.parquet")
    again = ingest.ingest_social_counters(spark, landing, out_ingest, glob="social_monitoring*.parquet")

    raw = read_table(spark, odd, "social_monitoring")
    good = raw.where(~ingest.is_bad_counter()).dropDuplicates()
    assert_same_rows(clean.collect(), good.collect(), "clean table")
    assert_same_rows(again.collect(), good.collect(), "rerun")
    quarantined = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SOCIAL_MONITORING.fields)}, epoch long").parquet(f"{out_ingest}/quarantine")
    assert quarantined.where(~ingest.is_bad_counter()).count() == 0
    assert clean.count() + quarantined.drop("epoch").distinct().count() == raw.distinct().count()
    expected = ingest.rollup_rows(raw.dropDuplicates())
    assert_same_rows(rollup.collect(), expected.collect(), "rollup")


def test_stream_dedup_and_edits(spark, odd, scratch):
    clean = stream_jobs.stream_dedup_counters(spark, odd, state_dir=f"{scratch}/e")
    assert_same_rows(clean.collect(), read_table(spark, odd, "social_monitoring").dropDuplicates(["id"]).collect(), "dedup")
    applied = stream_jobs.stream_apply_target_edits(spark, odd, state_dir=f"{scratch}/f")
    batch, _ = mutate.apply_edits(read_table(spark, odd, "scrape_targets"), read_table(spark, odd, "target_edits"))
    assert_same_rows(applied.collect(), batch.collect(), "stream edits")


def _land(df, folder, name):
    """Adds the rows to ``folder`` as one more file."""
    df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_silence_is_reported_once_and_filled_by_late_rows(spark, scratch):
    hour = lambda h: datetime(2024, 3, 30) + timedelta(hours=h)
    rows = lambda *found: spark.createDataFrame([(p, hour(h)) for p, h in found], "platform string, last_updated timestamp_ntz")
    run = lambda: sorted(tuple(r) for r in stream_jobs.stream_silent_platforms(spark, f"{scratch}/in", state_dir=f"{scratch}/state").collect())
    reports = lambda: sorted(tuple(r)[:3] for r in spark.read.parquet(f"{scratch}/state/reports").collect())

    _land(rows(("a", 0), ("b", 0), ("a", 24), ("b", 20), (None, 500)), f"{scratch}/in", "social_monitoring_1")
    assert run() == reports() == []
    # Only b delivers, so a's silence shows without a row of its own; 24 hours are no silence yet.
    _land(rows(("b", 44), ("b", 48)), f"{scratch}/in", "social_monitoring_2")
    assert run() == []
    _land(rows(("b", 49)), f"{scratch}/in", "social_monitoring_3")
    assert run() == run() == reports() == [("a", hour(24), None)]
    _land(rows(("a", 60), ("a", 60), ("b", 60)), f"{scratch}/in", "social_monitoring_4")
    assert run() == [("a", hour(24), hour(60))] and reports() == [("a", hour(24), None)]
    _land(rows(("a", 40)), f"{scratch}/in", "social_monitoring_5")
    assert run() == [] and len(reports()) == 1


def test_edits_in_any_order_rewrite_only_their_buckets(spark, odd, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    targets, edits = read_table(spark, odd, "scrape_targets"), read_table(spark, odd, "target_edits")
    apply = lambda: stream_jobs.stream_apply_target_edits(spark, odd, source_dir=landing, state_dir=state, bucket_ids=50)
    buckets = lambda epoch: {f for f in os.listdir(f"{state}/table/epoch={epoch:012d}") if f.startswith("id_bucket=")}
    # The latest edits land first, so earlier inserts move the ids of those already there.
    middle = sorted(r[0] for r in edits.select("edited_at").distinct().collect())
    low, high = middle[len(middle) // 3], middle[2 * len(middle) // 3]
    for k, part in enumerate([F.col("edited_at") > high, F.col("edited_at") <= low, F.col("edited_at").between(low, high)]):
        _land(edits.where(part), landing, f"target_edits_{k}")
        apply()
    batch, _ = mutate.apply_edits(targets, edits)
    assert_same_rows(apply().collect(), batch.collect(), "edits in three files")

    known = targets.agg(F.min("id")).first()[0]
    one = edits.limit(1).select(*[
        F.lit(v).cast(edits.schema[c].dataType).alias(c) if c in ("edit_id", "op", "target_id", "edited_at") else F.col(c)
        for c, v in {c: {"edit_id": 10**9, "op": "delete", "target_id": known, "edited_at": "2100-01-01 00:00:00"}.get(c) for c in edits.columns}.items()
    ])
    _land(one, landing, "target_edits_3")
    assert_same_rows(apply().collect(), batch.where(F.col("id") != known).collect(), "one more edit")
    assert buckets(4) <= {f"id_bucket={known // 50}"} and len(buckets(0)) > 3


def test_top_keywords_and_distinct_estimates(spark, sf001):
    top = jobs.top_keywords_per_platform(spark, sf001, k=3).collect()
    social = read_table(spark, sf001, "social_monitoring")
    end = jobs.data_end(spark, sf001)
    platforms = [r["platform"] for r in read_table(spark, sf001, "platforms").collect()]
    rows = social.where(F.col("keywords").isNotNull() & F.col("platform").isin(platforms)).toPandas()
    rows = rows[(rows.mention_datetime >= end - timedelta(days=30)) & (rows.mention_datetime <= end)]
    sums = rows.assign(s=rows.scraped_count.fillna(0)).groupby(["platform", "keywords"]).s.sum().reset_index()
    expected = []
    for p, g in sums.groupby("platform"):
        g = g.sort_values(["s", "keywords"], ascending=[False, True], key=lambda c: c if c.name == "s" else c.map(lambda x: x.encode()))
        for i, r in enumerate(g.head(3).itertuples(), 1):
            expected.append((p, i, r.keywords, int(r.s)))
    assert sorted(tuple(r) for r in top) == sorted(expected)

    approx = {(r["mention_date"], r["platform"]): r["distinct_keywords"] for r in jobs.approx_distinct_keywords(spark, sf001).collect()}
    exact = (
        social.where(F.col("mention_date").isNotNull() & F.col("keywords").isNotNull() & F.col("platform").isin(platforms))
        .groupBy("mention_date", "platform").agg(F.count_distinct("keywords").alias("n")).collect()
    )
    assert len(approx) == len(exact)
    assert all(abs(approx[(r[0], r[1])] - r["n"]) <= 0.05 * r["n"] for r in exact)


def test_resolve_many_agrees_with_single_lookups(spark, odd):
    targets = read_table(spark, odd, "scrape_targets")
    # Made-up names whose letters change when case is ignored.
    extra = spark.createDataFrame([(900001, "ΟΔΟΣΑ", "straße Kiosk"), (900002, None, "ẞ")], "id long, name string, notes string")
    targets = targets.unionByName(extra, allowMissingColumns=True).cache()
    patterns = ["ΟΔΟΣ", "straẞe", "kiosk", "İ", "7", "99999999999999999999", " ", "x|y", "(beta) f", "C++", "a.b", r"\h\d{5}", r"\p{L}{9}", "(?x) a b c"]
    edits = search.insert_name_terms(read_table(spark, odd, "target_edits"))
    terms = edits.union(spark.createDataFrame([(p,) for p in [*patterns, "a(", "{x}", None, ""]], "term string"))
    got = {r["term"]: tuple(r)[1:] for r in search.resolve_many(targets, terms).collect()}
    assert got.pop("a(") == got.pop("{x}") == ("invalid", 0, None, None)
    assert {*patterns} < got.keys() and None not in got and "" not in got
    for term, found in got.items():
        assert found == tuple(search.lookup_record(targets, term).first()), term
