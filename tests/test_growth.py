"""Jobs whose memory and exchanged data must not outgrow their tables."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from scrapewatch.operators import matching, quality, ranking, search
from scrapewatch.plans import ingest
from scrapewatch.schemas import SOCIAL_MONITORING


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shortened_terms_are_not_broadcast(spark, scratch):
    for name in ("wanted", "found"):
        spark.range(20).select(F.concat(F.lit("name "), "id").alias(name)).write.parquet(f"{scratch}/{name}")
    wanted, names = spark.read.parquet(f"{scratch}/wanted"), spark.read.parquet(f"{scratch}/found")
    for edits in (1, 2):
        plan = _plan(matching._near(wanted, names, edits))
        assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_blocks_pass_on_only_their_best_records(spark, monkeypatch):
    words = ["red", "blue", "old", "new"]
    records = spark.createDataFrame([(k, " ".join(words[: k % 4 + 1]), words[k % 3]) for k in range(90)], "id long, name string, notes string")
    phrases = spark.createDataFrame([("red",), ("Old blue",), ("new red old",), ("none",)], "term string")
    whole = sorted(tuple(r) for r in ranking.ranked_search(records, phrases, 4).collect())
    monkeypatch.setattr(ranking, "BLOCK_RECORDS", 20)
    assert sorted(tuple(r) for r in ranking.ranked_search(records, phrases, 4).collect()) == whole
    assert [r[:2] for r in whole] == [(t, k) for t in ("Old blue", "new red old", "red") for k in range(1, 5)]


@pytest.mark.parametrize("job, table", [(ingest.incremental_social_rollup, "rollup"), (ingest.ingest_social_counters, "clean")])
def test_many_new_files_are_one_batch(spark, scratch, job, table):
    start = datetime(2024, 3, 1, 5)
    rows = [(k, "Reddit", start.date(), start + timedelta(minutes=k), k, 1, "a", None, start, "SUCCESS") for k in range(40)]
    spark.createDataFrame(rows, SOCIAL_MONITORING).repartition(20).write.parquet(f"{scratch}/in/social.parquet")
    assert job(spark, f"{scratch}/in", f"{scratch}/out", "social*.parquet").count() == 40
    assert [d for d in os.listdir(f"{scratch}/out/{table}") if d.startswith("epoch=")] == ["epoch=000000000000"]


def test_terms_of_common_triples_meet_few_rows(spark, scratch):
    # Every number holds the triples of others, but few hold all of a term.
    rows = spark.range(3000).select(F.col("id").alias("row"), F.concat(F.lit("PORT "), F.repeat(F.lpad(F.col("id").cast("string"), 4, "0"), 2)).alias("folded"))
    terms = spark.createDataFrame([("port 01230123", ["PORT 01230123"]), ("12", []), ("0123", ["0123"])], "term string, needed array<string>")
    found = search._candidates(rows, terms, scratch).groupBy("term").count().collect()
    counts = {r.term: r["count"] for r in found}
    assert counts["port 01230123"] == 1 and counts["12"] == 3000 and 1 <= counts["0123"] < 100


def test_repeats_are_counted_after_the_exchange(spark, sf0001):
    rows = spark.read.schema(SOCIAL_MONITORING).parquet(f"{sf0001}/social_monitoring.parquet")
    plan = _plan(quality.redelivered_counter_rows(rows))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
