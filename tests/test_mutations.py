"""Table mutations: laws, a brute-force replay of the edit log, CSV round trips and versions."""

from __future__ import annotations

import csv
import glob
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from scrapewatch.operators import mutate
from scrapewatch.plans import jobs
from scrapewatch.schemas import EDITABLE_COLUMNS, SCRAPE_TARGETS, TARGET_EDITS
from scrapewatch.sources.csv_export import export_csv
from scrapewatch.sources.tables import read_table
from scrapewatch.sources.versions import write_table_version


def _replay(base_rows, edit_rows):
    """The edit log applied one edit at a time, as the forms would."""
    seen, edits = set(), []
    for e in edit_rows:
        if e["edit_id"] in seen:
            continue
        seen.add(e["edit_id"])
        edits.append(e)
    valid = [
        e for e in edits
        if (e["op"] == "insert" and e["target_id"] is None) or (e["op"] in ("update", "delete") and e["target_id"] is not None)
    ]
    valid.sort(key=lambda e: (e["edited_at"], e["edit_id"]))
    table = {r["id"]: dict(r) for r in base_rows}
    top = max(table) if table else 0
    rank = 0

    def clean(e):
        out = {c: e[c] for c in EDITABLE_COLUMNS}
        for c, v in out.items():
            if v == "":
                out[c] = None
        if out["owner_id"] == 0:
            out["owner_id"] = None
        return out

    for e in valid:
        if e["op"] == "insert":
            rank += 1
            row = {"id": top + rank, **clean(e), "created_at": e["edited_at"], "last_updated_at": None}
            table[row["id"]] = row
        elif e["op"] == "update" and e["target_id"] in table:
            table[e["target_id"]].update(clean(e))
        elif e["op"] == "delete":
            table.pop(e["target_id"], None)
    return [tuple(r[f.name] for f in SCRAPE_TARGETS.fields) for r in table.values()]


def test_apply_edits_matches_one_by_one_replay(spark, odd):
    base = read_table(spark, odd, "scrape_targets")
    edits = read_table(spark, odd, "target_edits")
    new, quarantined = mutate.apply_edits(base, edits)
    expected = _replay([r.asDict() for r in base.collect()], [r.asDict() for r in edits.collect()])
    assert_same_rows(new.collect(), expected, "apply_edits")
    assert quarantined.where(mutate.is_valid_edit()).count() == 0


def test_apply_edits_respects_insert_time_of_new_ids(spark):
    # Made-up base row and edit log for the test.
    base = spark.createDataFrame([(5, "old", None, None, None, None, None, None, None, None, None, None, None, None)], SCRAPE_TARGETS)
    t = lambda h: datetime(2024, 5, 1, h)
    row = lambda eid, op, tid, h, name: (eid, op, tid, t(h), name, "", None, 0, None, None, None, None, None, None, None)
    edits = spark.createDataFrame([
        row(1, "update", 6, 1, "too early"),
        row(2, "insert", None, 2, "new"),
        row(3, "update", 6, 3, "renamed"),
        row(4, "delete", 5, 4, None),
        row(5, "update", 5, 5, "after delete"),
        row(6, "upsert", 5, 6, "bad op"),
        row(6, "upsert", 5, 6, "bad op"),
    ], TARGET_EDITS)
    new, quarantined = mutate.apply_edits(base, edits)
    got = {r["id"]: (r["name"], r["platform"], r["owner_id"], r["created_at"]) for r in new.collect()}
    assert got == {6: ("renamed", None, None, t(2))}
    assert quarantined.count() == 1


def test_insert_law_and_update_idempotence(spark, sf001):
    base = read_table(spark, sf001, "scrape_targets")
    edits = read_table(spark, sf001, "target_edits")
    inserted = mutate.insert_records(base, edits, datetime(2024, 6, 1))
    max_id = base.agg(F.max("id")).first()[0]
    n_inserts = edits.where(F.col("op") == "insert").count()
    assert inserted.count() == base.count() + n_inserts
    new_ids = inserted.where(F.col("id") > max_id)
    assert sorted(r["id"] for r in new_ids.collect()) == list(range(max_id + 1, max_id + n_inserts + 1))
    assert_same_rows(inserted.join(new_ids.select("id"), "id", "left_anti").collect(), base.collect(), "insert law")
    once = mutate.update_records(base, edits)
    twice = mutate.update_records(once, edits)
    assert_same_rows(twice.collect(), once.collect(), "idempotent update")
    assert once.count() == base.count()


def test_version_diff_reports_changes(spark, odd):
    old = read_table(spark, odd, "scrape_targets")
    new, _ = mutate.apply_edits(old, read_table(spark, odd, "target_edits"))
    diff = {r["id"]: r for r in mutate.version_diff(old, new).collect()}
    old_ids = {r["id"] for r in old.select("id").collect()}
    new_ids = {r["id"] for r in new.select("id").collect()}
    assert {i for i, r in diff.items() if r["change"] == "inserted"} == new_ids - old_ids
    assert {i for i, r in diff.items() if r["change"] == "deleted"} == old_ids - new_ids
    assert all(r["changed_columns"] for r in diff.values() if r["change"] == "updated")


def test_csv_export_round_trip(spark, scratch):
    # Made-up text with the characters a CSV writer must protect.
    df = spark.createDataFrame(
        [(1, 'say "hi", ok', "  padded  ", "line one\nline two", "東京", True, datetime(2024, 1, 1, 8, 30, 0, 123456)),
         (2, "", None, "tab\there", "plain", False, datetime(2024, 1, 2, 9, 0))],
        "id long, a string, b string, c string, d string, flag boolean, ts timestamp_ntz",
    )
    out = export_csv(df, scratch, "things", datetime(2024, 6, 1, 12, 30, 5)).first()
    assert out["file_name"] == "things_20240601_123005.csv" and out["rows"] == 2
    rows = []
    for part in sorted(glob.glob(f"{scratch}/things_20240601_123005.csv/part-*.csv")):
        with open(part, encoding="utf-8", newline="") as fh:
            reader = csv.reader(fh)
            header = next(reader, None)
            if header is not None:
                assert header == ["id", "a", "b", "c", "d", "flag", "ts"]
                rows.extend(reader)
    assert sorted(rows) == sorted([
        ["1", 'say "hi", ok', "  padded  ", "line one\nline two", "東京", "True", "2024-01-01 08:30:00.123456"],
        ["2", "", "", "tab\there", "plain", "False", "2024-01-02 09:00:00.000000"],
    ])


def test_table_version_refuses_existing_target(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    target = f"{scratch}/v1"
    assert write_table_version(df, target).count() == 1
    with pytest.raises(FileExistsError):
        write_table_version(spark.createDataFrame([(2, "b")], "id long, v string"), target)
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [(1, "a")]


def test_hot_target_and_extra_column(spark, odd):
    """One id edited thousands of times, in a table with a column that the edits don't know."""
    base = read_table(spark, odd, "scrape_targets").withColumn("region", F.concat(F.lit("r"), F.col("id")))
    edits = read_table(spark, odd, "target_edits")
    hot = base.agg(F.min("id")).first()[0]
    blank = edits.where("op = 'update'").limit(1).drop("edit_id", "target_id", "name", "edited_at")
    many = blank.join(spark.range(5000)).select(
        (F.col("id") + 10**9).alias("edit_id"), F.lit(hot).alias("target_id"), F.concat(F.lit("n"), "id").alias("name"),
        F.lit("2030-01-01").cast("timestamp_ntz").alias("edited_at"), *blank.columns,
    )
    new, _ = mutate.apply_edits(base, edits.where(f"op <> 'delete' or target_id <> {hot}").unionByName(many))
    rows = {r.id: r for r in new.collect()}
    assert (rows[hot].name, rows[hot].region) == ("n4999", f"r{hot}")
    last = base.agg(F.max("id")).first()[0]
    assert all(r.region == (f"r{k}" if k <= last else None) for k, r in rows.items())
    assert new.columns == base.columns
    assert "region" in mutate.update_records(base, edits).columns and "region" in mutate.edit_form_values(base).columns


def test_daily_budgets_equal_the_table_of_each_day(spark, odd):
    targets, edits, social, platforms = (read_table(spark, odd, n) for n in ("scrape_targets", "target_edits", "social_monitoring", "platforms"))
    got = {(r["day"], r["platform"]): r for r in jobs.target_budget_report(spark, odd).collect()}
    days = sorted({d for d, _ in got})
    assert len(got) == len(days) * platforms.count() and len(days) == (days[-1] - days[0]).days + 1
    edited = sorted(r[0] for r in edits.select(F.to_date("edited_at")).distinct().collect())
    for day in {days[0], days[-1], *[d for d in edited if days[0] <= d <= days[-1]][::10][:4]}:
        table, _ = mutate.apply_edits(targets, edits.where(F.to_date("edited_at") <= F.lit(day)))
        counting = [r for r in table.collect() if r["is_active"] and (r["start_date"] is None or r["start_date"] <= day)]
        scraped = dict(social.where(F.col("mention_date") == F.lit(day)).groupBy("platform").agg(F.sum("scraped_count")).collect())
        for (platform,) in platforms.select("platform").collect():
            mine = [r["daily_quota"] or 0 for r in counting if r["platform"] == platform]
            row, budget, items = got[day, platform], sum(mine), scraped.get(platform) or 0
            assert (row["active_targets"], row["budget"], row["scraped"]) == (len(mine), budget, items), (day, platform)
            assert row["used_pct"] == (None if budget == 0 else items * 100.0 / float(budget))
