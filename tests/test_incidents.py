"""Error templates, fuzzy lookups and forecasts against plain calculations."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from scrapewatch.operators import credits, incidents, matching
from scrapewatch.plans import jobs
from scrapewatch.sources.tables import read_table


def _plain_templates(rows):
    lines = {}
    for log_id, scraper, at, message in rows:
        words = tuple("<*>" if re.search("[0-9]", w) else w for w in re.split(r"[ \t\r\n]+", message or "") if w)
        if words:
            lines[log_id] = (words, scraper, at)
    patterns = sorted({w for w, _, _ in lines.values()})
    group = {p: p for p in patterns}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for k, a in enumerate(patterns):
        for b in patterns[:k]:
            if len(a) == len(b) >= 4 and sum(x != y for x, y in zip(a, b, strict=True)) == 1:
                group[root(a)] = root(b)
    members = {}
    for p in patterns:
        members.setdefault(root(p), []).append(p)
    template = {p: " ".join(w[0] if len({*w}) == 1 else "<*>" for w in zip(*members[root(p)], strict=True)) for p in patterns}
    out = {}
    for words, scraper, at in lines.values():
        out.setdefault(template[words], []).append((scraper, at))
    times = lambda v: [t for _, t in v if t]
    return {(t, len(v), len({s for s, _ in v if s is not None}), min(times(v), default=None), max(times(v), default=None)) for t, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_error_templates_equal_plain_grouping(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = [tuple(r) for r in read_table(spark, tables, "news_error_log").collect()]
    assert {tuple(r) for r in jobs.news_error_templates(spark, tables).collect()} == _plain_templates(rows)


def test_chained_messages_share_a_template(spark):
    # Log lines made up for the test.
    texts = ["a b c d", "a b c e", "a b x e", "a q x e", "p q r s", "a b c", "a b d", "a  b\tc 17", "\n", None, "a b c d"]
    rows = [(k, k % 3 or None, dt.datetime(2024, 1, 1 + k) if k % 4 else None, t) for k, t in enumerate(texts)]
    log = spark.createDataFrame(rows + rows[:2], "log_id long, scraper_id long, logged_at timestamp_ntz, message string")
    got = {tuple(r) for r in incidents.error_templates(log).collect()}
    assert got == _plain_templates(rows)
    assert {r[0] for r in got} >= {"a <*> <*> <*>", "p q r s", "a b c", "a b d"}
    assert incidents.error_templates(log.limit(0)).count() == 0


def _edits(a: str, b: str) -> int:
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain_lookup(names, terms):
    out = set()
    for term in {t for t in terms if t is not None and t.strip(" \t\r\n") and not re.fullmatch("[0-9]+", t)}:
        found = {}
        for k, name in names:
            if name is not None and name.strip(" \t\r\n") and abs(len(name) - len(term)) <= 2 and (d := _edits(term.lower(), name.lower())) <= 2:
                found.setdefault(d, []).append((k, name))
        best = min(found, default=None)
        hits = found.get(best, [])
        outcome = {0: "not_found", 1: "unique"}.get(len(hits), "ambiguous")
        out.add((term, best, len(hits), outcome, *(hits[0] if len(hits) == 1 else (None, None))))
    return out


def test_fuzzy_lookup_equals_comparing_all(spark):
    # Names made up for the test, some so long that they are found by their parts.
    rng = random.Random(5)
    alphabet = "ab é日"
    names = ["", " ", None, "a", "AB", "ab", *("".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(60))]
    names += ["".join(rng.choices("abcdefgh", k=n)) for n in (45, 46, 47, 48, 49, 50, 51, 52, 90) for _ in range(3)]

    def mistype(text):
        for _ in range(rng.randint(0, 3)):
            k = rng.randint(0, len(text))
            text = rng.choice([text[:k] + rng.choice(alphabet) + text[k:], text[: max(k - 1, 0)] + text[k:], text[:k] + "é" + text[k + 1 :]])
        return text

    terms = [mistype(n or "x") for n in names for _ in range(3)] + ["12", "\t", None, "", "zzzzzz"]
    records = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    got = matching.fuzzy_lookup(records, spark.createDataFrame([(t,) for t in terms], "term string")).collect()
    assert {tuple(r) for r in got} == _plain_lookup(list(enumerate(names)), terms)
    assert len(got) == len({r.term for r in got})


def test_fuzzy_lookup_on_odd_tables(spark, odd):
    names = [tuple(r) for r in read_table(spark, odd, "scrape_targets").select("id", "name").collect()]
    got = {r.term: tuple(r) for r in jobs.fuzzy_record_lookup(spark, odd).collect()}
    some = sorted(got)[::7]
    assert {got[t] for t in some} == _plain_lookup(names, some)


def _plain_forecast(series):
    level = sum(series[:7]) / 7
    week = [y - level for y in series[:7]]
    for y in series[7:]:
        level = 0.3 * (y - week[-7]) + 0.7 * level
        week.append(0.2 * (y - level) + 0.8 * week[-7])
    return [max(level + s, 0.0) for s in week[-7:]]


@pytest.mark.parametrize("days", [3, 7, 8, 40])
def test_forecast_equals_plain_loop(spark, days):
    rng, start = random.Random(days), dt.datetime(2024, 3, 1)
    calls = [(k, rng.choice(["A", "B", "other"]), start + dt.timedelta(days=rng.randrange(days), hours=3), rng.choice([0, 5, 90, None])) for k in range(200)]
    calls += [(900, "A", start, 7), (901, "other", start + dt.timedelta(days=days - 1), 1)]
    log = spark.createDataFrame([(*c, "e") for c in calls + calls[:20]], "call_id long, platform string, called_at timestamp_ntz, credits long, endpoint string")
    platforms = spark.createDataFrame([("A", 60), ("B", 10**6), ("silent", 5)], "platform string, daily_limit long")
    got = {(r.platform, r.day): r for r in credits.credit_forecast(log, platforms).collect()}
    assert len(got) == (21 if days >= 7 else 0)
    for name in ("A", "B", "silent") if days >= 7 else ():
        series = [sum(c[3] or 0 for c in calls if c[1] == name and c[2].date() == (start + dt.timedelta(days=k)).date()) for k in range(days)]
        for k, value in enumerate(_plain_forecast(series)):
            row = got[name, (start + dt.timedelta(days=days + k)).date()]
            assert row.forecast == pytest.approx(value) and row.over_limit == (row.forecast > row.daily_limit)


def test_one_busy_key_is_spread_over_slices(spark):
    """Running totals, last values and percentiles of a key don't need all its rows in one task."""
    from scrapewatch.operators.sequence import exact_percentiles, last_known, running_totals

    rows = spark.range(5000).select(F.when(F.col("id") % 2 == 0, "x").alias("k"), (F.col("id") * 7919 % 5000).alias("t"), F.when(F.col("id") % 3 == 0, F.col("id")).alias("v"))
    expected = sorted((r.k or "", r.t, r.v) for r in rows.collect())
    total, last = {}, {}
    totals = {(r.k or "", r.t): r.s for r in running_totals(rows, ["k"], F.floor(F.col("t") / 100), ["t"], {"s": F.col("v")}).collect()}
    lasts = {(r.k or "", r.t): r.s for r in last_known(rows, ["k"], F.floor(F.col("t") / 100), ["t"], F.col("v"), "s").collect()}
    for k, t, v in expected:
        total[k] = total.get(k, 0) + (v or 0)
        last[k] = last.get(k) if v is None else v
        assert (totals[k, t], lasts[k, t]) == (total[k], last[k])
    exact = rows.groupBy("k").agg(F.percentile("t", 0.3).alias("p"), F.count("*").alias("n")).collect()
    found = {r.k: (r.p, r.rows) for r in exact_percentiles(rows, ["k"], "t", F.floor(F.col("t") / 64), {"p": 0.3}).collect()}
    assert all(found[r.k] == (pytest.approx(r.p), r.n) for r in exact)
