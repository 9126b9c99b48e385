"""Divergence of sources against a plain calculation with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter

from scrapewatch.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, p long"


def _expected(rows, min_documents=3, top=200):
    words = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs, counts, out = Counter(), {}, set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        counts.setdefault((lang, source), Counter()).update(words(text))
        docs.update((lang, w) for w in set(words(text)))
    for lang in {k[0] for k in counts}:
        kept = [w for (k, w), n in docs.items() if k == lang and n >= min_documents]
        groups = {s: c for (k, s), c in counts.items() if k == lang}
        total = sum(groups.values(), Counter())

        def shares(c):
            size = sum(c[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (c[w] + 1) // size for w in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(total)
        f = lambda a, b: (a - b) ** 2 // b
        for s in groups:
            pairs = sorted(((-sum(f(p[s][w], p[o][w]) for w in kept), o.encode()) for o in groups if o != s))
            terms = sorted((-f(p[s][w], q[w]), w.encode()) for w in kept if groups[s][w] and p[s][w] > q[w])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(found)}
    return out


def _check(spark, rows, monkeypatch=None, **kwargs):
    df = spark.createDataFrame([(k, *r, "x", 1) for k, r in enumerate(rows)], SCHEMA).repartition(3)
    got = divergence.divergence_audit(spark, df, **kwargs).collect()
    assert {tuple(r) for r in got} == _expected(rows, **kwargs)
    assert len(got) == len({tuple(r) for r in got})


def test_equals_plain_calculation(spark, monkeypatch):
    # Texts made up for the test.
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("Ab", "cé", "über", "日本") for b in "abcdefghijklmnop"]
    rows = [(" ".join(rng.choices(words[k % 9 :], k=rng.randint(0, 60))) + ", x-1_y", rng.choice(["en", "de", None]), f"s{k % 23}") for k in range(300)]
    rows += [(None, "en", "silent"), ("", "fr", None), ("only two", "fr", "a"), ("only two", "fr", "b"), ("12 !", None, None), *rows[:5]]
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 4)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    _check(spark, rows, top=10)


def test_empty_table_and_one_source(spark):
    _check(spark, [])
    _check(spark, [("a b", "en", "s")] * 3)
