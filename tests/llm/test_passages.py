"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import random

import numpy as np

from scrapewatch.llm import passages
from scrapewatch.llm import sketch as sketches

SCHEMA = "doc_id long, text string, starts string, chunk int"


def _expected(rows, size=13):
    first, words = {}, {k: (t or "").encode().split() for k, t in rows}
    for k in sorted(words):
        for i in range(len(words[k]) - size + 1):
            first.setdefault(tuple(words[k][i : i + size]), k)
    out = {}
    for k, text in words.items():
        gone = {j for i in range(len(text) - size + 1) if first[tuple(text[i : i + size])] < k for j in range(i, i + size)}
        out[k] = (b" ".join(w for j, w in enumerate(text) if j not in gone).decode(), len(text), len(gone))
    return out


def _texts():
    """Texts made up for the test: shared passages of many lengths, copies, odd and empty texts."""
    rng = random.Random(6)
    words = ["Tree", "tree", "naïve", "12", "x,y", *(f"w{k}" for k in range(200))]
    shared = [" ".join(rng.choices(words, k=n)) for n in (12, 13, 14, 60, 300)]
    out = [None, "", " \n\t", "one", shared[1], shared[0], " ".join(["la"] * 40), " ".join(["la"] * 40), "la " * 30]
    for _ in range(150):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 50))) for _ in range(3)]
        out.append(rng.choice([" ", "\n", " \r\n "]).join(p for x in parts for p in (x, rng.choice([*shared, "", ""]))))
    return out + out[20:24]


def test_equals_plain_count(spark, monkeypatch):
    rows = list(enumerate(_texts()))
    monkeypatch.setattr(passages, "SHARD_WINDOWS", 500)
    df = spark.createDataFrame([(k, t, "x", 1) for k, t in reversed(rows)], SCHEMA).repartition(7)
    got = passages.remove_repeated_passages(spark, df).collect()
    assert {r.doc_id: (r.text or "", r.n_words, r.n_removed) for r in got} == _expected(rows)
    assert len(got) == len(rows)
    assert next(r.text for r in got if r.doc_id == 0) is None


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = " ".join(f"w{k}" for k in range(20))
    df = spark.createDataFrame([(1, text, "", 0), (1, text, "", 0), (2, text + " end", "", 0), (2, text + " end", "", 0), (None, text, "", 0)], SCHEMA)
    rows = [(r.doc_id, r.text, r.n_removed) for r in passages.remove_repeated_passages(spark, df).collect()]
    assert sorted(rows, key=str) == sorted([(1, text, 0), (1, text, 0), (2, "end", 20), (2, "end", 20), (None, text, 0)], key=str)
    assert passages.remove_repeated_passages(spark, df.limit(0)).count() == 0


def test_sketch_never_underestimates():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 63, 5000).astype(np.uint64)
    sketch = sketches.Sketch(2, 12)
    for part in np.split(np.concatenate([hashes, hashes[:700]]), [900, 3000]):
        sketch.add(part)
    assert sketch.repeated(hashes[:700]).all()
    precise = sketches.Sketch(2, 20)
    precise.add(np.concatenate([hashes, hashes[:700]]))
    assert precise.repeated(hashes[700:]).mean() < 0.01
