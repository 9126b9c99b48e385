"""The joins on shingles against brute force."""

from __future__ import annotations

import random
import re

import pytest

from scrapewatch.llm import contamination, line_dedup, near_duplicates, setjoin

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, a long, token string"


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _similar(a: set, b: set) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts made up for the test: edited copies, shared passages, odd and empty texts."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    out: list[str | None] = [None, "", "  \n ", "one", "ONE", "one two", "Ünï cödé", "a b c d e", "a b c d  E", "\n\n"]
    passage = " ".join(rng.choices(words, k=60))
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(6, 120))
        for _ in range(rng.randint(1, 12)):
            copy = [rng.choice(words) if rng.random() < 0.015 else w for w in base]
            out.append("\n".join(" ".join(copy[k : k + 20]) for k in range(0, len(copy), 20)))
        out.append(" ".join(base) + "\n" + passage)
    for k in range(80):  # a chain of copies, each changed a little from the last
        base = [*base[:-1], f"c{k}"] if k % 3 else [f"d{k}", *base[1:]]
        out.append(" ".join(base))
    return out


def _frame(spark, texts):
    return spark.createDataFrame([(k, t, "en", "s", len(t or ""), k, "x") for k, t in enumerate(texts)], SCHEMA).repartition(5)


def test_components_equal_brute_force(spark, texts):
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(sets):
        for j in range(i):
            if _similar(a, sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    rows = near_duplicates.link_documents(spark, _frame(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(k, len(s), find(k)) for k, s in enumerate(sets)}
    assert len(rows) == len(texts)


def test_repeated_lines_equal_brute_force(spark, texts):
    seen, expected = [], {}
    for k, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            shingles = _shingles(line)
            if not any(_similar(shingles, s) for s in seen):
                kept.append(line)
            seen.append(shingles)
        expected[k] = None if text is None else "\n".join(kept)
    rows = line_dedup.remove_repeated_lines(spark, _frame(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == expected
    assert all(r.n_chars == len(r.text or "") for r in rows)


def test_contained_items_equal_brute_force(spark, texts):
    items = [(k, t) for k, t in enumerate(texts) if k % 3 == 0] + [(0, None), (3, "one")]
    rows = contamination.contained_items(spark, _frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = set()
    for item, text in items:
        q = _shingles(text)
        expected |= {(k, item) for k, t in enumerate(texts) if q and len(q & _shingles(t)) >= 0.75 * len(q)}
    assert {(r.doc_id, r.item_id) for r in rows} == expected
    assert len(rows) == len(expected)


def test_empty_tables(spark):
    empty = _frame(spark, [])
    assert near_duplicates.link_documents(spark, empty).count() == 0
    assert line_dedup.remove_repeated_lines(spark, empty).count() == 0
    assert contamination.contained_items(spark, empty, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_many_documents_with_one_shared_passage(spark):
    """Documents that share only a passage stay apart; no links are lost among those that are similar."""
    # Texts made up for the test.
    rng = random.Random(9)
    words = [f"v{k}" for k in range(3000)]
    passage = " ".join(rng.choices(words, k=12))
    texts = [passage + " " + " ".join(rng.choices(words, k=40)) for _ in range(300)]
    texts += [t + f" end{k}" for k, t in enumerate(texts[:40])] + [t.replace("v1", "u1", 1) for t in texts[:40]]
    rows = near_duplicates.link_documents(spark, _frame(spark, texts)).collect()
    got = {r.doc_id: r.component_id for r in rows}
    sets = [_shingles(t) for t in texts]
    for k in range(len(texts)):
        linked = {got[j] for j in range(len(texts)) if _similar(sets[k], sets[j])}
        assert linked == {got[k]}
    assert sum(k == c for k, c in got.items()) == 300


def test_long_documents_and_clashing_columns(spark):
    """A document of very many lines takes no longer than its lines, and columns named like the job's own are safe."""
    text = "\n".join(["the same short line again"] * 200_000)
    df = spark.createDataFrame([(1, text, 7, "x", 3), (2, "the same short line again\nnew words", 8, "y", None)], "doc_id int, text string, lines_removed int, _lines string, n_chars int")
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark, df).collect()}
    assert (rows[1].text, rows[1].lines_removed, rows[1]._lines) == ("the same short line again", 199_999, "x")
    assert (rows[2].text, rows[2].lines_removed, rows[2].n_chars) == ("new words", 1, 9)


def test_cells_of_one_passage_are_kept_once(spark):
    """Lines that share many shingles meet in one cell, though the shingles stand at different places in them."""
    rows = [(token, (doc, 0, 9, token + doc)) for token in range(4) for doc in (1, 2)]
    shown = spark.createDataFrame(rows, "token long, line struct<doc_id: long, line: int, size: int, position: int>")
    (cell,) = setjoin.cells(shown, shown.line, ["line.doc_id", "line.line"], "leader.position").collect()
    assert (cell.token, cell.leader.doc_id, cell.leader.position) == (0, 1, 1)


def test_only_shared_shingles_are_kept(spark):
    """However many shingles a corpus shows, only those that two documents show are kept."""
    # Document k shows 2,000 shingles of its own; 0 and 1 also show -1, and null ones don't count.
    own = "transform(sequence(0, 1999), n -> xxhash64(id, n))"
    shown = spark.range(3000).selectExpr("id", f"if(id < 2, concat(array(-1L), {own}), {own}) prefix").union(spark.sql("select null, array(-2L, -2L)"))
    for groups in (1, 7):
        rows = setjoin.shared_tokens(shown, groups).collect()
        assert sorted((r.id, r.token) for r in rows) == [(0, -1), (1, -1)]
