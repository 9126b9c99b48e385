"""Packing, neighbours, url verdicts, page texts, licenses, surrogates and toxicity on small made-up rows."""

from __future__ import annotations

import os
import random
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scrapewatch.llm import ann, html_text, jobs, licenses, packing, surrogates, toxicity, urls


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    rng = random.Random(1)
    texts = [None, "", " ", "a  b", "a \n b\t\tc ", "it's  'll\u00a0 x", "é" * 9, "<|endoftext|> end"]
    texts += [" ".join(rng.choices(["tree", "house", "123", "naïve", "the\n", "x,y"], k=rng.choice([3, 40, 600, 5000]))) for _ in range(60)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(spark, docs, file).collect()
    for k, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(len(mine)))
        assert [r.start for r in mine] == list(np.cumsum([0, *[r.length for r in mine]])[:-1])
        assert sum(r.length for r in mine) == len(ids)
        assert all(r.length == packing.CAPACITY for r in mine[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in mine)
    for number in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == number)
        assert [o for o, _ in inside] == list(np.cumsum([0, *[n for _, n in inside]])[:-1])
        assert sum(n for _, n in inside) <= packing.CAPACITY


@pytest.mark.parametrize("cached_words", [5, 1000])
def test_remembered_words_keep_their_ids(cached_words):
    tokenizer = packing.WordCachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), cached_words)
    rng = random.Random(4)
    parts = [" ", " ", "a", "the", "\n", "é", "1", ".", "'s", "Ġ", "\r", "\u0085", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(2000))]
    for column in (pa.array(texts), pa.array(texts[::-1]).slice(7), pa.array([], pa.string())):
        plain = tokenizer._tokenizer.encode_batch([t or "" for t in column.to_pylist()], add_special_tokens=False)
        assert [*tokenizer.encode(column)] == [np.array(e.ids, "<u4").tobytes() for e in plain]


def test_packing_is_near_the_bound():
    lengths = np.random.default_rng(2).integers(1, 2049, 20_000)
    sequence, _ = packing.pack(lengths)
    assert sequence.max() + 1 <= 1.02 * max(lengths.sum() / 2048, (lengths > 1024).sum())


@pytest.mark.parametrize(("factor", "least"), [(1.0, 1.0), (jobs.NEIGHBOUR_FACTOR, 0.9)])
def test_neighbours_against_brute_force(spark, factor, least):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 16)) + 2 * rng.normal(size=(10, 16))[rng.integers(0, 10, 1500)]
    x[7], x[8] = x[6], x[6]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9020, None)]
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    rows = ann.nearest(spark, df, df.where("vec_id % 20 == 0"), k=20, factor=factor, shard_vectors=400).collect()
    assert {r.query_id for r in rows} == set(range(0, 1500, 20))
    hits = 0
    for q in range(0, 1500, 20):
        score = x @ x[q]
        best = [k for k in np.lexsort([np.arange(1500), -score]) if k != q][:20]
        mine = [r.vec_id for r in sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)]
        assert len(mine) == 20
        hits += len({*best} & {*mine})
    assert hits >= least * 20 * 75


def test_equal_vectors_and_ties_go_to_smaller_ids(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([np.ones((600, 4)), rng.integers(-2, 3, (900, 4))]).astype(float)[rng.permutation(1500)]
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = ann.nearest(spark, df, df.where("vec_id % 20 == 0"), k=20, factor=1.0, shard_vectors=400).collect()
    for q in [k for k in range(0, 1500, 20) if x[k].any()]:
        score = x @ x[q]
        best = [k for k in np.lexsort([np.arange(1500), -score]) if k != q and x[k].any()][:20]
        assert [r.vec_id for r in sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)] == best
    assert ann.nearest(spark, df.limit(0), df.limit(0)).count() == 0


def test_url_verdicts(spark):
    pages = [
        (1, "http://A.Example.net/en/1?x"), (2, "https://example.net"), (3, "http://x.org/fr/#a"), (4, "http://badexample.com/de/"),
        (5, "http://m.example.com/de/1"), (6, "no scheme"), (7, None), (8, "x://HOST?q/://"), (9, "http://net/en/"),
    ]
    rows = {r.page_id: r for r in urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert {k: (r.host, r.path, r.rule) for k, r in rows.items()} == {
        1: ("a.example.net", "/en/1", "example.net/en/"), 2: ("example.net", "", None), 3: ("x.org", "/fr/", "org/fr/"),
        4: ("badexample.com", "/de/", None), 5: ("m.example.com", "/de/1", "example.com/de/"), 6: ("", "", None), 7: ("", "", None),
        8: ("host", "", None), 9: ("net", "/en/", "net/"),
    }
    assert (rows[1].verdict, rows[3].verdict, rows[5].verdict, rows[9].verdict) == ("allow", "allow", "block", "block")
    assert {r.verdict for r in rows.values()} <= {"allow", "block"}


def test_blocked_path_leaves_other_paths(spark):
    pages = [(k, f"http://h{k % 4}.example.com/{'de' if k % 5 == 0 else 'en'}/{k}") for k in range(200)]
    rows = urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string")).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == set(range(0, 200, 5))


def test_reputation_follows_pages(spark):
    pages = [(f"bad{k % 3}.example.com", 1) for k in range(60)] + [(f"good{k % 3}.example.org", 0) for k in range(60)] + [("new.example.com", None)]
    share = {r.host: r.blocked_share for r in urls.host_reputation(spark.createDataFrame(pages, "host string, blocked int")).collect()}
    assert share["bad0.example.com"] > share["new.example.com"] > 0.5 > share["good0.example.org"]


def test_reputation_blocks_pages_without_rule(spark):
    """Unwanted pages condemn the others of their host, also where a country has suffixes of its own."""
    urls_of = [f"http://win.example.co.uk/casino/{k}" for k in range(30)] + ["http://win.example.co.uk/about", "http://new.example.co.uk/"]
    urls_of += [f"http://h{k % 20}.other{k % 5}.co.uk/{k}" for k in range(200)] + ["http://alphabet.net.uk/bets-on"]
    pages = spark.createDataFrame(list(enumerate(urls_of)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in urls.judge_pages(pages).collect()}
    assert {k for k, v in verdicts.items() if v == "block"} >= set(range(31)) and {verdicts[k] for k in range(32, 232)} == {"allow"}
    unknown = urls.judge_pages(pages, outcome=F.when(F.col("page_id") < 5, 1).when(F.col("host") != "win.example.co.uk", 0))
    assert {r.page_id for r in unknown.collect() if r.verdict == "block"} >= set(range(31))
    suffix = {r[0]: r[1] for r in spark.createDataFrame([(h,) for h in ("a.b.co.uk", "co.uk", "b.com", "com", "", "xco.uk", "a.co.info")], "h string").select("h", urls.url_suffix(F.col("h"))).collect()}
    assert suffix == {"a.b.co.uk": "co.uk", "co.uk": "co.uk", "b.com": "com", "com": "com", "": "", "xco.uk": "uk", "a.co.info": "info"}
    assert urls.judge_pages(pages.limit(0)).count() == 0


def test_page_texts():
    page = lambda k: (
        f"<html><head><title>T{k}</title></head><body><header>Site</header><nav class=x><a href=/>Home</a></nav>"
        f"<div class='cookie notice'>We <div>use</div> cookies</div><article><h1>Title {k} &amp; more</h1><p>First\n  {k}<b>bold</b><br>line<p>Read more here.</p>"
        f"<aside>Side</aside><script>if (a<b) x()</script><form><input>Mail</form><p>Last {k} &eacute;</article>"
        f"<div id=comments><p>Nice {k}!</p></div><footer>&copy; us</footer>"
    )
    texts = html_text.main_texts([page(k) for k in range(10)])
    assert texts == [f"Title {k} & more\nFirst {k}bold line\nRead more here.\nLast {k} é" for k in range(10)]
    plain = [f"<body><div>Our site</div><div><p>Story {k}</p><p>goes on {k}</div><div>All rights</div>" for k in range(10)]
    assert html_text.main_texts(plain) == [f"Story {k}\ngoes on {k}" for k in range(10)]
    assert html_text.main_texts(["", "plain  text", "<p>a</p><p>b", "<"]) == ["", "plain text", "a\nb", "<"]


def test_template_texts_go_on_every_page():
    page = lambda k: f"<body><div>Home</div><article><div>Read our paper</div><h1>Title {k}</h1><p>Story {k}</p><p>As always.</p><p>More {k}</p><p>All rights</p></article>"
    assert html_text.main_texts([page(k) for k in range(10)]) == [f"Title {k}\nStory {k}\nAs always.\nMore {k}" for k in range(10)]
    plain = [f"<body><div>Our site</div><div><p>A long story number {k}</p></div><div>All rights</div>" for k in range(4)]
    assert html_text.main_texts([*plain, "", " "]) == [*(f"A long story number {k}" for k in range(4)), "", ""]
    copies = [f"<p>The same long story on all pages.</p><p>Print {k}</p>" for k in range(3)]
    assert html_text.main_texts(copies) == [f"The same long story on all pages.\nPrint {k}" for k in range(3)]
    teaser = "<article>Next</article><div>The story stands outside the article.</div>"
    assert html_text.main_texts([teaser]) == ["Next\nThe story stands outside the article."]


def test_headings_of_articles_stay():
    page = lambda k: f"<body><title-bar>Site</title-bar><article><h1>Weather report</h1><p>Rain {k}</p><h2 id='related-work'>Related work</h2><p>More {k}</p><h2 id=social-security>Next</h2><p>End {k}</p></article>"
    assert html_text.main_texts([page(k) for k in range(10)]) == [f"Weather report\nRain {k}\nRelated work\nMore {k}\nNext\nEnd {k}" for k in range(10)]


def test_page_texts_of_odd_rows(spark):
    rows = [(k, f"http://h/{k}", f"<div>Menu</div><p>A story about number {k}</p>") for k in range(150)] + [(150, None, None), (151, "http://h/x", ""), (0, "http://h/0", "<div>Menu</div><p>A story about number 0</p>")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id int, url string, html string, host string")
    got = html_text.page_texts(df, urls.url_host(F.col("url"))).collect()
    assert sorted((r.page_id, r.text) for r in got) == sorted((k, f"A story about number {k}" if k < 150 else "") for k, _, _ in rows)
    assert all(r.n_chars == len(r.text) for r in got)
    assert html_text.page_texts(df.limit(0), urls.url_host(F.col("url"))).count() == 0


@pytest.mark.parametrize(
    "html",
    [
        "<article><p class=notice>Ad<p>Story</p><p>More</p></article>", "<ul><li class=promo>Ad<li>Story<li>More</ul>",
        "<div><div><p class=ad>Ad</div><p>Story</p>More</div>", "<ul><li class=ad>Ad<ul><li>Ad</ul>Ad</ul><p>Story<p>More",
        "<table><tr><td class=menu>Ad<td>Story<tr><td>More</table>", "<head><meta charset=utf-8><body><p>Story<p>More",
    ],
)
def test_furniture_ends_without_its_end_tag(html):
    assert html_text.main_texts([html]) == ["Story\nMore"]


def test_licenses(spark):
    texts = [
        (1, "Some words. Released under the MIT License. More."), (2, "This project is licensed under the Apache License, Version 2.0."),
        (3, "Licensed under the Apache License, Version 1.1."), (4, "He lost his driving license."), (5, None), (6, ""),
        (7, "This work is licensed under the GNU General Public License, version 3."),
    ]
    rows = licenses.license_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(1, "MIT"), (2, "Apache-2.0"), (7, "GPL-3.0")}
    assert all(dict(texts)[r.doc_id][r.start :].startswith(r.text) for r in rows)


def test_license_texts_headers_and_tags(spark):
    wrap = lambda text, mark: "\n".join(mark + line for line in textwrap.wrap(text, 60))
    full = licenses.FULL_TEXTS
    bsd = full["BSD-3-Clause"].split("\n")
    numbered = "\n\n".join([bsd[0], *[f"{k}. {textwrap.fill(item, 70)}" for k, item in enumerate(bsd[1:], 1)]])
    cases = [(name, wrap(text, mark)) for name, text in full.items() for mark in ("", " * ", "# ")]
    cases += [("BSD-3-Clause", numbered), ("GPL-3.0", "Title\n\n# This work is licensed under the GNU General\n# Public License, version 3.\n\nText."), ("MIT", "// SPDX-License-Identifier: MIT\nint x;")]
    cases += [(None, "This is not released under the MIT License."), (None, "SPDX-License-Identifier: Zlib"), (None, "Permission is hereby granted to park here, says the license."), (None, wrap(full["GPL-3.0"].replace("version 3", "version 4"), ""))]
    texts = [(k, f"Made-up text before.\n\n{text}\n\nAnd after.") for k, (_, text) in enumerate(cases)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = licenses.license_notices(docs).collect()
    for k, (name, _) in enumerate(cases):
        assert [r.license for r in rows if r.doc_id == k] == [name] * (name is not None), cases[k]
    assert all(texts[r.doc_id][1][r.start :].startswith(r.text) for r in rows)
    assert licenses.license_notices(docs.limit(0)).collect() == []


def test_surrogates(spark):
    # Personal data made up for the test.
    text = "Write to ann.12@mail.example.com or +1 (212) 555-0123, card 4111 1111 1111 1111, host 10.20.130.7; Maria Schmidt and Мария Петрова. Version 1.2.3."
    other = "ann.13@mail.example.com, again ann.12@mail.example.com"
    docs = spark.createDataFrame([(1, text), (2, other), (3, None), (4, "clean 42")], "doc_id long, text string")
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(docs, b"test key").collect()}
    assert rows[1].replaced == ["email", "phone", "card", "ip", "name", "name"]
    new = rows[1].text
    assert len(new) >= len(text) - 20 and "Version 1.2.3." in new and new.startswith("Write to ")
    for gone in ("ann.12@", "555-0123", "4111 1111 1111 1111", "10.20.130.7", "Schmidt", "Петрова"):
        assert gone not in new
    first, again = rows[2].text.split(", again ")
    assert again in new and first != again
    assert (rows[3].text, rows[4].text) == (None, "clean 42")
    s = surrogates.Surrogates(b"k")
    for kind, values in {
        "phone": [f"+1 (212) 555-{k:04}" for k in range(3000)], "ip": [f"10.{a}.3.{b}" for a in range(50) for b in range(50)],
        "card": [f"{k:016}" for k in range(3000)], "name": [f"{g} Meyer" for n in surrogates.GIVEN_NAMES.values() for g in n],
    }.items():
        made = {s.of(kind, v) for v in values}
        assert len(made) == len(values)
        assert all(s.of(kind, v) != v for v in values)


def test_surrogates_of_national_phones_titles_and_later_mentions():
    # Personal data made up for the test.
    s = surrogates.Surrogates(b"k")
    text = "Maria Schmidt called (323) 555-9830, 323-555-9831 and 030 1234567. Schmidt said Maria knew Mrs. Emily Johnson; Johnson left. In 01-2024, 12 of 300."
    new, kinds = s.replace(text)
    assert kinds == ["name", "phone", "phone", "phone", "name", "name", "name", "name"]
    assert not any(gone in new for gone in ("Schmidt", "Maria", "555-98", "1234567", "Emily", "Johnson"))
    given, surname = new.split(" ")[:2]
    assert f". {surname} said {given} knew Mrs. " in new and new.endswith(" left. In 01-2024, 12 of 300.")


def test_surrogates_of_numbers_secrets_and_names_by_context():
    # Personal data and credentials made up for the test.
    s = surrogates.Surrogates(b"k")
    found = {
        "name": "My name is Emily Johnson.", "iban": "Pay to DE89 3704 0044 0532 0130 00 now", "ssn": "number 123-45-6789,", "ipv6": "from 2001:db8::8a2e:370:7334 at",
        "secret": "password: hunter2hunter, then",
    }
    for kind, text in found.items():
        new, kinds = s.replace(text)
        assert kinds == [kind] and len(new) == len(text) and new != text, (kind, new)
    assert s.replace('api_key="abcdEFGH_12"')[0].startswith('api_key="')
    account = s.replace(found["iban"])[0][7:-4].replace(" ", "")
    assert account[:2] == "DE" and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    for clean in ("At 12:30:45 the password: required by all.", "std::vector, DE12 3456 7890 1234 5678 90, 2024-01-02", "New York"):
        assert s.replace(clean) == (clean, [])
    new, _ = s.replace("Paul Black came on Black Friday. Black paid.")
    assert " came on Black Friday. " in new and not new.endswith("Black paid.")


def test_surrogates_never_collide():
    s = surrogates.Surrogates(b"k")
    given = [a + b + c for a in "MK" for b in "aeiou" for c in "bcdfghjklmnpqrstvwxyz"] + ["Maria", "Paul"]
    assert len({s.of("name", f"{g} Meyer") for g in given}) == len(given)
    keys = [f"{a}{b}{c}0000a" for a in "0123456789" for b in "abcdefgh" for c in "abcxyz"]
    assert len({s.of("secret", k) for k in keys}) == len(keys)
    numbers = [f"{k:03}-12-3456" for k in range(1, 900) if k != 666]
    assert len({s.of("ssn", n) for n in numbers}) == len(numbers)


def test_toxicity_learns_and_generalises(spark):
    rng = random.Random(4)
    # Texts made up for the test; the insult's last spelling is never seen in training.
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    make = lambda bad: " ".join(rng.choices(words, k=40) + ([bad] * 2 if bad else []))
    rows = [(k, make(rng.choice(["zwornixel", "zwornixed"]) if k % 4 == 0 else None), int(k % 4 == 0)) for k in range(800)]
    rows += [(5000 + k, make("zwornixer"), None) for k in range(50)] + [(6000, None, None), (6001, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.document_toxicity(spark, df.drop("toxic"), df.select("doc_id", "toxic")).collect()}
    held = [r for r in rows[:800] if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert all(got[r[0]].held_out for r in held)
    assert np.mean([got[k].predicted == toxic for k, _, toxic in held]) > 0.95
    assert np.mean([got[5000 + k].predicted for k in range(50)]) > 0.9
    assert got[6000].score == got[6001].score and 0 <= got[6000].score <= 1
    assert toxicity.document_toxicity(spark, df.drop("toxic").limit(0), df.select("doc_id", "toxic").limit(0)).where(F.lit(True)).count() == 0
