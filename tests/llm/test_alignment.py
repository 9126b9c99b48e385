"""Token alignment against a plain walk over both token sequences."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from scrapewatch.llm import alignment

SCHEMA = "doc_id int, text string, groups string, pairs int"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _texts():
    """Texts made up for the test, with odd white space, special tokens and characters of many scripts."""
    rng = random.Random(2)
    words = ["tree", "naïve", "Zwölf", "x,y", "12345", "the\n", "日本語", "😀", "▁", "it's", "<|endoftext|>", "<s>", "<0x41>", "\t", " ", "don't\r\n", "é", "qzxv"]
    odd = [None, "", " ", "  ", "a", " a", "a ", "a  b", "\n", "a\n\nb", "▁", "\x00", "a 　b", "ﬁne ½"]
    return odd + [rng.choice([" ", " ", "  ", ""]).join(rng.choices(words, k=rng.choice([2, 9, 80]))) for _ in range(120)] + ["tree tree", "tree tree"]


def _plain(files, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    to_bytes = {c: k for k in range(256) for c in [next(x for x in alignment._byte_alphabet() if alignment._byte_alphabet()[x] == k)]}
    rows, links = [], []
    for text in texts:
        one, two = a.encode(f" {text or ''}", add_special_tokens=False).ids, b.encode(text or "")
        spans = []
        for ids, token in ((one, lambda i: bytes(to_bytes[c] for c in a.id_to_token(i))), (two, lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())):
            at, found, joined = 0, [], b""
            for i in ids:
                found.append((at, at + len(token(i)), i))
                at, joined = at + len(token(i)), joined + token(i)
            spans.append((found, joined))
        if not text or any(joined != f" {text}".encode() for _, joined in spans):
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        (x, _), (y, _) = spans
        links.append([(i, j) for s, e, i in x for t, f, j in y if s < f and t < e])
        common, groups = sorted({e for _, e, _ in x} & {e for _, e, _ in y}), []
        for start, end in zip([0, *common], common, strict=False):
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s < end) for side in (x, y)))
        rows.append((len(x), len(y), len(groups), ";".join(groups)))
    counts = Counter(p for found in links for p in found)
    best = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    return [(*r, len(f), sum(counts[p] == best[p[1]] for p in f), sum(counts[p] for p in f)) for r, f in zip(rows, links, strict=True)]


@pytest.mark.parametrize("block", [alignment.BLOCK_PAIRS, 100])
def test_equals_plain_walk(spark, files, monkeypatch, block):
    texts = _texts()
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", block)
    df = spark.createDataFrame([(k, t, "", 0) for k, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = alignment.score_links(spark, alignment.align_documents(df, *files), 32000).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows}
    for k, want in enumerate(_plain(files, texts)):
        assert got[k] == want, repr(texts[k])
    assert sum(r.n_links > 0 for r in rows) > 60


def test_small_word_memory_and_empty_table(spark, files):
    texts = [t or "" for t in _texts()]
    large, small = alignment.TokenizerPair(*files), alignment.TokenizerPair(*files, cached_words=15)
    for part in (texts[:40], texts[40:80], texts[:90]):
        assert all((x == y).all() for x, y in zip(large.encode(part), small.encode(part), strict=True))
    empty = spark.createDataFrame([], SCHEMA)
    assert alignment.score_links(spark, alignment.align_documents(empty, *files), 32000).count() == 0
