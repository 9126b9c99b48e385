"""Alignment of two tokenizers over the same texts.

Both token sequences of a document cover the same bytes. A pandas as-of merge gives, for
each token's start, the other side's token that covers it; both directions together are all
overlaps. Where tokens of both sides end at the same byte, a group of tokens ends.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from scrapewatch.session import new_run_dir

#: Words whose tokens a task remembers, which bounds its memory.
CACHED_WORDS = 400_000
#: New words given to a tokenizer as one text, which is faster than one by one.
RUN_WORDS = 50
#: Bytes of text aligned at a time, and id pairs whose counts are sent to the executors at a time.
CHUNK_BYTES, BLOCK_PAIRS = 2 << 20, 1 << 22
#: Texts that can't be cut at their spaces: with white space at the start, after a space, or a space at the end.
_UNEVEN = re.compile(r"\A\s| \s| \Z")


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies use for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class Side:
    """One tokenizer's token bytes and the ids of the texts seen so far."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.opens = np.array([t[:1] == b" " for t in tokens])
        # Each id as a comma and its digits, padded in front.
        width = len(str(len(tokens)))
        numbers = np.arange(len(tokens))
        self.digits = np.full((len(tokens), width + 1), ord(","), np.uint8)
        self.digits[:, 1:] = numbers[:, None] // 10 ** np.arange(width)[::-1] % 10 + ord("0")
        self.lengths = np.char.str_len(numbers.astype(str)) + 1
        self.clear()

    def clear(self) -> None:
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def _remember(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])

    def add(self, texts: list[str]) -> np.ndarray:
        """Remember the texts' ids; true for those whose tokens give back a space and the text."""
        found = self.encode(texts)
        self._remember(np.array([*chain.from_iterable(found)], np.int32), np.array([len(ids) for ids in found], np.int64))
        return np.array([b"".join([self.tokens[i] for i in ids]) == f" {t}".encode() for ids, t in zip(found, texts, strict=True)], bool)

    def add_words(self, words: list[str]) -> np.ndarray:
        """The same for texts without spaces, taken in runs that are cut at their spaces again."""
        found = [*chain.from_iterable(self.encode([" ".join(words[k : k + RUN_WORDS]) for k in range(0, len(words), RUN_WORDS)]))]
        ids = np.array(found, np.int32)
        opening = np.flatnonzero(self.opens[ids])
        if len(opening) != len(words) or b"".join(map(self.tokens.__getitem__, found)) != f" {' '.join(words)}".encode():
            return self.add(words)
        self._remember(ids, np.diff(opening, append=len(ids)))
        return np.ones(len(words), bool)

    def of(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given texts in a row, and their number for each text."""
        counts = self.counts[units]
        return self.ids[_ranges((np.cumsum(self.counts) - self.counts)[units], counts)], counts


class TokenizerPair:
    """Ids of whole texts by a byte-level tokenizer and a sentence-piece model, remembered word by word."""

    def __init__(self, byte_file: str, piece_file: str, cached_words: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        first, second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        first.encode_special_tokens = True
        alphabet = _byte_alphabet()
        names = (first.id_to_token(i) or "" for i in range(first.get_vocab_size()))
        byte_tokens = [bytes(alphabet[c] for c in name) if all(c in alphabet for c in name) else name.encode() for name in names]
        pieces = [second.id_to_piece(i) for i in range(second.get_piece_size())]
        piece_tokens = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.first = Side(lambda texts: [e.ids for e in first.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)], byte_tokens)
        self.second = Side(lambda texts: second.encode(texts, num_threads=1), piece_tokens)
        self._size = cached_words
        self._clear()

    def _clear(self) -> None:
        self._known: dict[str, int] = {}
        self._good = np.empty(0, bool)
        self.first.clear()
        self.second.clear()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Ids and numbers of tokens per text, for the first and then for the second tokenizer.

        A text has no tokens if it is empty or if its tokens don't give back its bytes.
        """
        sides = self.first, self.second
        # No word equals an uneven text, so those can stand among the words for now.
        whole = {t for t in texts if _UNEVEN.search(t)}
        words = [[t] if t in whole else t.split(" ") if t else [] for t in texts]
        new = set().union(*words) - whole
        if len(new) + len(self._known) > self._size:
            self._clear()
        new = [*new.difference(self._known)]
        if new:
            self._known.update(zip(new, range(len(self._good), len(self._good) + len(new)), strict=True))
            self._good = np.concatenate([self._good, sides[0].add_words(new) & sides[1].add_words(new)])
        kept = len(self._good), len(sides[0].ids), len(sides[1].ids)
        if whole:
            self._known.update(zip(whole, range(kept[0], kept[0] + len(whole)), strict=True))
            self._good = np.concatenate([self._good, sides[0].add([*whole]) & sides[1].add([*whole])])

        text = np.repeat(np.arange(len(texts)), [len(ws) for ws in words])
        units = np.array([*map(self._known.__getitem__, chain.from_iterable(words))], np.int64)
        good = np.bincount(text, ~self._good[units], len(texts)) == 0
        units, text = units[good[text]], text[good[text]]
        out = []
        for side in sides:
            ids, tokens = side.of(units)
            out += [ids, np.bincount(text, tokens, len(texts)).astype(np.int64)]
        for t in whole:
            del self._known[t]
        self._good = self._good[: kept[0]]
        for side, ids in zip(sides, kept[1:], strict=True):
            side.ids, side.counts = side.ids[:ids], side.counts[: kept[0]]
        return tuple(out)


@lru_cache(maxsize=1)
def _tokenizers(byte_file: str, piece_file: str) -> TokenizerPair:
    """One pair per worker process, so that its words outlive a task."""
    return TokenizerPair(byte_file, piece_file)


def overlaps(first: pd.DataFrame, second: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all tokens that overlap; both frames have the columns document and start, in order."""
    first, second = first.assign(a=np.arange(len(first))), second.assign(b=np.arange(len(second)))
    forth = pd.merge_asof(first, second, on="start", by="document")
    back = pd.merge_asof(second, first, on="start", by="document", allow_exact_matches=False)
    # Where both start at once, the first direction has the pair; such a token has no earlier cover there.
    new = ~np.isin(second["start"].to_numpy(), first["start"].to_numpy(), assume_unique=True)
    return np.concatenate([forth["a"], back["a"][new]]).astype(np.int64), np.concatenate([forth["b"], back["b"][new]]).astype(np.int64)


def _group_texts(sides: tuple[Side, Side], ids: list[np.ndarray], groups: list[np.ndarray], counts: list[np.ndarray]) -> list[bytes]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    number = max(g[-1] for g in groups) + 1 if len(ids[0]) else 0
    per_group = [np.bincount(g, minlength=number) for g in groups]
    ends = [np.cumsum(n) for n in per_group]
    # Places of both sides' tokens in one sequence, group by group.
    at = [np.arange(len(ids[0])) + (ends[1] - per_group[1])[groups[0]], np.arange(len(ids[1])) + ends[0][groups[1]]]
    width = max(s.digits.shape[1] for s in sides)
    text, keep = np.zeros((len(ids[0]) + len(ids[1]), width), np.uint8), np.zeros((len(ids[0]) + len(ids[1]), width), bool)
    for side, i, place, group, mark in zip(sides, ids, at, groups, b";|", strict=True):
        digits, length = side.digits[i], side.lengths[i]
        opening = np.diff(group, prepend=-1) > 0
        column = digits.shape[1] - length
        digits[np.arange(len(i)), column] = np.where(opening, mark, ord(","))
        text[place, width - digits.shape[1] :] = digits
        keep[place] = np.arange(width) >= (width - length)[:, None]
    size = np.concatenate([[0], np.cumsum(keep.sum(1))])
    data, borders = text[keep].tobytes(), size[np.concatenate([[0], np.cumsum(counts[0] + counts[1])])].tolist()
    return [data[a + 1 : b] for a, b in zip(borders, borders[1:], strict=False)]


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def align_documents(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The aligned tokens of every document by a byte-level tokenizer (a) and a sentence-piece model (b).

    Returns doc_id, n_a, n_b, n_groups, n_links, groups, and the document's distinct linked id
    pairs (a * size of b's vocabulary + b) with how often each occurs. ``groups`` is written
    as ``a1,a2|b1;a3|b2,b3``. Texts are taken with a space before them; special tokens in them
    are plain text. Null and empty texts, and those that tokens don't give back byte by byte,
    have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(byte_file, piece_file)
        sides, size_b = (pair.first, pair.second), len(pair.second.tokens)
        for batch in batches:
            lengths = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            borders = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in lengths]) // CHUNK_BYTES
            for part in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(borders)) + 1):
                if not len(part):
                    continue
                rows = batch.slice(part[0], len(part))
                a, n_a, b, n_b = pair.encode([t or "" for t in rows.column(1).to_pylist()])
                ends = [np.cumsum(s.sizes[i]) for s, i in zip(sides, (a, b), strict=True)]
                doc = [np.repeat(np.arange(len(part)), n) for n in (n_a, n_b)]
                common = np.intersect1d(*ends, assume_unique=True)
                groups = [np.searchsorted(common, e) for e in ends]
                i, j = overlaps(*(pd.DataFrame({"document": d, "start": e - s.sizes[x]}) for d, e, s, x in zip(doc, ends, sides, (a, b), strict=True)))
                space = len(pair.first.tokens) * size_b
                links, times = np.unique(doc[0][i] * space + a[i].astype(np.int64) * size_b + b[j], return_counts=True)
                offsets = pa.array(np.searchsorted(links, np.arange(len(part) + 1) * space), pa.int32())
                last = np.flatnonzero(np.diff(groups[0], append=-1))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0), pa.array(n_a), pa.array(n_b), pa.array(np.bincount(doc[0][last], minlength=len(part))), pa.array(np.bincount(doc[0][i], minlength=len(part))),
                        pa.array(_group_texts(sides, [a, b], groups, [n_a, n_b]), pa.binary()).cast(pa.string()),
                        pa.ListArray.from_arrays(offsets, pa.array(links % space)), pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
                    ],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def _flat(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair and links, how many links of all documents hold the id pair."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, at = np.unique(_flat(batch.column(0)), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(np.bincount(at, _flat(batch.column(1)), len(pairs)).astype(np.int64))], ["pair", "links"])

    return aligned.select("pairs", "times").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def score_links(spark: SparkSession, aligned: DataFrame, size_b: int) -> DataFrame:
    """``aligned`` without its pairs, but with n_best and count_sum.

    count_sum adds up the corpus-wide counts of a document's links; n_best counts the links
    whose count is the highest that their b id has, ties included. The table of counts can't
    outgrow the product of both vocabularies and reaches the tasks in blocks of bounded size.
    """
    stored = new_run_dir(spark, "alignment")
    aligned.write.option("compression", "zstd").parquet(f"{stored}/aligned")
    aligned = spark.read.parquet(f"{stored}/aligned")
    best = F.col("links") == F.max("links").over(W.partitionBy(F.col("pair") % size_b))
    pair_counts(aligned).withColumn("best", best).write.parquet(f"{stored}/counts")
    counts = spark.read.parquet(f"{stored}/counts")
    blocks = -(-counts.count() // BLOCK_PAIRS) or 1
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    scored = aligned.select(*kept, "pairs", "times", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for number in range(blocks):
        table = counts.where(F.col("pair") % blocks == number).toArrow().sort_by("pair")
        shared = spark.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "links", "best")])

        def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            keys, links, best = shared.value
            for batch in batches:
                pairs, times = _flat(batch.column("pairs")), _flat(batch.column("times")).astype(np.int64)
                at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
                times = times * (keys[at] == pairs) if len(keys) else times * 0
                ends = np.concatenate([[0], np.cumsum(np.diff(batch.column("pairs").offsets.to_numpy()))])
                columns = list(batch.columns[:-2])
                for old, worth in zip(batch.columns[-2:], (best[at], links[at]) if len(keys) else (times, times), strict=True):
                    total = np.concatenate([[0], np.cumsum(times * worth)])
                    columns.append(pa.array(old.to_numpy() + total[ends[1:]] - total[ends[:-1]]))
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

        scored = scored.mapInArrow(add, scored.schema)
    return scored.drop("pairs", "times")
