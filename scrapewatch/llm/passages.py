"""Removal of passages that repeat across documents, with a count-min sketch before exact grouping.

A window is a run of words. A first pass counts windows in one sketch per partition; the
merged sketch may overestimate a window's count but never underestimates it. A second pass
exactly groups only the windows that it estimates repeated, so none is lost.

A window is counted by its anchor, the smallest hash of the short word runs inside it.
Equal windows have equal anchors and neighbours mostly share theirs, so the sketch holds a
fifth of the entries and stays precise for longer. Once a corpus has outgrown the sketch,
more windows pass to the second pass; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapewatch.llm import setjoin
from scrapewatch.llm.memory import returns_memory
from scrapewatch.llm.shingles import hash_spans, mix, text_chunks, word_spans
from scrapewatch.llm.sketch import merged_sketch
from scrapewatch.session import new_run_dir

WINDOW_WORDS = 13
ANCHOR_WORDS = 6
#: Windows grouped by one task at a time, on average.
SHARD_WINDOWS = 1 << 19
#: Bytes of text taken at a time, for counting windows and for passing them on.
COUNT_BYTES, CHUNK_BYTES = 1 << 20, 1 << 21
#: Documents whose words are put together at a time.
JOIN_ROWS = 512

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, as a polynomial taken from running sums."""
    n = max(len(words) - size + 1, 0)
    power = np.full(len(words), _BASE)
    inverse = np.full(n, _INVERSE)
    power[:1], inverse[:1] = 1, 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * np.cumprod(power))])
    return mix((sums[size:] - sums[:n])[:n] * np.cumprod(inverse)) if n else np.empty(0, np.uint64)


@dataclass
class Windows:
    """The windows of some texts: each one's text and place there, its anchor and its hash."""

    row: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    value: np.ndarray


def text_windows(data: np.ndarray, offsets: np.ndarray, size: int = WINDOW_WORDS) -> Windows:
    """All windows of the texts that ``offsets`` cut out of ``data``; none spans two of them."""
    starts, ends = word_spans(data, offsets)
    words, counts = hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, offsets))
    row = np.repeat(np.arange(len(counts)), counts)
    begin = np.repeat(np.cumsum(counts) - counts, counts)
    place = np.arange(len(words)) - begin
    at = np.flatnonzero(place + size <= counts[row])
    anchor_words = min(ANCHOR_WORDS, size)
    runs = _run_hashes(words, anchor_words)
    anchor = runs[: max(len(words) - size + 1, 0)].copy()
    for k in range(1, size - anchor_words + 1):
        np.minimum(anchor, runs[k : k + len(anchor)], out=anchor)
    return Windows(row[at], place[at], anchor[at], _run_hashes(words, size)[at])


def _anchors(size: int):
    """The anchors of all windows in a batch of texts; neighbours that share one count it once."""

    def run(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in text_chunks(batch.column(0), COUNT_BYTES, lower=False):
            found = text_windows(data, offsets, size)
            new = np.ones(len(found.anchor), bool)
            new[1:] = (found.anchor[1:] != found.anchor[:-1]) | (found.row[1:] != found.row[:-1])
            yield found.anchor[new]

    return run


def _first_of_each(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The smallest owner that has the same value, for each value."""
    order = np.lexsort([owners, values])
    new = np.diff(values[order], prepend=values[order[:1]] + np.uint64(1)) != 0
    out = np.empty(len(values), owners.dtype)
    out[order] = owners[order][np.flatnonzero(new)[np.cumsum(new) - 1]] if len(values) else owners
    return out


_CHUNKS = "chunk long, shard int, hashes binary, docs binary, places binary"


def _candidates(sketch: Broadcast, size: int, shards: int):
    """Per part of a batch: its estimated repeats by shard, and in shard -1 its documents and known repeats.

    A window that several documents of the part share is a repeat in all but the first of
    them, so only that one's is passed on, however many there are.
    """

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES, lower=False):
                found = text_windows(data, offsets, size)
                at = np.flatnonzero(sketch.value.repeated(found.anchor))
                values, docs = found.value[at], ids[first + found.row[at]]
                places = np.stack([found.row[at], found.start[at]], 1).astype(np.uint32)
                leads = docs == _first_of_each(values, docs)
                rows = [(chunk, -1, b"", ids[first : first + len(offsets) - 1].tobytes(), places[~leads].tobytes())]
                values, docs, places = values[leads], docs[leads], places[leads]
                shard = (values % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                numbers, begins = np.unique(shard[order], return_index=True)
                for number, part in zip(numbers.tolist(), np.split(order, begins[1:]), strict=False):
                    rows.append((chunk, number, values[part].tobytes(), docs[part].tobytes(), places[part].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), *[pa.binary()] * 3), strict=True)], ["chunk", "shard", "hashes", "docs", "places"])
                chunk += 1

    return run


def _later_repeats(shard: pd.DataFrame) -> pd.DataFrame:
    """Places of the windows that also start in a document with a smaller id, for each part of the texts."""
    values, docs = (np.frombuffer(b"".join(shard[c]), t) for c, t in (("hashes", np.uint64), ("docs", np.int64)))
    later = docs > _first_of_each(values, docs)
    ends = np.cumsum(shard["docs"].str.len().to_numpy() // 8)
    places = [np.frombuffer(p, np.uint64)[later[e - len(p) // 8 : e]].tobytes() for p, e in zip(shard["places"], ends, strict=True)]
    return pd.DataFrame({"chunk": shard["chunk"], "places": places})


def _by_document(known: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """doc_id and starts of the repeated windows of one part of the texts."""
    if known.empty:
        return pd.DataFrame({"doc_id": pd.Series(dtype="int64"), "starts": []})
    ids = np.frombuffer(known["docs"].iloc[0], np.int64)
    row, start = np.frombuffer(b"".join([*known["places"], *found["places"]]), np.uint32).reshape(-1, 2).T
    order = np.argsort(row, kind="stable")
    rows, begins = np.unique(row[order], return_index=True)
    return pd.DataFrame({"doc_id": ids[rows], "starts": [s.tobytes() for s in np.split(start[order], begins[1:])][: len(rows)]})


def repeated_windows(spark: SparkSession, documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """doc_id and starts, the word numbers (uint32) at which windows begin that a smaller doc_id has too.

    A document may have several rows, when it is stored more than once.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    sketch = merged_sketch(spark, texts.select("text"), _anchors(size))
    stored = new_run_dir(spark, "passages")
    words = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = min(words // 6 // SHARD_WINDOWS + 1, 1 << 30)
    texts.mapInArrow(_candidates(sketch, size, shards), _CHUNKS).write.parquet(f"{stored}/candidates")
    candidates = spark.read.parquet(f"{stored}/candidates")
    later = candidates.where("shard >= 0").groupBy("shard").applyInPandas(_later_repeats, "chunk long, places binary").where("length(places) > 0")
    known = candidates.where("shard < 0").select("chunk", "docs", "places")
    return known.groupBy("chunk").cogroup(later.groupBy("chunk")).applyInPandas(_by_document, "doc_id long, starts binary")


def _keep_words(size: int, untouched: Broadcast | None = None):
    """Puts the kept words in the place of the text and counts all and the removed ones.

    With a filter of ids, only rows that it doesn't have are taken, and all their words stay.
    """

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if untouched:
                batch = batch.filter(pa.array(~setjoin.maybe_in(untouched.value, setjoin.long_ids(batch.column(0)))))
            for at in range(0, batch.num_rows, JOIN_ROWS):
                rows = batch.slice(at, JOIN_ROWS)
                texts, totals, removed = [], [], []
                for text, starts in zip(rows.column(1), [None] * rows.num_rows if untouched else rows.column(2).to_pylist(), strict=True):
                    words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                    totals.append(len(words))
                    if starts:
                        change = np.zeros(len(words) + size + 1, np.int64)
                        places = np.unique(np.concatenate([np.frombuffer(part, np.uint32) for part in starts]))
                        places = places[places < len(words)]
                        change[places] += 1
                        change[places + size] -= 1
                        words = [*compress(words, (np.cumsum(change) == 0).tolist())]
                    removed.append(totals[-1] - len(words))
                    texts.append(b" ".join(words) if text.is_valid else None)
                columns = [rows.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    return run


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, text, n_words and n_removed of every document, without its repeated passages.

    A word goes when it lies in a run of ``size`` words that also stands in a document with a
    smaller doc_id. The text then holds the kept words joined by one space; a null text stays
    null. Rows without a doc_id lose nothing and remove nothing. Rows that share a doc_id are
    taken for one document that is stored several times; an empty table gives no rows.
    """
    stored = new_run_dir(spark, "repeated-passages")
    repeated_windows(spark, documents, size).groupBy("doc_id").agg(F.collect_list("starts").alias("starts")).write.parquet(stored)
    found = spark.read.parquet(stored)
    documents = documents.select(F.col("doc_id").cast("long"), "text")

    # Only documents that may lose words are shuffled with their texts.
    touched = setjoin.id_filter(spark, found.select("doc_id"))
    joined = setjoin.among(documents, "doc_id", touched, True).join(found, "doc_id", "left")
    schema = "doc_id long, text string, n_words long, n_removed long"
    return joined.mapInArrow(_keep_words(size), schema).union(documents.mapInArrow(_keep_words(size, touched), schema))
