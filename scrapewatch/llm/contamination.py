"""Benchmark items inside documents, found by size-partitioned MinHash containment search.

Items fall into partitions by their number of shingles. An item's sketch holds its
smallest shingle hashes, as many as its partition needs for a document that contains
enough of any item in it to hold one of them: no such document is lost. Candidates are
then verified by exact shingle containment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapewatch.llm.memory import returns_memory
from scrapewatch.llm.setjoin import without
from scrapewatch.llm.shingles import row_shingles
from scrapewatch.session import new_run_dir

#: Share of an item's shingles that a document must hold.
CONTAINMENT = 0.75
#: Shingles of benchmark items sent to the executors at a time.
BLOCK_SHINGLES = 1 << 20
_TABLE_BITS = 22

SCHEMA = "doc_id long, item_id long, containment double, shared_shingles int, item_shingles int"


class ItemIndex:
    """Sketches and whole shingle sets of some benchmark items."""

    def __init__(self, items: list[tuple[int, np.ndarray]], containment: float = CONTAINMENT):
        self.ids = [i for i, _ in items]
        self.sets = [s for _, s in items]
        self.containment = containment
        sketches = []
        for shingles in self.sets:  # sorted, so the first are the smallest hashes
            largest = (1 << len(shingles).bit_length()) - 1
            sketches.append(shingles[: largest - int(np.ceil(containment * largest)) + 1])
        owner = np.repeat(np.arange(len(items)), [len(s) for s in sketches])
        hashes = np.concatenate(sketches) if items else np.empty(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], owner[order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[(self.hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item number, shared shingles) of each text that holds enough of an item."""
        for first, hashes, counts in row_shingles(texts):
            begin = np.concatenate([[0], np.cumsum(counts)])
            at = np.flatnonzero(self.table[(hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
            low, high = np.searchsorted(self.hashes, hashes[at], "left"), np.searchsorted(self.hashes, hashes[at], "right")
            times = high - low
            if not times.sum():
                continue
            row = np.repeat(np.searchsorted(begin, at, "right") - 1, times)
            hit = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
            pairs = np.unique(row * len(self.ids) + self.owner[hit])
            last, text = -1, None
            for row, item in zip(pairs // len(self.ids), pairs % len(self.ids), strict=True):
                if row != last:
                    last, text = row, np.unique(hashes[begin[row] : begin[row + 1]])
                shingles = self.sets[item]
                place = np.minimum(np.searchsorted(text, shingles), len(text) - 1)
                shared = int((text[place] == shingles).sum())
                if shared >= self.containment * len(shingles):
                    yield first + int(row), int(item), shared


@returns_memory
def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, counts in row_shingles(batch.column(1)):
            ends = np.cumsum(counts)
            sets = [np.unique(hashes[e - c : e]).tobytes() for e, c in zip(ends, counts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())], ["item_id", "shingles"])


def contained_items(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Returns doc_id, item_id, containment, shared_shingles and item_shingles. An item of
    fewer than five words is found only in a text that consists of just these words;
    null and empty texts match nothing, repeated documents are reported each time,
    repeated items once. Items reach the executors in blocks of bounded size.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    items = items.mapInArrow(_item_shingles, "item_id long, shingles binary").where(F.length("shingles") > 0)
    total = items.agg(F.sum(F.length("shingles"))).first()[0] or 0
    blocks = -(-total // (8 * BLOCK_SHINGLES)) or 1
    found = None
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(blocks)) == number).collect()
        index = ItemIndex([(r.item_id, np.frombuffer(r.shingles, np.uint64)) for r in sorted(rows)], containment)
        shared = spark.sparkContext.broadcast(index)

        @returns_memory
        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                hits = list(items.search(batch.column(1)))
                sizes = [len(items.sets[i]) for _, i, _ in hits]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([r for r, _, _ in hits], pa.int64())),
                        pa.array([items.ids[i] for _, i, _ in hits], pa.int64()),
                        pa.array([n / s for (_, _, n), s in zip(hits, sizes, strict=True)], pa.float64()),
                        pa.array([n for _, _, n in hits], pa.int32()),
                        pa.array(sizes, pa.int32()),
                    ],
                    ["doc_id", "item_id", "containment", "shared_shingles", "item_shingles"],
                )

        part = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
        found = part if found is None else found.union(part)
    return found


def remove_contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that contain no benchmark item, with their columns unchanged."""
    stored = new_run_dir(spark, "leaks")
    contained_items(spark, documents, benchmark, containment).select("doc_id").distinct().write.parquet(stored)
    return without(spark, documents, spark.read.parquet(stored), ["doc_id"])
