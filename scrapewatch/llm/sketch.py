"""A count-min sketch that tells which hashes may occur more than once in a corpus.

Each task fills a sketch of its own; merged, they may overestimate how often a hash occurs
but never underestimate it. Once a corpus has outgrown the sketch, more hashes pass it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from scrapewatch.llm.memory import returns_memory
from scrapewatch.llm.shingles import mix

#: Rows of the sketch and the bits of a cell's number; its size never follows the data.
DEPTH, CELL_BITS = 2, 27
_BLOCK = 1 << 16


class Sketch:
    """Counts up to two in ``depth`` rows of cells, as bits for seen and for seen again."""

    def __init__(self, depth: int = DEPTH, bits: int = CELL_BITS):
        self.bits = bits
        self.seen, self.again = np.zeros((2, depth, 1 << bits - 3), np.uint8)

    def _cells(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        for row in range(len(self.again)):
            yield (mix(hashes + np.uint64(row)) >> np.uint64(64 - self.bits)).astype(np.int64)

    @staticmethod
    def _set(bits: np.ndarray, cells: np.ndarray) -> None:
        byte = cells >> 3
        first = np.flatnonzero(np.diff(byte, prepend=-1))
        if len(first):
            bits[byte[first]] |= np.bitwise_or.reduceat(np.uint8(1) << (cells & 7).astype(np.uint8), first)

    @staticmethod
    def _get(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1 == 1

    def add(self, hashes: np.ndarray) -> None:
        for seen, again, cells in zip(self.seen, self.again, self._cells(hashes), strict=True):
            cells, times = np.unique(cells, return_counts=True)
            self._set(again, cells[(times > 1) | self._get(seen, cells)])
            self._set(seen, cells)

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """False only for hashes that were added less than twice."""
        out = np.ones(len(hashes), bool)
        for again, cells in zip(self.again, self._cells(hashes), strict=True):
            out &= self._get(again, cells)
        return out


def merged_sketch(spark: SparkSession, rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], depth: int = DEPTH, bits: int = CELL_BITS) -> Broadcast:
    """One sketch of the ``hashes`` that all batches of ``rows`` give, merged from one per task."""
    block = min(_BLOCK, 1 << bits - 3)

    @returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketch(depth, bits)
        for batch in batches:
            for part in hashes(batch):
                sketch.add(part)
        seen, again = sketch.seen.reshape(-1, block), sketch.again.reshape(-1, block)
        for k in np.flatnonzero(seen.any(1)).tolist():
            yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int32()), "seen": [seen[k].tobytes()], "again": [again[k].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for k, *new in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                seen, again = (np.frombuffer(b.as_buffer(), np.uint8) for b in new)
                old = blocks.get(k, [np.uint8(0), np.uint8(0)])
                blocks[k] = [old[0] | seen, old[1] | again | old[0] & seen]
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array([b.tobytes() for _, b in blocks.values()], pa.binary())], ["block", "again"])

    # Few tasks with one sketch each, as every sketch has to be merged.
    tasks = rows.coalesce(2 * spark.sparkContext.defaultParallelism)
    merged = tasks.mapInArrow(count, "block int, seen binary, again binary").repartition(16, "block").mapInArrow(merge, "block int, again binary")
    sketch = Sketch(depth, bits)
    again = sketch.again.reshape(-1, block)
    for number, part in merged.collect():
        again[number] = np.frombuffer(part, np.uint8)
    sketch.again, sketch.seen = sketch.again.copy(), sketch.seen[:, :0]
    return spark.sparkContext.broadcast(sketch)
