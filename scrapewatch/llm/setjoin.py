"""Parts shared by the joins on sets of hashed shingles.

A set is a sorted array of keys. A key's upper bits tell how common its shingle is, so
sorted order is rarest first; two sets that are similar enough share a key among the
first few of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapewatch.llm.memory import returns_memory
from scrapewatch.llm.shingles import mix

SIMILARITY = 0.75
#: Counters of the table of shingle frequencies; its size never follows the data.
_CELLS, _BLOCK = 1 << 20, 1 << 14
#: Bits of the filter of ids; a prime, so that regular ids spread.
_FILTER = 33_554_393

#: Yields (first row, hashes, hashes per set) of an Arrow column of texts.
Shingler = Callable[[pa.Array], Iterator[tuple]]


def frequency_levels(spark: SparkSession, texts: DataFrame, shingler: Shingler) -> tuple[Broadcast, int]:
    """How common shingles are over all ``texts``, as the bit length of a count for each of 2**20 hash cells, and their number."""

    @returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(_CELLS, np.int64)
        for batch in batches:
            for part in shingler(batch.column(0)):
                cells += np.bincount((part[1] >> np.uint64(44)).astype(np.int64), minlength=_CELLS)
        blocks = [row.tobytes() for row in cells.reshape(-1, _BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())], ["block", "counts"])

    schema = "block int, counts binary"
    levels, total = np.zeros(_CELLS, np.uint8), 0
    # Few tasks with one table each, as every table has to be added up.
    tasks = texts.coalesce(2 * spark.sparkContext.defaultParallelism)
    for row in tasks.mapInArrow(count, schema).repartition(16, "block").mapInArrow(add, schema).collect():
        counts = np.frombuffer(row.counts, np.int64)
        levels[row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frexp(counts.astype(float))[1]
        total += int(counts.sum())
    return spark.sparkContext.broadcast(levels), total


def sorted_sets(hashes: np.ndarray, counts: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of each set, rarest first, and the sizes of the sets."""
    keys = levels[(hashes >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(57) | hashes >> np.uint64(7)
    ends = np.cumsum(counts)
    for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        if b - a > 1:
            keys[a:b].sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    new[(ends - counts)[counts > 0]] = True
    before = np.concatenate([[0], np.cumsum(new)])
    return keys[new], before[ends] - before[ends - counts]


def digests(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each set; 0 for an empty one."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(keys), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mix(total[ends] - total[ends - sizes]).view(np.int64) * (sizes > 0)


def prefix_sizes(sizes: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """How many of its first keys a set must show to meet every similar set."""
    return np.where(sizes > 0, sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1, 0)


def heads(keys: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """The first keys of each set as an Arrow list column."""
    starts = np.cumsum(sizes) - sizes
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[at].view(np.int64)))


#: Shingles of the whole corpus for each group of an exchange; a set shows about a quarter of its own.
GROUP_SHINGLES = 2_000_000


def packed(rows: np.ndarray, hashes: np.ndarray, groups: int) -> pa.RecordBatch:
    """group and members: structured rows by hash, those of a group in one value, byte by byte, as that compresses well."""
    spread = hashes % np.uint64(groups)
    order = np.argsort(spread, kind="stable")
    found, starts = np.unique(spread[order], return_index=True)
    parts = np.split(rows[order], starts[1:]) if len(found) else []
    members = [part.view(np.uint8).reshape(len(part), -1).T.tobytes() for part in parts]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(members, pa.binary())], ["group", "members"])


def unpacked(members: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    """The structured rows of all values that ``packed`` made for a group."""
    parts = [np.frombuffer(part.as_buffer(), np.uint8).reshape(kind.itemsize, -1).T for part in members]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


#: A key that a set shows, and sets looked at in one go.
_SHOWN, _SET_ROWS = np.dtype([("token", "<i8"), ("id", "<i8")]), 2048


def shared_tokens(shown: DataFrame, groups: int) -> DataFrame:
    """id and token for each key in the ``prefix`` of a row that another row shows too.

    Keys meet in groups, whose number should follow the corpus; most are rare and go no further.
    """

    @returns_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _SET_ROWS):
                ids, prefixes = batch.slice(first, _SET_ROWS).columns
                tokens = prefixes.flatten().to_numpy(zero_copy_only=False)
                rows = np.empty(len(tokens), _SHOWN)
                rows["token"], rows["id"] = tokens, np.repeat(long_ids(ids), np.diff(prefixes.offsets.to_numpy()))
                yield packed(rows, mix(tokens.view(np.uint64)), groups)

    def shared(group: pa.Table) -> pa.Table:
        rows = unpacked(group["members"], _SHOWN)
        rows = rows[np.argsort(rows["token"])]
        border = np.ones(len(rows) + 1, bool)
        border[1:-1] = rows["token"][1:] != rows["token"][:-1]
        rows = rows[~(border[1:] & border[:-1])]
        return pa.table({name: pa.array(rows[name]) for name in ("id", "token")})

    members = shown.where("id is not null").select("id", "prefix").mapInArrow(pack, "group int, members binary")
    return members.groupBy("group").applyInArrow(shared, "id long, token long")


def cells(shown: DataFrame, member: Column, name: list[str], order: str = "token") -> DataFrame:
    """token and leader, the smallest member, of every token that several members show.

    Passages give many tokens with the same members, told by the columns ``name``; only the first
    of those by ``order`` is kept, which is also the first that any two of its members share.
    """
    prints = [F.bit_xor(F.xxhash64(F.lit(k), *name)).alias(f"print{k}") for k in (0, 1)]
    found = shown.groupBy("token").agg(F.min(member).alias("leader"), F.count("*").alias("members"), *prints).where("members > 1")
    return found.groupBy("members", "print0", "print1").agg(F.min(F.struct(F.col(order).alias("order"), "token", "leader")).alias("cell")).select("cell.token", "cell.leader")


def id_filter(spark: SparkSession, ids: DataFrame) -> Broadcast:
    """A bitmap of fixed size that has every value of the only column, and a few others."""
    place = F.pmod(F.col(ids.columns[0]), F.lit(_FILTER))
    blocks = ids.select((place / 32768).cast("int").alias("block"), (place % 32768).alias("bit")).groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bitmap = np.zeros((_FILTER // 32768 + 1, 4096), np.uint8)
    for row in blocks.collect():
        bitmap[row.block] = np.frombuffer(row.bits, np.uint8)
    return spark.sparkContext.broadcast(bitmap.ravel())


def long_ids(column: pa.Array) -> np.ndarray:
    """An Arrow column of ids as integers, null as 0."""
    return column.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)


def maybe_in(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """False only for ids that were not given to the filter."""
    place = np.mod(ids, _FILTER)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def among(df: DataFrame, column: str, ids: Broadcast, wanted: bool) -> DataFrame:
    """The rows whose id the filter has, or all others."""
    at = df.columns.index(column)

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(maybe_in(ids.value, long_ids(batch.column(at))) == wanted))

    return df.mapInArrow(run, df.schema)


def without(spark: SparkSession, df: DataFrame, gone: DataFrame, keys: list[str], column: str | None = None) -> DataFrame:
    """The rows of ``df`` whose ``keys`` are not in ``gone``.

    A filter over ``column``, which both have, lets most rows pass; only the others are
    shuffled with their wide columns.
    """
    column = column or keys[0]
    ids = id_filter(spark, gone.select(column))
    checked = among(df, column, ids, True).join(gone.select(keys), keys, "left_anti").select(df.columns)
    return among(df, column, ids, False).union(checked)


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those (a, b) of ``pairs`` whose sets, by ``id`` and ``keys``, reach the Jaccard similarity."""

    @returns_memory
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                good.append(shared >= similarity * (len(both) - shared) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left, right = sets.select(F.col("id").alias("a"), F.col("keys").alias("x")), sets.select(F.col("id").alias("b"), F.col("keys").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(verify, pairs.select("a", "b").schema)
