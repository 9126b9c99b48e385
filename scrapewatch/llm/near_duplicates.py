"""Near-duplicate documents by a Jaccard join on word shingles with count-vector R-trees.

A document's shingles are hashed into groups; the counts of the groups are a point. The
summed minima of two points bound the shingles that their documents can share, and the
minima with a tree node's largest counts bound them for all points below it. Documents
meet where they share a rare shingle, and only pairs that pass the bound are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapewatch.llm import setjoin
from scrapewatch.llm.memory import returns_memory
from scrapewatch.llm.shingles import row_shingles
from scrapewatch.operators.links import components
from scrapewatch.session import new_run_dir

#: Groups that shingles are counted in, one byte each; a full byte may stand for more.
GROUPS, FULL = 256, 255
#: Sets of more shingles fill those groups too evenly to be told apart, so they have finer ones besides.
LONG_SET, FINE_GROUPS = 1024, 4096
LEAF_POINTS = 256
#: Rows of cells that are searched in one call.
SEARCH_ROWS = 20_000


class CountTree:
    """An R-tree over count vectors that finds what may share enough with a query."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF_POINTS):
        self.points, self.sizes = points, points.sum(1, dtype=np.int64)
        full = points.max(1, initial=0) == FULL
        self._always = np.flatnonzero(full)
        self._root = self._build(np.flatnonzero(~full), leaf) if not full.all() else None

    def _build(self, rows: np.ndarray, leaf: int):
        top, sizes = self.points[rows].max(0), self.sizes[rows]
        if len(rows) <= leaf:
            return top, sizes.min(), rows, None
        spread = np.ptp(self.points[rows], 0)
        widest = np.argmax(spread)
        rows = rows[np.argsort(self.points[rows, widest] if spread[widest] > np.ptp(sizes) else sizes, kind="stable")]
        half = len(rows) // 2
        return top, sizes.min(), None, (self._build(rows[:half], leaf), self._build(rows[half:], leaf))

    def search(self, query: np.ndarray, similarity: float) -> np.ndarray:
        """Rows whose shared shingles with ``query`` may reach the Jaccard similarity."""
        if query.max() == FULL:
            return np.arange(len(self.points))
        size, share, out, todo = query.sum(dtype=np.int64), similarity / (1 + similarity), [self._always], [self._root] if self._root else []
        while todo:
            top, least, rows, children = todo.pop()
            if np.minimum(top, query).sum(dtype=np.int64) < share * (size + least) - 1e-9:
                continue
            if children:
                todo.extend(children)
            else:
                bound = np.minimum(self.points[rows], query).sum(1, dtype=np.int64)
                out.append(rows[bound >= share * (size + self.sizes[rows]) - 1e-9])
        return np.concatenate(out)


def _counts(keys: np.ndarray, groups: int) -> np.ndarray:
    """How many keys fall into each group, as bytes."""
    return np.minimum(np.bincount((keys % np.uint64(groups)).astype(np.int64), minlength=groups), FULL).astype(np.uint8)


def _document_sets(documents: DataFrame, levels, similarity: float) -> DataFrame:
    """Per row: doc_id, size and fingerprint of its set, its prefix and its count vectors."""

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, counts in row_shingles(batch.column(1)):
                keys, sizes = setjoin.sorted_sets(hashes, counts, levels.value)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                ends = np.cumsum(sizes)
                fine = [_counts(keys[e - s : e], FINE_GROUPS).tobytes() if s > LONG_SET else None for e, s in zip(ends, sizes, strict=True)]
                points = np.bincount(owner * GROUPS + (keys % np.uint64(GROUPS)).astype(np.int64), minlength=len(sizes) * GROUPS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        pa.array(setjoin.digests(keys, sizes)),
                        setjoin.heads(keys, sizes, setjoin.prefix_sizes(sizes, similarity)),
                        pa.array([p.tobytes() for p in np.minimum(points, FULL).astype(np.uint8).reshape(-1, GROUPS)], pa.binary()),
                        pa.array(fine, pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "digest", "prefix", "counts", "fine"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, digest long, prefix array<long>, counts binary, fine binary")


def _whole_sets(documents: DataFrame, levels, wanted) -> DataFrame:
    """id and keys of the documents that the filter ``wanted`` has."""

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(setjoin.maybe_in(wanted.value, setjoin.long_ids(batch.column(0)))))
            for first, hashes, counts in row_shingles(batch.column(1)):
                keys, sizes = setjoin.sorted_sets(hashes, counts, levels.value)
                ends = np.cumsum(sizes)
                sets = [keys[e - s : e].tobytes() for e, s in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())], ["id", "keys"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "id long, keys binary").dropDuplicates(["id"])


def _within_bound(pairs: DataFrame, points: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose summed minima allow the similarity, and those without a vector for both."""

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.ones(batch.num_rows, bool)
            both = np.flatnonzero(batch.column(2).is_valid().to_numpy(False) & batch.column(3).is_valid().to_numpy(False))
            for rows in np.array_split(both, len(both) // 1000 + 1) if len(both) else ():
                x, y = (np.frombuffer(b"".join(batch.column(k).take(pa.array(rows)).to_pylist()), np.uint8).reshape(len(rows), -1) for k in (2, 3))
                need = similarity / (1 + similarity) * (x.sum(1) + y.sum(1).astype(float))
                full = (x.max(1) == FULL) | (y.max(1) == FULL)
                kept[rows] = (np.minimum(x, y).sum(1) >= need - 1e-9) | full
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    left, right = points.toDF("a", "x"), points.toDF("b", "y")
    return pairs.join(left, "a", "left").join(right, "b", "left").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _search_cells(similarity: float, every: bool):
    """Candidate pairs between different components within each cell, apart from those with its leader.

    Without ``every``, a document is only paired with the first candidate, and ``more`` tells
    whether there are others.
    """

    def run(cells: pd.DataFrame) -> pd.DataFrame:
        pairs = []
        for _, cell in cells.groupby("token", sort=False):
            cell = cell.sort_values("id")
            ids, component = cell["id"].to_numpy(), cell["component"].to_numpy()
            points = np.stack([np.frombuffer(c, np.uint8) for c in cell["counts"]])
            tree = CountTree(points)
            for i in np.flatnonzero(cell["apart"].to_numpy()):
                found = tree.search(points[i], similarity)
                found = ids[found[(component[found] != component[i]) & (found > 0)]]
                if len(found):
                    shown = found if every else found.min(keepdims=True)
                    pairs.append(np.stack([np.minimum(shown, ids[i]), np.maximum(shown, ids[i]), np.full(len(shown), ids[i]), np.full(len(shown), len(found) > len(shown))], 1))
        pairs = np.unique(np.concatenate(pairs), axis=0) if pairs else np.empty((0, 4), np.int64)
        return pd.DataFrame(pairs, columns=["a", "b", "id", "more"]).astype({"more": bool})

    return run


def link_documents(spark: SparkSession, documents: DataFrame, similarity: float = setjoin.SIMILARITY) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents whose sets of five-word shingles reach the Jaccard similarity are linked;
    component_id is the smallest doc_id that links reach. Null texts and texts without
    words have no shingles and no links. ``doc_id`` is expected to be unique; repeated
    rows are returned as often as they occur.
    """
    levels, shingles = setjoin.frequency_levels(spark, documents.select("text"), row_shingles)
    stored = f"{new_run_dir(spark, 'near-duplicates')}"
    _document_sets(documents, levels, similarity).write.parquet(f"{stored}/sets")
    sets = spark.read.parquet(f"{stored}/sets")

    # Equal sets are one class, named by its smallest document.
    classes = sets.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("id"))
    copies = sets.select("doc_id", "digest", "n_shingles").join(classes, ["digest", "n_shingles"]).where("id < doc_id").select("doc_id")
    shown = setjoin.without(spark, sets.where("n_shingles > 0").select("doc_id", "prefix"), copies, ["doc_id"])
    setjoin.shared_tokens(shown.withColumnRenamed("doc_id", "id"), shingles // setjoin.GROUP_SHINGLES + 1).write.parquet(f"{stored}/shown")
    shown = spark.read.parquet(f"{stored}/shown")

    # A cell holds the classes that show one shingle; its leader is compared with all others.
    shown.join(setjoin.cells(shown, F.col("id"), ["id"]), "token").write.parquet(f"{stored}/cells")
    cells = spark.read.parquet(f"{stored}/cells")
    stars = cells.where("id > leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    points = sets.select(F.col("doc_id").alias("id"), "counts").dropDuplicates(["id"])
    fine = sets.where(F.col("fine").isNotNull()).select(F.col("doc_id").alias("id"), "fine").dropDuplicates(["id"])

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The similar ones of ``pairs``, by their whole sets."""
        pairs = _within_bound(pairs, fine, similarity)
        pairs.write.parquet(f"{stored}/{name}-pairs")
        pairs = spark.read.parquet(f"{stored}/{name}-pairs")
        wanted = setjoin.id_filter(spark, pairs.select("a").union(pairs.select("b")))
        return setjoin.similar_pairs(pairs, _whole_sets(documents, levels, wanted), similarity).checkpoint()

    links = verified(_within_bound(stars, points, similarity), "leaders")
    tested, open_ids = stars, None

    # What is still apart from its leader is searched for in the cell's tree. Its first candidate
    # mostly links it with a whole group, so few documents are left to be paired with all of theirs.
    for every in (False, True):
        known = components(links).checkpoint()
        named = cells.join(known.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        lead = known.select(F.col("node").alias("leader"), F.col("component").alias("led"))
        named = named.join(lead, "leader", "left").withColumn("apart", F.col("component") != F.coalesce("led", "leader"))
        if open_ids is not None:
            named = named.join(open_ids.withColumn("open", F.lit(True)), "id", "left").withColumn("apart", F.col("apart") & F.col("open").isNotNull())
        open_cells = named.where("apart").select("token").distinct()
        named = named.join(open_cells, "token").join(points, "id").select("token", "id", "component", "apart", "counts").checkpoint()
        parts = -(-named.count() // SEARCH_ROWS) or 1
        part = F.pmod(F.xxhash64("token"), F.lit(parts)).alias("part")
        found = named.select("*", part).groupBy("part").applyInPandas(_search_cells(similarity, every), "a long, b long, id long, more boolean").checkpoint()
        pairs = found.select("a", "b").distinct()
        links = links.union(verified(pairs.join(tested, ["a", "b"], "left_anti"), f"others-{every}"))
        tested, open_ids = tested.union(pairs), found.where("more").select("id").distinct()

    final = components(links)
    linked = classes.join(final.withColumnRenamed("node", "id"), "id", "left").select("digest", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "digest").join(linked, ["digest", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, similarity: float = setjoin.SIMILARITY) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, with its columns unchanged."""
    stored = new_run_dir(spark, "duplicates")
    link_documents(spark, documents, similarity).where("component_id < doc_id").select("doc_id").write.parquet(stored)
    return setjoin.without(spark, documents, spark.read.parquet(stored), ["doc_id"])
