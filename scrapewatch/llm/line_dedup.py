"""Removal of repeated and nearly repeated lines with an exact set-similarity join.

A line is the set of its five-word shingles, ordered from rare to common over the whole
corpus; a shorter line is one shingle, so only exact repeats match it. Lines that are
similar enough share one of their first shingles; length and position filters drop most
other pairs before the similarity is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from scrapewatch.llm import setjoin
from scrapewatch.llm.memory import returns_memory
from scrapewatch.llm.shingles import hash_spans, mix, shingle_hashes, text_chunks, word_spans
from scrapewatch.session import new_run_dir


LINES_REMOVED = "lines_removed"


def line_shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, hashes, hashes per line, lines per row); only lines without words have none."""
    for row, data, offsets in text_chunks(texts):
        breaks = np.flatnonzero(data == 10) + 1
        lines = np.diff(np.searchsorted(breaks - 1, offsets)) + 1
        borders = np.sort(np.concatenate([offsets, breaks]), kind="stable")
        starts, ends = word_spans(data, offsets)
        # A border that is both a line's and a row's makes an empty line between them.
        counts = np.diff(np.searchsorted(starts, borders))
        hashes, found = shingle_hashes(hash_spans(data, starts, ends), counts)
        yield row, hashes, found, lines


#: A line as the exchange holds it: once whole and once for each of its first shingles. Its set is
#: told by size and digest; sizes and positions stop at their largest value, which only adds candidates.
_MEMBER = np.dtype([("kind", "u1"), ("token", "<u4"), ("digest", "<u4"), ("size", "<u2"), ("position", "u1"), ("line", "<i4"), ("doc_id", "<i8")])
_SHINGLE, _WHOLE, _REPEAT = range(3)


def _changes(rows: np.ndarray, *names: str) -> np.ndarray:
    """Where a row differs from the one before it in any of the fields."""
    new = np.ones(len(rows), bool)
    new[1:] = np.any([rows[n][1:] != rows[n][:-1] for n in names], axis=0)
    return new


def _not_alone(new: np.ndarray) -> np.ndarray:
    """Rows in runs of two or more; ``new`` marks where runs begin."""
    return ~(new & np.append(new[1:], True))


def _named_apart(rows: np.ndarray, leads: np.ndarray) -> np.ndarray:
    return (rows["doc_id"] != leads["doc_id"]) | (rows["line"] != leads["line"])


def _line_members(documents: DataFrame, levels, similarity: float, groups: int) -> DataFrame:
    """The lines in groups by shingle and by digest, many to a row."""

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = setjoin.long_ids(batch.column(0))
            for first, hashes, counts, lines in line_shingles(batch.column(1)):
                keys, sizes = setjoin.sorted_sets(hashes, counts, levels.value)
                digests = setjoin.digests(keys, sizes).view(np.uint64)
                members = np.zeros(len(sizes), _MEMBER)
                members["doc_id"] = np.repeat(ids[first : first + len(lines)], lines)
                members["line"] = np.arange(len(sizes)) - np.repeat(np.cumsum(lines) - lines, lines)
                members["size"], members["digest"] = np.minimum(sizes, 65535), digests & np.uint64(0xFFFFFFFF)

                # Of equal lines only the first is compared with others, so a common line stays small.
                order = np.lexsort((members["line"], members["doc_id"], digests))
                order = order[sizes[order] > 0]
                new = np.diff(digests[order], prepend=~digests[order[:1]]) != 0
                firsts = order[new]
                repeats = members[order]
                repeats = repeats[_named_apart(repeats, members[firsts[np.cumsum(new) - 1]])]
                repeats["kind"] = _REPEAT
                whole = members[firsts]
                whole["kind"], whole["token"] = _WHOLE, digests[firsts] >> np.uint64(32)

                lengths = np.zeros(len(sizes), np.int64)
                lengths[firsts] = setjoin.prefix_sizes(sizes[firsts], similarity)
                if similarity > 0.5:
                    lengths[sizes == 1] = 0  # only equal sets are similar to one shingle, and those share a digest
                tokens = mix(setjoin.heads(keys, sizes, lengths).values.to_numpy().view(np.uint64))
                shown = members[np.repeat(np.arange(len(sizes)), lengths)]
                shown["token"] = tokens & np.uint64(0xFFFFFFFF)
                shown["position"] = np.minimum(np.arange(len(shown)) - np.repeat(np.cumsum(lengths) - lengths, lengths), 255)

                spread = np.concatenate([tokens >> np.uint64(32), digests[firsts], np.arange(len(repeats), dtype=np.uint64)])
                yield setjoin.packed(np.concatenate([shown, whole, repeats]), spread, groups)

    return documents.mapInArrow(run, "group int, members binary")


def _shared(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    """Lines that show a shingle which a different line shows too; without a token, repeats of an equal line."""
    rows = setjoin.unpacked(group["members"], _MEMBER)
    repeats, rows = rows[rows["kind"] == _REPEAT], rows[rows["kind"] != _REPEAT]
    rows = rows[np.argsort(rows["token"].astype(np.int64) * 2 + rows["kind"])]
    rows = rows[_not_alone(_changes(rows, "kind", "token"))]
    rows = rows[np.lexsort([rows[n] for n in ("line", "doc_id", "size", "digest", "token", "kind")])]
    new = _changes(rows, "kind", "token", "digest", "size")
    leads = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
    repeats = np.concatenate([repeats, rows[(rows["kind"] == _WHOLE) & _named_apart(rows, leads)]])
    shown = rows[new & (rows["kind"] == _SHINGLE)]
    shown = shown[_not_alone(_changes(shown, "token"))]
    tokens = pa.array(shown["token"].astype(np.int64) + (key[0].as_py() << 32))
    rows = np.concatenate([shown, repeats])
    columns = {n: pa.array(rows[n].astype(np.int64 if n == "doc_id" else np.int32)) for n in ("doc_id", "line", "size", "position")}
    return pa.table({"token": pa.concat_arrays([tokens, pa.nulls(len(repeats), pa.int64())]), **columns})


def _whole_sets(documents: DataFrame, levels, owners, wanted) -> DataFrame:
    """doc_id, line and keys of the lines that the filter ``wanted`` has, in documents that ``owners`` has."""

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(setjoin.maybe_in(owners.value, setjoin.long_ids(batch.column(0)))))
            for first, hashes, counts, lines in line_shingles(batch.column(1)):
                row = np.repeat(np.arange(len(lines)), lines)
                number = np.arange(len(row)) - np.repeat(np.cumsum(lines) - lines, lines)
                ids = setjoin.long_ids(batch.column(0).slice(first, len(lines)))[row]
                kept = (counts > 0) & setjoin.maybe_in(wanted.value, np.mod(ids, _DOC_SPACE) * _LINE_STEP + number)
                keys, sizes = setjoin.sorted_sets(hashes[np.repeat(kept, counts)], counts[kept], levels.value)
                ends = np.cumsum(sizes)
                sets = [keys[e - s : e].tobytes() for e, s in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(number[kept].astype(np.int32)), pa.array(sets, pa.binary())], ["doc_id", "line", "keys"])

    return documents.mapInArrow(run, "doc_id long, line int, keys binary")


#: Spread the lines of documents over the places of a filter.
_DOC_SPACE, _LINE_STEP = 1 << 31, 1009
#: Stands for a missing doc_id, which comes before all others.
_NO_ID = -(1 << 63)


def _may_match(a: str, b: str, similarity: float) -> Column:
    """Length filter, and position filter for the first shingle that two lines share."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    rest = F.least(size_a - F.col(f"{a}.position"), size_b - F.col(f"{b}.position"))
    return (F.least(size_a, size_b) >= similarity * F.greatest(size_a, size_b) - 1e-9) & (rest * (1 + similarity) >= similarity * (size_a + size_b) - 1e-9)


def repeated_lines(spark: SparkSession, documents: DataFrame, similarity: float = setjoin.SIMILARITY) -> DataFrame:
    """doc_id and line (from 0) of every line that is similar to an earlier one.

    Lines are ordered by doc_id and place in the text; ``doc_id`` is expected to be unique.
    """
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    levels, shingles = setjoin.frequency_levels(spark, documents.select("text"), line_shingles)
    stored = new_run_dir(spark, "line-dedup")
    members = _line_members(documents, levels, similarity, shingles // setjoin.GROUP_SHINGLES + 1)
    members.groupBy("group").applyInArrow(_shared, "token long, doc_id long, line int, size int, position int").write.parquet(f"{stored}/shared")
    shared = spark.read.parquet(f"{stored}/shared")
    repeats = shared.where("token is null").select("doc_id", "line")
    shown = shared.where("token is not null").select("token", F.struct("doc_id", "line", "size", "position").alias("line"))

    # A cell holds the lines that show one shingle, its leader is the first of them.
    cells = setjoin.cells(shown, F.col("line"), ["line.doc_id", "line.line"], "leader.position")
    shown.join(cells, "token").write.parquet(f"{stored}/cells")
    cells = spark.read.parquet(f"{stored}/cells")
    later = cells.where("leader.doc_id < line.doc_id or leader.line < line.line")

    def verified(pairs: DataFrame, a: str, b: str) -> DataFrame:
        """The lines ``b`` that are similar to their ``a``."""
        name = lambda side: F.struct(f"{side}.doc_id", f"{side}.line")
        pairs.where(_may_match(a, b, similarity)).select(name(a).alias("a"), name(b).alias("b")).distinct().write.parquet(f"{stored}/{b}-pairs")
        pairs = spark.read.parquet(f"{stored}/{b}-pairs")
        ids = pairs.select("a").union(pairs.select("b"))
        places = ids.select((F.pmod("a.doc_id", F.lit(_DOC_SPACE)) * _LINE_STEP + F.col("a.line")).alias("id"))
        filters = setjoin.id_filter(spark, ids.select("a.doc_id")), setjoin.id_filter(spark, places)
        _whole_sets(documents, levels, *filters).write.parquet(f"{stored}/{b}-sets")
        keys = spark.read.parquet(f"{stored}/{b}-sets").select(F.struct("doc_id", "line").alias("id"), "keys")
        return setjoin.similar_pairs(pairs, keys, similarity).select("b.*").distinct()

    # Most lines of a cell resemble its leader; only the others are compared with all before them.
    gone = verified(later, "leader", "line").checkpoint()
    still = later.select("token", F.col("line").alias("open"), F.col("line.doc_id").alias("doc_id"), F.col("line.line").alias("at"))
    still = still.join(gone.withColumnRenamed("line", "at"), ["doc_id", "at"], "left_anti").select("token", "open")
    before = F.struct("line.doc_id", "line.line") < F.struct("open.doc_id", "open.line")
    gone = gone.union(verified(still.join(later.select("token", "line"), "token").where(before), "line", "open"))
    return repeats.union(gone).distinct().select(F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "line")


def _without_lines(names: list[str]):
    """Cuts the lines numbered in the last column out of the text and counts them."""
    at = names.index("text")

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, lines in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist(), strict=True):
                if text is not None and lines:
                    gone = {*lines}
                    text = "\n".join([line for k, line in enumerate(text.split("\n")) if k not in gone])
                texts.append(text)
                removed.append(len(lines or ()))
            columns = [batch.column(k) for k in range(len(names))]
            columns[at] = pa.array(texts, pa.string())
            if "n_chars" in names:
                sizes = pa.array([len(t) if n else None for t, n in zip(texts, removed, strict=True)], pa.int64())
                old = batch.column(names.index("n_chars"))
                columns[names.index("n_chars")] = pc.coalesce(sizes.cast(old.type), old)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int32())], [*names, LINES_REMOVED])

    return run


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, similarity: float = setjoin.SIMILARITY) -> DataFrame:
    """All documents with the lines removed that resemble an earlier line of the corpus.

    Keeps the columns, sets n_chars where there is one, and adds lines_removed, in place of a
    column of that name. Lines of fewer than five words go when they repeat exactly; null
    texts and empty lines stay.
    """
    stored = new_run_dir(spark, "repeated-lines")
    repeated_lines(spark, documents, similarity).write.parquet(stored)
    gone = spark.read.parquet(stored).select(F.col("doc_id").alias("_doc"), "line")
    documents = documents.drop(LINES_REMOVED)
    names = documents.columns

    # Only documents that may lose lines are shuffled with their texts.
    touched = setjoin.id_filter(spark, gone.select("_doc"))
    gone = gone.groupBy("_doc").agg(F.collect_set("line").alias("_lines"))
    affected = setjoin.among(documents, "doc_id", touched, True).alias("d").join(gone.alias("g"), F.col("d.doc_id") == F.col("g._doc"), "left")
    affected = affected.select("d.*", F.col("g._lines").alias("_gone"))
    schema = StructType([*documents.schema.fields, StructField(LINES_REMOVED, IntegerType())])
    cut = affected.mapInArrow(_without_lines(names), schema)
    return cut.union(setjoin.among(documents, "doc_id", touched, False).withColumn(LINES_REMOVED, F.lit(0)))
