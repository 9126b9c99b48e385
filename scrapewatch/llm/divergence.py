"""How the word use of each source differs from the other sources and the whole of its language.

Sources are compared in a cube of cells: a cell holds one block of sources, another one
and one block of terms. Each slice of a source goes to all cells that need it, a cell adds
up its part of the divergence of every pair, and the parts are summed along the terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from scrapewatch.llm.shingles import hash_spans, text_chunks, word_spans
from scrapewatch.session import new_run_dir

#: Shares of terms are whole numbers of this part of one.
SCALE = 1_000_000_000
#: Average size of a cell's sides, which bounds a task's memory.
BLOCK_SOURCES, BLOCK_TERMS = 16, 4096

_LETTERS = np.ones(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language, source and term of each part of a batch."""
    for batch in batches:
        names = pa.Table.from_batches([batch.select(["lang", "source"])]).to_pandas()
        groups = names.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
        named = names.drop_duplicates()
        for first, data, offsets in text_chunks(batch.column(2)):
            starts, ends = word_spans(data, offsets, _LETTERS)
            if not len(starts):
                continue
            rows = len(offsets) - 1
            row = np.repeat(np.arange(rows), np.diff(np.searchsorted(starts, offsets)))
            _, at, term = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
            in_row, times = np.unique(term * rows + row, return_counts=True)
            key, where = np.unique(in_row // rows * len(named) + groups[first + in_row % rows], return_inverse=True)
            raw = data.tobytes()
            terms = pa.array([raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            group = named.iloc[key % len(named)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(group["lang"], pa.string()), pa.array(group["source"], pa.string()), terms.take(pa.array(key // len(named))),
                    pa.array(np.bincount(where, times).astype(np.int64)), pa.array(np.bincount(where)),
                ],
                ["lang", "source", "term", "count", "docs"],
            )


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, its count and the number of documents that hold it.

    Terms are runs of letters and of characters beyond ASCII, with A-Z lower-cased. Nulls
    count as empty text.
    """
    named = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = named.mapInArrow(_count_terms, "lang string, source string, term string, count long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term in whole parts of ``SCALE``; decimals keep it exact at any count."""
    return F.expr(f"1 + (cast({SCALE} as decimal(20,0)) * ({count} + 1)) div ({total} + kept)")


def _excess(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """One cell's part of the divergence of each source from each other one that it brings together."""
    sides = []
    for block in (cell["i"].iloc[0], cell["j"].iloc[0]):
        rows = cell[cell["block"] == block]
        first = rows.drop_duplicates("source")
        number = dict(zip(first["source"], range(len(first)), strict=True))
        shares = np.repeat(first["base"].to_numpy(np.int64)[:, None], int(cell["terms"].max()), 1)
        for source, ranks, values in zip(rows["source"], rows["ranks"], rows["shares"], strict=True):
            shares[number[source], np.asarray(ranks, np.int64) - 1] = values
        sides.append((first["source"].to_numpy(), shares))
    out = []
    for (names, p), (others, q) in (sides, sides[::-1])[: 1 if cell["i"].iloc[0] == cell["j"].iloc[0] else 2]:
        for name, row in zip(names, p, strict=True):
            value = ((row - q) ** 2 // q).sum(1)
            out.append(pd.DataFrame({"source": name, "item": others, "value": value})[others != name])
    return pd.concat(out).assign(lang=cell["lang"].iloc[0])


def divergence_audit(spark: SparkSession, documents: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """The sources of each language ranked by how far they are from each other, and their typical terms.

    Returns lang, source, part, item, value and rank. Part ``pair`` has a row for every other
    source of the language; its value sums (p - q)**2 / q over all terms that at least
    ``min_documents`` documents of the language use, p and q being the smoothed shares of the
    term in the source and in the item. Part ``term`` has the ``top`` terms that the source
    uses more than the language does. Ties go by item. Null texts, languages and sources count
    as empty ones, repeated rows as separate documents; an empty table gives no rows.
    """
    stored = new_run_dir(spark, "divergence")
    term = W.partitionBy("lang", "term")
    counts = term_counts(documents).withColumn("in_docs", F.sum("docs").over(term)).withColumn("in_lang", F.sum("count").over(term))
    counts.where(F.col("in_docs") >= min_documents).drop("docs", "in_docs").write.parquet(f"{stored}/counts")
    counts = spark.read.parquet(f"{stored}/counts")

    groups = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    per_term = counts.groupBy("lang", "term").agg(F.first("in_lang").alias("in_lang"))
    langs = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(per_term.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("in_lang").alias("lang_total")), "lang", "left")
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang").na.fill(0, ["total", "kept", "lang_total"])
    groups.withColumn("base", F.when(F.col("kept") > 0, _share("0", "total")).otherwise(1)).write.parquet(f"{stored}/groups")
    groups = spark.read.parquet(f"{stored}/groups")

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share("count", "total")).withColumn("q", _share("in_lang", "lang_total"))
    typical = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _excess("p", "q").alias("value"))

    source_blocks, term_blocks = (F.ceil(F.greatest(F.col(c), F.lit(1)) / size).cast("int") for c, size in (("sources", BLOCK_SOURCES), ("kept", BLOCK_TERMS)))
    block = F.pmod(F.xxhash64("source"), source_blocks).cast("int").alias("block")
    ranked = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), term_blocks).cast("int").alias("part"))
    part = W.partitionBy("lang", "part")
    ranked = ranked.withColumn("at", F.dense_rank().over(part.orderBy("term"))).withColumn("terms", F.max("at").over(part))
    slices = ranked.groupBy("lang", "part", "source").agg(F.max("terms").alias("terms"), F.collect_list(F.struct("at", "p")).alias("shares"))
    # A source without terms in a block still differs there from the others.
    every = groups.select("lang", "source", F.explode(F.sequence(F.lit(0), term_blocks - 1)).alias("part"), F.lit(0).alias("terms"), F.array().cast("array<struct<at:int,p:bigint>>").alias("shares"))
    slices = slices.select(every.columns).union(every).join(groups.select("lang", "source", "base", block, source_blocks.alias("blocks")), ["lang", "source"])
    cells = slices.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "lang", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "part",
        "block", "source", "base", "terms", F.col("shares.at").alias("ranks"), F.col("shares.p").alias("shares"),
    )
    parts = cells.groupBy("lang", "i", "j", "part").applyInPandas(_compare, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(typical.withColumn("rank", rank).where(F.col("rank") <= top))
