"""The records that fit searched phrases best, by word relevance (BM25).

Records are dealt to blocks of limited size. Each block scores its records for every search
and passes on only its best ones, so what is exchanged doesn't grow with the records that
hold a common word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How fast repeats of a word lose weight, and how much long records do.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Records scored together in one task.
BLOCK_RECORDS = 50_000


def words_of(c: Column) -> Column:
    """Runs of letters and decimal digits, lower-cased."""
    return F.transform(F.regexp_extract_all(c, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def _word_scores(records: DataFrame, wanted: DataFrame) -> DataFrame:
    """id, word and score for every record that holds a wanted word."""
    held = records.select("id", words_of(F.concat_ws(" ", "name", "notes")).alias("words"))
    records_n, length = held.agg(F.count("*"), F.avg(F.size("words"))).first()
    found = held.select("id", F.size("words").alias("length"), F.explode("words").alias("word")).join(wanted, "word", "left_semi")
    counts = found.groupBy("id", "word", "length").agg(F.count("*").alias("times"))
    weights = counts.groupBy("word").agg(F.count("*").alias("n")).select("word", F.log(1 + (records_n - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))
    stretched = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(length or 1.0))
    return counts.join(weights, "word").select("id", "word", (F.col("weight") * (SATURATION + 1) * F.col("times") / (F.col("times") + stretched)).alias("score"))


def _best_of_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Finds each search's ``k`` best records among those of one block."""

    def run(searches: pd.DataFrame, scores: pd.DataFrame) -> pd.DataFrame:
        # Places follow the ids, so of equal scores the first has the smallest id.
        ids, place = np.unique(scores["id"].to_numpy(), return_inverse=True)
        values = scores["score"].to_numpy()
        held = {word: (place[rows], values[rows]) for word, rows in scores.groupby("word").indices.items()}
        found = []
        for search in searches["search"]:
            parts = [held[word] for word in search.split(" ") if word in held]
            if not parts:
                continue
            total = np.bincount(np.concatenate([p for p, _ in parts]), np.concatenate([v for _, v in parts]), len(ids))
            at = np.flatnonzero(total)
            total = total[at].round(6)
            if len(at) > k:
                last = np.partition(total, -k)[-k]
                above = np.flatnonzero(total > last)
                kept = np.concatenate([above, np.flatnonzero(total == last)[: k - len(above)]])
                at, total = at[kept], total[kept]
            found.append(pd.DataFrame({"search": search, "id": ids[at], "score": total}))
        return pd.concat(found) if found else pd.DataFrame({"search": [], "id": [], "score": []})

    return run


def ranked_search(records: DataFrame, phrases: DataFrame, k: int = 10) -> DataFrame:
    """For each distinct ``term`` of ``phrases`` the ``k`` records with the highest scores.

    Returns term, rank (from 1), id and score. Searches the words of name and notes; ids are
    expected to be unique, and ties go to the smaller one. Phrases without words, and those
    whose words no record holds, give no rows.
    """
    # Phrases with the same words are one search.
    asked = phrases.where("term is not null").select("term").distinct().withColumn("search", F.array_join(F.array_sort(F.array_distinct(words_of(F.col("term")))), " "))
    searches = asked.select("search").where("search <> ''").distinct()
    scores = _word_scores(records, searches.select(F.explode(F.split("search", " ")).alias("word")).distinct())

    blocks = records.count() // BLOCK_RECORDS + 1
    everywhere = searches.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = scores.where("id is not null").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    best = everywhere.groupBy("block").cogroup(dealt.groupBy("block")).applyInPandas(_best_of_block(k), "search string, id long, score double")
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    return asked.join(best.withColumn("rank", rank).where(F.col("rank") <= k), "search").select("term", "rank", "id", "score")


def table_searches(log: DataFrame) -> DataFrame:
    """Phrases typed to search a whole table."""
    return log.where(F.col("box") == "table").select("term")


RANKED_SEARCH_SQL = r"""
WITH w AS (SELECT id, list_transform(regexp_extract_all(concat_ws(' ', name, notes), '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS ws FROM scrape_targets),
a AS (SELECT COUNT(*) AS records, AVG(len(ws)) AS len FROM w),
f AS (SELECT id, len(ws) AS len, word, COUNT(*) AS f FROM (SELECT id, ws, UNNEST(ws) AS word FROM w) GROUP BY ALL),
n AS (SELECT word, COUNT(*) AS n FROM f GROUP BY word),
p AS (SELECT term, UNNEST(list_distinct(list_transform(regexp_extract_all(term, '[\p{L}\p{Nd}]+'), lambda x: lower(x)))) AS word
      FROM (SELECT DISTINCT term FROM search_log WHERE box = 'table' AND term IS NOT NULL)),
s AS (SELECT term, id, ROUND(SUM(ln(1 + (a.records - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * f.len / a.len)), 6) AS score
      FROM p JOIN f USING (word) JOIN n USING (word), a GROUP BY term, id)
SELECT term, CAST(ROW_NUMBER() OVER (PARTITION BY term ORDER BY score DESC, id) AS INT) AS rank, id, score
FROM s QUALIFY rank <= 10
"""
