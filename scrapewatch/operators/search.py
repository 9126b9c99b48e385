"""Searching managed tables and resolving a term to the record to edit.

A search term is a regular expression matched anywhere in a cell's text,
case-insensitively with Unicode case folding; a cell's text is Spark's
standard cast to string and NULL cells never match. Searching all columns is
an OR of one predicate per column, so a match never spans two cells. Search is
a full scan by nature; the predicate stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrapewatch.functions.text import (
    UNICODE_IGNORE_CASE,
    any_cell_matches,
    cell_text,
    id_or_text_predicate,
    is_ascii_digits,
    regex_matches,
)
from scrapewatch.session import new_run_dir


def search_predicate(df: DataFrame, term: str, column: str | None = None):
    if term == "":
        return F.lit(True)
    if column is not None:
        if column not in df.columns:
            raise KeyError(f"no column {column!r}")
        return F.coalesce(regex_matches(F.col(column), term), F.lit(False))
    return any_cell_matches(df, term)


def search_records(df: DataFrame, term: str, column: str | None = None) -> DataFrame:
    """Matching rows, all columns unchanged; an empty term keeps every row."""
    return df.where(search_predicate(df, term, column))


def search_summary(df: DataFrame, term: str, column: str | None = None) -> DataFrame:
    """One row: ``shown`` (matching rows) and ``total`` (all rows), from one scan."""
    return df.agg(
        F.count_if(search_predicate(df, term, column)).alias("shown"), F.count(F.lit(1)).alias("total")
    )


def find_records(df: DataFrame, term: str, id_column: str = "id") -> DataFrame:
    """Rows the edit and delete forms select: id lookup for digit terms, regex search otherwise."""
    return df.where(id_or_text_predicate(df, term, id_column))


def _label(df: DataFrame, id_column: str):
    label_col = "name" if "name" in df.columns else id_column
    return F.coalesce(F.col(label_col).cast("string"), F.col(id_column).cast("string"))


def lookup_record(df: DataFrame, term: str, id_column: str = "id") -> DataFrame:
    """One row: ``outcome`` (not_found, unique, ambiguous), ``match_count``, and ``id``/``label`` when unique.

    The label is the row's ``name``, or its id as text when the name is NULL.
    """
    matches = find_records(df, term, id_column)
    agg = matches.agg(
        F.count(F.lit(1)).alias("match_count"),
        F.min(id_column).alias("_id"),
        F.min_by(_label(matches, id_column), F.col(id_column)).alias("_label"),
    )
    unique = F.col("match_count") == 1
    return agg.select(
        F.when(F.col("match_count") == 0, "not_found").when(unique, "unique").otherwise("ambiguous").alias("outcome"),
        "match_count",
        F.when(unique, F.col("_id")).alias("id"),
        F.when(unique, F.col("_label")).alias("label"),
    )


# ------------------------------------------------------------------ batches

#: Capital letters that match others when case is ignored, though those have another capital.
_CAPITALS, _SAME_AS = "\u1e9e\u0130\u03f4\u2126\u212a\u212b", "\u00dfI\u0398\u03a9K\u00c5"
#: Characters in a row that the index has, overlapping. Long ones are rare; short ones serve terms without any.
_LONG, _SHORT = 8, 3
#: Bits of the filter of pieces that some term needs, 64 in a word.
_WORDS = 1 << 20


def _folded(c: Column) -> Column:
    """Texts that match each other when case is ignored become equal, character by character."""
    return F.upper(F.translate(c, _CAPITALS, _SAME_AS))


def _grams(c: Column, size: int) -> Column:
    return F.transform(F.regexp_extract_all(c, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1)), lambda gram: F.xxhash64(gram))


def _filter_of(grams: DataFrame) -> Column:
    """A bitmap of fixed size, as an array of words, that has every ``gram``."""
    place = F.pmod("gram", F.lit(64 * _WORDS))
    bits = grams.select((place / 64).cast("long").alias("id"), F.expr("shiftleft(1L, CAST(pmod(gram, 64) AS INT))").alias("bit")).groupBy("id").agg(F.bit_or("bit").alias("bits"))
    words = grams.sparkSession.range(_WORDS).join(bits, "id", "left").select(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("word"))
    return words.agg(F.array_sort(F.collect_list("word")).getField("bits")).scalar()


def _needed_texts(pattern: Column) -> Column:
    """Folded texts that every match of a pattern holds; none where its syntax leaves that open."""
    outside_groups = F.regexp_replace(pattern, r"\([^()]*\)", ".")
    plain = ~pattern.rlike(r"[|?*{\[\\]") & ~outside_groups.rlike("[()]")
    runs = F.split(_folded(outside_groups), r"[.^$+\]}]")
    return F.when(plain, F.filter(runs, lambda run: F.length(run) >= _SHORT)).otherwise(F.array().cast("array<string>"))


def _candidates(rows: DataFrame, patterns: DataFrame, stored: str) -> DataFrame:
    """term, needed texts and row for all rows that may match: those with the rarest piece of the needed texts."""
    pieces = lambda size: F.flatten(F.transform("needed", lambda text: _grams(text, size)))
    long = F.exists("needed", lambda text: F.length(text) >= _LONG)
    asked = patterns.select("term", "needed", F.explode(F.array_distinct(F.when(long, pieces(_LONG)).otherwise(pieces(_SHORT)))).alias("gram"))
    # Most pieces of the rows are in no term; the filter drops them before anything is exchanged.
    shown = rows.select("row", F.explode(F.array_distinct(F.concat(_grams(F.col("folded"), _LONG), _grams(F.col("folded"), _SHORT)))).alias("gram"))
    word = F.get(_filter_of(asked.select("gram")), (F.pmod("gram", F.lit(64 * _WORDS)) / 64).cast("int"))
    shown.where(F.getbit(word, F.pmod("gram", F.lit(64)).cast("int")) == 1).write.parquet(f"{stored}/pieces")
    shown = rows.sparkSession.read.parquet(f"{stored}/pieces")
    known = asked.hint("merge").join(shown.groupBy("gram").agg(F.count("*").alias("rows")), "gram", "left")
    rarest = known.groupBy("term", "needed").agg(F.min(F.struct(F.coalesce("rows", F.lit(0)), "gram")).alias("rarest")).select("term", "needed", "rarest.gram")
    found = rarest.hint("shuffle_hash").join(shown, "gram").select("term", "needed", "row")

    # Terms that need no text meet all rows, a block of rows at a time.
    blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    open_terms = patterns.where(F.size("needed") == 0).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    numbered = rows.select("row", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"))
    return found.union(open_terms.join(numbered, "block").select("term", "needed", "row"))


def resolve_many(df: DataFrame, terms: DataFrame, id_column: str = "id") -> DataFrame:
    """Resolve every distinct term of ``terms`` (column ``term``) as ``lookup_record`` does.

    Digit terms join on the id. A text term joins an index of the characters in a row that
    the table has on its rarest ones, and the rows found that way are checked with the term as a regular
    expression. Null and empty terms are left out; a term that is no valid pattern gets the
    outcome 'invalid' with count 0.
    """
    spark = df.sparkSession
    # The stored copy numbers the rows, as ids may repeat.
    stored = new_run_dir(spark, "record-index")
    cells = F.array_compact(F.array(*[cell_text(F.col(f"`{c}`")) for c in df.columns]))
    records = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), _label(df, id_column).alias("label"), cells.alias("cells"))
    records = records.withColumn("folded", _folded(F.array_join("cells", "\n")))
    records.write.parquet(f"{stored}/rows")
    rows = spark.read.parquet(f"{stored}/rows")

    wanted = terms.select("term").where("term <> ''").distinct().withColumn("by_id", F.col("term").rlike(r"\A[0-9]+\z"))
    pattern = F.concat(F.lit(UNICODE_IGNORE_CASE), "term")
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    wanted = wanted.withColumn("valid", F.col("by_id") | compiled.isNotNull())

    patterns = wanted.where("valid and not by_id").select("term", _needed_texts(F.col("term")).alias("needed"))
    matching = F.exists("cells", lambda cell: F.rlike(cell, pattern))
    holding = F.forall("needed", lambda text: F.contains("folded", text))
    by_text = _candidates(rows, patterns, stored).hint("merge").join(rows, "row").where(holding).where(matching)
    by_id = wanted.where("by_id").select("term", F.expr("try_cast(term AS BIGINT)").alias("id")).join(rows, "id")
    found = by_text.select("term", "id", "label").union(by_id.select("term", "id", "label"))
    found = found.groupBy("term").agg(F.count("*").alias("matches"), F.min(F.struct("id", "label")).alias("record"))

    unique = F.col("matches") == 1
    return wanted.join(found, "term", "left").select(
        "term",
        F.when(~F.col("valid"), "invalid").when(F.col("matches").isNull(), "not_found").when(unique, "unique").otherwise("ambiguous").alias("outcome"),
        F.coalesce("matches", F.lit(0)).alias("match_count"),
        F.when(unique, F.col("record.id")).alias("id"),
        F.when(unique, F.col("record.label")).alias("label"),
    )


def insert_name_terms(edits: DataFrame) -> DataFrame:
    """Search terms taken from the names of submitted inserts (distinct, non-empty, untrimmed)."""
    return (
        edits.where((F.col("op") == "insert") & F.col("name").isNotNull() & (F.col("name") != ""))
        .select(F.col("name").alias("term"))
        .distinct()
    )


__all__ = [
    "find_records",
    "insert_name_terms",
    "is_ascii_digits",
    "lookup_record",
    "resolve_many",
    "search_records",
    "search_summary",
]
