"""Finding records despite typing errors, for many names at once.

Two names within two edits of each other become equal when at most two characters are left
out of each. So both sides are joined on their shortened forms, and only names that share
one are compared: no term meets every name. Near names are looked for first, as they have
fewer such forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrapewatch.session import new_run_dir

EDITS = 2
#: Longer names have too many shortened forms; they are found by the parts that edits leave alone.
LONG_NAME = 48

_BLANK = r"\A[ \t\r\n]*\z"


def _shortened(c: Column, edits: int) -> Column:
    """All forms of a text with up to ``edits`` (one or two) characters left out, as hashes."""
    def without(text: Column, k: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text)))

    def each(text: Column, first: Column) -> Column:
        return F.when(first <= F.length(text), F.transform(F.sequence(first, F.length(text)), lambda k: without(text, k))).otherwise(F.array().cast("array<string>"))

    forms = [F.array(c), each(c, F.lit(1))]
    if edits == 2:
        # The second character is taken at or after the place of the first, so no pair comes twice.
        places = F.when(F.length(c) > 0, F.sequence(F.lit(1), F.length(c))).otherwise(F.array().cast("array<int>"))
        forms.append(F.flatten(F.transform(places, lambda k: each(without(c, k), k))))
    return F.array_distinct(F.transform(F.concat(*forms), lambda t: F.xxhash64(t)))


def _parts(c: Column, length: Column, shift: int) -> Column:
    """Hashes of a long text's three parts as cut for a text of ``length``, looked for up to ``shift`` places off."""
    size = F.floor(length / (EDITS + 1)).cast("int")
    found = []
    for part in range(EDITS + 1):
        long = size if part < EDITS else length - EDITS * size
        for off in range(-shift, shift + 1):
            start = part * size + 1 + off
            found.append(F.when(start >= 1, F.xxhash64(length, F.lit(part), F.substring(c, start, long))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def _keys(c: Column, edits: int, searching: bool) -> Column:
    """What a name shows to be found, and what a term looks for."""
    length, none = F.length(c), F.array().cast("array<bigint>")
    if not searching:
        return F.when(length <= LONG_NAME, _shortened(c, edits)).otherwise(_parts(c, length, 0))
    lengths = F.sequence(F.greatest(length - EDITS, F.lit(LONG_NAME + 1)), length + EDITS)
    parts = F.flatten(F.transform(lengths, lambda n: _parts(c, n, EDITS)))
    return F.concat(F.when(length <= LONG_NAME + EDITS, _shortened(c, edits)).otherwise(none), F.when(length + EDITS > LONG_NAME, parts).otherwise(none))


def _near(wanted: DataFrame, names: DataFrame, edits: int) -> DataFrame:
    """The pairs of ``wanted`` and ``found`` that are at most ``edits`` apart."""
    if edits == 0:
        return wanted.withColumn("found", F.col("wanted"))
    looked_for = wanted.select("wanted", F.explode(_keys(F.col("wanted"), edits, True)).alias("key"))
    shown = names.select("found", F.explode(_keys(F.col("found"), edits, False)).alias("key"))
    # The terms' forms are many times as large as the terms, so they are exchanged and never broadcast.
    pairs = looked_for.hint("shuffle_hash").join(shown, "key").where(F.levenshtein("wanted", "found", edits) >= 0)
    return pairs.select("wanted", "found").distinct()


def fuzzy_lookup(records: DataFrame, terms: DataFrame) -> DataFrame:
    """For each distinct ``term`` the records whose name has the fewest edits to it, at most two.

    Returns term, distance, match_count, outcome ('not_found', 'unique' or 'ambiguous'), and
    the record's id and label when it is unique. An edit inserts, deletes or replaces one
    character; case doesn't matter. Blank names and terms and terms of digits are left out.
    """
    spark, stored = records.sparkSession, new_run_dir(records.sparkSession, "fuzzy-lookup")
    asked = terms.select("term").distinct().where(~F.col("term").rlike(_BLANK) & ~F.col("term").rlike(r"\A[0-9]+\z")).withColumn("wanted", F.lower("term"))
    named = records.where(F.col("name").isNotNull() & ~F.col("name").rlike(_BLANK))
    # Records with the same name count as one until the end.
    names = named.groupBy(F.lower("name").alias("found")).agg(F.count("*").alias("records"), F.min(F.struct("id", "name")).alias("record"))
    # Shortening takes far longer than reading, so small parts are shortened by many tasks too.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names.repartition(tasks).write.parquet(f"{stored}/names")
    names = spark.read.parquet(f"{stored}/names")

    # Only terms without a closer name are looked for further away.
    wanted, best = asked.select("wanted").distinct(), None
    for edits in range(EDITS + 1):
        matches = _near(wanted.repartition(tasks), names, edits).join(names.hint("merge"), "found")
        matches = matches.groupBy("wanted").agg(F.sum("records").alias("records"), F.min("record").alias("record"))
        matches.withColumn("distance", F.lit(edits)).write.parquet(f"{stored}/distance-{edits}")
        matches = spark.read.parquet(f"{stored}/distance-{edits}")
        wanted = wanted.join(matches.hint("merge"), "wanted", "left_anti")
        best = matches if best is None else best.union(matches)
    unique = F.col("records") == 1
    return asked.join(best.hint("merge"), "wanted", "left").select(
        "term",
        "distance",
        F.coalesce("records", F.lit(0)).alias("match_count"),
        F.when(F.col("records").isNull(), "not_found").when(unique, "unique").otherwise("ambiguous").alias("outcome"),
        F.when(unique, F.col("record.id")).alias("id"),
        F.when(unique, F.col("record.name")).alias("label"),
    )


def searched_records(log: DataFrame) -> DataFrame:
    """Terms typed to look up one record."""
    return log.where((F.col("box") == "record") & F.col("term").isNotNull()).select("term")

