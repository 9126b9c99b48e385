"""Ranks, running totals and last known values in a total order, without one task per key.

A window over all rows of a key moves them to a single task. Ranks are instead
assigned over range partitions. Running totals and last known values are worked
out inside slices of a key's rows, such as its days, and carried from slice to
slice over one small row each, so a key with very many rows is spread over its
slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrapewatch.session import shared_dir

_POSITION_BITS = 33


def assign_ranks(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1-based rank of each row in ``order`` (ties ranked arbitrarily but once).

    The sorted frame is checkpointed to the shared folder first, so the positions cannot
    change if a lost executor forces a recomputation (range bounds are sampled and could
    otherwise differ).
    """
    spark = df.sparkSession
    shared_dir(spark)  # checkpoints need it
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    with_pos = sorted_rows.withColumn("_mono", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mono"), _POSITION_BITS)
    pos = F.col("_mono") - F.shiftleft(part, _POSITION_BITS)
    keyed = with_pos.withColumn("_part", part).withColumn("_pos", pos)
    counts = keyed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running count before each partition.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        keyed.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos") + 1)
        .drop("_mono", "_part", "_pos", "_before")
    )


def _with_carried(df: DataFrame, keys: list[str], carried: DataFrame) -> DataFrame:
    """``df`` with the values carried into each row's slice; NULL keys are equal."""
    renamed = carried.withColumnsRenamed({k: f"_of_{k}" for k in [*keys, "_slice"]})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "_slice"]]
    return df.join(renamed, same).drop(*(f"_of_{k}" for k in [*keys, "_slice"]))


def running_totals(df: DataFrame, keys: list[str], slice_by: Column, order: list[str], totals: dict[str, Column], grand: dict[str, Column] | None = None) -> DataFrame:
    """Add for each name the total of its column over the key's rows up to the row itself.

    ``slice_by`` must rise with ``order`` and names the slice that one task works on.
    ``grand`` adds totals over all rows of the key.
    """
    grand = grand or {}
    cut = df.withColumn("_slice", slice_by)
    sums = cut.groupBy(*keys, "_slice").agg(*[F.sum(c).alias(f"_sum_{n}") for n, c in (totals | grand).items()])
    key = Window.partitionBy(*keys)
    earlier = key.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        *keys, "_slice", *[F.coalesce(F.sum(f"_sum_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in totals], *[F.sum(f"_sum_{n}").over(key).alias(n) for n in grand]
    )
    inside = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = [(F.col(f"_before_{n}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(n) for n, c in totals.items()]
    return _with_carried(cut, keys, carried).select(*df.columns, *running, *grand)


def last_known(df: DataFrame, keys: list[str], slice_by: Column, order: list[str], value: Column, name: str, before: bool = False, backwards: bool = False) -> DataFrame:
    """Add ``name``: the last value that isn't NULL up to each row of its key, or before it.

    ``backwards`` takes the rows in falling order, which gives the next value instead.
    """
    turn = F.desc if backwards else F.asc
    cut = df.withColumn("_slice", slice_by).withColumn("_value", value)
    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    ends = cut.groupBy(*keys, "_slice").agg((F.min_by if backwards else F.max_by)("_value", place).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy(turn("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_slice", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy(*keys, "_slice").orderBy(*map(turn, order)).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    known = F.coalesce(F.last("_value", ignorenulls=True).over(inside), F.col("_carried")).alias(name)
    return _with_carried(cut, keys, carried).select(*df.columns, known)


def exact_percentiles(df: DataFrame, keys: list[str], value: str, slice_by: Column, points: dict[str, float]) -> DataFrame:
    """Per key its ``rows`` and exact percentiles of ``value``, interpolated between neighbours.

    Equal values are counted before they are put in order, and ``slice_by``, which must rise
    with the value, spreads the order of a key over many tasks.
    """
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("_n"))
    placed = running_totals(counts, keys, slice_by, [value], {"_upto": F.col("_n")}, {"rows": F.col("_n")})

    def at(rank: Column) -> Column:
        """The value with this rank, counted from 0."""
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_n")), F.col(value)))

    found = {n: (p * (F.col("rows") - 1)) for n, p in points.items()}
    ends = [c for n, place in found.items() for c in (at(F.floor(place)).alias(f"_low_{n}"), at(F.ceil(place)).alias(f"_high_{n}"))]
    values = [(F.col(f"_low_{n}") + (F.col(f"_high_{n}") - F.col(f"_low_{n}")) * (place - F.floor(place))).alias(n) for n, place in found.items()]
    return placed.groupBy(*keys, "rows").agg(*ends).select(*keys, "rows", *values)
