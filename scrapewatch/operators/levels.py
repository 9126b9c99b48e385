"""Days on which the level of a daily series changed, by optimal segmentation."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapewatch.operators.keywords import search_terms

#: A level lasts at least this many days.
SHORTEST = 7


def level_changes(volumes: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where to cut a series into levels so that squared errors plus a price per cut are least.

    The price follows the usual step from day to day, so noise alone makes no cut. Ties go
    to fewer cuts, then to earlier ones.
    """
    n = len(volumes)
    noise = float(np.mean(np.diff(volumes) ** 2)) if n > 1 else 0.0
    if n < 2 * shortest or noise == 0:
        return []
    price, centred = 2 * noise * np.log(n), volumes - volumes.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    same = 1e-9 * squares[-1]
    cost, cuts = np.zeros(n + 1), [[] for _ in range(n + 1)]
    for end in range(shortest, n + 1):
        starts = np.concatenate([[0], np.arange(shortest, end - shortest + 1)])
        errors = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        sums = cost[starts] + errors + price * (starts > 0)
        cost[end] = sums.min()
        equal = starts[sums <= cost[end] + same].tolist()
        cuts[end] = min((cuts[s] + [s] * (s > 0) for s in equal), key=lambda c: (len(c), c))
    return cuts[n]


def keyword_level_changes(social: DataFrame) -> DataFrame:
    """Per search term the first day of each new level of its scraped volume, with the means before and after.

    Every term's series covers all days from the table's first to its last; days without
    rows count 0. A task holds one number for each day of a term, never its rows.
    """
    dated = social.where("mention_date is not null")
    first, last = dated.agg(F.min("mention_date"), F.max("mention_date")).first()
    days = (last - first).days + 1 if first else 0
    volumes = dated.select(F.explode(search_terms(F.col("keywords"))).alias("term"), "mention_date", "scraped_count").groupBy("term", "mention_date").agg(F.coalesce(F.sum("scraped_count"), F.lit(0)).alias("volume"))

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(days)
        series[[(day - first).days for day in rows["mention_date"]]] = rows["volume"]
        cuts = level_changes(series)
        means = [float(part.mean()) for part in np.split(series, cuts)]
        found = {"term": [rows["term"].iloc[0]] * len(cuts), "changed_on": [first + timedelta(days=c) for c in cuts], "mean_before": means[:-1], "mean_after": means[1:]}
        return pd.DataFrame(found, dtype=object)

    return volumes.groupBy("term").applyInPandas(changes, "term string, changed_on date, mean_before double, mean_after double")
