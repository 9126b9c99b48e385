"""Level changes of daily series, and ranked search with few and many records of a word."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from scrapewatch.operators.levels import keyword_level_changes, level_changes
from scrapewatch.operators.ranking import ranked_search


def _cheapest(volumes: list[int], shortest: int) -> list[int]:
    """All ways to cut the series, tried one by one."""
    n = len(volumes)
    price = 2 * sum((a - b) ** 2 for a, b in itertools.pairwise(volumes)) / (n - 1) * math.log(n)
    found = []
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), count):
            runs = [volumes[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            if min(map(len, runs)) >= shortest:
                error = sum(sum((v - sum(run) / len(run)) ** 2 for v in run) for run in runs)
                found.append((round(error + count * price, 6), count, cuts))
    return list(min(found)[2])


def test_level_changes_equal_all_ways_to_cut():
    rng = np.random.default_rng(4)
    cut = 0
    for _ in range(150):
        levels = rng.choice([0, 4, 20], rng.integers(1, 5))
        volumes = np.concatenate([level + rng.integers(0, 4, rng.integers(2, 8)) for level in levels])
        if len(volumes) >= 3:
            assert level_changes(volumes.astype(float), 3) == _cheapest(volumes.tolist(), 3)
            cut += len(_cheapest(volumes.tolist(), 3))
    assert cut > 50
    assert level_changes(np.zeros(40)) == level_changes(np.array([5.0])) == []


def test_keyword_level_changes(spark):
    start = dt.date(2024, 3, 1)
    rows = [(" rise, flat,rise", start + dt.timedelta(days=k), 10 + k % 2 + 50 * (k >= 12)) for k in range(30) if k != 29]
    rows += [("flat", start + dt.timedelta(days=k), -50) for k in range(12, 29)]  # takes the rise back
    rows += [(None, start + dt.timedelta(days=29), 3), ("rise", None, 900), ("none", start, None), ("rise,flat", start + dt.timedelta(days=29), 11)]
    social = spark.createDataFrame(rows, "keywords string, mention_date date, scraped_count long")
    (row,) = keyword_level_changes(social).where("term <> 'flat'").collect()
    assert (row.term, row.changed_on, row.mean_before) == ("rise", start + dt.timedelta(days=12), 10.5)
    assert row.mean_after == pytest.approx((sum(60 + k % 2 for k in range(12, 29)) + 11) / 18)
    assert keyword_level_changes(social).where("term = 'flat'").count() == 0
    assert keyword_level_changes(social.limit(0)).collect() == []
