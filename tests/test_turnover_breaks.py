"""Turnover breaks against every possible cut, on series made up for the test."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

import numpy as np
import pytest

from tallyspark import catalog
from tallyspark.operators.turnover_breaks import breaks_of, turnover_breaks

from .conftest import extract_folder


def distances(values):
    mean = math.fsum(values) / len(values)
    return math.fsum((v - mean) ** 2 for v in values)


def every_cut(start, months):
    """All ways to cut the months from ``start`` on into runs of three or more, as lists of cuts."""
    yield []
    for cut in range(start + 3, months - 2):
        for rest in every_cut(cut, months):
            yield [cut, *rest]


def plain(gmv):
    """The breaks of one series, from the cost of every cut."""
    n = len(gmv)
    if n < 6:
        return []
    y = [math.log1p(max(v, 0)) for v in gmv]
    variance = distances(y) / n

    def cost(cuts):
        edges = [0, *cuts, n]
        total = sum(distances(y[a:b]) + 3 * math.log(n) * variance for a, b in zip(edges, edges[1:]))
        return round(total, 8), len(cuts), cuts

    edges = [0, *min(map(cost, every_cut(0, n)))[2], n]
    rows = []
    for a, b, c in zip(edges, edges[1:], edges[2:]):
        rise = distances(y[a:c]) - distances(y[a:b]) - distances(y[b:c])
        rows.append((b, sum(gmv[a:b]) / (b - a), sum(gmv[b:c]) / (c - b), rise / (n * variance)))
    return rows


def test_every_cut_of_short_series():
    pick = random.Random(4)
    months = 17
    series, first = [], []
    for _ in range(400):
        levels = [pick.choice([0, 0, 50, 5_000, 400_000, -20]) for _ in range(4)]
        noise = pick.choice([0, 0, 0.2])
        series.append([levels[i * 4 // months] * (1 + noise * pick.random()) for i in range(months)])
        first.append(pick.choice([0, 0, 3, 9, 11, 12, 16]))
    # One month that stands out can end, halve or open a run at equal cost.
    series += [[0.0] * 8 + [9_000.0] + [0.0] * 8, [7.0] * months]
    first += [0, 0]
    found = breaks_of(np.array(series, dtype=float), np.array(first))
    assert sum(map(len, found)) > 50
    for gmv, start, rows in zip(series, first, found):
        expected = plain(gmv[start:])
        assert [row[0] - start for row in rows] == [row[0] for row in expected]
        for row, want in zip(rows, expected):
            assert row[1:] == pytest.approx(want[1:], rel=1e-6)


def test_entries_without_user_time_or_amount(spark):
    rows = [("u", datetime(2021, month, 5), 10.0 if month < 7 else 90_000.0) for month in range(1, 13)]
    rows += [("u", datetime(2020, 12, 31), 1.0), ("u", None, 1.0), (None, datetime(2021, 2, 1), 1.0), ("u", datetime(2021, 3, 3), None), ("late", datetime(2021, 12, 1), 3.0)]
    entries = spark.createDataFrame([(t, u, a, "credit") for u, t, a in rows], "timestamp timestamp, data_user_id string, data_amount float, data_transaction_type string")
    found = turnover_breaks(entries, date(2021, 1, 1), date(2021, 12, 1)).collect()
    assert [(r.user_id, r.month, r.gmv_before, r.gmv_after) for r in found] == [("u", date(2021, 7, 1), 10.0, 90_000.0)]
    assert found[0].score == pytest.approx(1.0)
    assert turnover_breaks(entries.limit(0), date(2021, 1, 1), date(2021, 12, 1)).collect() == []


def test_whole_extract(spark):
    found = catalog.gmv_breaks(spark, extract_folder("odd")).collect()
    assert len({(r.user_id, r.month) for r in found}) == len(found)
    assert all(date(2020, 4, 1) <= r.month <= date(2022, 3, 1) and 0 < r.score <= 1 + 1e-9 for r in found)
