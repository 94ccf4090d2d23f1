"""The months in which a user's turnover moved to a new level."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.timetext import calendar_month
from tallyspark.operators import transactions as tx

SHORTEST_RUN = 3
PENALTY = 3.0
BREAKS = "array<struct<place:int,gmv_before:double,gmv_after:double,score:double>>"


def turnover_breaks(entries: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """``user_id, month, gmv_before, gmv_after, score``: a row per new level.

    ``entries`` are staged entries; those with a user and a time from
    ``first_month`` to ``last_month`` (their first days) count. A user's series
    runs from the month of their first entry to ``last_month``, with zeros for
    months without one. Levels are found on ln(1 + turnover), where a negative
    turnover counts as zero: the series is cut into runs of three months or more
    so that squared distances from the run's mean, plus a penalty of 3 ln(n)
    variances per run, add up to the least. Of equal cuts, fewer runs win, then
    earlier ones. ``gmv_before`` and ``gmv_after`` are the mean turnovers of the
    run before and of the new one; ``score`` is the share of the series'
    variation that their parting explains.

    Turnover is added up per user and month before a user's months are
    gathered, so a task holds one number per user and month.
    """
    months = (last_month.year - first_month.year) * 12 + last_month.month - first_month.month + 1
    dated = entries.select(F.col(tx.USER).alias("user_id"), calendar_month(F.col(tx.TIME)).alias("month"), tx.AMOUNT)
    dated = dated.where(F.col("user_id").isNotNull() & F.col("month").between(F.lit(first_month), F.lit(last_month)))
    place = F.months_between("month", F.lit(first_month)).cast("int")
    monthly = dated.groupBy("user_id", place.alias("place")).agg(F.coalesce(F.sum(F.col(tx.AMOUNT).cast("double")), F.lit(0.0)).alias("gmv"))
    users = monthly.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "gmv"))).alias("known"), F.min("place").alias("first"))
    series = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda at: F.coalesce(F.try_element_at("known", at), F.lit(0.0)))
    found = users.select("user_id", F.explode(F.pandas_udf(_breaks, BREAKS)(series, "first")).alias("found"))
    month = F.add_months(F.lit(first_month), F.col("found.place")).alias("month")
    return found.select("user_id", month, "found.gmv_before", "found.gmv_after", "found.score")


def _breaks(series: pd.Series, first: pd.Series) -> pd.Series:
    return pd.Series(breaks_of(np.stack(series.to_list()), first.to_numpy()) if len(series) else [], dtype=object)


def breaks_of(gmv: np.ndarray, first: np.ndarray) -> list[list[tuple[int, float, float, float]]]:
    """Per row of ``gmv``, the breaks in its months from ``first`` on.

    The best cut is built from the last month backwards, for all rows at once.
    """
    rows, months = gmv.shape
    length = months - first
    counts = np.arange(months) >= first[:, None]
    y = np.where(counts, np.log1p(np.maximum(gmv, 0.0)), 0.0)
    y = np.where(counts, y - (y.sum(axis=1) / length)[:, None], 0.0)
    variation = (y * y).sum(axis=1)
    penalty = PENALTY * np.log(length) * variation / length
    # Equal cuts differ by rounding.
    equal = 1e-9 * variation + 1e-12
    sums, squares = (np.cumsum(np.pad(v, ((0, 0), (1, 0))), axis=1) for v in (y, y * y))

    def distances(start, end, row=slice(None)):
        return squares[row, end] - squares[row, start] - (sums[row, end] - sums[row, start]) ** 2 / (end - start)

    cost = np.full((rows, months + 1), np.inf)
    cost[:, months] = 0.0
    runs = np.zeros((rows, months + 1), dtype=int)
    following = np.full((rows, months + 1), months)
    for start in range(months - SHORTEST_RUN, -1, -1):
        for end in [*range(start + SHORTEST_RUN, months - SHORTEST_RUN + 1), months]:
            total = distances(start, end) + penalty + cost[:, end]
            better = (total < cost[:, start] - equal) | ((total <= cost[:, start] + equal) & (runs[:, end] + 1 < runs[:, start]))
            cost[better, start] = total[better]
            runs[better, start] = runs[better, end] + 1
            following[better, start] = end

    found = []
    for row in range(rows):
        breaks = []
        if length[row] >= 2 * SHORTEST_RUN:
            start, cut = first[row], following[row, first[row]]
            while cut < months:
                end = following[row, cut]
                parted = distances(start, end, row) - distances(start, cut, row) - distances(cut, end, row)
                breaks.append((int(cut), float(gmv[row, start:cut].mean()), float(gmv[row, cut:end].mean()), float(parted / variation[row])))
                start, cut = cut, end
        found.append(breaks)
    return found
