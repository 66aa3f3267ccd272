"""Lasting changes in the hourly traffic of a host.

An hour is compared with what is typical for its weekday and time of day. The
hours are then divided into periods so that the distances to each period's
median, plus a price for every period, are smallest. A short spike is cheaper
to bear than a period of its own.
"""

from __future__ import annotations

import datetime as dt
from heapq import heappush, heappushpop
from statistics import median

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_HOURS = 24
PRICE = 10
WEEK = 7 * 24
PERIODS = "host string, started_at timestamp, ended_at timestamp, requests bigint, expected double, level double"


def _distances(values: list[float]) -> list[float]:
    """For each beginning of the list, the summed distances of its values from their median."""
    low, high, sums, out = [], [], [0.0, 0.0], []
    for x in values:
        if len(low) == len(high):
            moved = heappushpop(high, x)
            heappush(low, -moved)
            sums = [sums[0] + moved, sums[1] + x - moved]
        else:
            moved = -heappushpop(low, -x)
            heappush(high, moved)
            sums = [sums[0] + x - moved, sums[1] + moved]
        out.append(sums[1] - sums[0] - low[0] * (len(low) - len(high)))
    return out


def best_periods(deviations: list[float], price: float, min_hours: int = MIN_HOURS) -> list[tuple[int, int]]:
    """The cheapest division into periods [start, end); on ties the fewest periods, then the earliest starts."""
    n = len(deviations)
    best: dict[int, tuple[float, int, int]] = {n: (0.0, 0, n)}
    for start in range(n - min_hours, -1, -1):
        costs = _distances(deviations[start:])
        best[start] = min((costs[end - start - 1] + price + best[end][0], best[end][1] + 1, end)
                          for end in range(start + min_hours, n + 1) if end in best)
    periods, start = [], 0
    while start < n:
        periods.append((start, best[start][2]))
        start = best[start][2]
    return periods


def level_shifts(records: DataFrame, first: dt.date, weeks: int) -> DataFrame:
    """Periods in which a host's traffic kept one level, over ``weeks`` weeks from ``first``.

    ``records`` has host, line_hash and ts; repeated rows count once. Each host
    comes down to one number an hour before its hours are brought together.
    """
    hours = weeks * WEEK
    begin = dt.datetime.combine(first, dt.time(), dt.timezone.utc)
    hour = F.floor((F.unix_seconds("ts") - F.lit(int(begin.timestamp()))) / 3600)
    counts = (records.select("host", "line_hash", "ts").distinct().select("host", hour.alias("hour"))
              .where(F.col("hour").between(0, hours - 1)).groupBy("host", "hour").agg(F.count(F.lit(1)).alias("n")))

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        n = [0] * hours
        for h, count in zip(rows["hour"], rows["n"], strict=True):
            n[h] = count
        typical = [float(median(n[h % WEEK::WEEK])) for h in range(hours)]
        off = [a - b for a, b in zip(n, typical, strict=True)]
        price = PRICE * max(1.0, median(map(abs, off)))
        at = [pd.Timestamp(begin.replace(tzinfo=None)) + pd.Timedelta(hours=h) for h in range(hours + 1)]
        return pd.DataFrame([(rows["host"].iloc[0], at[a], at[b], sum(n[a:b]), sum(typical[a:b]), float(median(off[a:b])))
                             for a, b in best_periods(off, price)], columns=[c.split()[0] for c in PERIODS.split(", ")])

    return counts.groupBy("host").applyInPandas(periods, PERIODS)
