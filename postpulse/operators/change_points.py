"""Lasting changes in daily series: periods of successive days that each have a mean of their own.

A series is cut so that the squared distances from the means of the periods, plus a price for
each period, are least. The price follows from the noise between successive days, so calm
series show small shifts and noisy ones only large shifts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Sums that differ by less are ties.
TOLERANCE = 1e-9


def period_starts(values: np.ndarray) -> list[int]:
    """The first place of each period in the best cut of ``values``.

    Of equally good cuts, the one with the fewest periods is taken, then the one whose first
    differing cut is earlier. The time grows with the square of the number of values.
    """
    size = len(values)
    price = float(np.mean(np.diff(values) ** 2)) * math.log(size) if size > 1 else 0.0
    values = values - values.mean() if size else values
    sums, squares = np.cumsum([0.0, *values]), np.cumsum([0.0, *values**2])
    # Of the best cut from each place to the end: its cost, its number of periods and where its first one ends.
    costs, periods, ends = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size + 1, int)
    for start in range(size - 1, -1, -1):
        stops = np.arange(start + 1, size + 1)
        spread = squares[stops] - squares[start] - (sums[stops] - sums[start]) ** 2 / (stops - start)
        total = np.maximum(spread, 0.0) + price + costs[stops]
        best = np.flatnonzero(total <= total.min() + TOLERANCE)
        chosen = best[np.argmin(periods[stops[best]])]
        costs[start], periods[start], ends[start] = total[chosen], periods[stops[chosen]] + 1, stops[chosen]
    starts, at = [], 0
    while at < size:
        starts.append(at)
        at = int(ends[at])
    return starts


def periods_of(daily: DataFrame, series_col: str, value_col: str, day_col: str = "day") -> DataFrame:
    """The periods of each series: its name, ``first_day``, ``last_day``, ``days`` and the mean value.

    ``daily`` has one row per series and day; the null series is one of its own. A group holds
    a row per day, so the calendar bounds it, not the data.
    """
    kind = daily.schema[series_col].dataType.simpleString()
    schema = f"`{series_col}` {kind}, first_day date, last_day date, days int, `{value_col}` double"
    return daily.select(series_col, day_col, value_col).groupBy(series_col).applyInArrow(_cut(series_col, value_col, day_col), schema)


def _cut(series_col: str, value_col: str, day_col: str) -> Callable[[pa.Table], pa.Table]:
    def cut(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(day_col)
        values, days = rows[value_col].to_numpy(), rows[day_col]
        starts = np.array(period_starts(values))
        sizes = np.diff([*starts, len(values)])
        return pa.table({
            series_col: rows[series_col].take(starts),
            "first_day": days.take(starts),
            "last_day": days.take(starts + sizes - 1),
            "days": pa.array(sizes, pa.int32()),
            value_col: np.add.reduceat(values, starts) / sizes,
        })

    return cut
