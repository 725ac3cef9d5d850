"""When each campaign's CAC moved to a new level.

A campaign's daily log CAC is cut into runs with a level of their own, where
a further run must pay for itself against the noise from day to day.  The
best cut of all is found by dynamic programming.  Its work grows with the
square of a campaign's days, so with the calendar and not with the rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adkpi.schema import CSV_COLUMNS

#: Fewest days of a level, and what one more level costs in units of the noise times the log of the days.
SHORTEST = 7
PENALTY = 3.0
_SEGMENTS = "account string, campaign string, segment_start date, segment_end date, days int, cac double, cac_delta_pct double"


def level_starts(y: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> np.ndarray:
    """Where the runs of ``y`` begin that have the least squared deviation from their means plus penalties.

    Among equally good cuts one with the fewest runs is taken.
    """
    n = len(y)
    if n < 2 * shortest:
        return np.zeros(1, int)
    y = y - y.mean()
    extra = penalty * np.mean(np.diff(y) ** 2) / 2 * np.log(n)
    sums, squares = np.append(0, y.cumsum()), np.append(0, (y**2).cumsum())
    # Totals that differ by rounding only count as equal.
    equal = 1e-11 * squares[-1] + 1e-20
    total, runs, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[0] = 0
    for end in range(shortest, n + 1):
        at = np.arange(end - shortest + 1)
        costs = total[at] + squares[end] - squares[at] - (sums[end] - sums[at]) ** 2 / (end - at) + extra
        best = costs.min()
        if np.isfinite(best):
            good = at[costs <= best + equal]
            begin[end] = good[runs[good].argmin()]
            total[end], runs[end] = costs[begin[end]], runs[begin[end]] + 1
    starts = [begin[n]]
    while starts[-1]:
        starts.append(begin[starts[-1]])
    return np.array(starts[::-1])


def _levels(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date", ignore_index=True)
    spend, conversions = days["spend"].to_numpy(float), days["conversions"].to_numpy(float)
    starts = level_starts(np.log(spend / conversions))
    ends = np.append(starts[1:], len(days)) - 1
    cac = np.add.reduceat(spend, starts) / np.add.reduceat(conversions, starts)
    return pd.DataFrame({
        "account": days["account"][0], "campaign": days["campaign"][0], "segment_start": days["date"][starts].array,
        "segment_end": days["date"][ends].array, "days": ends - starts + 1, "cac": cac, "cac_delta_pct": pd.Series(cac).pct_change(),
    })


def kpi_change_points(raw: DataFrame) -> DataFrame:
    """Every level of each campaign's CAC: its first and last day, CAC, and change from the level before.

    Days count only with spend and conversions above zero.
    """
    daily = raw.where("date is not null").select(CSV_COLUMNS).groupBy("account", "campaign", "date")
    daily = daily.agg(F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions"))
    usable = (F.col("spend") > 0) & (F.col("spend") < float("inf")) & (F.col("conversions") > 0)
    found = daily.where(usable).groupBy("account", "campaign").applyInPandas(_levels, _SEGMENTS)
    # Pandas marks the missing change of a first level as NaN.
    return found.withColumn("cac_delta_pct", F.nanvl("cac_delta_pct", F.lit(None)))
