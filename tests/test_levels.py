"""Levels of CAC against a search over all cuts; all figures are made up for the tests."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from adkpi.operators.levels import kpi_change_points, level_starts
from adkpi.plans import analytics, reports
from tests.helpers import raw_rows


def all_cuts(n, shortest, start=0):
    yield [start]
    for cut in range(start + shortest, n - shortest + 1):
        for rest in all_cuts(n, shortest, cut):
            yield [start, *rest]


def cost(y, starts, penalty):
    noise = sum((b - a) ** 2 for a, b in zip(y, y[1:])) / (len(y) - 1) / 2
    runs = [y[a:b] for a, b in zip(starts, [*starts[1:], len(y)])]
    return sum(sum((v - sum(r) / len(r)) ** 2 for v in r) for r in runs) + penalty * noise * math.log(len(y)) * len(runs)


def test_the_best_cut_equals_a_full_search():
    rng = random.Random(3)
    for _ in range(60):
        n, shortest, penalty = rng.randint(4, 16), rng.randint(2, 4), rng.choice([0.1, 1.0, 3.0])
        y = [rng.gauss(0, 0.3) + 2 * (i > n / 2) for i in range(n)]
        found = level_starts(np.array(y), shortest, penalty).tolist()
        best = min(cost(y, c, penalty) for c in all_cuts(n, shortest)) if n >= 2 * shortest else cost(y, [0], penalty)
        assert cost(y, found, penalty) == pytest.approx(best)
        assert all(b - a >= shortest for a, b in zip(found, [*found[1:], n])) or found == [0]


def test_steady_and_stepped_campaigns(spark):
    day = lambda i: (dt.date(2025, 1, 1) + dt.timedelta(days=i)).isoformat()
    steady = [{"date": day(i), "campaign": None, "spend": 0.1, "conversions": 3} for i in range(40)]
    stepped = [{"date": day(i), "campaign": "up", "spend": 10.0 + 20 * (i >= 10) + i % 2, "conversions": 2} for i in range(20)]
    skipped = [{"date": day(30), "campaign": "up", "spend": 0.0, "conversions": 2}, {"campaign": "up", "spend": 9.0, "conversions": 1}]
    got = kpi_change_points(raw_rows(spark, steady + stepped + skipped)).orderBy("campaign", "segment_start").collect()
    assert [(r.campaign, str(r.segment_start), r.days) for r in got] == [(None, day(0), 40), ("up", day(0), 10), ("up", day(10), 10)]
    assert got[0].cac_delta_pct is None and got[1].cac_delta_pct is None
    assert got[2].cac == pytest.approx(15.25) and got[2].cac_delta_pct == pytest.approx(15.25 / 5.25 - 1)


def test_levels_cover_every_usable_day(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        days = reports.kpi_daily_by_campaign(spark, folder).where("date is not null and spend > 0 and conversions > 0").count()
        assert analytics.kpi_change_points(spark, folder).groupBy().sum("days").first()[0] == days
