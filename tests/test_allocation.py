"""Forecast accuracy and budget reallocation against plain versions, on rows made up for the tests."""

import datetime as dt
import os
import random

import pytest

from adkpi.operators import fitting
from adkpi.plans import analytics
from adkpi.sources import tables
from tests.helpers import raw_rows


def test_later_rows_never_change_an_origin(spark, data_root):
    raw = tables.ads_spend_raw(spark, os.path.join(data_root, "sf0.001")).cache()
    found = {(r.origin, r.platform): r for r in fitting.spend_forecast_accuracy(raw).collect()}
    last = raw.selectExpr("max(date)").first()[0]
    origins = sorted({o for o, _ in found}, reverse=True)
    assert origins[0] == last - dt.timedelta(days=30) and len(origins) > 15
    for origin in (origins[0], origins[7]):
        known = raw.where(f"date <= '{origin}'")
        totals = {r.platform: r.s for r in fitting.spend_forecast(known).groupBy("platform").agg({"spend_forecast": "sum"}).toDF("platform", "s").collect()}
        assert {p for o, p in found if o == origin} == set(totals)
        for platform, total in totals.items():
            row = found[origin, platform]
            held = raw.where(raw.platform.eqNullSafe(platform) & raw.date.between(origin + dt.timedelta(1), origin + dt.timedelta(30)))
            assert row.forecast_spend == pytest.approx(total) and row.actual_spend == pytest.approx(held.selectExpr("sum(spend)").first()[0] or 0)


def test_too_little_data_gives_no_origin(spark):
    for rows in ([], [{"date": None, "spend": 1.0}], [{"date": "2025-07-01", "spend": 1.0}, {"date": "2025-08-20", "spend": 1.0}]):
        assert fitting.spend_forecast_accuracy(raw_rows(spark, rows)).count() == 0


def best_by_small_moves(rows, step=0.002):
    """Spend moved in small amounts to where it brings most, from everyone's least."""
    spend = [0.5 * r[3] for r in rows]
    left, unit = sum(r[3] for r in rows) / 2, step * sum(r[3] for r in rows) / len(rows)
    gain = lambda i: rows[i][2] * ((spend[i] + unit) ** rows[i][1] - spend[i] ** rows[i][1])
    while left >= unit:
        i = max((i for i, r in enumerate(rows) if spend[i] + unit <= 1.5 * r[3]), key=gain)
        spend[i] += unit
        left -= unit
    return sum(r[2] * s ** r[1] for r, s in zip(rows, spend))


def test_reallocation_brings_as_much_as_a_plain_search(spark):
    rng = random.Random(5)
    for n in (1, 2, 9):
        rows = [(f"c{i}", rng.uniform(0.05, 0.95), rng.uniform(0.1, 50), rng.uniform(1, 4000)) for i in range(n)]
        df = spark.createDataFrame([(None, *r) for r in rows], "account string, campaign string, elasticity double, scale double, current_spend double")
        got = fitting.reallocate_budget(df).collect()
        assert sum(r.proposed_spend for r in got) == pytest.approx(sum(r[3] for r in rows), rel=1e-4)
        assert all(0.4999 <= r.proposed_spend / r.current_spend <= 1.5001 for r in got)
        assert sum(r.proposed_conversions for r in got) >= 0.999 * best_by_small_moves(rows)
    assert fitting.reallocate_budget(df.limit(0)).count() == 0


def test_reallocation_never_loses_conversions(spark, data_root):
    rows = analytics.budget_reallocation(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and sum(r.proposed_conversions for r in rows) >= 0.999 * sum(r.current_conversions for r in rows)
