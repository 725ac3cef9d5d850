"""Sketch estimates stay within their stated bounds of the exact figures."""

import math
import os

import pytest
from pyspark.sql import functions as F

from adkpi.operators import approx, fitting, models
from adkpi.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def raw(request, spark, data_root):
    return tables.ads_spend_raw(spark, os.path.join(data_root, request.param))


def test_distinct_campaigns_within_five_percent(raw):
    exact = (
        raw.where("date is not null and campaign is not null")
        .groupBy("date").agg(F.count_distinct(F.struct("account", "campaign")).alias("n"))
    )
    joined = approx.approx_distinct_campaigns_daily(raw).join(exact, "date", "full").collect()
    assert joined and all(r.n is not None and r.campaigns_estimate is not None for r in joined)
    assert all(abs(r.campaigns_estimate - r.n) <= 0.05 * r.n for r in joined)


def test_cac_quantiles_rank_bounds(raw):
    daily = models.kpi_daily_by(raw.where("date is not null"), "platform").where("cac is not null")
    values = {}
    for r in daily.collect():
        values.setdefault(r.platform, []).append(r.cac)
    got = {r.platform: r for r in approx.approx_cac_quantiles(raw).collect()}
    assert set(got) == set(values)
    for platform, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[platform].days == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, got[platform].p50_cac), (0.9, got[platform].p90_cac)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_heavy_accounts(raw):
    total = raw.count()
    exact = {r.account: r["count"] / total for r in raw.groupBy("account").count().collect()}
    got = {r.account: r for r in approx.approx_heavy_accounts(raw).collect()}
    assert all(a in got for a, s in exact.items() if s >= 0.05)
    assert all(exact[a] >= 0.04 for a in got)
    assert all(abs(got[a].rows_estimate - exact[a] * total) <= 0.005 * total for a in got)


def test_forecast_beats_flat_mean_on_held_out_month(spark, raw):
    """Fit on all but the last 30 days, forecast them, and compare with the actual spend."""
    max_d = raw.agg(F.max("date")).first()[0]
    cutoff = F.date_sub(F.lit(max_d), 30)
    train = raw.where(F.col("date") <= cutoff)
    actual = raw.where(F.col("date") > cutoff).groupBy("platform", "date").agg(F.sum("spend").alias("actual"))
    fc = fitting.spend_forecast(train)
    hist = train.where(F.col("date") > F.date_sub(cutoff, 91)).groupBy("platform", "date").agg(F.sum("spend").alias("s"))
    flat = hist.groupBy("platform").agg(F.avg("s").alias("flat"))
    j = fc.join(actual, ["platform", "date"]).join(flat, "platform").where("actual is not null")
    err = j.agg(
        F.sum(F.abs(F.col("spend_forecast") - F.col("actual"))).alias("model"),
        F.sum(F.abs(F.col("flat") - F.col("actual"))).alias("flat"),
        F.sum(F.abs("actual")).alias("scale"),
    ).first()
    assert err.scale and err.model < err.flat


def test_response_curve_recovers_a_known_elasticity(spark):
    rows = []
    for i in range(1, 21):
        spend = float(10 * i)
        conv = int(round(2.0 * spend ** 0.5))
        rows.append((f"2025-07-{i:02d}", "A", "c1", spend, conv))
    raw = spark.createDataFrame(rows, "d string, account string, campaign string, spend double, conversions bigint").select(
        F.to_date("d").alias("date"), "account", "campaign", "spend", "conversions"
    )
    r = fitting.roas_response_curves(raw).first()
    assert r.days == 20 and abs(r.elasticity - 0.5) < 0.05 and abs(r.scale - 2.0) < 0.3 and r.r2 > 0.95
