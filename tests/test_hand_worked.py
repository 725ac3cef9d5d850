"""Campaign, trend, quality and forecast queries against rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adkpi.functions import csvfields
from adkpi.operators import campaigns, fitting, periods, quality, trends
from tests.helpers import d, raw_rows


@pytest.fixture(scope="module")
def spends(spark):
    """Ties, a NULL campaign, a refund and a day without rows."""
    return raw_rows(spark, [
        {"date": "2025-07-01", "campaign": "a", "spend": 50.0, "conversions": 5},
        {"date": "2025-07-02", "campaign": "b", "spend": 20.0, "conversions": 4},
        {"date": "2025-07-02", "campaign": None, "spend": 20.0, "conversions": 0},
        {"date": "2025-07-04", "campaign": "c", "spend": 20.0, "conversions": 1},
        {"date": "2025-07-04", "campaign": "d", "spend": -10.0, "conversions": 0},
        {"date": None, "campaign": "a", "spend": None},
    ])


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_pareto_ranks_have_no_gaps(spark, spends, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = sorted(tuple(r) for r in campaigns.spend_pareto_campaigns(spends).collect())
        many = spark.range(3000).selectExpr("'x' account", "cast(id as string) campaign", "1 + id % 700 / 100D spend")
        ranks = sorted(r["rank"] for r in campaigns.spend_pareto_campaigns(many).collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == [(1, "A", "a", 50.0, 0.5), (2, "A", None, 20.0, 0.7), (3, "A", "b", 20.0, 0.9)]
    assert len(ranks) > 1000 and ranks == list(range(1, len(ranks) + 1))


def test_changes_need_the_day_before(spends):
    got = {r.date.day: (r.spend, r.prev_spend, r.spend_change_pct) for r in trends.day_over_day_change(spends).collect()}
    assert got == {1: (50.0, None, None), 2: (40.0, 50.0, pytest.approx(-0.2)), 4: (10.0, None, None)}


def test_new_campaigns(spends):
    got = {r.date.day: (r.active_campaigns, r.new_campaigns, r.new_spend) for r in campaigns.new_campaigns_daily(spends).collect()}
    assert got == {1: (1, 1, 50.0), 2: (2, 2, 40.0), 4: (2, 2, 10.0)}


def test_stopped_campaign_keeps_its_last_date(spark):
    rows = raw_rows(spark, [
        {"date": "2025-07-31", "campaign": "on", "spend": 1.0}, {"date": "2025-06-20", "campaign": "on", "spend": 1.0},
        {"date": "2025-06-20", "campaign": "off", "spend": 3.0, "conversions": 2},
        {"date": "2025-06-25", "campaign": "off", "spend": 4.0}, {"date": "2025-03-01", "campaign": "off", "spend": 9.0},
        {"date": "2025-06-25", "campaign": "refunded", "spend": -4.0}, {"date": "2025-03-01", "campaign": "old", "spend": 9.0},
    ])
    assert [tuple(r) for r in campaigns.stopped_campaigns(rows).collect()] == [("A", "off", 7.0, 2, d("2025-06-25"))]


def test_changes_without_each_platform(spark):
    raw = raw_rows(spark, [
        {"date": "2025-05-10", "platform": "search", "spend": 100.0, "conversions": 10},
        {"date": "2025-05-31", "platform": "audio", "spend": 50.0, "conversions": 0},
        {"date": "2025-06-01", "platform": "search", "spend": 120.0, "conversions": 10},
        {"date": "2025-06-30", "platform": None, "spend": 80.0, "conversions": 10},
    ])
    rows = periods.kpi_change_drivers(raw).where("dimension = 'platform'").collect()
    got = {r.value: (r.spend_l30, r.conv_p30, r.cac_delta_pct, r.cac_delta_without) for r in rows}
    assert got == {
        "search": (120.0, 10, pytest.approx(-1 / 3), None),
        "audio": (0.0, 0, pytest.approx(-1 / 3), 0.0),
        None: (80.0, 0, pytest.approx(-1 / 3), pytest.approx(-0.2)),
    }


def test_exact_duplicates_are_found(spark):
    row = {"date": "2025-07-01", "spend": 1.0}
    found = quality.exact_duplicate_rows(raw_rows(spark, [row, row, {**row, "spend": 2.0}])).collect()
    assert len(found) == 1 and found[0]["spend"] == 1.0


def test_forecast_covers_sparse_and_missing_platforms(spark):
    days = [dt.date(2025, 5, 1) + dt.timedelta(days=i) for i in range(91)]
    rows = raw_rows(spark, [
        *({"date": x, "platform": "search", "spend": 10.0 + 7 * (x.weekday() == 0), "conversions": 2} for x in days),
        *({"date": x, "platform": None, "spend": 6.0} for x in days),
        {"date": "2024-01-01", "platform": "audio", "spend": 5.0},
    ])
    got = fitting.spend_forecast(rows).collect()
    by_platform = {p: sorted(r.horizon_day for r in got if r.platform == p) for p in ("search", None, "audio")}
    assert by_platform == dict.fromkeys(by_platform, list(range(1, 31))) and len(got) == 90
    assert {r.spend_forecast for r in got if r.platform is None} == {6.0}
    assert {r.spend_forecast for r in got if r.platform == "audio"} == {0.0}
    monday = [r.spend_forecast for r in got if r.platform == "search" and r.date.weekday() == 0]
    assert monday == [pytest.approx((13 * 17 + 4 * 10) / 17)] * len(monday) and monday
    assert fitting.spend_forecast(rows.limit(0)).count() == 0


def test_long_fields_and_number_forms(spark):
    line = 'x,"' + 'a""b,' * 40_000 + '",y'
    values = [(line, "1e3", "1e999"), ('"open', "1.5", "-2.5e1"), ("a,b", "12.0", "Infinity"), ("", "1.5e1", ".5")]
    got = spark.createDataFrame(values, "line string, n string, spend string").select(
        csvfields.field_count("line").alias("fields"), csvfields.parse_count("n").alias("n"), csvfields.parse_spend("spend").alias("s")
    )
    assert [tuple(r) for r in got.collect()] == [(3, 1000, None), (-1, None, -25.0), (2, 12, None), (1, 15, 0.5)]
