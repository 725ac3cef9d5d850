"""KPI rules on hand-built rows: guards, NULL handling, windows and rounding."""

import pytest

from adkpi.operators import models, periods, ranges
from tests.helpers import d, raw_rows


def two_day(spark, prior, last):
    (sp, cp), (sl, cl) = prior, last
    return raw_rows(spark, [
        {"date": "2025-06-01", "spend": sp, "conversions": cp},
        {"date": "2025-07-30", "spend": sl, "conversions": cl},
    ])


RATIOS = ["cac_l30", "roas_l30", "cac_p30", "roas_p30", "cac_delta_pct", "roas_delta_pct"]
N = None
CASES = [
    # prior (spend, conv), last (spend, conv), SQL rules, report rules
    ((200.0, 2), (150.0, 3), (50, 2, 100, 1, -0.5, 1), (50, 2, 100, 1, -0.5, 1)),
    ((200.0, 0), (150.0, 3), (50, 2, N, 0, N, N), (50, 2, N, 0, N, N)),
    ((0.0, 2), (150.0, 3), (50, 2, 0, N, N, N), (50, 2, 0, N, N, N)),
    ((200.0, 2), (N, 3), (N, N, 100, 1, N, N), (0, N, 100, 1, -1, N)),
    ((-200.0, 2), (150.0, 3), (50, 2, -100, -1, 1.5, 3), (50, 2, -100, N, 1.5, N)),
]


def approx_row(row, cols):
    return tuple(None if row[c] is None else pytest.approx(row[c]) for c in cols)


@pytest.mark.parametrize("prior,last,sql_rules,report_rules", CASES)
def test_sql_and_report_rules(spark, prior, last, sql_rules, report_rules):
    raw = two_day(spark, prior, last)
    got_sql = periods.compare_30d(raw).first()
    assert tuple(got_sql[c] for c in RATIOS) == approx_row(dict(zip(RATIOS, sql_rules)), RATIOS)
    got_rep = periods.compare_30d_report(raw).first()
    assert tuple(got_rep[c] for c in RATIOS) == approx_row(dict(zip(RATIOS, report_rules)), RATIOS)
    s = periods.compare_30d_summary(raw).first()
    summary = (s.last_30d.CAC, s.last_30d.ROAS, s.prior_30d.CAC, s.prior_30d.ROAS, s.delta_pct.CAC, s.delta_pct.ROAS)
    assert summary == approx_row(dict(zip(RATIOS, report_rules)), RATIOS)


@pytest.mark.parametrize("min_d,l30_start,p30_start,p30_end", [
    ("2025-05-01", "2025-07-01", "2025-06-01", "2025-06-30"),
    ("2025-06-01", "2025-07-01", "2025-06-01", "2025-06-30"),
    ("2025-06-21", "2025-07-01", "2025-06-21", "2025-06-30"),
    ("2025-06-30", "2025-07-01", "2025-06-30", "2025-06-30"),
    ("2025-07-01", "2025-07-01", "2025-07-01", "2025-06-30"),
    ("2025-07-30", "2025-07-30", "2025-07-30", "2025-07-29"),
])
def test_comparison_windows(spark, min_d, l30_start, p30_start, p30_end):
    raw = raw_rows(spark, [{"date": min_d, "spend": 1.0}, {"date": "2025-07-30", "spend": 1.0}, {"date": None}])
    w = periods.windows_of(raw).first()
    assert (w.max_d, w.min_d, w.l30_start, w.l30_end, w.p30_start, w.p30_end) == (
        d("2025-07-30"), d(min_d), d(l30_start), d("2025-07-30"), d(p30_start), d(p30_end)
    )


def test_no_dated_rows(spark):
    raw = raw_rows(spark, [{"date": None, "spend": 5.0, "conversions": 1}])
    row = periods.compare_30d(raw).collect()
    assert len(row) == 1 and row[0].spend_l30 == 0 and row[0].conv_p30 == 0 and row[0].cac_l30 is None
    assert periods.compare_30d_report(raw).count() == 0
    s = periods.compare_30d_summary(raw).collect()
    assert len(s) == 1 and s[0].error and s[0].ranges is None and s[0].last_30d is None
    w = periods.windows_of(raw).first()
    assert w.max_d is None and w.p30_start is None


def test_report_rounds_half_even_after_changes(spark):
    raw = raw_rows(spark, [
        {"date": "2025-06-01", "spend": 3.0, "conversions": 1},
        {"date": "2025-07-30", "spend": 2.0, "conversions": 3},
    ])
    r = periods.compare_30d_report(raw).first()
    assert r.cac_l30 == 0.666667 and r.cac_p30 == 3.0
    assert r.cac_delta_pct == round((2 / 3 - 3) / 3, 6)


def test_kpi_daily_rules(spark):
    raw = raw_rows(spark, [
        {"date": "2025-07-01", "spend": 100.0, "conversions": 2},
        {"date": "2025-07-01", "spend": 100.0, "conversions": 1},
        {"date": "2025-07-02", "spend": 80.0, "conversions": 0},
        {"date": "2025-07-03", "spend": 0.0, "conversions": 1},
        {"date": "2025-07-04", "spend": None, "conversions": 2},
        {"date": "2025-07-05", "spend": -10.0, "conversions": None},
        {"date": None, "spend": 7.0, "conversions": 1},
    ])
    got = {r.date: r for r in models.kpi_daily(raw).collect()}
    assert got[d("2025-07-01")].cac == pytest.approx(200 / 3) and got[d("2025-07-01")].roas == 1.5
    assert got[d("2025-07-02")].cac is None and got[d("2025-07-02")].roas == 0
    assert got[d("2025-07-03")].cac == 0 and got[d("2025-07-03")].roas is None
    assert got[d("2025-07-04")].spend is None and got[d("2025-07-04")].revenue == 200 and got[d("2025-07-04")].cac is None
    assert got[d("2025-07-05")].conversions is None and got[d("2025-07-05")].roas is None
    assert got[None].spend == 7.0


@pytest.mark.parametrize("start,end,spend,conv,cac,roas", [
    ("2025-07-01", "2025-07-30", 280.0, 6, 280 / 6, 600 / 280),
    ("2025-07-04", "2025-07-04", None, 2, None, None),
    ("2025-08-01", "2025-08-31", None, None, None, None),
    ("2025-07-04", "2025-07-01", None, None, None, None),
])
def test_range_metrics_one_row(spark, start, end, spend, conv, cac, roas):
    raw = raw_rows(spark, [
        {"date": "2025-07-01", "spend": 200.0, "conversions": 3},
        {"date": "2025-07-02", "spend": 80.0, "conversions": 0},
        {"date": "2025-07-03", "spend": 0.0, "conversions": 1},
        {"date": "2025-07-04", "spend": None, "conversions": 2},
        {"date": None, "spend": 999.0, "conversions": 9},
    ])
    rows = ranges.range_metrics(raw, start, end).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.spend, r.conversions) == (spend, conv)
    assert r.cac == (None if cac is None else pytest.approx(cac)) and r.roas == (None if roas is None else pytest.approx(roas))


def test_range_metrics_rejects_bad_dates(spark):
    raw = raw_rows(spark, [{"date": "2025-07-01", "spend": 1.0}])
    for bad in ["2025-02-30", "07/01/2025", "yesterday", ""]:
        with pytest.raises(ValueError):
            ranges.range_metrics(raw, bad, "2025-07-30")


def test_metrics_endpoint_validation_and_payload(spark):
    raw = raw_rows(spark, [
        {"date": "2025-07-01", "spend": 200.0, "conversions": 3},
        {"date": "2025-07-04", "spend": None, "conversions": 2},
    ])
    req = spark.createDataFrame(
        [(1, None, "2025-07-01", "2025-07-30"), (2, None, "2025-07-04", "2025-07-04"),
         (3, None, "2025-07-04", "2025-07-01"), (4, None, "2025-02-30", "2025-03-01"),
         (5, None, None, "2025-07-01"), (6, None, " 2025-07-01", "2025-07-02"), (7, None, "2025-8-1", "2025-08-02")],
        "request_id long, requested_at timestamp, start string, `end` string",
    )
    got = {r.request_id: r for r in ranges.metrics_endpoint(req, raw).collect()}
    assert got[1].spend == 200.0 and got[1].conversions == 5 and got[1].error is None
    assert got[2].spend == 0.0 and got[2].conversions == 2 and got[2].cac is None and got[2].roas is None
    assert got[3].spend == 0.0 and got[3].conversions == 0 and got[3].error is None
    for i in (4, 5, 6, 7):
        assert got[i].error == "invalid date" and got[i].spend is None
    payload = {r.request_id: r.json for r in ranges.metrics_payload_json(ranges.metrics_endpoint(req, raw)).collect()}
    assert '"cac":null' in payload[2] and '"start":"2025-07-04"' in payload[2]


def test_custom_periods_overlap_and_inversion(spark):
    raw = raw_rows(spark, [
        {"date": "2025-07-01", "spend": 10.0, "conversions": 2},
        {"date": "2025-07-05", "spend": 30.0, "conversions": 1},
        {"date": None, "spend": 99.0, "conversions": 9},
    ])
    r = periods.compare_custom_periods(raw, "2025-07-01", "2025-07-05", "2025-07-05", "2025-07-01").first()
    assert (r.spend_a, r.conv_a, r.spend_b, r.conv_b) == (40.0, 3, 0.0, 0)
    assert r.cac_b is None and r.roas_b is None and r.cac_delta_pct is None
    r = periods.compare_custom_periods(raw, "2025-07-01", "2025-07-05", "2025-07-05", "2025-07-09").first()
    assert (r.spend_b, r.conv_b, r.cac_b) == (30.0, 1, 30.0)
    assert r.cac_delta_pct == pytest.approx((40 / 3 - 30) / 30)


def test_gaps_and_filled_calendar(spark):
    from adkpi.operators import trends
    raw = raw_rows(spark, [
        {"date": "2025-07-01", "spend": 1.0, "conversions": 1},
        {"date": "2025-07-02", "spend": None, "conversions": None},
        {"date": "2025-07-06", "spend": 2.0, "conversions": 0},
        {"date": "2025-07-08", "spend": 3.0, "conversions": 1},
        {"date": None, "spend": 5.0},
    ])
    gaps = [(g.gap_start, g.gap_end, g.missing_days) for g in trends.kpi_date_gaps(raw).orderBy("gap_start").collect()]
    assert gaps == [(d("2025-07-03"), d("2025-07-05"), 3), (d("2025-07-07"), d("2025-07-07"), 1)]
    filled = {r.date: r for r in trends.kpi_daily_filled(raw).collect()}
    assert len(filled) == 8
    assert filled[d("2025-07-02")].has_rows and filled[d("2025-07-02")].spend == 0.0
    assert not filled[d("2025-07-04")].has_rows and filled[d("2025-07-04")].revenue == 0.0
    rolled = {r.date: r for r in trends.kpi_rolling_7d(raw).collect()}
    assert rolled[d("2025-07-08")].spend == 5.0 and rolled[d("2025-07-08")].conversions == 1
    assert rolled[d("2025-07-02")].spend == 1.0


def test_metrics_without_dated_rows(spark):
    raw = raw_rows(spark, [{"date": None, "spend": 4.0, "conversions": 1}])
    req = spark.createDataFrame(
        [(1, None, "0001-01-01", "9999-12-31"), (2, None, "2025-07-01", "2025-07-02")],
        "request_id long, requested_at timestamp, start string, `end` string",
    )
    got = {r.request_id: r for r in ranges.metrics_endpoint(req, raw).collect()}
    assert all(got[i].spend == 0.0 and got[i].conversions == 0 and got[i].error is None for i in (1, 2))
    assert ranges.request_day_pairs(req, raw).count() == 0
