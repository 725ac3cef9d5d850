"""Parsing landed CSV deliveries: positions, quoting, missing markers, strict types."""

import datetime as dt

import pytest

from adkpi.operators import models, ranges
from adkpi.sources import landing
from tests.helpers import d, lines_of

ARRIVED = dt.datetime(2025, 7, 5, 8, 0, 0)
# A delivery whose header names are wrong on purpose (made up for the test).
DELIVERY = [
    "d,p,a,c,co,de,s,cl,im,cv",
    "2025-07-01,search,A,c1,US,mobile,100.0,10,1000,2",
    "2025-07-01,search,A,c1,US,mobile,50.0,5,500,1",
    "2025-07-01,social,A,c2,NA,desktop,50.0,,,",
    '2025-07-02,search,A,"c ""x"", y",US,mobile,80.0,3.0,800,0',
    "2025-07-03,search,A,c1,US,mobile,0.0,1,100,1",
    "2025-07-04,search,A,c1,US,mobile,NaN,2,200,2",
]


def scan(spark, *files):
    return landing.csv_scan(lines_of(spark, files))


def test_delivery_rows_and_models(spark):
    rows = scan(spark, ("f1.csv", ARRIVED, DELIVERY))
    got = sorted(rows.collect(), key=lambda r: r.line_no)
    assert len(got) == 6
    assert got[2].country is None and (got[2].clicks, got[2].impressions, got[2].conversions) == (0, 0, 0)
    assert got[3].campaign == 'c "x", y' and got[3].clicks == 3
    assert got[5].spend is None
    raw = rows.drop("file_name", "line_no")
    assert models.fact_ads_daily(raw).count() == 5
    k = {r.date: r for r in models.kpi_daily(raw).collect()}
    assert (k[d("2025-07-01")].spend, k[d("2025-07-01")].conversions) == (200.0, 3)
    assert k[d("2025-07-02")].cac is None and k[d("2025-07-02")].roas == 0
    assert k[d("2025-07-03")].cac == 0 and k[d("2025-07-03")].roas is None
    assert k[d("2025-07-04")].spend is None and k[d("2025-07-04")].revenue == 200
    m = ranges.range_metrics(raw, "2025-07-01", "2025-07-30").first()
    assert (m.spend, m.conversions) == (280.0, 6)
    assert m.cac == pytest.approx(46.666667, abs=1e-6) and m.roas == pytest.approx(2.142857, abs=1e-6)


@pytest.mark.parametrize("text,date,valid", [
    ("07/02/2025", "2025-07-02", True),
    ("7/2/2025", "2025-07-02", True),
    ("2025-07-02 10:00:00", "2025-07-02", True),
    ("2025-07-02", "2025-07-02", True),
    ("NA", None, True),
    ("", None, True),
    ("soon", None, False),
    ("2025-13-01", None, False),
    ("2025-02-30", None, False),
    ("25/07/2025", None, False),
    (" 2025-07-02", None, False),
    ("2025-07-02 25:00:00", None, False),
])
def test_normalize_date(spark, text, date, valid):
    lines = lines_of(spark, [("f.csv", ARRIVED, ["h", f"{text},search,A,c1,US,mobile,1.0,1,1,1"])])
    r = landing.normalize_date(lines).first()
    assert (r.date_text, r.date, r.valid) == (text, d(date), valid)


# Deliberately corrupted lines, made up for the test.
@pytest.mark.parametrize("line,bad", [
    ("soon,search,A,c1,US,mobile,1.0,1,1,1", ["date"]),
    ("2025-07-02,search,A,c1,US,mobile,abc,1,1,1", ["spend"]),
    ('2025-07-02,search,A,c1,US,mobile,"12,50",1,1,1', ["spend"]),
    ("2025-07-02,search,A,c1,US,mobile,1.0,1.5,1,1", ["clicks"]),
    ("2025-07-02,search,A,c1,US,mobile,1.0,1,ten,3-4", ["impressions", "conversions"]),
    ("2025-07-02,search,A,c1,US,mobile,1.0,1,1", ["fields"]),
    ("2025-07-02,search,A,c1,US,mobile,1.0,1,1,1,1", ["fields"]),
    ('2025-07-02,search,A,"c1,US,mobile,1.0,1,1,1', ["fields"]),
])
def test_bad_values_reject_the_file(spark, line, bad):
    lines = lines_of(spark, [
        ("bad.csv", ARRIVED, ["h", "2025-07-01,search,A,c1,US,mobile,1.0,1,1,1", line]),
        ("good.csv", ARRIVED, ["h", "2025-07-01,search,A,c1,US,mobile,1.0,1,1,1"]),
    ])
    assert {r.file_name for r in landing.csv_scan(lines).collect()} == {"good.csv"}
    q = landing.quarantine(lines).collect()
    assert len(q) == 1 and q[0].bad_fields == bad and q[0].line_no == 3
    rep = {r.file_name: r for r in landing.file_report(lines).collect()}
    assert not rep["bad.csv"].valid and rep["bad.csv"].first_bad_line == 3 and rep["bad.csv"].bad_field == bad[0]
    assert rep["good.csv"].valid and rep["good.csv"].first_bad_line is None


def test_first_line_empty_lines_and_markers(spark):
    # Made-up deliveries: one without a header, one with a byte-order mark and odd values.
    lines = lines_of(spark, [
        # No header: the first data line is dropped all the same.
        ("noheader.csv", ARRIVED, ["2025-07-01,search,A,c1,US,mobile,1.0,1,1,1", "2025-07-02,search,A,c1,US,mobile,2.0,1,1,1", ""]),
        ("﻿bom.csv", ARRIVED, ["﻿date,platform", ",,,,,,,,,", '"2025-07-03","Search ","A","c1"," US","Mobile","NULL","#N/A","12.0","None"']),
    ])
    got = {(r.file_name, r.line_no): r for r in landing.csv_scan(lines).collect()}
    assert set(got) == {("noheader.csv", 2), ("﻿bom.csv", 2), ("﻿bom.csv", 3)}
    empty = got[("﻿bom.csv", 2)]
    assert empty.date is None and empty.platform is None and empty.clicks == 0
    q = got[("﻿bom.csv", 3)]
    assert (q.platform, q.country, q.device, q.spend, q.clicks, q.impressions, q.conversions) == (
        "Search ", " US", "Mobile", None, 0, 12, 0
    )
    rep = {r.file_name: r for r in landing.file_report(lines).collect()}
    assert (rep["noheader.csv"].lines, rep["noheader.csv"].data_rows) == (3, 1)


def test_landing_folder_reader(spark, scratch):
    import os
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "ads_1.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(DELIVERY) + "\n")
    lines = landing.read_landing_files(spark, folder)
    assert lines.count() == len(DELIVERY)
    assert landing.csv_scan(lines).count() == 6
