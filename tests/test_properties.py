"""Properties over generated rows: level totals, window shape, rule agreement, reload idempotence."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adkpi.operators import models, periods, upsert
from tests.helpers import raw_rows

DAY0 = dt.date(2025, 5, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

row_strategy = st.fixed_dictionaries({
    "date": st.one_of(st.none(), st.integers(0, 120).map(lambda i: (DAY0 + dt.timedelta(days=i)).isoformat())),
    "platform": st.sampled_from(["search", "Search", "search ", None, ""]),
    "country": st.sampled_from(["US", "", None, "us"]),
    "spend": st.one_of(st.none(), st.sampled_from([0.0, -2.5, 0.25, 10.0, 99.75])),
    "conversions": st.one_of(st.none(), st.integers(0, 5)),
})


@SETTINGS
@given(rows=st.lists(row_strategy, min_size=1, max_size=25))
def test_totals_agree_across_levels(spark, rows):
    raw = raw_rows(spark, rows)
    total = raw.agg(F.sum("spend"), F.sum("conversions")).first()
    fact = models.fact_ads_daily(raw).agg(F.sum("spend"), F.sum("conversions")).first()
    daily = models.kpi_daily(raw).agg(F.sum("spend"), F.sum("conversions")).first()
    for a, b in ((total, fact), (total, daily)):
        assert (a[0] is None and b[0] is None) or a[0] == pytest.approx(b[0])
        assert a[1] == b[1]


@SETTINGS
@given(span=st.integers(1, 120))
def test_windows_adjacent_and_disjoint(spark, span):
    raw = raw_rows(spark, [{"date": DAY0.isoformat(), "spend": 1.0},
                           {"date": (DAY0 + dt.timedelta(days=span - 1)).isoformat(), "spend": 1.0}])
    w = periods.resolve_windows(raw)
    assert w.l30_end == w.max_d and w.p30_end == w.l30_start - dt.timedelta(days=1)
    assert (w.l30_end - w.l30_start).days + 1 == min(30, span)
    assert w.p30_start >= w.min_d or w.p30_start == w.p30_end + dt.timedelta(days=1)
    assert (w.p30_end - w.p30_start).days + 1 == max(0, min(30, span - 30))


@SETTINGS
@given(rows=st.lists(st.fixed_dictionaries({
    "date": st.integers(0, 90).map(lambda i: (DAY0 + dt.timedelta(days=i)).isoformat()),
    "spend": st.sampled_from([0.25, 1.0, 7.5, 40.0]),
    "conversions": st.integers(1, 4),
}), min_size=1, max_size=25))
def test_sql_and_report_rules_agree_on_clean_data(spark, rows):
    raw = raw_rows(spark, rows)
    sql = periods.compare_30d(raw).first()
    rep = periods.compare_30d_report(raw).first()
    for c in ["spend_l30", "conv_l30", "rev_l30", "spend_p30", "conv_p30", "rev_p30"]:
        assert float(sql[c]) == pytest.approx(rep[c])
    for c in periods.RATIO_COLUMNS:
        assert (sql[c] is None) == (rep[c] is None)
        if sql[c] is not None:
            assert rep[c] == pytest.approx(round(sql[c], 6), abs=1e-6)


@SETTINGS
@given(rows=st.lists(st.fixed_dictionaries({
    "date": st.integers(0, 10).map(lambda i: (DAY0 + dt.timedelta(days=i)).isoformat()),
    "country": st.sampled_from(["US", "", None]),
    "spend": st.one_of(st.none(), st.sampled_from([0.0, 1.5, 8.0])),
    "conversions": st.integers(0, 3),
}), min_size=1, max_size=15))
def test_reloading_a_dated_batch_changes_only_lineage(spark, rows):
    stored = raw_rows(spark, rows)
    batch = stored.select("*", F.lit("again.csv").alias("file_name"), F.lit(dt.datetime(2025, 9, 1)).alias("arrived_at"))
    again = upsert.replace_by_key(stored, batch, dt.datetime(2025, 9, 1, 6))
    cols = ["date", "platform", "account", "campaign", "country", "device", "spend", "clicks", "impressions", "conversions"]
    assert sorted(map(tuple, again.select(cols).collect()), key=repr) == sorted(map(tuple, stored.select(cols).collect()), key=repr)
    assert {r.source_file_name for r in again.collect()} == {"again.csv"}
