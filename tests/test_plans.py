"""Physical plans: pushed filters, pruned columns, broadcasts of one-row inputs, no Python UDFs."""

import os

import pytest

from adkpi.plans import analytics, ingest, published, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_range_filter_reaches_the_scan(spark, folder):
    p = plan(reports.range_metrics(spark, folder))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-07-01), LessThanOrEqual(date,2025-07-30)]" in p
    assert "ReadSchema: struct<date:date,spend:double,conversions:bigint>" in p


def test_flagship_reads_only_the_windows(spark, folder):
    p = plan(reports.compare_30d(spark, folder))
    assert "ReadSchema: struct<date:date,spend:double,conversions:bigint>" in p
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-08-02), LessThanOrEqual(date,2025-09-30)" in p
    assert "Join" not in p and p.count("Exchange") == 1


def test_kpi_daily_is_one_partial_and_one_final_aggregate(spark, folder):
    p = plan(reports.kpi_daily(spark, folder))
    assert p.count("HashAggregate") == 2 and p.count("Exchange") == 1


def test_the_fact_grain_is_summed_after_the_shuffle_only(spark, folder, tmp_path):
    published.publish_models(spark, os.path.join(folder, "ads_spend_raw.parquet"), str(tmp_path))
    reader = spark.newSession()
    published.use_published_models(reader, str(tmp_path))
    for fact in (reports.fact_ads_daily(spark, folder), reports.fact_kpi_ratios(spark, folder), reader.table("fact_ads_daily")):
        p = plan(fact)
        assert p.count("Exchange") == 1 and "HashAggregate" not in p.split("Exchange")[1]


def test_top_k_per_day_limits_before_the_shuffle(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = reports_plan = plan(analytics.top_campaigns_per_day(spark, folder))
        assert "WindowGroupLimit" in reports_plan, p
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", [
    reports.compare_30d, reports.metrics_endpoint, reports.answer_questions, reports.range_join,
    analytics.spend_pareto_campaigns, analytics.dimension_variants, analytics.kpi_rollup_cube,
    ingest.csv_scan, ingest.landing_file_report, ingest.restatement_impact_by_date,
])
def test_no_python_in_the_plan(spark, folder, job):
    p = plan(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p
