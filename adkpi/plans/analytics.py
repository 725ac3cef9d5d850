"""Read-only analytics jobs: trends, campaigns, data quality, sketches and fits."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adkpi.operators import approx, campaigns, fitting, levels, quality, ranges, summaries, trends
from adkpi.session import run_dir
from adkpi.sources import tables


def _raw(spark, data_dir):
    return tables.ads_spend_raw(spark, data_dir)


def kpi_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.kpi_weekly(_raw(spark, data_dir))


def kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.kpi_monthly(_raw(spark, data_dir))


def kpi_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.kpi_rolling_7d(_raw(spark, data_dir))


def kpi_rolling_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.kpi_rolling_30d(_raw(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.day_over_day_change(_raw(spark, data_dir))


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.week_over_week_change(_raw(spark, data_dir))


def kpi_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.kpi_daily_filled(_raw(spark, data_dir))


def kpi_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.kpi_date_gaps(_raw(spark, data_dir))


def daily_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_spend_anomalies(_raw(spark, data_dir))


def campaign_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.campaign_lifespan(_raw(spark, data_dir))


def campaign_spend_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.campaign_spend_to_date(_raw(spark, data_dir))


def top_campaigns_last_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.top_campaigns_last_30d(_raw(spark, data_dir))


def worst_cac_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.worst_cac_campaigns(_raw(spark, data_dir))


def top_campaigns_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.top_campaigns_per_day(_raw(spark, data_dir))


def spend_pareto_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.spend_pareto_campaigns(_raw(spark, data_dir))


def new_campaigns_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.new_campaigns_daily(_raw(spark, data_dir))


def stopped_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.stopped_campaigns(_raw(spark, data_dir))


def platform_spend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.platform_spend_pivot(_raw(spark, data_dir))


def spend_share_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.spend_share_by_platform(_raw(spark, data_dir))


def kpi_rollup_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.kpi_rollup_cube(_raw(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_key_report(_raw(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(_raw(spark, data_dir))


def null_empty_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_empty_key_collisions(_raw(spark, data_dir))


def dimension_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dimension_variants(_raw(spark, data_dir))


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_restatements(_raw(spark, data_dir))


def lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lineage_summary(_raw(spark, data_dir))


def undated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.undated_rows_report(_raw(spark, data_dir))


def refund_rows_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.refund_rows_by_account(_raw(spark, data_dir))


def approx_distinct_campaigns_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_campaigns_daily(_raw(spark, data_dir))


def approx_cac_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_cac_quantiles(_raw(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_accounts(_raw(spark, data_dir))


def roas_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitting.roas_response_curves(_raw(spark, data_dir))


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitting.spend_forecast(_raw(spark, data_dir))


def campaign_budget_pacing(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Spend to date and run rate of every campaign month against its budget."""
    budgets = tables.read_table(spark, data_dir, "campaign_budgets")
    return campaigns.campaign_budget_pacing(tables.ads_spend_raw(spark, data_dir), budgets, as_of)


def dimension_near_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dimension_near_spellings(_raw(spark, data_dir))


def suspect_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.suspect_spend_rows(_raw(spark, data_dir))


def spend_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitting.spend_forecast_accuracy(_raw(spark, data_dir))


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current daily spend split anew between campaigns; the curves behind it are stored once for the search."""
    path = run_dir(spark, "budget_reallocation")
    fitting.reallocation_inputs(_raw(spark, data_dir)).write.parquet(path)
    return fitting.reallocate_budget(spark.read.parquet(path))


def request_kpis_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.request_kpis_by_platform(tables.metric_requests(spark, data_dir), _raw(spark, data_dir))


def request_volume_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.request_volume_by_client(tables.metric_requests(spark, data_dir), tables.read_table(spark, data_dir, "request_clients"))


def kpi_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.kpi_change_points(_raw(spark, data_dir))


def request_campaign_estimates(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Campaigns and spend sizes of every date-range request, from summaries written below ``out_path``."""
    out = out_path or run_dir(spark, "spend_summaries")
    summaries.daily_summaries(_raw(spark, data_dir)).write.parquet(f"{out}/days")
    summaries.summary_blocks(spark.read.parquet(f"{out}/days")).write.parquet(f"{out}/blocks")
    return summaries.request_campaign_estimates(tables.metric_requests(spark, data_dir), spark.read.parquet(f"{out}/blocks"))
