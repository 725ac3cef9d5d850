"""Read-only report jobs over the stored spend table.

Each job takes ``(spark, data_dir)``, reads the tables it needs from the
folder and returns a lazy DataFrame; nothing runs until the caller acts.
"""

from pyspark.sql import DataFrame, SparkSession

from adkpi.operators import models, periods, questions, ranges
from adkpi.sources import tables

# Example ranges used when a job is run without explicit parameters.
DEFAULT_RANGE = ("2025-07-01", "2025-07-30")
DEFAULT_FILTER_RANGE = ("2025-07-01", "2025-07-10")
DEFAULT_CUSTOM_PERIODS = ("2025-09-01", "2025-09-30", "2025-08-01", "2025-08-31")


def _raw(spark, data_dir):
    return tables.ads_spend_raw(spark, data_dir)


def fact_ads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fact_ads_daily(_raw(spark, data_dir))


def fact_kpi_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fact_kpi_ratios(_raw(spark, data_dir))


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.kpi_daily(_raw(spark, data_dir))


def kpi_daily_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.kpi_daily_by(_raw(spark, data_dir), "platform")


def kpi_daily_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.kpi_daily_by(_raw(spark, data_dir), "account")


def kpi_daily_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.kpi_daily_by(_raw(spark, data_dir), "account", "campaign")


def kpi_daily_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.kpi_daily_by(_raw(spark, data_dir), "country")


def kpi_daily_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.kpi_daily_by(_raw(spark, data_dir), "device")


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_series(_raw(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.date_bounds(_raw(spark, data_dir))


def comparison_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.windows_of(_raw(spark, data_dir))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.period_totals(_raw(spark, data_dir))


def compare_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.compare_30d(_raw(spark, data_dir))


def compare_30d_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.compare_30d_report(_raw(spark, data_dir))


def compare_30d_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.compare_30d_summary(_raw(spark, data_dir))


def compare_30d_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.compare_30d_by(_raw(spark, data_dir), "platform")


def compare_30d_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.compare_30d_by(_raw(spark, data_dir), "account")


def compare_30d_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.compare_30d_by(_raw(spark, data_dir), "account", "campaign")


def compare_30d_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.compare_30d_by(_raw(spark, data_dir), "country")


def kpi_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the 30-day changes would be without each platform, account, campaign, country or device."""
    return periods.kpi_change_drivers(_raw(spark, data_dir))


def compare_custom_periods(spark: SparkSession, data_dir: str, a_start=None, a_end=None, b_start=None, b_end=None) -> DataFrame:
    d = DEFAULT_CUSTOM_PERIODS
    return periods.compare_custom_periods(
        _raw(spark, data_dir), a_start or d[0], a_end or d[1], b_start or d[2], b_end or d[3]
    )


def filter_date_range(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return ranges.filter_date_range(
        _raw(spark, data_dir), start or DEFAULT_FILTER_RANGE[0], end or DEFAULT_FILTER_RANGE[1]
    )


def range_metrics(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return ranges.range_metrics(_raw(spark, data_dir), start or DEFAULT_RANGE[0], end or DEFAULT_RANGE[1])


def range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.request_day_pairs(tables.metric_requests(spark, data_dir), _raw(spark, data_dir))


def metrics_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.metrics_endpoint(tables.metric_requests(spark, data_dir), _raw(spark, data_dir))


def metrics_endpoint_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.metrics_payload_json(metrics_endpoint(spark, data_dir))


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.answer_questions(tables.questions(spark, data_dir), _raw(spark, data_dir))
