"""Sketch-based estimates for dashboards and skew detection.

Distinct counts use HyperLogLog sketches and quantiles use Spark's approximate
percentile sketch; both merge partial sketches per task, so the cost is one
pass and a shuffle of small sketches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adkpi.operators.models import kpi_daily_by


def approx_distinct_campaigns_daily(raw: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct (account, campaign) pairs per day.

    The sketch has 2 ^ ``log_size`` registers, which keeps the standard error
    below 1%; as long as a day has few campaigns, the sketch lists them and
    its estimate rounds to the exact count.
    """
    rows = raw.where(F.col("date").isNotNull() & F.col("campaign").isNotNull())
    return rows.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("account", "campaign"), log_size))
        .cast("double")
        .alias("campaigns_estimate")
    )


def approx_cac_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily CAC per platform.

    An accuracy of 10 000 bounds the rank error at 0.01% of the values.
    """
    daily = kpi_daily_by(raw.where(F.col("date").isNotNull()), "platform").where(F.col("cac").isNotNull())
    q = F.percentile_approx("cac", [0.5, 0.9], accuracy)
    return daily.groupBy("platform").agg(F.count(F.lit(1)).alias("days"), q.alias("_q")).select(
        "platform", "days", F.col("_q")[0].alias("p50_cac"), F.col("_q")[1].alias("p90_cac")
    )


def approx_heavy_accounts(raw: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Accounts holding a large share of stored rows (hot keys).

    Counts are exact: a grouped count is combined per task before the
    shuffle, so it costs as much as a sketch while every share is exact.
    Accounts at or above ``min_share`` are reported.
    """
    per = raw.groupBy("account").agg(F.count(F.lit(1)).cast("double").alias("rows_estimate"))
    total = per.agg(F.sum("rows_estimate")).scalar()
    return (
        per.select("account", "rows_estimate", (F.col("rows_estimate") / total).alias("share_estimate"))
        .where(F.col("share_estimate") >= min_share)
    )
