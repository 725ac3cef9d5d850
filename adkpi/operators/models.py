"""Daily fact and KPI models.

``fact_ads_daily`` sums the four measures per business key and day.
``kpi_daily`` gives spend, conversions, revenue, CAC and ROAS per day.  Sums
compose, so every KPI model aggregates the stored rows directly instead of
stacking one aggregate on another: Spark then runs one partial aggregate per
task and a single shuffle of small per-key partial sums.

At the grain of the fact table nearly every stored row is a group of its own.
A partial aggregate before the shuffle would only hold all rows of a task in
memory, so rows go to the task of their key first and are summed there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adkpi.functions.measures import kpi_columns, revenue
from adkpi.schema import BUSINESS_KEY, MEASURES


def rows_by_key(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Business key and measures of the stored rows, those of one key in one partition."""
    return raw.select(*BUSINESS_KEY, *measures).repartition(*BUSINESS_KEY)


def kpi_by(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spend, conversions, revenue, CAC and ROAS per group of ``keys``.

    Groups compare values exactly: NULL is its own group and case or space
    variants stay apart.  spend is NULL when every spend of the group is
    NULL; conversions skip NULLs.
    """
    keys = list(keys)
    sums = raw.groupBy(*keys).agg(
        F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions")
    )
    return sums.select(*keys, "spend", "conversions", *kpi_columns())


def fact_ads_daily(raw: DataFrame) -> DataFrame:
    """The four measures summed per (date, five dimensions), with revenue."""
    return rows_by_key(raw).groupBy(*BUSINESS_KEY).agg(*[F.sum(m).alias(m) for m in MEASURES]).select(
        *BUSINESS_KEY, *MEASURES, revenue("conversions").alias("revenue")
    )


def fact_kpi_ratios(raw: DataFrame) -> DataFrame:
    """CAC and ROAS at the grain of the daily fact table."""
    return kpi_by(rows_by_key(raw, ["spend", "conversions"]), BUSINESS_KEY)


def kpi_daily(raw: DataFrame) -> DataFrame:
    """Daily KPIs; rows with NULL date form one row with date NULL."""
    return kpi_by(raw, ["date"])


def kpi_daily_by(raw: DataFrame, *dims: str) -> DataFrame:
    """Daily KPIs per value of one or more dimensions."""
    return kpi_by(raw, ["date", *dims])


def daily_series(raw: DataFrame) -> DataFrame:
    """Daily spend, conversions and revenue as zero-filled doubles, in date order.

    NULL date sorts last.  The sort is a range-partitioned global sort, so
    the ordered output is spread over many tasks.
    """
    daily = raw.groupBy("date").agg(
        F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions")
    )
    spend = F.coalesce(F.col("spend").cast("double"), F.lit(0.0))
    conv = F.coalesce(F.col("conversions").cast("double"), F.lit(0.0))
    return daily.select(
        "date", spend.alias("spend"), conv.alias("conversions"), revenue(conv).alias("revenue")
    ).orderBy(F.col("date").asc_nulls_last())


def register_views(raw: DataFrame, prefix: str = "") -> dict[str, DataFrame]:
    """Publish the stored table and both models as temporary views.

    Views replace earlier definitions and store no data; each query over
    them is planned from the stored table again.
    """
    models = {
        "ads_spend_raw": raw,
        "fact_ads_daily": fact_ads_daily(raw),
        "kpi_daily": kpi_daily(raw),
    }
    for name, df in models.items():
        df.createOrReplaceTempView(prefix + name)
    return models

