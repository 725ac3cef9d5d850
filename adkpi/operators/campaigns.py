"""Campaign and platform reports.

A campaign is a distinct (account, campaign) pair compared exactly, NULL its
own value.  Rankings order by spend descending, then account and campaign
ascending in code-point order with NULL first.  Top-k per group uses a
row-number filter, which Spark plans with a partial per-task group limit
before the shuffle; the global running share of the Pareto report is a
distributed prefix sum over range partitions, never a single-task window.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adkpi.functions.measures import cac, kpi_columns, revenue, roas
from adkpi.operators.periods import in_period, with_windows

CAMPAIGN = ["account", "campaign"]
PLATFORMS = ["search", "social", "video", "display", "shopping", "audio"]


def rank_order() -> list[Column]:
    return [F.col("spend").desc(), F.col("account").asc_nulls_first(), F.col("campaign").asc_nulls_first()]


def _dated(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("date").isNotNull())


def _zero_sums(grouped, *extra) -> DataFrame:
    return grouped.agg(
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("conversions"),
        *extra,
    )


def campaign_lifespan(raw: DataFrame) -> DataFrame:
    """First and last date, active days and totals per campaign."""
    per_day = _dated(raw).groupBy(*CAMPAIGN, "date").agg(
        F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions")
    )
    per = _zero_sums(
        per_day.groupBy(*CAMPAIGN),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
    )
    return per.select(
        *CAMPAIGN, "first_date", "last_date", "active_days", "spend", "conversions",
        cac("spend", "conversions").alias("cac"),
        roas(revenue("conversions"), "spend").alias("roas"),
    )


def campaign_spend_to_date(raw: DataFrame) -> DataFrame:
    """Running spend and conversions of each campaign up to every day it ran.

    The window is partitioned by campaign, so one task holds one campaign's
    days, which the calendar bounds.
    """
    per_day = _zero_sums(_dated(raw).groupBy(*CAMPAIGN, "date"))
    w = Window.partitionBy(*CAMPAIGN).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    run = per_day.select(
        *CAMPAIGN, "date", "spend", "conversions",
        F.sum("spend").over(w).alias("spend_to_date"),
        F.sum("conversions").over(w).alias("conversions_to_date"),
    )
    return run.select("*", cac("spend_to_date", "conversions_to_date").alias("cac_to_date"))


def last_window_campaigns(raw: DataFrame) -> DataFrame:
    """Per campaign, zero-filled spend and conversions over the last 30-day window."""
    rows = with_windows(raw).where(in_period("l30"))
    return _zero_sums(rows.groupBy(*CAMPAIGN))


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows by ``order``, numbered 1..k.

    orderBy + limit plans as a per-task top-k merged once, so only k rows
    per task move.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def top_campaigns_last_30d(raw: DataFrame, k: int = 20) -> DataFrame:
    per = last_window_campaigns(raw)
    ranked = _ranked_top(per, rank_order(), k)
    return ranked.select(
        "rank", *CAMPAIGN, "spend", "conversions",
        revenue("conversions").alias("revenue"),
        cac("spend", "conversions").alias("cac"),
        roas(revenue("conversions"), "spend").alias("roas"),
    )


def worst_cac_campaigns(raw: DataFrame, k: int = 20, min_conversions: int = 10) -> DataFrame:
    per = last_window_campaigns(raw).where(F.col("conversions") >= min_conversions)
    per = per.select("*", cac("spend", "conversions").alias("cac"))
    order = [F.col("cac").desc(), F.col("account").asc_nulls_first(), F.col("campaign").asc_nulls_first()]
    return _ranked_top(per, order, k).select("rank", *CAMPAIGN, "spend", "conversions", "cac")


def top_campaigns_per_day(raw: DataFrame, k: int = 3) -> DataFrame:
    """The k campaigns with the most spend on every date."""
    per = _zero_sums(_dated(raw).groupBy("date", *CAMPAIGN))
    rn = F.row_number().over(Window.partitionBy("date").orderBy(*rank_order()))
    return per.withColumn("rank", rn.cast("int")).where(F.col("rank") <= k).select(
        "date", "rank", *CAMPAIGN, "spend", "conversions"
    )


def spend_pareto_campaigns(raw: DataFrame, share: float = 0.8) -> DataFrame:
    """The smallest set of top-spending campaigns making up ``share`` of all spend.

    Only campaigns with positive spend can be in the set; the others count in
    the total.  The ranked ones are cut into ranges at quantiles of their
    spend, as many as the session has shuffle partitions.  A range ranks and
    sums its own campaigns, and what the higher ranges hold is added from a
    table with one row per range.  A campaign belongs to the set exactly when
    the share of those before it is still below ``share``.
    """
    ranges = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per = raw.groupBy(*CAMPAIGN).agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))
    total = per.agg(F.sum("spend")).scalar()
    # Sums of the same rows can differ in their last digits; whole cents do not.
    cents = F.round("spend", 2)
    paying = per.where(cents > 0)
    cuts = paying.agg(F.percentile_approx(cents, [i / ranges for i in range(1, ranges + 1)], 10_000)).scalar()
    placed = paying.select("*", cuts.alias("_cuts"), cents.alias("_cents")).select(
        *CAMPAIGN, "spend", F.size(F.filter("_cuts", lambda c: c > F.col("_cents"))).alias("_range")
    )
    held = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum("spend").alias("_s"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_s0"),
    )
    local = Window.partitionBy("_range").orderBy(*rank_order())
    running = placed.select(
        "*",
        F.row_number().over(local).alias("_r"),
        F.sum("spend").over(local.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
        F.coalesce(F.sum("spend").over(local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_run0"),
    )
    ranked = running.join(F.broadcast(offsets), "_range").select("*", total.alias("_total"))
    return ranked.where((F.col("_total") > 0) & ((F.col("_s0") + F.col("_run0")) / F.col("_total") < share)).select(
        (F.col("_n0") + F.col("_r")).cast("int").alias("rank"),
        *CAMPAIGN,
        "spend",
        ((F.col("_s0") + F.col("_run")) / F.col("_total")).alias("cum_share"),
    )


def new_campaigns_daily(raw: DataFrame) -> DataFrame:
    """Per day: campaigns running, campaigns running for the first time, and their spend."""
    per = _dated(raw).groupBy("date", *CAMPAIGN).agg(F.sum("spend").alias("spend"))
    first = F.min("date").over(Window.partitionBy(*CAMPAIGN))
    flagged = per.withColumn("_new", F.col("date") == first)
    return flagged.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_campaigns"),
        F.count_if("_new").alias("new_campaigns"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("spend"))), F.lit(0.0)).alias("new_spend"),
    )


def stopped_campaigns(raw: DataFrame) -> DataFrame:
    """Campaigns that spent in the prior window but have no row in the last one."""
    per = with_windows(raw).groupBy(*CAMPAIGN).agg(
        F.sum(F.when(in_period("p30"), F.col("spend"))).alias("spend_p30"),
        F.coalesce(F.sum(F.when(in_period("p30"), F.col("conversions"))), F.lit(0)).cast("bigint").alias("conv_p30"),
        F.count_if(in_period("l30")).alias("_rows_l30"),
        F.max("date").alias("last_date"),
    )
    return per.where((F.col("spend_p30") > 0) & (F.col("_rows_l30") == 0)).select(
        *CAMPAIGN, "spend_p30", "conv_p30", "last_date"
    )


def platform_spend_pivot(raw: DataFrame) -> DataFrame:
    """Daily spend with one column per ad platform, other values in ``other``."""
    p = F.col("platform")
    cols = [F.coalesce(F.sum(F.when(p == name, F.col("spend"))), F.lit(0.0)).alias(name) for name in PLATFORMS]
    other = F.coalesce(F.sum(F.when(p.isNull() | ~p.isin(PLATFORMS), F.col("spend"))), F.lit(0.0)).alias("other")
    per = _dated(raw).groupBy("date").agg(*cols, other)
    total = sum((F.col(c) for c in [*PLATFORMS, "other"]), F.lit(0.0))
    return per.select("*", total.alias("total"))


def spend_share_by_platform(raw: DataFrame) -> DataFrame:
    """Each platform's share of the day's spend.

    The day total is a window over the day's platform rows: a handful of rows
    per date.
    """
    per = _dated(raw).groupBy("date", "platform").agg(F.sum("spend").alias("spend"))
    day = F.sum("spend").over(Window.partitionBy("date"))
    out = per.select("date", "platform", "spend", day.alias("day_spend"))
    share = F.when((F.col("day_spend") != 0) & F.col("spend").isNotNull(), F.col("spend") / F.col("day_spend"))
    return out.select("*", share.alias("share"))


def kpi_rollup_cube(raw: DataFrame) -> DataFrame:
    """KPIs for every subset of (platform, country, device) with a level mask.

    Rows are first summed at the finest grain; the eight-way cube then runs
    over those few sums instead of multiplying every stored row by eight.
    """
    dims = ["platform", "country", "device"]
    fine = raw.groupBy(*dims).agg(F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions"))
    cube = fine.cube(*dims).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
    )
    return cube.select(*dims, "level", "spend", "conversions", *kpi_columns())


def campaign_budget_pacing(raw: DataFrame, budgets: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Each campaign month's spend up to ``as_of`` (default: the latest date) and its run rate against the budget.

    Spend rows by day and budget lines are laid in one table, so one shuffle
    by campaign and month gives the budget, the running spend and their sums.
    """
    today = F.lit(as_of or raw.agg(F.max("date")).first()[0]).cast("date")
    key = [*CAMPAIGN, "month_start"]
    spent = raw.where(F.col("date") <= today).groupBy(*CAMPAIGN, "date").agg(F.sum("spend").alias("spend"))
    planned = budgets.select(*CAMPAIGN, F.trunc("month", "month").alias("month_start"), F.col("amount")).where(F.col("month_start") <= today)
    rows = spent.select(*CAMPAIGN, F.trunc("date", "month").alias("month_start"), "date", "spend").unionByName(planned, allowMissingColumns=True)
    whole = Window.partitionBy(*key)
    running = F.sum("spend").over(whole.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    paced = rows.select(
        "*",
        F.round(F.sum("amount").over(whole), 2).alias("budget"),
        F.round(F.coalesce(running, F.lit(0.0)), 2).alias("running"),
    )
    per = paced.groupBy(*key).agg(
        F.first("budget").alias("budget"),
        F.round(F.coalesce(F.sum("spend"), F.lit(0.0)), 2).alias("spend_to_date"),
        F.min(F.when(F.col("running") > F.col("budget"), F.col("date"))).alias("exhausted_on"),
    )
    days = F.day(F.last_day("month_start"))
    projected = F.col("spend_to_date") * days / F.least(days, F.datediff(today, "month_start") + 1)
    status = (
        F.when(F.col("budget").isNull(), "no budget")
        .when(F.col("projected_spend") > 1.1 * F.col("budget"), "over")
        .when(F.col("projected_spend") < 0.9 * F.col("budget"), "under")
        .otherwise("on track")
    )
    return per.withColumn("projected_spend", projected).select(
        *key, "budget", "spend_to_date", "projected_spend", status.alias("status"), "exhausted_on"
    )
