"""Fitted models of spend: response curves and a short-term forecast.

Response curves are closed-form least squares computed with Spark's
regression aggregates (``regr_slope``, ``regr_intercept``, ``regr_r2``) and
the forecast uses grouped medians, so each fit is one grouped aggregate
combined per task, with no model library involved.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CAMPAIGN = ["account", "campaign"]


def roas_response_curves(raw: DataFrame, min_days: int = 10) -> DataFrame:
    """Per campaign, conversions = scale * spend ^ elasticity fitted on log daily points.

    Daily points keep days where both spend and conversions sums are
    positive; a campaign needs ``min_days`` of them and varying spend.
    """
    pts = (
        raw.where(F.col("date").isNotNull())
        .groupBy(*CAMPAIGN, "date")
        .agg(F.sum("spend").alias("s"), F.sum("conversions").alias("c"))
        .where((F.col("s") > 0) & (F.col("c") > 0))
        .select(*CAMPAIGN, F.ln("s").alias("x"), F.ln(F.col("c").cast("double")).alias("y"))
    )
    fit = pts.groupBy(*CAMPAIGN).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.regr_slope("y", "x").alias("elasticity"),
        F.regr_intercept("y", "x").alias("_b0"),
        F.regr_r2("y", "x").alias("_r2"),
        F.min("x").alias("_x0"), F.max("x").alias("_x1"),
        F.min("y").alias("_y0"), F.max("y").alias("_y1"),
    )
    return fit.where((F.col("days") >= min_days) & (F.col("_x0") < F.col("_x1"))).select(
        *CAMPAIGN, "days", "elasticity",
        F.exp("_b0").alias("scale"),
        F.when(F.col("_y0") < F.col("_y1"), F.col("_r2")).alias("r2"),
    )


def spend_forecast(raw: DataFrame, horizon: int = 30, history_days: int = 91, overall_weight: float = 4.0) -> DataFrame:
    """Forecast daily spend and conversions after the latest date, for every platform value, NULL included.

    Daily platform spend is noisy and has rare very large days, so the
    forecast rests on medians over the last ``history_days`` days (fewer if
    the data is younger, a week at least); a day without rows counts as zero.
    It is the mean of the weekday's median, weighted with its number of days,
    and the platform's overall median, weighted with ``overall_weight`` days.
    The days are resolved first, so the history's date filter reaches the scan.
    """
    first, latest = raw.agg(F.min("date"), F.max("date")).first()
    if latest is None:
        return raw.select("platform", "date", F.lit(0).alias("horizon_day"), F.lit(0.0).alias("spend_forecast"),
                          F.lit(0.0).alias("conversions_forecast")).limit(0)
    days = max(7, min(history_days, (latest - first).days + 1))
    start = latest - dt.timedelta(days=days - 1)
    sums = (
        raw.where(F.col("date") >= F.lit(start))
        .groupBy("platform", "date")
        .agg(F.sum("spend").alias("spend"), F.sum("conversions").cast("double").alias("conv"))
    )
    every_day = F.explode(F.sequence(F.lit(start), F.lit(latest))).alias("date")
    blank = raw.where(F.col("date").isNotNull()).select("platform").distinct().select(
        "platform", every_day, F.lit(0.0).alias("spend"), F.lit(0.0).alias("conv")
    )
    daily = sums.unionByName(blank).groupBy("platform", "date").agg(
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"), F.coalesce(F.sum("conv"), F.lit(0.0)).alias("conv")
    )
    return forecast_from(daily.withColumn("origin", F.lit(latest)), horizon, overall_weight).select(
        "platform",
        "date",
        F.datediff("date", "origin").cast("int").alias("horizon_day"),
        "spend_forecast",
        "conversions_forecast",
    )


def forecast_from(daily: DataFrame, horizon: int = 30, overall_weight: float = 4.0) -> DataFrame:
    """(origin, platform, date, spend_forecast, conversions_forecast) for the days after each origin.

    ``daily`` holds (origin, platform, date, spend, conv) for every day that
    an origin may learn from.
    """
    overall = Window.partitionBy("origin", "platform")
    median = {c: F.percentile_approx(c, 0.5, 10_000) for c in ("spend", "conv")}
    weekday = (
        daily.select("*", *(m.over(overall).alias(f"{c}_all") for c, m in median.items()), F.dayofweek("date").alias("dow"))
        .groupBy("origin", "platform", "dow")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *(m.alias(f"{c}_dow") for c, m in median.items()),
            *(F.first(f"{c}_all").alias(f"{c}_all") for c in median),
        )
    )
    ahead = F.filter(F.sequence(F.date_add("origin", 1), F.date_add("origin", horizon)), lambda d: F.dayofweek(d) == F.col("dow"))
    blend = {
        c: (F.col("n") * F.col(f"{c}_dow") + overall_weight * F.col(f"{c}_all")) / (F.col("n") + overall_weight) for c in median
    }
    return weekday.select("*", F.explode(ahead).alias("date")).select(
        "origin", "platform", "date", blend["spend"].alias("spend_forecast"), blend["conv"].alias("conversions_forecast")
    )


def spend_forecast_accuracy(raw: DataFrame, horizon: int = 30, history_days: int = 91) -> DataFrame:
    """Held-out error of the spend forecast per platform, at origins ``horizon`` days apart, against a flat mean.

    All origins are evaluated in one job over the daily sums; each day is dealt
    to the few origins that learn from it or are tested on it.  A platform takes
    part from its first row on, and days without rows count as zero.
    """
    first, last = raw.agg(F.min("date"), F.max("date")).first()
    windows, origin = [], last and last - dt.timedelta(days=horizon)
    while last and (origin - first).days >= horizon - 1:
        days = max(7, min(history_days, (origin - first).days + 1))
        windows.append((origin, origin - dt.timedelta(days=days - 1), origin + dt.timedelta(days=horizon)))
        origin -= dt.timedelta(days=horizon)
    if not windows:
        fields = "origin date, platform string, actual_spend double, forecast_spend double, forecast_mae double, baseline_mae double, skill double"
        return raw.sparkSession.createDataFrame([], fields)
    each = F.array(*(F.struct(*(F.lit(d).alias(n) for n, d in zip(("origin", "start", "end"), w))) for w in windows))
    sums = raw.where(F.col("date").isNotNull()).groupBy("platform", "date").agg(
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"), F.coalesce(F.sum("conversions").cast("double"), F.lit(0.0)).alias("conv")
    )
    dealt = sums.select("*", F.explode(F.filter(each, lambda w: F.col("date").between(w["start"], w["end"]))).alias("w"))
    blank = sums.groupBy("platform").agg(F.min("date").alias("since")).select(
        "platform", F.explode(F.filter(each, lambda w: F.col("since") <= w["origin"])).alias("w")
    ).select("platform", "w", F.explode(F.sequence("w.start", "w.end")).alias("date"), F.lit(0.0).alias("spend"), F.lit(0.0).alias("conv"))
    daily = (
        dealt.withColumn("known", F.lit(False)).unionByName(blank.withColumn("known", F.lit(True)))
        .groupBy(F.col("w.origin").alias("origin"), "platform", "date")
        .agg(F.sum("spend").alias("spend"), F.sum("conv").alias("conv"), F.max("known").alias("known"))
        .where("known")
    )
    recent = F.when(F.col("date").between(F.date_sub("origin", horizon - 1), F.col("origin")), F.col("spend"))
    held_out = daily.withColumn("flat", F.avg(recent).over(Window.partitionBy("origin", "platform"))).where("date > origin")
    forecast = forecast_from(daily.where("date <= origin"), horizon).drop("conversions_forecast")
    both = held_out.select("origin", "platform", "date", "spend", "flat").unionByName(forecast, allowMissingColumns=True)
    by_day = both.groupBy("origin", "platform", "date").agg(*(F.max(c).alias(c) for c in ("spend", "flat", "spend_forecast")))
    errors = by_day.groupBy("origin", "platform").agg(
        F.sum("spend").alias("actual_spend"),
        F.sum("spend_forecast").alias("forecast_spend"),
        F.avg(F.abs(F.col("spend_forecast") - F.col("spend"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("flat") - F.col("spend"))).alias("baseline_mae"),
    )
    return errors.select("*", F.when(F.col("baseline_mae") != 0, 1 - F.col("forecast_mae") / F.col("baseline_mae")).alias("skill"))


def reallocation_inputs(raw: DataFrame, days: int = 30) -> DataFrame:
    """Campaigns whose response curve tells how to spend: account, campaign, elasticity, scale, current_spend a day."""
    first, last = raw.agg(F.min("date"), F.max("date")).first()
    start = last and max(first, last - dt.timedelta(days=days - 1))
    length = (last - start).days + 1 if last else 1
    curves = roas_response_curves(raw).where("elasticity between 0.05 and 0.95")
    spent = raw.where(F.col("date").between(F.lit(start), F.lit(last))).groupBy(*CAMPAIGN).agg((F.sum("spend") / length).alias("current_spend"))
    both = curves.select(*CAMPAIGN, "elasticity", "scale").unionByName(spent, allowMissingColumns=True)
    merged = both.groupBy(*CAMPAIGN).agg(*(F.max(c).alias(c) for c in ("elasticity", "scale", "current_spend")))
    return merged.where("elasticity is not null and current_spend > 0")


def reallocate_budget(campaigns: DataFrame, least: float = 0.5, most: float = 1.5, steps: int = 6, grid: int = 32) -> DataFrame:
    """Split the total current spend anew so that it brings the most conversions by the campaigns' curves.

    At the best split the last unit of money brings equally much everywhere,
    save where a campaign is held at ``least`` or ``most`` times its spend.  The
    logarithm of that yield is searched: each step sums the spend at ``grid``
    values of it in one aggregate and goes on between two of them.
    """
    rise = F.ln(F.col("scale")) + F.ln("elasticity")
    slope = 1 - F.col("elasticity")

    def spend_at(value) -> Column:
        wanted = (rise - F.lit(value)) / slope
        return F.exp(F.greatest(F.least(wanted, F.ln(most * F.col("current_spend"))), F.ln(least * F.col("current_spend"))))

    low, high, total = campaigns.agg(
        F.min(rise - slope * F.ln(most * F.col("current_spend"))), F.max(rise - slope * F.ln(least * F.col("current_spend"))), F.sum("current_spend")
    ).first()
    share = 0.0
    if total is not None:
        for _ in range(steps):
            values = [low + (high - low) * i / grid for i in range(grid + 1)]
            sums = campaigns.agg(*(F.sum(spend_at(v)) for v in values)).first()
            at = max(0, min(grid - 1, sum(s >= total for s in sums) - 1))
            low, high, above, below = values[at], values[at + 1], sums[at], sums[at + 1]
        share = (above - total) / (above - below) if above > below else 0.0
    low, high = low or 0.0, high or 0.0
    proposed = (1 - share) * spend_at(low) + share * spend_at(high)
    conversions = lambda spend: F.col("scale") * F.pow(spend, F.col("elasticity"))
    return campaigns.select(*CAMPAIGN, "current_spend", proposed.alias("proposed_spend"), "scale", "elasticity").select(
        *CAMPAIGN, "current_spend", "proposed_spend",
        conversions(F.col("current_spend")).alias("current_conversions"), conversions(F.col("proposed_spend")).alias("proposed_conversions"),
    )
