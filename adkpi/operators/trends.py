"""Calendar roll-ups, trailing windows and period-over-period changes.

All of these work on the daily series: one row per date, so at most one row
per calendar day whatever the data volume.  The stored rows are reduced to
daily sums first (a partial aggregate per task), and the windows and
self-joins below run over that small, calendar-bounded relation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adkpi.functions.dates import day_number, month_start, week_start
from adkpi.functions.measures import delta_pct, kpi_columns, revenue, sql_rule_ratios


def daily(raw: DataFrame) -> DataFrame:
    """Per non-NULL date: spend (NULL if all NULL) and conversions sums."""
    return raw.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions")
    )


def _rollup(raw: DataFrame, period_col: str, period_expr) -> DataFrame:
    per = daily(raw).groupBy(period_expr.alias(period_col)).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
    )
    return per.select(period_col, "days", "spend", "conversions", *kpi_columns())


def kpi_weekly(raw: DataFrame) -> DataFrame:
    """KPIs per Monday-based week; ratios from the week's sums."""
    return _rollup(raw, "week_start", week_start("date"))


def kpi_monthly(raw: DataFrame) -> DataFrame:
    """KPIs per calendar month; partial months are not rescaled."""
    return _rollup(raw, "month_start", month_start("date"))


def _trailing(days_back_from: int, days_back_to: int):
    return Window.orderBy(day_number("date")).rangeBetween(-days_back_from, -days_back_to)


def kpi_rolling_7d(raw: DataFrame) -> DataFrame:
    """Trailing seven calendar days ending at each date with data."""
    w = _trailing(6, 0)
    rolled = daily(raw).select(
        "date", F.sum("spend").over(w).alias("spend"), F.sum("conversions").over(w).alias("conversions")
    )
    return rolled.select("date", "spend", "conversions", *kpi_columns())


def kpi_rolling_30d(raw: DataFrame) -> DataFrame:
    """Trailing 30-day KPIs with the SQL comparison rules, and their change
    against the 30-day window ending 30 days earlier.
    """
    now, then = _trailing(29, 0), _trailing(59, 30)
    d = daily(raw)
    rolled = d.select(
        "date",
        F.sum("spend").over(now).alias("s_raw"),
        F.sum("conversions").over(now).alias("c_raw"),
        F.sum("spend").over(then).alias("ps_raw"),
        F.sum("conversions").over(then).alias("pc_raw"),
    )
    spend = F.coalesce("s_raw", F.lit(0.0))
    conv = F.coalesce("c_raw", F.lit(0)).cast("bigint")
    rev = revenue(conv)
    cac_now, roas_now = sql_rule_ratios(F.col("s_raw"), spend, conv, rev)
    p_spend = F.coalesce("ps_raw", F.lit(0.0))
    p_conv = F.coalesce("pc_raw", F.lit(0)).cast("bigint")
    cac_then, roas_then = sql_rule_ratios(F.col("ps_raw"), p_spend, p_conv, revenue(p_conv))
    return rolled.select(
        "date",
        spend.alias("spend"),
        conv.alias("conversions"),
        rev.alias("revenue"),
        cac_now.alias("cac"),
        roas_now.alias("roas"),
        delta_pct(cac_now, cac_then).alias("cac_change_pct"),
        delta_pct(roas_now, roas_then).alias("roas_change_pct"),
    )


def _change_vs(cur: DataFrame, key: str, lag_days: int) -> DataFrame:
    """Each day's or week's figures against those exactly ``lag_days`` before, if there are any."""
    then = Window.orderBy(F.unix_date(key)).rangeBetween(-lag_days, -lag_days)
    j = cur.select("*", *(F.max(c).over(then).alias(f"prev_{c}") for c in ("spend", "cac", "roas")))
    return j.select(
        key,
        "spend", "prev_spend", delta_pct("spend", "prev_spend").alias("spend_change_pct"),
        "cac", "prev_cac", delta_pct("cac", "prev_cac").alias("cac_change_pct"),
        "roas", "prev_roas", delta_pct("roas", "prev_roas").alias("roas_change_pct"),
    )


def day_over_day_change(raw: DataFrame) -> DataFrame:
    """Each day's spend, CAC and ROAS against the calendar day before."""
    d = daily(raw).select("date", "spend", "conversions", *kpi_columns())
    return _change_vs(d, "date", 1)


def week_over_week_change(raw: DataFrame) -> DataFrame:
    """Each week's spend, CAC and ROAS against the week before."""
    return _change_vs(kpi_weekly(raw), "week_start", 7)


def kpi_daily_filled(raw: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last date, zeros on empty days."""
    d = daily(raw)
    calendar = d.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where("lo is not null").select(
        F.explode(F.sequence("lo", "hi")).alias("date")
    )
    j = calendar.join(d.withColumn("_has", F.lit(True)), "date", "left")
    conv = F.coalesce(F.col("conversions").cast("double"), F.lit(0.0))
    return j.select(
        "date",
        F.coalesce("_has", F.lit(False)).alias("has_rows"),
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"),
        conv.alias("conversions"),
        revenue(conv).alias("revenue"),
    )


def kpi_date_gaps(raw: DataFrame) -> DataFrame:
    """Maximal runs of calendar days without rows between the first and last date."""
    dates = raw.where(F.col("date").isNotNull()).select("date").distinct()
    nxt = F.lead("date").over(Window.orderBy("date"))
    pairs = dates.select("date", nxt.alias("next_date")).where(F.datediff("next_date", "date") > 1)
    return pairs.select(
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "date") - 1).cast("int").alias("missing_days"),
    )


def daily_spend_anomalies(raw: DataFrame, lookback: int = 28, min_days: int = 14, threshold: float = 3.0) -> DataFrame:
    """Days whose spend departs from the four weeks before by more than 3 sd."""
    d = daily(raw).where(F.col("spend").isNotNull())
    w = _trailing(lookback, 1)
    scored = d.select(
        "date", "spend",
        F.count("spend").over(w).cast("int").alias("baseline_days"),
        F.avg("spend").over(w).alias("baseline_mean"),
        F.stddev_pop("spend").over(w).alias("baseline_sd"),
    )
    z = (F.col("spend") - F.col("baseline_mean")) / F.col("baseline_sd")
    return (
        scored.where((F.col("baseline_days") >= min_days) & (F.col("baseline_sd") > 0))
        .select("*", z.alias("z"))
        .where(F.abs("z") > threshold)
    )
