"""Last-30-days against prior-30-days comparisons.

The windows are calendar days anchored on the latest date in the data, not
on today, and clamped to the earliest date::

    l30_end = max_d              l30_start = greatest(max_d - 29, min_d)
    p30_end = l30_start - 1      p30_start = greatest(l30_start - 30, min_d)

When the data spans 30 days or fewer the prior window is inverted and empty
but still reported.  The bounds are one ungrouped aggregate over the date
column, resolved before the main query so that the windows become literal
date filters pushed into the scan; the window totals are then one
conditional aggregate over the rows of the two windows, partial per task,
instead of one scan per figure.

Two rule sets exist.  The SQL rules (``compare_30d`` and its breakdowns)
divide the uncoalesced sums and null a ratio only on a zero denominator.
The report rules (``compare_30d_report``, ``compare_30d_summary``) read
NULL totals as 0 and need a strictly positive denominator.
"""

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adkpi.functions.measures import delta_pct, sql_rule_ratios
from adkpi.schema import REVENUE_PER_CONVERSION

WINDOW_DAYS = 30
PERIODS = ("l30", "p30")


def date_bounds(raw: DataFrame) -> DataFrame:
    """min_d and max_d over rows with a date; one row, NULLs when none."""
    return raw.agg(F.min("date").alias("min_d"), F.max("date").alias("max_d"))


def comparison_windows(bounds: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Start and end of the last and prior windows; one row."""
    max_d, min_d = F.col("max_d"), F.col("min_d")
    l30_start = F.greatest(F.date_sub(max_d, days - 1), min_d)
    return bounds.select(
        max_d.alias("max_d"),
        min_d.alias("min_d"),
        l30_start.alias("l30_start"),
        max_d.alias("l30_end"),
        F.greatest(F.date_sub(l30_start, days), min_d).alias("p30_start"),
        F.date_sub(l30_start, 1).alias("p30_end"),
    )


def windows_of(raw: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    return comparison_windows(date_bounds(raw), days)


WINDOW_COLUMNS = ["max_d", "min_d", "l30_start", "l30_end", "p30_start", "p30_end"]


@dataclass(frozen=True)
class Windows:
    """Resolved window dates (all None when no row has a date)."""

    max_d: _dt.date | None
    min_d: _dt.date | None
    l30_start: _dt.date | None
    l30_end: _dt.date | None
    p30_start: _dt.date | None
    p30_end: _dt.date | None

    @property
    def span(self) -> tuple[_dt.date, _dt.date] | None:
        """First and last day either window covers, None when there is no data."""
        if self.max_d is None:
            return None
        return min(self.l30_start, self.p30_start), self.l30_end

    def columns(self) -> list[Column]:
        return [F.lit(getattr(self, c)).cast("date").alias(c) for c in WINDOW_COLUMNS]


def resolve_windows(raw: DataFrame, days: int = WINDOW_DAYS) -> Windows:
    """Compute the window dates now, with one small job over the date column.

    Knowing the dates before planning the main query turns the window test
    into a filter on literal dates, which Spark pushes into the Parquet scan
    (row groups outside the windows are skipped, and on a table partitioned
    by date only the windows' partitions are read).
    """
    row = windows_of(raw, days).first()
    return Windows(**{c: row[c] for c in WINDOW_COLUMNS})


def with_windows(raw: DataFrame, days: int = WINDOW_DAYS, restrict: bool = True,
                 windows: Windows | None = None) -> DataFrame:
    """Dated rows with the six window columns attached.

    The windows are resolved first (``raw`` must be a batch DataFrame) and
    attached as literals; with ``restrict`` only rows inside either window
    are kept, by a filter that reaches the scan.
    """
    dated = raw.where(F.col("date").isNotNull())
    w = windows or resolve_windows(raw, days)
    if restrict:
        span = w.span
        dated = dated.where(F.col("date").between(F.lit(span[0]), F.lit(span[1])) if span else F.lit(False))
    rows = dated.select("*", *w.columns())
    return rows.where(in_period("l30") | in_period("p30")) if restrict else rows


def in_period(period: str) -> Column:
    return F.col("date").between(F.col(f"{period}_start"), F.col(f"{period}_end"))


def _period_sums(rows: DataFrame, group_cols: Sequence[str], periods) -> DataFrame:
    """Per group and period: spend_raw (NULL if all NULL), spend, conv, rev."""
    return _period_sums_with(rows, periods, {}, group_cols)


def _period_sums_with(rows: DataFrame, periods, extra: dict, group_cols: Sequence[str] = ()) -> DataFrame:
    """_period_sums plus extra named aggregates (``extra`` maps name to expression)."""
    aggs = [expr.alias(name) for name, expr in extra.items()]
    for p, cond in periods:
        aggs += [
            F.sum(F.when(cond, F.col("spend"))).alias(f"spend_raw_{p}"),
            F.sum(F.when(cond, F.col("conversions"))).alias(f"conv_raw_{p}"),
        ]
    grouped = rows.groupBy(*group_cols) if group_cols else rows
    sums = grouped.agg(*aggs)
    cols = list(group_cols) + list(extra)
    for p, _ in periods:
        conv = F.coalesce(F.col(f"conv_raw_{p}"), F.lit(0)).cast("bigint")
        cols += [
            F.col(f"spend_raw_{p}"),
            F.coalesce(F.col(f"spend_raw_{p}"), F.lit(0.0)).alias(f"spend_{p}"),
            conv.alias(f"conv_{p}"),
            (conv.cast("double") * F.lit(REVENUE_PER_CONVERSION)).alias(f"rev_{p}"),
        ]
    return sums.select(cols)


def _windowed_rows(raw: DataFrame, days: int) -> DataFrame:
    """Dated rows inside either window, with the window dates attached."""
    return with_windows(raw, days)


def window_totals(raw: DataFrame, group_cols: Sequence[str] = (), days: int = WINDOW_DAYS) -> DataFrame:
    """Sums of both windows per group, with the uncoalesced spend sums."""
    rows = _windowed_rows(raw, days)
    periods = [(p, in_period(p)) for p in PERIODS]
    return _period_sums(rows, group_cols, periods)


TOTAL_COLUMNS = ["spend_l30", "conv_l30", "rev_l30", "spend_p30", "conv_p30", "rev_p30"]
RATIO_COLUMNS = ["cac_l30", "roas_l30", "cac_p30", "roas_p30", "cac_delta_pct", "roas_delta_pct"]


def period_totals(raw: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Spend, conversions and revenue of both windows, 0 when a window is empty."""
    return window_totals(raw, (), days).select(TOTAL_COLUMNS)


def _sql_rule_select(sums: DataFrame, group_cols: Sequence[str], periods=PERIODS, suffix=None):
    cols = [F.col(c) for c in group_cols]
    ratios = {}
    for p in periods:
        ratios[p] = sql_rule_ratios(f"spend_raw_{p}", f"spend_{p}", f"conv_{p}", f"rev_{p}")
    for p in periods:
        cols += [F.col(f"spend_{p}"), F.col(f"conv_{p}"), F.col(f"rev_{p}")]
    for p in periods:
        cols += [ratios[p][0].alias(f"cac_{p}"), ratios[p][1].alias(f"roas_{p}")]
    last, prior = periods
    cols += [
        delta_pct(ratios[last][0], ratios[prior][0]).alias("cac_delta_pct"),
        delta_pct(ratios[last][1], ratios[prior][1]).alias("roas_delta_pct"),
    ]
    return sums.select(cols)


def compare_30d(raw: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """The flagship comparison under the SQL rules: one row of 12 columns.

    Rows with NULL date are ignored.  Exactly one row, also when no row has
    a date (zero totals, NULL ratios).
    """
    return _sql_rule_select(window_totals(raw, (), days), ())


def compare_30d_by(raw: DataFrame, *dims: str, days: int = WINDOW_DAYS) -> DataFrame:
    """The SQL-rule comparison per group of ``dims``.

    Windows come from the whole table and are the same for every group.  One
    row per group value (NULL its own group) with a row dated in either
    window.  Grouping is a partial aggregate per task, so a hot group costs
    no more than a cold one.
    """
    return _sql_rule_select(window_totals(raw, list(dims), days), list(dims))


def compare_custom_periods(raw: DataFrame, a_start, a_end, b_start, b_end) -> DataFrame:
    """SQL-rule comparison of two inclusive date ranges, a against b.

    The ranges are literals, so the filter on their union reaches the scan.
    """
    a = F.col("date").between(F.lit(a_start).cast("date"), F.lit(a_end).cast("date"))
    b = F.col("date").between(F.lit(b_start).cast("date"), F.lit(b_end).cast("date"))
    sums = _period_sums(raw.where(a | b), (), [("a", a), ("b", b)])
    return _sql_rule_select(sums, (), periods=("a", "b"))


DRIVER_DIMENSIONS = ("platform", "account", "campaign", "country", "device")


def _changes(totals: dict[str, tuple]) -> list[Column]:
    """Changes of CAC and ROAS, given (spend or NULL, spend, conversions, revenue) of both windows."""
    last, prior = (sql_rule_ratios(*totals[p]) for p in PERIODS)
    return [delta_pct(a, b) for a, b in zip(last, prior)]


def kpi_change_drivers(raw: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """The 30-day changes of CAC and ROAS, and what they would be without each value of each dimension.

    One row per dimension and value (NULL its own) with a row in either
    window.  The totals are one row and known first, so leaving a value out
    is a subtraction and every row is read twice, however many values there
    are.  Spend is in cents: what is left is rounded to them.
    """
    rows = with_windows(raw, days)
    periods = [(p, in_period(p)) for p in PERIODS]
    known = {f"known_{p}": F.count(F.when(cond, F.col("spend"))) for p, cond in periods}
    total = _period_sums_with(rows, periods, known).first()
    values = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DRIVER_DIMENSIONS))
    own = _period_sums_with(rows.select("*", F.inline(values)), periods, known, ["dimension", "value"])

    every, rest = {}, {}
    for p in PERIODS:
        every[p] = tuple(F.lit(total[f"{c}_{p}"]).cast("double") for c in ("spend_raw", "spend", "conv", "rev"))
        spend = F.round(F.lit(total[f"spend_{p}"]) - F.col(f"spend_{p}"), 2)
        known_left = F.col(f"known_{p}") < total[f"known_{p}"]
        conv, rev = (F.lit(total[f"{c}_{p}"]) - F.col(f"{c}_{p}") for c in ("conv", "rev"))
        rest[p] = (F.when(known_left, spend), spend, conv, rev)
    names = ("cac_delta_pct", "roas_delta_pct", "cac_delta_without", "roas_delta_without")
    return own.select(
        "dimension", "value", "spend_l30", "conv_l30", "spend_p30", "conv_p30",
        *(c.alias(name) for c, name in zip(_changes(every) + _changes(rest), names)),
    )


WINDOW_DATES = ["l30_start", "l30_end", "p30_start", "p30_end", "max_d"]


def _report_base(raw: DataFrame, days: int) -> DataFrame:
    """Window dates plus report-rule totals and unrounded ratios; one row.

    The window dates ride through the same aggregate as the totals: when any
    row has a date, the latest one lies in the last window, so the joined
    rows are never empty; when none has, the dates come out NULL.
    """
    rows = _windowed_rows(raw, days)
    periods = [(p, in_period(p)) for p in PERIODS]
    sums = _period_sums_with(rows, periods, {c: F.max(c) for c in WINDOW_DATES})
    cols = [F.col(c) for c in WINDOW_DATES]
    for p in PERIODS:
        spend = F.col(f"spend_{p}")
        conv = F.col(f"conv_{p}").cast("double")
        rev = F.col(f"rev_{p}")
        cols += [
            spend.alias(f"spend_{p}"),
            conv.alias(f"conv_{p}"),
            rev.alias(f"rev_{p}"),
            F.when(conv > 0, spend / conv).alias(f"cac_{p}"),
            F.when(spend > 0, rev / spend).alias(f"roas_{p}"),
        ]
    out = sums.select(cols)
    return out.select(
        "*",
        delta_pct("cac_l30", "cac_p30").alias("cac_delta_pct"),
        delta_pct("roas_l30", "roas_p30").alias("roas_delta_pct"),
    )


def compare_30d_report(raw: DataFrame, days: int = WINDOW_DAYS, digits: int = 6) -> DataFrame:
    """The comparison as a report under the report rules, ratios rounded.

    Ratios and changes are rounded half to even after the changes are taken
    from unrounded ratios; totals are not rounded.  No row when no row has
    a date.
    """
    base = _report_base(raw, days).where(F.col("max_d").isNotNull())
    return base.select(
        "l30_start", "l30_end", "p30_start", "p30_end", *TOTAL_COLUMNS,
        *[F.bround(c, digits).alias(c) for c in RATIO_COLUMNS],
    )


NO_DATA_MESSAGE = "no dated rows in ads_spend_raw"


def compare_30d_summary(raw: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """The comparison as a nested answer: window dates as text, CAC and ROAS.

    One row.  When no row has a date, every field but ``error`` is NULL.
    """
    base = _report_base(raw, days)
    has = F.col("max_d").isNotNull()

    def pair(cac_c, roas_c):
        return F.struct(F.col(cac_c).alias("CAC"), F.col(roas_c).alias("ROAS"))

    def span(start, end):
        return F.struct(
            F.date_format(start, "yyyy-MM-dd").alias("start"),
            F.date_format(end, "yyyy-MM-dd").alias("end"),
        )

    return base.select(
        F.when(has, F.struct(span("l30_start", "l30_end").alias("last_30d"),
                             span("p30_start", "p30_end").alias("prior_30d"))).alias("ranges"),
        F.when(has, pair("cac_l30", "roas_l30")).alias("last_30d"),
        F.when(has, pair("cac_p30", "roas_p30")).alias("prior_30d"),
        F.when(has, pair("cac_delta_pct", "roas_delta_pct")).alias("delta_pct"),
        F.when(~has, F.lit(NO_DATA_MESSAGE)).alias("error"),
    )
