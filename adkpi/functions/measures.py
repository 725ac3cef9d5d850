"""KPI arithmetic as native Column expressions.

CAC (customer acquisition cost) is spend / conversions and ROAS (return on
ad spend) is revenue / spend, where revenue is conversions times a fixed
value per conversion.  Ratios are always taken of sums, never averaged.

Two guard styles exist.  The SQL style nulls a ratio only when its
denominator is exactly zero (or NULL), so negative totals give negative
ratios.  The report style requires a strictly positive denominator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adkpi.schema import REVENUE_PER_CONVERSION


def col(c):
    return F.col(c) if isinstance(c, str) else c


def revenue(conversions, value: float = REVENUE_PER_CONVERSION) -> Column:
    """Revenue of a conversion count, as a double (NULL stays NULL)."""
    return col(conversions).cast("double") * F.lit(float(value))


def cac(spend, conversions, positive_only: bool = False) -> Column:
    """Spend per conversion; NULL when the guard on conversions fails."""
    s, c = col(spend), col(conversions)
    guard = (c > 0) if positive_only else (c != 0)
    return F.when(guard, s.cast("double") / c.cast("double"))


def roas(revenue_col, spend, positive_only: bool = False) -> Column:
    """Revenue per unit of spend; NULL when the guard on spend fails."""
    r, s = col(revenue_col), col(spend)
    guard = (s > 0) if positive_only else (s != 0)
    return F.when(guard, r.cast("double") / s.cast("double"))


def delta_pct(last, prior) -> Column:
    """Relative change (last - prior) / |prior| as a fraction.

    NULL when either side is NULL or the prior value is zero.
    """
    a, b = col(last), col(prior)
    return F.when(a.isNotNull() & b.isNotNull() & (b != 0), (a - b) / F.abs(b))


def kpi_columns(spend="spend", conversions="conversions", value=REVENUE_PER_CONVERSION):
    """The revenue, cac and roas columns of the daily KPI rules.

    spend and conversions are sums that may be NULL; a NULL or zero
    denominator gives a NULL ratio.
    """
    rev = revenue(conversions, value)
    return [
        rev.alias("revenue"),
        cac(spend, conversions).alias("cac"),
        roas(rev, spend).alias("roas"),
    ]


def sql_rule_ratios(spend_raw, spend_total, conv_total, rev_total):
    """CAC and ROAS of a period under the SQL comparison rules.

    spend_raw is the uncoalesced spend sum (NULL when every spend is NULL),
    spend_total, conv_total and rev_total are the zero-filled totals.  CAC
    is NULL when conversions are 0, else spend_raw / conversions; ROAS is
    NULL when the spend total is 0, else revenue / spend_raw.
    """
    cac_c = F.when(col(conv_total) != 0, col(spend_raw) / col(conv_total).cast("double"))
    roas_c = F.when(col(spend_total) != 0, col(rev_total) / col(spend_raw))
    return cac_c, roas_c
