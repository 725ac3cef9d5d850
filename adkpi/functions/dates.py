"""Date expressions: strict parsing of delivery dates and calendar helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adkpi.functions.measures import col

# Accepted shapes of a delivery date.  The shape is checked with a regular
# expression first and the calendar with a strict parser second, so that
# 2025-13-01, 2025-02-30 or text around a date never pass.
ISO_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATETIME_RE = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
MONTH_FIRST_RE = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_delivery_date(text) -> Column:
    """Parse delivery date text, month first, dropping a time of day.

    Accepts yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, MM/dd/yyyy and M/d/yyyy.
    Anything else gives NULL.
    """
    t = col(text)
    return (
        F.when(t.rlike(ISO_DATE_RE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(ISO_DATETIME_RE), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
        .when(t.rlike(MONTH_FIRST_RE), F.try_to_date(t, "M/d/yyyy"))
    )


def parse_iso_date(text) -> Column:
    """Strict yyyy-MM-dd: exactly that shape and a real calendar day, else NULL."""
    t = col(text)
    return F.when(t.rlike(ISO_DATE_RE), F.try_to_date(t, "yyyy-MM-dd"))


def week_start(date) -> Column:
    """The Monday on or before a date."""
    d = col(date)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_start(date) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(col(date), "month")


def day_number(date) -> Column:
    """Days since 1970-01-01, for range frames over calendar days."""
    return F.unix_date(col(date))


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar day.

    Computed from epoch microseconds, so the session time zone does not
    matter.
    """
    return F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int")
