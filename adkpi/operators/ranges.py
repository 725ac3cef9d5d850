"""Date-range metrics.

A range request names two inclusive dates as text.  Requests repeat the same
ranges very often (one month can dominate), so the work is done once per
distinct range: each distinct valid range is clamped to the data's first and
last date and expanded into its days, the days are equi-joined to the daily
sums (a relation bounded by the calendar, which adaptive execution
broadcasts when it is small), and only the per-range answers are joined back
to the requests.  A hot range therefore costs one row of work, not one per
request, and no theta join is needed.
"""

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adkpi.functions.dates import parse_iso_date
from adkpi.functions.measures import kpi_columns, revenue
from adkpi.schema import RAW_COLUMNS

INVALID_DATE = "invalid date"


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    try:
        return _dt.date.fromisoformat(str(value)) if len(str(value)) == 10 else _bad(value)
    except ValueError:
        return _bad(value)


def _bad(value):
    raise ValueError(f"invalid date: {value!r}")


def between(start, end) -> Column:
    """Inclusive range test on ``date``; NULL dates never pass."""
    return F.col("date").between(F.lit(_as_date(start)), F.lit(_as_date(end)))


def filter_date_range(raw: DataFrame, start, end) -> DataFrame:
    """Stored rows dated within [start, end]; an inverted range is empty.

    The bounds are literals, so the filter is pushed to the Parquet scan and
    prunes date partitions of a partitioned table.
    """
    return raw.where(between(start, end)).select(RAW_COLUMNS)


def range_metrics(raw: DataFrame, start, end) -> DataFrame:
    """The five KPIs over one inclusive range; always exactly one row."""
    sums = raw.where(between(start, end)).agg(
        F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions")
    )
    return sums.select("spend", "conversions", *kpi_columns())


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Add start_d and end_d (NULL unless exactly yyyy-MM-dd and a real day)."""
    return requests.select(
        "*", parse_iso_date("start").alias("start_d"), parse_iso_date("end").alias("end_d")
    )


def daily_sums(raw: DataFrame) -> DataFrame:
    """Spend and conversions per non-NULL date (spend NULL when all NULL)."""
    return raw.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions")
    )


def range_days(ranges: DataFrame, daily: DataFrame) -> DataFrame:
    """Each distinct (start_d, end_d) expanded to the days it covers in the data.

    Ranges are clamped to the first and last day with data before the
    expansion, so a range far outside the data expands to nothing and no
    range yields more days than the data spans.
    """
    bounds = daily.agg(F.struct(F.min("date").alias("lo"), F.max("date").alias("hi"))).scalar()
    distinct = ranges.select("start_d", "end_d").where("start_d <= end_d").distinct()
    clamped = distinct.select("start_d", "end_d", bounds.alias("_b")).where(F.col("_b.lo").isNotNull()).select(
        "start_d", "end_d",
        F.greatest("start_d", "_b.lo").alias("_lo"),
        F.least("end_d", "_b.hi").alias("_hi"),
    )
    return clamped.where(F.col("_lo") <= F.col("_hi")).select(
        "start_d", "end_d", F.explode(F.sequence("_lo", "_hi")).alias("date")
    )


def range_join(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Pair each range row with every daily row inside it (inclusive).

    ``ranges`` needs start_d and end_d; inverted ranges match nothing.  The
    pairing is an equi-join on the range key and on date, never a theta
    join.
    """
    days = range_days(ranges, daily).join(daily, "date")
    return ranges.join(days, ["start_d", "end_d"])


def range_totals(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Spend (NULL when all NULL) and conversions per distinct range."""
    return (
        range_days(ranges, daily)
        .join(daily, "date")
        .groupBy("start_d", "end_d")
        .agg(F.sum("spend").alias("spend_raw"), F.sum("conversions").alias("conv_raw"))
    )


def request_day_pairs(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """request_id, date, spend, conversions for every valid request and day."""
    valid = parsed_requests(requests).where(F.col("start_d").isNotNull() & F.col("end_d").isNotNull())
    daily = daily_sums(raw)
    return range_join(daily, valid.select("request_id", "start_d", "end_d")).select(
        "request_id", "date", "spend", "conversions"
    )


def metrics_endpoint(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Answer every request with the metrics response body.

    Both dates must be exact yyyy-MM-dd calendar days, else error is
    'invalid date' and the measures are NULL.  A valid range without data,
    inverted ones included, is a success with zero totals and NULL ratios.
    """
    req = parsed_requests(requests)
    ok = F.col("start_d").isNotNull() & F.col("end_d").isNotNull()
    totals = range_totals(daily_sums(raw), req.where(ok))
    joined = req.join(totals, ["start_d", "end_d"], "left")
    spend = F.coalesce(F.col("spend_raw"), F.lit(0.0))
    conv = F.coalesce(F.col("conv_raw"), F.lit(0)).cast("bigint")
    return joined.select(
        "request_id", "start", "end",
        F.when(ok, spend).alias("spend"),
        F.when(ok, conv).alias("conversions"),
        F.when(ok, revenue(conv)).alias("revenue"),
        F.when(ok & (conv != 0), F.col("spend_raw") / conv.cast("double")).alias("cac"),
        F.when(ok & (F.col("spend_raw") != 0), revenue(conv) / F.col("spend_raw")).alias("roas"),
        F.when(~ok, F.lit(INVALID_DATE)).alias("error"),
    )


PAYLOAD_FIELDS = ["start", "end", "spend", "conversions", "revenue", "cac", "roas"]


def metrics_payload_json(answers: DataFrame) -> DataFrame:
    """Each answer as one JSON text of start, end and the five measures.

    NULL ratios are kept as JSON nulls.
    """
    body = F.to_json(F.struct(*PAYLOAD_FIELDS), {"ignoreNullFields": "false"})
    return answers.select("request_id", *PAYLOAD_FIELDS, "error", body.alias("json"))


def request_kpis_by_platform(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """The KPIs of every valid request per platform value that has rows in its range.

    Running totals per platform are kept for every day of the data, so a range
    of any length costs two lookups: its last day and the day before its first.
    Totals are whole cents, so a sum that cancels out is exactly 0.
    """
    cents = F.expr("try_cast(spend as decimal(28, 2))")
    daily = raw.where(F.col("date").isNotNull()).groupBy("platform", "date").agg(
        F.count("*").alias("n"), F.count(cents).alias("known"), F.sum(cents).alias("spend"), F.sum("conversions").alias("conversions")
    )
    bounds = daily.agg(F.struct(F.min("date").alias("lo"), F.max("date").alias("hi"))).scalar()
    blank = daily.select("platform").distinct().withColumn("b", bounds).select(
        "platform", F.explode(F.sequence(F.date_sub("b.lo", 1), F.col("b.hi"))).alias("date")
    )
    totals = ["n", "known", "spend", "conversions"]
    running = Window.partitionBy("platform").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    every = daily.unionByName(blank, allowMissingColumns=True).groupBy("platform", "date").agg(*(F.sum(c).alias(c) for c in totals))
    summed = every.select("platform", "date", *(F.coalesce(F.sum(c).over(running), F.lit(0)).alias(c) for c in totals))
    # One row a day with the totals of all platforms, in the same order every day.
    days = summed.groupBy("date").agg(F.sort_array(F.collect_list(F.struct("platform", *totals))).alias("all"))

    valid = parsed_requests(requests).where("start_d <= end_d")
    ranges = valid.select("start_d", "end_d").distinct().withColumn("b", bounds).where("start_d <= b.hi and end_d >= b.lo")
    ranges = ranges.select("start_d", "end_d", F.date_sub(F.greatest("start_d", "b.lo"), 1).alias("before"), F.least("end_d", "b.hi").alias("last"))
    found = ranges.join(days.toDF("last", "upto"), "last").join(days.toDF("before", "base"), "before")
    pair = found.select("start_d", "end_d", F.explode(F.arrays_zip("upto", "base")).alias("p"))
    sums = pair.select("start_d", "end_d", F.col("p.upto.platform").alias("platform"), *((F.col(f"p.upto.{c}") - F.col(f"p.base.{c}")).alias(c) for c in totals))
    spend, conv = F.col("spend").cast("double"), F.col("conversions")
    answers = sums.where("n > 0").select(
        "start_d", "end_d", "platform", spend.alias("spend"), conv.cast("bigint").alias("conversions"), revenue(conv).alias("revenue"),
        F.when((conv != 0) & (F.col("known") > 0), spend / conv.cast("double")).alias("cac"),
        F.when(spend != 0, revenue(conv) / spend).alias("roas"),
    )
    return valid.select("request_id", "start_d", "end_d").join(answers, ["start_d", "end_d"]).drop("start_d", "end_d")


def request_volume_by_client(requests: DataFrame, clients: DataFrame) -> DataFrame:
    """Requests per client and UTC day: how many, how many invalid, how many that repeat another one's range."""
    named = parsed_requests(requests).join(clients.select("request_id", "client"), "request_id", "left")
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000)).cast("int"))
    asked = named.groupBy("client", day.alias("day"), "start", "end").agg(
        F.count("*").alias("n"), F.count_if(F.col("start_d").isNull() | F.col("end_d").isNull()).alias("bad")
    )
    return asked.groupBy("client", "day").agg(
        F.sum("n").alias("requests"), F.sum("bad").alias("invalid_requests"), (F.sum("n") - F.count("*")).alias("repeated_requests")
    )
