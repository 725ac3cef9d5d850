"""Estimates for date ranges from stored daily summaries.

A summary holds the number of spend rows, a distinct-count sketch of the
campaigns and a quantile sketch of the spends.  All three merge, so next to
the single days there are summaries of 8, 64, 512 and more days.  A range of
any length is then made up of a few dozen summaries at most, and the spend
rows are never read again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adkpi.operators.ranges import parsed_requests

# Registers (as a power of two) of the distinct-count sketch, for a standard error of about 1%.
CAMPAIGN_LOG_SIZE = 13
# Size of the quantile sketch; ranks are off by 0.5% at most in 99 of 100 cases.
SPEND_SIZE = 1000
FACTOR = 8
WIDTHS = [FACTOR**i for i in range(6)]
# Tasks that merge the summaries of ranges; a range is one small row, so only a fixed number keeps them apart.
RANGE_TASKS = 256


def daily_summaries(raw: DataFrame) -> DataFrame:
    """One row for each date: date, spend_rows, campaigns and spends (sketches, NULL where nothing was counted)."""
    campaign = F.when(F.col("campaign").isNotNull(), F.xxhash64("account", "campaign"))
    return raw.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count("spend").alias("spend_rows"),
        F.hll_sketch_agg(campaign, CAMPAIGN_LOG_SIZE).alias("campaigns"),
        F.kll_sketch_agg_double("spend", SPEND_SIZE).alias("spends"),
    )


def merged() -> list[Column]:
    return [
        F.sum("spend_rows").alias("spend_rows"),
        F.hll_union_agg("campaigns").alias("campaigns"),
        F.kll_merge_agg_double("spends", SPEND_SIZE).alias("spends"),
    ]


def summary_blocks(daily: DataFrame) -> DataFrame:
    """The summaries of single days and of whole blocks of days, as (width, block, ...); block n begins at day n * width."""
    level = daily.select(F.unix_date("date").cast("long").alias("block"), "spend_rows", "campaigns", "spends")
    blocks = level.select(F.lit(1).alias("width"), "*")
    for width in WIDTHS[1:]:
        level = level.groupBy(F.floor(F.col("block") / FACTOR).alias("block")).agg(*merged())
        blocks = blocks.unionByName(level.select(F.lit(width).alias("width"), "*"))
    return blocks


def blocks_of_range(first: str, last: str) -> Column:
    """The fewest (width, block) that make up the days ``first`` to ``last``, given as day numbers."""
    run = lambda width, a, b: f"if({a} <= {b}, transform(sequence({a}, {b}), b -> struct({width} as width, b as block)), array())"
    parts = []
    for width in WIDTHS:
        begin, end = f"ceil({first} / {width})", f"floor(({last} + 1) / {width})"
        if width == WIDTHS[-1]:
            parts.append(run(width, begin, f"{end} - 1"))
        else:
            # Whole blocks of the next width are left out in the middle; without any, the first run goes to the end.
            wide_begin, wide_end = f"ceil({first} / {width * FACTOR}) * {FACTOR}", f"floor(({last} + 1) / {width * FACTOR}) * {FACTOR}"
            some = f"{wide_begin} < {wide_end}"
            parts.append(run(width, begin, f"(if({some}, {wide_begin}, {end}) - 1)"))
            parts.append(run(width, f"if({some}, {wide_end}, {end})", f"({end} - 1)"))
    return F.expr(f"concat({', '.join(parts)})")


def request_campaign_estimates(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Spend rows (exact), campaigns and the median and 90th percentile of spend of every valid request, from ``summary_blocks``.

    Each distinct range is answered once.  Ranges without data, inverted ones
    included, have no rows, no campaigns and NULL percentiles.
    """
    valid = parsed_requests(requests).where("start_d is not null and end_d is not null")
    days = blocks.where("width = 1").agg(F.struct(F.min("block").alias("lo"), F.max("block").alias("hi"))).scalar()
    ranges = valid.select("start_d", "end_d").distinct().withColumn("d", days).select(
        "start_d", "end_d", F.greatest(F.unix_date("start_d"), "d.lo").alias("first"), F.least(F.unix_date("end_d"), "d.hi").alias("last")
    )
    # Sketches are large next to a range. Their number is bounded by the calendar, so they go to the ranges, which are
    # dealt out before they are taken apart: no sketch is shuffled for a range.
    spans = ranges.where("first <= last").select("first", "last").distinct().repartition(RANGE_TASKS, "first", "last")
    needed = spans.select("first", "last", F.inline(blocks_of_range("first", "last")))
    found = needed.join(F.broadcast(blocks), ["width", "block"]).groupBy("first", "last").agg(*merged())
    at = lambda q: F.when(F.col("spend_rows") > 0, F.kll_sketch_get_quantile_double("spends", F.lit(q)))
    answers = ranges.join(found.select(
        "first", "last", "spend_rows", F.hll_sketch_estimate("campaigns").cast("double").alias("campaigns_estimate"),
        at(0.5).alias("p50_spend"), at(0.9).alias("p90_spend"),
    ), ["first", "last"]).drop("first", "last")
    return valid.join(answers, ["start_d", "end_d"], "left").select(
        "request_id", F.coalesce("spend_rows", F.lit(0)).cast("long").alias("spend_rows"),
        F.coalesce("campaigns_estimate", F.lit(0.0)).alias("campaigns_estimate"), "p50_spend", "p90_spend",
    )
