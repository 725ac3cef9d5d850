"""Data-quality and lineage reports over the stored spend table.

These surface what the load rules keep on purpose: repeated keys, exact
copies, NULL and '' spellings of one key, case and space variants, late
restatements, undated rows that no reload replaces, and refunds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adkpi.functions.dates import month_start, utc_day_number
from adkpi.operators.upsert import MATCH_KEY, with_match_key
from adkpi.schema import DIMENSIONS, RAW_COLUMNS

# Unicode white space at either end of a value.
EDGE_SPACE_RE = r"(?U)^\s+|\s+$"


def _by_match_key(raw: DataFrame) -> DataFrame:
    return with_match_key(raw.where(F.col("date").isNotNull()))


def _coalesced_key_out():
    return [F.col("date"), *[F.col(f"_k_{d}").alias(d) for d in DIMENSIONS]]


def _spellings():
    """Number of distinct raw dimension tuples of a match key.

    They differ only in which dimensions are NULL, so each is one of 32
    patterns and a set of them fits into one number: no row is repeated or
    shuffled again to count them.
    """
    pattern = sum((F.col(d).isNull().cast("int") * (1 << i) for i, d in enumerate(DIMENSIONS)), F.lit(0))
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), pattern))).cast("bigint")


def duplicate_key_report(raw: DataFrame) -> DataFrame:
    """Match keys holding two or more stored rows, keyed as the upsert matches."""
    per = _by_match_key(raw).groupBy(*MATCH_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("load_date")).cast("bigint").alias("loads"),
        _spellings().alias("spellings"),
        F.sum("spend").alias("spend"),
    )
    return per.where(F.col("rows") >= 2).select(*_coalesced_key_out(), "rows", "loads", "spellings", "spend")


def null_empty_key_collisions(raw: DataFrame) -> DataFrame:
    """Match keys spelled both with NULL and with '' in some dimension."""
    per = _by_match_key(raw).groupBy(*MATCH_KEY).agg(
        _spellings().alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.where(F.col("spellings") >= 2).select(*_coalesced_key_out(), "spellings", "rows")


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows occurring more than once with all twelve columns equal."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def dimension_variants(raw: DataFrame) -> DataFrame:
    """Dimension values equal after trimming and lower-casing, but spelled differently.

    The five dimensions are unpivoted and reduced to distinct spellings with
    row counts before grouping, so the variant lists hold only distinct
    spellings.
    """
    long = raw.select(DIMENSIONS).unpivot([], DIMENSIONS, "column_name", "value").where(F.col("value").isNotNull())
    spellings = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    normalized = F.lower(F.regexp_replace("value", EDGE_SPACE_RE, ""))
    per = spellings.groupBy("column_name", normalized.alias("normalized")).agg(
        F.array_sort(F.collect_list("value")).alias("variants"),
        F.sum("n").alias("rows"),
    )
    return per.where(F.size("variants") >= 2)


def late_restatements(raw: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per date: rows, rows loaded more than three days after their date, their spend."""
    lag = utc_day_number("load_date") - F.unix_date("date")
    rows = raw.where(F.col("date").isNotNull()).select("date", "spend", lag.alias("lag"))
    late = F.col("lag") > late_after_days
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("spend"))), F.lit(0.0)).alias("late_spend"),
        F.max("lag").cast("int").alias("max_lag"),
    )


def lineage_summary(raw: DataFrame) -> DataFrame:
    """What each (source file, load time) contributed to the stored table."""
    return raw.groupBy("source_file_name", "load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("undated_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
    )


def undated_rows_report(raw: DataFrame) -> DataFrame:
    """Undated stored rows grouped by their exact dimensions."""
    return raw.where(F.col("date").isNull()).groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("load_date").alias("loads"),
        F.sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
    )


def refund_rows_by_account(raw: DataFrame) -> DataFrame:
    """Negative spend per account and month, with that month's gross spend."""
    rows = raw.where(F.col("date").isNotNull()).select("account", month_start("date").alias("month_start"), "spend")
    neg, pos = F.col("spend") < 0, F.col("spend") > 0
    per = rows.groupBy("account", "month_start").agg(
        F.count_if(neg).alias("refund_rows"),
        F.sum(F.when(neg, F.col("spend"))).alias("refund_total"),
        F.coalesce(F.sum(F.when(pos, F.col("spend"))), F.lit(0.0)).alias("gross_spend"),
    )
    return per.where(F.col("refund_rows") > 0)


def dimension_near_spellings(raw: DataFrame, columns: tuple[str, ...] = ("platform", "account", "campaign", "device")) -> DataFrame:
    """Pairs of values of a column that one inserted, deleted or replaced character turns into each other.

    Two such values have a common form once at most one character is deleted
    from each.  So values are joined on hashes of all those forms, and only
    what meets there is compared in full; no value is held against all others.
    """
    names = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns)))
    values = raw.select(names.alias("v")).where("v.value is not null").groupBy("v.column_name", "v.value").agg(F.count("*").alias("rows"))
    size = F.length("value")
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(size, F.lit(1))),
        lambda i: F.xxhash64(F.concat(F.substring(F.col("value"), F.lit(1), i - 1), F.substring(F.col("value"), i + 1, size))),
    )
    forms = values.select("*", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("value")), shorter))).alias("form"))
    near = forms.select("column_name", "form", F.col("value").alias("near_value"), F.col("rows").alias("near_rows"))
    met = forms.join(near, ["column_name", "form"]).where("value < near_value and abs(length(value) - length(near_value)) <= 1")
    found = met.where(F.levenshtein("value", "near_value", 1) == 1)
    return found.select("column_name", "value", "near_value", "rows", "near_rows").distinct()


def suspect_spend_rows(raw: DataFrame, times: float = 20.0, least: int = 10) -> DataFrame:
    """Stored rows whose spend is more than ``times`` their campaign's median spend, refunds included.

    The median is that of spends above 0; campaigns with fewer than ``least`` of them are left out.
    """
    usual = raw.where("spend > 0").groupBy("account", "campaign").agg(F.percentile("spend", 0.5).alias("typical_spend"), F.count("*").alias("n"))
    usual = usual.where(F.col("n") >= least).select(F.col("account").alias("a"), F.col("campaign").alias("c"), "typical_spend")
    same = F.col("account").eqNullSafe(F.col("a")) & F.col("campaign").eqNullSafe(F.col("c"))
    found = raw.join(usual, same).where(F.abs("spend") > times * F.col("typical_spend"))
    return found.select("date", *DIMENSIONS, "spend", "load_date", "source_file_name", "typical_spend", (F.col("spend") / F.col("typical_spend")).alias("factor"))
