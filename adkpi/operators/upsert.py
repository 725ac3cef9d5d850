"""Replacing stored rows by business key.

A stored row is replaced when a batch row has an equal, non-NULL date and
equal platform, account, campaign, country and device, each compared after
reading NULL as ''.  So NULL and '' match each other, case and spaces still
count, and undated rows never match and pile up on every load.  The
coalescing is for matching only; stored values are never changed.  A key
with m stored rows and n batch rows ends with exactly those n batch rows.

Applying deliveries one after another in arrival order has a closed form:
for each key, the rows of the last delivery holding the key win, and keys
no delivery holds keep their stored rows.  ``latest_delivery_rows`` computes
that with one grouped maximum per key, so replaying thousands of files is
one set-based job rather than thousands of sequential rewrites.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adkpi.schema import CSV_COLUMNS, DIMENSIONS, RAW_COLUMNS

MATCH_KEY = ["date", *[f"_k_{d}" for d in DIMENSIONS]]
# Batch keys are hashed to so many slots, kept as the bits of at most 2 million numbers, which every task gets.
KEY_SLOTS = 1 << 27


def match_key_columns() -> list[Column]:
    return [F.col("date"), *[F.coalesce(F.col(d), F.lit("")).alias(f"_k_{d}") for d in DIMENSIONS]]


def with_match_key(df: DataFrame) -> DataFrame:
    return df.select("*", *match_key_columns()[1:])


def batch_keys(batch: DataFrame) -> DataFrame:
    """Distinct match keys of the dated batch rows."""
    return with_match_key(batch.where(F.col("date").isNotNull())).select(MATCH_KEY).distinct()


def split_by_keys(stored: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows with their match key: those that dated batch rows may match, and those that none does.

    A row is set apart if no batch key has its slot.  So of a large table only
    the first part, little more than what the batch restates, is left to be
    shuffled for a join on the whole key.
    """
    slot = F.pmod(F.xxhash64(*MATCH_KEY), F.lit(KEY_SLOTS))
    placed = [F.shiftright(slot, 6).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int")).alias("_bit")]
    taken = with_match_key(batch.where(F.col("date").isNotNull())).select(placed).groupBy("_word").agg(F.bit_or("_bit").alias("_taken"))
    rows = with_match_key(stored).select("*", *placed).join(F.broadcast(taken), "_word", "left")
    near = F.coalesce(F.col("_taken").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    return tuple(rows.where(part).drop("_word", "_bit", "_taken") for part in (near, ~near))


def anti_join_keys(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows whose key no batch row matches, columns unchanged."""
    near, others = split_by_keys(stored, batch)
    return others.select(RAW_COLUMNS).unionByName(near.join(batch_keys(batch), MATCH_KEY, "left_anti").select(RAW_COLUMNS))


def with_lineage(batch: DataFrame, load_ts, source_col: str = "file_name") -> DataFrame:
    """Batch rows in table layout: lineage from one load time and each row's file."""
    return batch.select(
        *CSV_COLUMNS,
        F.lit(load_ts).cast("timestamp").alias("load_date"),
        F.col(source_col).alias("source_file_name"),
    )


def replace_by_key(stored: DataFrame, batch: DataFrame, load_ts) -> DataFrame:
    """Stored rows after one upsert: survivors plus every batch row."""
    return anti_join_keys(stored, batch).unionByName(with_lineage(batch, load_ts))


def append_rows(stored: DataFrame, batch: DataFrame, load_ts) -> DataFrame:
    """Stored rows plus every batch row, replacing nothing."""
    return stored.select(RAW_COLUMNS).unionByName(with_lineage(batch, load_ts))


def delivery_order() -> Column:
    """Arrival order of deliveries: arrival time, then file name."""
    return F.struct(F.col("arrived_at"), F.col("file_name"))


def latest_delivery_rows(batch: DataFrame) -> DataFrame:
    """Rows that survive applying each file in arrival order.

    Dated rows are kept only when their file is the last one holding their
    key; undated rows are all kept.  The last file per key is a grouped
    maximum, combined per task before the shuffle, and joined back on the
    key, so a key holding a large share of the rows is split by adaptive
    execution rather than gathered into one task.
    """
    keyed = with_match_key(batch)
    dated = keyed.where(F.col("date").isNotNull())
    latest = dated.groupBy(*MATCH_KEY).agg(F.max(delivery_order()).alias("_latest"))
    kept = dated.join(latest, MATCH_KEY).where(delivery_order() == F.col("_latest")).drop("_latest")
    undated = keyed.where(F.col("date").isNull())
    return kept.unionByName(undated).drop(*MATCH_KEY[1:])


def replay_deliveries(stored: DataFrame, batch: DataFrame, load_ts) -> DataFrame:
    """Stored rows after applying every file of ``batch`` one at a time."""
    return replace_by_key(stored, latest_delivery_rows(batch), load_ts)


def change_summary(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per batch match key: stored rows and spend removed, batch rows and spend added."""
    keyed = with_match_key(batch)
    added = keyed.groupBy(*MATCH_KEY).agg(
        F.count(F.lit(1)).alias("added_rows"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("added_spend"),
    )
    removed = (
        with_match_key(stored)
        .join(batch_keys(batch), MATCH_KEY, "left_semi")
        .groupBy(*MATCH_KEY)
        .agg(F.count(F.lit(1)).alias("removed_rows"), F.sum("spend").alias("removed_spend"))
    )
    joined = added.join(removed, MATCH_KEY, "left")
    removed_spend = F.coalesce(F.col("removed_spend"), F.lit(0.0))
    return joined.select(
        F.col("date"),
        *[F.col(f"_k_{d}").alias(d) for d in DIMENSIONS],
        F.coalesce(F.col("removed_rows"), F.lit(0)).cast("bigint").alias("removed_rows"),
        removed_spend.alias("removed_spend"),
        F.col("added_rows").cast("bigint").alias("added_rows"),
        F.col("added_spend"),
        (F.col("added_spend") - removed_spend).alias("spend_change"),
    )


def restatement_impact(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per date: spend and conversions before and after replaying ``batch``.

    rows_added counts every dated batch row (each file's rows are added when
    it is applied).  rows_removed counts, per key, the stored rows the first
    file holding the key removes plus the rows of every earlier file that a
    later one replaces.  Only stored rows on dates the batch touches are
    matched against its keys; other dates keep their figures, so no shuffle
    of the whole stored table is needed.
    """
    dated = with_match_key(batch.where(F.col("date").isNotNull()))
    per_file = dated.groupBy(*MATCH_KEY, "arrived_at", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("spend").alias("s"), F.sum("conversions").alias("c")
    )
    per_key = per_file.groupBy(*MATCH_KEY).agg(
        F.sum("n").alias("added"),
        F.max_by(F.struct("n", "s", "c"), delivery_order()).alias("last"),
    )
    touched = per_key.select("date").distinct()
    stored_t = with_match_key(stored.where(F.col("date").isNotNull())).join(touched, "date", "left_semi")
    flagged = stored_t.join(per_key.select(*MATCH_KEY, F.lit(True).alias("_hit")), MATCH_KEY, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    stored_touched = flagged.groupBy("date").agg(
        F.count_if(hit).alias("stored_removed"),
        F.sum(F.when(~hit, F.col("spend"))).alias("keep_s"),
        F.sum(F.when(~hit, F.col("conversions"))).alias("keep_c"),
    )
    batch_d = per_key.groupBy("date").agg(
        F.sum(F.col("added") - F.col("last.n")).alias("files_removed"),
        F.sum("added").alias("rows_added"),
        F.sum("last.s").alias("new_s"),
        F.sum("last.c").alias("new_c"),
    )
    before_d = stored.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.sum("spend").alias("spend_before"), F.sum("conversions").alias("conv_before")
    )
    joined = before_d.join(batch_d, "date", "full").join(stored_touched, "date", "left")
    touched_date = F.col("rows_added").isNotNull()

    def z(c, zero):
        return F.coalesce(F.col(c), F.lit(zero))

    sb, cb = z("spend_before", 0.0), z("conv_before", 0)
    sa = F.when(touched_date, z("keep_s", 0.0) + z("new_s", 0.0)).otherwise(sb)
    ca = F.when(touched_date, z("keep_c", 0) + z("new_c", 0)).otherwise(cb)
    removed = (z("stored_removed", 0) + z("files_removed", 0)).cast("bigint")
    added = z("rows_added", 0).cast("bigint")
    return joined.select(
        "date",
        sb.alias("spend_before"),
        sa.alias("spend_after"),
        (sa - sb).alias("spend_change"),
        cb.cast("bigint").alias("conv_before"),
        ca.cast("bigint").alias("conv_after"),
        removed.alias("rows_removed"),
        added.alias("rows_added"),
        ((removed > 0) | (added > 0)).alias("changed"),
    )
