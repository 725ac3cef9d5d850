"""Taking back a faulty delivery that was loaded into the stored spend table.

The table ends as if the delivery had never landed.  Only its own keys can
differ from that: for them the other deliveries are applied again to the rows
that the table began with, which brings back what the delivery had replaced
and keeps what later ones changed.  All other rows stay as they are.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adkpi.operators import upsert
from adkpi.plans.ingest import now_utc, upsert_batch
from adkpi.plans.store import LOAD_PART, SpendStore
from adkpi.session import run_dir
from adkpi.sources import landing, tables


def first_accepted(report: DataFrame) -> str | None:
    """Name of the earliest delivery of a file report without an invalid value (arrival time, then file name)."""
    row = report.where("valid").orderBy("arrived_at", "file_name").select("file_name").first()
    return row["file_name"] if row else None


def withdraw_from_store(store: SpendStore, initial: DataFrame, batch: DataFrame, file_name: str) -> None:
    """Undo one delivery in ``store``, which began with ``initial`` and had all of ``batch`` (typed rows) applied.

    Dates are rewritten only where the delivery has rows, undated rows only in
    the loads that hold some of it.  Rows of ``initial`` stay even if they name
    the same file.  Rejected and unknown files change nothing, and neither does
    a second withdrawal.
    """
    own = batch.where(F.col("file_name") == file_name)
    dates = [r["date"] for r in own.select("date").distinct().collect()]
    if not dates:
        return
    store.withdraw(file_name)
    others = batch.where(~F.col("file_name").isin(store.withdrawn()))
    keys = upsert.batch_keys(own)
    of_keys = lambda rows: upsert.with_match_key(rows).join(keys, upsert.MATCH_KEY, "left_semi").drop(*upsert.MATCH_KEY[1:])
    restored = upsert.replay_deliveries(of_keys(initial), of_keys(others), now_utc())
    dated = upsert.anti_join_keys(store.read_dates([d for d in dates if d]), own).unionByName(restored)

    # The delivery's undated rows are those that name it and are not among the rows the table began with.
    undated = store.read_undated()
    first = initial.where(F.col("date").isNull() & (F.col("source_file_name") == file_name)).select("load_date").distinct()
    added = undated.where(F.col("source_file_name") == file_name).join(first, "load_date", "left_anti")
    loads = [r[LOAD_PART] for r in added.select(LOAD_PART).distinct().collect()]
    in_loads = undated.where(F.col(LOAD_PART).isin(loads))
    named = F.col("source_file_name") == file_name
    kept = in_loads.where(~named).unionByName(in_loads.where(named).join(first, "load_date", "left_semi"))

    parts = [(d, None) for d in dates if d] + [(None, load) for load in loads]
    if parts:
        rows = dated.withColumn(LOAD_PART, F.lit(None).cast("string")).unionByName(kept)
        store.replace_parts(rows, store.spark.createDataFrame(parts, f"date date, {LOAD_PART} string"))


def withdraw_delivery(spark: SparkSession, data_dir: str, file_name: str | None = None, store_path: str | None = None) -> DataFrame:
    """Take one delivery (default: the first accepted one) back out of the stored table, and keep later loads from applying it.

    A table that does not exist yet is first made by applying every landed delivery.
    """
    store, initial = SpendStore(spark, store_path or run_dir(spark, "ads_spend_raw")), tables.ads_spend_raw(spark, data_dir)
    # Each line is parsed once, for the report and for the rows.
    parsed = landing.parse_all_lines(tables.spend_csv_lines(spark, data_dir)).persist()
    batch = landing.typed_of_parsed(parsed.where("is_data").drop("is_data")).persist()
    try:
        if not store.exists():
            upsert_batch(store, batch, sequential=True, initial=initial)
        name = file_name or first_accepted(landing.report_of_parsed(parsed))
        if name is not None:
            withdraw_from_store(store, initial, batch, name)
    finally:
        batch.unpersist()
        parsed.unpersist()
    return store.read()
