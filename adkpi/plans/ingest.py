"""Loading landed deliveries into the stored spend table.

Jobs here take ``(spark, data_dir)`` like every other job, read the landed
lines (``spend_csv_lines``) and the stored table (``ads_spend_raw``) of the
folder, and write their results under the shared workspace folder
(``spark.checkpoint.dir``): the folder of the data is never written.  A job
that needs a stored table and is given none starts a new one from the
folder's ``ads_spend_raw``, written partitioned by date.

Parameters choosing deliveries default to: the first delivery in arrival
order for single-file loads, and every landed delivery for batch loads.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adkpi.operators import deliveries, history, models, upsert
from adkpi.plans.store import SpendStore, touched_dates
from adkpi.schema import CSV_COLUMNS, RAW_SCHEMA
from adkpi.session import run_dir
from adkpi.sources import csvfiles, landing, tables


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def first_delivery(lines: DataFrame) -> str | None:
    """File name of the earliest delivery (arrival time, then file name)."""
    row = (
        lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
        .orderBy("arrived_at", "file_name").select("file_name").first()
    )
    return row["file_name"] if row else None


def open_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> SpendStore:
    """The stored table at ``store_path``, created from the folder's table if missing."""
    return SpendStore(spark, store_path or run_dir(spark, "ads_spend_raw")).create(tables.ads_spend_raw(spark, data_dir))


def select_files(lines: DataFrame, file_names) -> DataFrame:
    if file_names is None:
        return lines
    names = [file_names] if isinstance(file_names, str) else list(file_names)
    return lines.where(F.col("file_name").isin(names))


def replace_in_store(
    store: SpendStore, rows: DataFrame, load_ts, load_id: str | None = None, initial: DataFrame | None = None
) -> list[_dt.date]:
    """Replace the keys of ``rows`` in the stored table and add the rows; returns the dates they touch.

    Only the touched date partitions are read and rewritten, and undated rows
    are added as the load's own folder, all in one write job.  A table that
    does not exist yet is created from ``initial`` with the load applied, so
    nothing is written twice.
    """
    if not store.exists():
        start = initial if initial is not None else store.spark.createDataFrame([], RAW_SCHEMA)
        store.create(upsert.anti_join_keys(start, rows), upsert.with_lineage(rows, load_ts), load_id)
        return touched_dates(rows)[0]
    dates, undated = touched_dates(rows)
    if dates or undated:
        store.replace_partitions(upsert.replace_by_key(store.read_dates(dates), rows, load_ts), load_id)
    return dates


def upsert_batch(
    store: SpendStore, batch: DataFrame, load_ts=None, sequential: bool = False, load_id: str | None = None, initial: DataFrame | None = None
) -> int:
    """Load a batch of typed rows with file_name and arrived_at; returns the number of touched dates.

    With ``sequential`` the files are applied one after another in arrival
    order (the latest file holding a key wins); otherwise they form one batch
    and all their rows are added.
    """
    load_ts = load_ts if load_ts is not None else now_utc()
    # The batch rows feed the date lookup and the write; keep them for both. A caller that keeps them already goes on using them.
    kept_before = batch.storageLevel.useDisk or batch.storageLevel.useMemory
    batch = batch.persist()
    rows = (upsert.latest_delivery_rows(batch) if sequential else batch).persist()
    try:
        return len(replace_in_store(store, rows, load_ts, load_id, initial))
    finally:
        if sequential or not kept_before:
            rows.unpersist()
        if not kept_before:
            batch.unpersist()


# ---- read-only jobs over landed lines ---------------------------------------


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.csv_scan(tables.spend_csv_lines(spark, data_dir))


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.normalize_date(tables.spend_csv_lines(spark, data_dir))


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_report(tables.spend_csv_lines(spark, data_dir))


def anti_join_keys(spark: SparkSession, data_dir: str, file_names=None) -> DataFrame:
    """Stored rows that survive replacing the keys of a batch (default: every file)."""
    lines = select_files(tables.spend_csv_lines(spark, data_dir), file_names)
    return upsert.anti_join_keys(tables.ads_spend_raw(spark, data_dir), landing.typed_rows(lines))


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that repeat an earlier delivery as a copy or a correction."""
    return deliveries.resent_deliveries(tables.spend_csv_lines(spark, data_dir))


def ingest_change_summary(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """What loading one delivery would change, per restated key."""
    lines = tables.spend_csv_lines(spark, data_dir)
    name = file_name or first_delivery(lines)
    return upsert.change_summary(tables.ads_spend_raw(spark, data_dir), landing.typed_rows(select_files(lines, name)))


def restatement_impact_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date effect of applying every landed delivery in arrival order."""
    return upsert.restatement_impact(
        tables.ads_spend_raw(spark, data_dir),
        landing.typed_rows(tables.spend_csv_lines(spark, data_dir)),
    )


# ---- jobs that write -----------------------------------------------------------


def quarantine_bad_rows(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every unloadable data line, with its reasons, to a quarantine table."""
    out = out_path or run_dir(spark, "quarantine")
    landing.quarantine(tables.spend_csv_lines(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def append_batch(spark: SparkSession, data_dir: str, file_names=None, store_path: str | None = None) -> DataFrame:
    """Add every row of a batch (default: every landed file) with lineage."""
    store = SpendStore(spark, store_path or run_dir(spark, "ads_spend_raw"))
    batch = landing.typed_rows(select_files(tables.spend_csv_lines(spark, data_dir), file_names))
    rows = upsert.with_lineage(batch, now_utc())
    if store.exists():
        store.append(rows)
    else:
        store.create(tables.ads_spend_raw(spark, data_dir), rows)
    return store.read()


def upsert_by_key(spark: SparkSession, data_dir: str, file_names=None, store_path: str | None = None) -> DataFrame:
    """Replace stored rows by the keys of one batch (default: every landed file)."""
    store = SpendStore(spark, store_path or run_dir(spark, "ads_spend_raw"))
    lines = select_files(tables.spend_csv_lines(spark, data_dir), file_names)
    upsert_batch(store, landing.typed_rows(lines), initial=tables.ads_spend_raw(spark, data_dir))
    return store.read()


def ingest_delivery(spark: SparkSession, data_dir: str, file_name: str | None = None, store_path: str | None = None) -> DataFrame:
    """Load one delivery (default: the first to arrive), rejecting it whole if any value is invalid."""
    store, initial = SpendStore(spark, store_path or run_dir(spark, "ads_spend_raw")), tables.ads_spend_raw(spark, data_dir)
    lines = tables.spend_csv_lines(spark, data_dir)
    name = file_name or first_delivery(lines)
    if name is not None:
        upsert_batch(store, landing.typed_rows(select_files(lines, name)), initial=initial)
    return store.create(initial).read()


def refresh_kpi_models(spark: SparkSession, data_dir: str, file_name: str | None = None, store_path: str | None = None) -> DataFrame:
    """Daily refresh: ingest one delivery, publish the models, return daily KPIs."""
    raw = ingest_delivery(spark, data_dir, file_name, store_path)
    return models.register_views(raw)["kpi_daily"]


def rebuild_from_landing(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Rebuild the stored table from nothing by replaying every delivery in arrival order.

    ``store_path`` must not hold a table yet: rebuilding never removes one.
    """
    store = SpendStore(spark, store_path or run_dir(spark, "ads_spend_rebuilt"))
    if store.exists():
        raise ValueError(f"{store.path} already holds a table; rebuild into a new folder")
    store.create()
    # Each line is parsed once; the rejected files and the rows both come from the kept parse.
    parsed = landing.parse_all_lines(tables.spend_csv_lines(spark, data_dir)).persist()
    try:
        rejected = landing.report_of_parsed(parsed).where(~F.col("valid"))
        rejected.write.mode("overwrite").parquet(store.path + "_rejected")
        typed = landing.typed_of_parsed(parsed.where("is_data").drop("is_data"))
        upsert_batch(store, typed, sequential=True)
    finally:
        parsed.unpersist()
    return store.read()


def load_export(spark: SparkSession, path: str, store_path: str | None = None) -> DataFrame:
    """Load CSV exports of any size into the stored table; returns the loaded rows with their line numbers.

    Quoted text may hold line breaks; a row's line_no is the line on which it
    starts.  If any value is invalid nothing is loaded, and the error names
    the first such line of a file.
    """
    staged = run_dir(spark, "export_rows")
    parsed = landing.parse_all_lines(csvfiles.read_records(spark, path), filtered=False).where("is_data")
    conformed = landing.fill_counts(landing.conform_schema(parsed, ["file_name", "line_no", "bad_fields"]))
    conformed.write.parquet(staged)
    rows = spark.read.parquet(staged)
    bad = rows.where(F.size("bad_fields") > 0).agg(F.min(F.struct("line_no", "file_name", "bad_fields")).alias("first")).first()["first"]
    if bad:
        raise ValueError(f"nothing loaded: line {bad['line_no']} of {bad['file_name']} has invalid {', '.join(bad['bad_fields'])}")
    store = SpendStore(spark, store_path or run_dir(spark, "ads_spend_raw"))
    if store.exists():
        replace_in_store(store, rows, now_utc())
    else:
        store.create(load=upsert.with_lineage(rows, now_utc()))
    return rows.select("line_no", *CSV_COLUMNS)


def compact_spend_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the small files that recurring loads leave in the stored table; no row changes."""
    store = open_store(spark, data_dir, store_path)
    store.compact()
    return store.read()


def spend_row_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every row the table holds at any time while all deliveries are applied in arrival order, with its validity."""
    out = out_path or run_dir(spark, "spend_row_history")
    typed = landing.typed_rows(tables.spend_csv_lines(spark, data_dir))
    history.row_history(tables.ads_spend_raw(spark, data_dir), typed).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
