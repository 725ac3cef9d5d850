"""Incremental loading of landed deliveries with Structured Streaming.

Each micro-batch brings whole files (a file's lines never arrive apart).
The files of a batch are applied in arrival order (arrival time, then file
name): per business key the latest file wins, which is exactly the result
of loading them one after another, computed in one set-based pass.  Only
the date partitions the batch touches are rewritten.

Per batch id a small commit protocol keeps the load exactly-once across
restarts: the load time is recorded before the table is written and a done
marker after it.  A batch with a done marker is skipped; a batch replayed
after a crash reuses its recorded load time, and with it the name of its
own undated folder, which it rewrites instead of adding to, so undated
rows are never doubled.  Dated keys are replaced by the same rows again.

Daily KPIs are kept as partial sums partitioned like the store: one row
per touched date, recomputed from that date's partition, and one partial
per load for the undated rows, so neither the undated pile nor untouched
dates are ever read again.
"""

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adkpi.functions.measures import kpi_columns
from adkpi.operators import upsert
from adkpi.plans.ingest import replace_in_store
from adkpi.plans.store import LOAD_PART, SpendStore
from adkpi.schema import LINES_SCHEMA
from adkpi.session import is_written, mark_written
from adkpi.sources import landing
from adkpi.streaming.sources import run_available, stream_table

KPI_COLUMNS = ["date", "spend", "conversions", "revenue", "cac", "roas"]


class KpiTable:
    """Daily KPI partial sums, partitioned by date and, for undated rows, by load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, rows: DataFrame, load_id: str) -> None:
        """Replace the KPI sums of the dates in ``rows``; undated sums become the load's own partial."""
        sums = rows.groupBy("date").agg(F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions"))
        (
            sums.select("date", "spend", "conversions", F.when(F.col("date").isNull(), F.lit(load_id)).alias(LOAD_PART))
            .repartition("date")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", LOAD_PART).parquet(self.path)
        )
        self.spark.catalog.refreshByPath(self.path)

    def create(self, rows: DataFrame) -> "KpiTable":
        """Fill the table from the stored rows, unless an earlier call has done so to the end."""
        if not is_written(self.spark, self.path + "_created"):
            self.write(rows, "initial")
            mark_written(self.spark, self.path + "_created")
        return self

    def read(self) -> DataFrame:
        parts = self.spark.read.parquet(self.path)
        sums = parts.groupBy("date").agg(F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions"))
        return sums.select("date", "spend", "conversions", *kpi_columns())


class DeliveryLoader:
    """foreachBatch function applying each micro-batch of landed lines to a store."""

    def __init__(self, store: SpendStore, state_dir: str, kpi: KpiTable | None = None, initial: DataFrame | None = None):
        self.store, self.state_dir, self.kpi, self.initial = store, state_dir, kpi, initial

    def _marker(self, kind: str, batch_id: int) -> str:
        return os.path.join(self.state_dir, kind, f"batch_id={batch_id}")

    def _load_time(self, spark: SparkSession, batch_id: int) -> int:
        """The batch's load time in microseconds, the same one when it is replayed."""
        pending = self._marker("pending", batch_id)
        if is_written(spark, pending):
            return spark.read.json(pending).first()["load_ts_micros"]
        ts = _dt.datetime.now(_dt.timezone.utc)
        micros = int(ts.timestamp() * 1_000_000)
        spark.createDataFrame([(batch_id, micros)], "batch_id long, load_ts_micros long").write.mode("overwrite").json(
            pending
        )
        return micros

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_written(spark, self._marker("done", batch_id)):
            return
        micros = self._load_time(spark, batch_id)
        load_ts = F.timestamp_micros(F.lit(micros))
        if withdrawn := self.store.withdrawn():
            batch = batch.where(~F.col("file_name").isin(withdrawn))
        # Each line is parsed once; the file report and the typed rows both
        # come from the kept parse.
        parsed = landing.parse_all_lines(batch).persist()
        typed = rows = None
        try:
            report = landing.report_of_parsed(parsed)
            report.where(~F.col("valid")).write.mode("overwrite").parquet(self._marker("rejected", batch_id))
            typed = landing.typed_of_parsed(parsed.where("is_data").drop("is_data")).persist()
            rows = upsert.latest_delivery_rows(typed).persist()
            load_id = f"load-{micros}"
            dates = replace_in_store(self.store, rows, load_ts, load_id, self.initial)
            if self.kpi is not None:
                cols = ["date", "spend", "conversions"]
                fresh = self.store.read_dates(dates).select(cols).unionByName(
                    rows.where(F.col("date").isNull()).select(cols)
                )
                self.kpi.write(fresh, load_id)
            mark_written(spark, self._marker("done", batch_id))
        finally:
            for df in (rows, typed, parsed):
                if df is not None:
                    df.unpersist()


def landed_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "spend_csv_lines", LINES_SCHEMA)


def start_incremental_ingest(lines: DataFrame, store: SpendStore, work_dir: str,
                             kpi: KpiTable | None = None, initial: DataFrame | None = None) -> None:
    """Apply every available landed file to ``store``, resuming from the checkpoint.

    If the table does not exist yet, the first load creates it from ``initial``.
    """
    loader = DeliveryLoader(store, os.path.join(work_dir, "state"), kpi, initial)
    run_available(lines.writeStream.foreachBatch(loader), os.path.join(work_dir, "checkpoint"))


def rejected_files(spark: SparkSession, work_dir: str) -> DataFrame:
    """Files the load rejected, with their first invalid line and field."""
    return spark.read.parquet(os.path.join(work_dir, "state", "rejected"))
