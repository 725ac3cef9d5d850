"""Streaming jobs with the ``(spark, data_dir)`` signature of every job.

Each run streams the folder's tables through the streaming operators with
an available-now trigger and returns the final state it wrote.  ``work_dir``
holds a job's progress and output: a call with the folder of an earlier one
goes on where that one stopped and repeats nothing.  Without it every call
starts in a new folder of the shared workspace.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adkpi.plans.ingest import open_store
from adkpi.plans.store import SpendStore
from adkpi.schema import QUESTIONS_SCHEMA, REQUESTS_SCHEMA
from adkpi.session import is_written, run_dir
from adkpi.sources import tables
from adkpi.streaming import answers, ingest, validation
from adkpi.streaming.sources import stream_table

QUESTION_COLUMNS = ["question_id", "question", "ranges", "last_30d", "prior_30d", "delta_pct", "error", "info"]
REQUEST_COLUMNS = ["request_id", "start", "end", "spend", "conversions", "revenue", "cac", "roas", "error"]


def incremental_ingest(
    spark: SparkSession, data_dir: str, store_path: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Apply every landed delivery to the stored table in arrival order."""
    work = work_dir or run_dir(spark, "incremental_ingest")
    store, initial = SpendStore(spark, store_path or os.path.join(work, "ads_spend_raw")), tables.ads_spend_raw(spark, data_dir)
    ingest.start_incremental_ingest(ingest.landed_lines_stream(spark, data_dir), store, work, initial=initial)
    return store.create(initial).read()


def streaming_kpi_daily(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep daily KPIs current while deliveries land; only touched dates are rewritten."""
    work = work_dir or run_dir(spark, "streaming_kpi_daily")
    store, initial = SpendStore(spark, os.path.join(work, "ads_spend_raw")), tables.ads_spend_raw(spark, data_dir)
    # The first load writes the stored table, with its own rows applied; the KPIs begin with the rows before it.
    kpi = ingest.KpiTable(spark, os.path.join(work, "kpi_daily")).create(store.read() if store.exists() else initial)
    ingest.start_incremental_ingest(ingest.landed_lines_stream(spark, data_dir), store, work, kpi, initial=initial)
    store.create(initial)
    return kpi.read()


def streaming_file_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, store_path: str | None = None
) -> DataFrame:
    """Validate deliveries as they land; with ``store_path``, load the accepted ones into that table."""
    work = work_dir or run_dir(spark, "file_validation")
    validator = validation.start_file_validation(ingest.landed_lines_stream(spark, data_dir), work)
    if store_path:
        accepted = validation.accepted_lines_stream(spark, validator)
        ingest.start_incremental_ingest(accepted, open_store(spark, data_dir, store_path), os.path.join(work, "load"))
    return validation.file_reports(spark, validator)


def delivery_volume_by_hour(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Files, data lines and rejected files per hour of arrival, kept by a windowed stream."""
    work = work_dir or run_dir(spark, "delivery_volume")
    validator = validation.start_file_validation(ingest.landed_lines_stream(spark, data_dir), work)
    return spark.read.parquet(validation.start_hourly_volume(spark, validator, work))


def stored_daily_sums(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Spend and conversions per date of the stored table, summed once for all micro-batches.

    A call that goes on with an earlier one's folder answers against the sums of that one.
    """
    path = os.path.join(work, "daily_sums")
    if not is_written(spark, path):
        rows = tables.ads_spend_raw(spark, data_dir).where(F.col("date").isNotNull())
        sums = rows.groupBy("date").agg(F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions"))
        sums.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def streaming_question_answers(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Answer questions as they arrive against the stored spend table."""
    work = work_dir or run_dir(spark, "questions")
    stream = stream_table(spark, data_dir, "questions", QUESTIONS_SCHEMA)
    return answers.answer_question_stream(stream, stored_daily_sums(spark, data_dir, work), work).read(spark, QUESTION_COLUMNS)


def streaming_request_metrics(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Answer date-range metric requests as they arrive against the stored spend table."""
    work = work_dir or run_dir(spark, "requests")
    stream = stream_table(spark, data_dir, "metric_requests", REQUESTS_SCHEMA)
    return answers.answer_request_stream(stream, stored_daily_sums(spark, data_dir, work), work).read(spark, REQUEST_COLUMNS)
