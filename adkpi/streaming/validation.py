"""Validating deliveries as they land, and monitoring landing volume.

A micro-batch holds whole files, so each file is judged once with all its
lines.  Per batch the file reports, the lines of rejected files
(quarantine) and the lines of accepted ones (the hand-off to the ingest,
which applies files in arrival order) are written under ``batch_id=<id>`` folders; a replayed batch
overwrites its own folders, so no file is judged twice.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adkpi.schema import LINES_SCHEMA
from adkpi.sources import landing
from adkpi.streaming.sources import run_available

REPORT_COLUMNS = ["file_name", "arrived_at", "lines", "data_rows", "valid", "first_bad_line", "bad_field"]


class FileValidator:
    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def path(self, kind: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.out_dir, kind)
        return base if batch_id is None else os.path.join(base, f"batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            report = landing.file_report(batch).persist()
            report.write.mode("overwrite").parquet(self.path("reports", batch_id))
            bad = report.where(~F.col("valid")).select("file_name", "first_bad_line", "bad_field")
            batch.join(bad, "file_name", "left_semi").write.mode("overwrite").parquet(self.path("quarantine", batch_id))
            batch.join(bad, "file_name", "left_anti").write.mode("overwrite").parquet(self.path("accepted", batch_id))
            report.unpersist()
        finally:
            batch.unpersist()


def start_file_validation(lines: DataFrame, out_dir: str) -> FileValidator:
    validator = FileValidator(out_dir)
    run_available(lines.writeStream.foreachBatch(validator), os.path.join(out_dir, "checkpoint"))
    return validator


def file_reports(spark: SparkSession, validator: FileValidator) -> DataFrame:
    return spark.read.parquet(validator.path("reports")).select(REPORT_COLUMNS)


def accepted_lines_stream(spark: SparkSession, validator: FileValidator) -> DataFrame:
    """The lines of accepted files, streamed batch by batch from the validator's output."""
    base = validator.path("accepted")
    reader = spark.readStream.schema(LINES_SCHEMA).option("basePath", base)
    return reader.parquet(os.path.join(base, "batch_id=*"))


REPORT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("lines", T.LongType()),
    T.StructField("data_rows", T.LongType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("first_bad_line", T.IntegerType()),
    T.StructField("bad_field", T.StringType()),
])


def start_hourly_volume(spark: SparkSession, validator: FileValidator, out_dir: str) -> str:
    """Stream the file reports through a stateful one-hour window aggregation.

    Windows are aligned to whole UTC hours of arrival.  There is no
    watermark: every file counts however late it is read, and the state is
    one row per hour of arrival, which the calendar bounds.  Complete mode
    hands each trigger the whole table of hours, which replaces the output,
    so a replayed trigger writes the same table again.
    """
    reports = (
        spark.readStream.schema(REPORT_SCHEMA)
        .option("basePath", validator.path("reports"))
        .parquet(os.path.join(validator.path("reports"), "batch_id=*"))
    )
    hourly = reports.groupBy(F.window("arrived_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("data_rows").alias("data_lines"),
        F.count_if(~F.col("valid")).alias("rejected_files"),
    )
    table = os.path.join(out_dir, "hourly_volume")

    def replace(df: DataFrame, batch_id: int) -> None:
        df.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            F.col("files").cast("bigint").alias("files"),
            F.col("data_lines").cast("bigint").alias("data_lines"),
            F.col("rejected_files").cast("bigint").alias("rejected_files"),
        ).write.mode("overwrite").parquet(table)

    run_available(
        hourly.writeStream.outputMode("complete").foreachBatch(replace),
        os.path.join(out_dir, "hourly_checkpoint"),
    )
    return table
