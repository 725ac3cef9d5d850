"""Spotting deliveries that repeat an earlier one.

A delivery may be re-sent under a new file name (a copy: the same data
lines) or re-sent with changed values (a correction: the same business keys
in the same numbers, different lines).  Each file gets two order-free
fingerprints over its data lines, a sum of 64-bit hashes and a count: one of
the whole lines and one of the key fields only.  Files sharing a
fingerprint with an earlier file are reported with that earliest file.
Fingerprints are per-file aggregates, combined per task, so no file's lines
are gathered anywhere.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adkpi.functions import csvfields as cf
from adkpi.sources.landing import is_data_line

KEY_FIELDS = 6


def _hash_sum(expr):
    return F.sum(F.xxhash64(expr).cast("decimal(38,0)"))


def delivery_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: arrival time, data lines, and line and key fingerprints."""
    data = lines.where(is_data_line()).select(
        "file_name", "arrived_at", "line", cf.split_line("line").alias("_p")
    )
    key_text = F.concat_ws("\u0001", *[F.coalesce(cf.field("_p", i), F.lit("")) for i in range(KEY_FIELDS)])
    return data.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("data_lines"),
        _hash_sum(F.col("line")).alias("line_fp"),
        _hash_sum(key_text).alias("key_fp"),
    )


def resent_deliveries(lines: DataFrame) -> DataFrame:
    """Files that repeat an earlier delivery: kind 'copy' or 'correction'.

    A copy has the same data lines as an earlier file; a correction has the
    same business keys as an earlier file but other lines.  original_file is
    the earliest such file by arrival time, then file name.  Files without
    data lines are not compared.
    """
    fp = delivery_fingerprints(lines)
    order = F.struct("arrived_at", "file_name")

    def first_of(kind_cols):
        return fp.groupBy(*kind_cols).agg(F.min(order).alias("_first"))

    copies = first_of(["data_lines", "line_fp"])
    keys = first_of(["data_lines", "key_fp"])
    j = (
        fp.join(copies, ["data_lines", "line_fp"])
        .join(keys.withColumnRenamed("_first", "_first_key"), ["data_lines", "key_fp"])
    )
    is_copy = F.col("_first") != order
    is_correction = ~is_copy & (F.col("_first_key") != order)
    return j.where(is_copy | is_correction).select(
        "file_name", "arrived_at",
        F.when(is_copy, F.lit("copy")).otherwise(F.lit("correction")).alias("kind"),
        F.when(is_copy, F.col("_first.file_name")).otherwise(F.col("_first_key.file_name")).alias("original_file"),
        F.when(is_copy, F.col("_first.arrived_at")).otherwise(F.col("_first_key.arrived_at")).alias("original_arrived_at"),
        "data_lines",
    )
