"""Streaming readers over Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of a data folder.

    The table may be a single ``name.parquet`` file or a folder of that name
    that files keep landing in.  The one-character class in the pattern
    makes it match exactly that table and nothing else in the folder.
    """
    reader = spark.readStream.schema(schema).option("basePath", data_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pattern = f"[{name[0]}]{name[1:]}.parquet"
    return reader.parquet(os.path.join(data_dir, pattern))


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
