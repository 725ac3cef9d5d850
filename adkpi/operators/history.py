"""Every row the stored table ever held, with the time it was valid and what replaced it.

Deliveries replace rows by business key in arrival order.  So a row is valid
until the next delivery after its own that holds its key.  One pass orders the
deliveries of each key, and a join gives every row its successor: no delivery
is replayed.
"""

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adkpi.operators.upsert import MATCH_KEY, delivery_order, split_by_keys, with_match_key
from adkpi.schema import CSV_COLUMNS

HISTORY_COLUMNS = [*CSV_COLUMNS, "source_file_name", "valid_from", "valid_to", "replaced_by"]


def row_history(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """All rows of ``stored`` and of ``batch`` (typed rows with file_name and arrived_at) with their validity.

    valid_from is the load time of stored rows and the arrival of added ones.
    valid_to and replaced_by name the delivery that removed a row; both are
    NULL while it is stored.  Undated rows are never replaced.  Repeated rows
    occur as often as they were loaded.
    """
    added = with_match_key(batch).select("*", delivery_order().alias("delivery"))
    # One row for each key and delivery, however many rows they have; their number is bounded by that of the deliveries.
    steps = added.where(F.col("date").isNotNull()).select(*MATCH_KEY, "delivery").distinct()
    order = Window.partitionBy(*MATCH_KEY).orderBy("delivery")
    steps = steps.select("*", F.lead("delivery").over(order).alias("next"))
    first = steps.groupBy(*MATCH_KEY).agg(F.min("delivery").alias("next"))

    def columns(source: str, valid_from: str) -> list:
        return [
            *CSV_COLUMNS,
            F.col(source).alias("source_file_name"),
            F.col(valid_from).alias("valid_from"),
            F.col("next.arrived_at").alias("valid_to"),
            F.col("next.file_name").alias("replaced_by"),
        ]

    near, others = split_by_keys(stored, batch)
    others = others.withColumn("next", F.lit(None).cast(first.schema["next"].dataType))
    kept = near.join(first, MATCH_KEY, "left").unionByName(others).select(columns("source_file_name", "load_date"))
    return kept.unionByName(added.join(steps, [*MATCH_KEY, "delivery"], "left").select(columns("file_name", "arrived_at")))


def rows_at(history: DataFrame, time: _dt.datetime | None = None) -> DataFrame:
    """The rows stored at a time, after all deliveries that had arrived by then; by default those stored now."""
    if time is None:
        return history.where("replaced_by IS NULL")
    return history.where((F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))
