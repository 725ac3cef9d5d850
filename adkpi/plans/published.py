"""KPI models that outlive the session that publishes them.

A model is published as the text of its query over the stored table.  The
definitions lie in a small table in a shared folder; publishing again adds a
newer definition, which replaces the older one.  Later sessions register the
models as views under their names.  A view holds no rows: each query on it
reads the stored table anew, so it sees rows loaded since.
"""

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adkpi.plans.ingest import now_utc
from adkpi.schema import BUSINESS_KEY, MEASURES, REVENUE_PER_CONVERSION
from adkpi.session import workspace_dir
from adkpi.sources.tables import table_path

_REVENUE = f"CAST(SUM(conversions) AS DOUBLE) * {REVENUE_PER_CONVERSION}D"

# Query text of each model; {source} is the stored table.  Rows of the fact model go to the task of their key before
# they are summed, as in ``models.fact_ads_daily``.
DEFINITIONS = {
    "fact_ads_daily": (
        f"SELECT {', '.join(BUSINESS_KEY)}, {', '.join(f'SUM({m}) AS {m}' for m in MEASURES)}, {_REVENUE} AS revenue "
        f"FROM (SELECT /*+ REPARTITION({', '.join(BUSINESS_KEY)}) */ {', '.join([*BUSINESS_KEY, *MEASURES])} FROM {{source}}) "
        f"GROUP BY {', '.join(BUSINESS_KEY)}"
    ),
    "kpi_daily": (
        f"SELECT date, SUM(spend) AS spend, SUM(conversions) AS conversions, {_REVENUE} AS revenue, "
        "SUM(spend) / NULLIF(CAST(SUM(conversions) AS DOUBLE), 0D) AS cac, "
        f"{_REVENUE} / NULLIF(SUM(spend), 0D) AS roas FROM {{source}} GROUP BY date"
    ),
}


def models_dir(spark: SparkSession) -> str:
    """The shared folder of the published definitions, the same one for every session of a cluster."""
    return os.path.join(workspace_dir(spark), "adkpi", "published_models")


def publish_models(spark: SparkSession, source_path: str, folder: str | None = None, definitions: dict[str, str] | None = None) -> None:
    """Publish models over the Parquet table at ``source_path``; older definitions of the same names no longer count.

    All definitions are added in one file, so a stop leaves either all of the
    older ones or all of the new ones.
    """
    source = "parquet.`" + source_path.replace("`", "``") + "`"
    version = uuid.uuid4().hex
    rows = [(name, text.format(source=source), now_utc(), version) for name, text in (definitions or DEFINITIONS).items()]
    table = spark.createDataFrame(rows, "name string, definition string, published_at timestamp, version string")
    table.coalesce(1).write.mode("append").json(folder or models_dir(spark))


def published_definitions(spark: SparkSession, folder: str | None = None) -> dict[str, str]:
    """The newest definition of every published model."""
    stored = spark.read.schema("name string, definition string, published_at timestamp, version string").json(folder or models_dir(spark))
    newest = stored.groupBy("name").agg(F.max_by("definition", F.struct("published_at", "version")).alias("definition"))
    return {row["name"]: row["definition"] for row in newest.collect()}


def use_published_models(spark: SparkSession, folder: str | None = None) -> list[str]:
    """Register every published model as a view of this session; returns their names."""
    found = published_definitions(spark, folder)
    for name, definition in found.items():
        if not re.fullmatch(r"\w+", name):
            raise ValueError(f"not a name of a view: {name!r}")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {definition}")
    return sorted(found)


def model_summary(spark: SparkSession, name: str) -> DataFrame:
    """One row on a registered model: its number of rows, dates and totals."""
    return spark.table(name).agg(
        F.lit(name).alias("model"),
        F.count("*").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
    )


def publish_kpi_models(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the daily fact and KPI models over the folder's stored table; one row on each, read back by name.

    They are read in a session of their own, as later users of the models do.
    """
    publish_models(spark, table_path(data_dir, "ads_spend_raw"), folder)
    reader = spark.newSession()
    use_published_models(reader, folder)
    return model_summary(reader, "fact_ads_daily").unionByName(model_summary(reader, "kpi_daily"))
