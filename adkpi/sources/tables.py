"""Reading the stored Parquet tables of a data folder."""

import os

from pyspark.sql import DataFrame, SparkSession

from adkpi.schema import LINES_SCHEMA, QUESTIONS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, REQUESTS_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ads_spend_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored spend table, one row per loaded input row."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "ads_spend_raw")).select(RAW_COLUMNS)


def spend_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV deliveries, one row per text line of a file."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "spend_csv_lines"))


def metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(REQUESTS_SCHEMA).parquet(table_path(data_dir, "metric_requests"))


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(QUESTIONS_SCHEMA).parquet(table_path(data_dir, "questions"))
