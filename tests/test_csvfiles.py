"""CSV files read in small blocks against Python's csv module; all contents are made up for the tests."""

import csv
import io
import os
import random
import tempfile

import pytest

from adkpi.functions.csvfields import field, split_line
from adkpi.plans import ingest
from adkpi.sources import landing


@pytest.fixture
def small_blocks(spark):
    """Files are split every 300 bytes, often within a quoted text."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def written(files):
    folder = tempfile.mkdtemp(prefix="adkpi-csv-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_lines_are_numbered_across_blocks(spark, small_blocks):
    texts = {"a.csv": "".join(f'line "{i}\r\n' for i in range(1, 60)), "b.csv": "\n\nlast without an end", "empty.csv": ""}
    got = landing.read_landing_files(spark, written(texts)).collect()
    wanted = {("a.csv", i, f'line "{i}') for i in range(1, 60)} | {("b.csv", 1, ""), ("b.csv", 2, ""), ("b.csv", 3, "last without an end")}
    assert {(r.file_name, r.line_no, r.line) for r in got} == wanted and len(got) == len(wanted)


GOOD = '2025-07-01,search,A,"two\nlines",US,mobile,1.5,1,2,\n'


def test_an_empty_export_loads_nothing(spark):
    assert ingest.load_export(spark, written({"a.csv": "header only\n"})).count() == 0
