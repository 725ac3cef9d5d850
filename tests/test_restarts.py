"""Stops and restarts: half-written tables, interrupted loads and streaming jobs called again.

All deliveries here are made up for the tests.
"""

import datetime as dt
import os

import pytest

from adkpi.plans import ingest
from adkpi.streaming import jobs
from tests.helpers import lines_of, raw_rows

HEADER = "day,network,advertiser,name,land,gear,cost,a,b,c"


@pytest.fixture
def folder(spark, tmp_path):
    raw_rows(spark, [{"date": "2025-07-01", "spend": 1.0}, {"date": "2025-07-02", "spend": 2.0}]).write.parquet(
        str(tmp_path / "ads_spend_raw.parquet")
    )
    at = dt.datetime(2025, 7, 3)
    lines_of(spark, [
        ("b.csv", at + dt.timedelta(hours=2), [HEADER, "2025-07-01,search,A,c1,US,mobile,9,1,1,1", ",search,A,c1,US,mobile,5,1,1,1"]),
        ("a.csv", at + dt.timedelta(hours=1), [HEADER, "2025-07-01,search,A,c1,US,mobile,7,1,1,1"]),
        ("bad.csv", at, [HEADER, "soon,search,A,c1,US,mobile,7,1,1,1"]),
    ]).coalesce(1).write.parquet(str(tmp_path / "spend_csv_lines.parquet"))
    return str(tmp_path)


def spends(df):
    return sorted(r["spend"] for r in df.collect())


def test_ingest_called_again_changes_nothing(spark, folder, tmp_path):
    work = str(tmp_path / "work")
    for _ in range(2):
        assert spends(jobs.incremental_ingest(spark, folder, work_dir=work)) == [2.0, 5.0, 9.0]


def test_live_kpis_called_again_change_nothing(spark, folder, tmp_path):
    work = str(tmp_path / "work")
    for _ in range(2):
        assert spends(jobs.streaming_kpi_daily(spark, folder, work_dir=work)) == [2.0, 5.0, 9.0]


def test_rebuilding_refuses_a_filled_table(spark, folder, tmp_path):
    path = str(tmp_path / "rebuilt")
    assert spends(ingest.rebuild_from_landing(spark, folder, path)) == [5.0, 9.0]
    with pytest.raises(ValueError, match="already holds a table"):
        ingest.rebuild_from_landing(spark, folder, path)
