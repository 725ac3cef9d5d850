"""Stored rows that no delivery restates are set apart before the join; all rows are made up for the tests."""

from adkpi.operators import upsert
from tests.helpers import LOAD, raw_rows


def delivery(spark, rows):
    return raw_rows(spark, [{"load_date": LOAD, **r} for r in rows]).withColumnsRenamed({"source_file_name": "file_name", "load_date": "arrived_at"})


def test_only_rows_near_a_batch_key_are_left_to_join(spark):
    stored = raw_rows(spark, [{"date": "2025-07-01", "campaign": f"c{i}", "country": None} for i in range(200)] + [{"date": None, "campaign": "c7"}])
    near, others = upsert.split_by_keys(stored, delivery(spark, [{"date": "2025-07-01", "campaign": "c7", "country": ""}, {"campaign": "c7"}]))
    assert [r.campaign for r in near.collect()] == ["c7"] and others.count() == 200
