"""Reports on repeated keys count spellings and loads right, in one shuffle; all rows are made up for the tests."""

import datetime as dt

from adkpi.operators import quality
from tests.helpers import LOAD, raw_rows


def stored(spark):
    key = {"date": "2025-07-01", "campaign": "c1"}
    later = LOAD + dt.timedelta(days=1)
    return raw_rows(spark, [
        {**key, "country": None, "device": "", "spend": 1.0}, {**key, "country": "", "device": None, "spend": 2.0},
        {**key, "country": "", "device": "", "load_date": later}, {**key, "country": "", "device": "", "load_date": later},
        {**key, "country": "US"}, {**key, "country": "US"}, {**key, "country": "FR"}, {"country": None}, {"country": ""},
    ])


def shuffles(df) -> tuple[int, int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange"), plan.count("Expand")


def test_duplicate_keys(spark):
    found = quality.duplicate_key_report(stored(spark))
    got = {(r.country, r.device): (r.rows, r.loads, r.spellings, r.spend) for r in found.collect()}
    assert got == {("", ""): (4, 2, 3, 3.0), ("US", "mobile"): (2, 1, 1, None)}
    assert shuffles(quality.duplicate_key_report(stored(spark))) == (1, 0)


def test_null_and_empty_spellings(spark):
    found = quality.null_empty_key_collisions(stored(spark))
    assert [(r.country, r.device, r.spellings, r.rows) for r in found.collect()] == [("", "", 3, 4)]
    assert shuffles(quality.null_empty_key_collisions(stored(spark))) == (1, 0)
