"""Question matching: a substring test after lower-casing and trimming."""

import pytest

from adkpi.operators.questions import NO_MAPPING, answer_questions
from tests.helpers import raw_rows


# Question texts made up for the test, with case, spacing and look-alike variants.
@pytest.mark.parametrize("text,matches", [
    ("Please compare CAC and ROAS over the last 30 days", True),
    ("LAST 30 days: COMPARE CAC AND ROAS", True),
    ("compare cac and roas for the last 300 days", True),
    ("  COMPARE CAC AND ROAS İN THE LAST 30 DAYS  ", True),
    ("compare roas and cac for the last 30 days", False),
    ("compare cac and roas", False),
    ("compare  cac and roas for the last 30 days", False),
    ("compare cac & roas for the last 30 days", False),
    ("ｃｏｍｐａｒｅ cac and roas last 30", False),
    ("compare cac and roas for the last 3O days", False),
    ("", False),
    (None, False),
])
def test_answer_questions(spark, text, matches):
    raw = raw_rows(spark, [{"date": "2025-07-30", "spend": 10.0, "conversions": 1}])
    qs = spark.createDataFrame([(1, None, text)], "question_id long, asked_at timestamp, question string")
    r = answer_questions(qs, raw).first()
    assert r.question == text
    if matches:
        assert r.info is None and r.last_30d.CAC == 10.0 and r.ranges.last_30d.start == "2025-07-30"
    else:
        assert r.info == NO_MAPPING and r.ranges is None and r.last_30d is None and r.error is None
