"""Every job with reference SQL returns the same bag of rows as DuckDB."""

import os

import pytest

from adkpi.plans import analytics, reports
from adkpi.sql_files import load_all
from adkpi.streaming import jobs as streaming
from tests.compare import assert_same_bag, duck, rows_of_duck, rows_of_spark

JOBS = {}
for module in (reports, analytics):
    for name in dir(module):
        if not name.startswith("_"):
            JOBS.setdefault(name, getattr(module, name))

SQL = load_all()
ORDERED = {"daily_series"}
STREAMED = {
    "streaming_question_answers": ("answer_questions", streaming.streaming_question_answers),
    "streaming_request_metrics": ("metrics_endpoint", streaming.streaming_request_metrics),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folder, name):
    df = JOBS[name](spark, folder)
    con = duck(folder)
    want = rows_of_duck(con, SQL[name])
    assert_same_bag(rows_of_spark(df), want, ordered=name in ORDERED)
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in con.execute(SQL[name]).description]


@pytest.mark.parametrize("name", sorted(STREAMED))
def test_stream_matches_batch_sql(spark, folder, name):
    sql_name, job = STREAMED[name]
    got = rows_of_spark(job(spark, folder))
    assert_same_bag(got, rows_of_duck(duck(folder), SQL[sql_name]))
