"""Streams answer each question and request once across restarts; the refresh publishes its models."""

import os

from adkpi.plans import ingest
from adkpi.schema import QUESTIONS_SCHEMA, REQUESTS_SCHEMA
from adkpi.sources import tables
from adkpi.streaming import answers
from adkpi.streaming.sources import stream_table


def test_answer_streams_resume_without_repeats(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    raw = tables.ads_spend_raw(spark, folder)
    for name, schema, start, key in [
        ("questions", QUESTIONS_SCHEMA, answers.answer_question_stream, "question_id"),
        ("metric_requests", REQUESTS_SCHEMA, answers.answer_request_stream, "request_id"),
    ]:
        out = os.path.join(scratch, f"stream_{name}")
        first = start(stream_table(spark, folder, name, schema), raw, out)
        n = first.read(spark, [key]).count()
        again = start(stream_table(spark, folder, name, schema), raw, out)
        got = again.read(spark, [key])
        assert got.count() == n == tables.read_table(spark, folder, name).count()
        assert got.distinct().count() == n


def test_refresh_publishes_models(spark, data_root):
    kpi = ingest.refresh_kpi_models(spark, os.path.join(data_root, "sf0.001"))
    for view in ("ads_spend_raw", "fact_ads_daily", "kpi_daily"):
        assert spark.catalog.tableExists(view)
    assert spark.table("kpi_daily").count() == kpi.count()
