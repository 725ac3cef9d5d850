"""Answering questions and metric requests as they arrive.

Each micro-batch of questions or requests is answered against the stored
spend table, read as a fixed table, and written under ``batch_id=<id>``; a
replayed batch overwrites its own answers, so each one is answered exactly
once across restarts.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from adkpi.operators.questions import answer_questions
from adkpi.operators.ranges import metrics_endpoint
from adkpi.streaming.sources import run_available


class BatchAnswerer:
    def __init__(self, answer, out_dir: str):
        self.answer, self.out_dir = answer, out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.answer(batch).write.mode("overwrite").parquet(os.path.join(self.out_dir, "answers", f"batch_id={batch_id}"))

    def read(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        return spark.read.parquet(os.path.join(self.out_dir, "answers")).select(columns)


def answer_question_stream(questions: DataFrame, raw: DataFrame, out_dir: str) -> BatchAnswerer:
    answerer = BatchAnswerer(lambda b: answer_questions(b, raw), out_dir)
    run_available(questions.writeStream.foreachBatch(answerer), os.path.join(out_dir, "checkpoint"))
    return answerer


def answer_request_stream(requests: DataFrame, raw: DataFrame, out_dir: str) -> BatchAnswerer:
    answerer = BatchAnswerer(lambda b: metrics_endpoint(b, raw), out_dir)
    run_available(requests.writeStream.foreachBatch(answerer), os.path.join(out_dir, "checkpoint"))
    return answerer
