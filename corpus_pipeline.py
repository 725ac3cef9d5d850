"""Prepares the documents of a data folder for training a language model, stage by stage.

Texts in no language go, one of each group of near duplicates stays, texts
that repeat benchmark items go, personal data is masked, and what is left is
turned into tokens.  Every stage is stored before the next one reads it, so a
lost executor never costs more than one stage.
"""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adkpi.llm import decontamination, languages, personal_data, sentencepieces, set_join
from adkpi.session import run_dir
from adkpi.sources.tables import read_table

# Words in a row that a text must share with benchmark items to be dropped.
COPIED_WORDS = 8


def keep_readable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go.

    If no document names its language, there is nothing to learn from and all
    texts with letters stay.
    """
    model = languages.train_languages(docs, "doc_id")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify_languages(docs, model, keep=docs.columns)
    return found.where(F.col("language") != languages.UNKNOWN).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates; null texts and texts without words have no duplicates but exact ones."""
    return set_join.drop_near_duplicates(docs, "doc_id")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of benchmark items of ``COPIED_WORDS`` words or more; null texts stay.

    Shorter items are single words and phrases that any text may hold.
    """
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    copied = F.exists("hit_spans", lambda span: span["end"] - span["start"] >= COPIED_WORDS)
    return found.where(~copied).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with marks in place of personal data and lengths to match; null texts stay null."""
    masked = personal_data.mask_personal_data(docs, personal_data.train_spans())
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; ``round_trip`` tells that they decode to its text.  Null texts have none."""
    return sentencepieces.encode_texts(docs, sentencepieces.read_model(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language identification", keep_readable),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", mask_personal_data),
    ("piece tokens", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the documents of a data folder."""
    folder = run_dir(spark, "corpus-pipeline")

    def apply(docs: DataFrame, numbered: tuple) -> DataFrame:
        number, (_, stage) = numbered
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(apply, enumerate(STAGES), read_table(spark, data_dir, "documents"))
