"""Answering free-text questions about the 30-day comparison.

A question gets the comparison when its text, lower-cased and trimmed,
contains both phrases below; anything else gets a no-mapping note.  The
test is a plain substring test, so phrase order does not matter and
'last 300' matches.  No language model is involved.  The comparison is one
row, attached as a scalar subquery, so the work grows only with the
questions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adkpi.operators.periods import compare_30d_summary

# Phrases a question must contain, after lower-casing, to get the comparison.
MATCH_PHRASES = ["compare cac and roas", "last 30"]
NO_MAPPING = "no mapping found"
SUMMARY_FIELDS = ["ranges", "last_30d", "prior_30d", "delta_pct", "error"]


def question_matches(text) -> Column:
    q = F.trim(F.lower(F.col(text) if isinstance(text, str) else text))
    cond = F.lit(True)
    for phrase in MATCH_PHRASES:
        cond = cond & q.contains(phrase)
    return F.coalesce(cond, F.lit(False))


def answer_questions(questions: DataFrame, raw: DataFrame, text_col: str = "question") -> DataFrame:
    """Every question row with the comparison summary or a no-mapping note.

    The summary is a scalar subquery: computed once, then attached to the
    matching rows as a value.
    """
    summary = compare_30d_summary(raw).select(F.struct(*SUMMARY_FIELDS)).scalar()
    m = question_matches(text_col)
    base = [c for c in questions.columns if c not in ("asked_at",)]
    answered = questions.select(*base, F.when(m, summary).alias("_s"), m.alias("_m"))
    return answered.select(
        *base,
        *[F.col(f"_s.{c}").alias(c) for c in SUMMARY_FIELDS],
        F.when(~F.col("_m"), F.lit(NO_MAPPING)).alias("info"),
    )
