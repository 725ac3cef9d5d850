"""A repeatable random sample of about a given number of rows, for fitting classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1_000_000


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """All rows if there are at most ``rows``, else each with the same chance, decided by its key's hash.

    The result has ``rows`` rows on average; the same key is always decided alike.
    """
    total = df.count()
    share = 1.0 if total <= rows else rows / total
    return df if share == 1.0 else df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(f"`{key}`")), F.lit(STEPS)) < share * STEPS)
