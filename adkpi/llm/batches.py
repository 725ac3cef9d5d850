"""Arrow batches in, the same rows with more columns out."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_columns(
    df: DataFrame, prepare: Callable, fields: Sequence[T.StructField], inputs: Sequence[str], keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with columns computed from its rows, batch by batch, without a shuffle.

    ``prepare()`` runs once per task and returns a function that maps the
    Arrow arrays of ``inputs`` to one array per field.  ``keep`` names the
    columns of ``df`` to return (all by default); a kept column with the name
    of a new one is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    read = kept + [c for c in dict.fromkeys(inputs) if c not in kept]
    schema = T.StructType([df.schema[c] for c in kept] + list(fields))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            if batch.num_rows:
                made = compute(*(batch.column(read.index(c)) for c in inputs))
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(kept))] + list(made), names=names)

    return df.select([F.col(f"`{c}`") for c in read]).mapInArrow(run, schema)


def texts_of(column: pa.Array) -> list[str]:
    """Texts as Python strings, null as empty."""
    return column.fill_null("").to_pylist()
