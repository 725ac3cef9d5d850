"""Toxicity scores: logistic regression over hashed words, word pairs and skip-pairs.

The weights are learned with FTRL-proximal: every feature has its own learning
rate, and the L1 penalty keeps the weight of a feature at zero until enough
evidence gathers, so the model is a short list of weights.  A feature counts
once per text, however often it occurs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adkpi.llm.batches import add_columns
from adkpi.llm.sampling import sample_rows
from adkpi.llm.words import column_slices, hash_words, mix

FEATURE_BITS = 22
TRAINING_TEXTS = 12_000
FIELDS = [T.StructField("toxicity", T.DoubleType())]
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Training:
    """Settings of FTRL-proximal: step size, its smoothing, L1 and L2 penalty, passes over the sample."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 12.0
    l2: float = 0.0
    passes: int = 4


def distinct_features(column: pa.Array, held: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature number) of every distinct feature of each text, in order.

    Features are the words, the pairs of neighbours and the pairs with one
    word between.  ``held`` says which feature numbers are wanted.
    """
    words = hash_words(column)
    of, h = words.text_of_word(), words.hashes
    keys = []
    for gap, factor in ((0, None), (1, _PAIR), (2, _SKIP)):
        same = of[gap:] == of[: len(of) - gap]
        whole = h if not gap else mix(h[:-gap] * factor + h[gap:])
        at = (whole >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        if held is not None:
            same &= held[at]
        keys.append(of[gap:][same] << FEATURE_BITS | at[same])
    distinct = np.unique(np.concatenate(keys))
    return distinct >> FEATURE_BITS, (distinct & ((1 << FEATURE_BITS) - 1)).astype(np.int32)


def fit_ftrl(texts: Sequence[np.ndarray], labels: np.ndarray, settings: Training) -> tuple[np.ndarray, np.ndarray, float]:
    """(features, weights, bias) after FTRL-proximal passes over texts given as arrays of distinct features.

    The bias is an unpenalised feature of its own.
    """
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1, np.float32), np.zeros(size + 1, np.float32)
    l1 = np.float32(settings.l1)

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        penalty = np.where(at == size, 0, l1)
        pull = np.sign(own) * np.maximum(np.abs(own) - penalty, 0)
        return -pull / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    rng = np.random.default_rng(1)
    for _ in range(settings.passes):
        for i in rng.permutation(len(texts)):
            at = np.append(texts[i], size)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            root = np.sqrt(n[at])
            n[at] += gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - root) / settings.alpha * w
    every = weights(np.arange(size + 1))
    held = np.flatnonzero(every[:-1])
    return held, every[held], float(every[-1])


def train_toxicity(
    df: DataFrame, labels: DataFrame, key: str, text: str = "text", label: str = "toxic",
    texts: int = TRAINING_TEXTS, settings: Training = Training(),
) -> tuple[np.ndarray, np.ndarray, float]:
    """A model (features, weights, bias) learned from about ``texts`` labelled rows.

    ``labels`` has the key and a 0/1 label; rows with null in either, or
    without a text, teach nothing, and of repeated labels the largest counts.
    The sample is bounded, so its keys are broadcast and one task learns from
    it; without any rows the model is empty and every score is one half.
    """
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label")).dropna()
    chosen = sample_rows(known.groupBy("key").agg(F.max("label").alias("label")), "key", texts)
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("words")).where("words is not null")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, marks = [], []
        for batch in batches:
            for part in column_slices(batch.column(0)):
                of, at = distinct_features(part)
                found += np.split(at, np.searchsorted(of, np.arange(1, len(part))))
            marks.append(batch.column(1).to_numpy())
        if found:
            held, weights, bias = fit_ftrl(found, np.concatenate(marks), settings)
            columns = [np.append(held, -1), np.append(weights, bias)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.float64())], names=["feature", "weight"]
            )

    sample = rows.join(F.broadcast(chosen), "key").repartition(1).sortWithinPartitions("key", "words")
    model = sample.select("words", "label").mapInArrow(learn, "feature int, weight double").toPandas()
    bias = model["weight"][model["feature"] == -1].sum()
    model = model[model["feature"] >= 0]
    return model["feature"].to_numpy(), model["weight"].to_numpy(), float(bias)


def score_toxicity(
    df: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with ``toxicity``, the chance from 0 to 1 that each whole text is toxic.

    Null and empty texts get the chance of a text without features.  An
    existing column of that name is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def prepare():
        features, weights, bias = shared.value
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[features] = weights

        held = table != 0

        def compute(column: pa.Array) -> list[pa.Array]:
            sums = []
            for part in column_slices(column):
                of, at = distinct_features(part, held)
                sums.append(np.bincount(of, weights=table[at], minlength=len(part)))
            total = bias + np.concatenate(sums)
            return [pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))]

        return compute

    return add_columns(df, prepare, FIELDS, [text], keep)
