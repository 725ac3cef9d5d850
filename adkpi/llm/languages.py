"""Language identification of whole texts, with spans for mixed ones.

Every word gets a score per language from its letter groups (naive Bayes over
three-byte groups).  The script of its first letter narrows the languages
first: one that hardly uses the script is no candidate.  A Viterbi search then
labels the words of a text so that the sum of scores, less a penalty for each
switch of language, is largest.  The text's language is the one of most words.

The texts of a batch go through the search side by side, word by word.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adkpi.llm.batches import add_columns
from adkpi.llm.sampling import sample_rows
from adkpi.llm.words import CHUNK_BYTES, column_slices, text_chunks, word_starts

UNKNOWN = "und"
TRAINING_TEXTS = 40_000
SWITCH_PENALTY = 8.0
SEARCH_BYTES = 8_000_000
GROUPS = 1 << 15

#: First and last code point of the letters of common scripts.
SCRIPTS = (
    ("Latin", 0x0041, 0x024F),
    ("Greek", 0x0370, 0x03FF),
    ("Cyrillic", 0x0400, 0x052F),
    ("Armenian", 0x0530, 0x058F),
    ("Hebrew", 0x0590, 0x05FF),
    ("Arabic", 0x0600, 0x077F),
    ("Devanagari", 0x0900, 0x097F),
    ("Bengali", 0x0980, 0x09FF),
    ("Tamil", 0x0B80, 0x0BFF),
    ("Thai", 0x0E00, 0x0E7F),
    ("Georgian", 0x10A0, 0x10FF),
    ("Kana", 0x3040, 0x30FF),
    ("Han", 0x4E00, 0x9FFF),
    ("Hangul", 0xAC00, 0xD7AF),
)
_STARTS = np.array([s for _, s, _ in SCRIPTS])
_ENDS = np.array([e for _, _, e in SCRIPTS])
OTHER_SCRIPT = len(SCRIPTS)

_byte = np.arange(256)
LETTERS = ((_byte | 0x20) >= 0x61) & ((_byte | 0x20) <= 0x7A) | (_byte >= 0x80)
_LOWER = np.where((_byte >= 0x41) & (_byte <= 0x5A), _byte + 32, _byte).astype(np.uint32)

FIELDS = [
    T.StructField("language", T.StringType()),
    T.StructField("language_score", T.DoubleType()),
    T.StructField(
        "language_spans",
        T.ArrayType(
            T.StructType(
                [T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("language", T.StringType())]
            )
        ),
    ),
]

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("language", pa.string())]))


def word_scripts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The script number of the letter that each word begins with."""
    out = np.zeros(len(at), np.int8)
    wide = np.flatnonzero(data[at] >= 0x80)
    if len(wide):
        b = data[np.minimum(at[wide][:, None] + np.arange(3), len(data) - 1)].astype(np.int64)
        two = (b[:, 0] & 0x1F) << 6 | b[:, 1] & 0x3F
        three = (b[:, 0] & 0x0F) << 12 | (b[:, 1] & 0x3F) << 6 | b[:, 2] & 0x3F
        point = np.where(b[:, 0] >= 0xF0, 0x10FFFF, np.where(b[:, 0] >= 0xE0, three, two))
        near = np.searchsorted(_STARTS, point, "right") - 1
        out[wide] = np.where((near >= 0) & (point <= _ENDS[near]), near, OTHER_SCRIPT)
    return out


def letter_groups(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """For each word byte the number of the group it forms with its neighbours; a word's edges count as a blank."""
    byte = np.where(inside, _LOWER[data], np.uint32(0))
    padded = np.concatenate([[np.uint32(0)], byte, [np.uint32(0)]])
    mixed = padded[:-2] * np.uint32(0x9E3779B1) + byte * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17))[inside]


@dataclass
class LanguageModel:
    """Languages, log10 chances of their letter groups, and which scripts they use."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray

    def word_scores(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(one score per word and language, number of words before each text)."""
        inside = LETTERS[data]
        at, before = word_starts(data, starts, inside)
        if not len(at):
            return np.zeros((0, len(self.languages)), np.float32), before
        first = np.cumsum(inside)[at] - 1
        scores = np.add.reduceat(self.scores[letter_groups(data, inside)], first, axis=0)
        uses = self.uses[word_scripts(data, at)]
        scores[~uses & uses.any(axis=1)[:, None]] -= 1000
        scores[~uses.any(axis=1)] = 0
        return scores, before

    def text_scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(one score per word and language, where the words of each text begin and end)."""
        scores, first, total = [np.zeros((0, len(self.languages)), np.float32)], [], 0
        for data, starts in text_chunks(column, CHUNK_BYTES // 4):
            found, before = self.word_scores(data, starts)
            scores.append(found)
            first.append(before + total)
            total += len(found)
        return np.concatenate(scores), np.concatenate([*first, [total]]).astype(np.int64)


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language number for every word of many texts, found side by side."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    n, k = len(lengths), scores.shape[1]
    total = np.zeros((n, k), np.float32)
    number = np.min_scalar_type(-max(k, 1))
    came_from = np.empty(scores.shape, number)
    own, every = np.arange(k, dtype=number), np.arange(n)
    for t in range(longest):
        a = active[t]
        now, rows = total[:a], begin[:a] + t
        best = now.argmax(axis=1)
        switch = now[every[:a], best][:, None] - penalty
        came_from[rows] = np.where(now >= switch, own, best[:, None])
        np.maximum(now, switch, out=now)
        now += scores[rows]
    labels = np.empty(len(scores), number)
    state = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        a = active[t]
        rows = begin[:a] + t
        labels[rows] = state[:a]
        state[:a] = came_from[rows, state[:a]]
    return labels


def train_languages(df: DataFrame, key: str, text: str = "text", language: str = "lang", texts: int = TRAINING_TEXTS) -> LanguageModel:
    """A model of the languages that the rows name, learned from about ``texts`` of them.

    Rows without text or language teach nothing.  One number per language and
    letter group reaches the driver, whatever the size of the texts.
    """
    named = df.select(F.col(f"`{key}`"), F.col(f"`{language}`").alias("language"), F.col(f"`{text}`").alias("words"))
    sample = sample_rows(named.where("language is not null and words is not null"), key, texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            encoded = batch.column(0).dictionary_encode()
            numbers, names = encoded.indices.to_numpy(), encoded.dictionary.to_pylist()
            for i, name in enumerate(names):
                total = seen.setdefault(name, np.zeros(GROUPS + OTHER_SCRIPT + 1, np.int64))
                for data, starts in text_chunks(batch.column(1).filter(pa.array(numbers == i))):
                    inside = LETTERS[data]
                    at, _ = word_starts(data, starts, inside)
                    total[:GROUPS] += np.bincount(letter_groups(data, inside), minlength=GROUPS)
                    total[GROUPS:] += np.bincount(word_scripts(data, at), minlength=OTHER_SCRIPT + 1)
        for name, total in seen.items():
            held = np.flatnonzero(total)
            columns = [pa.array([name] * len(held), pa.string()), pa.array(held, pa.int32()), pa.array(total[held])]
            yield pa.RecordBatch.from_arrays(columns, names=["language", "part", "n"])

    counted = sample.select("language", "words").mapInArrow(count, "language string, part int, n long")
    rows = counted.groupBy("language", "part").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["language"].unique())
    counts = np.zeros((GROUPS + OTHER_SCRIPT + 1, len(languages)))
    counts[rows["part"], np.searchsorted(languages, rows["language"]) if languages else []] = rows["n"]
    groups, scripts = counts[:GROUPS], counts[GROUPS:]
    scores = np.log10((groups + 0.5) / (groups.sum(axis=0) + 0.5 * GROUPS)).astype(np.float32)
    return LanguageModel(languages, scores, scripts > 0.01 * scripts.sum(axis=0))


def has_letter(text: str | None) -> bool:
    return bool(text) and (re.search("[A-Za-z]", text) is not None or any(map(str.isalpha, text)))


def identify_languages(
    df: DataFrame, model: LanguageModel, text: str = "text", keep: Sequence[str] | None = None, penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """``df`` with the language of each whole text.

    language: that of most words, ``und`` for null texts, texts without a
    letter, and if the model knows no language; language_score: its share of
    the words; language_spans: runs of words (numbered from 0, end exclusive)
    in one language, in order.  Ties go to the first language by name.  An
    existing column with one of these names is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = shared.value
        names = pa.array(model.languages, pa.string())

        def compute(column: pa.Array) -> list[pa.Array]:
            language, score, spans = [], [], []
            readable = np.array([has_letter(t) for t in column.to_pylist()], bool)
            seen = 0
            for part in column_slices(column, SEARCH_BYTES):
                n = len(part)
                if not model.languages:
                    language += [UNKNOWN] * n
                    score += [0.0] * n
                    spans.append(pa.array([[]] * n, SPANS))
                    continue
                scores, first = model.text_scores(part)
                labels = best_labels(scores, first, penalty)
                of = np.repeat(np.arange(n), np.diff(first))
                votes = np.bincount(of * len(model.languages) + labels, minlength=n * len(model.languages)).reshape(n, -1)
                best, known = votes.argmax(axis=1), readable[seen : seen + n] & (np.diff(first) > 0)
                seen += n
                language += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                score += (np.where(known, votes.max(axis=1), 0) / np.maximum(1, np.diff(first))).tolist()
                changes = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(of, prepend=-1) != 0))
                ends = np.append(changes[1:], len(labels))[: len(changes)]
                base = first[of[changes]]
                runs = pa.StructArray.from_arrays(
                    [pa.array(changes - base), pa.array(ends - base), names.take(pa.array(labels[changes]))],
                    fields=list(SPANS.value_type),
                )
                spans.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(changes, first), pa.int32()), runs, SPANS))
            return [pa.array(language, pa.string()), pa.array(score, pa.float64()), pa.concat_arrays(spans)]

        return compute

    return add_columns(df, prepare, FIELDS, [text], keep)
