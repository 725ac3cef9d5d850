"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow batches.

A word is a run of word bytes; A-Z count as a-z.  Two rules are used:
``WORDS`` takes ASCII letters, digits and everything outside ASCII,
``TOKENS`` takes everything but white space.  Equal words have equal hashes;
different words share one only by a 64-bit accident.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

_byte = np.arange(256)
WORDS = ((_byte >= 0x30) & (_byte <= 0x39)) | ((_byte | 0x20) >= 0x61) & ((_byte | 0x20) <= 0x7A) | (_byte >= 0x80)
TOKENS = (_byte != 0x20) & ~((_byte >= 0x09) & (_byte <= 0x0D))
_lower = np.where((_byte >= 0x41) & (_byte <= 0x5A), _byte + 32, _byte)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_lower]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def join_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive values."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _BASE + hashes[i : i + n]
    return mix(out)


@dataclass
class TextWords:
    """Hashes of the words of a batch; those of text i are hashes[first[i]:first[i + 1]]."""

    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def column_slices(column: pa.Array, size: int = 8 * CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive texts of an Arrow string column in runs of about ``size`` bytes, at least one text each."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield column.slice(i, j - i)
        i = j


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive texts of an Arrow string column as (UTF-8 bytes, start of each text), about ``size`` bytes at a time."""
    for part in column_slices(column, size):
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        body = part.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
        yield data[offsets[0] : offsets[-1]], offsets[:-1] - offsets[0]


def word_starts(data: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, given which bytes are word bytes, and the number of words before each text."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    real = starts[starts < len(data)]
    begins[real] = inside[real]
    at = np.flatnonzero(begins)
    return at, np.searchsorted(at, starts)


def hash_chunk(data: np.ndarray, starts: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of consecutive texts and the number of words before each."""
    inside = word_byte[data]
    at, before = word_starts(data, starts, inside)
    if not len(at):
        return np.zeros(0, np.uint64), before
    codes = _CODES[data[inside]]
    first = (np.cumsum(inside)[at] - 1).astype(np.int64)
    lengths = np.diff(first, append=len(codes))
    place = np.arange(len(codes)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    return mix(np.add.reduceat(codes * powers[place], first)), before


def hash_words(column: pa.Array, word_byte: np.ndarray = WORDS) -> TextWords:
    """The words of every text of an Arrow string column; null has none."""
    hashes, first, total = [np.zeros(0, np.uint64)], [], 0
    for data, starts in text_chunks(column):
        found, before = hash_chunk(data, starts, word_byte)
        hashes.append(found)
        first.append(before + total)
        total += len(found)
    return TextWords(np.concatenate(hashes), np.concatenate([*first, [total]]).astype(np.int64))


def hashes_of(texts: Iterable[str | None], word_byte: np.ndarray = WORDS) -> list[np.ndarray]:
    """Word hashes of each of a few texts."""
    found = hash_words(pa.array(list(texts), pa.string()), word_byte)
    return [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:])]


class Vocabulary:
    """A small set of word hashes; ``ids`` numbers the words of a text that belong to it."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        bits = max(16, int(len(self.hashes) * 16).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.present = np.zeros(1 << bits, bool)
        self.present[self.hashes & self.mask] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word within the vocabulary, -1 for others."""
        out = np.full(len(hashes), -1, np.int32)
        at = np.flatnonzero(self.present[hashes & self.mask])
        if len(at):
            near = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            same = self.hashes[near] == hashes[at]
            out[at[same]] = near[same]
        return out


def corpus_counts(df: DataFrame, text: str, vocabulary: Vocabulary) -> np.ndarray:
    """How often each word of the vocabulary occurs in all texts; one number per word reaches the driver."""
    session = df.sparkSession
    shared = session.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            ids = shared.value.ids(hash_words(batch.column(0)).hashes)
            total += np.bincount(ids[ids >= 0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["word", "n"])

    out = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        counted = df.select(F.col(f"`{text}`")).mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n"))
        for word, n in counted.collect():
            out[word] = n
    return out
