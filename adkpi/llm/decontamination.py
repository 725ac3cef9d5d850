"""Benchmark decontamination: which words of a document repeat a benchmark item.

Each item is cut into windows of consecutive words.  A window occurs in a
document only if its rarest word does, so that word alone is its prefix: the
documents' words are joined with the prefixes, pairs whose window would reach
past the text or over a word that no item has are dropped (positional and
length bounds), and the rest is compared word by word over the window.  For
each item found, its containment is the largest share of its windows that lie
within a stretch of the document no longer than the item.

The items are a query set of any size: they are taken in blocks of about
``block_chars`` characters, each compared with all documents.  Between blocks
only what was found is kept, by the digest of the text, and no text.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adkpi.llm.batches import add_columns
from adkpi.llm.words import Vocabulary, corpus_counts, hash_words, hashes_of

WINDOW_WORDS = 10
BLOCK_CHARS = 8_000_000

SPAN = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", SPAN),
    T.StructField("hit_items", T.ArrayType(T.StringType())),
    T.StructField("hit_shares", T.ArrayType(T.DoubleType())),
]
HITS = ["hit_spans", "hit_items", "hit_shares"]
DIGEST = "_text_digest"


class WindowIndex:
    """Windows of benchmark items, findable by their rarest word."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int, vocabulary: Vocabulary, counts: np.ndarray):
        self.vocabulary = vocabulary
        self.names = [item for item, _ in items]
        self.lengths = [len(words) for _, words in items]
        owners: dict[bytes, set[int]] = defaultdict(set)
        for number, (_, words) in enumerate(items):
            ids = vocabulary.ids(words)
            for i in range(max(1, len(ids) - window + 1) if len(ids) else 0):
                owners[ids[i : i + window].tobytes()].add(number)
        self.windows = Counter(number for own in owners.values() for number in own)
        # Each distinct window's number and the items that have it.
        self.owners = {key: (n, own) for n, (key, own) in enumerate(owners.items())}
        prefixes: dict[tuple[int, int], set[int]] = defaultdict(set)
        for key in owners:
            ids = np.frombuffer(key, np.int32)
            rarest = int(np.argmin(counts[ids]))
            prefixes[len(ids), rarest].add(int(ids[rarest]))
        self.is_prefix = np.zeros(len(vocabulary) + 1, bool)
        self.prefixes = {}
        for shape, words in prefixes.items():
            table = np.zeros(len(vocabulary) + 1, bool)
            table[list(words)] = True
            self.prefixes[shape] = table
            self.is_prefix |= table

    def containment(self, item: int, places: list[tuple[int, int, int]]) -> float:
        """The largest share of an item's windows within a stretch of its own length, from (start, end, window) of all its hits."""
        places.sort()
        inside: Counter = Counter()
        most = oldest = 0
        for start, end, number in places:
            inside[number] += 1
            while end - places[oldest][0] > self.lengths[item]:
                left = places[oldest][2]
                inside[left] -= 1
                if not inside[left]:
                    del inside[left]
                oldest += 1
            most = max(most, len(inside))
        return most / self.windows[item]

    def occurrences(self, ids: np.ndarray, first: np.ndarray) -> list[tuple[int, int, tuple[int, set[int]]]]:
        """(first word, number of words, (window, items)) of every window that occurs within a text of the batch."""
        found = []
        at = np.flatnonzero(self.is_prefix[ids])
        text = np.searchsorted(first, at, "right") - 1
        foreign = np.concatenate([[0], np.cumsum(ids < 0)])
        for (length, offset), table in self.prefixes.items():
            near = table[ids[at]]
            begin, of = at[near] - offset, text[near]
            fits = (begin >= first[of]) & (begin + length <= first[of + 1])
            begin = begin[fits]
            for b in begin[foreign[begin + length] == foreign[begin]].tolist():
                if owned := self.owners.get(ids[b : b + length].tobytes()):
                    found.append((b, length, owned))
        return found


def _scan(df: DataFrame, text: str, index: WindowIndex, keep: Sequence[str] | None, earlier: Sequence[str] = ()) -> DataFrame:
    """``df`` with the hits of one block of items; ``earlier`` names columns with the hits of other blocks, which are added."""
    shared = df.sparkSession.sparkContext.broadcast(index)

    def prepare():
        def compute(column: pa.Array, *before: pa.Array) -> list[pa.Array]:
            index, words = shared.value, hash_words(column)
            n = np.diff(words.first)
            spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
            shares: dict[int, dict[str, float]] = defaultdict(dict)
            for i, found in enumerate(zip(*(b.to_pylist() for b in before))):
                if found[0]:
                    spans[i] = [(s["start"], s["end"]) for s in found[0]]
                    for item, share in zip(*found[1:]):
                        shares[i][item] = max(share, shares[i].get(item, 0.0))
            places: dict[tuple[int, int], list[tuple[int, int, int]]] = defaultdict(list)
            for b, length, (window, items) in index.occurrences(index.vocabulary.ids(words.hashes), words.first):
                i = int(np.searchsorted(words.first, b, "right")) - 1
                start = b - int(words.first[i])
                spans[i].append((start, start + length))
                for item in items:
                    if index.names[item] is not None:
                        places[i, item].append((start, start + length, window))
            for (i, item), own in places.items():
                name = index.names[item]
                shares[i][name] = max(index.containment(item, own), shares[i].get(name, 0.0))
            merged: list[list[dict]] = [[] for _ in n]
            for i, own in spans.items():
                for start, end in sorted(own):
                    if merged[i] and start <= merged[i][-1]["end"]:
                        merged[i][-1]["end"] = max(end, merged[i][-1]["end"])
                    else:
                        merged[i].append({"start": start, "end": end})
            named = [sorted(shares.get(i, {}).items()) for i in range(len(n))]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return [
                pa.array(n, pa.int64()), pa.array(merged, kind),
                pa.array([[name for name, _ in own] for own in named], pa.list_(pa.string())),
                pa.array([[share for _, share in own] for own in named], pa.list_(pa.float64())),
            ]

        return compute

    return add_columns(df, prepare, FIELDS, [text, *earlier], keep)


def find_contamination(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    keep: Sequence[str] | None = None,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``df`` with the words of each whole text that repeat a window of a benchmark item.

    n_words; hit_spans, the repeated words as disjoint [start, end) word
    ranges in order; hit_items, the distinct ids (as strings, sorted) of the
    items that have an occurring window; hit_shares, the containment of each
    of these items (the highest, where an id has several texts).  An item of fewer than ``window``
    words, but not none, is one window.  Null texts and items have no words;
    items with a null id hit words without being listed; repeated items count
    once.  An existing column with one of these names is replaced.
    """
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("item"), F.col(f"`{item_text}`").alias("words"))
    items = items.where("words is not null").distinct()
    chars = items.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = 1 + int(chars // block_chars)

    def index_of(block: int) -> WindowIndex:
        rows = items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        hashed = list(zip((r["item"] for r in rows), hashes_of(r["words"] for r in rows)))
        vocabulary = Vocabulary(np.concatenate([np.zeros(0, np.uint64), *(h for _, h in hashed)]))
        return WindowIndex(hashed, window, vocabulary, corpus_counts(df, text, vocabulary))

    if blocks == 1:
        return _scan(df, text, index_of(0), keep)
    digest, found = F.sha2(F.col(f"`{text}`"), 256), None
    texts = df.select(F.col(f"`{text}`").alias("text"), digest.alias(DIGEST))
    for block in range(blocks - 1):
        hits = _scan(texts, "text", index_of(block), [DIGEST]).where(F.size("hit_spans") > 0).drop("n_words")
        hits = hits.dropDuplicates([DIGEST]).checkpoint()
        found = hits if found is None else found.union(hits)
    joined = found.groupBy(DIGEST).agg(*(F.flatten(F.collect_list(c)).alias(f"_earlier_{c}") for c in HITS))
    met = df.withColumn(DIGEST, digest).join(joined, DIGEST, "left")
    return _scan(met, text, index_of(blocks - 1), df.columns if keep is None else keep, [f"_earlier_{c}" for c in HITS])
