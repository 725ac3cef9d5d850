"""License scan: an exact set-similarity join of text blocks with license templates.

A text is cut into overlapping blocks of words, so that every passage as
long as a template lies whole in one.  A template is the set of its words.
It matches a block that holds at least its threshold of those words.  All
words are ordered by how rarely they occur in the corpus.  A match then needs
a common word among the first few of both sets (prefix filter), enough
template words in the block (length filter) and enough left after the first
common word (positional filter); only such pairs are compared.

A phrase is a template that must be held whole; the places where its words
stand one after another are reported as well.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from adkpi.llm.batches import add_columns
from adkpi.llm.words import Vocabulary, corpus_counts, hash_words, hashes_of


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    threshold: float = 0.8
    phrase: bool = False


#: Wordings of common license notices.
TEMPLATES = (
    Template("cc-by", "cc by", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
    Template("reserved", "all rights reserved", 1.0, True),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", 1.0),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", 1.0),
    Template("cc0", "To the extent possible under law the author has waived all copyright and related rights"),
    Template("gpl-3.0", "Licensed under the GNU General Public License, version 3", 1.0),
    Template("mit", "Released under the MIT License", 1.0),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
)

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_phrases", T.LongType()),
    T.StructField("first_word", T.LongType()),
    T.StructField("last_word", T.LongType()),
    T.StructField("phrase_labels", T.StringType()),
    T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType()),
]


class LicenseIndex:
    """Templates as sets of word ranks (0: rarest in the corpus), findable by their prefix words."""

    def __init__(self, templates: Sequence[Template], vocabulary: Vocabulary, counts: np.ndarray):
        self.vocabulary = vocabulary
        self.rank = np.empty(len(vocabulary) + 1, np.int32)
        self.rank[np.argsort(counts, kind="stable")] = np.arange(len(vocabulary))
        self.rank[-1] = -1
        self.templates, self.sets, self.sequences, self.needed = list(templates), [], [], []
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for t, words in enumerate(hashes_of(x.text for x in templates)):
            sequence = self.rank[vocabulary.ids(words)].tolist()
            ordered = sorted(set(sequence))
            needed = max(1, int(np.ceil(templates[t].threshold * len(ordered) - 1e-9)))
            self.sequences.append(sequence)
            self.sets.append(frozenset(ordered))
            self.needed.append(needed)
            for i, word in enumerate(ordered[: len(ordered) - needed + 1]):
                self.postings.setdefault(word, []).append((t, i))
        self.step = max([1, *(int(np.ceil(len(s) / x.threshold)) for s, x in zip(self.sequences, self.templates))])
        self.starts = np.zeros(len(vocabulary) + 1, bool)
        self.starts[list(self.postings)] = True

    def matches(self, block: list[int]) -> dict[int, float]:
        """Template -> share of its words in a block, for those that reach their threshold."""
        held = frozenset(x for x in block if x >= 0)
        ordered, found, tried = sorted(held), {}, set()
        for j, word in enumerate(ordered):
            for t, i in self.postings.get(word, ()):
                needed, size = self.needed[t], len(self.sets[t])
                if t in tried:
                    continue
                tried.add(t)
                if min(size - i, len(ordered) - j) < needed:
                    continue
                common = len(self.sets[t] & held)
                if common >= needed:
                    found[t] = common / size
        return found

    def scan(self, ranks: np.ndarray) -> tuple[list[tuple[int, int]], dict[int, float]]:
        """Places of phrases as (word, template), and the best share per matching template."""
        places, best = [], {}
        at = np.flatnonzero(self.starts[ranks]) // self.step
        for k in sorted({*at.tolist(), *(at - 1).tolist()} - {-1}):
            begin = k * self.step
            block = ranks[begin : begin + 2 * self.step].tolist()
            for t, share in self.matches(block).items():
                if self.templates[t].phrase:
                    words = self.sequences[t]
                    own = [p for p in range(min(self.step, len(block))) if block[p : p + len(words)] == words]
                    places += [(begin + p, t) for p in own]
                    if not own:
                        continue
                best[t] = max(best.get(t, 0.0), share)
        return places, best


def scan_licenses(
    df: DataFrame, text: str = "text", templates: Sequence[Template] = TEMPLATES, keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with what license templates were found in the whole of each text.

    n_words; n_phrases, the places of all phrases; first_word and last_word,
    the smallest and largest word number (from 0) at which one starts, else
    null; phrase_labels and labels, distinct, sorted and comma-joined; score,
    the largest share of a matching template's words, 0 without a match.
    Null and empty texts have no words and no match.  Repeated rows give
    repeated results.  An existing column with one of these names is replaced.
    """
    vocabulary = Vocabulary(np.concatenate([np.zeros(0, np.uint64), *hashes_of(t.text for t in templates)]))
    index = LicenseIndex(templates, vocabulary, corpus_counts(df, text, vocabulary))

    def prepare():
        def compute(column: pa.Array) -> list[pa.Array]:
            words = hash_words(column)
            ranks = index.rank[index.vocabulary.ids(words.hashes)]
            n = np.diff(words.first)
            rows = [(int(x), 0, None, None, "", "", 0.0) for x in n]
            of = np.searchsorted(words.first, np.flatnonzero(index.starts[ranks]), "right") - 1
            for i in np.unique(of):
                places, best = index.scan(ranks[words.first[i] : words.first[i + 1]])
                if best:
                    at = [p for p, _ in places]
                    phrases = {index.templates[t].label for _, t in places}
                    labels = {index.templates[t].label for t in best}
                    rows[i] = (
                        int(n[i]), len(at), min(at, default=None), max(at, default=None),
                        ",".join(sorted(phrases)), ",".join(sorted(labels)), max(best.values()),
                    )
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            return [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]

        return compute

    return add_columns(df, prepare, FIELDS, [text], keep)
