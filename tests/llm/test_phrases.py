"""Collocations against a plain count of all phrases, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from adkpi.llm import phrases

ROWS = "doc_id long, text string, lang string, score string, rank string"


def plain_collocations(rows, least, top, covered=80):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + m]) for m in (1, 2, 3, 4) for i in range(len(words) - m + 1))
    out = set()
    for lang, count in counts.items():
        found = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        inside = Counter()
        for p, n in found.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    inside[p[i : i + m]] = max(inside[p[i : i + m]], n)
        scored = []
        for p, a in found.items():
            if 100 * inside[p] < covered * a or not inside[p]:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = ["Ab", "ab", "été", "É", "the", "of", "\x0b", "x-1", "語", "w" * 300] + [f"v{i}" for i in range(30)]
    out = [(None, "en"), ("", "en"), (" .,! ", None), ("one", None), ("the of the of the of " * 400, "en"), ("rare pair", "xx")]
    for i in range(300):
        drawn = [rng.choice(vocabulary[: 10 + i % 31]) for _ in range(rng.randint(1, 60))]
        text = "".join(w + rng.choice([" ", " ", " ", " ", "\t ", ", ", ".", "\n", "!?"]) for w in drawn)
        out.append((text + " New  York\tCity hall" * (i % 3), rng.choice(["en", "de", "EN", None])))
    return out + out[-20:]


@pytest.mark.parametrize("least, top", [(3, 10_000), (30, 7)])
def test_equals_a_plain_count(spark, rows, least, top):
    df = spark.createDataFrame([(i, *r, "old", "old") for i, r in enumerate(rows)], ROWS).repartition(5)
    got = [tuple(r) for r in phrases.mine_collocations(df, least=least, top=top).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_collocations(rows, least, top)


def test_no_rows_and_no_words(spark):
    for rows in ([], [(1, None, None, "", "")], [(1, " \t", "en", "", "")]):
        assert phrases.mine_collocations(spark.createDataFrame(rows, ROWS)).count() == 0


def test_small_summaries_lose_no_frequent_key():
    rng = np.random.default_rng(2)
    stream = np.concatenate([np.repeat(np.arange(50, dtype=np.uint32), 30), rng.integers(50, 1 << 31, 60_000).astype(np.uint32)])
    rng.shuffle(stream)
    summary = phrases.Summary(capacity=len(stream) // 30 + 1, least=30)
    for part in np.array_split(stream, 70):
        summary.add(*np.unique(part, return_counts=True))
    kept = summary.survivors()
    assert set(range(50)) <= set(kept.tolist()) and len(kept) <= summary.capacity + 1 and summary.error > 0


def test_scores_are_exact_beyond_64_bits(spark):
    n = 9_000_000_000_000_000
    row = spark.createDataFrame([(n, n + 1, n)], "a long, l long, r long")
    assert row.select(phrases._score(row.a, row.l, row.r)).first()[0] == 2_000_000 * n // (2 * n + 1)
