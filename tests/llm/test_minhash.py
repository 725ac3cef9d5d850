"""Min-hash components against all pairs of sets, on texts made up for the tests."""

import random
import re

import numpy as np
import pytest

from adkpi.llm import minhash

ROWS = "doc_id long, text string, component string, node string"


def plain_components(texts):
    """{number: (set size, smallest connected number)} by comparing all pairs."""
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[j : j + 2]) for j in range(max(1, len(words) - 1))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}


@pytest.fixture(scope="module")
def texts():
    """Copies, chains in which only neighbours are alike, texts with a passage in common, and odd rows."""
    rng = random.Random(3)
    make = lambda n: [f"w{rng.randint(0, 4000)}" for _ in range(n)]
    out = [None, "", " \n ", "one", "ONE", "one two", "one two", "word " * 5000, "word, " * 5000, "été É", "été É"]
    passage = make(80)
    for _ in range(25):
        text = make(rng.randint(3, 200))
        out.append(" ".join(text))
        for _ in range(rng.randint(0, 5)):
            text = list(text)
            text[rng.randrange(len(text))] = f"new{len(out)}"
            out.append(" ".join(text))
        out.append(" ".join(make(40) + passage + make(rng.randint(1, 40))))
    return list(enumerate(out))


@pytest.mark.parametrize("tile", [1 << 21, 300])
def test_components_equal_those_of_all_pairs(spark, texts, monkeypatch, tile):
    monkeypatch.setattr(minhash, "TILE", tile)
    df = spark.createDataFrame([(i, t, "old", "old") for i, t in texts], ROWS).repartition(4)
    got = minhash.duplicate_components(df, "doc_id").collect()
    assert len(got) == len(texts) and {r.doc_id: (r.n_shingles, r.component) for r in got} == plain_components(texts)


def test_odd_keys_and_no_rows(spark):
    assert minhash.duplicate_components(spark.createDataFrame([], ROWS), "doc_id").count() == 0
    rows = [(None, "a b c"), (None, "a b c"), (5, "a b c"), (5, "d e"), (None, None), (7, "d e"), (None, "f g"), (None, "f g")]
    df = spark.createDataFrame([(i, t, "", "") for i, t in rows], ROWS)
    got = sorted(map(str, ((r.doc_id, r.component) for r in minhash.duplicate_components(df, "doc_id").collect())))
    assert got == sorted(map(str, [(None, 5), (None, 5), (5, 5), (5, 5), (None, None), (7, 5), (None, None), (None, None)]))


def test_connected_sets_equal_a_full_search():
    rng = np.random.default_rng(1)
    for _ in range(50):
        sets = [np.unique(rng.integers(0, 12, rng.integers(4, 12))) for _ in range(30)]
        root = np.arange(30)
        for _ in range(30):
            for i, a in enumerate(sets):
                for j, b in enumerate(sets):
                    both = len(np.intersect1d(a, b))
                    if 100 * both >= 80 * (len(a) + len(b) - both):
                        root[i] = root[j] = min(root[i], root[j])
        assert (minhash.connect_sets(sets, 80) == root).all()
