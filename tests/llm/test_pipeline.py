"""The rows that each stage of the corpus pipeline keeps, on small tables made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def say():
    rng = random.Random(4)
    return lambda words, n: " ".join(rng.choice(words.split()) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", None if t is None else len(t)) for i, t, lang in rows], DOCS)


def kept(df, docs):
    assert df.columns == docs.columns
    return sorted(r.doc_id for r in df.collect())


def test_texts_in_no_language_go(spark, say):
    rows = [(i, say("the thing with that other", 20), "aa") for i in range(8)] + [(i, say("das ding mit dem andern", 20), "bb") for i in range(8, 16)]
    odd = [(20, None, "aa"), (21, "123 --", None), (22, "", "bb"), (23, "the other thing", None), (23, "the other thing", None)]
    docs = table(spark, rows + odd)
    assert kept(pipeline.keep_readable(spark, docs, ""), docs) == [*range(16), 23, 23]
    unnamed = table(spark, [(1, "x", None), (2, "1", None), (3, None, None)])
    assert kept(pipeline.keep_readable(spark, unnamed, ""), unnamed) == [1]
    assert kept(pipeline.keep_readable(spark, docs.limit(0), ""), docs) == []


def test_one_of_each_group_of_copies_stays(spark, say):
    words = " ".join(f"w{i}" for i in range(300))
    text = say(words, 200)
    docs = table(spark, [(3, text, "aa"), (1, text + " end", "aa"), (2, say(words, 200), "aa"), (5, None, "aa"), (6, None, "aa"), (2, "twice", "a"), (7, "twice", "a")])
    assert kept(pipeline.keep_one_of_each(spark, docs, ""), docs)[0] == 1 and 3 not in kept(pipeline.keep_one_of_each(spark, docs, ""), docs)
    assert kept(pipeline.keep_one_of_each(spark, docs.limit(0), ""), docs) == []


def test_only_copied_passages_drop_a_text(spark, tmp_path, say):
    item = " ".join(f"q{i}" for i in range(25))
    items = [("a", item), ("b", "yes"), ("c", "of the"), ("d", None), ("e", "one two three four five six seven eight"), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [
        (1, "yes of the yes", "aa"), (2, "so " + " ".join(item.split()[5:17]) + " ends", "aa"), (3, None, "aa"), (4, "", "aa"),
        (5, "zero one two three four five six seven eight nine", "aa"), (6, " ".join(item.split()[:9]), "aa"),
    ])
    assert kept(pipeline.drop_benchmark_copies(spark, docs, str(tmp_path)), docs) == [1, 3, 4, 6]


def test_personal_data_is_masked_and_the_rest_is_left(spark):
    # All data here is made up.
    docs = table(spark, [(1, "mail a.b@c.example.org now", "aa"), (2, "in 1998 1999 2000 2001 at 3.14159265358979", "aa"), (3, None, "aa"), (4, "", "aa")])
    got = {r.doc_id: (r.text, r.n_chars) for r in pipeline.mask_personal_data(spark, docs, "").collect()}
    assert got == {1: ("mail [email] now", 16), 2: (docs.where("doc_id = 2").first().text, 42), 3: (None, None), 4: ("", 0)}


def test_tokens_decode_to_their_texts(spark):
    docs = table(spark, [(1, "Some words, and  spaces\n", "aa"), (1, "Some words, and  spaces\n", "aa"), (2, None, "aa"), (3, "", None)])
    rows = pipeline.encode_pieces(spark, docs, "").collect()
    assert sorted((r.doc_id, bool(r.token_ids), r.token_ids is None) for r in rows) == [
        (1, True, False), (1, True, False), (2, False, True), (3, False, False),
    ]
    assert all(r.round_trip for r in rows if r.token_ids is not None)
