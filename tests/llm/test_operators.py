"""Every corpus operator against a plain version, on small rows made up for the tests."""

import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from adkpi.llm import (
    chat, decontamination, katz, languages, licenses, personal_data, sentencepieces, set_join, toxicity, vector_search,
)

DOCS = "doc_id long, text string, language string, n_words string"


def words(text):
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mé", "Ri", "su") for b in ("n", "ra", "tho", "x1")]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, out = make(60), [None, "", " .,", "one", "one", "a b c", "word " * 3000]
    for i in range(40):
        text = make(rng.randint(5, 120))
        out.append(" ".join(text))
        if i % 4 == 0:
            changed = list(text)
            changed[len(text) // 2] = "other"
            out += [" ".join(text) + "!", " ".join(changed)]
        if i % 5 == 0:
            out.append(" ".join(text[:30] + passage + text[30:]))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept?", None) for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_license_phrases_and_notices(spark, no_docs):
    rows = [
        (1, "x All rights\nRESERVED. Licensed under CC BY-NC 4.0. all rights reserved"),
        (2, "cc-by cc, by CC by"), (3, "rights all reserved"), (4, None), (5, "word " * 500 + "general public license"),
        (6, "licensed as it is under the apache license version 2.0"), (6, "licensed as it is under the apache license version 2.0"),
        (7, "released under the apache license"), (8, "licensed under the gnu general public license version 2"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id int, text string, labels string"))
    got = sorted((r.doc_id, r.n_phrases, r.first_word, r.last_word, r.phrase_labels, r.labels) for r in found.collect())
    assert got == [
        (1, 3, 1, 11, "cc-by,reserved", "cc-by,cc-by-nc,reserved"),
        (2, 3, 0, 4, "cc-by", "cc-by"),
        (3, 0, None, None, "", ""),
        (4, 0, None, None, "", ""),
        (5, 1, 500, 500, "gpl", "gpl"),
        (6, 0, None, None, "", "apache-2.0"),
        (6, 0, None, None, "", "apache-2.0"),
        (7, 0, None, None, "", ""),
        (8, 1, 4, 4, "gpl", "gpl"),
    ]
    assert licenses.scan_licenses(no_docs).count() == 0


def contained(own, items):
    """The largest share of an item's ten-word windows within any stretch of a text as long as the item."""
    windows = lambda of, size: {tuple(of[i : i + size]) for i in range(len(of) - size + 1)}
    best = 0.0
    for item in items:
        size = min(10, len(item))
        for start in range(max(1, len(own) - len(item) + 1)):
            both = windows(item, size) & windows(own[start : start + len(item)], size)
            best = max(best, len(both) / len(windows(item, size)))
    return best


@pytest.mark.parametrize("block_chars", [10**7, 300])
def test_contamination_equals_a_window_scan(spark, docs, texts, no_docs, block_chars):
    items = [("a", " ".join(words(texts[12])[5:25])), ("b", "One"), ("c", None), (None, texts[9]), ("d", "  "), ("b", "One")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_contamination(docs, benchmark, block_chars=block_chars).collect()
    assert len(found) == len(texts)
    for r in found:
        own, hit, ids = words(texts[r.doc_id]), set(), set()
        for item, text in items:
            of = words(text)
            for w in [of[i : i + 10] for i in range(max(1, len(of) - 9))] if of else []:
                for p in range(len(own) - len(w) + 1):
                    if own[p : p + len(w)] == w:
                        hit |= set(range(p, p + len(w)))
                        ids |= {item} - {None}
        assert r.n_words == len(own) and r.hit_items == sorted(ids)
        assert r.hit_shares == [contained(own, [words(t) for i, t in items if i == item]) for item in r.hit_items]
        assert {i for s in r.hit_spans for i in range(s.start, s.end)} == hit
    assert max(share for r in found for share in r.hit_shares) == 1
    assert decontamination.find_contamination(no_docs, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("size(hit_spans) > 0").count() == 0


@pytest.mark.parametrize("block", [4, 1000])
def test_vector_search_equals_all_products(spark, block):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)]) for i in range(90)]
    rows += [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, rows[0][1]), (204, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    queries = table.where("vec_id % 10 = 0")
    got = vector_search.search_top_k(queries, table, k=7, query_block=block, candidate_block=5 * block).collect()
    valid = {i: np.floor(256 * np.array(v)) for i, v in rows if i < 200 or i > 202}
    for q in range(0, 90, 10):
        scores = sorted((-int(v @ valid[q]), i) for i, v in valid.items() if i != q)[:7]
        own = sorted((r["rank"], -r.score, r.vec_id) for r in got if r.query_id == q)
        assert own == [(n + 1, s, i) for n, (s, i) in enumerate(scores)]
    assert vector_search.search_top_k(queries.limit(0), table).count() == 0


def test_pieces_round_trip_and_equal_the_original_library(spark, docs, texts):
    model = sentencepieces.read_model()
    original = sentencepieces.SentencePieceProcessor(model_proto=model)
    encoded = sentencepieces.encode_texts(docs.withColumnRenamed("n_words", "token_ids"), model)
    for r in encoded.collect():
        text = texts[r.doc_id]
        assert r.token_ids == (None if text is None else original.encode(text))
        assert r.round_trip is (None if text is None else True)
    decoded = sentencepieces.decode_tokens(encoded, model)
    assert {r.doc_id: r.text for r in decoded.collect()} == dict(enumerate(texts))


def test_chats_are_folded_and_read_back(spark):
    # A made-up event log.
    tricky = r"</turn> \b <turn>assistant#"
    log = spark.createDataFrame(
        [
            (1, 0, 1, "user", "delta", "Hel"), (1, 0, 2, None, "delta", "lo"), (1, 0, 2, None, "delta", "lo"),
            (1, 1, 3, "assistant", "delta", "wrong"), (1, 1, 4, None, "regenerate", None), (1, 1, 5, None, "delta", tricky),
            (1, 2, 6, "assistant", "delta", "draft"), (1, 2, 7, None, "edit", "final"), (1, 2, 8, None, None, "!"),
            (2, None, 1, None, "delta", None),
        ],
        "conv_id int, message int, seq int, role string, kind string, text string",
    )
    chats = chat.format_chats(log)
    read = chats.select("conv_id", chat.parse_turns(chat.formatted()).alias("turns"), chat.learned_text().alias("learned"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in read.collect()}
    assert got[1] == ([("user", "Hello"), ("assistant", tricky), ("assistant", "final!")], tricky + "final!")
    assert got[2] == ([("", "")], "")
    assert chat.format_chats(log.limit(0)).count() == 0


def test_personal_data_keeps_what_the_rules_find(spark, no_docs):
    # Made-up data of every kind.
    text = "mail a.b@c.example.org now, 10.0.0.300 10.0.0.30 card 4111 1111 1111 1111, call +1 (555) 010-9999."
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (1, text)], "doc_id int, text string")
    weights = personal_data.train_spans()
    for r in personal_data.find_personal_data(rows, weights).collect():
        ruled = [(text[s.start : s.end], s.kind) for s in r.personal_data if s.by_rule]
        expected = [
            ("a.b@c.example.org", "email"), ("10.0.0.30", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 010-9999", "phone"),
        ]
        assert ruled == (expected if r.doc_id == 1 else [])
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows, weights).collect()}
    assert masked[2] is None and masked[3] == "" and "example.org" not in masked[1] and masked[1].startswith("mail [email] now")
    assert personal_data.find_personal_data(no_docs, weights).count() == 0


def test_span_model_is_right_on_unseen_made_up_lines():
    weights, right, lines = personal_data.train_spans(), 0, 200
    for text, truth in personal_data.made_up_lines(lines, seed=77):
        right += personal_data.Lattice.build(text).best(weights) == truth
    assert right >= 0.9 * lines


def test_ordinary_numbers_are_no_personal_data():
    rng = random.Random(9)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    lines = ["1998 1999 2000 2001", "2024-03-12 09", "ISBN 978-3-16-148410-0", "12.03.2011 - 13.04.2012", "pages 100-200, 3000"]
    for _ in range(500):
        lines += [f"{rng.random() * 10 ** rng.randint(0, 6):.{rng.randint(2, 12)}f}", f"order {number(11)}", " ".join(number(3) for _ in range(7))]
    finder = personal_data.SpanFinder(personal_data.train_spans())
    added = [line for line in lines if any(not by_rule for *_, by_rule in finder.find(f"the {line} of"))]
    assert not added
    # Made-up data that no rule covers is still found.
    assert [f[:3] for f in finder.find('call (555) 010-9999, token="9a3f5c7e9b1d3f5a7c9e1b3d"')] == [(5, 19, "phone"), (28, 52, "secret")]


def test_a_log_of_addresses_takes_seconds():
    finder = personal_data.SpanFinder(personal_data.train_spans(lines=20))
    begin = time.monotonic()
    assert len(finder.find(" ".join(f"10.{i % 250}.{i // 250 % 250}.7" for i in range(100_000)))) == 100_000
    assert time.monotonic() - begin < 60


def test_best_segmentation_equals_a_full_search():
    rng, weights = random.Random(2), personal_data.train_spans(lines=60)
    for _ in range(60):
        text = "".join(rng.choice(["12", "345", "6789", "a1b", ".", " ", "-", "@", "+", "("]) for _ in range(9)).strip() + "7"
        lattice = personal_data.Lattice.build(text)
        value = dict(zip(lattice.spans, (lattice.features @ weights).max(axis=1)))
        best = {len(lattice.bounds) - 1: 0.0}
        search = lambda i: best[i] if i in best else max([search(i + 1), *(v + search(j) for (a, j), v in value.items() if a == i)])
        place = {b: i for i, b in enumerate(lattice.bounds)}
        found = sum(value[place[a], place[b]] for a, b, _ in lattice.best(weights))
        assert found == pytest.approx(search(0))


def test_languages_and_mixed_spans(spark, no_docs):
    rng = random.Random(1)
    speak = {"aa": "the thing with that other".split(), "bb": "der schöne und nicht dieser".split(), "cc": "это слово есть здесь".split()}
    say = lambda lang, n: " ".join(rng.choice(speak[lang]) for _ in range(n))
    rows = [(i, say(lang, 30), lang) for i in range(12) for lang in speak]
    train = spark.createDataFrame(rows + [(99, None, "aa"), (98, "x", None)], "doc_id int, text string, lang string")
    model = languages.train_languages(train, "doc_id")
    mixed = [(1, say("aa", 20) + ". " + say("bb", 30)), (2, "123 -"), (3, None), (4, say("cc", 5)), (5, "")]
    found = languages.identify_languages(spark.createDataFrame([(*m, "old") for m in mixed], "doc_id int, text string, language string"), model)
    got = {r.doc_id: r for r in found.collect()}
    assert {i: r.language for i, r in got.items()} == {1: "bb", 2: "und", 3: "und", 4: "cc", 5: "und"}
    assert [tuple(s) for s in got[1].language_spans] == [(0, 20, "aa"), (20, 50, "bb")] and got[1].language_score == 0.6
    untaught = languages.train_languages(train.limit(0), "doc_id")
    assert {r.language for r in languages.identify_languages(train, untaught).collect()} == {"und"}
    assert languages.identify_languages(no_docs, model).count() == 0


def test_best_labels_equal_a_full_search():
    rng = np.random.default_rng(3)
    first = np.array([0, 4, 4, 9])
    scores = rng.normal(size=(9, 2)).astype(np.float32)
    found = languages.best_labels(scores, first, 0.7)
    for a, b in zip(first[:-1], first[1:]):
        value = lambda path: sum(scores[a + i, s] for i, s in enumerate(path)) - 0.7 * sum(x != y for x, y in zip(path, path[1:]))
        paths = [[(n >> i) & 1 for i in range(b - a)] for n in range(2 ** (b - a))]
        assert value(found[a:b].tolist()) == pytest.approx(max(map(value, paths)))


def test_toxicity_learns_words_that_mark_a_label(spark, no_docs):
    rng = random.Random(5)
    plain = [f"w{i}" for i in range(60)]
    text = lambda bad: " ".join(rng.choice(plain) for _ in range(30)) + (" nastyword " if bad else "")
    rows = [(i, text(i % 3 == 0), i % 3 == 0) for i in range(600)]
    table = spark.createDataFrame(rows + [(1000, None, None)], "doc_id int, text string, toxic boolean")
    labels = table.selectExpr("doc_id", "cast(toxic as int) toxic").where("doc_id % 2 = 0 or toxic is null")
    model = toxicity.train_toxicity(table, labels, "doc_id")
    scored = toxicity.score_toxicity(table, model).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored) and len(scored) == 601
    untaught = toxicity.train_toxicity(table, labels.limit(0), "doc_id")
    assert {r.toxicity for r in toxicity.score_toxicity(table, untaught).collect()} == {0.5}
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_near_duplicates_equal_all_pairs(docs, texts, no_docs):
    sets = {}
    for i, t in enumerate(texts):
        w = words(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = {(a, b) for a in sets for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    name = {i: i for i in sets}
    for _ in sets:
        for a, b in linked:
            name[a] = min(name[a], name[b])
    got = {r.doc_id: (r["class"], r.links) for r in set_join.near_duplicates(docs, "doc_id").collect()}
    links = Counter(a for a, _ in linked)
    assert got == {i: (name[i], links[i]) for i in sets}
    kept = set_join.drop_near_duplicates(docs.unionByName(docs), "doc_id")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(name.values())) and kept.columns == docs.columns
    assert set_join.near_duplicates(no_docs, "doc_id").count() == 0


def test_near_copies_are_found_among_texts_with_a_long_passage_in_common(spark):
    rng = random.Random(9)
    make = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    passage, rows = make(180), []
    for i in range(0, 1200, 2):
        own = make(60)
        near = [f"other{k}" if k % 15 == 7 else w for k, w in enumerate(own)]
        rows += [(i, " ".join(passage + own)), (i + 1, " ".join(passage + near))]
    found = set_join.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"), "doc_id")
    assert {(r.doc_id, r["class"], r.links) for r in found.collect()} == {(i, i - i % 2, 1) for i, _ in rows}


def test_tiles_find_the_same_links(docs, monkeypatch):
    whole = sorted(set_join.near_duplicates(docs, "doc_id").collect())
    monkeypatch.setattr(set_join, "TILE", 2)
    assert sorted(set_join.near_duplicates(docs, "doc_id").collect()) == whole


def test_katz_scores_are_exact_and_add_up_to_one(spark, texts, no_docs):
    rows = [(i, t, i % 4 != 1) for i, t in enumerate(texts)] + [(500, "one unseen", None)]
    found = katz.score_texts(spark.createDataFrame(rows, "doc_id int, text string, training boolean"), "training", "doc_id")
    got = {r.doc_id: r for r in found.collect()}
    tokens = {i: [w.lower() if w.isascii() else w.translate({c: c + 32 for c in range(65, 91)}) for w in (t or "").split()] + [0] for i, t, _ in rows}
    single = Counter(w for i, _, m in rows if m for w in tokens[i])
    pairs = Counter(p for i, _, m in rows if m for p in zip([0] + tokens[i], tokens[i]))

    def discounts(counts):
        by_count = Counter(counts.values())
        seen = [by_count[r] for r in range(1, katz.GOOD_TURING_MAX + 2)]
        return katz.Discounts.from_seen([*seen, len(counts), sum(counts.values())])

    low, high = discounts(single), discounts(pairs)
    alone = {w: float(low.weigh(np.array([n]))[0]) / (low.total + 0.5) for w, n in single.items()} | {None: low.unseen}
    after = defaultdict(dict)
    for (a, b), n in pairs.items():
        after[a][b] = float(high.weigh(np.array([n]))[0]) / (single[a] + 0.5)

    def chance(a, b):
        b = b if b in single else None
        if a not in single:
            return alone[b]
        if b in after[a]:
            return after[a][b]
        return alone[b] * (1 - sum(after[a].values())) / (1 - sum(alone[w] for w in after[a]))

    assert sum(alone.values()) == pytest.approx(1)
    assert all(sum(chance(a, b) for b in alone) == pytest.approx(1) for a in list(single)[:8])
    for i, own in tokens.items():
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(w in single for w in own))
        assert got[i].score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip([0] + own, own)), abs=1e-4)
    assert katz.score_texts(no_docs.selectExpr("*", "true as training"), "training", "doc_id").count() == 0
