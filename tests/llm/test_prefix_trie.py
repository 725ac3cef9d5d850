"""The prefix trie of conversations against a plain one, on chats made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from adkpi.llm import prefix_trie

ROWS = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(chats):
    members, ends = defaultdict(list), defaultdict(list)
    for c, chat in chats.items():
        for d in range(len(chat) + 1):
            members[chat[:d]].append(c)
        ends[chat].append(c)
    totals, out = defaultdict(lambda: [0, 0, 0]), set()
    for node in sorted(members, key=len, reverse=True):
        own = totals[node]
        own[1] = own[1] or 1
        if node:
            own[2] += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
            above = totals[node[:-1]]
            above[0], above[1], above[2] = above[0] + 1, above[1] + own[1], above[2] + own[2]
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), *own, digest))
    return out


def test_nodes_equal_those_of_a_plain_trie(spark):
    rng = random.Random(6)
    said = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("", "a b\tc"), ("assistant", "été " * 30)]
    chats = {c: tuple(rng.choice(said[: 2 + c % 4]) for _ in range(rng.randint(1, 7))) for c in range(-40, 400)}
    chats |= {2**60 + c: (said[0],) * 300 for c in range(3)} | {c: (said[0], said[1]) for c in range(1000, 1300)}
    rows = [
        (c, None if i == 0 and c % 2 else i, role or None, text or None, "old") for c, chat in chats.items() for i, (role, text) in enumerate(chat)
    ]
    rng.shuffle(rows)
    silent = [-50, 7, 2000]
    everyone = spark.createDataFrame([(c,) for c in [*chats, *silent, -50, None]], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no number", "")], ROWS).repartition(3)
    got = [tuple(r) for r in prefix_trie.build_prefix_trie(turns, everyone).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie({c: () for c in silent} | chats)
    assert {tuple(r) for r in prefix_trie.build_prefix_trie(turns).collect()} == plain_trie(chats)


def test_no_conversations_and_only_silent_ones(spark):
    none = spark.createDataFrame([], ROWS)
    assert prefix_trie.build_prefix_trie(none).count() == 0
    silent = spark.createDataFrame([(3,), (12,)], "conv_id long")
    digest = hashlib.sha256(b"3,12").hexdigest()
    assert [tuple(r) for r in prefix_trie.build_prefix_trie(none, silent).collect()] == [(3, 0, None, 2, 0, 1, 0, digest)]


@pytest.mark.parametrize("limit", [1, 50, 10_000])
def test_queue_gives_every_message_once_in_order(limit):
    rng = np.random.default_rng(limit)
    queue, sent = prefix_trie.MessageQueue(limit), rng.integers(0, 1000, (3000, 4))
    for part in np.array_split(sent, 60):
        queue.put(part)
    taken = [queue.take(last) for last in (-1, 10, 10, 500, 999)]
    assert [len(t) for t in taken[:1]] == [0] and all((a[:, 0].max(initial=0) <= b) for a, b in zip(taken, (0, 10, 10, 500, 999)))
    assert sorted(map(tuple, np.concatenate(taken))) == sorted(map(tuple, sent))
