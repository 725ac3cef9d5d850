"""Language-model scores of whole texts from a Katz backoff model of word pairs.

A pair's chance after its first word comes from its count, discounted by
Good-Turing for small counts; an unseen pair gets the chance of its second
word alone times the first word's backoff weight, which makes all chances
after a word add up to one.  The same holds one level down for words that the
training texts lack.

Counts of a large corpus fit no single machine, so texts and counts meet like
this.  Texts are encoded in blocks, each with a list of its distinct words and
pairs.  Every block sends its lists, cut by hash into parts, to the tasks that
own the parts; these add up the counts of all blocks and answer each block in
the order that it asked.  Lists travel sorted and packed, so frequent words
and pairs cost one entry a block, not one an occurrence.  What has been
counted is stored in the run's shared folder, so later steps never repeat it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from adkpi.llm.words import TOKENS, column_slices, hash_words, hashes_of, mix
from adkpi.session import run_dir

BLOCK_BYTES = 16_000_000
PART_KEYS = 2_000_000
KEY_BITS = np.uint64(48)
GOOD_TURING_MAX = 5
END = hashes_of(["end of text"])[0][0] ^ np.uint64(1)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, all first bytes of its values before all second ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


@dataclass
class Dealt:
    """Hashes dealt out to parts: their order by part and key, the keys, and where each part begins.

    A part holds a few million keys at most, so 48 bits a key keep them apart.
    """

    order: np.ndarray
    keys: np.ndarray
    parts: np.ndarray
    first: np.ndarray

    @classmethod
    def deal(cls, hashes: np.ndarray, parts: int) -> "Dealt":
        part = (hashes % np.uint64(parts)).astype(np.int64)
        keys = (hashes // np.uint64(parts)) & ((np.uint64(1) << KEY_BITS) - np.uint64(1))
        order = np.lexsort((keys, part))
        names, first = np.unique(part[order], return_index=True)
        return cls(order, keys[order], names, np.append(first, len(order)))

    def ranges(self) -> Iterator[tuple[int, slice]]:
        for part, a, b in zip(self.parts.tolist(), self.first[:-1].tolist(), self.first[1:].tolist()):
            yield part, slice(a, b)

    def collect(self, answers: dict[int, np.ndarray], kind: type) -> np.ndarray:
        """The answers of all parts, one for each hash as it was dealt."""
        out = np.zeros(len(self.order), kind)
        for part, at in self.ranges():
            out[self.order[at]] = answers[part]
        return out


@dataclass
class Block:
    """Encoded texts: their distinct tokens, and each text's token numbers with one end token."""

    words: np.ndarray
    tokens: np.ndarray
    first: np.ndarray
    training: np.ndarray

    @classmethod
    def read(cls, row: dict) -> "Block":
        first = np.append(0, np.cumsum(row["lengths"]))
        return cls(unpack_sorted(row["words"]), unpack(row["tokens"], np.int32), first, np.array(row["training"], bool))

    def learned(self) -> np.ndarray:
        """Which tokens are in training texts."""
        return np.repeat(self.training, np.diff(self.first))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first words, second words, pair number of every token); a text begins after an end."""
        before = np.roll(self.tokens, 1)
        before[self.first[:-1]] = np.searchsorted(self.words, END)
        distinct, number = np.unique(before.astype(np.int64) << 32 | self.tokens, return_inverse=True)
        return distinct >> 32, distinct & 0xFFFFFFFF, number

    def pair_hashes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix(self.words[a] * _PAIR + self.words[b])


def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        done = 0
        for part in column_slices(batch.column(1), BLOCK_BYTES):
            found = hash_words(part, TOKENS)
            lengths = np.diff(found.first) + 1
            tokens = np.insert(found.hashes, found.first[1:], END)
            words, tokens = np.unique(tokens, return_inverse=True)
            here = slice(done, done + len(part))
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "block": number,
                        "ids": batch.column(0)[here].to_pylist(),
                        "training": batch.column(2)[here].to_pylist(),
                        "lengths": lengths.tolist(),
                        "words": pack_sorted(words),
                        "tokens": pack(tokens.astype(np.int32)),
                        "n_words": len(words),
                        "n_tokens": len(tokens),
                    }
                ],
                schema=pa.schema(
                    [
                        ("block", pa.int64()), ("ids", pa.list_(batch.column(0).type)), ("training", pa.list_(pa.bool_())),
                        ("lengths", pa.list_(pa.int32())), ("words", pa.binary()), ("tokens", pa.binary()),
                        ("n_words", pa.int64()), ("n_tokens", pa.int64()),
                    ]
                ),
            )
            done, number = done + len(part), number + 1


ASKED = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def ask_counts(parts: int):
    """Sends the training counts of each block's words (parts from 0) and pairs (parts from ``parts``)."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block = Block.read(row)
            learned = block.learned()
            a, b, number = block.pairs()
            for level, hashes, of in ((0, block.words, block.tokens), (1, block.pair_hashes(a, b), number)):
                counts = np.bincount(of[learned], minlength=len(hashes)).astype(np.uint32)
                dealt = Dealt.deal(hashes, parts)
                counts = counts[dealt.order]
                rows = [
                    {
                        "part": level * parts + part, "block": row["block"],
                        "keys": pack_sorted(dealt.keys[at]), "counts": pack(counts[at]),
                    }
                    for part, at in dealt.ranges()
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=ASKED)

    return ask


def answer_counts(asked: pa.Table) -> pa.Table:
    """Adds up one part's counts over all blocks and answers each block.

    ``owned`` marks, for each key, the one block that reports it later.
    ``seen`` has the part's numbers of keys by count (from 1), of all keys and
    of all occurrences; it stands in the first answer only.
    """
    rows = asked.sort_by("block").to_pylist()
    keys = [unpack_sorted(r["keys"]) for r in rows]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    distinct, first, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    counts = np.concatenate([unpack(r["counts"], np.uint32) for r in rows])
    total = np.bincount(number, weights=counts, minlength=len(distinct)).astype(np.int64)
    owned = np.zeros(len(number), np.uint8)
    owned[first[total > 0]] = 1
    small = np.bincount(total[total <= GOOD_TURING_MAX + 1], minlength=GOOD_TURING_MAX + 2)[1:]
    seen = [*small.tolist(), int((total > 0).sum()), int(total.sum())]
    answers = [
        {"part": r["part"], "block": r["block"], "totals": pack(t), "owned": pack(o), "seen": None if i else seen}
        for i, (r, t, o) in enumerate(zip(rows, np.split(total[number], ends), np.split(owned, ends)))
    ]
    return pa.Table.from_pylist(answers, schema=ANSWERED)


ANSWERED = pa.schema(
    [("part", pa.int64()), ("block", pa.int64()), ("totals", pa.binary()), ("owned", pa.binary()), ("seen", pa.list_(pa.int64()))]
)


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts of one level: a count c weighs ``factor[min(c, last)] * c``."""

    factor: np.ndarray
    distinct: int
    total: int
    unseen: float

    @classmethod
    def from_seen(cls, seen: list[int]) -> "Discounts":
        """From the numbers of keys by count, of all keys and of all occurrences.

        Where the small counts are too irregular for Good-Turing, half a count
        is taken off.  Half an occurrence is always kept for what was not seen.
        """
        *n, distinct, total = seen
        k = GOOD_TURING_MAX
        factor = np.ones(k + 2)
        common = (k + 1) * n[k] / n[0] if n[0] else 1.0
        for r in range(1, k + 1):
            d = ((r + 1) * n[r] / (r * n[r - 1]) - common) / (1 - common) if n[r - 1] and common < 1 else 0.0
            factor[r] = d if 0 < d < 1 else 1 - 0.5 / r
        missing = sum(n[r - 1] * r * (1 - factor[r]) for r in range(1, k + 1))
        return cls(factor, distinct, total, (missing + 0.5) / (total + 0.5))

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        return self.factor[np.minimum(counts, len(self.factor) - 1)] * counts


ASKED_WEIGHTS = pa.struct([("part", pa.int64()), ("keys", pa.binary()), ("sums", pa.binary()), ("wanted", pa.binary())])
WEIGHTS = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("weights", pa.binary())])
SCORED = ["n_tokens", "n_known", "base_score", "score"]


def score_seen(parts: int, words: Discounts, pairs: Discounts, id_type: pa.DataType):
    """Scores a block as far as its own words and pairs tell, and reports what backoff weights need.

    Backoff weights are missing only where a text has a pair that no training
    text has; ``waiting`` lists the first words of those pairs by text, and
    ``answered`` the words whose weights will come, in that order.
    """
    schema = pa.schema(
        [
            ("block", pa.int64()), ("ids", pa.list_(id_type)),
            *((name, pa.list_(pa.float64())) for name in SCORED),
            ("waiting", pa.binary()), ("answered", pa.binary()), ("asked", pa.list_(ASKED_WEIGHTS)),
        ]
    )

    def score(rows: pa.Table) -> pa.Table:
        found = rows.to_pylist()
        row = next(r for r in found if r["tokens"] is not None)
        answers = {r["part"]: r for r in found if r["tokens"] is None}
        block = Block.read(row)
        a, b, number = block.pairs()
        by_part = lambda level, name, kind: {
            p - level * parts: unpack(r[name], kind) for p, r in answers.items() if p // parts == level
        }
        count = Dealt.deal(block.words, parts).collect(by_part(0, "totals", np.int64), np.int64)
        dealt = Dealt.deal(block.pair_hashes(a, b), parts)
        together = dealt.collect(by_part(1, "totals", np.int64), np.int64)
        owned = dealt.collect(by_part(1, "owned", np.uint8), np.uint8).astype(bool)

        chance = np.where(count > 0, words.weigh(count) / (words.total + 0.5), words.unseen)
        after = pairs.weigh(together) / (count[a] + 0.5)
        log_pair = np.log10(np.where(together > 0, after, chance[b]))
        base = np.log10((count + 0.5) / (words.total + 0.5 * (words.distinct + 1)))
        of = np.repeat(np.arange(len(block.training)), np.diff(block.first))
        add = lambda values: np.bincount(of, weights=values, minlength=len(block.training))
        waits = np.flatnonzero((together[number] == 0) & (count[a[number]] > 0))

        n = len(block.words)
        given = np.bincount(a[owned], weights=after[owned], minlength=n)
        lower = np.bincount(a[owned], weights=chance[b[owned]], minlength=n)
        wanted = np.zeros(n, np.uint8)
        wanted[a[number[waits]]] = 1
        involved = np.flatnonzero((given > 0) | (wanted > 0))
        asked = Dealt.deal(block.words[involved], parts)
        at = involved[asked.order]
        sums = np.stack([given[at], lower[at]], axis=1).astype(np.float32)
        result = {
            "block": row["block"], "ids": row["ids"],
            "n_tokens": np.diff(block.first).astype(float), "n_known": add(count[block.tokens] > 0),
            "base_score": add(base[block.tokens]), "score": add(log_pair[number]),
            "waiting": pack_sorted(np.sort(of[waits].astype(np.uint64) << np.uint64(32) | a[number[waits]].astype(np.uint64))),
            "answered": pack(at[wanted[at] > 0].astype(np.int32)),
            "asked": [
                {"part": p, "keys": pack_sorted(asked.keys[s]), "sums": pack(sums[s].reshape(-1)), "wanted": pack(wanted[at[s]])}
                for p, s in asked.ranges()
            ],
        }
        return pa.Table.from_pylist([result], schema=schema)

    return score


def answer_weights(asked: pa.Table) -> pa.Table:
    """The log10 backoff weights of one part's first words, for the blocks that wait for them."""
    rows = asked.to_pylist()
    keys = [unpack_sorted(r["keys"]) for r in rows]
    distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.concatenate([unpack(r["sums"], np.float32) for r in rows]).reshape(-1, 2)
    given, lower = (np.bincount(number, weights=sums[:, i], minlength=len(distinct)) for i in (0, 1))
    weight = np.log10(np.maximum(1 - given, 1e-9) / np.maximum(1 - lower, 1e-9))[number].astype(np.float32)
    answers = []
    for r, own in zip(rows, np.split(weight, np.cumsum([len(k) for k in keys])[:-1])):
        wanted = unpack(r["wanted"], np.uint8).astype(bool)
        if wanted.any():
            answers.append({"block": r["block"], "part": r["part"], "weights": pack(own[wanted])})
    return pa.Table.from_pylist(answers, schema=WEIGHTS)


def finish_scores(id_type: pa.DataType, key: str):
    """Adds the backoff weights that a block waited for, and gives one row per text."""
    schema = pa.schema([(key, id_type), *((name, pa.float64()) for name in SCORED)])

    def finish(rows: pa.Table) -> pa.Table:
        found = rows.to_pylist()
        row = next(r for r in found if r["ids"] is not None)
        answers = sorted((r for r in found if r["ids"] is None), key=lambda r: r["part"])
        waiting, words = unpack_sorted(row["waiting"]), unpack(row["answered"], np.int32)
        score = np.array(row["score"])
        if len(words):
            weight = np.zeros(int(words.max()) + 1)
            weight[words] = np.concatenate([unpack(r["weights"], np.float32) for r in answers])
            text = (waiting >> np.uint64(32)).astype(np.int64)
            score += np.bincount(text, weights=weight[waiting & np.uint64(0xFFFFFFFF)], minlength=len(score))
        return pa.Table.from_pydict({key: row["ids"], **{n: row[n] for n in SCORED}, "score": score}, schema=schema)

    return finish


def score_texts(df: DataFrame, training: str, key: str, text: str = "text") -> DataFrame:
    """The log10 probability of each whole text under a model of the texts that ``training`` marks.

    Returns (key, n_tokens, n_known, train_tokens, base_score, score), one row
    per row of ``df``.  A text's tokens are its words, cut at white space with
    A-Z as a-z, and one end.  n_known counts those that some training text
    has, train_tokens all tokens of the training texts.  base_score adds half
    an occurrence to every single word's count; score is the Katz model's.
    Null texts are empty, a null mark means no training.  Without training
    texts every token counts as unseen.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "katz")
    id_type = df.schema[key].dataType.simpleString()
    arrow_type = to_arrow_schema(T.StructType([df.schema[key]])).field(0).type
    texts = df.select(F.col(f"`{key}`"), F.col(f"`{text}`"), F.coalesce(F.col(f"`{training}`"), F.lit(False)))
    of_block = (
        f"block long, ids array<{id_type}>, training array<boolean>, lengths array<int>, words binary, tokens binary, "
        "n_words long, n_tokens long"
    )
    texts.mapInArrow(encode_blocks, of_block).write.parquet(f"{folder}/blocks", compression="none")
    blocks = spark.read.schema(of_block).parquet(f"{folder}/blocks")
    parts = 1 + (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // PART_KEYS

    asked = blocks.mapInArrow(ask_counts(parts), "part long, block long, keys binary, counts binary")
    counted = "part long, block long, totals binary, owned binary, seen array<long>"
    answers = asked.groupBy("part").applyInArrow(answer_counts, counted).withColumn("pairs", F.col("part") >= parts)
    answers.write.partitionBy("pairs").parquet(f"{folder}/counts", compression="none")
    counts = spark.read.schema(counted + ", pairs boolean").parquet(f"{folder}/counts")
    seen = {False: [0] * (GOOD_TURING_MAX + 3), True: [0] * (GOOD_TURING_MAX + 3)}
    for r in counts.select("pairs", F.posexplode("seen")).groupBy("pairs", "pos").agg(F.sum("col").alias("n")).collect():
        seen[r["pairs"]][r["pos"]] = r["n"]
    words, pairs = Discounts.from_seen(seen[False]), Discounts.from_seen(seen[True])

    scored = (
        f"block long, ids array<{id_type}>, {', '.join(f'{n} array<double>' for n in SCORED)}, waiting binary, "
        "answered binary, asked array<struct<part: long, keys: binary, sums: binary, wanted: binary>>"
    )
    met = blocks.drop("n_words", "n_tokens").unionByName(counts.drop("seen", "pairs"), allowMissingColumns=True)
    met.groupBy("block").applyInArrow(score_seen(parts, words, pairs, arrow_type), scored).write.parquet(
        f"{folder}/scores", compression="none"
    )
    scores = spark.read.schema(scored).parquet(f"{folder}/scores")
    weights = scores.select("block", F.inline("asked")).groupBy("part").applyInArrow(
        answer_weights, "block long, part long, weights binary"
    )
    result = T.StructType([df.schema[key]] + [T.StructField(n, T.DoubleType()) for n in SCORED])
    finished = scores.drop("asked").unionByName(weights, allowMissingColumns=True).groupBy("block")
    return finished.applyInArrow(finish_scores(arrow_type, key), result).select(
        F.col(f"`{key}`"),
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
