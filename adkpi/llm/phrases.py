"""Collocations: phrases whose words occur together far more often than apart, for each language.

Frequent phrases are found in two passes over the texts.  In the first, every
task sums up the phrases it meets, dealt by hash over as many parts as the
corpus needs, and each part merges what it gets into one Misra-Gries summary.
A summary that holds more than its capacity lowers all counts alike and drops
those that reach zero; the sum of these cuts stays below the least frequency,
so no frequent phrase can be lost.  The second pass counts the survivors
exactly.  Only a table of bits of fixed size is sent to all tasks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adkpi.llm.words import hash_chunk, mix, text_chunks, word_starts
from adkpi.session import run_dir

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
COVERED = 0.8
NO_LANGUAGE = "und"

# Occurrences of phrases that a part of the corpus-wide summary takes in, and that a task gathers before it sums them up.
PART_MASS = 1 << 23
TASK_MASS = 1 << 22
# Counted phrases that wait until they are merged.
MERGE_ROWS = 1 << 18
# Capacity of a summary, in multiples of its mass divided by the least frequency.
SLACK = 8
FILTER_BITS = 27
BLOCK_BITS = 15

_byte = np.arange(256)
BREAKS = np.isin(_byte, list(b".,;:!?\n\v\f\r"))
IN_WORD = (_byte != 0x20) & (_byte != 0x09) & ~BREAKS
_FACTOR = np.uint64(0x9FB21C651E98DF25)
_WORDS = [f"word{i}" for i in range(LONGEST)]


def extend(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of phrases that go on with one more word each; a phrase starts from its language."""
    return mix(key * _FACTOR + word)


def phrases_in(data: np.ndarray, starts: np.ndarray, language: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, number of the first word, key) of all phrases of consecutive texts, size by size."""
    at, _ = word_starts(data, starts, IN_WORD[data])
    text = np.searchsorted(starts, at, "right") - 1
    piece = np.cumsum(BREAKS[data])[at] + text
    first, key = np.arange(len(at)), language[text]
    for size in range(1, LONGEST + 1):
        key = extend(key, hashes[first + size - 1])
        yield size, first, key
        on = np.flatnonzero(piece[np.minimum(first + size, len(at) - 1)] == piece[first]) if len(at) else first
        on = on[first[on] + size < len(at)]
        first, key = first[on], key[on]


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, text starts, languages, word hashes) of the texts of a batch (language, text), about a megabyte at a time."""
    language, done = batch.column(0).to_numpy().view(np.uint64), 0
    for data, starts in text_chunks(batch.column(1)):
        yield data, starts, language[done : done + len(starts)], hash_chunk(data, starts, IN_WORD)[0]
        done += len(starts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = [np.zeros(0, np.int64)]
        for data, starts in text_chunks(batch.column(1)):
            at, before = word_starts(data, starts, IN_WORD[data])
            n.append(np.diff(before, append=len(at)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(n))], names=["lang", "n"])


def part_runs(key: np.ndarray, parts: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Which parts some sorted keys belong to, and where the keys of each of these begin and end."""
    part = (key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    first = np.flatnonzero(np.diff(part, prepend=~part[:1]))
    return pa.array(part[first].astype(np.int64)), first, np.append(first[1:], len(part))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, one at a time: their values may be large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)


def _summarise(parts: int):
    """Distinct phrases of a task with their counts, one row for each part that gets any; counts of one are left out."""

    def rows(keys: list[np.ndarray]) -> pa.RecordBatch:
        key, n = np.unique(np.concatenate(keys), return_counts=True)
        part, first, ends = part_runs(key, parts)
        packed, counts = [], []
        for a, b in zip(first, ends):
            repeated, low = n[a:b] > 1, key[a:b].astype(np.uint32)
            packed.append(np.concatenate([low[repeated], low[~repeated]]).tobytes())
            counts.append(n[a:b][repeated].astype(np.uint32).tobytes())
        return pa.RecordBatch.from_arrays([part, pa.array(packed, pa.binary()), pa.array(counts, pa.binary())], names=["part", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, mass = [], 0
        for batch in batches:
            for data, starts, language, hashes in _chunks(batch):
                for _, _, key in phrases_in(data, starts, language, hashes):
                    keys.append(key)
                    mass += len(key)
                if mass >= TASK_MASS:
                    yield rows(keys)
                    keys, mass = [], 0
        if mass:
            yield rows(keys)

    return run


class Summary:
    """A Misra-Gries summary: no key is counted too high, and none too low by more than ``error``, which is below ``least``."""

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least, self.error = capacity, least, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.new, self.waiting = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.new.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.new)])
        counts = np.concatenate([self.counts, *(n for _, n in self.new)])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        self.keys, self.new, self.waiting = keys[first], [], 0
        self.counts = np.add.reduceat(counts[order], first) if len(first) else counts
        if len(first) > self.capacity:
            cut = np.partition(self.counts, len(first) - self.capacity - 1)[len(first) - self.capacity - 1]
            if self.error + cut < self.least:
                self.error += int(cut)
                left = self.counts > cut
                self.keys, self.counts = self.keys[left], self.counts[left] - cut

    def survivors(self) -> np.ndarray:
        """Keys that may have occurred ``least`` times."""
        self.merge()
        return self.keys[self.counts + self.error >= self.least]


def _merge_summaries(capacity: int, least: int):
    """Survivors of each part, as bits of a table over the low bits of the keys; a row holds one block of it."""

    def blocks(summary: Summary) -> pa.RecordBatch:
        bit = np.unique(summary.survivors() & np.uint32((1 << FILTER_BITS) - 1))
        return pa.RecordBatch.from_arrays(
            [pa.array((bit >> 6).astype(np.int64)), pa.array((np.uint64(1) << (bit & 63).astype(np.uint64)).view(np.int64))], names=["place", "bits"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, None
        for own, keys, counts in _rows(batches):
            if own != part:
                if summary:
                    yield blocks(summary)
                part, summary = own, Summary(capacity, least)
            n = np.ones(len(keys) // 4, np.int64)
            repeated = np.frombuffer(counts, np.uint32)
            n[: len(repeated)] = repeated
            summary.add(np.frombuffer(keys, np.uint32), n)
        if summary:
            yield blocks(summary)

    return run


def _survivor_bits(summaries: DataFrame, parts: int, capacity: int, least: int) -> np.ndarray:
    """The table of bits, gathered in blocks: its size is fixed, whatever the corpus."""
    merged = summaries.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_merge_summaries(capacity, least), "place long, bits long")
    places = merged.groupBy("place").agg(F.bit_or("bits").alias("bits"))
    per_block = 1 << (BLOCK_BITS - 6)
    block = (F.col("place") / per_block).cast("long").alias("block")

    def pack(rows: pa.Table) -> pa.Table:
        words = np.zeros(per_block, np.int64)
        words[rows["place"].to_numpy() % per_block] = rows["bits"].to_numpy()
        return pa.table({"block": [rows["place"][0].as_py() // per_block], "bits": [words.tobytes()]})

    table = np.zeros(1 << (FILTER_BITS - 6), np.int64).reshape(-1, per_block)
    for found in places.groupBy(block).applyInArrow(pack, "block long, bits binary").collect():
        table[found["block"]] = np.frombuffer(found["bits"], np.int64)
    return table.ravel()


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    rows = pa.concat_tables(tables).combine_chunks()
    _, first, place = np.unique(rows["key"].to_numpy().view(np.uint64), return_index=True, return_inverse=True)
    n = np.bincount(place, rows["n"].to_numpy()).astype(np.int64)
    return rows.take(pa.array(first)).set_column(rows.schema.get_field_index("n"), "n", pa.array(n))


def _deal(rows: pa.Table, parts: int) -> pa.RecordBatch:
    """One row for each part that gets any of ``rows``, sorted by key, which it holds in Arrow's stream format, compressed."""
    part, first, ends = part_runs(rows["key"].to_numpy().view(np.uint64), parts)
    packed = []
    for a, b in zip(first, ends):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(rows.slice(a, b - a))
        packed.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([part, pa.array(packed, pa.binary())], names=["part", "rows"])


def _add_up(least: int):
    """Exact counts of each part's phrases; those below ``least`` go."""

    def frequent(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        rows = _merge_counts(tables)
        return rows.filter(pa.array(rows["n"].to_numpy() >= least)).to_batches(1 << 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tables, waiting = None, [], 0
        for own, packed in _rows(batches):
            if own != part:
                if tables:
                    yield from frequent(tables)
                part, tables, waiting = own, [], 0
            tables.append(pa.ipc.open_stream(packed).read_all())
            waiting += tables[-1].num_rows
            if waiting > MERGE_ROWS:
                tables, waiting = [_merge_counts(tables)], 0
        if tables:
            yield from frequent(tables)

    return run


def _count_survivors(shared, parts: int):
    """Exact counts of the phrases that the table of bits lets through, with their words; single words come with their text."""

    def of_chunk(table: np.ndarray, data: np.ndarray, starts: np.ndarray, language: np.ndarray, hashes: np.ndarray) -> Iterator[pa.Table]:
        at, _ = word_starts(data, starts, IN_WORD[data])
        outside = np.append(np.flatnonzero(~IN_WORD[data]), len(data))
        bounds = np.append(starts, len(data))
        for size, first, key in phrases_in(data, starts, language, hashes):
            bit = key & np.uint64((1 << FILTER_BITS) - 1)
            kept = np.flatnonzero(table[(bit >> np.uint64(6)).astype(np.int64)].view(np.uint64) >> (bit & np.uint64(63)) & np.uint64(1))
            found, one, n = np.unique(key[kept], return_index=True, return_counts=True)
            word = first[kept][one]
            text = pa.nulls(len(found), pa.string())
            if size == 1:
                begin = at[word]
                end = np.minimum(outside[np.searchsorted(outside, begin)], bounds[np.searchsorted(bounds, begin, "right")])
                text = pa.array([data[a:b].tobytes().lower().decode() for a, b in zip(begin, end)], pa.string())
            spoken = [hashes[word + i] if i < size else np.zeros(len(word), np.uint64) for i in range(LONGEST)]
            said = language[np.searchsorted(starts, at[word], "right") - 1]
            columns = [found, said, np.full(len(found), size), n, *spoken]
            yield pa.table([*(pa.array(c.view(np.int64)) for c in columns), text], names=["key", "language", "size", "n", *_WORDS, "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, found, rows = shared.value, [], 0
        for batch in batches:
            for chunk in _chunks(batch):
                new = list(of_chunk(table, *chunk))
                found += new
                rows += sum(t.num_rows for t in new)
                if rows >= MERGE_ROWS:
                    found, rows = [_merge_counts(found)], 0
                    if found[0].num_rows >= 4 * MERGE_ROWS:
                        yield _deal(found[0], parts)
                        found = []
        if found:
            yield _deal(_merge_counts(found), parts)

    return run


def frequent_phrases(texts: DataFrame, words: int, least: int) -> DataFrame:
    """(key, language, size, n, word0.., text) of all phrases of (language, text) rows that occur ``least`` times or more.

    ``words`` is the number of words of all texts; text is given for single words.
    """
    parts = max(1, -(-LONGEST * words // PART_MASS))
    capacity = SLACK * LONGEST * words // (parts * least) + 1
    summaries = texts.mapInArrow(_summarise(parts), "part long, keys binary, counts binary")
    shared = texts.sparkSession.sparkContext.broadcast(_survivor_bits(summaries, parts, capacity, least))
    longs = ", ".join(f"{c} long" for c in ("key", "language", "size", "n", *_WORDS))
    counted = texts.mapInArrow(_count_survivors(shared, parts), "part long, rows binary").repartition(parts, "part")
    return counted.sortWithinPartitions("part").mapInArrow(_add_up(least), f"{longs}, text string")


def _parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shorter phrase within each phrase: where it starts, its size and its key."""
    for batch in batches:
        language, size = (batch.column(c).to_numpy() for c in ("language", "size"))
        words = [batch.column(c).to_numpy().view(np.uint64) for c in _WORDS]
        for start in range(LONGEST):
            key = language.view(np.uint64)
            for end in range(start + 1, LONGEST + 1):
                key = extend(key, words[end - 1])
                within = np.flatnonzero((size >= end) & (size > end - start))
                rows = batch.select(["key", "language", "size", "n"]).take(pa.array(within))
                added = [np.full(len(within), start), np.full(len(within), end - start), key[within].view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *map(pa.array, added)], names=[*rows.schema.names, "start", "part_size", "part"]
                )


def _score(n: Column, left: Column, right: Column) -> Column:
    """The share of 1,000,000 by which the phrase makes up its two parts, rounded down; exact beyond 64 bits."""
    return F.call_function("div", n.cast("decimal(28,0)") * F.lit(2_000_000).cast("decimal(7,0)"), (left + right).cast("decimal(20,0)"))


def score_phrases(frequent: DataFrame, covered: float = COVERED) -> DataFrame:
    """(language, phrase, a, l, r, score) of the phrases of two or more words that no longer one covers.

    A phrase is as strong as its weakest cut in two.  It is covered if a
    longer frequent phrase around it occurs at least ``covered`` times as often.
    """
    fields = "key long, language long, size long, n long, start long, part_size long, part long"
    parts = frequent.where("size > 1").mapInArrow(_parts_of, fields)
    counted = parts.join(frequent.select(F.col("key").alias("part"), F.col("n").alias("part_n"), "text"), "part")
    place = F.col("start") * 10 + F.col("part_size")
    phrases = counted.groupBy("key", "language", "size", "n").agg(
        F.sort_array(F.collect_list(F.when(F.col("part_size") == 1, F.struct("start", "text")))).alias("words"),
        F.map_from_entries(F.collect_list(F.struct(place, "part_n"))).alias("counts"),
    )
    cuts = []
    for k in range(1, LONGEST):
        left, right = F.col("counts")[F.lit(k)], F.col("counts")[F.lit(10 * k) + F.col("size") - k]
        cut = F.struct(_score(F.col("n"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))
        cuts.append(F.when(F.col("size") > k, cut))
    around = parts.where("part_size > 1").groupBy(F.col("part").alias("key")).agg(F.max("n").alias("around"))
    percent = round(100 * covered)
    left_over = F.col("around").isNull() | (F.col("around") * 100 < F.col("n") * percent)
    return (
        phrases.join(around, "key", "left")
        .where(left_over)
        .select("language", F.array_join("words.text", " ").alias("phrase"), F.col("n").alias("a"), F.array_min(F.array(*cuts)).alias("cut"))
        .select("language", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def mine_collocations(
    df: DataFrame, text: str = "text", lang: str = "lang", least: int = MIN_COUNT, top: int = TOP, covered: float = COVERED
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` collocations of each language.

    Phrases have two to four words and lie between punctuation marks and line
    ends; A-Z count as a-z.  ``a`` is how often the phrase occurs, ``l`` and
    ``r`` how often its two parts do at its weakest cut (of equally weak ones
    the first), ``n`` the number of words of the language, and score is
    2,000,000 * a / (l + r), rounded down.  Ties go to the more frequent
    phrase, then by its text.  Rows without a language form one of their own,
    ``und``; null and empty texts have no phrases; repeated rows count each
    time.  A language without frequent phrases has no rows.
    """
    folder = run_dir(df.sparkSession, "phrases")
    texts = df.select(F.coalesce(F.col(f"`{lang}`"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(f"`{text}`").alias("text"))
    texts.mapInArrow(_count_words, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    languages = df.sparkSession.read.parquet(f"{folder}/words")
    words = languages.agg(F.sum("n")).first()[0] or 0
    frequent_phrases(texts.select(F.xxhash64("lang"), "text"), words, least).write.parquet(f"{folder}/frequent")
    scored = score_phrases(df.sparkSession.read.parquet(f"{folder}/frequent"), covered)
    ranked = scored.join(languages.withColumn("language", F.xxhash64("lang")), "language")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
