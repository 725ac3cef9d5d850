"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with equal sets are one node.  A chosen-path join finds candidates: the
nodes are split again and again on sampled tokens that they share (positions
of their min-hash sketches), and only nodes that share a whole path meet.
Each bucket is compared pair by pair on the sketches; large ones, which hold
groups of copies or texts with a passage in common, are cut into tiles for
that.  Runs are repeated until a pair at the threshold is found with the
wanted chance.

Candidates tied together by their sketches form groups.  Within a group every
pair is then checked on the full sets, so links are exact.  Large groups are
cut into tiles, and each pair of tiles is a task of its own; only counts and a
spanning tree leave it, never the pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adkpi.llm.components import connected_components
from adkpi.llm.words import column_slices, hash_words, join_hashes, mix
from adkpi.session import run_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
SKETCH = 64
SKETCH_CUT = 0.6
SECOND_CHILD = 0.25
SMALL_BUCKET = 12
TILE = 2048
FILTER_BITS = 25

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(shingles of some consecutive texts, where each text's begin and end); a short text is one shingle."""
    for part in column_slices(column):
        words = hash_words(part)
        n = np.diff(words.first)
        count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        first = np.concatenate([[0], np.cumsum(count)])
        of = np.repeat(np.arange(len(n)), count)
        at = words.first[of] + np.arange(len(of)) - first[of]
        whole = join_hashes(words.hashes, size)
        shingles = np.zeros(len(of), np.uint64)
        long = n[of] >= size
        shingles[long] = whole[at[long]]
        for i in np.flatnonzero(~long):
            own = words.hashes[words.first[of[i]] : words.first[of[i] + 1]]
            shingles[i] = join_hashes(own, len(own))[0]
        yield shingles, first


def set_hashes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One signed number per text, equal for equal sets; 0 for texts without words."""
    of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((shingles, of))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(of[order]) != 0) | (shingles[order][1:] != shingles[order][:-1])
    values = np.where(fresh, mix(shingles[order] * _FACTORS[0]), np.uint64(0))
    total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """16 bits of each of the min-hashes of every text that has words; others get zeros."""
    held = np.flatnonzero(np.diff(first))
    out = np.zeros((len(first) - 1, SKETCH), np.uint16)
    for i, factor in enumerate(_FACTORS if len(held) else ()):
        least = np.minimum.reduceat(shingles * factor, first[held])
        out[held, i] = (mix(least) >> np.uint64(48)).astype(np.uint16)
    return out


def chosen_paths(sketch: np.ndarray, depth: int, runs: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, path) of every path of ``depth`` tokens that each text follows.

    At each node of a path one sketch position is drawn, at some nodes a
    second one; texts go on together while their tokens there agree.
    """
    of = np.tile(np.arange(len(sketch)), runs)
    path = mix(np.repeat(np.arange(1, runs + 1, dtype=np.uint64), len(sketch)) * _FACTORS[1])
    for _ in range(depth):
        grown = []
        twice = (mix(path * _FACTORS[2]) >> np.uint64(32)) < SECOND_CHILD * 2**32
        for factor, at in ((_FACTORS[3], slice(None)), (_FACTORS[4], twice)):
            drawn = mix(path[at] * factor) % np.uint64(SKETCH)
            token = drawn << np.uint64(16) | sketch[of[at], drawn.astype(np.int64)].astype(np.uint64)
            grown.append((of[at], mix(path[at] * _FACTORS[5] + token)))
        of, path = (np.concatenate(x) for x in zip(*grown))
    return of, path


def runs_needed(depth: int, threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has shared a whole path with the wanted chance."""
    meet = 1.0
    for _ in range(depth):
        lost = 1 - threshold * meet
        meet = 1 - ((1 - SECOND_CHILD) * lost + SECOND_CHILD * lost**2)
    return int(np.ceil(np.log(1 - recall) / np.log(1 - meet)))


def _describe(size: int, depth: int, runs: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for shingles, first in shingle_sets(batch.column(1), size):
                n = len(first) - 1
                sketch = sketches(shingles, first)
                held = np.diff(first) > 0
                of, path = chosen_paths(sketch, depth, runs)
                order = np.argsort(of, kind="stable")
                ends = np.searchsorted(of[order], np.arange(n + 1)).astype(np.int32)
                paths = pa.ListArray.from_arrays(pa.array(ends), pa.array(path[order].view(np.int64)))
                columns = [
                    batch.column(0)[done : done + n],
                    pa.array(set_hashes(shingles, first), mask=~held),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                    paths,
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "node", "sketch", "paths"])
                done += n

    return describe


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, SKETCH) for i in (2, 3))
        close = (a == b).mean(axis=1) >= SKETCH_CUT if batch.num_rows else np.zeros(0, bool)
        yield batch.select(["a", "b"]).filter(pa.array(close))


def connected_roots(left: np.ndarray, right: np.ndarray, linked: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` members the first one it is connected with, given which left ones are linked with which right ones."""
    root = np.arange(size)
    neighbours = np.zeros((size, size), bool)
    neighbours[np.ix_(left, right)] = linked
    neighbours |= neighbours.T
    for start in range(size):
        if root[start] == start:
            reached = np.zeros(size, bool)
            reached[start] = True
            fresh = reached
            while fresh.any():
                fresh = neighbours[fresh].any(axis=0) & ~reached
                reached |= fresh
            root[reached] = start
    return root


def tile_pairs(rows: DataFrame, group: str, size: int) -> DataFrame:
    """``rows`` (with ``node`` and ``size``, that of their group) once for each pair (low, high) of tiles their tile is in."""
    tiles = F.ceil(F.col("size") / size).cast("int")
    placed = rows.withColumn("tile", F.pmod(F.xxhash64("node"), tiles).cast("int"))
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1))).select(
        group, *(c for c in rows.columns if c not in (group, "size")),
        "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
    )


def _tie(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("node")
    tile, low, high, node = (rows[c].to_numpy() for c in ("tile", "low", "high", "node"))
    sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint16).reshape(-1, SKETCH)
    left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
    same = np.zeros((len(left), len(right)), np.uint8)
    for i in range(SKETCH):
        same += sketch[left, i][:, None] == sketch[right, i]
    root = connected_roots(left, right, same >= SKETCH_CUT * SKETCH, len(node))
    return pa.table({"a": node, "b": node[root]}).filter(pa.array(root != np.arange(len(node))))


def candidate_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that meet in a bucket and have similar sketches; they tie groups together."""
    members = nodes.select("node", F.explode(F.array_distinct("paths")).alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("low"), F.max("node").alias("high")
    ).where("size > 1")
    met = members.join(buckets, "bucket")
    fixed = met.where("size <= 3").select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b"))
    small = met.where((F.col("size") > 3) & (F.col("size") <= SMALL_BUCKET)).groupBy("bucket").agg(F.collect_set("node").alias("all"))
    every = small.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b"))
    pairs = fixed.unionByName(every).where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    drawn = nodes.select("node", "sketch")
    both = (
        pairs.distinct()
        .join(drawn.withColumnsRenamed({"node": "a", "sketch": "sketch_a"}), "a")
        .join(drawn.withColumnsRenamed({"node": "b", "sketch": "sketch_b"}), "b")
    )
    alike = both.select("a", "b", "sketch_a", "sketch_b").mapInArrow(_alike, "a long, b long")
    large = met.where(F.col("size") > SMALL_BUCKET).select("bucket", "node", "size").join(drawn, "node")
    tied = tile_pairs(large, "bucket", TILE).groupBy("bucket", "low", "high").applyInArrow(_tie, "a long, b long")
    return alike.unionByName(tied)


def _sets_of(size: int, bits):
    """Shingle sets of the texts whose node may be in a group, told by a table of bits."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = bits.value
        for batch in batches:
            for shingles, first in shingle_sets(batch.column(0), size):
                node = set_hashes(shingles, first)
                low = node.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
                chosen = np.flatnonzero(wanted[low] & (np.diff(first) > 0))
                _, once = np.unique(node[chosen], return_index=True)
                rows = [np.unique(shingles[first[i] : first[i + 1]]).view(np.int64) for i in chosen[once]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[chosen[once]]), pa.array(rows, pa.list_(pa.int64()))], names=["node", "shingles"]
                )

    return sets


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all left sets with all right ones.

    Elements that many sets hold are counted by matrix products, rare ones
    pair by pair.
    """
    sets = left + right
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    distinct, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(left), len(right)), np.float32)
    frequent = np.flatnonzero(held > 24)
    place = np.full(len(distinct), -1)
    place[frequent] = np.arange(len(frequent))
    for begin in range(0, len(frequent), 1024):
        at = np.flatnonzero((place[column] >= begin) & (place[column] < begin + 1024))
        matrix = np.zeros((len(sets), 1024), np.float32)
        matrix[of[at], place[column[at]] - begin] = 1
        common += matrix[: len(left)] @ matrix[len(left) :].T
    rare = np.flatnonzero((held[column] > 1) & (place[column] < 0))
    rare = rare[np.argsort(column[rare], kind="stable")]
    for gap in range(1, 24):
        a, b = rare[:-gap], rare[gap:]
        same = column[a] == column[b]
        a, b = of[a[same]], of[b[same]]
        if not len(a):
            break
        low, high = np.minimum(a, b), np.maximum(a, b)
        across = (low < len(left)) & (high >= len(left))
        np.add.at(common, (low[across], high[across] - len(left)), 1)
    return common


def _count_links(threshold: float):
    def count(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        tile, low, high = (rows[c].to_numpy() for c in ("tile", "low", "high"))
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        sets = [np.array(s, np.int64) for s in rows["shingles"].combine_chunks().to_numpy(zero_copy_only=False)]
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        size = np.array([len(s) for s in sets])
        common = common_counts([sets[i] for i in left], [sets[i] for i in right])
        linked = common >= threshold * (size[left][:, None] + size[right][None, :] - common) - 1e-6
        links = np.zeros(len(node), np.int64)
        if low[0] == high[0]:
            np.fill_diagonal(linked, False)
            links[left] = linked @ copies[right]
        else:
            links[left] = linked @ copies[right]
            links[right] = copies[left] @ linked
        root = connected_roots(left, right, linked, len(node))
        return pa.table({"node": node, "links": links, "root": node[root]})

    return count


def exact_links(df: DataFrame, text: str, nodes: DataFrame, groups: DataFrame, size: int, threshold: float) -> DataFrame:
    """(node, links, root) from every pair of tiles of every group, checked on the full sets.

    links counts the texts of linked nodes; root ties a node to one it is
    connected with.
    """
    spark = df.sparkSession
    word = F.shiftright(F.col("bit"), 5)
    rows = (
        groups.select(F.expr(f"node & {(1 << FILTER_BITS) - 1}").alias("bit"))
        .groupBy(word.alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits"))
        .toPandas()
    )
    packed = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    packed[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    bits = np.unpackbits(packed.view(np.uint8), bitorder="little").astype(bool)
    shared = spark.sparkContext.broadcast(bits)
    sets = df.select(F.col(f"`{text}`")).mapInArrow(_sets_of(size, shared), "node long, shingles array<long>")
    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component")
    rows = sized.join(nodes.select("node", "copies"), "node").join(sets.dropDuplicates(["node"]), "node")
    return tile_pairs(rows, "component", TILE).groupBy("component", "low", "high").applyInArrow(_count_links(threshold), "node long, links long, root long")


def near_duplicates(
    df: DataFrame, key: str, text: str = "text", size: int = SHINGLE_WORDS, threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """(key, class, links) for every row: its class of near duplicates and the number of other rows it is linked with.

    Two texts are linked if their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``threshold``; a text of fewer words is one
    shingle.  A class is what links connect, named after its smallest key.
    Null texts and texts without words are linked with nothing and their class
    is their own key.  Repeated rows are linked with each other.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "near-duplicates")
    kind = df.schema[key].dataType.simpleString()
    depth = max(3, int(np.ceil(np.log10(max(1, df.count())) / 2)))
    runs = runs_needed(depth, threshold, recall)
    described = df.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(
        _describe(size, depth, runs), f"key {kind}, node long, sketch binary, paths array<long>"
    )
    described.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    texts.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("key").alias("first_key"), F.first("sketch").alias("sketch"), F.first("paths").alias("paths")
    ).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    groups = connected_components(candidate_links(nodes))
    exact_links(df, text, nodes, groups, size, threshold).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))

    found = (
        nodes.select("node", "copies", "first_key")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(classes, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    names = found.groupBy("component").agg(F.min("first_key").alias("class"))
    found = found.join(names, "component").select(
        "node", "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return texts.select("key", "node").join(found, "node", "left").select(
        F.col("key").alias(key), F.coalesce("class", "key").alias("class"), F.coalesce("links", F.lit(0)).alias("links")
    )


def drop_near_duplicates(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``df`` with one row of each class of near duplicates, the one with the smallest key.

    Of rows equal in key and text one stays.  A row without a key is dropped
    only for another one without a key and the same text.
    """
    found = near_duplicates(df, key, text)
    dropped = found.where(F.col("class") != F.col(f"`{key}`")).select(F.col(f"`{key}`").alias("dropped_key")).distinct()
    kept = df.join(dropped, df[f"`{key}`"] == dropped["dropped_key"], "left_anti")
    same_text = F.xxhash64(F.col(f"`{text}`"), F.col(f"`{text}`").isNull())
    return kept.withColumn("__text", same_text).dropDuplicates([key, "__text"]).drop("__text")
