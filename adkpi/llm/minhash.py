"""Near duplicates by min-hashing with tensored banding, checked on the full sets.

A text is the set of its two-word shingles.  Two small collections of
min-hash groups are computed, and each of many tables takes its key from one
group of either: the number of tables is the product of the sizes of the
collections, the work for hashing only their sum.  Texts that share a key and
have similar sketches are tied into groups of candidates.

Links are then checked exactly, but only as far as classes need them.  A group
is cut into tiles of bounded size, and one member, the hub, is added to each.
What a tile connects with the hub is done; only strays are compared with the
other tiles.  So a large group of copies costs in proportion to its size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adkpi.llm.components import connected_components
from adkpi.llm.set_join import SKETCH, SKETCH_CUT, candidate_links, set_hashes, sketches
from adkpi.llm.words import TOKENS, column_slices, hash_words, mix
from adkpi.session import run_dir

SHINGLE_WORDS = 2
THRESHOLD = 80
RECALL = 0.998
GROUP_HASHES = 3
# Text that a task turns into shingles at a time.
SLICE_BYTES = 1 << 21
# Shingles that a tile of a group holds.
TILE = 1 << 21

_FACTOR = np.uint64(0x9E6C63D0876A9A47)


def table_side(threshold: int = THRESHOLD, recall: float = RECALL) -> int:
    """Groups in each collection so that texts at the threshold (in percent) share a key with the wanted chance."""
    missed = 1 - (threshold / 100) ** GROUP_HASHES
    side = int(np.ceil(np.log(1 - np.sqrt(recall)) / np.log(missed)))
    if 2 * side * GROUP_HASHES > SKETCH:
        raise ValueError(f"recall {recall} at {threshold} percent needs more than {SKETCH} min-hashes")
    return side


def token_shingles(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(shingles of some consecutive texts, where each text's begin and end); a text of fewer words is one shingle."""
    for part in column_slices(column, SLICE_BYTES):
        words = hash_words(part, TOKENS)
        n = np.diff(words.first)
        length = np.minimum(n, size)
        count = np.where(n > 0, n - length + 1, 0)
        first = np.concatenate([[0], np.cumsum(count)])
        of = np.repeat(np.arange(len(n)), count)
        at = words.first[of] + np.arange(len(of)) - first[of]
        shingles = np.zeros(len(of), np.uint64)
        for i in range(size):
            more = length[of] > i
            shingles[more] = mix(shingles[more] * _FACTOR + words.hashes[at[more] + i])
        yield shingles, first


def _describe(size: int, side: int):
    def groups(sketch: np.ndarray, begin: int) -> pa.Array:
        """One number for each group of min-hashes of a collection."""
        own = sketch[:, begin : begin + side * GROUP_HASHES].astype(np.uint64).reshape(len(sketch), side, GROUP_HASHES)
        packed = np.zeros((len(sketch), side), np.uint64)
        for i in range(GROUP_HASHES):
            packed = packed << np.uint64(16) | own[:, :, i]
        packed |= (np.arange(side, dtype=np.uint64) + np.uint64(begin)) << np.uint64(48)
        return pa.ListArray.from_arrays(np.arange(0, packed.size + 1, side, dtype=np.int32), pa.array(packed.ravel().view(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for shingles, first in token_shingles(batch.column(1), size):
                n = len(first) - 1
                of = np.repeat(np.arange(n), np.diff(first))
                order = np.lexsort((shingles, of))
                fresh = np.ones(len(of), bool)
                fresh[1:] = (np.diff(of[order]) != 0) | (np.diff(shingles[order]) != 0)
                sketch = sketches(shingles, first)
                columns = [
                    batch.column(0)[done : done + n],
                    pa.array(set_hashes(shingles, first), mask=np.diff(first) == 0),
                    pa.array(np.bincount(of[order][fresh], minlength=n)),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                    groups(sketch, 0),
                    groups(sketch, side * GROUP_HASHES),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "node", "n_shingles", "sketch", "left", "right"])
                done += n

    return run


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, SKETCH) for i in (2, 3))
        yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= SKETCH_CUT, pa.bool_()))


def tied_groups(nodes: DataFrame, folder: str) -> DataFrame:
    """(node, component) for all nodes that share a key with a node of similar sketch.

    Every node of a bucket is held against the smallest one there first.  Only
    buckets that this leaves in several groups are compared pair by pair.
    """
    spark = nodes.sparkSession
    key = F.explode(F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))).alias("bucket")
    keys = nodes.select("node", key)
    hubs = keys.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1").drop("size")
    keys.join(hubs, "bucket").write.parquet(f"{folder}/buckets")
    met = spark.read.parquet(f"{folder}/buckets")

    drawn = nodes.select("node", "sketch")
    stars = met.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    both = stars.join(drawn.toDF("a", "sketch_a"), "a").join(drawn.toDF("b", "sketch_b"), "b")
    both.select("a", "b", "sketch_a", "sketch_b").mapInArrow(_similar, "a long, b long").write.parquet(f"{folder}/stars")
    stars = spark.read.parquet(f"{folder}/stars")

    placed = met.join(connected_components(stars), "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b").select("bucket")
    left = met.join(mixed, "bucket").groupBy("node").agg(F.collect_list("bucket").alias("paths"))
    candidate_links(left.join(drawn, "node")).write.parquet(f"{folder}/ties")
    return connected_components(stars.unionByName(spark.read.parquet(f"{folder}/ties")))


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for shingles, first in token_shingles(batch.column(3), size):
                rows = batch.slice(done, len(first) - 1)
                done += rows.num_rows
                sets = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], pa.array(sets, pa.list_(pa.int64()))], names=["component", "node", "tiles", "shingles"]
                )

    return run


def connect_sets(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """For each set the first one it is connected with by links of ``threshold`` percent similarity.

    Every set is compared only with those that nothing has reached yet.
    """
    size = np.array([len(s) for s in sets])
    elements = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(size)])
    root, present = np.arange(len(sets)), np.zeros(int(elements.max()) + 1, bool)
    left, rest = np.arange(len(sets)), elements
    while len(left):
        first, reached = left[0], [left[0]]
        fresh = np.ones(len(left), bool)
        fresh[0] = False
        while reached:
            rest, left = rest[np.repeat(fresh, size[left])], left[fresh]
            if not len(left):
                break
            own = elements[starts[reached[-1]] : starts[reached.pop() + 1]]
            present[own] = True
            begins = np.concatenate([[0], np.cumsum(size[left])[:-1]])
            common = np.add.reduceat(present[rest], begins, dtype=np.int64)
            present[own] = False
            linked = 100 * common >= threshold * (len(own) + size[left] - common)
            root[left[linked]] = first
            reached += left[linked].tolist()
            fresh = ~linked
    return root


def _connect(threshold: int):
    def connect(rows: pa.Table) -> pa.Table:
        component, node = rows["component"].to_numpy(), rows["node"].to_numpy()
        order = np.argsort(node != component, kind="stable")
        values = rows["shingles"].combine_chunks().to_numpy(zero_copy_only=False)
        root = node[order][connect_sets([values[i] for i in order], threshold)]
        return pa.table({"component": component, "node": node[order], "root": root})

    return connect


def verified_links(texts: DataFrame, nodes: DataFrame, groups: DataFrame, size: int, threshold: int, folder: str) -> DataFrame:
    """Links (node, root) that connect the nodes of each group exactly as far as links between their full sets do.

    ``texts`` holds (key, text).
    """
    spark = nodes.sparkSession
    members = groups.join(nodes.select("node", "example", "n_shingles"), "node")

    def tiles_of(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TILE).cast("long").alias(name))

    def compare(chosen: DataFrame, name: str) -> DataFrame:
        """Connects the members within each of the tiles that they name."""
        same = (F.col("key").eqNullSafe(F.col("example.key"))) & (F.xxhash64("text") == F.col("example.text"))
        rows = texts.join(chosen, same).dropDuplicates(["node"]).select("component", "node", "tiles", "text")
        sets = rows.mapInArrow(_full_sets(size), "component long, node long, tiles array<long>, shingles array<long>")
        tiled = sets.select("component", "node", F.explode("tiles").alias("tile"), "shingles").groupBy("component", "tile")
        tiled.applyInArrow(_connect(threshold), "component long, node long, root long").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sized = members.join(tiles_of(members, "n"), "component")
    every, own = F.sequence(F.lit(0).cast("long"), F.col("n") - 1), F.pmod(F.xxhash64("node"), F.col("n"))
    found = compare(sized.withColumn("tiles", F.when(F.col("node") == F.col("component"), every).otherwise(F.array(own))), "tiles")

    strays = sized.where("n > 1").join(found.where("root <> component").select("node"), "node", "left_semi")
    if strays.isEmpty():
        return found.select("node", "root")
    lost = sized.join(tiles_of(strays, "m"), "component").join(strays.select("node", F.lit(True).alias("stray")), "node", "left")
    rows = F.sequence(F.lit(0).cast("long"), F.col("m") - 1)
    met = F.transform(rows, lambda row: row * F.col("n") + own)
    meets = F.transform(every, lambda column: F.pmod(F.xxhash64("node", F.lit(1)), F.col("m")) * F.col("n") + column)
    more = compare(lost.withColumn("tiles", F.when(F.col("stray"), F.array_union(met, meets)).otherwise(met)), "strays")
    return found.unionByName(more).select("node", "root")


def duplicate_components(
    df: DataFrame, key: str, text: str = "text", size: int = SHINGLE_WORDS, threshold: int = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """(key, n_shingles, component) for every row: the size of its text's set and its class of near duplicates.

    Words are what white space separates; A-Z count as a-z.  Two texts are
    linked if their sets of ``size``-word shingles are similar to ``threshold``
    percent (intersection by union); a text of fewer words is one shingle.  A
    component is what links connect, named after its smallest key.  Null texts
    and texts without words have no shingles and are their own component.
    Repeated rows are linked with each other.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "min-hashes")
    kind = df.schema[key].dataType.simpleString()
    source = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    fields = f"key struct<key: {kind}, text: long>, node long, n_shingles long, sketch binary, left array<long>, right array<long>"
    described = source.select(F.struct("key", F.xxhash64("text").alias("text")), "text").mapInArrow(_describe(size, table_side(threshold, recall)), fields)
    described.write.parquet(f"{folder}/texts")
    found = spark.read.parquet(f"{folder}/texts")
    same = F.first(F.struct("n_shingles", "sketch", "left", "right")).alias("set")
    nodes = found.where("node is not null").groupBy("node").agg(F.min("key").alias("example"), F.min("key.key").alias("first_key"), same)
    nodes.select("node", "example", "first_key", "set.*").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    links = verified_links(source, nodes, tied_groups(nodes, folder), size, threshold, folder)
    classes = connected_components(links.toDF("a", "b"))
    named = nodes.select("node", "first_key").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_key").alias("name"))
    named = named.join(names, "component").select("node", "name")
    return found.select("key.key", "node", "n_shingles").join(named, "node", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("name", "key").alias("component")
    )
