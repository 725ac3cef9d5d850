"""The prefix trie of conversations: which of them begin alike, and what sharing those beginnings saves.

A node stands for the turns that some conversations have in common at their
start.  It is told by a running hash of them, so nodes are found by grouping,
without moving texts.  Subtree totals are passed from the deepest nodes up by
time-forward processing: nodes come sorted by reverse level order, and a queue
that spills to disk holds what they send to their parents.

The trie is cut where a node has no more conversations than the square root
of the number of turns.  Subtrees below a cut are dealt over many tasks; the
nodes above it are at most about as many as that root, and take the summed
totals of the subtrees in a last task.
"""

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adkpi.session import run_dir

TOKEN = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256().hexdigest()
QUEUE_ROWS = 1 << 20
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class MessageQueue:
    """Totals sent to nodes of one level, taken out in the order of the nodes' numbers.

    What exceeds ``limit`` rows is sorted and spilled to an unnamed file that
    only this task sees and that is gone with it.
    """

    def __init__(self, limit: int = QUEUE_ROWS):
        self.limit, self.runs, self.new, self.waiting = limit, [], [], 0

    def put(self, messages: np.ndarray) -> None:
        """Rows of (number of the receiving node's conversation, totals...)."""
        self.new.append(messages)
        self.waiting += len(messages)
        if self.waiting >= self.limit:
            self._sort(spill=True)

    def _sort(self, spill: bool) -> None:
        if self.waiting:
            run = np.concatenate(self.new)
            run = run[np.argsort(run[:, 0], kind="stable")]
            if spill:
                file = tempfile.TemporaryFile()
                run.tofile(file)
                file.flush()
                run = np.memmap(file, np.int64, "r", shape=run.shape)
            self.runs.append(run)
            self.new, self.waiting = [], 0

    def take(self, last: int) -> np.ndarray:
        """All messages to nodes up to number ``last`` that were not taken before."""
        self._sort(spill=False)
        out = [np.zeros((0, 1 + len(TOTALS)), np.int64)]
        for i, run in enumerate(self.runs):
            end = int(np.searchsorted(run[:, 0], last, "right"))
            out.append(np.array(run[:end]))
            self.runs[i] = run[end:]
        return np.concatenate(out)


def pass_up(batches: Iterator[pa.RecordBatch], limit: int = QUEUE_ROWS) -> Iterator[pa.RecordBatch]:
    """Adds the totals of the nodes below to each node; nodes come deepest first, each level by number.

    Messages to nodes that never come, as they lie in another task, are dropped.
    """
    level, now, later = None, MessageQueue(limit), MessageQueue(limit)
    for batch in batches:
        names = batch.schema.names
        depth, number, parent = (batch.column(names.index(c)).to_numpy(zero_copy_only=False) for c in ("depth", "conv_id", "parent"))
        totals = np.stack([batch.column(names.index(c)).to_numpy() for c in TOTALS], axis=1).copy()
        bounds = np.flatnonzero(np.diff(depth)) + 1
        for a, b in zip([0, *bounds], [*bounds, len(depth)]):
            if a == b:
                continue
            if depth[a] != level:
                now, later = (later if level is not None and depth[a] == level - 1 else MessageQueue(limit)), MessageQueue(limit)
                level = depth[a]
            sent = now.take(number[b - 1])
            place = np.minimum(np.searchsorted(number[a:b], sent[:, 0]), b - a - 1)
            here = number[a:b][place] == sent[:, 0]
            np.add.at(totals, a + place[here], sent[here, 1:])
            childless = a + np.flatnonzero(totals[a:b, 0] == 0)
            totals[childless, 1] = 1
            later.put(np.column_stack([parent[a:b], np.ones(b - a, np.int64), totals[a:b, 1:]]).astype(np.int64))
        kept = [batch.column(i) for i, c in enumerate(names) if c not in TOTALS]
        yield pa.RecordBatch.from_arrays(
            [*kept, *(pa.array(totals[:, i]) for i in range(len(TOTALS)))], names=[c for c in names if c not in TOTALS] + TOTALS
        )


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the numbers of the conversations that end at each node; they come sorted by node and number."""
    node, state, out = None, None, []

    def rows() -> pa.RecordBatch:
        columns = zip(*out) if out else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["conv_id", "depth", "ends_sha256"])

    for batch in batches:
        conv, depth, member = (batch.column(i).to_numpy() for i in range(3))
        bounds = np.flatnonzero((np.diff(conv) != 0) | (np.diff(depth) != 0)) + 1
        for a, b in zip([0, *bounds], [*bounds, len(conv)]):
            if a == b:
                continue
            ids = ",".join(map(str, member[a:b].tolist())).encode()
            if node == (conv[a], depth[a]):
                state.update(b"," + ids)
            else:
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = (conv[a], depth[a]), hashlib.sha256(ids)
        if len(out) >= 1 << 14:
            yield rows()
            out = []
    if node:
        out.append((*node, state.hexdigest()))
    yield rows()


def running_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, words, ended) for every turn: ``a`` and ``b`` tell the turns up to it.

    Turns are ordered by number, those without one first, then by role and
    the hash of their text.  Window frames run along a conversation, so one of
    any length needs little memory.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.regexp_count(text, F.lit(TOKEN)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "a", "b")
    placed = said.withColumn("depth", F.row_number().over(order).cast("long")).withColumn("next", F.lead(F.lit(1)).over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id",
        "depth",
        F.bit_xor(F.xxhash64("depth", "a")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("depth", "b")).over(so_far).alias("b"),
        "words",
        F.col("next").isNull().alias("ended"),
    )


def _with_totals(nodes: DataFrame, tasks: int | None) -> DataFrame:
    """Nodes with the totals of their subtrees, as far as those lie in the same shard."""
    dealt = nodes.repartition("shard") if tasks is None else nodes.coalesce(tasks)
    return dealt.sortWithinPartitions(F.desc("depth"), "conv_id").mapInArrow(pass_up, nodes.schema)


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix trie of ``turns`` (conv_id, turn, role, text).

    A node is named by its smallest conversation and its depth; the root has
    depth 0 and holds every conversation, also those of ``conversations``
    (conv_id) that have no turns.  Columns: conv_id, depth, parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (nodes without children
    in the subtree), saved_tokens (words that need not be processed again, in
    the subtree) and ends_sha256 (of the comma-joined numbers of the
    conversations that end there).

    Null roles and texts count as empty.  Repeated rows are turns of their
    own.  Rows without a conv_id are left out.  Without conversations there is
    no node at all.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "prefix-trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    path = stored(running_prefixes(turns.where("conv_id is not null")), "path")
    everyone = path.where("depth = 1").select("conv_id")
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast(path.schema["conv_id"].dataType)).where("conv_id is not null")
        everyone = everyone.unionByName(listed).distinct()
        silent = listed.distinct().join(path.where("depth = 1"), "conv_id", "left_anti")
    else:
        silent = everyone.limit(0)
    total, smallest, members = path.agg(F.count("*")).first()[0], *everyone.agg(F.min("conv_id"), F.count("*")).first()
    heavy = int(np.ceil(np.sqrt(total + 1)))

    # Each turn learns the name and the size of its node; the turns of the naming conversation then stand for the nodes.
    groups = path.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"))
    named = stored(path.join(groups, ["depth", "a", "b"]).select("conv_id", "depth", "node", "n_convs", "words", "ended"), "named")
    along = Window.partitionBy("conv_id").orderBy("depth")
    light = F.when(F.col("n_convs") <= heavy, F.struct("node", "depth"))
    placed = named.select(
        "*",
        F.lag("node", 1).over(along).alias("parent"),
        F.first(light, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, 0)).alias("shard"),
    ).where(F.col("conv_id") == F.col("node"))
    nodes = placed.select(
        F.xxhash64("shard").alias("shard"),
        F.col("shard").isNull().alias("above"),
        F.coalesce((F.col("shard.depth") == F.col("depth")), F.lit(False)).alias("top"),
        "conv_id",
        "depth",
        F.coalesce("parent", F.lit(smallest)).alias("parent"),
        "n_convs",
        F.lit(0).cast("long").alias("n_children"),
        F.lit(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    nodes = stored(nodes, "nodes")
    below = stored(_with_totals(nodes.where("not above"), None), "below")

    root = spark.range(1 if members else 0).select(
        *(F.lit(v).cast(nodes.schema[c].dataType).alias(c) for c, v in zip(nodes.columns, (0, True, False, smallest, 0, smallest, members, 0, 0, 0)))
    )
    sums = below.where("top").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("c"), F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s")
    )
    upper = nodes.where("above").unionByName(root).join(sums, ["conv_id", "depth"], "left").select(
        *(c for c in nodes.columns if c not in TOTALS),
        *(F.expr(f"{c} + coalesce({v}, 0)").alias(c) for c, v in zip(TOTALS, "cls")),
    )
    every = below.unionByName(_with_totals(upper, 1))

    ended = named.where("ended").select(F.col("node").alias("conv_id"), "depth", F.col("conv_id").alias("member")).unionByName(
        silent.select(F.lit(smallest).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.col("conv_id").alias("member"))
    )
    ends = ended.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member").mapInArrow(
        _hash_ends, "conv_id long, depth long, ends_sha256 string"
    )
    return every.join(ends, ["conv_id", "depth"], "left").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
        "n_convs",
        *TOTALS,
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
