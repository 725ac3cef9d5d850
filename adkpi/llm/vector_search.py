"""Exact top-k search by inner product over sparse integer vectors.

Every vector component is a term with an integer weight.  Candidates are
held as postings, one list of (vector, weight) per term.  A block of queries
scatters its own term weights, multiplied with the postings, into one dense
score array per query (term-at-a-time accumulation).  The best k of every
query are kept by partial selection, and a last step merges these lists.

Queries and candidates are both cut into blocks of a fixed size, and each task
compares one block of queries with one of candidates.  So a single job does
the whole search, no vector passes through the driver, and a task needs the
same memory at any size of either side.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 16384
CANDIDATE_BLOCK = 16384
# Queries and candidates whose scores are held at a time.
QUERY_STEP, CANDIDATE_STEP = 256, 4096
SCALE = 256
LIMIT = 1 << 62


def usable(df: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """(id, v) rows whose vector is not null and holds neither null nor non-finite components."""
    v = F.col(f"`{vector}`").cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.select(F.col(f"`{vector_id}`").cast("long").alias("id"), v.alias("v")).where(
        F.col("id").isNotNull() & v.isNotNull() & ~bad
    )


def to_terms(vectors: list[np.ndarray], width: int, scale: int) -> np.ndarray:
    """Integer weights, one row per vector; missing trailing components weigh nothing."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v[:width]
    return np.floor(out * scale)


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all candidates, term by term.

    32-bit sums are used where the largest possible score fits, else 64-bit
    ones, else Python integers.
    """
    bound = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if bound < LIMIT:
        kind = np.int32 if bound < 2**31 else np.int64
        queries, candidates = queries.astype(kind), candidates.astype(kind)
    else:
        kind = object
        queries, candidates = (np.array([[int(x) for x in row] for row in m], object) for m in (queries, candidates))
    scores = np.zeros((len(queries), len(candidates)), kind)
    postings = []
    for term in range(candidates.shape[1]):
        held = np.flatnonzero(candidates[:, term])
        weights = np.ascontiguousarray(candidates[:, term])
        dense = 4 * len(held) > len(candidates)
        postings.append((slice(None), weights) if dense else (held, weights[held]))
    for query, score in zip(queries, scores):
        for term in np.flatnonzero(query):
            held, weights = postings[term]
            score[held] += query[term] * weights
    return scores


def select_best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores in order, ties to the smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
        above = at[scores[at] > least]
        level = at[scores[at] == least]
        if len(level) > k:
            level = level[np.argpartition(ids[level], k - 1)[:k]]
        at = np.concatenate([above, level])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    vector_id: str = "vec_id",
    vector: str = "embedding",
    scale: int = SCALE,
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """The k candidates with the highest inner product for each query row, compared with every candidate.

    Components count as floor(scale * x).  Returns (query_id, rank from 1,
    vec_id, score); all candidates if there are fewer than k, ties to the
    smaller id.  Candidates with the query's own id are left out.  Vectors
    that are null or hold null or non-finite components, and rows with a null
    id, take no part.  Vectors of unequal length are compared over their
    common components.  Of several query rows with one id the smallest vector
    counts; repeated candidate rows each count.  Scores beyond the long range
    are clamped to it.
    """
    wanted = usable(queries, vector_id, vector).groupBy("id").agg(F.min("v").alias("v"))
    rows = usable(candidates, vector_id, vector)
    query_blocks, candidate_blocks = 1 + queries.count() // query_block, 1 + candidates.count() // candidate_block

    def in_block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id", "v"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    asked = wanted.select(in_block(query_blocks).alias("q"), every(candidate_blocks).alias("c"), "id", "v")
    held = rows.select(every(query_blocks).alias("q"), in_block(candidate_blocks).alias("c"), "id", "v")
    found = asked.groupBy("q", "c").cogroup(held.groupBy("q", "c")).applyInArrow(
        lambda left, right: best_matches(left, right, k, scale), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def vectors_of(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ids and vectors of a table of (id, v) rows."""
    column = table.column("v").combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return table.column("id").to_numpy(), np.split(flat, np.cumsum(lengths)[:-1]) if len(lengths) else []


def best_matches(queries: pa.Table, candidates: pa.Table, k: int, scale: int) -> pa.Table:
    """The k best of a block of candidates for each of a block of queries."""
    (query_ids, wanted), (ids, vectors) = vectors_of(queries), vectors_of(candidates)
    width = max((len(v) for v in wanted), default=0)
    terms = to_terms(wanted, width, scale)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in query_ids]
    for start in range(0, len(ids) if len(query_ids) else 0, CANDIDATE_STEP):
        near = ids[start : start + CANDIDATE_STEP]
        scaled = to_terms(vectors[start : start + CANDIDATE_STEP], width, scale)
        for q in range(0, len(query_ids), QUERY_STEP):
            for i, row in enumerate(accumulate(terms[q : q + QUERY_STEP], scaled), start=q):
                at = np.flatnonzero(near != query_ids[i])
                at = at[select_best(row[at], near[at], k)]
                kept = row[at]
                if kept.dtype == object:
                    kept = np.array([max(-(2**63), min(2**63 - 1, int(x))) for x in kept], np.int64)
                old_ids, old = best[i]
                all_ids, all_scores = np.append(old_ids, near[at]), np.append(old, kept.astype(np.int64))
                top = np.lexsort((all_ids, -all_scores))[:k]
                best[i] = all_ids[top], all_scores[top]
    none = [np.zeros(0, np.int64)]
    return pa.table(
        {
            "query_id": np.repeat(query_ids, [len(x) for x, _ in best]).astype(np.int64),
            "vec_id": np.concatenate(none + [x for x, _ in best]),
            "score": np.concatenate(none + [s for _, s in best]),
        }
    )
