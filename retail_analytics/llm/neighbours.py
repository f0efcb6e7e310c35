"""Nearest vectors by collision counting.

Vectors are dealt into blocks. A block keeps, for each of a number of random projections,
its vectors in order of their projected value. A query opens a window around its own value
in every projection and counts how often each vector falls into a window. A vector that
collides in enough projections is verified by its true inner product. The windows then widen
until the k-th best vector found lies within the distance they stand for, so that any nearer
vector would have been found with a chance of about ``1 - MISS``. Windows that cover the whole
block verify every vector, so no case is cut short.

Nearness is the largest inner product. A further component gives all vectors of a block the
same length, which turns the largest inner product into the least distance.

NULL, empty and zero vectors, and those with a NULL or non-finite component, take no part.
Shorter vectors count as filled up with zeros. A row is never its own neighbour; other rows
that share its id or its vector may be. Ties go to the smaller id, rows without an id last.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.llm.tables import written

PROJECTIONS = 48
REACH = 0.7  # half a window's width, for a distance of 1
MISS = 0.15  # chance to miss a vector within the windows' distance
FIRST_DISTANCE = 0.4
BLOCK_BYTES = 64 << 20
NO_ID = (1 << 63) - 1
FOUND = "query_row long, query_id long, vec_id long, score double"


def least_collisions(projections: int = PROJECTIONS, reach: float = REACH, miss: float = MISS) -> int:
    """The collisions that a vector at the windows' distance reaches, but for a chance of ``miss``."""
    p = math.erf(reach / math.sqrt(2))
    fewer, count = 0.0, 0
    while (fewer := fewer + math.comb(projections, count) * p**count * (1 - p) ** (projections - count)) <= miss:
        count += 1
    return max(1, count)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of up to ``width`` numbers as rows, filled up with zeros."""
    lists = vectors.combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.zeros((len(sizes), width))
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows[np.repeat(np.arange(len(sizes)), sizes), at] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


class Block:
    """Vectors, in order of their value in every projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        scaled = np.column_stack([vectors / self.longest, np.sqrt(np.maximum(0, 1 - (lengths / self.longest) ** 2))])
        self.directions = np.random.default_rng(7).standard_normal((scaled.shape[1], PROJECTIONS))
        values = (scaled @ self.directions).T
        self.order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, self.order, axis=1)

    def nearest(self, query: np.ndarray, own: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest vectors' places and inner products; ``own`` is the place to pass over."""
        size, length = len(self.ids), np.linalg.norm(query)
        centre = (query / length) @ self.directions[:-1]
        counts, waiting = np.zeros(size, dtype=np.int64), np.ones(size, dtype=bool)
        if own >= 0:
            waiting[own] = False
        low = high = [v.searchsorted(c) for v, c in zip(self.values, centre)]
        found, scores, distance = np.empty(0, dtype=np.int64), np.empty(0), FIRST_DISTANCE
        while True:
            lower = [v.searchsorted(c) for v, c in zip(self.values, centre - REACH * distance)]
            higher = [v.searchsorted(c, "right") for v, c in zip(self.values, centre + REACH * distance)]
            entered = [x for o, a, b, c, d in zip(self.order, lower, low, high, higher) for x in (o[a:b], o[c:d])]
            counts += np.bincount(np.concatenate(entered), minlength=size)
            low, high = lower, higher
            new = np.flatnonzero((counts >= least) & waiting)
            waiting[new] = False
            found = np.concatenate([found, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            if len(found) > k:
                near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])  # with all ties of the last
                near = near[np.lexsort([self.ids[found[near]], -scores[near]])][:k]
                found, scores = found[near], scores[near]
            reached = math.sqrt(max(0.0, 2 - 2 * scores.min() / (self.longest * length))) if len(found) == k else math.inf
            if reached <= distance or not any(low) and min(high) == size:
                return found, scores
            distance = min(2 * distance, reached)


def nearest(embeddings: DataFrame, is_query: F.Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of each row of ``embeddings`` (vec_id, embedding) that ``is_query``.

    Returns query_id, rank from 1, vec_id and score, the inner product. Every query meets every
    block once; a task holds one block and a share of the queries, both of bounded size.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)))
    vectors = embeddings.where(whole & F.exists("embedding", lambda x: x != 0))
    vectors = written(
        vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                       F.coalesce(is_query, F.lit(False)).alias("is_query"), "embedding"),
        "vectors",
    )
    size = vectors.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries"), F.max(F.size("embedding")).alias("width")).first()
    width = size["width"] or 1
    most = max(1, BLOCK_BYTES // (8 * width))
    blocks = max(1, -(-size["all"] // most))
    shares = max(-(-size["queries"] // most), -(-embeddings.sparkSession.sparkContext.defaultParallelism // blocks), 1)
    dealt = lambda salt, n: F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    stored = vectors.withColumn("is_query", F.lit(False)).withColumn("block", dealt(1, blocks)).withColumn("share", every(shares))
    asked = vectors.where("is_query").withColumn("block", every(blocks)).withColumn("share", dealt(2, shares))

    def searched(group: pa.Table) -> pa.Table:
        asks = group.column("is_query").to_numpy()
        rows, ids = group.column("row").to_numpy(), group.column("vec_id").fill_null(NO_ID).to_numpy()
        names = FOUND.replace(" long", "").replace(" double", "").split(", ")
        out: list[list[np.ndarray]] = [[np.empty(0, dtype=np.int64)] * 3 + [np.empty(0)]]
        if asks.any() and not asks.all():
            matrix = _matrix(group.column("embedding"), width)
            block, own_rows = Block(ids[~asks], matrix[~asks]), rows[~asks]
            in_order, least = np.argsort(own_rows), least_collisions()
            for i in np.flatnonzero(asks):
                at = in_order[min(np.searchsorted(own_rows, rows[i], sorter=in_order), len(own_rows) - 1)]
                found, scores = block.nearest(matrix[i], at if own_rows[at] == rows[i] else -1, k, least)
                out.append([np.full(len(found), rows[i]), np.full(len(found), ids[i]), block.ids[found], scores])
        query_rows, query_ids, near_ids, scores = (np.concatenate(x) for x in zip(*out))
        return pa.table([query_rows, pa.array(query_ids, mask=query_ids == NO_ID), pa.array(near_ids, mask=near_ids == NO_ID), scores], names=names)

    found = stored.unionByName(asked).groupBy("block", "share").applyInArrow(searched, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
