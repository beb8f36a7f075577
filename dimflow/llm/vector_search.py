"""Nearest vectors by cosine, found by counting hash collisions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.ranking import first_rows
from dimflow.llm.shards import count_shards, matrix, meet, questions
from dimflow.llm.store import stored

PROJECTIONS = 64
# Half the width of a window, in units of the search radius.
REACH = 1.5
# Collisions that a vector within the radius has with a probability of 98%:
# each of 64 projections collides with p = P(|N(0, 1)| < REACH) = 0.866.
COLLISIONS = 50
# Rows whose collisions are counted at once; they stay in a core's cache. The
# first few set a first radius.
BLOCK, FIRST = 1 << 12, 1 << 9


class CollisionIndex:
    """Projections of unit vectors in blocks of rows, a byte each.

    A query opens a window around its own projection on every axis. A vector's
    collisions are the windows that hold it.
    """

    def __init__(self, units: np.ndarray, seed: int = 7):
        self.axes = np.random.default_rng(seed).standard_normal((units.shape[1], PROJECTIONS))
        projected = units @ self.axes
        self.low = projected.min()
        self.step = max(projected.max() - self.low, 1e-9) / 255
        places = ((projected - self.low) / self.step).astype(np.uint8).T
        # Padded to whole words of eight rows, so that eight counts are added as one number.
        self.blocks = []
        for start, end in blocks(len(units)):
            block = np.zeros((PROJECTIONS, -(-(end - start) // 8) * 8), np.uint8)
            block[:, : end - start] = places[:, start:end]
            self.blocks.append(block)
        self.space = np.empty(PROJECTIONS * BLOCK, np.uint8)

    def project(self, queries: np.ndarray) -> np.ndarray:
        return queries @ self.axes

    def candidates(self, number: int, projected: np.ndarray, radius: float) -> np.ndarray:
        """Rows of a block that reach the collision threshold, by their place in it."""
        ends = (projected + [[-REACH * radius], [REACH * radius]] - self.low) / self.step
        left, right = np.minimum(np.maximum(ends, 0), 255).astype(np.uint8)[:, :, None]
        # Places left of the window wrap around to large numbers.
        block = self.blocks[number]
        shifted = self.space[: block.size].reshape(block.shape)
        np.subtract(block, left, out=shifted)
        np.less_equal(shifted, right - left, out=shifted.view(bool))
        return (np.add.reduce(shifted.view(np.uint64), axis=0).view(np.uint8) >= COLLISIONS).nonzero()[0]


def blocks(rows: int) -> list[tuple[int, int]]:
    """Start and end of every block of so many rows."""
    starts = [0, *range(FIRST, rows, BLOCK)]
    return list(zip(starts, [*starts[1:], rows], strict=True))


class Shard:
    """Some rows with their index."""

    def __init__(self, rows: pa.Table):
        self.ids, self.vectors = rows.column("vec_id").to_numpy(), matrix(rows.column("vector"))
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        units = self.vectors / self.norms[:, None]
        self.index, self.units = CollisionIndex(units), units.astype(np.float32)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and cosines of the k nearest rows of every query.

        The radius of a query is the distance of its k-th nearest row so far, and
        shrinks from block to block.
        """
        norms = np.sqrt((queries * queries).sum(axis=1))
        units = queries / norms[:, None]
        projected, rough = self.index.project(units), units.astype(np.float32)
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        for number, (start, end) in enumerate(blocks(len(self.ids))):
            ids, near = self.ids[start:end], self.units[start:end]
            for i, query_id in enumerate(query_ids):
                known_ids, known = best[i]
                least = known[-1] if len(known) == k else -1.0
                # Unit vectors with the cosine c are sqrt(2 - 2 * c) apart.
                found = self.index.candidates(number, projected[i], np.sqrt(max(2 - 2 * least, 0)))
                found = found[found < end - start]
                # Cosines in single precision leave out what is surely farther; the rest is measured in full.
                found = found[near.take(found, axis=0) @ rough[i] >= least - 1e-5]
                found = found[ids[found] != query_id]
                if len(found):
                    rows = found + start
                    scores = (self.vectors[rows] * queries[i]).sum(axis=1) / (self.norms[rows] * norms[i])
                    best[i] = first_distinct(np.concatenate([known_ids, ids[found]]), np.concatenate([known, scores]), k)
        return best


def first_distinct(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k ids of highest score, ties to the smaller; an id that repeats counts once."""
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    _, once = np.unique(ids, return_index=True)
    once = np.sort(once)[:k]
    return ids[once], scores[once]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for shard, part in questions(batches, Shard):
        queries = part.column("vec_id").to_numpy()
        found = shard.nearest(queries, matrix(part.column("vector")), k)
        ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.record_batch([np.repeat(queries, [len(i) for i, _ in found]), ids, scores], ["query_id", "vec_id", "score"])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, every component finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The k rows of largest cosine for every row that ``queries`` selects.

    ``vectors`` has vec_id and embedding (an array of numbers). Returns
    query_id, rank (from 1), vec_id and score (the cosine in double precision),
    nearest first, ties to the smaller vec_id; all candidates if there are
    fewer than k. The search is approximate: each true neighbour is seen with a
    probability of about 98% or more.

    Rows are dealt into shards by a hash, and each shard is indexed once. Queries
    are sent to every shard and pass its rows block by block. Candidates come from
    collision counts and are verified by their cosine.

    Vectors that are null, zero or hold null or non-finite components take no
    part, as queries or as candidates; nor do rows without a vec_id. Vectors
    meet only those of equal length. Rows that repeat a vec_id count once, with
    their best score, and are never their own neighbours. Other columns are not
    read. An empty table gives an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = stored(
        vectors.where(F.col("vec_id").isNotNull() & usable(vector)).select(
            F.col("vec_id").cast("long"), F.coalesce(queries, F.lit(False)).alias("is_query"), F.col("embedding").alias("vector")
        ),
        "vector_search_rows",
    )
    columns = ["vec_id", "vector"]
    met = meet(rows.select(*columns), rows.where("is_query").select(*columns), count_shards(rows, rows.count()))
    found = met.mapInArrow(partial(_search, k=k), "query_id long, vec_id long, score double")
    # A query that repeats, or a row that does, counts once.
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = first_rows(once, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")
