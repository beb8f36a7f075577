"""Hard negatives for training embeddings, found with an inverted multi-index."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.ranking import first_rows
from dimflow.llm.shards import count_shards, matrix, meet, questions
from dimflow.llm.store import stored

# A cell holds about this many rows; the centres of each half are fitted on at
# most FIT_ROWS rows of the shard.
CELL_ROWS = 256
FIT_ROWS = 4096
FIT_ROUNDS = 6


class HalfBook:
    """Centres of one half of the vectors, and how far their members reach."""

    def __init__(self, halves: np.ndarray):
        rng = np.random.default_rng(7)
        some = halves[rng.permutation(len(halves))[:FIT_ROWS]]
        self.centres = some[: max(1, math.isqrt(len(halves) // CELL_ROWS))].copy()
        for _ in range(FIT_ROUNDS):
            near = self.nearest(some)
            for i in np.unique(near):
                self.centres[i] = some[near == i].mean(axis=0)
        self.member = self.nearest(halves)
        away = np.sqrt(((halves - self.centres[self.member]) ** 2).sum(axis=1))
        self.radius = np.zeros(len(self.centres))
        np.maximum.at(self.radius, self.member, away)

    def nearest(self, halves: np.ndarray) -> np.ndarray:
        return ((self.centres**2).sum(axis=1) - 2 * halves @ self.centres.T).argmin(axis=1)

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """For every centre, a product with the query that no member exceeds."""
        reach = np.sqrt(query @ query) * self.radius
        exact = self.centres @ query
        return exact + reach + 1e-9 * (np.abs(exact) + reach + 1)


class MultiIndex:
    """Rows in cells, one for each pair of a left and a right centre."""

    def __init__(self, vectors: np.ndarray):
        middle = vectors.shape[1] // 2
        self.middle = middle
        self.books = HalfBook(vectors[:, :middle]), HalfBook(vectors[:, middle:])
        self.width = len(self.books[1].centres)
        cell = self.books[0].member * self.width + self.books[1].member
        self.order = np.argsort(cell, kind="stable")
        self.first = np.searchsorted(cell[self.order], np.arange(len(self.books[0].centres) * self.width + 1))
        self.vectors = vectors[self.order]

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells that have rows, by falling upper bound of their products with the query.

        A heap goes through the pairs of two sorted lists of half bounds: the
        pair after (i, j) is (i + 1, j) or (i, j + 1).
        """
        left, right = self.books[0].bounds(query[: self.middle]), self.books[1].bounds(query[self.middle :])
        by_left, by_right = np.argsort(-left), np.argsort(-right)
        left, right = left[by_left].tolist(), right[by_right].tolist()
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = by_left[i] * self.width + by_right[j]
            if self.first[cell] < self.first[cell + 1]:
                yield -bound, slice(self.first[cell], self.first[cell + 1])
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))


class Window:
    """The k highest scores between two limits, equal ones by ascending id."""

    def __init__(self, low: float, high: float, k: int):
        self.low, self.high, self.k = low, high, k
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores >= self.needed()) & (scores <= self.high)
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            keep = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[keep], ids[keep]

    def needed(self) -> float:
        """A score below this changes nothing any more."""
        return self.scores[-1] if len(self.scores) == self.k else self.low


class Shard:
    """Some rows with their index; answers anchors one by one."""

    def __init__(self, rows: pa.Table):
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        _, once = np.unique(ids, return_index=True)
        self.index = MultiIndex(matrix(rows.column("vector"))[once])
        self.ids, self.labels = ids[once][self.index.order], labels[once][self.index.order]

    def fill(self, query: np.ndarray, wanted: np.ndarray, windows: list[Window]) -> None:
        """Fill the windows from the wanted rows, until no cell left can add to any."""
        for bound, cell in self.index.cells(query):
            if bound < min(w.needed() for w in windows):
                return
            rows = np.flatnonzero(wanted[cell]) + cell.start
            if len(rows):
                scores = self.index.vectors[rows] @ query
                for window in windows:
                    window.add(scores, self.ids[rows])

    def positives(self, anchor_id: int, label: int, query: np.ndarray, k: int) -> Iterator[tuple]:
        window = Window(-np.inf, np.inf, k)
        self.fill(query, (self.labels == label) & (self.ids != anchor_id), [window])
        yield from ((anchor_id, None, None, i, s) for i, s in zip(window.ids.tolist(), window.scores.tolist(), strict=True))

    def negatives(self, anchor_id: int, label: int, query: np.ndarray, known: list[dict], k: int, share: tuple[int, int]) -> Iterator[tuple]:
        limits = [(p, -(-share[0] * p["score"] // 100), share[1] * p["score"] // 100) for p in known]
        windows = [(p, Window(low, high, k)) for p, low, high in limits if low <= high]
        if windows:
            self.fill(query, self.labels != label, [w for _, w in windows])
        for p, window in windows:
            yield from ((anchor_id, p["vec_id"], p["score"], i, s) for i, s in zip(window.ids.tolist(), window.scores.tolist(), strict=True))


FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")])


def _search(batches: Iterator[pa.RecordBatch], positives: int, negatives: int, share: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    for shard, part in questions(batches, Shard):
        found = []
        asked = (part.column(c).to_pylist() for c in ("vec_id", "label", "known"))
        for anchor, label, known, query in zip(*asked, matrix(part.column("vector")), strict=True):
            if known is None:
                found += shard.positives(anchor, label, query, positives)
            else:
                found += shard.negatives(anchor, label, query, known, negatives, share)
        if found:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], FOUND)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Rows of other labels that come close to an anchor, but not as close as its positives.

    ``vectors`` has vec_id, label and embedding (an array of numbers). Every
    component x counts as floor(scale * x), and a score is the inner product of
    these whole numbers. The positives of an anchor (a row that ``anchors``
    selects) are the rows of its label with the highest scores. For each of
    them, the negatives are the rows of other labels with the highest scores
    among those between ``share`` percent of the positive's. Equal scores go by
    ascending vec_id. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; fewer rows if there are not
    as many.

    Rows are dealt into shards. A shard groups the two halves of its vectors
    around centres; each pair of centres is a cell. An anchor visits cells by
    falling upper bound of their scores and stops when no cell left can change
    its result, so that the result is exact. Anchors are sent to every shard
    and read one after the other, so a task holds one shard and no more.

    Rows take no part if vec_id, label, the vector or a component is null or a
    component is not finite. Vectors meet only those of equal length. Rows that
    repeat a vec_id count once, with the smallest label and vector. Scores are
    exact up to 2**53. Other columns are not read; an empty table gives an
    empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")
        ),
        "hard_negative_rows",
    )
    shards = count_shards(rows, rows.count())
    unknown = F.lit(None).cast("array<struct<vec_id: long, score: long>>")
    columns = ["vec_id", "label", "vector", "known"]
    indexed = rows.withColumn("known", unknown).select(*columns)
    asking = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")

    def search(asked: DataFrame) -> DataFrame:
        find = partial(_search, positives=positives, negatives=negatives, share=share)
        return meet(indexed, asked.select(*columns), shards).mapInArrow(find, ", ".join(f"{name} long" for name in FOUND.names))

    nearest_first = [F.desc("score"), F.asc("vec_id")]
    near = first_rows(search(asking.withColumn("known", unknown)), ["anchor_id"], nearest_first, positives)
    # At most ``positives`` rows an anchor.
    known = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("known"))
    far = first_rows(search(asking.join(known, "vec_id")), ["anchor_id", "positive_id"], nearest_first, negatives)
    return far.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
