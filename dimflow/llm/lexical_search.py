"""Ranked lexical search: the best documents for every item, found with two trees."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.ranking import first_rows
from dimflow.llm.store import stored
from dimflow.llm.terms import number_terms, row_blocks, split_terms
from dimflow.llm.wordhash import mix, slices, take_runs

# Characters of items that are searched in one pass over the documents.
PASS_CHARS = 1 << 20
TEXT_BYTES = 4 << 20
# Documents in one tree, and rows in a leaf.
TREE_DOCS = 4096
DOC_LEAF = 64
ITEM_LEAF = 8
# Documents, about, whose scores set the first bounds. They only save work:
# the k-th best score among some documents is never above that among all.
SAMPLE_DOCS = 4096

SKETCH = 32


class Rows(NamedTuple):
    """Sparse rows: ``terms[first[i]:first[i + 1]]`` and their values are those of row i."""

    first: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, which: np.ndarray) -> Rows:
        terms, first = take_runs(self.terms, self.first, which)
        return Rows(first, terms, take_runs(self.values, self.first, which)[0])

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


class Node(NamedTuple):
    start: int
    end: int
    children: tuple[int, ...]


def halve(rows: Rows, leaf: int) -> tuple[np.ndarray, list[Node]]:
    """Order rows so that similar ones stand together, and the tree over that order.

    Rows are halved at the median of the direction in which they differ most,
    until at most ``leaf`` are left. Directions are signed sums of values over
    random groups of terms. Children come after their parents.
    """
    n = len(rows.first) - 1
    code = mix(rows.terms.astype(np.uint64) + np.uint64(1))
    cell = rows.owners() * SKETCH + (code % np.uint64(SKETCH)).astype(np.int64)
    signed = np.where(code >> np.uint64(63), 1.0, -1.0) * rows.values
    points = np.bincount(cell, signed, n * SKETCH).reshape(n, SKETCH)
    order, nodes, open_nodes = np.arange(n), [(0, n, [])], [0]
    for at in open_nodes:  # grows while it is read
        start, end, children = nodes[at]
        if end - start > leaf:
            here = points[order[start:end]]
            along = here[:, here.var(axis=0).argmax()]
            order[start:end] = order[start:end][np.argsort(along, kind="stable")]
            middle = (start + end) // 2
            for part in ((start, middle), (middle, end)):
                children.append(len(nodes))
                open_nodes.append(len(nodes))
                nodes.append((*part, []))
    return order, [Node(a, b, tuple(c)) for a, b, c in nodes]


class Items(NamedTuple):
    """A tree over items; rows and ids are in the order of its leaves."""

    ids: list
    vocabulary: dict[bytes, int]
    rows: Rows
    nodes: list[Node]
    maxima: list[tuple[np.ndarray, np.ndarray]]  # terms of a node and their largest weights
    least: np.ndarray  # score that a document must reach to matter, by item


def item_tree(ids: list, vocabulary: dict[bytes, int], rows: Rows) -> Items:
    order, nodes = halve(rows, ITEM_LEAF)
    rows = rows.take(order)
    maxima = []
    for node in nodes:
        a, b = rows.first[node.start], rows.first[node.end]
        terms, place = np.unique(rows.terms[a:b], return_inverse=True)
        most = np.zeros(len(terms), np.int64)
        np.maximum.at(most, place, rows.values[a:b])
        maxima.append((terms, most))
    return Items([ids[i] for i in order], vocabulary, rows, nodes, maxima, np.ones(len(order), np.int64))


class Best:
    """The k best documents of every item so far; equal scores by ascending id, null last."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least.copy()
        self.scores = [np.zeros(0, np.int64) for _ in least]
        self.docs = [np.zeros(0, np.int64) for _ in least]

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray, place: np.ndarray) -> None:
        """``docs`` are rows of a batch, ``place`` their ranks by id."""
        scores, docs = np.concatenate([self.scores[item], scores]), np.concatenate([self.docs[item], docs])
        keep = np.lexsort((place[docs], -scores))[: self.k]
        self.scores[item], self.docs[item] = scores[keep], docs[keep]
        if len(keep) == self.k:
            self.least[item] = max(self.least[item], scores[keep[-1]])


def search(items: Items, docs: Rows, place: np.ndarray, k: int) -> Best:
    """The k best of ``docs`` for every item.

    Every node of either tree holds the largest value of each term below it.
    Their product is never below the score of any pair of rows under two nodes,
    so a pair of nodes is dropped as a whole if it is below what every item of
    the one node has already.
    """
    best = Best(items.least, k)
    order, nodes = halve(docs, DOC_LEAF)
    docs = docs.take(order)
    most = np.zeros((len(nodes), len(items.vocabulary) + 1), np.int32)
    for at in range(len(nodes) - 1, -1, -1):
        node = nodes[at]
        if node.children:
            np.maximum(most[node.children[0]], most[node.children[1]], out=most[at])
        else:
            run = slice(docs.first[node.start], docs.first[node.end])
            np.maximum.at(most[at], docs.terms[run], docs.values[run].astype(np.int32))

    def bound(i: int, d: int) -> int:
        terms, weights = items.maxima[i]
        return int(most[d, terms].astype(np.int64) @ weights)

    open_pairs = [(bound(0, 0), 0, 0)]
    while open_pairs:
        limit, i, d = open_pairs.pop()
        item_node, doc_node = items.nodes[i], nodes[d]
        if limit < best.least[item_node.start : item_node.end].min():
            continue
        if doc_node.children and (not item_node.children or doc_node.end - doc_node.start > item_node.end - item_node.start):
            open_pairs += sorted((bound(i, c), i, c) for c in doc_node.children)
        elif item_node.children:
            open_pairs += sorted((bound(c, d), c, d) for c in item_node.children)
        else:
            scores = _scores(items, item_node, items.maxima[i][0], docs, doc_node, limit)
            for row, item in zip(scores, range(item_node.start, item_node.end), strict=True):
                good = np.flatnonzero(row >= best.least[item])
                if len(good):
                    best.add(item, row[good], order[doc_node.start + good], place)
    return best


def _scores(items: Items, item_node: Node, terms: np.ndarray, docs: Rows, doc_node: Node, limit: int) -> np.ndarray:
    """Exact scores of all items of one leaf (rows) with all documents of another."""
    kind = np.float64 if limit < 1 << 53 else np.int64  # floats are exact up to there, and faster
    sides = []
    for rows, node in ((items.rows, item_node), (docs, doc_node)):
        a, b = rows.first[node.start], rows.first[node.end]
        owner = np.repeat(np.arange(node.end - node.start), np.diff(rows.first[node.start : node.end + 1]))
        column = np.minimum(np.searchsorted(terms, rows.terms[a:b]), len(terms) - 1)
        known = terms[column] == rows.terms[a:b]
        side = np.zeros((node.end - node.start, len(terms)), kind)
        side[owner[known], column[known]] = rows.values[a:b][known]
        sides.append(side)
    return (sides[0] @ sides[1].T).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """Occurrences of the vocabulary's terms in every document that has a term."""
    for batch in batches:
        for cut in slices(batch.column(1), TEXT_BYTES):
            part = batch.slice(cut.start, cut.stop - cut.start)
            terms, first = number_terms(part.column(1), vocabulary.value)
            width = len(vocabulary.value) + 1
            known = np.flatnonzero(terms)
            doc = np.searchsorted(first, known, "right") - 1
            cell, times = np.unique(doc * width + terms[known], return_counts=True)
            at = np.searchsorted(cell, np.arange(len(part) + 1) * width).astype(np.int32)
            lists = (pa.ListArray.from_arrays(at, pa.array(x.astype(np.int32))) for x in (cell % width, times))
            length = np.diff(first) - 1
            counted = pa.record_batch([part.column(0), pa.array(length), *lists], ["doc_id", "length", "terms", "times"])
            yield counted.filter(pa.array(length > 0))


def _search(batches: Iterator[pa.RecordBatch], items, total: int, words: int, k: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TREE_DOCS):
            part = batch.slice(start, TREE_DOCS)
            terms, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            first = np.concatenate([[0], np.cumsum(part.column(2).value_lengths().to_numpy())])
            # Python's integers, as these products can leave 64 bits.
            norm = np.array([75 + 25 * n * total // words for n in part.column(1).to_pylist()], np.int64)
            values = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(norm, np.diff(first)))
            ids = part.column(0)
            place = pd.Series(ids.to_pylist(), dtype=object if ids.null_count else None).rank(method="first", na_option="bottom").to_numpy()
            best = search(items.value, Rows(first, terms, values), place, k)
            sizes = [len(x) for x in best.docs]
            if sum(sizes):
                yield pa.record_batch(
                    [
                        pa.array([x for x, n in zip(items.value.ids, sizes, strict=True) for _ in range(n)], id_type),
                        ids.take(pa.array(np.concatenate(best.docs))),
                        pa.array(np.concatenate(best.scores)),
                    ],
                    ["item_id", "doc_id", "score"],
                )


def _rank_block(docs: DataFrame, block: list, item_type: str, k: int) -> DataFrame:
    spark = docs.sparkSession
    counts = [Counter(split_terms(row["text"])) for row in block]
    vocabulary = {term: i + 1 for i, term in enumerate(sorted(set().union(*counts)))}
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    counted = stored(
        docs.select("doc_id", "text").mapInArrow(
            partial(_count, vocabulary=spark.sparkContext.broadcast(vocabulary)), f"doc_id {doc_type}, length long, terms array<int>, times array<int>"
        ),
        "term_counts",
    )
    total, words = counted.agg(F.count("*"), F.sum("length")).first()
    # One row per term of this block of items at most.
    holding = np.zeros(len(vocabulary) + 1, np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = n
    weight = [math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()]
    rows = [[(vocabulary[t], n * weight[vocabulary[t]]) for t, n in c.items() if holding[vocabulary[t]]] for c in counts]
    flat = np.array([pair for row in rows for pair in sorted(row)], np.int64).reshape(-1, 2)
    tree = item_tree([row["item_id"] for row in block], vocabulary, Rows(np.concatenate([[0], np.cumsum([len(r) for r in rows])]), flat[:, 0], flat[:, 1]))

    id_type = docs.sparkSession.createDataFrame([], f"item_id {item_type}").toArrow().schema.field(0).type

    def run(part: DataFrame, items: Items) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)
        return part.mapInArrow(
            partial(_search, items=shared, total=total, words=words, k=k, id_type=id_type), f"item_id {item_type}, doc_id {doc_type}, score long"
        )

    if total > SAMPLE_DOCS:
        some = first_rows(run(counted.sample(SAMPLE_DOCS / total, seed=7), tree), ["item_id"], [F.desc("score")], k)
        least = {row["item_id"]: row["least"] for row in some.where(F.col("rank") == k).groupBy("item_id").agg(F.min("score").alias("least")).toLocalIterator()}
        tree = tree._replace(least=np.array([least.get(i, 1) for i in tree.ids], np.int64))
    return run(counted, tree)


def rank(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k documents with the highest scores above 0 for every item.

    ``docs`` has doc_id and text, ``items`` has item_id and text. Returns
    item_id, rank (from 1), doc_id and score; equal scores by ascending doc_id;
    all documents with a score, if fewer than k.

    A term weighs floor(1000 * ln((2N + 2) / (2df + 1))), where df of N
    documents with terms hold it. A document of n terms with a term tf times
    has the value 1000000000 tf div (1000 tf + 12 m) for it, where m = 75 +
    25 n N div L and L counts the terms of all documents. A score sums weight
    times value over the item's terms, repeats included.

    Documents are split into terms once; what is kept of them are the counts of
    terms that items hold. Each task builds a tree over some thousand documents
    and searches it with the tree over the items. Items too many for one pass
    are searched in several.

    Null or blank texts have no terms, are not counted and are found by no
    item. Repeated documents are found separately. An item_id that repeats
    counts once, with its smallest text. Other columns are not read.
    """
    once = items.groupBy("item_id").agg(F.min("text").alias("text"))
    item_type, doc_type = (f.schema[c].dataType.simpleString() for f, c in ((items, "item_id"), (docs, "doc_id")))
    empty = docs.sparkSession.createDataFrame([], f"item_id {item_type}, doc_id {doc_type}, score long")
    found = reduce(DataFrame.unionAll, (_rank_block(docs, block, item_type, k) for block in row_blocks(once, "text", PASS_CHARS)), empty)
    best = first_rows(found, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k)
    return best.select("item_id", "rank", "doc_id", "score")
