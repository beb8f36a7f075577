"""Near-duplicate documents: a Jaccard join on word n-grams by MinHash banding."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm import bitfilter
from dimflow.llm.classes import connected
from dimflow.llm.store import stored
from dimflow.llm.wordhash import mix, slices, split_words, text_bytes, windows
from dimflow.session import checkpoint_root

# Texts that are compared with each other at once; bounds a task's memory and
# spreads a large class over many tasks.
BLOCK = 64


def banding(threshold: float, recall: float = 0.999, hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band that find a pair at the threshold with this probability.

    Of the layouts with at most ``hashes`` values, the one with the most rows
    per band is taken, as it lets the fewest dissimilar pairs through.
    """
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))
        if bands * rows <= hashes:
            best = (bands, rows)
    return best


def ngram_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, and where each text's begin.

    A text with fewer than n words has one gram, all its words; a text without
    words has none.
    """
    words = split_words(*text_bytes(column))
    grams, first = windows(words, n)
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(counts)), np.diff(first))
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = [mix(np.cumsum(words.hashes[a:b] * np.uint64(2 * n + 1) ** np.arange(b - a, dtype=np.uint64))[-1:])[0]
                 for a, b in zip(words.first[short], words.first[short + 1], strict=True)]
        grams, owner = np.concatenate([grams, np.array(whole, np.uint64)]), np.concatenate([owner, short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    return grams, np.searchsorted(owner, np.arange(len(counts) + 1))


def _digests(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Two 64-bit digests of each non-empty set, as rows."""
    at = first[:-1]
    return np.stack([mix(np.add.reduceat(mix(grams ^ np.uint64(salt)), at)) for salt in (0x1B873593, 0xCC9E2D51)], 1)


def _sketch(batches: Iterator[pa.RecordBatch], n: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(7).integers(1, 1 << 62, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for cut in slices(batch.column(1)):
            part = batch.slice(cut.start, cut.stop - cut.start)
            grams, first = ngram_sets(part.column(1), n)
            full = np.flatnonzero(np.diff(first))
            if not len(full):
                continue
            at = np.concatenate([first[full], first[-1:]])
            lows = np.empty((len(factors), len(full)), np.uint64)
            for i, f in enumerate(factors):
                lows[i] = np.minimum.reduceat(grams * f, at[:-1])
            buckets = np.zeros((len(full), bands), np.uint64)
            for b in range(bands):
                for low in lows[b * rows : (b + 1) * rows]:
                    buckets[:, b] = mix(buckets[:, b] + low + np.uint64(b + 1))
            offsets = np.arange(len(full) + 1, dtype=np.int32) * bands
            yield pa.record_batch(
                [
                    part.column(0).take(pa.array(full)),
                    _as_binary(_digests(grams, at)),
                    pa.ListArray.from_arrays(offsets, pa.array(buckets.ravel().view(np.int64))),
                ],
                ["doc_id", "digest", "buckets"],
            )


def _as_binary(digests: np.ndarray) -> pa.Array:
    raw = digests.astype(">u8").tobytes()
    return pa.Array.from_buffers(
        pa.binary(), len(digests), [None, pa.py_buffer(np.arange(len(digests) + 1, dtype=np.int32) * 16), pa.py_buffer(raw)]
    )


def _sets(batches: Iterator[pa.RecordBatch], n: int, wanted) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cut in slices(batch.column(0)):
            grams, first = ngram_sets(batch.column(0)[cut], n)
            full = np.flatnonzero(np.diff(first))
            if not len(full):
                continue
            at = np.concatenate([first[full], first[-1:]])
            digests = _digests(grams, at)
            keep = np.flatnonzero(bitfilter.contains(wanted.value, digests[:, 0]))
            _, once = np.unique(digests[keep, 0], return_index=True)  # copies in the same slice
            keep = keep[once]
            sizes = np.diff(at)[keep]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            take = np.arange(ends[-1]) + np.repeat(at[keep] - ends[:-1], sizes)
            yield pa.record_batch(
                [_as_binary(digests[keep]), _as_blobs(grams[take], ends)],
                ["digest", "grams"],
            )


def _as_blobs(grams: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer((ends * 8).astype(np.int64)), pa.py_buffer(grams.tobytes())]
    ).cast(pa.binary())


def overlaps(left: list[np.ndarray], right: list[np.ndarray], cells: int = 1 << 21) -> np.ndarray:
    """Sizes of the intersections of every left with every right sorted set.

    Counted as products of 0/1 matrices over runs of the shared elements, of at
    most ``cells`` cells each.
    """
    out = np.zeros((len(left), len(right)))
    a, b = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(a, b)
    rows_a, rows_b = (np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right))
    step = max(1, cells // max(len(left), len(right)))
    at_a, at_b = np.searchsorted(shared, a), np.searchsorted(shared, b)
    in_a, in_b = (np.flatnonzero(shared[np.minimum(at, len(shared) - 1)] == x) if len(shared) else at[:0] for at, x in ((at_a, a), (at_b, b)))
    for low in range(0, len(shared), step):
        width = min(step, len(shared) - low)
        m_a, m_b = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        for m, rows, at, found in ((m_a, rows_a, at_a, in_a), (m_b, rows_b, at_b, in_b)):
            here = found[(at[found] >= low) & (at[found] < low + width)]
            m[rows[here], at[here] - low] = 1
        out += m_a @ m_b.T
    return out


def _verify(key: tuple, block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within one block, or between two, and the classes they make here."""
    _, i, j = key
    sets = [np.frombuffer(x, np.uint64) for x in block["grams"]]
    side = block["salt"].to_numpy()
    left, right = np.flatnonzero(side == i), np.flatnonzero(side == j)
    if not len(left) or not len(right):
        return pd.DataFrame({"digest": [], "links": [], "grp": []})
    sizes = np.array([len(x) for x in sets])
    common = overlaps([sets[x] for x in left], [sets[x] for x in right])
    linked = common >= threshold * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-9
    if i == j:
        np.fill_diagonal(linked, False)
    copies = block["copies"].to_numpy()
    links = np.zeros(len(block), np.int64)
    links[left] += linked @ copies[right]
    if i != j:
        links[right] += linked.T @ copies[left]
    low = np.arange(len(block))  # smallest row that each row is linked to, in steps
    a, b = (x[y] for x, y in zip((left, right), np.nonzero(linked), strict=True))
    while len(a):
        least = np.minimum(low[a], low[b])
        before = low.copy()
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        if (low == before).all():
            break
    out = np.flatnonzero(links)
    digests = block["digest"].to_numpy()
    return pd.DataFrame({"digest": digests[out], "links": links[out], "grp": [bytes(digests[low[x]]) + f"{i},{j}".encode() for x in out]})


def near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """Classes of documents whose word n-gram sets have this Jaccard similarity.

    Returns one row per row of ``docs``: doc_id, class_id (the smallest doc_id
    of all documents linked to it directly or in steps) and n_links (the number
    of other documents at or above the threshold, copies included).

    Texts are sets of hashed n-grams. Documents with equal sets count as one
    text from the start. Banded MinHash values bring similar texts into shared
    buckets; the texts that are connected by buckets are compared on their full
    sets, in blocks, and only counts and class labels leave a block.

    Null or blank texts have no n-grams and stay alone: class_id is their own
    doc_id. A text with fewer than n words is one gram. Repeated rows are
    copies of each other. A null doc_id takes part, and its class is named
    after the others (null if there are none). Only the columns doc_id and text
    are read; doc_id can have any type that has an order. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    checkpoint_root(spark)
    bands, rows = banding(threshold, recall)
    sketch = (
        docs.select("doc_id", "text")
        .mapInArrow(partial(_sketch, n=n, bands=bands, rows=rows), f"doc_id {id_type}, digest binary, buckets array<long>")
        .checkpoint()
    )
    texts = sketch.groupBy("digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))

    entries = sketch.dropDuplicates(["digest"]).select("digest", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low < high")
    members = entries.join(shared, "bucket").select(F.col("digest").alias("node"), F.col("bucket").alias("grp"))
    near = connected(members)

    head = F.conv(F.substring(F.hex("node"), 1, 16), 16, -10).cast("long")
    wanted = spark.sparkContext.broadcast(bitfilter.build(near, head))
    sets = docs.select("text").mapInArrow(partial(_sets, n=n, wanted=wanted), "digest binary, grams binary").dropDuplicates(["digest"])
    sizes = near.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("salts"))
    salt = F.pmod(F.xxhash64("digest"), "salts").cast("int")
    blocks = (
        near.join(sizes, "label")
        .withColumnRenamed("node", "digest")
        .join(texts.select("digest", "copies"), "digest")
        .join(sets, "digest")
        .withColumn("salt", salt)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
        .withColumns({"i": F.least("salt", "other"), "j": F.greatest("salt", "other")})
    )
    links = (
        blocks.groupBy("label", "i", "j")
        .applyInPandas(lambda key, block: _verify(key, block, threshold), "digest binary, links long, grp binary")
        .checkpoint()
    )
    classes = connected(links.select(F.col("digest").alias("node"), "grp"))
    counted = links.groupBy("digest").agg(F.sum("links").alias("links"))
    named = (
        texts.join(classes.withColumnRenamed("node", "digest"), "digest", "left")
        .join(counted, "digest", "left")
        .withColumn("label", F.coalesce("label", "digest"))
    )
    names = named.groupBy("label").agg(F.min("first_id").alias("class_id"))
    found = named.join(names, "label").select("digest", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")
    )
    return sketch.select("doc_id", "digest").join(found, "digest").select("doc_id", "class_id", "n_links").unionAll(alone)


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, the one with the smallest doc_id.

    Repeated rows, rows without a doc_id and different texts under one doc_id
    are told apart by a key that each row gets in a written copy of the table.
    A row without a doc_id stays only if its class has no other. Null or blank
    texts are like no other text and all stay.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "near_duplicate_rows")
    place = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.col("_row").alias("row"))
    later = near_duplicates(keyed.select(place.alias("doc_id"), "text"), threshold, n).where("doc_id > class_id")
    return keyed.join(later.select(F.col("doc_id.row").alias("_row")), "_row", "left_anti").select(*docs.columns)
