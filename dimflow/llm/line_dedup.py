"""Lines that repeat or resemble an earlier line, found by an exact similarity join."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import bitfilter
from dimflow.llm.store import stored
from dimflow.llm.wordhash import CHUNK_BYTES, mix, range_hashes, slices, split_words, text_bytes

# Counts by which words are ordered from rare to common: one per hash bucket, so
# their number is fixed. A rare word may share the bucket of a common one, which
# only makes the order less sharp; any order gives the same pairs. With too few
# buckets most hold a common word, and lines meet by words that are not rare.
RARITY_BITS = 18
# Buckets whose counts share a row while they are added up.
COUNTS = [f"n{i}" for i in range(16)]

# Lanes in which the first lines of similar groups are kept, see ``_leaders``.
LANES = 4
# Lines that share an anchor and a lane from which on first lines are sought.
CROWDED = 16


class Lines(NamedTuple):
    """Lines with a word: their text's row, number in the text, hash, and words."""

    row: np.ndarray
    number: np.ndarray
    line_id: np.ndarray
    words: np.ndarray
    owner: np.ndarray  # the line of each word


def lines_of(column: pa.Array) -> Lines:
    data, bounds = text_bytes(column)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.unique(np.concatenate([bounds, breaks]))
    words = split_words(data, starts)
    starts, counts = starts[:-1], np.diff(words.first)
    row = np.searchsorted(bounds, starts, "right") - 1
    number = np.searchsorted(breaks, starts, "right") - np.searchsorted(breaks, bounds[row], "right")
    full = np.flatnonzero(counts)
    first = words.first[:-1][full]
    ids = range_hashes(words.hashes, first, first + counts[full])  # equal words in equal order
    return Lines(row[full], number[full], ids, words.hashes, np.repeat(np.arange(len(full)), counts[full]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    for batch in batches:
        for cut in slices(batch.column(0), CHUNK_BYTES // 4):  # arrays that stay in the cache
            data, bounds = text_bytes(batch.column(0)[cut])
            counts += np.bincount(_bucket(split_words(data, bounds).hashes), minlength=len(counts))
    counts = counts.reshape(-1, len(COUNTS))
    used = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch([pa.array(used.astype(np.int32)), *(pa.array(n) for n in counts[used].T)], ["row", *COUNTS])


def _rarity(docs: DataFrame) -> np.ndarray:
    """The rank of each bucket by the number of its words in all texts."""
    schema = ", ".join(["row int", *(f"{n} long" for n in COUNTS)])
    sums = docs.select("text").mapInArrow(_count_words, schema).groupBy("row").agg(*(F.sum(n).alias(n) for n in COUNTS)).toArrow()
    counts = np.zeros(((1 << RARITY_BITS) // len(COUNTS), len(COUNTS)), np.int64)
    counts[sums["row"].to_numpy()] = np.column_stack([sums[n].to_numpy() for n in COUNTS])
    return np.argsort(np.argsort(counts.ravel(), kind="stable")).astype(np.uint64)


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def _word_sets(lines: Lines, ranks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each line; with ``ranks`` of the buckets, from rare to common.

    The bucket is the upper part of a word's hash. Replacing it by its rank
    keeps words apart and makes their plain order that of rarity.
    """
    words = lines.words
    if ranks is not None:
        low = np.uint64(64 - RARITY_BITS)
        words = (ranks[_bucket(words)] << low) | (words & ((np.uint64(1) << low) - np.uint64(1)))
    words, owner = _sorted_words(words, lines.owner)
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    words, owner = words[new], owner[new]
    return words, np.searchsorted(owner, np.arange(len(lines.row) + 1))


def _sorted_words(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in order within each owner; the owners are in order already.

    Sorts by one number, the owner followed by the upper bits of the word, which
    is several times faster than by two. Should words differ in their lower bits
    only, both are compared.
    """
    bits = np.uint64(int(owner[-1]).bit_length() if len(owner) else 0)
    key = words if not bits else (owner.astype(np.uint64) << (np.uint64(64) - bits)) | (words >> bits)
    order = np.argsort(key)
    key, ordered = key[order], words[order]
    if np.any((key[1:] == key[:-1]) & (ordered[1:] != ordered[:-1])):
        ordered = words[np.lexsort((words, owner))]
    return ordered, owner


ANCHORS = ["anchor_a", "anchor_b", "anchor_c"]
SKETCH = (
    "line_id long, doc long, part long, line int, again boolean, size int, bits_a long, bits_b long, "
    + "".join(f"{a} int, " for a in ANCHORS)
    + "prefix array<int>"
)


def _anchor(words: np.ndarray, at: np.ndarray, salt: int) -> np.ndarray:
    """One number for the smallest word hashes of each line by two hash functions.

    Similar sets often share both. Unlike one smallest hash, which is that of
    some common word in most lines, two rarely meet in lines that are not alike.
    """
    halves = mix(words ^ np.uint64(salt)).view(np.uint32)
    a, b = (np.minimum.reduceat(halves[half::2], at) for half in (0, 1))
    return (a * np.uint32(0x9E3779B1) ^ b).view(np.int32)


def _sketch(batches: Iterator[pa.RecordBatch], ranks, threshold: float) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in SKETCH.split(", ")]
    for batch in batches:
        for cut in slices(batch.column(2)):
            part = batch.slice(cut.start, cut.stop - cut.start)
            lines = lines_of(part.column(2))
            if not len(lines.row):
                continue
            words, first = _word_sets(lines, ranks.value)
            at, size = first[:-1], np.diff(first)
            bit = np.uint64(1) << ((words >> np.uint64(8)) & np.uint64(63))
            upper = (words >> np.uint64(14)) & np.uint64(1) == 1
            bits = [np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), at).view(np.int64) for half in (upper, ~upper)]
            anchors = [_anchor(words, at, salt) for salt in range(1, len(ANCHORS) + 1)]
            length = size - np.ceil(threshold * size - 1e-9).astype(np.int64) + 1
            ends = np.concatenate([[0], np.cumsum(length)])
            tokens = words[np.arange(ends[-1]) + np.repeat(at - ends[:-1], length)]
            prefix = pa.ListArray.from_arrays(ends.astype(np.int32), tokens.astype(np.uint32).view(np.int32))
            _, once, copy_of, copies = np.unique(lines.line_id, return_index=True, return_inverse=True, return_counts=True)
            rows = [
                pa.array(lines.line_id.view(np.int64)), part.column(0).take(pa.array(lines.row)), part.column(1).take(pa.array(lines.row)),
                pa.array(lines.number.astype(np.int32)), pa.array(copies[copy_of] > 1), pa.array(size.astype(np.int32)), *map(pa.array, bits), *map(pa.array, anchors), prefix,
            ]
            yield pa.record_batch(rows, names).take(pa.array(np.sort(once)))  # the first copy in this slice


def _places(batches: Iterator[pa.RecordBatch], wanted) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cut in slices(batch.column(2)):
            part = batch.slice(cut.start, cut.stop - cut.start)
            lines = lines_of(part.column(2))
            some = bitfilter.contains(wanted.value, lines.line_id)
            row = pa.array(lines.row[some])
            yield pa.record_batch(
                [pa.array(lines.line_id[some].view(np.int64)), part.column(0).take(row), part.column(1).take(row), pa.array(lines.number[some].astype(np.int32))],
                ["line_id", "doc", "part", "line"],
            )


def _sets(batches: Iterator[pa.RecordBatch], wanted, parts=None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if parts is not None:
            batch = batch.filter(pa.array(bitfilter.contains(parts.value, batch.column(1).to_numpy().view(np.uint64))))
        for cut in slices(batch.column(0)):
            lines = lines_of(batch.column(0)[cut])
            _, once = np.unique(lines.line_id, return_index=True)
            once = once[bitfilter.contains(wanted.value, lines.line_id[once])]
            if not len(once):
                continue
            new = np.full(len(lines.row), -1)
            new[once] = np.arange(len(once))
            some = new[lines.owner] >= 0
            lines = Lines(lines.row[once], lines.number[once], lines.line_id[once], lines.words[some], new[lines.owner[some]])
            order = np.argsort(lines.owner, kind="stable")
            words, first = _word_sets(lines._replace(words=lines.words[order], owner=lines.owner[order]))
            yield pa.record_batch(
                [pa.array(lines.line_id.view(np.int64)), pa.ListArray.from_arrays(first.astype(np.int32), words.view(np.int64))], ["line_id", "words"]
            )


def _may_match(a: str, b: str, threshold: float) -> Column:
    """Length and bitmap filters: whether two word sets can reach the threshold.

    The bits of two sets differ in at most as many places as the sets do in
    words, which bounds how many words they share.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    apart = sum(F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in ("bits_a", "bits_b"))
    return (F.least(size_a, size_b) >= F.greatest(size_a, size_b) * F.lit(threshold) - 1e-9) & (
        (size_a + size_b - apart) / 2 >= _shared(size_a, size_b, threshold)
    )


def _shared(size_a: Column, size_b: Column, threshold: float) -> Column:
    """Words that sets of these sizes share at the threshold, at least."""
    return (size_a + size_b) * F.lit(threshold / (1 + threshold)) - 1e-6


def _leaders(lines: DataFrame, threshold: float) -> DataFrame:
    """For each line of a crowded group the most alike of some first lines: line_id, other, parts.

    The parts (see ``_key``) are those of the texts in which the two lines stand.

    In a large group of similar lines nearly every line resembles one of the
    first. Finding that one takes a step per line; only lines without such a
    match have to meet the whole group. Lines are grouped by their anchors,
    which similar sets share, and by lanes, so that there are several first
    lines to choose from. Lines of small groups are left to the join that
    compares all, and are not moved here.
    """
    keyed = lines.withColumn("anchor", F.explode(F.array(*ANCHORS)))
    lane = F.pmod("line_id", F.lit(LANES)).alias("lane")
    crowded = keyed.groupBy("anchor", lane).count().where(F.col("count") >= CROWDED).select("anchor").distinct()
    keyed = keyed.join(stored(crowded, "line_dedup_crowded"), "anchor")
    first = keyed.groupBy("anchor", lane).agg(F.min(F.struct("place", "line_id", "size", "bits_a", "bits_b")).alias("b")).select("anchor", "b.*")
    a, b = keyed.alias("a"), first.alias("b")
    apart = sum(F.bit_count(F.col(f"a.{x}").bitwiseXOR(F.col(f"b.{x}"))) for x in ("bits_a", "bits_b"))
    return (
        a.join(b, (F.col("a.anchor") == F.col("b.anchor")) & (F.col("b.place") < F.col("a.place")) & _may_match("a", "b", threshold))
        .groupBy("a.line_id")
        .agg(F.min(F.struct(apart.alias("apart"), F.col("b.line_id").alias("other"), F.array("a.place.part", "b.place.part").alias("parts"))).alias("best"))
        .select("line_id", "best.other", "best.parts")
    )


def _candidates(lines: DataFrame, threshold: float) -> DataFrame:
    """Pairs of lines that share a word of their prefixes and pass all filters.

    If the words of two sets are ordered alike, sets at the threshold share one
    among the first few; how far back it stands bounds what else they share.
    Pairs of two lines that both have a match already are left out.

    Lines meet by word and class of size, as sets of very different sizes cannot
    reach the threshold. The sizes of a pair are in one class or in neighbouring
    ones, so each line also stands in the next class, for the larger lines
    there. With those it shares most of its words, so fewer of its first will do.
    """
    step = math.log(1 / threshold) + 1e-6
    size_class = F.floor(F.log("size") / step)
    spare = F.col("size") - _shared(F.col("size"), F.exp((size_class + 1) * step), threshold)
    again = F.slice("prefix", 1, F.greatest(F.floor(spare) + 1, F.lit(0)).cast("int"))
    kept = ["line_id", "open", "size", "bits_a", "bits_b"]
    words = lines.select(*kept, size_class.alias("class"), F.size("prefix").alias("n"), F.posexplode(F.concat("prefix", again)).alias("at", "word"))
    next_ = F.col("at") >= F.col("n")
    words = words.select(
        *kept,
        F.hash("word", F.col("class") + next_.cast("int")).alias("key"),
        (F.col("size") - F.col("at") + F.when(next_, F.col("n")).otherwise(0)).alias("rest"),
    )
    return (
        words.alias("a")
        .join(
            words.alias("b"),
            (F.col("a.key") == F.col("b.key"))
            & (F.col("a.line_id") < F.col("b.line_id"))
            & (F.col("a.open") | F.col("b.open"))
            & (F.least("a.rest", "b.rest") >= _shared(F.col("a.size"), F.col("b.size"), threshold))
            & _may_match("a", "b", threshold),
        )
        .select(F.col("a.line_id").alias("line_id"), F.col("b.line_id").alias("other"))
        .distinct()
    )


def _verified(docs: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose whole word sets have the similarity.

    If the pairs tell in which texts their lines stand, only those are read for words.
    """
    spark, parts = docs.sparkSession, None
    if "parts" in pairs.columns:
        parts = spark.sparkContext.broadcast(bitfilter.build(pairs.select(F.explode("parts").alias("part")), F.col("part")))
    ids = pairs.select(F.explode(F.array("line_id", "other")).alias("line_id"))
    wanted = spark.sparkContext.broadcast(bitfilter.build(ids, F.col("line_id")))
    sets = docs.select("text", "part").mapInArrow(partial(_sets, wanted=wanted, parts=parts), "line_id long, words array<long>")
    sets = ids.distinct().join(sets, "line_id").dropDuplicates(["line_id"])
    return (
        pairs.join(sets, "line_id")
        .join(sets.select(F.col("line_id").alias("other"), F.col("words").alias("others")), "other")
        .where(F.size(F.array_intersect("words", "others")) >= _shared(F.size("words"), F.size("others"), threshold))
        .select("line_id", "other")
    )


def _key() -> dict[str, Column]:
    """What tells documents apart, also without an id or with a repeated one: the id, and a 64-bit hash of the text and its length in bytes."""
    return {"doc": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "part": F.xxhash64("text", F.octet_length("text"))}


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Lines to remove: doc, part (see ``_key``) and lines, a list of line numbers.

    A line goes if its set of words has a Jaccard similarity of at least
    ``threshold`` with that of any earlier line, by doc_id and line number.
    """
    spark, keyed = docs.sparkSession, docs.select(*(x.alias(name) for name, x in _key().items()), "text")
    ranks = spark.sparkContext.broadcast(_rarity(docs))

    place = F.struct("doc", "line", "part")
    others = ["size", "bits_a", "bits_b", *ANCHORS, "prefix"]
    lines = stored(
        keyed.mapInArrow(partial(_sketch, ranks=ranks, threshold=threshold), SKETCH)
        .repartition("line_id")  # few lines stand twice in a task, so sorting them there first gains nothing
        .groupBy("line_id")
        .agg(F.min(F.struct(place.alias("place"), *others)).alias("first"), ((F.count("*") > 1) | F.bool_or("again")).alias("repeated"))
        .select("line_id", "repeated", "first.*"),
        "line_dedup_lines",
    )
    like_first = _verified(keyed, stored(_leaders(lines, threshold), "line_dedup_leaders"), threshold).select("line_id").distinct()
    like_first = stored(like_first.withColumn("matched", F.lit(True)), "line_dedup_matched")
    open_ = lines.join(like_first, "line_id", "left").withColumn("open", F.col("matched").isNull())
    pairs = _verified(keyed, stored(_candidates(open_, threshold), "line_dedup_pairs"), threshold)

    later = (
        pairs.select(F.struct("line_id", "other").alias("pair"), F.explode(F.array("line_id", "other")).alias("line_id"))
        .join(lines.select("line_id", "place"), "line_id")
        .groupBy("pair")
        .agg(F.max(F.struct("place", "line_id")).alias("last"))
        .select("last.line_id")
    )
    matched = later.unionAll(like_first.select("line_id")).distinct().withColumn("matched", F.lit(True))
    # Lines that stand once and resemble no other always stay. The rest is written,
    # so that the join below has two plain sides and a hot line can be split.
    firsts = lines.select("line_id", "place", "repeated").join(matched, "line_id", "left").where(F.col("repeated") | F.col("matched").isNotNull())
    firsts = stored(firsts.drop("repeated"), "line_dedup_firsts")
    wanted = spark.sparkContext.broadcast(bitfilter.build(firsts, F.col("line_id")))
    return (
        keyed.mapInArrow(partial(_places, wanted=wanted), "line_id long, doc long, part long, line int")
        .join(firsts, "line_id")
        .where(F.col("matched").isNotNull() | (place != F.col("place")))
        .groupBy("doc", "part")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python a few megabytes at a time, which takes half the time of large batches."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "4m")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the lines that repeat or resemble an earlier line.

    Adds removed, the numbers (from 0) of the lines taken out of each text. A
    line is compared as its set of words; see ``repeated_lines`` for which go.
    Lines without a word always stay.

    A null or empty text stays as it is. Documents without a doc_id come last.
    Exact repeated rows count as one document and are treated alike. Other
    columns pass through; one named removed is replaced. An empty table gives
    an empty result.
    """
    docs = docs.drop("removed")
    with _small_batches(docs.sparkSession):
        gone = stored(repeated_lines(docs, threshold), "line_dedup_removed")
    keyed = docs.withColumns({f"_{name}": x for name, x in _key().items()})
    removed = F.coalesce("lines", F.array().cast("array<int>"))
    # The split text is bound to a name, so that it is made once for each text.
    rebuilt = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed), lambda i: F.get(lines, i)), "\n"
        ),
    )[0]
    return keyed.join(gone, (F.col("_doc") == F.col("doc")) & (F.col("_part") == F.col("part")), "left").select(
        *(F.when(F.size(removed) > 0, rebuilt).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns),
        removed.alias("removed"),
    )
