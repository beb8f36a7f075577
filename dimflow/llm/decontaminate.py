"""Documents that hold passages of a benchmark, found with suffix arrays of the documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from dimflow.llm.store import stored
from dimflow.llm.terms import number_terms, row_blocks, split_terms
from dimflow.llm.wordhash import slices, take_runs

# Text bytes of documents in one suffix array, and characters of benchmark
# texts that are searched in one pass over the documents.
SHARD_BYTES = 4 << 20
PASS_CHARS = 4 << 20

OVERLAP = "struct<n_words: long, n_hit: long, items: array<string>, passages: array<struct<start: long, n_words: long>>>"


class Passages(NamedTuple):
    """Every different window of the benchmark's words, as word numbers."""

    ids: dict[bytes, int]
    words: np.ndarray  # one window a row; short ones end in zeros
    lengths: np.ndarray
    items: np.ndarray  # places in ``names`` of the items that hold window i:
    first: np.ndarray  # items[first[i]:first[i + 1]]
    names: list[str]  # item ids in order


def passages_of(items: list[tuple[object, str | None]], size: int) -> Passages | None:
    """Windows of ``size`` words of (item_id, text) pairs; a shorter text is one window."""
    ids: dict[bytes, int] = {}
    names = sorted({str(i) for i, _ in items if i is not None})
    place = {name: i for i, name in enumerate(names)}
    windows, owners = [], []
    for item_id, text in items:
        words = np.array([ids.setdefault(w, len(ids) + 1) for w in split_terms(text)], np.int32)
        if len(words):
            padded = np.pad(words, (0, max(0, size - len(words))))
            windows.append(np.lib.stride_tricks.sliding_window_view(padded, size))
            owners.append(np.full(len(windows[-1]), place.get(str(item_id), -1) if item_id is not None else -1))
    if not windows:
        return None
    distinct, which = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)], 1), axis=0)
    pairs = pairs[pairs[:, 1] >= 0]
    first = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
    return Passages(ids, distinct, (distinct > 0).sum(axis=1), pairs[:, 1], first, names)


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` in the order of the ``depth`` words that begin there.

    Starts with as many words as one number holds; each step then ranks
    suffixes by pairs of earlier ranks, which doubles the length compared.
    """
    bits = int(words.max(initial=1)).bit_length()
    reach = min(depth, 62 // bits)
    key = np.zeros(len(words), np.int64)
    for i in range(reach):
        key = (key << bits) | _ahead(words, i)
    while reach < depth:
        rank = np.unique(key, return_inverse=True)[1] + 1
        key = rank * (len(words) + 2) + _ahead(rank, reach)
        reach *= 2
    return np.argsort(key, kind="stable")


def _bisect(words: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray, after: bool) -> np.ndarray:
    """First place in each range of suffixes whose word at ``depth`` is not below ``word`` (or is above)."""
    while (low < high).any():
        middle = (low + high) // 2
        seen = words[order[np.minimum(middle, len(order) - 1)] + depth]
        below = (low < high) & (seen <= word if after else seen < word)
        high = np.where((low < high) & ~below, middle, high)
        low = np.where(below, middle + 1, low)
    return low


def find(words: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """(window, position in ``words``) of every occurrence of every window."""
    size = passages.words.shape[1]
    # Only runs of benchmark words as long as the shortest window can match.
    edges = np.flatnonzero(np.diff(np.concatenate([[0], words > 0, [0]])))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= passages.lengths.min()
    kept, _ = take_runs(np.arange(len(words)), np.stack([starts, ends + 1], 1).ravel(), 2 * np.flatnonzero(long))
    text = words[kept]
    order = suffix_array(text, size)
    text = np.concatenate([text, np.zeros(size, text.dtype)])
    which = np.arange(len(passages.words))
    low, high = np.zeros(len(which), np.int64), np.full(len(which), len(order))
    done = []
    for depth in range(size):
        word = passages.words[which, depth]
        low, high = (_bisect(text, order, low, high, depth, word, after) for after in (False, True))
        found = low < high
        ended = found & (passages.lengths[which] == depth + 1)
        done.append((which[ended], low[ended], high[ended]))
        found &= ~ended
        which, low, high = which[found], low[found], high[found]
    which, low, high = (np.concatenate(x) for x in zip(*done, strict=True))
    at, _ = take_runs(order, np.stack([low, high], 1).ravel(), 2 * np.arange(len(which)))
    return np.repeat(which, high - low), kept[at]


def _overlaps(texts: pa.Array, before: list[dict | None], passages: Passages) -> list[dict]:
    """What each text shares with the benchmark, together with what it shared ``before``."""
    words, first = number_terms(texts, passages.ids)
    window, at = find(words, passages)
    # +1 where a passage begins, -1 behind it: words with a positive sum are hit.
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + passages.lengths[window], -1)
    doc = np.searchsorted(first, at, "right") - 1
    for i, known in enumerate(before):
        for run in known["passages"] if known else ():
            steps[first[i] + run["start"]] += 1
            steps[first[i] + run["start"] + run["n_words"]] -= 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(steps) > 0])))
    starts, ends = edges[::2], edges[1::2]
    run_doc = np.searchsorted(starts, first)
    order = np.argsort(doc, kind="stable")
    doc_windows = np.searchsorted(doc[order], np.arange(len(texts) + 1))
    out = []
    for i, known in enumerate(before):
        runs = slice(run_doc[i], run_doc[i + 1])
        names = set(known["items"]) if known else set()
        mine = np.unique(window[order[doc_windows[i] : doc_windows[i + 1]]])
        if len(mine):
            names.update(passages.names[x] for x in np.unique(take_runs(passages.items, passages.first, mine)[0]))
        out.append(
            {
                "n_words": int(first[i + 1] - first[i] - 1),
                "n_hit": int((ends[runs] - starts[runs]).sum()),
                "items": sorted(names),
                "passages": [{"start": int(a - first[i]), "n_words": int(b - a)} for a, b in zip(starts[runs], ends[runs], strict=True)],
            }
        )
    return out


_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("passages", pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64())]))),
    ]
)


def _scan(batches: Iterator[pa.RecordBatch], passages, text: int, carried: int) -> Iterator[pa.RecordBatch]:
    """Column ``text`` is searched, the next one holds earlier overlaps; the first ``carried`` ones are returned."""
    for batch in batches:
        for cut in slices(batch.column(text), SHARD_BYTES):
            part = batch.slice(cut.start, cut.stop - cut.start)
            found = _overlaps(part.column(text), part.column(text + 1).to_pylist(), passages.value)
            yield pa.record_batch([*part.columns[:carried], pa.array(found, _ARROW)], [*part.schema.names[:carried], part.schema.names[text + 1]])


def _free_name(name: str, taken: list[str]) -> str:
    return name if name not in taken else _free_name(name + "_", taken)


def find_overlaps(docs: DataFrame, items: DataFrame, size: int = 10, keep: list[str] | None = None) -> DataFrame:
    """What every document shares word for word with the benchmark ``items``.

    ``docs`` has text, ``items`` has item_id and text. A window is ``size``
    words of an item in a row, or a whole item of fewer words. Returns one row
    per document: the columns ``keep`` (all by default) and the struct overlap:
    n_words, n_hit (words inside any occurrence of a window), items (their ids
    as sorted strings) and passages (the longest runs of hit words, by first
    word and length).

    Each task sorts the suffixes of a few megabytes of documents and looks up
    every window by binary search. Benchmarks too large for one pass are
    searched in several, each adding to what the ones before found.

    Null or blank texts have no words and overlap nothing. Repeated items and
    repeated documents count like any others; an item without an id marks
    words but is not listed. If no item has a word, nothing overlaps. A column
    of ``docs`` named overlap cannot be kept.
    """
    keep = [c for c in docs.columns if c != "overlap"] if keep is None else keep
    text, before = (_free_name(name, keep) for name in ("text_to_search", "overlap_before"))
    found = docs.select(*keep, F.col("text").alias(text), F.lit(None).cast(OVERLAP).alias(before))
    searched = False
    blocks = row_blocks(items.select("item_id", "text"), "text", PASS_CHARS)
    block = next(blocks, None)
    while block:
        following = next(blocks, None)
        passages = passages_of([(row["item_id"], row["text"]) for row in block], size)
        if passages is not None:
            if searched:
                found = stored(found, "benchmark_overlaps")
            found = found.select(*keep, text, F.col(text).alias("_"), before)
            shared = docs.sparkSession.sparkContext.broadcast(passages)
            # Only a further pass needs the text again.
            carried = len(keep) + (following is not None)
            schema = StructType(found.schema.fields[:carried]).add(before, DataType.fromDDL(OVERLAP))
            found = found.mapInArrow(partial(_scan, passages=shared, text=len(keep) + 1, carried=carried), schema)
            searched = True
        block = following
    overlap = F.col(before)
    if not searched:
        n_words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long")
        overlap = F.struct(n_words, F.lit(0), F.array(), F.array()).cast(OVERLAP)
    return found.select(*keep, overlap.alias("overlap"))


def remove_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    return find_overlaps(docs, items, size).where("overlap.n_hit = 0").drop("overlap")
