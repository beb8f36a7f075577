"""Byte-level BPE by dynamic programming over prefixes, and its inverse.

The encoding of a byte string is determined by the last token of each of its
prefixes: exactly one token that ends a prefix can stand there, namely the one
that is compatible with the last token of the prefix before it. So each byte
costs one step, an encoding is extended by going on from its last byte, and
after an edit only the bytes from there on are visited, until the last tokens
agree with the old ones again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimflow.llm.wordhash import RangeHasher, range_hashes, slices, take_runs, text_bytes

# How the vocabularies of this family split a text before encoding. ``split_pieces``
# does the same for many texts at once.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

# Size of the tables that find a token by its hash.
SLOT_BITS = 20

# Encoded pieces that a Python process remembers.
REMEMBERED = 300_000

# Pieces encoded together, and rows decoded together.
PIECES = 8_000
DECODED_ROWS = 500


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token and rank on each line), by rank."""
    lines = spark.read.text(path if "://" in path else f"file://{path}").collect()
    pairs = [r["value"].split() for r in lines if r["value"].strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class Vocabulary:
    """Tokens by rank, with the pair that each one is merged from."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.lengths = np.array([len(t) for t in tokens])
        self.longest = int(self.lengths.max())
        self.left, self.right = np.arange(len(tokens)), np.arange(len(tokens))
        for i, token in enumerate(tokens):
            if len(token) > 1:
                self.left[i], self.right[i] = self._last_merge(token, i)
        merged = np.flatnonzero(self.left != np.arange(len(tokens)))
        keys = (self.left[merged] << 32) | self.right[merged]
        order = np.argsort(keys)
        self.pairs, self.pair_ranks = keys[order], merged[order]
        flat = np.frombuffer(b"".join(tokens), np.uint8)
        ends = np.cumsum(self.lengths)
        hashes = range_hashes(flat, ends - self.lengths, ends)
        self.hashes, self.slots, open_ = hashes, [], np.arange(len(tokens))
        while len(open_):  # tokens whose slot is taken go to the next table
            table = np.full(1 << SLOT_BITS, -1, np.int32)
            table[self._slot(hashes[open_], len(self.slots))[::-1]] = open_[::-1]
            open_ = open_[table[self._slot(hashes[open_], len(self.slots))] != open_]
            self.slots.append(table)

    @staticmethod
    def _slot(hashes: np.ndarray, table: int) -> np.ndarray:
        return (hashes * np.uint64(2 * table + 1)) >> np.uint64(64 - SLOT_BITS)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of the token with each hash, or -1."""
        rank = self.slots[0][self._slot(hashes, 0)]
        for table in range(1, len(self.slots)):
            other = np.flatnonzero((rank >= 0) & (self.hashes[rank] != hashes))
            rank[other] = self.slots[table][self._slot(hashes[other], table)]
        rank[self.hashes[rank] != hashes] = -1
        return rank

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        """The two tokens left when all lower merges within ``token`` are done."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], rank))
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE leaves token a beside token b, for each pair.

        Both tokens are taken apart again, latest merge first. If at any time
        the parts that touch could have merged before the next merge that did
        happen, the pair would not have come about.
        """
        ok = np.ones(len(a), bool)
        rows, a, b = np.arange(len(a)), a.copy(), b.copy()
        until = np.full(len(a), len(self.tokens))  # rank of the merge undone last
        while len(rows):
            key = (a << 32) | b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            # At equal rank the leftmost merge comes first: one inside a.
            joined = (self.pairs[at] == key) & (self.pair_ranks[at] < until)
            ok[rows[joined]] = False
            whole_a, whole_b = self.right[a] == a, self.right[b] == b
            go = ~joined & ~(whole_a & whole_b)
            rows, a, b, until, whole_a, whole_b = (x[go] for x in (rows, a, b, until, whole_a, whole_b))
            # A merge in b at the same rank as one in a happens later, so undo it first.
            undo_b = ~whole_b & (whole_a | (b >= a))
            until = np.where(undo_b, b + 1, a)
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
        return ok

    def advance(self, data: np.ndarray, last: np.ndarray, starts: np.ndarray, begin: np.ndarray, stops: np.ndarray) -> None:
        """Set ``last`` for the bytes ``begin:stop`` of the pieces ``data[start:stop]``.

        ``last[i]`` is the last token of the prefix that byte i ends. All pieces
        go forward together, one byte at a step.
        """
        order = np.argsort(begin - stops, kind="stable")
        starts, begin, stops = starts[order], begin[order], stops[order]
        lengths = stops - begin
        hasher = RangeHasher(data)
        for step in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(-lengths, -step))
            at = begin[:live] + step
            reach = np.minimum(at - starts[:live] + 1, self.longest)
            owner = np.repeat(np.arange(live), reach)
            span = np.arange(len(owner)) - np.repeat(np.cumsum(reach) - reach, reach) + 1
            end = at[owner] + 1
            rank = self.find(hasher.of(end - span, end))
            hit = np.flatnonzero(rank >= 0)[::-1]  # the longest token of each prefix first
            while len(hit):
                heads = np.ones(len(hit), bool)
                heads[1:] = owner[hit[1:]] != owner[hit[:-1]]
                tried = hit[heads]
                token, before = rank[tried].astype(np.int64), at[owner[tried]] - span[tried]
                fits = before < starts[owner[tried]]  # the token is the whole prefix
                inner = np.flatnonzero(~fits)
                fits[inner] = self.compatible(last[before[inner]], token[inner])
                last[at[owner[tried[fits]]]] = token[fits]
                hit = hit[~heads]
                hit = hit[last[at[owner[hit]]] < 0]

    def encode_all(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces ``data[start:stop]``, in one array, and where each piece's begin."""
        last = np.full(len(data), -1, np.int64)
        self.advance(data, last, starts, starts, stops)
        rows, at, steps = np.arange(len(starts)), stops - 1, [(np.zeros(0, np.int64),) * 2]
        while len(rows):  # one token of every piece at a step, from its end
            token = last[at]
            steps.append((rows, token))
            at = at - self.lengths[token]
            go = at >= starts[rows]
            rows, at = rows[go], at[go]
        owner, token = (np.concatenate([s[i] for s in reversed(steps)]) for i in (0, 1))
        order = np.argsort(owner, kind="stable")
        return token[order].astype(np.int32), np.searchsorted(owner[order], np.arange(len(starts) + 1))


class Encoding:
    """An encoded byte string that can grow and be edited.

    Holds the last token of every prefix, so that only new bytes, and those
    after an edit whose last tokens change, are visited.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", np.zeros(0, np.int64)
        self.append(data)

    def _advance(self, begin: int, stop: int) -> None:
        self.last[begin:stop] = -1
        data = np.frombuffer(self.data[:stop], np.uint8)
        self.vocabulary.advance(data, self.last, np.array([0]), np.array([begin]), np.array([stop]))

    def append(self, more: bytes) -> None:
        begin, self.data = len(self.data), self.data + more
        self.last = np.concatenate([self.last, np.full(len(more), -1)])
        self._advance(begin, len(self.data))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes ``start:stop``; returns how many bytes were visited."""
        self.data = self.data[:start] + new + self.data[stop:]
        old = self.last[stop:]
        at = start + len(new)
        self.last = np.concatenate([self.last[:start], np.full(len(new), -1), old])
        self._advance(start, at)
        step = self.vocabulary.longest
        while at < len(self.data):
            to = min(at + step, len(self.data))
            before = self.last[at:to].copy()
            self._advance(at, to)
            # A last token depends on those up to a token's length before it.
            agrees = (self.last[at:to] == before).all()
            at = to
            if agrees:
                break
        return at - start

    def tokens(self) -> list[int]:
        out, at = [], len(self.data) - 1
        while at >= 0:
            out.append(int(self.last[at]))
            at -= self.vocabulary.lengths[out[-1]]
        return out[::-1]


@cache
def _character_classes() -> np.ndarray:
    """Of every code point: 0 letter, 1 number, 2 other, 3 white space."""
    out = np.full(0x110000, 2, np.uint8)
    points = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((0, r"\p{L}+"), (1, r"\p{N}+"), (3, r"\s+")):
        for run in regex.finditer(pattern, points):
            out[run.start() : run.end()] = kind
    return out


def split_pieces(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of the texts ``data[bounds[i]:bounds[i + 1]]`` begin."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _character_classes()[points]
    text = np.zeros(len(points) + 3, bool)  # where texts begin; past the end as well
    text[np.searchsorted(at, bounds)] = True
    text[len(points) :] = True
    begins = text.copy()
    begins[1 : len(points)] |= kind[1:] != kind[:-1]
    runs = begins.copy()
    # The last of some blanks before a word stands alone, or joins the word if it is a space.
    word = np.flatnonzero(begins[1 : len(points)] & ~text[1 : len(points)] & (kind[1:] != 3) & (kind[:-1] == 3)) + 1
    begins[word - 1] = True
    begins[word[points[word - 1] == 0x20]] = False
    # An apostrophe by itself takes an English ending with it.
    mark = np.flatnonzero(begins[: len(points)] & (points == ord("'")) & runs[1 : len(points) + 1] & ~text[1 : len(points) + 1])
    padded = np.concatenate([points, np.zeros(3, np.uint32)])
    for ending in ENDINGS:
        has = np.ones(len(mark), bool)
        for i, letter in enumerate(ending):
            has &= (padded[mark + 1 + i] == ord(letter)) & ~text[mark + 1 + i]
        begins[mark[has] + 1] = False
        begins[mark[has] + 1 + len(ending)] = True
    return at[begins[: len(points)]]


def _encode(batches: Iterator[pa.RecordBatch], tokens, column: str) -> Iterator[pa.RecordBatch]:
    vocabulary, known = _vocabulary(tokens)
    for batch in batches:
        for cut in slices(batch.column(column)):
            part = batch.slice(cut.start, cut.stop - cut.start)
            data, bounds = text_bytes(part.column(column))
            starts = split_pieces(data, bounds)
            stops = np.concatenate([starts[1:], [len(data)]])[: len(starts)]
            distinct, example, which = np.unique(RangeHasher(data).of(starts, stops), return_index=True, return_inverse=True)
            keys = distinct.tolist()
            if len(known) > REMEMBERED:  # go on with those that are in use
                used = {key: known[key] for key in keys if key in known}
                known.clear()
                known.update(used)
            new = np.array([i for i, key in enumerate(keys) if key not in known], np.int64)
            new = new[np.argsort((stops - starts)[example[new]], kind="stable")]
            for low in range(0, len(new), PIECES):
                some = new[low : low + PIECES]
                ids, first = _encode_ranges(vocabulary, data, starts[example[some]], stops[example[some]])
                raw = ids.tobytes()
                known.update((keys[k], raw[4 * a : 4 * b]) for k, a, b in zip(some, first[:-1].tolist(), first[1:].tolist(), strict=True))
            found = [known[key] for key in keys]
            first = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int64)
            ids, ends = take_runs(np.frombuffer(b"".join(found), np.int32), first, which)
            offsets = ends[np.searchsorted(starts, bounds)].astype(np.int32)
            yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(offsets, ids)], [*part.schema.names, "ids"])


def _encode_ranges(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode some byte ranges, laid side by side."""
    at = np.concatenate([[0], np.cumsum(stops - starts)])
    flat = data[np.arange(at[-1]) + np.repeat(starts - at[:-1], stops - starts)]
    return vocabulary.encode_all(flat, at[:-1], at[1:])


_VOCABULARIES: dict[str, tuple[Vocabulary, dict[int, bytes]]] = {}


def _vocabulary(tokens) -> tuple[Vocabulary, dict[int, bytes]]:
    """A vocabulary and the pieces encoded with it, kept by each Python process."""
    name, ordered = tokens.value
    if name not in _VOCABULARIES:
        _VOCABULARIES.clear()
        _VOCABULARIES[name] = Vocabulary(ordered), {}
    return _VOCABULARIES[name]


def _share(spark: SparkSession, ranks_path: str):
    """Send the tokens to the executors, with a name made from them."""
    tokens = read_ranks(spark, ranks_path)
    return spark.sparkContext.broadcast((hashlib.sha256(b"\n".join(tokens)).hexdigest(), tokens))


def encode(docs: DataFrame, ranks_path: str, column: str = "text") -> DataFrame:
    """``docs`` with the column ids, the token ids of each whole text.

    Each match of the split pattern is encoded by itself; there are no special
    tokens. Null and empty texts get an empty list. Rows are independent, so
    ties, repeated rows and null ids have no effect; a column named ids is
    replaced. An empty table gives an empty result.
    """
    docs = docs.drop("ids")
    tokens = _share(docs.sparkSession, ranks_path)
    schema = T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(partial(_encode, tokens=tokens, column=column), schema)


def _decode(batches: Iterator[pa.RecordBatch], tokens) -> Iterator[pa.RecordBatch]:
    vocabulary, _ = _vocabulary(tokens)
    first = np.concatenate([[0], np.cumsum(vocabulary.lengths)])
    flat = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
    for batch in batches:
        for low in range(0, batch.num_rows, DECODED_ROWS):
            part = batch.slice(low, DECODED_ROWS)
            lists = part.column("ids")
            bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
            data, ends = take_runs(flat, first, lists.flatten().to_numpy(zero_copy_only=False))
            offsets = pa.py_buffer(ends[bounds].astype(np.int64))
            texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, offsets, pa.py_buffer(data)])
            texts = pc.if_else(lists.is_valid(), texts, None).cast(pa.binary())
            yield pa.record_batch([*part.columns, texts], [*part.schema.names, "decoded"])


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with the column decoded, the bytes that its ids stand for.

    A null list gives null; a column named decoded is replaced.
    """
    encoded = encoded.drop("decoded")
    tokens = _share(encoded.sparkSession, ranks_path)
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())])
    return encoded.mapInArrow(partial(_decode, tokens=tokens), schema)
