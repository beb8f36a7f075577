"""Quality rules applied as a short-circuit cascade, cheapest rejections first."""

from __future__ import annotations

import sys
import time
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.wordhash import range_hashes, slices, split_words, text_bytes, windows

# Documents whose rule costs are measured, about; they only decide the order in
# which rules run, never which documents are rejected.
SAMPLE_ROWS = 2000


COUNTS = {"n_words", "word_chars", "n_symbols", "dup_lines", "n_repeat_words", "letters", "n_exclamations"}


_ASCII_CAPITAL = np.zeros(256, bool)
_ASCII_CAPITAL[65:91] = True
_ASCII_LETTER = _ASCII_CAPITAL | np.roll(_ASCII_CAPITAL, 32)


@cache
def letter_kinds() -> np.ndarray:
    """For every code point: 2 for a capital, 1 for another letter, 0 for the rest."""
    kinds = {"Lu": 2, "Lt": 2, "Ll": 1, "Lm": 1, "Lo": 1}
    return np.fromiter((kinds.get(unicodedata.category(chr(i)), 0) for i in range(sys.maxunicode + 1)), np.int8)


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and code points of the characters beyond ASCII in UTF-8 bytes."""
    at = np.flatnonzero(data >= 0xC0)
    lead, *more = (np.append(data, [0, 0, 0])[at + i].astype(np.int32) for i in range(4))
    a, b, c = (x & 0x3F for x in more)
    two, three = (lead & 0x1F) << 6 | a, (lead & 0x0F) << 12 | a << 6 | b
    four = (lead & 0x07) << 18 | a << 12 | b << 6 | c
    return at, np.minimum(np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, four)), sys.maxunicode)


class Texts:
    """Texts of a batch and what rules measure on them, computed when first asked for."""

    def __init__(self, column: pa.Array):
        self.column = column
        self.data, self.bounds = text_bytes(column)

    def take(self, rows: np.ndarray) -> Texts:
        """Some of the texts, with the counts already made."""
        out = Texts(self.column.take(pa.array(rows)))
        out.__dict__.update({k: v[rows] for k, v in self.__dict__.items() if k in COUNTS})
        return out

    def per_text(self, marked: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each text."""
        total = np.concatenate([[0], np.cumsum(marked)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    @cached_property
    def words(self):
        return split_words(self.data, self.bounds)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.first)

    @cached_property
    def word_chars(self) -> np.ndarray:
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[self.words.start] += 1
        inside[self.words.end[self.words.end < len(inside)]] -= 1
        return self.per_text((np.cumsum(inside[:-1]) > 0) & ((self.data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.per_text(np.isin(self.data, np.frombuffer(b"#*$%&|<>", np.uint8)))

    @cached_property
    def dup_lines(self) -> np.ndarray:
        """Two columns: lines with a word that equal an earlier line of the text, and words in lines that it has twice or more."""
        starts = np.unique(np.concatenate([self.bounds[:-1], np.flatnonzero(self.data == 10) + 1]))
        starts = starts[starts < len(self.data)]
        if not len(starts):
            return np.zeros((len(self.bounds) - 1, 2), np.int64)
        stops = np.concatenate([starts[1:], [len(self.data)]])
        owner = np.searchsorted(self.bounds, starts, "right") - 1
        stops = stops - (self.data[stops - 1] == 10)
        n_words = np.searchsorted(self.words.start, stops) - np.searchsorted(self.words.start, starts)
        worded = n_words > 0
        owner, n_words, lines = owner[worded], n_words[worded], range_hashes(self.data, starts[worded], stops[worded])
        order = np.lexsort((lines, owner))
        owner, n_words, lines = owner[order], n_words[order], lines[order]
        again = np.zeros(len(lines) + 1, bool)
        again[1:-1] = (lines[1:] == lines[:-1]) & (owner[1:] == owner[:-1])
        counts = [np.bincount(owner, x, len(self.bounds) - 1) for x in (again[:-1], n_words * (again[:-1] | again[1:]))]
        return np.stack(counts, 1).astype(np.int64)

    @property
    def n_dup_lines(self) -> np.ndarray:
        return self.dup_lines[:, 0]

    @property
    def n_dup_line_words(self) -> np.ndarray:
        return self.dup_lines[:, 1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words that stand in a 3-word window which the text has twice or more."""
        grams, first = windows(self.words, 3)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.lexsort((grams, owner))
        same = (grams[order][1:] == grams[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        repeated = np.zeros(len(grams), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        at = np.flatnonzero(repeated)
        at = at + self.words.first[:-1][owner[at]] - first[:-1][owner[at]]  # the window's first word
        covered = np.zeros(len(self.words.hashes) + 1, np.int64)
        for i in range(3):
            covered[at + i] = 1
        total = np.concatenate([[0], np.cumsum(covered[:-1])])
        return total[self.words.first[1:]] - total[self.words.first[:-1]]

    @cached_property
    def letters(self) -> np.ndarray:
        """Letters of any script, and the capitals among them, as two columns."""
        at, points = code_points(self.data)
        kinds = letter_kinds()[points]
        owner = np.searchsorted(self.bounds, at, "right") - 1
        ascii_letters = self.per_text(_ASCII_LETTER[self.data]), self.per_text(_ASCII_CAPITAL[self.data])
        return np.stack([n + np.bincount(owner[kinds >= kind], minlength=len(n)) for kind, n in enumerate(ascii_letters, 1)], 1)

    @cached_property
    def n_exclamations(self) -> np.ndarray:
        return self.per_text(self.data == 33)


Rule = Callable[[Texts], np.ndarray]

# Each rule returns which texts it rejects.
BASE: dict[str, Rule] = {
    "few_words": lambda t: t.n_words < 50,
    "repeated_words": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
}
RULES: dict[str, Rule] = {
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "word_length": lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words),
    "repeated_lines": lambda t: 10 * t.n_dup_line_words > 3 * t.n_words,
    "capitals": lambda t: 2 * t.letters[:, 1] > t.letters[:, 0],
    "exclamations": lambda t: 5 * t.n_exclamations > t.n_words,
}


def _measure(batches: Iterator[pa.RecordBatch], rules: dict[str, Rule]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cut in slices(batch.column(0)):
            for name, rule in rules.items():
                texts = Texts(batch.column(0)[cut])
                start = time.perf_counter()
                rejected = int(rule(texts).sum())
                yield pa.record_batch([[name], [time.perf_counter() - start], [rejected]], ["rule", "seconds", "rejected"])


def order_rules(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> list[str]:
    """Rule names by rejected documents per second of work, most first.

    Both are measured on a random sample of about ``sample_rows`` documents.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    found = (
        docs.select("text")
        .sample(share, seed)
        .mapInArrow(partial(_measure, rules=rules), "rule string, seconds double, rejected long")
        .groupBy("rule")
        .agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
        .collect()
    )
    gain = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in found}
    return sorted(rules, key=lambda name: -gain.get(name, 0.0))


def passes(texts: Texts, rules: list[Rule]) -> np.ndarray:
    """Which texts no rule rejects; each rule sees only what those before it left."""
    kept = np.zeros(len(texts.column), bool)
    rows = np.arange(len(kept))
    for rule in rules:
        stay = np.flatnonzero(~rule(texts))
        if len(stay) < len(rows):
            rows, texts = rows[stay], texts.take(stay)
    kept[rows] = True
    return kept


def _score(batches: Iterator[pa.RecordBatch], rules: list[Rule]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cut in slices(batch.column(1)):
            part = batch.slice(cut.start, cut.stop - cut.start)
            texts = Texts(part.column(1))
            counts = [texts.n_words, texts.word_chars, texts.n_symbols, texts.n_dup_lines, texts.n_repeat_words]
            failed = np.any([rule(texts) for rule in BASE.values()], axis=0)
            kept = _verdict(texts, failed, rules)
            yield pa.record_batch([part.column(0), *(pa.array(x.astype(np.int64)) for x in counts), pa.array(failed), pa.array(kept)], SCORES)


def _verdict(texts: Texts, failed: np.ndarray, rules: list[Rule]) -> np.ndarray:
    good = np.flatnonzero(~failed)
    kept = np.zeros(len(failed), bool)
    kept[good] = passes(texts.take(good), rules)
    return kept


def _filter(batches: Iterator[pa.RecordBatch], rules: list[Rule]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for cut in slices(texts):
            kept = passes(Texts(texts[cut]), [*BASE.values(), *rules])
            yield batch.slice(cut.start, cut.stop - cut.start).filter(pa.array(kept))


SCORES = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]


def score(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """Counts and verdict of every document, one row per row of ``docs``.

    Columns: doc_id; n_words; word_chars (code points in words); n_symbols
    (characters #*$%&|<>); n_dup_lines (lines with a word that equal an earlier
    line); n_repeat_words (words in 3-word windows that the text has twice or
    more); base_failed (under 50 words, or more than half of them repeated);
    kept (false if base_failed, else whether every rule lets it pass).

    A null text counts as empty and fails. Repeated rows get equal rows, a null
    doc_id stays null, and other columns are not read. An empty table gives an
    empty result. The order of the rules never changes a verdict.
    """
    ordered = [rules[name] for name in order_rules(docs, rules)]
    return docs.select("doc_id", "text").mapInArrow(
        partial(_score, rules=ordered),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean",
    )


def keep_good(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and all others, columns unchanged.

    The base rules stand in the cascade as well, in front.
    """
    ordered = [rules[name] for name in order_rules(docs, rules)]
    return docs.mapInArrow(partial(_filter, rules=ordered), docs.schema)
