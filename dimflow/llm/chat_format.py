"""Conversations formatted for training, in windows of a token budget."""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A turn is "### role: text </turn>" and a line feed. Inside roles and texts a
# backslash stands before each of these strings, so that they never mark a turn.
OPEN, MIDDLE, CLOSE = "### ", ": ", " </turn>\n"
CONTROL = re.compile(r"\\|###|: |</turn>")
ESCAPED = re.compile(r"\\(\\|###|: |</turn>)")
TURN = re.compile(r"### ((?:\\.|[^\\])*?): ((?:\\.|[^\\])*?) </turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def spans(tokens: Iterable[int], budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """Windows (history from, new from, to) over turns of these sizes.

    Every turn is new in one window; a turn above the budget has a window to
    itself. Each later window repeats the latest turns whose sum is at most
    ``history``, as far as they leave room for the next new turn. Sizes are read
    up to the first turn after a window; only those of the window are kept.
    """
    held: deque[int] = deque()
    total = start = new = to = 0
    for size in tokens:
        if to > new and total + size > budget:
            yield start, new, to
            new = to
            while held and total > min(history, budget - size):
                total -= held.popleft()
                start += 1
        held.append(size)
        total += size
        to += 1
    if to > new:
        yield start, new, to


WINDOWS = "conv_id long, window int, text string, loss array<struct<start:int,stop:int>>, new_turn int, n_new int"
_WINDOWS = pa.schema(
    [("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()),
     ("loss", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("new_turn", pa.int32()), ("n_new", pa.int32())]
)


def windows_of(turns: Iterable[tuple[str, str, int]], budget: int, history: int, learn: str = "assistant") -> Iterator[dict]:
    """Format the turns (role, text, tokens) of one conversation.

    Turns are read as windows need them. Only the system turn, those of the
    current window and the one after it are held.
    """
    turns = iter(turns)
    head = list(islice(turns, 1))
    if head and head[0][0] != "system":
        turns, head = chain(head, turns), []
    held: deque[tuple[str, str, int]] = deque()
    first = 0  # number of the first turn held

    def sizes() -> Iterator[int]:
        for turn in turns:
            held.append(turn)
            yield turn[2]

    left = max(1, budget - sum(t[2] for t in head))
    windows = spans(sizes(), left, history)
    for n, (start, new, to) in enumerate(chain([next(windows, (0, 0, 0))], windows)):
        while first < start:
            held.popleft()
            first += 1
        parts, loss, at = [], [], 0
        for i, (role, text, _) in enumerate(chain(head, islice(held, to - start))):
            lead, body = OPEN + escape(role) + MIDDLE, escape(text)
            if role == learn and i - len(head) + start >= new:  # repeated targets are masked
                loss.append({"start": at + len(lead), "stop": at + len(lead) + len(body)})
            parts += [lead, body, CLOSE]
            at += len(lead) + len(body) + len(CLOSE)
        # The system turn is new in the first window only.
        own = len(head) if n == 0 else 0
        yield {"window": n, "text": "".join(parts), "loss": loss, "new_turn": len(head) + new - start - own, "n_new": to - new + own}


def _format(batches: Iterator[pa.RecordBatch], budget: int, history: int) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, group in groupby(rows, key=lambda r: r["conv_id"]):
        turns = ((r["role"] or "", r["text"] or "", r["tokens"]) for r in group)
        for window in windows_of(turns, budget, history):
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, **window}], _WINDOWS)


def format_chats(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as training windows.

    Returns for each window: conv_id, window (from 0), text, loss (the spans of
    text to learn, in characters), new_turn (how many turns stand before the
    first new one) and n_new (new turns). A window holds the system turn, if
    the conversation begins with one, some turns repeated from the window
    before and the new turns, of ``budget`` words together. Each assistant text
    is learnt once, in the window where it is new. Texts are never cut.

    Null roles and texts are empty. Turns are ordered by turn, null first, ties
    by role and text; repeated rows are turns of their own. Rows with a null
    conv_id are one conversation. Other columns are not read. An empty table
    gives an empty result.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) + 1
    ordered = (
        turns.select("conv_id", "turn", "role", "text", words.alias("tokens"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(partial(_format, budget=budget, history=history), WINDOWS)


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted window: role and text of each."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(text)]


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, group in groupby(rows, key=lambda r: r["conv_id"]):
        turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for window in group:
            text, new = window["text"], window["new_turn"]
            own = parse(text)[new : new + window["n_new"]]
            for role, said in own:
                turns.update(f"{role}\n{said}\n".encode())
            for span in window["loss"]:
                learnt = unescape(text[span["start"] : span["stop"]])
                loss.update(learnt.encode())
                loss_chars += len(learnt)
            n_turns, chars = n_turns + len(own), chars + len(text)
        row = (conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)
        yield pa.record_batch([[x] for x in row], [f.split()[0] for f in DIGESTS.split(", ")])


def digest(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: size and digests of each conversation's turns and learnt texts.

    turns_sha256 covers role, line feed, text and line feed of every turn,
    loss_sha256 the learnt texts without anything between them.
    """
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(_digest, DIGESTS)
