"""Terms of texts: runs of letters, digits and characters beyond ASCII, A-Z in lower case.

In UTF-8 every byte of a character beyond ASCII is itself beyond ASCII, so
texts are split as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

# What each byte becomes: itself, its small letter, or a blank between terms.
_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def split_terms(text: bytes | str | None) -> list[bytes]:
    """The terms of one text in order; null has none."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_FOLDED).split()


def number_terms(column: pa.Array, ids: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the terms of all texts, each text closed by a 0, and where each begins.

    Terms that ``ids`` lacks are 0 as well.
    """
    parts, sizes = [], []
    for text in column.cast(pa.large_binary()).to_pylist():
        terms = split_terms(text)
        parts += [np.fromiter(map(ids.get, terms, repeat(0)), np.int64, len(terms)), np.zeros(1, np.int64)]
        sizes.append(len(terms) + 1)
    return np.concatenate(parts) if parts else np.zeros(0, np.int64), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_blocks(rows: DataFrame, text: str, limit: int) -> Iterator[list[Row]]:
    """Rows in blocks of about ``limit`` characters of text; a longer text stands alone.

    The caller holds one block at a time, so that what it sends to the tasks
    has a bounded size however long the table is.
    """
    block, size = [], 0
    for row in rows.toLocalIterator():
        length = len(row[text] or "")
        if block and size + length > limit:
            yield block
            block, size = [], 0
        block.append(row)
        size += length
    if block:
        yield block
