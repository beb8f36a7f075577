"""Search in blocks: every asking row meets every shard of the rows, one shard a task at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a shard at most, about; small tables are spread over the cores in
# shards of no fewer than LEAST rows.
SHARD = 1 << 16
LEAST = 1 << 12


def count_shards(rows: DataFrame, total: int) -> int:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-total // SHARD), min(cores, -(-total // LEAST)))


def meet(rows: DataFrame, asking: DataFrame, shards: int) -> DataFrame:
    """Rows of every shard followed by all asking rows, shard by shard within the partitions.

    Both have vec_id and vector, and the same other columns. Rows go to one
    shard each, asking rows to every one. Vectors meet only those of equal
    length. The columns length, shard and asks come first. No two shards share a
    partition: ranges finer than a shard never hold two, where hashes may.
    """
    first = [F.size("vector").alias("length"), "shard", "asks"]
    dealt = rows.withColumns({"shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"), "asks": F.lit(False)})
    sent = asking.withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "asks": F.lit(True)})
    both = dealt.select(*first, *rows.columns).unionAll(sent.select(*first, *rows.columns))
    return both.repartitionByRange(4 * shards, "length", "shard").sortWithinPartitions(*both.columns)


def questions(batches: Iterator[pa.RecordBatch], build: Callable[[pa.Table], object]) -> Iterator[tuple[object, pa.RecordBatch]]:
    """What ``build`` makes of a shard's rows, with each batch of the rows that ask it.

    Asking rows are passed on as they are read, so that a task holds one shard
    whatever their number.
    """
    place, rows, shard = None, [], None
    for batch in batches:
        length, number, asks = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
        change = np.flatnonzero((np.diff(length) != 0) | (np.diff(number) != 0) | (np.diff(asks) != 0)) + 1
        for a, b in zip([0, *change], [*change, len(batch)], strict=True):
            if a == b:
                continue
            if place != (length[a], number[a]):
                place, rows, shard = (length[a], number[a]), [], None
            part = batch.slice(a, b - a)
            if not asks[a]:
                rows.append(part)
                continue
            if rows:
                shard, rows = build(pa.Table.from_batches(rows)), []
            if shard is not None:
                yield shard, part


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1 if len(column.flatten()) else 0)
