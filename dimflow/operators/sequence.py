"""Sequence generator (NEXTVAL / CURRVAL) numbered in parallel.

A single global window would put every row in one task. Instead each row
gets its position inside its partition from ``monotonically_increasing_id``
(partition index in the upper bits, row index in the lower 33 bits); a
per-partition row count, one row per partition, gives each partition its
offset through a running sum, and that small table is broadcast back. The
numbers are dense and unique: START .. START + n - 1.

Both passes must see the same rows in the same partitions. A direct file
scan (plus narrow steps) is deterministic; anything after a shuffle is first
materialised with a reliable checkpoint (``materialize=True``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def with_sequence(df: DataFrame, start: int = 1, nextval: str = "NEXTVAL",
                  currval: str | None = "CURRVAL", materialize: bool = False) -> DataFrame:
    """Add dense NEXTVAL (and CURRVAL = NEXTVAL - 1) columns, computed across all tasks."""
    base = df.checkpoint(eager=True) if materialize else df
    mid = F.monotonically_increasing_id()
    tagged = base.withColumn("_mid", mid).withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per input partition: a running sum over this tiny table gives offsets.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(nextval, F.lit(start) + F.col("_off") + local)
    if currval:
        out = out.withColumn(currval, F.col(nextval) - 1)
    return out.drop("_mid", "_part", "_off")
