"""Lookups and joiners.

Joins are written plainly. Spark sends a side to every task if its size in
bytes is under ``spark.sql.autoBroadcastJoinThreshold``, measured again while
the query runs; otherwise both sides shuffle on the key, and adaptive execution
splits partitions that a hot code, or many null codes, make too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(probe: DataFrame, lookup: DataFrame, probe_key: str, lookup_key: str,
                how: str = "left", extra: Column | None = None) -> DataFrame:
    """Join ``probe`` to ``lookup`` on probe_key = lookup_key (null never matches).

    ``how`` is 'left' (connected lookup), 'inner' or 'right' (joiner),
    'left_semi' or 'left_anti' (existence tests). ``extra`` adds conditions that
    are evaluated on the matched pairs. Column names of the two sides must
    not clash; rename lookup columns first (see ``prefixed``).
    """
    cond = F.col(probe_key) == F.col(lookup_key)
    return probe.join(lookup, cond if extra is None else cond & extra, how)


def prefixed(df: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """Select ``columns`` renamed with ``prefix`` so they cannot clash with the probe side."""
    return df.select([F.col(c).alias(prefix + c) for c in columns])


def first_match(df: DataFrame, keys: list[str], order: Column, payload: list[str]) -> DataFrame:
    """One row per ``keys``: the payload of the row with the smallest ``order``.

    An aggregation (partial on the map side), not a window, so a key with
    many rows is reduced before the shuffle.
    """
    packed = F.struct(order.alias("_o"), *[F.col(c) for c in payload])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_m"))
    return agg.select(*keys, *[F.col("_m." + c).alias(c) for c in payload])
