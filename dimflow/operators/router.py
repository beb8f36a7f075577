"""Router transformation: named groups of rows, evaluated over one shared parent.

Groups are independent filters; a row may enter several. A row enters the
default group only when no group condition is true, a null condition
counting as not true (so groups plus default always cover every row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def route(df: DataFrame, groups: dict[str, Column], default: str | None = "DEFAULT1") -> dict[str, DataFrame]:
    """One DataFrame per group (and the default group) over the same parent."""
    out = {name: df.where(_true(cond)) for name, cond in groups.items()}
    if default is not None:
        none_true = ~F.greatest(*[_true(c) for c in groups.values()]) if len(groups) > 1 else ~_true(next(iter(groups.values())))
        out[default] = df.where(none_true)
    return out


def route_long(df: DataFrame, groups: dict[str, Column], default: str | None = "DEFAULT1",
               group_col: str = "group_name") -> DataFrame:
    """Long form of the router in one pass: one output row per (row, group it enters)."""
    names = [F.when(_true(cond), F.lit(name)) for name, cond in groups.items()]
    entered = F.filter(F.array(*names), lambda x: x.isNotNull())
    if default is not None:
        entered = F.when(F.size(entered) == 0, F.array(F.lit(default))).otherwise(entered)
    return df.withColumn(group_col, F.explode(entered))
