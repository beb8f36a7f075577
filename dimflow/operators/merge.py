"""Update strategies applied as a new snapshot of the target.

``merge_snapshot`` computes, from one snapshot of the target, the insert,
update and delete arms of a MERGE by key and returns the complete new state
of the table. Nothing is written here; sinks write the result to a new
version and then switch, so the update arm never sees rows that the insert
arm added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.session import checkpoint_root

INSERT, UPDATE, DELETE, REJECT = "DD_INSERT", "DD_UPDATE", "DD_DELETE", "DD_REJECT"


def merge_snapshot(target: DataFrame, source: DataFrame, key: str,
                   update_values: dict[str, Column], insert_values: dict[str, Column],
                   source_key: str | None = None,
                   matched_if: Column | None = None, not_matched_if: Column | None = None,
                   delete_if: Column | None = None) -> DataFrame:
    """New state of ``target`` after merging ``source`` on target.key = source.source_key.

    * ``update_values``: target column -> expression over ``s.`` columns for
      matched rows (columns not listed keep the target value);
    * ``insert_values``: target column -> expression for unmatched source rows;
    * ``matched_if`` / ``not_matched_if`` / ``delete_if``: optional extra
      conditions of the arms (over ``s.`` and ``t.`` columns).

    Source keys must be unique among non-null keys, else a target row would
    match several source rows and the merge stops with a ValueError; null keys
    never match and are inserted. The source is computed once.
    """
    source_key = source_key or key
    checkpoint_root(source.sparkSession)
    source = source.checkpoint()
    repeated = source.where(F.col(source_key).isNotNull()).groupBy(source_key).count().where("count > 1")
    if example := repeated.select(source_key).head(3):
        raise ValueError(f"merge source holds keys more than once, such as {[r[0] for r in example]}")
    cols = target.columns
    matched = F.col(f"t.{key}") == F.col(f"s.{source_key}")

    def _on(cond: Column | None) -> Column:
        return F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))

    is_match = F.col("s._present").isNotNull() & F.col("t._tpresent").isNotNull()
    s = source.withColumn("_present", F.lit(True)).alias("s")
    t = target.withColumn("_tpresent", F.lit(True)).alias("t")

    def _target_row() -> list[Column]:
        out = []
        for c in cols:
            if c in update_values:
                out.append(F.when(is_match & _on(matched_if), update_values[c]).otherwise(F.col(f"t.{c}")).alias(c))
            else:
                out.append(F.col(f"t.{c}").alias(c))
        return out

    deleted = F.lit(False) if delete_if is None else (is_match & F.coalesce(delete_if, F.lit(False)))
    kept = t.join(s, matched, "left").where(~deleted).select(_target_row())
    new = s.join(target.select(key).alias("t"), matched, "left_anti").where(_on(not_matched_if))
    return kept.unionByName(new.select([insert_values[c].alias(c) for c in cols]))
