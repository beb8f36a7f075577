"""Mix documents of several sources to target weights by hash thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"

# Each refinement cuts the boundary bucket into 2 ** STEP_BITS parts.
STEP_BITS = 10
STEPS = 3


def targets(sizes: DataFrame, weight: Column, most: float = 3.0) -> DataFrame:
    """Share the sum of all sizes between sources by weight, at most ``most`` times each one's size.

    What a source cannot take is shared between the others by weight, until no
    source is above its limit. In closed form: sorted by limit per unit of
    weight, the first sources are full and the others get equal shares per
    unit. ``sizes`` has one row per source with source and source_size; a row
    per source is all that one task sorts.
    """
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(most))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def rotating_weight(*weights: int) -> Column:
    """Weights given out in turn to the sources by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights)).cast("int") + 1)


def thresholds(items: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the hash value below which its items sum up to about ``budget``.

    ``items`` has source, size and point (a hash of 0 to 2 ** 30 - 1), budgets
    has source and budget. Sizes are summed per source and hash bucket; only
    the bucket in which the running sum passes the budget is cut again. Items
    are never sorted. As all budgets cut the same order of points, the items of
    a smaller budget are among those of a larger one.
    """
    bounds = budgets.select("source", "budget", F.lit(0).cast("long").alias("bound"), F.lit(0).cast("long").alias("below"))
    for step in range(1, STEPS + 1):
        rest = STEP_BITS * (STEPS - step)
        inside = F.shiftright("point", rest + STEP_BITS) == F.shiftright("bound", rest + STEP_BITS)
        histogram = (
            items.join(bounds.drop("size").withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .where(inside)
            .groupBy("source", "budget", "below", F.shiftright("point", rest).alias("bucket"))
            .agg(F.sum("size").alias("size"))
        )
        running = Window.partitionBy("source").orderBy("bucket")
        upto = histogram.withColumn("upto", F.col("below") + F.sum("size").over(running))
        # The first bucket that passes the budget; if none does, the last one.
        passed = F.col("upto") >= F.col("budget")
        at = F.coalesce(F.min(F.when(passed, F.struct("bucket", "upto", "size"))), F.max(F.struct("bucket", "upto", "size")))
        bounds = (
            upto.groupBy("source", "budget")
            .agg(at.alias("at"))
            .select(
                "source",
                "budget",
                F.shiftleft("at.bucket", rest).alias("bound"),
                (F.col("at.upto") - F.col("at.size")).alias("below"),
                F.col("at.size").alias("size"),
            )
        )
    # The last bucket is taken if that comes nearer to the budget.
    nearer = F.col("below") + F.col("size") - F.col("budget") < F.col("budget") - F.col("below")
    return bounds.select("source", (F.col("bound") + nearer.cast("long")).alias("bound"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``docs`` with the number of times that the mix takes each document.

    Adds size (words of the text), source_size, target (words wanted from the
    document's source) and copies (0 to ``most``). Whole repeats are the same
    for all documents of a source; what is left of the target goes to the
    documents whose hash is below the source's threshold.

    Null texts have size 0. A null source is a source of its own, the last one.
    Equal rows share a hash and are taken alike; a null doc_id changes nothing.
    Other columns pass through, but for those with the added names, which are
    replaced. An empty table gives an empty result.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    point = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - STEP_BITS * STEPS)
    sized = docs.withColumns({"size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"), "point": point})
    items = stored(sized.select("source", "size", "point"), "source_mix_items")
    wanted = targets(items.groupBy("source").agg(F.sum("size").alias("source_size")), rotating_weight(*weights), most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = stored(wanted.withColumn("whole", F.floor(ratio + 1e-12)), "source_mix_targets")
    budgets = wanted.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    bounds = thresholds(items, budgets).withColumnRenamed("source", "of")
    plan = stored(wanted.join(bounds, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "source_mix_plan")
    copies = F.col("whole") + (F.col("point") < F.col("bound")).cast("long")
    return (
        sized.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("copies", F.least(copies, F.lit(most)))
        .drop("of", "point", "whole", "bound")
    )


def take(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mixed documents themselves: each as many times as the mix takes it."""
    return mix(docs, weights, most).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)
