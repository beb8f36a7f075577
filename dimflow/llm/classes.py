"""Connected classes of a membership table, by spreading the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(members: DataFrame) -> DataFrame:
    """Label nodes so that nodes which share a group, directly or in steps, agree.

    ``members`` has the columns node and grp. Returns node and label, the
    smallest node of the class, one row per node. Each round takes the
    smallest label of every group, then of every node, then the label of the
    label's node, so that long chains shorten quickly. All steps are groupings
    with partial aggregation or joins with one row per key on one side, so a
    group with very many members is never gathered in one task.
    """
    state = members.select("node", "grp", F.col("node").alias("label")).checkpoint()
    while True:
        lowest = state.groupBy("grp").agg(F.min("label").alias("label"))
        nodes = (
            state.select("node", "grp", F.col("label").alias("before"))
            .join(lowest, "grp")
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.min("before").alias("before"))
        ).checkpoint()
        if nodes.where("label < before").isEmpty():
            return nodes.select("node", "label")
        ahead = nodes.select(F.col("node").alias("label"), F.col("label").alias("further"))
        jumped = nodes.join(ahead, "label").select("node", F.least("label", "further").alias("label"))
        state = state.select("node", "grp").join(jumped, "node").checkpoint()
