"""The first rows of every group, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 256


def first_rows(found: DataFrame, by: list[str], order: list[Column], k: int) -> DataFrame:
    """The first k rows of each group in this order, with their rank from 1.

    Parts of a group are ranked first, so that one task reads k rows a part.
    """
    parts = Window.partitionBy(*by, F.pmod(F.spark_partition_id(), F.lit(PARTS))).orderBy(*order)
    whole = Window.partitionBy(*by).orderBy(*order)
    return found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= k).withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)
