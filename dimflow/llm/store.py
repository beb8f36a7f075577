"""Intermediate results as Parquet in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimflow.session import job_dir, new_run_id


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder under the checkpoint folder and read it back.

    Cuts the lineage as a checkpoint does, takes less space, and tells Spark
    the size, by which it chooses joins.
    """
    path = job_dir(frame.sparkSession, name, new_run_id())
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
