"""Session settings and the shared work folder.

Jobs read and write the shared folder that the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a local
session, a test) is a folder under the SQL warehouse chosen instead; on a
cluster its absence is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: instants are rendered in UTC, adaptive
# execution re-plans joins and splits skewed partitions at run time.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str | None = None, app: str = "dimflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set one under the warehouse only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_context_dir(current)
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_dimflow_checkpoints"
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def _parent_of_context_dir(path: str) -> str:
    # setCheckpointDir appends a per-application sub folder; jobs keep their
    # own folders beside it so that they outlive the application.
    return path.rstrip("/").rsplit("/", 1)[0]


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's persistent output under the shared folder."""
    root = checkpoint_root(spark)
    return f"{root}/dimflow/{job}" + (f"/{run_id}" if run_id else "")


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
