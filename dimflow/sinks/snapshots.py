"""Versioned snapshot tables.

A load never overwrites the table it reads. It writes the new state to a
fresh version folder and then switches by appending one row to the table's
commit log. Readers take the newest committed version, so a stop before the
switch leaves the previous snapshot current and readers never see a partly
written or empty table. The log is a tiny Parquet dataset (one row per
commit), the only data a reader brings to the driver.

Tables that belong together are switched by one file that names the new
versions of all of them. Its name is the next number in their folder; the file
system gives a name to one writer only, so of two loads that began from the same
state the second fails and can be run again on the new one.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession

from dimflow.session import new_run_id

_LOG = "_commits"
_GROUP_LOG = "_group_commits"


class ConcurrentLoad(RuntimeError):
    """Another load of the same tables was committed in the meantime."""


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/{_LOG}"


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """All committed (version, path) pairs of a snapshot table, oldest first."""
    folder, _, name = root.rstrip("/").rpartition("/")
    together = [(version, tables[name]) for version, tables in group_commits(spark, folder) if name in tables]
    try:
        log = spark.read.schema("version bigint, path string, committed_at timestamp").parquet(_log_path(root))
        rows = log.select("version", "path").collect()
    except Exception as exc:  # no log yet: the table has no committed version of its own
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return together
        raise
    return sorted([(r.version, r.path) for r in rows] + together)


def _group_log(spark: SparkSession, folder: str):
    """The file system and the log of the tables in ``folder``, through Spark's own file access."""
    log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{_GROUP_LOG}")
    return log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), log


def _last_claim(spark: SparkSession, folder: str) -> int:
    files, log = _group_log(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(log)] if files.exists(log) else []
    return max((int(name.split(".")[0]) for name in names if name[0].isdigit()), default=0)


def group_commits(spark: SparkSession, folder: str) -> list[tuple[int, dict[str, str]]]:
    """Commits of several tables at once, oldest first: number and path of each table."""
    files, log = _group_log(spark, folder)
    if not files.exists(log):
        return []
    # A file that a stopped writer has left without contents names no tables.
    rows = spark.read.schema("version bigint, tables map<string,string>").json(log.toString()).where("tables IS NOT NULL").collect()
    return sorted((r.version, r.tables) for r in rows)


def write_tables(frames: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write new versions of several tables of ``folder`` and switch to all of them at once.

    Returns the path of each. Until the switch every table keeps its version.
    Raises ConcurrentLoad if another load was committed since this one began.
    """
    spark = next(iter(frames.values())).sparkSession
    alone = [committed_versions(spark, f"{folder.rstrip('/')}/{name}") for name in frames]
    version = 1 + max([_last_claim(spark, folder), *(v[-1][0] for v in alone if v)])
    paths = {name: f"{folder.rstrip('/')}/{name}/v{version:06d}-{new_run_id()}" for name in frames}
    for name, frame in frames.items():
        frame.write.mode("errorifexists").parquet(paths[name])
    commit_tables(spark, folder, version, paths)
    return paths


def commit_tables(spark: SparkSession, folder: str, version: int, paths: dict[str, str]) -> None:
    """Claim the number ``version`` with a file that names the tables' new paths."""
    files, log = _group_log(spark, folder)
    files.mkdirs(log)
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log, f"{version:010d}.json")
    if _last_claim(spark, folder) >= version:
        raise ConcurrentLoad(f"version {version} of {folder} is taken")
    try:
        out = files.create(name, False)
    except Exception as exc:
        if "already exists" in str(exc):
            raise ConcurrentLoad(f"version {version} of {folder} is taken") from exc
        raise
    out.write(bytearray(json.dumps({"version": version, "tables": paths}).encode()))
    out.close()


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1][1] if versions else None


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Read the newest committed snapshot of the table at ``root``."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def write_snapshot(df: DataFrame, root: str, commit: bool = True) -> str:
    """Write ``df`` as a new version of the table at ``root`` and switch to it.

    Returns the path of the new version. With ``commit=False`` the data is
    written but the table keeps its current version.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    version = (versions[-1][0] + 1) if versions else 1
    path = f"{root.rstrip('/')}/v{version:06d}-{new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    if commit:
        commit_version(spark, root, version, path)
    return path


def commit_version(spark: SparkSession, root: str, version: int, path: str) -> None:
    """Append the commit row that makes ``path`` the current version."""
    now = _dt.datetime.now(_dt.timezone.utc)
    spark.createDataFrame(
        [(version, path, now)], "version bigint, path string, committed_at timestamp"
    ).coalesce(1).write.mode("append").parquet(_log_path(root))


def write_side_table(df: DataFrame, path: str) -> str:
    """Write a side table (rejects, quarantine) to its own new folder."""
    df.write.mode("errorifexists").parquet(path)
    return path
