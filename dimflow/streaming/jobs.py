"""Streaming forms of the staging and export jobs.

Each job reads its table as a stream with the declared schema and handles
every micro-batch in ``foreachBatch``. Batch output is written to a new
folder and then committed by one log row. A batch that is replayed after a
stop is skipped if it was committed, and else written anew, so committed
files never change; the stream's own checkpoint records progress. Published tables
are snapshots (see ``dimflow.sinks.snapshots``): readers see the last
committed state, never a half-written one.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.plans.lob_dim import FINC_LOB_DIM_V1, read_location, seed_rows
from dimflow.plans.exports import latest_definitions
from dimflow.session import job_dir, new_run_id, prepare
from dimflow.sinks.snapshots import committed_versions, commit_version, read_current, write_side_table, write_snapshot
from dimflow.sources import exports as x
from dimflow.sources.tables import SCHEMAS, STG_CUST_MSTR, table_path


def read_stream(spark: SparkSession, location: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table with its declared schema.

    ``location`` is a folder of files or a single file; either may be named
    ``<table>.parquet``. A micro-batch takes all files that have arrived, or
    ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a folder; a pattern, here of one name, may also match a file.
    folder, _, last = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}/{{{last}}}" if folder else location)


def run_to_end(stream: DataFrame, handle_batch, checkpoint: str) -> None:
    """Process everything available, batch by batch, then stop (restartable)."""
    query = (
        stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def keep_batch(rows: DataFrame, root: str, epoch: int) -> None:
    """Write and commit the rows of a batch, unless an earlier attempt committed it."""
    spark = rows.sparkSession
    if epoch not in [version for version, _ in committed_versions(spark, root)]:
        commit_version(spark, root, epoch, write_side_table(rows, f"{root}/epoch={epoch:09d}-{new_run_id()}"))


# --- running counts per code -------------------------------------------------------

def run_lob_customer_counts(spark: SparkSession, stg_location: str, out_root: str, files_per_batch: int | None = None) -> str:
    """Running row and distinct-customer counts per LOB code, published after every batch.

    Each batch is reduced to (code, customer, rows) and kept per batch; the
    published counts are one aggregation over those partials, whose first
    step groups by (code, customer), so the hot code is spread by customer.
    """
    prepare(spark)
    partials_root = f"{out_root}/partials"
    counts_root = f"{out_root}/counts"

    def handle(batch: DataFrame, epoch: int) -> None:
        part = batch.groupBy("FNCL_LOB_ID", "CUST_ID").agg(F.count(F.lit(1)).alias("n"))
        keep_batch(part, partials_root, epoch)
        paths = [p for _, p in committed_versions(spark, partials_root)]
        all_parts = spark.read.schema("FNCL_LOB_ID string, CUST_ID bigint, n bigint").parquet(*paths)
        per_cust = all_parts.groupBy("FNCL_LOB_ID", "CUST_ID").agg(F.sum("n").alias("n"))
        counts = per_cust.groupBy("FNCL_LOB_ID").agg(
            F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_customers")
        )
        write_snapshot(counts, counts_root)

    stream = read_stream(spark, stg_location, "stg_cust_mstr", files_per_batch).select("FNCL_LOB_ID", "CUST_ID")
    run_to_end(stream, handle, f"{out_root}/_checkpoint")
    return counts_root


def _stream_dir(spark: SparkSession, tables: str, name: str) -> str:
    return table_path(tables, name)


def stream_lob_customer_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running row and distinct-customer counts per LOB code over the feed read as a stream."""
    out_root = job_dir(spark, "stream_lob_customer_counts", new_run_id())
    counts_root = run_lob_customer_counts(spark, _stream_dir(spark, tables, "stg_cust_mstr"), out_root)
    return read_current(spark, counts_root)


# --- latest version of each customer -------------------------------------------

def _latest(df: DataFrame) -> DataFrame:
    cols = df.columns
    order = ["LOAD_TS", "BATCH_ID"] + [c for c in cols if c not in ("CUST_ID", "LOAD_TS", "BATCH_ID")]
    packed = F.struct(*[F.col(c) for c in order])
    return df.groupBy("CUST_ID").agg(F.max(packed).alias("_r")).select(
        [F.col("CUST_ID") if c == "CUST_ID" else F.col("_r." + c).alias(c) for c in cols]
    )


def run_latest_customer(spark: SparkSession, stg_location: str, out_root: str, files_per_batch: int | None = None) -> str:
    """Upsert each batch's latest customer versions into the customer table by CUST_ID.

    The winner is the greatest (LOAD_TS, BATCH_ID, other values), so a late
    row never replaces a newer one and a replayed batch changes nothing.
    """
    prepare(spark)
    table_root = f"{out_root}/customers"

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = _latest(batch)
        versions = committed_versions(spark, table_root)
        if versions:
            current = spark.read.schema(STG_CUST_MSTR).parquet(versions[-1][1])
            merged = _latest(current.unionByName(fresh))
        else:
            merged = fresh
        write_snapshot(merged, table_root)

    run_to_end(read_stream(spark, stg_location, "stg_cust_mstr", files_per_batch), handle, f"{out_root}/_checkpoint")
    return table_root


def stream_latest_customer(spark: SparkSession, tables: str) -> DataFrame:
    """Latest version of each staging customer, maintained from the feed read as a stream."""
    out_root = job_dir(spark, "stream_latest_customer", new_run_id())
    root = run_latest_customer(spark, _stream_dir(spark, tables, "stg_cust_mstr"), out_root)
    return read_current(spark, root, STG_CUST_MSTR)


# --- continuous seed of the intermediate dimension ----------------------------------

def run_lob_seed(spark: SparkSession, stg_location: str, v1_location: str, out_root: str,
                 tz: str = "America/New_York", files_per_batch: int | None = None) -> str:
    """Insert every new staging code once, batch by batch, into the intermediate dimension.

    Batch N sees the original rows plus the inserts of committed batches
    before N; its inserts are written under its own folder and committed by
    one log row. A committed batch is not written again, so no code is
    inserted twice and no row changes afterwards.
    """
    prepare(spark)
    inserts_root = f"{out_root}/inserts"
    original = read_location(spark, v1_location, "finc_lob_dim_v1")

    def handle(batch: DataFrame, epoch: int) -> None:
        earlier = [p for v, p in committed_versions(spark, inserts_root) if v < epoch]
        dim = original
        if earlier:
            dim = dim.unionByName(spark.read.schema(FINC_LOB_DIM_V1).parquet(*earlier))
        started = _dt.datetime.now(ZoneInfo(tz)).replace(tzinfo=None)
        keep_batch(seed_rows(batch, dim, started), inserts_root, epoch)

    stream = read_stream(spark, stg_location, "stg_cust_mstr", files_per_batch).select("FNCL_LOB_ID").where(F.col("FNCL_LOB_ID").isNotNull())
    run_to_end(stream, handle, f"{out_root}/_checkpoint")
    return inserts_root


def stream_lob_seed(spark: SparkSession, tables: str) -> DataFrame:
    """Intermediate dimension seeded continuously from the feed read as a stream."""
    out_root = job_dir(spark, "stream_lob_seed", new_run_id())
    v1_location = table_path(tables, "finc_lob_dim_v1")
    inserts_root = run_lob_seed(spark, _stream_dir(spark, tables, "stg_cust_mstr"), v1_location, out_root)
    dim = read_location(spark, v1_location, "finc_lob_dim_v1")
    paths = [p for _, p in committed_versions(spark, inserts_root)]
    if paths:
        dim = dim.unionByName(spark.read.schema(FINC_LOB_DIM_V1).parquet(*paths))
    return dim


# --- current definition of every mapping from streamed exports ------------------------

def run_export_latest(spark: SparkSession, docs_location: str, out_root: str, files_per_batch: int | None = None) -> str:
    """Keep every mapping's latest defining document while exports arrive in any order."""
    prepare(spark)
    defs_root = f"{out_root}/definitions"
    quarantine_root = f"{out_root}/quarantine"
    latest_root = f"{out_root}/latest"

    def handle(batch: DataFrame, epoch: int) -> None:
        checked = x.check_documents(batch).persist()
        keep_batch(checked.where(F.col("reason").isNotNull()).select("doc_id", "file_name", "reason"), quarantine_root, epoch)
        readable = checked.where(F.col("reason").isNull()).select("doc_id", "exported_at", "xml_text", "outline")
        defs = x.mappings(x.folders(x.parse_repositories(readable))).select("mapping_key", "doc_id", "exported_at").distinct()
        keep_batch(defs, defs_root, epoch)
        checked.unpersist()
        paths = [p for _, p in committed_versions(spark, defs_root)]
        all_defs = spark.read.schema("mapping_key string, doc_id bigint, exported_at timestamp").parquet(*paths)
        write_snapshot(latest_definitions(all_defs), latest_root)

    run_to_end(read_stream(spark, docs_location, "export_docs", files_per_batch), handle, f"{out_root}/_checkpoint")
    return latest_root


def stream_export_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Current definition of every mapping from export documents read as a stream."""
    out_root = job_dir(spark, "stream_export_latest", new_run_id())
    return read_current(spark, run_export_latest(spark, _stream_dir(spark, tables, "export_docs"), out_root))
