"""LOB dimension loads: seed the intermediate dimension, upsert the final one.

The intermediate dimension (``finc_lob_dim_v1``) keeps New York wall times;
the final dimension (``finc_lob_dim``) keeps UTC instants. Every load
computes its arms from one snapshot of the target and writes a new snapshot
before switching to it (see ``dimflow.sinks.snapshots``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.mapping import wall_to_utc
from dimflow.operators.joins import lookup_join
from dimflow.operators.merge import merge_snapshot
from dimflow.operators.sequence import with_sequence
from dimflow.session import job_dir, new_run_id, prepare
from dimflow.sinks.snapshots import current_path, read_current, write_side_table, write_snapshot
from dimflow.sources.tables import FINC_LOB_DIM, FINC_LOB_DIM_V1, column_names, read_path, read_table, table_path

TARGET_COLUMNS = column_names("finc_lob_dim")
V1_COLUMNS = column_names("finc_lob_dim_v1")
# Target columns copied by name from the intermediate dimension.
SHARED_COLUMNS = TARGET_COLUMNS[1:]
# Columns holding New York wall time in the intermediate dimension.
WALL_TIME_COLUMNS = ("ACTV_DT", "INACTV_DT", "DIM_LAST_MDFD_DT")
SOURCE_TZ = "America/New_York"

# Load start used by the registered seed and workflow jobs: after every date in the feed.
DEFAULT_RUN_TS = _dt.datetime(2026, 7, 1, 0, 0, 0)

# Constant ports of the seed mapping for a new code.
SEED_CONSTANTS = {
    "IsCurrent": "1",
    "SourceSystemID": 1,
    "FINC_LOB_ARBR_CD": "ARBOR",
    "FINC_LOB_NM": "UNKNOWN",
    "FINC_LOB_BUS_NM": "UNKNOWN",
    "FINC_LOB_BUS_NM_UAT": "UNKNOWN",
    "FINC_LOB_HRCHY_ID": "UNKNOWN",
    "FINC_LOB_HRCHY_LVL1": "UNKNOWN",
    "FINC_LOB_HRCHY_LVL2": "UNKNOWN",
    "FINC_LOB_HRCHY_LVL3": "UNKNOWN",
    "IS_ACTV_IND": "Y",
    "DIM_SRC_CD": "ODS",
}
HIGH_DATE = _dt.datetime(9999, 12, 31, 0, 0, 0)


def read_location(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table that is either a snapshot table (with a commit log) or plain Parquet."""
    path = current_path(spark, location) or location
    return read_path(spark, path, name)


def target_value(c: str, prefix: str = "") -> Column:
    """Value of target column ``c`` computed from intermediate-dimension columns."""
    if c == "FINC_LOB_CD_SK":
        return F.col(prefix + "SSP_FINC_LOB_DIM_Key").cast("decimal(12,0)")
    if c in WALL_TIME_COLUMNS:
        return wall_to_utc(F.col(prefix + c), SOURCE_TZ)
    return F.col(prefix + c)


def project_to_target(v1: DataFrame) -> DataFrame:
    """Intermediate rows cast and ordered to the final dimension's schema."""
    return v1.select([target_value(c).alias(c) for c in TARGET_COLUMNS])


def current_source(v1: DataFrame) -> DataFrame:
    """Current intermediate rows, one per code (greatest key); null-code rows all kept.

    A grouped max over a struct (partial aggregation on the map side), so a
    code with many versions is reduced before the shuffle.
    """
    cur = v1.where(F.col("IsCurrent") == "1")
    packed = F.struct(F.col("SSP_FINC_LOB_DIM_Key").alias("_k"), *[F.col(c) for c in V1_COLUMNS])
    coded = (
        cur.where(F.col("FINC_LOB_CD").isNotNull())
        .groupBy("FINC_LOB_CD")
        .agg(F.max(packed).alias("_r"))
        .select([F.col("_r." + c).alias(c) for c in V1_COLUMNS])
    )
    return coded.unionByName(cur.where(F.col("FINC_LOB_CD").isNull()))


def upsert_final(target: DataFrame, v1: DataFrame) -> DataFrame:
    """New final dimension: update known codes, insert new ones keyed by the source key."""
    source = current_source(v1)
    update_values = {c: target_value(c, "s.") for c in SHARED_COLUMNS}
    insert_values = {c: target_value(c, "s.") for c in TARGET_COLUMNS}
    return merge_snapshot(target, source, "FINC_LOB_CD", update_values, insert_values)


def run_upsert(spark: SparkSession, v1_location: str, dim_location: str, out_root: str) -> str:
    """Upsert job: read both dimensions, write the new final snapshot under ``out_root``, switch."""
    prepare(spark)
    v1 = read_location(spark, v1_location, "finc_lob_dim_v1")
    target = read_location(spark, dim_location, "finc_lob_dim")
    return write_snapshot(upsert_final(target, v1), out_root)


def lob_dim_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the intermediate LOB dimension into the final one (new snapshot, then switch)."""
    out_root = job_dir(spark, "lob_dim_upsert", new_run_id())
    run_upsert(spark, table_path(tables, "finc_lob_dim_v1"), table_path(tables, "finc_lob_dim"), out_root)
    return read_current(spark, out_root, FINC_LOB_DIM)


def staging_codes(stg: DataFrame) -> DataFrame:
    """Distinct non-null LOB codes of the staging feed, exactly as stored."""
    return stg.select("FNCL_LOB_ID").where(F.col("FNCL_LOB_ID").isNotNull()).distinct()


def new_codes(stg: DataFrame, v1: DataFrame) -> DataFrame:
    """Staging codes that no intermediate-dimension row carries."""
    known = v1.select(F.col("FINC_LOB_CD").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    return lookup_join(staging_codes(stg), known, "FNCL_LOB_ID", "_known", "left_anti")


def numbered_after_max(codes: DataFrame, code_col: str, keys: DataFrame, key_col: str,
                       out_col: str) -> DataFrame:
    """Give each code a key M+1 .. M+n in code order, M the greatest existing key.

    The codes are range-sorted and materialised, then numbered in parallel.
    """
    top = keys.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("_m"))
    ordered = codes.orderBy(code_col)
    numbered = with_sequence(ordered, start=1, nextval="_seq", currval=None, materialize=True)
    return numbered.crossJoin(F.broadcast(top)).withColumn(out_col, F.col("_m") + F.col("_seq")).drop("_m", "_seq")


def seed_rows(stg: DataFrame, v1: DataFrame, run_ts) -> DataFrame:
    """Rows the seed mapping inserts: one per new staging code, constant defaults."""
    fresh = numbered_after_max(new_codes(stg, v1), "FNCL_LOB_ID", v1, "SSP_FINC_LOB_DIM_Key", "SSP_FINC_LOB_DIM_Key")
    ts = F.lit(run_ts).cast("timestamp_ntz")
    values = {
        "SSP_FINC_LOB_DIM_Key": F.col("SSP_FINC_LOB_DIM_Key"),
        "StartDate": F.lit(None).cast("timestamp_ntz"),
        "EndDate": F.lit(None).cast("timestamp_ntz"),
        "SourceSystemKey": F.lit(None).cast("string"),
        "FINC_LOB_CD": F.col("FNCL_LOB_ID"),
        "ACTV_DT": ts,
        "INACTV_DT": F.lit(HIGH_DATE).cast("timestamp_ntz"),
        "DIM_LAST_MDFD_DT": ts,
        **{k: F.lit(v) for k, v in SEED_CONSTANTS.items()},
    }
    types = dict(v1.dtypes)
    return fresh.select([values[c].cast(types[c]).alias(c) for c in V1_COLUMNS])


def seed_v1(stg: DataFrame, v1: DataFrame, run_ts) -> DataFrame:
    """New intermediate dimension: every existing row plus the seeded new codes."""
    return v1.unionByName(seed_rows(stg, v1, run_ts))


def run_seed(spark: SparkSession, stg_location: str, v1_location: str, out_root: str, run_ts) -> str:
    """Seed job: staging code column only, null codes dropped at the scan; write and switch."""
    prepare(spark)
    stg = read_path(spark, stg_location, "stg_cust_mstr").select("FNCL_LOB_ID").where(F.col("FNCL_LOB_ID").isNotNull())
    v1 = read_location(spark, v1_location, "finc_lob_dim_v1")
    return write_snapshot(seed_v1(stg, v1, run_ts), out_root)


def lob_dim_v1_seed(spark: SparkSession, tables: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Seed the intermediate LOB dimension with every staging code it lacks."""
    out_root = job_dir(spark, "lob_dim_v1_seed", new_run_id())
    run_seed(spark, table_path(tables, "stg_cust_mstr"), table_path(tables, "finc_lob_dim_v1"), out_root, run_ts)
    return read_current(spark, out_root, FINC_LOB_DIM_V1)


def run_workflow(spark: SparkSession, stg_location: str, v1_location: str, dim_location: str,
                 out_root: str, run_ts) -> str:
    """Seed, then upsert, in workflow order; a restart skips steps already committed.

    Step one commits a new intermediate snapshot under ``out_root``; step two
    reads that snapshot and commits the new final dimension. Both steps are
    keyed by ``run_ts``, so re-running the same load after a stop resumes at
    the first unfinished step and never seeds a code twice.
    """
    prepare(spark)
    run_key = _dt.datetime.fromisoformat(str(run_ts)).strftime("%Y%m%dT%H%M%S%f")
    v1_root = f"{out_root}/{run_key}/finc_lob_dim_v1"
    dim_root = f"{out_root}/{run_key}/finc_lob_dim"
    if current_path(spark, v1_root) is None:
        run_seed(spark, stg_location, v1_location, v1_root, run_ts)
    if current_path(spark, dim_root) is None:
        run_upsert(spark, v1_root, dim_location, dim_root)
    return dim_root


def lob_dim_workflow(spark: SparkSession, tables: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Seed then upsert, so new staging LOB codes reach the final dimension."""
    out_root = job_dir(spark, "lob_dim_workflow", new_run_id())
    dim_root = run_workflow(
        spark, table_path(tables, "stg_cust_mstr"), table_path(tables, "finc_lob_dim_v1"),
        table_path(tables, "finc_lob_dim"), out_root, run_ts,
    )
    return read_current(spark, dim_root, FINC_LOB_DIM)


def code_matches(v1: DataFrame, dim: DataFrame) -> DataFrame:
    """Final-dimension rows with the number of intermediate rows carrying their code."""
    counts = v1.where(F.col("FINC_LOB_CD").isNotNull()).groupBy(F.col("FINC_LOB_CD").alias("_cd")).agg(
        F.count(F.lit(1)).alias("n_source_rows")
    )
    return dim.join(counts, F.col("FINC_LOB_CD") == F.col("_cd"), "inner").drop("_cd")


def merge_cardinality_guard(spark: SparkSession, tables: str) -> DataFrame:
    """Final-dimension rows that two or more intermediate rows would match."""
    v1 = read_table(spark, tables, "finc_lob_dim_v1").select("FINC_LOB_CD")
    dim = read_table(spark, tables, "finc_lob_dim").select("FINC_LOB_CD_SK", "FINC_LOB_CD")
    return code_matches(v1, dim).where(F.col("n_source_rows") >= 2).select(
        "FINC_LOB_CD_SK", "FINC_LOB_CD", F.col("n_source_rows").cast("bigint")
    )


class AmbiguousMerge(RuntimeError):
    """A merge source matches some target row more than once."""


def check_merge_cardinality(guard: DataFrame) -> None:
    """Fail the load when the guard finds any ambiguous target row."""
    if guard.limit(1).count() > 0:
        raise AmbiguousMerge("merge source matches some target rows more than once")


def _text(c: Column, dtype: str) -> Column:
    if dtype == "timestamp":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def lob_dim_change_audit(spark: SparkSession, tables: str) -> DataFrame:
    """For each final row the upsert updates, every loaded column whose value changes."""
    prepare(spark)
    v1 = read_table(spark, tables, "finc_lob_dim_v1")
    dim = read_table(spark, tables, "finc_lob_dim")
    source = current_source(v1).where(F.col("FINC_LOB_CD").isNotNull())
    new_vals = source.select(
        F.col("FINC_LOB_CD").alias("_cd"), *[target_value(c).alias("n_" + c) for c in SHARED_COLUMNS[1:]]
    )
    joined = lookup_join(dim, new_vals, "FINC_LOB_CD", "_cd", "inner")
    types = dict(dim.dtypes)
    pairs = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            _text(F.col(c), types[c]).alias("old_value"),
            _text(F.col("n_" + c), types[c]).alias("new_value"),
            (~F.col(c).eqNullSafe(F.col("n_" + c))).alias("changed"),
        )
        for c in SHARED_COLUMNS[1:]
    ])
    return (
        joined.select("FINC_LOB_CD_SK", "FINC_LOB_CD", F.explode(pairs).alias("p"))
        .where("p.changed")
        .select("FINC_LOB_CD_SK", "FINC_LOB_CD", "p.column_name", "p.old_value", "p.new_value")
    )


def _code_profile(df: DataFrame, table_name: str, dup_filter: Column) -> DataFrame:
    code = F.col("FINC_LOB_CD")
    per_code = df.groupBy("FINC_LOB_CD").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(dup_filter, 1).otherwise(0)).alias("_ndup"),
    )
    code_stats = per_code.agg(
        F.count(code).alias("n_distinct_code"),
        F.count(F.when(code.isNotNull() & (F.col("_ndup") > 1), 1)).alias("n_dup_code"),
    )
    row_stats = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(code.isNull(), 1)).alias("n_null_code"),
        F.count(F.when(code.isNotNull() & (code != F.upper(F.regexp_replace(code, r"^[ \t]+|[ \t]+$", ""))), 1)).alias("n_noncanonical_code"),
        F.count(F.when(~F.coalesce(F.col("IS_ACTV_IND") == "Y", F.lit(False)), 1)).alias("n_inactive"),
    )
    metrics = ["n_rows", "n_null_code", "n_distinct_code", "n_dup_code", "n_noncanonical_code", "n_inactive"]
    stack = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics]))
    return row_stats.crossJoin(code_stats).select(F.lit(table_name).alias("table_name"), stack.alias("m")).select(
        "table_name", "m.metric", "m.value"
    )


def lob_dim_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Null, duplicate, non-canonical and inactive counts of both dimensions' natural keys."""
    v1 = read_table(spark, tables, "finc_lob_dim_v1").select("FINC_LOB_CD", "IS_ACTV_IND", "IsCurrent")
    dim = read_table(spark, tables, "finc_lob_dim").select("FINC_LOB_CD", "IS_ACTV_IND")
    return _code_profile(v1, "finc_lob_dim_v1", F.col("IsCurrent") == "1").unionByName(
        _code_profile(dim, "finc_lob_dim", F.lit(True))
    )


def lob_code_status(spark: SparkSession, tables: str) -> DataFrame:
    """Each intermediate code as NEW or KNOWN to the final dimension, with its match count."""
    codes = read_table(spark, tables, "finc_lob_dim_v1").select("FINC_LOB_CD").where(F.col("FINC_LOB_CD").isNotNull()).distinct()
    counts = read_table(spark, tables, "finc_lob_dim").groupBy(F.col("FINC_LOB_CD").alias("_cd")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = lookup_join(codes, counts, "FINC_LOB_CD", "_cd", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select("FINC_LOB_CD", F.when(n > 0, "KNOWN").otherwise("NEW").alias("status"), n.alias("n_target_rows"))


def run_truncate_insert(spark: SparkSession, v1_location: str, out_root: str) -> str:
    """Replace the final dimension with the current intermediate rows (new snapshot, then switch)."""
    prepare(spark)
    v1 = read_location(spark, v1_location, "finc_lob_dim_v1")
    return write_snapshot(project_to_target(v1.where(F.col("IsCurrent") == "1")), out_root)


def truncate_insert_load(spark: SparkSession, tables: str) -> DataFrame:
    """Truncate-and-insert load of the final dimension from the current intermediate rows."""
    out_root = job_dir(spark, "truncate_insert_load", new_run_id())
    run_truncate_insert(spark, table_path(tables, "finc_lob_dim_v1"), out_root)
    return read_current(spark, out_root, FINC_LOB_DIM)


def surrogate_dense_assign(spark: SparkSession, tables: str) -> DataFrame:
    """Next dense surrogate keys after the intermediate dimension's maximum, one per new code."""
    prepare(spark)
    stg = read_table(spark, tables, "stg_cust_mstr").select("FNCL_LOB_ID")
    v1 = read_table(spark, tables, "finc_lob_dim_v1").select("SSP_FINC_LOB_DIM_Key", "FINC_LOB_CD")
    return numbered_after_max(new_codes(stg, v1), "FNCL_LOB_ID", v1, "SSP_FINC_LOB_DIM_Key", "new_key").select(
        "FNCL_LOB_ID", F.col("new_key").cast("bigint")
    )


def project_v1_to_target(spark: SparkSession, tables: str) -> DataFrame:
    """Intermediate rows cast and ordered to the final dimension's schema."""
    prepare(spark)
    return project_to_target(read_table(spark, tables, "finc_lob_dim_v1"))


def normalize_hierarchy_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Normalizer: the three hierarchy-level columns as one row per level."""
    v1 = read_table(spark, tables, "finc_lob_dim_v1")
    return v1.select(
        "SSP_FINC_LOB_DIM_Key", "FINC_LOB_CD",
        F.expr("stack(3, 1, FINC_LOB_HRCHY_LVL1, 2, FINC_LOB_HRCHY_LVL2, 3, FINC_LOB_HRCHY_LVL3) AS (level, level_value)"),
    ).select("SSP_FINC_LOB_DIM_Key", "FINC_LOB_CD", F.col("level").cast("int"), "level_value")


# Descriptive ports of the intermediate dimension that default to 'UNKNOWN'.
DEFAULTED_PORTS = [
    "FINC_LOB_NM", "FINC_LOB_BUS_NM", "FINC_LOB_BUS_NM_UAT", "FINC_LOB_HRCHY_ID",
    "FINC_LOB_HRCHY_LVL1", "FINC_LOB_HRCHY_LVL2", "FINC_LOB_HRCHY_LVL3",
]


def v1_port_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Port default values: nulls in the descriptive columns become 'UNKNOWN'."""
    v1 = read_table(spark, tables, "finc_lob_dim_v1")
    return v1.select(
        "SSP_FINC_LOB_DIM_Key", "FINC_LOB_CD", *[F.coalesce(F.col(c), F.lit("UNKNOWN")).alias(c) for c in DEFAULTED_PORTS]
    )


def data_driven_strategy(matched: Column) -> Column:
    """Default row-level strategy of the data-driven load (one of the DD_ flags)."""
    code, ind = F.col("FINC_LOB_CD"), F.col("IS_ACTV_IND")
    not_n = ~F.coalesce(ind == "N", F.lit(False))
    return (
        F.when(code.isNull(), F.lit("DD_REJECT"))
        .when(F.coalesce(ind == "N", F.lit(False)) & matched, F.lit("DD_DELETE"))
        .when(matched, F.lit("DD_UPDATE"))
        .when(not_n, F.lit("DD_INSERT"))
        .otherwise(F.lit("DD_REJECT"))
    )


def apply_strategy(target: DataFrame, v1: DataFrame, strategy=data_driven_strategy) -> tuple[DataFrame, DataFrame]:
    """Flag each source row and apply the flags; returns (new target, rejected rows)."""
    source = current_source(v1)
    known = target.select(F.col("FINC_LOB_CD").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    flagged = lookup_join(source, known, "FINC_LOB_CD", "_known", "left").withColumn(
        "strategy", strategy(F.col("_known").isNotNull())
    ).drop("_known")
    rejects = flagged.where(F.col("strategy") == "DD_REJECT").withColumn(
        "reason",
        F.when(F.col("FINC_LOB_CD").isNull(), F.lit("NULL_FINC_LOB_CD")).otherwise(F.lit("INACTIVE_NEW_CODE")),
    )
    applied = flagged.where(F.col("strategy") != "DD_REJECT")
    st = F.col("s.strategy")
    new_target = merge_snapshot(
        target, applied, "FINC_LOB_CD",
        {c: target_value(c, "s.") for c in SHARED_COLUMNS},
        {c: target_value(c, "s.") for c in TARGET_COLUMNS},
        matched_if=st == "DD_UPDATE", not_matched_if=st == "DD_INSERT", delete_if=st == "DD_DELETE",
    )
    return new_target, rejects


def run_data_driven(spark: SparkSession, v1_location: str, dim_location: str, out_root: str) -> str:
    """Data-driven load: rejects written apart, new snapshot written, then switched."""
    prepare(spark)
    v1 = read_location(spark, v1_location, "finc_lob_dim_v1")
    target = read_location(spark, dim_location, "finc_lob_dim")
    new_target, rejects = apply_strategy(target, v1)
    write_side_table(rejects, f"{out_root}/rejects/{new_run_id()}")
    return write_snapshot(new_target, f"{out_root}/finc_lob_dim")


def update_strategy_data_driven(spark: SparkSession, tables: str) -> DataFrame:
    """Flag each current intermediate row insert, update, delete or reject and apply the flags."""
    out_root = job_dir(spark, "update_strategy_data_driven", new_run_id())
    run_data_driven(spark, table_path(tables, "finc_lob_dim_v1"), table_path(tables, "finc_lob_dim"), out_root)
    return read_current(spark, f"{out_root}/finc_lob_dim", FINC_LOB_DIM)


def run_with_sql(spark: SparkSession, pre_sql: list[tuple[str, dict]], load, post_sql: list[tuple[str, dict]]):
    """Run ``load()`` between pre-load and post-load SQL statements, in order.

    Statements are (text, named arguments) pairs; values are bound as
    parameters, never spliced into the text. A failing statement stops the
    load before anything later runs.
    """
    for text, args in pre_sql:
        spark.sql(text, args=args or None).collect()
    result = load()
    for text, args in post_sql:
        spark.sql(text, args=args or None).collect()
    return result


# Session SQL of ``load_with_pre_post_sql``: load current rows only, then count what changed.
PRE_LOAD_SQL = [(
    "CREATE OR REPLACE TEMPORARY VIEW load_source AS SELECT * FROM load_intermediate WHERE IsCurrent = :current_flag",
    {"current_flag": "1"},
)]
POST_LOAD_SQL = [(
    "CREATE OR REPLACE TEMPORARY VIEW load_audit AS SELECT (SELECT count(*) FROM load_source) AS source_rows, "
    "(SELECT count(*) FROM load_before) AS rows_before, (SELECT count(*) FROM load_result) AS rows_after", {},
)]


def run_load_with_sql(spark: SparkSession, v1_location: str, dim_location: str, out_root: str,
                      pre_sql: list[tuple[str, dict]], post_sql: list[tuple[str, dict]]) -> str:
    """Upsert the final dimension between the caller's SQL statements; returns the new snapshot's path.

    Statements can use the views load_intermediate and load_before (the tables
    as they were) and load_source (the rows to load, all intermediate ones
    unless a pre-load statement replaces it); post-load ones also load_result.
    """
    read_path(spark, v1_location, "finc_lob_dim_v1").createOrReplaceTempView("load_intermediate")
    read_path(spark, dim_location, "finc_lob_dim").createOrReplaceTempView("load_before")
    spark.table("load_intermediate").createOrReplaceTempView("load_source")

    def load() -> str:
        path = write_snapshot(upsert_final(spark.table("load_before"), spark.table("load_source")), out_root)
        spark.read.parquet(path).createOrReplaceTempView("load_result")
        return path

    return run_with_sql(spark, pre_sql, load, post_sql)


def load_with_pre_post_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the final dimension between session pre-load and post-load SQL; see the statements above."""
    prepare(spark)
    out_root = job_dir(spark, "load_with_pre_post_sql", new_run_id())
    return spark.read.parquet(run_load_with_sql(
        spark, table_path(tables, "finc_lob_dim_v1"), table_path(tables, "finc_lob_dim"), out_root, PRE_LOAD_SQL, POST_LOAD_SQL
    ))


# Reference SQL (DuckDB) for the final dimension after the upsert.
LOB_DIM_UPSERT_SQL = """
WITH cur AS (SELECT * FROM finc_lob_dim_v1 WHERE IsCurrent = '1'),
src AS (
  SELECT * FROM cur WHERE FINC_LOB_CD IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY FINC_LOB_CD ORDER BY SSP_FINC_LOB_DIM_Key DESC) = 1
  UNION ALL SELECT * FROM cur WHERE FINC_LOB_CD IS NULL
)
SELECT t.FINC_LOB_CD_SK,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.FINC_LOB_CD ELSE s.FINC_LOB_CD END AS FINC_LOB_CD,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.FINC_LOB_ARBR_CD ELSE s.FINC_LOB_ARBR_CD END AS FINC_LOB_ARBR_CD,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.FINC_LOB_NM ELSE s.FINC_LOB_NM END AS FINC_LOB_NM,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.FINC_LOB_BUS_NM ELSE s.FINC_LOB_BUS_NM END AS FINC_LOB_BUS_NM,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.FINC_LOB_BUS_NM_UAT ELSE s.FINC_LOB_BUS_NM_UAT END AS FINC_LOB_BUS_NM_UAT,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.FINC_LOB_HRCHY_ID ELSE s.FINC_LOB_HRCHY_ID END AS FINC_LOB_HRCHY_ID,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.ACTV_DT ELSE timezone('America/New_York', s.ACTV_DT) END AS ACTV_DT,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.INACTV_DT ELSE timezone('America/New_York', s.INACTV_DT) END AS INACTV_DT,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.IS_ACTV_IND ELSE s.IS_ACTV_IND END AS IS_ACTV_IND,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.DIM_SRC_CD ELSE s.DIM_SRC_CD END AS DIM_SRC_CD,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.DIM_LAST_MDFD_DT ELSE timezone('America/New_York', s.DIM_LAST_MDFD_DT) END AS DIM_LAST_MDFD_DT,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.FINC_LOB_HRCHY_LVL1 ELSE s.FINC_LOB_HRCHY_LVL1 END AS FINC_LOB_HRCHY_LVL1,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.FINC_LOB_HRCHY_LVL2 ELSE s.FINC_LOB_HRCHY_LVL2 END AS FINC_LOB_HRCHY_LVL2,
  CASE WHEN s.FINC_LOB_CD IS NULL THEN t.FINC_LOB_HRCHY_LVL3 ELSE s.FINC_LOB_HRCHY_LVL3 END AS FINC_LOB_HRCHY_LVL3
FROM finc_lob_dim t LEFT JOIN src s ON t.FINC_LOB_CD = s.FINC_LOB_CD
UNION ALL
SELECT CAST(s.SSP_FINC_LOB_DIM_Key AS DECIMAL(12,0)), s.FINC_LOB_CD, s.FINC_LOB_ARBR_CD, s.FINC_LOB_NM,
  s.FINC_LOB_BUS_NM, s.FINC_LOB_BUS_NM_UAT, s.FINC_LOB_HRCHY_ID,
  timezone('America/New_York', s.ACTV_DT), timezone('America/New_York', s.INACTV_DT), s.IS_ACTV_IND,
  s.DIM_SRC_CD, timezone('America/New_York', s.DIM_LAST_MDFD_DT), s.FINC_LOB_HRCHY_LVL1,
  s.FINC_LOB_HRCHY_LVL2, s.FINC_LOB_HRCHY_LVL3
FROM src s WHERE NOT EXISTS (SELECT 1 FROM finc_lob_dim t WHERE t.FINC_LOB_CD = s.FINC_LOB_CD)
"""


_V1_AS_TARGET = """CAST(SSP_FINC_LOB_DIM_Key AS DECIMAL(12,0)) AS FINC_LOB_CD_SK, FINC_LOB_CD, FINC_LOB_ARBR_CD,
  FINC_LOB_NM, FINC_LOB_BUS_NM, FINC_LOB_BUS_NM_UAT, FINC_LOB_HRCHY_ID, timezone('America/New_York', ACTV_DT),
  timezone('America/New_York', INACTV_DT), IS_ACTV_IND, DIM_SRC_CD, timezone('America/New_York', DIM_LAST_MDFD_DT),
  FINC_LOB_HRCHY_LVL1, FINC_LOB_HRCHY_LVL2, FINC_LOB_HRCHY_LVL3"""

# Reference SQL (DuckDB) for the intermediate rows projected to the final schema.
PROJECT_V1_TO_TARGET_SQL = f"SELECT {_V1_AS_TARGET} FROM finc_lob_dim_v1"

# Reference SQL (DuckDB) for the truncate-and-insert load.
TRUNCATE_INSERT_LOAD_SQL = f"SELECT {_V1_AS_TARGET} FROM finc_lob_dim_v1 WHERE IsCurrent = '1'"

NORMALIZE_HIERARCHY_LEVELS_SQL = """
SELECT SSP_FINC_LOB_DIM_Key, FINC_LOB_CD, 1, FINC_LOB_HRCHY_LVL1 FROM finc_lob_dim_v1
UNION ALL SELECT SSP_FINC_LOB_DIM_Key, FINC_LOB_CD, 2, FINC_LOB_HRCHY_LVL2 FROM finc_lob_dim_v1
UNION ALL SELECT SSP_FINC_LOB_DIM_Key, FINC_LOB_CD, 3, FINC_LOB_HRCHY_LVL3 FROM finc_lob_dim_v1
"""

V1_PORT_DEFAULTS_SQL = """
SELECT SSP_FINC_LOB_DIM_Key, FINC_LOB_CD, coalesce(FINC_LOB_NM, 'UNKNOWN'), coalesce(FINC_LOB_BUS_NM, 'UNKNOWN'),
  coalesce(FINC_LOB_BUS_NM_UAT, 'UNKNOWN'), coalesce(FINC_LOB_HRCHY_ID, 'UNKNOWN'),
  coalesce(FINC_LOB_HRCHY_LVL1, 'UNKNOWN'), coalesce(FINC_LOB_HRCHY_LVL2, 'UNKNOWN'),
  coalesce(FINC_LOB_HRCHY_LVL3, 'UNKNOWN')
FROM finc_lob_dim_v1
"""

MERGE_CARDINALITY_GUARD_SQL = """
SELECT d.FINC_LOB_CD_SK, d.FINC_LOB_CD, count(*) AS n_source_rows
FROM finc_lob_dim d JOIN finc_lob_dim_v1 v ON d.FINC_LOB_CD = v.FINC_LOB_CD
GROUP BY 1, 2 HAVING count(*) >= 2
"""

LOB_CODE_STATUS_SQL = """
SELECT c.FINC_LOB_CD, CASE WHEN count(d.FINC_LOB_CD) > 0 THEN 'KNOWN' ELSE 'NEW' END, count(d.FINC_LOB_CD)
FROM (SELECT DISTINCT FINC_LOB_CD FROM finc_lob_dim_v1 WHERE FINC_LOB_CD IS NOT NULL) c
LEFT JOIN finc_lob_dim d ON c.FINC_LOB_CD = d.FINC_LOB_CD GROUP BY 1
"""

LOB_DIM_QUALITY_REPORT_SQL = """
WITH t AS (
  SELECT 'finc_lob_dim_v1' AS table_name, FINC_LOB_CD, IS_ACTV_IND, IsCurrent = '1' AS counted FROM finc_lob_dim_v1
  UNION ALL SELECT 'finc_lob_dim', FINC_LOB_CD, IS_ACTV_IND, TRUE FROM finc_lob_dim),
dup AS (SELECT table_name, count(*) AS n FROM (SELECT table_name, FINC_LOB_CD FROM t
        WHERE FINC_LOB_CD IS NOT NULL AND counted GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1),
s AS (SELECT table_name, count(*) AS n_rows, count(*) FILTER (WHERE FINC_LOB_CD IS NULL) AS n_null_code,
        count(DISTINCT FINC_LOB_CD) AS n_distinct_code,
        count(*) FILTER (WHERE FINC_LOB_CD IS NOT NULL
          AND FINC_LOB_CD <> upper(regexp_replace(FINC_LOB_CD, '^[ \\t]+|[ \\t]+$', '', 'g'))) AS n_noncanonical_code,
        count(*) FILTER (WHERE IS_ACTV_IND IS DISTINCT FROM 'Y') AS n_inactive
      FROM t GROUP BY 1)
SELECT table_name, metric, value FROM (
  SELECT s.table_name, s.n_rows, s.n_null_code, s.n_distinct_code, coalesce(dup.n, 0) AS n_dup_code,
         s.n_noncanonical_code, s.n_inactive FROM s LEFT JOIN dup USING (table_name))
UNPIVOT (value FOR metric IN (n_rows, n_null_code, n_distinct_code, n_dup_code, n_noncanonical_code, n_inactive))
"""

_CURRENT_SOURCE_CTE = """cur AS (SELECT * FROM finc_lob_dim_v1 WHERE IsCurrent = '1'),
src AS (
  SELECT * FROM cur WHERE FINC_LOB_CD IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY FINC_LOB_CD ORDER BY SSP_FINC_LOB_DIM_Key DESC) = 1
  UNION ALL SELECT * FROM cur WHERE FINC_LOB_CD IS NULL
)"""

LOB_DIM_CHANGE_AUDIT_SQL = f"""
WITH {_CURRENT_SOURCE_CTE},
j AS (SELECT d.*, s.FINC_LOB_ARBR_CD AS n1, s.FINC_LOB_NM AS n2, s.FINC_LOB_BUS_NM AS n3,
        s.FINC_LOB_BUS_NM_UAT AS n4, s.FINC_LOB_HRCHY_ID AS n5, timezone('America/New_York', s.ACTV_DT) AS n6,
        timezone('America/New_York', s.INACTV_DT) AS n7, s.IS_ACTV_IND AS n8, s.DIM_SRC_CD AS n9,
        timezone('America/New_York', s.DIM_LAST_MDFD_DT) AS n10, s.FINC_LOB_HRCHY_LVL1 AS n11,
        s.FINC_LOB_HRCHY_LVL2 AS n12, s.FINC_LOB_HRCHY_LVL3 AS n13
      FROM finc_lob_dim d JOIN src s ON d.FINC_LOB_CD = s.FINC_LOB_CD),
p AS (
  SELECT FINC_LOB_CD_SK, FINC_LOB_CD, 'FINC_LOB_ARBR_CD' AS c, FINC_LOB_ARBR_CD AS o, n1 AS n FROM j
  UNION ALL SELECT FINC_LOB_CD_SK, FINC_LOB_CD, 'FINC_LOB_NM', FINC_LOB_NM, n2 FROM j
  UNION ALL SELECT FINC_LOB_CD_SK, FINC_LOB_CD, 'FINC_LOB_BUS_NM', FINC_LOB_BUS_NM, n3 FROM j
  UNION ALL SELECT FINC_LOB_CD_SK, FINC_LOB_CD, 'FINC_LOB_BUS_NM_UAT', FINC_LOB_BUS_NM_UAT, n4 FROM j
  UNION ALL SELECT FINC_LOB_CD_SK, FINC_LOB_CD, 'FINC_LOB_HRCHY_ID', FINC_LOB_HRCHY_ID, n5 FROM j
  UNION ALL SELECT FINC_LOB_CD_SK, FINC_LOB_CD, 'ACTV_DT', strftime(ACTV_DT AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'),
    strftime(n6 AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') FROM j
  UNION ALL SELECT FINC_LOB_CD_SK, FINC_LOB_CD, 'INACTV_DT', strftime(INACTV_DT AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'),
    strftime(n7 AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') FROM j
  UNION ALL SELECT FINC_LOB_CD_SK, FINC_LOB_CD, 'IS_ACTV_IND', IS_ACTV_IND, n8 FROM j
  UNION ALL SELECT FINC_LOB_CD_SK, FINC_LOB_CD, 'DIM_SRC_CD', DIM_SRC_CD, n9 FROM j
  UNION ALL SELECT FINC_LOB_CD_SK, FINC_LOB_CD, 'DIM_LAST_MDFD_DT',
    strftime(DIM_LAST_MDFD_DT AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'),
    strftime(n10 AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') FROM j
  UNION ALL SELECT FINC_LOB_CD_SK, FINC_LOB_CD, 'FINC_LOB_HRCHY_LVL1', FINC_LOB_HRCHY_LVL1, n11 FROM j
  UNION ALL SELECT FINC_LOB_CD_SK, FINC_LOB_CD, 'FINC_LOB_HRCHY_LVL2', FINC_LOB_HRCHY_LVL2, n12 FROM j
  UNION ALL SELECT FINC_LOB_CD_SK, FINC_LOB_CD, 'FINC_LOB_HRCHY_LVL3', FINC_LOB_HRCHY_LVL3, n13 FROM j)
SELECT FINC_LOB_CD_SK, FINC_LOB_CD, c, o, n FROM p WHERE o IS DISTINCT FROM n
"""

UPDATE_STRATEGY_DATA_DRIVEN_SQL = f"""
WITH {_CURRENT_SOURCE_CTE},
f AS (SELECT s.*, CASE WHEN s.FINC_LOB_CD IS NULL THEN 'DD_REJECT'
        WHEN s.IS_ACTV_IND = 'N' AND EXISTS (SELECT 1 FROM finc_lob_dim d WHERE d.FINC_LOB_CD = s.FINC_LOB_CD) THEN 'DD_DELETE'
        WHEN EXISTS (SELECT 1 FROM finc_lob_dim d WHERE d.FINC_LOB_CD = s.FINC_LOB_CD) THEN 'DD_UPDATE'
        WHEN s.IS_ACTV_IND IS DISTINCT FROM 'N' THEN 'DD_INSERT' ELSE 'DD_REJECT' END AS st FROM src s)
SELECT t.FINC_LOB_CD_SK,
  CASE WHEN f.st = 'DD_UPDATE' THEN f.FINC_LOB_CD ELSE t.FINC_LOB_CD END,
  CASE WHEN f.st = 'DD_UPDATE' THEN f.FINC_LOB_ARBR_CD ELSE t.FINC_LOB_ARBR_CD END,
  CASE WHEN f.st = 'DD_UPDATE' THEN f.FINC_LOB_NM ELSE t.FINC_LOB_NM END,
  CASE WHEN f.st = 'DD_UPDATE' THEN f.FINC_LOB_BUS_NM ELSE t.FINC_LOB_BUS_NM END,
  CASE WHEN f.st = 'DD_UPDATE' THEN f.FINC_LOB_BUS_NM_UAT ELSE t.FINC_LOB_BUS_NM_UAT END,
  CASE WHEN f.st = 'DD_UPDATE' THEN f.FINC_LOB_HRCHY_ID ELSE t.FINC_LOB_HRCHY_ID END,
  CASE WHEN f.st = 'DD_UPDATE' THEN timezone('America/New_York', f.ACTV_DT) ELSE t.ACTV_DT END,
  CASE WHEN f.st = 'DD_UPDATE' THEN timezone('America/New_York', f.INACTV_DT) ELSE t.INACTV_DT END,
  CASE WHEN f.st = 'DD_UPDATE' THEN f.IS_ACTV_IND ELSE t.IS_ACTV_IND END,
  CASE WHEN f.st = 'DD_UPDATE' THEN f.DIM_SRC_CD ELSE t.DIM_SRC_CD END,
  CASE WHEN f.st = 'DD_UPDATE' THEN timezone('America/New_York', f.DIM_LAST_MDFD_DT) ELSE t.DIM_LAST_MDFD_DT END,
  CASE WHEN f.st = 'DD_UPDATE' THEN f.FINC_LOB_HRCHY_LVL1 ELSE t.FINC_LOB_HRCHY_LVL1 END,
  CASE WHEN f.st = 'DD_UPDATE' THEN f.FINC_LOB_HRCHY_LVL2 ELSE t.FINC_LOB_HRCHY_LVL2 END,
  CASE WHEN f.st = 'DD_UPDATE' THEN f.FINC_LOB_HRCHY_LVL3 ELSE t.FINC_LOB_HRCHY_LVL3 END
FROM finc_lob_dim t LEFT JOIN f ON t.FINC_LOB_CD = f.FINC_LOB_CD
WHERE f.st IS DISTINCT FROM 'DD_DELETE'
UNION ALL
SELECT {_V1_AS_TARGET} FROM f WHERE st = 'DD_INSERT'
"""

_SEED_NEW_CODES = """m AS (SELECT coalesce(max(SSP_FINC_LOB_DIM_Key), 0) AS mx FROM finc_lob_dim_v1),
nc AS (SELECT FNCL_LOB_ID, (SELECT mx FROM m) + row_number() OVER (ORDER BY FNCL_LOB_ID) AS new_key
       FROM (SELECT DISTINCT FNCL_LOB_ID FROM stg_cust_mstr WHERE FNCL_LOB_ID IS NOT NULL) c
       WHERE NOT EXISTS (SELECT 1 FROM finc_lob_dim_v1 v WHERE v.FINC_LOB_CD = c.FNCL_LOB_ID))"""

SURROGATE_DENSE_ASSIGN_SQL = f"WITH {_SEED_NEW_CODES} SELECT FNCL_LOB_ID, new_key FROM nc"

LOB_DIM_V1_SEED_SQL = f"""
WITH {_SEED_NEW_CODES}
SELECT * FROM finc_lob_dim_v1
UNION ALL
SELECT new_key, NULL, NULL, '1', NULL, 1, FNCL_LOB_ID, 'ARBOR', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN',
  TIMESTAMP '{DEFAULT_RUN_TS:%Y-%m-%d %H:%M:%S}', TIMESTAMP '9999-12-31 00:00:00', 'Y', 'ODS',
  TIMESTAMP '{DEFAULT_RUN_TS:%Y-%m-%d %H:%M:%S}', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN'
FROM nc
"""
