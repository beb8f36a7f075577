"""Jobs over the customer staging feed: source-qualifier reads, lookups,
routers, sequences, ranks, aggregators and expression ports.

The feed is the largest table and one LOB code holds about a tenth of its
rows, so every grouping on the code is pre-aggregated below the code (by
customer) or reduced on the map side, and every join on the code either
broadcasts a size-checked lookup side or salts the hot codes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.functions import mapping as m
from dimflow.functions.dialect import run_query, translate
from dimflow.operators.joins import lookup_join, prefixed
from dimflow.operators.router import route_long
from dimflow.operators.sequence import with_sequence
from dimflow.plans.lob_dim import DEFAULT_RUN_TS
from dimflow.session import job_dir, new_run_id, prepare
from dimflow.sinks.snapshots import write_side_table
from dimflow.sources.tables import read_path, read_table

STG_COLUMNS = [
    "CUST_ID", "FNCL_LOB_ID", "CUST_NM", "CUST_STAT_CD", "ACCT_OPEN_DT", "CR_LMT_AMT",
    "SRC_SYS_CD", "BATCH_ID", "LOAD_TS", "RMK_TXT",
]


def _stg(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stg_cust_mstr")


def _dim(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "finc_lob_dim")


# --- source qualifier ------------------------------------------------------

def split_intake(stg: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): rows with a LOB code pass; the rest get a reason."""
    accepted = stg.where(F.col("FNCL_LOB_ID").isNotNull())
    quarantined = stg.where(F.col("FNCL_LOB_ID").isNull()).withColumn("reason", F.lit("NULL_FNCL_LOB_ID"))
    return accepted, quarantined


def run_intake(spark: SparkSession, stg_location: str, out_root: str) -> str:
    """Read the feed with its declared schema; write quarantine and accepted rows."""
    accepted, quarantined = split_intake(read_path(spark, stg_location, "stg_cust_mstr"))
    write_side_table(quarantined, f"{out_root}/quarantine")
    return write_side_table(accepted, f"{out_root}/accepted")


def stg_intake_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted staging rows (those carrying a LOB code); null-code rows are quarantined."""
    from dimflow.sources.tables import table_path

    out_root = job_dir(spark, "stg_intake_validate", new_run_id())
    path = run_intake(spark, table_path(tables, "stg_cust_mstr"), out_root)
    return read_path(spark, path, "stg_cust_mstr")


STG_INTAKE_VALIDATE_SQL = "SELECT * FROM stg_cust_mstr WHERE FNCL_LOB_ID IS NOT NULL"


def stg_distinct_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct non-null LOB codes, exactly as stored (only the code column is read)."""
    return _stg(spark, tables).select("FNCL_LOB_ID").where(F.col("FNCL_LOB_ID").isNotNull()).distinct()


STG_DISTINCT_CODES_SQL = "SELECT DISTINCT FNCL_LOB_ID FROM stg_cust_mstr WHERE FNCL_LOB_ID IS NOT NULL"

# Window and prefix of the registered extract.
WINDOW_FROM_TS = "2025-01-01 00:00:00"
WINDOW_TO_TS = "2025-07-01 00:00:00"
WINDOW_CODE_PREFIX = "RTL"


def window_extract(spark: SparkSession, stg: DataFrame, from_ts: str, to_ts: str, code_prefix: str) -> DataFrame:
    """Rows loaded in [from_ts, to_ts) whose code starts with ``code_prefix`` (literal).

    Parameters are bound as SQL named arguments, never spliced into text.
    """
    return spark.sql(
        "SELECT CUST_ID, FNCL_LOB_ID, BATCH_ID, LOAD_TS FROM {stg} "
        "WHERE LOAD_TS >= CAST(:from_ts AS TIMESTAMP_NTZ) AND LOAD_TS < CAST(:to_ts AS TIMESTAMP_NTZ) "
        "AND startswith(FNCL_LOB_ID, :code_prefix)",
        args={"from_ts": from_ts, "to_ts": to_ts, "code_prefix": code_prefix},
        stg=stg,
    )


def stg_window_extract(spark: SparkSession, tables: str, from_ts: str = WINDOW_FROM_TS,
                       to_ts: str = WINDOW_TO_TS, code_prefix: str = WINDOW_CODE_PREFIX) -> DataFrame:
    """Parameterised source read: staging rows of a load window and code prefix."""
    return window_extract(spark, _stg(spark, tables), from_ts, to_ts, code_prefix)


STG_WINDOW_EXTRACT_SQL = f"""
SELECT CUST_ID, FNCL_LOB_ID, BATCH_ID, LOAD_TS FROM stg_cust_mstr
WHERE LOAD_TS >= TIMESTAMP '{WINDOW_FROM_TS}' AND LOAD_TS < TIMESTAMP '{WINDOW_TO_TS}'
  AND starts_with(FNCL_LOB_ID, '{WINDOW_CODE_PREFIX}')
"""


def stg_exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Sorter with distinct: one copy of each exactly repeated staging row."""
    return _stg(spark, tables).distinct()


STG_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM stg_cust_mstr"

# --- first row per key -------------------------------------------------------

LATEST_COLUMNS = ["CUST_ID", "FNCL_LOB_ID", "CUST_STAT_CD", "CR_LMT_AMT", "BATCH_ID", "LOAD_TS"]


def latest_per_customer(stg: DataFrame, columns: list[str] = LATEST_COLUMNS) -> DataFrame:
    """Latest row of each customer: greatest LOAD_TS, then BATCH_ID, then the other values.

    A grouped max over a struct, reduced on the map side, so a customer with
    many versions never needs a full sort of its rows.
    """
    rest = [c for c in columns if c not in ("CUST_ID", "LOAD_TS", "BATCH_ID")]
    packed = F.struct(F.col("LOAD_TS"), F.col("BATCH_ID"), *[F.col(c) for c in rest])
    return stg.groupBy("CUST_ID").agg(F.max(packed).alias("_r")).select(
        [F.col("CUST_ID") if c == "CUST_ID" else F.col("_r." + c).alias(c) for c in columns]
    )


def stg_latest_customer(spark: SparkSession, tables: str) -> DataFrame:
    """First row per key: the latest staging version of each customer."""
    return latest_per_customer(_stg(spark, tables))


STG_LATEST_CUSTOMER_SQL = """
SELECT CUST_ID, FNCL_LOB_ID, CUST_STAT_CD, CR_LMT_AMT, BATCH_ID, LOAD_TS FROM stg_cust_mstr
QUALIFY row_number() OVER (PARTITION BY CUST_ID ORDER BY LOAD_TS DESC, BATCH_ID DESC,
  FNCL_LOB_ID DESC NULLS LAST, CUST_STAT_CD DESC NULLS LAST, CR_LMT_AMT DESC NULLS LAST) = 1
"""

# --- lookups -----------------------------------------------------------------

def code_lookup(dim: DataFrame, columns: list[str], prefix: str = "lkp_") -> DataFrame:
    """The final dimension as a lookup keyed by code, columns renamed with ``prefix``."""
    return prefixed(dim, ["FINC_LOB_CD", *columns], prefix)


def lookup_customer_lob(spark: SparkSession, tables: str) -> DataFrame:
    """Connected lookup of each staging row's LOB code; unmatched rows kept with nulls."""
    stg = _stg(spark, tables).select("CUST_ID", "FNCL_LOB_ID", "BATCH_ID", "LOAD_TS")
    lkp = code_lookup(_dim(spark, tables), ["FINC_LOB_CD_SK", "FINC_LOB_NM"])
    return lookup_join(stg, lkp, "FNCL_LOB_ID", "lkp_FINC_LOB_CD", "left").drop("lkp_FINC_LOB_CD")


LOOKUP_CUSTOMER_LOB_SQL = """
SELECT s.CUST_ID, s.FNCL_LOB_ID, s.BATCH_ID, s.LOAD_TS, d.FINC_LOB_CD_SK AS lkp_FINC_LOB_CD_SK,
  d.FINC_LOB_NM AS lkp_FINC_LOB_NM
FROM stg_cust_mstr s LEFT JOIN finc_lob_dim d ON s.FNCL_LOB_ID = d.FINC_LOB_CD
"""


def rows_by_code(dim: DataFrame, order: list[str], payload: list[str], prefix: str = "lkp_") -> DataFrame:
    """One row per code with all its dimension rows as an array sorted by ``order``.

    Collapsing the lookup side to one row per key means the probe side is
    never multiplied and picking a match is an array expression.
    """
    fields = [*order, *[c for c in payload if c not in order]]
    return dim.where(F.col("FINC_LOB_CD").isNotNull()).groupBy(F.col("FINC_LOB_CD").alias(prefix + "code")).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in fields]))).alias(prefix + "rows")
    )


def lookup_customer_lob_first(spark: SparkSession, tables: str) -> DataFrame:
    """Lookup returning at most one match: the dimension row with the smallest surrogate key."""
    stg = _stg(spark, tables).select("CUST_ID", "FNCL_LOB_ID", "BATCH_ID", "LOAD_TS")
    lkp = _dim(spark, tables).groupBy(F.col("FINC_LOB_CD").alias("lkp_code")).agg(
        F.min(F.struct("FINC_LOB_CD_SK", "FINC_LOB_NM")).alias("_first")
    )
    joined = lookup_join(stg, lkp, "FNCL_LOB_ID", "lkp_code", "left")
    return joined.select(
        "CUST_ID", "FNCL_LOB_ID", "BATCH_ID", "LOAD_TS",
        F.col("_first.FINC_LOB_CD_SK").alias("lkp_FINC_LOB_CD_SK"), F.col("_first.FINC_LOB_NM").alias("lkp_FINC_LOB_NM"),
    )


LOOKUP_CUSTOMER_LOB_FIRST_SQL = """
WITH f AS (SELECT FINC_LOB_CD, min(FINC_LOB_CD_SK) AS sk FROM finc_lob_dim GROUP BY 1),
d AS (SELECT f.FINC_LOB_CD, f.sk, (SELECT min(FINC_LOB_NM) FROM finc_lob_dim x
       WHERE x.FINC_LOB_CD = f.FINC_LOB_CD AND x.FINC_LOB_CD_SK = f.sk) AS nm FROM f)
SELECT s.CUST_ID, s.FNCL_LOB_ID, s.BATCH_ID, s.LOAD_TS, d.sk, d.nm
FROM stg_cust_mstr s LEFT JOIN d ON s.FNCL_LOB_ID = d.FINC_LOB_CD
"""


def lookup_active_range(spark: SparkSession, tables: str) -> DataFrame:
    """Lookup by code and active period: the smallest-key row active at the load instant."""
    prepare(spark)
    stg = _stg(spark, tables).select("CUST_ID", "FNCL_LOB_ID", "LOAD_TS")
    lkp = rows_by_code(_dim(spark, tables), ["FINC_LOB_CD_SK"], ["ACTV_DT", "INACTV_DT", "IS_ACTV_IND"])
    joined = lookup_join(stg, lkp, "FNCL_LOB_ID", "lkp_code", "left")
    t = m.wall_to_utc(F.col("LOAD_TS"))
    hit = F.filter(F.col("lkp_rows"), lambda r: (r["ACTV_DT"] <= t) & (t < r["INACTV_DT"]))
    first = F.get(hit, 0)
    return joined.select(
        "CUST_ID", "FNCL_LOB_ID", "LOAD_TS",
        first["FINC_LOB_CD_SK"].alias("lkp_FINC_LOB_CD_SK"), first["IS_ACTV_IND"].alias("lkp_IS_ACTV_IND"),
    )


LOOKUP_ACTIVE_RANGE_SQL = """
WITH s AS (SELECT CUST_ID, FNCL_LOB_ID, LOAD_TS, timezone('America/New_York', LOAD_TS) AS t,
             row_number() OVER () AS rid FROM stg_cust_mstr),
m AS (SELECT s.rid, d.FINC_LOB_CD_SK, d.IS_ACTV_IND FROM s JOIN finc_lob_dim d
      ON d.FINC_LOB_CD = s.FNCL_LOB_ID AND d.ACTV_DT <= s.t AND s.t < d.INACTV_DT
      QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY d.FINC_LOB_CD_SK, d.IS_ACTV_IND) = 1)
SELECT s.CUST_ID, s.FNCL_LOB_ID, s.LOAD_TS, m.FINC_LOB_CD_SK, m.IS_ACTV_IND FROM s LEFT JOIN m USING (rid)
"""


def lookup_sql_override(spark: SparkSession, tables: str) -> DataFrame:
    """Lookup whose source is a SQL override: only active final-dimension rows."""
    override = spark.sql(
        "SELECT FINC_LOB_CD, FINC_LOB_CD_SK, FINC_LOB_NM FROM {dim} WHERE IS_ACTV_IND = :active",
        args={"active": "Y"}, dim=_dim(spark, tables),
    )
    stg = _stg(spark, tables).select("CUST_ID", "FNCL_LOB_ID", "LOAD_TS")
    lkp = prefixed(override, ["FINC_LOB_CD", "FINC_LOB_CD_SK", "FINC_LOB_NM"], "lkp_")
    return lookup_join(stg, lkp, "FNCL_LOB_ID", "lkp_FINC_LOB_CD", "left").drop("lkp_FINC_LOB_CD")


LOOKUP_SQL_OVERRIDE_SQL = """
SELECT s.CUST_ID, s.FNCL_LOB_ID, s.LOAD_TS, d.FINC_LOB_CD_SK, d.FINC_LOB_NM
FROM stg_cust_mstr s LEFT JOIN (SELECT FINC_LOB_CD, FINC_LOB_CD_SK, FINC_LOB_NM FROM finc_lob_dim
  WHERE IS_ACTV_IND = 'Y') d ON s.FNCL_LOB_ID = d.FINC_LOB_CD
"""


LATEST_CUSTOMERS_OVERRIDE = (
    "SELECT CUST_ID, LOWER(CUST_STAT_CD) STAT, TRIM(BOTH '0' FROM FNCL_LOB_ID) CODE, INDEX(FNCL_LOB_ID, 'X') X_POS, "
    "CHAR_LENGTH(CUST_NM) NM_LEN, ZEROIFNULL(CR_LMT_AMT) LMT, NULLIFZERO(CR_LMT_AMT) LMT_NZ, TO_CHAR(LOAD_TS, 'YYYYMM') LOAD_MON, "
    "CURRENT_DATE RUN_DT FROM stg_cust_mstr WHERE LOAD_TS >= $$LOAD_FROM "
    "QUALIFY ROW_NUMBER() OVER (PARTITION BY CUST_ID ORDER BY LOAD_TS DESC, BATCH_ID DESC) = 1"
)


def source_sql_dialect(spark: SparkSession, tables: str, run_time=DEFAULT_RUN_TS) -> DataFrame:
    """Customers' latest rows by a query in the old warehouse's dialect, run as it stands, and the run date."""
    prepare(spark)
    parameters = {"LOAD_FROM": dt.datetime(2025, 1, 1)}
    rows = run_query(spark, LATEST_CUSTOMERS_OVERRIDE, {"stg_cust_mstr": _stg(spark, tables)}, run_time, parameters)
    return rows.withColumn("SYS_DT", F.expr(translate("SYSDATE", run_time)).cast("date"))


SOURCE_SQL_DIALECT_SQL = f"""
SELECT CUST_ID, lower(CUST_STAT_CD), trim(FNCL_LOB_ID, '0'), instr(FNCL_LOB_ID, 'X'), length(CUST_NM), coalesce(CR_LMT_AMT, 0),
  nullif(CR_LMT_AMT, 0), strftime(LOAD_TS, '%Y%m'), DATE '{DEFAULT_RUN_TS:%Y-%m-%d}', DATE '{DEFAULT_RUN_TS:%Y-%m-%d}'
FROM stg_cust_mstr WHERE LOAD_TS >= TIMESTAMP '2025-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY CUST_ID ORDER BY LOAD_TS DESC, BATCH_ID DESC) = 1
"""


def unconnected_lookup(probe: DataFrame, call_arg: Column, lookup: DataFrame, key: str, ret: str,
                       out: str) -> DataFrame:
    """``:LKP.name(arg)`` as a join: one returned port, smallest on multiple matches.

    ``call_arg`` is null on rows whose expression does not call the lookup,
    so those rows get null without matching anything.
    """
    ret_side = lookup.groupBy(F.col(key).alias("_lkp_key")).agg(F.min(ret).alias(out))
    called = probe.withColumn("_lkp_arg", call_arg)
    return lookup_join(called, ret_side, "_lkp_arg", "_lkp_key", "left").drop("_lkp_arg", "_lkp_key")


def lookup_unconnected_call(spark: SparkSession, tables: str) -> DataFrame:
    """lob_sk = IIF(CUST_STAT_CD = 'A', :LKP.LKP_FINC_LOB_DIM(FNCL_LOB_ID), NULL)."""
    stg = _stg(spark, tables).select("CUST_ID", "LOAD_TS", "FNCL_LOB_ID", "CUST_STAT_CD")
    arg = F.when(F.col("CUST_STAT_CD") == "A", F.col("FNCL_LOB_ID"))
    dim = _dim(spark, tables).select("FINC_LOB_CD", "FINC_LOB_CD_SK")
    return unconnected_lookup(stg, arg, dim, "FINC_LOB_CD", "FINC_LOB_CD_SK", "lob_sk")


LOOKUP_UNCONNECTED_CALL_SQL = """
SELECT s.CUST_ID, s.LOAD_TS, s.FNCL_LOB_ID, s.CUST_STAT_CD,
  CASE WHEN s.CUST_STAT_CD = 'A' THEN d.sk END AS lob_sk
FROM stg_cust_mstr s LEFT JOIN (SELECT FINC_LOB_CD, min(FINC_LOB_CD_SK) AS sk FROM finc_lob_dim GROUP BY 1) d
  ON s.FNCL_LOB_ID = d.FINC_LOB_CD
"""


def joiner_inner_customer_lob(spark: SparkSession, tables: str) -> DataFrame:
    """Joiner, normal join: staging detail rows with their matching dimension master rows."""
    stg = _stg(spark, tables).select("CUST_ID", "FNCL_LOB_ID", "LOAD_TS")
    master = _dim(spark, tables).select("FINC_LOB_CD", "FINC_LOB_CD_SK", "FINC_LOB_BUS_NM", "IS_ACTV_IND")
    return lookup_join(stg, master, "FNCL_LOB_ID", "FINC_LOB_CD", "inner").drop("FINC_LOB_CD")


JOINER_INNER_CUSTOMER_LOB_SQL = """
SELECT s.CUST_ID, s.FNCL_LOB_ID, s.LOAD_TS, d.FINC_LOB_CD_SK, d.FINC_LOB_BUS_NM, d.IS_ACTV_IND
FROM stg_cust_mstr s JOIN finc_lob_dim d ON s.FNCL_LOB_ID = d.FINC_LOB_CD
"""


def joiner_outer_lob_customer(spark: SparkSession, tables: str) -> DataFrame:
    """Joiner, outer join: every dimension master row with its staging details, also codes nobody uses."""
    master = _dim(spark, tables).select("FINC_LOB_CD_SK", "FINC_LOB_CD", "FINC_LOB_NM")
    stg = _stg(spark, tables).select("FNCL_LOB_ID", "CUST_ID", "CUST_STAT_CD", "LOAD_TS")
    return lookup_join(master, stg, "FINC_LOB_CD", "FNCL_LOB_ID", "left").drop("FNCL_LOB_ID")


JOINER_OUTER_LOB_CUSTOMER_SQL = """
SELECT d.FINC_LOB_CD_SK, d.FINC_LOB_CD, d.FINC_LOB_NM, s.CUST_ID, s.CUST_STAT_CD, s.LOAD_TS
FROM finc_lob_dim d LEFT JOIN stg_cust_mstr s ON d.FINC_LOB_CD = s.FNCL_LOB_ID
"""


def user_join(spark: SparkSession, tables: str, names: list[str], join: str, source_filter: str, fields: list[str]) -> DataFrame:
    """Source qualifier over several tables with a join text and a filter text of the user's.

    Both texts and the connected fields name columns as table.column. The
    optimiser turns equalities in the join text into join keys.
    """
    joined = read_table(spark, tables, names[0]).alias(names[0])
    for name in names[1:]:
        joined = joined.crossJoin(read_table(spark, tables, name).alias(name))
    return joined.where(F.expr(join)).where(F.expr(source_filter or "true")).select(*fields)


def source_user_join(spark: SparkSession, tables: str) -> DataFrame:
    """Staging rows read together with their current intermediate and final dimension rows."""
    return user_join(
        spark, tables, ["stg_cust_mstr", "finc_lob_dim_v1", "finc_lob_dim"],
        "stg_cust_mstr.FNCL_LOB_ID = finc_lob_dim_v1.FINC_LOB_CD AND finc_lob_dim_v1.FINC_LOB_CD = finc_lob_dim.FINC_LOB_CD",
        "finc_lob_dim_v1.IsCurrent = '1'",
        ["stg_cust_mstr.CUST_ID", "stg_cust_mstr.FNCL_LOB_ID", "stg_cust_mstr.LOAD_TS",
         "finc_lob_dim_v1.SSP_FINC_LOB_DIM_Key", "finc_lob_dim.FINC_LOB_CD_SK"],
    )


SOURCE_USER_JOIN_SQL = """
SELECT s.CUST_ID, s.FNCL_LOB_ID, s.LOAD_TS, v.SSP_FINC_LOB_DIM_Key, d.FINC_LOB_CD_SK
FROM stg_cust_mstr s JOIN finc_lob_dim_v1 v ON s.FNCL_LOB_ID = v.FINC_LOB_CD AND v.IsCurrent = '1'
JOIN finc_lob_dim d ON v.FINC_LOB_CD = d.FINC_LOB_CD
"""

# --- router ------------------------------------------------------------------

def seed_router_input(stg: DataFrame, v1: DataFrame) -> DataFrame:
    """The seed mapping's looked-up codes: distinct staging codes left-joined to v1 rows."""
    codes = stg.select("FNCL_LOB_ID").where(F.col("FNCL_LOB_ID").isNotNull()).distinct()
    lkp = v1.select(F.col("FINC_LOB_CD").alias("_cd"), F.col("SSP_FINC_LOB_DIM_Key").alias("lkp_key"))
    return lookup_join(codes, lkp, "FNCL_LOB_ID", "_cd", "left").drop("_cd")


def seed_router_groups() -> dict[str, Column]:
    """The seed mapping's router groups: insert and update test the same condition."""
    lkp = F.col("lkp_key")
    return {
        "INSGRP": lkp.isNull(),
        "UPDGRP": m.iif(lkp.isNull(), F.lit(True), F.lit(False)),
    }


def router_groups_long(spark: SparkSession, tables: str) -> DataFrame:
    """Router in long form over the seed mapping's looked-up staging codes."""
    rows = seed_router_input(_stg(spark, tables), read_table(spark, tables, "finc_lob_dim_v1"))
    return route_long(rows, seed_router_groups(), default="DEFAULT1").select("FNCL_LOB_ID", "lkp_key", "group_name")


ROUTER_GROUPS_LONG_SQL = """
WITH c AS (SELECT DISTINCT FNCL_LOB_ID FROM stg_cust_mstr WHERE FNCL_LOB_ID IS NOT NULL),
r AS (SELECT c.FNCL_LOB_ID, v.SSP_FINC_LOB_DIM_Key AS lkp_key FROM c LEFT JOIN finc_lob_dim_v1 v
      ON c.FNCL_LOB_ID = v.FINC_LOB_CD)
SELECT FNCL_LOB_ID, lkp_key, 'INSGRP' FROM r WHERE lkp_key IS NULL
UNION ALL SELECT FNCL_LOB_ID, lkp_key, 'UPDGRP' FROM r WHERE lkp_key IS NULL
UNION ALL SELECT FNCL_LOB_ID, lkp_key, 'DEFAULT1' FROM r WHERE lkp_key IS NOT NULL
"""

# --- sequence, rank, normaliser -----------------------------------------------

def seq_nextval_staging(spark: SparkSession, tables: str, start: int = 1) -> DataFrame:
    """Stamp every staging row with NEXTVAL and CURRVAL, dense from ``start``, in parallel."""
    stg = _stg(spark, tables).select("CUST_ID", "BATCH_ID", "LOAD_TS")
    return with_sequence(stg, start=start)


def top_limits_per_lob(spark: SparkSession, tables: str, n: int = 3) -> DataFrame:
    """Rank transformation: customers with the n highest credit limits per code, ties equal.

    ``rank() <= n`` lets Spark insert a partial window-group limit before the
    shuffle, so each task sends only its local top rows of the hot code.
    """
    latest = latest_per_customer(_stg(spark, tables)).where(
        F.col("FNCL_LOB_ID").isNotNull() & F.col("CR_LMT_AMT").isNotNull()
    )
    w = Window.partitionBy("FNCL_LOB_ID").orderBy(F.col("CR_LMT_AMT").desc())
    return latest.withColumn("limit_rank", F.rank().over(w)).where(F.col("limit_rank") <= n).select(
        "FNCL_LOB_ID", "CUST_ID", "CR_LMT_AMT", F.col("limit_rank").cast("int")
    )


TOP_LIMITS_PER_LOB_SQL = """
WITH l AS (SELECT * FROM stg_cust_mstr QUALIFY row_number() OVER (PARTITION BY CUST_ID ORDER BY LOAD_TS DESC,
  BATCH_ID DESC, FNCL_LOB_ID DESC NULLS LAST, CUST_STAT_CD DESC NULLS LAST, CR_LMT_AMT DESC NULLS LAST) = 1)
SELECT * FROM (SELECT FNCL_LOB_ID, CUST_ID, CR_LMT_AMT,
  CAST(rank() OVER (PARTITION BY FNCL_LOB_ID ORDER BY CR_LMT_AMT DESC) AS INT) AS limit_rank
  FROM l WHERE FNCL_LOB_ID IS NOT NULL AND CR_LMT_AMT IS NOT NULL) WHERE limit_rank <= 3
"""

# --- aggregators ----------------------------------------------------------------

def lob_customer_aggregates(stg: DataFrame) -> DataFrame:
    """Per code: rows, distinct customers and credit-limit statistics.

    Two levels: first by (code, customer), which spreads a hot code over
    many tasks by customer, then by code over one row per customer and
    task (partial aggregation on the map side).
    """
    lim = F.col("CR_LMT_AMT")
    per_cust = stg.groupBy("FNCL_LOB_ID", "CUST_ID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(lim).alias("s"),
        F.count(lim).alias("c"),
        F.min(lim).alias("mn"),
        F.max(lim).alias("mx"),
        F.sum(F.when(F.col("CUST_STAT_CD") == "A", lim)).alias("a"),
    )
    per_code = per_cust.groupBy("FNCL_LOB_ID").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("s").cast("decimal(28,2)").alias("sum_limit"),
        F.sum("c").alias("_c"),
        F.min("mn").alias("min_limit"),
        F.max("mx").alias("max_limit"),
        F.sum("a").cast("decimal(28,2)").alias("active_limit"),
    )
    avg = F.round(F.col("sum_limit") / F.col("_c").cast("decimal(20,0)"), 6).cast("decimal(22,6)")
    return per_code.select(
        "FNCL_LOB_ID", F.col("n_rows").cast("bigint"), F.col("n_customers").cast("bigint"), "sum_limit",
        F.when(F.col("_c") > 0, avg).alias("avg_limit"), "min_limit", "max_limit", "active_limit",
    )


def agg_lob_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregator grouped by LOB code (null codes form one group)."""
    return lob_customer_aggregates(_stg(spark, tables))


AGG_LOB_CUSTOMERS_SQL = """
SELECT FNCL_LOB_ID, count(*) AS n_rows, count(DISTINCT CUST_ID) AS n_customers,
  CAST(sum(CR_LMT_AMT) AS DECIMAL(28,2)) AS sum_limit,
  CAST(round(CAST(sum(CR_LMT_AMT) AS DOUBLE) / count(CR_LMT_AMT), 6) AS DECIMAL(22,6)) AS avg_limit,
  min(CR_LMT_AMT) AS min_limit, max(CR_LMT_AMT) AS max_limit,
  CAST(sum(CR_LMT_AMT) FILTER (WHERE CUST_STAT_CD = 'A') AS DECIMAL(28,2)) AS active_limit
FROM stg_cust_mstr GROUP BY FNCL_LOB_ID
"""


def staging_totals(stg: DataFrame) -> DataFrame:
    """One totals row. Distinct counts are separate one-column aggregations
    (each deduplicated on the map side), joined as single rows."""
    base = stg.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("FNCL_LOB_ID").isNull(), 1)).alias("n_null_code"),
        F.sum("CR_LMT_AMT").cast("decimal(28,2)").alias("sum_limit"),
        F.min("LOAD_TS").alias("first_load"),
        F.max("LOAD_TS").alias("last_load"),
    )
    customers = stg.select("CUST_ID").distinct().agg(F.count(F.lit(1)).alias("n_customers"))
    codes = stg.select("FNCL_LOB_ID").where(F.col("FNCL_LOB_ID").isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias("n_codes")
    )
    return base.crossJoin(customers).crossJoin(codes).select(
        F.col("n_rows").cast("bigint"), F.col("n_customers").cast("bigint"), F.col("n_codes").cast("bigint"),
        F.col("n_null_code").cast("bigint"), "sum_limit", "first_load", "last_load",
    )


def agg_staging_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregator without group ports: one totals row over the whole feed."""
    return staging_totals(_stg(spark, tables))


AGG_STAGING_TOTALS_SQL = """
SELECT count(*), count(DISTINCT CUST_ID), count(DISTINCT FNCL_LOB_ID), count(*) FILTER (WHERE FNCL_LOB_ID IS NULL),
  CAST(sum(CR_LMT_AMT) AS DECIMAL(28,2)), min(LOAD_TS), max(LOAD_TS) FROM stg_cust_mstr
"""


def lob_customer_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Per active known code: latest staging customers by status, with dimension attributes."""
    latest = latest_per_customer(_stg(spark, tables))
    active = _dim(spark, tables).where(F.col("IS_ACTV_IND") == "Y").groupBy(F.col("FINC_LOB_CD").alias("_cd")).agg(
        F.min(F.struct("FINC_LOB_CD_SK", "FINC_LOB_BUS_NM")).alias("_first")
    )
    # Pre-aggregate per (code, status) before the join: one row per group, not per customer.
    groups = latest.groupBy("FNCL_LOB_ID", "CUST_STAT_CD").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("CR_LMT_AMT").cast("decimal(28,2)").alias("total_limit")
    )
    joined = lookup_join(groups, active, "FNCL_LOB_ID", "_cd", "inner")
    return joined.select(
        F.col("FNCL_LOB_ID").alias("FINC_LOB_CD"), F.col("_first.FINC_LOB_CD_SK").alias("FINC_LOB_CD_SK"),
        F.col("_first.FINC_LOB_BUS_NM").alias("FINC_LOB_BUS_NM"), "CUST_STAT_CD",
        F.col("n_customers").cast("bigint"), "total_limit",
    )


LOB_CUSTOMER_MIX_SQL = """
WITH l AS (SELECT * FROM stg_cust_mstr QUALIFY row_number() OVER (PARTITION BY CUST_ID ORDER BY LOAD_TS DESC,
  BATCH_ID DESC, FNCL_LOB_ID DESC NULLS LAST, CUST_STAT_CD DESC NULLS LAST, CR_LMT_AMT DESC NULLS LAST) = 1),
a AS (SELECT FINC_LOB_CD, FINC_LOB_CD_SK, FINC_LOB_BUS_NM FROM finc_lob_dim WHERE IS_ACTV_IND = 'Y'
      QUALIFY row_number() OVER (PARTITION BY FINC_LOB_CD ORDER BY FINC_LOB_CD_SK, FINC_LOB_BUS_NM NULLS FIRST) = 1)
SELECT a.FINC_LOB_CD, a.FINC_LOB_CD_SK, a.FINC_LOB_BUS_NM, l.CUST_STAT_CD, count(*) AS n_customers,
  CAST(sum(l.CR_LMT_AMT) AS DECIMAL(28,2)) AS total_limit
FROM l JOIN a ON l.FNCL_LOB_ID = a.FINC_LOB_CD GROUP BY 1, 2, 3, 4
"""

# --- filters and expressions -------------------------------------------------

def filter_code_family(spark: SparkSession, tables: str) -> DataFrame:
    """Filter with IN, LIKE and a composed condition; null or false drops the row."""
    code, stat = F.col("FNCL_LOB_ID"), F.col("CUST_STAT_CD")
    cond = (m.like(code, "RTL%") | m.in_(code, "CMLX0002", "INSX0003")) & ~(stat == "C")
    return _stg(spark, tables).where(cond).select("CUST_ID", "FNCL_LOB_ID", "CUST_STAT_CD", "LOAD_TS")


FILTER_CODE_FAMILY_SQL = """
SELECT CUST_ID, FNCL_LOB_ID, CUST_STAT_CD, LOAD_TS FROM stg_cust_mstr
WHERE (FNCL_LOB_ID LIKE 'RTL%' OR FNCL_LOB_ID IN ('CMLX0002', 'INSX0003')) AND NOT (CUST_STAT_CD = 'C')
"""


def stg_code_family(spark: SparkSession, tables: str) -> DataFrame:
    """Expression with variable ports v_code and v_family, which are not emitted."""
    stg = _stg(spark, tables).select("CUST_ID", "LOAD_TS", "FNCL_LOB_ID")
    staged = stg.withColumns({"v_code": m.ltrim(m.rtrim("FNCL_LOB_ID"))}).withColumns(
        {"v_family": m.substr("v_code", 1, 3)}
    )
    out = staged.withColumn(
        "code_family",
        m.iif(m.isnull("v_code") | (F.col("v_code") == ""), F.lit("NONE"), m.upper("v_family")),
    )
    return out.drop("v_code", "v_family")


STG_CODE_FAMILY_SQL = """
SELECT CUST_ID, LOAD_TS, FNCL_LOB_ID,
  CASE WHEN ltrim(rtrim(FNCL_LOB_ID, ' '), ' ') IS NULL OR ltrim(rtrim(FNCL_LOB_ID, ' '), ' ') = '' THEN 'NONE'
       ELSE upper(substr(ltrim(rtrim(FNCL_LOB_ID, ' '), ' '), 1, 3)) END AS code_family
FROM stg_cust_mstr
"""


def fn_null_logic(spark: SparkSession, tables: str) -> DataFrame:
    """IIF, DECODE, NVL, NVL2, ISNULL, ZEROIFNULL and NULLIFZERO ports."""
    stg = _stg(spark, tables)
    return stg.select(
        "CUST_ID", "LOAD_TS",
        m.iif(F.col("CUST_STAT_CD") == "A", "ACTIVE", "OTHER").alias("iif_status"),
        m.decode("CUST_STAT_CD", "A", "Active", "I", "Inactive", "C", "Closed", "Unknown").alias("decode_status"),
        m.nvl("CUST_NM", "UNKNOWN").alias("nvl_name"),
        m.nvl2("FNCL_LOB_ID", "HAS_CODE", "NO_CODE").alias("nvl2_code"),
        m.isnull("FNCL_LOB_ID").alias("code_missing"),
        m.zeroifnull("CR_LMT_AMT").cast("decimal(18,2)").alias("limit_zero"),
        m.nullifzero("CR_LMT_AMT").cast("decimal(18,2)").alias("limit_nullzero"),
    )


FN_NULL_LOGIC_SQL = """
SELECT CUST_ID, LOAD_TS, CASE WHEN CUST_STAT_CD = 'A' THEN 'ACTIVE' ELSE 'OTHER' END,
  CASE WHEN CUST_STAT_CD = 'A' THEN 'Active' WHEN CUST_STAT_CD = 'I' THEN 'Inactive'
       WHEN CUST_STAT_CD = 'C' THEN 'Closed' ELSE 'Unknown' END,
  coalesce(CUST_NM, 'UNKNOWN'), CASE WHEN FNCL_LOB_ID IS NOT NULL THEN 'HAS_CODE' ELSE 'NO_CODE' END,
  FNCL_LOB_ID IS NULL, coalesce(CR_LMT_AMT, 0), nullif(CR_LMT_AMT, 0)
FROM stg_cust_mstr
"""


def fn_string_ops(spark: SparkSession, tables: str) -> DataFrame:
    """String function ports on staging names and codes."""
    stg = _stg(spark, tables)
    code = F.col("FNCL_LOB_ID")
    return stg.select(
        "CUST_ID", "LOAD_TS",
        m.trim("CUST_NM").alias("nm_trim"),
        m.upper("CUST_NM").alias("nm_upper"),
        m.length("CUST_NM").cast("int").alias("nm_len"),
        m.lpad(code, 12, "0").alias("code_lpad"),
        m.rpad(code, 6, ".").alias("code_rpad"),
        m.substr(code, 1, 3).alias("code_sub"),
        m.instr(code, "X").cast("int").alias("code_instr"),
        m.concat(code, "-", F.col("CUST_STAT_CD")).alias("code_concat"),
        m.reg_extract(code, "[0-9]+").alias("code_digits"),
        m.reg_replace("CUST_NM", "[^A-Za-z ]", "").alias("nm_clean"),
    )


FN_STRING_OPS_SQL = """
SELECT CUST_ID, LOAD_TS, trim(CUST_NM, ' '), upper(CUST_NM), CAST(length(CUST_NM) AS INT),
  CASE WHEN length(FNCL_LOB_ID) >= 12 THEN substr(FNCL_LOB_ID, 1, 12) ELSE lpad(FNCL_LOB_ID, 12, '0') END,
  CASE WHEN length(FNCL_LOB_ID) >= 6 THEN substr(FNCL_LOB_ID, 1, 6) ELSE rpad(FNCL_LOB_ID, 6, '.') END,
  substr(FNCL_LOB_ID, 1, 3), CAST(instr(FNCL_LOB_ID, 'X') AS INT), FNCL_LOB_ID || '-' || CUST_STAT_CD,
  regexp_extract(FNCL_LOB_ID, '[0-9]+', 0), regexp_replace(CUST_NM, '[^A-Za-z ]', '', 'g')
FROM stg_cust_mstr
"""


def fn_date_ops(spark: SparkSession, tables: str) -> DataFrame:
    """Date function ports: TO_CHAR, ADD_MONTHS, LAST_DAY, TRUNC, DATE_DIFF, TO_DATE."""
    prepare(spark)
    stg = _stg(spark, tables)
    d = F.col("ACCT_OPEN_DT")
    return stg.select(
        "CUST_ID", "LOAD_TS", "ACCT_OPEN_DT",
        m.to_char(d, "YYYYMM").alias("open_yyyymm"),
        m.add_months(d, 1).alias("open_plus_1m"),
        m.last_day(d).alias("open_last_day"),
        m.trunc_date(d, "MM").alias("open_month"),
        m.date_diff_months(F.col("LOAD_TS"), d).alias("months_open"),
        m.to_date(F.lit("31-DEC-9999"), "DD-MON-YYYY").alias("high_date"),
    )


def fn_numeric_ops(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric function ports on credit limits (k = limit / 1000, exact)."""
    stg = _stg(spark, tables)
    lim = F.col("CR_LMT_AMT")
    k = lim / F.lit(1000)
    return stg.select(
        "CUST_ID", "LOAD_TS", "CR_LMT_AMT",
        m.round_(k, 1).cast("decimal(20,1)").alias("k_round"),
        m.trunc_number(k).cast("bigint").alias("k_trunc"),
        m.floor(k).cast("bigint").alias("k_floor"),
        m.ceil(k).cast("bigint").alias("k_ceil"),
        m.mod(m.trunc_number(lim).cast("bigint"), 7).cast("bigint").alias("lim_mod"),
        m.abs_(lim).cast("decimal(18,2)").alias("lim_abs"),
        m.sign(lim).alias("lim_sign"),
        m.sqrt(lim).alias("lim_sqrt"),
        m.power(lim, 2).alias("lim_sq"),
        m.greatest(lim, F.lit(1000).cast("decimal(18,2)")).cast("decimal(18,2)").alias("lim_floor_1000"),
        m.least(lim, F.lit(1000).cast("decimal(18,2)")).cast("decimal(18,2)").alias("lim_cap_1000"),
    )


FN_NUMERIC_OPS_SQL = """
SELECT CUST_ID, LOAD_TS, CR_LMT_AMT, CAST(round(CR_LMT_AMT / 1000, 1) AS DECIMAL(20,1)),
  CAST(trunc(CR_LMT_AMT / 1000) AS BIGINT), CAST(floor(CR_LMT_AMT / 1000) AS BIGINT),
  CAST(ceil(CR_LMT_AMT / 1000) AS BIGINT), CAST(trunc(CR_LMT_AMT) AS BIGINT) % 7, abs(CR_LMT_AMT),
  CAST(sign(CR_LMT_AMT) AS DOUBLE),
  CASE WHEN CR_LMT_AMT < 0 THEN 'NaN'::DOUBLE ELSE sqrt(CAST(CR_LMT_AMT AS DOUBLE)) END,
  pow(CAST(CR_LMT_AMT AS DOUBLE), 2), greatest(CR_LMT_AMT, 1000), least(CR_LMT_AMT, 1000)
FROM stg_cust_mstr
"""

# --- approximate reports --------------------------------------------------------

def approx_lob_customers(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per code (HyperLogLog++, merged on the map side)."""
    return _stg(spark, tables).groupBy("FNCL_LOB_ID").agg(
        F.approx_count_distinct("CUST_ID", rsd).cast("bigint").alias("est_customers"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def approx_top_lob_codes(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Codes carrying at least ``share`` of staging rows, with their row counts.

    Per-code counts are reduced on the map side (at most one row per code
    and task); the total is a one-row aggregate joined back.
    """
    stg = _stg(spark, tables).select("FNCL_LOB_ID")
    total = stg.agg(F.count(F.lit(1)).alias("_n"))
    counts = stg.where(F.col("FNCL_LOB_ID").isNotNull()).groupBy("FNCL_LOB_ID").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("est_rows") >= F.col("_n") * F.lit(share)).select(
        "FNCL_LOB_ID", F.col("est_rows").cast("bigint")
    )


# Quantiles reported for credit limits.
LIMIT_QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_limit_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of credit limits (rank error about 1 / accuracy)."""
    qs = F.array(*[F.lit(q) for q in LIMIT_QUANTILES])
    values = _stg(spark, tables).agg(
        F.percentile_approx("CR_LMT_AMT", qs, accuracy).alias("v")
    )
    return values.select(F.posexplode("v").alias("i", "value")).select(
        qs[F.col("i")].alias("q"), F.col("value").cast("decimal(18,2)")
    )

# --- flat files -------------------------------------------------------------------

def delimited_file_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the feed as delimited files with the export's options and read it back."""
    from dimflow.sources.files import read_delimited, write_delimited
    from dimflow.sources.tables import STG_CUST_MSTR

    prepare(spark)
    path = job_dir(spark, "delimited_file_roundtrip", new_run_id())
    feed = _stg(spark, tables)
    # One file a task; a feed that is read by one task is dealt out first.
    write_delimited(feed if feed.rdd.getNumPartitions() > 1 else feed.repartition(4), path)
    return read_delimited(spark, path, STG_CUST_MSTR)


DELIMITED_FILE_ROUNDTRIP_SQL = """
SELECT CUST_ID, CASE WHEN FNCL_LOB_ID = '*' THEN NULL ELSE FNCL_LOB_ID END,
  CASE WHEN CUST_NM = '*' THEN NULL ELSE CUST_NM END, CASE WHEN CUST_STAT_CD = '*' THEN NULL ELSE CUST_STAT_CD END,
  ACCT_OPEN_DT, CR_LMT_AMT, CASE WHEN SRC_SYS_CD = '*' THEN NULL ELSE SRC_SYS_CD END, BATCH_ID, LOAD_TS,
  CASE WHEN RMK_TXT = '*' THEN NULL ELSE RMK_TXT END
FROM stg_cust_mstr
"""

# Fixed-width layout of the final dimension's extract file.
DIM_FIXED_LAYOUT = [
    ("FINC_LOB_CD_SK", 12, "decimal(12,0)", None),
    ("FINC_LOB_CD", 20, "string", None),
    ("FINC_LOB_NM", 60, "string", None),
    ("IS_ACTV_IND", 1, "string", None),
    ("DIM_LAST_MDFD_DT", 26, "timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
]


def fixed_width_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write final-dimension rows as fixed-width lines and read them back by position."""
    from dimflow.sources.files import FixedField, read_fixed_width, write_fixed_width

    prepare(spark)
    fields = [FixedField(n, w, t, p) for n, w, t, p in DIM_FIXED_LAYOUT]
    path = job_dir(spark, "fixed_width_roundtrip", new_run_id())
    write_fixed_width(_dim(spark, tables).select([f.name for f in fields]), path, fields)
    return read_fixed_width(spark, path, fields)


FIXED_WIDTH_ROUNDTRIP_SQL = """
SELECT FINC_LOB_CD_SK, nullif(rtrim(substr(FINC_LOB_CD, 1, 20), ' '), ''),
  nullif(rtrim(substr(FINC_LOB_NM, 1, 60), ' '), ''), nullif(rtrim(substr(IS_ACTV_IND, 1, 1), ' '), ''),
  DIM_LAST_MDFD_DT
FROM finc_lob_dim
"""
