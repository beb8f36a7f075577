"""Customer dimension with full history, built from the staging feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.session import job_dir, new_run_id, prepare
from dimflow.sinks.snapshots import write_snapshot
from dimflow.sources.tables import read_table

# A new version begins when one of these changes.
TRACKED = ["FNCL_LOB_ID", "CUST_STAT_CD", "CR_LMT_AMT"]
OPEN_END = "9999-12-31 00:00:00"


def customer_versions(stg: DataFrame) -> DataFrame:
    """One dated row for every period in which a customer's tracked attributes stayed the same.

    A customer's state at a load time is the row of the greatest batch. The feed
    is reduced to states before it is shuffled by customer, so exact repeats and
    replayed batches cost nothing and the order of arrival does not matter.
    """
    states = stg.groupBy("CUST_ID", "LOAD_TS").agg(F.max(F.struct("BATCH_ID", *TRACKED)).alias("s"))
    in_time = Window.partitionBy("CUST_ID").orderBy("LOAD_TS")
    attributes = F.struct(*[F.col(f"s.{c}") for c in TRACKED])
    before = F.lag(attributes).over(in_time)
    first = states.withColumns({"now": attributes, "before": before}).where(
        F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before"))
    )
    following = F.lead("LOAD_TS").over(in_time)
    return first.select(
        "CUST_ID", *[F.col(f"now.{c}") for c in TRACKED],
        F.col("LOAD_TS").alias("StartDate"),
        F.coalesce(following, F.lit(OPEN_END).cast("timestamp_ntz")).alias("EndDate"),
        F.when(following.isNull(), "1").otherwise("0").alias("IsCurrent"),
    )


def customer_history_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the customer dimension with history and return the new snapshot."""
    prepare(spark)
    versions = customer_versions(read_table(spark, tables, "stg_cust_mstr"))
    return spark.read.parquet(write_snapshot(versions, job_dir(spark, "customer_history_load", new_run_id())))


CUSTOMER_HISTORY_LOAD_SQL = f"""
WITH states AS (
  SELECT CUST_ID, FNCL_LOB_ID, CUST_STAT_CD, CR_LMT_AMT, LOAD_TS FROM stg_cust_mstr
  QUALIFY row_number() OVER (PARTITION BY CUST_ID, LOAD_TS ORDER BY BATCH_ID DESC,
    FNCL_LOB_ID DESC NULLS LAST, CUST_STAT_CD DESC NULLS LAST, CR_LMT_AMT DESC NULLS LAST) = 1
), compared AS (
  SELECT *, row_number() OVER w AS n, lag(FNCL_LOB_ID) OVER w AS a, lag(CUST_STAT_CD) OVER w AS b, lag(CR_LMT_AMT) OVER w AS c
  FROM states WINDOW w AS (PARTITION BY CUST_ID ORDER BY LOAD_TS)
), versions AS (
  SELECT *, lead(LOAD_TS) OVER (PARTITION BY CUST_ID ORDER BY LOAD_TS) AS following FROM compared
  WHERE n = 1 OR FNCL_LOB_ID IS DISTINCT FROM a OR CUST_STAT_CD IS DISTINCT FROM b OR CR_LMT_AMT IS DISTINCT FROM c
)
SELECT CUST_ID, FNCL_LOB_ID, CUST_STAT_CD, CR_LMT_AMT, LOAD_TS, coalesce(following, TIMESTAMP '{OPEN_END}'),
  CASE WHEN following IS NULL THEN '1' ELSE '0' END FROM versions
"""

LEVELS = ["FINC_LOB_HRCHY_LVL1", "FINC_LOB_HRCHY_LVL2", "FINC_LOB_HRCHY_LVL3"]
LOB_ROW = ["SSP_FINC_LOB_DIM_Key", *LEVELS]
FIRST_TIME = "0001-01-01 00:00:00"


def rows_in_force(dim: DataFrame) -> DataFrame:
    """For every code, unbroken periods with the dimension row in force, or none, from first time to open end.

    Of several valid rows the one that began last counts, then the greatest
    key. Every start and end of a row cuts its code's time; neighbouring parts
    with the same row become one.
    """
    valid = dim.where("FINC_LOB_CD IS NOT NULL AND StartDate < EndDate").select("FINC_LOB_CD", "StartDate", "EndDate", *LOB_ROW)
    cuts = valid.select("FINC_LOB_CD", F.explode(F.array("StartDate", "EndDate", F.lit(FIRST_TIME).cast("timestamp_ntz"))).alias("at")).distinct()
    row = F.struct(F.col("StartDate").alias("began"), *LOB_ROW)
    covering = (F.col("c.FINC_LOB_CD") == F.col("v.FINC_LOB_CD")) & (F.col("v.StartDate") <= F.col("c.at")) & (F.col("c.at") < F.col("v.EndDate"))
    parts = cuts.alias("c").join(valid.alias("v"), covering, "left").groupBy("c.FINC_LOB_CD", "c.at").agg(
        F.max(F.when(F.col("StartDate").isNotNull(), row)).alias("row")
    )
    in_time = Window.partitionBy("FINC_LOB_CD").orderBy("at")
    key = F.col("row.SSP_FINC_LOB_DIM_Key")
    changed = parts.withColumn("same", F.lag(key, 1, None).over(in_time).eqNullSafe(key) & (F.row_number().over(in_time) > 1)).where("NOT same")
    until = F.coalesce(F.lead("at").over(in_time), F.lit(OPEN_END).cast("timestamp_ntz"))
    return changed.select("FINC_LOB_CD", F.col("at").alias("since"), until.alias("until"), *(F.col(f"row.{c}").alias(c) for c in LOB_ROW))


def customer_lob_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every customer's history under the LOB hierarchy that was valid at the time."""
    versions = customer_versions(read_table(spark, tables, "stg_cust_mstr")).select("CUST_ID", "FNCL_LOB_ID", "StartDate", "EndDate")
    lob = rows_in_force(read_table(spark, tables, "finc_lob_dim_v1"))
    meets = (F.col("FNCL_LOB_ID") == F.col("FINC_LOB_CD")) & (F.col("StartDate") < F.col("until")) & (F.col("since") < F.col("EndDate"))
    return versions.join(lob, meets, "left").select(
        "CUST_ID", "FNCL_LOB_ID", F.greatest("StartDate", "since").alias("StartDate"), F.least("EndDate", "until").alias("EndDate"), *LOB_ROW
    )


CUSTOMER_LOB_HISTORY_SQL = f"""
WITH v(CUST_ID, code, stat, lmt, s, e, cur) AS ({CUSTOMER_HISTORY_LOAD_SQL}),
d AS (SELECT *, SSP_FINC_LOB_DIM_Key AS k FROM finc_lob_dim_v1 WHERE StartDate < EndDate),
cuts AS (
  SELECT CUST_ID, code, s, e, s AS moment FROM v UNION SELECT v.CUST_ID, code, s, e, d.StartDate FROM v JOIN d ON code = FINC_LOB_CD AND s < StartDate AND StartDate < e
  UNION SELECT v.CUST_ID, code, s, e, d.EndDate FROM v JOIN d ON code = FINC_LOB_CD AND s < EndDate AND EndDate < e
), parts AS (
  SELECT c.*, d.k, d.FINC_LOB_HRCHY_LVL1 a, d.FINC_LOB_HRCHY_LVL2 b, d.FINC_LOB_HRCHY_LVL3 c FROM cuts c LEFT JOIN d ON code = FINC_LOB_CD AND StartDate <= moment AND moment < EndDate
  QUALIFY row_number() OVER (PARTITION BY CUST_ID, s, moment ORDER BY StartDate DESC NULLS LAST, k DESC) = 1
), changed AS (
  SELECT *, lag(k) OVER w AS before, row_number() OVER w AS n FROM parts WINDOW w AS (PARTITION BY CUST_ID, s ORDER BY moment)
)
SELECT CUST_ID, code, moment, coalesce(lead(moment) OVER (PARTITION BY CUST_ID, s ORDER BY moment), e), k, a, b, c FROM changed WHERE n = 1 OR k IS DISTINCT FROM before
"""
