"""Declared schemas of the warehouse tables and their readers.

Schemas are fixed and declared, never inferred, as the mapping metadata
declares them. Reading with a declared schema also lets the Parquet scan
prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Staging feed of the customer master.
STG_CUST_MSTR = (
    "CUST_ID bigint, FNCL_LOB_ID string, CUST_NM string, CUST_STAT_CD string, "
    "ACCT_OPEN_DT date, CR_LMT_AMT decimal(18,2), SRC_SYS_CD string, BATCH_ID bigint, "
    "LOAD_TS timestamp_ntz, RMK_TXT string"
)

# Intermediate LOB dimension; times are New York wall times.
FINC_LOB_DIM_V1 = (
    "SSP_FINC_LOB_DIM_Key bigint, StartDate timestamp_ntz, EndDate timestamp_ntz, "
    "IsCurrent string, SourceSystemKey string, SourceSystemID bigint, FINC_LOB_CD string, "
    "FINC_LOB_ARBR_CD string, FINC_LOB_NM string, FINC_LOB_BUS_NM string, "
    "FINC_LOB_BUS_NM_UAT string, FINC_LOB_HRCHY_ID string, ACTV_DT timestamp_ntz, "
    "INACTV_DT timestamp_ntz, IS_ACTV_IND string, DIM_SRC_CD string, "
    "DIM_LAST_MDFD_DT timestamp_ntz, FINC_LOB_HRCHY_LVL1 string, "
    "FINC_LOB_HRCHY_LVL2 string, FINC_LOB_HRCHY_LVL3 string"
)

# Final LOB dimension; times are UTC instants.
FINC_LOB_DIM = (
    "FINC_LOB_CD_SK decimal(12,0), FINC_LOB_CD string, FINC_LOB_ARBR_CD string, "
    "FINC_LOB_NM string, FINC_LOB_BUS_NM string, FINC_LOB_BUS_NM_UAT string, "
    "FINC_LOB_HRCHY_ID string, ACTV_DT timestamp, INACTV_DT timestamp, IS_ACTV_IND string, "
    "DIM_SRC_CD string, DIM_LAST_MDFD_DT timestamp, FINC_LOB_HRCHY_LVL1 string, "
    "FINC_LOB_HRCHY_LVL2 string, FINC_LOB_HRCHY_LVL3 string"
)

EXPORT_DOCS = (
    "doc_id bigint, repo_name string, file_name string, exported_at timestamp, xml_text string"
)

_ATTRS = "array<struct<name:string,value:string>>"

CAT_INSTANCES = (
    "instance_key string, mapping_key string, folder_key string, instance_name string, "
    "instance_type string, trans_name string, reusable string, business_name string, "
    f"scope string, attrs {_ATTRS}, "
    "groups array<struct<name:string,group_type:string,expression:string,order:int>>, "
    "load_id bigint, doc_pos int"
)

CAT_PORTS = (
    "port_key string, instance_key string, port_name string, port_type string, "
    "datatype string, precision int, scale int, default_value string, expression string, "
    "group_name string, ref_field string, ordinal int, load_id bigint"
)

CAT_CONNECTORS = (
    "mapping_key string, from_instance string, from_field string, from_type string, "
    "to_instance string, to_field string, to_type string, load_id bigint"
)

CAT_FIELDS = (
    "field_key string, folder_key string, object_kind string, object_name string, "
    "db_type string, db_name string, field_name string, datatype string, precision int, "
    "scale int, nullable string, key_type string, ordinal int, load_id bigint"
)

WF_SESSIONS = (
    "session_key string, workflow_key string, folder_key string, session_name string, "
    f"mapping_name string, reusable string, enabled string, attrs {_ATTRS}, load_id bigint"
)

WF_LINKS = "workflow_key string, from_task string, to_task string, link_condition string, load_id bigint"

CAT_PARAMETERS = (
    "param_key string, mapping_key string, param_name string, datatype string, default_value string, ordinal int, load_id bigint"
)

SCHEMAS = {
    "stg_cust_mstr": STG_CUST_MSTR,
    "finc_lob_dim_v1": FINC_LOB_DIM_V1,
    "finc_lob_dim": FINC_LOB_DIM,
    "export_docs": EXPORT_DOCS,
    "export_reloads": EXPORT_DOCS,
    "cat_instances": CAT_INSTANCES,
    "cat_ports": CAT_PORTS,
    "cat_connectors": CAT_CONNECTORS,
    "cat_fields": CAT_FIELDS,
    "cat_parameters": CAT_PARAMETERS,
    "wf_sessions": WF_SESSIONS,
    "wf_links": WF_LINKS,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table stored at ``path`` with the declared schema of ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def column_names(name: str) -> list[str]:
    """Column names of a declared table schema, in order."""
    names, depth, start, ddl = [], 0, 0, SCHEMAS[name] + ","
    for i, ch in enumerate(ddl):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names
