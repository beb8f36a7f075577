"""Jobs over export documents: validation, flattening, latest definitions,
inventories, session instances, extension properties and parameters.

Every document is parsed once per job inside the JVM; the flattened rows
are plain DataFrames, so everything after parsing is joins and groupings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.session import job_dir, new_run_id, prepare
from dimflow.sinks.snapshots import write_side_table, write_tables
from dimflow.sources import exports as x
from dimflow.sources.tables import read_table


def checked_docs(spark: SparkSession, tables: str) -> DataFrame:
    return x.check_documents(read_table(spark, tables, "export_docs"), count=False)


def readable_docs(spark: SparkSession, tables: str) -> DataFrame:
    return checked_docs(spark, tables).where(F.col("reason").isNull())


def export_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Export documents that cannot be read, with the reason; written to a quarantine table."""
    prepare(spark)
    bad = checked_docs(spark, tables).where(F.col("reason").isNotNull())
    path = write_side_table(bad.select("doc_id", "file_name", "reason", "xml_text"),
                            f"{job_dir(spark, 'export_quarantine', new_run_id())}/quarantine")
    return spark.read.parquet(path).select("doc_id", "file_name", "reason")


def _folders(spark: SparkSession, tables: str) -> DataFrame:
    docs = readable_docs(spark, tables).select("doc_id", "exported_at", "xml_text", "outline")
    return x.folders(x.parse_repositories(docs))


def export_flatten_ports(spark: SparkSession, tables: str) -> DataFrame:
    """Ports of every transformation in every mapping, with dotted ids and ordinals."""
    maps = x.mappings(_folders(spark, tables))
    trans = maps.select("doc_id", "mapping_key", F.explode("mapping.TRANSFORMATION").alias("t"))
    ports = trans.select("doc_id", "mapping_key", "t._NAME", "t._TYPE", F.posexplode("t.TRANSFORMFIELD").alias("pos", "p"))
    return ports.select(
        "doc_id",
        F.concat_ws(".", "mapping_key", F.col("_NAME"), F.col("p._NAME")).alias("port_key"),
        F.col("_TYPE").alias("trans_type"),
        F.col("p._NAME").alias("port_name"),
        F.coalesce(F.col("p._PORTTYPE"), F.col("p._TYPE")).alias("port_type"),
        F.col("p._DATATYPE").alias("datatype"),
        x.to_int(F.col("p._PRECISION")).alias("precision"),
        x.to_int(F.col("p._SCALE")).alias("scale"),
        F.col("p._DEFAULTVALUE").alias("default_value"),
        F.col("p._EXPRESSION").alias("expression"),
        F.col("p._GROUP").alias("group_name"),
        F.col("p._REF_FIELD").alias("ref_field"),
        (F.col("pos") + 1).cast("int").alias("ordinal"),
    )


def export_flatten_connectors(spark: SparkSession, tables: str) -> DataFrame:
    """Field connectors of every mapping with their position in the mapping."""
    maps = x.mappings(_folders(spark, tables))
    c = maps.select("doc_id", "mapping_key", F.posexplode("mapping.CONNECTOR").alias("pos", "c"))
    return c.select(
        "doc_id", "mapping_key",
        F.col("c._FROMINSTANCE").alias("from_instance"), F.col("c._FROMFIELD").alias("from_field"),
        F.col("c._FROMINSTANCETYPE").alias("from_type"), F.col("c._TOINSTANCE").alias("to_instance"),
        F.col("c._TOFIELD").alias("to_field"), F.col("c._TOINSTANCETYPE").alias("to_type"),
        (F.col("pos") + 1).cast("int").alias("ordinal"),
    )


def export_flatten_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Source and target definition fields of every document, typed."""
    fold = _folders(spark, tables)
    out = None
    for kind, elem, child in (("SOURCE", "SOURCE", "SOURCEFIELD"), ("TARGET", "TARGET", "TARGETFIELD")):
        d = fold.select("doc_id", "repo_nm", F.col("folder._NAME").alias("folder_nm"), F.explode(f"folder.{elem}").alias("d"))
        f = d.select("doc_id", "repo_nm", "folder_nm", "d._NAME", "d._DATABASETYPE", F.posexplode(f"d.{child}").alias("pos", "f"))
        rows = f.select(
            "doc_id",
            F.concat_ws(".", "repo_nm", "folder_nm", F.lit(kind), F.col("_NAME"), F.col("f._NAME")).alias("field_key"),
            F.lit(kind).alias("object_kind"), F.col("_NAME").alias("object_name"),
            F.col("_DATABASETYPE").alias("db_type"),
            F.coalesce(F.col("_DATABASETYPE") == "Flat File", F.lit(False)).alias("is_file"),
            F.col("f._DATATYPE").alias("datatype"),
            x.to_int(F.col("f._PRECISION")).alias("precision"), x.to_int(F.col("f._SCALE")).alias("scale"),
            F.col("f._NULLABLE").alias("nullable"), F.col("f._KEYTYPE").alias("key_type"),
            (F.col("pos") + 1).cast("int").alias("ordinal"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def latest_definitions(maps: DataFrame) -> DataFrame:
    """Per mapping key: the defining document with the greatest (exported_at, doc_id)."""
    defs = maps.select("mapping_key", "doc_id", "exported_at").distinct()
    return defs.groupBy("mapping_key").agg(
        F.max(F.struct("exported_at", "doc_id")).alias("_w"), F.countDistinct("doc_id").alias("n_docs")
    ).select("mapping_key", F.col("_w.doc_id").alias("doc_id"), F.col("_w.exported_at").alias("exported_at"),
             F.col("n_docs").cast("bigint"))


def export_latest_definitions(spark: SparkSession, tables: str) -> DataFrame:
    """Which document's definition of each mapping is current: the latest export wins."""
    return latest_definitions(x.mappings(_folders(spark, tables)))


# Element kinds counted by the dry-run inventory.
INVENTORY_ELEMENTS = {
    "repository": ["REPOSITORY"], "folder": ["FOLDER"], "source": ["SOURCE"], "target": ["TARGET"],
    "field": ["SOURCEFIELD", "TARGETFIELD"], "mapping": ["MAPPING"], "transformation": ["TRANSFORMATION"],
    "port": ["TRANSFORMFIELD"], "connector": ["CONNECTOR"], "parameter": ["MAPPINGVARIABLE"],
    "session": ["SESSION"], "workflow": ["WORKFLOW"], "link": ["WORKFLOWLINK"],
}


def export_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Objects each readable document would load, per kind (elements as written)."""
    checked = x.check_documents(read_table(spark, tables, "export_docs"))
    docs = checked.where(F.col("reason").isNull()).select("doc_id", "outline")
    counts = []
    for kind, elems in INVENTORY_ELEMENTS.items():
        n = sum((F.coalesce(F.col("outline.elements")[e], F.lit(0)) for e in elems), F.lit(0))
        counts.append(F.struct(F.lit(kind).alias("kind"), n.cast("bigint").alias("n")))
    return docs.select("doc_id", F.explode(F.array(*counts)).alias("c")).select("doc_id", "c.kind", "c.n").where("n > 0")


# Session instance types that make a source or a target instance.
SOURCE_ROLE_TYPES = ["SOURCE QUALIFIER", "APPLICATION SOURCE QUALIFIER"]
TARGET_ROLE_TYPES = ["TARGET DEFINITION", "NORMALIZER", "XML TARGET DEFINITION"]


def export_session_instances(spark: SparkSession, tables: str) -> DataFrame:
    """Every session's transformation instances classed as SOURCE, TARGET or TRANSFORMATION."""
    s = x.sessions(_folders(spark, tables))
    inst = s.select("doc_id", "session_key", F.explode(F.concat(
        F.coalesce("session.SESSTRANSFORMATIONINST", F.array()), F.coalesce("session.SESSTRANSFORMATION", F.array())
    )).alias("i"))
    t = F.upper(F.trim(F.col("i._TRANSFORMATIONTYPE")))
    role = F.when(t.isin(*SOURCE_ROLE_TYPES), "SOURCE").when(t.isin(*TARGET_ROLE_TYPES), "TARGET").otherwise("TRANSFORMATION")
    return inst.select(
        "doc_id", "session_key", F.coalesce("i._SINSTANCENAME", "i._INSTANCE_NAME").alias("instance_name"),
        F.col("i._TRANSFORMATIONTYPE").alias("trans_type"), role.alias("role"),
    ).where(F.col("instance_name").isNotNull())


def export_extension_properties(spark: SparkSession, tables: str) -> DataFrame:
    """Session extension properties and connection variables, blank and 'NO' values dropped."""
    s = x.sessions(_folders(spark, tables))
    ext = s.select("doc_id", "session_key", F.explode("session.SESSIONEXTENSION").alias("e")).where(
        F.col("e._SINSTANCENAME").isNotNull() & (F.col("e._SINSTANCENAME") != "")
    )
    attrs = ext.select("doc_id", "session_key", F.col("e._SINSTANCENAME").alias("instance_name"),
                       F.explode("e.ATTRIBUTE").alias("a")).select(
        "doc_id", "session_key", "instance_name", F.col("a._NAME").alias("prop_name"), F.trim("a._VALUE").alias("prop_value"))
    conns = ext.select("doc_id", "session_key", F.col("e._SINSTANCENAME").alias("instance_name"),
                       F.explode("e.CONNECTIONREFERENCE").alias("c")).select(
        "doc_id", "session_key", "instance_name",
        F.concat(F.coalesce(F.col("c._CNXREFNAME"), F.lit("Connection")), F.lit(" Variable")).alias("prop_name"),
        F.trim("c._VARIABLE").alias("prop_value"))
    both = attrs.unionByName(conns)
    return both.where(F.col("prop_value").isNotNull() & (F.col("prop_value") != "") & (F.upper("prop_value") != "NO"))


def export_parameters(spark: SparkSession, tables: str) -> DataFrame:
    """Mapping parameters across the latest definition of every mapping, one row per name."""
    maps = x.mappings(_folders(spark, tables))
    latest = latest_definitions(maps).select(F.col("mapping_key").alias("_mk"), F.col("doc_id").alias("_d"))
    cur = maps.join(latest, (maps.mapping_key == latest._mk) & (maps.doc_id == latest._d))
    params = cur.select("mapping_key", F.explode("mapping.MAPPINGVARIABLE").alias("v")).select(
        "mapping_key", F.col("v._NAME").alias("name"), F.col("v._DATATYPE").alias("datatype"),
        F.col("v._DEFAULTVALUE").alias("default_value"),
    )
    return params.groupBy("name").agg(
        F.min(F.struct("mapping_key", "datatype", "default_value")).alias("_f"),
        F.countDistinct("mapping_key").alias("n_mappings"),
    ).select("name", F.col("_f.datatype").alias("datatype"), F.col("_f.default_value").alias("default_value"),
             F.col("n_mappings").cast("bigint"))


# Schema of a MAPPING element read back from XML files.
MAPPING_FILE_SCHEMA = (
    "_NAME string, TRANSFORMATION array<struct<_NAME:string>>, CONNECTOR array<struct<_FROMINSTANCE:string>>, "
    "MAPPINGVARIABLE array<struct<_NAME:string>>"
)


def export_docs_to_files(docs: DataFrame, path: str) -> str:
    """Write each document as UTF-8 text under ``path/doc_id=<id>/file_name=<name>/``."""
    docs.select("doc_id", "file_name", F.col("xml_text").alias("value")).write.mode("errorifexists").partitionBy(
        "doc_id", "file_name"
    ).option("encoding", "UTF-8").text(path)
    return path


def read_mapping_files(spark: SparkSession, path: str) -> DataFrame:
    """Read MAPPING elements from XML files with an explicit schema."""
    return spark.read.format("xml").options(rowTag="MAPPING", ignoreSurroundingSpaces="false").schema(
        MAPPING_FILE_SCHEMA + ", doc_id bigint, file_name string"
    ).load(path)


def xml_file_mappings(spark: SparkSession, tables: str) -> DataFrame:
    """Write readable documents as XML files and read MAPPING elements back."""
    prepare(spark)
    path = export_docs_to_files(readable_docs(spark, tables), job_dir(spark, "xml_file_mappings", new_run_id()))
    m = read_mapping_files(spark, path)

    def n(c: str):
        return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")

    return m.select("doc_id", F.col("_NAME").alias("mapping_name"), n("TRANSFORMATION").alias("n_transformations"),
                    n("CONNECTOR").alias("n_connectors"), n("MAPPINGVARIABLE").alias("n_parameters"))


def parsed_folders(docs: DataFrame, load_ids: DataFrame) -> DataFrame:
    """Every folder of the readable documents with its load id, parsed once and kept."""
    fold = x.folders(x.parse_repositories(docs.join(load_ids, "doc_id")))
    return fold.withColumn("folder_key", F.concat_ws(".", "repo_nm", "folder._NAME")).checkpoint(eager=True)


def _mappings(fold: DataFrame) -> DataFrame:
    return fold.select("load_id", "folder_key", F.explode("folder.MAPPING").alias("mapping")).withColumn(
        "mapping_key", F.concat_ws(".", "folder_key", "mapping._NAME"))


def catalog_rows(fold: DataFrame) -> dict[str, DataFrame]:
    """Parsed folders as rows of the catalog tables."""
    from dimflow.sources.tables import column_names

    maps = _mappings(fold)
    attrs = lambda c: F.transform(F.coalesce(c, F.array()), lambda a: F.struct(a["_NAME"].alias("name"), a["_VALUE"].alias("value")))
    groups = lambda c: F.transform(F.coalesce(c, F.array()), lambda g: F.struct(
        g["_NAME"].alias("name"), g["_TYPE"].alias("group_type"), g["_EXPRESSION"].alias("expression"),
        F.trim(g["_ORDER"]).try_cast("int").alias("order")))

    def rows_of(steps: DataFrame, scope: str) -> DataFrame:
        """Catalog rows of steps with their definition ``t``."""
        return steps.select(
            F.concat_ws(".", "mapping_key" if scope == "MAPPING" else "folder_key", "instance_name").alias("instance_key"),
            "mapping_key", "folder_key", "instance_name", F.coalesce("t._TYPE", "instance_type").alias("instance_type"), "trans_name",
            "reusable", F.col("t._BUSINESSNAME").alias("business_name"), F.lit(scope).alias("scope"),
            attrs(F.col("t.TABLEATTRIBUTE")).alias("attrs"), groups(F.col("t.GROUP")).alias("groups"), "load_id",
            F.col("pos").cast("int").alias("doc_pos"), F.col("t.TRANSFORMFIELD").alias("_fields"),
        )

    inside = maps.select("load_id", "mapping_key", "folder_key", F.posexplode("mapping.TRANSFORMATION").alias("pos", "t"))
    shared = fold.select("load_id", "folder_key", F.posexplode("folder.TRANSFORMATION").alias("pos", "t"))
    n_inside = F.greatest(F.coalesce(F.size("mapping.TRANSFORMATION"), F.lit(0)), F.lit(0)).alias("n_inside")
    named = maps.select("load_id", "folder_key", "mapping_key", n_inside, F.posexplode("mapping.INSTANCE").alias("place", "i")).select(
        "load_id", "folder_key", "mapping_key", F.col("i._NAME").alias("instance_name"), F.upper("i._TYPE").alias("role"),
        F.coalesce("i._TRANSFORMATION_NAME", "i._NAME").alias("trans_name"), F.col("i._TRANSFORMATION_TYPE").alias("instance_type"),
        (F.col("place") + F.col("n_inside")).alias("place"))
    is_step = ~F.coalesce(F.col("role").isin("SOURCE", "TARGET"), F.lit(False))
    steps = named.where(is_step).drop("role")
    # A step is defined in its mapping or, if reusable, once for the folder; a definition of
    # an earlier export is left to the live catalog.
    by_name = lambda defs, scope: defs.select("load_id", scope, F.col("t._NAME").alias("trans_name"), F.col("pos").alias(f"{scope}_pos"), F.col("t").alias(f"{scope}_t"))
    defined = steps.join(by_name(inside, "mapping_key"), ["load_id", "mapping_key", "trans_name"], "left")
    own = defined.where("mapping_key_t IS NOT NULL").withColumns(
        {"t": F.col("mapping_key_t"), "pos": F.col("mapping_key_pos"), "reusable": F.col("mapping_key_t._REUSABLE")})
    reused = defined.where("mapping_key_t IS NULL").join(by_name(shared, "folder_key"), ["load_id", "folder_key", "trans_name"], "left").withColumns(
        {"t": F.col("folder_key_t"), "pos": F.col("place"), "reusable": F.lit("YES")})
    unnamed = inside.withColumn("trans_name", F.col("t._NAME")).join(steps, ["load_id", "mapping_key", "trans_name"], "left_anti").withColumns(
        {"instance_name": F.col("trans_name"), "instance_type": F.lit(None).cast("string"), "reusable": F.col("t._REUSABLE")})
    folder_level = rows_of(shared.withColumns({
        "mapping_key": F.lit(None).cast("string"), "instance_name": F.col("t._NAME"), "trans_name": F.col("t._NAME"),
        "instance_type": F.lit(None).cast("string"), "reusable": F.col("t._REUSABLE")}), "FOLDER")
    in_map = rows_of(own, "MAPPING").unionByName(rows_of(reused, "MAPPING")).unionByName(rows_of(unnamed, "MAPPING"))
    other = rows_of(named.where(~is_step).withColumns({
        "instance_type": F.when(F.col("role") == "SOURCE", "Source Definition").otherwise("Target Definition"),
        "pos": F.col("place"), "reusable": F.lit("NO"), "t": F.lit(None).cast(inside.schema["t"].dataType)}), "MAPPING")
    instances = in_map.unionByName(other).unionByName(folder_level)
    ports = instances.select("instance_key", "load_id", F.posexplode("_fields").alias("pos", "p")).select(
        F.concat_ws(".", "instance_key", "p._NAME").alias("port_key"), "instance_key", F.col("p._NAME").alias("port_name"),
        F.coalesce("p._PORTTYPE", "p._TYPE").alias("port_type"), F.col("p._DATATYPE").alias("datatype"),
        x.to_int(F.col("p._PRECISION")).alias("precision"), x.to_int(F.col("p._SCALE")).alias("scale"),
        F.col("p._DEFAULTVALUE").alias("default_value"), F.col("p._EXPRESSION").alias("expression"),
        F.col("p._GROUP").alias("group_name"), F.col("p._REF_FIELD").alias("ref_field"),
        (F.col("pos") + 1).cast("int").alias("ordinal"), "load_id",
    )
    connectors = maps.select("mapping_key", "load_id", F.explode("mapping.CONNECTOR").alias("c")).select(
        "mapping_key", F.col("c._FROMINSTANCE").alias("from_instance"), F.col("c._FROMFIELD").alias("from_field"),
        F.col("c._FROMINSTANCETYPE").alias("from_type"), F.col("c._TOINSTANCE").alias("to_instance"),
        F.col("c._TOFIELD").alias("to_field"), F.col("c._TOINSTANCETYPE").alias("to_type"), "load_id",
    )
    parameters = maps.select("mapping_key", "load_id", F.posexplode("mapping.MAPPINGVARIABLE").alias("pos", "v")).select(
        F.concat_ws(".", "mapping_key", "v._NAME").alias("param_key"), "mapping_key", F.col("v._NAME").alias("param_name"),
        F.col("v._DATATYPE").alias("datatype"), F.col("v._DEFAULTVALUE").alias("default_value"),
        (F.col("pos") + 1).cast("int").alias("ordinal"), "load_id",
    )
    fields = None
    for kind, elem, child in (("SOURCE", "SOURCE", "SOURCEFIELD"), ("TARGET", "TARGET", "TARGETFIELD")):
        d = fold.select("load_id", "folder_key", F.explode(f"folder.{elem}").alias("d"))
        f = d.select("load_id", "folder_key", "d._NAME", "d._DATABASETYPE", "d._DBDNAME",
                     F.posexplode(f"d.{child}").alias("pos", "f")).select(
            F.concat_ws(".", "folder_key", F.lit(kind), F.col("_NAME"), F.col("f._NAME")).alias("field_key"), "folder_key",
            F.lit(kind).alias("object_kind"), F.col("_NAME").alias("object_name"), F.col("_DATABASETYPE").alias("db_type"),
            F.col("_DBDNAME").alias("db_name"), F.col("f._NAME").alias("field_name"), F.col("f._DATATYPE").alias("datatype"),
            x.to_int(F.col("f._PRECISION")).alias("precision"), x.to_int(F.col("f._SCALE")).alias("scale"),
            F.col("f._NULLABLE").alias("nullable"), F.col("f._KEYTYPE").alias("key_type"),
            (F.col("pos") + 1).cast("int").alias("ordinal"), "load_id",
        )
        fields = f if fields is None else fields.unionByName(f)
    s = x.sessions(fold.select("load_id", "repo_nm", "folder", "folder_key"))
    sessions = s.select(
        "session_key", F.when(F.col("workflow_nm").isNotNull(), F.concat_ws(".", "folder_key", "workflow_nm")).alias("workflow_key"),
        "folder_key", F.col("session._NAME").alias("session_name"), F.col("session._MAPPINGNAME").alias("mapping_name"),
        F.col("session._REUSABLE").alias("reusable"), F.lit("YES").alias("enabled"),
        attrs(F.col("session.ATTRIBUTE")).alias("attrs"), "load_id",
    )
    links = fold.select("load_id", "folder_key", F.explode("folder.WORKFLOW").alias("w")).select(
        "load_id", F.concat_ws(".", "folder_key", "w._NAME").alias("workflow_key"), F.explode("w.WORKFLOWLINK").alias("l")
    ).select("workflow_key", F.col("l._FROMTASK").alias("from_task"), F.col("l._TOTASK").alias("to_task"),
             F.col("l._CONDITION").alias("link_condition"), "load_id")
    out = {"cat_instances": instances.drop("_fields"), "cat_ports": ports, "cat_connectors": connectors,
           "cat_fields": fields, "cat_parameters": parameters, "wf_sessions": sessions, "wf_links": links}
    return {k: v.select(column_names(k)) for k, v in out.items()}


def run_catalog_load(spark: SparkSession, tables: str, out_root: str) -> DataFrame:
    """Parse every readable export into catalog rows, append them as new loads, commit all tables at once.

    Documents get load ids above the catalog's current maximum, in export
    order (numbered in parallel), so later exports are later loads and
    replace earlier definitions in the live catalog. Sessions and links carry no
    history: those of a workflow or session that is exported again are replaced.
    """
    from dimflow.operators.sequence import with_sequence
    prepare(spark)
    docs = readable_docs(spark, tables).select("doc_id", "exported_at", "xml_text", "outline")
    top = read_table(spark, tables, "cat_instances").agg(F.coalesce(F.max("load_id"), F.lit(0)).alias("_m"))
    ordered = docs.select("doc_id", "exported_at").orderBy("exported_at", "doc_id")
    ids = with_sequence(ordered, nextval="_seq", currval=None, materialize=True).crossJoin(F.broadcast(top)).select(
        "doc_id", (F.col("_m") + F.col("_seq")).alias("load_id"))
    ids = ids.checkpoint(eager=True)
    summary, tables_after = [], {}
    new = {name: rows.checkpoint(eager=True) for name, rows in catalog_rows(parsed_folders(docs, ids)).items()}
    workflows = new["wf_sessions"].select("workflow_key", "load_id").unionByName(new["wf_links"].select("workflow_key", "load_id"))
    replaced = {"wf_sessions": ("session_key", new["wf_sessions"]), "wf_links": ("workflow_key", workflows)}
    for name, rows in new.items():
        old = read_table(spark, tables, name)
        if name in replaced:
            key, exported = replaced[name]
            latest = exported.groupBy(key).agg(F.max("load_id").alias("load_id"))
            old, rows = old.join(latest, key, "left_anti"), rows.join(latest, [key, "load_id"], "left_semi")
        tables_after[name] = old.unionByName(rows)
        summary.append(rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("rows_added"),
                                F.min("load_id").alias("first_load_id"), F.max("load_id").alias("last_load_id")))
    write_tables(tables_after, out_root)
    return reduce(DataFrame.unionByName, summary)


def export_catalog_load(spark: SparkSession, tables: str) -> DataFrame:
    """Whole parser job: export documents into the catalog's tables, upserted as new loads."""
    return run_catalog_load(spark, tables, job_dir(spark, "export_catalog_load", new_run_id()))


def newest_definitions(fold: DataFrame, docs: DataFrame) -> DataFrame:
    """The two newest documents that define a mapping, for mappings with two or more."""
    defined = _mappings(fold).select("mapping_key", F.col("load_id").alias("doc_id")).distinct().join(docs.select("doc_id", "exported_at"), "doc_id")
    newest_first = Window.partitionBy("mapping_key").orderBy(F.desc("exported_at"), F.desc("doc_id"))
    two = defined.withColumn("age", F.row_number().over(newest_first)).where("age <= 2")
    both = two.groupBy("mapping_key").agg(F.max_by("doc_id", -F.col("age")).alias("newest"), F.count("*").alias("n")).where("n = 2")
    return two.join(both, "mapping_key").select("mapping_key", "doc_id", "newest")


def connector_name() -> Column:
    """A connector by its ends: from_instance.from_field->to_instance.to_field."""
    return F.concat("from_instance", F.lit("."), "from_field", F.lit("->"), "to_instance", F.lit("."), "to_field")


def mapping_objects(rows: dict[str, DataFrame]) -> DataFrame:
    """Steps, ports, parameters and connectors of every mapping with a digest of their values."""
    digest = lambda *values: F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256).alias("digest")
    as_set = lambda c: F.array_sort(F.array_distinct(c)).alias(c)
    steps = rows["cat_instances"].where(F.col("mapping_key").isNotNull())
    names = steps.select("load_id", "instance_key", "mapping_key", "instance_name").distinct()
    ports = rows["cat_ports"].join(names, ["load_id", "instance_key"])
    values = ["port_type", "datatype", "precision", "scale", "default_value", "expression", "group_name", "ref_field"]
    parts = [
        (steps, "STEP", F.col("instance_name"), digest("instance_type", as_set("attrs"), as_set("groups"))),
        (ports, "PORT", F.concat_ws(".", "instance_name", "port_name"), digest(*values)),
        (rows["cat_parameters"], "PARAMETER", F.col("param_name"), digest("datatype", "default_value")),
        (rows["cat_connectors"], "CONNECTOR", connector_name(), F.lit("").alias("digest")),
    ]
    each = [
        part.select("mapping_key", F.col("load_id").alias("doc_id"), F.lit(kind).alias("kind"), key.alias("object_key"), values)
        for part, kind, key, values in parts
    ]
    return reduce(DataFrame.unionByName, each)


def mapping_changes(docs: DataFrame) -> DataFrame:
    """What differs between the two newest definitions of every mapping.

    ``docs`` are readable documents. An object is compared by the set of its
    values, so order and repeats make no difference; a reusable step counts
    with its definition, wherever that stands.
    """
    fold = parsed_folders(docs, docs.select("doc_id", F.col("doc_id").alias("load_id")))
    return changed_objects(catalog_rows(fold), newest_definitions(fold, docs))


def changed_objects(rows: dict[str, DataFrame], definitions: DataFrame) -> DataFrame:
    """Objects that differ between the two ``definitions`` of a mapping; ``rows`` have the document as load id."""
    objects = mapping_objects(rows).join(definitions, ["mapping_key", "doc_id"])
    is_new = F.col("doc_id") == F.col("newest")
    values = lambda side: F.array_sort(F.collect_set(F.when(side, F.col("digest"))))
    compared = objects.groupBy("mapping_key", "kind", "object_key", "newest").agg(values(is_new).alias("now"), values(~is_new).alias("before"))
    change = F.when(F.size("before") == 0, "ADDED").when(F.size("now") == 0, "REMOVED").otherwise("CHANGED")
    return compared.where("now <> before").select("mapping_key", "kind", "object_key", change.alias("change"), F.col("newest").alias("doc_id"))


def all_readable_docs(spark: SparkSession, tables: str) -> DataFrame:
    """Readable documents of the first exports and of all later ones."""
    docs = read_table(spark, tables, "export_docs").unionByName(read_table(spark, tables, "export_reloads"))
    readable = x.check_documents(docs, count=False).where(F.col("reason").isNull())
    return readable.select("doc_id", "exported_at", "xml_text", "outline")


def export_mapping_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Changes of every mapping that was exported again, against its export before."""
    prepare(spark)
    return mapping_changes(all_readable_docs(spark, tables))
