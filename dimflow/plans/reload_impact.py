"""Which target fields have to be tested again after mappings were exported anew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.graph import path_closure
from dimflow.plans import exports
from dimflow.plans.lineage import Lineage
from dimflow.session import job_dir, new_run_id, prepare
from dimflow.sources.tables import table_path

KEYS = ("mapping_key", "folder_key", "instance_key", "port_key", "field_key")


def _without_document(key: str) -> Column:
    return F.regexp_replace(key, r"^[^|]*\|", "")


def separate_catalogs(rows: dict[str, DataFrame], definitions: DataFrame, path: str) -> str:
    """Write the catalog rows of the given definitions so that no document sees another.

    Every key begins with its document's id, so one lineage job covers all
    documents and still takes each definition with its own document alone.
    """
    wanted = definitions.select("mapping_key", F.col("doc_id").alias("load_id"))
    documents = wanted.select("load_id").distinct()
    for name in ("cat_instances", "cat_ports", "cat_connectors", "cat_fields"):
        kept = rows[name].join(documents, "load_id", "left_semi")
        if "mapping_key" in kept.columns:
            of_folder = kept.where(F.col("mapping_key").isNull())
            kept = kept.join(wanted, ["mapping_key", "load_id"], "left_semi").unionByName(of_folder)
        keys = {key: F.concat(F.col("load_id").cast("string"), F.lit("|"), key) for key in KEYS if key in kept.columns}
        kept.withColumns(keys).write.parquet(table_path(path, name))
    return path


def touched_targets(docs: DataFrame) -> DataFrame:
    """Target fields whose derivation differs between the two newest definitions of their mapping.

    ``docs`` are readable documents. A changed port, step or connector touches
    every target field that a path leads to from it, in either definition.
    Only mappings with a change are followed. Returns mapping_key,
    target_field_id, status (NEW or GONE if only one definition fills the
    field) and causes, the changes that touch it.
    """
    spark = docs.sparkSession
    fold = exports.parsed_folders(docs, docs.select("doc_id", F.col("doc_id").alias("load_id")))
    rows, newest = exports.catalog_rows(fold), exports.newest_definitions(fold, docs).checkpoint()
    changes = exports.changed_objects(rows, newest).where("kind <> 'PARAMETER'").drop("doc_id").checkpoint()
    definitions = newest.join(changes, "mapping_key", "left_semi")
    lin = Lineage(spark, separate_catalogs(rows, definitions, job_dir(spark, "reload_target_impact", new_run_id())))

    connectors = lin.connector_edges().where("kind <> 'SKIPPED'").select(
        "mapping_key", F.col("from_id").alias("src"), F.col("to_id").alias("dst"), "kind", exports.connector_name().alias("name")
    ).checkpoint()
    filled = connectors.where("kind = 'BOUND_TO_FIELD'").select("mapping_key", F.col("dst").alias("target")).distinct()
    edges = connectors.select("mapping_key", "src", "dst").unionByName(lin.inner_edges())
    paths = path_closure(edges, ["mapping_key"], ends=filled.withColumnRenamed("target", "node")).pairs
    leads_to = paths.select("mapping_key", F.col("src").alias("node"), F.col("dst").alias("target")).unionByName(
        filled.withColumn("node", F.col("target"))
    )

    steps = lin.instances.where("mapping_key IS NOT NULL").select("mapping_key", "instance_key", "instance_name").distinct()
    ports = lin.ports.select("instance_key", "port_name", F.col("port_key").alias("node")).join(steps, "instance_key")
    places = reduce(DataFrame.unionByName, [
        part.select("mapping_key", F.lit(kind).alias("kind"), name.alias("object_key"), "node")
        for part, kind, name in (
            (ports, "PORT", F.concat_ws(".", "instance_name", "port_name")),
            (ports, "STEP", F.col("instance_name")),
            (connectors.withColumn("node", F.col("dst")), "CONNECTOR", F.col("name")),
        )
    ])
    plain = {"mapping_key": _without_document("mapping_key"), "target_field_id": _without_document("target")}
    changed_places = places.withColumn("changed_mapping", plain["mapping_key"]).join(
        changes.withColumnRenamed("mapping_key", "changed_mapping"), ["changed_mapping", "kind", "object_key"]
    )
    causes = changed_places.join(leads_to, ["mapping_key", "node"]).withColumns(plain).groupBy("mapping_key", "target_field_id").agg(
        F.array_sort(F.collect_set(F.struct("kind", "object_key", "change"))).alias("causes")
    )
    document = F.substring_index("mapping_key", "|", 1).cast("long")
    sides = filled.withColumn("doc_id", document).withColumns(plain).join(newest, ["mapping_key", "doc_id"]).groupBy(
        "mapping_key", "target_field_id"
    ).agg(F.max(F.col("doc_id") == F.col("newest")).alias("now"), F.max(F.col("doc_id") != F.col("newest")).alias("before"))
    status = F.when(~F.col("before"), "NEW").when(~F.col("now"), "GONE").otherwise("CHANGED")
    return causes.join(sides, ["mapping_key", "target_field_id"]).select("mapping_key", "target_field_id", status.alias("status"), "causes")


def reload_target_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Target fields to test again after the latest exports, with the changes responsible."""
    prepare(spark)
    return touched_targets(exports.all_readable_docs(spark, tables))
