"""Faults in the mapping catalog because of which a mapping cannot work as defined."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.plans.lineage import Lineage, reusable_ports, step_levels, type_class


def known_fields(lin: Lineage) -> DataFrame:
    """Every field that a connector of a mapping can name: mapping_key, instance and field.

    Sources and targets have the fields of their definition, other steps their
    ports or, if reusable and without any, those of the folder's definition.
    """
    steps = lin.instances.where(F.col("mapping_key").isNotNull()).select(
        "mapping_key", "folder_key", "instance_key", "instance_name", "trans_name", F.coalesce(type_class(F.col("instance_type")), F.lit("TRANSFORMATION")).alias("kind")
    ).distinct()
    fields = lin.cat.fields().select("folder_key", F.col("object_kind").alias("kind"), F.col("object_name").alias("trans_name"), F.col("field_name").alias("field"))
    ports = lin.ports.unionByName(reusable_ports(lin.cat)[1]).select("instance_key", F.col("port_name").alias("field"))
    by_definition = steps.join(fields, ["folder_key", "kind", "trans_name"])
    by_port = steps.where("kind = 'TRANSFORMATION'").join(ports, "instance_key")
    columns = ["mapping_key", F.col("instance_name").alias("instance"), "field"]
    return by_definition.select(columns).unionByName(by_port.select(columns)).distinct()


def connector_faults(lin: Lineage) -> DataFrame:
    """Connectors of which an end does not exist."""
    end = lambda side: F.struct(F.col(f"{side}_instance").alias("instance"), F.col(f"{side}_field").alias("field"))
    link = F.concat("from_instance", F.lit("."), "from_field", F.lit("->"), "to_instance", F.lit("."), "to_field")
    ends = lin.cat.connectors().select("mapping_key", link.alias("object_key"), F.inline(F.array(end("from"), end("to"))))
    missing = ends.join(known_fields(lin), ["mapping_key", "instance", "field"], "left_anti")
    return missing.select("mapping_key", F.lit("CONNECTOR").alias("kind"), "object_key", F.concat_ws(".", "instance", "field").alias("detail"))


def repeated_ports(lin: Lineage, steps: DataFrame) -> DataFrame:
    """Ports of one step whose names differ in case alone, or not at all."""
    names = lin.ports.groupBy("instance_key", F.upper("port_name").alias("detail")).count().where("count > 1")
    return steps.join(names, "instance_key").select("mapping_key", F.lit("PORT_TWICE").alias("kind"), F.col("instance_key").alias("object_key"), "detail")


def missing_lookups(lin: Lineage, steps: DataFrame) -> DataFrame:
    """Lookups that an expression calls and neither the mapping nor its folder has."""
    name = F.explode(F.array_distinct(F.regexp_extract_all("expression", F.lit(r"(?i):LKP\.([A-Za-z0-9_]+) *\("), 1)))
    calls = lin.ports.where(F.upper("expression").contains(":LKP.")).select("instance_key", "port_key", name.alias("detail"))
    lookups = lin.instances.where(F.upper("instance_type").contains("LOOKUP")).select(
        F.coalesce("mapping_key", "folder_key").alias("scope"), F.upper("instance_name").alias("name")
    ).distinct()
    called = steps.join(calls, "instance_key").withColumn("name", F.upper("detail"))
    for scope in ("mapping_key", "folder_key"):
        called = called.join(lookups.withColumnRenamed("scope", scope), [scope, "name"], "left_anti")
    return called.select("mapping_key", F.lit("LOOKUP").alias("kind"), F.col("port_key").alias("object_key"), "detail")


def steps_in_cycles(lin: Lineage, steps: DataFrame) -> DataFrame:
    looped = step_levels(lin).where("in_cycle").select("mapping_key", "instance_name")
    return steps.join(looped, ["mapping_key", "instance_name"]).select(
        "mapping_key", F.lit("CYCLE").alias("kind"), F.col("instance_key").alias("object_key"), F.col("instance_type").alias("detail")
    )


def unfed_fields(lin: Lineage, steps: DataFrame) -> DataFrame:
    """Target fields that must not be null and that no connector enters."""
    needed = lin.cat.fields().where("object_kind = 'TARGET' AND nullable = 'NOTNULL'").select(
        "folder_key", F.col("object_name").alias("trans_name"), "field_key", F.col("field_name").alias("field")
    )
    targets = steps.where(type_class(F.col("instance_type")) == "TARGET").join(needed, ["folder_key", "trans_name"])
    fed = lin.cat.connectors().select("mapping_key", F.col("to_instance").alias("instance_name"), F.col("to_field").alias("field"))
    return targets.join(fed, ["mapping_key", "instance_name", "field"], "left_anti").select(
        "mapping_key", F.lit("TARGET_FIELD").alias("kind"), F.col("field_key").alias("object_key"), F.col("instance_name").alias("detail")
    )


def mapping_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Every fault of every live mapping, once: its kind, the object and what is wrong with it."""
    lin = Lineage(spark, tables)
    steps = lin.instances.where(F.col("mapping_key").isNotNull()).select(
        "mapping_key", "folder_key", "instance_key", "instance_name", "trans_name", "instance_type"
    ).distinct()
    faults = [connector_faults(lin), *(find(lin, steps) for find in (repeated_ports, missing_lookups, steps_in_cycles, unfed_fields))]
    return reduce(DataFrame.unionByName, faults).distinct()
