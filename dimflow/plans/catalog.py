"""The mapping catalog: live rows, reports and checks over exported metadata.

The catalog tables are appended per load and never cleaned. The live
catalog keeps, per mapping (and per folder-level definition), only the rows
of its latest load; every catalog and lineage job reads the live catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.types import numeric_text_fits, spark_type_name
from dimflow.operators.joins import lookup_join
from dimflow.sources.tables import read_table


class LiveCatalog:
    """Live rows of the catalog tables in one folder of tables."""

    def __init__(self, spark: SparkSession, tables: str):
        self.spark = spark
        self.tables = tables
        raw = read_table(spark, tables, "cat_instances").distinct()
        self.raw_instances = raw
        scope_key = F.coalesce(F.col("mapping_key"), F.col("instance_key"))
        # A mapping and a folder-level definition may have the same name.
        scoped = raw.withColumns({"_scope_key": scope_key, "_is_mapping": F.col("mapping_key").isNotNull()})
        self.loads = scoped.groupBy("_scope_key", "_is_mapping").agg(
            F.max("load_id").alias("live_load_id"), F.countDistinct("load_id").alias("n_loads")
        )
        live_keys = self.loads.select(
            F.col("_scope_key").alias("_lk"), F.col("_is_mapping").alias("_lm"), F.col("live_load_id").alias("_ll")
        )
        # Catalog tables are metadata-sized; joins are planned by adaptive execution,
        # which broadcasts a side only once its measured size is under the threshold.
        self.instances = scoped.join(
            live_keys,
            (F.col("_scope_key") == F.col("_lk")) & (F.col("_is_mapping") == F.col("_lm")) & (F.col("load_id") == F.col("_ll")),
        ).drop("_scope_key", "_is_mapping", "_lk", "_lm", "_ll")

    def live_loads(self) -> DataFrame:
        return self.loads.select(
            F.col("_scope_key").alias("scope_key"),
            F.when(F.col("_is_mapping"), "MAPPING").otherwise("FOLDER").alias("scope"),
            F.col("live_load_id").cast("bigint"),
            F.col("n_loads").cast("bigint"),
        )

    def ports(self) -> DataFrame:
        ports = read_table(self.spark, self.tables, "cat_ports")
        live = self.instances.select("instance_key", "load_id")
        # Repeats of a row meet where its instance is looked up; dropped before, all rows would move twice.
        return ports.join(live, ["instance_key", "load_id"], "left_semi").select(ports.columns).distinct()

    def connectors(self) -> DataFrame:
        return self._of_live_mappings("cat_connectors")

    def parameters(self) -> DataFrame:
        return self._of_live_mappings("cat_parameters")

    def _of_live_mappings(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.tables, name).distinct()
        live = self.loads.where(F.col("_is_mapping")).select(F.col("_scope_key").alias("_mk"), F.col("live_load_id").alias("_ml"))
        return rows.join(live, (F.col("mapping_key") == F.col("_mk")) & (F.col("load_id") == F.col("_ml"))).drop(
            "_mk", "_ml"
        )

    def fields(self) -> DataFrame:
        fields = read_table(self.spark, self.tables, "cat_fields").distinct()
        top = fields.groupBy(F.col("field_key").alias("_fk")).agg(F.max("load_id").alias("_fl"))
        return fields.join(top, (F.col("field_key") == F.col("_fk")) & (F.col("load_id") == F.col("_fl"))).drop(
            "_fk", "_fl"
        )

    def sessions(self) -> DataFrame:
        return read_table(self.spark, self.tables, "wf_sessions").distinct()

    def links(self) -> DataFrame:
        return read_table(self.spark, self.tables, "wf_links").distinct()

    def mapping_keys(self) -> DataFrame:
        return self.instances.where(F.col("mapping_key").isNotNull()).select("mapping_key").distinct()


def cat_live_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Current load of every mapping and folder-level definition."""
    return LiveCatalog(spark, tables).live_loads()


CAT_LIVE_LOADS_SQL = """
SELECT coalesce(mapping_key, instance_key), CASE WHEN mapping_key IS NOT NULL THEN 'MAPPING' ELSE 'FOLDER' END,
  max(load_id), count(DISTINCT load_id)
FROM cat_instances GROUP BY ALL
"""

# Live catalog as views, shared by the reference SQL of every catalog job.
LIVE_CTES = """
li0 AS (SELECT DISTINCT * FROM cat_instances),
ll AS (SELECT coalesce(mapping_key, instance_key) AS sk, mapping_key IS NULL AS folder, max(load_id) AS lid FROM li0 GROUP BY 1, 2),
li AS (SELECT li0.* FROM li0 JOIN ll ON coalesce(li0.mapping_key, li0.instance_key) = ll.sk
       AND (li0.mapping_key IS NULL) = ll.folder AND li0.load_id = ll.lid),
lp AS (SELECT DISTINCT p.* FROM cat_ports p JOIN (SELECT DISTINCT instance_key, load_id FROM li) i
       ON p.instance_key = i.instance_key AND p.load_id = i.load_id),
lc AS (SELECT DISTINCT c.* FROM cat_connectors c JOIN ll ON c.mapping_key = ll.sk AND c.load_id = ll.lid
       WHERE EXISTS (SELECT 1 FROM li0 WHERE li0.mapping_key = c.mapping_key)),
lf0 AS (SELECT DISTINCT * FROM cat_fields),
lf AS (SELECT lf0.* FROM lf0 JOIN (SELECT field_key, max(load_id) AS lid FROM lf0 GROUP BY 1) m
       ON lf0.field_key = m.field_key AND lf0.load_id = m.lid)
"""


def cat_structure_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Database -> table -> definition -> field paths of every live definition field."""
    f = LiveCatalog(spark, tables).fields()
    return f.select(
        "field_key",
        F.concat(F.col("db_type"), F.lit("."), F.col("db_name")).alias("database_id"),
        F.concat(F.col("db_type"), F.lit("."), F.col("db_name"), F.lit("."), F.col("object_name")).alias("table_id"),
        F.concat(F.col("folder_key"), F.lit("."), F.col("object_kind"), F.lit("."), F.col("object_name")).alias("definition_id"),
        "object_kind", "field_name",
    )


CAT_STRUCTURE_PATHS_SQL = f"""
WITH {LIVE_CTES}
SELECT field_key, db_type || '.' || db_name, db_type || '.' || db_name || '.' || object_name,
  folder_key || '.' || object_kind || '.' || object_name, object_kind, field_name FROM lf
"""


def cat_duplicate_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Ids that two or more distinct live rows of their table claim."""
    cat = LiveCatalog(spark, tables)
    parts = [
        ("cat_instances", cat.instances, "instance_key"),
        ("cat_ports", cat.ports(), "port_key"),
        ("cat_fields", cat.fields(), "field_key"),
        ("wf_sessions", cat.sessions(), "session_key"),
    ]
    out = None
    for name, df, key in parts:
        dup = df.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows >= 2").select(
            F.lit(name).alias("table_name"), "id", F.col("n_rows").cast("bigint")
        )
        out = dup if out is None else out.unionByName(dup)
    return out


CAT_DUPLICATE_IDS_SQL = f"""
WITH {LIVE_CTES}
SELECT 'cat_instances', instance_key, count(*) FROM li GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'cat_ports', port_key, count(*) FROM lp GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'cat_fields', field_key, count(*) FROM lf GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'wf_sessions', session_key, count(*) FROM (SELECT DISTINCT * FROM wf_sessions) GROUP BY 2
  HAVING count(*) >= 2
"""


def cast_declared_types(spark: SparkSession, tables: str) -> DataFrame:
    """Spark type of every declared (datatype, precision, scale) in ports and fields."""
    cols = ["datatype", "precision", "scale"]
    ports = read_table(spark, tables, "cat_ports").select(cols)
    fields = read_table(spark, tables, "cat_fields").select(cols)
    decl = ports.unionByName(fields).distinct()
    return decl.withColumn("spark_type", spark_type_name(F.col("datatype"), F.col("precision"), F.col("scale")))


_TYPE_CASE = """CASE
  WHEN lower(trim(datatype, ' ')) IN ('string','nstring','char','nchar','varchar','nvarchar','text') THEN 'string'
  WHEN lower(trim(datatype, ' ')) IN ('integer','int','smallint') THEN 'int'
  WHEN lower(trim(datatype, ' ')) = 'bigint' THEN 'bigint'
  WHEN lower(trim(datatype, ' ')) = 'number' THEN 'decimal(38,10)'
  WHEN lower(trim(datatype, ' ')) = 'decimal' THEN CASE WHEN precision IS NOT NULL AND scale IS NOT NULL
       AND precision <= 38 THEN 'decimal(' || precision || ',' || scale || ')' END
  WHEN lower(trim(datatype, ' ')) IN ('float','real') THEN 'float'
  WHEN lower(trim(datatype, ' ')) = 'double' THEN 'double'
  WHEN lower(trim(datatype, ' ')) IN ('date/time','timestamp','datetime') THEN 'timestamp'
  WHEN lower(trim(datatype, ' ')) = 'date' THEN 'date'
  WHEN lower(trim(datatype, ' ')) = 'time' THEN 'string'
  WHEN lower(trim(datatype, ' ')) = 'binary' THEN 'binary'
  WHEN lower(trim(datatype, ' ')) = 'bit' THEN 'boolean' END"""

CAST_DECLARED_TYPES_SQL = f"""
SELECT datatype, precision, scale, {_TYPE_CASE} FROM (
  SELECT datatype, precision, scale FROM cat_ports UNION SELECT datatype, precision, scale FROM cat_fields)
"""


def split_port_defaults(ports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) numeric port defaults; valid rows carry the typed default as text."""
    typed = ports.where(F.col("default_value").isNotNull()).withColumn(
        "_type", spark_type_name(F.col("datatype"), F.col("precision"), F.col("scale"))
    ).where(F.col("_type").isin("int", "bigint", "float", "double") | F.col("_type").startswith("decimal("))
    ok = numeric_text_fits(F.col("default_value"), F.col("_type"))
    valid = typed.where(ok).withColumn("typed_default", F.trim(F.col("default_value")))
    rejects = typed.where(~ok).select(
        "port_key", "load_id", "datatype", "default_value", F.lit("BAD_DEFAULT").alias("reason")
    )
    return valid, rejects


def cast_reject_bad(spark: SparkSession, tables: str) -> DataFrame:
    """Port defaults that cannot become their port's numeric type, routed to rejects."""
    from dimflow.session import job_dir, new_run_id, prepare
    from dimflow.sinks.snapshots import write_side_table

    prepare(spark)
    valid, rejects = split_port_defaults(read_table(spark, tables, "cat_ports").distinct())
    out = job_dir(spark, "cast_reject_bad", new_run_id())
    write_side_table(valid.drop("_type"), f"{out}/valid")
    path = write_side_table(rejects.distinct(), f"{out}/rejects")
    return spark.read.parquet(path)


def aggregator_port_class() -> Column:
    """GROUPBY, AGGREGATE or nothing, by an aggregator port's type and expression."""
    ptype = F.upper(F.coalesce(F.col("port_type"), F.lit("")))
    expr = F.upper(F.coalesce(F.col("expression"), F.lit("")))
    return F.when(ptype.contains("INPUT"), "GROUPBY").when(expr.rlike(r"(COUNT|SUM|AVG|MAX|MIN)\("), "AGGREGATE").otherwise("")


def cat_agg_port_class(spark: SparkSession, tables: str) -> DataFrame:
    """GROUPBY / AGGREGATE class of each live aggregator port, as the extractor infers it."""
    cat = LiveCatalog(spark, tables)
    aggs = cat.instances.where(F.col("instance_type") == "Aggregator").select(F.col("instance_key").alias("_ik")).distinct()
    ports = lookup_join(cat.ports(), aggs, "instance_key", "_ik", "left_semi")
    return ports.select("port_key", aggregator_port_class().alias("port_class")).distinct()


CAT_AGG_PORT_CLASS_SQL = f"""
WITH {LIVE_CTES}
SELECT DISTINCT port_key, CASE WHEN upper(coalesce(port_type, '')) LIKE '%INPUT%' THEN 'GROUPBY'
  WHEN regexp_matches(upper(coalesce(expression, '')), '(COUNT|SUM|AVG|MAX|MIN)\\(') THEN 'AGGREGATE' ELSE '' END
FROM lp WHERE instance_key IN (SELECT instance_key FROM li WHERE instance_type = 'Aggregator')
"""

# Attribute names merged into each typed property column.
PROPERTY_NAMES = {
    "sql_override": ["Sql Query", "SQL Query"],
    "user_join": ["User Defined Join"],
    "source_filter": ["Source Filter"],
    "filter_condition": ["Filter", "Filter Condition"],
    "lookup_table": ["Lookup table name", "Lookup Table Name"],
    "lookup_condition": ["Lookup Condition", "Lookup condition"],
    "update_strategy_expr": ["Update Strategy Expression", "Update Strategy"],
    "select_distinct": ["Select Distinct"],
}


def properties_wide(instances: DataFrame) -> DataFrame:
    """Attribute rows to typed property columns; the last value in list order wins."""
    name_map = F.create_map(*[x for col, names in PROPERTY_NAMES.items() for n in names for x in (F.lit(n), F.lit(col))])
    attrs = instances.select("instance_key", "instance_type", F.posexplode_outer("attrs").alias("pos", "a"))
    mapped = attrs.select(
        "instance_key", "instance_type", "pos", name_map[F.col("a.name")].alias("prop"), F.trim(F.col("a.value")).alias("v")
    ).where(F.col("prop").isNotNull() & F.col("v").isNotNull() & (F.col("v") != ""))
    base = instances.select("instance_key", "instance_type").distinct()
    wide = mapped.groupBy("instance_key", "instance_type").agg(
        *[F.max_by(F.when(F.col("prop") == c, F.col("v")), F.when(F.col("prop") == c, F.col("pos"))).alias(c)
          for c in PROPERTY_NAMES]
    )
    out = base.join(wide, ["instance_key", "instance_type"], "left")
    sd = F.upper(F.col("select_distinct"))
    return out.select(
        "instance_key", "instance_type", *[c for c in PROPERTY_NAMES if c != "select_distinct"],
        F.when(F.col("select_distinct").isNull(), F.lit(None).cast("boolean"))
        .otherwise(sd.isin("YES", "TRUE", "1")).alias("select_distinct"),
    )


def cat_properties_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Each live transformation's attribute rows as typed property columns."""
    return properties_wide(LiveCatalog(spark, tables).instances)


def cat_resolve_names(spark: SparkSession, tables: str) -> DataFrame:
    """Mapping names used by sessions that the catalog lacks or holds in several folders."""
    cat = LiveCatalog(spark, tables)
    known = cat.mapping_keys().withColumn("_name", F.regexp_extract("mapping_key", r"([^.]*)$", 1))
    names = cat.sessions().select("mapping_name").distinct()
    matches = names.join(known, names.mapping_name == known._name, "left").groupBy("mapping_name").agg(
        F.count("mapping_key").alias("n_matches"), F.min("mapping_key").alias("_mk")
    )
    status = F.when(F.col("n_matches") == 1, "FOUND").when(F.col("n_matches") == 0, "MISSING").otherwise("AMBIGUOUS")
    return matches.select(
        "mapping_name", status.alias("status"), F.col("n_matches").cast("bigint"),
        F.when(F.col("n_matches") == 1, F.col("_mk")).alias("mapping_key"),
    )


CAT_RESOLVE_NAMES_SQL = f"""
WITH {LIVE_CTES},
km AS (SELECT DISTINCT mapping_key, regexp_extract(mapping_key, '([^.]*)$', 1) AS nm FROM li WHERE mapping_key IS NOT NULL),
m AS (SELECT s.mapping_name, count(km.mapping_key) AS n, min(km.mapping_key) AS mk
      FROM (SELECT DISTINCT mapping_name FROM wf_sessions) s LEFT JOIN km ON s.mapping_name = km.nm GROUP BY 1)
SELECT mapping_name, CASE WHEN n = 1 THEN 'FOUND' WHEN n = 0 THEN 'MISSING' ELSE 'AMBIGUOUS' END, n,
  CASE WHEN n = 1 THEN mk END FROM m
"""


class UnresolvedMapping(LookupError):
    """A mapping name is missing from the catalog or held in several folders."""


def resolve_mapping(spark: SparkSession, tables: str, name: str) -> str:
    """Single-name lookup: the mapping key, or an error when missing or ambiguous."""
    known = LiveCatalog(spark, tables).mapping_keys().where(
        F.regexp_extract("mapping_key", r"([^.]*)$", 1) == F.lit(name)
    )
    found = [r.mapping_key for r in known.limit(2).collect()]
    if len(found) != 1:
        raise UnresolvedMapping(f"mapping {name!r} is {'missing' if not found else 'ambiguous'}")
    return found[0]


# Functions of the expression language that the conversion rules map.
COVERED_FUNCTIONS = [
    "IIF", "ISNULL", "DECODE", "NVL", "NVL2", "TO_DATE", "TO_CHAR", "DATE_DIFF", "ADD_MONTHS", "SESSSTARTTIME",
    "SYSDATE", "LAST_DAY", "TRUNC", "INSTR", "SUBSTR", "LENGTH", "LTRIM", "RTRIM", "TRIM", "UPPER", "LOWER", "LPAD",
    "RPAD", "CONCAT", "MOD", "ABS", "GREATEST", "LEAST", "ROUND", "FLOOR", "CEIL", "POWER", "SQRT", "SIGN",
    "REG_EXTRACT", "REG_REPLACE", "IN", "LIKE",
]


def cat_function_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Functions used in live port expressions, how widely, and whether rules cover them."""
    cat = LiveCatalog(spark, tables)
    ports = cat.ports().where(F.col("expression").isNotNull()).select("port_key", "instance_key", "expression")
    inst = cat.instances.select(F.col("instance_key").alias("_ik"), "mapping_key").distinct()
    calls = ports.select(
        "port_key", "instance_key",
        F.explode(F.regexp_extract_all("expression", F.lit(r"(?<![A-Za-z0-9_.])([A-Za-z0-9_]+) *\("), 1)).alias("fn"),
    ).withColumn("function_name", F.upper("fn"))
    with_map = lookup_join(calls, inst, "instance_key", "_ik", "left")
    covered = F.col("function_name").isin(*COVERED_FUNCTIONS)
    return with_map.groupBy("function_name").agg(
        F.countDistinct("port_key").alias("n_ports"), F.countDistinct("mapping_key").alias("n_mappings")
    ).select("function_name", F.col("n_ports").cast("bigint"), F.col("n_mappings").cast("bigint"), covered.alias("covered"))
