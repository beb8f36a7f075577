"""Field-level lineage of the live catalog: edges, closures and levels.

Edge kinds: connector edges (source field -> port, port -> target field,
port -> port), router input -> output edges, expression reference edges
and unconnected-lookup call edges. Reference search is a token equi-join
(each expression's word tokens joined to port names of the same
transformation), not a test of every port against every expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.operators.graph import dependency_levels, path_closure
from dimflow.plans.catalog import LiveCatalog, aggregator_port_class
from dimflow.session import job_dir, new_run_id, prepare
from dimflow.sinks.snapshots import committed_versions, current_path, read_current, write_snapshot, write_tables
from dimflow.sources.tables import read_table

# Instance type names (lower case) and the endpoint class they give.
TYPE_CLASSES = {
    "target definition": "TARGET",
    "xml target definition": "TARGET",
    "source definition": "SOURCE",
    "source qualifier": "TRANSFORMATION",
    "application source qualifier": "TRANSFORMATION",
    "expression": "TRANSFORMATION",
    "aggregator": "TRANSFORMATION",
    "router": "TRANSFORMATION",
    "joiner": "TRANSFORMATION",
    "lookup procedure": "TRANSFORMATION",
    "sequence": "TRANSFORMATION",
    "stored procedure": "TRANSFORMATION",
    "filter": "TRANSFORMATION",
    "update strategy": "TRANSFORMATION",
    "rank": "TRANSFORMATION",
    "sorter": "TRANSFORMATION",
    "normalizer": "TRANSFORMATION",
}

# Columns of instances and ports from which edges are found.
KEPT = {
    "instances": ["instance_key", "mapping_key", "folder_key", "instance_name", "instance_type", "trans_name", "scope"],
    "ports": ["port_key", "instance_key", "port_name", "port_type", "expression", "ref_field", "ordinal"],
}


def type_class(type_name: Column) -> Column:
    classes = F.create_map(*[x for k, v in TYPE_CLASSES.items() for x in (F.lit(k), F.lit(v))])
    return classes[F.lower(F.trim(type_name))]


def folder_of(mapping_key: Column) -> Column:
    return F.regexp_replace(mapping_key, r"\.[^.]*$", "")


class Lineage:
    """Edge tables of the live catalog, built lazily and shared between jobs."""

    def __init__(self, spark: SparkSession, tables: str):
        prepare(spark)
        self.spark = spark
        self.cat = LiveCatalog(spark, tables)
        self.instances = self.cat.instances
        self.ports = self.cat.ports()
        self._connector_edges = None

    def keep(self, folder: str) -> Lineage:
        """Write what edges need of the live instances and ports once, for all kinds of edges to read."""
        for name, columns in KEPT.items():
            root = f"{folder}/{name}"
            if current_path(self.spark, root) is None:
                write_snapshot(getattr(self, name).select(columns), root)
            setattr(self, name, read_current(self.spark, root))
        return self

    # -- connector edges ------------------------------------------------------
    def connector_edges(self) -> DataFrame:
        """Typed connector edges with the connector's names kept alongside the ids."""
        if self._connector_edges is not None:
            return self._connector_edges
        conns = self.cat.connectors()
        inst = self.instances.where(F.col("mapping_key").isNotNull()).select(
            F.col("mapping_key").alias("_mk"), F.col("instance_name").alias("_in"),
            F.col("instance_type").alias("_it"), F.col("trans_name").alias("_tn"),
        )
        # One row per (mapping, instance name): repeated definitions resolve to one type and object.
        inst = inst.groupBy("_mk", "_in").agg(F.min("_it").alias("_it"), F.min("_tn").alias("_tn"))

        def side(df: DataFrame, prefix: str) -> DataFrame:
            i = inst.select(
                F.col("_mk").alias(f"{prefix}_mk"), F.col("_in").alias(f"{prefix}_in"),
                F.col("_it").alias(f"{prefix}_itype"), F.col("_tn").alias(f"{prefix}_tn"),
            )
            cond = (F.col("mapping_key") == F.col(f"{prefix}_mk")) & (F.col(f"{prefix}_instance") == F.col(f"{prefix}_in"))
            return df.join(i, cond, "left").drop(f"{prefix}_mk", f"{prefix}_in")

        c = side(side(conns, "from"), "to")
        folder = folder_of(F.col("mapping_key"))

        def endpoint(prefix: str) -> tuple[Column, Column, Column]:
            cls = F.coalesce(type_class(F.col(f"{prefix}_type")), type_class(F.col(f"{prefix}_itype")), F.lit("TRANSFORMATION"))
            # A port belongs to its instance, also where several are made of one reusable definition.
            instance = F.col(f"{prefix}_instance")
            obj = F.when(cls == "TRANSFORMATION", instance).otherwise(F.coalesce(F.col(f"{prefix}_tn"), instance))
            field = F.col(f"{prefix}_field")
            ident = (
                F.when(cls == "TRANSFORMATION", F.concat_ws(".", F.col("mapping_key"), obj, field))
                .otherwise(F.concat_ws(".", folder, cls, obj, field))
            )
            return cls, obj, ident

        fc, fo, fid = endpoint("from")
        tc, to, tid = endpoint("to")
        kind = (
            F.when((fc == "SOURCE") & (tc == "TRANSFORMATION"), "BOUND_TO_PORT")
            .when((fc == "TRANSFORMATION") & (tc == "TARGET"), "BOUND_TO_FIELD")
            .when((fc == "TRANSFORMATION") & (tc == "TRANSFORMATION"), "FLOWS_TO")
            .otherwise("SKIPPED")
        )
        typed = c.select(
            "mapping_key", "from_instance", "from_field", "to_instance", "to_field",
            F.col("from_itype"), F.col("to_itype"),
            fo.alias("from_object"), to.alias("to_object"), fid.alias("from_id"), tid.alias("to_id"), kind.alias("kind"),
        )
        ids = self.ports.select(F.col("port_key").alias("_id")).unionByName(
            self.cat.fields().select(F.col("field_key").alias("_id"))
        ).distinct()
        skipped = typed.where(F.col("kind") == "SKIPPED")
        bound = typed.where(F.col("kind") != "SKIPPED")
        bound = bound.join(ids.withColumnRenamed("_id", "_fid"), F.col("from_id") == F.col("_fid"), "left_semi")
        bound = bound.join(ids.withColumnRenamed("_id", "_tid"), F.col("to_id") == F.col("_tid"), "left_semi")
        self._connector_edges = bound.unionByName(skipped)
        return self._connector_edges

    # -- intra-transformation edges ------------------------------------------
    def _ports_of(self, instance_type: str) -> DataFrame:
        inst = self.instances.where(F.col("instance_type") == instance_type).select(
            F.col("instance_key").alias("_ik"), "mapping_key", "instance_name"
        ).distinct()
        return self.ports.join(inst, self.ports.instance_key == inst._ik).drop("_ik")

    def router_edges(self) -> DataFrame:
        """Router input -> group output edges, by ref_field, else by position mod inputs."""
        ports = self._ports_of("Router")
        ptype = F.upper(F.trim(F.col("port_type")))
        order = Window.partitionBy("instance_key").orderBy("ordinal", "port_name", "port_key")
        inputs = ports.where(ptype == "INPUT").select(
            "instance_key", "mapping_key", F.col("port_key").alias("from_port_key"),
            F.col("port_name").alias("in_name"), (F.row_number().over(order) - 1).alias("in_pos"),
        )
        n_inputs = inputs.groupBy(F.col("instance_key").alias("_ik")).agg(F.count(F.lit(1)).alias("_n"))
        outputs = ports.where(ptype == "OUTPUT").select(
            "instance_key", F.col("port_key").alias("to_port_key"), F.col("port_name").alias("out_name"),
            "ref_field", (F.row_number().over(order) - 1).alias("out_pos"),
        ).join(n_inputs, F.col("instance_key") == F.col("_ik")).drop("_ik")
        by_ref = outputs.alias("o").join(
            inputs.alias("i"),
            (F.col("o.instance_key") == F.col("i.instance_key")) & (F.col("o.ref_field") == F.col("i.in_name")),
        ).select("i.mapping_key", "i.from_port_key", "o.to_port_key", "i.in_name", "o.out_name", "o.instance_key")
        unref = outputs.alias("o").join(by_ref.select(F.col("to_port_key").alias("_done")).distinct(),
                                        F.col("o.to_port_key") == F.col("_done"), "left_anti")
        by_pos = unref.alias("o").join(
            inputs.alias("i"),
            (F.col("o.instance_key") == F.col("i.instance_key")) & (F.pmod(F.col("o.out_pos"), F.col("o._n")) == F.col("i.in_pos")),
        ).select("i.mapping_key", "i.from_port_key", "o.to_port_key", "i.in_name", "o.out_name", "o.instance_key")
        return by_ref.unionByName(by_pos).distinct()

    def expression_edges(self) -> DataFrame:
        """Port A feeds port B of the same Expression when A's name is a whole word of B's expression."""
        ports = self._ports_of("Expression")
        names = ports.select(
            "instance_key", "mapping_key", F.col("port_key").alias("from_port_key"), F.col("port_name").alias("from_name"),
        )
        exprs = ports.where(F.trim(F.coalesce(F.col("expression"), F.lit(""))) != "").select(
            F.col("instance_key").alias("_ik"), F.col("port_key").alias("to_port_key"),
            F.col("port_name").alias("to_name"), "expression",
        )
        # Names made of word characters: exactly the expression's maximal word tokens.
        tokens = exprs.select(
            "_ik", "to_port_key", "to_name",
            F.explode(F.array_distinct(F.transform(
                F.regexp_extract_all("expression", F.lit(r"(?U)\w+"), 0), lambda t: F.lower(t)
            ))).alias("_tok"),
        )
        wordy = names.where(F.col("from_name").rlike(r"^(?U)\w+$")).withColumn("_lname", F.lower("from_name"))
        by_token = wordy.join(
            tokens, (F.col("instance_key") == F.col("_ik")) & (F.col("_lname") == F.col("_tok"))
        )
        # Names with other characters: a per-instance pattern test, only for those rare names.
        odd = names.where(~F.col("from_name").rlike(r"^(?U)\w+$"))
        quoted = F.regexp_replace(F.col("from_name"), r"([\\\[\]{}()*+?.^$|])", r"\\$1")
        pattern = F.concat(F.lit(r"(?iU)(?<!\w)"), quoted, F.lit(r"(?!\w)"))
        by_pattern = odd.join(exprs, F.col("instance_key") == F.col("_ik")).where(
            F.regexp_like(F.col("expression"), pattern)
        )
        cols = ["mapping_key", "from_port_key", "to_port_key", "from_name", "to_name", "instance_key"]
        both = by_token.select(cols).unionByName(by_pattern.select(cols))
        return both.where(F.col("from_name") != F.col("to_name")).distinct()

    def lookup_call_edges(self) -> DataFrame:
        """Unconnected lookups' return ports -> the expression ports that call them."""
        lk = self.instances.where(F.upper(F.col("instance_type")).contains("LOOKUP"))
        ret_order = Window.partitionBy("instance_key").orderBy("ordinal", "port_name")
        returns = self.ports.where(F.upper(F.col("port_type")) == "RETURN").withColumn(
            "_r", F.row_number().over(ret_order)
        ).where("_r = 1").select(F.col("instance_key").alias("_rik"), F.col("port_name").alias("ret_port"))
        lookups = lk.join(returns, lk.instance_key == returns._rik).select(
            "mapping_key", "folder_key", "scope", "instance_name", "ret_port"
        ).distinct()
        inst = self.instances.where(F.col("mapping_key").isNotNull()).select(
            F.col("instance_key").alias("_ik"), F.col("mapping_key").alias("call_mapping"),
            F.col("folder_key").alias("call_folder"),
        ).distinct()
        callers = self.ports.where(F.upper(F.col("expression")).contains(":LKP.")).join(
            inst, F.col("instance_key") == F.col("_ik")
        )
        calls = callers.select(
            "call_mapping", "call_folder", F.col("port_key").alias("to_port_key"),
            F.explode(F.regexp_extract_all("expression", F.lit(r"(?i):LKP\.([A-Za-z0-9_]+) *\("), 1)).alias("_name"),
        ).withColumn("_uname", F.upper("_name")).distinct()
        mapping_level = lookups.where(F.col("mapping_key").isNotNull()).select(
            F.col("mapping_key").alias("_m"), F.lit(None).cast("string").alias("_f"),
            F.upper("instance_name").alias("_lname"), "instance_name", "ret_port",
        )
        folder_level = lookups.where(F.col("mapping_key").isNull()).select(
            F.lit(None).cast("string").alias("_m"), F.col("folder_key").alias("_f"),
            F.upper("instance_name").alias("_lname"), "instance_name", "ret_port",
        )
        e1 = calls.join(mapping_level, (F.col("call_mapping") == F.col("_m")) & (F.col("_uname") == F.col("_lname")))
        e2 = calls.join(folder_level, (F.col("call_folder") == F.col("_f")) & (F.col("_uname") == F.col("_lname")))
        cols = [
            F.col("call_mapping").alias("mapping_key"),
            F.concat_ws(".", "call_mapping", "instance_name", "ret_port").alias("from_port_key"),
            "to_port_key",
        ]
        return e1.select(cols).unionByName(e2.select(cols)).distinct()

    def inner_edges(self) -> DataFrame:
        """Edges between ports other than connectors, as (mapping_key, src, dst)."""
        parts = (self.router_edges(), self.expression_edges(), self.lookup_call_edges())
        ends = ("mapping_key", F.col("from_port_key").alias("src"), F.col("to_port_key").alias("dst"))
        return reduce(DataFrame.unionByName, [part.select(*ends) for part in parts])

    def all_edges(self) -> DataFrame:
        """Every lineage edge as (src, dst), distinct."""
        conn = self.connector_edges().where(F.col("kind") != "SKIPPED").select(F.col("from_id").alias("src"), F.col("to_id").alias("dst"))
        parts = [
            conn,
            self.router_edges().select(F.col("from_port_key").alias("src"), F.col("to_port_key").alias("dst")),
            self.expression_edges().select(F.col("from_port_key").alias("src"), F.col("to_port_key").alias("dst")),
            self.lookup_call_edges().select(F.col("from_port_key").alias("src"), F.col("to_port_key").alias("dst")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.distinct()


def _lin(spark: SparkSession, tables: str) -> Lineage:
    return Lineage(spark, tables)


def lin_connector_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Live connectors as typed lineage edges (or SKIPPED)."""
    return _lin(spark, tables).connector_edges().select("mapping_key", "from_id", "to_id", "kind").distinct()


def lin_router_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Router input -> group output port edges."""
    return _lin(spark, tables).router_edges().select("mapping_key", "from_port_key", "to_port_key").distinct()


def lin_expression_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Port references inside Expression transformations."""
    return _lin(spark, tables).expression_edges().select("mapping_key", "from_port_key", "to_port_key").distinct()


def lin_lookup_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Unconnected lookup return port -> calling expression port edges."""
    return _lin(spark, tables).lookup_call_edges()


def lin_intra_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Router and expression edges inside one transformation, with port names."""
    lin = _lin(spark, tables)
    inst = lin.instances.select(F.col("instance_key").alias("_ik"), "instance_name").distinct()

    def named(df: DataFrame, kind: str) -> DataFrame:
        return df.join(inst, df.instance_key == inst._ik).select(
            "mapping_key", "instance_name", F.col("in_name" if kind == "ROUTER" else "from_name").alias("from_port"),
            F.col("out_name" if kind == "ROUTER" else "to_name").alias("to_port"), F.lit(kind).alias("edge_kind"),
        )

    return named(lin.router_edges(), "ROUTER").unionByName(named(lin.expression_edges(), "EXPRESSION")).distinct()


def lin_qualifier_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Sorted distinct source definitions feeding each source qualifier."""
    cat = LiveCatalog(spark, tables)
    inst = cat.instances.where(F.col("mapping_key").isNotNull())
    sq = inst.where(F.col("instance_type") == "Source Qualifier").select("mapping_key", F.col("instance_name").alias("qualifier")).distinct()
    src = inst.where(F.col("instance_type") == "Source Definition").select(
        F.col("mapping_key").alias("_sm"), F.col("instance_name").alias("_sin"), F.col("trans_name").alias("_stn")
    )
    conns = cat.connectors().select(F.col("mapping_key").alias("_cm"), "from_instance", "to_instance").distinct()
    feeds = conns.join(src, (F.col("_cm") == F.col("_sm")) & (F.col("from_instance") == F.col("_sin"))).groupBy(
        "_cm", "to_instance"
    ).agg(F.array_sort(F.collect_set("_stn")).alias("sources"))
    out = sq.join(feeds, (sq.mapping_key == feeds._cm) & (sq.qualifier == feeds.to_instance), "left")
    return out.select("mapping_key", "qualifier", F.coalesce(F.col("sources"), F.array().cast("array<string>")).alias("sources"))


def reusable_ports(cat: LiveCatalog) -> tuple[DataFrame, DataFrame]:
    """Ports of reusable steps: their own, and for steps without any those of the folder-level definition."""
    ports = cat.ports()
    reusable = cat.instances.where(F.col("mapping_key").isNotNull() & (F.col("reusable") == "YES")).select(
        "instance_key", "folder_key", "trans_name"
    ).distinct()
    inline = ports.join(reusable.select("instance_key"), "instance_key", "left_semi")
    bare = reusable.join(inline.select("instance_key").distinct(), "instance_key", "left_anti")
    defs = cat.instances.where(F.col("mapping_key").isNull()).select(
        F.col("instance_key").alias("_dk"), "folder_key", F.col("instance_name").alias("trans_name")
    ).distinct()
    filled = bare.join(defs, ["folder_key", "trans_name"]).join(ports.withColumnRenamed("instance_key", "_dk"), "_dk")
    return inline, filled.withColumn("port_key", F.concat_ws(".", "instance_key", "port_name")).select(ports.columns)


def cat_reusable_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Reusable instances without inline ports take their folder-level definition's ports."""
    cols = ["instance_key", "port_key", "port_name", "port_type", "datatype", "ordinal"]
    inline, filled = reusable_ports(LiveCatalog(spark, tables))
    return inline.select(*cols, F.lit("INLINE").alias("origin")).unionByName(filled.select(*cols, F.lit("FOLDER").alias("origin")))


def field_lineage(edges: DataFrame) -> DataFrame:
    """Rows of port flows between transformations and of ports bound to target fields, with instance types."""
    to_field = F.col("kind") == "BOUND_TO_FIELD"
    return edges.where(to_field | ((F.col("kind") == "FLOWS_TO") & (F.col("from_instance") != F.col("to_instance")))).select(
        "mapping_key", "from_instance", "from_field", F.col("from_itype").alias("from_type"), "to_instance", "to_field",
        F.when(to_field, "Target Definition").otherwise(F.col("to_itype")).alias("to_type"),
    ).distinct()


def lin_field_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Port flows between different transformations plus ports bound to target fields."""
    return field_lineage(_lin(spark, tables).connector_edges())


def lin_used_definitions(spark: SparkSession, tables: str) -> DataFrame:
    """Sources and targets each mapping uses, with the definition's ordered field names."""
    return lin_used_definitions_from(_lin(spark, tables))


def lin_ref_field(spark: SparkSession, tables: str) -> DataFrame:
    """Router output ports with their reference field filled from the router edges when missing."""
    lin = _lin(spark, tables)
    ports = lin._ports_of("Router").where(F.upper(F.trim(F.col("port_type"))) == "OUTPUT")
    edges = lin.router_edges().groupBy(F.col("to_port_key").alias("_to")).agg(F.min("in_name").alias("_in"))
    stored = F.when(F.col("ref_field") != "", F.col("ref_field"))
    out = ports.join(edges, ports.port_key == edges._to, "left")
    return out.select(
        "port_key", stored.alias("ref_field"), F.coalesce(stored, F.col("_in")).alias("ref_field_filled"),
        (stored.isNull() & F.col("_in").isNotNull()).alias("filled_from_edge"),
    ).distinct()


def _state(spark: SparkSession, job: str) -> str:
    return job_dir(spark, job, new_run_id())


def step_levels(lin: Lineage) -> DataFrame:
    """Dependency level of every transformation step of every mapping (one job for all)."""
    nodes = lin.instances.where(
        F.col("mapping_key").isNotNull() & ~F.col("instance_type").isin("Source Definition", "Target Definition")
    ).select("mapping_key", F.col("instance_name").alias("node")).distinct()
    flows = lin.connector_edges().where(
        (F.col("kind") == "FLOWS_TO") & (F.col("from_instance") != F.col("to_instance"))
    ).select("mapping_key", F.col("from_instance").alias("src"), F.col("to_instance").alias("dst")).distinct()
    edges = flows.join(nodes.withColumnRenamed("node", "src"), ["mapping_key", "src"], "left_semi").join(
        nodes.withColumnRenamed("node", "dst"), ["mapping_key", "dst"], "left_semi"
    )
    return dependency_levels(nodes, edges, ["mapping_key"]).withColumnRenamed("node", "instance_name")


def lin_step_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Dependency level of every transformation step, all mappings at once, cycles reported."""
    return step_levels(_lin(spark, tables))


def session_graph(cat: LiveCatalog) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the session graph of every workflow, names resolved."""
    s = cat.sessions()
    links = cat.links().select("workflow_key", "from_task", "to_task").distinct()
    own = s.where(F.col("workflow_key").isNotNull()).select(
        F.col("workflow_key").alias("_w"), F.col("session_name").alias("_n"), F.col("session_key").alias("_s")
    )
    shared = s.where(F.col("workflow_key").isNull()).select(
        F.col("folder_key").alias("_f"), F.col("session_name").alias("_n2"), F.col("session_key").alias("_s2")
    )

    def resolve(df: DataFrame, task: str, out: str) -> DataFrame:
        a = df.join(own, (F.col("workflow_key") == F.col("_w")) & (F.col(task) == F.col("_n")), "left")
        b = a.join(shared, (folder_of(F.col("workflow_key")) == F.col("_f")) & (F.col(task) == F.col("_n2")), "left")
        return b.withColumn(out, F.coalesce(F.col("_s"), F.col("_s2"))).drop("_w", "_n", "_s", "_f", "_n2", "_s2")

    resolved = resolve(resolve(links, "from_task", "src"), "to_task", "dst").select("workflow_key", "src", "dst").distinct()
    edges = resolved.where("src is not null and dst is not null")
    members = s.where(F.col("workflow_key").isNotNull()).select("workflow_key", F.col("session_key").alias("node"))
    # Also sessions linked from Start or to a missing task: the link is no edge, its known end is a node.
    reached = resolved.select("workflow_key", F.explode(F.array("src", "dst")).alias("node")).where("node is not null")
    nodes = members.unionByName(reached).distinct()
    return nodes, edges


def session_levels(cat: LiveCatalog) -> DataFrame:
    nodes, edges = session_graph(cat)
    return dependency_levels(nodes, edges, ["workflow_key"]).withColumnRenamed("node", "session_key")


def lin_session_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Dependency level of every session within its workflow."""
    prepare(spark)
    return session_levels(LiveCatalog(spark, tables))


def workflow_mappings(cat: LiveCatalog) -> DataFrame:
    levels = session_levels(cat)
    s = cat.sessions().select(F.col("session_key").alias("_sk"), "session_name", "folder_key", "mapping_name").distinct()
    known = cat.mapping_keys().withColumnRenamed("mapping_key", "_known")
    j = levels.join(s, levels.session_key == s._sk).withColumn(
        "mapping_key", F.concat_ws(".", "folder_key", "mapping_name")
    ).join(known, F.col("mapping_key") == F.col("_known"), "left_semi")
    w = Window.partitionBy("workflow_key").orderBy(F.col("level").asc_nulls_last(), "session_name", "session_key")
    return j.select("workflow_key", F.row_number().over(w).cast("int").alias("seq"), "session_key", "mapping_key")


def cat_workflow_mappings(spark: SparkSession, tables: str) -> DataFrame:
    """Mappings each workflow runs, in session dependency order."""
    prepare(spark)
    return workflow_mappings(LiveCatalog(spark, tables))


def cat_load_strategy(spark: SparkSession, tables: str) -> DataFrame:
    """MERGE, TRUNCATE_INSERT or INSERT per workflow."""
    prepare(spark)
    cat = LiveCatalog(spark, tables)
    wm = workflow_mappings(cat)
    kinds = cat.instances.where(F.col("mapping_key").isNotNull()).groupBy(F.col("mapping_key").alias("_mk")).agg(
        F.max(F.col("instance_type") == "Router").alias("_r"), F.max(F.col("instance_type") == "Update Strategy").alias("_u")
    )
    merge = wm.join(kinds, wm.mapping_key == kinds._mk).groupBy("workflow_key").agg(
        F.max(F.col("_r") & F.col("_u")).alias("is_merge")
    )
    sessions = cat.sessions()
    trunc = sessions.where(F.col("workflow_key").isNotNull()).select(
        "workflow_key", F.explode_outer("attrs").alias("a")
    ).groupBy("workflow_key").agg(
        F.max(F.coalesce((F.col("a.name") == "Truncate target table option") & (F.upper(F.trim(F.col("a.value"))) == "YES"), F.lit(False))).alias("is_trunc")
    )
    out = trunc.join(merge, "workflow_key", "left")
    strategy = F.when(F.coalesce(F.col("is_merge"), F.lit(False)), "MERGE").when(F.col("is_trunc"), "TRUNCATE_INSERT").otherwise("INSERT")
    return out.select("workflow_key", strategy.alias("load_strategy"))


def closure_pairs(edges: DataFrame, state_dir: str | None = None, **only: DataFrame) -> DataFrame:
    import logging

    result = path_closure(edges, state_dir=state_dir, **only)
    logging.getLogger("dimflow.lineage").info("closure finished after %d rounds", result.rounds)
    return result.pairs.select(F.col("src").alias("from_id"), F.col("dst").alias("to_id"), F.col("hops").cast("int"))


def lin_column_closure(spark: SparkSession, tables: str) -> DataFrame:
    """Every column reachable from every column through the mappings' edges, shortest hops."""
    state_dir = _state(spark, "column_closure")
    return closure_pairs(_lin(spark, tables).keep(f"{state_dir}/catalog").all_edges(), f"{state_dir}/closure")


def lin_variable_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Expression dependency paths through chains of variables."""
    e = _lin(spark, tables).expression_edges().select(F.col("from_port_key").alias("src"), F.col("to_port_key").alias("dst"))
    return closure_pairs(e).select(
        F.col("from_id").alias("from_port_key"), F.col("to_id").alias("to_port_key"), "hops"
    )


def lin_source_target_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Target fields each source field reaches through any number of steps and mappings."""
    lin = _lin(spark, tables)
    fields = lin.cat.fields().select("object_kind", F.col("field_key").alias("node"))
    pairs = closure_pairs(
        lin.all_edges(), starts=fields.where("object_kind = 'SOURCE'"), ends=fields.where("object_kind = 'TARGET'")
    )
    return pairs.withColumnsRenamed({"from_id": "source_field_id", "to_id": "target_field_id"})


def lin_mapping_sheet(spark: SparkSession, tables: str) -> DataFrame:
    """For every target field of a mapping, the source fields it comes from and the rules on the way."""
    lin = _lin(spark, tables).keep(f"{_state(spark, 'mapping_sheet')}/catalog")
    bound = lin.connector_edges().where(F.col("kind") != "SKIPPED").select(
        "mapping_key", F.col("from_id").alias("src"), F.col("to_id").alias("dst"), "kind"
    ).checkpoint()
    edges = bound.drop("kind").unionByName(lin.inner_edges())
    targets = bound.where(F.col("kind") == "BOUND_TO_FIELD").select("mapping_key", "dst").distinct()
    pairs = path_closure(edges, ["mapping_key"], ends=targets.withColumnRenamed("dst", "node")).pairs

    sources = bound.where(F.col("kind") == "BOUND_TO_PORT").select("mapping_key", "src").distinct()
    from_sources = pairs.join(sources, ["mapping_key", "src"], "left_semi").groupBy("mapping_key", "dst").agg(
        F.sort_array(F.collect_set("src")).alias("source_field_ids")
    )
    text = F.trim("expression")
    ports = lin.ports.where((text != "") & (text != F.col("port_name"))).select("port_key", "expression").distinct()
    rules = pairs.join(ports, F.col("src") == F.col("port_key")).groupBy("mapping_key", "dst").agg(
        F.sort_array(F.collect_set(F.struct("port_key", "expression"))).alias("rules")
    )
    out = targets.join(from_sources, ["mapping_key", "dst"], "left").join(rules, ["mapping_key", "dst"], "left")
    return out.select(
        "mapping_key", F.col("dst").alias("target_field_id"),
        F.coalesce("source_field_ids", F.array().cast("array<string>")).alias("source_field_ids"),
        F.coalesce("rules", F.array().cast("array<struct<port_key:string,expression:string>>")).alias("rules"),
        (F.col("source_field_ids").isNotNull() & F.col("rules").isNull()).alias("is_direct"),
    )


def run_lineage_refresh(spark: SparkSession, tables: str, out_root: str) -> str:
    """Rebuild edge tables and the closure; resumable; publish only when complete.

    Each run works in a folder of its own, named after the catalog's latest
    load and the closure that was current when it began. A run that was stopped
    finds its folder again, reuses the edge tables already written and resumes
    the closure from its last completed round; a finished run never does, as it
    has published a new closure. Edge tables and closure are published together,
    as new versions under ``out_root``.
    """
    prepare(spark)
    lin = Lineage(spark, tables)
    load = read_table(spark, tables, "cat_instances").agg(F.max("load_id")).first()[0]
    work = f"{out_root}/_work/load{load}-after{len(committed_versions(spark, f'{out_root}/closure'))}"
    lin.keep(f"{work}/catalog")
    tables_out = {
        "connector_edges": lambda: lin.connector_edges().select("mapping_key", "from_id", "to_id", "kind").distinct(),
        "router_edges": lambda: lin.router_edges().select("mapping_key", "from_port_key", "to_port_key").distinct(),
        "expression_edges": lambda: lin.expression_edges().select("mapping_key", "from_port_key", "to_port_key").distinct(),
        "lookup_call_edges": lin.lookup_call_edges,
    }
    for name, build in tables_out.items():
        root = f"{work}/{name}"
        if current_path(spark, root) is None:
            write_snapshot(build(), root)
    edges = None
    for name, (a, b) in {"connector_edges": ("from_id", "to_id"), "router_edges": ("from_port_key", "to_port_key"),
                         "expression_edges": ("from_port_key", "to_port_key"),
                         "lookup_call_edges": ("from_port_key", "to_port_key")}.items():
        df = spark.read.parquet(current_path(spark, f"{work}/{name}"))
        if name == "connector_edges":
            df = df.where(F.col("kind") != "SKIPPED")
        part = df.select(F.col(a).alias("src"), F.col(b).alias("dst"))
        edges = part if edges is None else edges.unionByName(part)
    pairs = closure_pairs(edges.distinct(), f"{work}/closure")
    built = {name: spark.read.parquet(current_path(spark, f"{work}/{name}")) for name in tables_out}
    return write_tables({**built, "closure": pairs}, out_root)["closure"]


def lineage_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Whole lineage job: edge tables and column closure, resumable after a stop."""
    path = run_lineage_refresh(spark, tables, _state(spark, "lineage_refresh"))
    return spark.read.parquet(path)


def lin_dangling_ports(spark: SparkSession, tables: str) -> DataFrame:
    """Output ports that feed nothing downstream."""
    lin = _lin(spark, tables)
    inst = lin.instances.where(F.col("mapping_key").isNotNull()).select(
        F.col("instance_key").alias("_ik"), "mapping_key", "instance_name"
    ).distinct()
    outs = lin.ports.where(F.upper(F.col("port_type")).contains("OUTPUT")).join(inst, F.col("instance_key") == F.col("_ik"))
    outs = outs.withColumn("_pid", F.concat_ws(".", "mapping_key", "instance_name", "port_name"))
    used = lin.all_edges().select(F.col("src").alias("_src")).distinct()
    return outs.join(used, outs._pid == used._src, "left_anti").select(
        "mapping_key", "instance_name", "port_name", "port_type"
    ).distinct()


def mapping_complexity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per mapping: instances, ports, connectors, expressions, depth and cycles."""
    lin = _lin(spark, tables).keep(f"{_state(spark, 'mapping_complexity')}/catalog")
    inst = lin.instances.where(F.col("mapping_key").isNotNull())
    itype = F.col("instance_type")
    per_inst = inst.groupBy("mapping_key").agg(
        F.count(F.lit(1)).alias("n_instances"),
        F.count(F.when(~itype.isin("Source Definition", "Target Definition"), 1)).alias("n_transformations"),
        F.countDistinct(F.when(itype == "Source Definition", F.col("trans_name"))).alias("n_sources"),
        F.countDistinct(F.when(itype == "Target Definition", F.col("trans_name"))).alias("n_targets"),
    )
    ik = inst.select(F.col("instance_key").alias("_ik"), F.col("mapping_key").alias("_pm")).distinct()
    per_step = lin.ports.groupBy("instance_key").agg(
        F.count(F.lit(1)).alias("n_ports"),
        F.count(F.when(F.trim(F.coalesce(F.col("expression"), F.lit(""))) != "", 1)).alias("n_expr_ports"),
    )
    ports = per_step.join(ik, F.col("instance_key") == F.col("_ik")).groupBy(F.col("_pm").alias("mapping_key")).agg(
        F.sum("n_ports").alias("n_ports"), F.sum("n_expr_ports").alias("n_expr_ports")
    )
    conns = lin.cat.connectors().groupBy("mapping_key").agg(F.count(F.lit(1)).alias("n_connectors"))
    levels = step_levels(lin).groupBy("mapping_key").agg(
        F.max("level").alias("max_level"), F.max("in_cycle").alias("has_cycle")
    )
    out = per_inst.join(ports, "mapping_key", "left").join(conns, "mapping_key", "left").join(levels, "mapping_key", "left")
    return out.select(
        "mapping_key", F.col("n_instances").cast("bigint"), F.col("n_transformations").cast("bigint"),
        F.coalesce("n_ports", F.lit(0)).cast("bigint").alias("n_ports"),
        F.coalesce("n_expr_ports", F.lit(0)).cast("bigint").alias("n_expr_ports"),
        F.coalesce("n_connectors", F.lit(0)).cast("bigint").alias("n_connectors"),
        F.col("n_sources").cast("bigint"), F.col("n_targets").cast("bigint"), F.col("max_level").cast("int"),
        F.coalesce("has_cycle", F.lit(False)).alias("has_cycle"),
    )


def cat_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Objects of each kind in the live catalog, per folder."""
    cat = LiveCatalog(spark, tables)
    inst = cat.instances
    itype = F.col("instance_type")
    parts = [
        inst.where(F.col("mapping_key").isNotNull()).groupBy("folder_key").agg(F.countDistinct("mapping_key").alias("n")).withColumn("kind", F.lit("mapping")),
        inst.where(~itype.isin("Source Definition", "Target Definition")).groupBy("folder_key").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("transformation")),
        inst.where(F.col("mapping_key").isNull()).groupBy("folder_key").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("reusable")),
    ]
    ik = inst.select(F.col("instance_key").alias("_ik"), F.col("folder_key").alias("_fk")).distinct()
    parts.append(cat.ports().join(ik, F.col("instance_key") == F.col("_ik")).groupBy(F.col("_fk").alias("folder_key")).agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("port")))
    mk = inst.where(F.col("mapping_key").isNotNull()).select(F.col("mapping_key").alias("_mk"), F.col("folder_key").alias("_fk")).distinct()
    parts.append(cat.connectors().join(mk, F.col("mapping_key") == F.col("_mk")).groupBy(F.col("_fk").alias("folder_key")).agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("connector")))
    fields = cat.fields()
    for kind, obj in (("source_field", "SOURCE"), ("target_field", "TARGET")):
        parts.append(fields.where(F.col("object_kind") == obj).groupBy("folder_key").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit(kind)))
    s = cat.sessions()
    parts.append(s.groupBy("folder_key").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("session")))
    parts.append(s.where(F.col("workflow_key").isNotNull()).groupBy("folder_key").agg(F.countDistinct("workflow_key").alias("n")).withColumn("kind", F.lit("workflow")))
    wf = s.where(F.col("workflow_key").isNotNull()).select(F.col("workflow_key").alias("_wk"), F.col("folder_key").alias("_fk")).distinct()
    parts.append(cat.links().join(wf, F.col("workflow_key") == F.col("_wk")).groupBy(F.col("_fk").alias("folder_key")).agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("link")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n") > 0).select("folder_key", "kind", F.col("n").cast("bigint"))


def mapping_records(lin: Lineage) -> DataFrame:
    """One nested pipeline record per live mapping.

    Steps are ordered by dependency level (cycles last) and name; each step
    carries its ordered fields (reference fields filled from router edges),
    router groups and typed properties. Nesting is built bottom-up: ports
    are collected per step first, then steps per mapping, so no step's
    ports are ever regrouped at the mapping level.
    """
    from dimflow.plans.catalog import properties_wide

    inst = lin.instances.where(F.col("mapping_key").isNotNull())
    props = properties_wide(inst).drop("instance_type")
    edges_in = lin.router_edges().groupBy(F.col("to_port_key").alias("_to")).agg(F.min("in_name").alias("_in"))
    _, shared = reusable_ports(lin.cat)
    aggregators = inst.where("instance_type = 'Aggregator'").select("instance_key", F.lit(True).alias("_agg")).distinct()
    ports = (
        lin.ports.unionByName(shared).join(edges_in, F.col("port_key") == F.col("_to"), "left").join(aggregators, "instance_key", "left")
    )
    ref = F.coalesce(F.when(F.col("ref_field") != "", F.col("ref_field")), F.col("_in"))
    fields = ports.groupBy("instance_key").agg(F.array_sort(F.collect_list(F.struct(
        F.col("ordinal"), F.col("port_name").alias("name"), "datatype", "expression", "port_type",
        F.col("group_name").alias("group"), ref.alias("ref_field"),
        F.when(F.col("_agg"), aggregator_port_class()).alias("port_class"),
    ))).alias("fields"))
    levels = step_levels(lin)
    steps = (
        inst.join(props, "instance_key", "left").join(fields, "instance_key", "left")
        .join(levels, ["mapping_key", "instance_name"], "left")
    )
    step = F.struct(
        F.coalesce(F.col("level"), F.lit(2147483647)).alias("_order"), F.col("instance_name").alias("name"),
        F.col("instance_type").alias("type"), "level", F.coalesce("fields", F.array()).alias("fields"),
        F.col("groups"), "sql_override", "user_join", "source_filter", "filter_condition", "lookup_table",
        "lookup_condition", "update_strategy_expr", "select_distinct",
    )
    pipeline = steps.groupBy("mapping_key").agg(F.array_sort(F.collect_list(step)).alias("pipeline"))
    lineage_rows = field_lineage(lin.connector_edges()).select(
        "mapping_key", F.struct("from_instance", "from_field", "from_type", "to_instance", "to_field", "to_type").alias("l")
    ).groupBy("mapping_key").agg(F.array_sort(F.collect_list("l")).alias("field_lineage"))
    used = lin_used_definitions_from(lin).groupBy("mapping_key").agg(
        F.array_sort(F.collect_list(F.struct("object_kind", "object_name", "db_type", "fields"))).alias("_defs")
    )
    parameters = lin.cat.parameters().groupBy("mapping_key").agg(F.array_sort(F.collect_list(
        F.struct("ordinal", F.col("param_name").alias("name"), "datatype", "default_value"))).alias("parameters"))
    out = (
        pipeline.join(lineage_rows, "mapping_key", "left").join(used, "mapping_key", "left").join(parameters, "mapping_key", "left")
    )
    return out.select(
        "mapping_key",
        F.filter("_defs", lambda d: d["object_kind"] == "SOURCE").alias("sources"),
        F.filter("_defs", lambda d: d["object_kind"] == "TARGET").alias("targets"),
        F.transform("pipeline", lambda s: s.dropFields("_order")).alias("pipeline"),
        F.coalesce("field_lineage", F.array()).alias("field_lineage"),
        F.coalesce("parameters", F.array()).alias("parameters"),
    )


def lin_used_definitions_from(lin: Lineage) -> DataFrame:
    e = lin.connector_edges()
    used = e.where(F.col("kind") == "BOUND_TO_PORT").select(
        "mapping_key", F.lit("SOURCE").alias("object_kind"), F.col("from_object").alias("object_name")
    ).unionByName(
        e.where(F.col("kind") == "BOUND_TO_FIELD").select(
            "mapping_key", F.lit("TARGET").alias("object_kind"), F.col("to_object").alias("object_name")
        )
    ).distinct().withColumn("_folder", folder_of(F.col("mapping_key")))
    defs = lin.cat.fields().groupBy(F.col("folder_key").alias("_f"), F.col("object_kind").alias("_k"), F.col("object_name").alias("_o")).agg(
        F.min("db_type").alias("db_type"),
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "field_name"))), lambda s: s["field_name"]).alias("fields"),
    )
    cond = (F.col("_folder") == F.col("_f")) & (F.col("object_kind") == F.col("_k")) & (F.col("object_name") == F.col("_o"))
    return used.join(defs, cond).select("mapping_key", "object_kind", "object_name", "db_type", "fields")


def cat_mapping_record(spark: SparkSession, tables: str) -> DataFrame:
    """Nested pipeline record per mapping: ordered steps, fields, groups, properties, lineage,
    and the workflows and session order that run it."""
    lin = _lin(spark, tables)
    runs = workflow_mappings(lin.cat).groupBy(F.col("mapping_key").alias("_mk")).agg(
        F.array_sort(F.collect_list(F.struct("workflow_key", "seq", "session_key"))).alias("sessions")
    )
    rec = mapping_records(lin)
    return rec.join(runs, rec.mapping_key == runs._mk, "left").drop("_mk")
