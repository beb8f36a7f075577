"""Lineage and catalog reports over one small made-up mapping whose results are known.

S.a -> SQ.a -> EXP.a -> (v -> o) -> RTR.o -> o1 -> T.x; EXP.o also calls the lookup LKP.
EXP is made of a reusable definition of another name. An earlier load must not show.
"""

import pytest

from dimflow.plans import catalog, lineage
from dimflow.sources.tables import SCHEMAS, column_names, table_path

M = "R.F.m"
YES = [("Truncate target table option", " yes ")]


def step(name, kind, of=None, reusable="NO", attrs=(), load=2):
    return dict(instance_key=f"{M}.{name}", mapping_key=M, folder_key="R.F", instance_name=name, instance_type=kind,
                trans_name=of or name, reusable=reusable, scope="MAPPING", attrs=list(attrs), load_id=load)


def port(step_key, name, kind, ordinal, expression=None, ref=None):
    return dict(port_key=f"{step_key}.{name}", instance_key=step_key, port_name=name, port_type=kind, expression=expression,
                ref_field=ref, ordinal=ordinal, load_id=2)


def link(start, end, load=2):
    (a, b), (c, d) = start.split("."), end.split(".")
    return dict(mapping_key=M, from_instance=a, from_field=b, to_instance=c, to_field=d, load_id=load)


def field(kind, obj, name):
    return dict(field_key=f"R.F.{kind}.{obj}.{name}", folder_key="R.F", object_kind=kind, object_name=obj, db_type="Oracle",
                field_name=name, ordinal=1, load_id=2)


def session(workflow, name, mapping, attrs=()):
    return dict(session_key=f"R.F.{workflow}.{name}", workflow_key=f"R.F.{workflow}", folder_key="R.F", session_name=name,
                mapping_name=mapping, attrs=list(attrs))


TABLES = {
    "cat_instances": [
        step("S", "Source Definition", "SRC"), step("T", "Target Definition", "TGT"), step("LKP", "Lookup Procedure"),
        step("SQ", "Source Qualifier", attrs=[("Sql Query", " SELECT 1 "), ("Select Distinct", "yes"), ("Tracing", "x")]),
        step("EXP", "Expression", "re_EXP", "YES"), step("E2", "Expression", "shared", "YES"), step("RTR", "Router"),
        step("UPD", "Update Strategy"), step("OLD", "Expression", load=1),
        step("shared", "Expression", "shared", "YES") | dict(instance_key="R.F.shared", mapping_key=None, scope="FOLDER"),
    ],
    "cat_ports": [
        port(f"{M}.SQ", "a", "INPUT/OUTPUT", 1), port(f"{M}.EXP", "a", "INPUT", 1), port(f"{M}.EXP", "v", "LOCAL VARIABLE", 2, "UPPER(A)"),
        port(f"{M}.EXP", "o", "OUTPUT", 3, "v || :LKP.lkp(1)"), port(f"{M}.EXP", "unused", "OUTPUT", 4, "1"),
        port(f"{M}.LKP", "k", "INPUT", 1), port(f"{M}.LKP", "r", "RETURN", 2), port(f"{M}.RTR", "o", "INPUT", 1),
        port(f"{M}.RTR", "o1", "OUTPUT", 2, ref="o"), port(f"{M}.RTR", "o2", "OUTPUT", 3), port("R.F.shared", "z", "OUTPUT", 1, "NVL(q, 1)"),
    ],
    "cat_connectors": [
        link("S.a", "SQ.a"), link("SQ.a", "EXP.a"), link("EXP.o", "RTR.o"), link("RTR.o1", "T.x"), link("EXP.unused", "T.x", load=1),
    ],
    "cat_fields": [field("SOURCE", "SRC", "a"), field("TARGET", "TGT", "x")],
    "wf_sessions": [session("w", "s1", "m"), session("w", "s2", "gone"), session("w2", "s3", "gone", YES), session("w3", "s4", "gone")],
    "wf_links": [dict(workflow_key="R.F.w", from_task="Start", to_task="s1"), dict(workflow_key="R.F.w", from_task="s1", to_task="s2")],
}

SOURCE, TARGET = "R.F.SOURCE.SRC.a", "R.F.TARGET.TGT.x"
EXPECTED = {
    lineage.lin_connector_edges: [
        (M, SOURCE, f"{M}.SQ.a", "BOUND_TO_PORT"), (M, f"{M}.SQ.a", f"{M}.EXP.a", "FLOWS_TO"),
        (M, f"{M}.EXP.o", f"{M}.RTR.o", "FLOWS_TO"), (M, f"{M}.RTR.o1", TARGET, "BOUND_TO_FIELD"),
    ],
    lineage.lin_router_edges: [(M, f"{M}.RTR.o", f"{M}.RTR.o1"), (M, f"{M}.RTR.o", f"{M}.RTR.o2")],
    lineage.lin_expression_edges: [(M, f"{M}.EXP.a", f"{M}.EXP.v"), (M, f"{M}.EXP.v", f"{M}.EXP.o")],
    lineage.lin_lookup_calls: [(M, f"{M}.LKP.r", f"{M}.EXP.o")],
    lineage.lin_intra_edges: [
        (M, "RTR", "o", "o1", "ROUTER"), (M, "RTR", "o", "o2", "ROUTER"), (M, "EXP", "a", "v", "EXPRESSION"), (M, "EXP", "v", "o", "EXPRESSION"),
    ],
    lineage.lin_qualifier_sources: [(M, "SQ", ["SRC"])],
    lineage.lin_used_definitions: [(M, "SOURCE", "SRC", "Oracle", ["a"]), (M, "TARGET", "TGT", "Oracle", ["x"])],
    lineage.lin_ref_field: [(f"{M}.RTR.o1", "o", "o", False), (f"{M}.RTR.o2", None, "o", True)],
    lineage.lin_variable_paths: [(f"{M}.EXP.a", f"{M}.EXP.v", 1), (f"{M}.EXP.v", f"{M}.EXP.o", 1), (f"{M}.EXP.a", f"{M}.EXP.o", 2)],
    lineage.lin_source_target_impact: [(SOURCE, TARGET, 7)],
    lineage.lin_dangling_ports: [(M, "EXP", "unused", "OUTPUT"), (M, "RTR", "o2", "OUTPUT")],
    lineage.cat_reusable_fill: [
        (f"{M}.EXP", f"{M}.EXP.a", "a", "INPUT", None, 1, "INLINE"), (f"{M}.EXP", f"{M}.EXP.v", "v", "LOCAL VARIABLE", None, 2, "INLINE"),
        (f"{M}.EXP", f"{M}.EXP.o", "o", "OUTPUT", None, 3, "INLINE"), (f"{M}.EXP", f"{M}.EXP.unused", "unused", "OUTPUT", None, 4, "INLINE"),
        (f"{M}.E2", f"{M}.E2.z", "z", "OUTPUT", None, 1, "FOLDER"),
    ],
    lineage.cat_workflow_mappings: [("R.F.w", 1, "R.F.w.s1", M)],
    lineage.cat_load_strategy: [("R.F.w", "MERGE"), ("R.F.w2", "TRUNCATE_INSERT"), ("R.F.w3", "INSERT")],
    lineage.mapping_complexity_report: [(M, 8, 6, 10, 3, 4, 1, 1, 2, False)],
    lineage.cat_inventory: [("R.F", kind, n) for kind, n in dict(
        mapping=1, transformation=7, reusable=1, port=11, connector=4, source_field=1, target_field=1, session=4, workflow=3, link=2).items()],
    catalog.cat_function_coverage: [("UPPER", 1, 1, True), ("NVL", 1, 0, True)],
}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("catalog"))
    for name, rows in TABLES.items():
        rows = [tuple(row.get(column) for column in column_names(name)) for row in rows]
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(path, name))
    return path


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_known_results(spark, small, job):
    assert sorted(map(tuple, job(spark, small).collect()), key=repr) == sorted(EXPECTED[job], key=repr)


def test_properties_become_columns(spark, small):
    rows = {r["instance_key"]: r for r in catalog.cat_properties_wide(spark, small).collect()}
    assert len(rows) == 9 and rows[f"{M}.RTR"]["select_distinct"] is None
    assert (rows[f"{M}.SQ"]["sql_override"], rows[f"{M}.SQ"]["select_distinct"]) == ("SELECT 1", True)


def test_defaults_that_do_not_fit_their_type_are_rejected(spark, tmp_path):
    fits = [("integer", "5"), ("integer", " -7 "), ("bigint", "3000000000"), ("decimal", "123.45"), ("double", "1.5"), ("string", "x"), ("integer", None)]
    bad = [("integer", "5.5"), ("integer", "3000000000"), ("integer", "'UNKNOWN'"), ("decimal", "1234"), ("decimal", "1.234"), ("double", "")]
    rows = [
        port("R.F.m.EXP", str(n), "INPUT", n) | dict(datatype=datatype, precision=5, scale=2, default_value=default)
        for n, (datatype, default) in enumerate(fits + bad)
    ]
    table = [tuple(row.get(column) for column in column_names("cat_ports")) for row in rows + rows[-1:]]
    spark.createDataFrame(table, SCHEMAS["cat_ports"]).write.parquet(table_path(str(tmp_path), "cat_ports"))
    got = [tuple(r) for r in catalog.cast_reject_bad(spark, str(tmp_path)).collect()]
    want = [(f"R.F.m.EXP.{n}", 2, *x, "BAD_DEFAULT") for n, x in enumerate(bad, len(fits))]
    assert sorted(got) == sorted(want)
