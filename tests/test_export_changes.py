"""Changes between exports: a comparison of element trees, and documents made up here."""

import datetime as dt
import re
import xml.etree.ElementTree as ET

from compare import duck_rows
from pyspark.sql import functions as F

from dimflow.plans import exports
from dimflow.plans.lineage import lin_connector_edges
from dimflow.plans.reload_impact import reload_target_impact, touched_targets
from dimflow.sinks.snapshots import read_current
from dimflow.sources.exports import check_documents
from dimflow.sources.tables import EXPORT_DOCS, read_table, table_path


def number(text):
    return int(text.strip()) if text and text.strip().lstrip("-").isdigit() else None


def objects(folder, mapping):
    """{(kind, key): set of values} of one MAPPING element."""
    out = {}
    add = lambda kind, key, *value: out.setdefault((kind, key), set()).add(value)
    inside = {t.get("NAME"): t for t in mapping.findall("TRANSFORMATION")}
    shared = {t.get("NAME"): t for t in folder.findall("TRANSFORMATION")}
    steps = [(i.get("NAME"), i.get("TRANSFORMATION_NAME") or i.get("NAME"), i) for i in mapping.findall("INSTANCE")]
    known = {name for _, name, _ in steps}
    steps += [(name, name, t) for name, t in inside.items() if name not in known]
    for step, name, i in steps:
        role = (i.get("TYPE") or "").upper() if i.tag == "INSTANCE" else ""
        t = None if role in ("SOURCE", "TARGET") else inside.get(name, shared.get(name))
        kind = {"SOURCE": "Source Definition", "TARGET": "Target Definition"}.get(role) or (t.get("TYPE") if t is not None else i.get("TRANSFORMATION_TYPE"))
        t = ET.Element("x") if t is None else t
        attrs = frozenset((a.get("NAME"), a.get("VALUE")) for a in t.findall("TABLEATTRIBUTE"))
        groups = frozenset((g.get("NAME"), g.get("TYPE"), g.get("EXPRESSION"), number(g.get("ORDER"))) for g in t.findall("GROUP"))
        add("STEP", step, kind, attrs, groups)
        for p in t.findall("TRANSFORMFIELD"):
            add("PORT", f"{step}.{p.get('NAME')}", p.get("PORTTYPE") or p.get("TYPE"), p.get("DATATYPE"), number(p.get("PRECISION")), number(p.get("SCALE")),
                *(p.get(k) for k in ("DEFAULTVALUE", "EXPRESSION", "GROUP", "REF_FIELD")))
    for v in mapping.findall("MAPPINGVARIABLE"):
        add("PARAMETER", v.get("NAME"), v.get("DATATYPE"), v.get("DEFAULTVALUE"))
    for c in mapping.findall("CONNECTOR"):
        add("CONNECTOR", f"{c.get('FROMINSTANCE')}.{c.get('FROMFIELD')}->{c.get('TOINSTANCE')}.{c.get('TOFIELD')}")
    return out


def definitions(tables):
    """{mapping key: its (time, document, folder, mapping) from first to last}, and what changed in the last."""
    found = {}
    query = "SELECT doc_id, exported_at, xml_text FROM read_parquet('{}') WHERE xml_text IS NOT NULL"
    for name in ("export_docs", "export_reloads"):
        for doc_id, at, text in duck_rows(query.format(table_path(tables, name)), tables):
            try:
                root = ET.fromstring(text)
            except ET.ParseError:
                continue
            for repo in [root] if root.tag == "REPOSITORY" else root.findall("REPOSITORY"):
                for folder in repo.findall("FOLDER"):
                    for m in folder.findall("MAPPING"):
                        found.setdefault(f"{repo.get('NAME')}.{folder.get('NAME')}.{m.get('NAME')}", []).append((at, doc_id, folder, m))
    changes = set()
    for key, several in found.items():
        several.sort(key=lambda d: d[:2])
        if len(several) > 1:
            before, now = (objects(*d[2:]) for d in several[-2:])
            for kind, name in before.keys() | now.keys():
                a, b = before.get((kind, name)), now.get((kind, name))
                if a != b:
                    changes.add((key, kind, name, "ADDED" if a is None else "REMOVED" if b is None else "CHANGED", several[-1][1]))
    return found, changes


def test_changes_equal_a_comparison_of_trees(spark, sf001):
    _, want = definitions(sf001)
    got = [tuple(r) for r in exports.export_mapping_changes(spark, sf001).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want


def test_mappings_read_from_files_have_their_parts(spark, sf001):
    first = {d for (d,) in duck_rows(f"SELECT doc_id FROM read_parquet('{table_path(sf001, 'export_docs')}')", sf001)}
    found, _ = definitions(sf001)
    parts = ("TRANSFORMATION", "CONNECTOR", "MAPPINGVARIABLE")
    want = [(doc_id, m.get("NAME"), *(len(m.findall(part)) for part in parts)) for several in found.values() for _, doc_id, _, m in several if doc_id in first]
    assert want and sorted(map(tuple, exports.xml_file_mappings(spark, sf001).collect())) == sorted(want)


def origins(folder, mapping):
    """{(target, field): every (kind, name) of a step, port or connector on a path to it}, found by searching backwards."""
    definition = {t.get("NAME"): t for t in [*folder.findall("TRANSFORMATION"), *mapping.findall("TRANSFORMATION")]}
    roles = {i.get("NAME"): (i.get("TYPE").upper(), i.get("TRANSFORMATION_NAME") or i.get("NAME")) for i in mapping.findall("INSTANCE")}
    steps = {name: definition[of] for name, (role, of) in roles.items() if role not in ("SOURCE", "TARGET")}
    steps |= {t.get("NAME"): t for t in mapping.findall("TRANSFORMATION") if t.get("NAME") not in {of for _, of in roles.values()}}
    fields = {(k, d.get("NAME"), f.get("NAME")) for k in ("SOURCE", "TARGET") for d in folder.findall(k) for f in d.findall(k + "FIELD")}
    into = {}
    for step, t in steps.items():
        ports = t.findall("TRANSFORMFIELD")
        fields |= {("PORT", step, p.get("NAME")) for p in ports}
        if t.get("TYPE") == "Router":
            inputs = [p.get("NAME") for p in ports if p.get("PORTTYPE") == "INPUT"]
            for n, p in enumerate(p for p in ports if p.get("PORTTYPE") == "OUTPUT"):
                origin = p.get("REF_FIELD") if p.get("REF_FIELD") in inputs else inputs[n % len(inputs)]
                into.setdefault(("PORT", step, p.get("NAME")), []).append((("PORT", step, origin), None))
        if t.get("TYPE") == "Expression":
            for p in ports:
                words = {w.lower() for w in re.findall(r"\w+", p.get("EXPRESSION") or "")}
                for q in ports:
                    if q.get("NAME").lower() in words and q.get("NAME") != p.get("NAME"):
                        into.setdefault(("PORT", step, p.get("NAME")), []).append((("PORT", step, q.get("NAME")), None))
    filled = set()
    for c in mapping.findall("CONNECTOR"):
        ends = [(c.get(side + "INSTANCE"), c.get(side + "FIELD")) for side in ("FROM", "TO")]
        a, b = (("PORT", i, f) if i in steps else (*roles.get(i, ("MISSING", i)), f) for i, f in ends)
        if a in fields and b in fields and "PORT" in (a[0], b[0]) and a[0] != "TARGET" and b[0] != "SOURCE":
            into.setdefault(b, []).append((a, "->".join(map(".".join, ends))))
            filled |= {b} if b[0] == "TARGET" else set()
    out = {}
    for target in filled:
        seen, open_, names = {target}, [target], set()
        while open_:
            node = open_.pop()
            if node[0] == "PORT":
                names |= {("PORT", f"{node[1]}.{node[2]}"), ("STEP", node[1])}
            for before, link in into.get(node, []):
                names |= {("CONNECTOR", link)} if link else set()
                if before not in seen:
                    seen.add(before)
                    open_.append(before)
        out[target[1:]] = names
    return out


def test_touched_targets_equal_a_backward_search(spark, sf001):
    found, changes = definitions(sf001)
    want = set()
    for key in {c[0] for c in changes}:
        before, now = (origins(*d[2:]) for d in found[key][-2:])
        for target in before.keys() | now.keys():
            names = before.get(target, set()) | now.get(target, set())
            causes = tuple(sorted(c[1:4] for c in changes if c[0] == key and c[1:3] in names))
            if causes:
                status = "NEW" if target not in before else "GONE" if target not in now else "CHANGED"
                want.add((key, ".".join((key.rsplit(".", 1)[0], "TARGET", *target)), status, causes))
    got = [(*r[:3], tuple(map(tuple, r["causes"]))) for r in reload_target_impact(spark, sf001).collect()]
    assert {w[2] for w in want} == {"NEW", "GONE", "CHANGED"} and len(got) == len(set(got)) and set(got) == want


# A made-up mapping whose step EXP is an instance of the folder's definition re_EXP.
FOLDER = """<REPOSITORY NAME="R"><FOLDER NAME="F">
<TRANSFORMATION NAME="re_EXP" TYPE="Expression" REUSABLE="YES"><TRANSFORMFIELD NAME="a" PORTTYPE="INPUT"/>
<TRANSFORMFIELD NAME="b" PORTTYPE="OUTPUT" EXPRESSION="{expression}"/></TRANSFORMATION>
<SOURCE NAME="S"><SOURCEFIELD NAME="a"/></SOURCE><TARGET NAME="T"><TARGETFIELD NAME="b"/></TARGET>
<MAPPING NAME="m"><TRANSFORMATION NAME="SQ" TYPE="Source Qualifier"><TRANSFORMFIELD NAME="a" PORTTYPE="INPUT/OUTPUT"/></TRANSFORMATION>
<INSTANCE NAME="S" TYPE="SOURCE"/><INSTANCE NAME="T" TYPE="TARGET"/><INSTANCE NAME="SQ" TYPE="TRANSFORMATION"/>
<INSTANCE NAME="EXP" TYPE="TRANSFORMATION" TRANSFORMATION_NAME="re_EXP" TRANSFORMATION_TYPE="Expression" REUSABLE="YES"/>
<CONNECTOR FROMINSTANCE="S" FROMFIELD="a" TOINSTANCE="SQ" TOFIELD="a"/><CONNECTOR FROMINSTANCE="SQ" FROMFIELD="a" TOINSTANCE="EXP" TOFIELD="a"/>
<CONNECTOR FROMINSTANCE="EXP" FROMFIELD="b" TOINSTANCE="T" TOFIELD="b"/>
<MAPPINGVARIABLE NAME="$$P" DATATYPE="string" DEFAULTVALUE="1"/></MAPPING></FOLDER></REPOSITORY>"""


def documents(spark, *expressions):
    rows = [(i, "R", "f.xml", dt.datetime(2025, 1, 1 + i), FOLDER.format(expression=e)) for i, e in enumerate(expressions)]
    return spark.createDataFrame(rows, EXPORT_DOCS)


def test_only_the_changed_port_is_reported(spark):
    changes = lambda *e: [tuple(r) for r in exports.mapping_changes(check_documents(documents(spark, *e))).collect()]
    assert changes("a") == [] and changes("b", "a", "a") == []
    assert changes("a", "a", "UPPER(a)") == [("R.F.m", "PORT", "EXP.b", "CHANGED", 2)]


def test_only_targets_behind_a_change_are_touched(spark):
    touched = lambda *e: [tuple(r) for r in touched_targets(check_documents(documents(spark, *e))).collect()]
    assert touched("a", "a") == []
    assert touched("a", "UPPER(a)") == [("R.F.m", "R.F.TARGET.T.b", "CHANGED", [("PORT", "EXP.b", "CHANGED")])]


def test_reusable_steps_are_loaded_with_their_edges(spark, sf0001, tmp_path):
    tables = str(tmp_path / "catalog")
    names = ["cat_instances", "cat_ports", "cat_connectors", "cat_fields", "cat_parameters", "wf_sessions", "wf_links"]
    for name in names:
        read_table(spark, sf0001, name).write.parquet(table_path(tables, name))
    documents(spark, "UPPER(a)").write.parquet(table_path(tables, "export_docs"))
    exports.run_catalog_load(spark, tables, str(tmp_path / "out"))
    loaded = str(tmp_path / "loaded")
    for name in names:
        read_current(spark, str(tmp_path / "out" / name)).write.parquet(table_path(loaded, name))
    of = lambda name, *columns: sorted(map(tuple, read_table(spark, loaded, name).where(F.col("mapping_key") == "R.F.m").select(*columns).collect()))
    assert ("EXP", "Expression", "re_EXP", "YES") in of("cat_instances", "instance_name", "instance_type", "trans_name", "reusable")
    assert len(of("cat_instances", "instance_name")) == 4 and of("cat_parameters", "param_name", "default_value") == [("$$P", "1")]
    ports = read_table(spark, loaded, "cat_ports").where("instance_key = 'R.F.m.EXP'")
    assert sorted(r["port_name"] for r in ports.collect()) == ["a", "b"]
    edges = {tuple(r) for r in lin_connector_edges(spark, loaded).where("mapping_key = 'R.F.m'").select("from_id", "to_id", "kind").collect()}
    assert edges == {("R.F.SOURCE.S.a", "R.F.m.SQ.a", "BOUND_TO_PORT"), ("R.F.m.SQ.a", "R.F.m.EXP.a", "FLOWS_TO"), ("R.F.m.EXP.b", "R.F.TARGET.T.b", "BOUND_TO_FIELD")}
