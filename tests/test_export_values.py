"""Flattened exports compared with a plain walk over each document's element tree."""

import xml.etree.ElementTree as ET
from collections import Counter

import pytest

from compare import duck_rows
from dimflow.plans import exports
from dimflow.sinks.snapshots import read_current

SOURCES = {"SOURCE QUALIFIER", "APPLICATION SOURCE QUALIFIER"}
TARGETS = {"TARGET DEFINITION", "NORMALIZER", "XML TARGET DEFINITION"}


@pytest.fixture(scope="module")
def documents(sf001):
    """(doc_id, exported_at, root) of every readable document."""
    out = []
    for doc_id, at, text in duck_rows("SELECT doc_id, exported_at, xml_text FROM export_docs WHERE xml_text IS NOT NULL", sf001):
        try:
            root = ET.fromstring(text)
        except ET.ParseError:
            continue
        if root.tag in ("POWERMART", "REPOSITORY"):
            out.append((doc_id, at, root))
    return out


def _folders(documents):
    for doc_id, at, root in documents:
        for repo in [root] if root.tag == "REPOSITORY" else root.findall("REPOSITORY"):
            for folder in repo.findall("FOLDER"):
                yield doc_id, at, f"{repo.get('NAME')}.{folder.get('NAME')}", folder


def _sessions(documents):
    for doc_id, _, key, folder in _folders(documents):
        for s in folder.findall("SESSION"):
            yield doc_id, f"{key}.{s.get('NAME')}", s
        for w in folder.findall("WORKFLOW"):
            for s in w.findall("SESSION"):
                yield doc_id, f"{key}.{w.get('NAME')}.{s.get('NAME')}", s


def _rows(df):
    rows = Counter(map(tuple, df.collect()))
    assert rows
    return rows


def test_connectors(spark, sf001, documents):
    names = ["FROMINSTANCE", "FROMFIELD", "FROMINSTANCETYPE", "TOINSTANCE", "TOFIELD", "TOINSTANCETYPE"]
    want = Counter(
        (doc_id, f"{key}.{m.get('NAME')}", *map(c.get, names), i)
        for doc_id, _, key, folder in _folders(documents) for m in folder.findall("MAPPING")
        for i, c in enumerate(m.findall("CONNECTOR"), 1)
    )
    assert _rows(exports.export_flatten_connectors(spark, sf001)) == want


def test_fields(spark, sf001, documents):
    want = Counter(
        (doc_id, f"{key}.{kind}.{d.get('NAME')}.{f.get('NAME')}", d.get("DATABASETYPE"), f.get("DATATYPE"), f.get("NULLABLE"), f.get("KEYTYPE"), i)
        for doc_id, _, key, folder in _folders(documents) for kind in ("SOURCE", "TARGET") for d in folder.findall(kind)
        for i, f in enumerate(d.findall(f"{kind}FIELD"), 1)
    )
    got = exports.export_flatten_fields(spark, sf001)
    assert _rows(got.select("doc_id", "field_key", "db_type", "datatype", "nullable", "key_type", "ordinal")) == want


def test_inventory(spark, sf001, documents):
    want = {}
    for doc_id, _, root in documents:
        tags = Counter(e.tag for e in root.iter())
        counts = {kind: sum(tags[t] for t in elements) for kind, elements in exports.INVENTORY_ELEMENTS.items()}
        want.update({(doc_id, kind): n for kind, n in counts.items() if n})
    assert {(r.doc_id, r.kind): r.n for r in exports.export_inventory(spark, sf001).collect()} == want


def test_session_instances(spark, sf001, documents):
    want = Counter()
    for doc_id, key, s in _sessions(documents):
        for i in s.findall("SESSTRANSFORMATIONINST") + s.findall("SESSTRANSFORMATION"):
            name, kind = i.get("SINSTANCENAME") or i.get("INSTANCE_NAME"), i.get("TRANSFORMATIONTYPE")
            upper = (kind or "").strip().upper()
            role = "SOURCE" if upper in SOURCES else "TARGET" if upper in TARGETS else "TRANSFORMATION"
            if name is not None:
                want[doc_id, key, name, kind, role] += 1
    assert _rows(exports.export_session_instances(spark, sf001)) == want


def test_extension_properties(spark, sf001, documents):
    want = Counter()
    for doc_id, key, s in _sessions(documents):
        for e in s.findall("SESSIONEXTENSION"):
            found = [(a.get("NAME"), a.get("VALUE")) for a in e.findall("ATTRIBUTE")]
            found += [(f"{c.get('CNXREFNAME') or 'Connection'} Variable", c.get("VARIABLE")) for c in e.findall("CONNECTIONREFERENCE")]
            for name, value in found:
                value = (value or "").strip()
                if e.get("SINSTANCENAME") and value and value.upper() != "NO":
                    want[doc_id, key, e.get("SINSTANCENAME"), name, value] += 1
    assert _rows(exports.export_extension_properties(spark, sf001)) == want


def test_parameters_of_latest_definitions(spark, sf001, documents):
    latest = {}
    for doc_id, at, key, folder in _folders(documents):
        for m in folder.findall("MAPPING"):
            mapping = f"{key}.{m.get('NAME')}"
            latest[mapping] = max(latest.get(mapping, (at, doc_id, m)), (at, doc_id, m), key=lambda x: x[:2])
    users = {}
    for mapping, (_, _, m) in latest.items():
        for v in m.findall("MAPPINGVARIABLE"):
            users.setdefault(v.get("NAME"), set()).add(mapping)
    assert {r.name: r.n_mappings for r in exports.export_parameters(spark, sf001).collect()} == {k: len(v) for k, v in users.items()}


def test_catalog_load_replaces_sessions_and_links(spark, sf001, documents, tmp_path):
    exports.run_catalog_load(spark, sf001, str(tmp_path))
    sessions, links = (read_current(spark, str(tmp_path / name)).collect() for name in ("wf_sessions", "wf_links"))
    exported = {}
    for doc_id, at, key, folder in sorted(_folders(documents), key=lambda f: (f[1], f[0])):
        for w in folder.findall("WORKFLOW"):
            exported[f"{key}.{w.get('NAME')}"] = Counter((x.get("FROMTASK"), x.get("TOTASK")) for x in w.findall("WORKFLOWLINK"))
    got = {w: Counter() for w in exported}
    for r in links:
        if r.workflow_key in got:
            got[r.workflow_key][r.from_task, r.to_task] += 1
    assert exported and got == exported
    assert {key for _, key, _ in _sessions(documents)} <= {r.session_key for r in sessions}
    assert len({r.session_key for r in sessions}) == len(sessions)
