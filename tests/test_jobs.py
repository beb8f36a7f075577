"""Jobs without reference SQL: invariants, brute force and exact equivalences."""

import calendar
import datetime as dt
import os
import shutil
import xml.etree.ElementTree as ET
from collections import Counter, deque

import pytest

from compare import assert_same_rows, duck_rows
from dimflow.plans import catalog, exports, lineage, lob_dim, staging
from dimflow.sources.tables import table_path
from dimflow.streaming import jobs as streaming


def _count(tables, sql):
    return duck_rows(sql, tables)[0][0]


def test_seq_nextval_dense_over_whole_table(spark, sf001):
    rows = staging.seq_nextval_staging(spark, sf001).select("NEXTVAL", "CURRVAL").collect()
    n = _count(sf001, "SELECT count(*) FROM stg_cust_mstr")
    assert sorted(r.NEXTVAL for r in rows) == list(range(1, n + 1))
    assert all(r.CURRVAL == r.NEXTVAL - 1 for r in rows)


def test_approx_reports_within_bounds(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(
        "SELECT FNCL_LOB_ID, count(DISTINCT CUST_ID), count(*) FROM stg_cust_mstr GROUP BY 1", sf001)}
    got = {r.FNCL_LOB_ID: (r.est_customers, r.n_rows) for r in staging.approx_lob_customers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (est, n) in got.items():
        assert n == exact[k][1]
        assert abs(est - exact[k][0]) <= max(0.05 * exact[k][0], 2)
    total = sum(v[1] for v in exact.values())
    top = {r.FNCL_LOB_ID: r.est_rows for r in staging.approx_top_lob_codes(spark, sf001).collect()}
    for code, (_, n) in exact.items():
        if code is not None and n >= 0.01 * total:
            assert code in top and abs(top[code] - n) <= 0.001 * total
        if code in top:
            assert n >= 0.005 * total
    values = sorted(r[0] for r in duck_rows("SELECT CR_LMT_AMT FROM stg_cust_mstr WHERE CR_LMT_AMT IS NOT NULL", sf001))
    for r in staging.approx_limit_quantiles(spark, sf001).collect():
        below = sum(1 for v in values if v < r.value)
        at_or_below = sum(1 for v in values if v <= r.value)
        assert below <= (r.q + 0.001) * len(values) and at_or_below >= (r.q - 0.001) * len(values)


def _months_between(later: dt.datetime, earlier: dt.date) -> float:
    e = dt.datetime(earlier.year, earlier.month, earlier.day)
    months = (later.year - e.year) * 12 + (later.month - e.month)
    last_l = later.day == calendar.monthrange(later.year, later.month)[1]
    last_e = e.day == calendar.monthrange(e.year, e.month)[1]
    if later.day == e.day or (last_l and last_e):
        return float(months)
    secs_l = ((later.day * 24 + later.hour) * 60 + later.minute) * 60 + later.second + later.microsecond / 1e6
    secs_e = e.day * 86400
    return round(months + (secs_l - secs_e) / (31 * 86400), 8)


def test_fn_date_ops_brute_force(spark, sf001):
    for r in staging.fn_date_ops(spark, sf001).collect():
        d = r.ACCT_OPEN_DT
        if d is None:
            assert r.open_yyyymm is None and r.months_open is None
            continue
        assert r.open_yyyymm == f"{d.year:04d}{d.month:02d}"
        last = calendar.monthrange(d.year, d.month)[1]
        assert r.open_last_day == d.replace(day=last) and r.open_month == d.replace(day=1)
        ny, nm = (d.year + (d.month // 12), d.month % 12 + 1)
        assert r.open_plus_1m == dt.date(ny, nm, min(d.day, calendar.monthrange(ny, nm)[1]))
        assert abs(r.months_open - _months_between(r.LOAD_TS, d)) < 1e-7
        assert r.high_date == dt.date(9999, 12, 31)


def _etree_ports(tables):
    out = Counter()
    for doc_id, text in duck_rows("SELECT doc_id, xml_text FROM export_docs", tables):
        try:
            root = ET.fromstring(text.encode())
        except Exception:
            continue
        repos = [root] if root.tag == "REPOSITORY" else root.findall("REPOSITORY") if root.tag == "POWERMART" else []
        for r in repos:
            for f in r.findall("FOLDER"):
                for mp in f.findall("MAPPING"):
                    for t in mp.findall("TRANSFORMATION"):
                        for i, p in enumerate(t.findall("TRANSFORMFIELD"), 1):
                            key = ".".join([r.get("NAME"), f.get("NAME"), mp.get("NAME"), t.get("NAME"), p.get("NAME")])
                            out[(doc_id, key, p.get("PORTTYPE") or p.get("TYPE"), p.get("EXPRESSION"), i)] += 1
    return out


def test_export_flatten_ports_matches_element_tree(spark, sf001):
    got = Counter((r.doc_id, r.port_key, r.port_type, r.expression, r.ordinal)
                  for r in exports.export_flatten_ports(spark, sf001).collect())
    assert got == _etree_ports(sf001)


def test_export_quarantine_reasons(spark, sf001):
    got = {r.doc_id: r.reason for r in exports.export_quarantine(spark, sf001).collect()}
    for doc_id, text in duck_rows("SELECT doc_id, xml_text FROM export_docs", sf001):
        if text is None or not text.strip():
            assert got.get(doc_id) == "NULL_TEXT"
            continue
        try:
            root = ET.fromstring(text.encode())
        except ET.ParseError:
            assert got.get(doc_id) == "MALFORMED"
            continue
        assert got.get(doc_id) == (None if root.tag in ("POWERMART", "REPOSITORY") else "BAD_ROOT")


def test_closure_matches_breadth_first_search(spark, sf0001):
    lin = lineage.Lineage(spark, sf0001)
    edges = {(r.src, r.dst) for r in lin.all_edges().collect()}
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    want = {}
    for s in adj:
        dist, q = {}, deque([(s, 0)])
        while q:
            u, d = q.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = d + 1
                    q.append((v, d + 1))
        want.update({(s, v): d for v, d in dist.items()})
    got = {(r.from_id, r.to_id): r.hops for r in lineage.lin_column_closure(spark, sf0001).collect()}
    assert got == want


def test_step_levels_are_longest_paths(spark, sf0001):
    lin = lineage.Lineage(spark, sf0001)
    levels = {(r.mapping_key, r.instance_name): (r.level, r.in_cycle) for r in lineage.step_levels(lin).collect()}
    edges = lin.connector_edges().where("kind = 'FLOWS_TO' AND from_instance <> to_instance").select(
        "mapping_key", "from_instance", "to_instance").distinct().collect()
    preds = {}
    for e in edges:
        a, b = (e.mapping_key, e.from_instance), (e.mapping_key, e.to_instance)
        if a in levels and b in levels:
            preds.setdefault(b, set()).add(a)
    for node, (lvl, cyc) in levels.items():
        if cyc:
            continue
        ps = preds.get(node, set())
        assert all(not levels[p][1] for p in ps)
        assert lvl == (0 if not ps else 1 + max(levels[p][0] for p in ps))


def test_merge_guard_fails_the_load(spark, sf001):
    guard = lob_dim.merge_cardinality_guard(spark, sf001)
    if guard.limit(1).count() > 0:
        with pytest.raises(lob_dim.AmbiguousMerge):
            lob_dim.check_merge_cardinality(guard)


def test_resolve_single_name(spark, sf001):
    report = catalog.cat_resolve_names(spark, sf001).collect()
    found = [r for r in report if r.status == "FOUND"]
    missing = [r for r in report if r.status == "MISSING"]
    assert catalog.resolve_mapping(spark, sf001, found[0].mapping_name) == found[0].mapping_key
    if missing:
        with pytest.raises(catalog.UnresolvedMapping):
            catalog.resolve_mapping(spark, sf001, missing[0].mapping_name)


def test_workflow_restart_gives_same_output(spark, sf001, tmp_path):
    args = (table_path(sf001, "stg_cust_mstr"), table_path(sf001, "finc_lob_dim_v1"), table_path(sf001, "finc_lob_dim"))
    out = str(tmp_path / "wf")
    ts = lob_dim.DEFAULT_RUN_TS
    first = lob_dim.run_workflow(spark, *args, out, ts)
    rows1 = sorted(map(tuple, spark.read.parquet(lob_dim.current_path(spark, first)).collect()), key=str)
    again = lob_dim.run_workflow(spark, *args, out, ts)
    rows2 = sorted(map(tuple, spark.read.parquet(lob_dim.current_path(spark, again)).collect()), key=str)
    assert rows1 == rows2
    codes = {r[0] for r in duck_rows("SELECT DISTINCT FNCL_LOB_ID FROM stg_cust_mstr WHERE FNCL_LOB_ID IS NOT NULL", sf001)}
    assert codes <= {r[1] for r in rows1}


def test_stream_counts_equal_batch_counts(spark, sf001):
    got = {r.FNCL_LOB_ID: (r.n_rows, r.n_customers) for r in streaming.stream_lob_customer_counts(spark, sf001).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck_rows(
        "SELECT FNCL_LOB_ID, count(*), count(DISTINCT CUST_ID) FROM stg_cust_mstr GROUP BY 1", sf001)}
    assert got == want


def test_stream_latest_customer_equals_batch(spark, sf001):
    got = {r.CUST_ID: (r.LOAD_TS, r.BATCH_ID) for r in streaming.stream_latest_customer(spark, sf001).collect()}
    want = {r.CUST_ID: (r.LOAD_TS, r.BATCH_ID) for r in staging.stg_latest_customer(spark, sf001).collect()}
    assert got == want


def test_stream_seed_inserts_each_code_once(spark, sf001):
    rows = streaming.stream_lob_seed(spark, sf001).collect()
    original = {r[0] for r in duck_rows("SELECT SSP_FINC_LOB_DIM_Key FROM finc_lob_dim_v1", sf001)}
    new = [r for r in rows if r.SSP_FINC_LOB_DIM_Key not in original]
    assert len({r.SSP_FINC_LOB_DIM_Key for r in new}) == len(new)
    assert all(r.SSP_FINC_LOB_DIM_Key > max(original) for r in new)
    want = {r[0] for r in duck_rows(
        "SELECT DISTINCT FNCL_LOB_ID FROM stg_cust_mstr WHERE FNCL_LOB_ID IS NOT NULL AND FNCL_LOB_ID NOT IN "
        "(SELECT FINC_LOB_CD FROM finc_lob_dim_v1 WHERE FINC_LOB_CD IS NOT NULL)", sf001)}
    assert Counter(r.FINC_LOB_CD for r in new) == Counter(want)


def test_stream_export_latest_equals_batch(spark, sf001):
    got = sorted(map(tuple, streaming.stream_export_latest(spark, sf001).collect()), key=str)
    want = sorted(map(tuple, exports.export_latest_definitions(spark, sf001).collect()), key=str)
    assert got == want


def test_mapping_record_has_every_live_instance(spark, sf0001):
    recs = lineage.cat_mapping_record(spark, sf0001).collect()
    live = Counter(r.mapping_key for r in catalog.LiveCatalog(spark, sf0001).instances.where("mapping_key IS NOT NULL").collect())
    assert {r.mapping_key for r in recs} == set(live)
    for r in recs:
        assert len(r.pipeline) == live[r.mapping_key]
        levels = [s.level for s in r.pipeline]
        known = [x for x in levels if x is not None]
        assert known == sorted(known) and levels[: len(known)] == known


SESSION_NODES_SQL = """
WITH ends AS (SELECT workflow_key AS w, from_task AS t FROM wf_links UNION SELECT workflow_key, to_task FROM wf_links)
SELECT w, coalesce(own.session_key, shared.session_key) AS k FROM ends
LEFT JOIN wf_sessions own ON own.workflow_key = w AND own.session_name = t
LEFT JOIN wf_sessions shared ON shared.workflow_key IS NULL AND shared.session_name = t
  AND shared.folder_key = regexp_replace(w, '[.][^.]*$', '')
WHERE k IS NOT NULL UNION SELECT workflow_key, session_key FROM wf_sessions WHERE workflow_key IS NOT NULL
"""


def test_session_levels_hold_every_linked_session(spark, sf001):
    got = {(r.workflow_key, r.session_key) for r in lineage.lin_session_levels(spark, sf001).collect()}
    assert got == {tuple(r) for r in duck_rows(SESSION_NODES_SQL, sf001)}


def test_lineage_refresh_follows_a_changed_catalog(spark, sf0001, tmp_path):
    tables, out = tmp_path / "tables", str(tmp_path / "out")
    tables.mkdir()
    for name in ("cat_instances", "cat_ports", "cat_fields"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tables)
    connectors = spark.read.parquet(table_path(sf0001, "cat_connectors"))
    connectors.where("hash(mapping_key) % 2 = 0").write.parquet(f"{tables}/cat_connectors.parquet")
    first = spark.read.parquet(lineage.run_lineage_refresh(spark, str(tables), out)).count()
    connectors.write.mode("overwrite").parquet(f"{tables}/cat_connectors.parquet")
    again = spark.read.parquet(lineage.run_lineage_refresh(spark, str(tables), out))
    whole = lineage.lin_column_closure(spark, sf0001)
    assert first < again.count()
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, whole.collect()))


def test_numbers_need_digits_on_both_sides_of_the_point(spark):
    from pyspark.sql import functions as F

    from dimflow.functions.types import numeric_text_fits

    df = spark.createDataFrame([(x,) for x in (".5", "5.", "5.0", "-7", "+1.25", "")], "t string")
    fits = {r.t: r.ok for r in df.select("t", numeric_text_fits(F.col("t"), F.lit("double")).alias("ok")).collect()}
    assert fits == {".5": False, "5.": False, "5.0": True, "-7": True, "+1.25": True, "": False}


def test_mapping_sheet_matches_backward_search(spark, sf0001):
    lin = lineage.Lineage(spark, sf0001)
    into, targets, sources = {}, set(), set()
    for e in lin.connector_edges().where("kind <> 'SKIPPED'").collect():
        into.setdefault((e.mapping_key, e.to_id), set()).add(e.from_id)
        if e.kind == "BOUND_TO_FIELD":
            targets.add((e.mapping_key, e.to_id))
        elif e.kind == "BOUND_TO_PORT":
            sources.add(e.from_id)
    for inner in (lin.router_edges(), lin.expression_edges(), lin.lookup_call_edges()):
        for e in inner.collect():
            into.setdefault((e.mapping_key, e.to_port_key), set()).add(e.from_port_key)
    rules = {}
    for p in lin.ports.collect():
        if p.expression and p.expression.strip(" ") not in ("", p.port_name):
            rules.setdefault(p.port_key, set()).add(p.expression)
    want = {}
    for mapping, field in targets:
        seen, todo = set(), [field]
        while todo:
            new = into.get((mapping, todo.pop()), set()) - seen
            seen |= new
            todo += new
        found = sorted(seen & sources)
        used = sorted((k, e) for k in seen for e in rules.get(k, ()))
        want[mapping, field] = (found, used, bool(found) and not used)
    got = {(r.mapping_key, r.target_field_id): (r.source_field_ids, [tuple(x) for x in r.rules], r.is_direct)
           for r in lineage.lin_mapping_sheet(spark, sf0001).collect()}
    assert got == want and any(r[1] for r in got.values())


def test_load_runs_the_callers_sql(spark, sf001, tmp_path):
    args = (spark, table_path(sf001, "finc_lob_dim_v1"), table_path(sf001, "finc_lob_dim"))
    nothing = [("CREATE OR REPLACE TEMPORARY VIEW load_source AS SELECT * FROM load_intermediate WHERE FINC_LOB_CD = :code",
                {"code": "no such code"})]
    same = spark.read.parquet(lob_dim.run_load_with_sql(*args, str(tmp_path / "none"), nothing, lob_dim.POST_LOAD_SQL))
    n = _count(sf001, "SELECT count(*) FROM finc_lob_dim")
    assert same.count() == n and tuple(spark.table("load_audit").first()) == (0, n, n)
    with pytest.raises(Exception, match="no_such_table"):
        lob_dim.run_load_with_sql(*args, str(tmp_path / "stopped"), [("SELECT * FROM no_such_table", {})], [])
    assert not (tmp_path / "stopped").exists()


def test_load_with_session_sql_equals_the_upsert(spark, sf001):
    assert_same_rows(lob_dim.load_with_pre_post_sql(spark, sf001), lob_dim.LOB_DIM_UPSERT_SQL, sf001)


def test_field_lineage_types_come_from_live_instances(spark, sf001):
    types = {}
    for r in catalog.LiveCatalog(spark, sf001).instances.where("mapping_key IS NOT NULL").collect():
        types.setdefault((r.mapping_key, r.instance_name), set()).add(r.instance_type)
    to_fields = {(e.mapping_key, e.from_instance, e.from_field, e.to_instance, e.to_field)
                 for e in lineage.Lineage(spark, sf001).connector_edges().where("kind = 'BOUND_TO_FIELD'").collect()}
    rows = lineage.lin_field_lineage(spark, sf001).collect()
    assert to_fields and len(rows) > len(to_fields)
    for r in rows:
        assert r.from_type in types.get((r.mapping_key, r.from_instance), {None})
        if (r.mapping_key, r.from_instance, r.from_field, r.to_instance, r.to_field) in to_fields:
            assert r.to_type == "Target Definition"
        else:
            assert r.from_instance != r.to_instance and r.to_type in types.get((r.mapping_key, r.to_instance), {None})


def test_edges_are_found_in_instances_and_ports_kept_once(spark, sf0001, tmp_path):
    kept = lineage.Lineage(spark, sf0001).keep(str(tmp_path)).all_edges()
    assert not [f for f in kept.inputFiles() if "cat_ports" in f]
    edges = lineage.Lineage(spark, sf0001).all_edges()
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, edges.collect()))


def test_mapping_sheet_finds_the_live_ports_once(spark, sf0001):
    sheet = lineage.lin_mapping_sheet(spark, sf0001)
    assert not [f for f in sheet.inputFiles() if "cat_ports" in f]


def test_complexity_report_counts_ports_kept_once(spark, sf0001):
    report = lineage.mapping_complexity_report(spark, sf0001)
    assert not [f for f in report.inputFiles() if "cat_ports" in f]


def test_live_ports_move_once(spark, sf0001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ports = catalog.LiveCatalog(spark, sf0001).ports()
        plan = ports._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Rows are dealt by their instance alone, and not again to drop repeats.
    dealt_by = [part.split(")")[0] for part in plan.split("hashpartitioning(")[1:]]
    assert dealt_by and not [columns for columns in dealt_by if "port_key" in columns]
