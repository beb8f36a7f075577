"""Mappings run from records made up here."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from dimflow.plans import lob_dim
from dimflow.plans.catalog import LiveCatalog
from dimflow.plans.mapping_run import Mapping, Step, load_mapping, run_mapping
from dimflow.sources.tables import read_table

RUN = dt.datetime(2026, 7, 1)
OUT, BOTH, LOCAL = "OUTPUT", "INPUT/OUTPUT", "LOCAL VARIABLE"


def port(name, kind=BOTH, expression=None, datatype=None, group=None, ref=None):
    return Row(port_name=name, port_type=kind, expression=expression, datatype=datatype, precision=None, scale=None, group_name=group, ref_field=ref)


def mapping(steps, *links, **parameters):
    """Steps as (name, kind, attributes, ports[, groups]); links as 'A.x>B.y' or 'A>B: x y'."""
    made = {}
    for name, kind, attributes, ports, *groups in steps:
        ports = [port(p) if isinstance(p, str) else p for p in ports]
        made[name] = Step(name, kind, attributes.pop("table", name), attributes, groups[0] if groups else [], ports)
    flows = []
    for link in links:
        ends, _, fields = link.partition(":")
        a, b = ends.split(">")
        pairs = [(f"{a}.{x}", f"{b}.{x}") for x in fields.split()] if fields else [(a, b)]
        flows += [Row(from_instance=x.split(".")[0], from_field=x.split(".")[1], to_instance=y.split(".")[0], to_field=y.split(".")[1]) for x, y in pairs]
    return Mapping(made, flows, parameters)


def test_seed_mapping_equals_the_written_job(spark, sf001):
    v1, stg = (read_table(spark, sf001, name) for name in ("finc_lob_dim_v1", "stg_cust_mstr"))
    constants = {k: v for k, v in lob_dim.SEED_CONSTANTS.items() if isinstance(v, str)}
    fields = ["FINC_LOB_CD", "ACTV_DT", *constants]
    seed = mapping(
        [
            ("STG", "Source Definition", {"table": "stg_cust_mstr"}, []),
            ("SQ", "Source Qualifier", {"Source Filter": "FNCL_LOB_ID IS NOT NULL", "Select Distinct": "YES"}, ["FNCL_LOB_ID"]),
            ("LKP", "Lookup Procedure", {"Lookup table name": "finc_lob_dim_v1", "Lookup condition": "FINC_LOB_CD = FNCL_LOB_ID"},
             ["FNCL_LOB_ID", port("FINC_LOB_CD", "LOOKUP/OUTPUT")]),
            ("FIL", "Filter", {"Filter Condition": "ISNULL(KNOWN)"}, ["FNCL_LOB_ID", "KNOWN"]),
            ("EXP", "Expression", {}, ["FNCL_LOB_ID", port("ACTV_DT", OUT, "SESSSTARTTIME"), *(port(k, OUT, f"'{v}'") for k, v in constants.items())]),
            ("TGT", "Target Definition", {}, []),
        ],
        "STG>SQ: FNCL_LOB_ID", "SQ>LKP: FNCL_LOB_ID", "SQ>FIL: FNCL_LOB_ID", "LKP.FINC_LOB_CD>FIL.KNOWN", "FIL>EXP: FNCL_LOB_ID",
        "EXP.FNCL_LOB_ID>TGT.FINC_LOB_CD", "EXP>TGT: ACTV_DT " + " ".join(constants),
    )
    got = run_mapping(spark, seed, {"stg_cust_mstr": stg, "finc_lob_dim_v1": v1}.get, RUN)["TGT"]
    want = lob_dim.seed_rows(stg, v1, RUN).select(*fields, F.lit("INSERT"))
    assert sorted(map(tuple, got.select(*fields, "row_action").collect())) == sorted(map(tuple, want.collect()))


def test_all_kinds_of_steps(spark):
    orders = spark.createDataFrame([(1, "a", 5.0), (2, "b", 7.0), (3, "a", -2.0), (4, None, 1.0), (5, "c", None)], "id int, code string, amount double")
    codes = spark.createDataFrame([("a", 10, "x"), ("b", 20, None), ("b", 21, "y"), ("z", 30, "z")], "code string, sk int, label string")
    read = {"orders": orders, "codes": codes}.get
    steps = [
        ("O", "Source Definition", {"table": "orders"}, []),
        ("SQ_O", "Source Qualifier", {}, ["id", "code", "amount"]),
        ("K", "Source Definition", {"table": "codes"}, []),
        ("SQ_K", "Source Qualifier", {"Sql Query": "SELECT code, MIN(sk) FROM codes WHERE label <> $$SKIP OR label IS NULL GROUP BY code"}, ["code1", "sk"]),
        ("JNR", "Joiner", {"Join Condition": "code = code1", "Join Type": "Master Outer Join"}, ["id", "code", "amount", "code1", "sk"]),
        ("FIND", "Lookup Procedure", {"Lookup table name": "codes", "Lookup condition": "code = in_code"}, [port("in_code", "INPUT"), port("label", "LOOKUP/RETURN/OUTPUT")]),
        ("EXP", "Expression", {}, ["id", "amount", "sk", "code", port("twice", OUT, "v_sum || $$TAG", "string"), port("v_sum", LOCAL, "ID + zeroifnull(AMOUNT)", "integer"),
                                   port("label", OUT, "IIF(ISNULL(sk), 'none', :LKP.find(LOWER(UPPER(code))))")]),
        ("SEQ", "Sequence", {"Start Value": "100", "Increment By": "10"}, [port("NEXTVAL", OUT)]),
        ("RTR", "Router", {}, [port("id", "INPUT"), port("label", "INPUT"), port("twice", "INPUT"), port("id1", OUT, group="NEW"), port("label1", OUT, group="NEW", ref="label"),
                               port("id3", OUT, group="REST", ref="id")],
         [Row(name="NEW", group_type="OUTPUT", expression="label = 'none'", order=1), Row(name="REST", group_type="OUTPUT/DEFAULT", expression=None, order=2)]),
        ("UPD_NEW", "Update Strategy", {"Update Strategy Expression": "DD_INSERT"}, ["id1", "label1"]),
        ("UPD_REST", "Update Strategy", {"Update Strategy Expression": "IIF(id3 = 1, DD_DELETE, DD_UPDATE)"}, ["id3"]),
        ("T", "Target Definition", {}, []),
        ("AGG", "Aggregator", {}, ["code", port("amount", "INPUT"), port("total", OUT, "SUM(amount)", "double")]),
        ("RNK", "Rank", {"Top/Bottom": "Top", "Number Of Ranks": "2", "Rank Port": "total"}, ["code", "total", port("RANKINDEX", OUT)]),
        ("T_SUM", "Target Definition", {}, []),
        ("NRM", "Normalizer", {}, ["id", port("v_in1", "INPUT"), port("v_in2", "INPUT"), port("v", OUT), port("GCID_v", OUT)]),
        ("SRT", "Sorter", {"Distinct": "YES"}, ["v", "GCID_v"]),
        ("T_LONG", "Target Definition", {}, []),
    ]
    record = mapping(
        steps, "O>SQ_O: id code amount", "K.code>SQ_K.code1", "K.sk>SQ_K.sk", "SQ_O>JNR: id code amount", "SQ_K>JNR: code1 sk", "JNR>EXP: id amount sk code",
        "EXP>RTR: id label twice", "RTR>UPD_NEW: id1 label1", "RTR>UPD_REST: id3", "UPD_NEW.id1>T.id", "UPD_NEW.label1>T.label", "UPD_REST.id3>T.id",
        "SQ_O>AGG: code amount", "AGG>RNK: code total", "RNK>T_SUM: code total RANKINDEX", "SEQ.NEXTVAL>T_SUM.key",
        "EXP>NRM: id", "EXP.label>NRM.v_in1", "EXP.twice>NRM.v_in2", "NRM>SRT: v GCID_v", "SRT>T_LONG: v GCID_v", **{"$$TAG": "'; x", "$$SKIP": "x"},
    )
    got = run_mapping(spark, record, read, RUN)
    rows = lambda name, *columns: sorted(map(tuple, got[name].select(*columns).collect()), key=str)
    # The record joins only code b: the override drops a, whose label is x.
    assert rows("T", "id", "label", "row_action") == [(1, "none", "INSERT"), (2, None, "UPDATE"), (3, "none", "INSERT"), (4, "none", "INSERT"), (5, "none", "INSERT")]
    assert rows("T_SUM", "code", "total", "RANKINDEX") == [("a", 3.0, 2), ("b", 7.0, 1)]
    assert rows("T_SUM", "key") == [(100,), (110,)]
    assert rows("T_LONG", "GCID_v", "v") == [(1, "none"), (1, None), *((2, f"{n}'; x") for n in (1, 5, 6, 9))]


def test_faults_of_a_record_are_errors(spark):
    source = spark.range(1)
    looped = mapping([("A", "Expression", {}, ["id"]), ("B", "Expression", {}, ["id"]), ("T", "Target Definition", {}, [])], "A>B: id", "B>A: id", "B>T: id")
    with pytest.raises(ValueError, match="feed each other"):
        run_mapping(spark, looped, lambda _: source, RUN)
    with pytest.raises(ValueError, match="nothing enters"):
        run_mapping(spark, mapping([("T", "Target Definition", {}, [])]), lambda _: source, RUN)


def test_record_of_the_catalog(spark, sf001):
    catalog = LiveCatalog(spark, sf001)
    key = catalog.instances.where("instance_type = 'Router'").agg(F.min("mapping_key")).first()[0]
    record = load_mapping(catalog, key)
    assert {"Source Definition", "Router", "Target Definition"} <= {s.kind for s in record.steps.values()}
    assert all(s.ports for s in record.steps.values() if s.kind == "Expression")
    with pytest.raises(ValueError, match="no mapping"):
        load_mapping(catalog, "none")
