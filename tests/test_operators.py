"""Operators on small frames built here, odd rows included."""

import datetime as dt
import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from dimflow.functions import mapping as m
from dimflow.operators.joins import lookup_join
from dimflow.operators.merge import merge_snapshot
from dimflow.operators.router import route, route_long
from dimflow.operators.sequence import with_sequence
from dimflow.sinks.snapshots import committed_versions, write_snapshot


def test_sequence_is_dense_over_many_partitions(spark):
    df = spark.range(0, 1000, 1, 13).withColumn("x", F.col("id") % 7)
    out = with_sequence(df, start=5).collect()
    assert sorted(r.NEXTVAL for r in out) == list(range(5, 1005))
    assert all(r.CURRVAL == r.NEXTVAL - 1 for r in out)


def test_sequence_after_shuffle_materialises(spark):
    df = spark.range(0, 500, 1, 4).groupBy((F.col("id") % 37).alias("k")).count()
    out = with_sequence(df, materialize=True).collect()
    assert sorted(r.NEXTVAL for r in out) == list(range(1, 38))


def test_route_null_condition_goes_to_default(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 50)], "id int, v int")
    groups = {"SMALL": F.col("v") < 10, "ALSO_SMALL": F.col("v") < 20}
    routed = {k: sorted(r.id for r in v.collect()) for k, v in route(df, groups).items()}
    assert routed == {"SMALL": [2], "ALSO_SMALL": [2], "DEFAULT1": [1, 3]}
    long = sorted((r.id, r.group_name) for r in route_long(df, groups).collect())
    assert long == [(1, "DEFAULT1"), (2, "ALSO_SMALL"), (2, "SMALL"), (3, "DEFAULT1")]


def test_iif_and_decode_null_semantics(spark):
    df = spark.createDataFrame([(None,), ("A",), ("a",)], "s string")
    rows = df.select(
        m.iif(F.col("s") == "A", "yes", "no").alias("i"), m.decode("s", "A", "x", None, "null-hit", "dflt").alias("d")
    ).collect()
    assert [(r.i, r.d) for r in rows] == [("no", "dflt"), ("yes", "x"), ("no", "dflt")]


def test_trunc_number_goes_toward_zero(spark):
    df = spark.createDataFrame([(-1.5,), (1.5,), (None,)], "x double")
    assert [r.t for r in df.select(m.trunc_number("x").alias("t")).collect()] == [-1, 1, None]


def test_wall_to_utc_applies_daylight_saving(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 15, 12, 0),), (dt.datetime(2025, 7, 15, 12, 0),), (dt.datetime(9999, 12, 31),)],
        "t timestamp_ntz",
    )
    got = [r.u for r in df.select(F.date_format(m.wall_to_utc("t"), "yyyy-MM-dd HH:mm").alias("u")).collect()]
    assert got == ["2025-01-15 17:00", "2025-07-15 16:00", "9999-12-31 05:00"]


def test_lookup_join_with_and_without_broadcast(spark):
    # A hot key holding most rows, many null keys and a key with two lookup rows.
    probe = spark.createDataFrame([("HOT", i) for i in range(300)] + [(None, i) for i in range(100)] + [("B", 1), ("C", 3)], "k string, i int")
    lkp = spark.createDataFrame([("HOT", 10), ("B", 20), ("B", 21), (None, 5)], "lk string, v int")
    matches = {"HOT": [("HOT", 10)], "B": [("B", 20), ("B", 21)]}
    rows = [tuple(r) for r in probe.collect()]
    inner = [(k, i, *m) for k, i in rows for m in matches.get(k, [])]
    want = {
        "inner": inner,
        "left": inner + [(k, i, None, None) for k, i in rows if k not in matches],
        "left_semi": [r for r in rows if r[0] in matches],
        "left_anti": [r for r in rows if r[0] not in matches],
    }
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold in ("10m", "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            for how, expected in want.items():
                got = map(tuple, lookup_join(probe, lkp, "k", "lk", how).collect())
                assert sorted(got, key=str) == sorted(expected, key=str), (how, threshold)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _target(spark):
    return spark.createDataFrame(
        [(1, "A", "old"), (2, "B", "old"), (3, "B", "old2"), (4, None, "nullkey")], "sk int, code string, v string"
    )


def test_merge_updates_inserts_and_keeps(spark):
    source = spark.createDataFrame([("A", "new", 10), ("B", "newb", 11), ("Z", "z", 12), (None, "n", 13)],
                                   "code string, v string, key int")
    upd = {"v": F.col("s.v")}
    ins = {"sk": F.col("s.key"), "code": F.col("s.code"), "v": F.col("s.v")}
    out = merge_snapshot(_target(spark), source, "code", upd, ins)
    got = sorted(map(tuple, out.collect()), key=str)
    assert got == sorted([(1, "A", "new"), (2, "B", "newb"), (3, "B", "newb"), (4, None, "nullkey"),
                          (12, "Z", "z"), (13, None, "n")], key=str)


def test_merge_stops_on_repeated_source_keys(spark):
    source = spark.createDataFrame([("A", "x"), ("A", "y"), (None, "n"), (None, "m")], "code string, v string")
    values = {"sk": F.lit(1), "code": F.col("s.code"), "v": F.col("s.v")}
    with pytest.raises(ValueError, match="more than once"):
        merge_snapshot(_target(spark), source, "code", {}, values)


def test_merge_conditional_arms_and_delete(spark):
    source = spark.createDataFrame([("A", "new", "U"), ("B", "x", "D"), ("Z", "z", "R")], "code string, v string, st string")
    out = merge_snapshot(
        _target(spark), source, "code", {"v": F.col("s.v")},
        {"sk": F.lit(99), "code": F.col("s.code"), "v": F.col("s.v")},
        matched_if=F.col("s.st") == "U", not_matched_if=F.col("s.st") == "I", delete_if=F.col("s.st") == "D",
    )
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, "A", "new"), (4, None, "nullkey")], key=str)


def _bfs(edges, best):
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    out = {}
    for s in nodes:
        dist, q = {}, deque([(s, 0)])
        while q:
            u, d = q.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = d + 1
                    q.append((v, d + 1))
        for v, d in dist.items():
            out[(s, v)] = d
    return out
