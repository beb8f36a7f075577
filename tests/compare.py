"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "stg_cust_mstr", "finc_lob_dim_v1", "finc_lob_dim", "export_docs", "cat_instances",
    "cat_ports", "cat_connectors", "cat_fields", "wf_sessions", "wf_links",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, tables: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    """Normalise one value so Spark and DuckDB renderings compare equal."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) if v == v else "nan"
    if isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_row_value(x) for x in r))
    return out


def _row_value(x):
    from pyspark.sql import Row

    if isinstance(x, Row):
        return tuple(_row_value(y) for y in x)
    if isinstance(x, list):
        return [_row_value(y) for y in x]
    return x


def assert_same_rows(df, sql: str, tables: str, ignore: tuple[str, ...] = ()) -> None:
    """Multiset equality of the Spark result and the SQL result (columns by position)."""
    cols = df.columns
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = Counter(tuple(norm(r[i]) for i in keep) for r in spark_rows(df))
    want = Counter(tuple(norm(r[i]) for i in keep) for r in duck_rows(sql, tables))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
