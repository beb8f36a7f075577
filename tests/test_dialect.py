"""Texts in the old dialect run as they stand."""

import datetime as dt

import pytest

from dimflow.functions.dialect import add_functions, run_query, translate

RUN = dt.datetime(2025, 3, 31, 12, 30)


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("IIF(ISNULL(n), 'none', 'some')", "some"),
        ("IIF(gone > 1, 'a', 'b')", "b"),
        ("IIF(gone > 1, 'a')", None),
        ("INDEX(s, 'b') + INDEX(s, 'z')", 2),
        ("TO_CHAR(d, 'YYYYMM')", "202402"),
        ("TO_CHAR(d, 'DD/MON/YY HH24:MI:SS')", "29/Feb/24 13:05:09"),
        ("TO_CHAR(TO_DATE('2024-02-29', 'YYYY-MM-DD'), 'DDD')", "060"),
        ("TO_DATE('no date', 'YYYY-MM-DD')", None),
        ("DATE_DIFF(SYSDATE, TO_DATE('2025-02-28', 'YYYY-MM-DD'), 'MM')", 1.0),
        ("DATE_DIFF(SYSDATE, TO_DATE('2025-03-31', 'YYYY-MM-DD'), 'HH')", 12.5),
        ("REG_REPLACE(s, '[^a]', '') || REG_EXTRACT('x12', '[0-9]+')", "a12"),
        ("'SYSDATE it''s' -- SYSDATE", "SYSDATE it's"),
        ("SESSSTARTTIME = CURRENT_TIMESTAMP AND CURRENT_DATE = DATE'2025-03-31'", True),
        ("ZEROIFNULL(gone) + NULLIFZERO(n)", 7),
    ],
)
def test_expressions(spark, text, value):
    add_functions(spark)
    row = spark.sql("SELECT 'abc' AS s, 7 AS n, CAST(NULL AS INT) AS gone, TIMESTAMP_NTZ'2024-02-29 13:05:09' AS d")
    assert row.selectExpr(translate(text, RUN)).first()[0] == value


def test_queries(spark):
    rows = spark.createDataFrame([(k, v, "{x}") for k in range(3) for v in range(4)], "k int, v int, s string")
    run = lambda text, **parameters: sorted(map(tuple, run_query(spark, text, {"t": rows}, RUN, parameters).collect()))
    latest = "ROW_NUMBER() OVER (PARTITION BY k ORDER BY v DESC) = 1"
    assert run(f"SELECT k, v FROM t QUALIFY {latest}") == [(0, 3), (1, 3), (2, 3)]
    assert run(f"select t.k from t where v < $$TOP qualify {latest} order by k limit 2;", TOP=2) == [(0,), (1,)]
    nested = f"SELECT k, n FROM (SELECT k, v AS n FROM t QUALIFY {latest}) AS i QUALIFY RANK() OVER (ORDER BY k) = 1"
    assert run(nested) == [(0, 3)]
    assert run(f"SELECT k FROM t WHERE k = 0 QUALIFY {latest} UNION ALL SELECT k FROM t WHERE k = 1 QUALIFY {latest}") == [(0,), (1,)]
    assert run("SELECT k, COUNT(*) n FROM t GROUP BY k QUALIFY RANK() OVER (ORDER BY k DESC) = 1") == [(2, 4)]
    assert run("WITH u AS (SELECT k FROM t WHERE s = '{x}' AND k = '$$K') SELECT COUNT(*), CURRENT_DATE FROM u", K=1) == [(4, RUN.date())]
    assert "t" not in [table.name for table in spark.catalog.listTables()]
