"""Flat-file round trips with odd values."""

import datetime as dt
import decimal

from dimflow.sources.files import (
    DelimitedOptions, FixedField, _records, read_delimited, read_delimited_after, read_fixed_width, write_delimited, write_fixed_width,
)
from dimflow.sources.tables import STG_CUST_MSTR


def test_delimited_roundtrip_keeps_odd_text(spark, tmp_path):
    # Made-up staging rows with quotes, commas, tabs, blanks, backslashes and empty text.
    rows = [
        (1, " RTL,X\t", 'Ann "Q" Lee', "", dt.date(1900, 1, 1), decimal.Decimal("-5.00"), "osf", 1,
         dt.datetime(2024, 1, 1, 0, 0, 0, 1), "a\\b"),
        (2, None, "Ünïcode", " A ", None, None, "L2", 2, dt.datetime(2025, 6, 30, 23, 59, 59, 999999), "x" * 5000),
        (3, "*", None, "C", dt.date(2020, 2, 29), decimal.Decimal("0.00"), "S", 3, dt.datetime(2024, 3, 10, 2, 30), None),
    ]
    df = spark.createDataFrame(rows, STG_CUST_MSTR).repartition(2)
    path = str(tmp_path / "csv")
    write_delimited(df, path)
    back = read_delimited(spark, path, STG_CUST_MSTR)
    want = sorted(map(tuple, df.collect()), key=str)
    want = [tuple(None if v == "*" else v for v in r) for r in want]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)


def test_delimited_header_skipped_in_every_file(spark, tmp_path):
    df = spark.range(0, 20000).selectExpr("id AS CUST_ID", "cast(id as string) AS FNCL_LOB_ID")
    path = str(tmp_path / "big")
    write_delimited(df.repartition(5), path, DelimitedOptions())
    back = read_delimited(spark, path, "CUST_ID bigint, FNCL_LOB_ID string")
    assert len(back.inputFiles()) == 5
    assert sorted(r.CUST_ID for r in back.collect()) == list(range(20000))


def test_delimited_roundtrip_keeps_line_breaks(spark, tmp_path):
    texts = ["a\nb", "\r\n", "\n", 'say "x"\n, then', "c\rd"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, s string")
    path = str(tmp_path / "breaks")
    write_delimited(df, path)
    assert dict(map(tuple, read_delimited(spark, path, "k int, s string").collect())) == dict(enumerate(texts))


def test_fixed_width_cuts_and_nulls(spark, tmp_path):
    fields = [FixedField("k", 4, "int"), FixedField("s", 5, "string")]
    df = spark.createDataFrame([(1, "abcdefg"), (22, "   "), (None, "é x "), (4, None)], "k int, s string")
    path = str(tmp_path / "fw")
    write_fixed_width(df, path, fields)
    got = sorted(map(tuple, read_fixed_width(spark, path, fields).collect()), key=str)
    assert got == sorted([(1, "abcde"), (22, None), (None, "é x"), (4, None)], key=str)


def test_first_lines_are_skipped_in_split_files(spark, tmp_path):
    # Made-up free text with an unpaired quote before texts that hold line breaks.
    texts = ["a\nb", "\r\n", "\n\n", 'say "x"\n, then', "c\rd", "e\r", "", None, "*", "\\", 'f\\"', "x,\n" * 40, "é"]
    rows = [(i, texts[i * 7 % len(texts)]) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, s string")
    options = DelimitedOptions(header=False)
    for skip in (None, 3):
        path = tmp_path / f"skip{skip}"
        write_delimited(df.repartition(3), f"{path}/data", options)
        free = 'delivered, "late\n\n1,2 "" \\" ;\n'
        for i, file in enumerate(sorted(path.glob("data/*.csv"))):
            (path / f"in{i}").mkdir()
            (path / f"in{i}" / "part.csv").write_bytes((free.encode() if skip else b"") + file.read_bytes())
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
        try:
            got = read_delimited_after(spark, f"{path}/in*", "k int, s string", skip).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert sorted(map(tuple, got)) == sorted((k, None if s == "*" else s) for k, s in rows)


def test_only_texts_with_line_breaks_are_gathered(spark, tmp_path):
    # Made-up lines: one text runs over three lines, the last one is never closed.
    (tmp_path / "part.csv").write_bytes(b'free " text\n1,a\n2,"b\n\nc"\n\n3,"d"\n4,"e\nf')
    records = _records(spark, str(tmp_path), 1, DelimitedOptions())
    assert sorted(r.record for r in records.collect()) == ["", "1,a", '2,"b\n\nc"', '3,"d"', '4,"e\nf']
    plan = records._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union"
    whole, gathered = (plan.children().apply(i).toString() for i in range(2))
    assert "collect_list" not in whole and "collect_list" in gathered
