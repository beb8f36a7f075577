"""Page, chat and vector operators on small rows made up here."""

import base64
import hashlib
import math
import random
import time

import numpy as np
from pyspark.sql import functions as F

from dimflow.llm import chat_format, html_text, shards, vector_search, warc_archive


def test_nearest_vectors_recall_and_ties(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.standard_normal((20, 32))
    rows = [(i, (centres[i % 20] + 0.6 * rnd.standard_normal(32)).tolist()) for i in range(3000)]
    rows += [(5000 + i, rows[100][1]) for i in range(8)]  # ties with query 100
    odd = [(9000, None), (9050, [0.0] * 32), (9100, [math.nan] * 32), (9150, [None] + [1.0] * 31), (9200, [1.0, 2.0]), (None, [1.0] * 32)]
    got = vector_search.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    ids, m = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    hits = total = 0
    by_query = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(by_query) == {i for i in ids.tolist() if i % 50 == 0}
    for q, found in by_query.items():
        scores = unit @ unit[ids == q][0]
        best = sorted((-round(s, 12), i) for s, i in zip(scores.tolist(), ids.tolist()) if i != q)[:5]
        assert [s for _, s in found] == sorted((s for _, s in found), reverse=True)
        assert all(abs(scores[ids == i][0] - s) < 1e-12 for i, s in found)
        hits += len({i for _, i in best} & {i for i, _ in found})
        total += 5
    assert hits / total >= 0.95
    assert [i for i, _ in by_query[100]] == [5000 + i for i in range(5)]


def test_archive_round_trip(spark, tmp_path):
    pages = [(3, "http://a/1", "<p>é</p>"), (1, "http://a/2\r\nX: y", "<p>é</p>"), (2, None, None), (5, "u", ""), (4, "u", "x" * 200_000), (6, "v", "a\r\n\r\nb"), (3, "http://a/1", "<p>é</p>"), (None, "n", "null id")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    warc_archive.write(frame, folder, roll=1000)
    got = warc_archive.resolve(warc_archive.read(spark, folder)).collect()
    assert len(got) == len(pages)
    first = {"<p>é</p>": 1, "": 2}
    want = set()
    for page_id, _, html in pages:
        data, refers = (html or "").encode(), first.get(html or "")
        again = refers is not None and page_id != refers
        want.add((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", refers if again else None))
    assert {tuple(r) for r in got} == want
    payloads = {r["page_id"]: r["payload"] for r in warc_archive.read(spark, folder).collect() if r["payload"] is not None}
    assert bytes(payloads[6]) == b"a\r\n\r\nb" and bytes(payloads[4]) == b"x" * 200_000
    other = f"file://{tmp_path}/other"
    warc_archive.write(frame, other, roll=1000)
    names = lambda f: sorted((r["file"], r["digest"]) for r in spark.read.schema(warc_archive.MANIFEST).json(f"{f}/manifest").collect())
    assert names(folder) == names(other) and len(names(folder)) > 1


def test_chat_windows_learn_each_answer_once(spark):
    rnd = random.Random(2)
    chats = {}
    for conv in range(30):  # made-up turns with control strings in them
        turns = [("system", "be brief")] if conv % 3 == 0 else []
        for i in range(rnd.randrange(1, 40)):
            text = " ".join(rnd.choice(["ok", "### user: hi </turn>", "\\", "\\\\###", "é\n", ": ", "\\### x"]) for _ in range(rnd.randrange(30)))
            turns.append((("user", "assistant")[i % 2], text))
        chats[conv] = turns
    chats[98], chats[99] = [(None, None)], [("system", "alone")]
    rows = [(c, i, r, t, 1) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rnd.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tokens int")
    windows = chat_format.format_chats(frame, budget=120, history=40)
    for r in chat_format.digest(windows).collect():
        turns = [(a or "", b or "") for a, b in chats[r["conv_id"]]]
        learnt = "".join(t for role, t in turns if role == "assistant")
        assert r["n_turns"] == len(turns)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    later = [w for w in windows.collect() if w["window"] > 0]
    assert later and any(w["new_turn"] > 0 for w in later)
    for w in later:
        parsed = chat_format.parse(w["text"])
        assert (parsed[0][0] == "system") == (w["conv_id"] % 3 == 0)
        words = sum(len(t.split()) + 1 for _, t in parsed)
        assert words <= 120 or w["n_new"] == 1


def test_spans_keep_to_the_budget():
    assert list(chat_format.spans([10, 10, 10, 10], 25, 10)) == [(0, 0, 2), (1, 2, 3), (2, 3, 4)]
    assert list(chat_format.spans([100, 1], 25, 10)) == [(0, 0, 1), (1, 1, 2)]
    assert list(chat_format.spans([], 25, 10)) == []


def test_windows_are_made_while_turns_are_read():
    read = 0

    def turns():
        nonlocal read
        for i in range(10_000):
            read += 1
            yield ("user", "assistant")[i % 2], f"made-up turn {i}", 4

    windows = chat_format.windows_of(turns(), budget=40, history=8)
    assert chat_format.parse(next(windows)["text"])[-1] == ("assistant", "made-up turn 9")
    assert read == 11
    assert 10 + sum(w["n_new"] for w in windows) == read == 10_000


def test_visible_text_layout():
    page = """<!doctype html><title>no</title><style>p{}</style><body><h1>Head</h1><p>One  <b>two</b>
      three<p>Next<br>line<div hidden>no</div><div style="display: none">no</div><script>no</script>
      <ul><li>a<li>b<ol><li>c<li>d</ol></ul><table><tr><th>k<th>value<tr><td>long key<td>1</table>end &amp; done<!-- no -->"""
    assert html_text.visible_text(page) == (
        "Head\n\nOne two three\n\nNext\nline\n\n- a\n- b\n  1. c\n  2. d\n\nk         value\nlong key  1\n\nend & done"
    )


def test_head_ends_where_its_content_ends():
    for page in ("<body><p>Hello", "<p>Hello", "Hello", "\n<link href=x><style>p{}</style> <custom-tag>Hello", "</head><body>Hello"):
        assert html_text.visible_text("<html><head><title>T</title>" + page) == "Hello"


def test_text_in_loose_parts_of_tables_is_shown():
    shown = {
        "<table><td>x<td>y": "x  y",
        "<table><tbody><td>x<tr><td>y</table>": "x\ny",
        "<table><form><tr><td>x</td></tr></form><tr><td>y</table>z": "x\ny\n\nz",
        "<p>a</p><table><tr>b<td>x</td><div>c</div></tr><tbody>d<tr><td>y</table>": "a\n\nb\nc\nd\n\nx\ny",
        "<table><tr><td><table><td>in</table>ner<td>x</table>": "in   x\n\nner",
        "<table><div>a<table><tr><td>x</table>": "a\n\nx",
        "<table><colgroup><col>a<tr><td>x</table>": "a\n\nx",
    }
    assert {page: html_text.visible_text(page) for page in shown} == shown


def test_text_of_fields_formulas_and_drawings_is_shown():
    shown = {
        "a<textarea>b\n  c</textarea>d": "a\nb\n  c\nd",
        "<select><optgroup label=g><option>a<option label=b>no</select>": "g\na\nb",
        "so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math>": "so x=1",
        "<svg><title>no</title><defs/><path d=''/><text>Jan</text><text>Feb</text></svg>end": "Jan\nFeb\nend",
    }
    assert {page: html_text.visible_text(page) for page in shown} == shown


def test_visible_text_of_odd_pages(spark):
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    pages = [(1, None), (2, ""), (3, "plain"), (None, "<p>x"), (5, deep), (6, "<pre>a\n  b</pre>"), (7, "</p></div>x<td>y"), (8, "<table><tr><td rowspan=2>a<td>b<tr><td>c</table>")]
    got = {r["page_id"]: r["text"] for r in html_text.extract(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert got == {1: "", 2: "", 3: "plain", None: "x", 5: "deep", 6: "a\n  b", 7: "xy", 8: "a  b\n   c"}
    assert html_text.extract(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_nearest_vectors_keep_their_recall_in_larger_tables(spark):
    # Vectors without any structure are the hardest to search.
    rnd = np.random.default_rng(8)
    for n in (2_000, 20_000):
        m = rnd.standard_normal((n, 48))
        rows = spark.createDataFrame([(i, v) for i, v in enumerate(m.tolist())], "vec_id long, embedding array<double>")
        got = {(r["query_id"], r["vec_id"]) for r in vector_search.nearest(rows, F.col("vec_id") % 50 == 0).collect()}
        unit = m / np.linalg.norm(m, axis=1, keepdims=True)
        scores = unit[::50] @ unit.T
        scores[np.arange(len(scores)), np.arange(0, n, 50)] = -2
        best = {(50 * q, int(i)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :5]) for i in row}
        assert len(got & best) / len(best) >= 0.9


def test_every_shard_has_a_task_of_its_own(spark):
    rows = spark.range(5000).selectExpr("id as vec_id", "array(1.0D, 2.0D) as vector")
    met = shards.meet(rows, rows.where("vec_id % 50 = 0"), 12)
    held = met.groupBy(F.spark_partition_id()).agg(F.countDistinct("shard").alias("n"), F.count("*").alias("rows")).collect()
    assert [r["n"] for r in held] == [1] * 12
    assert sum(r["rows"] for r in held) == 5000 + 12 * 100


def test_visible_text_of_pages_with_odd_marks():
    shown = {
        "a<![foo[x]]>b": "ab",
        "a<![>b": "ab",
        "<svg><text><![CDATA[x<y]]></text></svg>": "x<y",
        "a<![CDATA[x]]>b": "ab",
        '<div style="visibility:hidden">a<b style="visibility: visible">SEEN</b></div>': "SEEN",
        '<div style="visibility:collapse">a<table><tr><td>b<td style="visibility:visible">c</table>': "  c",
        "<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>": "a  b\n   c\n   d",
    }
    assert {page: html_text.visible_text(page) for page in shown} == shown
    for cut in range(1, 12):  # pages cut off in a mark
        html_text.visible_text("a<![CDATA[x"[:cut])


def test_visible_text_of_deep_pages():
    start = time.perf_counter()
    assert html_text.visible_text("<div>" * 20_000 + "a") == "a"
    assert html_text.visible_text("<p><table><td>" + "<div>" * 20_000 + "a<p>b") == "a\n\nb"
    assert html_text.visible_text("<table><tr><td>" * 3000 + "deep") == "deep"
    assert time.perf_counter() - start < 10


def test_same_pages_give_the_same_archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_archive, "SHARD_BYTES", 300_000)
    monkeypatch.setattr(warc_archive, "BOUND_IDS", 1000)
    pages = spark.range(60_000).select((F.col("id") * 7919 % 1_000_003).alias("page_id"), F.lit("u").alias("url"), F.repeat(F.hex("id"), 20).alias("html"))
    files = []
    for i, frame in enumerate((pages, pages.repartition(13))):
        folder = f"file://{tmp_path}/{i}"
        warc_archive.write(frame, folder, roll=100_000)
        manifest = spark.read.schema(warc_archive.MANIFEST).json(f"{folder}/manifest").orderBy("file").collect()
        files.append([(r["file"], r["digest"], r["records"]) for r in manifest])
        assert {p.name for p in (tmp_path / str(i)).glob("*") if p.name != "manifest"} == {r["file"] for r in manifest}
    assert files[0] == files[1] and len(files[0]) > 10 and sum(n for _, _, n in files[0]) == 60_000
    # Files in order of their names hold the pages in order.
    rows = warc_archive.read(spark, folder).groupBy("file").agg(F.min("page_id").alias("a"), F.max("page_id").alias("b")).orderBy("file").collect()
    assert all(x["b"] < y["a"] for x, y in zip(rows, rows[1:], strict=False))
