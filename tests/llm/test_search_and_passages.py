"""Lexical search, benchmark passages and hard negatives against brute force, on rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from dimflow.llm import decontaminate, hard_negatives, lexical_search, shards

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def made_up_texts(seed, n, longest=60):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["Été", "naïve", "X9", "ŁÓDŹ", "_", "--"]
    text = lambda: " ".join(rnd.choice(words[: rnd.randint(2, 46)]) for _ in range(rnd.randint(0, longest)))
    return [text() for _ in range(n)]


def documents(seed):
    texts = made_up_texts(seed, 250)
    rows = list(enumerate(texts)) + [(1000 + i, texts[7]) for i in range(120)]  # ties
    rows += [(2000, None), (2001, ""), (2002, "?!"), (2003, "w1 " * 30_000 + texts[3]), (4, texts[4])]
    return rows


def best_documents(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    total, words = len(counted), sum(n for _, _, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c, n in counted:
            m = 75 + 25 * n * total // words
            weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE_DOCS", 100)
    monkeypatch.setattr(lexical_search, "DOC_LEAF", 8)
    monkeypatch.setattr(lexical_search, "SAMPLE_DOCS", 60)
    docs, items = documents(1), list(enumerate(made_up_texts(2, 30, 20))) + [(90, None), (91, "unheard of"), (92, "w1 w1 w1 w2")]
    frame = spark.createDataFrame([(d, t, "x", 0) for d, t in docs], "doc_id long, text string, score string, rank int").repartition(3)
    asked = spark.createDataFrame(items, ITEMS)
    want = best_documents(docs, items, 20)
    assert sorted(tuple(r) for r in lexical_search.rank(frame, asked).collect()) == want
    monkeypatch.setattr(lexical_search, "PASS_CHARS", 300)  # several passes
    assert sorted(tuple(r) for r in lexical_search.rank(frame, asked).collect()) == want


def test_search_without_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], ITEMS)
    assert lexical_search.rank(docs.limit(0), items).count() == 0
    assert lexical_search.rank(docs, items.limit(0)).count() == 0
    assert lexical_search.rank(docs, items).count() == 1


def passages(docs, items, size):
    windows = {}
    for item_id, text in items:
        words = terms(text)
        cut = [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
        for window in cut:
            windows.setdefault(window, set()).add(item_id)
    out = []
    for doc_id, text in docs:
        words, hit, found = terms(text), set(), set()
        for window_size in {len(w) for w in windows}:
            for i in range(len(words) - window_size + 1):
                if (names := windows.get(tuple(words[i : i + window_size]))) is not None:
                    hit.update(range(i, i + window_size))
                    found |= names
        out.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out)


def test_passages_equal_a_scan_of_all_windows(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SHARD_BYTES", 5000)
    docs = documents(3)
    texts = [t for _, t in docs if t and len(terms(t)) > 20]
    items = [(i, " ".join(terms(t)[3 : 3 + 4 * i])) for i, t in enumerate(texts[:12])]
    items += [(50, "w1 " * 25), (51, None), (52, "..."), (53, items[5][1]), (None, items[6][1]), (5, items[5][1])]
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, overlap string").repartition(3)
    asked = spark.createDataFrame(items, ITEMS)
    rows = lambda found: sorted((r["doc_id"], r["overlap"]["n_words"], r["overlap"]["n_hit"], r["overlap"]["items"]) for r in found.collect())
    want = passages(docs, items, 10)
    assert rows(decontaminate.find_overlaps(frame, asked)) == want
    for r in decontaminate.find_overlaps(frame, asked).collect():
        assert sum(p["n_words"] for p in r["overlap"]["passages"]) == r["overlap"]["n_hit"]
    monkeypatch.setattr(decontaminate, "PASS_CHARS", 200)  # several passes
    assert rows(decontaminate.find_overlaps(frame, asked)) == want
    clean = decontaminate.remove_contaminated(frame.drop("overlap"), asked)
    assert clean.columns == ["doc_id", "text"]
    assert sorted(r["doc_id"] for r in clean.collect()) == [d for d, _, hit, _ in want if not hit]


def test_passages_without_rows(spark):
    docs, items = spark.createDataFrame([(1, "A-b"), (2, None)], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], ITEMS)
    assert decontaminate.find_overlaps(docs.limit(0), items).count() == 0
    for none in (items.limit(0), spark.createDataFrame([(1, None)], ITEMS)):
        assert sorted(r["overlap"]["n_words"] for r in decontaminate.find_overlaps(docs, none).collect()) == [0, 2]
    (row,) = decontaminate.find_overlaps(docs.limit(1), items).collect()
    assert [tuple(p) for p in row["overlap"]["passages"]] == [(0, 2)]


def test_hard_negatives_equal_a_scan_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(shards, "LEAST", 300)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 10)
    rnd = np.random.default_rng(5)
    centres = rnd.standard_normal((12, 16))
    rows = [(i, i % 5, (0.3 * centres[i % 12] + 0.15 * rnd.standard_normal(16)).tolist()) for i in range(1500)]
    rows += [(3000 + i, i % 2, rows[100][2]) for i in range(400)]  # one vector very often
    rows += [(5000, 77, rows[5][2]), (5100, 1, [0.0] * 16)]
    odd = [(6000, None, rows[0][2]), (6100, 1, None), (6200, 1, [math.nan] * 16), (6300, 1, [None] * 16), (None, 1, rows[0][2]), (6400, 1, [math.inf] * 16)]
    alone = [(7000, 1, [1.0, 2.0]), (7100, 2, [])]
    frame = spark.createDataFrame(rows + odd + alone + rows[:50], "vec_id long, label int, embedding array<double>")
    got = sorted(tuple(r) for r in hard_negatives.mine(frame.withColumn("known", F.lit(1)), F.col("vec_id") % 100 == 0).collect())
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows])).astype(np.int64)
    want = []
    for at in np.flatnonzero(ids % 100 == 0):
        scores = vectors @ vectors[at]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[at] and i != at][:5]:
            near = [i for i in order if labels[i] != labels[at] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            want += [(ids[at], ids[p], rank + 1, ids[i], scores[p], scores[i]) for rank, i in enumerate(near)]
    assert want and got == sorted(tuple(int(x) for x in row) for row in want)
    assert hard_negatives.mine(frame.limit(0), F.col("vec_id") % 100 == 0).count() == 0
