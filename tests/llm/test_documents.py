"""Document operators against brute force on small rows made up here."""

import base64
import math
import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from dimflow.llm import byte_bpe, license_scan, line_dedup, ngram_join, quality_cascade, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, kept int"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def near_texts(seed=3, groups=12, words=60):
    """Random texts, some copied, some copied with a few words changed."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(2000)]
    out = []
    for _ in range(groups):
        base = [rnd.choice(vocabulary) for _ in range(words)]
        out.append(" ".join(base))
        for edits in (0, 1, 1, 3):
            copy = list(base)
            for _ in range(edits):
                copy[rnd.randrange(words)] = rnd.choice(vocabulary)
            out.append(" ".join(copy))
    rnd.shuffle(out)
    return out


def frame(spark, texts, sources=None):
    rows = [(i, t, (sources or ["s"])[i % len(sources or ["s"])], 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


def grams(text, n=5):
    w = WORD.findall(text or "")
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def test_near_duplicates_match_brute_force(spark):
    texts = [*near_texts(), None, "", "  \n", "a b", "a b", "b a", "x " * 5000]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in ngram_join.near_duplicates(frame(spark, texts)).collect()}
    sets = [grams(t) for t in texts]
    links = {i: {j for j in range(len(texts)) if i != j and jaccard(sets[i], sets[j]) >= 0.8} for i in range(len(texts))}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        assert got[i] == (min(seen), len(links[i])), i


def test_large_group_of_near_copies_is_whole(spark):
    rnd = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(300):
        copy = list(base)
        copy[rnd.randrange(200)] = f"edit{i}"
        texts.append(" ".join(copy))
    got = ngram_join.near_duplicates(frame(spark, texts)).collect()
    sets = [grams(t) for t in texts]
    assert {r["class_id"] for r in got} == {0}
    for r in random.Random(1).sample(got, 20):
        assert r["n_links"] == sum(jaccard(sets[r["doc_id"]], s) >= 0.8 for s in sets) - 1


def test_one_document_stays_per_class(spark):
    kept = ngram_join.keep_one_per_class(frame(spark, ["a b c d e f", "a b c d e f", "g h i j k", None, ""]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4]
    assert kept.columns == ["doc_id", "text", "source", "kept"]
    odd = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (2, "another text"), (None, "other"), (None, "other")]
    kept = ngram_join.keep_one_per_class(spark.createDataFrame(odd, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, "other"), (1, "a b c d e f"), (2, "another text")]


def lines_to_remove(texts, threshold=0.8):
    seen, out = [], []
    for text in texts:
        gone = []
        for i, line in enumerate((text or "").split("\n")):
            words = set(WORD.findall(line))
            if words:
                if any(jaccard(words, s) >= threshold for s in seen):
                    gone.append(i)
                seen.append(words)
        out.append(gone)
    return out


@pytest.mark.parametrize("crowded", [1, 16])  # first lines are sought for every group, or for large ones
def test_line_dedup_matches_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(line_dedup, "CROWDED", crowded)
    rnd = random.Random(9)
    pool = near_texts(4, 8, 14) + near_texts(6, 8, 5) + ["menu", "menu home", "", "  ", "a b c d e f g h i j"]
    texts = ["\n".join(rnd.choice(pool) for _ in range(rnd.randrange(1, 8))) for _ in range(60)]
    texts += [None, "", "\n", "z\n\nz\n", "é ü\r\né ü"]
    got = {r["doc_id"]: r for r in line_dedup.dedup_lines(frame(spark, texts)).collect()}
    for i, gone in enumerate(lines_to_remove(texts)):
        assert got[i]["removed"] == gone, i
        if texts[i] is not None:
            assert got[i]["text"] == "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in gone)


def test_line_dedup_in_a_large_group_of_similar_lines(spark):
    rnd = random.Random(2)
    base = [f"w{i}" for i in range(20)]
    texts = []
    for i in range(250):
        copy = list(base)
        for _ in range(rnd.randrange(4)):
            copy[rnd.randrange(20)] = f"e{rnd.randrange(400)}"
        texts.append(" ".join(copy))
    got = {r["doc_id"]: r["removed"] for r in line_dedup.dedup_lines(frame(spark, texts)).collect()}
    assert [got[i] for i in range(250)] == lines_to_remove(texts)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_lines_of_any_two_sizes_meet_at_the_threshold(spark, threshold):
    texts = [" ".join(f"g{group}w{i}" for i in range(size)) for group, sizes in enumerate([range(1, 41), range(41, 1, -1)]) for size in sizes]
    got = {r["doc_id"]: r["removed"] for r in line_dedup.dedup_lines(frame(spark, texts), threshold).collect()}
    assert [got[i] for i in range(len(texts))] == lines_to_remove(texts, threshold)


def test_lines_that_share_common_words_only_are_no_group(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(line_dedup, "stored", lambda rows, name: kept.setdefault(name, rows))
    common = [f"c{i}" for i in range(4)]
    texts = [" ".join(common + [f"t{i}w{j}" for j in range(12)]) for i in range(400)]
    assert not any(r["removed"] for r in line_dedup.dedup_lines(frame(spark, texts)).collect())
    lines = kept["line_dedup_lines"]
    anchors = lines.select(F.explode(F.array(*(c for c in lines.columns if c.startswith("anchor")))).alias("anchor"))
    assert anchors.groupBy("anchor").count().agg(F.max("count")).first()[0] < 64


def test_rare_words_come_first_in_a_large_vocabulary(spark):
    common, rare = [f"c{i}" for i in range(30_000)], [f"r{i}" for i in range(1000)]
    ranks = line_dedup._rarity(frame(spark, [" ".join(common)] * 3 + [" ".join(rare)]))

    def ranked(words):
        return ranks[line_dedup._bucket(line_dedup.lines_of(pa.array([" ".join(words)])).words)]

    assert np.mean(ranked(rare) < ranked(common).min()) > 0.8


def test_words_that_differ_in_their_lowest_bits_only_are_told_apart():
    owner = np.repeat(np.arange(5), 4)
    words = np.tile(np.array([9, 8, 9, 1 << 63], np.uint64), 5)
    got, of = line_dedup._sorted_words(words, owner)
    assert got.tolist() == [8, 9, 9, 1 << 63] * 5 and of.tolist() == owner.tolist()


def test_only_lines_that_may_go_are_looked_up_again(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(line_dedup, "stored", lambda rows, name: kept.setdefault(name, rows))
    got = line_dedup.dedup_lines(frame(spark, ["a b\nc d\na b", "e f\ng h", "g h\ni j"])).collect()
    assert {r["doc_id"]: r["removed"] for r in got} == {0: [2], 1: [], 2: [0]}
    assert kept["line_dedup_firsts"].count() == 2  # "a b" and "g h"


def test_documents_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b\nc d"), (None, "e f"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in line_dedup.dedup_lines(docs).collect()) == [(0, "c d"), (0, "e f"), (1, "a b"), (1, "a b")]
    assert ngram_join.near_duplicates(docs).count() == 4
    assert quality_cascade.score(docs).count() == 4
    assert source_mix.mix(docs.withColumn("source", F.lit(None).cast("string"))).count() == 4


def test_documents_without_id_whose_short_hashes_collide(spark):
    texts = ["p q r\nleft5735", "only here\nright160448"]  # made up to have the same 32-bit hash
    docs = spark.createDataFrame([(1, "p q r"), (None, texts[0]), (None, texts[1])], "doc_id long, text string")
    assert docs.where("doc_id is null").select(F.hash("text")).distinct().count() == 1
    assert {r["text"] for r in line_dedup.dedup_lines(docs).collect()} == {"p q r", "left5735", texts[1]}


def test_tokens_equal_those_of_tiktoken(spark):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(1)
    texts = ["".join(rnd.choice("ab  \n\t'''srevlmd12.,é中\xa0\x1c ") for _ in range(rnd.randrange(60))) for _ in range(500)]
    texts += [None, "", "it's we've 'll ''s\n\n 't", "ü" * 3000, " " * 500 + "x", "<|endoftext|>", "👩‍👩‍👧" * 9]
    rows = byte_bpe.decode(byte_bpe.encode(frame(spark, texts), RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == public.encode_ordinary(text), text
        assert bytes(r["decoded"]) == text.encode()


def test_encoding_grows_and_is_edited():
    tokens = [b""] * 50256
    for a, b in map(bytes.split, open(RANKS, "rb")):
        tokens[int(b)] = base64.b64decode(a)
    vocabulary = byte_bpe.Vocabulary(tokens)
    rnd, edited = random.Random(4), byte_bpe.Encoding(vocabulary, b"international" * 40)
    for _ in range(30):
        edited.append(rnd.choice([b"ize", b"tion", b"the"]))
        at = rnd.randrange(len(edited.data) - 5)
        visited = edited.replace(at, at + rnd.randrange(4), b"qu"[: rnd.randrange(3)])
        assert edited.tokens() == byte_bpe.Encoding(vocabulary, edited.data).tokens()
        assert visited < 300


def quality_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_match_plain_python(spark):
    rnd = random.Random(8)
    texts = ["".join(rnd.choice(["a ", "b ", "é\n", "| ", "c\t", "word ", "\n", "x#", "\x0b", "中 "]) for _ in range(rnd.randrange(90))) for _ in range(300)]
    texts += [None, "", "\n\n", "one", " ".join(f"word{i}" for i in range(80)), "SHOUT!! " * 3 + " ".join(f"LOUD{i}!!" for i in range(80))]
    docs = frame(spark, texts)
    rows = {r["doc_id"]: r for r in quality_cascade.score(docs).collect()}
    for i, text in enumerate(texts):
        want = quality_counts(text)
        assert tuple(rows[i][1:6]) == want, text
        assert rows[i]["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert rows[len(texts) - 2]["kept"] and not rows[len(texts) - 1]["kept"]
    assert {r["doc_id"] for r in quality_cascade.keep_good(docs).collect()} == {i for i, r in rows.items() if r["kept"]}


def test_long_text_with_one_short_repeated_line_is_kept(spark):
    long = " ".join(f"word{i}" for i in range(100))
    menu = "\n".join(f"entry{i} of the menu" for i in range(6))
    texts = [f"home and news\n{long}\nhome and news", f"{menu}\n{long[:500]}\n{menu}"]
    rows = {r["doc_id"]: r for r in quality_cascade.score(frame(spark, texts)).collect()}
    assert [(rows[i]["n_dup_lines"], rows[i]["base_failed"], rows[i]["kept"]) for i in (0, 1)] == [(1, False, True), (6, False, False)]


def test_capitals_are_a_share_of_the_letters_of_every_script(spark):
    words = ["слово", "λέξη", "كلمة", "단어", "शब्द", "𐐨𐐩"]
    texts = [" ".join(["HTTP", *(f"{w}{i}" for i in range(60))]) for w in words]
    texts += [" ".join(f"{w}{i}" for i in range(60)) for w in ("СЛОВО", "ΛΈΞΗ", "WORD", "𐐀𐐁")]
    rows = {r["doc_id"]: r["kept"] for r in quality_cascade.score(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == [True] * 6 + [False] * 4


def water_fill(sizes, weights, most=3):
    left, open_, out = float(sum(sizes.values())), dict(weights), {}
    while open_:
        unit = left / sum(open_.values())
        full = [s for s in open_ if unit * open_[s] > most * sizes[s]]
        for s in full or list(open_):
            out[s] = most * sizes[s] if full else unit * open_[s]
            left -= out[s]
            del open_[s]
    return out


def test_source_mix_meets_its_targets(spark):
    rnd = random.Random(6)
    sources = ["big"] * 12 + ["b", "c", "d", None, "é", "tiny"]
    rows = [(i, "w " * rnd.randrange(40), sources[rnd.randrange(len(sources))], 7) for i in range(4000)] + [(9999, None, "void", 7)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clash"))
    got = source_mix.mix(docs).collect()
    sizes = defaultdict(int)
    for r in got:
        assert r["size"] == len(WORD.findall(r["text"] or "")) and 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    wanted = water_fill(sizes, {s: 1 + i % 3 for i, s in enumerate(order)})
    taken = defaultdict(int)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(wanted[r["source"]])
        taken[r["source"]] += r["copies"] * r["size"]
    for s, want in wanted.items():
        assert abs(taken[s] - want) <= 40, s
    assert sorted((r["doc_id"], r["copies"]) for r in source_mix.mix(docs).collect()) == sorted((r["doc_id"], r["copies"]) for r in got)
    assert source_mix.take(docs).count() == sum(r["copies"] for r in got)


def test_license_notices_and_inheritance(spark):
    filler = " ".join(f"word{i}" for i in range(50))
    files = {
        "a/LICENSE": "Released under the MIT License.\n" + filler,
        "a/b/LICENSE.txt": filler + "\n# Licensed under the Apache License, version 2.0",
        "a/x.py": filler,
        "a/b/c/d.py": "the license of this house is the work of many hands",
        "a/b/own.py": f"{filler}\nThis work is licensed under the GNU General Public License, version 3.\n{filler}",
        "z/none.py": None,
        "top.py": "",
    }
    rows = [*files.items(), ("a/x.py", filler), (None, "Released under the MIT License.")]
    got = {r["path"]: (r["license"], r["found_in"]) for r in license_scan.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/LICENSE.txt": ("Apache-2.0", "a/b/LICENSE.txt"),
        "a/x.py": ("MIT", "a"),
        "a/b/c/d.py": ("Apache-2.0", "a/b"),
        "a/b/own.py": ("GPL-3.0", "a/b/own.py"),
        "z/none.py": (None, None),
        "top.py": (None, None),
        None: (None, None),
    }


def test_whole_licences_and_wrapped_headers(spark):
    code = "\n" + "\n".join(f"value{i} = call{i}(name{i})" for i in range(200))
    wrap = lambda text, mark: "\n".join(f"{mark} {line}" for line in textwrap.wrap(text, 70))
    long, want = license_scan.long_templates(), {}
    files = {}
    for i, (name, text) in enumerate(long):
        files[f"{i}/LICENSE"] = "Copyright (c) 2020 Some Holder\n\n" + text
        want[f"{i}/LICENSE"] = want[f"{i}/x.py"] = name
        files[f"{i}/x.py"] = code
    for name, words in license_scan.GNU_NAMES.items():
        for mark in ("#", "//", " *"):
            files[f"{name}{mark[-1:]}"] = "/*\n" * (mark == " *") + wrap(license_scan.GNU.format(*words), mark) + "\n */" * (mark == " *") + "\n" + code
            want[f"{name}{mark[-1:]}"] = name
        files[f"{name}.line"], want[f"{name}.line"] = license_scan.GNU.format(*words) + code, name
        files[f"{name}.full"], want[f"{name}.full"] = "# Copyright 2020 Some Holder\n" + wrap((license_scan.GNU + license_scan.GNU_REST).format(*words), "#") + code, name
    files["mit"], want["mit"] = " ".join(dict(long)["MIT"].split("\n\n")[1].split()) + code, "MIT"
    files["none"], want["none"] = code, None
    got = {r["path"]: r["license"] for r in license_scan.scan(spark.createDataFrame([*files.items()], "path string, text string")).collect()}
    assert got == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    for made in (
        ngram_join.near_duplicates(docs),
        line_dedup.dedup_lines(docs),
        byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS),
        quality_cascade.score(docs),
        source_mix.mix(docs),
        license_scan.scan(docs.select(F.col("source").alias("path"), "text")),
    ):
        assert made.count() == 0


def test_license_scores_equal_plain_tf_idf(spark):
    # Made-up files around parts of the notices.
    short, long = license_scan.short_templates(), license_scan.long_templates()
    texts = [f"int a;\n{text}\nint b;" for _, text in short] + [" ".join(text.split()[: 3 * i + 40]) for i, (_, text) in enumerate(long)]
    texts += ["nothing here", "", None, *("the software is provided as is " * 3, "license " * 400)]
    files = {f"f{i}": text for i, text in enumerate(texts)}
    got = {r["path"]: (r["license"], r["score"]) for r in license_scan.find_notices(spark.createDataFrame(list(files.items()), "path string, text string")).collect()}

    split = lambda text: re.findall(license_scan.TERM, text.lower())
    held = Counter(t for text in texts for t in set(split(text or "")))
    vocabulary = {t for _, text in short + long for t in split(text)}
    idf = {t: math.log((len(texts) + 1) / (held[t] + 1)) + 1 for t in vocabulary}

    def vector(text, known):  # a term that no template of its kind has weighs as much as the rarest
        v = {t: (1 + math.log(n)) * idf[t if t in known else max(known, key=idf.get)] for t, n in Counter(split(text)).items()}
        norm = math.sqrt(sum(x * x for x in v.values()))
        return {t: x / norm for t, x in v.items()}

    known = [{t for _, text in group for t in split(text)} for group in (short, long)]
    models = [[(name, vector(text, words)) for name, text in group] for group, words in zip((short, long), known, strict=True)]
    for path, text in files.items():
        text = text or ""
        plain = re.sub(license_scan.HOLDER, "", text)
        parts = [[*text.split("\n"), *re.split(license_scan.GAP, plain)], [plain]]
        scores = []
        for whole, (group, some) in enumerate(zip(models, parts, strict=True)):
            vectors = [vector(part, known[whole]) for part in some if split(part)]
            scores += [(whole, sum(x * v.get(t, 0) for t, x in m.items())) for _, m in group for v in vectors]
        scores = [x for x in scores if x[1] >= 0.75]
        if scores:
            assert abs(got[path][1] - max(scores)[1]) < 1e-9, path
        else:
            assert path not in got
    assert len(got) > 20
