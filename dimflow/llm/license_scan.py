"""Licences of files, by their own notice or by the nearest directory above."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Notices as they stand in file headers and at the top of licence files.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

# The header that the GNU licences ask for, by licence, and its parts.
GNU = "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
GNU_REST = " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have received a copy of the GNU {1} along with this {0}."
GNU_NAMES = {
    "AGPL-3.0": ("program", "Affero General Public License", "3"),
    "GPL-2.0": ("program", "General Public License", "2"),
    "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "Lesser General Public License", "3"),
}
APACHE = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'
APACHE_REST = ' Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'
MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
TEXTS = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"]
# What the AGPL says on its own; the rest of its terms are those of the GPL-3.0.
AGPL_PREAMBLE = """
The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically
designed to ensure cooperation with the community in the case of network server software. A secondary benefit of
defending all users' freedom is that improvements made in alternate versions of the program, if they receive widespread
use, become available for other developers to incorporate. However, in the case of software used on network servers,
this result may fail to come about. The GNU Affero General Public License is designed specifically to ensure that, in
such cases, the modified source code becomes available to the community. It requires the operator of a network server
to provide the source code of the modified version running there to the users of that server.
"""
AGPL_NETWORK = """
13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this
License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely
through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding
Source of your version by providing access to the Corresponding Source from a network server at no charge, through some
standard or customary means of facilitating copying of software.
"""


def long_templates() -> list[tuple[str, str]]:
    """Whole headers and whole licence texts."""
    folder = resources("dimflow.llm") / "licenses"
    texts = {name: (folder / f"{name}.txt").read_text("utf-8") for name in TEXTS}
    terms_and_rest = texts["GPL-3.0"].split("TERMS AND CONDITIONS", 1)[1]
    shared, rest = terms_and_rest.split("  13. Use with the GNU Affero", 1)
    rest = rest[rest.index("  14. Revised Versions") :]
    name = "GNU Affero General Public License"
    texts["AGPL-3.0"] = name + AGPL_PREAMBLE + re.sub("(?i)GNU General Public License", name, shared) + AGPL_NETWORK + re.sub("(?i)GNU General Public License", name, rest)
    headers = [(k, (GNU + GNU_REST).format(*v)) for k, v in GNU_NAMES.items()]
    return [*texts.items(), *headers, ("Apache-2.0", APACHE + APACHE_REST), ("MPL-2.0", MPL)]


def short_templates() -> list[tuple[str, str]]:
    """Notices of one line or paragraph."""
    mit = (resources("dimflow.llm") / "licenses" / "MIT.txt").read_text("utf-8").split("\n\n")[1]
    return [*NOTICES, *((k, GNU.format(*v)) for k, v in GNU_NAMES.items()), ("Apache-2.0", APACHE), ("MPL-2.0", MPL), ("MIT", mit)]


TERM = "[a-z0-9]+(?:[.-][a-z0-9]+)*"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-._][^/]*)?$"


# Lines that name the holder of the rights; they differ from file to file.
HOLDER = r"(?im)^[^a-z0-9\n]*copyright\b[^\n]*(\(c\)|©|[0-9]{4})[^\n]*$"
# Line breaks before lines without a term, which end a paragraph.
GAP = r"\n[^A-Za-z0-9\n]*(?=\n)"
# The comment at the top of a file: between marks, or lines that each begin with one.
HEADER = r"(?s)\A\s*(/\*.*?\*/|<!--.*?-->|(?=#|//|--|;|%).*?(?=\n[ \t]*+(?!#|//|--|;|%)|\z))"


def terms(text: Column) -> Column:
    """Terms of a text: words and version numbers in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"))


def distinctive(vectors: list[dict[str, float]], threshold: float) -> set[str]:
    """Terms of which a text needs one to reach the threshold with any template.

    The most common terms are set aside as long as they make up less than the
    threshold of every template's length: a text that shares only those with a
    template has a smaller cosine.
    """
    weights: dict[str, float] = {}
    for v in vectors:
        for term, x in v.items():
            weights[term] = max(weights.get(term, 0.0), x)
    common: set[str] = set()
    for term in sorted(weights, key=lambda t: (weights[t], t)):
        tried = common | {term}
        if all(sum(v[t] ** 2 for t in v.keys() & tried) < (threshold * 0.999) ** 2 for v in vectors):
            common = tried
    return weights.keys() - common


def _vectors(counts: list[Counter], idf: dict[str, float]) -> list[dict[str, float]]:
    """TF-IDF vectors of length 1."""
    out = []
    for c in counts:
        v = {t: (1 + math.log(n)) * idf[t] for t, n in c.items()}
        norm = math.sqrt(sum(x * x for x in v.values()))
        out.append({t: x / norm for t, x in v.items()})
    return out


def term_counts(parts: DataFrame) -> DataFrame:
    """path, part, term and count, one row for each different term of every part.

    A part's terms are sorted within its row, where equal ones stand together:
    each run's length is the distance to the next one. No row is shuffled.
    """
    ordered = parts.select("path", "part", F.sort_array(terms("notice")).alias("terms"))
    begins = F.transform("terms", lambda t, i: F.when(~t.eqNullSafe(F.get("terms", i - 1)), F.struct(t.alias("term"), i.alias("at"))))
    runs = ordered.select("path", "part", F.size("terms").alias("size"), F.array_compact(begins).alias("runs"))
    count = lambda run, i: F.coalesce(F.get("runs", i + 1)["at"], F.col("size")) - run["at"]
    return runs.select("path", "part", F.inline(F.transform("runs", lambda run, i: F.struct(run["term"].alias("term"), count(run, i).alias("count")))))


def _best(parts: DataFrame, names: list[str], vectors: list[dict[str, float]], idf: dict[str, float], threshold: float) -> DataFrame:
    """The best template for each path among its parts (path, part, notice): path, score and license."""
    used = sorted(set().union(*vectors))
    rows = json.dumps([{"term": t, "idf": idf[t], "in": [v.get(t, 0.0) for v in vectors]} for t in used])
    weight = parts.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows), "array<struct<term:string,idf:double,`in`:array<double>>>"))
    )
    tf = term_counts(parts)
    x = (1 + F.log("count")) * F.coalesce("idf", F.lit(max(idf[t] for t in used)))
    dots = [F.coalesce(F.sum(x * F.get("in", F.lit(i))), F.lit(0.0)) for i in range(len(vectors))]
    scores = (
        # As many rows as the templates have terms. A part's rows follow each other, so they
        # become one before the shuffle.
        tf.join(F.broadcast(weight), "term", "left")
        .groupBy("path", "part")
        .agg(F.sqrt(F.sum(x * x)).alias("norm"), F.array(*dots).alias("dots"))
        .select("path", F.posexplode(F.transform("dots", lambda d: d / F.col("norm"))).alias("template", "score"))
        .where(F.col("score") >= threshold)
    )
    best = F.max(F.struct("score", (-F.col("template")).alias("first")))
    return scores.groupBy("path").agg(best.alias("best")).select(
        "path", F.least("best.score", F.lit(1.0)).alias("score"), F.get(F.array(*map(F.lit, names)), -F.col("best.first")).alias("license")
    )


def find_notices(files: DataFrame, threshold: float = 0.75) -> DataFrame:
    """The best notice in each file that has one: path, licence and score.

    The whole text and the comment at its top are compared with whole licences
    and whole headers, every line and paragraph with short notices, each as a
    TF-IDF vector by cosine. A match of the whole counts before one of a line
    or paragraph, as licences share sentences. Lines that name the holder of
    the rights are left out of all but single lines.

    A term's weight comes from the number of all files that hold it; terms that
    no template has weigh as much as the rarest one. Only texts with enough
    distinctive terms to reach the threshold have their terms counted.
    """
    short, long = short_templates(), long_templates()
    counts = [Counter(re.findall(TERM, text.lower())) for _, text in short + long]
    vocabulary = sorted(set().union(*counts))
    among = lambda text, some: F.array_intersect(terms(text), F.split(F.lit(" ".join(sorted(some))), " "))
    total = files.count()
    found = dict(files.select(F.explode(among("text", vocabulary)).alias("term")).groupBy("term").count().collect())  # one row per template term
    idf = {t: math.log((total + 1) / (found.get(t, 0) + 1)) + 1 for t in vocabulary}
    vectors = _vectors(counts, idf)
    notices, wholes = vectors[: len(short)], vectors[len(short) :]

    needed = "|".join(re.escape(t) for t in sorted(distinctive(notices, threshold)))
    has_needed = lambda x: x.rlike(f"(?i)(?<![a-z0-9])({needed})(?![a-z0-9])")
    plain = F.regexp_replace("text", HOLDER, "")
    lines = (
        files.where(has_needed(F.col("text")))
        .select("path", F.posexplode(F.array_union(F.split("text", "\n"), F.split(plain, GAP))).alias("part", "notice"))
        .where(has_needed(F.col("notice")))
    )
    # Common terms give at most half of the squared threshold, so these have to give the other half.
    rare = distinctive(wholes, threshold / math.sqrt(2))
    least = min(math.ceil(threshold**2 / 2 / max(v[t] for t in v.keys() & rare) ** 2 - 1e-6) for v in wholes if v.keys() & rare)
    texts = (
        files.where(F.size(among("text", rare)) >= least)
        .select("path", F.posexplode(F.array_distinct(F.array(plain, F.regexp_replace(F.regexp_extract("text", HEADER, 1), HOLDER, "")))).alias("part", "notice"))
        .where(F.size(among("notice", rare)) >= least)
    )
    by_line = _best(lines, [name for name, _ in short], notices, idf, threshold).withColumn("whole", F.lit(0))
    by_text = _best(texts, [name for name, _ in long], wholes, idf, threshold).withColumn("whole", F.lit(1))
    best = by_text.unionByName(by_line).groupBy("path").agg(F.max(F.struct("whole", "score", "license")).alias("best"))
    return best.select("path", "best.license", "best.score")


def scan(files: DataFrame, threshold: float = 0.75) -> DataFrame:
    """The licence of every file (path, text): path, license, score and found_in.

    A file with a notice of its own has that licence. Any other file has the
    licence of the nearest directory at or above its own that holds a licence
    file with a known notice (found_in names the directory). Without one,
    license is null.

    A null text has no notice; a null path is returned with a null licence.
    Rows that repeat a path are one file. If a directory has several licence
    files, the best score counts, then the smaller name. Other columns are not
    read. An empty table gives an empty result.
    """
    files = files.select("path", "text")
    notices = find_notices(files.where("path is not null"), threshold).checkpoint()
    folder = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    granted = (
        notices.where(F.col("path").rlike(LICENSE_FILE))
        .groupBy(folder("path").alias("folder"))
        .agg(F.min(F.struct((-F.col("score")).alias("far"), "license")).alias("grant"))
        .select("folder", F.col("grant.license").alias("inherited"))
    )
    paths = files.select("path").distinct().join(notices, "path", "left")
    parts = F.split(folder("path"), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("folder")))
    nearest = (
        paths.where("license is null and path is not null")
        .select("path", F.inline(above))
        .join(granted, "folder")
        .groupBy("path")
        .agg(F.max(F.struct("depth", "folder", "inherited")).alias("near"))
    )
    return paths.join(nearest, "path", "left").select(
        "path",
        F.coalesce("license", "near.inherited").alias("license"),
        "score",
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("near.folder")).alias("found_in"),
    )
