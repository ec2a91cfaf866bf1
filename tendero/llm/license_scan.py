"""Find licence notices in documents by their likeness to templates.

A document is normalised to words, whatever its line breaks, and stretches of it
are compared with the templates by the Dice coefficient of their word pairs. A
stretch can only be alike if it holds most pairs of the template, so most
documents are never compared.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.llm.repeats import checked_join, keyed_texts
from tendero.session import materialize

# Long licences are looked for in pieces of about this many words, so that a part of one is found too.
PIECE = 250
# Notices by licence, as they are commonly worded; the full texts are in the folder licenses.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    *[(f"{short}-{version}.0", f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                               f"{name} as published by the Free Software Foundation; either version {version} of the License, or "
                               "(at your option) any later version.")
      for short, name, version in (("GPL", "General Public License", 2), ("GPL", "General Public License", 3),
                                   ("LGPL", "Lesser General Public License", 3))],
)


def _full_texts() -> list[tuple[str, str]]:
    """Pieces of the full licence texts; a piece that two licences have in common tells nothing and is left out."""
    owners: dict[str, set[str]] = {}
    for file in resources.files("tendero.llm").joinpath("licenses").iterdir():
        words = re.findall(r"[^\W_]+", file.read_text(encoding="utf-8").lower())
        count = max(1, len(words) // PIECE)
        for i in range(count):
            piece = " ".join(words[len(words) * i // count:len(words) * (i + 1) // count])
            owners.setdefault(piece, set()).add(file.name.removesuffix(".txt"))
    return sorted((*names, piece) for piece, names in owners.items() if len(names) == 1)


def _words(line: str) -> Column:
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), "")


def _pairs(words: str) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(_neighbours(words))


def _telling_pairs(pairs: list[str], needed: int, holders: Counter[str]) -> list[str]:
    """Pairs, those with a word of few templates first, of which any stretch with ``needed`` of them must hold one."""
    ranked = sorted(pairs, key=lambda pair: (min(holders[word] for word in pair.split()), -len(pair), pair))
    return ranked[:len(pairs) - needed + 1]


def _neighbours(words: str) -> Column:
    """All pairs of neighbouring words, in order."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1)))


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] | None = None, alike: float = 0.8) -> DataFrame:
    """Licence notices and texts of every document: doc_id, licenses (sorted names), n_lines and score.

    A stretch of words is a notice if its Dice coefficient with a template is at
    least ``alike``; where stretches overlap, the one most like its template
    counts, then the longer one, then the name that sorts last. n_lines is the
    number of lines that notices take up; score is the best of the document, 0
    without a notice. Null and empty texts have no notice; equal rows are each
    returned. Other columns are ignored.
    """
    spark = docs.sparkSession
    wanted = [*templates] if templates is not None else [*NOTICES, *_full_texts()]
    table = (spark.createDataFrame([(i, *t) for i, t in enumerate(wanted)], "template int, license string, notice string")
             .withColumn("words", _words("notice")).select("template", "license", _pairs("words").alias("wanted"),
                                                           (F.size("words") - 1).alias("length")).collect())
    least = alike / (2 - alike)
    needed = {r["template"]: max(1, int(len(r["wanted"]) * least)) for r in table}
    holders = Counter(word for r in table for word in {w for p in r["wanted"] for w in p.split()})
    telling = sorted(set().union(*(_telling_pairs(r["wanted"], needed[r["template"]], holders) for r in table)))
    known = F.broadcast(spark.createDataFrame([(*r, needed[r["template"]]) for r in table],
                                              "template int, license string, wanted array<string>, length int, needed int"))

    texts = keyed_texts(docs)
    # Each array leaves through a generator; a filter pushed past a plain column would compute it once per use.
    words = F.explode(F.array(_words("text"))).alias("words")
    told = F.broadcast(spark.createDataFrame([(pair,) for pair in telling], "pair string"))
    candidates = (texts.select("row_key", words).select("row_key", F.explode(_neighbours("words")).alias("pair"))
                  .join(told, "pair").select("row_key").distinct())
    lines = F.flatten(F.transform(F.split("text", "\\r?\\n"), lambda line, i: F.transform(_words(line), lambda _: i)))
    near = (checked_join(texts, candidates, "row_key", "left_semi", 16).select("row_key", "text", words)
            .select("row_key", lines.alias("lines"), _neighbours("words").alias("pairs")))
    near = materialize(near, "near_licenses")

    hits = (near.select("row_key", F.posexplode("pairs").alias("start", "pair"))
            .join(F.broadcast(known.select("template", "needed", F.explode("wanted").alias("pair"))), "pair"))
    enough = (hits.groupBy("row_key", "template", "needed")
              .agg(F.collect_set("pair").alias("held"), F.collect_set("start").alias("starts"))
              .filter(F.size("held") >= F.col("needed")).select("row_key", "template", "starts"))
    # A stretch is as long as the template, a quarter longer, or ends with its line.
    def sizes(start: Column) -> Column:
        ahead = F.slice("lines", start + 1, F.col("length") * 2)
        line_rest = F.size(F.filter(ahead, lambda line: line == F.get("lines", start))) - 1
        each = F.array_distinct(F.array(F.col("length"), F.floor(F.col("length") * 1.25).cast("int"), F.greatest(line_rest, F.lit(1))))
        return F.filter(each, lambda size: size >= F.size("wanted") * least)

    def compared(start: Column, size: Column) -> Column:
        held = F.array_distinct(F.slice("pairs", start + 1, size))
        score = 2 * F.size(F.array_intersect(held, F.col("wanted"))) / (F.size(held) + F.size("wanted"))
        return F.struct(score.alias("score"), size.alias("size"), F.col("license").alias("license"), start.alias("start"))

    stretches = F.flatten(F.transform("starts", lambda start: F.transform(sizes(start), lambda size: compared(start, size))))
    matches = (checked_join(near, enough, "row_key", "inner", F.size("starts") * 4 + 32).join(known, "template")
               .select("row_key", "lines", F.explode(F.filter(stretches, lambda m: m["score"] >= alike)).alias("match"))
               .select("row_key", "match", F.slice("lines", F.col("match.start") + 1, F.col("match.size") + 1).alias("lines")))
    # A notice counts if it is the best one for most of its words.
    words = matches.select("row_key", "match", F.posexplode("lines").alias("place", "line")).distinct()
    best = F.max("match").over(Window.partitionBy("row_key", F.col("match.start") + F.col("place")))
    found = (words.withColumn("best", (F.col("match") == best).cast("int")).groupBy("row_key", "match")
             .agg(F.avg("best").alias("share"), F.collect_set("line").alias("lines")).filter("share > 0.5")
             .select("row_key", "match", F.explode("lines").alias("line"))
             .groupBy("row_key").agg(F.array_sort(F.collect_set("match.license")).alias("licenses"),
                                     F.countDistinct("line").alias("n_lines"), F.max("match.score").alias("score")))
    return texts.select("row_key", "doc_id").join(found, "row_key", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"), F.coalesce("score", F.lit(0.0)).alias("score"))


def license_scan_job(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices of every document of ``<base>/documents.parquet``."""
    return scan_licenses(spark.read.parquet(f"{base}/documents.parquet"))
