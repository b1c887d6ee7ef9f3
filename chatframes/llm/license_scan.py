"""Licences in documents: their full texts, usual notices and one-line statements.

A text is read in overlapping windows of four shingles. Each window gives one
MinHash value per band, and a value that a template also has makes the window a
candidate. Notices are indexed by runs of three shingles, and any such run in
a document fills three quarters of one window, so that eight bands find it with a
probability of 1 - (1/4)**8, over 99.99 %. Candidates are then checked exactly:
the share of the notice's shingles that stand around the window.

A full text has thousands of runs, and one is enough to find it. It is indexed by
a few runs spread over its length, and its shingles are looked for in the whole document.

Shingles have three words here, as the shortest notices have only five.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatframes.llm.sql_text import let, shingle_hashes

SHINGLE_WORDS = 3
WINDOW, STRIDE = 4, 2
BANDS = 8
MIN_CONTAINED = 0.8
# Runs by which a full text is found.
TEXT_RUNS = 16
# Marks what is looked for in the whole document.
_WHOLE = -1

# Short notices by which a text states its licence, with SPDX names.
NOTICES = {
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
_GNU = ("free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation; either version {} of the License, or (at your option) any later "
        "version")
_CC = "licensed under a Creative Commons {} {} International License"
# The notices that the licences themselves ask for.
STANDARD_NOTICES = [
    *[(name, _GNU.format(kind, version)) for name, kind, version in (
        ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))],
    ("GPL-2.0", "under the terms of version 2 of the GNU General Public License"),
    ("GPL-3.0", "under the terms of version 3 of the GNU General Public License"),
    *[(f"CC-{short}-4.0", _CC.format(name, "4.0")) for short, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))],
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
]


def full_texts() -> list[tuple[str, str]]:
    """The licences' own texts, by SPDX name."""
    return [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))]


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def _banded(shingles: Column, band: int) -> Column:
    """The shingles' hashes in the order of one band."""
    return F.transform(shingles, lambda h: F.xxhash64(h, F.lit(band)))


def _templates(spark, notices: list[tuple[str, str]], texts: list[tuple[str, str]]) -> DataFrame:
    """Band values of every template: form, license, template, band and value."""
    rows = spark.createDataFrame(
        [(i, *t, i >= len(notices)) for i, t in enumerate([*notices, *texts])],
        "form int, license string, notice string, whole boolean")
    shingles = rows.select("form", "license", "whole", shingle_hashes(
        _words(F.btrim("notice", F.lit(" \n\t\f.,;\"()"))), SHINGLE_WORDS).alias("template"))
    run = WINDOW - STRIDE + 1
    last = F.greatest(F.size("template") - run + 1, F.lit(1))
    step = F.when(F.col("whole"), F.greatest(F.floor(last / TEXT_RUNS), F.lit(1))).otherwise(1).cast("int")
    runs = F.transform(F.sequence(F.lit(1), last, step), lambda i: F.slice("template", i, run))

    def value(r: Column, band: int, label: int) -> Column:
        return F.struct(F.lit(label).alias("band"), F.array_min(_banded(r, band)).alias("value"))

    values = F.when(F.col("whole"), F.transform(runs, lambda r: value(r, 0, _WHOLE))).otherwise(
        F.flatten(F.transform(runs, lambda r: F.array(*[value(r, b, b) for b in range(BANDS)]))))
    return shingles.select("form", "license", "template", F.explode(F.array_distinct(values)).alias("v")).select(
        "form", "license", F.array_distinct("template").alias("template"), "v.*")


def _best(found: Column) -> Column:
    """The matches that no better match of another licence explains.

    Versions of a licence share most of their words. A match stands beside a
    better one only if the document also has what sets it apart.
    """
    def explains(a: Column, b: Column) -> Column:
        better = (a["n"] > b["n"]) | ((a["n"] == b["n"]) & (a["contained"] >= b["contained"]))
        own = F.size(F.array_except(b["common"], a["common"]))
        return (a["license"] != b["license"]) & better & (
            (own == 0) | (own < MIN_CONTAINED * (b["total"] - b["n"] + own)))
    return F.filter(found, lambda b: ~F.exists(found, lambda a: explains(a, b)))


def license_notices(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document and licence found: doc_id, license, first_word, contained.

    ``first_word`` is where the first window that the document shares with the
    licence's notice or text starts, in words from 0, and ``contained`` the largest share
    of a notice's shingles found in one place, or of a full text's in the document.
    Of versions that fit the same words only the best is given, and none if
    the words don't tell them apart. Texts without a licence, null and empty ones
    among them, give no row. Rows that share a doc_id count as one document.
    """
    index = _templates(docs.sparkSession, [*notices.items(), *STANDARD_NOTICES], full_texts())
    # A fixed number of values for each template.
    values = index.select("band", "value", F.size("template").alias("size")).collect()
    by_band = {b: sorted({r["value"] for r in values if r["band"] == b}) for b in range(_WHOLE, BANDS)}
    longest = max(r["size"] for r in values if r["band"] != _WHOLE)

    def lowest(hashes: Column, start: Column) -> Column:
        return F.least(*[F.get(hashes, start + k) for k in range(WINDOW)])

    def starts(shingles: Column) -> Column:
        return F.sequence(F.lit(0), F.size(shingles) - 1, F.lit(STRIDE))

    def hit(band: int, start: Column, value: Column, around: Column) -> Column:
        return F.struct(F.lit(band).alias("band"), start.cast("int").alias("start"), value.alias("value"),
                        around.alias("around"))

    def windows(shingles: Column, band: int) -> Column:
        """Windows that share the band's value with a notice, with the shingles around them."""
        return let(_banded(shingles, band), lambda hashes: F.transform(
            F.filter(starts(shingles), lambda i: lowest(hashes, i).isin(by_band[band])),
            lambda i: hit(band, i, lowest(hashes, i), F.slice(
                shingles, F.greatest(i - longest, F.lit(0)) + 1, 2 * longest + WINDOW))))

    def passages(shingles: Column) -> Column:
        """The first window for each value that is also a full text's."""
        return let(let(_banded(shingles, 0), lambda hashes: F.transform(starts(shingles), lambda i: lowest(hashes, i))),
                   lambda lows: F.transform(
                       F.array_distinct(F.filter(lows, lambda v: v.isin(by_band[_WHOLE]))),
                       lambda v: hit(_WHOLE, (F.array_position(lows, v) - 1) * STRIDE, v,
                                     F.lit(None).cast("array<bigint>"))))

    # Notices don't need the whole document, so only the second part carries it.
    parts = let(shingle_hashes(_words(F.col("text")), SHINGLE_WORDS), lambda s: F.array(
        F.struct(F.lit(None).cast("array<bigint>").alias("whole"),
                 F.concat(*[windows(s, b) for b in range(BANDS)]).alias("hits")),
        F.struct(s.alias("whole"), passages(s).alias("hits"))))
    candidates = docs.select("doc_id", F.explode(parts).alias("p")).select(
        "doc_id", "p.whole", F.explode("p.hits").alias("w")).select("doc_id", "whole", "w.*")
    common = F.array_intersect("template", F.coalesce("around", "whole"))
    matches = (candidates.join(F.broadcast(index), ["band", "value"])
               .select("doc_id", "form", "license", "start", F.size("template").alias("total"), common.alias("common"))
               .withColumn("n", F.size("common")).withColumn("contained", F.col("n") / F.col("total"))
               .filter(F.col("contained") >= MIN_CONTAINED).groupBy("doc_id", "form", "license", "total")
               .agg(F.min("start").alias("start"), F.max(F.struct("n", "contained", "common")).alias("m"))
               .select("doc_id", F.struct("license", "total", "start", "m.*").alias("match")))
    return (matches.groupBy("doc_id").agg(F.collect_list("match").alias("found"))
            .select("doc_id", F.explode(_best(F.col("found"))).alias("m"))
            .groupBy("doc_id", "m.license")
            .agg(F.min("m.start").alias("first_word"), F.max("m.contained").alias("contained")))
