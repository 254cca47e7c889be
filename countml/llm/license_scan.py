"""Licence scans: text compared to licence templates by Dice coefficient over word bigrams.

A text counts as its words in lower case, without punctuation, line ends and comment marks, so a
notice is found inside a longer sentence and across wrapped lines too. Two sets of a and b bigrams
cannot reach a Dice coefficient of t unless a/b lies between t / (2 - t) and (2 - t) / t. So a
template is only looked for in texts that share enough of its bigrams, in windows of about its own
size that begin with one of them. A window is shorter than the template only where a line ends:
"Apache License, Version 1.1" must not pass for version 2.0 by leaving out its end. Notices of related
licences differ in a few words only, so those that tell them apart, such as version numbers, must all
be there. A notice that several licences share is named after all of them. A text without words, or a null, matches nothing. Only functions of Spark SQL are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.sources.tables import load

LEAST_DICE = 0.8
WORD = r"[\p{L}\p{N}]+"

# The GNU licences, whose notices differ only in name and version.
_GNU = [("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
        ("AGPL", "Affero General Public License", ("3.0",))]

# Notices that licences ask for or that authors commonly use, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                                     "are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    *[(f"{short}-{version}", f"This work is licensed under the GNU {name}, version {version.removesuffix('.0')}.")
      for short, name, versions in _GNU for version in versions],
    *[(f"{short}-{version}",
       f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
       f"published by the Free Software Foundation, either version {version.removesuffix('.0')} of the License, or (at "
       f"your option) any later version.") for short, name, versions in _GNU for version in versions],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
]


def _bigrams(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def _telling(grams: list[tuple[str, str]]) -> set[tuple[str, str]]:
    """The bigrams that tell a licence from its relatives: those with a number, or with the name of a GNU licence."""
    return {g for g in grams if any(w.isdigit() or w in ("gnu", "lesser", "affero") for w in g)}


def _hashes(grams: set[tuple[str, str]]) -> Column:
    return F.array(*[F.xxhash64(F.lit(a), F.lit(b)) for a, b in sorted(grams)])


def _windows(text: Column, x: Column, least: float) -> Column:
    """For every bigram shared with the template ``x``, the best window that begins there, if one matches."""
    grams, own, length = text["grams"], x["own"], x["length"]
    needed = F.ceil(F.size(own) * least / (2 - least) - 1e-9).cast("int")
    longest = F.ceil(length * (2 - least) / least).cast("int")

    def stop(first: Column, last: Column) -> Column:
        line_end = F.array_position(F.slice(text["line_ends"], last, F.greatest(first + length - last, F.lit(0))), True)
        return F.when(line_end > 0, last + line_end.cast("int") - 1).otherwise(
            F.least(F.greatest(last, first + length - 1), F.size(grams)))

    def compared(first: Column, last: Column) -> Column:
        part = F.slice(grams, first, last - first + 1)
        return F.struct(F.size(F.array_intersect(part, own)).alias("shared"),
                        (F.size(F.array_distinct(part)) + F.size(own)).alias("sizes"), last.alias("last"),
                        (F.size(F.array_except(x["telling"], part)) == 0).alias("told"))

    def best(hits: Column, first: Column, i: Column) -> Column:
        ends = F.filter(F.slice(hits, i + needed, longest), lambda last: last - first < longest)
        ends = F.array_distinct(F.transform(ends, lambda last: stop(first, last)))
        found = F.transform(F.transform(ends, lambda last: compared(first, last)), lambda w: F.struct(
            # by how much the window exceeds what it needs: a long notice beats a short one inside it
            (2 * w["shared"] / least - w["sizes"]).alias("margin"), (-x["place"]).alias("place"),
            (-first).alias("start"), w["last"].alias("last"), (2 * w["shared"] / w["sizes"]).alias("dice"),
            x["license"].alias("license"), w["told"].alias("told")))
        return F.array_max(F.filter(found, lambda w: (w["dice"] >= least) & w["told"]))

    hits = F.filter(F.transform(grams, lambda g, i: F.when(F.array_contains(own, g), i + 1)), lambda i: i.isNotNull())
    return F.flatten(F.transform(F.array(hits), lambda h: F.filter(
        F.transform(h, lambda first, i: best(h, first, i)), lambda w: w.isNotNull())))


def _apart(windows: Column) -> Column:
    """The best windows that share no word."""
    return F.aggregate(F.sort_array(windows, asc=False), F.slice(windows, 1, 0), lambda kept, w: F.when(
        F.exists(kept, lambda k: (-k["start"] <= w["last"] + 1) & (-w["start"] <= k["last"] + 1)), kept).otherwise(
        F.concat(kept, F.array(w))))


def find_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str]] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """``id, license, dice, piece``: every place in a text that matches a template, with its best licence.

    ``piece`` is the notice as it stands in the text. Ties go to the template that is listed first.
    """
    known = [(name, _bigrams(text)) for name, text in (TEMPLATES if templates is None else templates)]
    every = _hashes({g for _, grams in known for g in grams}).cast("array<bigint>")
    known = F.array(*[F.struct(F.lit(place).alias("place"), F.lit(name).alias("license"),
                               _hashes(set(grams)).alias("own"), F.lit(len(grams)).alias("length"),
                               _hashes(_telling(grams)).cast("array<bigint>").alias("telling"))
                      for place, (name, grams) in enumerate(known) if grams]).cast(
        "array<struct<place: int, license: string, own: array<bigint>, length: int, telling: array<bigint>>>")

    def candidates(grams: Column) -> Column:
        """The templates that share enough bigrams with the whole text."""
        return F.flatten(F.transform(F.array(F.array_intersect(grams, every)), lambda g: F.filter(
            known, lambda t: F.size(F.array_intersect(t["own"], g)) >= F.size(t["own"]) * least / (2 - least) - 1e-9)))

    def notices(text: Column) -> Column:
        found = _apart(F.flatten(F.transform(text["known"], lambda t: _windows(text, t, least))))
        return F.transform(found, lambda w: F.struct(w["license"].alias("license"), w["dice"].alias("dice"), F.concat(
            F.array_join(F.slice(text["parts"], -w["start"], w["last"] + w["start"] + 1), ""),
            F.regexp_extract(F.get(text["parts"], w["last"]), WORD, 0)).alias("piece")))

    # each step works on the array of the step before, so nothing is computed twice
    text = F.transform(F.array(F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0))),
                       lambda words: F.transform(words, lambda w: F.lower(w)))
    text = F.transform(text, lambda words: F.transform(
        F.slice(words, 2, F.size(words)), lambda w, i: F.xxhash64(F.get(words, i), w)))
    text = F.transform(text, lambda grams: F.struct(grams.alias("grams"), candidates(grams).alias("known")))
    text = F.transform(F.filter(text, lambda x: F.size(x["known"]) > 0), lambda x: F.struct(
        x["grams"].alias("grams"), x["known"].alias("known"),  # parts: words with all that follows them
        F.regexp_extract_all(F.col(text_col), F.lit(rf"{WORD}[^\p{{L}}\p{{N}}]*"), F.lit(0)).alias("parts")))
    text = F.transform(text, lambda x: F.struct(
        x["grams"].alias("grams"), x["known"].alias("known"), x["parts"].alias("parts"), F.transform(
            F.slice(x["parts"], 2, F.size(x["parts"])), lambda p: F.contains(p, F.lit("\n"))).alias("line_ends")))
    return documents.select(F.col(id_col), F.explode(F.flatten(F.transform(text, notices))).alias("_m")).select(
        id_col, "_m.license", "_m.dice", "_m.piece")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, license, dice, piece`` for every licence notice in the documents."""
    return find_licenses(load(spark, data_dir, "documents"))
