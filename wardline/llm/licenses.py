"""Licences of files, from their own notices or the nearest licence file above them.

An SPDX tag names a file's licence outright. Otherwise every line, paragraph and comment
block of a file, and a licence file as a whole, is compared with licence templates by the
cosine of TF-IDF weights. Only the templates' terms have a weight of their own, from their
frequency in all files; any other term counts as a common one, so long prose that mentions
a licence stays far from its template. Files without a notice inherit from the licence
file in the closest directory above, found by joins on paths.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.ordering import settled

_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_REST = """The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def _gnu(name: str, version: str, dated: str) -> tuple[str, ...]:
    """Short notice, standard header and title of the full text of a GNU licence."""
    return (
        f"This work is licensed under the GNU {name}, version {version}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"GNU {name} Version {version}, {dated}",
    )


#: Notices, standard headers and licence texts by SPDX identifier. Texts of many pages are told by their titles.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "MIT": ("Released under the MIT License", _MIT_GRANT, _MIT_GRANT + _MIT_REST),
    "BSD-2-Clause": (_BSD_2, _BSD_2 + _WARRANTY),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license", _BSD_NAMES, _BSD_2 + _BSD_NAMES, _BSD_2 + _BSD_NAMES + _WARRANTY,
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "Mozilla Public License Version 2.0",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    "all-rights-reserved": ("All rights reserved",),
}
#: Stands above many licence texts, so any other licence found in a file goes before it.
RESERVED = "all-rights-reserved"
MIN_COSINE = 0.8
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\.\w+)?$"
_SPDX_TAG = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
_BETWEEN_PARAGRAPHS = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
_COMMENTS = r"(?m)((?:^[ \t]*(?:#|//|/?\*|--|;|%).*\n?){2,})"
_BETWEEN_TERMS = r"[^\p{L}\p{N}.-]+|[.-]+(?=\s|$)"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _BETWEEN_TERMS), lambda t: t != "")


def term_weights(
    files: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES
) -> tuple[dict[str, float], list[tuple[str, dict[str, float]]]]:
    """Inverse document frequency of the templates' terms over all files, and each template's licence and unit vector."""
    spark = files.sparkSession
    rows = spark.createDataFrame([(name, text) for name, texts in templates.items() for text in texts], "name string, text string")
    counted = [(r.name, Counter(r.terms)) for r in rows.select("name", _terms(F.col("text")).alias("terms")).collect()]
    vocabulary = F.lit(sorted({t for _, c in counted for t in c}))
    seen = files.select(F.explode(F.array_append(F.array_intersect(_terms(F.col("text")), vocabulary), F.lit(""))).alias("term"))
    found = {r.term: r["count"] for r in seen.groupBy("term").count().collect()}  # a row per template term
    total = files.count()
    idf = {t: math.log((1 + total) / (1 + found.get(t, 0))) + 1 for _, c in counted for t in c}
    vectors = []
    for name, terms in counted:
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in terms.items()))
        vectors.append((name, {t: n * idf[t] / norm for t, n in terms.items()}))
    return idf, vectors


def needed_terms(idf: Mapping[str, float], vectors: Sequence[tuple[str, Mapping[str, float]]], min_cosine: float) -> list[str]:
    """Rare terms of which every text within ``min_cosine`` of a template has one or more.

    A text without some of a template's terms has at most the cosine that the others leave.
    """
    needed = set()
    for _, vector in vectors:
        left = 1.0
        for term in sorted(vector, key=lambda t: (-idf[t], t)):
            if left < min_cosine**2 - 1e-9:
                break
            needed.add(term)
            left -= vector[term] ** 2
    return sorted(needed)


def _closest_template(
    text: Column, idf: Mapping[str, float], vectors: Sequence[tuple[str, Mapping[str, float]]], min_cosine: float
) -> Column:
    """``granted`` (no mere reservation), ``cosine`` and ``license`` of the template closest to a text, null if none is near."""
    order = sorted(idf)
    place = {t: i for i, t in enumerate(order)}
    vocabulary, needed = F.lit(order), F.lit(needed_terms(idf, vectors, min_cosine))
    weight = F.from_json(F.lit(json.dumps([idf[t] for t in order])), "array<double>")
    dense = [[0.0] * len(order) for _ in vectors]
    for row, (_, vector) in zip(dense, vectors):
        for t, x in vector.items():
            row[place[t]] = x
    table = F.from_json(F.lit(json.dumps([{"license": name, "row": row} for (name, _), row in zip(vectors, dense)])),
                        "array<struct<license: string, row: array<double>>>")

    def weighed(terms: Column) -> Column:
        return F.transform(F.array_intersect(terms, vocabulary), lambda t: F.struct(
            (F.array_position(vocabulary, t) - 1).cast("int").alias("at"),
            F.size(F.filter(terms, lambda x: x == t)).alias("n"),
        ))

    def total(items: Column, value) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda sum_, x: sum_ + value(x))

    def compared(parts: Column) -> Column:
        known = total(parts.own, lambda x: F.pow(x.n * F.get(weight, x["at"]), F.lit(2.0)))
        others = parts.all - total(parts.own, lambda x: x.n.cast("double"))
        scored = F.transform(F.array(F.sqrt(known + others)), lambda norm: F.transform(table, lambda t: F.struct(
            (t.license != RESERVED).alias("granted"),
            (total(parts.own, lambda x: x.n * F.get(weight, x["at"]) * F.get(t.row, x["at"])) / norm).alias("cosine"),
            t.license.alias("license"),
        )))
        return F.array_max(F.filter(F.flatten(scored), lambda found: found.cosine >= min_cosine))

    near = F.filter(F.array(_terms(text)), lambda terms: F.arrays_overlap(terms, needed))
    parts = F.transform(near, lambda terms: F.struct(weighed(terms).alias("own"), F.size(terms).alias("all")))
    return F.get(F.transform(parts, compared), 0)


def own_licenses(
    files: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """``path`` and the ``license`` and ``cosine`` of the closest notice in each file that has one."""
    idf, vectors = term_weights(files, templates)
    name = F.regexp_extract("path", "([^/]*)$", 1)
    whole = F.when(name.rlike(LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    units = F.array_distinct(F.concat(
        F.split("text", "\n"), F.split("text", _BETWEEN_PARAGRAPHS), F.regexp_extract_all("text", F.lit(_COMMENTS), 1), whole
    ))
    tag = F.regexp_replace(F.regexp_extract("text", _SPDX_TAG, 1), r"-only\b|-or-later\b|\+", "")
    named = F.when(tag != "", F.struct(F.lit(True).alias("granted"), F.lit(1.0).alias("cosine"), tag.alias("license")))
    best = F.coalesce(named, F.array_max(F.transform(units, lambda unit: _closest_template(unit, idf, vectors, min_cosine))))
    return files.select("path", best.alias("best")).where("best is not null").select("path", "best.license", "best.cosine")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(
    files: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """``path, license, cosine, license_from`` of every file.

    ``files`` has ``path`` (unique, parts split by ``/``) and ``text``; other columns are
    ignored. ``license_from`` is the file the licence was found in: the file itself, else
    the licence file in the nearest directory above (of several, the closest to its
    template, then the first by path). Without either the three are null, as for a null
    path. A null text has no notice.
    """
    files = files.select("path", "text")
    own = settled(own_licenses(files, templates, min_cosine))
    paths = files.select("path", _directory(F.col("path")).alias("directory"))
    granting = (
        own.where(F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENSE_FILE))
        .groupBy(_directory(F.col("path")).alias("above"))
        .agg(F.min(F.struct((-F.col("cosine")).alias("apart"), "path", "license")).alias("grant"))
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")
    ))
    inherited = (
        paths.select("directory").distinct()
        .select("directory", F.inline(above))
        .join(granting, "above")
        .groupBy("directory")
        .agg(F.max_by("grant", "depth").alias("grant"))
    )
    return (
        paths.join(own, "path", "left").join(inherited, "directory", "left")
        .select(
            "path",
            F.coalesce("license", "grant.license").alias("license"),
            F.coalesce("cosine", -F.col("grant.apart")).alias("cosine"),
            F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("grant.path")).alias("license_from"),
        )
    )
