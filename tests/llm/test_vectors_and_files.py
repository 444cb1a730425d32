"""Searches, shards, archives and licences, against plain versions over all rows."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pytest
from conftest import data_folder
from pyspark.sql import functions as F

from wardline.llm import captures, cross_polytope, hilbert, kdtree, licenses

# --- exact top-k search


def vectors(spark, points):
    return spark.createDataFrame([(i, p) for i, p in enumerate(points)], "id long, point array<long>")


@pytest.mark.parametrize("shard_rows", [16_384, 150])
def test_top_products_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(kdtree, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(kdtree, "QUERY_ROWS", 7)
    points = np.random.default_rng(1).integers(-6, 7, (900, 5))  # small numbers make many ties
    points[300:600] = points[300]
    odd = [None, [], [1, None, 2, 3, 4], [1, 2]]
    rows = vectors(spark, [*points.tolist(), *odd])
    found = kdtree.top_by_inner_product(rows, rows.where("id % 50 = 0"), 5).collect()
    expected = []
    for q in range(0, 900, 50):
        best = sorted((-int(points[i] @ points[q]), i) for i in range(900) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_top_products_of_few_or_no_rows(spark):
    rows = vectors(spark, [[1, 2], [3, 4], None])
    assert sorted(map(tuple, kdtree.top_by_inner_product(rows, rows, 5).collect())) == [(0, 1, 1, 11), (1, 1, 0, 11)]
    assert kdtree.top_by_inner_product(rows.limit(0), rows.limit(0), 5).count() == 0


# --- approximate neighbours


def test_hadamard_transform_is_its_matrix():
    matrix = np.array([[(-1) ** (i & j).bit_count() for j in range(8)] for i in range(8)])
    rows = np.random.default_rng(0).normal(size=(5, 8))
    assert np.allclose(cross_polytope.hadamard(rows), rows @ matrix)


def test_nine_of_ten_neighbours_are_found(spark):
    folder = data_folder("sf0.1")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    table = table[[v is not None and len(v) > 0 and bool(np.isfinite(v.astype(float)).all() and v.any()) for v in table.embedding]]
    ids, points = table.vec_id.to_numpy(), np.stack(table.embedding).astype(float)
    found = cross_polytope.embedding_neighbours(spark, folder).toPandas()
    hits = asked = 0
    for query, rows in found.groupby("query_id"):
        apart = np.sqrt(((points - points[ids == query][0]) ** 2).sum(axis=1))
        assert np.allclose(rows.score, [apart[ids == i][0] for i in rows.vec_id], rtol=1e-12)
        assert sorted(rows["rank"]) == list(range(1, 11))
        best = np.lexsort((ids, apart))
        hits += len(set(ids[best[ids[best] != query][:10]]) & set(rows.vec_id))
        asked += 10
    assert asked == 10 * (ids % 100 == 0).sum()
    assert hits / asked >= 0.9


def test_neighbours_of_odd_vectors(spark):
    odd = [[1.0, 0.0], [1.0, 0.0], [0.9, 0.1], [0.0, 0.0], None, [math.nan, 1.0], [math.inf, 1.0], [None, 1.0], []]
    rows = spark.createDataFrame(list(enumerate(odd)), "id long, point array<double>")
    found = [tuple(r) for r in cross_polytope.nearest(rows, "id = 0 or id > 2", 10).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 0.0), (0, 2, 2, pytest.approx(math.hypot(0.1, 0.1)))]
    assert cross_polytope.nearest(rows.limit(0), "true", 10).count() == 0


def test_queries_far_from_all_others_get_neighbours(spark, monkeypatch):
    monkeypatch.setattr(cross_polytope, "BUCKET_ROWS", 100)
    rng = np.random.default_rng(7)
    points = rng.normal(0, 0.001, (500, 16)) + np.eye(16)[0]
    points[0] = -points[0]  # all others are in one dense cluster on the other side
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, point array<double>")
    found = cross_polytope.nearest(rows, "id = 0", 10).orderBy("rank").collect()
    apart = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    assert [r.vec_id for r in found] == np.argsort(apart, kind="stable")[1:11].tolist()
    few = cross_polytope.nearest(rows.where("id < 8"), "true", 10)
    assert few.count() == 8 * 7


# --- Hilbert shards


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2)])
def test_curve_visits_neighbouring_cells(spark, dims, bits):
    cells = list(itertools.product(range(2**bits), repeat=dims))
    names = [f"b{i}" for i in range(dims)]
    rows = spark.createDataFrame(cells, ", ".join(f"{n} int" for n in names))
    path = [tuple(r)[:dims] for r in sorted(rows.withColumn("at", hilbert.curve_index([F.col(n) for n in names], bits)).collect(), key=lambda r: r["at"])]
    assert len(path) == len(set(path)) == len(cells)
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(path, path[1:]))


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, "hot" if i % 3 else None, None if i % 7 == 0 else i % 50, "clash") for i in range(1003)]
    placed = hilbert.hilbert_shards(spark.createDataFrame(rows, "id long, source string, n long, shard string"), ["source", "n"], "id")
    found = placed.toPandas()
    assert sorted(found.id) == list(range(1003))
    counts = found.groupby("shard").id.count()
    assert list(counts.index) == list(range(24)) and counts.max() - counts.min() <= 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    empty = spark.createDataFrame([], "id long, source string, n long")
    assert hilbert.hilbert_shards(empty, ["source", "n"], "id").count() == 0


def test_shard_files_prune_on_every_column(spark, tmp_path):
    rows = spark.range(4096).select("id", (F.col("id") % 64).alias("a"), F.expr("id div 64").alias("b"))
    hilbert.write_shards(rows, hilbert.hilbert_shards(rows, ["a", "b"], "id", shards=16), "id", str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.count() == 4096
    for column in "ab":
        spans = written.groupBy("shard").agg(F.min(column).alias("low"), F.max(column).alias("high"))
        assert spans.where("low <= 10 and high >= 10").count() <= 8


def test_texts_that_begin_alike_are_told_apart(spark):
    rows = spark.range(1600).select("id", F.format_string("https://site%02d.example", F.col("id") % 16).alias("source"))
    placed = hilbert.hilbert_shards(rows, ["source"], "id", shards=16)
    assert placed.groupBy("shard").agg(F.countDistinct("source").alias("n")).where("n > 1").count() == 0


# --- web archives


def test_archive_gives_every_page_back(spark, tmp_path):
    long = "<p>" + "same content " * 20
    html = [long, long, long + "!", "short", "short", None, "", "ünï\r\n\r\n中文 " * 30, "x" * 300_000]
    urls = ["http://b.example/x?q=1", "https://a.example:80/", None, "", "not a url", "http://[bad", "http://é.example/ü", "http://b.example/x?q=1", "HTTP://B.example/\n"]
    rows = [(i * 10, urls[i], h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = captures.write_archive(captures.with_payloads(pages), str(tmp_path / "a"), block_lines=2)
    found = {r.page_id: r for r in captures.read_captures(pages, index, str(tmp_path / "a")).collect()}
    assert sorted(found) == [r[0] for r in rows]
    for page_id, _, text in rows:
        payload = (text or "").encode()
        assert found[page_id].digest == hashlib.sha256(payload).hexdigest()
        assert found[page_id].record_type == ("revisit" if page_id == 10 else "response")
        assert bytes(found[page_id].payload) == (b"" if page_id == 10 else payload)
    other = spark.createDataFrame([(7, "http://b.example/x?q=1"), (0, "http://zzz.example/")], "page_id long, url string")
    assert captures.read_captures(other, index, str(tmp_path / "a")).count() == 0


def test_page_records_follow_their_payloads(spark):
    folder = data_folder("sf0.01")
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    first = {}
    for page_id, payload in sorted(pages):
        first.setdefault(payload, page_id)
    expected = []
    for page_id, payload in sorted(pages):
        original = first[payload] if len(payload) >= 100 else page_id
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), *(("response", None) if original == page_id else ("revisit", original))))
    assert sorted(map(tuple, captures.page_archive(spark, folder).collect())) == expected


def test_no_pages_give_no_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    index = captures.write_archive(captures.with_payloads(pages), str(tmp_path / "none"))
    assert index.count() == 0
    assert captures.read_captures(pages, index, str(tmp_path / "none")).count() == 0


# --- licences


def test_files_have_their_own_or_the_nearest_licence(spark):
    prose = "A long text about history. " * 40
    files = [
        ("LICENSE", "MIT License\n\nReleased under the MIT License"),
        ("a/LICENSE.txt", "Licensed under the Apache License, Version 2.0"),
        ("a/b/c/file.txt", prose),
        ("a/own.txt", prose + "\n# This work is licensed under the GNU General Public License, version 3.\n" + prose),
        ("top.txt", None),
        ("x/y/empty.txt", ""),
        (None, "text"),
    ]
    found = {r["path"]: (r.license, r.license_from) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "LICENSE": ("MIT", "LICENSE"),
        "a/LICENSE.txt": ("Apache-2.0", "a/LICENSE.txt"),
        "a/b/c/file.txt": ("Apache-2.0", "a/LICENSE.txt"),
        "a/own.txt": ("GPL-3.0", "a/own.txt"),
        "top.txt": ("MIT", "LICENSE"),
        "x/y/empty.txt": ("MIT", "LICENSE"),
        None: (None, None),
    }
    alone = spark.createDataFrame(files[2:3], "path string, text string")
    assert [tuple(r) for r in licenses.scan_licenses(alone).collect()] == [("a/b/c/file.txt", None, None, None)]
    assert licenses.scan_licenses(alone.limit(0)).count() == 0


def test_standard_headers_texts_and_tags_are_known(spark):
    mit = """MIT License

Copyright (c) 2020 Some Name

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
    bsd = """Copyright (c) 2020, Some Name
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    names = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    gpl = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.
"""

    def comment(text: str) -> str:
        return "".join(f"# {line}\n" for line in text.splitlines()) + "\nimport os\n"

    files = {
        "m/LICENSE": (mit, "MIT"),
        "m/below.py": ("import os", "MIT"),
        "m/b3/LICENSE": (bsd + names, "BSD-3-Clause"),
        "m/b2/LICENSE": (bsd, "BSD-2-Clause"),
        "h/mit.py": (comment(mit), "MIT"),
        "h/bsd2.py": (comment(bsd), "BSD-2-Clause"),
        "h/bsd3.py": (comment(bsd + names), "BSD-3-Clause"),
        "h/gpl.py": (comment(gpl), "GPL-2.0"),
        "h/tag.c": ("/* SPDX-License-Identifier: Apache-2.0 */\nint x;", "Apache-2.0"),
        "h/two.c": ("// SPDX-License-Identifier: MIT OR GPL-2.0-or-later\nint x;", "MIT OR GPL-2.0"),
        "h/title/COPYING": ("        GNU GENERAL PUBLIC LICENSE\n           Version 3, 29 June 2007\n\n" + "Other text. " * 50, "GPL-3.0"),
        "h/none.py": ("import os", None),
    }
    rows = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    found = {r["path"]: r.license for r in licenses.scan_licenses(rows).collect()}
    assert found == {path: license for path, (_, license) in files.items()}
