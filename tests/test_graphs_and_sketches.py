"""Connected components against union-find, reach against exact counts, fan-out order."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_folder, duck
from wardline.operators.components import connected_components
from wardline.plans import identity, reach
from wardline.sources.sinks import write_division_fanout


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components_match_union_find(spark, shape):
    rng = random.Random(7)
    if shape == "chain":
        edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    elif shape == "star":
        edges = [("hub", f"leaf{i:03d}") for i in range(50)] + [("leaf000", "zz")]
    else:
        edges = [(f"v{rng.randrange(120):03d}", f"v{rng.randrange(120):03d}") for _ in range(150)]
    nodes = sorted({n for e in edges for n in e} | {"lonely"})
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "x string, y string"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == _union_find(nodes, edges)


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_identity_clusters_match_union_find(spark, folder_name):
    folder = data_folder(folder_name)
    rows = duck(folder).sql(
        "SELECT DISTINCT file_name, row_no, last_name, first_name, middle_name, birth_year, mkab_number FROM visits"
    ).fetchall()

    def part(v):
        return (v or "").strip(" ").upper()

    nodes, edges = set(), []
    for _f, _r, last, first, middle, year, card in rows:
        name = f"name:{part(last)} {part(first)} {part(middle)}|{'' if year is None else year}"
        nodes.add(name)
        if card is not None:
            nodes.add("card:" + card)
            edges.append((name, "card:" + card))
    roots = _union_find(sorted(nodes), edges)
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    expected = sorted((n.split(":", 1)[0], n.split(":", 1)[1], roots[n], sizes[roots[n]]) for n in nodes)
    got = sorted(tuple(r) for r in identity.patient_identity_clusters(spark, folder).collect())
    assert got == expected


def _exact_reach(folder):
    from wardline.plans.sql_rules import day_first_date, division_of

    return {
        (d, w): n
        for d, w, n in duck(folder).sql(f"""
            SELECT {division_of("unit")}, CAST(date_trunc('week', {day_first_date("issued_on")}) AS DATE),
                   count(DISTINCT upper(person))
            FROM prescriptions WHERE person IS NOT NULL AND {day_first_date("issued_on")} IS NOT NULL
            GROUP BY ALL""").fetchall()
    }


def test_reach_is_exact_for_every_group(spark):
    folder = data_folder("sf0.1")
    got = reach.reach_frame(reach.holder_weeks(spark.read.parquet(os.path.join(folder, "prescriptions.parquet")))).collect()
    assert {(r["division"], r["week_start"]): r["reach"] for r in got} == _exact_reach(folder)


def test_division_fanout_keeps_order_and_drops_division(spark):
    rows = [(f"ОСП {i % 3}", None if i % 7 == 0 else f"u{i % 5}", f"d{i % 4}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "division string, unit string, doctor string, n int")
    path = os.path.join(tempfile.mkdtemp(prefix="wardline-fanout-"), "worklist")
    order = [F.col("unit").asc_nulls_last(), F.col("doctor").asc_nulls_last()]
    write_division_fanout(df, path, order)
    for division in ("ОСП 0", "ОСП 1", "ОСП 2"):
        folder = os.path.join(path, f"division={division}")
        files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
        assert files
        read = []
        for name in files:
            part = spark.read.parquet(os.path.join(folder, name))
            assert "division" not in part.columns
            read.extend((r["unit"], r["doctor"]) for r in part.collect())
        expected = sorted(((u, d) for dv, u, d, _n in rows if dv == division),
                          key=lambda t: (t[0] is None, t[0] or "", t[1]))
        assert read == expected
