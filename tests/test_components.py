"""Connected components of overlapping units against a union-find."""

import os

from pyspark.sql import functions as F

from jobtide.functions.text import posting_key, unit_id
from jobtide.plans import listings, similarity

from helpers import data_root


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    folder = os.path.join(data_root(), "sf0.01")
    prov = listings.provenance_tag(spark, folder).select(
        unit_id(F.col("country"), F.col("category"), F.col("keyword")).alias("u"),
        posting_key(F.col("job_url")).alias("k"),
    ).distinct().collect()
    by_key = {}
    for r in prov:
        by_key.setdefault(r.k, []).append(r.u)
    nodes = {r.u for r in prov}
    pairs = [(us[0], u) for us in by_key.values() for u in us[1:]]
    # Roots are found by code point order, as Spark compares strings.
    want = union_find(pairs, sorted(nodes, key=lambda s: s.encode("utf-8")))
    got = {r.unit_id: r.component for r in similarity.unit_overlap_components(spark, folder).collect()}
    assert set(got) == nodes
    comp_sets = {}
    for n, c in want.items():
        comp_sets.setdefault(c, set()).add(n)
    for members in comp_sets.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        assert {got[m] for m in members} == {smallest}


def test_small_graph(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefgh"], "node string")
    edges = spark.createDataFrame([("h", "g"), ("g", "f"), ("f", "e"), ("b", "c"), ("d", "c")], "src string, dst string")
    got = {r.node: r.component for r in similarity.connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "b", "e": "e", "f": "e", "g": "e", "h": "e"}
