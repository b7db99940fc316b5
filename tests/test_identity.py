"""Supplier identity groups against a brute-force union-find."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import types as T

from supplylens import jobs, schemas
from supplylens.operators.graph import connected_components
from supplylens.plans.identity import supplier_identity_resolution


def _norm(name):
    if name is None:
        return None
    collapsed = " ".join(part for part in name.strip(" ").split(" ") if part != "")
    return unicodedata.normalize("NFC", collapsed.upper())


def brute_force(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    tagged = []
    for code, name in set(pairs):
        cn = "0" + code if code not in (None, "") else None
        norm = _norm(name)
        nn = "1" + norm if norm not in (None, "") else None
        if cn is None and nn is None:
            continue
        for node in (cn, nn):
            if node is not None:
                find(node)
        if cn and nn:
            union(cn, nn)
        tagged.append((code, name, cn or nn))
    sizes = {}
    for node in list(parent):
        sizes[find(node)] = sizes.get(find(node), 0) + 1
    return sorted(((c, n, find(a)[1:], sizes[find(a)]) for c, n, a in tagged), key=str)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_union_find(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = sorted((tuple(r) for r in jobs.supplier_identity_resolution(spark, base).collect()), key=str)
    quotes = spark.read.schema(schemas.QUOTE_LINES).parquet(f"{base}/quote_lines.parquet")
    pairs = [(r[0], r[1]) for r in quotes.select("supplier_code", "supplier_name").distinct().collect()]
    assert got == brute_force(pairs)


def test_long_chain_needs_several_passes(spark):
    # A path a1 - n1 - a2 - n2 - ... where only neighbours share a line.
    rows = []
    for i in range(40):
        rows.append((f"F{i:05d}", f"name {i}"))
        rows.append((f"F{i + 1:05d}", f"name {i}"))
    schema = T.StructType([T.StructField("supplier_code", T.StringType()), T.StructField("supplier_name", T.StringType())])
    out = supplier_identity_resolution(spark.createDataFrame(rows, schema)).collect()
    assert {r["entity"] for r in out} == {"F00000"}
    assert {r["members"] for r in out} == {81}


def test_components_of_small_graph(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d"), ("g", "g")], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f", "g": "g"}


def test_spacing_and_case_variants_join_one_supplier(spark):
    # Made-up supplier spellings: same company, different spacing and case.
    rows = [(None, "Acme  Ltda "), ("F00001", "ACME LTDA"), ("", "acme ltda"), (None, "   "), (None, None)]
    schema = T.StructType([T.StructField("supplier_code", T.StringType()), T.StructField("supplier_name", T.StringType())])
    out = {(r["supplier_code"], r["supplier_name"]): (r["entity"], r["members"])
           for r in supplier_identity_resolution(spark.createDataFrame(rows, schema)).collect()}
    assert out == {
        (None, "Acme  Ltda "): ("F00001", 2),
        ("F00001", "ACME LTDA"): ("F00001", 2),
        ("", "acme ltda"): ("F00001", 2),
    }


def test_components_with_numeric_ids(spark):
    nodes = spark.createDataFrame([(n,) for n in range(1, 8)], "node bigint")
    edges = spark.createDataFrame([(2, 1), (3, 2), (5, 4)], "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7}
