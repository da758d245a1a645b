"""Room-sharing components against a brute-force union-find.

Departments and rooms are made-up names generated for the tests.
"""

import random

from termtally.operators.components import bipartite_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for member, sem, room in edges:
        find(member)
        by_hub.setdefault((sem, room), []).append(member)
    for members in by_hub.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for m in parent:
        groups.setdefault(find(m), []).append(m)
    return {m: min(g) for g in groups.values() for m in g}


def test_long_chain_needs_many_rounds(spark):
    # d09 - d08 - ... - d00 linked through a chain of rooms, plus a loner.
    edges = [(f"d{i:02d}", "S1", f"r{i}") for i in range(10)]
    edges += [(f"d{i + 1:02d}", "S1", f"r{i}") for i in range(9)]
    edges += [("loner", "S2", "r0")]
    df = spark.createDataFrame(edges, "department string, semester string, room string")
    got = {r.department: r.component for r in
           bipartite_components(df, "department", ["semester", "room"]).collect()}
    assert got == _union_find(edges)
    assert got["d09"] == "d00" and got["loner"] == "loner"


def test_random_graphs_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"D{rng.randrange(40)}", f"S{rng.randrange(3)}", f"R{rng.randrange(30)}")
             for _ in range(120)]
    edges += edges[:10]   # repeated rows
    df = spark.createDataFrame(edges, "department string, semester string, room string")
    got = {r.department: r.component for r in
           bipartite_components(df, "department", ["semester", "room"]).collect()}
    assert got == _union_find(edges)
