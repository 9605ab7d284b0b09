"""Searches over made-up graphs with circles, hot nodes and chains, against plain breadth-first searches."""

import random
from collections import deque

import pytest

from ocelot.operators.graphs import nearest_of_each_kind, reachable


def distances(links, start):
    near, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for other in links.get(node, ()):
            if other not in near:
                near[other] = near[node] + 1
                queue.append(other)
    return near


@pytest.mark.parametrize("shape", ["circles", "chain", "hot", "none"])
def test_reachable_equals_a_search_from_each_node(spark, shape):
    draw = random.Random(4)
    pairs = {
        "circles": [(draw.randrange(40), draw.randrange(40)) for _ in range(55)] * 2 + [(1, 1), (None, 3), (5, None), (2, 3), (3, 2)],
        "chain": [(k, k + 1) for k in range(37)] + [(37, 0), (50, 51)],
        "hot": [(k, 0) for k in range(1, 200)] + [(0, 500), (500, 501), (7, 501)],
        "none": [(None, None), (4, 4)],
    }[shape]
    links = {}
    for a, b in pairs:
        if a is not None and b is not None:
            links.setdefault(a, set()).add(b)
    want = {(a, b, n) for a in links for b, n in distances(links, a).items() if a != b}
    got = [tuple(r) for r in reachable(spark.createDataFrame(pairs, "source long, target long")).collect()]
    assert len(got) == len(want) and set(got) == want


def test_nearest_of_each_kind_equals_a_search_by_rule(spark):
    draw = random.Random(8)
    kinds = {f"{kind}{k}": kind for kind in "abcde" for k in range(12)}
    groups = {g: draw.sample(sorted(kinds), draw.randrange(1, 4)) for g in range(45)}
    # a hot start node, which a third of the groups hold
    groups |= {100 + g: ["a0", f"b{g % 12}"] for g in range(24)}
    want = set()
    for start in (n for n in kinds if n[0] == "a" and any(n in members for members in groups.values())):
        found, frontier, distance = {start: 0}, {start}, 0
        while frontier:
            met, distance = {kinds[n] for n in found}, distance + 1
            frontier = {n for members in groups.values() if frontier & set(members) for n in members if kinds[n] not in met}
            found |= dict.fromkeys(frontier, distance)
        want |= {(start, n, kinds[n], d) for n, d in found.items()}
    rows = spark.createDataFrame([(g, n, kinds[n]) for g, members in groups.items() for n in members], "group_id long, node string, kind string")
    got = nearest_of_each_kind(rows, rows.where("kind = 'a'").select("node", "kind").distinct()).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want and max(d for *_, d in want) >= 3
