"""Connected components against a search from every vertex."""

from __future__ import annotations

import numpy as np
import pytest

from carepath.operators.graphs import min_label_components


def components(edges: list) -> dict:
    around = {}
    for a, b in edges:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(around):
        waiting = [] if start in found else [start]
        while waiting:
            vertex = waiting.pop()
            if vertex not in found:
                found[vertex] = start
                waiting += around[vertex]
    return found


def scattered(seed: int) -> list:
    return [tuple(map(int, e)) for e in np.random.default_rng(seed).integers(0, 400, (260, 2))]


CASES = {
    "none": [],
    "loops": [(5, 5), (5, 5), (7, 8)],
    "hub with the smallest id": [(0, i) for i in range(1, 500)],
    "hub with the largest id": [(i, 900) for i in range(500)] + [(1000, 1001)],
    "two hubs that share members": [(600, i) for i in range(300)] + [(i, 601) for i in range(299, 590)],
    "chain": [(i, i + 1) for i in range(120)] + [(500, 119)],
    "scattered": scattered(3),
}


@pytest.mark.parametrize("edges", CASES.values(), ids=CASES)
def test_components_match_a_search(spark, edges):
    df = spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    got = [tuple(r) for r in min_label_components(df).collect()]
    assert len(got) == len(dict(got))
    assert dict(got) == components(edges)
