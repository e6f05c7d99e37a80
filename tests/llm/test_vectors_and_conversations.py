"""Hard negatives, near-duplicate vectors and the conversation tree against brute-force versions.

All vectors, labels and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.llm import conversation_trie as ct
from carepath.llm import hard_negatives as hn
from carepath.llm import vector_forest as vf

ODD = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [0.0] * 6]


def clustered(n: int, dims: int, seed: int, spread: float) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((max(1, n // 6), dims))
    return (centres[rng.integers(0, len(centres), n)] + spread * rng.standard_normal((n, dims))).astype("f4").tolist()


# Hard negatives


def expected_negatives(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    used = {(i, lab, tuple(v)) for i, lab, v in rows if i is not None and lab is not None and v and None not in v and np.isfinite(v).all()}
    dims = max((len(v) for *_, v in used), default=0)
    whole = [(i, lab, np.floor(256 * np.pad(np.array(v), (0, dims - len(v))))) for i, lab, v in used]
    out = []
    for a, own, q in whole:
        if a not in anchors:
            continue
        others = sorted((-int(q @ x), i, lab) for i, lab, x in whole if i != a)
        for p_score, p, _ in [o for o in others if o[2] == own][:5]:
            fits = [o for o in others if o[2] != own and 80 * -p_score <= 100 * -o[0] <= 100 * -p_score][:5]
            out += [(a, p, r, i, -p_score, -s) for r, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark):
    rows = [(i, i % 3, v) for i, v in enumerate(clustered(400, 6, 1, 0.4))]
    rows += rows[:5] + [(500 + i, 1, v) for i, v in enumerate(ODD)] + [(600, None, rows[0][2]), (None, 1, rows[0][2])]
    rows += [(700 + i, i % 2, rows[20][2]) for i in range(20)] + [(800, 0, [1.0, 2.0])]  # ties, and a shorter vector
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, embedding array<float>, cell string, n int")
    got = hn.mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected_negatives(rows, {i for i in range(0, 900, 10)})
    assert hn.mine_hard_negatives(df.limit(0), F.col("vec_id") == 0).collect() == []


def test_later_rounds_find_what_the_first_leaves_open(spark):
    # Rows of the anchor's label all lie behind more than a first round of other rows.
    near = [(i, 0, [1.0 + i % 7 / 100, 1.0]) for i in range(1, hn.FIRST_ROUND + 500)]
    far = [(20_000 + i, 1, [-1.0, -2.0 - i]) for i in range(9)]
    rows = [(0, 1, [1.0, 1.0]), *near, *far, (30_000, 1, [0.6, 0.9])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = hn.mine_hard_negatives(df, F.col("vec_id") == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected_negatives([(i, lab, np.float32(v).tolist()) for i, lab, v in rows], {0})


def test_heap_visits_cells_by_falling_bound():
    rng = np.random.default_rng(5)
    books, radii = (rng.standard_normal((9, 3)), rng.standard_normal((7, 4))), (rng.random(9), rng.random(7))
    index = hn.MultiIndex(books, {c: 2 for c in range(63) if c % 4}, radii)
    q = rng.standard_normal(7)
    bound = {i * 7 + j: q[:3] @ books[0][i] + np.linalg.norm(q[:3]) * radii[0][i] + q[3:] @ books[1][j] + np.linalg.norm(q[3:]) * radii[1][j]
             for i in range(9) for j in range(7)}
    order = sorted(index.cells, key=lambda c: -bound[c])
    assert list(index.visits(q, -np.inf, 0, 1000)) == order
    assert list(index.visits(q, -np.inf, 0, 20)) + list(index.visits(q, -np.inf, 20, 1000)) == order
    assert list(index.visits(q, 0.5, 0, 1000)) == [c for c in order if bound[c] >= 0.5]


# Near-duplicate vectors


def expected_groups(rows: list[tuple], least: float) -> list[tuple]:
    rows = list(dict.fromkeys((i, None if v is None else tuple(map(str, v))) for i, v in rows))
    vectors = [None if v is None or not v or "None" in v else np.array(v, dtype=float) for _, v in rows]
    vectors = [v / np.linalg.norm(v) if v is not None and np.isfinite(v).all() and v.any() else None for v in vectors]
    links = [[j for j, w in enumerate(vectors) if j != i and v is not None and w is not None and v @ w >= least] for i, v in enumerate(vectors)]
    out = []
    for i, (vec_id, _) in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - reached
            reached |= new
            todo += new
        first = min(rows[j][0] for j in reached)
        out.append((vec_id, len(links[i]), first, vec_id == first))
    return sorted(out)


def test_vector_groups_equal_brute_force(spark):
    rows = [(i, v) for i, v in enumerate(clustered(500, 6, 2, 0.25))]
    rows += rows[:5] + [(600 + i, v) for i, v in enumerate(ODD)] + [(700 + i, rows[7][1]) for i in range(30)] + [(3, rows[9][1])]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, c int, v int")
    got = vf.near_duplicate_vectors(df)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(tuple(r) for r in got.collect()) == expected_groups(rows, 0.9)
    assert vf.near_duplicate_vectors(df.limit(0)).collect() == []


def test_forest_finds_close_pairs_among_many_vectors(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((20_000, 32))
    x[10_000:] = x[:10_000] + 0.3 * rng.standard_normal((10_000, 32))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.astype("f4").tolist())], "vec_id long, embedding array<float>")
    found = {r[0] for r in vf.near_duplicate_vectors(df).where("n_links > 0").collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = np.flatnonzero((unit[:10_000] * unit[10_000:]).sum(axis=1) >= 0.9)
    assert len(close) > 9_000 and np.mean([i in found for i in close]) > 0.98


def test_large_group_of_near_copies_is_counted_whole(spark):
    rng = np.random.default_rng(9)
    n = vf.BLOCK + 900
    x = np.ones((n, 16)) + 0.15 * rng.standard_normal((n, 16))
    x[:40] += 0.35 * rng.standard_normal((40, 16))  # outer members
    x = x.astype("f4")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    unit = x / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = dict(vf.near_duplicate_vectors(df).select("vec_id", "n_links").collect())
    assert [got[i] for i in range(n)] == want.tolist() and want.min() < n - 1


# Conversation tree


def expected_nodes(rows: list[tuple], turnless: tuple = ()) -> list[tuple]:
    turns = defaultdict(list)
    for c, t, role, text in rows:
        turns[c].append(((t is not None, t or 0, role or "", text or ""), (role or "", text or "")))
    paths = [(c, tuple(x for _, x in sorted(v))) for c, v in turns.items() if c is not None] + [(c, ()) for c in turnless]
    members, kids = defaultdict(list), defaultdict(set)
    for c, path in paths:
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                kids[path[:d - 1]].add(path[:d])

    def leaves(p):
        return sum(map(leaves, kids[p])) or 1

    def saved(p):
        return sum(map(saved, kids[p])) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)

    ends = lambda p: ",".join(map(str, sorted(c for c, path in paths if path == p)))
    return sorted(((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(kids[p]), leaves(p), saved(p),
                    hashlib.sha256(ends(p).encode()).hexdigest()) for p, m in list(members.items())), key=str)


@pytest.fixture(scope="module")
def chats() -> list[tuple]:
    rng = random.Random(6)
    rows = [(c, t, ("user", "bot")[t % 2], rng.choice("aébc") * 3) for c in range(300) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "same") for c in range(1000, 1400) for t in range(3)]  # many copies over several shards
    rows += [(2000, t, "user", str(t)) for t in range(400)]  # a long conversation
    return rows + rows[:9] + [(3000, None, None, None), (3000, 0, "user", None), (3000, 0, "bot", ""), (None, 1, "user", "x"), (3001, None, "", "")]


def test_conversation_tree_equals_brute_force(spark, chats):
    df = spark.createDataFrame([(*r, 1) for r in chats], "conv_id long, turn long, role string, text string, shard int").repartition(7)
    lists = ct.turn_lists(df)
    lists = lists.unionByName(spark.createDataFrame([(4000, None)], f"conv_id long, turns array<{ct.TURN}>"))
    got = ct.prefix_tree(lists)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected_nodes(chats, (4000,))
    assert ct.prefix_tree(lists.limit(0)).collect() == []


def test_ternary_tree_is_balanced_and_finds_its_sequences():
    tree = ct.TernaryTree()
    order = list(ct.middle_first(1000))
    assert sorted(order) == list(range(1000))
    nodes = {i: tree.insert([i, 7]) for i in order}
    assert all(tree.insert([i, 7]) == node for i, node in nodes.items()) and len(tree.symbol) == 2001

    def height(node):
        return 1 + max(height(tree.less[node]), height(tree.more[node])) if node else 0

    assert height(tree.next[0]) == 10
