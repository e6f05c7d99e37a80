"""Near-duplicate vectors, found with a forest of random-projection trees.

Each tree cuts the vectors in two along a random direction, again and again,
until few are left. Vectors close to a cut go to both sides, so a close pair
is rarely parted, and a pair that one tree parts meets in another. Vectors are
compared within the leaves only; links that hold are united into groups.

The upper cuts come from a bounded sample and send every vector to the tasks
of all trees; each task cuts on by itself. Exact copies are one vector with a
count from the start. Links are then counted exactly within each group:
vectors within half the linking angle of the group's centre are linked to one
another without a comparison, so that even a huge group of near copies needs
only its few outer members compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.vectors import matrix, usable
from carepath.operators.graphs import min_label_components
from carepath.session import checkpoint_dir
from carepath.sources.tables import load

LEAST_COSINE = 0.9
#: Vectors that are compared with one another at once.
LEAF = 1024
#: Vectors that a task gets from one tree, and the most cuts above that: 2 ** 12 tasks a tree.
TASK_VECTORS = 8192
UPPER_CUTS = 12
#: Share of a node's vectors on either side of a cut that go to both sides.
SPILL = 0.05
#: Sampled vectors for each node that the upper cuts end in.
SAMPLE = 64
#: Members of a group that one task compares with each other.
BLOCK = 4096


def direction(tree: int, level: int, dims: int) -> np.ndarray:
    """The direction along which a tree cuts at a level."""
    return np.random.default_rng([tree, level]).standard_normal(dims)


def fit_cuts(x: np.ndarray, tree: int, levels: int) -> np.ndarray:
    """(low, high) for each upper node, numbered from 1 with children 2n and 2n + 1."""
    cuts = np.zeros((2 ** levels, 2))
    nodes = {1: x}
    for level in range(levels):
        below = {}
        for node, rows in nodes.items():
            if len(rows):
                along = rows @ direction(tree, level, x.shape[1])
                cuts[node] = low, high = np.quantile(along, [0.5 - SPILL, 0.5 + SPILL])
                below[2 * node], below[2 * node + 1] = rows[along <= high], rows[along >= low]
        nodes = below
    return cuts


def upper_nodes(x: np.ndarray, tree: int, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, node) for every node below the upper cuts that a vector reaches."""
    rows, nodes = np.arange(len(x)), np.ones(len(x), dtype=np.int64)
    for level in range(len(cuts).bit_length() - 1):
        along = (x @ direction(tree, level, x.shape[1]))[rows]
        left, right = along <= cuts[nodes, 1], along >= cuts[nodes, 0]
        rows, nodes = np.append(rows[left], rows[right]), np.append(2 * nodes[left], 2 * nodes[right] + 1)
    return rows, nodes


def leaves(x: np.ndarray, seed: int) -> Iterator[np.ndarray]:
    """Row numbers of each leaf, cutting on until at most ``LEAF`` vectors are left."""
    rng = np.random.default_rng(seed)
    waiting = [np.arange(len(x))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF:
            yield rows
            continue
        order = rows[np.argsort(x[rows] @ rng.standard_normal(x.shape[1]), kind="stable")]
        half, both = len(rows) // 2, int(len(rows) * SPILL)
        waiting += [order[:half + both], order[half - both:]]


def leaf_links(x: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row of a leaf that has links, with the first row it is connected to."""
    near = x @ x.T >= least
    linked = np.flatnonzero(near.sum(axis=1) > 1)
    near = near[np.ix_(linked, linked)]
    first = np.arange(len(linked))
    while len(linked):
        lower = np.where(near, first, len(linked)).min(axis=1)
        if (lower == first).all():
            break
        first = lower
    return linked, linked[first]


def _unit(lists: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    x = matrix(lists, dims)
    x /= np.abs(x).max(axis=1, initial=0, keepdims=True)  # keeps squares of tiny and huge components in range
    return x / np.sqrt(np.square(x).sum(axis=1, keepdims=True))


def forest_links(vectors: DataFrame, n: int, dims: int, least: float, trees: int) -> DataFrame:
    """Links (a, b) that connect what the leaves of all trees find similar; ``vectors`` has ``c`` and ``v``."""
    levels = min(UPPER_CUTS, max(0, int(np.ceil(np.log2(max(n, 1) / TASK_VECTORS)))))
    cuts = {tree: np.zeros((1, 2)) for tree in range(trees)}
    if levels:
        def fit(key: tuple, sample: pa.Table) -> pa.Table:
            tree = key[0].as_py()
            return pa.table({"tree": [tree], "cuts": [fit_cuts(_unit(sample.column("v"), dims), tree, levels).ravel()]})

        sample = vectors.sample(min(1.0, SAMPLE * 2 ** levels / n), seed=5).select(
            F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), "v")
        # At most 2 ** 12 pairs of numbers a tree.
        fitted = sample.groupBy("tree").applyInArrow(fit, "tree long, cuts array<double>").collect()
        cuts = {r["tree"]: np.array(r["cuts"]).reshape(-1, 2) for r in fitted}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _unit(batch.column("v"), dims)
            for tree, own in cuts.items():
                rows, nodes = upper_nodes(x, tree, own)
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), tree), pa.int32()), pa.array(nodes), taken.column("c"), taken.column("v")],
                    ["tree", "node", "c", "v"])

    def compare(key: tuple, held: pa.Table) -> pa.Table:
        x, c = _unit(held.column("v"), dims), held.column("c").to_numpy()
        a, b = [c[:0]], [c[:0]]
        for rows in leaves(x, key[0].as_py()):
            linked, first = leaf_links(x[rows], least)
            a.append(c[rows[linked]])
            b.append(c[rows[first]])
        links = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
        return pa.table({"a": links[0], "b": links[1]})

    kind = vectors.schema["v"].dataType.simpleString()
    dealt = vectors.select("c", "v").mapInArrow(deal, f"tree int, node long, c long, v {kind}")
    return dealt.groupBy("tree", "node").applyInArrow(compare, "a long, b long")


def _with_centres(members: DataFrame, dims: int) -> DataFrame:
    """Members with ``core``: within half the linking angle of their group's mean vector."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, at = np.unique(batch.column("g").to_numpy(), return_inverse=True)
            sums = np.zeros((len(groups), dims))
            np.add.at(sums, at, _unit(batch.column("v"), dims))
            yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array(list(sums), pa.list_(pa.float64()))], ["g", "s"])

    def total(key: tuple, sums: pa.Table) -> pa.Table:
        return pa.table({"g": [key[0].as_py()], "centre": [matrix(sums.column("s"), dims).sum(axis=0)]})

    centres = members.select("g", "v").mapInArrow(add, "g long, s array<double>").groupBy("g").applyInArrow(total, "g long, centre array<double>")
    return members.join(centres, "g")


def link_counts(members: DataFrame, dims: int, least: float) -> DataFrame:
    """``c``, ``n_links`` and ``component_id`` of every member of a group.

    ``members`` has group ``g``, vector ``c``, its ``copies``, smallest id
    ``first_id`` and components ``v``.
    """
    within = np.sqrt((1 + least) / 2) + 1e-9  # cosine of half the linking angle, rounded to the safe side

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = (_unit(batch.column("v"), dims) * _unit(batch.column("centre"), dims)).sum(axis=1) >= within
            yield batch.drop_columns(["centre"]).append_column("core", pa.array(near))

    kind = members.schema["v"].dataType.simpleString()
    placed = _with_centres(members, dims).select("g", "c", "copies", "first_id", "v", "centre").mapInArrow(
        place, f"g long, c long, copies long, first_id long, v {kind}, core boolean").checkpoint()
    groups = placed.groupBy("g").agg(
        F.min("first_id").alias("component_id"),
        F.coalesce(F.sum(F.when(F.col("core"), F.col("copies"))), F.lit(0)).alias("core_copies"),
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"),
        F.ceil(F.count_if(~F.col("core")) / BLOCK).alias("outer_blocks"))
    known = placed.join(groups, "g")

    # Outer members meet all members of their group, block by block.
    met = known.where("outer_blocks > 0")
    number = lambda n: F.pmod(F.xxhash64("c"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    inside = met.select("g", number(F.col("blocks")).alias("i"), every("outer_blocks").alias("o"), "c", "copies", "core", "v")
    outside = met.where("NOT core").select(
        F.col("g").alias("outer_g"), every("blocks").alias("outer_i"), number(F.col("outer_blocks")).alias("outer_o"),
        F.col("c").alias("outer_c"), F.col("copies").alias("outer_copies"), F.col("v").alias("outer_v"))

    def compare(members: pa.Table, outer: pa.Table) -> pa.Table:
        if not len(members) or not len(outer):
            return pa.table({"c": pa.array([], pa.int64()), "linked": pa.array([], pa.int64())})
        a, b = members.column("c").to_numpy(), outer.column("outer_c").to_numpy()
        near = (_unit(members.column("v"), dims) @ _unit(outer.column("outer_v"), dims).T >= least) & (a[:, None] != b)
        core = members.column("core").to_numpy(zero_copy_only=False)
        return pa.table({"c": np.append(a[core], b),
                         "linked": np.append(near[core] @ outer.column("outer_copies").to_numpy(), members.column("copies").to_numpy() @ near)})

    linked = inside.groupBy("g", "i", "o").cogroup(outside.groupBy("outer_g", "outer_i", "outer_o")).applyInArrow(
        compare, "c long, linked long").groupBy("c").agg(F.sum("linked").alias("linked"))
    certain = F.when(F.col("core"), F.col("core_copies") - F.col("copies")).otherwise(0)
    return known.join(linked, "c", "left").select(
        "c", (F.col("copies") - 1 + certain + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id")


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE, trees: int | None = None) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``least``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per vector:
    ``vec_id``; ``n_links``, the number of other vectors linked to it;
    ``component_id``, the smallest ``vec_id`` that links lead to, itself
    included; and ``kept``, true for that one vector of each group. A pair is
    missed only when every tree parts it; more ``trees`` miss fewer pairs (by
    default 4, and one more for every 32-fold number of vectors). Null, empty
    and zero vectors and those with null or non-finite components link with
    nothing. Rows equal in id and vector count once; equal ids with other
    vectors are vectors of their own. Vectors of unequal length compare as if
    filled up with zeros. An empty table gives an empty result; other columns
    are ignored.
    """
    checkpoint_dir(vectors.sparkSession)
    counts = usable() & F.exists("embedding", lambda x: x != 0)
    keyed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(counts, F.col("embedding")).alias("v"))
    key = [F.xxhash64("v").alias("h1"), F.xxhash64(F.lit(1), F.col("v")).alias("h2")]
    copies = keyed.where("v IS NOT NULL").select("vec_id", *key, "v").groupBy("h1", "h2").agg(
        F.count_distinct(F.struct("vec_id")).alias("copies"), F.min("vec_id").alias("first_id"), F.first("v").alias("v"))
    different = copies.withColumn("c", F.monotonically_increasing_id()).checkpoint()
    n, dims = different.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    trees = trees or 4 + max(0, int(np.log2(max(n, 1) / LEAF))) // 5
    links = forest_links(different, n, dims or 0, least, trees)
    groups = min_label_components(links, vertex="c", label="g")
    counted = link_counts(groups.join(different, "c").select("g", "c", "copies", "first_id", "v"), dims or 0, least)
    of_vector = different.select("c", "h1", "h2", "copies", "first_id").join(counted, "c", "left").select(
        "h1", "h2", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    found = keyed.where("v IS NOT NULL").select("vec_id", *key).distinct().join(of_vector, ["h1", "h2"])
    alone = keyed.where("v IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")).distinct()
    return found.select("vec_id", "n_links", "component_id").unionByName(alone).withColumn("kept", F.expr("vec_id <=> component_id"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(load(spark, tables_dir, "embeddings"))
