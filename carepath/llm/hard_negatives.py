"""Hard negatives for contrastive training, mined exactly with an inverted multi-index.

A hard negative carries another label than its anchor but scores almost as
high as a positive. Vectors are cut into halves, each half has a codebook, and
a pair of codewords is a cell. What a cell's vectors can score at most with an
anchor is the sum of two half bounds: the codeword's score plus the half's
length times the codeword's radius. A heap therefore visits the cells of every
anchor from the best bound down, without listing them all. An anchor stops
once the next bound can't reach into any of its windows of wanted scores.

Anchors visit cells in rounds, each up to sixteen times as many vectors as the
one before; most stop early. Cells are read where they lie and both sides of a
large cell are dealt over several tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.vectors import matrix, usable
from carepath.session import checkpoint_dir

SCALE = 256
#: Vectors that codebooks learn from, codewords of each half at most, and vectors of an average cell below that.
SAMPLE = 32_768
CODEWORDS = 256
CELL = 1024
#: Vectors that an anchor visits in the first round.
FIRST_ROUND = 8192
ROUND_GROWTH = 16
#: Vectors and anchors of a cell that meet in one task.
BLOCK = 8192
LEAST, MOST = -2**63, 2**63 - 1


def whole(lists: pa.ChunkedArray | pa.Array, dims: int, scale: int) -> np.ndarray:
    """Components as whole numbers, floor(scale * x), held in doubles."""
    return np.floor(matrix(lists, dims) * scale)


def fit_codebook(x: np.ndarray, size: int, steps: int = 10) -> np.ndarray:
    """Codewords of half vectors: means of the vectors nearest to them."""
    words = x[np.random.default_rng(3).permutation(len(x))[:size]]
    for _ in range(steps):
        near = nearest(x, words)
        counts = np.bincount(near, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, near, x)
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return words


def nearest(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (np.square(words).sum(axis=1) - 2 * x @ words.T).argmin(axis=1)


class MultiIndex:
    """Codebooks, radii and the number of vectors in each cell; small whatever the number of vectors."""

    def __init__(self, books: tuple[np.ndarray, np.ndarray], cells: dict[int, int], radii: tuple[np.ndarray, np.ndarray]):
        self.books, self.cells, self.radii = books, cells, radii

    def visits(self, query: np.ndarray, least: float, begin: int, end: int) -> Iterator[int]:
        """Cells in the order of their bounds, from ``begin`` to ``end`` vectors, while they can score ``least``."""
        cut = self.books[0].shape[1]
        bounds = [words @ half + np.sqrt(half @ half) * radius
                  for words, half, radius in zip(self.books, (query[:cut], query[cut:]), self.radii)]
        order = [np.argsort(-b, kind="stable") for b in bounds]
        best = [b[o] for b, o in zip(bounds, order)]
        slack = 1e-6 + 1e-9 * (np.abs(best[0]).max() + np.abs(best[1]).max())
        heap, seen, passed = [(-best[0][0] - best[1][0], 0, 0)], {(0, 0)}, 0
        while heap and passed < end:
            bound, i, j = heapq.heappop(heap)
            if slack - bound < least:
                return
            cell = int(order[0][i]) * len(order[1]) + int(order[1][j])
            if cell in self.cells:
                if passed >= begin:
                    yield cell
                passed += self.cells[cell]
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(order[0]) and b < len(order[1]) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (-best[0][a] - best[1][b], a, b))


def best_in_window(scores: np.ndarray, ids: np.ndarray, low: int, high: int, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores from ``low`` to ``high``; ties go to smaller ids."""
    found = np.flatnonzero((scores >= low) & (scores <= high))
    if len(found) > top:
        found = found[scores[found] >= np.partition(scores[found], -top)[-top]]
    return found[np.lexsort((ids[found], -scores[found]))[:top]]


def _build(rows: DataFrame, scale: int) -> tuple[DataFrame, MultiIndex, int, int]:
    """Rows with their ``cell``, the index over them, their number and dimensions."""
    n, dims = rows.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    dims = dims or 1
    size = int(min(CODEWORDS, max(2, round((n / CELL) ** 0.5))))
    cut = dims // 2
    sample = rows.select("v").sample(min(1.0, SAMPLE / max(n, 1)), seed=7).toArrow()
    x = whole(sample.column("v"), dims, scale) if len(sample) else np.zeros((1, dims))
    books = fit_codebook(x[:, :cut], size), fit_codebook(x[:, cut:], size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole(batch.column("v"), dims, scale)
            halves = x[:, :cut], x[:, cut:]
            words = [nearest(h, b) for h, b in zip(halves, books)]
            away = [np.sqrt(np.square(h - b[w]).sum(axis=1)) for h, b, w in zip(halves, books, words)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(words[0] * len(books[1]) + words[1]), pa.array(away[0]), pa.array(away[1])],
                [*batch.schema.names, "cell", "away1", "away2"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    placed = rows.mapInArrow(place, f"{fields}, cell long, away1 double, away2 double").checkpoint()
    radii = np.zeros(len(books[0])), np.zeros(len(books[1]))
    cells = {}
    # At most CODEWORDS ** 2 rows.
    for cell, count, away1, away2 in placed.groupBy("cell").agg(F.count(F.lit(1)), F.max("away1"), F.max("away2")).collect():
        cells[cell] = count
        i, j = divmod(cell, len(books[1]))
        radii[0][i], radii[1][j] = max(radii[0][i], away1), max(radii[1][j], away2)
    return placed.drop("away1", "away2"), MultiIndex(books, cells, radii), n, dims


def _search(placed: DataFrame, index: MultiIndex, n: int, dims: int, asked: DataFrame, same_label: bool, top: int,
            scale: int) -> DataFrame:
    """The ``top`` best rows in each window of each anchor: ``anchor_id, ask, vec_id, score``.

    ``asked`` has ``anchor_id, label, v`` and arrays ``lows`` and ``highs``,
    one window for each place ``ask``.
    """
    spark = asked.sparkSession
    kind = placed.schema["v"].dataType.simpleString()
    ask_fields = f"anchor_id long, label long, v {kind}, lows array<long>, highs array<long>"
    best = spark.createDataFrame([], "anchor_id long, ask int, vec_id long, score long")
    begin, end = 0, FIRST_ROUND
    while begin < n:
        def visit(batches: Iterator[pa.RecordBatch], begin: int = begin, end: int = end) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, cells = [], []
                lows = batch.column("lows").to_pylist()
                for i, query in enumerate(whole(batch.column("v"), dims, scale)):
                    own = list(index.visits(query, min(lows[i]), begin, end)) if lows[i] else []
                    rows += [i] * len(own)
                    cells += own
                taken = batch.take(pa.array(rows, pa.int64()))
                yield taken.append_column("cell", pa.array(cells, pa.int64()))

        visits = asked.mapInArrow(visit, f"{ask_fields}, cell long").checkpoint()
        # At most CODEWORDS ** 2 rows, so the plan is small enough to send everywhere.
        plan = [(c, -(-index.cells[c] // BLOCK), -(-k // BLOCK)) for c, k in visits.groupBy("cell").count().collect()]
        if not plan:
            break
        blocks = F.broadcast(spark.createDataFrame(plan, "cell long, row_blocks long, ask_blocks long"))
        own = lambda c, number: F.pmod(F.xxhash64(c), F.col(number))
        every = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))
        held = placed.join(blocks, "cell").select("cell", own("vec_id", "row_blocks").alias("i"), every("ask_blocks").alias("j"), "vec_id", "label", "v")
        asking = visits.join(blocks, "cell").select("cell", every("row_blocks").alias("i"), own("anchor_id", "ask_blocks").alias("j"), *asked.columns)

        def score(held: pa.Table, asking: pa.Table) -> pa.Table:
            out: dict[str, list] = {"anchor_id": [], "ask": [], "vec_id": [], "score": []}
            if len(held) and len(asking):
                x, ids, labels = whole(held.column("v"), dims, scale), held.column("vec_id").to_numpy(), held.column("label").to_numpy()
                if np.abs(x).max() ** 2 * dims >= 2**52:
                    x = x.astype(np.int64)  # doubles would round such sums
                anchors, own_labels = asking.column("anchor_id").to_numpy(), asking.column("label").to_numpy()
                lows, highs = asking.column("lows").to_pylist(), asking.column("highs").to_pylist()
                queries = whole(asking.column("v"), dims, scale).astype(x.dtype)
                for start in range(0, len(queries), 512):
                    block = (queries[start:start + 512] @ x.T).astype(np.int64)
                    for i, scores in enumerate(block, start):
                        fits = np.flatnonzero(((labels == own_labels[i]) == same_label) & (ids != anchors[i]))
                        for ask, (low, high) in enumerate(zip(lows[i], highs[i])):
                            found = fits[best_in_window(scores[fits], ids[fits], low, high, top)]
                            out["anchor_id"] += [anchors[i]] * len(found)
                            out["ask"] += [ask] * len(found)
                            out["vec_id"] += ids[found].tolist()
                            out["score"] += scores[found].tolist()
            return pa.table({k: pa.array(v, pa.int32() if k == "ask" else pa.int64()) for k, v in out.items()})

        found = held.groupBy("cell", "i", "j").cogroup(asking.groupBy("cell", "i", "j")).applyInArrow(score, best.schema)
        w = Window.partitionBy("anchor_id", "ask").orderBy(F.desc("score"), "vec_id")
        best = best.unionByName(found).withColumn("r", F.row_number().over(w)).where(F.col("r") <= top).drop("r").checkpoint()
        # A full window needs nothing below its last score any more.
        full = best.groupBy("anchor_id", "ask").agg(F.count(F.lit(1)).alias("k"), F.min("score").alias("least")).where(F.col("k") == top)
        full = full.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("ask", "least"))).alias("least"))
        asked = asked.join(full, "anchor_id", "left").withColumn(
            "lows", F.expr("transform(lows, (low, i) -> greatest(low, least[i]))")).drop("least").checkpoint()
        begin, end = end, end * ROUND_GROWTH
    return best


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        window: tuple[int, int] = (80, 100), scale: int = SCALE) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` for which ``anchors`` is true.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. The score of two
    rows is the inner product of their components as whole numbers,
    floor(scale * x). An anchor's positives are the ``positives`` best rows of
    its label. For each of them, the ``negatives`` best rows of other labels
    are returned whose score is within ``window`` percent of the positive's:
    ``anchor_id, positive_id, rank`` (from 1)``, negative_id, positive_score,
    negative_score``. Ties go to the smaller id. Fewer rows come back where
    fewer fit. Rows with a null id or label take no part, nor do null or empty
    vectors and those with null or non-finite components. Identical rows count
    once, and rows with the anchor's id are not its partners. Shorter vectors
    count as filled up with zeros; scores must fit 64 bits. An empty table
    gives an empty result.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.where(usable() & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").alias("v"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")).distinct()
    placed, index, n, dims = _build(rows, scale)
    chosen = placed.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "v")
    rows = placed.select("cell", "vec_id", "label", "v")
    open_window = [F.array(F.lit(bound)).alias(name) for bound, name in ((LEAST, "lows"), (MOST, "highs"))]
    w = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positive = _search(rows, index, n, dims, chosen.select("*", *open_window), True, positives, scale).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.row_number().over(w) - 1).alias("ask")).checkpoint()
    low, high = window
    bound = lambda percent, round_to: f"CAST({round_to}({percent} * CAST(x.positive_score AS DECIMAL(20)) / 100) AS LONG)"
    lows, highs = bound(low, "ceil"), bound(high, "floor")
    # Nothing lies between 80 and 100 percent of a negative score; such a window asks for no visits.
    windows = positive.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("ask", "positive_score"))).alias("p")).select(
        "anchor_id", F.expr(f"transform(p, x -> IF({lows} > {highs}, {MOST}, {lows}))").alias("lows"),
        F.expr(f"transform(p, x -> {highs})").alias("highs"))
    found = _search(rows, index, n, dims, chosen.join(windows, "anchor_id").select("anchor_id", "label", "v", "lows", "highs"),
                    False, negatives, scale)
    ranked = Window.partitionBy("anchor_id", "ask").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).join(positive, ["anchor_id", "ask"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
