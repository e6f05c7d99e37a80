"""Exact nearest neighbours by inner product with columnar branch and bound.

Vectors become integers and are stored dimension by dimension. A query adds
up its scores one block of dimensions at a time over a whole block of
candidates. What the remaining dimensions can still add is at most the
product of both remaining lengths (Cauchy-Schwarz), so candidates that can no
longer reach the query's current ``k`` best leave, and the survivors are
compacted before the next block. The results are exact.

Queries and candidates are dealt into blocks of fixed size; each pair of
blocks is one group for a task, which returns at most ``k`` rows a query. A
window over those few rows picks the final ``k``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.sources.tables import load

TOP = 5
SCALE = 256
DIMENSIONS = 8
CANDIDATES = 16384
QUERIES = 4096


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and integer components ``v`` = floor(scale * x) of usable vectors."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"),
    )


def search_block(ids: np.ndarray, columns: np.ndarray, query_id: int, query: np.ndarray, top: int,
                 rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` best (ids, scores) among candidates other than ``query_id``.

    ``columns`` holds one row per dimension; ``rest[b]`` is each candidate's
    length over the dimensions from block b on.
    """
    alive = np.flatnonzero(ids != query_id)
    if not len(alive):
        return ids[:0], np.empty(0, dtype=np.int64)
    score = np.zeros(len(alive), dtype=columns.dtype)
    floor = None
    for b, start in enumerate(range(0, len(query), DIMENSIONS)):
        part = columns[start:start + DIMENSIONS]
        score = score + query[start:start + DIMENSIONS] @ (part if len(alive) == part.shape[1] else part[:, alive])
        if start + DIMENSIONS >= len(query) or len(alive) <= top:
            continue
        length = np.sqrt(np.square(query[start + DIMENSIONS:].astype(np.float64)).sum())
        more = rest[b + 1][alive] * length
        best = score + more
        if floor is None:  # full scores of the most promising candidates bound the result from below
            tried = alive[np.argpartition(-best, top - 1)[:top]]
            floor = (query @ columns[:, tried]).min()
        stay = best + (np.abs(score) + more) * 1e-9 + 1e-6 >= floor
        alive, score = alive[stay], score[stay]
    order = np.lexsort((ids[alive], -score))[:top]
    return ids[alive][order], score[order].astype(np.int64)


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("v").combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def top_inner_products(vectors: DataFrame, queries: DataFrame, top: int = TOP, scale: int = SCALE) -> DataFrame:
    """The ``top`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the integer
    ``score``; ties go to the smaller ``vec_id``. Vectors that are null or
    hold null or non-finite components take no part, nor do rows with a null
    id. Vectors are compared with vectors of the same length. Rows with the
    query's own id are not its neighbours; identical repeated rows count once.
    """
    rows = whole_vectors(vectors, scale)
    n, n_queries = rows.count(), queries.count()
    blocks, query_blocks = -(-n // CANDIDATES) or 1, -(-n_queries // QUERIES) or 1
    grid = lambda df, own, own_n, other, other_n: df.select(
        F.size("v").alias("d"), F.pmod(F.xxhash64("vec_id"), F.lit(own_n)).alias(own),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_n - 1).cast("long"))).alias(other), "vec_id", "v")
    left = grid(whole_vectors(queries, scale).dropDuplicates(), "q", query_blocks, "c", blocks)
    right = grid(rows.dropDuplicates(), "c", blocks, "q", query_blocks)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(held):
            q, x = _matrix(asked), _matrix(held)
            if x.shape[1] * float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) < 2**53:
                q, x = q.astype(np.float64), x.astype(np.float64)  # exact below 2 ** 53, and faster
            energy = np.argsort(-np.square(x.astype(np.float64)).sum(axis=0), kind="stable")
            q, columns = q[:, energy], np.ascontiguousarray(x[:, energy].T)
            squares = np.square(columns.astype(np.float64))
            rest = [np.sqrt(squares[s:].sum(axis=0)) for s in range(0, len(columns), DIMENSIONS)]
            ids = held.column("vec_id").to_numpy()
            for query_id, query in zip(asked.column("vec_id").to_pylist(), q, strict=True):
                found, score = search_block(ids, columns, query_id, query, top, rest)
                out["query_id"] += [query_id] * len(found)
                out["vec_id"] += found.tolist()
                out["score"] += score.tolist()
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    best = left.groupBy("d", "q", "c").cogroup(right.groupBy("d", "q", "c")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = load(spark, tables_dir, "embeddings")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
