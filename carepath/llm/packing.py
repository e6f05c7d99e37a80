"""Best-fit packing of tokenized documents into training sequences of fixed length.

Documents become token pieces no longer than a sequence. Pieces are placed in
bulk-synchronous rounds from the longest length to the shortest: all waiting
pieces of one length look for their successor among the gaps of the open
sequences, which is the smallest gap that holds them. Rank settles who gets
which: the n-th piece of a length takes the n-th place found for that length.
The gaps shrink, and the next length follows. Pieces that fit nowhere open new
sequences.

Pieces of equal length are alike, and so are sequences with equal gaps. The
sweep therefore needs only how many pieces of each length there are, and works
on ranges of ranks and of sequences; its size depends on the number of
different lengths, at most ``capacity``, and not on the corpus. Ranking
the pieces and giving each its place is done by Spark, row by row, and no
group of equal pieces meets in one task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.tokens import tokenizer_json, worker_tokenizer
from carepath.session import run_dir
from carepath.sources.tables import load

CAPACITY = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
PIECES = "part int, nth long, doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` token ids of each document's text and its end id.

    Only documents that are longer are cut; their first piece takes the
    remainder. ``ids`` holds little-endian unsigned 32-bit ids. The row is the
    ``nth`` of its length, from 0, in its ``part`` of the corpus. The pieces are
    written once to the session's shared folder.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches):
        encoder, part, seen = worker_tokenizer(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                rows = []
                some = batch.slice(lo, 512)
                for doc_id, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist(), strict=True):
                    ids = encoder.encode(text or "") + end
                    n, at, piece = len(ids) // 4, 0, 0
                    while at < n:
                        length = (n - at) % capacity or capacity
                        rows.append((part, seen[length], doc_id, piece, at, length, ids[4 * at:4 * (at + length)]))
                        seen[length] += 1
                        at, piece = at + length, piece + 1
                if rows:
                    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                        names=["part", "nth", "doc_id", "piece", "start", "length", "ids"])

    path = run_dir(docs.sparkSession, "token_pieces")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES).write.option(
        "compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def sweep(pieces: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit places for ``pieces``, the number of pieces of each length.

    Each run (length, first rank, count, in each, first sequence, offset) puts
    ``count`` pieces of one length, in rank order, into consecutive sequences
    that had equal gaps; every sequence gets ``in each`` of them from ``offset`` on.
    """
    runs, opened = [], 0
    sizes: list[int] = []  # different gaps, ascending
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # (first sequence, sequences) by gap

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(pieces, reverse=True):
        rank, left = 0, pieces[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = min(gap // length, left)
            used = min(n, left // each)
            runs.append((length, rank, used * each, each, first, capacity - gap))
            leave(gap, first + used, n - used)
            leave(gap - each * length, first, used)
            rank, left = rank + used * each, left - used * each
    return runs


def best_fit(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, in place of their ``part`` and ``nth``.

    ``pieces`` must be a stored table whose rows are the ``nth`` of their
    ``length`` in their ``part``. Every piece is placed, sequences are gapless
    from offset 0, and no piece is split. An empty table gives an empty result.
    """
    spark, path = pieces.sparkSession, run_dir(pieces.sparkSession, "piece_counts")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).write.parquet(path)
    counts = spark.read.parquet(path)  # stored, so that Spark picks the join by its real size
    runs = sweep({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    places = spark.createDataFrame(runs, "length long, _from long, _n long, _each long, _first long, _at long").coalesce(1)
    ranked = pieces.join(counts.drop("n"), ["length", "part"]).withColumn("_rank", F.col("nth") + F.col("before"))
    inside = F.col("_rank") - F.col("_from")
    return ranked.join(F.broadcast(places), "length").where((inside >= 0) & (inside < F.col("_n"))).select(
        *[c for c in pieces.columns if c not in ("part", "nth")],
        (F.col("_first") + F.expr("(_rank - _from) div _each")).alias("sequence_id"),
        (F.col("_at") + inside % F.col("_each") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """All token pieces of ``docs`` with their ``ids`` and their place: ``sequence_id`` and ``offset``.

    A null text is an empty document of one end id. Rows that repeat a
    ``doc_id`` are packed as documents of their own; other columns are ignored.
    """
    return best_fit(token_pieces(docs, tokenizer, end_id, capacity), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of every token piece of every document in sequences of 1024 tokens."""
    pieces = token_pieces(load(spark, tables_dir, "documents"), tokenizer_json(TOKENIZER), END_ID)
    return best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
