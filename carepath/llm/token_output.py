"""Writing a tokenized corpus in document order as coded blocks, and reading it back.

The output is a Parquet dataset with one row for each block: which partition
and place it has in the order, its documents' ids and lengths, and the coded
token ids (``carepath.llm.id_coder``). Blocks hold whole documents and can be
read by themselves, from any store Spark reads.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm import id_coder
from carepath.llm.texts import unsigned_crc
from carepath.llm.tokens import tokenizer_json, worker_tokenizer
from carepath.session import run_dir
from carepath.sources.tables import load

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: Ids after which a block ends with its current document.
BLOCK_IDS = 1 << 20
BLOCKS = "part int, block int, n_ids long, id_bound int, crc long, doc_ids array<long>, lengths array<long>, coded binary"


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, in ascending ``doc_id`` order.

    A null text is empty. A null ``doc_id`` comes first; rows with equal ids follow each other. An empty table gives no blocks.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def blocks(batches):
        encoder, part, number = worker_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, coded, size = [], [], 0

        def block():
            ids = np.frombuffer(b"".join(coded), "<u4")
            bound = int(ids.max()) + 1
            row = {"part": part, "block": number, "n_ids": len(ids), "id_bound": bound, "crc": unsigned_crc(ids),
                   "doc_ids": doc_ids, "lengths": [len(c) // 4 for c in coded], "coded": id_coder.encode(ids, bound)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                some = batch.slice(lo, 256)
                for doc_id, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist(), strict=True):
                    doc_ids.append(doc_id)
                    coded.append(encoder.encode(text or "") + end)
                    size += len(coded[-1]) // 4
                    if size >= BLOCK_IDS:
                        yield block()
                        doc_ids, coded, size, number = [], [], 0, number + 1
        if coded:
            yield block()

    long = pa.int64()
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_ids", long), ("id_bound", pa.int32()), ("crc", long),
                        ("doc_ids", pa.list_(long)), ("lengths", pa.list_(long)), ("coded", pa.binary())])
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit) from written blocks."""
    blocks = spark.read.parquet(path)
    earlier = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", earlier(Window.orderBy("part")).alias("of_parts"))
    starts = blocks.select("part", "block", earlier(Window.partitionBy("part").orderBy("block")).alias("of_blocks")).join(parts, "part")
    # Blocks learn their place while they are still coded, so decoded ids are never shuffled.
    placed = blocks.join(starts, ["part", "block"]).select(
        (F.col("of_parts") + F.col("of_blocks")).alias("start"), "n_ids", "id_bound", "crc", "doc_ids", "lengths", "coded")

    def decoded(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = id_coder.checked(id_coder.decode(row["coded"], row["n_ids"], row["id_bound"]), row["crc"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                for lo in range(0, len(ends), 512):
                    e, n = ends[lo:lo + 512], row["lengths"][lo:lo + 512]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row["doc_ids"][lo:lo + 512], pa.int64()), pa.array(row["start"] + e - n, pa.int64()),
                        pa.array([ids[b - k:b].tobytes() for b, k in zip(e.tolist(), n, strict=True)], pa.binary()),
                    ], names=["doc_id", "start", "ids"])

    return placed.mapInArrow(decoded, "doc_id long, start long, ids binary")


def written_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as coded token ids, read them back, and return each one's place, length and checksum."""
    path = run_dir(spark, "token_output")
    write_tokens(load(spark, tables_dir, "documents"), tokenizer_json(TOKENIZER), END_ID, path)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
