"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A document's 64-bit fingerprint is the bitwise majority over the hashes of
its word shingles. Fingerprints link when they differ in at most ``radius``
bits. To find every such pair without comparing all pairs, each bit position
gets a nonzero vector of ``radius + 1`` bits, and each nonzero vector v of
the same length defines a table that keeps the positions whose vector has an
odd inner product with v. Any ``radius`` positions span at most ``radius``
dimensions, so some v is orthogonal to all of them: its table ignores all
differing bits, and the pair shares a bucket there. Nothing is missed.

Equal fingerprints are merged before the tables are built, so a large group
of copies costs one row. Buckets of two are settled inside the aggregation;
only larger ones gather their members. A bucket with more than
``BUCKET_MEMBERS`` different fingerprints is divided again by complete sets of
finer keys, whose buckets have a fixed largest size.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.texts import utf8
from carepath.operators.graphs import min_label_components
from carepath.session import checkpoint_dir
from carepath.sources.tables import load

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3
#: Different fingerprints that one task compares with each other.
BUCKET_MEMBERS = 8192


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; zero when it has no words."""
    words = text.lower().split()  # on bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), dtype=np.uint8)
    bits = np.unpackbits(digests).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, one row per row of ``docs``; a null text has fingerprint zero."""
    def of_batches(batches):
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, "doc_id long, fp long")


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks of which at least one clears any ``radius`` given bits."""
    vectors = 2 ** (radius + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def finer_masks(mask: int, radius: int, free_bits: int = 9) -> list[int]:
    """Masks for a bucket that shares the bits of ``mask``.

    The other positions form groups; each mask leaves out ``radius`` of them.
    A pair that differs in ``radius`` bits touches no more groups than that,
    so it shares one of the finer buckets, which hold at most
    2 ** free_bits different fingerprints each.
    """
    rest = [i for i in range(BITS) if not (mask >> i) & 1]
    width = max(1, free_bits // radius)
    groups = [rest[i:i + width] for i in range(0, len(rest), width)]
    out = []
    for left_out in combinations(range(len(groups)), min(radius, len(groups))):
        m = sum(1 << i for k, g in enumerate(groups) if k not in left_out for i in g)
        out.append(m - (1 << BITS) if m >> (BITS - 1) else m)
    return out


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints reachable from each other, one fewer than members."""
    left = np.unique(prints)
    src, dst = [], []
    while len(left):
        root, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            near = np.zeros(len(left), dtype=bool)
            for f in frontier:
                near |= np.bitwise_count((left ^ f).view(np.uint64)) <= radius
            frontier, left = left[near], left[~near]
            src.append(np.full(len(frontier), root))
            dst.append(frontier)
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([none, *src]), np.concatenate([none, *dst])


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``fp`` within ``radius`` bits.

    Not every pair is listed, but the links connect the same groups as all pairs would.
    """
    masks = covering_masks(radius)
    keyed = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("k")) for t, m in enumerate(masks)
    ])).alias("b")).select("fp", "b.t", "b.k")
    buckets = keyed.groupBy("t", "k").agg(
        F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")
    ).where("n > 1").checkpoint()
    pairs = buckets.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)).select("a", "b")
    members = keyed.join(buckets.where("n > 2").select("t", "k", "n"), ["t", "k"])
    finer = F.array(*[F.array(*[F.lit(m) for m in finer_masks(mask, radius)]) for mask in masks])
    small = members.where(F.col("n") <= BUCKET_MEMBERS).select("t", "k", F.lit(-1).alias("s"), F.lit(0).cast("long").alias("f"), "fp")
    large = members.where(F.col("n") > BUCKET_MEMBERS).select(
        "t", "k", "fp", F.posexplode(finer[F.col("t")]).alias("s", "m")
    ).select("t", "k", "s", F.col("fp").bitwiseAND(F.col("m")).alias("f"), "fp")

    def link(table: pa.Table) -> pa.Table:
        a, b = spanning_links(table.column("fp").to_numpy(), radius)
        return pa.table({"a": a, "b": b})

    grouped = small.unionByName(large).groupBy("t", "k", "s", "f").applyInArrow(link, "a long, b long")
    return pairs.unionByName(grouped)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` among all documents reachable over links, itself
    included. Null and word-less texts have fingerprint zero and link like any
    other. Rows with a repeated ``doc_id`` are judged one by one; a null
    ``doc_id`` never names a group unless all members' ids are null. Other
    columns are ignored, and an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = with_fingerprints(docs, shingle_words).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = min_label_components(fingerprint_links(prints, radius), vertex="fp", label="root").checkpoint()
    named = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    first = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(first, "root").select("fp", "component_id")
    return rows.join(of_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(load(spark, tables_dir, "documents"))
