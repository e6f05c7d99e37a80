"""From raw documents to packed training sequences.

Five stages, each applied to everything its predecessor kept: learned quality
rules, near duplicates, repeated passages, secrets, and packing. Each takes
null and empty texts as documents without words, keeps all other columns
whatever their names, and gives an empty table for an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.codes import quoted
from carepath.llm import packing, quality, secrets, simhash, substring_dedup
from carepath.llm.tokens import tokenizer_json
from carepath.session import run_dir
from carepath.sources.tables import load


def _on_texts(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after a step over its ids and texts, with ``n_chars`` counted anew where there is one.

    All other columns travel in one, so none can clash with a column that the step adds.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = F.struct(F.lit(0).alias("none"), *[F.col(quoted(c)).alias(f"c{i}") for i, c in enumerate(others)])
    done = step(docs.select("doc_id", "text", packed.alias("others")))
    place = {"doc_id": F.col("doc_id"), "text": F.col("text")} | {c: F.col(f"others.c{i}") for i, c in enumerate(others)}
    if "n_chars" in place:
        place["n_chars"] = F.length("text").cast("long")
    return done.select(*[place[c].alias(c) for c in docs.columns])


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    labels = load(spark, sf_dir, "labels")
    return _on_texts(docs, lambda texts: quality.judge_quality(texts, labels).where("kept"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once if it was given twice."""
    first = simhash.near_duplicates(docs, shingle_words=3, radius=3).where("doc_id <=> component_id")
    ids = first.groupBy(F.col("doc_id").alias("_first")).count()
    kept = docs.join(ids, docs["doc_id"].eqNullSafe(ids["_first"]), "left_semi")
    return kept if ids.where("count > 1").isEmpty() else kept.dropDuplicates(["doc_id"])


def passage_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus out of the texts."""
    return _on_texts(docs, substring_dedup.without_repeated_passages)


def secret_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return _on_texts(docs, lambda texts: secrets.scan(texts, secrets.fit(texts)))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_json(packing.TOKENIZER))


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("repeated passages", passage_stage),
    ("secrets", secret_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next stage reads it."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = load(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
