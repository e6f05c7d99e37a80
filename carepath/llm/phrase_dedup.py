"""Repeated byte strings across documents by prefix-free parsing.

A rolling hash over short byte grams triggers phrase borders, so equal
stretches of text are cut alike wherever they stand. The distinct phrases form
a dictionary, and each document is its parse, a list of phrases. Neighbouring
phrases overlap by a window, so the suffix array of the dictionary, with equal
suffixes in the order of the parse, has the windows in corpus order. Repeats
are neighbours there. Text that recurs many times is a single entry and
compared once. ``carepath.llm.repeats`` describes the steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.repeats import byte_texts, finder, rewritten
from carepath.sources.tables import load

WINDOW_BYTES = 50
TRIGGER_BYTES = 16


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes in place of ``text``.

    A byte goes if a string of ``WINDOW_BYTES`` bytes over it also starts in a
    document with a smaller ``doc_id``. Strings are judged on the given
    texts. A null text is empty; a null ``doc_id`` is larger than all others,
    and rows with equal ids do not remove each other's text.
    """
    def rewrite(text: bytes, spans: list[tuple[int, int]]) -> tuple:
        kept, at = [], 0
        for start, end in spans:
            kept.append(text[at:start])
            at = end
        kept = b"".join([*kept, text[at:]])
        return len(text), len(text) - len(kept), len(spans), kept

    return rewritten(docs, finder(docs, byte_texts, WINDOW_BYTES, TRIGGER_BYTES, False, True), rewrite,
                     "n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes each document loses to earlier documents, and a digest of those it keeps."""
    return without_repeated_bytes(load(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
