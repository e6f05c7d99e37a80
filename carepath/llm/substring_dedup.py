"""Repeated passages of words: seed, extend, and remove all but the first occurrence.

Documents are joined on winnowed anchors, word grams that every window of the
threshold length is sure to share with its copies. A match on an anchor
extends to both sides for as long as the words agree, and only repeats of at
least ``WINDOW_WORDS`` words count. ``carepath.llm.repeats`` describes the steps.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from carepath.llm.repeats import finder, rewritten, word_texts
from carepath.sources.tables import load

WINDOW_WORDS = 20
ANCHOR_WORDS = 5


def _without(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    words = text.split()
    kept, at = [], 0
    for start, end in spans:
        kept += words[at:start]
        at = end
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with the kept ``text`` of every document, and ``n_words`` and ``n_removed``.

    A word goes if a window of ``WINDOW_WORDS`` words over it also starts
    earlier: in a document with a smaller ``doc_id``, or before it in its own.
    Windows are judged on the given texts. Kept words are joined by one space,
    but a text that loses nothing stays as it is. Null texts have no words and
    give an empty text; a null ``doc_id`` is last. Rows with equal ids are
    one document given twice: neither is earlier than the other.
    """
    def rewrite(text: bytes, spans: list[tuple[int, int]]) -> tuple:
        n, removed, kept = _without(text, spans)
        return n, removed, (kept if removed else text).decode()

    return rewritten(docs, finder(docs, word_texts, WINDOW_WORDS, ANCHOR_WORDS, True, False), rewrite,
                     "n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to repeated passages, and a digest of those it keeps."""
    def digest(text: bytes, spans: list[tuple[int, int]]) -> tuple:
        n, removed, kept = _without(text, spans)
        return n, removed, hashlib.sha256(kept).hexdigest()

    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return rewritten(docs, finder(docs, word_texts, WINDOW_WORDS, ANCHOR_WORDS, True, False), digest,
                     "n_words long, n_removed long, kept_sha256 string")
