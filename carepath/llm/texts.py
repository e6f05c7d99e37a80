"""Shared handling of document texts: columns, Arrow buffers and bounded samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null is empty."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """The documents of at most ``rows`` labels, with the label columns.

    The labels are taken in the order of a hash of their key, so the sample is
    repeatable and spread over the corpus. Its size is bounded by ``rows``,
    which is why it may be broadcast.
    """
    chosen = labels.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(rows)
    clash = [c for c in chosen.columns if c in docs.columns and c != key]
    return docs.drop(*clash).join(F.broadcast(chosen), key)


def unsigned_crc(values: np.ndarray) -> int:
    """CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    import zlib

    return zlib.crc32(np.ascontiguousarray(values, dtype="<u4").tobytes())
