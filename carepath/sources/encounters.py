"""Harmonized reads of encounter datasets whose schemas drift between years.

Deliveries of the same kind of encounter change column types (a link number
stored as double one year and as text the next) and column sets (a column
appears in later years). Analysis therefore reads every column except the
record ``KEY`` as text, unions deliveries by column name, and tags each row
with its care setting (``SOURCE``) and delivery file (``FILE``).

Spark's ``mergeSchema`` refuses conflicting types, so each input is cast to
text before the union; the cast is one projection on top of each scan and
keeps column pruning and filter pushdown on untouched columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.codes import as_text

SID = "SID"
SEDD = "SEDD"


def to_text(df: DataFrame, keep: Sequence[str] = ("KEY",)) -> DataFrame:
    """Every column except ``keep`` as text; whole doubles print without a point."""
    return df.select(
        *[
            F.col(f.name) if f.name in keep else as_text(f.name, f.dataType).alias(f.name)
            for f in df.schema.fields
        ]
    )


def tag_provenance(df: DataFrame, source: str, dataset_col: str = "dataset") -> DataFrame:
    """Add ``SOURCE`` (care setting) and ``FILE`` (the delivery's Parquet name)."""
    return df.withColumns(
        {"SOURCE": F.lit(source), "FILE": F.concat(F.col(dataset_col), F.lit(".parquet"))}
    )


def union_all_columns(frames: Iterable[DataFrame]) -> DataFrame:
    """Union by name; a column missing from an input is null in its rows."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def read_harmonized(frames: Iterable[DataFrame], source: str) -> DataFrame:
    """All-text union of deliveries of one care setting, tagged with provenance."""
    return tag_provenance(union_all_columns(to_text(df) for df in frames), source)


def union_shared_columns(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union of two inputs on the columns both carry, in the first input's order."""
    shared = [c for c in first.columns if c in set(second.columns)]
    return first.select(*shared).unionByName(second.select(*shared))


def dataset_names(df: DataFrame, dataset_col: str = "dataset") -> list[str]:
    """Distinct delivery names of a table.

    Only the one name column is scanned, and the result has one entry per
    delivery, so it is catalog metadata rather than data.
    """
    return sorted(r[0] for r in df.select(dataset_col).distinct().collect() if r[0] is not None)


def datasets_in_years(names: Iterable[str], first: int, last: int) -> list[str]:
    """Names whose first four-digit run lies in [first, last]."""
    import re

    chosen = []
    for name in names:
        m = re.search(r"\d{4}", name)
        if m and first <= int(m.group(0)) <= last:
            chosen.append(name)
    return chosen


def restrict_to_datasets(df: DataFrame, names: Sequence[str], dataset_col: str = "dataset") -> DataFrame:
    """Keep rows of the named deliveries; the ``IN`` filter reaches the Parquet scan."""
    return df.where(F.col(dataset_col).isin(list(names)))
