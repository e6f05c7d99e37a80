"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star steps: every vertex hands its larger
neighbours, then its smaller ones, over to the smallest vertex it knows. Links
are rewritten until each vertex points at the smallest vertex of its
component and nothing changes any more; the number of steps grows with the
logarithm of the component size, not with its diameter. A step is two
partial aggregations and joins; only a link count and a checksum return to
the driver. The links of a vertex that has very many are dealt over several
tasks, each with a copy of what the vertex knows. The link table is checkpointed to the session's checkpoint folder
after every step, which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.session import checkpoint_dir, shuffle_partitions


def _hubs(links: DataFrame, count: int) -> DataFrame:
    """Vertices with more links than an even share of a task, and over how many tasks to deal their links.

    Each link has two ends, so there are fewer than twice as many hubs as tasks.
    """
    share = max(1, count // shuffle_partitions(links.sparkSession))
    ends = links.select(F.explode(F.array("u", "v")).alias("hub")).groupBy("hub").agg(F.count(F.lit(1)).alias("n"))
    return F.broadcast(ends.where(F.col("n") > share).select("hub", F.ceil(F.col("n") / share).cast("int").alias("tasks")))


def _with_smallest(links: DataFrame, end: str, low: DataFrame, hubs: DataFrame) -> DataFrame:
    """Add ``m`` to links: what ``low`` holds for the vertex at ``end``, or null."""
    other = "v" if end == "u" else "u"
    dealt = links.join(hubs, F.col(end) == F.col("hub"), "left").select(
        "u", "v", F.pmod(F.xxhash64(other), F.coalesce("tasks", F.lit(1))).cast("int").alias("task"))
    copies = low.join(hubs, F.col("x") == F.col("hub"), "left").select(
        F.col("x").alias(end), "m", F.explode(F.sequence(F.lit(0), F.coalesce("tasks", F.lit(1)) - 1)).alias("task"))
    return dealt.join(copies, [end, "task"], "left").select("u", "v", "m")


def _toward_smallest(links: DataFrame, count: int) -> DataFrame:
    """One large-star and one small-star step over links (u, v) with u > v."""
    hubs = _hubs(links, count)
    low = links.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m"))
    large = _with_smallest(links, "v", low, hubs).select("u", F.coalesce("m", "v").alias("v"))
    low = large.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m"))
    return (
        _with_smallest(large, "u", low, hubs)
        .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def min_label_components(edges: DataFrame, vertex: str = "vertex", label: str = "component",
                         src: str = "a", dst: str = "b") -> DataFrame:
    """One row per vertex of any edge: the smallest vertex id of its component.

    Vertex ids compare in their natural order (byte order for text). Edges
    with a null end are ignored; a vertex linked only to itself is its own
    component.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull()
    ).distinct().checkpoint()
    links = e.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()
    before = _signature(links)
    while before[0]:
        links = _toward_smallest(links, before[0]).checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    vertices = e.select(F.col("u").alias(vertex)).union(e.select(F.col("v").alias(vertex))).distinct()
    roots = links.select(F.col("u").alias(vertex), F.col("v").alias(label))
    return vertices.join(roots, vertex, "left").select(vertex, F.coalesce(label, vertex).alias(label))
