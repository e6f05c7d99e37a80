"""One control for every case that can have one, matched on equal attributes.

A control can fit cases of several groups (a patient's stays differ in age and
year) but serves one case only. Matching runs in rounds over whole tables:

1. Every free control offers itself to one of its groups that still has
   unserved cases.
2. Cases and offers are numbered within their group and meet by number.

After a round, a group either has all its cases served or has used up all its
offers. So a control left over has lost the group it offered itself to, and
there are at most as many rounds as one control has groups. Numbers come from
counts of hashed parts of a group, so a group that holds a large share of all
rows is numbered, and joined, by all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.session import checkpoint_dir, shuffle_partitions


def numbered(df: DataFrame, group: Sequence[str], by: str, name: str) -> DataFrame:
    """Number the rows of each group 1, 2, ... in some fixed order of the distinct values ``by``."""
    group = list(group)
    parts = df.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(shuffle_partitions(df.sparkSession))))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        *group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(by))
    return parts.withColumn("_place", place).join(starts, [*group, "_part"]).withColumn(
        name, F.col("_start") + F.col("_place")).drop("_part", "_place", "_start")


def match_controls(cases: DataFrame, controls: DataFrame, group: Sequence[str], case: str, control: str) -> DataFrame:
    """Pairs ``(case, control)``; no control twice, and no case left while a fitting control is free.

    ``cases`` holds one row per ``case`` with its ``group`` columns, ``controls``
    one row per ``control`` and group that it fits. A null in a group column fits
    nothing. Empty tables give no pairs. The group columns are returned too.
    """
    checkpoint_dir(cases.sparkSession)
    group = list(group)
    open_cases = cases.select(case, *group).dropna(subset=group).checkpoint()
    free = controls.select(control, *group).join(open_cases.select(*group).distinct(), group, "left_semi").checkpoint()
    rounds = []
    while not free.isEmpty():
        choice = F.min_by(F.struct(*group), F.xxhash64(control, *group))
        offers = free.groupBy(control).agg(choice.alias("_g")).select(control, *[F.col(f"_g.{c}").alias(c) for c in group])
        pairs = numbered(open_cases, group, case, "_n").join(numbered(offers, group, control, "_n"), [*group, "_n"]).drop("_n").checkpoint()
        rounds.append(pairs)
        open_cases = open_cases.join(pairs, case, "left_anti").checkpoint()
        free = free.join(pairs, control, "left_anti").join(open_cases.select(*group).distinct(), group, "left_semi").checkpoint()
    if not rounds:
        return open_cases.join(free, group).limit(0).select(*group, case, control)
    matched = rounds[0]
    for pairs in rounds[1:]:
        matched = matched.union(pairs)
    return matched.select(*group, case, control)
