"""Publish a table of counts with totals so that no small count can be worked out.

Small counts are hidden, totals too. A hidden count still follows from the
shown ones if it is the only hidden one of its row or column, or by a longer
chain of subtractions. Read each hidden count as a link between its row and its
column: it is safe exactly when it lies on a closed loop of such links. So some
larger counts must be hidden as well:

* A row with a single hidden count also hides its smallest larger one. Each row
  decides that alone, in parallel.
* If the whole line of column totals were hidden too, every hidden count would
  lie on a loop. Totals are then shown again, largest first, as long as no small
  count loses its last loop.

Every larger count that stays hidden is needed: a row's second count since the
first would be alone, a column total since it was tried. The second step only needs to know
which columns are hidden together in some row, so what reaches the driver is at
most one row for each pair of columns, however many rows the table has.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.session import checkpoint_dir

TOTAL = "(all)"


def lone_links(links: list[tuple]) -> set[int]:
    """Positions of the links that lie on no closed loop."""
    around = defaultdict(list)
    for i, (a, b) in enumerate(links):
        around[a].append((i, b))
        around[b].append((i, a))
    seen, back, lone = {}, {}, set()
    for start in around:
        if start in seen:
            continue
        seen[start] = back[start] = len(seen)
        path = [(start, None, iter(around[start]))]
        while path:
            node, via, rest = path[-1]
            for link, other in rest:
                if link == via:
                    continue
                if other not in seen:
                    seen[other] = back[other] = len(seen)
                    path.append((other, link, iter(around[other])))
                    break
                back[node] = min(back[node], seen[other])
            else:
                path.pop()
                if path:
                    back[path[-1][0]] = min(back[path[-1][0]], back[node])
                    if back[node] == seen[node]:
                        lone.add(via)
    return lone


def _hidden_totals(totals: dict[str, int], together: list, largest_hidden: int) -> set[str]:
    """Columns whose total must be hidden, given the pairs of columns hidden together in some row."""
    rows = []
    for a, b, n, row in together:
        # Columns that meet in two rows lie on a loop already; a single meeting goes through its row.
        rows += [(("c", a), ("c", b))] * 2 if n > 1 else [(("r", row), ("c", a)), (("r", row), ("c", b))]
    rows = [link for link in dict.fromkeys(rows) if link[0][0] == "r"] + [link for link in rows if link[0][0] == "c"]
    small = {c for c, n in totals.items() if 1 <= n <= largest_hidden}
    if not rows and not small:
        return set()
    hidden = {c for c, n in totals.items() if n}
    for column in sorted(hidden - small, key=lambda c: (-totals[c], c)):
        kept = [c for c in hidden if c != column]
        links = rows + [("totals", ("c", c)) for c in kept]
        careful = set(range(len(rows))) | {len(rows) + i for i, c in enumerate(kept) if c in small}
        if not lone_links(links) & careful:
            hidden.remove(column)
    return hidden


def publishable_counts(counts: DataFrame, row: str, column: str, n: str, largest_hidden: int = 10) -> DataFrame:
    """``counts`` with totals per row, per column and overall, counts up to ``largest_hidden`` hidden as null.

    ``counts`` holds one positive count ``n`` for each pair of a non-null text
    ``row`` and ``column`` that occurs; absent pairs are known to be 0. Totals
    carry ``(all)``. No hidden small count follows from the shown ones by adding
    and subtracting, and no larger one is hidden without need. An empty table
    gives the overall total 0. Columns are meant to be few, such as years.
    """
    spark = counts.sparkSession
    checkpoint_dir(spark)
    cell = F.struct(F.col(n).cast("long").alias("n"), F.col(column).alias("c"))
    lines = counts.groupBy(F.col(row).alias("r")).agg(F.collect_list(cell).alias("cells"), F.sum(n).cast("long").alias("total"))
    lines = lines.withColumn("cells", F.concat("cells", F.array(F.struct(F.col("total").alias("n"), F.lit(TOTAL).alias("c")))))
    lines = lines.withColumn("small", F.expr(f"filter(cells, x -> x.n <= {largest_hidden})"))
    second = F.expr(f"array(array_min(filter(cells, x -> x.n > {largest_hidden})))")
    lines = lines.withColumn("hidden", F.when(F.size("small") == 1, F.concat("small", second)).otherwise(F.col("small")))
    lines = lines.select("r", "cells", F.expr("array_sort(transform(hidden, x -> x.c))").alias("hidden")).checkpoint()

    sums = lines.select(F.explode("cells").alias("x")).groupBy("x.c").agg(F.sum("x.n").alias("n"))
    totals = {TOTAL: 0} | {r["c"]: r["n"] for r in sums.collect()}
    pairs = lines.select("r", F.explode("hidden").alias("a"), "hidden").select("r", "a", F.explode("hidden").alias("b")).where("a < b")
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)), F.min("r")).collect()
    hidden = _hidden_totals(totals, [tuple(p) for p in together], largest_hidden)

    shown = F.when(~F.array_contains("hidden", F.col("x.c")), F.col("x.n"))
    body = lines.select("r", "hidden", F.explode("cells").alias("x")).select(F.col("r").alias(row), F.col("x.c").alias(column), shown.alias(n))
    line = [(TOTAL, c, None if c in hidden else v) for c, v in sorted(totals.items())]
    return body.union(spark.createDataFrame(line, "r string, c string, n long"))
