"""Tables of counts for publication: what can be worked out from the shown ones, by linear algebra."""

from __future__ import annotations

import numpy as np
import pytest

from carepath.operators.disclosure import TOTAL, publishable_counts
from carepath.plans.reporting import publishable_revisit_counts
from tests.oracle import duck

COUNTS_SQL = """WITH v AS (SELECT coalesce(nullif(upper(trim(DX1)), ''), '(none)') AS DX1, coalesce(YEAR::VARCHAR, '(none)') AS YEAR,
  DaysToEvent - lag(DaysToEvent) OVER (PARTITION BY VisitLink ORDER BY DaysToEvent, KEY) <= 30 AS revisit
  FROM ed_visits WHERE VisitLink IS NOT NULL AND DaysToEvent IS NOT NULL)
SELECT DX1, YEAR, count(*) AS n FROM v WHERE revisit GROUP BY 1, 2"""


def with_totals(counts: dict) -> dict:
    full = {(TOTAL, TOTAL): sum(counts.values())}
    for (r, c), n in counts.items():
        full[r, c] = n
        full[r, TOTAL] = full.get((r, TOTAL), 0) + n
        full[TOTAL, c] = full.get((TOTAL, c), 0) + n
    return full


def worked_out(hidden: list) -> set:
    """The hidden cells that the row and column sums determine."""
    lines = sorted({("r", r) for r, _ in hidden} | {("c", c) for _, c in hidden})
    sums = np.zeros((len(lines), len(hidden)))
    for i, (r, c) in enumerate(hidden):
        # A total counts against the cells of its line.
        sums[lines.index(("r", r)), i] = -1 if c == TOTAL else 1
        sums[lines.index(("c", c)), i] = -1 if r == TOTAL else 1
    fixed = np.linalg.pinv(sums) @ sums if hidden else np.zeros((0, 0))
    return {cell for i, cell in enumerate(hidden) if fixed[i, i] > 1 - 1e-6}


def check(got: dict, counts: dict, needed: bool = True) -> None:
    full = with_totals(counts)
    assert set(got) == set(full)
    assert all(v is None or v == full[cell] for cell, v in got.items())
    hidden = [cell for cell, v in got.items() if v is None]
    small = {cell for cell, n in full.items() if 1 <= n <= 10}
    assert small <= set(hidden)
    assert not worked_out(hidden) & small
    for cell in set(hidden) - small if needed else ():
        assert worked_out([h for h in hidden if h != cell]) & small, cell


@pytest.mark.parametrize("seed", range(8))
def test_small_counts_are_safe_and_no_other_is_hidden_needlessly(spark, seed):
    rng = np.random.default_rng(seed)
    share = rng.choice([0.03, 0.1, 0.4])
    counts = {(f"d{i}", f"y{j}"): int(rng.integers(1, 11) if rng.random() < share else rng.integers(11, 90))
              for i in range(9) for j in range(5) if rng.random() < 0.8}
    df = spark.createDataFrame([(*k, n) for k, n in counts.items()], "d string, y string, n long")
    check({(r.d, r.y): r.n for r in publishable_counts(df, "d", "y", "n").collect()}, counts)


@pytest.mark.parametrize("counts", [{}, {("a", "x"): 4}, {("a", "x"): 40}, {("a", "x"): 40, ("a", "y"): 3}, {("a", "x"): 40, ("b", "y"): 3}])
def test_tiny_tables(spark, counts):
    df = spark.createDataFrame([(*k, n) for k, n in counts.items()], "d string, y string, n long")
    check({(r.d, r.y): r.n for r in publishable_counts(df, "d", "y", "n").collect()}, counts)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_revisit_counts_by_diagnosis_and_year(spark, tables, request):
    folder = request.getfixturevalue(tables)
    counts = {(d, y): n for d, y, n in duck(folder).sql(COUNTS_SQL).fetchall()}
    got = {(r.DX1, r.YEAR): r.revisits for r in publishable_revisit_counts(spark, folder).collect()}
    check(got, counts, needed=False)
