"""Proportional-hazards regression: what speeds up or slows down a return.

The partial likelihood (ties by Breslow's rule) needs the rows only through
how many share a time and a set of attributes. So the rows are first counted by
those, with all times beyond the last one that can be an event as a single
time. Each Newton step is then one aggregation of the counts, of which only
sums per time reach the driver: one row per distinct event time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 50


def _risk_sums(counts: DataFrame, terms: Sequence[str], b: np.ndarray, centre: np.ndarray) -> list:
    """Per time, the weight ``n * exp(b.x)`` summed alone, times each term, and times each pair of terms."""
    x = [F.col(c) - float(m) for c, m in zip(terms, centre)]
    score = sum((v * float(k) for v, k in zip(x, b)), F.lit(0.0))
    w = F.col("n") * F.exp(score)
    pairs = [F.sum(w * x[i] * x[j]) for i in range(len(x)) for j in range(i + 1)]
    return counts.groupBy("time").agg(F.array(F.sum(w), *[F.sum(w * v) for v in x], *pairs).alias("s")).orderBy(F.desc("time")).collect()


def hazard_ratios(df: DataFrame, time: str, terms: Mapping[str, Column], last_event: float, rows: str | None = None) -> list[tuple]:
    """``(term, coefficient, standard error, hazard ratio)`` per term.

    A row is an event when its time is at most ``last_event``. Times and terms
    must not be null. ``rows`` names a column that says how many rows each one
    stands for. Values are null where the rows do not determine them, as
    for a term that never varies, or when there are no events.
    """
    until = F.when(F.col(time) <= last_event, F.col(time).cast("double")).otherwise(float("inf"))
    each = F.col(rows) if rows else F.lit(1)
    counts = df.groupBy(until.alias("time"), *[x.cast("double").alias(f"x{i}") for i, x in enumerate(terms.values())]).agg(
        F.sum(each).cast("double").alias("n")).persist()
    names, terms = list(terms), [f"x{i}" for i in range(len(terms))]
    try:
        total = counts.agg(F.sum("n"), *[F.sum(F.col("n") * F.col(c)) for c in terms]).first()
        if not total[0]:
            return [(t, None, None, None) for t in names]
        centre = np.array(total[1:], float) / total[0]
        at_event = {r[0]: np.array(r[1:], float) for r in counts.where(F.col("time") <= last_event).groupBy("time").agg(
            F.sum("n"), *[F.sum(F.col("n") * (F.col(c) - float(m))) for c, m in zip(terms, centre)]).collect()}
        p = len(terms)
        low = np.tril_indices(p)

        def likelihood(b):
            value, slope, curve = 0.0, np.zeros(p), np.zeros((p, p))
            sums = np.zeros(1 + p + len(low[0]))
            for t, s in _risk_sums(counts, terms, b, centre):
                sums = sums + np.array(s)
                if t in at_event:
                    n, x = at_event[t][0], at_event[t][1:]
                    mean = sums[1:p + 1] / sums[0]
                    square = np.zeros((p, p))
                    square[low] = sums[p + 1:] / sums[0]
                    square = square + np.tril(square, -1).T
                    value += b @ x - n * np.log(sums[0])
                    slope += x - n * mean
                    curve += n * (square - np.outer(mean, mean))
            return value, slope, curve

        b = np.zeros(p)
        value, slope, curve = likelihood(b)
        for _ in range(MAX_STEPS):
            step = np.linalg.pinv(curve, hermitian=True) @ slope
            if np.abs(step).max(initial=0.0) < 1e-10:
                break
            tried = likelihood(b + step)
            while not tried[0] >= value - 1e-9 * abs(value) and np.abs(step).max() > 1e-10:
                step = step / 2
                tried = likelihood(b + step)
            b, (value, slope, curve) = b + step, tried
    finally:
        counts.unpersist()
    values, vectors = np.linalg.eigh(curve)
    flat = values <= 1e-10 * max(values.max(initial=0.0), 1e-300)
    unknown = (np.abs(vectors[:, flat]) > 1e-6).any(axis=1)
    errors = np.sqrt(np.maximum(np.diag(np.linalg.pinv(curve, hermitian=True)), 0.0))
    return [(t, None, None, None) if u else (t, float(k), float(e), float(np.exp(k))) for t, k, e, u in zip(names, b, errors, unknown)]
