"""Kaplan-Meier product-limit curves with Greenwood log-scale 95% bounds.

The input is one (time, event) pair per row. Rows are first reduced to one
row per distinct time (and group), a partial-then-final aggregation; the
running sums and products then run as windows over the distinct times only,
whose number is bounded by the range of day gaps rather than by the row
count.

For each distinct time t::

    n_risk   = pairs with time >= t
    n_event  = pairs at t with event 1
    n_censor = pairs at t with event 0
    survival = product over times <= t of (1 - n_event / n_risk)
    std_err  = sqrt(sum over times <= t of n_event / (n_risk * (n_risk - n_event)))
    lower    = survival * exp(-z * std_err)
    upper    = min(1, survival * exp(z * std_err))

Once survival reaches 0, ``std_err``, ``lower`` and ``upper`` are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Z_95 = 1.959963984540054


def kaplan_meier(
    pairs: DataFrame,
    time: str = "days_between",
    event: str = "revisit_30day",
    groups: Sequence[str] = (),
    z: float = Z_95,
) -> DataFrame:
    """One curve per group (or one overall) with a row per distinct time."""
    groups = list(groups)
    at = (
        pairs.where(F.col(time).isNotNull())
        .groupBy(*groups, F.col(time).cast("double").alias("time"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count(F.when(F.col(event) == 1, 1)).alias("n_event"),
        )
        .withColumn("n_censor", F.col("_n") - F.col("n_event"))
    )
    by_time = Window.partitionBy(*groups).orderBy("time")
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    curve = at.withColumn("n_risk", F.sum("_n").over(after))
    # The product is a sum of logs; a factor of exactly 0 (every subject at
    # risk has the event) is tracked separately so that log(0) never occurs.
    factor = F.lit(1.0) - F.col("n_event") / F.col("n_risk")
    curve = curve.withColumns(
        {
            "_zero": F.max((factor <= 0).cast("int")).over(upto),
            "_logsum": F.sum(F.when(factor > 0, F.log(factor)).otherwise(F.lit(0.0))).over(upto),
            "_var": F.sum(
                F.try_divide(F.col("n_event").cast("double"), F.col("n_risk").cast("double") * (F.col("n_risk") - F.col("n_event")))
            ).over(upto),
        }
    )
    survival = F.when(F.col("_zero") == 1, F.lit(0.0)).otherwise(F.exp("_logsum"))
    curve = curve.withColumn("survival", survival)
    alive = F.col("survival") > 0
    se = F.when(alive, F.sqrt("_var"))
    curve = curve.withColumn("std_err", se)
    return curve.select(
        *groups,
        "time",
        F.col("n_risk").cast("bigint").alias("n_risk"),
        F.col("n_event").cast("bigint").alias("n_event"),
        F.col("n_censor").cast("bigint").alias("n_censor"),
        "survival",
        "std_err",
        F.when(alive, F.col("survival") * F.exp(-z * F.col("std_err"))).alias("lower"),
        F.when(alive, F.least(F.lit(1.0), F.col("survival") * F.exp(z * F.col("std_err")))).alias("upper"),
    )
