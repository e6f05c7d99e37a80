"""Aggregations over a flagged timeline: rates, per-patient summaries, flows, histograms.

Each function takes a DataFrame that already carries ``revisit_30day`` (and
``days_between`` or ``prev_*`` columns where needed) and returns a small
aggregate. All of them are partial-then-final aggregations; none gathers a
patient's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.codes import first_year
from carepath.operators.sequence import sequence


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to 2 places, halves to even; null when whole is 0."""
    return F.bround(F.try_divide(part * F.lit(100.0), whole), 2)


def revisit_summary(flags: DataFrame) -> DataFrame:
    """One row: ``total_visits``, ``total_revisits_30d`` and ``percent_revisit``."""
    return flags.agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.coalesce(F.sum("revisit_30day"), F.lit(0)).cast("bigint").alias("total_revisits_30d"),
    ).withColumn("percent_revisit", percent(F.col("total_revisits_30d"), F.col("total_visits")))


def patient_summary(flags: DataFrame, patient: str = "VisitLink", year: str = "YEAR") -> DataFrame:
    """Per patient: distinct years (a null year counts as one), visits and revisits.

    Two partial aggregations replace a distinct aggregate: first per
    (patient, year), so a null year is a group of its own, then per patient.
    """
    per_year = flags.groupBy(patient, year).agg(
        F.count(F.lit(1)).alias("_v"), F.sum("revisit_30day").alias("_r")
    )
    return per_year.groupBy(patient).agg(
        F.count(F.lit(1)).alias("years_seen"),
        F.sum("_v").cast("bigint").alias("total_visits"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("total_revisits_30d"),
    )


def top_patients(summary: DataFrame, n: int = 6, patient: str = "VisitLink") -> DataFrame:
    """The ``n`` patients with most visits; ties by patient key in byte order."""
    return summary.orderBy(F.desc("total_visits"), F.asc(patient)).limit(n)


def cross_year_revisits(flags: DataFrame, order, file_col: str = "dataset", patient: str = "VisitLink",
                        previous: str = "revisit", **skew) -> DataFrame:
    """Revisits whose delivery year differs from the patient's previous revisit (or visit).

    ``YEAR`` becomes the first four-digit run of ``file_col``. By default each
    flagged visit is paired with the patient's previous flagged visit, however
    far back; with ``previous="visit"`` it is paired with the previous visit
    of any kind. Rows are kept when the two years differ.
    """
    if previous not in ("revisit", "visit"):
        raise ValueError("previous must be 'revisit' or 'visit'")
    rows = flags.withColumn("YEAR", first_year(file_col))
    if previous == "revisit":
        rows = rows.where(F.col("revisit_30day") == 1)
    paired = sequence(rows, patient, order, prev={"prev_YEAR": "YEAR", "prev_VisitLink": patient}, **skew)
    return paired.where(
        (F.col("revisit_30day") == 1)
        & F.col("prev_VisitLink").isNotNull() & F.col("prev_YEAR").isNotNull() & (F.col("YEAR") != F.col("prev_YEAR"))
    )


def cross_year_flows(cross: DataFrame) -> DataFrame:
    """Counts per (from_year, to_year) of cross-year revisits."""
    return cross.groupBy(F.col("prev_YEAR").alias("from_year"), F.col("YEAR").alias("to_year")).agg(
        F.count(F.lit(1)).alias("n")
    )


def histogram(values: DataFrame, column: str, width: int = 2) -> DataFrame:
    """Counts in bins of ``width`` centred on multiples of ``width``, closed on the right.

    A value x falls in bin k = ceil((x - width/2) / width), spanning
    (k*width - width/2, k*width + width/2]. Every bin from the lowest to the
    highest occupied one is returned, empty ones with count 0. The bin range
    is derived from a one-row aggregate, so the extremes never pass through
    the driver.
    """
    half = width / 2.0
    binned = values.where(F.col(column).isNotNull()).select(F.ceil((F.col(column) - half) / width).alias("k"))
    counts = binned.groupBy("k").agg(F.count(F.lit(1)).alias("count"))
    bounds = counts.agg(F.min("k").alias("lo"), F.max("k").alias("hi")).where(F.col("lo").isNotNull())
    all_bins = bounds.select(F.explode(F.sequence("lo", "hi")).alias("k"))
    return (
        all_bins.join(counts, "k", "left")
        .select(
            (F.col("k") * width - half).cast("double").alias("bin_start"),
            (F.col("k") * width + half).cast("double").alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin_start")
    )


def source_transitions(flags: DataFrame) -> DataFrame:
    """Revisit counts per (prev_SOURCE, SOURCE) with the total of each side.

    The side totals are windows over the already-aggregated pairs, a table
    with one row per pair of care settings.
    """
    pairs = flags.where(F.col("revisit_30day") == 1).groupBy("prev_SOURCE", "SOURCE").agg(
        F.count(F.lit(1)).alias("n")
    )
    return pairs.withColumns(
        {
            "prev_total": F.sum("n").over(Window.partitionBy("prev_SOURCE")),
            "current_total": F.sum("n").over(Window.partitionBy("SOURCE")),
        }
    )


def rate_by(flags: DataFrame, *keys: str | Column, min_count: int | None = None) -> DataFrame:
    """``rate`` (mean flag) and ``count`` per group; optionally groups above ``min_count``."""
    out = flags.groupBy(*keys).agg(F.avg("revisit_30day").alias("rate"), F.count(F.lit(1)).alias("count"))
    return out.where(F.col("count") > min_count) if min_count is not None else out


def revisits_by(flags: DataFrame, key: str) -> DataFrame:
    """Sum of revisit flags per ``key`` (0 when none)."""
    return flags.groupBy(key).agg(F.coalesce(F.sum("revisit_30day"), F.lit(0)).cast("bigint").alias("revisits"))
