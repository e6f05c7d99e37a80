"""Episodes of care: inpatient stays joined by hospital transfers.

A patient who is moved to another hospital has two stays but one illness.
Counting the second stay as a readmission would blame the first hospital for a
transfer, so stays are merged into episodes before readmissions are judged.
Two sequencing passes do this: one finds the stays that start an episode, one
numbers the episodes. Both split heavy patients over several tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.operators.sequence import hot_keys, sequence
from carepath.operators.timeline import DAY, PATIENT, REVISIT_DAYS

TRANSFER = "2"


def _continues() -> Column:
    """Whether a stay follows a transfer: elsewhere, on the day of the last discharge, coded so on both sides."""
    joined = (
        (F.col("DSHOSPID") != F.col("prev_DSHOSPID"))
        & (F.col(DAY) == F.col(f"prev_{DAY}") + F.col("prev_LOS"))
        & (F.col("ASOURCE") == TRANSFER)
        & (F.col("prev_DISPuniform") == TRANSFER)
    )
    return F.coalesce(joined, F.lit(False))


def care_episodes(stays: DataFrame, first: Mapping[str, str] | None = None, last: Mapping[str, str] | None = None,
                  window_days: int = REVISIT_DAYS) -> DataFrame:
    """One row per episode of care of each patient, with the readmission flag.

    ``stays`` holds linkable stays with ``KEY``, ``VisitLink``,
    ``DaysToEvent``, ``LOS``, ``DSHOSPID``, ``ASOURCE`` and ``DISPuniform``;
    rows with equal ``KEY`` are copies and count once. Returns ``VisitLink``,
    ``episode_no`` from 1, ``stays``, ``start_day``, ``discharge_day``,
    ``days_since_discharge`` and ``readmission_30day``. ``first`` and ``last``
    map names of further columns to columns of an episode's first or last stay.
    """
    first, last = dict(first or {}), dict(last or {})
    hot = hot_keys(stays, PATIENT)
    carried = ("KEY", DAY, "LOS", "DSHOSPID", "DISPuniform")
    seq = sequence(stays, PATIENT, (DAY, "KEY"), prev={f"prev_{c}": c for c in carried}, hot=hot)
    # Copies lie side by side in the order, so all but the first can go here.
    once = seq.where(~F.col("KEY").eqNullSafe(F.col("prev_KEY"))).withColumn("starts", ~_continues())
    numbered = sequence(once.drop(*[f"prev_{c}" for c in carried]), PATIENT, (DAY, "KEY"),
                        running_count={"episode_no": "starts"}, hot=hot)
    order = F.struct(DAY, "KEY")
    episodes = numbered.groupBy(PATIENT, "episode_no").agg(
        F.count(F.lit(1)).alias("stays"),
        F.min(DAY).alias("start_day"),
        F.max_by(F.col(DAY) + F.col("LOS"), order).alias("discharge_day"),
        *[F.min_by(c, order).alias(name) for name, c in first.items()],
        *[F.max_by(c, order).alias(name) for name, c in last.items()],
    )
    since = F.col("start_day") - F.col("prev_discharge_day")
    return sequence(episodes, PATIENT, ("episode_no",), prev={"prev_discharge_day": "discharge_day"}, hot=hot).select(
        PATIENT, F.col("episode_no").cast("int").alias("episode_no"), "stays", "start_day", "discharge_day",
        since.alias("days_since_discharge"),
        F.when(since <= window_days, 1).otherwise(0).alias("readmission_30day"), *first, *last)


def followed_by_readmission(episodes: DataFrame) -> DataFrame:
    """Episodes with ``readmitted``: whether the patient's next episode is a readmission."""
    back = episodes.withColumn("_back", -F.col("episode_no"))
    return sequence(back, PATIENT, ("_back",), prev={"_next": "readmission_30day"}).withColumn(
        "readmitted", F.coalesce(F.col("_next") == 1, F.lit(False))).drop("_back", "_next")


def standardized_ratios(episodes: DataFrame, unit: str, mix: list[str]) -> DataFrame:
    """Readmissions of each ``unit`` against those expected for its patients.

    An episode's expected value is the share of readmitted episodes among all
    episodes that equal it in the columns ``mix``; nulls equal each other. A
    unit's episodes are first counted per patient group, so only those counts
    meet the shares.
    """
    group = F.struct(*[F.struct(F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in mix])
    cells = episodes.withColumn("mix", F.to_json(group)).groupBy(unit, "mix").agg(
        F.count(F.lit(1)).alias("episodes"), F.count_if("readmitted").alias("readmissions"))
    shares = cells.groupBy("mix").agg((F.sum("readmissions") / F.sum("episodes")).alias("share"))
    totals = cells.join(shares, "mix").groupBy(unit).agg(
        F.sum("episodes").alias("episodes"), F.sum("readmissions").alias("readmissions"),
        F.sum(F.col("episodes") * F.col("share")).alias("expected"))
    return totals.withColumn("ratio", F.when(F.col("expected") != 0, F.col("readmissions") / F.col("expected")))
