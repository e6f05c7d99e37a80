"""Patient-timeline columns: revisits, stable attributes, gaps, transfers, clean periods.

A patient is the exact ``VisitLink`` text (or value); a patient's encounters
are ordered by admission day (``DaysToEvent``, nulls last) and then by a
tiebreak such as the care setting and the record ``KEY``. Every column here is
either a function of the previous encounter in that order or of the patient's
earliest known attribute, so the whole timeline needs one sequencing pass
(:func:`carepath.operators.sequence.sequence`) followed by projections.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.codes import DIABETES_DX, code_flag
from carepath.operators.sequence import sequence

PATIENT = "VisitLink"
DAY = "DaysToEvent"

# Timeline orders: emergency visits alone, and both care settings together.
ORDER_BY_DAY_KEY = (DAY, "KEY")
ORDER_BY_DAY_SOURCE_KEY = (DAY, "SOURCE", "KEY")

REVISIT_DAYS = 30
CLEAN_DAYS = 180

# Columns whose previous-encounter value the timeline uses, when present.
_CARRIED = ("DaysToEvent", "SOURCE", "LOS", "DSHOSPID", "DISPuniform")
# Patient attributes fixed at their earliest known value.
_STABLE = {"first_age": "AGE", "first_sex": "FEMALE", "first_payer": "PAY1"}


def linkable(df: DataFrame, patient: str = PATIENT, day: str = DAY) -> DataFrame:
    """Encounters with a patient link and an admission day, before any cast.

    Text days that do not parse survive this filter and become null later, so
    they sort last in the patient's timeline.
    """
    return df.where(F.col(patient).isNotNull() & F.col(day).isNotNull())


def as_number(c: str) -> Column:
    """Numeric reading of a column; unparsable text becomes null."""
    return F.col(c).try_cast("double")


def prepare(df: DataFrame, patient: str = PATIENT, day: str = DAY) -> DataFrame:
    """Linkable encounters with the day (and length of stay, when present) as numbers."""
    out = linkable(df, patient, day).withColumn(day, as_number(day))
    if "los" in {c.lower() for c in out.columns}:
        out = out.withColumn("LOS", as_number("LOS"))
    return out


def sequenced(
    df: DataFrame,
    order: Sequence[str] = ORDER_BY_DAY_KEY,
    patient: str = PATIENT,
    stable: bool = True,
    **skew,
) -> DataFrame:
    """One sequencing pass: ``prev_*`` of the carried columns and ``first_*`` attributes.

    Adds ``prev_DaysToEvent``, ``prev_SOURCE``, ``prev_LOS``, ``prev_DSHOSPID``
    and ``prev_DISPuniform`` for those inputs present, ``first_age``,
    ``first_sex`` and ``first_payer`` when ``stable`` and the inputs exist, and
    ``is_first_visit``.
    """
    present = {c.lower() for c in df.columns}
    prev = {f"prev_{c}": c for c in _CARRIED if c.lower() in present}
    firsts = {name: c for name, c in _STABLE.items() if stable and c.lower() in present}
    return sequence(df, patient, order, prev=prev, first_nonnull=firsts, first_flag="is_first_visit", **skew)


def flag_revisits(seq: DataFrame, window_days: int = REVISIT_DAYS) -> DataFrame:
    """``days_between`` (admission to admission) and ``revisit_30day``.

    The flag is 1 when the gap to the previous encounter is at most
    ``window_days`` (same-day visits count), else 0; a first visit is 0.
    """
    gap = F.col(DAY) - F.col(f"prev_{DAY}")
    return seq.withColumns(
        {
            "days_between": gap,
            "revisit_30day": F.when(gap <= window_days, F.lit(1)).otherwise(F.lit(0)),
        }
    )


def discharge_gap(seq: DataFrame) -> DataFrame:
    """Days from the previous discharge to this admission: ``days_between`` minus previous ``LOS``.

    Null when either is null; negative when stays overlap.
    """
    gap = F.col(DAY) - F.col(f"prev_{DAY}")
    return seq.withColumn("gap_discharge_to_next_admit", gap - F.col("prev_LOS"))


def detect_transfers(seq: DataFrame) -> DataFrame:
    """Transfer-out, transfer-in and potential-transfer flags.

    A potential transfer is the three-valued AND of: the previous hospital is
    known, differs from this one, this admission falls on the previous
    admission day plus the previous length of stay, this admission source is
    a transfer (code 2) and the previous disposition was a transfer (code 2).
    A first visit is false. Returns the input unchanged when the hospital,
    disposition or admission-source column is absent.
    """
    present = {c.lower() for c in seq.columns}
    missing = [c for c in ("DISPuniform", "ASOURCE", "DSHOSPID") if c.lower() not in present]
    if missing:
        # Column names resolve case-insensitively, as Spark resolves them.
        warnings.warn(f"transfer detection skipped: missing columns {missing}", stacklevel=2)
        return seq
    potential = (
        F.col("prev_DSHOSPID").isNotNull()
        & (F.col("DSHOSPID") != F.col("prev_DSHOSPID"))
        & (F.col(DAY) == F.col(f"prev_{DAY}") + F.col("prev_LOS"))
        & (F.col("ASOURCE") == "2")
        & (F.col("prev_DISPuniform") == "2")
    )
    return seq.withColumns(
        {
            "is_transfer_out": F.col("DISPuniform") == "2",
            "is_transfer_in": F.col("ASOURCE") == "2",
            "is_potential_transfer": F.when(F.col("is_first_visit"), F.lit(False)).otherwise(potential),
        }
    )


def clean_period(seq: DataFrame, dx_code: str = DIABETES_DX, clean_days: int = CLEAN_DAYS) -> DataFrame:
    """Clean-period and index-event flags, plus the condition flag of ``DX1``.

    ``clean_period`` is true when there is no previous encounter or the gap to
    it is at least ``clean_days``; any encounter counts, whatever its
    diagnosis. ``is_index_event`` equals ``clean_period``. Both are null when
    the day is null.
    """
    day, prev_day = F.col(DAY), F.col(f"prev_{DAY}")
    clean = (
        F.when(day.isNull(), F.lit(None).cast("boolean"))
        .when(prev_day.isNull(), F.lit(True))
        .otherwise(day - prev_day >= clean_days)
    )
    return seq.withColumns(
        {
            "condition_flag": code_flag("DX1", dx_code),
            "prev_event_time": prev_day,
            "clean_period": clean,
            "is_index_event": clean,
        }
    )


def enrich(seq: DataFrame, dx_code: str = DIABETES_DX, clean_days: int = CLEAN_DAYS) -> DataFrame:
    """All timeline columns on a sequenced frame."""
    out = flag_revisits(seq)
    if "los" in {c.lower() for c in seq.columns}:
        out = discharge_gap(out)
        out = detect_transfers(out)
    return clean_period(out, dx_code, clean_days)


def revisit_flags(df: DataFrame, order: Sequence[str] = ORDER_BY_DAY_KEY, **skew) -> DataFrame:
    """Linkable encounters with ``prev_*``, ``days_between`` and ``revisit_30day``."""
    return flag_revisits(sequenced(prepare(df), order, stable=False, **skew))
