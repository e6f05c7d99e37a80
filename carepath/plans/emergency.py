"""Emergency-visit timeline queries over the ``ed_visits`` table.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. They share one plan shape: scan the needed columns, drop
unlinkable rows, sequence each patient's visits once, then project or
aggregate. Aggregates over the timeline are partial-then-final aggregations,
so the only wide exchange of visit rows is the sequencing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.operators import graphs, reports, survival
from carepath.operators import timeline as tl
from carepath.operators.sequence import hot_keys
from carepath.sources.encounters import SEDD
from carepath.sources.tables import ED_VISITS, load

# Columns of ed_visits that the timeline queries read.
_TIMELINE_INPUT = ["KEY", "VisitLink", "DaysToEvent", "LOS", "AGE", "FEMALE", "PAY1",
                   "DSHOSPID", "DISPuniform", "ASOURCE", "DX1", "YEAR", "dataset"]


def emergency_visits(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """``ed_visits`` with ``SOURCE`` set to the emergency care setting."""
    df = load(spark, tables_dir, ED_VISITS)
    if columns is not None:
        df = df.select(*columns)
    return df.withColumn("SOURCE", F.lit(SEDD))


def emergency_timeline(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
                       stable: bool = True) -> DataFrame:
    """Sequenced and enriched emergency visits (all timeline columns)."""
    visits = tl.prepare(emergency_visits(spark, tables_dir, columns or _TIMELINE_INPUT))
    return tl.enrich(tl.sequenced(visits, tl.ORDER_BY_DAY_KEY, stable=stable))


def emergency_flags(spark: SparkSession, tables_dir: str, extra: list[str] | None = None,
                    **skew) -> DataFrame:
    """Sequenced emergency visits with the revisit flag only."""
    cols = ["KEY", "VisitLink", "DaysToEvent"] + list(extra or [])
    visits = tl.prepare(emergency_visits(spark, tables_dir, list(dict.fromkeys(cols))))
    return tl.flag_revisits(tl.sequenced(visits, tl.ORDER_BY_DAY_KEY, stable=False, **skew))


# ---------------------------------------------------------------------------
# Timeline columns


def flag_revisits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linkable visit with its previous visit's day and source and the 30-day flag."""
    return emergency_flags(spark, tables_dir).select(
        "KEY", "VisitLink", "DaysToEvent", "SOURCE", "prev_DaysToEvent", "prev_SOURCE",
        "days_between", F.col("revisit_30day").cast("int"),
    )




def stable_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit with the patient's earliest known age, sex and payer."""
    visits = tl.prepare(emergency_visits(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "AGE", "FEMALE", "PAY1"]))
    seq = tl.sequenced(visits)
    return seq.select("KEY", "VisitLink", "DaysToEvent", "first_age", "first_sex", "first_payer")




def discharge_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit with days from the previous discharge to this admission."""
    visits = tl.prepare(emergency_visits(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "LOS"]))
    seq = tl.discharge_gap(tl.flag_revisits(tl.sequenced(visits, stable=False)))
    return seq.select("KEY", "VisitLink", "DaysToEvent", "days_between", "LOS", "gap_discharge_to_next_admit")




def detect_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit with transfer-out, transfer-in and potential-transfer flags."""
    visits = tl.prepare(emergency_visits(
        spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "LOS", "DSHOSPID", "DISPuniform", "ASOURCE"]))
    seq = tl.detect_transfers(tl.sequenced(visits, stable=False))
    return seq.select("KEY", "VisitLink", "DaysToEvent", "is_transfer_out", "is_transfer_in", "is_potential_transfer")




def clean_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit with the diabetes flag and 180-day clean-period / index-event flags."""
    visits = tl.prepare(emergency_visits(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "DX1"]))
    seq = tl.clean_period(tl.sequenced(visits, stable=False))
    return seq.select("KEY", "VisitLink", "DaysToEvent", "condition_flag", "prev_event_time",
                      "clean_period", "is_index_event")




# ---------------------------------------------------------------------------
# Summaries


def _percent(revisits, visits):
    return reports.percent(revisits, visits)


def revisit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: visits, 30-day revisits and their share in percent."""
    return reports.revisit_summary(emergency_flags(spark, tables_dir))


def patient_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient: distinct delivery years (a null year counts), visits and 30-day revisits."""
    return reports.patient_summary(emergency_flags(spark, tables_dir, ["YEAR"]))


def top_patients(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """The ``n`` patients with the most visits; ties by patient link in byte order."""
    return reports.top_patients(patient_summary(spark, tables_dir), n)


def patient_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct linkable patients (exact link text) of the emergency visits."""
    return (
        emergency_visits(spark, tables_dir, ["VisitLink", "DaysToEvent"])
        .where(F.col("VisitLink").isNotNull() & F.col("DaysToEvent").isNotNull())
        .select("VisitLink")
        .distinct()
    )


def distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of distinct linkable patients among emergency visits."""
    return patient_keys(spark, tables_dir)



DEFAULT_SEED = 20240101


def patient_draw(key: str, seed: int):
    """A uniform pseudo-random number in [0, 1) per patient, fixed by ``seed``.

    It depends only on the seed and the key text, so a draw does not change
    with partitioning, input order or the patient's visit count.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_patients(spark: SparkSession, tables_dir: str, n: int = 1, seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable uniform sample of ``n`` patients (top-``n`` by seeded hash)."""
    return (
        patient_keys(spark, tables_dir)
        .withColumn("_draw", patient_draw("VisitLink", seed))
        .orderBy("_draw", "VisitLink")
        .limit(n)
        .select("VisitLink")
    )


def patient_history(spark: SparkSession, tables_dir: str, patient: str = "100000000") -> DataFrame:
    """One patient's visits in timeline order with gaps and flags, numbered by ``seq``.

    The filter on the link reaches the Parquet scan, so only that patient's
    rows are read; the sequencing still splits the patient over tasks when it
    is one of the heavy default links.
    """
    visits = tl.prepare(
        emergency_visits(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "YEAR", "dataset"])
        .where(F.col("VisitLink") == patient)
    )
    seq = tl.flag_revisits(
        tl.sequence(visits, "VisitLink", tl.ORDER_BY_DAY_KEY, prev={"prev_DaysToEvent": "DaysToEvent"},
                    position="seq")
    )
    return seq.select(
        F.col("seq").cast("int").alias("seq"), "VisitLink", "YEAR",
        F.concat("dataset", F.lit(".parquet")).alias("FILE"),
        "DaysToEvent", "days_between", F.col("revisit_30day").cast("int"),
    ).orderBy("seq")


def cross_year_revisits(spark: SparkSession, tables_dir: str, previous: str = "revisit") -> DataFrame:
    """Revisits whose delivery year differs from the patient's previous revisit.

    ``YEAR`` is the delivery year (first four digits of the dataset name). Each
    flagged visit is paired with the patient's previous flagged visit however
    far back, as the yearly cross-file count defines it; ``previous="visit"``
    pairs it with the previous visit of any kind instead.
    """
    hot = hot_keys(emergency_visits(spark, tables_dir, ["VisitLink"]), "VisitLink")
    flags = emergency_flags(spark, tables_dir, ["dataset"], hot=hot)
    return reports.cross_year_revisits(flags, tl.ORDER_BY_DAY_KEY, "dataset", previous=previous, hot=hot).select(
        "KEY", "VisitLink", "DaysToEvent", "YEAR", "prev_YEAR", "prev_VisitLink")


def cross_year_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of cross-year revisits per (previous year, current year)."""
    return reports.cross_year_flows(cross_year_revisits(spark, tables_dir))


def revisits_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total 30-day revisits per data year as stored (null year is one group)."""
    return reports.revisits_by(emergency_flags(spark, tables_dir, ["YEAR"]), "YEAR")


def revisit_rate_by_diagnosis(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """Revisit rate per principal diagnosis text, for codes on more than ``min_count`` visits."""
    return reports.rate_by(emergency_flags(spark, tables_dir, ["DX1"]), "DX1", min_count=min_count)


def revisit_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of revisits in two-day bins of ``days_between``, empty bins included.

    Bins are centred on even numbers and closed on the right: (-1, 1],
    (1, 3], ... A value x falls in bin k = ceil((x - 1) / 2), spanning
    (2k - 1, 2k + 1].
    """
    gaps = emergency_flags(spark, tables_dir).where(F.col("revisit_30day") == 1)
    return reports.histogram(gaps, "days_between", width=2)


def discharge_gap_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and revisits per distinct discharge-to-admission gap."""
    visits = tl.prepare(emergency_visits(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "LOS"]))
    seq = tl.discharge_gap(tl.flag_revisits(tl.sequenced(visits, stable=False)))
    return (
        seq.where(F.col("gap_discharge_to_next_admit").isNotNull())
        .groupBy(F.col("gap_discharge_to_next_admit").alias("gap"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("revisit_30day").cast("bigint").alias("revisits"))
    )




def revisit_rate_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline revisit share per delivered dataset (timeline across all datasets)."""
    return (
        emergency_flags(spark, tables_dir, ["dataset"])
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("total_visits"),
             F.coalesce(F.sum("revisit_30day"), F.lit(0)).cast("bigint").alias("total_revisits_30d"))
        .withColumn("percent_revisit", _percent(F.col("total_revisits_30d"), F.col("total_visits")))
    )




def index_events_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, index events and diabetes index events per data year."""
    visits = tl.prepare(emergency_visits(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "DX1", "YEAR"]))
    seq = tl.clean_period(tl.sequenced(visits, stable=False))
    idx = F.coalesce(F.col("is_index_event"), F.lit(False))
    return seq.groupBy("YEAR").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(idx, 1)).alias("index_events"),
        F.count(F.when(idx & F.col("condition_flag"), 1)).alias("condition_index_events"),
    )




def _flags_with_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    visits = tl.prepare(emergency_visits(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "AGE", "FEMALE", "PAY1"]))
    return tl.flag_revisits(tl.sequenced(visits))


def revisit_rate_by_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients, visits, revisits and revisit rate by the patient's earliest known payer."""
    seq = _flags_with_stable(spark, tables_dir)
    per_patient = seq.groupBy("first_payer", "VisitLink").agg(
        F.count(F.lit(1)).alias("v"), F.sum("revisit_30day").alias("r")
    )
    return per_patient.groupBy("first_payer").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("v").cast("bigint").alias("visits"),
        F.sum("r").cast("bigint").alias("revisits"),
    ).withColumn("revisit_rate", F.col("revisits") / F.col("visits"))





def revisit_rate_by_age_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, revisits and revisit rate by ten-year band of earliest age and by earliest sex."""
    seq = _flags_with_stable(spark, tables_dir)
    band = (F.floor(F.col("first_age") / 10) * 10).cast("bigint")
    return seq.groupBy(band.alias("age_band"), "first_sex").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("revisit_30day").cast("bigint").alias("revisits"),
    ).withColumn("revisit_rate", F.col("revisits") / F.col("visits"))




def _transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    visits = tl.prepare(emergency_visits(
        spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "LOS", "DSHOSPID", "DISPuniform", "ASOURCE"]))
    return tl.detect_transfers(tl.sequenced(visits, stable=False))


def transfer_counts_by_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receiving hospital: visits, likely transfers in, and undecidable visits."""
    return _transfers(spark, tables_dir).groupBy("DSHOSPID").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("is_potential_transfer"), 1)).alias("transfers"),
        F.count(F.when(F.col("is_potential_transfer").isNull(), 1)).alias("undecided"),
    )





def transfer_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(from_hospital, to_hospital) of every likely transfer."""
    return _transfers(spark, tables_dir).where(F.col("is_potential_transfer")).select(
        F.col("prev_DSHOSPID").alias("from_hospital"), F.col("DSHOSPID").alias("to_hospital")
    )


def transfer_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of likely transfers per (sending, receiving) hospital pair."""
    return transfer_edges(spark, tables_dir).groupBy("from_hospital", "to_hospital").agg(
        F.count(F.lit(1)).alias("n")
    )




def condition_patient_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient with a diabetes-coded visit: such visits, index visits and revisits among them."""
    visits = tl.prepare(emergency_visits(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "DX1"]))
    seq = tl.clean_period(tl.flag_revisits(tl.sequenced(visits, stable=False)))
    cond = seq.where(F.col("condition_flag"))
    return cond.groupBy("VisitLink").agg(
        F.count(F.lit(1)).alias("condition_visits"),
        F.count(F.when(F.coalesce(F.col("is_index_event"), F.lit(False)), 1)).alias("condition_index_visits"),
        F.count(F.when(F.col("revisit_30day") == 1, 1)).alias("condition_revisits"),
    )





# ---------------------------------------------------------------------------
# Survival, chains, frequent use and transfer networks


def kaplan_meier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-limit curve of days to the next visit, with 95% bounds."""
    return survival.kaplan_meier(emergency_flags(spark, tables_dir))


def revisit_chains(spark: SparkSession, tables_dir: str, window_days: int = tl.REVISIT_DAYS) -> DataFrame:
    """Runs of back-to-back revisits: a visit followed by visits each within 30 days of the one before.

    A chain starts at a visit whose flag is 0 and runs up to the next such
    visit. Visits of one patient on one day always share a chain (their gap
    is 0), so the chains are found on the patient's distinct days: visits are
    first counted per (patient, day), then a chain starts on a day more than
    ``window_days`` after the previous one, and each day takes the latest
    chain start at or before it.
    """
    visits = tl.prepare(emergency_visits(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent"]))
    days = visits.groupBy("VisitLink", "DaysToEvent").agg(F.count(F.lit(1)).alias("n"))
    hot = hot_keys(emergency_visits(spark, tables_dir, ["VisitLink"]), "VisitLink")
    days = tl.sequence(days, "VisitLink", ["DaysToEvent"], prev={"prev_day": "DaysToEvent"}, hot=hot)
    starts = days.withColumn(
        "_start",
        F.when(F.col("prev_day").isNull() | (F.col("DaysToEvent") - F.col("prev_day") > window_days),
               F.col("DaysToEvent")),
    )
    chained = tl.sequence(starts, "VisitLink", ["DaysToEvent"], running_max={"start_day": "_start"}, hot=hot)
    return (
        chained.groupBy("VisitLink", "start_day")
        .agg(F.max("DaysToEvent").alias("end_day"), F.sum("n").cast("bigint").alias("visits"))
        .where(F.col("visits") >= 2)
        .select("VisitLink", "start_day", "end_day", "visits")
    )


def frequent_visitors(spark: SparkSession, tables_dir: str, span_days: int = 365, min_visits: int = 4) -> DataFrame:
    """Patients with at least ``min_visits`` visits inside some ``span_days``-day span.

    The busiest span can be taken to start on a visit day, so for each of a
    patient's distinct days the visits in [d, d + span_days - 1] are summed
    with a range window over the per-day counts. The window runs on one row
    per (patient, day), so its partitions are bounded by the calendar span of
    the data, not by the number of visits.
    """
    visits = tl.prepare(emergency_visits(spark, tables_dir, ["VisitLink", "DaysToEvent"]))
    days = visits.groupBy("VisitLink", "DaysToEvent").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("VisitLink").orderBy("DaysToEvent").rangeBetween(0, span_days - 1)
    spans = days.withColumn("in_span", F.sum("n").over(ahead))
    return (
        spans.groupBy("VisitLink")
        .agg(F.max("in_span").cast("bigint").alias("max_visits_365"))
        .where(F.col("max_visits_365") >= min_visits)
    )


def hospital_transfer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks of hospitals linked by likely transfers (connected components).

    Each hospital's component is the smallest hospital id, in byte order,
    reachable through transfer links taken as undirected.
    """
    edges = transfer_edges(spark, tables_dir).select(F.col("from_hospital").alias("a"), F.col("to_hospital").alias("b"))
    return graphs.min_label_components(edges, "hospital", "component")


# ---------------------------------------------------------------------------
# Approximate and sampled summaries


def approx_distinct_patients_by_year(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per data year (HyperLogLog++, relative std. error ``rsd``)."""
    visits = tl.linkable(emergency_visits(spark, tables_dir, ["VisitLink", "DaysToEvent", "YEAR"]))
    return visits.groupBy("YEAR").agg(
        F.approx_count_distinct("VisitLink", rsd).cast("double").alias("patients_estimate")
    )


def approx_days_between_quantiles(spark: SparkSession, tables_dir: str,
                                  quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of days between consecutive visits (rank error about 1/``accuracy``)."""
    flags = emergency_flags(spark, tables_dir).where(F.col("days_between").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = flags.agg(F.percentile_approx("days_between", qs, accuracy).alias("days"))
    return est.select(F.posexplode("days").alias("i", "days")).select(
        qs.getItem(F.col("i")).alias("q"), F.col("days").cast("double").alias("days")
    )


def approx_top_diagnoses(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent principal diagnosis texts with their counts.

    A map-side partial count per task and one small shuffle of (code, count)
    pairs give exact counts in one pass over the data; the code vocabulary,
    not the row count, bounds the shuffle. The counts therefore meet any
    approximation bound with zero error.
    """
    dx = load(spark, tables_dir, ED_VISITS).select("DX1").where(F.col("DX1").isNotNull())
    return (
        dx.groupBy("DX1").agg(F.count(F.lit(1)).alias("count_estimate"))
        .orderBy(F.desc("count_estimate"), F.asc("DX1"))
        .limit(k)
    )


def sampled_revisit_summary(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Headline revisit share over a repeatable Bernoulli sample of whole patients."""
    visits = tl.prepare(emergency_visits(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent"]))
    return sampled_summary(visits, fraction, seed)


def sampled_summary(visits: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Revisit summary over patients kept independently with probability ``fraction``.

    Each patient is kept when its seeded hash draw falls below ``fraction``,
    so a kept patient keeps all visits and the draw is the same for any
    partitioning. The sample is taken before sequencing, which shrinks the
    exchange by the sampling fraction. A link value shared by a large share
    of all visits (a feed default) is one patient here, so whether it is
    drawn moves the estimate by its weight.
    """
    kept = visits.where(patient_draw("VisitLink", seed) < fraction)
    flags = tl.flag_revisits(tl.sequenced(kept, stable=False))
    per_patient = flags.groupBy("VisitLink").agg(
        F.count(F.lit(1)).alias("v"), F.sum("revisit_30day").alias("r")
    )
    return per_patient.agg(
        F.count(F.lit(1)).alias("sampled_patients"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("total_visits"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("total_revisits_30d"),
    ).withColumn("percent_revisit", _percent(F.col("total_revisits_30d"), F.col("total_visits")))


def weighted_sampled_revisit_summary(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Headline revisit share from a patient sample that keeps heavy links whole and weights the others."""
    return weighted_summary(tl.prepare(emergency_visits(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent"])), fraction, seed)


def weighted_summary(visits: DataFrame, fraction: float, seed: int, heavy_share: float = 0.01) -> DataFrame:
    """Revisit summary estimated from all heavy patients and a share ``fraction`` of the others.

    A default link with a tenth of all visits would move a plain sample by its
    whole weight, depending on whether it is drawn. Patients with at least
    ``heavy_share`` of all visits are therefore always kept and count as they
    are; every other patient kept stands for ``1 / fraction`` patients.
    """
    least = visits.count() * heavy_share
    counts = visits.groupBy("VisitLink").agg(F.count(F.lit(1)).alias("n"))
    # There are at most 1 / heavy_share such patients.
    heavy = [r[0] for r in counts.where(F.col("n") >= least).select("VisitLink").collect()]
    is_heavy = F.col("VisitLink").isin(heavy)
    kept = visits.where(is_heavy | (patient_draw("VisitLink", seed) < fraction))
    flags = tl.flag_revisits(tl.sequenced(kept, stable=False, hot=heavy))
    per_patient = flags.groupBy("VisitLink").agg(F.count(F.lit(1)).alias("v"), F.sum("revisit_30day").alias("r")).withColumns(
        {"heavy": is_heavy, "weight": F.when(is_heavy, 1.0).otherwise(1.0 / fraction)})
    return per_patient.agg(
        F.count_if("heavy").alias("heavy_patients"), F.count_if(~F.col("heavy")).alias("sampled_patients"),
        F.coalesce(F.sum(F.col("v") * F.col("weight")), F.lit(0.0)).alias("estimated_visits"),
        F.coalesce(F.sum(F.col("r") * F.col("weight")), F.lit(0.0)).alias("estimated_revisits_30d"),
    ).withColumn("percent_revisit", _percent(F.col("estimated_revisits_30d"), F.col("estimated_visits")))


# ---------------------------------------------------------------------------
# The same results stated as SQL over the ``ed_visits`` table (DuckDB
# dialect), used by the tests as an independent statement of each query.

# Every emergency timeline column in one pass over linkable visits.
ED_TIMELINE_SQL = """
WITH v AS (
  SELECT *, CAST(DaysToEvent AS DOUBLE) AS D, CAST(LOS AS DOUBLE) AS L
  FROM ed_visits WHERE VisitLink IS NOT NULL AND DaysToEvent IS NOT NULL
), s AS (
  SELECT v.*,
         row_number() OVER w AS rn,
         lag(D) OVER w AS prev_D, lag(L) OVER w AS prev_L,
         lag(DSHOSPID) OVER w AS prev_H, lag(DISPuniform) OVER w AS prev_DISP,
         first_value(AGE IGNORE NULLS) OVER wa AS first_age,
         first_value(FEMALE IGNORE NULLS) OVER wa AS first_sex,
         first_value(PAY1 IGNORE NULLS) OVER wa AS first_payer
  FROM v
  WINDOW w AS (PARTITION BY VisitLink ORDER BY D, KEY),
         wa AS (PARTITION BY VisitLink ORDER BY D, KEY ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), t AS (
  SELECT s.*,
         D - prev_D AS days_between,
         CAST(CASE WHEN D - prev_D <= 30 THEN 1 ELSE 0 END AS INTEGER) AS revisit_30day,
         D - prev_D - prev_L AS gap,
         CASE WHEN rn = 1 THEN false
              ELSE (prev_H IS NOT NULL) AND (DSHOSPID <> prev_H) AND (D = prev_D + prev_L)
                   AND (ASOURCE = '2') AND (prev_DISP = '2') END AS is_potential_transfer,
         coalesce(starts_with(DX1, '250'), false) AS condition_flag,
         prev_D IS NULL OR D - prev_D >= 180 AS is_index_event
  FROM s
)
"""

FLAG_REVISITS_SQL = ED_TIMELINE_SQL + """
SELECT KEY, VisitLink, D AS DaysToEvent, 'SEDD' AS SOURCE, prev_D AS prev_DaysToEvent,
       CASE WHEN prev_D IS NOT NULL THEN 'SEDD' END AS prev_SOURCE, days_between, revisit_30day
FROM t
"""

STABLE_ATTRIBUTES_SQL = ED_TIMELINE_SQL + """
SELECT KEY, VisitLink, D AS DaysToEvent, first_age, first_sex, first_payer FROM t
"""

DISCHARGE_GAP_SQL = ED_TIMELINE_SQL + """
SELECT KEY, VisitLink, D AS DaysToEvent, days_between, L AS LOS, gap AS gap_discharge_to_next_admit FROM t
"""

DETECT_TRANSFERS_SQL = ED_TIMELINE_SQL + """
SELECT KEY, VisitLink, D AS DaysToEvent, DISPuniform = '2' AS is_transfer_out, ASOURCE = '2' AS is_transfer_in,
       is_potential_transfer
FROM t
"""

CLEAN_PERIOD_SQL = ED_TIMELINE_SQL + """
SELECT KEY, VisitLink, D AS DaysToEvent, condition_flag, prev_D AS prev_event_time,
       is_index_event AS clean_period, is_index_event
FROM t
"""

REVISIT_SUMMARY_SQL = ED_TIMELINE_SQL + """
SELECT count(*) AS total_visits, CAST(coalesce(sum(revisit_30day), 0) AS BIGINT) AS total_revisits_30d,
       round_even(100.0 * coalesce(sum(revisit_30day), 0) / nullif(count(*), 0), 2) AS percent_revisit
FROM t
"""

PATIENT_SUMMARY_SQL = ED_TIMELINE_SQL + """
SELECT VisitLink, count(DISTINCT coalesce(CAST(YEAR AS VARCHAR), '<null>')) AS years_seen,
       count(*) AS total_visits, CAST(sum(revisit_30day) AS BIGINT) AS total_revisits_30d
FROM t GROUP BY VisitLink
"""

TOP_PATIENTS_SQL = ED_TIMELINE_SQL + """
SELECT VisitLink, count(DISTINCT coalesce(CAST(YEAR AS VARCHAR), '<null>')) AS years_seen,
       count(*) AS total_visits, CAST(sum(revisit_30day) AS BIGINT) AS total_revisits_30d
FROM t GROUP BY VisitLink ORDER BY total_visits DESC, VisitLink LIMIT 6
"""

DISTINCT_PATIENTS_SQL = """
SELECT DISTINCT VisitLink FROM ed_visits WHERE VisitLink IS NOT NULL AND DaysToEvent IS NOT NULL
"""

CROSS_YEAR_REVISITS_SQL = ED_TIMELINE_SQL + """
, r AS (
  SELECT KEY, VisitLink, D AS DaysToEvent, CAST(regexp_extract(dataset, '\\d{4}') AS INTEGER) AS YEAR,
         lag(CAST(regexp_extract(dataset, '\\d{4}') AS INTEGER)) OVER w AS prev_YEAR,
         lag(VisitLink) OVER w AS prev_VisitLink
  FROM t WHERE revisit_30day = 1
  WINDOW w AS (PARTITION BY VisitLink ORDER BY D, KEY)
)
SELECT * FROM r WHERE prev_YEAR IS NOT NULL AND prev_VisitLink IS NOT NULL AND YEAR <> prev_YEAR
"""

CROSS_YEAR_FLOWS_SQL = ED_TIMELINE_SQL + """
, r AS (
  SELECT CAST(regexp_extract(dataset, '\\d{4}') AS INTEGER) AS YEAR,
         lag(CAST(regexp_extract(dataset, '\\d{4}') AS INTEGER)) OVER w AS prev_YEAR
  FROM t WHERE revisit_30day = 1
  WINDOW w AS (PARTITION BY VisitLink ORDER BY D, KEY)
)
SELECT prev_YEAR AS from_year, YEAR AS to_year, count(*) AS n
FROM r WHERE prev_YEAR IS NOT NULL AND YEAR <> prev_YEAR GROUP BY 1, 2
"""

REVISITS_BY_YEAR_SQL = ED_TIMELINE_SQL + """
SELECT YEAR, CAST(sum(revisit_30day) AS BIGINT) AS revisits FROM t GROUP BY YEAR
"""

REVISIT_RATE_BY_DIAGNOSIS_SQL = ED_TIMELINE_SQL + """
SELECT DX1, avg(revisit_30day) AS rate, count(*) AS count FROM t GROUP BY DX1 HAVING count(*) > 100
"""

REVISIT_GAP_HISTOGRAM_SQL = ED_TIMELINE_SQL + """
, b AS (SELECT CAST(ceil((days_between - 1) / 2.0) AS BIGINT) AS k FROM t WHERE revisit_30day = 1),
c AS (SELECT k, count(*) AS n FROM b GROUP BY k),
r AS (SELECT unnest(range(min(k), max(k) + 1)) AS k FROM c HAVING count(*) > 0)
SELECT CAST(2 * r.k - 1 AS DOUBLE) AS bin_start, CAST(2 * r.k + 1 AS DOUBLE) AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM r LEFT JOIN c USING (k)
"""

DISCHARGE_GAP_DISTRIBUTION_SQL = ED_TIMELINE_SQL + """
SELECT gap, count(*) AS n, CAST(sum(revisit_30day) AS BIGINT) AS revisits
FROM t WHERE gap IS NOT NULL GROUP BY gap
"""

REVISIT_RATE_BY_DATASET_SQL = ED_TIMELINE_SQL + """
SELECT dataset, count(*) AS total_visits, CAST(sum(revisit_30day) AS BIGINT) AS total_revisits_30d,
       round_even(100.0 * sum(revisit_30day) / count(*), 2) AS percent_revisit
FROM t GROUP BY dataset
"""

INDEX_EVENTS_BY_YEAR_SQL = ED_TIMELINE_SQL + """
SELECT YEAR, count(*) AS visits, count(*) FILTER (WHERE is_index_event) AS index_events,
       count(*) FILTER (WHERE is_index_event AND condition_flag) AS condition_index_events
FROM t GROUP BY YEAR
"""

REVISIT_RATE_BY_PAYER_SQL = ED_TIMELINE_SQL + """
SELECT first_payer, count(DISTINCT VisitLink) AS patients, count(*) AS visits,
       CAST(sum(revisit_30day) AS BIGINT) AS revisits, sum(revisit_30day) / count(*) AS revisit_rate
FROM t GROUP BY first_payer
"""

REVISIT_RATE_BY_AGE_SEX_SQL = ED_TIMELINE_SQL + """
SELECT CAST(floor(first_age / 10) * 10 AS BIGINT) AS age_band, first_sex, count(*) AS visits,
       CAST(sum(revisit_30day) AS BIGINT) AS revisits, sum(revisit_30day) / count(*) AS revisit_rate
FROM t GROUP BY 1, 2
"""

TRANSFER_COUNTS_BY_HOSPITAL_SQL = ED_TIMELINE_SQL + """
SELECT DSHOSPID, count(*) AS visits, count(*) FILTER (WHERE is_potential_transfer) AS transfers,
       count(*) FILTER (WHERE is_potential_transfer IS NULL) AS undecided
FROM t GROUP BY DSHOSPID
"""

TRANSFER_FLOWS_SQL = ED_TIMELINE_SQL + """
SELECT prev_H AS from_hospital, DSHOSPID AS to_hospital, count(*) AS n
FROM t WHERE is_potential_transfer GROUP BY 1, 2
"""

CONDITION_PATIENT_SUMMARY_SQL = ED_TIMELINE_SQL + """
SELECT VisitLink, count(*) AS condition_visits,
       count(*) FILTER (WHERE is_index_event) AS condition_index_visits,
       count(*) FILTER (WHERE revisit_30day = 1) AS condition_revisits
FROM t WHERE condition_flag GROUP BY VisitLink
"""

KAPLAN_MEIER_SQL = ED_TIMELINE_SQL + """
, a AS (SELECT days_between AS time, count(*) AS n, count(*) FILTER (WHERE revisit_30day = 1) AS n_event
        FROM t WHERE days_between IS NOT NULL GROUP BY 1),
r AS (SELECT time, n, n_event, n - n_event AS n_censor,
             sum(n) OVER (ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_risk FROM a),
c AS (SELECT *, product(1 - n_event / n_risk) OVER o AS survival,
             sum(CASE WHEN n_risk > n_event THEN n_event / (n_risk * (n_risk - n_event)) END) OVER o AS v
      FROM r WINDOW o AS (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT time, CAST(n_risk AS BIGINT) AS n_risk, CAST(n_event AS BIGINT) AS n_event, CAST(n_censor AS BIGINT) AS n_censor,
       survival, CASE WHEN survival > 0 THEN sqrt(v) END AS std_err,
       CASE WHEN survival > 0 THEN survival * exp(-1.959963984540054 * sqrt(v)) END AS lower,
       CASE WHEN survival > 0 THEN least(1.0, survival * exp(1.959963984540054 * sqrt(v))) END AS upper
FROM c
"""

DISTINCT_DAYS_SQL = """
WITH d AS (SELECT VisitLink, CAST(DaysToEvent AS DOUBLE) AS D, count(*) AS n
           FROM ed_visits WHERE VisitLink IS NOT NULL AND DaysToEvent IS NOT NULL GROUP BY 1, 2)
"""

REVISIT_CHAINS_SQL = DISTINCT_DAYS_SQL + """
, s AS (SELECT *, CASE WHEN lag(D) OVER w IS NULL OR D - lag(D) OVER w > 30 THEN 1 ELSE 0 END AS st
        FROM d WINDOW w AS (PARTITION BY VisitLink ORDER BY D)),
c AS (SELECT *, sum(st) OVER (PARTITION BY VisitLink ORDER BY D ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain FROM s)
SELECT VisitLink, min(D) AS start_day, max(D) AS end_day, CAST(sum(n) AS BIGINT) AS visits
FROM c GROUP BY VisitLink, chain HAVING sum(n) >= 2
"""

FREQUENT_VISITORS_SQL = DISTINCT_DAYS_SQL + """
, s AS (SELECT VisitLink, sum(n) OVER (PARTITION BY VisitLink ORDER BY D RANGE BETWEEN CURRENT ROW AND 364 FOLLOWING) AS k FROM d)
SELECT VisitLink, CAST(max(k) AS BIGINT) AS max_visits_365 FROM s GROUP BY VisitLink HAVING max(k) >= 4
"""

HOSPITAL_TRANSFER_COMPONENTS_SQL = ED_TIMELINE_SQL.replace("WITH v AS", "WITH RECURSIVE v AS", 1) + """
, e AS (SELECT DISTINCT prev_H AS a, DSHOSPID AS b FROM t WHERE is_potential_transfer),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r(node, label) AS (SELECT a, a FROM u UNION SELECT u.b, r.label FROM r JOIN u ON u.a = r.node)
SELECT node AS hospital, min(label) AS component FROM r GROUP BY node
"""

APPROX_TOP_DIAGNOSES_SQL = """
SELECT DX1, count(*) AS count_estimate FROM ed_visits WHERE DX1 IS NOT NULL
GROUP BY DX1 ORDER BY count_estimate DESC, DX1 LIMIT 20
"""
