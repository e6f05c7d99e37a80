"""Inpatient-stay queries over ``inpatient_stays``: hospital rates and the bypass cohort.

The inpatient table keeps its delivered types here (the link is a number),
so a patient is a ``VisitLink`` value. Stays are ordered by day and ``KEY``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.codes import BYPASS_PROCEDURE, code_flag
from carepath.operators import reports
from carepath.operators import timeline as tl
from carepath.operators.episodes import care_episodes, followed_by_readmission, standardized_ratios
from carepath.operators.matching import match_controls
from carepath.session import checkpoint_dir
from carepath.sources.tables import INPATIENT_STAYS, load


def stays(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Linkable inpatient stays (link and day both present), repeats kept."""
    return tl.linkable(load(spark, tables_dir, INPATIENT_STAYS).select(*columns))


def stay_flags(df: DataFrame) -> DataFrame:
    """Revisit flags of stays, each patient's stays ordered by day then key."""
    seq = tl.sequence(df.withColumn("DaysToEvent", F.col("DaysToEvent").cast("double")), "VisitLink",
                      tl.ORDER_BY_DAY_KEY, prev={"prev_DaysToEvent": "DaysToEvent"})
    return tl.flag_revisits(seq)


def revisit_rate_by_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of stays that are 30-day revisits per national hospital number."""
    flags = stay_flags(stays(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "HOSP_NIS"]))
    return flags.groupBy("HOSP_NIS").agg(F.avg("revisit_30day").alias("revisit_rate"))


_EPISODE_INPUT = ["KEY", "VisitLink", "DaysToEvent", "LOS", "DSHOSPID", "ASOURCE", "DISPuniform"]


def transfer_adjusted_readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of care, stays joined by transfers being one, and whether each is a readmission."""
    return care_episodes(stays(spark, tables_dir, _EPISODE_INPUT))


def hospital_readmission_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readmissions after each hospital's discharges against those expected for its mix of patients.

    The mix is sex, ten-year band of age and first character of the diagnosis,
    all of the episode's first stay; the hospital is that of its last stay.
    """
    columns = [*_EPISODE_INPUT, "HOSP_NIS", "FEMALE", "AGE", "DX1"]
    known = stays(spark, tables_dir, columns).withColumns({
        "band": F.floor(F.col("AGE") / 10),
        "chapter": F.nullif(F.upper(F.substring(F.ltrim("DX1"), 1, 1)), F.lit("")),
    })
    episodes = care_episodes(known, first={"sex": "FEMALE", "band": "band", "chapter": "chapter"}, last={"HOSP_NIS": "HOSP_NIS"})
    judged = followed_by_readmission(episodes).where(F.col("discharge_day").isNotNull())
    return standardized_ratios(judged, "HOSP_NIS", ["sex", "band", "chapter"])


def cohort_patients(df: DataFrame, proc_code: str = BYPASS_PROCEDURE) -> DataFrame:
    """Patients with at least one stay whose procedure matches ``proc_code``."""
    return df.where(code_flag("PR1", proc_code)).select("VisitLink").distinct()


def procedure_cohort(spark: SparkSession, tables_dir: str, proc_code: str = BYPASS_PROCEDURE) -> DataFrame:
    """Every stay of patients who ever had a bypass-type procedure.

    Membership is a semi-join against the distinct matching patients; Spark
    picks a broadcast or a shuffled join by the measured size of that list.
    """
    df = stays(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "PR1", "dataset"])
    return df.join(cohort_patients(df, proc_code), "VisitLink", "left_semi").select(
        "KEY", "VisitLink", "DaysToEvent", "PR1", "dataset"
    )


def matched_controls(spark: SparkSession, tables_dir: str, proc_code: str = BYPASS_PROCEDURE) -> DataFrame:
    """For every patient with a bypass-type procedure, one without it, and which of the two returned within 30 days.

    A case counts from the first stay with the procedure. Its control is a
    patient who never had one but has a stay of the same sex, age and year; the
    earliest such stay counts. Each control serves one case, and a case goes
    without only when no fitting control is free.
    """
    checkpoint_dir(spark)
    alike = ["FEMALE", "AGE", "YEAR"]
    rows = stays(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "PR1", *alike])
    # Read backwards in time, the previous row is the patient's next stay; copies of a stay stand side by side.
    back = rows.withColumns({"ahead": -F.col("DaysToEvent").cast("double"), "against": -F.col("KEY")})
    seq = tl.sequence(back, "VisitLink", ["ahead", "against"], prev={"next_ahead": "ahead", "next_KEY": "KEY"})
    stay = F.struct("DaysToEvent", "KEY", F.coalesce(F.col("ahead") - F.col("next_ahead") <= tl.REVISIT_DAYS, F.lit(False)).cast("int").alias("returned"))
    known = seq.where("NOT KEY <=> next_KEY").select("VisitLink", *alike, code_flag("PR1", proc_code).alias("had"), stay.alias("stay")).checkpoint()

    cases = known.where("had").groupBy("VisitLink").agg(F.min(F.struct("stay", *alike)).alias("i")).select("VisitLink", "i.*")
    others = known.dropna(subset=alike).join(cases.select(*alike).distinct(), alike, "left_semi").join(cases, "VisitLink", "left_anti")
    fitting = others.groupBy(F.col("VisitLink").alias("control_link"), *alike).agg(F.min("stay").alias("control"))
    pairs = match_controls(cases, fitting, alike, "VisitLink", "control_link")
    served = pairs.join(fitting, ["control_link", *alike]).select("VisitLink", "control_link", "control")
    return cases.join(served, "VisitLink", "left").select(
        "VisitLink", F.col("stay.KEY").alias("KEY"), "control_link", F.col("control.KEY").alias("control_key"),
        F.col("stay.returned").alias("returned_30day"), F.col("control.returned").alias("control_returned_30day"))


def prior_events(spark: SparkSession, tables_dir: str, proc_code: str = BYPASS_PROCEDURE) -> DataFrame:
    """Stays strictly before each patient's first bypass-type procedure day."""
    df = stays(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "PR1"]).withColumn(
        "proc_flag", code_flag("PR1", proc_code)
    )
    anchors = df.where(F.col("proc_flag")).groupBy("VisitLink").agg(F.min("DaysToEvent").alias("cabg_event_time"))
    return (
        df.join(anchors, "VisitLink")
        .where(F.col("DaysToEvent") < F.col("cabg_event_time"))
        .select("KEY", "VisitLink", "DaysToEvent", "PR1", "proc_flag", "cabg_event_time",
                F.lit(True).alias("before_cabg"))
    )


def prior_event_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal diagnoses of stays before the first bypass-type procedure: stays and patients."""
    df = stays(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "PR1", "DX1"]).withColumn(
        "proc_flag", code_flag("PR1", BYPASS_PROCEDURE)
    )
    anchors = df.where(F.col("proc_flag")).groupBy("VisitLink").agg(F.min("DaysToEvent").alias("anchor"))
    prior = df.join(anchors, "VisitLink").where(F.col("DaysToEvent") < F.col("anchor"))
    per_patient = prior.groupBy("DX1", "VisitLink").agg(F.count(F.lit(1)).alias("n"))
    return per_patient.groupBy("DX1").agg(
        F.sum("n").cast("bigint").alias("stays"), F.count(F.lit(1)).alias("patients")
    )


def cohort_revisit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline revisit share among all stays of the bypass cohort."""
    df = stays(spark, tables_dir, ["KEY", "VisitLink", "DaysToEvent", "PR1"])
    cohort = df.join(cohort_patients(df), "VisitLink", "left_semi")
    flags = stay_flags(cohort)
    per_patient = flags.groupBy("VisitLink").agg(F.count(F.lit(1)).alias("v"), F.sum("revisit_30day").alias("r"))
    return per_patient.agg(
        F.count(F.lit(1)).alias("patients"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("total_stays"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("total_revisits_30d"),
    ).withColumn("percent_revisit", reports.percent(F.col("total_revisits_30d"), F.col("total_stays")))



# ---------------------------------------------------------------------------
# Demographic age report: stored table, SQL, CSV per dataset

AVG_AGE_BY_DEMOGRAPHICS_SQL = """
SELECT dataset, RACE, FEMALE, AVG(AGE) AS avg_age
FROM {table}
GROUP BY dataset, RACE, FEMALE
"""


def avg_age_by_demographics(df: DataFrame) -> DataFrame:
    """Mean non-null age per (dataset, race, sex), written as a data-frame chain."""
    return df.groupBy("dataset", "RACE", "FEMALE").agg(F.avg("AGE").alias("avg_age"))


def run_demographic_age_report(spark: SparkSession, tables_dir: str, out_dir: str,
                               table: str = "inpatient_encounters") -> DataFrame:
    """Store the inpatient deliveries as a table, ask the age question in SQL, save CSV per dataset.

    The deliveries are stored once as a Parquet table partitioned by
    ``dataset``, and each can be queried on its own as the view
    ``<table>_<dataset>`` in lower case, which reads only its partition. The
    SQL groups by dataset, so each delivery's answer is a slice of one
    aggregation. Results are written as CSV with a header and ``NA`` for
    nulls, one folder per dataset. Returns the stored result.
    """
    base = out_dir.rstrip("/")
    source = load(spark, tables_dir, INPATIENT_STAYS).select("dataset", "RACE", "FEMALE", "AGE")
    (source.write.mode("overwrite").format("parquet").partitionBy("dataset")
     .option("path", f"{base}/table").saveAsTable(table))
    for (dataset,) in spark.table(table).select("dataset").distinct().collect():
        view = re.sub(r"\W", "_", f"{table}_{dataset}".lower(), flags=re.ASCII)
        chosen = "IS NULL" if dataset is None else "= '{}'".format(dataset.replace("\\", "\\\\").replace("'", "\\'"))
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table} WHERE dataset {chosen}")
    result = spark.sql(AVG_AGE_BY_DEMOGRAPHICS_SQL.format(table=table))
    (result.write.mode("overwrite").partitionBy("dataset")
     .option("header", True).option("nullValue", "NA").csv(f"{base}/csv"))
    (result.write.mode("overwrite").parquet(f"{base}/result"))
    return spark.read.parquet(f"{base}/result").select("dataset", "RACE", "FEMALE", "avg_age")


def demographic_age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average age by race and sex for each stored inpatient dataset, via SQL on a stored table."""
    from carepath.session import run_dir

    return run_demographic_age_report(spark, tables_dir, run_dir(spark, "demographic_age_report"))


# ---------------------------------------------------------------------------
# SQL statements of the inpatient queries (DuckDB dialect), used by the tests.

_STAYS_SQL = """
WITH v AS (SELECT * FROM inpatient_stays WHERE VisitLink IS NOT NULL AND DaysToEvent IS NOT NULL),
f AS (SELECT v.*, CAST(CASE WHEN DaysToEvent - lag(DaysToEvent) OVER w <= 30 THEN 1 ELSE 0 END AS INTEGER) AS revisit_30day,
             coalesce(regexp_matches(PR1, '^36.1'), false) AS proc_flag
      FROM v WINDOW w AS (PARTITION BY VisitLink ORDER BY DaysToEvent, KEY)),
a AS (SELECT VisitLink, min(DaysToEvent) AS cabg_event_time FROM f WHERE proc_flag GROUP BY 1)
"""

REVISIT_RATE_BY_HOSPITAL_SQL = _STAYS_SQL + "SELECT HOSP_NIS, avg(revisit_30day) AS revisit_rate FROM f GROUP BY 1"

PROCEDURE_COHORT_SQL = _STAYS_SQL + """
SELECT KEY, VisitLink, DaysToEvent, PR1, dataset FROM f WHERE VisitLink IN (SELECT VisitLink FROM a)
"""

PRIOR_EVENTS_SQL = _STAYS_SQL + """
SELECT KEY, VisitLink, DaysToEvent, PR1, proc_flag, cabg_event_time, true AS before_cabg
FROM f JOIN a USING (VisitLink) WHERE DaysToEvent < cabg_event_time
"""

PRIOR_EVENT_DIAGNOSES_SQL = _STAYS_SQL + """
SELECT DX1, count(*) AS stays, count(DISTINCT VisitLink) AS patients
FROM f JOIN a USING (VisitLink) WHERE DaysToEvent < cabg_event_time GROUP BY DX1
"""

COHORT_REVISIT_SUMMARY_SQL = _STAYS_SQL + """
SELECT count(DISTINCT VisitLink) AS patients, count(*) AS total_stays,
       CAST(coalesce(sum(revisit_30day), 0) AS BIGINT) AS total_revisits_30d,
       round_even(100.0 * sum(revisit_30day) / nullif(count(*), 0), 2) AS percent_revisit
FROM f WHERE VisitLink IN (SELECT VisitLink FROM a)
"""

DEMOGRAPHIC_AGE_REPORT_SQL = """
SELECT dataset, RACE, FEMALE, avg(AGE) AS avg_age FROM inpatient_stays GROUP BY 1, 2, 3
"""

_EPISODES_CTE = """stay AS (SELECT DISTINCT ON (KEY) * FROM inpatient_stays
                 WHERE VisitLink IS NOT NULL AND DaysToEvent IS NOT NULL),
  flagged AS (SELECT *, NOT coalesce(DSHOSPID <> lag(DSHOSPID) OVER w AND DaysToEvent = lag(DaysToEvent) OVER w + lag(LOS) OVER w
                AND ASOURCE = '2' AND lag(DISPuniform) OVER w = '2', false) AS starts
              FROM stay WINDOW w AS (PARTITION BY VisitLink ORDER BY DaysToEvent, KEY)),
  numbered AS (SELECT *, CAST(count(*) FILTER (starts) OVER (PARTITION BY VisitLink ORDER BY DaysToEvent, KEY) AS INTEGER) AS episode_no
               FROM flagged),
  merged AS (SELECT VisitLink, episode_no, count(*) AS stays, min(DaysToEvent) AS start_day,
               last(DaysToEvent + LOS ORDER BY DaysToEvent, KEY) AS discharge_day,
               last(HOSP_NIS ORDER BY DaysToEvent, KEY) AS HOSP_NIS, first(FEMALE ORDER BY DaysToEvent, KEY) AS sex,
               first(floor(AGE / 10) ORDER BY DaysToEvent, KEY) AS band,
               first(nullif(upper(left(ltrim(DX1), 1)), '') ORDER BY DaysToEvent, KEY) AS chapter
             FROM numbered GROUP BY 1, 2),
  episodes AS (SELECT *, start_day - lag(discharge_day) OVER (PARTITION BY VisitLink ORDER BY episode_no) AS days_since_discharge
               FROM merged)"""

TRANSFER_ADJUSTED_READMISSIONS_SQL = f"""WITH {_EPISODES_CTE}
SELECT VisitLink, episode_no, stays, start_day, discharge_day, days_since_discharge,
  CASE WHEN days_since_discharge <= 30 THEN 1 ELSE 0 END AS readmission_30day FROM episodes"""

HOSPITAL_READMISSION_RATIOS_SQL = f"""WITH {_EPISODES_CTE},
  judged AS (SELECT *, coalesce(lead(days_since_discharge) OVER (PARTITION BY VisitLink ORDER BY episode_no) <= 30, false)
               AS readmitted FROM episodes),
  shares AS (SELECT *, avg(CAST(readmitted AS INTEGER)) OVER (PARTITION BY sex, band, chapter) AS share
             FROM judged WHERE discharge_day IS NOT NULL)
SELECT HOSP_NIS, count(*) AS episodes, count(*) FILTER (readmitted) AS readmissions, sum(share) AS expected,
  CASE WHEN sum(share) <> 0 THEN count(*) FILTER (readmitted) / sum(share) END AS ratio FROM shares GROUP BY 1"""
