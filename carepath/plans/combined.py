"""Queries over inpatient and emergency encounters together.

The emergency deliveries come in two layouts (``ed_visits_legacy`` for the
older years, ``ed_visits`` for the newer) and the inpatient stays in a third;
column types and sets drift between them. The harmonized view reads every
column except ``KEY`` as text, tags rows with ``SOURCE`` and ``FILE``, and
stacks the care settings on their shared columns, so one patient timeline
covers both settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.codes import BYPASS_PROCEDURE, code_flag, name_part
from carepath.functions.codes import first_year as name_year
from carepath.operators import reports, survival
from carepath.operators import timeline as tl
from carepath.sources import encounters as enc
from carepath.sources.tables import ED_VISITS, ED_VISITS_LEGACY, ENCOUNTER_TABLES, INPATIENT_STAYS, load


def _restricted(spark: SparkSession, tables_dir: str, table: str, years: tuple[int, int] | None,
                linkable_only: bool = False) -> DataFrame:
    df = load(spark, tables_dir, table)
    if linkable_only:
        # Text rendering maps null to null and nothing else to null, so the
        # linkable filter can run on the delivered columns, where it reaches
        # the Parquet scan.
        df = tl.linkable(df)
    if years is None:
        return df
    names = enc.datasets_in_years(enc.dataset_names(df), *years)
    return enc.restrict_to_datasets(df, names)


def harmonized_sedd(spark: SparkSession, tables_dir: str, years: tuple[int, int] | None = None,
                    linkable_only: bool = False) -> DataFrame:
    """All emergency deliveries as one all-text table tagged ``SEDD``."""
    current = _restricted(spark, tables_dir, ED_VISITS, years, linkable_only)
    legacy = _restricted(spark, tables_dir, ED_VISITS_LEGACY, years, linkable_only)
    return enc.read_harmonized([current, legacy], enc.SEDD)


def harmonized_sid(spark: SparkSession, tables_dir: str, years: tuple[int, int] | None = None,
                   linkable_only: bool = False) -> DataFrame:
    """All inpatient deliveries as one all-text table tagged ``SID``."""
    return enc.read_harmonized([_restricted(spark, tables_dir, INPATIENT_STAYS, years, linkable_only)], enc.SID)


def harmonize_sedd_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency datasets of drifting schemas read as one all-text table with provenance."""
    return harmonized_sedd(spark, tables_dir)


def union_sid_sedd_shared(spark: SparkSession, tables_dir: str, years: tuple[int, int] | None = None,
                          linkable_only: bool = False) -> DataFrame:
    """Inpatient and emergency encounters stacked on their shared columns.

    ``linkable_only`` keeps only rows with a patient link and a day, filtered
    before the text rendering.
    """
    return enc.union_shared_columns(harmonized_sid(spark, tables_dir, years, linkable_only),
                                    harmonized_sedd(spark, tables_dir, years, linkable_only))


def shared_columns(spark: SparkSession, tables_dir: str) -> list[str]:
    """Columns of :func:`union_sid_sedd_shared`, from the table schemas alone."""
    emergency = set(load(spark, tables_dir, ED_VISITS).columns) | set(load(spark, tables_dir, ED_VISITS_LEGACY).columns)
    inpatient = load(spark, tables_dir, INPATIENT_STAYS).columns
    return [c for c in inpatient if c in emergency] + ["SOURCE", "FILE"]


def shared_rows_of(spark: SparkSession, tables_dir: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """One delivery table, harmonized and shaped like :func:`union_sid_sedd_shared`."""
    source = enc.SID if table == INPATIENT_STAYS else enc.SEDD
    rows = enc.read_harmonized([load(spark, tables_dir, table)], source)
    shared = columns or shared_columns(spark, tables_dir)
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in shared])


def encounters_in_year_range(spark: SparkSession, tables_dir: str, first_year: int = 2013,
                             last_year: int = 2016) -> DataFrame:
    """Harmonized emergency rows of the deliveries whose name year lies in the range.

    The deliveries are chosen from their names (one scanned column, one row
    per delivery) and the choice becomes an ``IN`` filter on the Parquet scan,
    so row groups of other deliveries are skipped by their statistics.
    """
    return harmonized_sedd(spark, tables_dir, (first_year, last_year))


def dataset_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered dataset with its period, name year, rows and distinct keys."""
    parts = []
    for table in ENCOUNTER_TABLES:
        df = load(spark, tables_dir, table).select("dataset", "KEY")
        # Distinct keys per dataset in two partial aggregations.
        per_key = df.groupBy("dataset", "KEY").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.groupBy("dataset")
            .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count("KEY").alias("n_keys"))
            .select(F.lit(table).alias("table_name"), "dataset",
                    name_part("dataset", 3).alias("period"), name_year("dataset").alias("file_year"),
                    "n_rows", "n_keys")
        )
    return enc.union_all_columns(parts)


DATASET_INVENTORY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, dataset, split_part(dataset, '_', 3) AS period,
       CAST(regexp_extract(dataset, '\\d{{4}}') AS INTEGER) AS file_year,
       count(*) AS n_rows, count(DISTINCT KEY) AS n_keys FROM {t} GROUP BY dataset"""
    for t in ENCOUNTER_TABLES
)


def late_delivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose own ``YEAR`` differs from their delivery's name year, counted per year."""
    parts = []
    for table in ENCOUNTER_TABLES:
        df = load(spark, tables_dir, table).select("dataset", "YEAR")
        late = df.where(F.col("YEAR").isNotNull() & (F.col("YEAR").cast("double") != name_year("dataset")))
        parts.append(
            late.groupBy("dataset", F.col("YEAR").cast("int").alias("data_year"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), "dataset", "data_year", "n")
        )
    return enc.union_all_columns(parts)


LATE_DELIVERED_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, dataset, CAST(YEAR AS INTEGER) AS data_year, count(*) AS n FROM {t}
       WHERE YEAR IS NOT NULL AND CAST(YEAR AS DOUBLE) <> CAST(regexp_extract(dataset, '\\d{{4}}') AS DOUBLE)
       GROUP BY 2, 3"""
    for t in ENCOUNTER_TABLES
)


def repeated_encounter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once per table, and whether all copies are identical.

    Keys are first counted with a hash aggregation over the key column only;
    the whole-row comparison (smallest and largest row struct per key, nulls
    equal inside a struct) then runs on the rows of repeated keys alone.
    """
    parts = []
    for table in ENCOUNTER_TABLES:
        df = load(spark, tables_dir, table)
        repeated = df.groupBy("KEY").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        row = F.struct(*[F.col(c) for c in df.columns])
        compared = df.join(repeated.select("KEY"), "KEY", "left_semi").groupBy("KEY").agg(
            F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        parts.append(
            repeated.join(compared, "KEY")
            .select(F.lit(table).alias("table_name"), "KEY", "copies",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
        )
    return enc.union_all_columns(parts)


REPEATED_ENCOUNTER_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, KEY, count(*) AS copies, count(DISTINCT {t}) = 1 AS identical
       FROM {t} GROUP BY KEY HAVING count(*) > 1"""
    for t in ENCOUNTER_TABLES
)


# ---------------------------------------------------------------------------
# The combined timeline

TIMELINE_COLUMNS = [
    "KEY", "SOURCE", "VisitLink", "DaysToEvent", "YEAR", "FILE", "prev_DaysToEvent", "prev_SOURCE",
    "days_between", "revisit_30day", "first_age", "first_sex", "first_payer", "LOS",
    "gap_discharge_to_next_admit", "is_transfer_out", "is_transfer_in", "is_potential_transfer",
    "condition_flag", "prev_event_time", "clean_period", "is_index_event",
]


def timeline_of(encounters: DataFrame) -> DataFrame:
    """Sequence harmonized encounters (day, then care setting, then key) and add all columns."""
    seq = tl.sequenced(tl.prepare(encounters), tl.ORDER_BY_DAY_SOURCE_KEY)
    return tl.enrich(seq)


def combined_timeline(spark: SparkSession, tables_dir: str, years: tuple[int, int] | None = None) -> DataFrame:
    """The enriched timeline of both care settings, lazily (not written)."""
    return timeline_of(union_sid_sedd_shared(spark, tables_dir, years, linkable_only=True)).select(*TIMELINE_COLUMNS)


def prior_events_of(timeline: DataFrame, proc_code: str = BYPASS_PROCEDURE) -> DataFrame:
    """Encounters strictly before the patient's first matching procedure day.

    The first procedure day is a per-patient minimum (a partial aggregation)
    joined back on the patient; patients without a match drop out of the
    inner join, and encounters on the procedure day are not before it.
    """
    flagged = timeline.withColumn("proc_flag", code_flag("PR1", proc_code))
    anchors = flagged.where(F.col("proc_flag")).groupBy("VisitLink").agg(
        F.min("DaysToEvent").alias("cabg_event_time")
    )
    return (
        flagged.join(anchors, "VisitLink")
        .where(F.col("DaysToEvent") < F.col("cabg_event_time"))
        .withColumn("before_cabg", F.lit(True))
    )


def write_table(df: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and register it as a table.

    The returned DataFrame reads the written files, so later steps start from
    storage instead of recomputing the plan.
    """
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if table:
        writer.saveAsTable(table)
    else:
        writer.save()
    return df.sparkSession.read.parquet(path)


def run_revisit_timeline(spark: SparkSession, tables_dir: str, out_dir: str,
                         years: tuple[int, int] | None = None, with_prior_events: bool = False,
                         table: str | None = "revisit_timeline") -> DataFrame:
    """The main analysis job: harmonize, sequence, enrich and store the timeline.

    Deliveries are chosen by name year before any row is read; types are
    harmonized to text; the enriched timeline is written to
    ``out_dir/revisit_timeline`` and registered as ``table``. With
    ``with_prior_events`` the encounters before each patient's first bypass
    procedure are written beside it, computed from the stored timeline.
    """
    enriched = timeline_of(union_sid_sedd_shared(spark, tables_dir, years, linkable_only=True))
    base = out_dir.rstrip("/")
    # The stored table keeps the codes later reports group or filter on.
    stored = write_table(enriched.select(*TIMELINE_COLUMNS, "PR1", "DX1"), f"{base}/revisit_timeline", table)
    if with_prior_events:
        prior = prior_events_of(stored).select(
            "KEY", "SOURCE", "VisitLink", "DaysToEvent", "PR1", "proc_flag", "cabg_event_time", "before_cabg"
        )
        write_table(prior, f"{base}/prior_events", f"{table}_prior_events" if table else None)
    return stored.select(*TIMELINE_COLUMNS)


def revisit_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the timeline job over all deliveries into a fresh run folder and return the stored table."""
    from carepath.session import run_dir

    return run_revisit_timeline(spark, tables_dir, run_dir(spark, "revisit_timeline"), with_prior_events=True)


def source_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisit flows between care settings, with totals for each side."""
    return reports.source_transitions(combined_timeline(spark, tables_dir))


def kaplan_meier_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One product-limit curve of days to revisit per care setting."""
    return survival.kaplan_meier(combined_timeline(spark, tables_dir), groups=["SOURCE"])


def ed_to_inpatient_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inpatient admissions within 30 days after the same patient's emergency visit."""
    t = combined_timeline(spark, tables_dir)
    return t.where(
        (F.col("SOURCE") == enc.SID) & (F.col("prev_SOURCE") == enc.SEDD) & (F.col("revisit_30day") == 1)
    ).select("KEY", "VisitLink", "DaysToEvent", "days_between", "FILE")


# ---------------------------------------------------------------------------
# SQL statements of the combined queries (DuckDB dialect), used by the tests.


def _text_sql(column: str, is_double: bool) -> str:
    if not is_double:
        return f"CAST({column} AS VARCHAR)"
    return (f"CASE WHEN {column} = trunc({column}) AND abs({column}) < 1e18 "
            f"THEN CAST(CAST({column} AS BIGINT) AS VARCHAR) ELSE CAST({column} AS VARCHAR) END")


_ED_COLS = ["VisitLink", "DaysToEvent", "LOS", "AGE", "FEMALE", "RACE", "PAY1", "DSHOSPID", "DISPuniform",
            "ASOURCE", "DX1", "DX2", "DX3", "PR1", "TOTCHG", "YEAR", "dataset"]
_LEGACY_DOUBLES = {"VisitLink", "DaysToEvent", "AGE", "FEMALE", "RACE", "PAY1", "DISPuniform", "LOS", "TOTCHG", "YEAR"}
_LEGACY_COLS = ["VisitLink", "DaysToEvent", "AGE", "FEMALE", "RACE", "PAY1", "DSHOSPID", "DISPuniform", "LOS",
                "DX1", "DX2", "TOTCHG", "YEAR", "dataset"]
_SID_COLS = ["DaysToEvent", "VisitLink", "LOS", "AGE", "FEMALE", "RACE", "PAY1", "DSHOSPID", "DISPuniform",
             "ASOURCE", "DX1", "DX2", "DX3", "PR1", "TOTCHG", "YEAR", "dataset"]
_SID_DOUBLES = {"DaysToEvent", "VisitLink", "LOS", "AGE", "FEMALE", "RACE", "PAY1", "TOTCHG"}


def _sedd_select(where: str = "") -> str:
    cur = ", ".join([_text_sql(c, c == "TOTCHG") + f" AS {c}" for c in _ED_COLS])
    leg = ", ".join(
        (_text_sql(c, c in _LEGACY_DOUBLES) if c in _LEGACY_COLS else "CAST(NULL AS VARCHAR)") + f" AS {c}"
        for c in _ED_COLS
    )
    return (f"SELECT KEY, {cur}, 'SEDD' AS SOURCE, dataset || '.parquet' AS FILE FROM ed_visits {where} "
            f"UNION ALL SELECT KEY, {leg}, 'SEDD' AS SOURCE, dataset || '.parquet' AS FILE FROM ed_visits_legacy {where}")


HARMONIZE_SEDD_DATASETS_SQL = _sedd_select()

ENCOUNTERS_IN_YEAR_RANGE_SQL = _sedd_select(
    "WHERE CAST(regexp_extract(dataset, '\\d{4}') AS INTEGER) BETWEEN 2013 AND 2016")

UNION_SID_SEDD_SHARED_SQL = (
    "SELECT KEY, " + ", ".join(_text_sql(c, c in _SID_DOUBLES) + f" AS {c}" for c in _SID_COLS)
    + ", 'SID' AS SOURCE, dataset || '.parquet' AS FILE FROM inpatient_stays UNION ALL "
    + "SELECT KEY, " + ", ".join(_SID_COLS) + ", SOURCE, FILE FROM (" + HARMONIZE_SEDD_DATASETS_SQL + ")"
)

COMBINED_TIMELINE_SQL = f"""
WITH u AS ({UNION_SID_SEDD_SHARED_SQL}),
v AS (SELECT *, TRY_CAST(DaysToEvent AS DOUBLE) AS D, TRY_CAST(LOS AS DOUBLE) AS L
      FROM u WHERE VisitLink IS NOT NULL AND DaysToEvent IS NOT NULL),
s AS (
  SELECT v.*, row_number() OVER w AS rn,
         lag(D) OVER w AS prev_D, lag(SOURCE) OVER w AS prev_SOURCE, lag(L) OVER w AS prev_L,
         lag(DSHOSPID) OVER w AS prev_H, lag(DISPuniform) OVER w AS prev_DISP,
         first_value(AGE IGNORE NULLS) OVER wa AS first_age,
         first_value(FEMALE IGNORE NULLS) OVER wa AS first_sex,
         first_value(PAY1 IGNORE NULLS) OVER wa AS first_payer
  FROM v
  WINDOW w AS (PARTITION BY VisitLink ORDER BY D ASC NULLS LAST, SOURCE, KEY),
         wa AS (PARTITION BY VisitLink ORDER BY D ASC NULLS LAST, SOURCE, KEY
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), t AS (
  SELECT KEY, SOURCE, VisitLink, D AS DaysToEvent, YEAR, FILE, prev_D AS prev_DaysToEvent, prev_SOURCE,
         D - prev_D AS days_between,
         CAST(CASE WHEN D - prev_D <= 30 THEN 1 ELSE 0 END AS INTEGER) AS revisit_30day,
         first_age, first_sex, first_payer, L AS LOS, D - prev_D - prev_L AS gap_discharge_to_next_admit,
         DISPuniform = '2' AS is_transfer_out, ASOURCE = '2' AS is_transfer_in,
         CASE WHEN rn = 1 THEN false
              ELSE (prev_H IS NOT NULL) AND (DSHOSPID <> prev_H) AND (D = prev_D + prev_L)
                   AND (ASOURCE = '2') AND (prev_DISP = '2') END AS is_potential_transfer,
         coalesce(starts_with(DX1, '250'), false) AS condition_flag,
         prev_D AS prev_event_time,
         CASE WHEN D IS NULL THEN NULL ELSE prev_D IS NULL OR D - prev_D >= 180 END AS clean_period,
         CASE WHEN D IS NULL THEN NULL ELSE prev_D IS NULL OR D - prev_D >= 180 END AS is_index_event
  FROM s
)
"""

REVISIT_TIMELINE_SQL = COMBINED_TIMELINE_SQL + "SELECT * FROM t"

SOURCE_TRANSITIONS_SQL = COMBINED_TIMELINE_SQL + """
, p AS (SELECT prev_SOURCE, SOURCE, count(*) AS n FROM t WHERE revisit_30day = 1 GROUP BY 1, 2)
SELECT prev_SOURCE, SOURCE, n, CAST(sum(n) OVER (PARTITION BY prev_SOURCE) AS BIGINT) AS prev_total,
       CAST(sum(n) OVER (PARTITION BY SOURCE) AS BIGINT) AS current_total
FROM p
"""

ED_TO_INPATIENT_RETURNS_SQL = COMBINED_TIMELINE_SQL + """
SELECT KEY, VisitLink, DaysToEvent, days_between, FILE FROM t
WHERE SOURCE = 'SID' AND prev_SOURCE = 'SEDD' AND revisit_30day = 1
"""

KAPLAN_MEIER_BY_SOURCE_SQL = COMBINED_TIMELINE_SQL + """
, a AS (SELECT SOURCE, days_between AS time, count(*) AS n, count(*) FILTER (WHERE revisit_30day = 1) AS n_event
        FROM t WHERE days_between IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, n - n_event AS n_censor,
             sum(n) OVER (PARTITION BY SOURCE ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_risk
      FROM a),
c AS (SELECT *, product(1 - n_event / n_risk) OVER o AS survival,
             sum(CASE WHEN n_risk > n_event THEN n_event / (n_risk * (n_risk - n_event)) END) OVER o AS v
      FROM r WINDOW o AS (PARTITION BY SOURCE ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT SOURCE, time, CAST(n_risk AS BIGINT) AS n_risk, CAST(n_event AS BIGINT) AS n_event,
       CAST(n_censor AS BIGINT) AS n_censor, survival, CASE WHEN survival > 0 THEN sqrt(v) END AS std_err,
       CASE WHEN survival > 0 THEN survival * exp(-1.959963984540054 * sqrt(v)) END AS lower,
       CASE WHEN survival > 0 THEN least(1.0, survival * exp(1.959963984540054 * sqrt(v))) END AS upper
FROM c
"""


#: Hash buckets by which rare links are left out before links are counted.
LINK_BUCKETS = 65_536


def in_full_buckets(rows: DataFrame, min_share: float) -> tuple[DataFrame, Column]:
    """Rows of all links with at least ``min_share`` of ``rows`` and of few others, and the number of all rows.

    Such a link lies in a hash bucket with at least that share. Only the rows of
    such buckets are kept, so no task needs to hold every link it has rows of.
    """
    bucket = F.pmod(F.xxhash64("VisitLink"), F.lit(LINK_BUCKETS)).alias("_bucket")
    buckets = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    total = buckets.select(F.sum("_n")).scalar()
    full = buckets.withColumn("_all", total).where(F.col("_n") >= F.col("_all") * min_share).select("_bucket")
    return rows.withColumn("_bucket", bucket).join(F.broadcast(full), "_bucket", "left_semi").drop("_bucket"), total


def default_link_profile(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Link values carrying at least ``min_share`` of all linkable encounters.

    Feed defaults (one link value written for many unrelated people) show up
    as links with an outsized share of encounters, many hospitals and many
    same-day encounters; every revisit rate that includes them is inflated.
    Per such link: encounters, share of all linkable encounters, distinct
    hospitals, distinct days, and the share of its encounters that fall on a
    day it already has an encounter. Both care settings count; one partial
    aggregation per (link, day) and per (link, hospital) keeps any single link
    from gathering in one task.
    """
    rows = tl.prepare(union_sid_sedd_shared(spark, tables_dir, linkable_only=True)
                      .select("VisitLink", "DaysToEvent", "DSHOSPID"))
    rows, total = in_full_buckets(rows, min_share)
    per_day = rows.groupBy("VisitLink", "DaysToEvent").agg(F.count(F.lit(1)).alias("_n"))
    links = per_day.groupBy("VisitLink").agg(
        F.sum("_n").alias("encounters"), F.count("DaysToEvent").alias("days"))
    heavy = links.withColumn("_all", total).where(F.col("encounters") >= F.col("_all") * min_share)
    hospitals = (rows.join(heavy.select("VisitLink"), "VisitLink", "left_semi")
                 .groupBy("VisitLink", "DSHOSPID").agg(F.count(F.lit(1)).alias("_h"))
                 .groupBy("VisitLink").agg(F.count("DSHOSPID").alias("hospitals")))
    return heavy.join(hospitals, "VisitLink", "left").select(
        "VisitLink",
        F.col("encounters").cast("bigint").alias("encounters"),
        (F.col("encounters") / F.col("_all")).alias("share"),
        F.coalesce("hospitals", F.lit(0)).cast("bigint").alias("hospitals"),
        F.col("days").cast("bigint").alias("days"),
        ((F.col("encounters") - F.col("days")) / F.col("encounters")).alias("same_day_share"),
    )


DEFAULT_LINK_PROFILE_SQL = COMBINED_TIMELINE_SQL.split("\ns AS (")[0].rstrip().rstrip(",") + """
, all_n AS (SELECT count(*) AS n FROM v)
SELECT VisitLink, count(*) AS encounters, count(*) / (SELECT n FROM all_n) AS share,
       count(DISTINCT DSHOSPID) AS hospitals, count(DISTINCT D) AS days,
       (count(*) - count(DISTINCT D)) / count(*) AS same_day_share
FROM v GROUP BY VisitLink HAVING count(*) >= 0.01 * (SELECT n FROM all_n)
"""
