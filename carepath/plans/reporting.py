"""End-to-end reporting jobs over the stored timeline: export, chart tables, analysis report.

Each job first runs the timeline job, which stores the enriched timeline,
and computes its outputs from the stored table, so the sequencing exchange
runs once per job however many outputs follow. Outputs are written under a
folder given by the caller; each job returns a small index of what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators import reports, survival
from carepath.operators.disclosure import publishable_counts
from carepath.plans.combined import run_revisit_timeline
from carepath.plans.emergency import DEFAULT_SEED, emergency_flags, patient_draw
from carepath.session import run_dir
from carepath.sources.tables import INPATIENT_STAYS, load

EXPORT_COLUMNS = ["VisitLink", "SOURCE", "KEY", "DaysToEvent", "FILE", "days_between", "revisit_30day",
                  "is_potential_transfer", "clean_period"]
EXPORT_SCHEMA = ("VisitLink string, SOURCE string, KEY bigint, DaysToEvent double, FILE string, "
                 "days_between double, revisit_30day int, is_potential_transfer boolean, clean_period boolean")

# CSV dialect shared by the writer and the reader: header line, NA for
# nulls, doubled quotes inside quoted values, spaces kept.
_CSV_OPTIONS = {"header": "true", "nullValue": "NA", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def write_timeline_csv(timeline: DataFrame, path: str) -> None:
    """Write the timeline as CSV sorted by patient (byte order), then timeline order.

    The global sort range-partitions on (patient, day, source, key), so part
    files follow each other in order and a heavy patient spreads over several
    of them. ``mode("overwrite")`` replaces an earlier export at ``path``.
    Text equal to ``NA`` cannot be told from a null in this format.
    """
    ordered = timeline.select(*EXPORT_COLUMNS).orderBy(
        F.col("VisitLink").asc_nulls_last(), F.col("DaysToEvent").asc_nulls_last(), "SOURCE", "KEY"
    )
    ordered.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_timeline_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).options(**_CSV_OPTIONS).csv(path)


def export_revisit_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the timeline job and export it as sorted CSV into a fresh run folder; read it back."""
    out = run_dir(spark, "export_revisit_timeline")
    timeline = run_revisit_timeline(spark, tables_dir, out, table=None)
    write_timeline_csv(timeline, f"{out}/csv")
    return read_timeline_csv(spark, f"{out}/csv")


def publishable_revisit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day revisits by diagnosis and data year, small counts hidden; also written as CSV with ``NA`` for them."""
    flags = emergency_flags(spark, tables_dir, ["DX1", "YEAR"]).where("revisit_30day = 1")
    named = lambda c: F.coalesce(F.nullif(c, F.lit("")), F.lit("(none)"))
    counts = flags.groupBy(named(F.upper(F.trim("DX1"))).alias("DX1"), named(F.col("YEAR").cast("string")).alias("YEAR")).agg(
        F.count(F.lit(1)).alias("revisits"))
    table = publishable_counts(counts, "DX1", "YEAR", "revisits")
    table.write.options(**_CSV_OPTIONS).csv(f"{run_dir(spark, 'publishable_revisit_counts')}/csv")
    return table


def _index(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")
        for name, path in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_chart_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Compute and save the tables behind the revisit charts.

    Survival curve, gap histogram, care-setting flows, revisit rate per
    national hospital (from the inpatient rows), revisit rate per principal
    diagnosis (codes on more than 100 encounters) and revisits per year.
    Returns ``output, path, rows`` for each saved table.
    """
    base = out_dir.rstrip("/")
    timeline = run_revisit_timeline(spark, tables_dir, base, table=None)
    stored = spark.read.parquet(f"{base}/revisit_timeline")
    hospitals = load(spark, tables_dir, INPATIENT_STAYS).select("KEY", "HOSP_NIS").distinct()
    tables = {
        "km_survival": survival.kaplan_meier(timeline),
        "gap_histogram": reports.histogram(timeline.where(F.col("revisit_30day") == 1), "days_between"),
        "source_transitions": reports.source_transitions(timeline),
        "hospital_rates": timeline.where(F.col("SOURCE") == "SID").join(hospitals, "KEY")
        .groupBy("HOSP_NIS").agg(F.avg("revisit_30day").alias("revisit_rate")),
        "diagnosis_rates": reports.rate_by(stored, "DX1", min_count=100)
        if "DX1" in stored.columns else None,
        "revisits_by_year": reports.revisits_by(timeline, "YEAR"),
    }
    written = {}
    for name, df in tables.items():
        if df is None:
            continue
        path = f"{base}/charts/{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = path
    return _index(spark, written)


def revisit_chart_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charting job over all deliveries, into a fresh run folder."""
    return run_chart_tables(spark, tables_dir, run_dir(spark, "revisit_chart_tables"))


def run_analysis_report(spark: SparkSession, tables_dir: str, out_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The analysis after the timeline: headline rate, one sampled history, top patients, cross-year flows.

    The sampled patient is the one with the smallest seeded hash draw; its
    history is found with a semi-join, never by collecting the key.
    Returns ``output, path, rows`` for each saved table.
    """
    base = out_dir.rstrip("/")
    timeline = run_revisit_timeline(spark, tables_dir, base, table=None)
    sampled = (timeline.select("VisitLink").distinct()
               .withColumn("_draw", patient_draw("VisitLink", seed)).orderBy("_draw", "VisitLink").limit(1)
               .select("VisitLink"))
    history = timeline.join(sampled, "VisitLink", "left_semi").select(
        "VisitLink", "YEAR", "FILE", "DaysToEvent", "days_between", "revisit_30day"
    )
    cross = reports.cross_year_revisits(timeline, ("DaysToEvent", "SOURCE", "KEY"), file_col="FILE")
    outputs = {
        "headline": reports.revisit_summary(timeline),
        "patient_history": history,
        "top_patients": reports.top_patients(reports.patient_summary(timeline)),
        "cross_year_flows": reports.cross_year_flows(cross),
    }
    written = {}
    for name, df in outputs.items():
        path = f"{base}/report/{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = path
    return _index(spark, written)


def revisit_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis report over all deliveries, into a fresh run folder."""
    return run_analysis_report(spark, tables_dir, run_dir(spark, "revisit_analysis_report"))
