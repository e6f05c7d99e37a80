"""Loading the encounter and layout tables from a folder of Parquet datasets.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Scans are lazy, so later ``select`` and ``where`` calls prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ED_VISITS = "ed_visits"
ED_VISITS_LEGACY = "ed_visits_legacy"
INPATIENT_STAYS = "inpatient_stays"
LAYOUT_SPECS = "layout_specs"
STATE_ASC_LINES = "state_asc_lines"
NATIONAL_CSV_LINES = "national_csv_lines"

ENCOUNTER_TABLES = (ED_VISITS, ED_VISITS_LEGACY, INPATIENT_STAYS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
