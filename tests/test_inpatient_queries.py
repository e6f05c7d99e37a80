"""Inpatient-stay queries against their SQL statements."""

from __future__ import annotations

import pytest

from carepath.operators.episodes import care_episodes
from carepath.plans import inpatient as ip
from carepath.sources.tables import INPATIENT_STAYS, load
from tests.oracle import assert_same, duck, rows_of

CASES = [
    (ip.revisit_rate_by_hospital, ip.REVISIT_RATE_BY_HOSPITAL_SQL),
    (ip.procedure_cohort, ip.PROCEDURE_COHORT_SQL),
    (ip.prior_events, ip.PRIOR_EVENTS_SQL),
    (ip.prior_event_diagnoses, ip.PRIOR_EVENT_DIAGNOSES_SQL),
    (ip.cohort_revisit_summary, ip.COHORT_REVISIT_SUMMARY_SQL),
    (ip.demographic_age_report, ip.DEMOGRAPHIC_AGE_REPORT_SQL),
    (ip.transfer_adjusted_readmissions, ip.TRANSFER_ADJUSTED_READMISSIONS_SQL),
    (ip.hospital_readmission_ratios, ip.HOSPITAL_READMISSION_RATIOS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)


def test_sql_and_dataframe_chain_agree(spark, sf001):
    stays = load(spark, sf001, INPATIENT_STAYS)
    stays.createOrReplaceTempView("stays_for_test")
    by_sql = spark.sql(ip.AVG_AGE_BY_DEMOGRAPHICS_SQL.format(table="stays_for_test"))
    assert rows_of(by_sql) == rows_of(ip.avg_age_by_demographics(stays))


def test_each_dataset_has_its_own_table_and_csv(spark, odd, tmp_path):
    result = ip.run_demographic_age_report(spark, odd, str(tmp_path), table="stays_by_dataset")
    counts = {r[0]: r[1] for r in load(spark, odd, INPATIENT_STAYS).groupBy("dataset").count().collect()}
    for dataset, n in counts.items():
        assert spark.table(f"stays_by_dataset_{dataset}".lower()).count() == n
        if dataset is None:
            continue
        folder = tmp_path / "csv" / f"dataset={dataset}"
        lines = [line for part in folder.glob("*.csv") for line in part.read_text().splitlines() if not line.startswith("RACE")]
        want = result.where(result["dataset"] == dataset).collect()
        assert sorted(lines) == sorted(",".join("NA" if v is None else str(v) for v in r[1:]) for r in want)


@pytest.mark.parametrize("query,sql", CASES[-2:], ids=[c[0].__name__ for c in CASES[-2:]])
def test_episodes_of_split_patients_match_sql(spark, odd, query, sql, hot_keys_forced):
    assert_same(query(spark, odd), duck(odd), sql)


def test_transfers_make_one_episode(spark):
    # (key, day, length of stay, hospital, admission source, disposition) of one patient, made up for the test
    stays = [(1, 0, 3, "A", "1", "2"), (2, 3, 4, "B", "2", "1"), (2, 3, 4, "B", "2", "1"), (3, 20, 1, "B", "2", "2"),
             (4, 21, None, "C", "2", "1"), (5, 30, 2, None, "2", "1"), (6, 90, 1, "A", "1", "1")]
    df = spark.createDataFrame([(7.0, k, float(day), los if los is None else float(los), *codes) for k, day, los, *codes in stays],
                               "VisitLink double, KEY long, DaysToEvent double, LOS double, DSHOSPID string, ASOURCE string, DISPuniform string")
    got = sorted(tuple(r)[1:] for r in care_episodes(df).collect())
    assert got == [(1, 2, 0.0, 7.0, None, 0), (2, 2, 20.0, None, 13.0, 1), (3, 1, 30.0, 32.0, None, 0), (4, 1, 90.0, 91.0, 58.0, 0)]
