"""Emergency-visit timeline queries against their SQL statements."""

from __future__ import annotations

import pytest

from carepath.plans import emergency as em
from tests.oracle import assert_same, duck

CASES = [
    (em.flag_revisits, em.FLAG_REVISITS_SQL),
    (em.stable_attributes, em.STABLE_ATTRIBUTES_SQL),
    (em.discharge_gap, em.DISCHARGE_GAP_SQL),
    (em.detect_transfers, em.DETECT_TRANSFERS_SQL),
    (em.clean_period, em.CLEAN_PERIOD_SQL),
    (em.revisit_summary, em.REVISIT_SUMMARY_SQL),
    (em.patient_summary, em.PATIENT_SUMMARY_SQL),
    (em.top_patients, em.TOP_PATIENTS_SQL),
    (em.distinct_patients, em.DISTINCT_PATIENTS_SQL),
    (em.cross_year_revisits, em.CROSS_YEAR_REVISITS_SQL),
    (em.cross_year_flows, em.CROSS_YEAR_FLOWS_SQL),
    (em.revisits_by_year, em.REVISITS_BY_YEAR_SQL),
    (em.revisit_rate_by_diagnosis, em.REVISIT_RATE_BY_DIAGNOSIS_SQL),
    (em.revisit_gap_histogram, em.REVISIT_GAP_HISTOGRAM_SQL),
    (em.discharge_gap_distribution, em.DISCHARGE_GAP_DISTRIBUTION_SQL),
    (em.revisit_rate_by_dataset, em.REVISIT_RATE_BY_DATASET_SQL),
    (em.index_events_by_year, em.INDEX_EVENTS_BY_YEAR_SQL),
    (em.revisit_rate_by_payer, em.REVISIT_RATE_BY_PAYER_SQL),
    (em.revisit_rate_by_age_sex, em.REVISIT_RATE_BY_AGE_SEX_SQL),
    (em.transfer_counts_by_hospital, em.TRANSFER_COUNTS_BY_HOSPITAL_SQL),
    (em.transfer_flows, em.TRANSFER_FLOWS_SQL),
    (em.condition_patient_summary, em.CONDITION_PATIENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("query,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_heavy_patients_split_over_tasks(spark, sf001, hot_keys_forced, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


MORE = [
    (em.kaplan_meier, em.KAPLAN_MEIER_SQL),
    (em.revisit_chains, em.REVISIT_CHAINS_SQL),
    (em.frequent_visitors, em.FREQUENT_VISITORS_SQL),
    (em.hospital_transfer_components, em.HOSPITAL_TRANSFER_COMPONENTS_SQL),
    (em.approx_top_diagnoses, em.APPROX_TOP_DIAGNOSES_SQL),
]


@pytest.mark.parametrize("query,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", MORE[:3], ids=[c[0].__name__ for c in MORE[:3]])
def test_more_on_odd_rows_and_heavy_keys(spark, odd, hot_keys_forced, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)
