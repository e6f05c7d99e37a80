"""Combined inpatient and emergency queries against their SQL statements."""

from __future__ import annotations

import pytest

from carepath.plans import combined as cb
from carepath.plans import linked
from tests.oracle import assert_same, duck

CASES = [
    (cb.harmonize_sedd_datasets, cb.HARMONIZE_SEDD_DATASETS_SQL),
    (cb.union_sid_sedd_shared, cb.UNION_SID_SEDD_SHARED_SQL),
    (cb.encounters_in_year_range, cb.ENCOUNTERS_IN_YEAR_RANGE_SQL),
    (cb.dataset_inventory, cb.DATASET_INVENTORY_SQL),
    (cb.late_delivered_rows, cb.LATE_DELIVERED_ROWS_SQL),
    (cb.repeated_encounter_rows, cb.REPEATED_ENCOUNTER_ROWS_SQL),
    (cb.revisit_timeline, cb.REVISIT_TIMELINE_SQL),
    (cb.source_transitions, cb.SOURCE_TRANSITIONS_SQL),
    (cb.kaplan_meier_by_source, cb.KAPLAN_MEIER_BY_SOURCE_SQL),
    (cb.ed_to_inpatient_returns, cb.ED_TO_INPATIENT_RETURNS_SQL),
    (cb.default_link_profile, cb.DEFAULT_LINK_PROFILE_SQL),
    (linked.revisit_charges, linked.REVISIT_CHARGES_SQL),
    (linked.revisit_restatements, linked.REVISIT_RESTATEMENTS_SQL),
    (linked.link_consistency, linked.LINK_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)


def test_timeline_with_heavy_keys_split(spark, odd, hot_keys_forced):
    assert_same(cb.revisit_timeline(spark, odd), duck(odd), cb.REVISIT_TIMELINE_SQL)


def test_rare_links_are_left_out_before_links_are_counted(spark):
    rows = spark.range(20_000).selectExpr("if(id % 10 = 0, 'shared', string(id)) AS VisitLink")
    kept, total = cb.in_full_buckets(rows, 0.01)
    assert kept.where("VisitLink = 'shared'").count() == 2_000 and kept.count() < 2_010
    assert spark.range(1).select(total).first()[0] == 20_000
