"""Store, export and reporting jobs; sampling, history and approximate queries."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from carepath.plans import combined as cb
from carepath.plans import emergency as em
from carepath.plans import ingest, reporting, store
from tests.oracle import assert_same, duck, rows_of, sql_rows


def test_store_holds_one_row_per_source_and_key(spark, odd):
    assert_same(store.refresh_encounter_store(spark, odd), duck(odd), store.REFRESH_ENCOUNTER_STORE_SQL)


def test_store_merge_is_idempotent_and_order_free(spark, sf001, tmp_path):
    legacy = cb.shared_rows_of(spark, sf001, "ed_visits_legacy")
    current = cb.shared_rows_of(spark, sf001, "ed_visits")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    store.merge_into_store(spark, a, legacy)
    once = rows_of(store.merge_into_store(spark, a, current))
    twice = rows_of(store.merge_into_store(spark, a, current))
    store.merge_into_store(spark, b, current)
    other_order = rows_of(store.merge_into_store(spark, b, legacy))
    assert once == twice == other_order
    keys = store.read_store(spark, a).select("SOURCE", "KEY")
    assert keys.count() == keys.distinct().count()


def test_store_merge_writes_rows_to_the_store_only(spark, tmp_path):
    rows = spark.range(50).selectExpr("id AS KEY", "'SEDD' AS SOURCE", "'SEDD_2016' AS dataset")
    for merged in (rows, rows.where("KEY < 10")):
        assert store.merge_into_store(spark, str(tmp_path / "s"), merged).count() == 50
    assert {p.name for p in (tmp_path / "s").iterdir()} == {"_buckets", "data"}


def test_store_merge_rewrites_only_touched_partitions(spark, sf001, tmp_path):
    import glob

    a = str(tmp_path / "a")
    legacy = cb.shared_rows_of(spark, sf001, "ed_visits_legacy")
    store.merge_into_store(spark, a, legacy)
    before = {os.path.dirname(f): os.path.basename(f) for f in glob.glob(f"{a}/data/*/*/*.parquet")}
    one = legacy.orderBy("KEY").limit(1)
    store.merge_into_store(spark, a, one)
    after = {os.path.dirname(f): os.path.basename(f) for f in glob.glob(f"{a}/data/*/*/*.parquet")}
    changed = [d for d in after if before.get(d) != after[d]]
    assert len(changed) == 1 and changed[0].startswith(f"{a}/data/SOURCE=SEDD/_bucket=")
    assert rows_of(store.read_store(spark, a)) == rows_of(store.merge_into_store(spark, str(tmp_path / "b"), legacy))


def test_export_round_trip_and_order(spark, odd):
    back = reporting.export_revisit_timeline(spark, odd)
    con = duck(odd)
    names, expected = sql_rows(con, cb.COMBINED_TIMELINE_SQL + "SELECT " + ", ".join(reporting.EXPORT_COLUMNS) + " FROM t")
    assert rows_of(back) == expected
    got = [(r[0], r[3] if r[3] is not None else float("inf"), r[1], r[2]) for r in back.collect()]
    assert [g[0].encode() for g in got] == sorted(g[0].encode() for g in got)
    assert got == sorted(got, key=lambda g: (g[0].encode(), g[1], g[2], g[3]))


def test_chart_tables_and_report_write_their_outputs(spark, sf0001):
    charts = {r["output"]: r["rows"] for r in reporting.revisit_chart_tables(spark, sf0001).collect()}
    assert set(charts) >= {"km_survival", "gap_histogram", "source_transitions", "hospital_rates",
                           "diagnosis_rates", "revisits_by_year"}
    assert charts["km_survival"] > 0 and charts["gap_histogram"] > 0
    report = {r["output"]: r["rows"] for r in reporting.revisit_analysis_report(spark, sf0001).collect()}
    assert report["headline"] == 1 and report["top_patients"] == 6 and report["patient_history"] >= 1


def test_sample_patients_is_repeatable_and_uniform(spark, sf001):
    first = rows_of(em.sample_patients(spark, sf001, n=5, seed=7))
    assert first == rows_of(em.sample_patients(spark, sf001, n=5, seed=7))
    assert first != rows_of(em.sample_patients(spark, sf001, n=5, seed=8))
    assert len(first) == 5
    patients = {r[0] for r in rows_of(em.distinct_patients(spark, sf001))}
    assert {r[0] for r in first} <= patients


def test_patient_history_numbers_visits_in_order(spark, sf001, hot_keys_forced):
    for patient in ("100000000", "950000001", "no-such-patient"):
        hist = em.patient_history(spark, sf001, patient).collect()
        names, flags = sql_rows(duck(sf001), em.FLAG_REVISITS_SQL)
        mine = [r for r in flags if r[1] == patient]
        assert len(hist) == len(mine)
        assert [r["seq"] for r in hist] == list(range(1, len(hist) + 1))
        days = [r["DaysToEvent"] for r in hist]
        assert days == sorted(days)


def test_approximate_summaries_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(
        "SELECT YEAR, count(DISTINCT VisitLink) FROM ed_visits WHERE VisitLink IS NOT NULL "
        "AND DaysToEvent IS NOT NULL GROUP BY 1").fetchall())
    for year, est in em.approx_distinct_patients_by_year(spark, sf001).collect():
        assert abs(est - exact[year]) <= 0.05 * exact[year]
    values = sorted(r[0] for r in con.execute(em.FLAG_REVISITS_SQL.replace(
        "SELECT KEY, VisitLink, D AS DaysToEvent", "SELECT days_between, VisitLink, D AS DaysToEvent")).fetchall()
        if r[0] is not None)
    n = len(values)
    got = em.approx_days_between_quantiles(spark, sf001).orderBy("q").collect()
    assert [r["q"] for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        lo = sum(v < r["days"] for v in values)
        hi = sum(v <= r["days"] for v in values)
        assert lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n
    assert [r["days"] for r in got] == sorted(r["days"] for r in got)
    true = Counter(r[0] for r in con.execute("SELECT DX1 FROM ed_visits WHERE DX1 IS NOT NULL").fetchall())
    top = em.approx_top_diagnoses(spark, sf001).collect()
    assert len(top) == 20 and all(abs(r[1] - true[r[0]]) <= 0.001 * sum(true.values()) for r in top)


def test_sampled_summary_is_repeatable_and_close(spark, sf001):
    from pyspark.sql import functions as F

    from carepath.operators import reports
    from carepath.operators import timeline as tl

    a = em.sampled_revisit_summary(spark, sf001, fraction=0.5, seed=11).first()
    assert a == em.sampled_revisit_summary(spark, sf001, fraction=0.5, seed=11).first()
    patients = em.distinct_patients(spark, sf001).count()
    # Binomial sample size: within five standard deviations of fraction * patients.
    assert abs(a["sampled_patients"] - 0.5 * patients) <= 5 * (0.25 * patients) ** 0.5
    # Accuracy of the estimate where no single link carries a large share of
    # the visits: the feed-default link is left out of this check.
    visits = tl.prepare(em.emergency_visits(spark, sf001, ["KEY", "VisitLink", "DaysToEvent"]))
    visits = visits.where(F.col("VisitLink") != "950000001")
    full = reports.revisit_summary(tl.flag_revisits(tl.sequenced(visits, stable=False))).first()
    for seed in (1, 2, 3):
        est = em.sampled_summary(visits, 0.5, seed).first()
        assert est["total_visits"] >= 2000
        assert abs(est["percent_revisit"] - full["percent_revisit"]) <= 3


def test_layout_drift_against_catalog(spark, sf001):
    from tests import brute_ingest as bi
    import duckdb

    rows = duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(sf001, 'layout_specs.parquet')}')").fetchall()
    specs = bi.specs_by_name(rows)
    seen = defaultdict(list)
    for name, lines in specs.items():
        if not name.endswith("_CORE.loc"):
            continue
        state, source, period = name[: -len("_CORE.loc")].split("_")
        for var, s, e in bi.variables(lines):
            seen[(f"{state}_{source}", var)].append((period, s, e))
    got = {r[0:2]: r[2:] for r in rows_of(ingest.layout_drift(spark, sf001))}
    assert set(got) == set(seen)
    for key, entries in seen.items():
        periods = sorted({p for p, _, _ in entries}, key=lambda p: (p[:4], p))
        assert got[key] == (len(periods), periods[0], periods[-1], len({(s, e) for _, s, e in entries}))


def test_weighted_sample_stays_within_its_error(spark, sf001):
    visits = em.emergency_flags(spark, sf001)
    per_patient = visits.groupBy("VisitLink").agg({"*": "count", "revisit_30day": "sum"}).collect()
    n, r = (sum(p[i] for p in per_patient) for i in (1, 2))
    spread = sum((p[2] - r / n * p[1]) ** 2 for p in per_patient if p[1] < n / 100)
    exact = em.revisit_summary(spark, sf001).first()["percent_revisit"]
    for seed in range(4):
        got = em.weighted_sampled_revisit_summary(spark, sf001, seed=seed).first()
        assert got["heavy_patients"] == sum(p[1] >= n / 100 for p in per_patient) > 0
        assert abs(got["percent_revisit"] - exact) <= 0.01 + 400 * (9 * spread) ** 0.5 / n
    whole = em.weighted_sampled_revisit_summary(spark, sf001, fraction=1.0).first()
    assert (whole["estimated_visits"], whole["percent_revisit"]) == (n, exact)
