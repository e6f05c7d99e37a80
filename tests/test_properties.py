"""Properties of the timeline operators and the shape of their plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepath.operators import reports, survival
from carepath.operators import timeline as tl
from carepath.plans import combined as cb
from carepath.plans import emergency as em
from tests.oracle import rows_of


def _flags(visits):
    return tl.flag_revisits(tl.sequenced(tl.prepare(visits), stable=False)).select(
        "KEY", "VisitLink", "DaysToEvent", "prev_DaysToEvent", "days_between", "revisit_30day")


def test_flags_do_not_depend_on_input_order_or_partitions(spark, odd):
    visits = em.emergency_visits(spark, odd, ["KEY", "VisitLink", "DaysToEvent"])
    base = rows_of(_flags(visits))
    shuffled = visits.orderBy(F.xxhash64("KEY", F.lit(3))).repartition(13)
    assert rows_of(_flags(shuffled)) == base
    assert rows_of(_flags(visits.coalesce(1))) == base


def test_heavy_key_split_equals_direct_window(spark, sf001, hot_keys_forced):
    visits = tl.prepare(em.emergency_visits(spark, sf001, ["KEY", "VisitLink", "DaysToEvent", "AGE", "PAY1"]))
    spec = dict(prev={"p_day": "DaysToEvent", "p_key": "KEY"}, first_nonnull={"f_age": "AGE", "f_pay": "PAY1"})
    from carepath.operators.sequence import sequence, sequence_direct

    split = sequence(visits, "VisitLink", tl.ORDER_BY_DAY_KEY, chunks=5, **spec)
    direct = sequence_direct(visits, "VisitLink", tl.ORDER_BY_DAY_KEY, **spec)
    assert rows_of(split) == rows_of(direct)


def test_histogram_and_transitions_sum_to_revisits(spark, sf001):
    timeline = cb.combined_timeline(spark, sf001).cache()
    total = timeline.where(F.col("revisit_30day") == 1).count()
    hist = reports.histogram(timeline.where(F.col("revisit_30day") == 1), "days_between")
    assert hist.agg(F.sum("count")).first()[0] == total
    trans = reports.source_transitions(timeline)
    assert trans.agg(F.sum("n")).first()[0] == total
    timeline.unpersist()


def test_survival_never_rises_and_stays_in_bounds(spark, sf001):
    curve = em.kaplan_meier(spark, sf001).orderBy("time").collect()
    values = [r["survival"] for r in curve]
    assert all(a >= b - 1e-12 for a, b in zip(values, values[1:]))
    for r in curve:
        if r["survival"] > 0:
            assert r["lower"] <= r["survival"] <= r["upper"] <= 1.0


def test_survival_reaching_zero_nulls_the_bounds(spark):
    # Made-up pairs: every subject at risk at time 2 has the event.
    pairs = spark.createDataFrame([(1.0, 1), (1.0, 0), (2.0, 1), (2.0, 1)], "days_between double, revisit_30day int")
    rows = {r["time"]: r for r in survival.kaplan_meier(pairs).collect()}
    assert rows[1.0]["n_risk"] == 4 and abs(rows[1.0]["survival"] - 0.75) < 1e-12
    assert rows[2.0]["survival"] == 0.0
    assert rows[2.0]["std_err"] is None and rows[2.0]["lower"] is None and rows[2.0]["upper"] is None


@pytest.mark.parametrize("query", [em.flag_revisits, em.clean_period, em.detect_transfers, em.stable_attributes])
def test_timeline_plan_has_one_exchange_and_no_python(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_year_range_filter_reaches_the_scan(spark, sf001):
    plan = cb.encounters_in_year_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(dataset" in plan, plan
