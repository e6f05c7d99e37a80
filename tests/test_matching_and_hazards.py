"""Matched controls and the hazard regression, against brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest

from carepath.operators.hazards import hazard_ratios
from carepath.operators.matching import match_controls
from carepath.plans import inpatient, linked
from tests.oracle import duck

STAYS_SQL = """WITH s AS (SELECT DISTINCT ON (KEY) KEY, VisitLink, DaysToEvent, PR1, FEMALE, AGE, YEAR FROM inpatient_stays
  WHERE VisitLink IS NOT NULL AND DaysToEvent IS NOT NULL)
SELECT *, coalesce(regexp_matches(PR1, '^36.1'), false) AS had,
  coalesce(lead(DaysToEvent) OVER (PARTITION BY VisitLink ORDER BY DaysToEvent, KEY) - DaysToEvent <= 30, false)::INT AS returned
FROM s ORDER BY VisitLink, DaysToEvent, KEY"""

PAIRS_SQL = """WITH u AS (SELECT DISTINCT * FROM ({union}) WHERE VisitLink IS NOT NULL AND DaysToEvent IS NOT NULL),
p AS (SELECT TRY_CAST(DaysToEvent AS DOUBLE) - lag(TRY_CAST(DaysToEvent AS DOUBLE)) OVER w AS t, lag(TRY_CAST(AGE AS DOUBLE)) OVER w AS age,
  lag(FEMALE) OVER w AS sex, lag(SOURCE) OVER w AS source, lag(PAY1) OVER w AS payer FROM u
  WINDOW w AS (PARTITION BY VisitLink ORDER BY TRY_CAST(DaysToEvent AS DOUBLE) NULLS LAST, SOURCE, KEY))
SELECT * FROM p WHERE t IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND payer IS NOT NULL"""


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_case_has_a_fitting_control_while_one_is_free(spark, tables, request):
    folder = request.getfixturevalue(tables)
    stays = duck(folder).sql(STAYS_SQL).df()
    index = stays[stays.had].groupby("VisitLink").head(1).set_index("VisitLink")
    others = stays[~stays.VisitLink.isin(index.index)]
    by_key = others.set_index("KEY")
    got = inpatient.matched_controls(spark, folder).toPandas()
    assert sorted(got.VisitLink) == sorted(index.index)
    used = got.control_link.dropna()
    assert used.is_unique and len(used)
    for row in got.itertuples():
        case = index.loc[row.VisitLink]
        assert (row.KEY, row.returned_30day) == (case.KEY, case.returned)
        fits = others[(others.FEMALE == case.FEMALE) & (others.AGE == case.AGE) & (others.YEAR == case.YEAR)]
        if np.isnan(row.control_link):
            assert np.isnan(row.control_key) and np.isnan(row.control_returned_30day)
            assert set(fits.VisitLink) <= set(used)
        else:
            control = by_key.loc[int(row.control_key)]
            assert int(row.control_key) in set(fits.KEY)
            assert (control.VisitLink, control.returned) == (row.control_link, row.control_returned_30day)


def test_matching_of_large_groups_and_nulls(spark):
    cases = spark.createDataFrame([(i, "a") for i in range(300)] + [(i, "b") for i in range(300, 310)] + [(900, None)], "c int, g string")
    # Controls 0-199 fit both groups, 200-249 only group a; 950 fits nothing.
    fits = [(k, g) for k in range(200) for g in "ab"] + [(k, "a") for k in range(200, 250)] + [(950, None), (951, "z")]
    controls = spark.createDataFrame(fits, "k int, g string")
    got = match_controls(cases, controls, ["g"], "c", "k").collect()
    assert len(got) == len({r.k for r in got}) == len({r.c for r in got}) == 250
    assert {(r.k, r.g) for r in got} <= set(fits)
    assert match_controls(cases.limit(0), controls, ["g"], "c", "k").collect() == []
    assert match_controls(cases, controls.limit(0), ["g"], "c", "k").collect() == []


def slope_and_curve(t, x, b, last):
    """First and negated second derivatives of the partial likelihood, row by row."""
    slope, curve = np.zeros(len(b)), np.zeros((len(b), len(b)))
    w = np.exp(x @ b)
    for day in np.unique(t[t <= last]):
        at, risk = t == day, t >= day
        mean = (w[risk, None] * x[risk]).sum(0) / w[risk].sum()
        square = (w[risk, None, None] * x[risk][:, :, None] * x[risk][:, None, :]).sum(0) / w[risk].sum()
        slope += x[at].sum(0) - at.sum() * mean
        curve += at.sum() * (square - np.outer(mean, mean))
    return slope, curve


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_hazard_model_maximises_the_likelihood(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rows = duck(folder).sql(PAIRS_SQL.format(union=linked.UNION_SID_SEDD_SHARED_SQL)).df()
    payers = sorted(set(rows.payer) - {"1"})
    x = np.column_stack([rows.age / 10, rows.sex == "1", rows.source == "SID", *[rows.payer == p for p in payers]]).astype(float)
    got = {r.term: r for r in linked.revisit_hazard_model(spark, folder).collect()}
    terms = ["age_decades", "female", "inpatient", *[f"payer_{p}" for p in payers]]
    assert set(got) == set(terms)
    slope, curve = slope_and_curve(rows.t.to_numpy(), x, np.array([got[t].coefficient for t in terms]), 30)
    assert np.abs(slope).max() < 1e-5
    np.testing.assert_allclose([got[t].std_error for t in terms], np.sqrt(np.diag(np.linalg.inv(curve))), rtol=1e-6)
    np.testing.assert_allclose([got[t].hazard_ratio for t in terms], np.exp([got[t].coefficient for t in terms]), rtol=1e-12)


def test_hazards_that_rows_do_not_determine(spark):
    df = spark.createDataFrame([(1.0, 0.0, 5.0), (2.0, 1.0, 5.0), (3.0, 0.0, 5.0), (40.0, 1.0, 5.0)], "t double, x double, same double")
    terms = {"x": df["x"], "same": df["same"]}
    x, same = hazard_ratios(df, "t", terms, 30)
    assert x[1] is not None and same == ("same", None, None, None)
    assert hazard_ratios(df.limit(0), "t", terms, 30) == [("x", None, None, None), ("same", None, None, None)]
    assert hazard_ratios(df.where("t > 30"), "t", terms, 30) == [("x", None, None, None), ("same", None, None, None)]
