"""A hand-checked timeline of fourteen made-up encounters.

The rows are invented for this test. They cover gaps of 0, 30, 31, 179 and
180 days, a same-day tie broken by care setting, an overlapping stay, a
transfer, an unparsable day that sorts last, and rows without a link or day.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepath.operators import reports, survival
from carepath.operators import timeline as tl
from carepath.plans.combined import prior_events_of

COLUMNS = ["KEY", "VisitLink", "DaysToEvent", "LOS", "AGE", "FEMALE", "PAY1", "DSHOSPID", "DISPuniform",
           "ASOURCE", "DX1", "PR1", "YEAR", "SOURCE"]
ROWS = [
    (1, "A", "100", "3", None, "1", None, "H1", "2", "1", "25000", None, "2016", "SID"),
    (2, "A", "103", "2", "50", "1", "3", "H2", "1", "2", "4280", "3610", "2016", "SID"),
    (3, "A", "133", None, "50", "1", "1", "H2", "2", "1", None, None, "2017", "SEDD"),
    (4, "A", "164", "1", "51", "1", "1", "H3", "1", "2", "25001", None, "2017", "SEDD"),
    (5, "A", "344", "4", "51", "1", "1", "H3", "1", "1", "4140", "3611", "2017", "SID"),
    (6, "B", "10", "5", "70", "0", "1", "H1", "1", "1", "486", None, "2016", "SEDD"),
    (7, "B", "10", "0", "70", "0", "1", "H1", "1", "1", "486", "3611", "2016", "SID"),
    (8, "B", "189", "1", "70", "0", "1", "H1", "1", "1", "486", None, "2016", "SEDD"),
    (9, "B", "700", "2", "71", "0", "1", "H2", "2", "1", "486", None, "2017", "SID"),
    (10, "B", "705", "0", "72", "0", "1", "H1", "1", "2", "486", None, "2018", "SEDD"),
    (11, "C", "400", "0", None, None, None, "H1", "1", "1", "V250", None, "2017", "SEDD"),
    (12, "C", "x", "0", None, None, None, "H1", "1", "1", "486", None, None, "SEDD"),
    (13, None, "50", "1", "30", "0", "2", "H1", "1", "1", "486", None, "2016", "SEDD"),
    (14, "D", None, "1", "30", "0", "2", "H1", "1", "1", "486", None, "2016", "SEDD"),
]
# KEY: days_between, revisit_30day, discharge gap, potential transfer, clean_period
EXPECTED = {
    1: (None, 0, None, False, True),
    2: (3.0, 1, 0.0, True, False),
    3: (30.0, 1, 28.0, False, False),
    4: (31.0, 0, None, None, False),
    5: (180.0, 0, 179.0, False, True),
    6: (None, 0, None, False, True),
    7: (0.0, 1, -5.0, False, False),
    8: (179.0, 0, 179.0, False, False),
    9: (511.0, 0, 510.0, False, True),
    10: (5.0, 1, 3.0, False, False),
    11: (None, 0, None, False, True),
    12: (None, 0, None, False, None),
}


@pytest.fixture(params=[False, True], ids=["direct", "heavy-keys-split"])
def timeline(request, spark):
    if request.param:
        spark.conf.set("spark.carepath.skew.hotKeyRows", "2")
        spark.conf.set("spark.carepath.skew.sampleFraction", "1.0")
    schema = ", ".join(["KEY bigint"] + [f"{c} string" for c in COLUMNS[1:]])
    df = spark.createDataFrame(ROWS, schema)
    out = tl.enrich(tl.sequenced(tl.prepare(df), tl.ORDER_BY_DAY_SOURCE_KEY)).cache()
    out.count()
    yield out
    out.unpersist()
    spark.conf.unset("spark.carepath.skew.hotKeyRows")
    spark.conf.unset("spark.carepath.skew.sampleFraction")


def test_timeline_columns(timeline):
    got = {r["KEY"]: (r["days_between"], r["revisit_30day"], r["gap_discharge_to_next_admit"],
                      r["is_potential_transfer"], r["clean_period"]) for r in timeline.collect()}
    assert got == EXPECTED
    stable = {r["VisitLink"]: (r["first_age"], r["first_sex"], r["first_payer"]) for r in timeline.collect()}
    assert stable == {"A": ("50", "1", "3"), "B": ("70", "0", "1"), "C": (None, None, None)}
    flags = {r["KEY"]: r["condition_flag"] for r in timeline.collect()}
    assert [k for k, v in sorted(flags.items()) if v] == [1, 4]


def test_summaries(timeline):
    s = reports.revisit_summary(timeline).first()
    assert (s["total_visits"], s["total_revisits_30d"], s["percent_revisit"]) == (12, 4, 33.33)
    per = {r["VisitLink"]: tuple(r)[1:] for r in reports.patient_summary(timeline).collect()}
    assert per == {"A": (2, 5, 2), "B": (3, 5, 2), "C": (2, 2, 0)}
    by_year = {r["YEAR"]: r["revisits"] for r in reports.revisits_by(timeline, "YEAR").collect()}
    assert by_year == {"2016": 2, "2017": 1, "2018": 1, None: 0}


def test_histogram_and_flows(timeline):
    hist = [(r["bin_start"], r["count"]) for r in
            reports.histogram(timeline.where(F.col("revisit_30day") == 1), "days_between").collect()]
    assert len(hist) == 16 and hist[0] == (-1.0, 1) and hist[1] == (1.0, 1) and hist[2] == (3.0, 1)
    assert hist[-1] == (29.0, 1) and sum(c for _, c in hist) == 4
    flows = {(r["prev_SOURCE"], r["SOURCE"]): r["n"] for r in reports.source_transitions(timeline).collect()}
    assert flows == {("SID", "SID"): 1, ("SID", "SEDD"): 2, ("SEDD", "SID"): 1}


def test_survival_curve(timeline):
    rows = {r["time"]: r for r in survival.kaplan_meier(timeline).collect()}
    expected = {0.0: (8, 1, 0, 0.875, 0.133631, 0.673382, 1.0), 3.0: (7, 1, 0, 0.75, 0.204124, 0.502702, 1.0),
                5.0: (6, 1, 0, 0.625, 0.273861, 0.3654, 1.0), 30.0: (5, 1, 0, 0.5, 0.353553, 0.250049, 0.999805),
                31.0: (4, 0, 1, 0.5, 0.353553, 0.250049, 0.999805), 511.0: (1, 0, 1, 0.5, 0.353553, 0.250049, 0.999805)}
    for t, (n_risk, n_event, n_censor, surv, se, lo, hi) in expected.items():
        r = rows[t]
        assert (r["n_risk"], r["n_event"], r["n_censor"]) == (n_risk, n_event, n_censor)
        assert abs(r["survival"] - surv) < 1e-6 and abs(r["std_err"] - se) < 1e-6
        assert abs(r["lower"] - lo) < 1e-6 and abs(r["upper"] - hi) < 1e-6


def test_prior_events_and_cohort(timeline):
    prior = sorted(r["KEY"] for r in prior_events_of(timeline).collect())
    assert prior == [1, 2, 3, 4]
    cohort = timeline.join(timeline.where(F.col("PR1").rlike("^36.1")).select("VisitLink").distinct(),
                           "VisitLink", "left_semi")
    assert sorted(r["KEY"] for r in cohort.collect()) == list(range(1, 11))


def test_transfers_skipped_with_warning_when_columns_missing(spark):
    df = spark.createDataFrame([(1, "A", "1", "0")], "KEY bigint, VisitLink string, DaysToEvent string, LOS string")
    seq = tl.sequenced(tl.prepare(df.withColumn("SOURCE", F.lit("SEDD"))), tl.ORDER_BY_DAY_SOURCE_KEY)
    with pytest.warns(UserWarning, match="transfer detection skipped"):
        out = tl.detect_transfers(seq)
    assert "is_potential_transfer" not in out.columns


def test_blank_fields_can_be_kept(spark):
    from carepath.functions.codes import blank_or_sentinel_to_null

    # Made-up field values: blank, padded, sentinel and data codes.
    df = spark.createDataFrame([("",), ("  ",), (" -9 ",), ("-7",), (" 0389",)], "v string")
    kept = [r[0] for r in df.select(blank_or_sentinel_to_null("v", blank_as_null=False)).collect()]
    dropped = [r[0] for r in df.select(blank_or_sentinel_to_null("v")).collect()]
    assert kept == ["", "", None, "-7", "0389"] and dropped == [None, None, None, "-7", "0389"]
