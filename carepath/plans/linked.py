"""Reports over the linked encounters of both care settings: charges, restated rates, doubtful links.

Encounters are the inpatient and emergency rows that carry a link and a day.
Rows with equal ``KEY`` are copies; the reports read only the columns they
need, sort copies side by side with the patient's other encounters, and drop
all but the first there, which saves an exchange of whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.codes import first_year, number
from carepath.operators import timeline as tl
from carepath.operators.hazards import hazard_ratios
from carepath.operators.reports import percent
from carepath.operators.sequence import sequence
from carepath.plans.combined import UNION_SID_SEDD_SHARED_SQL, union_sid_sedd_shared
from carepath.session import checkpoint_dir


def linked_encounters(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """``KEY``, link, numeric day, source and ``columns`` of all linkable encounters, copies kept."""
    rows = union_sid_sedd_shared(spark, tables_dir, linkable_only=True)
    return rows.select("KEY", tl.PATIENT, number(tl.DAY).alias(tl.DAY), "SOURCE", *columns)


def revisit_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges of 30-day revisits against all charges, per care setting and data year."""
    rows = linked_encounters(spark, tables_dir, ["YEAR", "TOTCHG"])
    seq = sequence(rows, tl.PATIENT, tl.ORDER_BY_DAY_SOURCE_KEY, prev={f"prev_{tl.DAY}": tl.DAY, "prev_KEY": "KEY"})
    flags = tl.flag_revisits(seq.where("NOT KEY <=> prev_KEY")).withColumn("charge", number("TOTCHG"))
    known = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return flags.groupBy("SOURCE", "YEAR").agg(
        F.count(F.lit(1)).alias("encounters"), F.sum("revisit_30day").alias("revisits"),
        known(F.col("charge")).alias("total_charges"),
        known(F.when(F.col("revisit_30day") == 1, F.col("charge"))).alias("revisit_charges"),
    ).withColumn("charge_share", F.try_divide("revisit_charges", "total_charges"))


def revisit_arrivals(rows: DataFrame, window_days: int = tl.REVISIT_DAYS) -> DataFrame:
    """For each encounter, the delivery year from which on it counts as a revisit, ``since``.

    An encounter is a revisit once some earlier one of the same patient within
    ``window_days`` has arrived, and it stays one. So the earliest arrival
    among those encounters says it all, and no delivery year needs a timeline
    of its own. Time is cut into spans of the window's length; each span is
    judged together with the one before, so a link shared by millions of
    encounters spreads over its spans. Copies are dropped.
    """
    span = F.coalesce(F.floor(F.col(tl.DAY) / window_days), F.lit(-1).cast("long"))
    spread = rows.withColumn("own", span).withColumn("span", F.explode(F.expr("array(own, own + 1)")))
    order = Window.partitionBy(tl.PATIENT, "span").orderBy(tl.DAY, "SOURCE", "KEY")
    same_day = Window.partitionBy(tl.PATIENT, "span", tl.DAY).orderBy("SOURCE", "KEY").rowsBetween(Window.unboundedPreceding, -1)
    days_before = (f"min(arrived) OVER (PARTITION BY {tl.PATIENT}, span ORDER BY {tl.DAY} "
                   f"RANGE BETWEEN {window_days}D PRECEDING AND 1e-6D PRECEDING)")
    judged = spread.withColumns({"prev_KEY": F.lag("KEY").over(order), "here": F.min("arrived").over(same_day), "before": F.expr(days_before)})
    since = F.when(F.col(tl.DAY).isNotNull(), F.greatest("arrived", F.least("here", "before")))
    known = F.least("here", "before").isNotNull()
    return judged.where("span = own AND NOT KEY <=> prev_KEY").withColumn("since", F.when(known, since)).select(*rows.columns, "since")


def revisit_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data year's revisit rate as known after every delivery year."""
    rows = linked_encounters(spark, tables_dir, ["YEAR", "FILE"]).withColumn("arrived", first_year("FILE")).drop("FILE")
    known = revisit_arrivals(rows.where("arrived IS NOT NULL"))
    changes = known.select("YEAR", F.explode(F.array(
        F.struct(F.col("arrived").alias("year"), F.lit(1).alias("e"), F.lit(0).alias("r")),
        F.struct(F.col("since").alias("year"), F.lit(0).alias("e"), F.lit(1).alias("r")))).alias("c"))
    # One row per data year and delivery year from here on.
    yearly = changes.where("c.year IS NOT NULL").groupBy("YEAR", F.col("c.year").alias("delivery_year")).agg(F.sum("c.e").alias("e"), F.sum("c.r").alias("r"))
    everywhere = F.collect_set("delivery_year").over(Window.partitionBy())
    later = yearly.withColumn("all", everywhere).select(
        "YEAR", "e", "r", F.explode(F.expr("filter(all, y -> y >= delivery_year)")).alias("delivery_year"))
    totals = later.groupBy("delivery_year", "YEAR").agg(F.sum("e").alias("encounters"), F.sum("r").alias("revisits"))
    rate = percent(F.col("revisits"), F.col("encounters"))
    earlier = Window.partitionBy("YEAR").orderBy("delivery_year")
    return totals.where("encounters > 0").withColumn("percent_revisit", rate).withColumn(
        "previous_percent", F.lag("percent_revisit").over(earlier))


def revisit_hazard_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effects of age, sex, payer and care setting on the time to a 30-day revisit, each adjusted for the others.

    A pair is an encounter with the patient's next one, described by the
    earlier of the two. Pairs of unknown age, sex or payer are left out. Payer
    1 is what the other payers are compared with.
    """
    checkpoint_dir(spark)
    rows = linked_encounters(spark, tables_dir, ["AGE", "FEMALE", "PAY1"])
    before = [tl.DAY, "KEY", "SOURCE", "AGE", "FEMALE", "PAY1"]
    seq = sequence(rows, tl.PATIENT, tl.ORDER_BY_DAY_SOURCE_KEY, prev={f"prev_{c}": c for c in before})
    pairs = seq.where("NOT (KEY <=> prev_KEY AND SOURCE <=> prev_SOURCE)").select(
        (F.col(tl.DAY) - F.col(f"prev_{tl.DAY}")).alias("gap"), (number("prev_AGE") / 10).alias("age_decades"),
        (F.col("prev_FEMALE") == "1").alias("female"), (F.col("prev_SOURCE") == "SID").alias("inpatient"),
        F.col("prev_PAY1").alias("payer")).dropna()
    counts = pairs.withColumn("gap", F.least("gap", F.lit(tl.REVISIT_DAYS + 1.0))).groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    payers = sorted(r[0] for r in counts.where("payer <> '1'").select("payer").distinct().collect())
    terms = {c: F.col(c) for c in ("age_decades", "female", "inpatient")} | {f"payer_{p}": F.col("payer") == p for p in payers}
    found = hazard_ratios(counts, "gap", terms, tl.REVISIT_DAYS, rows="rows")
    return spark.createDataFrame(found, "term string, coefficient double, std_error double, hazard_ratio double")


def link_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each link's encounters disagree on sex and implied birth date.

    Ages are whole years, so a spread of about a year is normal for one person.
    """
    rows = linked_encounters(spark, tables_dir, ["FEMALE", "AGE"])
    born = F.col(tl.DAY) - 365.25 * number("AGE")
    return rows.withColumn("born", born).groupBy(tl.PATIENT).agg(
        F.count_distinct("KEY").alias("encounters"), F.count_distinct("FEMALE").alias("sexes"),
        (F.max("born") - F.min("born")).alias("birth_spread_days"))


_ENCOUNTERS_CTE = f"""WITH u AS (SELECT DISTINCT * FROM ({UNION_SID_SEDD_SHARED_SQL})
  WHERE VisitLink IS NOT NULL AND DaysToEvent IS NOT NULL),
e AS (SELECT * REPLACE (TRY_CAST(DaysToEvent AS DOUBLE) AS DaysToEvent) FROM u)"""

REVISIT_CHARGES_SQL = f"""{_ENCOUNTERS_CTE},
f AS (SELECT *, TRY_CAST(TOTCHG AS DOUBLE) AS charge, coalesce(DaysToEvent - lag(DaysToEvent) OVER w <= 30, false) AS revisit
      FROM e WINDOW w AS (PARTITION BY VisitLink ORDER BY DaysToEvent NULLS LAST, SOURCE, KEY)),
s AS (SELECT SOURCE, YEAR, count(*) AS encounters, count(*) FILTER (revisit) AS revisits, coalesce(sum(charge), 0) AS total_charges,
        coalesce(sum(charge) FILTER (revisit), 0) AS revisit_charges FROM f GROUP BY 1, 2)
SELECT *, CASE WHEN total_charges <> 0 THEN revisit_charges / total_charges END AS charge_share FROM s"""

REVISIT_RESTATEMENTS_SQL = f"""{_ENCOUNTERS_CTE},
a AS (SELECT *, TRY_CAST(regexp_extract(FILE, '\\d{{4}}') AS INTEGER) AS arrived FROM e),
d AS (SELECT DISTINCT arrived AS delivery_year FROM a WHERE arrived IS NOT NULL),
f AS (SELECT delivery_year, YEAR, coalesce(DaysToEvent - lag(DaysToEvent) OVER w <= 30, false) AS revisit
      FROM a JOIN d ON arrived <= delivery_year
      WINDOW w AS (PARTITION BY delivery_year, VisitLink ORDER BY DaysToEvent NULLS LAST, SOURCE, KEY)),
s AS (SELECT delivery_year, YEAR, count(*) AS encounters, count(*) FILTER (revisit) AS revisits,
        round_even(100.0 * count(*) FILTER (revisit) / count(*), 2) AS percent_revisit FROM f GROUP BY 1, 2)
SELECT *, lag(percent_revisit) OVER (PARTITION BY YEAR ORDER BY delivery_year) AS previous_percent FROM s"""

LINK_CONSISTENCY_SQL = f"""{_ENCOUNTERS_CTE},
b AS (SELECT *, DaysToEvent - 365.25 * TRY_CAST(AGE AS DOUBLE) AS born FROM e)
SELECT VisitLink, count(DISTINCT KEY) AS encounters, count(DISTINCT FEMALE) AS sexes, max(born) - min(born) AS birth_spread_days
FROM b GROUP BY 1"""
