"""Wide lines, extreme numbers, long chains and missing deliveries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from carepath.functions.codes import double_text
from carepath.operators.graphs import min_label_components
from carepath.operators.sequence import sequence, sequence_direct
from carepath.plans import ingest


def test_chain_of_a_thousand_hospitals_is_one_component(spark):
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    links = [(a, b) for a, b in zip(ids, ids[1:])] + [(2000, 2000), (3001, 3000), (None, 5)]
    got = {r[0]: r[1] for r in min_label_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1000)}, 2000: 2000, 3000: 3000, 3001: 3000}


def test_doubles_print_their_shortest_digits(spark):
    values = {1.2345678901234567e-5: "0.000012345678901234568", 1e-19: "0." + "0" * 18 + "1", 1e40: "1" + "0" * 40,
              -2.5e-7: "-0.00000025", 12345678.25: "12345678.25", -98765432.5: "-98765432.5", 2.0: "2", 0.5: "0.5", None: None}
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(double_text("x")).collect()] == list(values.values())


def test_thousands_of_heavy_keys(spark, hot_keys_forced):
    rows = spark.range(1500 * 25).select((F.col("id") % 1500).alias("k"), F.col("id").alias("t"))
    got = sequence(rows, "k", ["t"], prev={"p": "t"})
    assert sorted(got.collect()) == sorted(sequence_direct(rows, "k", ["t"], prev={"p": "t"}).collect())


def test_missing_deliveries_are_named(spark, tmp_path):
    specs = spark.createDataFrame([("X.loc", 1, "")], "spec_name string, line_no int, line string")
    lines = spark.createDataFrame([("AA/SID/AA_SID_2001_CORE.asc", 1, "h")], "file_name string, line_no long, line string")
    with pytest.raises(FileNotFoundError, match="AA_SID_2002_CORE.asc"):
        ingest.ingest_state(spark, specs, lines, "AA", "SID", ["2001", "2002"], str(tmp_path))
    with pytest.raises(FileNotFoundError, match="AA_SID_2001_CORE.loc"):
        ingest.ingest_state(spark, specs, lines, "AA", "SID", ["2001"], str(tmp_path))
