"""Streaming ingest and maintained revisit tables against their batch counterparts."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from carepath.plans import emergency as em
from carepath.plans import ingest
from carepath.sources.tables import ED_VISITS, LAYOUT_SPECS, NATIONAL_CSV_LINES, STATE_ASC_LINES, load
from carepath.streaming import ingest as sing
from carepath.streaming import revisits as srev
from tests.oracle import rows_of


def _arrivals(spark, df, folder, groups):
    """Write ``df`` as one file per group condition, in the given order (oldest file first)."""
    os.makedirs(folder, exist_ok=True)
    for i, cond in enumerate(groups):
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
        for name in os.listdir(f"{folder}/part{i}"):
            if name.endswith(".parquet"):
                os.replace(f"{folder}/part{i}/{name}", f"{folder}/arrival{i}.parquet")
        time.sleep(1.1)


def test_revisit_stream_matches_batch_with_late_records(spark, sf001, tmp_path):
    visits = load(spark, sf001, ED_VISITS)
    src = str(tmp_path / "src")
    # Newer deliveries arrive first, so older visits land before seen ones.
    year = F.regexp_extract("dataset", r"(\d{4})", 1).cast("int")
    _arrivals(spark, visits, src, [year >= 2021, (year >= 2018) & (year < 2021), year < 2018])
    out = str(tmp_path / "out")
    srev.run_revisit_stream(spark, src, out, str(tmp_path / "ckpt"), max_files_per_trigger=1)
    assert rows_of(srev.current_flags(spark, out)) == rows_of(em.flag_revisits(spark, sf001))
    assert rows_of(srev.current_revisits_by_year(spark, out)) == rows_of(em.revisits_by_year(spark, sf001))
    batches = spark.read.parquet(f"{out}/by_year").select("batch").distinct().count()
    assert batches == 3


def test_revisit_stream_resumes_after_stop(spark, sf001, tmp_path):
    visits = load(spark, sf001, ED_VISITS)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    year = F.regexp_extract("dataset", r"(\d{4})", 1).cast("int")
    _arrivals(spark, visits, src, [year >= 2020])
    srev.run_revisit_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    # More records arrive after the stop; the restarted stream resumes from its checkpoint.
    _arrivals(spark, visits, str(tmp_path / "later"), [year < 2020])
    os.replace(str(tmp_path / "later" / "arrival0.parquet"), f"{src}/arrival9.parquet")
    srev.run_revisit_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    assert rows_of(srev.current_flags(spark, out)) == rows_of(em.flag_revisits(spark, sf001))


def test_revisit_batch_replay_is_idempotent(spark, sf001, tmp_path):
    visits = load(spark, sf001, ED_VISITS)
    out = str(tmp_path / "out")
    handle = srev.revisit_handler(out)
    handle(visits.where(F.col("YEAR") >= 2020), 0)
    handle(visits.where(F.col("YEAR") < 2020), 1)
    handle(visits.where(F.col("YEAR") < 2020), 1)
    handle(visits.where(F.col("YEAR").isNull()), 2)
    assert rows_of(srev.current_flags(spark, out)) == rows_of(em.flag_revisits(spark, sf001))


def test_state_and_national_streams_match_batch_ingest(spark, sf001, tmp_path):
    specs = load(spark, sf001, LAYOUT_SPECS)
    lines = load(spark, sf001, STATE_ASC_LINES)
    src = str(tmp_path / "state_src")
    # Lines arrive in three files split by line number, header lines last.
    _arrivals(spark, lines, src, [F.col("line_no") > 60, (F.col("line_no") > 2) & (F.col("line_no") <= 60),
                                  F.col("line_no") <= 2])
    got = sing.run_state_ingest_stream(spark, specs, src, str(tmp_path / "state_out"), str(tmp_path / "c1"),
                                       max_files_per_trigger=1)
    assert rows_of(got) == rows_of(ingest.ingest_state_files(spark, sf001))

    nlines = load(spark, sf001, NATIONAL_CSV_LINES)
    nsrc = str(tmp_path / "nat_src")
    _arrivals(spark, nlines, nsrc, [F.col("file_name").startswith("NEDS"), ~F.col("file_name").startswith("NEDS")])
    got = sing.run_national_ingest_stream(spark, specs, nsrc, str(tmp_path / "nat_out"), str(tmp_path / "c2"),
                                          max_files_per_trigger=1)
    assert rows_of(got) == rows_of(ingest.ingest_national_files(spark, sf001))


def test_revisit_batches_with_heavy_keys_split(spark, sf001, tmp_path, hot_keys_forced):
    visits = load(spark, sf001, ED_VISITS)
    out = str(tmp_path / "out")
    handle = srev.revisit_handler(out)
    year = F.regexp_extract("dataset", r"(\d{4})", 1).cast("int")
    handle(visits.where(year >= 2021), 0)
    handle(visits.where(year < 2021), 1)
    assert rows_of(srev.current_flags(spark, out)) == rows_of(em.flag_revisits(spark, sf001))
    assert rows_of(srev.current_revisits_by_year(spark, out)) == rows_of(em.revisits_by_year(spark, sf001))


def test_key_delivered_again_for_another_day_is_its_own_visit(spark, tmp_path):
    # Made-up visits: k1 comes back with a later day, k2 twice with the same day, one key is missing.
    schema = "KEY string, VisitLink string, DaysToEvent double, YEAR int"
    batches = [[("k1", "p", 10.0, 2015), ("k2", "p", 50.0, 2015), (None, "p", 60.0, 2015), ("k9", "q", 5.0, 2015)],
               [("k1", "p", 30.0, 2016), ("k2", "p", 50.0, 2015)],
               [("k1", "p", 20.0, 2016)]]
    handle = srev.revisit_handler(str(tmp_path))
    for i, rows in enumerate(batches):
        handle(spark.createDataFrame(rows, schema), i)
    whole = spark.createDataFrame([r for b in batches for r in b], schema)
    want = srev._flags_of(whole)
    assert rows_of(srev.current_flags(spark, str(tmp_path))) == rows_of(want.select(*srev.FLAG_COLUMNS))
    by_year = want.groupBy("YEAR").agg(F.sum("revisit_30day"))
    assert rows_of(srev.current_revisits_by_year(spark, str(tmp_path))) == rows_of(by_year)


def test_file_of_headers_only_gives_an_empty_dataset(spark, sf001, tmp_path):
    specs = load(spark, sf001, LAYOUT_SPECS)
    lines = load(spark, sf001, STATE_ASC_LINES)
    name = lines.agg(F.min("file_name")).first()[0]
    few = lines.where((F.col("file_name") == name) & (F.col("line_no") <= 2))
    few.write.parquet(str(tmp_path / "src"))
    streamed = sing.run_state_ingest_stream(spark, specs, str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "c"))
    batch = ingest.ingest_state_deliveries(spark, specs, few, [name], str(tmp_path / "batch"), register_tables=False)
    assert rows_of(streamed) == rows_of(batch)
    assert [r["n_rows"] for r in streamed.collect()] == [0]
