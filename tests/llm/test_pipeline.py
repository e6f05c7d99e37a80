"""The corpus pipeline on a small table with odd rows and columns; all texts and credentials are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from carepath.llm import substring_dedup

rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
ODD_COLUMNS = "doc_id long, text string, n_chars long, home string, kept int, n_words int, `row_key` long, _t string, `a b.c` string"


def text(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = text(60)
    rows = {i: text(120) for i in range(60)}
    rows |= {70: rows[3], 71: f"{text(80)} {passage} {text(80)}", 72: f"{text(90)} {passage} {text(70)}", 73: "too short", 74: None, 75: "",
             76: f"{text(60)} password = Zx81kQpL0vTr99 {text(60)}"}
    every = [(i, t, len(t or ""), "h", 7, 8, 9, "t", "abc") for i, t in rows.items()]
    spark.createDataFrame([*every, every[5]], ODD_COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows, passage


def test_stages_keep_what_they_should(spark, tables):
    folder, rows, passage = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    got = {r["doc_id"]: r for r in docs.collect()}
    assert len(got) == docs.count(), "a row given twice is kept once"
    assert set(got) == set(rows) - {70, 73, 74, 75}
    assert passage in got[71]["text"] and passage not in got[72]["text"] and "Zx81kQpL0vTr99" not in got[76]["text"]
    assert all(r["n_chars"] == len(r["text"]) and r[3:] == ("h", 7, 8, 9, "t", "abc") for r in got.values())
    assert got[10]["text"] == rows[10]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_whole_run_packs_what_is_kept(spark, tables):
    packed = corpus_pipeline.run(spark, tables[0])
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == set(tables[1]) - {70, 73, 74, 75}
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 1024").count() == 0


def test_long_words_with_equal_sums_of_powers_differ(spark):
    # Two words of 2,048 letters, in the order of a Thue-Morse sequence and its opposite, are the classic collision of such sums.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    around = text(19)
    df = spark.createDataFrame([(1, f"{around} {one}"), (2, f"{around} {other}")], "doc_id long, text string")
    assert [r["n_removed"] for r in substring_dedup.without_repeated_passages(df).orderBy("doc_id").collect()] == [0, 0]
