"""Layout and ingest queries against plain-Python statements of the same rules."""

from __future__ import annotations

import os
import warnings
from collections import Counter, defaultdict

import duckdb
import pytest

from carepath.plans import ingest
from carepath.sources import layouts
from tests import brute_ingest as bi
from tests.oracle import rows_of


def _table(tables_dir, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')").fetchall()


def _norm(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


def test_layout_legend(spark, tables):
    specs = bi.specs_by_name(_table(tables, "layout_specs"))
    expected = [(n, ln, s, e, lab) for n, lines in specs.items()
                if n.endswith((".loc", ".TXT")) for ln, s, e, lab in bi.legend(lines, n.endswith(".TXT"))]
    assert _norm([tuple(r) for r in ingest.layout_legend(spark, tables).collect()]) == _norm(expected)


def test_layout_catalog(spark, tables):
    specs = bi.specs_by_name(_table(tables, "layout_specs"))
    expected = [(n, ln, f, v) for n, lines in specs.items()
                if n.endswith((".loc", ".TXT")) for ln, f, v in bi.catalog(lines, n.endswith(".TXT"))]
    assert _norm([tuple(r) for r in ingest.layout_catalog(spark, tables).collect()]) == _norm(expected)


def test_make_unique_skips_existing_names():
    assert layouts.make_unique(["a", "a", "a.1", "b", "a"]) == ["a", "a.2", "a.1", "b", "a.3"]
    assert layouts.make_unique(["Diagnosis", "Diagnosis", "Diagnosis"]) == ["Diagnosis", "Diagnosis.1", "Diagnosis.2"]


def test_national_column_names(spark, tables):
    specs = bi.specs_by_name(_table(tables, "layout_specs"))
    expected = []
    for n, lines in specs.items():
        if not n.endswith(".TXT"):
            continue
        labels = [lab for _, _, _, lab in bi.legend(lines, True)]
        field = "Data element label" if "Data element label" in labels else "Data element number"
        names = [v if v is not None else "NA" for _, f, v in bi.catalog(lines, True) if f == field]
        expected += [(n, i + 1, c) for i, c in enumerate(layouts.make_unique(names))]
    assert _norm([tuple(r) for r in ingest.national_column_names(spark, tables).collect()]) == _norm(expected)


def test_parse_fixed_width_records(spark, tables):
    expected = bi.fixed_width_records(_table(tables, "layout_specs"), _table(tables, "state_asc_lines"))
    got = [tuple(r) for r in ingest.parse_fixed_width_records(spark, tables).collect()]
    assert _norm(got) == _norm(expected)


def test_infer_types_and_null_profile(spark, tables):
    records = bi.fixed_width_records(_table(tables, "layout_specs"), _table(tables, "state_asc_lines"))
    values = defaultdict(list)
    for f, _, var, v in records:
        values[(f.rsplit("/", 1)[-1][:-4], var)].append(v)
    types = {r[0:2]: r[2] for r in rows_of(ingest.infer_fixed_width_types(spark, tables))}
    for key, vs in values.items():
        present = [v for v in vs if v is not None]
        want = "double" if present and all(bi.PLAIN.match(v) for v in present) else "string"
        assert types[key] == want, key
    profile = {r[0:2]: r[2:] for r in rows_of(ingest.ingest_null_profile(spark, tables))}
    for key, vs in values.items():
        n_records, n_blank, n_sentinel, n_present = profile[key]
        assert n_records == len(vs) and n_present == sum(v is not None for v in vs)
        assert n_blank + n_sentinel == sum(v is None for v in vs)


def test_parse_national_csv_records(spark, tables):
    names = defaultdict(list)
    for spec, pos, col in sorted(tuple(r) for r in ingest.national_column_names(spark, tables).collect()):
        names[spec].append(col)
    lines = _table(tables, "national_csv_lines")
    width = Counter()
    for f, _, line in lines:
        width[f] = max(width[f], len(bi.csv_fields(line)))
    expected = []
    for f, ln, line in lines:
        src, period, _ = f[:-4].split("_")
        spec = f"FileSpecifications_{src}_{period}_Core.TXT"
        if spec not in names:
            continue
        fields = bi.csv_fields(line)
        kept = min(len(names[spec]), width[f])
        for i in range(kept):
            expected.append((f, ln, names[spec][i], bi.clean(fields[i]) if i < len(fields) else None))
    got = [tuple(r) for r in ingest.parse_national_csv_records(spark, tables).collect()]
    assert _norm(got) == _norm(expected)


def test_ingest_state_files_counts_and_types(spark, tables):
    got = {r[0]: (r[1], r[2]) for r in ingest.ingest_state_files(spark, tables).collect()}
    records = bi.fixed_width_records(_table(tables, "layout_specs"), _table(tables, "state_asc_lines"))
    per_file = defaultdict(set)
    nvars = defaultdict(set)
    for f, ln, var, _ in records:
        per_file[f.rsplit("/", 1)[-1][:-4]].add(ln)
        nvars[f.rsplit("/", 1)[-1][:-4]].add(var)
    for ds, lines_seen in per_file.items():
        assert got[ds] == (len(lines_seen), len(nvars[ds])), ds


def test_ingest_state_rejects_unknown_source(spark, sf001):
    specs = spark.read.parquet(os.path.join(sf001, "layout_specs.parquet"))
    with pytest.raises(ValueError):
        ingest.ingest_state(spark, specs, specs, "nq", "xyz", ["2016"], "/nonexistent")


def test_ingest_national_files_warns_on_width(spark, tables):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        got = {r["dataset"]: r.asDict() for r in ingest.ingest_national_files(spark, tables).collect()}
    mismatched = [d for d, r in got.items() if r["csv_columns"] != r["spec_columns"]]
    assert mismatched, "the tables hold files wider and narrower than their specs"
    assert all(r["kept_columns"] == min(r["csv_columns"], r["spec_columns"]) for r in got.values())
    messages = " ".join(str(w.message) for w in caught)
    for d in mismatched:
        assert d in messages
    lines = _table(tables, "national_csv_lines")
    per_file = Counter(f[:-4].upper() for f, _, _ in lines)
    for d, r in got.items():
        assert r["n_rows"] == per_file[d]


def test_unique_names_matches_make_unique(spark):
    cases = [["a", "a", "a.1", "b", "a"], ["Diagnosis", "Diagnosis", "Diagnosis"], ["x.1", "x", "x", "x.2", "x"],
             ["a", None, None, "NA"], ["k"]]
    rows = [(f"s{i}", j, n) for i, names in enumerate(cases) for j, n in enumerate(names)]
    df = spark.createDataFrame(rows, "spec_name string, line_no int, name string")
    got = {}
    for r in layouts.unique_names(df).collect():
        got.setdefault(r["spec_name"], {})[r["position"]] = r["column_name"]
    for i, names in enumerate(cases):
        expected = layouts.make_unique([n if n is not None else "NA" for n in names])
        assert [got[f"s{i}"][p] for p in range(1, len(names) + 1)] == expected


def test_ingested_datasets_hold_the_parsed_values(spark, sf001, tmp_path):
    specs = spark.read.parquet(os.path.join(sf001, "layout_specs.parquet"))
    lines = spark.read.parquet(os.path.join(sf001, "national_csv_lines.parquet"))
    out = str(tmp_path / "national")
    ingest.ingest_national(spark, specs, lines, "nass", ["2018"], out)
    got = spark.read.parquet(f"{out}/NASS_2018_CORE.parquet")
    raw = [r for r in _table(sf001, "national_csv_lines") if r[0] == "NASS_2018_CORE.csv"]
    expected = [tuple(bi.clean(v) for v in bi.csv_fields(line)[: len(got.columns)]) for _, _, line in raw]
    assert _norm([tuple(r) for r in got.collect()]) == _norm(expected)
    assert any("," in (v or "") for row in expected for v in row), "a quoted comma is kept inside its value"

    state_out = str(tmp_path / "state")
    ingest.ingest_state(spark, specs, spark.read.parquet(os.path.join(sf001, "state_asc_lines.parquet")),
                        "wz", "sedd", ["2016"], state_out, register_tables=False)
    typed = spark.read.parquet(f"{state_out}/WZ/SEDD/WZ_SEDD_2016_CORE.parquet")
    records = [r for r in bi.fixed_width_records(_table(sf001, "layout_specs"), _table(sf001, "state_asc_lines"))
               if r[0] == "WZ/SEDD/WZ_SEDD_2016_CORE.asc"]
    by_line = defaultdict(dict)
    for _, ln, var, v in records:
        by_line[ln][var] = v
    want = [tuple(float(row[c]) if row[c] is not None and dict(typed.dtypes)[c] == "double" else row[c]
                  for c in typed.columns) for row in by_line.values()]
    assert _norm([tuple(r) for r in typed.collect()]) == _norm(want)
