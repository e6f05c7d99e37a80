"""Ingest jobs: raw state fixed-width and national CSV deliveries to Parquet datasets.

Per delivery, the layout (a few dozen variables) is collected to the driver
to build one ``select``; the data lines never leave the executors. Each
delivery is one write job; the jobs of a run are submitted from a small
thread pool so that Spark schedules several deliveries at once. Writes replace
earlier copies, so a rerun after a stop leaves the same datasets.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carepath.session import discard_run, run_dir
from carepath.sources import fixed_width as fw
from carepath.sources import layouts
from carepath.sources import national_csv as nc
from carepath.sources.tables import LAYOUT_SPECS, NATIONAL_CSV_LINES, STATE_ASC_LINES, load

# Concurrent write jobs: enough to keep the cluster busy when deliveries are
# small, few enough not to flood the scheduler when they are large.
MAX_WRITE_THREADS = 16


def _specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, LAYOUT_SPECS)


# ---------------------------------------------------------------------------
# Layout queries


def layout_legend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legend lines of every layout spec."""
    return layouts.layout_legend(_specs(spark, tables_dir))


def layout_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spec body line cut into its legend's fields."""
    return layouts.layout_catalog(_specs(spark, tables_dir))


def national_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered unique column names of every national CSV spec."""
    return layouts.national_column_names(_specs(spark, tables_dir))


def layout_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearance, disappearance and moves of state layout variables across periods."""
    return layouts.layout_drift(_specs(spark, tables_dir))


# ---------------------------------------------------------------------------
# State fixed-width files


def parse_fixed_width_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of every state record in long form."""
    return fw.parse_fixed_width_records(_specs(spark, tables_dir), load(spark, tables_dir, STATE_ASC_LINES))


def infer_fixed_width_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric or text type of every state dataset column, from all of its values."""
    return fw.infer_fixed_width_types(_specs(spark, tables_dir), load(spark, tables_dir, STATE_ASC_LINES))


def ingest_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank, sentinel-coded and present values per state dataset and variable."""
    return fw.ingest_null_profile(_specs(spark, tables_dir), load(spark, tables_dir, STATE_ASC_LINES))


def _run_parallel(tasks: Iterable, threads: int | None = None) -> list:
    tasks = list(tasks)
    if not tasks:
        return []
    if threads is None:
        from pyspark import SparkContext

        sc = SparkContext.getOrCreate()
        threads = min(MAX_WRITE_THREADS, max(4, sc.defaultParallelism))
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        return list(pool.map(lambda task: task(), tasks))


@contextmanager
def staged_by_file(lines: DataFrame, files: list[str]) -> Iterator[DataFrame]:
    """The lines of ``files``, stored for the time of a job so that reading one file reads only its own part."""
    spark = lines.sparkSession
    path = run_dir(spark, "staged_lines")
    try:
        (lines.where(F.col("file_name").isin(files)).repartitionByRange("file_name", "line_no")
         .write.partitionBy("file_name").parquet(path))
        yield spark.read.schema(lines.schema).parquet(path)
    finally:
        discard_run(spark, path)


def require_deliveries(files: Iterable[str], found_files: Iterable[str], specs: Iterable[str], found_specs: Iterable[str]) -> None:
    """Raise one error that names every missing file and layout spec."""
    gaps = [f"{what}: {', '.join(missing)}" for what, missing in (
        ("files", sorted(set(files) - set(found_files))), ("layout specs", sorted(set(specs) - set(found_specs)))) if missing]
    if gaps:
        raise FileNotFoundError(f"deliveries are incomplete; missing {'; missing '.join(gaps)}")


def _names(df: DataFrame, column: str) -> set[str]:
    """Distinct file or spec names, one for each delivery."""
    return {r[0] for r in df.select(column).distinct().collect()}


def ingest_state(spark: SparkSession, specs: DataFrame, lines: DataFrame, state: str, source: str,
                 periods: Iterable[str], out_dir: str, register_tables: bool = True) -> DataFrame:
    """Convert state fixed-width files to typed Parquet datasets and queryable tables.

    Writes ``out_dir/STATE/SOURCE/STATE_SOURCE_PERIOD_CORE.parquet`` per
    period (replacing any earlier copy) and, with ``register_tables``, a table
    of the same name in lower case. Column types come from
    :func:`carepath.sources.fixed_width.infer_fixed_width_types`. Returns one
    row per dataset written: ``dataset, n_rows, n_columns``.
    """
    state, source = state.upper(), source.upper()
    if source not in fw.STATE_SOURCES:
        raise ValueError(f"source must be one of {fw.STATE_SOURCES}, not {source!r}")
    files = [f"{state}/{source}/{state}_{source}_{p}_CORE.asc" for p in periods]
    return ingest_state_deliveries(spark, specs, lines, files, out_dir, register_tables)


def ingest_state_deliveries(spark: SparkSession, specs: DataFrame, lines: DataFrame, files: list[str],
                            out_dir: str, register_tables: bool = True) -> DataFrame:
    """Ingest the named state files (``STATE/SOURCE/NAME.asc``) in one run; one summary row per dataset.

    The summary is read back from the written datasets.
    """
    paths = write_state_datasets(spark, specs, lines, files, out_dir, register_tables)
    return written_summary(spark, paths, {"n_columns": {d: len(s.fields) for d, s in written_schemas(spark, paths).items()}})


def write_state_datasets(spark: SparkSession, specs: DataFrame, lines: DataFrame, files: list[str], out_dir: str,
                         register_tables: bool = True, text_columns: Iterable[str] = ()) -> dict[str, str]:
    """Write one typed dataset for each named state file; returns their paths by name.

    The layouts of all files are collected in one job and their column types
    decided in one aggregation over all of their lines; then each file is one
    write job. The raw table is read once, whatever the number of files: its
    chosen lines are stored by file first. Columns named in ``text_columns``
    keep their text even where all of it is numbers, as identifiers should.
    Missing files and specs raise one error that names them all.
    """
    datasets = {f: f.rsplit("/", 1)[-1][: -len(".asc")] for f in files}
    chosen_specs = specs.where(F.col("spec_name").isin([f"{d}.loc" for d in datasets.values()]))
    with staged_by_file(lines, files) as lines:
        # Layouts and types: one row per (dataset, variable), small by design.
        # The layout catalog is computed once and reused as a small table, since
        # specs are metadata that do not grow with the deliveries.
        catalog_rows = layouts.state_variables(chosen_specs).orderBy("spec_name", "var_no").collect()
        variables: dict[str, list[tuple[str, int, int]]] = {}
        for r in catalog_rows:
            variables.setdefault(r["spec_name"][: -len(".loc")], []).append((r["variable"], r["start_col"], r["end_col"]))
        require_deliveries(files, _names(lines, "file_name"),
                           [f"{d}.loc" for d in datasets.values()], [f"{d}.loc" for d in variables])
        catalog = spark.createDataFrame(catalog_rows, layouts.STATE_VARIABLES_SCHEMA)
        types: dict[str, dict[str, str]] = {}
        for r in fw.infer_fixed_width_types(chosen_specs, lines, catalog).collect():
            types.setdefault(r["dataset"], {})[r["variable"]] = "string" if r["variable"] in text_columns else r["type"]

        paths = {d: f"{out_dir.rstrip('/')}/{f.rsplit('/', 1)[0]}/{d}.parquet" for f, d in datasets.items()}

        def writer(file_name: str, dataset: str):
            def run():
                records = fw.data_lines(lines.where(F.col("file_name") == file_name))
                data = fw.wide_records(records, variables[dataset], types.get(dataset, {}))
                w = data.write.mode("overwrite").format("parquet").option("path", paths[dataset])
                if register_tables:
                    w.saveAsTable(dataset.lower())
                else:
                    w.save()
            return run

        _run_parallel(writer(f, d) for f, d in datasets.items())
    return paths


def written_schemas(spark: SparkSession, paths: dict[str, str]) -> dict[str, StructType]:
    """The schema of each written dataset, read from its files."""
    schemas = _run_parallel((lambda path=path: spark.read.parquet(path).schema) for path in paths.values())
    return dict(zip(paths, schemas))


def written_summary(spark: SparkSession, paths: dict[str, str], columns: dict[str, dict[str, int]]) -> DataFrame:
    """Rows per written dataset, counted from the files themselves, plus per-dataset int columns.

    All datasets are read in one scan that projects no data column, so Spark
    answers it from Parquet footers; each row is attributed to its dataset by
    the folder of its file.
    """
    if not paths:
        return spark.range(0).select(F.lit("").alias("dataset"), F.lit(0).cast("bigint").alias("n_rows"),
                                     *[F.lit(0).alias(name) for name in columns])
    folder_of = {path.rstrip("/").rsplit("/", 1)[-1]: dataset for dataset, path in paths.items()}
    files = spark.read.parquet(*paths.values()).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)/[^/]+$", 1).alias("_folder"))
    folder_map = F.create_map(*[x for k, v in folder_of.items() for x in (F.lit(k), F.lit(v))])
    counts = files.groupBy("_folder").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        folder_map[F.col("_folder")].alias("dataset"), "n_rows")
    written = spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in paths])).alias("dataset"))
    out = written.join(counts, "dataset", "left").select("dataset", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    for name, values in columns.items():
        m = F.create_map(*[x for d, n in values.items() for x in (F.lit(d), F.lit(n))])
        out = out.withColumn(name, m[F.col("dataset")].cast("int"))
    return out


def state_families(lines: DataFrame) -> dict[tuple[str, str], list[str]]:
    """Delivered (state, source) pairs with their periods, from the file names."""
    pattern = r"^([^/]+)/([^/]+)/[^/]+_[^/]+_(.+)_CORE\.asc$"
    names = lines.select(
        F.regexp_extract("file_name", pattern, 1).alias("state"),
        F.regexp_extract("file_name", pattern, 2).alias("source"),
        F.regexp_extract("file_name", pattern, 3).alias("period"),
    ).where(F.col("period") != "").distinct()
    families: dict[tuple[str, str], list[str]] = {}
    for r in names.collect():
        families.setdefault((r["state"], r["source"]), []).append(r["period"])
    return {k: sorted(v) for k, v in sorted(families.items())}


def paired_state_files(specs: DataFrame, lines: DataFrame) -> list[str]:
    """Delivered state files that have a layout spec."""
    known = _names(specs, "spec_name")
    return [
        f"{state}/{source}/{state}_{source}_{period}_CORE.asc"
        for (state, source), periods in state_families(lines).items()
        if source.upper() in fw.STATE_SOURCES
        for period in periods
        if f"{state}_{source}_{period}_CORE.loc" in known
    ]


def ingest_state_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every delivered state file that has a spec into a fresh run folder; one summary row per dataset."""
    specs, lines = _specs(spark, tables_dir), load(spark, tables_dir, STATE_ASC_LINES)
    return ingest_state_deliveries(spark, specs, lines, paired_state_files(specs, lines), run_dir(spark, "ingest_state_files"))


# ---------------------------------------------------------------------------
# National CSV files


def parse_national_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of every national CSV record in long form."""
    return nc.parse_national_csv_records(_specs(spark, tables_dir), load(spark, tables_dir, NATIONAL_CSV_LINES))


def ingest_national(spark: SparkSession, specs: DataFrame, lines: DataFrame, source: str,
                    periods: Iterable[str], out_dir: str) -> DataFrame:
    """Convert national CSV files to Parquet datasets of text columns named by the spec.

    Writes ``out_dir/SOURCE_PERIOD_CORE.parquet`` per period, replacing any
    earlier copy. When a file's largest field count differs from the spec's
    name count, a warning is issued and the first ``min`` of both columns are
    kept. Returns ``dataset, n_rows, spec_columns, csv_columns, kept_columns``.
    """
    source = source.upper()
    if source not in nc.NATIONAL_SOURCES:
        raise ValueError(f"source must be one of {nc.NATIONAL_SOURCES}, not {source!r}")
    files = [f"{source}_{p}_{t}.csv" for p in periods for t in ("CORE", "Core")]
    return ingest_national_deliveries(spark, specs, lines, files, out_dir)


def ingest_national_deliveries(spark: SparkSession, specs: DataFrame, lines: DataFrame, files: list[str],
                               out_dir: str) -> DataFrame:
    """Ingest the named national CSV files in one run (names may include absent files).

    Column names of all specs come from one job and file widths from one
    aggregation over the chosen lines, which are stored by file first, so the
    raw table is read once. Each file is then one write job. Datasets without
    a file or a spec raise one error that names them all, and so do two files
    of one dataset, which would overwrite each other.
    """
    with staged_by_file(lines, files) as lines:
        widths = [r.asDict() for r in nc.split_lines(lines).groupBy("file_name", "spec_name", "dataset").agg(
            F.max("n_fields").cast("int").alias("csv_columns")).collect()]
        names = layouts.collect_column_names(specs.where(F.col("spec_name").isin([r["spec_name"] for r in widths])))
        require_deliveries([re.sub("_Core.csv$", "_CORE.csv", f) for f in files], [f"{r['dataset']}.csv" for r in widths],
                           [r["spec_name"] for r in widths], names)
        twice = sorted(d for d, k in Counter(r["dataset"] for r in widths).items() if k > 1)
        if twice:
            raise ValueError(f"more than one file for {', '.join(twice)}")
        paths = {r["dataset"]: f"{out_dir.rstrip('/')}/{r['dataset']}.parquet" for r in widths}

        def writer(row):
            def run():
                spec_columns = len(names[row["spec_name"]])
                nc.warn_of_width(row["dataset"], row["csv_columns"], spec_columns)
                kept = names[row["spec_name"]][: min(spec_columns, row["csv_columns"])]
                split = nc.split_lines(lines.where(F.col("file_name") == row["file_name"]))
                nc.wide_records(split, kept).write.mode("overwrite").parquet(paths[row["dataset"]])
            return run

        _run_parallel(writer(r) for r in widths)
    return written_summary(
        spark, paths,
        {
            "spec_columns": {r["dataset"]: len(names[r["spec_name"]]) for r in widths},
            "csv_columns": {r["dataset"]: r["csv_columns"] for r in widths},
            "kept_columns": {r["dataset"]: min(len(names[r["spec_name"]]), r["csv_columns"]) for r in widths},
        },
    )


def national_families(lines: DataFrame) -> dict[str, list[str]]:
    """Delivered national sources with their periods, from the file names."""
    pattern = r"^([A-Za-z]+)_(.+)_(?:CORE|Core)\.csv$"
    rows = lines.select(
        F.regexp_extract("file_name", pattern, 1).alias("source"),
        F.regexp_extract("file_name", pattern, 2).alias("period"),
    ).where(F.col("period") != "").distinct().collect()
    families: dict[str, list[str]] = {}
    for r in rows:
        families.setdefault(r["source"], []).append(r["period"])
    return {k: sorted(v) for k, v in sorted(families.items())}


def paired_national_files(specs: DataFrame, lines: DataFrame) -> list[str]:
    """Names under which national files with a layout spec may have been delivered."""
    known = _names(specs, "spec_name")
    return [f"{source}_{period}_{t}.csv" for source, periods in national_families(lines).items()
            if source.upper() in nc.NATIONAL_SOURCES for period in periods
            if f"FileSpecifications_{source}_{period}_Core.TXT" in known for t in ("CORE", "Core")]


def ingest_national_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every delivered national file that has a spec into a fresh run folder; one summary row per dataset."""
    specs, lines = _specs(spark, tables_dir), load(spark, tables_dir, NATIONAL_CSV_LINES)
    return ingest_national_deliveries(spark, specs, lines, paired_national_files(specs, lines), run_dir(spark, "ingest_national_files"))
