"""Streaming ingest of raw state fixed-width and national CSV lines.

Lines arrive in any order and batching through a Structured Streaming file
source. Every micro-batch is parsed exactly like the batch ingest and
appended per dataset under ``out_dir/<dataset>/batch=<id>``, written with
``mode("overwrite")`` into the batch's own folder: a batch replayed after a
restart (Structured Streaming replays the last uncommitted batch from its
checkpoint) replaces its own output, so lines are neither lost nor repeated.
Each batch also writes its per-dataset record counts (and, for CSV, widths)
to ``out_dir/_batches/batch=<id>``, from which the summaries are aggregated.

Records are stored as text: a stream cannot know whether a later line will
break a column's numeric type, so typing is left to a read-time pass
(:func:`carepath.sources.fixed_width.infer_fixed_width_types` over the
appended data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.session import checkpoint_dir, path_exists
from carepath.sources import fixed_width as fw
from carepath.sources import layouts
from carepath.sources import national_csv as nc


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table that is either a folder or a single file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = p.getFileSystem(conf).getFileStatus(p).isDirectory()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path if is_dir else path + "*")


def _run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def state_ingest_handler(specs: DataFrame, out_dir: str):
    """The per-batch function of the state ingest stream."""
    variables: dict[str, list[tuple[str, int, int]]] = {}
    for r in layouts.state_variables(specs).orderBy("spec_name", "var_no").collect():
        variables.setdefault(r["spec_name"][: -len(".loc")], []).append((r["variable"], r["start_col"], r["end_col"]))
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = fw.dataset_of_file().isin(list(variables))
        records = fw.data_lines(batch).where(known).persist()
        try:
            # Header lines count too: a file without records is an empty dataset.
            counts = batch.where(known).groupBy(fw.dataset_of_file().alias("dataset")).agg(
                F.count_if(F.col("line_no") > fw.HEADER_LINES).alias("n_rows"))
            present = [r["dataset"] for r in counts.select("dataset").collect()]
            for dataset in present:
                fw.wide_records(records.where(F.col("dataset") == dataset), variables[dataset], {}).write.mode(
                    "overwrite").parquet(f"{base}/{dataset}/batch={batch_id}")
            counts.write.mode("overwrite").parquet(f"{base}/_batches/batch={batch_id}")
        finally:
            records.unpersist()

    return handle


def run_state_ingest_stream(spark: SparkSession, specs: DataFrame, lines_path: str, out_dir: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the state ingest stream until it has caught up; return the per-dataset summary."""
    schema = spark.read.parquet(lines_path).schema
    stream = stream_source(spark, lines_path, schema, max_files_per_trigger)
    _run_until_caught_up(stream, state_ingest_handler(specs, out_dir), checkpoint)
    return state_ingest_summary(spark, specs, out_dir)


def state_ingest_summary(spark: SparkSession, specs: DataFrame, out_dir: str) -> DataFrame:
    """``dataset, n_rows, n_columns`` from the per-batch counts of the stream."""
    ncols = layouts.state_variables(specs).groupBy(
        F.regexp_replace("spec_name", r"\.loc$", "").alias("dataset")).agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"))
    path = f"{out_dir.rstrip('/')}/_batches"
    if not path_exists(spark, path):
        return ncols.where(F.lit(False)).select("dataset", F.lit(0).cast("bigint").alias("n_rows"), "n_columns")
    rows = spark.read.parquet(path).groupBy("dataset").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
    return rows.join(ncols, "dataset").select("dataset", "n_rows", "n_columns")


def national_ingest_handler(specs: DataFrame, out_dir: str):
    """The per-batch function of the national ingest stream.

    Every spec-named column is written (a short line gives nulls); the kept
    width of a file, min(spec names, widest line seen), is applied when the
    dataset is read, since a wider line may arrive in a later batch.
    """
    names = layouts.collect_column_names(specs)
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        split = nc.split_lines(batch).where(F.col("spec_name").isin(list(names))).persist()
        try:
            stats = split.groupBy("dataset", "spec_name").agg(
                F.count(F.lit(1)).alias("n_rows"), F.max("n_fields").cast("int").alias("csv_columns"))
            for r in stats.collect():
                nc.warn_of_width(r["dataset"], r["csv_columns"], len(names[r["spec_name"]]))
                nc.wide_records(split.where(F.col("dataset") == r["dataset"]), names[r["spec_name"]]).write.mode(
                    "overwrite").parquet(f"{base}/{r['dataset']}/batch={batch_id}")
            stats.write.mode("overwrite").parquet(f"{base}/_batches/batch={batch_id}")
        finally:
            split.unpersist()

    return handle


def run_national_ingest_stream(spark: SparkSession, specs: DataFrame, lines_path: str, out_dir: str,
                               checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the national ingest stream until it has caught up; return the per-dataset summary."""
    schema = spark.read.parquet(lines_path).schema
    stream = stream_source(spark, lines_path, schema, max_files_per_trigger)
    _run_until_caught_up(stream, national_ingest_handler(specs, out_dir), checkpoint)
    return national_ingest_summary(spark, specs, out_dir)


def national_ingest_summary(spark: SparkSession, specs: DataFrame, out_dir: str) -> DataFrame:
    """``dataset, n_rows, spec_columns, csv_columns, kept_columns`` from the per-batch statistics."""
    spec_cols = layouts.national_column_names(specs).groupBy("spec_name").agg(
        F.count(F.lit(1)).cast("int").alias("spec_columns"))
    stats = spark.read.parquet(f"{out_dir.rstrip('/')}/_batches").groupBy("dataset", "spec_name").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.max("csv_columns").alias("csv_columns"))
    return stats.join(spec_cols, "spec_name").select(
        "dataset", "n_rows", "spec_columns", "csv_columns",
        F.least("spec_columns", "csv_columns").alias("kept_columns"))


def stream_state_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every state line into per-dataset appends under a fresh run folder; return the summary."""
    from carepath.session import run_dir
    from carepath.sources.tables import LAYOUT_SPECS, STATE_ASC_LINES, load, table_path

    checkpoint_dir(spark)
    out = run_dir(spark, "stream_state_ingest")
    return run_state_ingest_stream(spark, load(spark, tables_dir, LAYOUT_SPECS),
                                   table_path(tables_dir, STATE_ASC_LINES), f"{out}/data", f"{out}/checkpoint")


def stream_national_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every national CSV line into per-dataset appends under a fresh run folder; return the summary."""
    from carepath.session import run_dir
    from carepath.sources.tables import LAYOUT_SPECS, NATIONAL_CSV_LINES, load, table_path

    checkpoint_dir(spark)
    out = run_dir(spark, "stream_national_ingest")
    return run_national_ingest_stream(spark, load(spark, tables_dir, LAYOUT_SPECS),
                                      table_path(tables_dir, NATIONAL_CSV_LINES), f"{out}/data",
                                      f"{out}/checkpoint")
