"""Revisit flags and per-year revisit counts kept current while visits stream in.

A visit that arrives late (before already-seen visits of its patient) changes
the previous-visit columns of the visit after it, so flags cannot simply be
appended. Each micro-batch:

1. appends its visits to a visit log, ``out_dir/visits/batch=<id>``;
2. for every patient it touches, takes the earliest new day ``lo``; logged
   visits of the patient before ``lo`` keep their flags, so only the logged
   visits on or after ``lo``, the new visits, and one boundary visit (the
   patient's last logged visit before ``lo``, found by aggregation) are
   sequenced again, with the skew-safe sequencing;
3. writes the fresh flag rows as new versions to ``out_dir/flags/batch=<id>``,
   each row identified by (patient, day, ``KEY``, copy number among repeated
   rows); all rows of a patient's day are replaced together, so a ``KEY`` that
   is delivered again for another day is a visit of its own;
4. writes the change of per-year revisit totals (new versions minus the
   versions they replace) to ``out_dir/year_deltas/batch=<id>`` and the
   running totals to ``out_dir/by_year/batch=<id>``.

When visits arrive in day order the recomputed set is just the new visits
and one boundary row per patient, so a batch's sort and shuffle grow with
the batch, not with the history. The log and the flags are partitioned by
patient bucket (``spark.carepath.stream.buckets``, fixed for the life of an
output folder), and a batch reads only the buckets its patients fall in.

The current flag table keeps the latest version of every row. Every write
goes to the batch's own folder with ``mode("overwrite")`` and reads only
folders of earlier batch ids, so a batch replayed from the checkpoint after a
stop rewrites the same output: records are neither lost nor repeated.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carepath.operators import timeline as tl
from carepath.session import checkpoint_dir
from carepath.sources.encounters import SEDD
from carepath.streaming.ingest import stream_source

FLAG_COLUMNS = ["KEY", "VisitLink", "DaysToEvent", "SOURCE", "prev_DaysToEvent", "prev_SOURCE",
                "days_between", "revisit_30day"]
ROW_ID = ["VisitLink", "DaysToEvent", "KEY", "copy_no"]
BUCKETS_CONF = "spark.carepath.stream.buckets"
DEFAULT_BUCKETS = "32"
_VISIT_COLUMNS = ["KEY", "VisitLink", "DaysToEvent", "YEAR"]


def _store(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write one batch's rows by patient bucket and read them back."""
    n = int(rows.sparkSession.conf.get(BUCKETS_CONF, DEFAULT_BUCKETS))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("VisitLink"), F.lit(n)).cast("int"))
    folder = f"{path}/batch={batch_id}"
    rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _earlier(stored: DataFrame, path: str, batch_id: int) -> DataFrame:
    """What earlier batches stored in the buckets that the rows of this batch fall in."""
    buckets = [r[0] for r in stored.select("bucket").distinct().collect()]
    schema = StructType([*stored.schema.fields, StructField("batch", LongType())])
    return stored.sparkSession.read.schema(schema).parquet(path).where(
        (F.col("batch") < batch_id) & F.col("bucket").isin(buckets)).drop("bucket")


def latest_versions(flags: DataFrame) -> DataFrame:
    """The latest version of every flag row (one small group per row identity)."""
    values = [c for c in flags.columns if c not in ROW_ID]
    return flags.groupBy(*ROW_ID).agg(F.max_by(F.struct(*values), "batch").alias("_v")).select(*ROW_ID, "_v.*")


def _flags_of(visits: DataFrame) -> DataFrame:
    seq = tl.sequence(visits.withColumn("SOURCE", F.lit(SEDD)), "VisitLink", tl.ORDER_BY_DAY_KEY,
                      prev={"prev_DaysToEvent": "DaysToEvent", "prev_SOURCE": "SOURCE"})
    return tl.flag_revisits(seq).withColumn("revisit_30day", F.col("revisit_30day").cast("int"))


def revisit_handler(out_dir: str):
    """The per-batch function of the revisit stream."""
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = tl.linkable(batch.select(*_VISIT_COLUMNS)).withColumn(
            "DaysToEvent", F.col("DaysToEvent").cast("double"))
        stored = _store(arrived, f"{base}/visits", batch_id)
        new = stored.drop("bucket")
        lo = new.groupBy("VisitLink").agg(F.min("DaysToEvent").alias("_lo"))

        logged = _earlier(stored, f"{base}/visits", batch_id).drop("batch").join(lo, "VisitLink")
        after = logged.where(F.col("DaysToEvent") >= F.col("_lo")).drop("_lo")
        boundary = (
            logged.where(F.col("DaysToEvent") < F.col("_lo"))
            .groupBy("VisitLink")
            .agg(F.max(F.struct("DaysToEvent", "KEY", "YEAR")).alias("_b"))
            .select("VisitLink", "_b.DaysToEvent", "_b.KEY", "_b.YEAR")
        )
        context = new.unionByName(after).withColumn("_boundary", F.lit(False)).unionByName(
            boundary.withColumn("_boundary", F.lit(True)))

        fresh = _flags_of(context).where(~F.col("_boundary")).withColumn(
            "copy_no", F.row_number().over(Window.partitionBy("VisitLink", "DaysToEvent", "KEY").orderBy("YEAR")))
        flags = _store(fresh.select(*FLAG_COLUMNS, "YEAR", "copy_no"), f"{base}/flags", batch_id)

        older = _earlier(flags, f"{base}/flags", batch_id).alias("older")
        same_row = reduce(and_, [F.col(f"older.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ROW_ID])
        replaced = latest_versions(older.join(flags.select(*ROW_ID).alias("new"), same_row, "left_semi"))
        delta = flags.groupBy("YEAR").agg(F.sum("revisit_30day").cast("bigint").alias("delta")).unionByName(
            replaced.groupBy("YEAR").agg((-F.sum("revisit_30day")).cast("bigint").alias("delta")))
        delta.groupBy("YEAR").agg(F.sum("delta").cast("bigint").alias("delta")).write.mode("overwrite").parquet(
            f"{base}/year_deltas/batch={batch_id}")
        totals = spark.read.parquet(f"{base}/year_deltas").where(F.col("batch") <= batch_id).groupBy("YEAR").agg(
            F.sum("delta").cast("bigint").alias("revisits"))
        totals.write.mode("overwrite").parquet(f"{base}/by_year/batch={batch_id}")

    return handle


def run_revisit_stream(spark: SparkSession, visits_path: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Run the revisit stream over the visit table until it has caught up."""
    schema = spark.read.parquet(visits_path).schema
    stream = stream_source(spark, visits_path, schema, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(revisit_handler(out_dir)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_flags(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained flag table: the latest version of every visit's flags."""
    return latest_versions(spark.read.parquet(f"{out_dir.rstrip('/')}/flags")).select(*FLAG_COLUMNS)


def current_revisits_by_year(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-year totals published by the latest batch."""
    path = f"{out_dir.rstrip('/')}/by_year"
    latest = spark.read.parquet(path).agg(F.max("batch")).first()[0]
    return spark.read.parquet(path).where(F.col("batch") == latest).select(
        F.col("YEAR").cast("int").alias("YEAR"), "revisits")


def _run(spark: SparkSession, tables_dir: str, job: str) -> str:
    from carepath.session import run_dir
    from carepath.sources.tables import ED_VISITS, table_path

    checkpoint_dir(spark)
    out = run_dir(spark, job)
    run_revisit_stream(spark, table_path(tables_dir, ED_VISITS), f"{out}/data", f"{out}/checkpoint")
    return f"{out}/data"


def stream_revisit_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the emergency visits through the flag maintenance; return the final flag table."""
    return current_flags(spark, _run(spark, tables_dir, "stream_revisit_flags"))


def stream_revisits_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the emergency visits and return the last published per-year revisit totals."""
    return current_revisits_by_year(spark, _run(spark, tables_dir, "stream_revisits_by_year"))
