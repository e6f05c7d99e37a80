"""A persistent encounter store keyed by care setting and record key.

Deliveries are merged into the store so that re-deliveries and reruns replace
rather than duplicate. For each (``SOURCE``, ``KEY``) the row from the
delivery with the greatest name year wins, then the greatest delivery name;
rows equal in every column count as one. The winner is a maximum, which is
commutative and idempotent, so the store does not depend on the order in
which deliveries are merged or on merging one twice.

The store is one Parquet dataset partitioned by ``SOURCE`` and a key bucket
(a hash of ``KEY``). A merge touches only the partitions its delivery has
keys in: it reads those partitions (their list, at most two sources times
the bucket count, becomes a literal filter that prunes the others) and
replaces just those partitions with dynamic partition overwrite, which keeps
the old files until all winners are written. A merge stopped at any point
can be rerun: partitions already replaced come out the same because merging
is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.codes import first_year
from carepath.plans.combined import UNION_SID_SEDD_SHARED_SQL, shared_columns, shared_rows_of
from carepath.session import conf_int, path_exists, run_dir
from carepath.sources.tables import ED_VISITS, ED_VISITS_LEGACY, INPATIENT_STAYS

STORE_KEY = ("SOURCE", "KEY")
DEFAULT_BUCKETS = 64


def bucket_of(key: str = "KEY", buckets: int = DEFAULT_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def winners(rows: DataFrame, key=STORE_KEY, dataset_col: str = "dataset", partition=()) -> DataFrame:
    """One row per key: the greatest (name year, delivery name, whole row).

    ``partition`` names columns that are functions of the key (the store
    bucket); grouping on them too lets an input already partitioned by them
    find the winners without another exchange.
    """
    others = [c for c in rows.columns if c not in partition]
    rank = [F.coalesce(first_year(dataset_col), F.lit(-1)), F.col(dataset_col), *map(F.col, others)]
    order = Window.partitionBy(*dict.fromkeys([*partition, *key])).orderBy(*[c.desc() for c in rank])
    return rows.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").select(*others, *partition)


def store_buckets(spark: SparkSession, store_dir: str, requested: int | None = None) -> int:
    """The store's bucket count: fixed when the store is created, read back afterwards.

    A key's bucket must never change, so the count lives with the store in
    ``_buckets`` rather than in a session setting.
    """
    meta = f"{store_dir.rstrip('/')}/_buckets"
    if path_exists(spark, meta):
        return int(spark.read.parquet(meta).first()[0])
    buckets = requested or conf_int(spark, "store.buckets", DEFAULT_BUCKETS)
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(meta)
    return buckets


def read_store(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The store's rows (without its partition column), or None before the first merge."""
    data = f"{store_dir.rstrip('/')}/data"
    if not path_exists(spark, data):
        return None
    return spark.read.parquet(data).drop("_bucket")


def merge_into_store(spark: SparkSession, store_dir: str, deliveries: DataFrame,
                     buckets: int | None = None) -> DataFrame:
    """Upsert ``deliveries`` into the store at ``store_dir`` and return the whole store.

    The result reads the store's current files; a later merge replaces the
    files of the partitions it touches, so read or write the result before
    merging again.
    """
    base = store_dir.rstrip("/")
    buckets = store_buckets(spark, base, buckets)
    incoming = deliveries.withColumn("_bucket", bucket_of("KEY", buckets))
    touched = [(r["SOURCE"], r["_bucket"]) for r in incoming.select("SOURCE", "_bucket").distinct().collect()]
    rows = incoming
    if path_exists(spark, f"{base}/data") and touched:
        current = spark.read.parquet(f"{base}/data")
        in_touched = F.lit(False)
        for source in sorted({s for s, _ in touched}):
            in_touched = in_touched | (
                (F.col("SOURCE") == source) & F.col("_bucket").isin(sorted(b for s, b in touched if s == source)))
        rows = current.where(in_touched).select(*incoming.columns).unionByName(incoming)
    # One exchange on (source, bucket): the aggregation runs within it, and
    # each store partition is written by a single task.
    merged = winners(rows.repartition("SOURCE", "_bucket"), partition=("SOURCE", "_bucket"))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("SOURCE", "_bucket").parquet(f"{base}/data"))
    return read_store(spark, base)


def refresh_encounter_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every inpatient and emergency delivery into a fresh store; return its contents.

    The delivery tables are merged one after another, and the older
    emergency deliveries are merged a second time at the end, which adds no
    rows.
    """
    store = run_dir(spark, "encounter_store")
    columns = shared_columns(spark, tables_dir)
    for table in (ED_VISITS_LEGACY, INPATIENT_STAYS, ED_VISITS):
        merge_into_store(spark, store, shared_rows_of(spark, tables_dir, table, columns))
    merged = merge_into_store(spark, store, shared_rows_of(spark, tables_dir, ED_VISITS_LEGACY, columns))
    return merged.select(*columns)


REFRESH_ENCOUNTER_STORE_SQL = f"""
WITH u AS ({UNION_SID_SEDD_SHARED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY SOURCE, KEY
        ORDER BY CAST(regexp_extract(dataset, '\\d{{4}}') AS INTEGER) DESC NULLS LAST, dataset DESC) AS rn FROM u)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""
