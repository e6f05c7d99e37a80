"""Skew-safe "previous row" and "earliest non-null value" within a patient.

Every timeline column of the revisit analysis is a function of the patient's
previous encounter (a ``lag`` over the patient's visits in time order) or of
the patient's earliest known attribute. A plain
``Window.partitionBy(patient)`` puts all rows of one patient into one task.
That is fine for real patients, but encounter feeds carry default link values
shared by a large share of all rows, and a single such key can hold a third of
a table. This module keeps those keys from landing in one task.

* Ordinary patients take the direct plan: one hash exchange on the patient
  key, one sort, one ``Window`` operator evaluating every ``lag`` and
  ``first`` together.
* Hot patients (keys with more rows than an even share of the shuffle
  partitions, found by a sampled count; there are fewer of them than
  partitions, which bounds the list that reaches the driver) are
  range-partitioned on (patient, order columns). Spark samples the range
  bounds, so one patient spreads over many tasks. Each range partition is a
  chunk (the partitioned rows are checkpointed so every consumer sees the
  same chunks); the previous row is taken inside the chunk, and the first row of a
  chunk takes the last row of the patient's preceding chunk from a small
  per-chunk summary (at most one row per hot key and chunk). Earliest
  non-null values of hot patients come from a partial aggregation whose result
  has one row per hot key.

When no key is hot, the plan is the direct one alone. Both plans give the
same exact results. No row is dropped or sampled.
A key may be one column or several, such as a state and a link within it. It
must be non-null for a row to be treated as part of a patient; rows with a
null in their key form ordinary groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.session import CONF_PREFIX, checkpoint_dir, conf_int, shuffle_partitions

# Share of rows sampled to find heavy keys; a key that fills a task of a large
# table shows up many thousand times in a 1% sample.
DEFAULT_SAMPLE_FRACTION = 0.01


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def _order_struct(order: Sequence[str], carried: Sequence[str]) -> Column:
    """A struct whose natural ordering equals the timeline order.

    Each order column contributes (is null, value) so that nulls sort last;
    the carried values follow so that ``max`` of the struct returns the last
    row's values.
    """
    fields = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"o{i}"))
    for i, c in enumerate(carried):
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def _columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _known(key: list[str]) -> Column:
    """True for rows whose key has no null in it."""
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in key])


def hot_keys(df: DataFrame, key: str | Sequence[str], seed: int = 17) -> list:
    """Keys that hold more rows than an even share of the shuffle partitions.

    Counts come from a seeded Bernoulli sample of the key column, aggregated
    partially on each task. ``spark.carepath.skew.hotKeyRows`` sets a number of
    rows instead of the even share. A key misjudged by the sample still gets
    exact results, just through the other plan.
    """
    spark = df.sparkSession
    fraction = float(spark.conf.get(CONF_PREFIX + "skew.sampleFraction", str(DEFAULT_SAMPLE_FRACTION)))
    key = _columns(key)
    keys = df.select(*key).where(_known(key))
    if fraction < 1.0:
        keys = keys.sample(fraction=fraction, seed=seed)
    rows = conf_int(spark, "skew.hotKeyRows", 0)
    least = rows * fraction if rows else keys.count() / shuffle_partitions(spark)
    heavy = keys.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") > least) & (F.col("_n") > 1))
    return [r[0] if len(key) == 1 else tuple(r) for r in heavy.select(*key).collect()]


def sequence(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    prev: Mapping[str, str] | None = None,
    first_nonnull: Mapping[str, str] | None = None,
    first_flag: str | None = None,
    position: str | None = None,
    running_max: Mapping[str, str] | None = None,
    running_count: Mapping[str, str] | None = None,
    hot: Sequence | None = None,
    chunks: int | None = None,
) -> DataFrame:
    """Add previous-row and earliest-non-null columns per ``key`` in ``order``.

    ``order`` lists columns sorted ascending with nulls last; it should end in
    a tiebreak so that the order is total (rows that tie on every order column
    must be identical for the result to be deterministic).
    ``prev`` maps output name to the column whose previous-row value it holds
    (null on the first row). ``first_nonnull`` maps output name to the column
    whose first non-null value along the order is copied to every row of the
    key. ``first_flag`` names a boolean column that is true on the first row.
    ``hot`` gives the keys to split, from :func:`hot_keys`; a query that sequences
    the same patients several times finds them once. ``position`` names a bigint column numbering the key's rows 1, 2, ... in order.
    ``running_max`` maps output name to a column whose maximum over the key's
    rows up to and including the current one it holds (nulls ignored).
    ``running_count`` maps output name to a boolean column; it holds in how
    many rows up to and including the current one that column is true.
    """
    prev = dict(prev or {})
    running = {name: (c, F.max, F.greatest) for name, c in (running_max or {}).items()}
    running |= {name: (c, F.count_if, _add) for name, c in (running_count or {}).items()}
    key = _columns(key)
    first_nonnull = dict(first_nonnull or {})
    spark = df.sparkSession
    chunks = chunks if chunks is not None else conf_int(spark, "skew.chunks", shuffle_partitions(spark))

    if first_flag:
        df = df.withColumn("_seq_mark", F.lit(True))
        prev = {**prev, "_seq_prev_mark": "_seq_mark"}

    hot = hot_keys(df, key) if hot is None else list(hot)
    if not hot:
        out = _direct(df, key, order, prev, first_nonnull, position, running)
    else:
        is_hot = (F.col(key[0]).isin(hot) if len(key) == 1
                  else F.struct(*key).isin([F.struct(*[F.lit(v) for v in values]) for values in hot]))
        ordinary = df.where(~is_hot | ~_known(key))
        heavy = df.where(is_hot & _known(key))
        out = _direct(ordinary, key, order, prev, first_nonnull, position, running).unionByName(
            _split(heavy, key, order, prev, first_nonnull, chunks, position, running)
        )
    if first_flag:
        out = out.withColumn(first_flag, F.col("_seq_prev_mark").isNull()).drop("_seq_mark", "_seq_prev_mark")
    return out


def sequence_direct(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    prev: Mapping[str, str] | None = None,
    first_nonnull: Mapping[str, str] | None = None,
) -> DataFrame:
    """The single-window plan without skew handling; tests compare the split plan with it."""
    return _direct(df, _columns(key), order, dict(prev or {}), dict(first_nonnull or {}), None, {})


def _add(here: Column, before: Column) -> Column:
    return here + F.coalesce(before, F.lit(0))


def _direct(df, key, order, prev, first_nonnull, position, running) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*_order_cols(order))
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = {name: F.lag(c).over(w) for name, c in prev.items()}
    if position:
        cols[position] = F.row_number().over(w).cast("bigint")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols.update({name: total(c).over(upto) for name, (c, total, _) in running.items()})
    cols.update({name: F.first(c, ignorenulls=True).over(w_all) for name, c in first_nonnull.items()})
    return df.withColumns(cols) if cols else df


def _split(df, key, order, prev, first_nonnull, chunks, position, running) -> DataFrame:
    carried = list(dict.fromkeys(prev.values()))
    # The chunk id is the range partition a row lands in. The chunk window
    # and the per-chunk summary must see the same assignment, so the
    # partitioned rows become one checkpointed dataset that both read: range
    # bounds are sampled once, and after a lost executor the chunks are read
    # back from the checkpoint folder rather than re-sampled.
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(chunks, *[F.col(c) for c in key], *_order_cols(order))
        .withColumn("_seq_chunk", F.spark_partition_id())
        .checkpoint(eager=False)
    )
    wc = Window.partitionBy(*key, "_seq_chunk").orderBy(*_order_cols(order))
    cols = {"_seq_rn": F.row_number().over(wc)}
    cols.update({name: F.lag(c).over(wc) for name, c in prev.items()})
    upto = wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols.update({name: total(c).over(upto) for name, (c, total, _) in running.items()})
    within = ranged.withColumns(cols)

    # Last row and row count of each chunk, then the last row of the
    # preceding chunk and the rows of all preceding chunks.
    last = ranged.groupBy(*key, "_seq_chunk").agg(
        F.max(_order_struct(order, carried)).alias("_seq_last"),
        F.count(F.lit(1)).alias("_seq_n"),
        *[total(c).alias(f"_seq_run_{i}") for i, (c, total, _) in enumerate(running.values())],
    )
    wk = Window.partitionBy(*key).orderBy("_seq_chunk")
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    boundary = last.withColumns(
        {
            "_seq_before": F.lag("_seq_last").over(wk),
            "_seq_offset": F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)),
            **{f"_seq_before_{i}": (F.max if total is F.max else F.sum)(f"_seq_run_{i}").over(earlier)
               for i, (_, total, _) in enumerate(running.values())},
        }
    ).select(*key, "_seq_chunk", "_seq_before", "_seq_offset", *[f"_seq_before_{i}" for i in range(len(running))])

    fixed = within.join(boundary, [*key, "_seq_chunk"], "left")
    is_first_in_chunk = F.col("_seq_rn") == 1
    fixes = {
        name: F.when(is_first_in_chunk, F.col("_seq_before")[f"v{carried.index(c)}"]).otherwise(F.col(name))
        for name, c in prev.items()
    }
    if position:
        fixes[position] = (F.col("_seq_rn") + F.col("_seq_offset")).cast("bigint")
    for i, (name, (_, _, combine)) in enumerate(running.items()):
        # greatest() skips nulls, like max over the combined rows.
        fixes[name] = combine(F.col(name), F.col(f"_seq_before_{i}"))
    fixed = fixed.withColumns(fixes) if fixes else fixed

    if first_nonnull:
        aggs = [
            F.min(F.when(F.col(c).isNotNull(), _order_struct(order, [c])))["v0"].alias(name)
            for name, c in first_nonnull.items()
        ]
        firsts = df.groupBy(*key).agg(*aggs)
        # One row per hot key, of which there are fewer than shuffle partitions.
        fixed = fixed.join(F.broadcast(firsts), key, "left")
    extra = ([position] if position else []) + list(running)
    return fixed.select(
        *df.columns, *prev.keys(), *first_nonnull.keys(), *extra
    )
