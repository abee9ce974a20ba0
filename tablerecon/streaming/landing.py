"""Comparisons maintained while the actual table lands as a stream.

The actual side is a Structured Streaming source; the expected side is a
static table. Each query keeps its progress in a checkpoint folder. Every
micro-batch stores what landed and the totals that hold after it, and compares
only the rows that it touches: those that share a key (or, for the exact
difference, are equal) with a row of the batch.

An attempt at a batch writes to a folder of its own below
``<state>/<what>/<batch id>``, and only complete attempts are read. Spark
re-runs an uncommitted batch with the same rows and id after a restart, so a
repeated batch changes nothing, and a reader sees the totals of the last
complete batch while the next one runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.functions.values import canonical
from tablerecon.operators.exact import ONLY_ACTUAL, ONLY_EXPECTED
from tablerecon.operators.tolerance import MATCH, MISMATCH, compare_with_tolerance
from tablerecon.workspace import complete_attempt, new_attempt

SIDE_TOTALS = "side string, distinct_rows bigint, copies bigint"
STATUS_TOTALS = "status string, rows bigint"
#: Key types whose smallest and largest value let a scan skip row groups.
_RANGE_TYPES = (T.IntegralType, T.StringType, T.DateType)
_GROUP = "__tr_group"
_PHASE = "__tr_phase"


def _run(writer, checkpoint: str, available_now: bool, timeout: float | None):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now and timeout is None:
        q.awaitTermination()
    elif available_now and not q.awaitTermination(timeout):
        q.stop()
        raise TimeoutError(f"the stream had not landed after {timeout} seconds; start it again to go on")
    return q


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{batch_id:012d}")


def _batches(spark: SparkSession, root: str) -> list[int]:
    """The ids of all batches with a folder below ``root``, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(path)) if fs.exists(path) else []


def _store(df: DataFrame, root: str, batch_id: int) -> str:
    """Store ``df`` for a batch, unless an earlier attempt did; its folder."""
    folder = _batch_folder(root, batch_id)
    done = complete_attempt(df.sparkSession, folder)
    if done is None:
        done = new_attempt(folder)
        df.write.parquet(done)
    return done


def _newest(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The folder of the last complete batch, or of the last before ``before``."""
    for batch_id in reversed(_batches(spark, root)):
        if before is None or batch_id < before:
            done = complete_attempt(spark, _batch_folder(root, batch_id))
            if done is not None:
                return done
    return None


def _landed(spark: SparkSession, schema: T.StructType, root: str, before: int | None = None) -> DataFrame | None:
    """What all complete batches (before ``before``) stored; None if none did."""
    folders = [complete_attempt(spark, _batch_folder(root, b)) for b in _batches(spark, root) if before is None or b < before]
    folders = [f for f in folders if f is not None]
    return spark.read.schema(schema).parquet(*folders) if folders else None


def _positional(df: DataFrame) -> DataFrame:
    return df.select(*[canonical(F.col(f"`{f.name}`"), f.dataType).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])


def _side_totals(net: DataFrame, start: Column) -> list[Column]:
    """Per side, how the totals of a bag difference move when the surplus of
    each distinct row goes from ``start`` to ``after``."""
    def moved(sign: int) -> list[Column]:
        now, was = F.greatest(sign * F.col("after"), F.lit(0)), F.greatest(sign * start, F.lit(0))
        return [F.sum((now > 0).cast("bigint") - (was > 0).cast("bigint")), F.sum(now - was)]

    return [
        F.struct(F.lit(side).alias("side"), *[F.coalesce(v, F.lit(0)).cast("bigint").alias(n) for n, v in zip(("distinct_rows", "copies"), moved(sign))])
        for side, sign in ((ONLY_EXPECTED, 1), (ONLY_ACTUAL, -1))
    ]


def _one_row_each(wide: list[Column], df: DataFrame) -> DataFrame:
    return df.agg(F.array(*wide).alias("all")).select(F.inline("all"))


def land_exact_diff(stream: DataFrame, expected: DataFrame, state_dir: str, available_now: bool = True, timeout: float | None = None):
    """Start (or resume) the query that keeps the totals of the exact bag
    difference between ``expected`` and the landed rows.

    The first batch is compared with the whole expected table. Each later one
    moves the totals by what it changes: only rows equal to one of its own are
    counted again."""
    counts, totals = os.path.join(state_dir, "counts"), os.path.join(state_dir, "totals")
    e = _positional(expected)
    columns = e.columns
    group = F.xxhash64(*columns)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if complete_attempt(spark, _batch_folder(totals, batch_id)):
            return
        rows = _positional(batch)
        counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
        new = spark.read.schema(counted.schema).parquet(_store(counted, counts, batch_id))
        known = e.withColumn("n", F.lit(1).cast("bigint"))
        earlier, last = _landed(spark, counted.schema, counts, batch_id), _newest(spark, totals, batch_id)
        if earlier is not None:
            known = known.unionByName(earlier.withColumn("n", -F.col("n")))
        if last is not None:
            touched = new.select(group.alias(_GROUP)).distinct()
            known = known.withColumn(_GROUP, group).join(touched, _GROUP, "left_semi").drop(_GROUP)
        both = known.withColumn("landed", F.lit(0).cast("bigint")).unionByName(new.select(*columns, F.lit(0).cast("bigint").alias("n"), F.col("n").alias("landed")))
        net = both.groupBy(*columns).agg(F.sum("n").alias("was"), F.sum("landed").alias("landed")).withColumn("after", F.col("was") - F.col("landed"))
        change = _one_row_each(_side_totals(net, F.lit(0) if last is None else F.col("was")), net)
        if last is not None:
            change = change.unionByName(spark.read.schema(SIDE_TOTALS).parquet(last))
        result = change.groupBy("side").agg(F.sum("distinct_rows").alias("distinct_rows"), F.sum("copies").alias("copies"))
        _store(result.coalesce(1), totals, batch_id)

    return _run(stream.writeStream.foreachBatch(per_batch), os.path.join(state_dir, "checkpoint"), available_now, timeout)


def landed_exact_diff(spark: SparkSession, expected: DataFrame, state_dir: str) -> DataFrame:
    """Per side (``only_expected``, ``only_actual``): ``distinct_rows`` and
    ``copies`` of the exact bag difference between ``expected`` and every
    row landed so far, as the last complete batch stored them."""
    last = _newest(spark, os.path.join(state_dir, "totals"))
    if last is not None:
        return spark.read.schema(SIDE_TOTALS).parquet(last)
    e = _positional(expected)
    net = e.groupBy(*e.columns).agg(F.count(F.lit(1)).alias("after"))
    return _one_row_each(_side_totals(net, F.lit(0)), net)


def _within_range(df: DataFrame, key: str, low, high) -> DataFrame:
    return df.filter(F.col(f"`{key}`").between(low, high) | F.col(f"`{key}`").isNull())


def land_key_status(stream: DataFrame, expected: DataFrame, state_dir: str, keys: list[str], tolerance: float, available_now: bool = True, timeout: float | None = None):
    """Start (or resume) the query that keeps the status counts of the keyed
    comparison of ``expected`` with the landed rows.

    A batch compares only the rows that share a key with it, as they were
    before it and as they are with it; the totals move by the difference. If
    the first key is a number, text or date, scans skip the files and row
    groups outside the batch's range of keys."""
    landed, totals = os.path.join(state_dir, "landed"), os.path.join(state_dir, "totals")
    types = {f.name: f.dataType for f in expected.schema.fields}
    group = F.xxhash64(*[canonical(F.col(f"`{k}`"), types[k]) for k in keys])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if complete_attempt(spark, _batch_folder(totals, batch_id)):
            return
        new = spark.read.schema(batch.schema).parquet(_store(batch, landed, batch_id))
        touched = new.select(group.alias(_GROUP)).distinct()
        narrow = lambda df: df
        if isinstance(types[keys[0]], _RANGE_TYPES):
            low, high = new.agg(F.min(f"`{keys[0]}`"), F.max(f"`{keys[0]}`")).first()
            narrow = lambda df: _within_range(df, keys[0], low, high)

        def sharing(df: DataFrame) -> DataFrame:
            return narrow(df).withColumn(_GROUP, group).join(touched, _GROUP, "left_semi").drop(_GROUP)

        phase = lambda df, sign: df.withColumn(_PHASE, F.lit(sign))
        e, a = phase(sharing(expected), 1), phase(new, 1)
        earlier, last = _landed(spark, batch.schema, landed, batch_id), _newest(spark, totals, batch_id)
        if earlier is not None:
            old = sharing(earlier)
            e = e.unionByName(phase(sharing(expected), -1))
            a = a.unionByName(phase(old, 1)).unionByName(phase(old, -1))
        compared = compare_with_tolerance(e, a, tolerance, keys=[_PHASE, *keys])
        # Rows only the expected side has follow from the other counts.
        change = compared.filter(F.col("status") != ONLY_EXPECTED).groupBy("status").agg(F.sum(_PHASE).alias("rows"))
        if last is not None:
            change = change.unionByName(spark.read.schema(STATUS_TOTALS).parquet(last))
        _store(change.groupBy("status").agg(F.sum("rows").alias("rows")).coalesce(1), totals, batch_id)

    return _run(stream.writeStream.foreachBatch(per_batch), os.path.join(state_dir, "checkpoint"), available_now, timeout)


def landed_key_status(spark: SparkSession, expected: DataFrame, state_dir: str) -> DataFrame:
    """``status, rows`` of the keyed comparison of ``expected`` with every row
    landed so far, all four statuses present. Reads the totals of the last
    complete batch and counts the expected rows; nothing is compared again."""
    last = _newest(spark, os.path.join(state_dir, "totals"))
    found = spark.read.schema(STATUS_TOTALS).parquet(last) if last else spark.createDataFrame([], STATUS_TOTALS)
    rows = found.unionByName(expected.agg(F.lit(ONLY_EXPECTED).alias("status"), F.count(F.lit(1)).alias("rows")))
    of = lambda *statuses: F.coalesce(F.sum(F.when(F.col("status").isin(*statuses), F.col("rows"))), F.lit(0)).cast("bigint")
    counts = {MATCH: of(MATCH), MISMATCH: of(MISMATCH), ONLY_EXPECTED: of(ONLY_EXPECTED) - of(MATCH, MISMATCH), ONLY_ACTUAL: of(ONLY_ACTUAL)}
    return _one_row_each([F.struct(F.lit(s).alias("status"), n.alias("rows")) for s, n in counts.items()], rows)


def land_group_counts(stream: DataFrame, by: str, state_dir: str, available_now: bool = True, timeout: float | None = None):
    """Start (or resume) a stateful streaming count per value of ``by``. No
    watermark: a row counts for its group however late it arrives. Each
    micro-batch stores the complete current counts (one row per group, kept in
    Spark's state store between batches)."""
    counts = os.path.join(state_dir, "counts")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _store(batch, counts, batch_id)

    agg = stream.groupBy(by).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    writer = agg.writeStream.outputMode("complete").foreachBatch(per_batch)
    return _run(writer, os.path.join(state_dir, "checkpoint"), available_now, timeout)


def landed_group_counts(spark: SparkSession, expected: DataFrame, by: str, by_type: T.DataType, state_dir: str) -> DataFrame:
    """``<by>, expected_rows, actual_rows, rows_equal`` over the groups of
    either side."""
    last = _newest(spark, os.path.join(state_dir, "counts"))
    schema = T.StructType([T.StructField(by, by_type), T.StructField("rows", T.LongType())])
    landed = spark.read.schema(schema).parquet(last) if last else spark.createDataFrame([], schema)
    e = expected.groupBy(by).agg(F.count(F.lit(1)).cast("bigint").alias("expected_rows"))
    a = landed.select(F.col(by).alias("__tr_b"), F.col("rows").alias("actual_rows"))
    j = e.join(a, e[by].eqNullSafe(a["__tr_b"]), "full_outer")
    return j.select(
        F.coalesce(F.col(by), F.col("__tr_b")).alias(by),
        F.coalesce(F.col("expected_rows"), F.lit(0)).cast("bigint").alias("expected_rows"),
        F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint").alias("actual_rows"),
    ).withColumn("rows_equal", F.col("expected_rows") == F.col("actual_rows"))
