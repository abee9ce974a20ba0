"""Per-partition exact validation that only revisits changed partitions.

State lives in a folder of the caller's choosing (normally below the shared
checkpoint folder):

- ``salt``: the random hash salt of this state, fixed at creation;
- ``v=<n>/fingerprints`` and ``v=<n>/report``: the per-partition input
  fingerprints and report of the n-th completed run (``_SUCCESS`` marks a
  complete write);
- ``pending/v=<n>/current`` and ``todo=<i>``: this run's fingerprints and
  the partitions it still has to compare;
- ``pending/v=<n>/chunk=<i>``: per-partition results of the run that is
  building version n, saved chunk by chunk so that a stopped run, when
  restarted, does not redo the partitions it already finished.

A partition's fingerprint is its row count on each side plus the sum mod
2^61 - 1 of a salted hash of each row, one aggregation pass per run. Only
partitions whose fingerprint changed are compared again; their rows are
picked by a semi-join on the partition column, which Spark turns into
dynamic partition pruning when the tables are partitioned by it. Nothing
per partition is gathered on the driver.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.operators.counts import SIDE, tag_sides
from tablerecon.operators.exact import bag_counts
from tablerecon.operators.fingerprint import PRIME, _row_hash, hash_total
from tablerecon.plans.resume import path_exists

CHUNK_PARTITIONS = 256


def partition_report(expected: DataFrame, actual: DataFrame, by: str) -> DataFrame:
    """``<by>, only_expected_copies, only_actual_copies, passed`` for every
    value of ``by`` on either side, from the exact bag difference on all
    columns."""
    b = bag_counts(expected, actual)
    m, n = F.col("__tr_m"), F.col("__tr_n")
    return (
        b.groupBy(f"`{by}`")
        .agg(
            F.sum(F.greatest(m - n, F.lit(0))).cast("bigint").alias("only_expected_copies"),
            F.sum(F.greatest(n - m, F.lit(0))).cast("bigint").alias("only_actual_copies"),
        )
        .withColumn("passed", (F.col("only_expected_copies") == 0) & (F.col("only_actual_copies") == 0))
    )


def partition_fingerprints(expected: DataFrame, actual: DataFrame, by: str, salt: int) -> DataFrame:
    """``<by>, fp`` where fp is a string fingerprint of the partition's rows on
    both sides."""
    u = tag_sides(
        expected.select(F.col(f"`{by}`").alias("__tr_p"), _row_hash(expected, salt).alias("h")),
        actual.select(F.col(f"`{by}`").alias("__tr_p"), _row_hash(actual, salt).alias("h")),
        ["__tr_p", "h"],
    )
    s = F.col(SIDE)
    p = F.lit(PRIME).cast("decimal(20,0)")
    g = u.groupBy("__tr_p").agg(
        F.count_if(s == 0).alias("ne"),
        F.count_if(s == 1).alias("na"),
        F.pmod(hash_total(0, "h"), p).alias("he"),
        F.pmod(hash_total(1, "h"), p).alias("ha"),
    )
    return g.select(
        F.col("__tr_p").alias(by),
        F.concat_ws(":", "ne", "na", F.col("he").cast("string"), F.col("ha").cast("string")).alias("fp"),
    )


def _latest_version(spark: SparkSession, state_dir: str) -> int:
    v = 0
    while path_exists(spark, os.path.join(state_dir, f"v={v + 1}", "report", "_SUCCESS")):
        v += 1
    return v


def _salt(spark: SparkSession, state_dir: str) -> int:
    path = os.path.join(state_dir, "salt")
    if path_exists(spark, os.path.join(path, "_SUCCESS")):
        return int(spark.read.parquet(path).first()["salt"])
    salt = secrets.randbits(62)
    spark.createDataFrame([(salt,)], "salt bigint").coalesce(1).write.mode("overwrite").parquet(path)
    return int(spark.read.parquet(path).first()["salt"])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, os.path.join(path, "_SUCCESS")):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _same_partition(left: DataFrame, right: DataFrame, lcol: str, rcol: str):
    return left[lcol].eqNullSafe(right[rcol])


def incremental_partition_validate(
    spark: SparkSession,
    expected: DataFrame,
    actual: DataFrame,
    by: str,
    state_dir: str,
    chunk_partitions: int = CHUNK_PARTITIONS,
    after_chunk=None,
) -> DataFrame:
    """Bring the stored per-partition report up to date and return it.

    After any run the report equals :func:`partition_report` over the tables
    as they are then; a partition gone from both sides loses its row. Every
    step is a Spark job over written tables: partitions whose fingerprint is
    unchanged keep their stored row, the others are split into hash chunks of
    about ``chunk_partitions`` partitions, and each chunk's rows are selected
    by a semi-join on the partition column and compared; a chunk's results
    are saved as soon as it is done."""
    ptype = expected.schema[by].dataType
    salt = _salt(spark, state_dir)
    prev = _latest_version(spark, state_dir)
    version = prev + 1
    report_schema = T.StructType(
        [
            T.StructField(by, ptype),
            T.StructField("only_expected_copies", T.LongType()),
            T.StructField("only_actual_copies", T.LongType()),
            T.StructField("passed", T.BooleanType()),
        ]
    )
    fp_schema = T.StructType([T.StructField(by, ptype), T.StructField("fp", T.StringType())])
    pend_schema = T.StructType(list(report_schema.fields) + [T.StructField("fp", T.StringType())])
    vdir = os.path.join(state_dir, f"v={version}")
    pending_root = os.path.join(state_dir, "pending", f"v={version}")

    # Fingerprints of the tables as they are now, written once per run so
    # that every later step reads the same values.
    current_path = os.path.join(pending_root, "current")
    partition_fingerprints(expected, actual, by, salt).write.mode("overwrite").parquet(current_path)
    current = spark.read.schema(fp_schema).parquet(current_path)

    prev_dir = os.path.join(state_dir, f"v={prev}")
    old_fp = _read(spark, os.path.join(prev_dir, "fingerprints"), fp_schema) if prev else spark.createDataFrame([], fp_schema)
    old_report = _read(spark, os.path.join(prev_dir, "report"), report_schema) if prev else spark.createDataFrame([], report_schema)
    chunk_dirs = []
    while path_exists(spark, os.path.join(pending_root, f"chunk={len(chunk_dirs)}", "_SUCCESS")):
        chunk_dirs.append(os.path.join(pending_root, f"chunk={len(chunk_dirs)}"))
    done = spark.read.schema(pend_schema).parquet(*chunk_dirs) if chunk_dirs else spark.createDataFrame([], pend_schema)

    # Partitions whose stored row still holds: same fingerprint as before, or
    # finished by an earlier attempt of this run.
    o = old_fp.select(F.col(by).alias("__tr_o"), F.col("fp").alias("__tr_ofp"))
    kept_old = current.join(o, _same_partition(current, o, by, "__tr_o") & (current["fp"] == o["__tr_ofp"]), "left_semi")
    d = done.select(F.col(by).alias("__tr_d"), F.col("fp").alias("__tr_dfp"))
    kept_done = current.join(d, _same_partition(current, d, by, "__tr_d") & (current["fp"] == d["__tr_dfp"]), "left_semi")
    ko = kept_old.select(F.col(by).alias("__tr_k"))
    kd = kept_done.select(F.col(by).alias("__tr_k"))
    todo = current.join(ko, _same_partition(current, ko, by, "__tr_k"), "left_anti")
    todo = todo.join(kd, _same_partition(todo, kd, by, "__tr_k"), "left_anti")
    todo_path = os.path.join(pending_root, f"todo={len(chunk_dirs)}")
    todo.write.mode("overwrite").parquet(todo_path)
    todo = spark.read.schema(fp_schema).parquet(todo_path)
    n_todo = todo.count()
    n_chunks = max(1, -(-n_todo // max(1, chunk_partitions))) if n_todo else 0
    chunked = todo.withColumn("__tr_chunk", F.pmod(F.xxhash64(F.col(by)), F.lit(max(n_chunks, 1))))
    for c in range(n_chunks):
        part = chunked.filter(F.col("__tr_chunk") == c).select(F.col(by).alias("__tr_p"), F.col("fp").alias("__tr_fp"))
        pick_e = expected.join(part, _same_partition(expected, part, by, "__tr_p"), "left_semi")
        pick_a = actual.join(part, _same_partition(actual, part, by, "__tr_p"), "left_semi")
        rep = partition_report(pick_e, pick_a, by)
        rows = rep.join(part, _same_partition(rep, part, by, "__tr_p")).select(*report_schema.fieldNames(), F.col("__tr_fp").alias("fp"))
        folder = os.path.join(pending_root, f"chunk={len(chunk_dirs)}")
        rows.write.mode("overwrite").parquet(folder)
        chunk_dirs.append(folder)
        if after_chunk is not None:
            after_chunk(folder)

    finished = spark.read.schema(pend_schema).parquet(*chunk_dirs) if chunk_dirs else spark.createDataFrame([], pend_schema)
    f = finished.select(F.col(by).alias("__tr_f"), F.col("fp").alias("__tr_ffp"), *[F.col(c).alias(f"__tr_{c}") for c in report_schema.fieldNames()[1:]])
    from_chunks = current.join(f, _same_partition(current, f, by, "__tr_f") & (current["fp"] == f["__tr_ffp"])).select(
        F.col(by), *[F.col(f"__tr_{c}").alias(c) for c in report_schema.fieldNames()[1:]]
    )
    # A partition finished twice (an earlier attempt and this one) keeps one row.
    from_chunks = from_chunks.dropDuplicates([by])
    from_old = old_report.join(ko, _same_partition(old_report, ko, by, "__tr_k"), "left_semi")
    report = from_old.unionByName(from_chunks)
    # The report's _SUCCESS marks the version complete, so it is written last.
    current.write.mode("overwrite").parquet(os.path.join(vdir, "fingerprints"))
    report.write.mode("overwrite").parquet(os.path.join(vdir, "report"))
    return spark.read.schema(report_schema).parquet(os.path.join(vdir, "report"))


def changed_partitions_last_run(spark: SparkSession, state_dir: str) -> int:
    """How many partitions the last completed run compared again."""
    v = _latest_version(spark, state_dir)
    root = os.path.join(state_dir, "pending", f"v={v}")
    n, i = 0, 0
    while path_exists(spark, os.path.join(root, f"chunk={i}", "_SUCCESS")):
        n += spark.read.parquet(os.path.join(root, f"chunk={i}")).count()
        i += 1
    return n
