"""A register of reconciliation breaks, carried on from run to run.

The register is a folder with one table per run: each key that ever broke,
with its first and last run, how many runs it broke in, and its state. A run
reads the table before its own and writes a new one, so a stopped run leaves
the register as it was, and a repeated one finds its table and changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.workspace import complete_attempt, new_attempt

NEW, OPEN, REOPENED, RESOLVED = "new", "open", "reopened", "resolved"


def _table(path: str, run: int) -> str:
    return os.path.join(path, f"run={run:06d}")


def record_breaks(breaks: DataFrame, path: str, run: int) -> DataFrame:
    """Enter the keys that broke in ``run`` (all columns of ``breaks``) and
    return the register after it.

    Runs are numbered from 1 and entered in order. ``state`` is ``new`` for a
    first break, ``open`` for one that the run before had too, ``reopened``
    for one that had been resolved, and ``resolved`` for keys without a break
    in this run. Entering a run again changes nothing, whatever ``breaks`` is.
    """
    spark = breaks.sparkSession
    before = complete_attempt(spark, _table(path, run - 1))
    if run < 1 or (run > 1 and before is None):
        raise ValueError(f"run {run} cannot be entered before run {run - 1}")
    if complete_attempt(spark, _table(path, run)) is None:
        keys = breaks.columns
        if clash := {"first_run", "last_run", "runs", "state"} & set(keys):
            raise ValueError(f"key columns {sorted(clash)} clash with those of the register")
        names = [F.col(f"`{k}`") for k in keys]
        entered = breaks.select(*names, F.lit(run).alias("first_run"), F.lit(run).alias("last_run"), F.lit(1).alias("runs"), F.lit(None).cast("string").alias("state"))
        if run > 1:
            entered = entered.unionByName(spark.read.parquet(before))
        # Of each key, at most its entry before this run and its breaks in it.
        known = F.col("last_run") < run
        now = F.max("last_run") == run
        merged = entered.groupBy(*names).agg(
            F.min("first_run").alias("first_run"),
            F.max("last_run").alias("last_run"),
            (F.coalesce(F.max(F.when(known, F.col("runs"))), F.lit(0)) + F.when(now, 1).otherwise(0)).cast("int").alias("runs"),
            F.when(~now, RESOLVED).when(F.min("first_run") == run, NEW)
            .when(F.max(F.when(known, F.col("last_run"))) == run - 1, OPEN).otherwise(REOPENED).alias("state"),
        )
        merged.write.parquet(new_attempt(_table(path, run)))
    return spark.read.parquet(complete_attempt(spark, _table(path, run)))
