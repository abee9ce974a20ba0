"""Checks of a validation plan before a batch runs. Reads schemas only."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablerecon.sources.tables import TableResolver

PLAN_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("process_name", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("expected_exists", T.BooleanType()),
        T.StructField("actual_exists", T.BooleanType()),
        T.StructField("keys_exist", T.BooleanType()),
        T.StructField("tolerance_ok", T.BooleanType()),
        T.StructField("ready", T.BooleanType()),
    ]
)


def check_plan(spark: SparkSession, resolver: TableResolver, plan: DataFrame) -> DataFrame:
    """One row per plan row, enabled or not: whether each table can be read,
    whether listed key columns exist in both (names compare exactly), whether
    the tolerance is NULL or a finite number >= 0, and ``ready``."""
    rows = []
    for r in plan.select("process_name", "step", "expected_table", "actual_table", "tolerance", "key_columns", "enabled").collect():
        schemas = []
        for name in (r["expected_table"], r["actual_table"]):
            try:
                schemas.append(resolver.read(name).schema)
            except Exception:  # missing, corrupt or forbidden: not readable
                schemas.append(None)
        e_ok, a_ok = schemas[0] is not None, schemas[1] is not None
        keys = r["key_columns"]
        if keys is None:
            keys_ok = True
        elif e_ok and a_ok:
            names_e = set(schemas[0].fieldNames())
            names_a = set(schemas[1].fieldNames())
            keys_ok = all(k in names_e and k in names_a for k in keys)
        else:
            keys_ok = False
        tol = r["tolerance"]
        tol_ok = tol is None or (math.isfinite(tol) and tol >= 0)
        ready = bool(e_ok and a_ok and keys_ok and tol_ok and r["enabled"])
        rows.append((r["process_name"], r["step"], e_ok, a_ok, keys_ok, tol_ok, ready))
    return spark.createDataFrame(rows, PLAN_CHECK_SCHEMA)
