"""Publish what already reconciles, group by group, and hold back the rest.

Every attempt writes to a folder of its own: the ``published`` rows, the
``held`` rows and, last, the ``report`` that makes them visible. Readers find
the tables through :func:`published_tables`, so they never see half a group,
and a repeated run finds the first one's result and publishes nothing again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.operators.tolerance import compare_with_tolerance
from tablerecon.workspace import complete_attempt, new_attempt

_DONE = "report/_SUCCESS"


def group_report(expected: DataFrame, actual: DataFrame, keys: list[str], group: str, tolerance: float) -> DataFrame:
    """One row per value of ``group`` on either side: ``expected_rows``,
    ``actual_rows``, ``failing_rows`` of the tolerance comparison by ``keys``,
    and ``published``, whether none fails. A pair whose sides name different
    groups counts for both."""
    if group in keys:
        raise ValueError("the group cannot be one of the keys")
    status = F.col("status")
    e, a = F.col(f"`{group}_expected`"), F.col(f"`{group}_actual`")

    def part(of, rows: int, other: int):
        return F.struct(of.alias("of"), F.lit(rows).alias("e"), F.lit(other).alias("a"))

    parts = (
        F.when(status == "only_expected", F.array(part(e, 1, 0))).when(status == "only_actual", F.array(part(a, 0, 1)))
        .when(e.eqNullSafe(a), F.array(part(e, 1, 1))).otherwise(F.array(part(e, 1, 0), part(a, 0, 1)))
    )
    rows = compare_with_tolerance(expected, actual, tolerance, keys=keys).select(status, F.explode(parts).alias("part"))
    failing = F.count_if(status != "match")
    return rows.groupBy(F.col("part.of").alias(group)).agg(
        F.sum("part.e").alias("expected_rows"), F.sum("part.a").alias("actual_rows"), failing.alias("failing_rows"), (failing == 0).alias("published")
    )


def publish_matching(expected: DataFrame, actual: DataFrame, keys: list[str], group: str, tolerance: float, path: str) -> DataFrame:
    """Write the rows of ``actual`` below ``path``, those of groups that match
    whole apart from all others, and return the :func:`group_report`. If
    ``path`` holds a complete result, that is returned and nothing written."""
    spark = actual.sparkSession
    if complete_attempt(spark, path, _DONE) is None:
        folder = new_attempt(path)
        judged = os.path.join(folder, "judged")
        group_report(expected, actual, keys, group, tolerance).write.parquet(judged)
        report = spark.read.parquet(judged)
        matching = report.filter("published").select(F.col(f"`{group}`").alias("__tr_group"))
        same = F.col(f"`{group}`").eqNullSafe(F.col("__tr_group"))
        actual.join(matching, same, "left_semi").write.parquet(os.path.join(folder, "published"))
        actual.join(matching, same, "left_anti").write.parquet(os.path.join(folder, "held"))
        report.write.parquet(os.path.join(folder, "report"))
    return spark.read.parquet(os.path.join(complete_attempt(spark, path, _DONE), "report"))


def published_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The published and the held rows of a complete result in ``path``."""
    folder = complete_attempt(spark, path, _DONE)
    if folder is None:
        raise ValueError(f"nothing has been published in {path}")
    return spark.read.parquet(os.path.join(folder, "published")), spark.read.parquet(os.path.join(folder, "held"))
