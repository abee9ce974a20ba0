"""Row-count comparisons, overall and per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDE = "__tr_side"


def tag_sides(expected: DataFrame, actual: DataFrame, columns: list[str | Column]) -> DataFrame:
    """Union of the chosen columns of both sides with a side tag (0 = expected,
    1 = actual). A union is a narrow operation: no rows move."""
    e = expected.select(*columns, F.lit(0).alias(SIDE))
    a = actual.select(*columns, F.lit(1).alias(SIDE))
    return e.unionByName(a)


def compare_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: ``expected_rows, actual_rows, passed``. Both counts come from a
    single job that reads no columns; empty tables count 0."""
    u = tag_sides(expected, actual, [])
    s = F.col(SIDE)
    return u.agg(
        F.count_if(s == 0).cast("bigint").alias("expected_rows"),
        F.count_if(s == 1).cast("bigint").alias("actual_rows"),
    ).withColumn("passed", F.col("expected_rows") == F.col("actual_rows"))


def compare_group_counts(
    expected: DataFrame,
    actual: DataFrame,
    by: list[str],
    sums: list[str] | None = None,
) -> DataFrame:
    """Per value of ``by`` found on either side: ``expected_rows``,
    ``actual_rows`` (0 when absent) and, for each column in ``sums``,
    ``expected_<c>`` and ``actual_<c>``, the exact sums of its non-null values
    (NULL when a side has none). One shuffle, with map-side partial
    aggregation, so a hot group costs no more than a cold one."""
    sums = sums or []
    u = tag_sides(expected, actual, by + sums)
    s = F.col(SIDE)
    aggs = [
        F.count_if(s == 0).cast("bigint").alias("expected_rows"),
        F.count_if(s == 1).cast("bigint").alias("actual_rows"),
    ]
    for c in sums:
        aggs.append(F.sum(F.when(s == 0, F.col(c))).alias(f"expected_{c}"))
        aggs.append(F.sum(F.when(s == 1, F.col(c))).alias(f"actual_{c}"))
    return u.groupBy(*by).agg(*aggs)
