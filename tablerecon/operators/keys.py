"""Key diagnostics: uniqueness, repeated rows, orphans and skew.

All are two-level aggregations with map-side partial aggregation, so a key
holding a large share of the rows is combined before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablerecon.functions.values import canonical
from tablerecon.operators.counts import SIDE, tag_sides

EXPECTED, ACTUAL = "expected", "actual"


def _side_name(s):
    return F.when(s == 0, F.lit(EXPECTED)).otherwise(F.lit(ACTUAL))


def _key_cols(df: DataFrame, keys: list[str]):
    types = {f.name: f.dataType for f in df.schema.fields}
    return [canonical(F.col(f"`{k}`"), types[k]).alias(k) for k in keys]


def key_group_sizes(expected: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per (side, key value): ``__tr_side``, the keys, ``rows``.
    NULL keys form their own group."""
    u = tag_sides(expected.select(*_key_cols(expected, keys)), actual.select(*_key_cols(actual, keys)), keys)
    return u.groupBy(SIDE, *keys).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def key_group_stats(expected: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """One row per side (both always present): ``side, rows, key_groups,
    repeated_groups, largest_group``."""
    g = key_group_sizes(expected, actual, keys)
    stats = g.groupBy(SIDE).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("key_groups"),
        F.count_if(F.col("rows") > 1).cast("bigint").alias("repeated_groups"),
        F.max("rows").cast("bigint").alias("largest_group"),
    )
    sides = expected.sparkSession.createDataFrame([(0,), (1,)], f"{SIDE} int")
    # Join of a two-row side list with at most two aggregate rows: both tiny.
    out = sides.join(F.broadcast(stats), SIDE, "left")
    return out.select(
        _side_name(F.col(SIDE)).alias("side"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "key_groups", "repeated_groups", "largest_group")],
    )


def key_uniqueness(expected: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """Per side: ``rows, distinct_keys, repeated_keys, unique``."""
    s = key_group_stats(expected, actual, keys)
    return s.select(
        "side",
        "rows",
        F.col("key_groups").alias("distinct_keys"),
        F.col("repeated_groups").alias("repeated_keys"),
        (F.col("repeated_groups") == 0).alias("unique"),
    )


def repeated_keys(expected: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows of one side: ``side``, the keys,
    ``copies``."""
    g = key_group_sizes(expected, actual, keys).filter(F.col("rows") >= 2)
    return g.select(_side_name(F.col(SIDE)).alias("side"), *keys, F.col("rows").alias("copies"))


def orphan_keys(expected: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """Key values found on exactly one side: the keys and ``side``
    (``only_expected`` or ``only_actual``). Copies do not matter."""
    u = tag_sides(expected.select(*_key_cols(expected, keys)), actual.select(*_key_cols(actual, keys)), keys)
    g = u.groupBy(*keys).agg(F.min(SIDE).alias("lo"), F.max(SIDE).alias("hi")).filter(F.col("lo") == F.col("hi"))
    return g.select(*keys, F.when(F.col("lo") == 0, F.lit("only_expected")).otherwise(F.lit("only_actual")).alias("side"))


def largest_key_groups(expected: DataFrame, actual: DataFrame, keys: list[str], top: int = 10) -> DataFrame:
    """Per side, the ``top`` key values with most rows: ``side, group_rank``,
    the keys, ``rows``, ``share`` (of that side's rows). Ties go to the
    smaller key, NULL last. Each side's top list is a distributed top-k."""
    g = key_group_sizes(expected, actual, keys)
    totals = g.groupBy(SIDE).agg(F.sum("rows").alias("__tr_total"))
    order = [F.col("rows").desc()] + [F.col(f"`{k}`").asc_nulls_last() for k in keys]
    parts = []
    for side in (0, 1):
        top_side = g.filter(F.col(SIDE) == side).orderBy(*order).limit(top)
        parts.append(top_side)
    tops = parts[0].unionByName(parts[1])
    w = Window.partitionBy(SIDE).orderBy(*order)
    ranked = tops.withColumn("group_rank", F.row_number().over(w))
    # totals holds one row per side.
    ranked = ranked.join(F.broadcast(totals), SIDE)
    return ranked.select(
        _side_name(F.col(SIDE)).alias("side"),
        F.col("group_rank").cast("int"),
        *keys,
        "rows",
        (F.col("rows") / F.col("__tr_total")).cast("double").alias("share"),
    )
