"""Exact comparison of two tables as bags of rows.

Both directions of the difference come from one signed aggregate: expected
rows weigh +1, actual rows -1, rows are grouped on every column, and a
non-zero net is a surplus on one side. That is one shuffle of both inputs,
with map-side partial aggregation collapsing copies before they move, where
two ``exceptAll`` plans would shuffle everything twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.functions.values import canonical, restore
from tablerecon.operators.schema import require_comparable

ONLY_EXPECTED = "only_expected"
ONLY_ACTUAL = "only_actual"

# Copies above this many are expanded in chunks spread over many tasks, so a
# row repeated billions of times never lands in one task.
EXPAND_CHUNK = 4096

_M, _N = "__tr_m", "__tr_n"


def _positional(df: DataFrame) -> tuple[DataFrame, list[str], list[T.StructField]]:
    """Rename columns to internal positional names (no clash with user columns
    or names containing dots), with maps and variants in canonical form."""
    fields = list(df.schema.fields)
    names = [f"__tr_c{i}" for i in range(len(fields))]
    cols = [canonical(F.col(f"`{f.name}`"), f.dataType).alias(n) for f, n in zip(fields, names)]
    return df.select(*cols), names, fields


def _restore_names(names: list[str], fields: list[T.StructField]) -> list[Column]:
    return [restore(F.col(n), f.dataType).alias(f.name) for n, f in zip(names, fields)]


def bag_counts(expected: DataFrame, actual: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct row (over ``columns``, default all) of either side with
    ``__tr_m`` and ``__tr_n``, its copy counts in expected and actual."""
    if columns is not None:
        expected, actual = expected.select(*[f"`{c}`" for c in columns]), actual.select(*[f"`{c}`" for c in columns])
    require_comparable(expected, actual)
    e, names, fields = _positional(expected)
    a, _, _ = _positional(actual)
    u = e.withColumn("__tr_w", F.lit(1)).unionByName(a.withColumn("__tr_w", F.lit(-1)))
    w = F.col("__tr_w")
    g = u.groupBy(*names).agg(
        F.count_if(w > 0).cast("bigint").alias(_M),
        F.count_if(w < 0).cast("bigint").alias(_N),
    )
    return g.select(*_restore_names(names, fields), _M, _N)


def exact_diff(
    expected: DataFrame,
    actual: DataFrame,
    columns: list[str] | None = None,
    side_col: str = "side",
    copies_col: str = "copies",
) -> DataFrame:
    """Each distinct row whose copy counts differ: the row, ``side``
    (``only_expected`` when expected holds more copies, else
    ``only_actual``) and ``copies`` = |m - n|. Equal tables give no rows."""
    if columns is not None:
        expected, actual = expected.select(*[f"`{c}`" for c in columns]), actual.select(*[f"`{c}`" for c in columns])
    require_comparable(expected, actual)
    clash = {side_col, copies_col} & set(expected.columns)
    if clash:
        raise ValueError(f"output column names {sorted(clash)} clash with input columns; pass other names")
    e, names, fields = _positional(expected)
    a, _, _ = _positional(actual)
    u = e.withColumn("__tr_w", F.lit(1)).unionByName(a.withColumn("__tr_w", F.lit(-1)))
    g = u.groupBy(*names).agg(F.sum("__tr_w").alias("__tr_net")).filter(F.col("__tr_net") != 0)
    net = F.col("__tr_net")
    return g.select(
        *_restore_names(names, fields),
        F.when(net > 0, F.lit(ONLY_EXPECTED)).otherwise(F.lit(ONLY_ACTUAL)).alias(side_col),
        F.abs(net).cast("bigint").alias(copies_col),
    )


def expand_copies(df: DataFrame, copies_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``copies_col`` times and drop that column. Rows with
    more than ``chunk`` copies are first split into chunks that are
    repartitioned, so the expansion of one heavily repeated row is spread
    over many tasks instead of one."""
    cols = [F.col(f"`{c}`") for c in df.columns if c != copies_col]
    n = F.col(f"`{copies_col}`")
    small = df.filter(n <= chunk).select(*cols, F.explode(F.sequence(F.lit(1), n)).alias("__tr_i"))
    big = (
        df.filter(n > chunk)
        .select(*cols, n.alias("__tr_n"), F.explode(F.sequence(F.lit(0), F.ceil(n / chunk).cast("bigint") - 1)).alias("__tr_chunk"))
        .repartition("__tr_chunk")
        .select(
            *cols,
            F.explode(
                F.sequence(F.lit(1), F.least(F.lit(chunk).cast("bigint"), F.col("__tr_n") - F.col("__tr_chunk") * chunk))
            ).alias("__tr_i"),
        )
    )
    return small.unionByName(big).drop("__tr_i")


def _surplus(expected: DataFrame, actual: DataFrame, side: str) -> DataFrame:
    d = exact_diff(expected, actual, side_col="__tr_side", copies_col="__tr_copies")
    return expand_copies(d.filter(F.col("__tr_side") == side).drop("__tr_side"), "__tr_copies")


def missing_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Expected rows the actual table lacks, each as often as it is short:
    a row with m expected and n actual copies appears max(m - n, 0) times."""
    return _surplus(expected, actual, ONLY_EXPECTED)


def unexpected_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Actual rows the expected table does not account for, max(n - m, 0)
    times each."""
    return _surplus(expected, actual, ONLY_ACTUAL)


def distinct_difference(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Each distinct actual row that occurs nowhere in expected, once."""
    b = bag_counts(expected, actual)
    return b.filter((F.col(_M) == 0) & (F.col(_N) > 0)).drop(_M, _N)


def exact_summary(diff: DataFrame, side_col: str = "side", copies_col: str = "copies") -> DataFrame:
    """One row from an :func:`exact_diff` result: ``only_expected_rows``,
    ``only_actual_rows`` (surplus copies per side), ``distinct_differences``
    and ``passed``."""
    s, c = F.col(side_col), F.col(copies_col)
    return diff.agg(
        F.coalesce(F.sum(F.when(s == ONLY_EXPECTED, c)), F.lit(0)).cast("bigint").alias("only_expected_rows"),
        F.coalesce(F.sum(F.when(s == ONLY_ACTUAL, c)), F.lit(0)).cast("bigint").alias("only_actual_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_differences"),
    ).withColumn("passed", (F.col("only_expected_rows") == 0) & (F.col("only_actual_rows") == 0))


def diff_side_totals(diff: DataFrame, side_col: str = "side", copies_col: str = "copies") -> DataFrame:
    """One row per side (both always present): ``side``, ``distinct_rows``,
    ``copies``."""
    s, c = F.col(side_col), F.col(copies_col)
    wide = diff.agg(
        F.count_if(s == ONLY_EXPECTED).cast("bigint").alias("de"),
        F.coalesce(F.sum(F.when(s == ONLY_EXPECTED, c)), F.lit(0)).cast("bigint").alias("ce"),
        F.count_if(s == ONLY_ACTUAL).cast("bigint").alias("da"),
        F.coalesce(F.sum(F.when(s == ONLY_ACTUAL, c)), F.lit(0)).cast("bigint").alias("ca"),
    )
    return wide.select(
        F.explode(
            F.array(
                F.struct(F.lit(ONLY_EXPECTED).alias("side"), F.col("de").alias("distinct_rows"), F.col("ce").alias("copies")),
                F.struct(F.lit(ONLY_ACTUAL).alias("side"), F.col("da").alias("distinct_rows"), F.col("ca").alias("copies")),
            )
        ).alias("r")
    ).select("r.*")
