"""Column profiles and distributions of both sides, and drift between pairs.

Each profile is one aggregation pass over the union of both sides grouped by
the side tag, followed by an unpivot of the one-row-per-side result; no
per-column jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.values import (
    abs_difference_double,
    exact_difference,
    exact_text,
    hashable,
    is_finite,
    within,
)
from tablerecon.operators.counts import SIDE, tag_sides

EXPECTED, ACTUAL = "expected", "actual"


def _unpivot(wide: DataFrame, names: list[str], fields: dict[str, str]) -> DataFrame:
    """One row per column name from a one-row frame holding ``<i>__<field>``
    values."""
    structs = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"c{i}__{k}").alias(v) for k, v in fields.items()])
        for i, n in enumerate(names)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def column_profile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Per column: ``expected_non_null, actual_non_null, expected_distinct,
    actual_distinct`` (distinct non-null values; NaN is one value, 0.0 equals
    -0.0, arrays and structs element by element).

    Both tables are unpivoted to (side, column, exact text of the value),
    grouped once to distinct values with their counts (partial aggregation
    collapses repeats map-side) and then per (side, column): two shuffles,
    where one distinct aggregate per column would replicate every row once
    per column."""
    fields = list(expected.schema.fields)
    names = [f.name for f in fields]

    def cells(df: DataFrame, side: int) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(i).alias("i"), exact_text(F.col(f"`{f.name}`"), f.dataType).alias("s")) for i, f in enumerate(fields)])
        return df.select(F.lit(side).alias(SIDE), F.explode(arr).alias("x")).select(SIDE, "x.i", "x.s").filter(F.col("s").isNotNull())

    u = cells(expected, 0).unionByName(cells(actual, 1))
    per_value = u.groupBy(SIDE, "i", "s").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy(SIDE, "i").agg(F.sum("n").alias("nn"), F.count(F.lit(1)).alias("nd"))
    wide = per_col.agg(
        *[
            F.coalesce(F.max(F.when((F.col(SIDE) == side) & (F.col("i") == i), F.col(col))), F.lit(0)).cast("bigint").alias(f"c{i}__{tag}")
            for i in range(len(fields))
            for side, prefix in ((0, "e"), (1, "a"))
            for col, tag in (("nn", prefix + "n"), ("nd", prefix + "d"))
        ]
    )
    return _unpivot(
        wide,
        names,
        {"en": "expected_non_null", "an": "actual_non_null", "ed": "expected_distinct", "ad": "actual_distinct"},
    )


def approx_column_distinct(expected: DataFrame, actual: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: ``expected_distinct_approx, actual_distinct_approx``,
    HyperLogLog++ estimates of the distinct non-null values with relative
    standard deviation ``rsd``.

    Each value is reduced to a 64-bit hash of its normalised form (NaN one
    value, 0.0 = -0.0) and the table is unpivoted to (side, column, hash), so
    one sketch per (side, column) merges map-side: one scan and a shuffle of
    2 x columns sketches, whatever the cardinality."""
    fields = list(expected.schema.fields)
    names = [f.name for f in fields]

    def hashed(df: DataFrame, side: int) -> DataFrame:
        cells = [
            F.struct(F.lit(i).alias("i"), F.when(F.col(f"`{f.name}`").isNotNull(), F.xxhash64(hashable(F.col(f"`{f.name}`"), f.dataType))).alias("h"))
            for i, f in enumerate(fields)
        ]
        return df.select(F.lit(side).alias(SIDE), F.explode(F.array(*cells)).alias("x")).select(SIDE, "x.i", "x.h")

    u = hashed(expected, 0).unionByName(hashed(actual, 1))
    g = u.groupBy(SIDE, "i").agg(F.approx_count_distinct("h", rsd).cast("double").alias("d"))
    wide = g.agg(
        *[F.max(F.when((F.col(SIDE) == s) & (F.col("i") == i), F.col("d"))).alias(f"c{i}__{t}") for i in range(len(fields)) for s, t in ((0, "e"), (1, "a"))]
    )
    out = _unpivot(wide, names, {"e": "expected_distinct_approx", "a": "actual_distinct_approx"})
    return out.select(
        "column_name",
        F.coalesce("expected_distinct_approx", F.lit(0.0)).alias("expected_distinct_approx"),
        F.coalesce("actual_distinct_approx", F.lit(0.0)).alias("actual_distinct_approx"),
    )


def approx_quantiles(
    expected: DataFrame,
    actual: DataFrame,
    column: str,
    quantiles: list[float],
    accuracy: int = 10000,
) -> DataFrame:
    """``side, quantile, value``: approximate quantiles of a numeric column over
    its non-null, non-NaN values, with rank error at most 1/accuracy. A side
    without values gives NULL."""
    c = F.col(f"`{column}`").cast("double")
    u = tag_sides(expected.select(c.alias("v")), actual.select(c.alias("v")), ["v"])
    u = u.filter(F.col("v").isNotNull() & ~F.isnan("v"))
    s = F.col(SIDE)
    wide = u.agg(
        F.percentile_approx(F.when(s == 0, F.col("v")), list(quantiles), accuracy).alias("e"),
        F.percentile_approx(F.when(s == 1, F.col("v")), list(quantiles), accuracy).alias("a"),
    )
    rows = []
    for side, tag in ((EXPECTED, "e"), (ACTUAL, "a")):
        for i, q in enumerate(quantiles):
            rows.append(
                F.struct(F.lit(side).alias("side"), F.lit(float(q)).alias("quantile"), F.col(tag)[i].cast("double").alias("value"))
            )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def measure_drift(comparison: DataFrame, columns: list[str], types: dict, tolerance: float = 0.01, status_col: str = "status") -> DataFrame:
    """Per numeric column of a comparison: ``pairs`` (both sides present),
    ``comparable`` (both values finite), ``exactly_equal``,
    ``within_tolerance`` (not equal, |difference| <= tolerance),
    ``beyond_tolerance`` and ``max_abs_diff``."""
    both = ~F.col(status_col).isin("only_expected", "only_actual")
    aggs = []
    for i, c in enumerate(columns):
        et, at = types[c]
        ev, av = F.col(f"`{c}_expected`"), F.col(f"`{c}_actual`")
        comparable = both & is_finite(ev, et) & is_finite(av, at)
        diff = exact_difference(ev, et, av, at)
        if diff is None:
            equal = ev.cast("double") == av.cast("double")
        else:
            equal = diff == 0
        near = within(ev, et, av, at, tolerance)
        aggs += [
            F.count_if(both).cast("bigint").alias(f"c{i}__p"),
            F.count_if(comparable).cast("bigint").alias(f"c{i}__c"),
            F.count_if(comparable & equal).cast("bigint").alias(f"c{i}__eq"),
            F.count_if(comparable & ~equal & near).cast("bigint").alias(f"c{i}__w"),
            F.count_if(comparable & ~equal & ~near).cast("bigint").alias(f"c{i}__b"),
            F.max(F.when(comparable, abs_difference_double(ev, et, av, at))).alias(f"c{i}__m"),
        ]
    wide = comparison.agg(*aggs)
    return _unpivot(
        wide,
        columns,
        {
            "p": "pairs",
            "c": "comparable",
            "eq": "exactly_equal",
            "w": "within_tolerance",
            "b": "beyond_tolerance",
            "m": "max_abs_diff",
        },
    )


def flag_counts(comparison: DataFrame, columns: list[str], status_col: str = "status") -> DataFrame:
    """Per compared column: ``paired_rows`` (both sides present) and
    ``mismatched`` (those whose flag is false)."""
    both = ~F.col(status_col).isin("only_expected", "only_actual")
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count_if(both).cast("bigint").alias(f"c{i}__p"))
        aggs.append(F.count_if(both & ~F.col(f"`{c}_equal`")).cast("bigint").alias(f"c{i}__m"))
    wide = comparison.agg(*aggs)
    return _unpivot(wide, columns, {"p": "paired_rows", "m": "mismatched"})


def changed_columns(comparison: DataFrame, columns: list[str]) -> Column:
    """Array of the names of the columns whose flag is false, in the given
    order."""
    return F.filter(
        F.array(*[F.when(~F.col(f"`{c}_equal`"), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )
