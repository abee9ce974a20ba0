"""Differences told record by record: what changed, why, and how to mend it.

A record is what the rows of one key hold; rows of one side that share a key
are copies of each other. All functions start from one bag comparison of whole
rows, of which only the differing ones are grouped by key, so the second
shuffle moves the differences alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.functions.values import is_integral, is_numeric, same_value, within
from tablerecon.operators.exact import bag_counts, expand_copies

LOST, ADDED, COPIES, REPRESENTATION, VALUE = "lost", "added", "copies", "representation", "value"
INSERT, DELETE, REPLACE = "insert", "delete", "replace"
_EDGE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def trimmed(text: Column) -> Column:
    """``text`` without Unicode white space at its ends."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def broken_records(expected: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key whose rows differ between the sides in content or in
    number: the keys, ``expected`` and ``actual`` (the other columns as a
    struct, null where a side has no row), ``expected_copies`` and
    ``actual_copies``. NULL is a key like any other."""
    if missing := [k for k in keys if k not in expected.columns]:
        raise ValueError(f"key columns {missing} are not in the table")
    rest = [F.col(f"`{c}`") for c in expected.columns if c not in keys]
    record = F.struct(*rest) if rest else F.struct(F.lit(True).alias("present"))
    m, n = F.col("__tr_m"), F.col("__tr_n")
    differing = bag_counts(expected, actual).filter(m != n)
    return differing.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.any_value(F.when(m > 0, record), True).alias("expected"),
        F.any_value(F.when(n > 0, record), True).alias("actual"),
        F.sum(m).cast("bigint").alias("expected_copies"),
        F.sum(n).cast("bigint").alias("actual_copies"),
    )


def change_set(expected: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """The changes that turn ``actual`` into ``expected``, one row per key: the
    keys, ``action`` (``insert``, ``delete`` or ``replace``), ``copies`` (rows
    the key has afterwards) and the expected values of the other columns, null
    for a deletion. Equal tables give no rows."""
    if clash := {"action", "copies"} & set(expected.columns):
        raise ValueError(f"columns {sorted(clash)} clash with those of a change set")
    action = F.when(F.col("actual_copies") == 0, INSERT).when(F.col("expected_copies") == 0, DELETE).otherwise(REPLACE)
    rest = [c for c in expected.columns if c not in keys]
    return broken_records(expected, actual, keys).select(
        *[F.col(f"`{k}`") for k in keys], action.alias("action"), F.col("expected_copies").alias("copies"),
        *[F.col("expected").getField(c).alias(c) for c in rest],
    )


def apply_changes(table: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``table`` with all rows of the listed keys replaced by the listed rows.
    Applying the same changes again gives the same table."""
    listed = changes.select(*[F.col(f"`{k}`").alias(f"__tr_k{i}") for i, k in enumerate(keys)])
    same = reduce(lambda x, y: x & y, [F.col(f"`{k}`").eqNullSafe(F.col(f"__tr_k{i}")) for i, k in enumerate(keys)])
    new = expand_copies(changes.filter("copies > 0").drop("action"), "copies")
    return table.join(listed, same, "left_anti").unionByName(new)


def same_meaning(left: Column, right: Column, dtype: T.DataType, tolerance: float) -> Column:
    """Equality that forgives how a platform writes a value: numbers within
    ``tolerance``, integers with the same nearest double, text apart from case
    and edge blanks, timestamps of one millisecond, an empty list for a null
    one. Never NULL; any other NULL agrees with NULL only."""
    if is_integral(dtype):
        return left.cast("double").eqNullSafe(right.cast("double"))
    if is_numeric(dtype):
        return within(left, dtype, right, dtype, tolerance)
    if isinstance(dtype, T.StringType):
        left, right = (F.upper(trimmed(c)) for c in (left, right))
        return left.eqNullSafe(right)
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(left).eqNullSafe(F.unix_millis(right))
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_trunc("millisecond", left).eqNullSafe(F.date_trunc("millisecond", right))
    if isinstance(dtype, T.ArrayType):
        return same_value(*(F.when(F.size(c) > 0, c) for c in (left, right)), dtype)
    return same_value(left, right, dtype)


def break_causes(expected: DataFrame, actual: DataFrame, keys: list[str], tolerance: float = 0.01) -> DataFrame:
    """Exactly one ``cause`` for every key whose rows differ: ``lost`` (no
    actual row), ``added`` (no expected row), ``copies`` (equal rows in
    different numbers), ``representation`` (all columns agree by
    :func:`same_meaning`) or ``value``, with the disagreeing ``value_columns``
    in table order. Swapping the tables swaps lost and added only."""
    fields = [f for f in expected.schema.fields if f.name not in keys]
    sides = [(F.col("expected").getField(f.name), F.col("actual").getField(f.name), f) for f in fields]
    equal = reduce(lambda x, y: x & y, [same_value(e, a, f.dataType) for e, a, f in sides], F.lit(True))
    differing = F.array_compact(F.array(
        F.lit(None).cast("string"), *[F.when(~same_meaning(e, a, f.dataType, tolerance), F.lit(f.name)) for e, a, f in sides]
    ))
    cause = (
        F.when(F.col("actual_copies") == 0, LOST).when(F.col("expected_copies") == 0, ADDED)
        .when(F.col("equal"), COPIES).when(F.size("columns") == 0, REPRESENTATION).otherwise(VALUE)
    )
    judged = broken_records(expected, actual, keys).withColumns({"equal": equal, "columns": differing})
    none = F.array().cast("array<string>")
    return judged.select(
        *[F.col(f"`{k}`") for k in keys], cause.alias("cause"), F.when(cause == VALUE, F.col("columns")).otherwise(none).alias("value_columns")
    )
