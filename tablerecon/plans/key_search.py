"""Search for the smallest column sets that identify a pair's records.

Sets are tried level by level. A set that contains a found key is never tried,
nor is one whose columns have too few values between them: with 3 and 50
different values they tell at most 150 records apart. The rest of a level is
counted in one pass over each side, and the second side sees only the sets
that identify the first.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations
from math import prod

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.functions.values import canonical, is_integral

KEY_TYPES = (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _named(columns: Iterable[str]) -> list[Column]:
    return [F.col(f"`{c}`") for c in columns]


def _distinct_rows(df: DataFrame) -> DataFrame:
    return df.select(*[canonical(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]).distinct()


def _distinct_values(rows: DataFrame, sets: list[tuple[str, ...]]) -> list[int]:
    """How many different values each column set has, counted in one pass."""
    return list(rows.agg(*[F.count_distinct(*_named(s)).alias(f"s{i}") for i, s in enumerate(sets)]).first()) if sets else []


def candidate_keys(expected: DataFrame, actual: DataFrame, max_columns: int = 3, types: tuple[type[T.DataType], ...] = KEY_TYPES) -> DataFrame:
    """All minimal sets of up to ``max_columns`` columns that identify both
    tables: ``key_columns`` in table order and ``width``, their number.

    A set identifies a table if no two different rows agree in all its
    columns; repeated rows count as one. Columns come into question if they
    are in both tables with one type (integer or one of ``types``) and hold no
    null. No such set gives no rows; in an empty pair every single
    column is a key.
    """
    actual_types = {f.name: f.dataType for f in actual.schema.fields}
    columns = [
        f.name for f in expected.schema.fields if actual_types.get(f.name) == f.dataType and (is_integral(f.dataType) or isinstance(f.dataType, types))
    ]
    sides = [_distinct_rows(df).select(*_named(columns)).persist(StorageLevel.DISK_ONLY) for df in (expected, actual)]
    try:
        filled = [rows.agg(F.count(F.lit(1)), *map(F.count, _named(columns))).first() for rows in sides]
        totals = [total for total, *_ in filled]
        columns = [c for i, c in enumerate(columns, 1) if all(counts[i] == counts[0] for counts in filled)]
        values: list[dict[str, int]] = [{}, {}]
        found: list[tuple[str, ...]] = []
        for width in range(1, max_columns + 1):
            level = [s for s in combinations(columns, width) if not any(set(key) <= set(s) for key in found)]
            for rows, total, known in zip(sides, totals, values):
                tried = [s for s in level if width == 1 or prod(known[c] for c in s) >= total]
                counts = _distinct_values(rows, tried)
                if width == 1:
                    known.update((s[0], n) for s, n in zip(tried, counts))
                else:
                    level = [s for s, n in zip(tried, counts) if n == total]
            if width == 1:
                level = [s for s in level if all(known[s[0]] == total for known, total in zip(values, totals))]
            found += level
    finally:
        for rows in sides:
            rows.unpersist()
    return expected.sparkSession.createDataFrame([(list(s), len(s)) for s in found], "key_columns array<string>, width int")
