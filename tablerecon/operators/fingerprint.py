"""Order-independent table fingerprints.

A table's fingerprint is the sum, modulo the prime p = 2^61 - 1, of a salted
64-bit hash of each row (reduced mod p), computed for two independent salts.
Sums do not depend on row order or partitioning, and they merge map-side, so
the cost is one scan per side and a one-row shuffle. For two different bags
the difference of the sums is a non-zero combination of row hashes; with
salts drawn at random per comparison, a collision on both sums has
probability about 1/p^2 (below 1e-36), far under 1e-9.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.values import hashable
from tablerecon.operators.counts import SIDE, tag_sides

PRIME = (1 << 61) - 1


def _row_hash(df: DataFrame, salt: int):
    cols = [hashable(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    h = F.xxhash64(F.lit(salt), *cols)
    return F.pmod(h, F.lit(PRIME)).cast("decimal(20,0)")


def hash_total(side: int, name: str) -> Column:
    """The sum of the row hashes ``name`` of one side, 0 without rows. A sum
    too large for its type raises, as it must not pass for an empty side."""
    own = F.col(SIDE) == side
    overflow = F.raise_error(F.lit("the sum of row hashes overflows")).cast("decimal(38,0)")
    return F.when(F.count_if(own) == 0, F.lit(0)).otherwise(F.coalesce(F.sum(F.when(own, F.col(name))), overflow))


def fingerprints(expected: DataFrame, actual: DataFrame, salts: tuple[int, int] | None = None) -> DataFrame:
    """One row: ``expected_rows, actual_rows, expected_f1, actual_f1,
    expected_f2, actual_f2`` (decimal sums reduced mod p)."""
    s1, s2 = salts or (secrets.randbits(62), secrets.randbits(62))
    cols = lambda df: [_row_hash(df, s1).alias("h1"), _row_hash(df, s2).alias("h2")]
    u = tag_sides(expected.select(*cols(expected)), actual.select(*cols(actual)), ["h1", "h2"])
    s = F.col(SIDE)
    agg = u.agg(
        F.count_if(s == 0).cast("bigint").alias("expected_rows"),
        F.count_if(s == 1).cast("bigint").alias("actual_rows"),
        hash_total(0, "h1").alias("e1"),
        hash_total(1, "h1").alias("a1"),
        hash_total(0, "h2").alias("e2"),
        hash_total(1, "h2").alias("a2"),
    )
    p = F.lit(PRIME).cast("decimal(20,0)")
    return agg.select(
        "expected_rows",
        "actual_rows",
        F.pmod(F.col("e1"), p).alias("expected_f1"),
        F.pmod(F.col("a1"), p).alias("actual_f1"),
        F.pmod(F.col("e2"), p).alias("expected_f2"),
        F.pmod(F.col("a2"), p).alias("actual_f2"),
    )


def fingerprint_compare(expected: DataFrame, actual: DataFrame, salts: tuple[int, int] | None = None) -> DataFrame:
    """One row: ``expected_rows, actual_rows, same``. ``same`` is true
    whenever the tables are equal as bags, false when the counts differ, and
    false for different bags except with negligible probability."""
    f = fingerprints(expected, actual, salts)
    same = (
        (F.col("expected_rows") == F.col("actual_rows"))
        & (F.col("expected_f1") == F.col("actual_f1"))
        & (F.col("expected_f2") == F.col("actual_f2"))
    )
    return f.select("expected_rows", "actual_rows", same.alias("same"))
