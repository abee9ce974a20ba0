"""Link the records of two tables that share no ids by what they say.

Pairs are never listed. Two records agree on a set of attributes when both
fall into the group of its values, and a pair that agrees on exactly ``n``
attributes meets in exactly one group of ``n``. So group sizes alone tell how
many partners a record has at its best level.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def link_records(expected: DataFrame, actual: DataFrame, key: str, evidence: Sequence[tuple[Column, Column]], least: int) -> DataFrame:
    """Link the records that agree best, and with no other as well.

    ``evidence`` holds an expression on each side per attribute; equal
    non-null values agree (as text, so both should have one type). A pair is
    linked if it agrees on at least ``least`` attributes and every other pair
    of either record on fewer than it does. Rows that share ``key`` are copies.

    Returns ``expected_<key>``, ``actual_<key>``, ``agreeing`` and ``status``:
    ``linked``; or one row for a record alone, ``unclear`` if some pair of it
    has ``least`` agreements and ``unmatched`` otherwise.
    """
    sets = [s for size in range(least, len(evidence) + 1) for s in combinations(range(len(evidence)), size)]
    sides = []
    for side, df in enumerate((expected, actual)):
        values = [pair[side].cast("string").alias(f"v{i}") for i, pair in enumerate(evidence)]
        sides.append(df.dropDuplicates([key]).select(F.lit(side).alias("side"), F.col(f"`{key}`").alias("id"), *values))
    records = sides[0].unionByName(sides[1])
    groups = []
    for n, s in enumerate(sets):
        values = F.array(*[F.col(f"v{i}") for i in s])
        group = F.struct(F.lit(len(s)).alias("level"), F.lit(n).alias("set"), values.alias("values"))
        groups.append(F.when(F.forall(values, lambda v: v.isNotNull()), group))
    entries = records.select("side", "id", F.explode(F.filter(F.array(*groups), lambda g: g.isNotNull())).alias("g")).select("side", "id", "g.*")
    # Seen from either side: how many records the other side has, and one of them.
    on = [F.col("side") == side for side in (0, 1)]
    met = entries.groupBy("level", "set", "values").agg(
        F.count_if(on[0]).alias("n0"), F.count_if(on[1]).alias("n1"), F.min(F.when(on[0], F.col("id"))).alias("id0"), F.min(F.when(on[1], F.col("id"))).alias("id1")
    )
    met = met.filter("n0 > 0 and n1 > 0")
    other = lambda name: F.when(F.col("side") == 0, F.col(f"{name}1")).otherwise(F.col(f"{name}0"))
    levels = (
        entries.join(met, ["level", "set", "values"])
        .groupBy("side", "id", "level").agg(F.sum(other("n")).alias("partners"), F.min(other("id")).alias("partner"))
        .groupBy("side", "id").agg(F.max(F.struct("level", "partners", "partner")).alias("best"))
    )
    standing = records.select("side", "id").join(levels, ["side", "id"], "left").select("side", "id", "best.*")
    # Two records that are each other's only best partner share this name.
    only = F.col("partners") == 1
    first, second = (F.when(F.col("side") == s, F.col("id")).otherwise(F.col("partner")) for s in (0, 1))
    name = F.when(only, F.struct(first.alias("e"), second.alias("a"), F.lit(-1).alias("side"), "level"))
    alone = F.struct(F.when(F.col("side") == 0, F.col("id")).alias("e"), F.when(F.col("side") == 1, F.col("id")).alias("a"), "side", F.lit(0).alias("level"))
    paired = standing.groupBy(F.coalesce(name, alone).alias("pair")).agg(
        F.count("*").alias("n"), F.any_value("side").alias("side"), F.any_value("id").alias("id"), F.any_value("level").alias("level")
    )
    linked = F.col("n") == 2
    return paired.select(
        F.when(linked, F.col("pair.e")).when(F.col("side") == 0, F.col("id")).alias(f"expected_{key}"),
        F.when(linked, F.col("pair.a")).when(F.col("side") == 1, F.col("id")).alias(f"actual_{key}"),
        F.when(linked, F.col("level")).alias("agreeing"),
        F.when(linked, "linked").when(F.col("level").isNotNull(), "unclear").otherwise("unmatched").alias("status"),
    )
