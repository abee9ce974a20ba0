"""Rank pairing for keys that repeat too often for one task.

A window partitioned by the key sorts each key's rows in one task; a key that
holds a third of the table would put a third of the table there. This plan
spreads every key over as many tasks as its rows need:

1. Rows are range partitioned by key, side and pairing order, with a random
   number last, so that even equal rows can be cut apart. The partitioned rows
   are stored in the shared checkpoint folder, so all later steps see the same
   cuts, also after an executor is lost.
2. Rows are numbered within their range partition, key and side.
3. A key and side that reach into a partition from earlier ones need an
   offset: the number of their rows there. Only the first key and side of a
   partition can do so, which bounds the broadcast table of offsets to one row
   for each partition.
4. The sides meet in an aggregate on (key, rank), which spreads the pairs of a
   frequent key over all tasks.

The cuts decide where rows are numbered, never which rows pair, so results
equal those of the plan with one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerecon.workspace import fresh_path

SEED = 1729
_PART = "__tr_part"
_TIE = "__tr_tie"


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_path(df.sparkSession, "ranked")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _renamed(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    names = [f"{c}_at" for c in cols]
    return df.select(*[F.col(c).alias(n) for c, n in zip(cols, names)], *[c for c in df.columns if c not in cols]), names


def _same(cols: list[str], names: list[str]) -> Column:
    cond = F.lit(True)
    for c, n in zip(cols, names):
        cond = cond & F.col(c).eqNullSafe(F.col(n))
    return cond


def rank_spread(rows: DataFrame, groups: list[str], order: list[Column], rank: str) -> DataFrame:
    """``rows`` with a column ``rank``: 1, 2, ... within each combination of
    the ``groups`` columns (null-safe), by ``order``. The rows are stored when
    this is called."""
    ranged = rows.withColumn(_TIE, F.rand(SEED)).repartitionByRange(*[F.col(g) for g in groups], *order, F.col(_TIE))
    placed = _stored(ranged.drop(_TIE).withColumn(_PART, F.spark_partition_id()))

    first = placed.groupBy(_PART).agg(F.min(F.struct(*groups)).alias("at")).select("at.*").distinct()
    first, names = _renamed(first, groups)
    sizes = (
        placed.select(*groups, _PART).join(F.broadcast(first), _same(groups, names), "left_semi")
        .groupBy(*groups, _PART).agg(F.count(F.lit(1)).alias("__tr_size"))
    )
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__tr_offset", F.sum("__tr_size").over(before)).drop("__tr_size").filter("__tr_offset > 0")
    offsets, names = _renamed(offsets, [*groups, _PART])

    local = F.row_number().over(Window.partitionBy(*groups, _PART).orderBy(*order))
    numbered = placed.withColumn(rank, local).join(F.broadcast(offsets), _same([*groups, _PART], names), "left")
    return numbered.select(*rows.columns, (F.col(rank) + F.coalesce("__tr_offset", F.lit(0))).cast("int").alias(rank))
