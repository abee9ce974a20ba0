"""Draft a validation plan for tables that nobody has described."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.plans.key_search import candidate_keys
from tablerecon.sources.tables import TableResolver

DRAFT_SCHEMA = (
    "process_name string, step int, dataset string, table_name string, expected_table string, actual_table string, "
    "tolerance double, key_columns array<string>, enabled boolean"
)


def best_key(expected: DataFrame, actual: DataFrame) -> list[str] | None:
    """The key of up to three integer, text or date columns that pairs the
    most records; None if no set identifies both tables. Ties go to fewer
    columns, then to earlier ones.

    Only minimal keys are weighed: a further column can only part records
    that a key has paired."""
    keys = [r["key_columns"] for r in candidate_keys(expected, actual, types=(T.StringType, T.DateType)).collect()]
    if len(keys) < 2:
        return keys[0] if keys else None
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("key"), F.array(*[F.col(f"`{c}`").cast("string") for c in k]).alias("values")) for i, k in enumerate(keys)]))
    sides = expected.select(F.lit(1).alias("side"), values.alias("k")).union(actual.select(F.lit(2), values))
    met = sides.groupBy("k").agg(F.bit_or("side").alias("sides")).filter("sides = 3")
    paired = {r["key"]: r["count"] for r in met.groupBy(F.col("k.key").alias("key")).count().collect()}
    place = {c: i for i, c in enumerate(expected.columns)}
    return min(enumerate(keys), key=lambda k: (-paired.get(k[0], 0), len(k[1]), [place[c] for c in k[1]]))[1]


def draft_plan(
    spark: SparkSession,
    resolver: TableResolver,
    tables: Iterable[str],
    path: str,
    process_name: str = "draft",
    expected_suffix: str = "_legacy",
    actual_suffix: str = "_rebuilt",
) -> DataFrame:
    """Pair ``tables`` by name, choose their keys and store the plan in the new
    folder ``path``, in the form that the batch validation runs.

    Steps follow the names without their suffix. A table without a partner
    has a row that is not enabled; names with neither suffix are left out."""
    names = set(tables)
    stems = {n.removesuffix(s) for n in names for s in (expected_suffix, actual_suffix) if n.endswith(s)}
    rows = []
    for step, stem in enumerate(sorted(stems), 1):
        pair = [n if n in names else None for n in (stem + expected_suffix, stem + actual_suffix)]
        key = best_key(*map(resolver.read, pair)) if all(pair) else None
        rows.append((process_name, step, None, stem, *pair, None, key, all(map(bool, pair))))
    spark.createDataFrame(rows, DRAFT_SCHEMA).coalesce(1).write.parquet(path)
    return spark.read.schema(DRAFT_SCHEMA).parquet(path)
