"""What failing rows have in common, and which columns to repair first.

Both work on the output of a keyed comparison
(:func:`tablerecon.operators.tolerance.compare_with_tolerance`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.operators.tolerance import MISMATCH
from tablerecon.workspace import fresh_path

#: Repair sets are weighed for every subset of the failing columns, so their
#: number bounds the driver's memory (2^22 counts take 32 MB).
MAX_FAILING_COLUMNS = 22


def hot_slices(rows: DataFrame, attributes: Sequence[str], failing: str, min_rows: int = 30, factor: int = 3, max_attributes: int = 3) -> DataFrame:
    """Attribute values, alone or combined, under which rows fail far more often.

    A slice fixes up to ``max_attributes`` attributes to one value each; null
    is a value. It is hot with at least ``min_rows`` rows, some of which fail
    (boolean column ``failing``), and at least ``factor`` times the failing
    share of all rows. A hot slice within another hot slice is left out.

    Returns ``attributes`` (names of the fixed ones), one column for each
    attribute (null where it is not fixed), ``rows`` and ``failing``. All
    slices are counted in one aggregation; those large enough are stored in
    the checkpoint folder when this is called.
    """
    names = list(attributes)
    bit = {name: 1 << i for i, name in enumerate(names)}
    fixed_sets = [s for size in range(max_attributes + 1) for s in combinations(names, size)]
    slim = rows.select(*[F.col(f"`{a}`").alias(f"a{i}") for i, a in enumerate(names)], F.col(f"`{failing}`").alias("failed"))
    slots = [f"a{i}" for i in range(len(names))]
    free = sum((F.grouping(slot).cast("int") * bit[name] for slot, name in zip(slots, names)), F.lit(0))
    counted = slim.groupingSets([[slots[names.index(a)] for a in s] for s in fixed_sets], *slots).agg(
        (F.lit((1 << len(names)) - 1) - free).alias("fixed"), F.count("*").alias("rows"), F.count_if("failed").alias("failing")
    )
    path = fresh_path(rows.sparkSession, "hot_slices")
    counted.filter((F.col("rows") >= min_rows) & (F.col("failing") > 0)).write.parquet(path)
    large = rows.sparkSession.read.schema(counted.schema).parquet(path)
    whole = large.filter("fixed = 0").first()
    exact = lambda column, n: F.col(column).cast("decimal(19,0)") * F.lit(n).cast("decimal(19,0)")
    least = exact("rows", whole["failing"] * factor) if whole else F.lit(None)
    hot = large.filter((F.col("fixed") > 0) & (exact("failing", whole["rows"] if whole else 0) >= least))

    masks = {sum(bit[a] for a in s): s for s in fixed_sets if s}
    inner = {m: [sum(bit[a] for a in part) for size in range(1, len(s)) for part in combinations(s, size)] for m, s in masks.items()}
    parts = reduce(lambda other, m: F.when(F.col("fixed") == m, F.array(*map(F.lit, inner[m]))).otherwise(other), [m for m in inner if inner[m]], F.array().cast("array<int>"))
    wider = hot.select("*", F.explode(parts).alias("part"))
    known = hot.select(F.col("fixed").alias("k"), *[F.col(s).alias(f"k{s}") for s in slots])
    kept_value = lambda slot, name: F.when(F.col("part").bitwiseAND(bit[name]) > 0, F.col(slot))
    same = [kept_value(s, n).eqNullSafe(F.col(f"k{s}")) for s, n in zip(slots, names)]
    covered = wider.join(known, reduce(Column.__and__, same, F.col("part") == F.col("k")), "left_semi").select(F.col("fixed").alias("c"), *[F.col(s).alias(f"c{s}") for s in slots])
    alone = hot.join(covered, reduce(Column.__and__, [F.col(s).eqNullSafe(F.col(f"c{s}")) for s in slots], F.col("fixed") == F.col("c")), "left_anti")
    listed = F.filter(F.array(*[F.when(F.col("fixed").bitwiseAND(bit[n]) > 0, F.lit(n)) for n in names]), lambda n: n.isNotNull())
    return alone.select(listed.alias("attributes"), *[F.col(s).alias(n) for s, n in zip(slots, names)], "rows", "failing")


def repair_priorities(comparison: DataFrame, columns: Sequence[str], status_col: str = "status") -> DataFrame:
    """For each number of columns, the set whose repair heals the most rows.

    A mismatch is healed when all its failing columns are in the set. Returns
    ``size`` (1 to the number of columns that fail anywhere), ``columns`` in
    the given order, ``healed`` and ``remaining`` mismatches. Ties go to the
    set with the earlier columns. Without mismatches there are no rows.

    Spark counts the mismatches of each combination of failing columns; only
    these counts reach the driver, which weighs every set exactly.
    """
    failed = F.array(*[F.when(~F.col(f"`{c}_equal`"), F.lit(i)) for i, c in enumerate(columns)])
    groups = (
        comparison.filter(F.col(status_col) == MISMATCH)
        .groupBy(F.filter(failed, lambda i: i.isNotNull()).alias("failed")).agg(F.count("*").alias("n"))
    )
    used = [r[0] for r in groups.select(F.explode("failed").alias("c")).distinct().orderBy("c").collect()]
    schema = "size int, columns array<string>, healed bigint, remaining bigint"
    if len(used) > MAX_FAILING_COLUMNS:
        raise ValueError(f"{len(used)} columns fail; at most {MAX_FAILING_COLUMNS} can be weighed against each other")
    # The first column has the highest bit: of two sets of one size, the one
    # with the earlier columns is the larger number.
    bit = {c: 1 << (len(used) - 1 - i) for i, c in enumerate(used)}
    healed = np.zeros(1 << len(used), dtype=np.int64)
    for r in groups.toLocalIterator():
        healed[sum(bit[c] for c in r["failed"])] += r["n"]
    total = int(healed.sum())
    for b in bit.values():
        halves = healed.reshape(-1, 2, b)
        halves[:, 1] += halves[:, 0]
    sizes = np.bitwise_count(np.arange(len(healed)))
    rows = []
    for size in range(1, len(used) + 1):
        sets = np.flatnonzero(sizes == size)
        best = int(sets[healed[sets] == healed[sets].max()][-1])
        rows.append((size, [columns[c] for c in used if best & bit[c]], int(healed[best]), total - int(healed[best])))
    return comparison.sparkSession.createDataFrame(rows, schema)
