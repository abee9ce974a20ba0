"""Maximum one-to-one matching of expected to actual rows within tolerance.

Rank pairing can miss a valid matching when several measures are compared
(one row sorted first by one measure may only fit a row sorted later). This
operator finds, per group, the largest set of disjoint (expected, actual)
pairs where the match columns are equal (null-safe) and every measure is
within tolerance.

Plan: rows are reduced map-side to distinct (group, match values, measure
values, side) with a copy count, so repeated rows cost nothing. Rows can only
pair when their match values are equal, so each (group, match values) is an
independent component; components are solved in parallel by
``applyInPandas``, by one sweep where rows differ in a single measure and as a
max-flow problem otherwise (copies are capacities), and the matched counts are
summed per group. Only the component's distinct values
reach Python.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections import deque
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.functions.values import check_tolerance, is_fractional
from tablerecon.operators.counts import SIDE, tag_sides

try:
    # Ship the per-component solver with the task, so executors need not
    # have this package installed.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except Exception:
    pass


def _max_flow(left: list[int], right: list[int], edges: list[tuple[int, int]]) -> int:
    """Max flow from a source to a sink through left nodes (capacities
    ``left``), unbounded middle edges and right nodes (capacities ``right``)."""
    n_l, n_r = len(left), len(right)
    s, t = n_l + n_r, n_l + n_r + 1
    graph: list[list[int]] = [[] for _ in range(n_l + n_r + 2)]
    to, cap = [], []

    def add(u: int, v: int, c: int) -> None:
        graph[u].append(len(to))
        to.append(v)
        cap.append(c)
        graph[v].append(len(to))
        to.append(u)
        cap.append(0)

    big = sum(left) + 1
    for i, c in enumerate(left):
        add(s, i, c)
    for j, c in enumerate(right):
        add(n_l + j, t, c)
    for i, j in edges:
        add(i, n_l + j, big)
    flow = 0
    while True:
        level = [-1] * len(graph)
        level[s] = 0
        q = deque([s])
        while q:
            u = q.popleft()
            for e in graph[u]:
                if cap[e] > 0 and level[to[e]] < 0:
                    level[to[e]] = level[u] + 1
                    q.append(to[e])
        if level[t] < 0:
            return flow
        it = [0] * len(graph)

        def push() -> int:
            """Send flow along one path of rising levels; 0 if none is left."""
            path, u = [], s
            while u != t:
                while it[u] < len(graph[u]):
                    e = graph[u][it[u]]
                    if cap[e] > 0 and level[to[e]] == level[u] + 1:
                        path.append(e)
                        u = to[e]
                        break
                    it[u] += 1
                else:
                    if not path:
                        return 0
                    u = to[path.pop() ^ 1]
                    it[u] += 1
            f = min(cap[e] for e in path)
            for e in path:
                cap[e] -= f
                cap[e ^ 1] += f
            return f

        while True:
            f = push()
            if not f:
                break
            flow += f


def _measure_cols(df: DataFrame, measures: list[str], tolerance: float):
    """Per measure: a null flag, a NaN flag and an exactly comparable value
    (unscaled decimal(38,0) for integers and decimals, the double otherwise)."""
    cols, specs = [], []
    for i, m in enumerate(measures):
        dt = df.schema[m].dataType
        c = F.col(f"`{m}`")
        cols.append(c.isNull().alias(f"__n{i}"))
        if is_fractional(dt):
            cols.append(F.coalesce(F.isnan(c), F.lit(False)).alias(f"__x{i}"))
            cols.append(c.cast("double").alias(f"__v{i}"))
            specs.append(("double", tolerance))
        else:
            scale = dt.scale if isinstance(dt, T.DecimalType) else 0
            cols.append(F.lit(False).alias(f"__x{i}"))
            unscaled = (c * F.lit(10**scale)).cast(T.DecimalType(38, 0)) if scale else c.cast(T.DecimalType(38, 0))
            cols.append(unscaled.alias(f"__v{i}"))
            bound = (Decimal(repr(tolerance)) * (Decimal(10) ** scale)).to_integral_value(rounding="ROUND_FLOOR")
            specs.append(("exact", int(bound)))
    return cols, specs


def _compatible_expr(e, a, specs) -> "F.Column":
    """Spark expression: the expected and actual value structs may pair."""
    ok = F.lit(True)
    for i, (kind, bound) in enumerate(specs):
        ne, na = e[f"__n{i}"], a[f"__n{i}"]
        ve, va = e[f"__v{i}"], a[f"__v{i}"]
        if kind == "double":
            xe, xa = e[f"__x{i}"], a[f"__x{i}"]
            near = (ve == va) | (F.abs(ve - va) <= F.lit(float(bound)))
            cond = F.when(ne | na, ne & na).when(xe | xa, xe & xa).otherwise(F.coalesce(near, F.lit(False)))
        else:
            near = F.abs(F.try_subtract(ve, va)) <= F.lit(bound).cast(T.DecimalType(38, 0))
            cond = F.when(ne | na, ne & na).otherwise(F.coalesce(near, F.lit(False)))
        ok = ok & cond
    return ok


def max_matching(
    expected: DataFrame,
    actual: DataFrame,
    group: str,
    match: list[str],
    measures: list[str],
    tolerance: float = 0.01,
) -> DataFrame:
    """``<group>, expected_rows, actual_rows, matched`` for every value of the
    group column on either side; matched is the size of a maximum matching.

    A component (group and match values) with at most one distinct value per
    side is decided by a Spark expression: min(copies) if the two values may
    pair, else 0. Only components with several distinct values on a side,
    where the answer is combinatorial, go to Python, bucketed by a hash of
    the component so that one call solves many."""
    tol = check_tolerance(tolerance)
    ecols, specs = _measure_cols(expected, measures, tol)
    acols, _ = _measure_cols(actual, measures, tol)
    keys = [F.col(f"`{group}`").alias("__g")] + [F.col(f"`{m}`").alias(f"__m{i}") for i, m in enumerate(match)]
    names = ["__g"] + [f"__m{i}" for i in range(len(match))]
    vals = [c for i in range(len(measures)) for c in (f"__n{i}", f"__x{i}", f"__v{i}")]
    u = tag_sides(expected.select(*keys, *ecols), actual.select(*keys, *acols), names + vals)
    distinct = u.groupBy(*names, *vals, SIDE).agg(F.count(F.lit(1)).alias("__c"))
    if specs:
        # Rows pair only when the first measure is within tolerance, so a
        # component splits wherever its sorted distinct values of that
        # measure jump by more than the tolerance (NULL and NaN values form
        # their own parts). The window sorts distinct values only.
        kind, bound = specs[0]
        v0 = F.col("__v0")
        special = F.when(F.col("__n0"), F.lit(-1)).when(F.col("__x0"), F.lit(-2))
        last = F.lag(v0).over(Window.partitionBy(*names, special.alias("__sp")).orderBy(v0))
        # Equal infinite values are 0 apart, though their difference is NaN.
        step = F.when(v0 != last, v0 - last)
        gap = F.when(special.isNull() & (step > F.lit(bound if kind == "double" else Decimal(bound))), 1).otherwise(0)
        w_run = Window.partitionBy(*names, special.alias("__sp")).orderBy(v0).rowsBetween(Window.unboundedPreceding, 0)
        distinct = distinct.withColumn("__gap", gap).withColumn(
            "__cl", F.coalesce(special, F.sum("__gap").over(w_run))
        ).drop("__gap")
        names = names + ["__cl"]

    s = F.col(SIDE)
    row = F.struct(*[F.col(v) for v in vals], F.col("__c"))
    comp = distinct.groupBy(*names).agg(
        F.count_if(s == 0).alias("__de"),
        F.count_if(s == 1).alias("__da"),
        F.first(F.when(s == 0, row), ignorenulls=True).alias("__e"),
        F.first(F.when(s == 1, row), ignorenulls=True).alias("__a"),
        F.sum(F.when(s == 0, F.col("__c")).otherwise(0)).cast("bigint").alias("expected_rows"),
        F.sum(F.when(s == 1, F.col("__c")).otherwise(0)).cast("bigint").alias("actual_rows"),
    )
    simple = (F.col("__de") <= 1) & (F.col("__da") <= 1)
    both = (F.col("__de") > 0) & (F.col("__da") > 0)
    easy = F.when(
        both & _compatible_expr(F.col("__e"), F.col("__a"), specs), F.least(F.col("__e.__c"), F.col("__a.__c"))
    ).otherwise(F.lit(0))
    decided = comp.select(
        "__g", "expected_rows", "actual_rows", F.when(simple, easy).cast("bigint").alias("__matched"), (~simple & both).alias("__hard")
    )

    hard_keys = comp.filter(~simple & both).select(*[F.col(n).alias(f"__h{i}") for i, n in enumerate(names)])
    cond = F.lit(True)
    for i, n in enumerate(names):
        cond = cond & distinct[n].eqNullSafe(hard_keys[f"__h{i}"])
    hard_rows = distinct.join(hard_keys, cond, "left_semi")
    buckets = max(1, int(expected.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")) * 4)
    bucketed = hard_rows.withColumn("__b", F.pmod(F.xxhash64(*[F.col(n) for n in names]), F.lit(buckets)))

    def compatible(a, b) -> bool:
        for i, (kind, bound) in enumerate(specs):
            na, nb = a[f"__n{i}"], b[f"__n{i}"]
            if na or nb:
                if not (na and nb):
                    return False
                continue
            if kind == "double":
                xa, xb = a[f"__x{i}"], b[f"__x{i}"]
                if xa or xb:
                    if not (xa and xb):
                        return False
                    continue
                va, vb = a[f"__v{i}"], b[f"__v{i}"]
                if not (va == vb or abs(va - vb) <= bound):
                    return False
            else:
                if abs(int(a[f"__v{i}"]) - int(b[f"__v{i}"])) > bound:
                    return False
        return True

    def candidate_edges(e: list, a: list, ei: list[int], ai: list[int], dim: int) -> list[tuple[int, int]]:
        """Compatible (expected, actual) index pairs among ``ei`` x ``ai``,
        found through sorted values of measure ``dim`` (binary search on the
        tolerance window) instead of testing every pair. NULL and NaN values
        of that measure only meet each other and are split on the next one."""
        if not ei or not ai:
            return []
        if dim == len(specs):
            # Equal in every measure, and distinct values: at most one each.
            return [(i, j) for i in ei for j in ai if compatible(e[i], a[j])]
        kind, bound = specs[dim]

        def bucket(r):
            if r[f"__n{dim}"]:
                return "null"
            if kind == "double" and r[f"__x{dim}"]:
                return "nan"
            return "num"

        eb, ab = {}, {}
        for i in ei:
            eb.setdefault(bucket(e[i]), []).append(i)
        for j in ai:
            ab.setdefault(bucket(a[j]), []).append(j)
        out = []
        for special in ("null", "nan"):
            out += candidate_edges(e, a, eb.get(special, []), ab.get(special, []), dim + 1)
        en, an = eb.get("num", []), ab.get("num", [])
        if en and an:
            val = (lambda r: r[f"__v{dim}"]) if kind == "double" else (lambda r: int(r[f"__v{dim}"]))
            an = sorted(an, key=lambda j: val(a[j]))
            keys_a = [val(a[j]) for j in an]
            for i in en:
                v = val(e[i])
                # A slightly wider window for doubles: rounding of v +- bound
                # must not drop a candidate; compatible() decides exactly.
                slack = (abs(v) + bound) * 1e-9 if kind == "double" else 0
                lo = bisect_left(keys_a, v - bound - slack)
                hi = bisect_right(keys_a, v + bound + slack)
                for j in an[lo:hi]:
                    if compatible(e[i], a[j]):
                        out.append((i, j))
        return out

    def sweep(part: pd.DataFrame) -> int | None:
        """The matching of a part whose rows differ in one measure at most;
        None otherwise. Going up both sorted sides and pairing whatever fits
        is best there, without a list of the pairs that could be."""
        columns = [[f"__n{i}", f"__x{i}", f"__v{i}"] for i in range(len(specs))]
        varying = [i for i, c in enumerate(columns) if len(part[c].drop_duplicates()) > 1]
        if len(varying) > 1 or not specs:
            return None
        i = varying[0] if varying else 0
        sides = []
        for side in (0, 1):
            rows = part[part[SIDE] == side]
            # NaN and null pair among themselves only, so they follow the numbers.
            values = [(2, 0) if n else (1, 0) if x else (0, v) for n, x, v in zip(*(rows[c] for c in columns[i]))]
            sides.append(sorted(zip(values, map(int, rows["__c"]))))
        (left, right), bound, matched = sides, specs[i][1], 0
        at, to = 0, 0
        free = [left[0][1] if left else 0, right[0][1] if right else 0]
        while at < len(left) and to < len(right):
            a, b = left[at][0], right[to][0]
            if a == b or (a[0] == b[0] and abs(a[1] - b[1]) <= bound):
                paired = min(free)
                matched += paired
                free = [free[0] - paired, free[1] - paired]
                done = [not free[0], not free[1]]
            else:
                done = [a < b, b < a]
            if done[0]:
                at += 1
                free[0] = left[at][1] if at < len(left) else 0
            if done[1]:
                to += 1
                free[1] = right[to][1] if to < len(right) else 0
        return matched

    def solve_many(pdf: pd.DataFrame) -> pd.DataFrame:
        out_g, out_m = [], []
        for _, part in pdf.groupby(names, dropna=False, sort=False):
            m = sweep(part)
            if m is None:
                e = part[part[SIDE] == 0].to_dict("records")
                a = part[part[SIDE] == 1].to_dict("records")
                edges = candidate_edges(e, a, list(range(len(e))), list(range(len(a))), 0)
                m = _max_flow([int(x["__c"]) for x in e], [int(y["__c"]) for y in a], edges) if edges else 0
            out_g.append(part["__g"].iloc[0])
            out_m.append(int(m))
        return pd.DataFrame({"__g": out_g, "__matched": out_m})

    gtype = expected.schema[group].dataType
    out_schema = T.StructType([T.StructField("__g", gtype), T.StructField("__matched", T.LongType())])
    solved = bucketed.groupBy("__b").applyInPandas(solve_many, out_schema)

    per_group = decided.groupBy("__g").agg(
        F.sum("expected_rows").cast("bigint").alias("expected_rows"),
        F.sum("actual_rows").cast("bigint").alias("actual_rows"),
        F.sum("__matched").alias("__easy"),
    )
    hard = solved.groupBy("__g").agg(F.sum("__matched").alias("__hard"))
    j = per_group.join(hard, per_group["__g"].eqNullSafe(hard["__g"]), "left").drop(hard["__g"])
    return j.select(
        F.col("__g").alias(group),
        "expected_rows",
        "actual_rows",
        (F.coalesce(F.col("__easy"), F.lit(0)) + F.coalesce(F.col("__hard"), F.lit(0))).cast("bigint").alias("matched"),
    )
