"""Keyed comparison within a numeric tolerance.

Rows of the two sides are paired one to one: within each key, each side's
rows are numbered 1, 2, ... in a fixed order (``pair_rank``), and rows with
the same key and rank form a pair. A key with m expected and n actual rows
gives max(m, n) comparison rows, so the output is bounded by the input, unlike
an all-pairs join whose output is quadratic in the size of a key group.

Plan: both sides are tagged and unioned (no data movement), one window
partitioned by the key numbers the rows of each side, and an aggregate on
(key, rank) joins the two sides of each pair. The window's hash partitioning
on the key already satisfies the aggregate, so the whole comparison costs a
single shuffle. Where keys may repeat too often for one task, the caller asks
for the plan of :mod:`tablerecon.operators.skew`, which spreads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.functions.columns import infer_keys
from tablerecon.functions.values import canonical, check_tolerance, restore, same_value, within

MATCH = "match"
MISMATCH = "mismatch"
ONLY_EXPECTED = "only_expected"
ONLY_ACTUAL = "only_actual"
STATUSES = (MATCH, MISMATCH, ONLY_EXPECTED, ONLY_ACTUAL)

_S = "__tr_s"
_RANK = "__tr_rank"
_E = "__tr_e"
_A = "__tr_a"


def order_struct(row: Column, fields: list[T.StructField]) -> Column:
    """A struct whose natural ascending order is the pairing order: each value
    ascending, NaN above every number, NULL last (a null flag precedes each
    value, so the struct's own null-first rule never applies to values)."""
    parts = []
    for i, f in enumerate(fields):
        v = canonical(row[f.name], f.dataType)
        parts.append(v.isNull().alias(f"n{i}"))
        parts.append(v.alias(f"v{i}"))
    if not parts:
        return F.struct(F.lit(0).alias("z"))
    return F.struct(*parts)


def pair_by_rank(
    expected: DataFrame,
    actual: DataFrame,
    keys: list[str],
    values: list[str],
    order: list[str],
    spread_keys: bool = False,
) -> DataFrame:
    """Pair rows one to one within each key by rank.

    Returns ``__tr_k<i>`` (canonical key values), ``__tr_rank`` (1-based),
    ``__tr_e`` and ``__tr_a``: structs of the ``values`` columns of the
    expected and actual row of the pair, NULL when that side has no row.
    ``order`` (a subset of ``values``) numbers each side's rows. Keys compare
    null-safe (NULL groups with NULL, NaN with NaN).

    With ``spread_keys`` the rows of one key are ranked in several tasks, for
    keys that hold a large share of a table."""
    efields = {f.name: f for f in expected.schema.fields}
    afields = {f.name: f for f in actual.schema.fields}
    for k in keys:
        if k not in efields or k not in afields:
            raise ValueError(f"key column {k!r} is missing on one side")
        if efields[k].dataType != afields[k].dataType:
            raise ValueError(
                f"key column {k!r} has type {efields[k].dataType.simpleString()} on the expected side "
                f"and {afields[k].dataType.simpleString()} on the actual side"
            )
    for v in values:
        if v not in efields or v not in afields:
            raise ValueError(f"compared column {v!r} is missing on one side")
    kcols = [f"__tr_k{i}" for i in range(len(keys))] or ["__tr_k0"]

    # Each side keeps its own struct, since a column's type may differ between
    # the sides (a decimal against a double, say).
    structs = [T.StructType([T.StructField(f"v{j}", fields[v].dataType) for j, v in enumerate(values)]) for fields in (efields, afields)]

    def prep(df: DataFrame, fields: dict, side: int) -> DataFrame:
        ks = [canonical(F.col(f"`{k}`"), fields[k].dataType).alias(kc) for k, kc in zip(keys, kcols)]
        if not keys:
            # No key: one group holding every row, under a constant key so
            # that every join stays an equi-join.
            ks = [F.lit(0).alias(kcols[0])]
        rows = [F.lit(None).cast(s) for s in structs]
        rows[side] = F.struct(*[F.col(f"`{v}`").alias(f"v{j}") for j, v in enumerate(values)])
        return df.select(*ks, F.lit(side).alias(_S), rows[0].alias(_E), rows[1].alias(_A))

    u = prep(expected, efields, 0).unionByName(prep(actual, afields, 1))
    idx = {v: j for j, v in enumerate(values)}
    e_order, a_order = ([T.StructField(f"v{idx[o]}", fields[o].dataType) for o in order] for fields in (efields, afields))
    if [f.dataType for f in e_order] == [f.dataType for f in a_order]:
        pair_order = [order_struct(F.when(F.col(_S) == 0, F.col(_E)).otherwise(F.col(_A)), e_order)]
    else:
        # The other side's struct is NULL and so the same for all rows of a side.
        pair_order = [order_struct(F.col(_E), e_order), order_struct(F.col(_A), a_order)]
    if spread_keys:
        from tablerecon.operators.skew import rank_spread

        ranked = rank_spread(u, [*kcols, _S], pair_order, _RANK)
    else:
        ranked = _rank_by_key(u, kcols, pair_order)
    # Each (key, rank) holds at most one row of a side. Rows partitioned by
    # the key need no further shuffle for this.
    return ranked.groupBy(*kcols, _RANK).agg(
        F.first(_E, ignorenulls=True).alias(_E), F.first(_A, ignorenulls=True).alias(_A)
    )


def _rank_by_key(u: DataFrame, kcols: list[str], pair_order: list[Column]) -> DataFrame:
    """Number each side's rows within each key. Partitioning by the key first
    keeps the sort columns, copies of the values, out of the shuffle."""
    w = Window.partitionBy(*kcols).orderBy(F.col(_S).asc(), *pair_order)
    numbered = u.repartition(*kcols).select(
        "*",
        F.row_number().over(w).alias("__tr_rn"),
        F.sum(1 - F.col(_S)).over(Window.partitionBy(*kcols)).alias("__tr_ne"),
    )
    rn, ne = F.col("__tr_rn"), F.col("__tr_ne")
    return numbered.select(*kcols, _E, _A, F.when(F.col(_S) == 0, rn).otherwise(rn - ne).cast("int").alias(_RANK))


def compare_with_tolerance(
    expected: DataFrame,
    actual: DataFrame,
    tolerance: float = 0.01,
    keys: list[str] | None = None,
    compare: list[str] | None = None,
    carry: list[str] | None = None,
    order: list[str] | None = None,
    mapping: dict[str, str] | None = None,
    spread_keys: bool = False,
    status_col: str = "status",
    rank_col: str = "pair_rank",
) -> DataFrame:
    """Pair rows by key and rank and compare them column by column.

    - ``keys``: match keys; by default inferred (:func:`infer_keys`).
    - ``compare``: compared columns; by default every non-key column.
      Numbers agree when equal or |expected - actual| <= tolerance (exact for
      integers and decimals, in doubles for doubles); others when equal.
    - ``carry``: columns output from both sides without a flag.
    - ``order``: ranking order within a key; by default the compared then the
      carried columns, each ascending with NaN above numbers and NULL last.
    - ``mapping``: expected name -> actual name, for schemas that drifted.
    - ``spread_keys``: rank the rows of each key in several tasks. Choose it
      when one key may hold a large share of a table; it costs two more
      shuffles and stores the rows in the checkpoint folder when called.

    Output: the keys, ``pair_rank``, then ``<c>_expected``, ``<c>_actual``
    and ``<c>_equal`` per compared column (``_equal`` never NULL and false
    when a side is missing), ``<c>_expected``/``<c>_actual`` per carried
    column, and ``status``: ``only_expected``, ``only_actual``, ``match``
    (every flag true) or ``mismatch``."""
    tol = check_tolerance(tolerance)
    mapping = dict(mapping or {})
    if mapping:
        acols = []
        renamed = set(mapping.values())
        for f in actual.schema.fields:
            if f.name in renamed:
                continue
            acols.append(F.col(f"`{f.name}`"))
        for e_name, a_name in mapping.items():
            acols.append(F.col(f"`{a_name}`").alias(e_name))
        actual = actual.select(*acols)
    if keys is None:
        keys = infer_keys(expected.schema, tol)
    keys = list(keys)
    if compare is None:
        compare = [c for c in expected.columns if c not in keys]
    carry = [c for c in (carry or []) if c not in compare and c not in keys]
    values = list(compare) + carry
    if order is None:
        order = values
    out_names = {rank_col, status_col} | {f"{c}_{s}" for c in compare for s in ("expected", "actual", "equal")}
    out_names |= {f"{c}_{s}" for c in carry for s in ("expected", "actual")}
    clash = out_names & set(keys)
    if clash:
        raise ValueError(f"output column names {sorted(clash)} clash with key columns")

    efields = {f.name: f.dataType for f in expected.schema.fields}
    afields = {f.name: f.dataType for f in actual.schema.fields}
    paired = pair_by_rank(expected, actual, keys, values, order, spread_keys)

    e_present = F.col(_E).isNotNull()
    a_present = F.col(_A).isNotNull()
    both = e_present & a_present
    cols: list[Column] = []
    for i, k in enumerate(keys):
        cols.append(restore(F.col(f"__tr_k{i}"), efields[k]).alias(k))
    cols.append(F.col(_RANK).alias(rank_col))
    flags = []
    for j, c in enumerate(values):
        ev, av = F.col(_E)[f"v{j}"], F.col(_A)[f"v{j}"]
        cols.append(ev.alias(f"{c}_expected"))
        cols.append(av.alias(f"{c}_actual"))
        if c in compare:
            et, at = efields[c], afields[c]
            if isinstance(et, T.NumericType) and isinstance(at, T.NumericType):
                agree = within(ev, et, av, at, tol)
            else:
                if et != at:
                    agree = F.lit(False)
                else:
                    agree = same_value(ev, av, et)
            flag = (both & agree).alias(f"{c}_equal")
            flags.append(both & agree)
            cols.append(flag)
    all_ok = F.lit(True)
    for f in flags:
        all_ok = all_ok & f
    status = (
        F.when(~a_present, F.lit(ONLY_EXPECTED))
        .when(~e_present, F.lit(ONLY_ACTUAL))
        .when(all_ok, F.lit(MATCH))
        .otherwise(F.lit(MISMATCH))
    )
    cols.append(status.alias(status_col))
    return paired.select(*cols)


def mismatches(comparison: DataFrame, column: str | None = None, status_col: str = "status") -> DataFrame:
    """Failing rows of a comparison. With ``column``, the rows where both
    sides are present and that column's flag is false."""
    if column is None:
        return comparison.filter(F.col(status_col) != MATCH)
    both = ~F.col(status_col).isin(ONLY_EXPECTED, ONLY_ACTUAL)
    return comparison.filter(both & ~F.col(f"`{column}_equal`"))


def status_counts(comparison: DataFrame, status_col: str = "status") -> DataFrame:
    """One row per status, all four always present: ``status, rows``."""
    s = F.col(status_col)
    wide = comparison.agg(*[F.count_if(s == st).cast("bigint").alias(st) for st in STATUSES])
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(st).alias("status"), F.col(st).alias("rows")) for st in STATUSES])).alias("r")
    ).select("r.*")
