"""Keyed tolerance comparisons of the ledger tables and the reports built on
them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerecon.functions.columns import infer_keys
from tablerecon.functions.values import within
from tablerecon.jobs import common
from tablerecon.operators.keys import key_group_stats
from tablerecon.operators.matching import max_matching
from tablerecon.operators.profile import changed_columns, flag_counts, measure_drift
from tablerecon.operators.tolerance import (
    MATCH,
    ONLY_ACTUAL,
    ONLY_EXPECTED,
    STATUSES,
    compare_with_tolerance,
    mismatches,
    status_counts,
)

POSTING_VALUE_COLUMNS = [
    "batch_id", "journal_ref", "line_no", "account_id", "entry_type", "currency", "amount",
    "fx_rate", "amount_base", "units", "value_date", "posted_at", "memo", "tags", "source",
]
SWEEP_TOLERANCES = [0.0, 0.001, 0.01, 0.1, 1.0, 10.0, 100.0]


def pairing_sql(expected: str, actual: str, keys: list[str], compare: list[str], numeric: set[str], tolerance: str, status: str = "status") -> str:
    """SQL (DuckDB and Spark dialects alike) for a keyed rank-paired tolerance
    comparison: the statement of what :func:`compare_with_tolerance`
    returns."""
    order = ", ".join(f"{c} ASC NULLS LAST" for c in compare) or "1"
    part = ", ".join(keys)
    sel = ", ".join(keys + compare)
    on = " AND ".join([f"e.{k} IS NOT DISTINCT FROM a.{k}" for k in keys] + ["e.__r = a.__r"])
    cols = [f"coalesce(e.{k}, a.{k}) AS {k}" for k in keys] + ["CAST(coalesce(e.__r, a.__r) AS INTEGER) AS pair_rank"]
    flags = []
    for c in compare:
        eq = f"(e.{c} IS NOT DISTINCT FROM a.{c})"
        if c in numeric:
            eq = f"({eq} OR coalesce(abs(e.{c} - a.{c}) <= {tolerance}, false))"
        flag = f"(e.__r IS NOT NULL AND a.__r IS NOT NULL AND {eq})"
        flags.append(flag)
        cols += [f"e.{c} AS {c}_expected", f"a.{c} AS {c}_actual", f"{flag} AS {c}_equal"]
    all_ok = " AND ".join(flags) or "true"
    cols.append(
        f"CASE WHEN a.__r IS NULL THEN 'only_expected' WHEN e.__r IS NULL THEN 'only_actual' "
        f"WHEN {all_ok} THEN 'match' ELSE 'mismatch' END AS {status}"
    )
    return f"""
WITH e AS (SELECT {sel}, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS __r FROM {expected}),
a AS (SELECT {sel}, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS __r FROM {actual})
SELECT {", ".join(cols)}
FROM e FULL OUTER JOIN a ON {on}
"""


_POSTING_NUMERIC = {"batch_id", "line_no", "account_id", "amount", "fx_rate", "amount_base", "units", "posting_id"}
TOLERANCE_COMPARE_SQL = pairing_sql("postings_legacy", "postings_rebuilt", ["posting_id"], POSTING_VALUE_COLUMNS, _POSTING_NUMERIC, "0.01")
TOLERANCE_COMPARE_MEASURES_SQL = pairing_sql(
    "postings_legacy", "postings_rebuilt", ["posting_id"], ["amount", "amount_base"], _POSTING_NUMERIC, "0.01"
)
TOLERANCE_COMPARE_DUPLICATE_KEYS_SQL = pairing_sql(
    "postings_legacy", "postings_rebuilt", ["journal_ref", "line_no"], ["amount", "amount_base"], _POSTING_NUMERIC, "0.01"
)
TOLERANCE_COMPARE_SKEWED_KEY_SQL = pairing_sql(
    "postings_legacy", "postings_rebuilt", ["account_id", "value_date"], ["amount", "amount_base"], _POSTING_NUMERIC, "0.01"
)
_INFERRED_KEYS = ["posting_id", "batch_id", "journal_ref", "line_no", "account_id", "entry_type", "currency",
                  "units", "value_date", "posted_at", "memo", "tags", "source"]
APPROX_COMPARE_SQL = pairing_sql(
    "postings_legacy", "postings_rebuilt", _INFERRED_KEYS, ["amount", "fx_rate", "amount_base"], _POSTING_NUMERIC, "0.01"
)
APPROX_MISMATCHES_SQL = f"SELECT * FROM ({APPROX_COMPARE_SQL}) WHERE status <> 'match'"
APPROX_SUMMARY_SQL = f"""
WITH c AS ({APPROX_COMPARE_SQL}), s(status) AS (VALUES ('match'), ('mismatch'), ('only_expected'), ('only_actual'))
SELECT s.status, CAST(count(c.status) AS BIGINT) AS rows FROM s LEFT JOIN c ON c.status = s.status GROUP BY s.status
"""
APPROX_PREVIEW_SQL = f"""
WITH m AS ({APPROX_MISMATCHES_SQL})
SELECT CAST(row_number() OVER (ORDER BY posting_id, status, pair_rank) AS INTEGER) AS preview_rank, posting_id, status, pair_rank
FROM m ORDER BY posting_id, status, pair_rank LIMIT 10
"""
FX_RATES_TOLERANCE_COMPARE_SQL = pairing_sql(
    "fx_rates_legacy", "fx_rates_rebuilt", ["rate_date", "base_ccy", "quote_ccy"],
    ["rate", "inverse_rate", "rate_source", "loaded_at"], {"rate", "inverse_rate"}, "0.0001",
)
COLUMN_MISMATCHES_SQL = f"""
SELECT posting_id, pair_rank, amount_base_expected, amount_base_actual FROM ({TOLERANCE_COMPARE_SQL})
WHERE status IN ('match', 'mismatch') AND NOT amount_base_equal
"""
SAMPLED_KEYED_COMPARE_SQL = f"""
WITH c AS ({pairing_sql("(SELECT * FROM postings_legacy WHERE posting_id % 100 = 7)", "(SELECT * FROM postings_rebuilt WHERE posting_id % 100 = 7)", ["posting_id"], POSTING_VALUE_COLUMNS, _POSTING_NUMERIC, "0.01")}),
s(status) AS (VALUES ('match'), ('mismatch'), ('only_expected'), ('only_actual'))
SELECT s.status, CAST(count(c.status) AS BIGINT) AS rows FROM s LEFT JOIN c ON c.status = s.status GROUP BY s.status
"""
MISMATCH_BY_VALUE_DATE_SQL = f"""
WITH c AS ({TOLERANCE_COMPARE_SQL})
SELECT CASE WHEN status = 'only_actual' THEN value_date_actual ELSE value_date_expected END AS value_date,
       CAST(count(*) FILTER (WHERE status = 'match') AS BIGINT) AS "match",
       CAST(count(*) FILTER (WHERE status = 'mismatch') AS BIGINT) AS mismatch,
       CAST(count(*) FILTER (WHERE status = 'only_expected') AS BIGINT) AS only_expected,
       CAST(count(*) FILTER (WHERE status = 'only_actual') AS BIGINT) AS only_actual
FROM c GROUP BY 1
"""
TOP_MISMATCH_ACCOUNTS_SQL = f"""
WITH c AS ({TOLERANCE_COMPARE_SQL}),
g AS (SELECT CASE WHEN status = 'only_actual' THEN account_id_actual ELSE account_id_expected END AS account_id,
             CAST(count(*) AS BIGINT) AS non_matching
      FROM c WHERE status <> 'match' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY non_matching DESC, account_id ASC NULLS LAST) AS INTEGER) AS rank, account_id, non_matching
FROM g ORDER BY non_matching DESC, account_id ASC NULLS LAST LIMIT 20
"""


def _postings_comparison(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    e, a = common.postings(spark, data_dir)
    return compare_with_tolerance(e, a, common.TOLERANCE, keys=[common.POSTING_KEY], **kw)


def tolerance_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings paired by posting_id and rank, all 15 other columns compared,
    numbers within 0.01, both values shown."""
    return _postings_comparison(spark, data_dir)


def column_mismatches(spark: SparkSession, data_dir: str, column: str = "amount_base") -> DataFrame:
    """Paired postings whose amount_base fails the tolerance check."""
    c = mismatches(_postings_comparison(spark, data_dir), column)
    return c.select(common.POSTING_KEY, "pair_rank", f"{column}_expected", f"{column}_actual")


def tolerance_compare_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings paired by posting_id, only amount and amount_base compared."""
    return _postings_comparison(spark, data_dir, compare=["amount", "amount_base"])


def tolerance_compare_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison on the repeating natural key (journal_ref, line_no)."""
    e, a = common.postings(spark, data_dir)
    return compare_with_tolerance(e, a, common.TOLERANCE, keys=["journal_ref", "line_no"], compare=["amount", "amount_base"])


def tolerance_compare_skewed_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison on (account_id, value_date), whose clearing-account groups are
    hot, so the rows of each key are spread over tasks."""
    e, a = common.postings(spark, data_dir)
    return compare_with_tolerance(
        e, a, common.TOLERANCE, keys=["account_id", "value_date"], compare=["amount", "amount_base"], spread_keys=True
    )


def _approx(spark: SparkSession, data_dir: str) -> DataFrame:
    e, a = common.postings(spark, data_dir)
    return compare_with_tolerance(e, a, common.TOLERANCE, keys=infer_keys(e.schema, common.TOLERANCE))


def approx_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison with keys inferred from the schema, as the approximate check
    runs it."""
    return _approx(spark, data_dir)


def approx_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failing rows of the inferred-key comparison."""
    return mismatches(_approx(spark, data_dir))


def approx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred-key comparison rows counted by status."""
    return status_counts(_approx(spark, data_dir))


def approx_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """The first failures in (posting_id, status, pair_rank) order; a
    distributed top-k."""
    order = [F.col("posting_id").asc(), F.col("status").asc(), F.col("pair_rank").asc()]
    top = mismatches(_approx(spark, data_dir)).select("posting_id", "status", "pair_rank").orderBy(*order).limit(rows)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("preview_rank"), "posting_id", "status", "pair_rank")


def fx_rates_tolerance_compare(spark: SparkSession, data_dir: str, tolerance: float = 0.0001) -> DataFrame:
    """Rate tables keyed by (rate_date, base_ccy, quote_ccy) at a tight
    tolerance."""
    e, a = common.fx_rates(spark, data_dir)
    return compare_with_tolerance(e, a, tolerance, keys=["rate_date", "base_ccy", "quote_ccy"])


def accounts_mapped_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account tables compared through the column mapping holder_name ->
    holder_nm, paired by account_id; credit_limit is compared exactly
    between the legacy decimal and the rebuilt double."""
    e, a = common.accounts(spark, data_dir)
    return compare_with_tolerance(
        e,
        a,
        common.TOLERANCE,
        keys=["account_id"],
        compare=["holder_name", "status", "credit_limit", "risk_score"],
        mapping={"holder_name": "holder_nm"},
        status_col="row_status",
    )


def column_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compared column, paired rows and how many of them disagree."""
    return flag_counts(_postings_comparison(spark, data_dir), POSTING_VALUE_COLUMNS)


def measure_drift_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each numeric column moved between paired postings."""
    e, a = common.postings(spark, data_dir)
    cols = ["amount", "fx_rate", "amount_base", "units"]
    types = {c: (e.schema[c].dataType, a.schema[c].dataType) for c in cols}
    return measure_drift(_postings_comparison(spark, data_dir), cols, types, common.TOLERANCE)


def tolerance_sweep(spark: SparkSession, data_dir: str, tolerances: list[float] = SWEEP_TOLERANCES) -> DataFrame:
    """Status counts of the amount/amount_base comparison at a ladder of
    tolerances. Pairing does not depend on the tolerance, so the rows are
    paired once and every tolerance is counted in the same pass."""
    e, a = common.postings(spark, data_dir)
    comp = compare_with_tolerance(e, a, 0.0, keys=[common.POSTING_KEY], compare=["amount", "amount_base"])
    measures = [(c, e.schema[c].dataType, a.schema[c].dataType) for c in ("amount", "amount_base")]
    st = F.col("status")
    both = ~st.isin(ONLY_EXPECTED, ONLY_ACTUAL)
    aggs = []
    for i, t in enumerate(tolerances):
        ok = F.lit(True)
        for c, et, at in measures:
            ok = ok & within(F.col(f"{c}_expected"), et, F.col(f"{c}_actual"), at, t)
        aggs += [
            F.count_if(both & ok).cast("bigint").alias(f"t{i}_m"),
            F.count_if(both & ~ok).cast("bigint").alias(f"t{i}_x"),
        ]
    aggs += [F.count_if(st == ONLY_EXPECTED).cast("bigint").alias("oe"), F.count_if(st == ONLY_ACTUAL).cast("bigint").alias("oa")]
    wide = comp.agg(*aggs)
    rows = [
        F.struct(
            F.lit(float(t)).alias("tolerance"),
            F.col(f"t{i}_m").alias("match"),
            F.col(f"t{i}_x").alias("mismatch"),
            F.col("oe").alias("only_expected"),
            F.col("oa").alias("only_actual"),
        )
        for i, t in enumerate(tolerances)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def precision_loss_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired postings whose posted_at was cut to milliseconds or whose units
    went through a double."""
    c = _postings_comparison(spark, data_dir)
    both = ~F.col("status").isin(ONLY_EXPECTED, ONLY_ACTUAL)
    pe, pa = F.col("posted_at_expected"), F.col("posted_at_actual")
    ue, ua = F.col("units_expected"), F.col("units_actual")
    ms = both & ~pe.eqNullSafe(pa) & (pa == F.date_trunc("millisecond", pe))
    dbl = both & ~ue.eqNullSafe(ua) & (ua == ue.cast("double").try_cast("bigint"))
    kinds = F.filter(F.array(F.when(ms, F.lit("posted_at_ms")), F.when(dbl, F.lit("units_double"))), lambda x: x.isNotNull())
    return c.filter(ms | dbl).select(common.POSTING_KEY, "pair_rank", F.explode(kinds).alias("kind"))


# Unicode White_Space at either end; inner blanks and line breaks are kept.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def _normalized(c):
    return F.upper(F.regexp_replace(c, _EDGE_SPACE, ""))


def normalized_text_diff(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("entry_type", "currency", "memo")) -> DataFrame:
    """Per text column, paired values that differ and how many of those
    differences are only edge blanks or letter case."""
    c = _postings_comparison(spark, data_dir)
    both = ~F.col("status").isin(ONLY_EXPECTED, ONLY_ACTUAL)
    aggs = []
    for i, col in enumerate(columns):
        ev, av = F.col(f"{col}_expected"), F.col(f"{col}_actual")
        differing = both & ~ev.eqNullSafe(av)
        aggs.append(F.count_if(differing).cast("bigint").alias(f"d{i}"))
        aggs.append(F.count_if(differing & _normalized(ev).eqNullSafe(_normalized(av))).cast("bigint").alias(f"c{i}"))
    wide = c.agg(*aggs)
    rows = [F.struct(F.lit(col).alias("column_name"), F.col(f"d{i}").alias("differing"), F.col(f"c{i}").alias("cosmetic")) for i, col in enumerate(columns)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def sampled_keyed_compare(spark: SparkSession, data_dir: str, modulus: int = 100, remainder: int = 7) -> DataFrame:
    """Status counts of the posting comparison over the fixed one-percent key
    sample posting_id % 100 = 7. Rows of a sampled key are all kept on both
    sides, so the counts equal the full comparison restricted to those keys."""
    e, a = common.postings(spark, data_dir)
    pick = F.col(common.POSTING_KEY) % modulus == remainder
    comp = compare_with_tolerance(e.filter(pick), a.filter(pick), common.TOLERANCE, keys=[common.POSTING_KEY])
    return status_counts(comp)


def changed_columns_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each mismatching pair, the names of the columns that changed."""
    c = _postings_comparison(spark, data_dir)
    return c.filter(F.col("status") == "mismatch").select(
        common.POSTING_KEY, "pair_rank", changed_columns(c, POSTING_VALUE_COLUMNS).alias("changed_columns")
    )


def top_mismatch_accounts(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The accounts with most failing postings; a distributed top-k."""
    c = _postings_comparison(spark, data_dir)
    acct = F.when(F.col("status") == ONLY_ACTUAL, F.col("account_id_actual")).otherwise(F.col("account_id_expected"))
    g = c.filter(F.col("status") != MATCH).groupBy(acct.alias("account_id")).agg(F.count(F.lit(1)).cast("bigint").alias("non_matching"))
    order = [F.col("non_matching").desc(), F.col("account_id").asc_nulls_last()]
    t = g.orderBy(*order).limit(top)
    return t.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "account_id", "non_matching")


def mismatch_by_value_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison rows per business date and status."""
    c = _postings_comparison(spark, data_dir)
    st = F.col("status")
    d = F.when(st == ONLY_ACTUAL, F.col("value_date_actual")).otherwise(F.col("value_date_expected"))
    return c.groupBy(d.alias("value_date")).agg(*[F.count_if(st == s).cast("bigint").alias(s) for s in STATUSES])


def inferred_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the inferred keys identify rows on each side."""
    e, a = common.postings(spark, data_dir)
    return key_group_stats(e, a, infer_keys(e.schema, common.TOLERANCE))


INFERRED_KEY_GROUPS_SQL = f"""
WITH g AS (
  SELECT 'expected' AS side, count(*) AS n FROM postings_legacy GROUP BY {", ".join(_INFERRED_KEYS)}
  UNION ALL
  SELECT 'actual', count(*) FROM postings_rebuilt GROUP BY {", ".join(_INFERRED_KEYS)}
)
SELECT side, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS key_groups,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups, CAST(max(n) AS BIGINT) AS largest_group
FROM g GROUP BY side
"""


def optimal_tolerance_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per journal, the size of a maximum one-to-one matching of legacy to
    rebuilt lines with equal account_id and amount and amount_base within
    0.01; rank pairing can find fewer pairs."""
    e, a = common.postings(spark, data_dir)
    return max_matching(e, a, "journal_ref", ["account_id"], ["amount", "amount_base"], common.TOLERANCE)


def _unpivot_sql(source: str, columns: list[str], template: str) -> str:
    return "\nUNION ALL\n".join(template.format(c=c, source=source) for c in columns)


TOLERANCE_SWEEP_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST({t!r} AS DOUBLE) AS tolerance,
       CAST(count(*) FILTER (WHERE status = 'match') AS BIGINT) AS "match",
       CAST(count(*) FILTER (WHERE status = 'mismatch') AS BIGINT) AS mismatch,
       CAST(count(*) FILTER (WHERE status = 'only_expected') AS BIGINT) AS only_expected,
       CAST(count(*) FILTER (WHERE status = 'only_actual') AS BIGINT) AS only_actual
FROM ({pairing_sql("postings_legacy", "postings_rebuilt", ["posting_id"], ["amount", "amount_base"], _POSTING_NUMERIC, repr(t))})"""
    for t in SWEEP_TOLERANCES
)
COLUMN_MISMATCH_COUNTS_SQL = f"WITH c AS ({TOLERANCE_COMPARE_SQL})\n" + _unpivot_sql(
    "c",
    POSTING_VALUE_COLUMNS,
    "SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE status IN ('match', 'mismatch')) AS BIGINT) AS paired_rows, "
    "CAST(count(*) FILTER (WHERE status IN ('match', 'mismatch') AND NOT {c}_equal) AS BIGINT) AS mismatched FROM {source}",
)
CHANGED_COLUMNS_PER_KEY_SQL = f"""
WITH c AS ({TOLERANCE_COMPARE_SQL})
SELECT posting_id, pair_rank,
       list_filter([{", ".join(f"CASE WHEN NOT {c}_equal THEN '{c}' END" for c in POSTING_VALUE_COLUMNS)}], lambda x: x IS NOT NULL) AS changed_columns
FROM c WHERE status = 'mismatch'
"""
PRECISION_LOSS_PAIRS_SQL = f"""
WITH c AS ({TOLERANCE_COMPARE_SQL})
SELECT posting_id, pair_rank, 'posted_at_ms' AS kind FROM c
WHERE status IN ('match', 'mismatch') AND posted_at_expected IS DISTINCT FROM posted_at_actual
  AND posted_at_actual = date_trunc('millisecond', posted_at_expected)
UNION ALL
SELECT posting_id, pair_rank, 'units_double' FROM c
WHERE status IN ('match', 'mismatch') AND units_expected IS DISTINCT FROM units_actual
  AND CAST(units_actual AS HUGEINT) = CAST(CAST(units_expected AS DOUBLE) AS HUGEINT)
"""
_DRIFT = {
    "amount": ("CAST(abs(amount_expected - amount_actual) AS DOUBLE)", "amount_expected IS NOT NULL AND amount_actual IS NOT NULL",
               "amount_expected = amount_actual", "abs(amount_expected - amount_actual) <= 0.01"),
    "fx_rate": ("abs(fx_rate_expected - fx_rate_actual)",
                "fx_rate_expected IS NOT NULL AND fx_rate_actual IS NOT NULL AND NOT isnan(fx_rate_expected) AND NOT isnan(fx_rate_actual) AND NOT isinf(fx_rate_expected) AND NOT isinf(fx_rate_actual)",
                "fx_rate_expected = fx_rate_actual", "abs(fx_rate_expected - fx_rate_actual) <= 0.01"),
    "amount_base": ("abs(amount_base_expected - amount_base_actual)",
                    "amount_base_expected IS NOT NULL AND amount_base_actual IS NOT NULL AND NOT isnan(amount_base_expected) AND NOT isnan(amount_base_actual) AND NOT isinf(amount_base_expected) AND NOT isinf(amount_base_actual)",
                    "amount_base_expected = amount_base_actual", "abs(amount_base_expected - amount_base_actual) <= 0.01"),
    "units": ("CAST(abs(CAST(units_expected AS HUGEINT) - CAST(units_actual AS HUGEINT)) AS DOUBLE)", "units_expected IS NOT NULL AND units_actual IS NOT NULL",
              "units_expected = units_actual", "abs(CAST(units_expected AS HUGEINT) - CAST(units_actual AS HUGEINT)) <= 0.01"),
}
MEASURE_DRIFT_STATS_SQL = f"WITH c AS ({TOLERANCE_COMPARE_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{col}' AS column_name,
       CAST(count(*) FILTER (WHERE status IN ('match', 'mismatch')) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE status IN ('match', 'mismatch') AND {ok}) AS BIGINT) AS comparable,
       CAST(count(*) FILTER (WHERE status IN ('match', 'mismatch') AND {ok} AND {eq}) AS BIGINT) AS exactly_equal,
       CAST(count(*) FILTER (WHERE status IN ('match', 'mismatch') AND {ok} AND NOT ({eq}) AND {near}) AS BIGINT) AS within_tolerance,
       CAST(count(*) FILTER (WHERE status IN ('match', 'mismatch') AND {ok} AND NOT ({eq}) AND NOT ({near})) AS BIGINT) AS beyond_tolerance,
       max({diff}) FILTER (WHERE status IN ('match', 'mismatch') AND {ok}) AS max_abs_diff
FROM c"""
    for col, (diff, ok, eq, near) in _DRIFT.items()
)
ACCOUNTS_MAPPED_COMPARE_SQL = """
WITH e AS (SELECT account_id, holder_name, status, credit_limit, risk_score,
                  row_number() OVER (PARTITION BY account_id ORDER BY holder_name, status, credit_limit, risk_score) AS r FROM accounts_legacy),
a AS (SELECT account_id, holder_nm AS holder_name, status, credit_limit, risk_score,
             row_number() OVER (PARTITION BY account_id ORDER BY holder_nm, status, credit_limit, risk_score) AS r FROM accounts_rebuilt),
j AS (SELECT coalesce(e.account_id, a.account_id) AS account_id, CAST(coalesce(e.r, a.r) AS INTEGER) AS pair_rank,
             e.holder_name AS holder_name_expected, a.holder_name AS holder_name_actual,
             (e.r IS NOT NULL AND a.r IS NOT NULL AND e.holder_name IS NOT DISTINCT FROM a.holder_name) AS holder_name_equal,
             e.status AS status_expected, a.status AS status_actual,
             (e.r IS NOT NULL AND a.r IS NOT NULL AND e.status IS NOT DISTINCT FROM a.status) AS status_equal,
             e.credit_limit AS credit_limit_expected, a.credit_limit AS credit_limit_actual,
             (e.r IS NOT NULL AND a.r IS NOT NULL AND ((e.credit_limit IS NULL AND a.credit_limit IS NULL)
               OR coalesce(abs(CAST(e.credit_limit AS DECIMAL(38,18)) - CAST(a.credit_limit AS DECIMAL(38,18))) <= 0.01, false))) AS credit_limit_equal,
             e.risk_score AS risk_score_expected, a.risk_score AS risk_score_actual,
             (e.r IS NOT NULL AND a.r IS NOT NULL AND (e.risk_score IS NOT DISTINCT FROM a.risk_score
               OR coalesce(abs(e.risk_score - a.risk_score) <= 0.01, false))) AS risk_score_equal,
             e.r IS NOT NULL AS ep, a.r IS NOT NULL AS ap
      FROM e FULL OUTER JOIN a ON e.account_id = a.account_id AND e.r = a.r)
SELECT account_id, pair_rank, holder_name_expected, holder_name_actual, holder_name_equal, status_expected, status_actual, status_equal,
       credit_limit_expected, credit_limit_actual, credit_limit_equal, risk_score_expected, risk_score_actual, risk_score_equal,
       CASE WHEN NOT ap THEN 'only_expected' WHEN NOT ep THEN 'only_actual'
            WHEN holder_name_equal AND status_equal AND credit_limit_equal AND risk_score_equal THEN 'match' ELSE 'mismatch' END AS row_status
FROM j
"""
