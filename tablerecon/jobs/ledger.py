"""Control totals and profiles of the two ledgers: the first reconciliations
a finance team runs, each a single aggregation pass over both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.jobs import common
from tablerecon.operators.counts import SIDE, compare_group_counts, tag_sides
from tablerecon.operators.keys import largest_key_groups
from tablerecon.operators.profile import approx_column_distinct, approx_quantiles, column_profile

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def partition_counts_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount totals per business date on both sides."""
    e, a = common.postings(spark, data_dir)
    g = compare_group_counts(e, a, ["value_date"], ["amount"])
    return g.select(
        "value_date",
        "expected_rows",
        "actual_rows",
        F.col("expected_amount").cast("decimal(28,2)").alias("expected_amount"),
        F.col("actual_amount").cast("decimal(28,2)").alias("actual_amount"),
        (F.col("expected_rows") == F.col("actual_rows")).alias("rows_equal"),
        F.col("expected_amount").eqNullSafe(F.col("actual_amount")).alias("amounts_equal"),
    )


PARTITION_COUNTS_COMPARE_SQL = """
WITH u AS (SELECT value_date, amount, 0 AS s FROM postings_legacy UNION ALL SELECT value_date, amount, 1 FROM postings_rebuilt)
SELECT value_date,
       CAST(count(*) FILTER (WHERE s = 0) AS BIGINT) AS expected_rows,
       CAST(count(*) FILTER (WHERE s = 1) AS BIGINT) AS actual_rows,
       CAST(sum(amount) FILTER (WHERE s = 0) AS DECIMAL(28,2)) AS expected_amount,
       CAST(sum(amount) FILTER (WHERE s = 1) AS DECIMAL(28,2)) AS actual_amount,
       count(*) FILTER (WHERE s = 0) = count(*) FILTER (WHERE s = 1) AS rows_equal,
       (sum(amount) FILTER (WHERE s = 0)) IS NOT DISTINCT FROM (sum(amount) FILTER (WHERE s = 1)) AS amounts_equal
FROM u GROUP BY value_date
"""


def _totals(spark: SparkSession, data_dir: str, by: str) -> DataFrame:
    e, a = common.postings(spark, data_dir)
    g = compare_group_counts(e, a, [by], ["amount"])
    ea = F.coalesce(F.col("expected_amount"), F.lit(0)).cast("decimal(28,2)")
    aa = F.coalesce(F.col("actual_amount"), F.lit(0)).cast("decimal(28,2)")
    return g.select(F.col(by), "expected_rows", "actual_rows", ea.alias("expected_amount"), aa.alias("actual_amount"))


def control_totals_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and amount sums per currency as stored (case and blanks
    matter; NULL is one group)."""
    t = _totals(spark, data_dir, "currency")
    return t.select(
        "currency",
        F.col("expected_rows").alias("expected_lines"),
        F.col("actual_rows").alias("actual_lines"),
        "expected_amount",
        "actual_amount",
        (F.col("expected_amount") - F.col("actual_amount")).cast("decimal(29,2)").alias("difference"),
    )


CONTROL_TOTALS_BY_CURRENCY_SQL = """
WITH u AS (SELECT currency, amount, 0 AS s FROM postings_legacy UNION ALL SELECT currency, amount, 1 FROM postings_rebuilt)
SELECT currency,
       CAST(count(*) FILTER (WHERE s = 0) AS BIGINT) AS expected_lines,
       CAST(count(*) FILTER (WHERE s = 1) AS BIGINT) AS actual_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE s = 0), 0) AS DECIMAL(28,2)) AS expected_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE s = 1), 0) AS DECIMAL(28,2)) AS actual_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE s = 0), 0) - coalesce(sum(amount) FILTER (WHERE s = 1), 0) AS DECIMAL(29,2)) AS difference
FROM u GROUP BY currency
"""


def account_balance_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total posted amount per account on each ledger, flagged beyond a cent."""
    t = _totals(spark, data_dir, "account_id")
    diff = (F.col("expected_amount") - F.col("actual_amount")).cast("decimal(29,2)")
    return t.select(
        "account_id",
        "expected_amount",
        "actual_amount",
        diff.alias("difference"),
        (F.abs(diff) <= F.lit(0.01).cast("decimal(3,2)")).alias("within_tolerance"),
    )


ACCOUNT_BALANCE_COMPARE_SQL = """
WITH u AS (SELECT account_id, amount, 0 AS s FROM postings_legacy UNION ALL SELECT account_id, amount, 1 FROM postings_rebuilt),
g AS (SELECT account_id,
             CAST(coalesce(sum(amount) FILTER (WHERE s = 0), 0) AS DECIMAL(28,2)) AS expected_amount,
             CAST(coalesce(sum(amount) FILTER (WHERE s = 1), 0) AS DECIMAL(28,2)) AS actual_amount
      FROM u GROUP BY account_id)
SELECT account_id, expected_amount, actual_amount, CAST(expected_amount - actual_amount AS DECIMAL(29,2)) AS difference,
       abs(expected_amount - actual_amount) <= 0.01 AS within_tolerance
FROM g
"""


def batch_counts_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per load batch on each side and their difference."""
    e, a = common.postings(spark, data_dir)
    g = compare_group_counts(e, a, ["batch_id"])
    return g.select("batch_id", "expected_rows", "actual_rows", (F.col("expected_rows") - F.col("actual_rows")).alias("difference"))


BATCH_COUNTS_COMPARE_SQL = """
WITH u AS (SELECT batch_id, 0 AS s FROM postings_legacy UNION ALL SELECT batch_id, 1 FROM postings_rebuilt)
SELECT batch_id, CAST(count(*) FILTER (WHERE s = 0) AS BIGINT) AS expected_rows, CAST(count(*) FILTER (WHERE s = 1) AS BIGINT) AS actual_rows,
       CAST(count(*) FILTER (WHERE s = 0) - count(*) FILTER (WHERE s = 1) AS BIGINT) AS difference
FROM u GROUP BY batch_id
"""


def account_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose account is missing from the same platform's account
    table. Lines are first counted per account (map-side combined, so the
    clearing account costs one row), then anti-joined with the account ids."""
    pe, pa = common.postings(spark, data_dir)
    ae, aa = common.accounts(spark, data_dir)
    parts = []
    for side, p, acc in (("legacy", pe, ae), ("rebuilt", pa, aa)):
        lines = p.groupBy("account_id").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
        ids = acc.select("account_id").distinct()
        orphan = lines.join(ids, lines["account_id"] == ids["account_id"], "left_anti")
        parts.append(orphan.select(F.lit(side).alias("side"), "account_id", "lines"))
    return parts[0].unionByName(parts[1])


ACCOUNT_REFERENCE_CHECK_SQL = """
SELECT 'legacy' AS side, account_id, CAST(count(*) AS BIGINT) AS lines FROM postings_legacy p
WHERE account_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts_legacy a WHERE a.account_id = p.account_id) GROUP BY account_id
UNION ALL
SELECT 'rebuilt', account_id, CAST(count(*) AS BIGINT) FROM postings_rebuilt p
WHERE account_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts_rebuilt a WHERE a.account_id = p.account_id) GROUP BY account_id
"""


def column_profile_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null and distinct counts of every posting column on both sides."""
    e, a = common.postings(spark, data_dir)
    return column_profile(e, a)


def approx_distinct_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct estimates of every posting column on both sides
    (1% relative standard deviation)."""
    e, a = common.postings(spark, data_dir)
    return approx_column_distinct(e, a, 0.01)


def amount_quantiles_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of amount_base on both sides."""
    e, a = common.postings(spark, data_dir)
    return approx_quantiles(e, a, "amount_base", QUANTILES)


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest account groups on each side."""
    e, a = common.postings(spark, data_dir)
    return largest_key_groups(e, a, ["account_id"], 10)


KEY_SKEW_REPORT_SQL = """
WITH g AS (SELECT 'expected' AS side, account_id, count(*) AS rows, (SELECT count(*) FROM postings_legacy) AS total FROM postings_legacy GROUP BY account_id
           UNION ALL
           SELECT 'actual', account_id, count(*), (SELECT count(*) FROM postings_rebuilt) FROM postings_rebuilt GROUP BY account_id),
r AS (SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY rows DESC, account_id ASC NULLS LAST) AS INTEGER) AS group_rank,
             account_id, CAST(rows AS BIGINT) AS rows, CAST(rows AS DOUBLE) / total AS share FROM g)
SELECT * FROM r WHERE group_rank <= 10
"""


_POSTING_COLUMN_NAMES = [
    "posting_id", "batch_id", "journal_ref", "line_no", "account_id", "entry_type", "currency", "amount",
    "fx_rate", "amount_base", "units", "value_date", "posted_at", "memo", "tags", "source",
]
COLUMN_PROFILE_COMPARE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       CAST((SELECT count({c}) FROM postings_legacy) AS BIGINT) AS expected_non_null,
       CAST((SELECT count({c}) FROM postings_rebuilt) AS BIGINT) AS actual_non_null,
       CAST((SELECT count(DISTINCT {c}) FROM postings_legacy) AS BIGINT) AS expected_distinct,
       CAST((SELECT count(DISTINCT {c}) FROM postings_rebuilt) AS BIGINT) AS actual_distinct"""
    for c in _POSTING_COLUMN_NAMES
)


LATE_AFTER_DAYS = 14


def late_posting_compare(spark: SparkSession, data_dir: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per value_date on either side: lines, and lines booked more than
    ``days`` days after their value date (posting day in UTC), on each side.
    A migration that re-stamps booking times shows here as a shift of late
    lines between dates. One aggregation pass over both sides."""
    e, a = common.postings(spark, data_dir)
    # Day numbers since 1970-01-01, the booking day taken in UTC whatever the
    # session time zone.
    posted_day = F.floor(F.unix_micros(F.col("posted_at")) / F.lit(86_400_000_000))
    late = (posted_day - F.unix_date(F.col("value_date"))) > F.lit(days)
    cols = [F.col("value_date"), late.alias("__tr_late")]
    u = tag_sides(e.select(*cols), a.select(*cols), ["value_date", "__tr_late"])
    s, lt = F.col(SIDE), F.col("__tr_late")
    return u.groupBy("value_date").agg(
        F.count_if(s == 0).cast("bigint").alias("expected_lines"),
        F.count_if(s == 1).cast("bigint").alias("actual_lines"),
        F.count_if((s == 0) & lt).cast("bigint").alias("expected_late"),
        F.count_if((s == 1) & lt).cast("bigint").alias("actual_late"),
    )


LATE_POSTING_COMPARE_SQL = f"""
WITH u AS (
  SELECT value_date, date_diff('day', value_date, CAST(timezone('UTC', posted_at) AS DATE)) > {LATE_AFTER_DAYS} AS late, 0 AS s FROM postings_legacy
  UNION ALL
  SELECT value_date, date_diff('day', value_date, CAST(timezone('UTC', posted_at) AS DATE)) > {LATE_AFTER_DAYS}, 1 FROM postings_rebuilt
)
SELECT value_date,
       CAST(count(*) FILTER (WHERE s = 0) AS BIGINT) AS expected_lines,
       CAST(count(*) FILTER (WHERE s = 1) AS BIGINT) AS actual_lines,
       CAST(count(*) FILTER (WHERE s = 0 AND late) AS BIGINT) AS expected_late,
       CAST(count(*) FILTER (WHERE s = 1 AND late) AS BIGINT) AS actual_late
FROM u GROUP BY value_date
"""


def fx_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency pair (in upper case), the rate dates that only one side
    has and the dates on which a side's rates are all NaN, a gap in its feed.
    Rows are reduced to one per pair and date before the lists are built."""
    e, a = common.fx_rates(spark, data_dir)
    cols = [F.upper("base_ccy").alias("base_ccy"), F.upper("quote_ccy").alias("quote_ccy"), F.col("rate_date"), F.isnan("rate").alias("__tr_nan")]
    u = tag_sides(e.select(*cols), a.select(*cols), ["base_ccy", "quote_ccy", "rate_date", "__tr_nan"])
    s, nan = F.col(SIDE), F.col("__tr_nan")
    days = u.groupBy("base_ccy", "quote_ccy", "rate_date").agg(
        F.bool_or(s == 0).alias("in_e"),
        F.bool_or(s == 1).alias("in_a"),
        F.bool_and(F.when(s == 0, nan)).alias("nan_e"),
        F.bool_and(F.when(s == 1, nan)).alias("nan_a"),
    )
    dates = lambda condition: F.sort_array(F.collect_list(F.when(condition, F.col("rate_date"))))
    return days.groupBy("base_ccy", "quote_ccy").agg(
        dates(~F.col("in_a")).alias("only_expected_dates"),
        dates(~F.col("in_e")).alias("only_actual_dates"),
        dates(F.col("nan_e")).alias("expected_nan_dates"),
        dates(F.col("nan_a")).alias("actual_nan_dates"),
    )


FX_RATE_GAPS_SQL = """
WITH u AS (
  SELECT upper(base_ccy) AS base_ccy, upper(quote_ccy) AS quote_ccy, rate_date, CAST(rate AS VARCHAR) = 'nan' AS gap, 0 AS s FROM fx_rates_legacy
  UNION ALL
  SELECT upper(base_ccy), upper(quote_ccy), rate_date, CAST(rate AS VARCHAR) = 'nan', 1 FROM fx_rates_rebuilt
), d AS (
  SELECT base_ccy, quote_ccy, rate_date, count(*) FILTER (WHERE s = 0) AS e, count(*) FILTER (WHERE s = 1) AS a,
         count(*) FILTER (WHERE s = 0 AND gap) AS ge, count(*) FILTER (WHERE s = 1 AND gap) AS ga
  FROM u GROUP BY ALL
)
SELECT base_ccy, quote_ccy,
       coalesce(list(rate_date ORDER BY rate_date) FILTER (WHERE a = 0), []) AS only_expected_dates,
       coalesce(list(rate_date ORDER BY rate_date) FILTER (WHERE e = 0), []) AS only_actual_dates,
       coalesce(list(rate_date ORDER BY rate_date) FILTER (WHERE e > 0 AND ge = e), []) AS expected_nan_dates,
       coalesce(list(rate_date ORDER BY rate_date) FILTER (WHERE a > 0 AND ga = a), []) AS actual_nan_dates
FROM d GROUP BY base_ccy, quote_ccy
"""
