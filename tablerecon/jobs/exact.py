"""Exact (bag) comparisons of the ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerecon.jobs import common
from tablerecon.operators import exact as ex
from tablerecon.operators.fingerprint import fingerprint_compare
from tablerecon.operators.keys import key_uniqueness, orphan_keys as _orphan_keys, repeated_keys
from tablerecon.plans.incremental import partition_report

POSTING_COLUMNS = (
    "posting_id, batch_id, journal_ref, line_no, account_id, entry_type, currency, amount, "
    "fx_rate, amount_base, units, value_date, posted_at, memo, tags, source"
)
PROJECTED_COLUMNS = [
    "posting_id", "batch_id", "journal_ref", "line_no", "account_id", "entry_type",
    "currency", "amount", "fx_rate", "amount_base", "units", "value_date",
]


ACCOUNT_COLUMNS = [
    "account_id", "account_code", "holder_name", "branch_code", "product", "opened_on",
    "credit_limit", "risk_score", "status", "closed_at", "updated_at",
]


def _bag_sql(columns: str, expected: str, actual: str) -> str:
    return f"""
WITH u AS (
  SELECT {columns}, 1 AS w FROM {expected}
  UNION ALL
  SELECT {columns}, -1 AS w FROM {actual}
), g AS (
  SELECT {columns}, sum(w) AS net FROM u GROUP BY {columns}
)
SELECT {columns},
       CASE WHEN net > 0 THEN 'only_expected' ELSE 'only_actual' END AS side,
       CAST(abs(net) AS BIGINT) AS copies
FROM g WHERE net <> 0
"""


EXACT_DIFF_SQL = _bag_sql(POSTING_COLUMNS, "postings_legacy", "postings_rebuilt")
EXACT_DIFF_PROJECTED_SQL = _bag_sql(", ".join(PROJECTED_COLUMNS), "postings_legacy", "postings_rebuilt")
EXACT_DIFF_FX_SQL = _bag_sql(
    "rate_date, base_ccy, quote_ccy, rate, inverse_rate, rate_source, loaded_at", "fx_rates_legacy", "fx_rates_rebuilt"
)
ACCOUNTS_EXACT_DIFF_MAPPED_SQL = _bag_sql(
    ", ".join(ACCOUNT_COLUMNS),
    "(SELECT * REPLACE (CAST(credit_limit AS DOUBLE) AS credit_limit) FROM accounts_legacy)",
    "(SELECT *, holder_nm AS holder_name FROM accounts_rebuilt)",
)
MISSING_ROWS_SQL = f"SELECT {POSTING_COLUMNS} FROM postings_legacy EXCEPT ALL SELECT {POSTING_COLUMNS} FROM postings_rebuilt"
UNEXPECTED_ROWS_SQL = f"SELECT {POSTING_COLUMNS} FROM postings_rebuilt EXCEPT ALL SELECT {POSTING_COLUMNS} FROM postings_legacy"
DISTINCT_DIFFERENCE_SQL = f"SELECT {POSTING_COLUMNS} FROM postings_rebuilt EXCEPT SELECT {POSTING_COLUMNS} FROM postings_legacy"
EXACT_SUMMARY_SQL = f"""
WITH d AS ({EXACT_DIFF_SQL})
SELECT CAST(coalesce(sum(CASE WHEN side = 'only_expected' THEN copies END), 0) AS BIGINT) AS only_expected_rows,
       CAST(coalesce(sum(CASE WHEN side = 'only_actual' THEN copies END), 0) AS BIGINT) AS only_actual_rows,
       CAST(count(*) AS BIGINT) AS distinct_differences,
       coalesce(sum(copies), 0) = 0 AS passed
FROM d
"""
DIFF_PREVIEW_SQL = f"""
WITH d AS ({EXACT_DIFF_SQL}),
r AS (SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY posting_id) AS INTEGER) AS preview_rank,
             posting_id, copies FROM d)
SELECT * FROM r WHERE preview_rank <= 10
"""
PARTITION_VALIDATE_SQL = f"""
WITH u AS (
  SELECT {POSTING_COLUMNS}, 1 AS w FROM postings_legacy
  UNION ALL SELECT {POSTING_COLUMNS}, -1 AS w FROM postings_rebuilt
), g AS (SELECT value_date, sum(w) AS net FROM u GROUP BY {POSTING_COLUMNS})
SELECT value_date,
       CAST(sum(CASE WHEN net > 0 THEN net ELSE 0 END) AS BIGINT) AS only_expected_copies,
       CAST(sum(CASE WHEN net < 0 THEN -net ELSE 0 END) AS BIGINT) AS only_actual_copies,
       sum(abs(net)) = 0 AS passed
FROM g GROUP BY value_date
"""
CHANGED_KEYS_SQL = f"""
WITH u AS (
  SELECT {POSTING_COLUMNS}, 1 AS e, 0 AS a FROM postings_legacy
  UNION ALL SELECT {POSTING_COLUMNS}, 0, 1 FROM postings_rebuilt
), b AS (SELECT posting_id, sum(e) AS m, sum(a) AS n FROM u GROUP BY {POSTING_COLUMNS})
SELECT posting_id, CAST(sum(m) AS BIGINT) AS expected_copies, CAST(sum(n) AS BIGINT) AS actual_copies,
       (sum(m) > 0 AND sum(n) > 0 AND count(*) FILTER (WHERE (m > 0) <> (n > 0)) = 0) AS content_equal
FROM b GROUP BY posting_id HAVING count(*) FILTER (WHERE m <> n) > 0
"""
DUPLICATE_ROWS_SQL = """
SELECT 'expected' AS side, posting_id, CAST(count(*) AS BIGINT) AS copies FROM postings_legacy GROUP BY posting_id HAVING count(*) >= 2
UNION ALL
SELECT 'actual', posting_id, CAST(count(*) AS BIGINT) FROM postings_rebuilt GROUP BY posting_id HAVING count(*) >= 2
"""
ORPHAN_KEYS_SQL = """
SELECT posting_id, 'only_expected' AS side FROM (SELECT DISTINCT posting_id FROM postings_legacy EXCEPT SELECT posting_id FROM postings_rebuilt)
UNION ALL
SELECT posting_id, 'only_actual' FROM (SELECT DISTINCT posting_id FROM postings_rebuilt EXCEPT SELECT posting_id FROM postings_legacy)
"""
KEY_UNIQUENESS_CHECK_SQL = """
SELECT 'expected' AS side, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT posting_id) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT posting_id FROM postings_legacy GROUP BY posting_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       (SELECT count(*) FROM (SELECT posting_id FROM postings_legacy GROUP BY posting_id HAVING count(*) > 1)) = 0 AS "unique"
FROM postings_legacy
UNION ALL
SELECT 'actual', CAST(count(*) AS BIGINT), CAST(count(DISTINCT posting_id) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT posting_id FROM postings_rebuilt GROUP BY posting_id HAVING count(*) > 1)) AS BIGINT),
       (SELECT count(*) FROM (SELECT posting_id FROM postings_rebuilt GROUP BY posting_id HAVING count(*) > 1)) = 0
FROM postings_rebuilt
"""


def exact_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full bag difference of the postings pair: each differing distinct row,
    the side holding the surplus and how many copies."""
    e, a = common.postings(spark, data_dir)
    return ex.exact_diff(e, a)


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy postings the rebuilt table lacks, each as often as it is short."""
    e, a = common.postings(spark, data_dir)
    return ex.missing_rows(e, a)


def unexpected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilt postings the legacy table does not account for."""
    e, a = common.postings(spark, data_dir)
    return ex.unexpected_rows(e, a)


def distinct_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rebuilt postings that occur nowhere in the legacy table."""
    e, a = common.postings(spark, data_dir)
    return ex.distinct_difference(e, a)


def exact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies per side, distinct differing rows and a verdict."""
    e, a = common.postings(spark, data_dir)
    return ex.exact_summary(ex.exact_diff(e, a))


def diff_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Per side, the exact differences with the lowest posting ids; a
    distributed top-k per side."""
    e, a = common.postings(spark, data_dir)
    d = ex.exact_diff(e, a).select("side", "posting_id", "copies")
    parts = [d.filter(F.col("side") == s).orderBy("posting_id").limit(rows) for s in (ex.ONLY_EXPECTED, ex.ONLY_ACTUAL)]
    top = parts[0].unionByName(parts[1])
    w = Window.partitionBy("side").orderBy("posting_id")
    return top.select("side", F.row_number().over(w).cast("int").alias("preview_rank"), "posting_id", "copies")


def exact_diff_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag difference over the posting columns without audit and free text."""
    e, a = common.postings(spark, data_dir)
    return ex.exact_diff(e, a, columns=PROJECTED_COLUMNS)


def exact_diff_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag difference of the rate tables; NaN, infinite and zero rates compare
    as values."""
    e, a = common.fx_rates(spark, data_dir)
    return ex.exact_diff(e, a)


def accounts_exact_diff_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag difference of the account tables once their schemas agree:
    holder_nm is read as holder_name, migrated_at is left out and credit
    limits are doubles on both sides."""
    e, a = common.accounts(spark, data_dir)
    a = a.withColumnRenamed("holder_nm", "holder_name")
    as_double = {"credit_limit": F.col("credit_limit").cast("double")}
    return ex.exact_diff(e.withColumns(as_double).select(ACCOUNT_COLUMNS), a.withColumns(as_double).select(ACCOUNT_COLUMNS))


def changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting ids whose rows differ as bags, with copy counts per side and
    whether only the counts differ."""
    e, a = common.postings(spark, data_dir)
    b = ex.bag_counts(e, a)
    m, n = F.col("__tr_m"), F.col("__tr_n")
    g = b.groupBy(common.POSTING_KEY).agg(
        F.sum(m).cast("bigint").alias("expected_copies"),
        F.sum(n).cast("bigint").alias("actual_copies"),
        F.count_if((m > 0) != (n > 0)).alias("__tr_onesided"),
        F.count_if(m != n).alias("__tr_unequal"),
    )
    return g.filter(F.col("__tr_unequal") > 0).select(
        common.POSTING_KEY,
        "expected_copies",
        "actual_copies",
        ((F.col("expected_copies") > 0) & (F.col("actual_copies") > 0) & (F.col("__tr_onesided") == 0)).alias("content_equal"),
    )


def table_fingerprint_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag equality of the postings pair from order-independent fingerprints."""
    e, a = common.postings(spark, data_dir)
    return fingerprint_compare(e, a)


def partition_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact bag comparison per business date."""
    e, a = common.postings(spark, data_dir)
    return partition_report(e, a, "value_date")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings stored more than once on a side (rows sharing a posting id are
    copies)."""
    e, a = common.postings(spark, data_dir)
    return repeated_keys(e, a, [common.POSTING_KEY])


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting ids present on only one side."""
    e, a = common.postings(spark, data_dir)
    return _orphan_keys(e, a, [common.POSTING_KEY])


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether posting_id identifies rows on each side."""
    e, a = common.postings(spark, data_dir)
    return key_uniqueness(e, a, [common.POSTING_KEY])
