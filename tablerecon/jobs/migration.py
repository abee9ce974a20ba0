"""Jobs that carry a ledger migration to its end: keys and mappings for tables
nobody has described, the causes of breaks and their repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.jobs import common
from tablerecon.jobs.exact import CHANGED_KEYS_SQL, POSTING_COLUMNS
from tablerecon.jobs.tolerance import POSTING_VALUE_COLUMNS, TOLERANCE_COMPARE_SQL
from tablerecon.operators import breaks, records
from tablerecon.operators.linking import link_records
from tablerecon.operators.mapping import propose_mapping
from tablerecon.operators.tolerance import MATCH, ONLY_ACTUAL, compare_with_tolerance
from tablerecon.plans import key_search
from tablerecon.plans.draft import draft_plan
from tablerecon.plans.publish import publish_matching
from tablerecon.plans.repair import build_repair
from tablerecon.workspace import fresh_path

_OTHER_COLUMNS = POSTING_COLUMNS.removeprefix("posting_id, ")
REPAIR_CHANGE_SET_SQL = f"""
WITH k AS ({CHANGED_KEYS_SQL}), e AS (SELECT DISTINCT {POSTING_COLUMNS} FROM postings_legacy)
SELECT k.posting_id, CASE WHEN actual_copies = 0 THEN 'insert' WHEN expected_copies = 0 THEN 'delete' ELSE 'replace' END AS action,
       expected_copies AS copies, {_OTHER_COLUMNS}
FROM k LEFT JOIN e ON k.posting_id = e.posting_id
"""
PUBLISH_RECONCILED_JOURNALS_SQL = f"""
WITH c AS ({TOLERANCE_COMPARE_SQL}), j AS (
  SELECT journal_ref_expected AS journal_ref, 1 AS e, CASE WHEN journal_ref_actual = journal_ref_expected THEN 1 ELSE 0 END AS a, status
  FROM c WHERE status <> 'only_actual'
  UNION ALL
  SELECT journal_ref_actual, 0, 1, status FROM c
  WHERE status = 'only_actual' OR (status <> 'only_expected' AND journal_ref_actual <> journal_ref_expected)
)
SELECT journal_ref, CAST(sum(e) AS BIGINT) AS expected_lines, CAST(sum(a) AS BIGINT) AS actual_lines,
       CAST(count(*) FILTER (WHERE status <> 'match') AS BIGINT) AS failing_lines, count(*) FILTER (WHERE status <> 'match') = 0 AS published
FROM j GROUP BY journal_ref
"""
_AGREEMENTS = [
    ("account_code", "account_code"), ("holder_name", "holder_nm"), ("branch_code", "branch_code"), ("product", "product"),
    ("opened_on", "opened_on"), ("credit_limit", "credit_limit"), ("risk_score", "risk_score"), ("status", "status"),
    ("closed_at", "closed_at"), ("updated_at", "updated_at"),
]
#: How well the columns that belong together agree.
COLUMN_MAPPING_PROPOSAL_SQL = "WITH p AS (SELECT e, a FROM (SELECT DISTINCT ON (account_id) * FROM accounts_legacy) e JOIN accounts_rebuilt a USING (account_id))" + " UNION ALL ".join(
    f"""
SELECT '{e}' AS expected_column, '{a}' AS actual_column, count(*) FILTER (WHERE CAST(e.{e} AS {kind}) = CAST(a.{a} AS {kind})) AS agreeing,
       count(*) FILTER (WHERE e.{e} IS NOT NULL AND a.{a} IS NOT NULL) AS compared FROM p"""
    for e, a in _AGREEMENTS
    for kind in [{"credit_limit": "DOUBLE", "risk_score": "DOUBLE", "opened_on": "DATE", "closed_at": "TIMESTAMPTZ", "updated_at": "TIMESTAMPTZ"}.get(e, "VARCHAR")]
)

_ATTRIBUTES = ["account_id", "entry_type", "currency", "value_date", "system"]
_SIDED = lambda side: [f"{a}_{side}" if a != "system" else f"source_{side}.system" for a in _ATTRIBUTES]
BREAK_HOTSPOTS_SQL = f"""
WITH c AS ({TOLERANCE_COMPARE_SQL}), r AS (
  SELECT {", ".join(f"CASE WHEN status = 'only_actual' THEN {a} ELSE {e} END AS {n}" for n, e, a in zip(_ATTRIBUTES, _SIDED("expected"), _SIDED("actual")))},
         status <> 'match' AS failed FROM c
), t AS (SELECT count(*) AS n, count(*) FILTER (WHERE failed) AS f FROM r), s AS (
  SELECT {", ".join(_ATTRIBUTES)}, {", ".join(f"GROUPING({a}) AS free_{a}" for a in _ATTRIBUTES)}, {" + ".join(f"GROUPING({a})" for a in _ATTRIBUTES)} AS free,
         count(*) AS "rows", count(*) FILTER (WHERE failed) AS failing
  FROM r GROUP BY CUBE ({", ".join(_ATTRIBUTES)})
), h AS (
  SELECT s.* FROM s, t WHERE free BETWEEN 2 AND 4 AND "rows" >= 30 AND failing > 0 AND failing::HUGEINT * n >= 3 * f::HUGEINT * "rows"
)
SELECT list_filter([{", ".join(f"CASE WHEN free_{a} = 0 THEN '{a}' END" for a in _ATTRIBUTES)}], lambda x: x IS NOT NULL) AS attributes,
       {", ".join(_ATTRIBUTES)}, "rows", failing
FROM h WHERE NOT EXISTS (
  SELECT 1 FROM h AS w WHERE w.free > h.free
  AND {" AND ".join(f"(w.free_{a} = 1 OR (h.free_{a} = 0 AND w.{a} IS NOT DISTINCT FROM h.{a}))" for a in _ATTRIBUTES)})
"""
_BITS = {c: 1 << i for i, c in enumerate(reversed(POSTING_VALUE_COLUMNS))}
REPAIR_PRIORITIES_SQL = f"""
WITH c AS ({TOLERANCE_COMPARE_SQL}), m AS (
  SELECT {" + ".join(f"CASE WHEN {c}_equal THEN 0 ELSE {b} END" for c, b in _BITS.items())} AS failed, count(*) AS n
  FROM c WHERE status = 'mismatch' GROUP BY 1
), t AS (SELECT bit_or(failed) AS used, sum(n) AS n FROM m), s AS (
  SELECT r.range AS mended, any_value(t.n) AS n, sum(CASE WHEN (m.failed | r.range) = r.range THEN m.n ELSE 0 END) AS healed
  FROM range(1, {1 << len(_BITS)}) r JOIN t ON (r.range | t.used) = t.used CROSS JOIN m GROUP BY 1
)
SELECT CAST(bit_count(mended) AS INT) AS size,
       list_filter([{", ".join(f"CASE WHEN (mended & {_BITS[c]}) > 0 THEN '{c}' END" for c in POSTING_VALUE_COLUMNS)}], lambda x: x IS NOT NULL) AS columns,
       CAST(healed AS BIGINT) AS healed, CAST(n - healed AS BIGINT) AS remaining
FROM s QUALIFY row_number() OVER (PARTITION BY bit_count(mended) ORDER BY healed DESC, mended DESC) = 1
"""
ACCOUNT_LINKS_SQL = """
WITH e AS (SELECT DISTINCT ON (account_id) *, upper(trim(holder_name)) AS holder FROM accounts_legacy),
a AS (SELECT DISTINCT ON (account_id) *, upper(trim(holder_nm)) AS holder FROM accounts_rebuilt), p AS (
  SELECT e.account_id AS e, a.account_id AS a,
         coalesce(e.holder = a.holder, false)::INT + coalesce(e.branch_code = a.branch_code, false)::INT + coalesce(e.product = a.product, false)::INT
         + coalesce(e.opened_on = a.opened_on, false)::INT + coalesce(e.credit_limit::DOUBLE = a.credit_limit::DOUBLE, false)::INT
         + coalesce(e.risk_score = a.risk_score, false)::INT AS agreeing
  FROM e, a
), c AS (
  SELECT *, rank() OVER (PARTITION BY e ORDER BY agreeing DESC) + count(*) OVER (PARTITION BY e, agreeing) = 2
            AND rank() OVER (PARTITION BY a ORDER BY agreeing DESC) + count(*) OVER (PARTITION BY a, agreeing) = 2 AS linked
  FROM p WHERE agreeing >= 4
)
SELECT e AS expected_account_id, a AS actual_account_id, agreeing, 'linked' AS status FROM c WHERE linked
UNION ALL
SELECT account_id, NULL, NULL, CASE WHEN account_id IN (SELECT e FROM c) THEN 'unclear' ELSE 'unmatched' END
FROM e WHERE account_id NOT IN (SELECT e FROM c WHERE linked)
UNION ALL
SELECT NULL, account_id, NULL, CASE WHEN account_id IN (SELECT a FROM c) THEN 'unclear' ELSE 'unmatched' END
FROM a WHERE account_id NOT IN (SELECT a FROM c WHERE linked)
"""


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest column sets that identify the records of both ledgers."""
    return key_search.candidate_keys(*common.postings(spark, data_dir))


def column_mapping_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column of the rebuilt accounts carries each legacy column."""
    return propose_mapping(*common.accounts(spark, data_dir), key="account_id")


def break_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each differing posting differs."""
    return records.break_causes(*common.postings(spark, data_dir), keys=[common.POSTING_KEY], tolerance=common.TOLERANCE)


def repair_change_set(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The stored changes that turn the rebuilt ledger into the legacy one,
    proved on a copy; in a new folder of this run unless ``path`` names one."""
    return build_repair(*common.postings(spark, data_dir), [common.POSTING_KEY], path or fresh_path(spark, "repair_change_set"))


def publish_reconciled_journals(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish the journals whose lines all match and hold back the others; in
    a new folder of this run unless ``path`` names one."""
    report = publish_matching(
        *common.postings(spark, data_dir), [common.POSTING_KEY], "journal_ref", common.TOLERANCE, path or fresh_path(spark, "publish_journals")
    )
    return report.select("journal_ref", *[report[f"{side}_rows"].alias(f"{side}_lines") for side in ("expected", "actual", "failing")], "published")


def break_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts, entry types, currencies, dates and source systems, alone
    or combined, under which far more postings fail than elsewhere."""
    c = compare_with_tolerance(*common.postings(spark, data_dir), common.TOLERANCE, keys=[common.POSTING_KEY])
    side = lambda name: F.when(F.col("status") == ONLY_ACTUAL, F.col(f"{name}_actual")).otherwise(F.col(f"{name}_expected"))
    plain = [side(a).alias(a) for a in ("account_id", "entry_type", "currency", "value_date")]
    rows = c.select(*plain, side("source")["system"].alias("system"), (F.col("status") != MATCH).alias("failed"))
    return breaks.hot_slices(rows, rows.columns[:-1], "failed")


def repair_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the rebuilt postings to repair first."""
    expected, actual = common.postings(spark, data_dir)
    comparison = compare_with_tolerance(expected, actual, common.TOLERANCE, keys=[common.POSTING_KEY])
    return breaks.repair_priorities(comparison, [c for c in expected.columns if c != common.POSTING_KEY])


def account_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts of both platforms linked by what their records say, as if
    they shared no ids: at least four of six attributes agree."""
    expected, actual = common.accounts(spark, data_dir)
    # Adding zero makes -0.0 read as 0.0.
    number = lambda c: F.col(c).cast("double") + F.lit(0.0)
    same: list[tuple[Column, Column]] = [(F.col(c), F.col(c)) for c in ("branch_code", "product", "opened_on")]
    same += [(number(c), number(c)) for c in ("credit_limit", "risk_score")]
    names = tuple(F.upper(records.trimmed(F.col(c))) for c in ("holder_name", "holder_nm"))
    return link_records(expected, actual, "account_id", [names, *same], least=4)


def draft_recon_plan(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """A validation plan for the ledger tables, stored in the form of the
    written one; in a new folder of this run unless ``path`` names one."""
    tables = [common.POSTINGS_EXPECTED, common.POSTINGS_ACTUAL, common.ACCOUNTS_EXPECTED, common.ACCOUNTS_ACTUAL, common.FX_EXPECTED, common.FX_ACTUAL]
    plan = draft_plan(spark, common.resolver(spark, data_dir), tables, path or fresh_path(spark, "draft_plan"))
    return plan.select("step", "table_name", "expected_table", "actual_table", "key_columns", "enabled")
