"""Ledger jobs whose answers are stated as bounds or fixed rows."""

import math

from pyspark.sql import functions as F

from tablerecon.jobs import checks, common, exact, ledger, tolerance
from tests.oracle import duck


def test_schema_diff_rows(spark, sf001):
    rows = [tuple(r) for r in checks.schema_diff(spark, sf001).collect()]
    assert rows == [
        (3, "holder_name", "name", "holder_name", "holder_nm"),
        (7, "credit_limit", "type", "decimal(12,2)", "double"),
        (12, "migrated_at", "extra", None, "migrated_at"),
    ]


def test_schema_diff_batch_marks_unreadable(spark, sf001):
    rows = checks.schema_diff_batch(spark, sf001).collect()
    assert {(r["step"], r["kind"]) for r in rows} == {(2, "name"), (2, "type"), (2, "extra"), (4, "unreadable")}


def test_basic_check(spark, sf001):
    r = checks.basic_check(spark, sf001).first()
    assert r["schema_differences"] == 0 and r["passed"] is False


def test_numeric_projection_and_roles(spark, sf001):
    df = checks.numeric_projection(spark, sf001)
    assert df.columns == ["posting_id", "batch_id", "line_no", "account_id", "amount", "fx_rate", "amount_base", "units"]
    assert df.count() == common.table(spark, sf001, common.POSTINGS_EXPECTED).count()
    roles = {r["column_name"]: r["role"] for r in checks.column_roles(spark, sf001).collect()}
    assert [c for c, r in roles.items() if r == "measure"] == ["amount", "fx_rate", "amount_base"]


def test_approx_distinct_within_five_percent(spark, sf001):
    exact_rows = {r["column_name"]: r for r in ledger.column_profile_compare(spark, sf001).collect()}
    for r in ledger.approx_distinct_compare(spark, sf001).collect():
        ex = exact_rows[r["column_name"]]
        for side in ("expected", "actual"):
            want, got = ex[f"{side}_distinct"], r[f"{side}_distinct_approx"]
            assert (got == 0) if want == 0 else abs(got - want) <= 0.05 * want, (r["column_name"], side, want, got)


def test_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    got = {(r["side"], r["quantile"]): r["value"] for r in ledger.amount_quantiles_compare(spark, sf001).collect()}
    for side, table in (("expected", "postings_legacy"), ("actual", "postings_rebuilt")):
        vals = sorted(v for (v,) in con.execute(f"SELECT amount_base FROM {table} WHERE amount_base IS NOT NULL AND NOT isnan(amount_base)").fetchall())
        n = len(vals)

        def exact_q(q):
            q = min(max(q, 0.0), 1.0)
            return vals[max(0, math.ceil(q * n) - 1)]

        for q in ledger.QUANTILES:
            assert exact_q(q - 0.01) <= got[(side, q)] <= exact_q(q + 0.01)


def test_fingerprint(spark, sf001):
    assert exact.table_fingerprint_compare(spark, sf001).first()["same"] is False
    e = common.table(spark, sf001, common.POSTINGS_EXPECTED)
    from tablerecon.operators.fingerprint import fingerprint_compare

    assert fingerprint_compare(e, e.repartition(5).orderBy(F.rand(3))).first()["same"] is True


def test_normalized_text_diff_counts(spark, sf001):
    rows = {r["column_name"]: r for r in tolerance.normalized_text_diff(spark, sf001).collect()}
    comp = tolerance.tolerance_compare(spark, sf001).filter(F.col("status").isin("match", "mismatch"))
    for col in ("entry_type", "currency", "memo"):
        pairs = comp.select(f"{col}_expected", f"{col}_actual").collect()
        differing = [(a, b) for a, b in pairs if a != b]

        def norm(s):
            return None if s is None else s.strip().upper()

        cosmetic = sum(1 for a, b in differing if norm(a) == norm(b))
        assert rows[col]["differing"] == len(differing)
        assert rows[col]["cosmetic"] == cosmetic


def test_optimal_matching_bounds(spark, sf001):
    m = tolerance.optimal_tolerance_matching(spark, sf001)
    assert m.filter(F.col("matched") > F.least("expected_rows", "actual_rows")).count() == 0
    e = common.table(spark, sf001, common.POSTINGS_EXPECTED)
    assert m.agg(F.sum("expected_rows")).first()[0] == e.count()
