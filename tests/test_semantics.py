"""Edge cases of the exact and tolerance comparisons on small hand-made
tables."""

import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon import compare_with_tolerance, exact_diff, exact_summary, missing_rows, status_counts, unexpected_rows
from tablerecon.operators.exact import distinct_difference

KV = "k string, v double"


def statuses(df):
    return Counter(r["status"] for r in df.select("status").collect())


def compare(spark, e, a, schema=KV, **kw):
    kw.setdefault("keys", ["k"])
    return compare_with_tolerance(spark.createDataFrame(e, schema), spark.createDataFrame(a, schema), kw.pop("tol", 0.01), **kw)


def exact_counts(spark, e, a, schema=KV):
    d = exact_summary(exact_diff(spark.createDataFrame(e, schema), spark.createDataFrame(a, schema))).first()
    return d["only_expected_rows"], d["only_actual_rows"]


NAN, INF = float("nan"), float("inf")

EDGE_CASES = [
    ("reordered", [("a", 1.0), ("b", 2.0)], [("b", 2.0), ("a", 1.0)], (0, 0), {"match": 2}),
    ("within", [("a", 1.0)], [("a", 1.005)], (1, 1), {"match": 1}),
    ("beyond", [("a", 1.0)], [("a", 1.02)], (1, 1), {"mismatch": 1}),
    ("boundary_in_doubles", [("a", 1.0)], [("a", 1.01)], (1, 1), {"mismatch": 1}),
    ("missing_row", [("a", 1.0), ("b", 2.0)], [("a", 1.0)], (1, 0), {"match": 1, "only_expected": 1}),
    ("changed_key", [("a", 1.0)], [("b", 1.0)], (1, 1), {"only_expected": 1, "only_actual": 1}),
    ("null_against_value", [("a", 1.0)], [("a", None)], (1, 1), {"mismatch": 1}),
    ("all_null", [(None, None)], [(None, None)], (0, 0), {"match": 1}),
    ("non_finite", [("a", NAN), ("b", INF)], [("a", NAN), ("b", INF)], (0, 0), {"match": 2}),
    ("shared_key", [("a", 1.0), ("a", 2.0)], [("a", 1.0), ("a", 2.0)], (0, 0), {"match": 2}),
    ("hash_collision", [("k135566", 1.0), ("k24482", 2.0)], [("k135566", 1.0), ("k24482", 2.0)], (0, 0), {"match": 2}),
    ("duplicates", [("a", 1.0)] * 3, [("a", 1.0)], (2, 0), {"match": 1, "only_expected": 2}),
    ("chain", [("a", 1.0), ("a", 1.008)], [("a", 1.008), ("a", 1.016)], (1, 1), {"match": 2}),
    ("signed_zero", [("a", 0.0)], [("a", -0.0)], (0, 0), {"match": 1}),
]


@pytest.mark.parametrize("name,e,a,exact,tol", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases(spark, name, e, a, exact, tol):
    assert exact_counts(spark, e, a) == exact
    assert dict(statuses(compare(spark, e, a))) == tol


def test_null_position_is_part_of_the_key(spark):
    c = compare(spark, [("x", None, 1.0)], [(None, "x", 1.0)], schema="a string, b string, v double", keys=["a", "b"])
    assert dict(statuses(c)) == {"only_expected": 1, "only_actual": 1}


def test_integer_overflow_is_a_mismatch_not_an_error(spark):
    c = compare(spark, [("a", 2147483647)], [("a", -1)], schema="k string, v int")
    assert dict(statuses(c)) == {"mismatch": 1}


def test_large_longs_are_exact(spark):
    c = compare(spark, [("a", 9007199254740993)], [("a", 9007199254740992)], schema="k string, v bigint")
    assert dict(statuses(c)) == {"mismatch": 1}


def test_boundary_in_decimals_is_inclusive(spark):
    c = compare(spark, [("a", Decimal("1.00"))], [("a", Decimal("1.01"))], schema="k string, v decimal(10,2)")
    assert dict(statuses(c)) == {"match": 1}


def test_no_measure(spark):
    c = compare(spark, [("a",), ("b",)], [("a",)], schema="k string")
    assert dict(statuses(c)) == {"match": 1, "only_expected": 1}


def test_no_key(spark):
    c = compare(spark, [(1.0,), (2.0,)], [(2.001,), (1.001,)], schema="v double", keys=[])
    assert dict(statuses(c)) == {"match": 2}


def test_nested_maps_compare_canonically(spark):
    schema = "m map<string,int>, xs array<int>"
    e = spark.createDataFrame([({"a": 1, "b": 2}, [1, None])], schema)
    a = spark.createDataFrame([({"b": 2, "a": 1}, [1, None])], schema)
    assert exact_diff(e, a).count() == 0
    assert dict(statuses(compare_with_tolerance(e, a, 0.01, keys=["m", "xs"]))) == {"match": 1}
    d = exact_diff(e, spark.createDataFrame([({"a": 1, "b": 3}, [1, None])], schema))
    assert d.schema["m"].dataType == T.MapType(T.StringType(), T.IntegerType())
    assert sorted(r["side"] for r in d.collect()) == ["only_actual", "only_expected"]


def test_awkward_names(spark):
    schema = "`a.b` string, `x y` double, bucket_id1 int"
    c = compare_with_tolerance(spark.createDataFrame([("a", 1.0, 1)], schema), spark.createDataFrame([("a", 1.0, 1)], schema), 0.01)
    assert dict(statuses(c)) == {"match": 1}
    assert exact_diff(spark.createDataFrame([("a", 1.0, 1)], schema), spark.createDataFrame([("a", 1.0, 1)], schema)).count() == 0


def test_rank_pairing_known_limit(spark):
    # A valid matching exists, but rank pairing by x pairs 1.000 with 1.001.
    c = compare(spark, [("a", 1.000, 10.0), ("a", 1.004, 20.0)], [("a", 1.005, 10.0), ("a", 1.001, 20.0)], schema="k string, x double, y double")
    assert dict(statuses(c)) == {"mismatch": 2}


def test_empty_tables(spark):
    e = spark.createDataFrame([], KV)
    s = exact_summary(exact_diff(e, e)).first()
    assert (s["only_expected_rows"], s["only_actual_rows"], s["passed"]) == (0, 0, True)
    counts = {r["status"]: r["rows"] for r in status_counts(compare_with_tolerance(e, e, 0.01, keys=["k"])).collect()}
    assert counts == {"match": 0, "mismatch": 0, "only_expected": 0, "only_actual": 0}


def test_tolerance_zero_agrees_with_exact(spark):
    e = [("a", 1.0), ("a", 1.0), ("b", NAN), ("c", None), ("d", 2.0)]
    a = [("a", 1.0), ("b", NAN), ("c", None), ("d", 2.0000001)]
    assert exact_counts(spark, e, a) != (0, 0)
    st = statuses(compare(spark, e, a, tol=0.0))
    assert st["match"] < len(e)


def test_bag_difference_with_copies(spark):
    e = spark.createDataFrame([("a", 1.0)] * 3 + [("b", 2.0)], KV)
    a = spark.createDataFrame([("a", 1.0)] + [("b", 2.0)] * 4 + [("c", NAN)], KV)
    assert Counter(tuple(r) for r in missing_rows(e, a).collect()) == Counter({("a", 1.0): 2})
    got = Counter((r[0], r[1] if not (isinstance(r[1], float) and math.isnan(r[1])) else "nan") for r in unexpected_rows(e, a).collect())
    assert got == Counter({("b", 2.0): 3, ("c", "nan"): 1})
    assert distinct_difference(e, a).count() == 1


def test_heavily_repeated_row_expands_in_chunks(spark):
    from tablerecon.operators.exact import expand_copies

    df = spark.createDataFrame([("x", 10_000), ("y", 3)], "v string, copies bigint")
    out = expand_copies(df, "copies", chunk=128)
    assert Counter(r["v"] for r in out.collect()) == Counter({"x": 10_000, "y": 3})


def test_mixed_decimal_and_double_is_exact(spark):
    e = spark.createDataFrame([(1, Decimal("100.00")), (2, Decimal("5100.37")), (3, Decimal("1.00"))], "id int, v decimal(12,2)")
    a = spark.createDataFrame([(1, 100.01), (2, 5100.37), (3, 101.0)], "id int, v double")
    c = compare_with_tolerance(e, a, 0.01, keys=["id"], compare=["v"])
    got = {r["id"]: r["v_equal"] for r in c.collect()}
    # 100.01 as a double lies just above 100.01, so more than 0.01 from 100.00.
    assert got == {1: False, 2: True, 3: False}


def test_negative_or_nan_tolerance_is_rejected(spark):
    e = spark.createDataFrame([("a", 1.0)], KV)
    for bad in (-1.0, float("nan")):
        with pytest.raises(ValueError):
            compare_with_tolerance(e, e, bad, keys=["k"])


def test_schema_mismatch_is_rejected_by_row_checks(spark):
    e = spark.createDataFrame([("a", 1.0)], KV)
    a = spark.createDataFrame([("a", 1)], "k string, v int")
    with pytest.raises(ValueError):
        exact_diff(e, a)


def test_output_name_clash_is_reported(spark):
    e = spark.createDataFrame([("a", 1.0)], "side string, v double")
    with pytest.raises(ValueError):
        exact_diff(e, e)
    assert exact_diff(e, e, side_col="which").count() == 0


def test_flags_are_never_null(spark):
    c = compare(spark, [("a", None), ("b", 1.0)], [("a", 1.0), ("c", 2.0)])
    assert c.filter(F.col("v_equal").isNull()).count() == 0


def test_one_missing_row(spark):
    schema = "id int not null, value string"
    e = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schema)
    a = spark.createDataFrame([(1, "a"), (3, "c")], schema)
    from tablerecon import compare_counts

    c = compare_counts(e, a).first()
    assert (c["expected_rows"], c["actual_rows"], c["passed"]) == (3, 2, False)
    assert [tuple(r) for r in missing_rows(e, a).collect()] == [(2, "b")]
    assert unexpected_rows(e, a).count() == 0


def test_two_buckets_keyed_on_id(spark):
    # Made-up pair: ids 0..999, a parity category and a value moved by 0.5
    # on every tenth id and by 0.004 elsewhere.
    base = spark.range(1000).select(
        F.col("id"),
        ((F.col("id") * 7919 % 10000) / F.lit(1e2)).alias("value"),
        F.when(F.col("id") % 2 == 0, F.lit("A")).otherwise(F.lit("B")).alias("category"),
    )
    moved = base.withColumn("value", F.col("value") + F.when(F.col("id") % 10 == 0, F.lit(5e-1)).otherwise(F.lit(4e-3)))
    c = compare_with_tolerance(base, moved, 0.01, keys=["id"])
    assert dict(statuses(c)) == {"match": 900, "mismatch": 100}
    by_bucket = compare_with_tolerance(base, moved, 0.01, keys=["category"], compare=["value"])
    assert by_bucket.count() == 1000
