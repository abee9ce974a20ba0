"""Small tables, made up for the tests, with answers worked out by hand."""

from decimal import Decimal
from fractions import Fraction

import pytest

from tablerecon import compare_with_tolerance
from tablerecon.operators.fingerprint import fingerprint_compare
from tablerecon.operators.matching import _max_flow, max_matching
from tablerecon.sources.tables import TableResolver


def test_fingerprint_tells_where_an_array_ends(spark):
    schema = "a array<int>, b array<int>"
    left, right = spark.createDataFrame([([0], [])], schema), spark.createDataFrame([([], [0])], schema)
    assert not fingerprint_compare(left, right).first()["same"]
    assert fingerprint_compare(left, left).first()["same"]


def test_infinite_measures_match(spark):
    df = spark.createDataFrame([("g", float("inf")), ("g", 1.0)], "g string, v double")
    row = max_matching(df, df, group="g", match=[], measures=["v"], tolerance=0.01).first()
    assert row["matched"] == 2


def test_long_chain_of_candidates():
    n = 5000
    edges = [(i, j) for i in range(n) for j in (i, i + 1) if j < n]
    assert _max_flow([1] * n, [1] * n, edges) == n


def test_names_with_a_hyphen(spark):
    spark.range(3).createOrReplaceTempView("`night-run`")
    assert TableResolver(spark).read("night-run").count() == 3


def test_decimal_against_the_exact_value_of_a_double(spark):
    pairs = [("1000.07", 1000.08), ("1000.07", 1000.06), ("0.02", 0.01), ("0.01", 0.02), ("-5.01", -5.0), ("-0.01", 0.0), ("7.10", 7.1), ("-3.33", -3.34), ("9999999999.99", 1e300)]
    old = spark.createDataFrame([(i, Decimal(d)) for i, (d, _) in enumerate(pairs)], "id int, v decimal(12,2)")
    new = spark.createDataFrame([(i, x) for i, (_, x) in enumerate(pairs)], "id int, v double")
    found = {r["id"]: r["v_equal"] for r in compare_with_tolerance(old, new, 0.01, keys=["id"]).collect()}
    want = {i: abs(Fraction(d) - Fraction(x)) <= Fraction("0.01") for i, (d, x) in enumerate(pairs)}
    assert found == want and not found[0]
