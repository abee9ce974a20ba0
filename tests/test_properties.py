"""Properties of the comparisons on small random bags with NULLs, NaNs and
duplicates, checked against plain Python."""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablerecon import compare_with_tolerance, exact_diff
from tablerecon.operators.fingerprint import fingerprint_compare
from tablerecon.operators.tolerance import status_counts

SCHEMA = "k string, v double"
values = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, -0.0, 1.0, 1.005, 1.02, 2.0, float("inf")]))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), values), max_size=8)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def key(v):
    if v is None:
        return ("null",)
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if v == 0.0:
        return (0.0,)
    return (v,)


def bag(rs):
    return Counter((r[0], key(r[1])) for r in rs)


@SETTINGS
@given(e=rows, a=rows)
def test_exact_diff_is_counter_subtraction(spark, e, a):
    d = exact_diff(spark.createDataFrame(e, SCHEMA), spark.createDataFrame(a, SCHEMA)).collect()
    got_e = Counter()
    got_a = Counter()
    for r in d:
        (got_e if r["side"] == "only_expected" else got_a)[(r["k"], key(r["v"]))] += r["copies"]
    assert got_e == bag(e) - bag(a)
    assert got_a == bag(a) - bag(e)


@SETTINGS
@given(e=rows, a=rows)
def test_status_counts_add_up(spark, e, a):
    c = compare_with_tolerance(spark.createDataFrame(e, SCHEMA), spark.createDataFrame(a, SCHEMA), 0.01, keys=["k"])
    n = {r["status"]: r["rows"] for r in status_counts(c).collect()}
    assert n["match"] + n["mismatch"] + n["only_expected"] == len(e)
    assert n["match"] + n["mismatch"] + n["only_actual"] == len(a)


@SETTINGS
@given(e=rows, seed=st.integers(0, 1000))
def test_a_table_matches_any_permutation_and_partitioning(spark, e, seed):
    import random

    shuffled = list(e)
    random.Random(seed).shuffle(shuffled)
    left = spark.createDataFrame(e, SCHEMA)
    right = spark.createDataFrame(shuffled, SCHEMA).repartition(3)
    assert exact_diff(left, right).count() == 0
    c = compare_with_tolerance(left, right, 0.01, keys=["k"])
    assert c.filter("status != 'match'").count() == 0
    assert fingerprint_compare(left, right).first()["same"] is True


@SETTINGS
@given(e=rows, a=rows)
def test_tolerance_zero_passes_exactly_when_exact_passes(spark, e, a):
    left, right = spark.createDataFrame(e, SCHEMA), spark.createDataFrame(a, SCHEMA)
    exact_pass = exact_diff(left, right).count() == 0
    c = compare_with_tolerance(left, right, 0.0, keys=["k"])
    assert (c.filter("status != 'match'").count() == 0) == exact_pass


@SETTINGS
@given(e=rows, a=rows)
def test_fingerprint_is_false_for_different_bags(spark, e, a):
    left, right = spark.createDataFrame(e, SCHEMA), spark.createDataFrame(a, SCHEMA)
    same = fingerprint_compare(left, right).first()["same"]
    assert same == (bag(e) == bag(a))


def brute_force_one_measure(e, a, tol):
    """Per key, sort both sides by the measure and pair by rank; with one
    measure this gives a maximum matching, so passing equals a perfect one."""
    out = True
    keys = {r[0] for r in e} | {r[0] for r in a}
    for k in keys:
        xs = sorted((r[1] for r in e if r[0] == k), key=lambda v: (v is None, v))
        ys = sorted((r[1] for r in a if r[0] == k), key=lambda v: (v is None, v))
        if len(xs) != len(ys):
            return False
        for x, y in zip(xs, ys):
            if not ((x is None and y is None) or (x is not None and y is not None and abs(x - y) <= tol)):
                out = False
    return out


finite = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.sampled_from([1.0, 1.004, 1.008, 1.5, 3.0]))), max_size=7)


@SETTINGS
@given(e=finite, a=finite)
def test_one_measure_verdict_equals_brute_force(spark, e, a):
    c = compare_with_tolerance(spark.createDataFrame(e, SCHEMA), spark.createDataFrame(a, SCHEMA), 0.01, keys=["k"])
    assert (c.filter("status != 'match'").count() == 0) == brute_force_one_measure(e, a, 0.01)


def test_null_positions_change_the_fingerprint(spark):
    schema = "a string, b string, xs array<string>"
    left = spark.createDataFrame([("x", None, ["p", None]), (None, "y", [])], schema)
    right = spark.createDataFrame([(None, "x", ["p"]), ("y", None, [None])], schema)
    assert fingerprint_compare(left, right).first()["same"] is False
