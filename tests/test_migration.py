"""Record-level differences, repairs, the break register, column mapping and
key search on small rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablerecon.operators.breaks import hot_slices, repair_priorities
from tablerecon.operators.exact import exact_diff
from tablerecon.operators.linking import link_records
from tablerecon.operators.mapping import propose_mapping
from tablerecon.operators.records import apply_changes, break_causes, change_set
from tablerecon.plans.key_search import candidate_keys
from tablerecon.plans.publish import publish_matching, published_tables
from tablerecon.plans.register import record_breaks
from tablerecon.plans.repair import RepairFailed, build_repair
from tablerecon.plans.signoff import NotSignedOff, require_signed_off, sign_off
from tablerecon.sources.tables import TableResolver

SCHEMA = "id long, name string, amount decimal(12,2), rate double, units long, at timestamp, tags array<string>, day date"
AT = dt.datetime(2025, 3, 1, 12, 0, 0, 123456)
ROW = ("Zoë", Decimal("10.00"), 1.5, 2**53 + 1, AT, None, dt.date(2025, 3, 1))


def with_changes(**values):
    names = [part.split()[0] for part in SCHEMA.replace("decimal(12,2)", "decimal").split(", ")][1:]
    return tuple(values.get(name, value) for name, value in zip(names, ROW))


CAUSES = [
    # id, expected rows, actual rows, cause, value columns
    (1, [ROW], [ROW], None, None),
    (2, [ROW], [], "lost", []),
    (3, [], [ROW], "added", []),
    (4, [ROW, ROW], [ROW], "copies", []),
    (5, [ROW], [with_changes(name=" ZOË \n", tags=[], units=2**53, at=AT.replace(microsecond=123000))], "representation", []),
    (6, [ROW], [with_changes(amount=Decimal("10.01"), rate=1.505)], "representation", []),
    (7, [ROW], [with_changes(amount=Decimal("10.02"), day=dt.date(2025, 3, 2))], "value", ["amount", "day"]),
    (8, [ROW], [with_changes(name=None, tags=["a"], units=None)], "value", ["name", "units", "tags"]),
    (9, [with_changes(rate=float("nan"))], [with_changes(rate=float("nan"))], None, None),
    (10, [with_changes(rate=float("nan"))], [with_changes(rate=0.0)], "value", ["rate"]),
    (11, [with_changes(rate=-0.0)], [with_changes(rate=0.0)], None, None),
    (None, [ROW], [with_changes(at=AT.replace(second=1)), with_changes(at=AT.replace(second=1))], "value", ["at"]),
]


@pytest.fixture(scope="module")
def pair(spark):
    sides = [[(case[0], *row) for case in CAUSES for row in case[side]] for side in (1, 2)]
    return tuple(spark.createDataFrame(rows, SCHEMA) for rows in sides)


def test_every_break_has_one_cause(pair):
    want = {case[0]: (case[3], case[4]) for case in CAUSES if case[3]}
    assert {r["id"]: (r["cause"], r["value_columns"]) for r in break_causes(*pair, ["id"]).collect()} == want
    swapped = {"lost": "added", "added": "lost"}
    assert {r["id"]: (r["cause"], r["value_columns"]) for r in break_causes(*pair[::-1], ["id"]).collect()} == {
        i: (swapped.get(cause, cause), columns) for i, (cause, columns) in want.items()
    }


def test_changes_repair_a_copy_once_and_for_all(pair, scratch):
    expected, actual = pair
    changes = build_repair(expected, actual, ["id"], f"{scratch}/changes")
    assert {r["id"]: (r["action"], r["copies"]) for r in changes.collect()} == {
        case[0]: ("insert" if not case[2] else "delete" if not case[1] else "replace", len(case[1])) for case in CAUSES if case[3]
    }
    once = apply_changes(actual, changes, ["id"])
    assert exact_diff(expected, once).isEmpty() and exact_diff(once, apply_changes(once, changes, ["id"])).isEmpty()
    assert change_set(expected, expected, ["id"]).isEmpty()
    with pytest.raises(RepairFailed):
        # Different rows share a name, so one row cannot stand for them.
        build_repair(expected, actual.limit(0), ["name"], f"{scratch}/wrong")


def test_register_follows_breaks_from_run_to_run(spark, scratch):
    path = f"{scratch}/register"
    runs = [[1, 2, 3, None], [2, 3], [1, 3, 5, 5]]
    for run, broken in enumerate(runs, 1):
        frame = spark.createDataFrame([(k,) for k in broken], "id long")
        after = record_breaks(frame, path, run)
    want = {1: (1, 3, 2, "reopened"), 2: (1, 2, 2, "resolved"), 3: (1, 3, 3, "open"), 5: (3, 3, 1, "new"), None: (1, 1, 1, "resolved")}
    assert {r["id"]: tuple(r)[1:] for r in after.collect()} == want
    again = record_breaks(spark.createDataFrame([(9,)], "id long"), path, 3)
    assert {r["id"]: tuple(r)[1:] for r in again.collect()} == want
    with pytest.raises(ValueError):
        record_breaks(frame, path, 5)


def test_mapping_is_found_by_values(spark):
    expected = spark.createDataFrame(
        [(1, "a", 1, "x", None), (1, "a", 1, "x", None), (2, "b", 2, "x", None), (3, "c", 3, "y", None), (9, "z", 9, "z", None)],
        "id long, name string, size int, kind string, empty string",
    )
    actual = spark.createDataFrame(
        [(1, "x", 1.0, "a", "x"), (2, "x", 2.5, "b", "x"), (3, "y", 3.0, None, "y"), (None, "q", 0.0, "q", "q")],
        "id long, other string, volume double, nm string, kind string",
    )
    assert [tuple(r) for r in propose_mapping(expected, actual, "id").collect()] == [
        ("name", "nm", 2, 2), ("size", "volume", 2, 3), ("kind", "kind", 3, 3), ("empty", None, 0, 0)
    ]


def plain_keys(tables, columns, max_columns):
    found = []
    for width in range(1, max_columns + 1):
        for s in combinations(columns, width):
            identifies = all(len({tuple(r[c] for c in s) for r in rows}) == len(set(rows)) for rows in tables)
            if identifies and not any(set(k) <= set(s) for k in found):
                found.append(s)
    return sorted(found)


@pytest.mark.parametrize("seed", range(4))
def test_keys_equal_a_plain_search(spark, seed):
    random.seed(seed)
    names = ["a", "b", "c", "d", "rate"]
    tables = []
    for _ in range(2):
        rows = [(random.randint(0, 9), random.choice("xyz"), random.randint(0, 5), random.choice("pq"), 0.5) for _ in range(12 + 4 * seed)]
        tables.append(spark.createDataFrame(rows + rows[:3], "a int, b string, c long, d string, rate double"))
    got = sorted(tuple(r["key_columns"]) for r in candidate_keys(*tables).collect())
    assert got == plain_keys([df.collect() for df in tables], names[:4], 3)


def test_keys_of_empty_tables_and_columns_with_nulls(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "b", "x")], "a long, b string, c string")
    assert [tuple(r) for r in candidate_keys(df, df).collect()] == [(["a"], 1)]
    assert candidate_keys(df.limit(0), df.limit(0)).select(F.sum("width")).first()[0] == 3


def test_sign_off_tells_missing_from_unreadable(spark, scratch):
    spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "id int, name string, size double").createOrReplaceTempView("`old-table`")
    spark.createDataFrame([(1, "a", 1.04), (2, "b", 2.0)], "id int, name string, size double").createOrReplaceTempView("`new-table`")
    spark.createDataFrame([(1, 1)], "id int, name int").createOrReplaceTempView("`other-table`")
    with open(f"{scratch}/damaged.parquet", "w") as file:
        file.write("not a table")
    plan = spark.createDataFrame(
        [
            ("night", 1, "same", "old-table", "old-table", None, ["id"], True),
            ("night", 2, "near", "old-table", "new-table", None, ["id"], True),
            ("night", 3, "far", "old-table", "new-table", 0.01, None, True),
            ("night", 4, "typed", "old-table", "other-table", None, None, True),
            ("night", 5, "gone", "old-table", "no-table", None, None, True),
            ("night", 6, "broken", "old-table", "damaged", None, None, True),
            ("night", 7, "off", "old-table", "no-table", None, None, False),
        ],
        "process_name string, step int, table_name string, expected_table string, actual_table string, tolerance double, key_columns array<string>, enabled boolean",
    )
    verdicts = sign_off(spark, TableResolver(spark, [scratch]), plan, "night", 0.05, f"{scratch}/verdicts")
    assert [(r["table_name"], r["expected_rows"], r["failing_rows"], r["verdict"]) for r in verdicts.orderBy("step").collect()] == [
        ("same", 2, 0, "equal"), ("near", 2, 0, "within_tolerance"), ("far", 2, 1, "different"),
        ("typed", 2, None, "schema"), ("gone", None, None, "missing"), ("broken", None, None, "error"),
    ]
    require_signed_off(verdicts.filter("step < 3"))
    with pytest.raises(NotSignedOff, match="gone"):
        require_signed_off(verdicts)
    with pytest.raises(ValueError):
        sign_off(spark, TableResolver(spark), plan, "day", 0.05, f"{scratch}/none")


def read_csv_rows(spark, folder):
    return spark.read.option("header", True).csv(folder).count()


def test_only_whole_groups_are_published(spark, scratch):
    schema = "id int, journal string, amount double"
    expected = spark.createDataFrame([(1, "a", 1.0), (2, "a", 2.0), (3, "b", 3.0), (4, "b", 4.0), (5, "c", 5.0), (6, "gone", 6.0), (7, None, 7.0)], schema)
    actual = spark.createDataFrame([(1, "a", 1.001), (2, "a", 2.0), (3, "b", 3.0), (4, "b", 4.5), (5, "d", 5.0), (7, None, 7.0)], schema)
    path = f"{scratch}/out"
    with pytest.raises(ValueError):
        published_tables(spark, path)
    want = {"a": (2, 2, 0, True), "b": (2, 2, 1, False), "c": (1, 0, 1, False), "d": (0, 1, 1, False), "gone": (1, 0, 1, False), None: (1, 1, 0, True)}
    for again in (actual, expected):
        report = publish_matching(expected, again, ["id"], "journal", 0.01, path)
        assert {r["journal"]: tuple(r)[1:] for r in report.collect()} == want
    published, held = published_tables(spark, path)
    assert sorted(r["id"] for r in published.collect()) == [1, 2, 7]
    assert exact_diff(actual, published.unionByName(held)).isEmpty()


def test_hot_slices_leave_out_what_a_wider_one_shows(spark):
    rows = [("x", i % 2, i % 50 == 0) for i in range(400)] + [(None, 1, i < 20) for i in range(40)] + [("y", 7, i < 20) for i in range(29)]
    df = spark.createDataFrame(rows, "kind string, rows int, bad boolean")
    found = {tuple(map(str, r)) for r in hot_slices(df, ["kind", "rows"], "bad").collect()}
    # 48 of 469 rows fail. The null kind is hot; with rows = 1 it says no more. Kind y has too few rows.
    assert found == {("['kind']", "None", "None", "40", "20")}
    assert hot_slices(df.filter("false"), ["kind", "rows"], "bad").count() == 0
    assert hot_slices(df.filter("not bad"), ["kind", "rows"], "bad").count() == 0


def test_best_repairs_need_not_be_nested(spark):
    failing = [("a",)] * 3 + [("b", "c")] * 5 + [("c",)] * 3 + [()] * 2
    rows = [(*[c not in f for c in "abcd"], "mismatch" if f else "match") for f in failing] + [(False,) * 4 + ("only_actual",)]
    df = spark.createDataFrame(rows, "a_equal boolean, b_equal boolean, c_equal boolean, d_equal boolean, status string")
    assert [tuple(r) for r in repair_priorities(df, list("abcd")).collect()] == [
        (1, ["a"], 3, 8), (2, ["b", "c"], 8, 3), (3, ["a", "b", "c"], 11, 0)
    ]
    assert repair_priorities(df.filter("status = 'match'"), list("abcd")).count() == 0


def test_links_equal_all_pairs(spark):
    pick = random.Random(8)
    sides = [[(i + 1000 * s, *[pick.choice([None, 1, 2, 3, 4]) for _ in range(4)]) for i in range(60)] for s in (0, 1)]
    sides[0].append(sides[0][0])
    e, a = (spark.createDataFrame(rows, "id long, p int, q int, r int, s int") for rows in sides)
    pairs = {}
    for x in set(sides[0]):
        for y in sides[1]:
            agreeing = sum(v is not None and v == w for v, w in zip(x[1:], y[1:]))
            if agreeing >= 2:
                pairs[x[0], y[0]] = agreeing
    want, done = set(), set()
    for (x, y), n in pairs.items():
        if all(m < n for (v, w), m in pairs.items() if (v, w) != (x, y) and (v == x or w == y)):
            want.add((x, y, n, "linked"))
            done |= {x, y}
    touched = {i for pair in pairs for i in pair}
    for s, rows in enumerate(sides):
        for i in {r[0] for r in rows} - done:
            want.add((None if s else i, i if s else None, None, "unclear" if i in touched else "unmatched"))
    found = [tuple(r) for r in link_records(e, a, "id", [(F.col(c), F.col(c)) for c in "pqrs"], least=2).collect()]
    assert len(found) == len(want) and set(found) == want and done
