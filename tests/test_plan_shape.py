"""Physical plans: shuffles counted, no Python in the comparisons, no
cartesian products or nested-loop joins, pruned scans."""

import re

from tablerecon import compare_with_tolerance, exact_diff
from tablerecon.jobs import checks, common, ledger


def formatted(df) -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchanges(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M))


def no_slow_operators(text: str) -> None:
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_exact_diff_is_one_shuffle(spark, sf001):
    e, a = common.postings(spark, sf001)
    text = formatted(exact_diff(e, a))
    no_slow_operators(text)
    assert exchanges(text) == 1


def test_keyed_comparison_is_one_shuffle(spark, sf001):
    e, a = common.postings(spark, sf001)
    text = formatted(compare_with_tolerance(e, a, 0.01, keys=["posting_id"]))
    no_slow_operators(text)
    assert exchanges(text) == 1


def test_count_reads_no_columns(spark, sf001):
    schemas = re.findall(r"ReadSchema: (\S+)", formatted(checks.count_check(spark, sf001)))
    assert schemas and all(s == "struct<>" for s in schemas)


def test_group_counts_prune_columns(spark, sf001):
    text = formatted(ledger.partition_counts_compare(spark, sf001))
    no_slow_operators(text)
    schemas = re.findall(r"ReadSchema: (\S+)", text)
    assert schemas and all(set(re.findall(r"(\w+):", s)) == {"amount", "value_date"} for s in schemas)
