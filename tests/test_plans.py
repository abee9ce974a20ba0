"""Validation runs, exports, restarts and incremental revalidation."""

import os

import pytest
from pyspark.sql import functions as F

from tablerecon.jobs import common, streams, tolerance as tol_jobs
from tablerecon.operators.exact import missing_rows, unexpected_rows
from tablerecon.operators.tolerance import status_counts
from tablerecon.plans.incremental import changed_partitions_last_run, incremental_partition_validate, partition_report
from tests.oracle import spark_bag


def test_incremental_revalidates_only_changed_dates(spark, sf001, scratch):
    e, a = common.postings(spark, sf001)
    state = os.path.join(scratch, "inc")
    first = incremental_partition_validate(spark, e, a, "value_date", state)
    full = partition_report(e, a, "value_date")
    assert spark_bag(first) == spark_bag(full)
    second = incremental_partition_validate(spark, e, a, "value_date", state)
    assert changed_partitions_last_run(spark, state) == 0
    assert spark_bag(second) == spark_bag(full)
    some_date = a.select("value_date").first()[0]
    a2 = a.filter(F.col("value_date") != some_date)
    third = incremental_partition_validate(spark, e, a2, "value_date", state)
    assert changed_partitions_last_run(spark, state) == 1
    assert spark_bag(third) == spark_bag(partition_report(e, a2, "value_date"))
    # A date gone from both sides loses its row.
    e3 = e.filter(F.col("value_date") != some_date)
    fourth = incremental_partition_validate(spark, e3, a2, "value_date", state)
    assert fourth.filter(F.col("value_date") == some_date).count() == 0


def test_incremental_restart_keeps_finished_chunks(spark, sf001, scratch):
    e, a = common.postings(spark, sf001)
    state = os.path.join(scratch, "inc2")

    class Stop(Exception):
        pass

    first = []

    def stop_once(folder):
        first.append(spark.read.parquet(folder).count())
        raise Stop()

    with pytest.raises(Stop):
        incremental_partition_validate(spark, e, a, "value_date", state, chunk_partitions=100, after_chunk=stop_once)
    redone = []
    out = incremental_partition_validate(
        spark, e, a, "value_date", state, chunk_partitions=100, after_chunk=lambda f: redone.append(spark.read.parquet(f).count())
    )
    total_dates = e.select("value_date").union(a.select("value_date")).distinct().count()
    assert first[0] > 0
    assert sum(redone) == total_dates - first[0]
    assert spark_bag(out) == spark_bag(partition_report(e, a, "value_date"))


def _split_rebuilt(spark, sf001, folder, parts=4):
    a = common.table(spark, sf001, common.POSTINGS_ACTUAL)
    chunks = a.withColumn("__p", F.pmod(F.xxhash64("posting_id", "line_no"), F.lit(parts)))
    for i in range(parts):
        chunks.filter(F.col("__p") == i).drop("__p").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def test_streaming_results_equal_batch_results_across_restarts(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = _split_rebuilt(spark, sf001, os.path.join(scratch, "parts"))
    import shutil

    state = {n: os.path.join(scratch, n) for n in ("exact", "keys", "dates")}
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(landing, f"batch{i}-{f}"))
        # Each call resumes from the checkpoint and processes only new files.
        d = streams.streaming_exact_diff(spark, sf001, state_dir=state["exact"], source=landing, max_files=1)
        k = streams.streaming_key_status(spark, sf001, state_dir=state["keys"], source=landing, max_files=1)
        c = streams.streaming_partition_counts(spark, sf001, state_dir=state["dates"], source=landing, max_files=1)
    want = {(r["side"], r["distinct_rows"], r["copies"]) for r in _diff_totals(spark, sf001)}
    assert {tuple(r) for r in d.collect()} == want
    assert spark_bag(k) == spark_bag(status_counts(tol_jobs.tolerance_compare(spark, sf001)))
    from tablerecon.jobs import ledger

    pc = ledger.partition_counts_compare(spark, sf001).select("value_date", "expected_rows", "actual_rows", "rows_equal")
    assert spark_bag(c) == spark_bag(pc)


def _diff_totals(spark, sf001):
    from tablerecon.operators.exact import diff_side_totals, exact_diff

    e, a = common.postings(spark, sf001)
    return diff_side_totals(exact_diff(e, a)).collect()


def test_command_line_gate_exit_status(spark, sf001, scratch):
    from tablerecon.__main__ import main

    base = ["validate", "--plan", "recon_plan", "--tables", sf001, "--output", os.path.join(scratch, "cli")]
    assert main(base + ["--process", "nightly_close"]) == 1
    assert main(base + ["--process", "month_end", "--checks", "schema"]) == 0
