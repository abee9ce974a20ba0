"""Ledger comparisons kept current while postings_rebuilt lands as a stream
against the static postings_legacy table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablerecon.jobs import common
from tablerecon.streaming import landing
from tablerecon.workspace import work_path


def rebuilt_stream(spark: SparkSession, data_dir: str, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """postings_rebuilt read as a file stream (``source`` may name a folder
    receiving new Parquet files)."""
    schema = common.table(spark, data_dir, common.POSTINGS_ACTUAL).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, source or os.path.join(data_dir, f"{common.POSTINGS_ACTUAL}.parquet")))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is; a single file
    as a glob pattern that matches only that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def _state(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return state_dir or work_path(spark, name, uuid.uuid4().hex)


def streaming_exact_diff(spark: SparkSession, data_dir: str, state_dir: str | None = None, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Exact bag difference totals per side after every landed row."""
    state = _state(spark, "streaming_exact_diff", state_dir)
    stream = rebuilt_stream(spark, data_dir, source, max_files)
    expected = common.table(spark, data_dir, common.POSTINGS_EXPECTED)
    landing.land_exact_diff(stream, expected, state)
    return landing.landed_exact_diff(spark, expected, state)


def streaming_key_status(spark: SparkSession, data_dir: str, state_dir: str | None = None, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keyed comparison status counts over every landed row."""
    state = _state(spark, "streaming_key_status", state_dir)
    stream = rebuilt_stream(spark, data_dir, source, max_files)
    expected = common.table(spark, data_dir, common.POSTINGS_EXPECTED)
    landing.land_key_status(stream, expected, state, [common.POSTING_KEY], common.TOLERANCE)
    return landing.landed_key_status(spark, expected, state)


def streaming_partition_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-date row counts of both ledgers, late rows included."""
    state = _state(spark, "streaming_partition_counts", state_dir)
    stream = rebuilt_stream(spark, data_dir, source, max_files)
    landing.land_group_counts(stream, "value_date", state)
    expected = common.table(spark, data_dir, common.POSTINGS_EXPECTED)
    return landing.landed_group_counts(spark, expected, "value_date", stream.schema["value_date"].dataType, state)


def _streaming_sql():
    from tablerecon.jobs.exact import EXACT_DIFF_SQL
    from tablerecon.jobs.ledger import PARTITION_COUNTS_COMPARE_SQL
    from tablerecon.jobs.tolerance import TOLERANCE_COMPARE_SQL

    exact = f"""
WITH d AS ({EXACT_DIFF_SQL})
SELECT s.side, CAST(count(d.side) AS BIGINT) AS distinct_rows, CAST(coalesce(sum(d.copies), 0) AS BIGINT) AS copies
FROM (VALUES ('only_expected'), ('only_actual')) s(side) LEFT JOIN d ON d.side = s.side GROUP BY s.side
"""
    keys = f"""
WITH c AS ({TOLERANCE_COMPARE_SQL}), s(status) AS (VALUES ('match'), ('mismatch'), ('only_expected'), ('only_actual'))
SELECT s.status, CAST(count(c.status) AS BIGINT) AS rows FROM s LEFT JOIN c ON c.status = s.status GROUP BY s.status
"""
    dates = f"SELECT value_date, expected_rows, actual_rows, rows_equal FROM ({PARTITION_COUNTS_COMPARE_SQL})"
    return exact, keys, dates


# What each stream's result equals once every row has landed: the batch
# comparison of the two tables.
STREAMING_EXACT_DIFF_SQL, STREAMING_KEY_STATUS_SQL, STREAMING_PARTITION_COUNTS_SQL = _streaming_sql()
