"""Count, schema and column-role checks of the ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.functions.columns import column_roles as _column_roles
from tablerecon.functions.columns import numeric_columns
from tablerecon.jobs import common
from tablerecon.operators.counts import compare_counts
from tablerecon.operators.schema import SCHEMA_DIFF_SCHEMA, compare_schemas, schema_diff as _schema_diff
from tablerecon.plans.validate import plan_pairs

COUNT_CHECK_SQL = """
SELECT CAST((SELECT count(*) FROM postings_legacy) AS BIGINT) AS expected_rows,
       CAST((SELECT count(*) FROM postings_rebuilt) AS BIGINT) AS actual_rows,
       (SELECT count(*) FROM postings_legacy) = (SELECT count(*) FROM postings_rebuilt) AS passed
"""


def count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the two postings tables, repeats counted, and whether they
    agree."""
    e, a = common.postings(spark, data_dir)
    return compare_counts(e, a)


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional schema differences of the two account tables."""
    e, a = common.accounts(spark, data_dir)
    return _schema_diff(spark, e, a)


def schema_diff_batch(spark: SparkSession, data_dir: str, process_name: str = "nightly_close") -> DataFrame:
    """Schema differences of every enabled pair of a process; a pair that
    cannot be read gives one ``unreadable`` row."""
    res = common.resolver(spark, data_dir)
    plan = common.table(spark, data_dir, common.PLAN)
    rows = []
    for step, spec in plan_pairs(spark, plan, process_name):
        try:
            e, a = res.read(spec.expected), res.read(spec.actual)
        except Exception:
            rows.append((process_name, step, None, None, "unreadable", None, None))
            continue
        for d in compare_schemas(e.schema, a.schema):
            rows.append((process_name, step) + tuple(d))
    schema = T.StructType(
        [T.StructField("process_name", T.StringType()), T.StructField("step", T.IntegerType())] + list(SCHEMA_DIFF_SCHEMA.fields)
    )
    return spark.createDataFrame(rows, schema)


def basic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and schema of the postings pair together, with one verdict."""
    e, a = common.postings(spark, data_dir)
    n_diff = len(compare_schemas(e.schema, a.schema))
    return compare_counts(e, a).select(
        "expected_rows",
        "actual_rows",
        F.lit(n_diff).cast("bigint").alias("schema_differences"),
        (F.col("passed") & F.lit(n_diff == 0)).alias("passed"),
    )


def numeric_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-level numeric columns of postings_legacy, every row kept."""
    e = common.table(spark, data_dir, common.POSTINGS_EXPECTED)
    return e.select(*[F.col(f"`{c}`") for c in numeric_columns(e)])


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key or measure role of each postings column at tolerance 0.01."""
    e = common.table(spark, data_dir, common.POSTINGS_EXPECTED)
    schema = "position int, column_name string, data_type string, role string"
    return spark.createDataFrame(_column_roles(e.schema, common.TOLERANCE), schema)


def read_table_pair(spark: SparkSession, data_dir: str, expected_name: str = common.POSTINGS_EXPECTED, actual_name: str = common.POSTINGS_ACTUAL) -> DataFrame:
    """Each side's row count and width, after both names are resolved; an
    unresolvable name fails naming it before any row is read."""
    res = common.resolver(spark, data_dir)
    e, a = res.read(expected_name), res.read(actual_name)
    counts = compare_counts(e, a)
    return counts.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("expected").alias("side"),
                    F.lit(expected_name).alias("table_name"),
                    F.col("expected_rows").alias("rows"),
                    F.lit(len(e.columns)).cast("int").alias("columns"),
                ),
                F.struct(
                    F.lit("actual").alias("side"),
                    F.lit(actual_name).alias("table_name"),
                    F.col("actual_rows").alias("rows"),
                    F.lit(len(a.columns)).cast("int").alias("columns"),
                ),
            )
        ).alias("r")
    ).select("r.*")


READ_TABLE_PAIR_SQL = """
SELECT 'expected' AS side, 'postings_legacy' AS table_name, CAST(count(*) AS BIGINT) AS rows, 16 AS columns FROM postings_legacy
UNION ALL
SELECT 'actual', 'postings_rebuilt', CAST(count(*) AS BIGINT), 16 FROM postings_rebuilt
"""


NUMERIC_PROJECTION_SQL = """
SELECT posting_id, batch_id, line_no, account_id, amount, fx_rate, amount_base, units FROM postings_legacy
"""
