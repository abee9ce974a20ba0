"""Sign off a migration: one verdict per planned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.operators.counts import compare_counts
from tablerecon.operators.exact import exact_diff
from tablerecon.operators.schema import names_and_types_agree
from tablerecon.operators.tolerance import compare_with_tolerance, mismatches
from tablerecon.plans.validate import DEFAULT_PARALLELISM, PairSpec, plan_pairs, run_pairs
from tablerecon.sources.tables import TableNotFoundError, TableResolver

MISSING, ERROR, SCHEMA, EQUAL, WITHIN, DIFFERENT = "missing", "error", "schema", "equal", "within_tolerance", "different"
VERDICT_SCHEMA = (
    "step int, table_name string, tolerance double, expected_rows bigint, actual_rows bigint, failing_rows bigint, verdict string"
)


class NotSignedOff(AssertionError):
    """Some table of the process is neither equal nor within tolerance."""


def pair_verdict(resolver: TableResolver, spec: PairSpec) -> tuple:
    """``(expected_rows, actual_rows, failing_rows, verdict)`` of one pair.

    ``missing``: a name leads to no table; ``error``: a table exists but
    cannot be read or compared; ``schema``: column names or types differ;
    ``equal``: the tables are equal as bags; ``within_tolerance`` or
    ``different``: by the rows that fail the tolerance comparison."""
    try:
        expected, actual = resolver.read(spec.expected), resolver.read(spec.actual)
        rows = tuple(compare_counts(expected, actual).select("expected_rows", "actual_rows").first())
        if not names_and_types_agree(expected.schema, actual.schema):
            return *rows, None, SCHEMA
        failing = mismatches(compare_with_tolerance(expected, actual, spec.tolerance, keys=spec.keys or None)).count()
        if not failing and exact_diff(expected, actual, side_col="__tr_side", copies_col="__tr_copies").isEmpty():
            return *rows, failing, EQUAL
        return *rows, failing, DIFFERENT if failing else WITHIN
    except TableNotFoundError:
        return None, None, None, MISSING
    except Exception:
        return None, None, None, ERROR


def sign_off(
    spark: SparkSession,
    resolver: TableResolver,
    plan: DataFrame,
    process_name: str,
    tolerance: float,
    path: str,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Judge every enabled table of ``process_name`` and store the verdicts in
    the new folder ``path``. ``tolerance`` holds where the plan names none.
    One table's fault never stops the others; a process without enabled
    tables is rejected. Follow with :func:`require_signed_off`."""
    pairs = plan_pairs(spark, plan, process_name, tolerance)
    if not pairs:
        raise ValueError(f"process {process_name!r} has no enabled tables")
    verdicts = run_pairs([lambda spec=spec: pair_verdict(resolver, spec) for _, spec in pairs], parallelism)
    rows = [(step, spec.table_name, float(spec.tolerance), *verdict) for (step, spec), verdict in zip(pairs, verdicts)]
    spark.createDataFrame(rows, VERDICT_SCHEMA).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def require_signed_off(verdicts: DataFrame) -> None:
    """Raise :class:`NotSignedOff` unless every verdict is ``equal`` or
    ``within_tolerance``."""
    open_ = [f"{r['table_name']} ({r['verdict']})" for r in verdicts.filter(~F.col("verdict").isin(EQUAL, WITHIN)).orderBy("step").collect()]
    if open_:
        raise NotSignedOff("not signed off: " + ", ".join(open_))
