"""tablerecon: reconcile an expected table with an actual table on Spark.

Every public function takes DataFrames (or a SparkSession and table names)
and returns lazy DataFrames built from Spark built-ins, so comparisons run
distributed and no table rows pass through the driver. Only the functions in
:mod:`tablerecon.plans` and :mod:`tablerecon.sources.csv` run actions.
"""

from tablerecon.operators.counts import compare_counts
from tablerecon.operators.exact import (
    bag_counts,
    distinct_difference,
    exact_diff,
    exact_summary,
    missing_rows,
    unexpected_rows,
)
from tablerecon.operators.schema import compare_schemas, schema_diff
from tablerecon.operators.tolerance import (
    compare_with_tolerance,
    mismatches,
    status_counts,
)
from tablerecon.operators.fingerprint import fingerprint_compare
from tablerecon.operators.matching import max_matching
from tablerecon.sources.tables import TableNotFoundError, TableResolver

__all__ = [
    "TableNotFoundError",
    "TableResolver",
    "bag_counts",
    "compare_counts",
    "compare_schemas",
    "compare_with_tolerance",
    "distinct_difference",
    "exact_diff",
    "exact_summary",
    "fingerprint_compare",
    "max_matching",
    "mismatches",
    "missing_rows",
    "schema_diff",
    "status_counts",
    "unexpected_rows",
]
