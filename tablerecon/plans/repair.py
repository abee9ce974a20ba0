"""Repair a table by a stored change set, proved on a copy first."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablerecon.operators.exact import exact_diff
from tablerecon.operators.records import apply_changes, change_set


class RepairFailed(AssertionError):
    """The repaired copy still differs from the expected table."""


def build_repair(expected: DataFrame, actual: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Write the change set that turns ``actual`` into ``expected`` to the new
    folder ``path`` and return it as stored. The changes are applied to a
    copy, never to ``actual`` itself; :class:`RepairFailed` is raised if the
    copy differs from ``expected`` (as when a key's rows are not copies)."""
    change_set(expected, actual, keys).write.parquet(path)
    changes = expected.sparkSession.read.parquet(path)
    if not exact_diff(expected, apply_changes(actual, changes, keys).select(*[f"`{c}`" for c in expected.columns])).isEmpty():
        raise RepairFailed(f"the changes in {path} do not give the expected table; do the rows of a key differ?")
    return changes
