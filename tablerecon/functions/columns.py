"""Column roles: which columns are numbers, which act as match keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablerecon.functions.values import check_tolerance, is_integral, is_numeric


def numeric_columns(df: DataFrame) -> list[str]:
    """Top-level columns of integer, decimal, float or double type, in schema
    order. Numbers nested in arrays or structs are not taken."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def infer_keys(schema: T.StructType, tolerance: float = 0.01) -> list[str]:
    """Match keys of the tolerance check: every non-numeric column, plus the
    integer columns when tolerance < 1 (two integers less than 1 apart are
    equal, so making them keys loses no valid pairing)."""
    tol = check_tolerance(tolerance)
    keys = []
    for f in schema.fields:
        if not is_numeric(f.dataType) or (is_integral(f.dataType) and tol < 1):
            keys.append(f.name)
    return keys


def column_roles(schema: T.StructType, tolerance: float = 0.01) -> list[tuple[int, str, str, str]]:
    """(position, name, Spark SQL type, role) per top-level column; role is
    ``key`` or ``measure`` as :func:`infer_keys` decides."""
    keys = set(infer_keys(schema, tolerance))
    return [
        (i + 1, f.name, f.dataType.simpleString(), "key" if f.name in keys else "measure")
        for i, f in enumerate(schema.fields)
    ]
