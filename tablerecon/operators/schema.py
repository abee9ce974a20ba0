"""Schema comparison by position. Reads no rows."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Metadata key Spark attaches to unaliased expressions; never a real difference.
IGNORED_METADATA_KEYS = ("__autoGeneratedAlias",)

SCHEMA_DIFF_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("actual", T.StringType()),
    ]
)


def _clean_metadata(md: dict) -> dict:
    return {k: v for k, v in (md or {}).items() if k not in IGNORED_METADATA_KEYS}


def _strip(dtype: T.DataType) -> T.DataType:
    """The type with nullability and metadata removed at every level."""
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip(dtype.keyType), _strip(dtype.valueType), True)
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip(f.dataType), True) for f in dtype.fields])
    return dtype


def _nested_nullability(dtype: T.DataType) -> list:
    if isinstance(dtype, T.ArrayType):
        return [dtype.containsNull] + _nested_nullability(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return [dtype.valueContainsNull] + _nested_nullability(dtype.keyType) + _nested_nullability(dtype.valueType)
    if isinstance(dtype, T.StructType):
        out = []
        for f in dtype.fields:
            out.append(f.nullable)
            out.extend(_nested_nullability(f.dataType))
        return out
    return []


def _nested_metadata(dtype: T.DataType) -> list:
    if isinstance(dtype, T.ArrayType):
        return _nested_metadata(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _nested_metadata(dtype.keyType) + _nested_metadata(dtype.valueType)
    if isinstance(dtype, T.StructType):
        out = []
        for f in dtype.fields:
            out.append(_clean_metadata(f.metadata))
            out.extend(_nested_metadata(f.dataType))
        return out
    return []


def _json(md: dict) -> str:
    return json.dumps(md, sort_keys=True, separators=(",", ":"))


def compare_schemas(
    expected: T.StructType,
    actual: T.StructType,
    check_nullable: bool = True,
    check_metadata: bool = True,
) -> list[tuple]:
    """Differences between two schemas, field by field in position order.

    Each difference is ``(position, column_name, kind, expected, actual)``
    with kind one of ``name``, ``type``, ``nullable``, ``metadata``,
    ``missing`` (only the expected side has the position) or ``extra``.
    Names compare case-sensitively. ``type`` ignores nested nullability and
    metadata, which the two flags cover at every nesting level."""
    rows = []
    e_fields, a_fields = list(expected.fields), list(actual.fields)
    for i in range(max(len(e_fields), len(a_fields))):
        pos = i + 1
        if i >= len(a_fields):
            f = e_fields[i]
            rows.append((pos, f.name, "missing", f.name, None))
            continue
        if i >= len(e_fields):
            f = a_fields[i]
            rows.append((pos, f.name, "extra", None, f.name))
            continue
        e, a = e_fields[i], a_fields[i]
        if e.name != a.name:
            rows.append((pos, e.name, "name", e.name, a.name))
        if _strip(e.dataType) != _strip(a.dataType):
            rows.append((pos, e.name, "type", e.dataType.simpleString(), a.dataType.simpleString()))
        elif check_nullable and _nested_nullability(e.dataType) != _nested_nullability(a.dataType):
            rows.append((pos, e.name, "nullable", e.dataType.json(), a.dataType.json()))
        if check_nullable and e.nullable != a.nullable:
            rows.append((pos, e.name, "nullable", str(e.nullable).lower(), str(a.nullable).lower()))
        if check_metadata:
            em, am = _clean_metadata(e.metadata), _clean_metadata(a.metadata)
            if em != am:
                rows.append((pos, e.name, "metadata", _json(em), _json(am)))
            elif _strip(e.dataType) == _strip(a.dataType) and _nested_metadata(e.dataType) != _nested_metadata(a.dataType):
                rows.append((pos, e.name, "metadata", e.dataType.json(), a.dataType.json()))
    return rows


def schema_diff(
    spark: SparkSession,
    expected: DataFrame,
    actual: DataFrame,
    check_nullable: bool = True,
    check_metadata: bool = True,
) -> DataFrame:
    """:func:`compare_schemas` as a DataFrame
    ``position, column_name, kind, expected, actual``; empty when equal."""
    rows = compare_schemas(expected.schema, actual.schema, check_nullable, check_metadata)
    return spark.createDataFrame(rows, SCHEMA_DIFF_SCHEMA)


def names_and_types_agree(expected: T.StructType, actual: T.StructType) -> bool:
    """True when both schemas have the same column names and types in the same
    order, the condition for any row-level comparison."""
    return [(f.name, _strip(f.dataType)) for f in expected.fields] == [
        (f.name, _strip(f.dataType)) for f in actual.fields
    ]


def require_comparable(expected: DataFrame, actual: DataFrame) -> None:
    """Raise ValueError unless names and types agree by position: row-level set
    operations would otherwise match columns by position and widen types."""
    if not names_and_types_agree(expected.schema, actual.schema):
        diffs = [r for r in compare_schemas(expected.schema, actual.schema, False, False)]
        raise ValueError(f"schemas differ in names or types: {diffs}")
