"""Positional schema comparison."""

from pyspark.sql import types as T

from tablerecon.operators.schema import compare_schemas

BASE = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("value", T.StringType(), True)])


def kinds(actual: T.StructType):
    return sorted((p, k) for p, _, k, _, _ in compare_schemas(BASE, actual))


def test_equal_schemas_have_no_difference():
    assert kinds(BASE) == []


def test_auto_generated_alias_metadata_is_ignored():
    s = T.StructType([T.StructField("id", T.LongType(), False, {"__autoGeneratedAlias": "true"}), BASE.fields[1]])
    assert kinds(s) == []


def test_comment_is_metadata():
    s = T.StructType([T.StructField("id", T.LongType(), False, {"comment": "key"}), BASE.fields[1]])
    assert kinds(s) == [(1, "metadata")]


def test_nullable():
    s = T.StructType([T.StructField("id", T.LongType(), True), BASE.fields[1]])
    assert kinds(s) == [(1, "nullable")]


def test_type():
    s = T.StructType([T.StructField("id", T.IntegerType(), False), BASE.fields[1]])
    rows = compare_schemas(BASE, s)
    assert rows == [(1, "id", "type", "bigint", "int")]


def test_case_sensitive_name():
    s = T.StructType([BASE.fields[0], T.StructField("Value", T.StringType(), True)])
    assert compare_schemas(BASE, s) == [(2, "value", "name", "value", "Value")]


def test_swapped_columns():
    s = T.StructType([BASE.fields[1], BASE.fields[0]])
    assert kinds(s) == [(1, "name"), (1, "nullable"), (1, "type"), (2, "name"), (2, "nullable"), (2, "type")]


def test_missing_and_extra():
    assert compare_schemas(BASE, T.StructType([BASE.fields[0]])) == [(2, "value", "missing", "value", None)]
    extra = T.StructType(list(BASE.fields) + [T.StructField("x", T.DoubleType())])
    assert compare_schemas(BASE, extra) == [(3, "x", "extra", None, "x")]


def test_nested_nullability_is_not_a_type_difference():
    a = T.StructType([T.StructField("xs", T.ArrayType(T.StringType(), True))])
    b = T.StructType([T.StructField("xs", T.ArrayType(T.StringType(), False))])
    assert [k for _, _, k, _, _ in compare_schemas(a, b)] == ["nullable"]
    assert compare_schemas(a, b, check_nullable=False) == []


def test_decimal_type_names():
    a = T.StructType([T.StructField("c", T.DecimalType(12, 2))])
    b = T.StructType([T.StructField("c", T.DoubleType())])
    assert compare_schemas(a, b) == [(1, "c", "type", "decimal(12,2)", "double")]
