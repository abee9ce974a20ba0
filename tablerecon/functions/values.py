"""Column expressions that define when two values are the same.

The equality used everywhere in the library is Spark's null-safe equality
(``<=>``): NULL equals NULL, NaN equals NaN, 0.0 equals -0.0, text compares
exactly, and arrays and structs compare element by element with the same
rules. Maps and variants have no equality or ordering in Spark, so they are
first rewritten into a canonical, comparable form.
"""

from __future__ import annotations

from decimal import Context, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType)

# Scale used when a decimal or integer is compared with a double: the double
# is taken as decimal(38, 18), which keeps every digit that can decide a
# comparison against a tolerance written with at most 18 decimals.
MIXED_SCALE = 18


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL)


def is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, FRACTIONAL)


def is_exact_number(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL + (T.DecimalType,))


def needs_canonical(dtype: T.DataType) -> bool:
    """True if the type contains a map or a variant at any depth."""
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return needs_canonical(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(needs_canonical(f.dataType) for f in dtype.fields)
    return type(dtype).__name__ == "VariantType"


def canonical(col: Column, dtype: T.DataType) -> Column:
    """Rewrite maps (sorted entry arrays) and variants (JSON) so that the value
    can be grouped, joined, sorted and compared. NULL containers stay NULL."""
    if not needs_canonical(dtype):
        return col
    if type(dtype).__name__ == "VariantType":
        return F.to_json(col)
    if isinstance(dtype, T.MapType):
        entries = F.map_entries(col)
        if needs_canonical(dtype.keyType) or needs_canonical(dtype.valueType):
            entries = F.transform(
                entries,
                lambda e: F.struct(
                    canonical(e["key"], dtype.keyType).alias("key"),
                    canonical(e["value"], dtype.valueType).alias("value"),
                ),
            )
        return F.array_sort(entries)
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: canonical(x, dtype.elementType))
    fields = [
        canonical(col[f.name], f.dataType).alias(f.name) for f in dtype.fields
    ]
    return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*fields))


def restore(col: Column, dtype: T.DataType) -> Column:
    """Inverse of :func:`canonical` for maps; variants stay as JSON text."""
    if not needs_canonical(dtype):
        return col
    if type(dtype).__name__ == "VariantType":
        return col
    if isinstance(dtype, T.MapType):
        entries = col
        if needs_canonical(dtype.keyType) or needs_canonical(dtype.valueType):
            entries = F.transform(
                col,
                lambda e: F.struct(
                    restore(e["key"], dtype.keyType).alias("key"),
                    restore(e["value"], dtype.valueType).alias("value"),
                ),
            )
        return F.map_from_entries(entries)
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: restore(x, dtype.elementType))
    fields = [restore(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]
    return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*fields))


def same_value(left: Column, right: Column, dtype: T.DataType) -> Column:
    """Null-safe equality of two values of the same type; never NULL."""
    return canonical(left, dtype).eqNullSafe(canonical(right, dtype))


def sort_key(col: Column, dtype: T.DataType) -> Column:
    """Ascending sort expression: numbers ascending, NaN above every number,
    NULL last."""
    return canonical(col, dtype).asc_nulls_last()


def normalize_zero(col: Column, dtype: T.DataType) -> Column:
    """Map -0.0 to 0.0 at any depth so that hashes respect equality.

    Spark already hashes every NaN alike; only the sign of zero differs."""
    if is_fractional(dtype):
        return F.when(col == F.lit(0.0), F.lit(0.0).cast(dtype)).otherwise(col)
    if isinstance(dtype, T.ArrayType):
        if _has_fractional(dtype.elementType):
            return F.transform(col, lambda x: normalize_zero(x, dtype.elementType))
        return col
    if isinstance(dtype, T.StructType):
        if not _has_fractional(dtype):
            return col
        fields = [normalize_zero(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(dtype, T.MapType):
        return normalize_zero(canonical(col, dtype), _canonical_type(dtype))
    return col


def _has_fractional(dtype: T.DataType) -> bool:
    if is_fractional(dtype):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_fractional(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_fractional(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.MapType):
        return _has_fractional(dtype.keyType) or _has_fractional(dtype.valueType)
    return False


def _canonical_type(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.MapType):
        return T.ArrayType(
            T.StructType(
                [
                    T.StructField("key", _canonical_type(dtype.keyType), False),
                    T.StructField("value", _canonical_type(dtype.valueType), True),
                ]
            ),
            False,
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_canonical_type(dtype.elementType), dtype.containsNull)
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _canonical_type(f.dataType), f.nullable) for f in dtype.fields]
        )
    if type(dtype).__name__ == "VariantType":
        return T.StringType()
    return dtype


def _mark_nulls(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        # Hashes run through nested values, so the length tells where one ends.
        items = F.transform(col, lambda x: F.struct(x.isNull().alias("n"), _mark_nulls(x, dtype.elementType).alias("v")))
        return F.struct(F.size(col).alias("size"), items.alias("items"))
    if isinstance(dtype, T.StructType):
        parts = []
        for i, f in enumerate(dtype.fields):
            parts.append(col[f.name].isNull().alias(f"n{i}"))
            parts.append(_mark_nulls(col[f.name], f.dataType).alias(f"v{i}"))
        return F.struct(*parts)
    return col


def hashable(col: Column, dtype: T.DataType) -> Column:
    """A form of the value whose hash is equal exactly when values are equal
    (up to hash collisions). Spark's hashes skip NULLs, so ``[a, NULL]`` would
    hash like ``[a]``; every NULL, at any depth, is therefore paired with an
    explicit flag. -0.0 becomes 0.0 and maps take their canonical form."""
    ctype = _canonical_type(dtype)
    v = normalize_zero(canonical(col, dtype), ctype)
    return F.struct(col.isNull().alias("n"), _mark_nulls(v, ctype).alias("v"))


_JSON_EXACT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def exact_text(col: Column, dtype: T.DataType) -> Column:
    """A text form that is equal exactly when the values are equal: NaN is one
    value, 0.0 equals -0.0, timestamps are instants (epoch microseconds),
    nested values are JSON with NULLs kept, maps in canonical order. Used
    to put columns of different types into one column for a single
    aggregation."""
    ctype = _canonical_type(dtype)
    v = normalize_zero(canonical(col, dtype), ctype)
    if isinstance(ctype, (T.ArrayType, T.StructType)):
        return F.to_json(v, _JSON_EXACT)
    if isinstance(ctype, T.BinaryType):
        return F.hex(v)
    if isinstance(ctype, T.TimestampType):
        return F.unix_micros(v).cast("string")
    return v.cast("string")


def check_tolerance(tolerance: float) -> float:
    tol = float(tolerance)
    if tol != tol or tol < 0 or tol == float("inf"):
        raise ValueError(f"tolerance must be a finite number >= 0, got {tolerance!r}")
    return tol


def _decimal_literal(tol: float) -> Column | None:
    """The tolerance as an exact decimal literal, as written (0.01, not the
    binary double nearest to it), or None if it does not fit decimal(38)."""
    d = Decimal(repr(tol)).normalize()
    sign, digits, exp = d.as_tuple()
    scale = max(-exp, 0)
    precision = max(len(digits) + max(exp, 0), scale + 1)
    if precision > 38 or scale > 37:
        return None
    return F.lit(d).cast(T.DecimalType(precision, scale))


def exact_difference(left: Column, lt: T.DataType, right: Column, rt: T.DataType) -> Column | None:
    """left - right computed without rounding for integers and decimals, and
    for a decimal or integer against a double (the double at 18 decimals).
    Returns None when both sides are floating point (use double arithmetic).
    The result is NULL if either side is NULL or the difference overflows."""
    if is_fractional(lt) and is_fractional(rt):
        return None

    def as_decimal(c: Column, t: T.DataType) -> Column:
        if is_integral(t):
            return c.cast(T.DecimalType(20, 0))
        if isinstance(t, T.DecimalType):
            return c
        return c.try_cast(T.DecimalType(38, MIXED_SCALE))

    return F.try_subtract(as_decimal(left, lt), as_decimal(right, rt))


def _near_binary(exact: Column, dtype: T.DataType, real: Column, tol: float) -> Column | None:
    """|exact - real| <= tol with the exact value of the double ``real``, which
    a cast to decimal would round. Its whole part, then its fraction in steps
    of 2 ** -52 are subtracted as decimals; what remains is below one step.
    NULL if the double is far outside the decimal's range; None for decimals
    too wide to scale."""
    bound = Context(prec=60).multiply(Decimal(repr(tol)), Decimal(2**52)).normalize()
    digits, exponent = bound.as_tuple()[1:]
    if not isinstance(dtype, T.DecimalType) or dtype.precision > 19 or exponent > 0 or len(digits) > 20 or -exponent > 6:
        return None
    whole = real.try_cast("bigint")
    fraction = (real - whole) * F.lit(float(2**52))
    steps = fraction.cast("bigint")
    rest = fraction - steps
    scale = F.lit(2**52).cast(T.DecimalType(16, 0))
    gap = (exact - whole.try_cast(T.DecimalType(dtype.precision - dtype.scale + 1, 0))) * scale - steps.cast(T.DecimalType(16, 0))
    limit = F.lit(bound).cast(T.DecimalType(max(len(digits), -exponent + 1), -exponent))
    return (rest <= (gap + limit).cast("double")) & (rest >= (gap - limit).cast("double"))


def within(left: Column, lt: T.DataType, right: Column, rt: T.DataType, tolerance: float) -> Column:
    """True when the values are equal (null-safe, NaN = NaN, 0.0 = -0.0) or
    |left - right| <= tolerance; never NULL. NULL against a value, NaN
    against a number and infinity against anything but itself fail.

    Integers and decimals are subtracted exactly; doubles in double
    arithmetic, with no epsilon, as IEEE gives it."""
    tol = check_tolerance(tolerance)
    if not (is_numeric(lt) and is_numeric(rt)):
        return same_value(left, right, lt)
    if is_fractional(lt) and is_fractional(rt):
        equal = left.cast("double").eqNullSafe(right.cast("double"))
        near = F.abs(left.cast("double") - right.cast("double")) <= F.lit(tol)
        return equal | F.coalesce(near, F.lit(False))
    if type(lt) is type(rt) or (is_exact_number(lt) and is_exact_number(rt)):
        equal = left.eqNullSafe(right)
    else:
        equal = left.cast("double").eqNullSafe(right.cast("double"))
    if tol == 0.0:
        return equal
    diff = exact_difference(left, lt, right, rt)
    bound = _decimal_literal(tol)
    if bound is None:
        near = F.abs(diff.cast("double")) <= F.lit(tol)
    else:
        near = F.abs(diff) <= bound
    if not (is_exact_number(lt) and is_exact_number(rt)):
        # A double outside decimal(38,18) cannot be taken exactly; compare in doubles.
        fallback = F.abs(left.cast("double") - right.cast("double")) <= F.lit(tol)
        near = F.when(diff.isNull() & left.isNotNull() & right.isNotNull(), fallback).otherwise(near)
        exact, dtype, real = (right, rt, left) if is_fractional(lt) else (left, lt, right)
        binary = _near_binary(exact, dtype, real.cast("double"), tol)
        if binary is not None:
            near = F.coalesce(binary, near)
    return equal | F.coalesce(near, F.lit(False))


def abs_difference_double(left: Column, lt: T.DataType, right: Column, rt: T.DataType) -> Column:
    """|left - right| as a double, exact before the final rounding for
    integers and decimals."""
    diff = exact_difference(left, lt, right, rt)
    if diff is None:
        return F.abs(left.cast("double") - right.cast("double"))
    return F.abs(diff).cast("double")


def is_finite(col: Column, dtype: T.DataType) -> Column:
    """Non-null and, for floating point, neither NaN nor infinite."""
    if is_fractional(dtype):
        c = col.cast("double")
        return col.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return col.isNotNull()
