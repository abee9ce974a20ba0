"""Which actual column carries each expected column, told by the values.

When two schemas have drifted apart, names no longer say which columns belong
together. The records both tables share do: one aggregation counts, for every
pair of comparable columns, on how many shared keys they agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.functions.values import canonical, is_numeric

PROPOSAL_SCHEMA = "expected_column string, actual_column string, agreeing bigint, compared bigint"


def _comparable(left: T.DataType, right: T.DataType) -> bool:
    return left == right or (is_numeric(left) and is_numeric(right))


def _value(side: str, field: T.StructField) -> Column:
    value = F.col(side).getField(field.name)
    return value.cast("double") if is_numeric(field.dataType) else canonical(value, field.dataType)


def propose_mapping(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """For each expected column but ``key``: ``actual_column``, the comparable
    column (both numeric, or of one type) that agrees on the most keys,
    ``agreeing``, their number, and ``compared``, the keys where both hold a
    value. Numbers agree as doubles. Ties go to the column of the same name,
    then to the earliest; null and zeros where nothing agrees.

    Rows of one side that share a key are copies and count once; null keys and
    keys of one side only are left out. The matrix of counts, which depends on
    the number of columns only, is read on the driver.
    """
    tables = {"e": expected, "a": actual}
    fields = {side: [f for f in df.schema.fields if f.name != key] for side, df in tables.items()}
    records = {
        side: df.select(F.col(f"`{key}`").alias("key"), F.struct(*[F.col(f"`{f.name}`") for f in fields[side]]).alias(side))
        .filter("key is not null").groupBy("key").agg(F.any_value(side).alias(side))
        for side, df in tables.items()
    }
    pairs = [(i, j) for i, e in enumerate(fields["e"]) for j, a in enumerate(fields["a"]) if _comparable(e.dataType, a.dataType)]
    counts = []
    for i, j in pairs:
        e, a = _value("e", fields["e"][i]), _value("a", fields["a"][j])
        counts += [F.count_if(e == a), F.count(F.when(e.isNotNull() & a.isNotNull(), 1))]
    found: dict[int, tuple] = {}
    if counts:
        row = records["e"].join(records["a"], "key").agg(F.array(*counts).alias("counts")).first()["counts"]
        for (i, j), agreeing, compared in zip(pairs, row[::2], row[1::2]):
            names = fields["e"][i].name, fields["a"][j].name
            rank = (agreeing, names[0] == names[1], -j)
            if agreeing and rank > found.get(i, ((0,),))[0]:
                found[i] = (rank, names[1], agreeing, compared)
    rows = [(f.name, *found.get(i, (None, None, 0, 0))[1:]) for i, f in enumerate(fields["e"])]
    return expected.sparkSession.createDataFrame(rows, PROPOSAL_SCHEMA)
