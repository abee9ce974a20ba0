"""Pairing with keys spread over tasks gives exactly the result of one window."""

import pytest
from pyspark.sql import functions as F

from tablerecon import compare_with_tolerance
from tests.oracle import spark_bag


def uses_pieces(df) -> bool:
    text = df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return "__tr_part" in text


@pytest.fixture(autouse=True)
def several_partitions(spark):
    # Small inputs would otherwise be merged into one range partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def ledger_like(spark, n, side):
    # Made-up lines: key 0 holds about a third of all rows, with repeated
    # and NULL amounts so that ties cross piece boundaries.
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).cast("bigint").alias("acct"),
        F.when(F.col("id") % 17 == 0, F.lit(None)).otherwise((F.col("id") * 7919 % 1000) / F.lit(100.0)).alias("amt"),
    )
    if side == "actual":
        df = df.select("acct", F.when(F.col("amt") > 5, F.col("amt") + F.lit(0.004)).otherwise(F.col("amt")).alias("amt"))
    return df


def test_hot_key_path_equals_local_path(spark):
    e = ledger_like(spark, 3000, "expected")
    a = ledger_like(spark, 2900, "actual")
    local = compare_with_tolerance(e, a, 0.01, keys=["acct"], compare=["amt"])
    split = compare_with_tolerance(e, a, 0.01, keys=["acct"], compare=["amt"], spread_keys=True)
    assert uses_pieces(split) and not uses_pieces(local)
    assert spark_bag(split) == spark_bag(local)
    assert local.count() == 3000


def test_hot_key_path_with_null_keys(spark):
    e = spark.range(600).select(F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.lit(1)).cast("int").alias("k"), (F.col("id") % 7).cast("double").alias("v"))
    a = spark.range(590).select(F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.lit(1)).cast("int").alias("k"), (F.col("id") % 7).cast("double").alias("v"))
    local = compare_with_tolerance(e, a, 0.01, keys=["k"])
    split = compare_with_tolerance(e, a, 0.01, keys=["k"], spread_keys=True)
    assert uses_pieces(split)
    assert spark_bag(split) == spark_bag(local)


def test_no_key_comparison_splits_without_a_cross_join(spark):
    e = spark.range(400).select((F.col("id") % 37).cast("double").alias("v"))
    a = spark.range(400).select(((F.col("id") * 11) % 37).cast("double").alias("v"))
    local = compare_with_tolerance(e, a, 0.01, keys=[])
    split = compare_with_tolerance(e, a, 0.01, keys=[], spread_keys=True)
    assert uses_pieces(split)
    assert spark_bag(split) == spark_bag(local)
    text = split.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(split._jdf.queryExecution(), "formatted")
    assert "NestedLoop" not in text and "Cartesian" not in text


def test_hot_key_path_with_nested_and_text_columns(spark):
    # Made-up rows: one hot key, ordering over text, arrays, structs and NULLs.
    def side(n, shift):
        return spark.range(n).select(
            F.when(F.col("id") % 4 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 9).cast("string"))).alias("k"),
            F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.concat(F.lit("m"), (F.col("id") % 17).cast("string"))).alias("memo"),
            F.array((F.col("id") % 5).cast("string"), F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.lit("x"))).alias("tags"),
            F.struct((F.col("id") % 3).alias("a"), F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.lit("s")).alias("b")).alias("src"),
            ((F.col("id") * 31 % 97) / F.lit(10.0) + F.lit(shift)).alias("v"),
        )

    e, a = side(1200, 0.0), side(1150, 0.004)
    local = compare_with_tolerance(e, a, 0.01, keys=["k"])
    split = compare_with_tolerance(e, a, 0.01, keys=["k"], spread_keys=True)
    assert uses_pieces(split)
    assert spark_bag(split) == spark_bag(local)


def test_hot_key_made_of_one_repeated_row(spark):
    # Made-up pair: the hot key is mostly copies of one row on both sides,
    # with different copy counts, plus a few other values.
    def side(copies, extra):
        rep = spark.range(copies).select(F.lit("hot").alias("k"), F.lit(5.0).alias("v"))
        other = spark.range(extra).select(
            F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.lit("cold")).alias("k"), (F.col("id") % 7).cast("double").alias("v")
        )
        return rep.unionByName(other)

    e, a = side(9000, 40), side(8700, 37)
    local = compare_with_tolerance(e, a, 0.01, keys=["k"])
    split = compare_with_tolerance(e, a, 0.01, keys=["k"], spread_keys=True)
    assert uses_pieces(split)
    assert spark_bag(split) == spark_bag(local)


def test_many_hot_keys_and_differing_types(spark):
    # Made-up rows: 300 keys of equal size, a decimal on one side and a double on the other.
    def side(n, dtype):
        return spark.range(n).select((F.col("id") % 300).alias("k"), (F.col("id") * 37 % 101 / 4).cast(dtype).alias("v"))

    e, a = side(6000, "decimal(12,2)"), side(5900, "double")
    local = compare_with_tolerance(e, a, 0.01, keys=["k"])
    split = compare_with_tolerance(e, a, 0.01, keys=["k"], spread_keys=True)
    assert split.schema["v_expected"].dataType.simpleString() == "decimal(12,2)"
    assert spark_bag(split) == spark_bag(local)
