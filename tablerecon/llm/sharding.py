"""Split records into shards of near equal size by sampled range boundaries.

Keys are sampled in proportion to record size, and quantiles of the sample cut
the key order into ranges of similar size. Ranges are measured, and those that
the sample misjudged are cut again at further sampled keys. A hash of the
content and a row number follow the key, so a range can end inside a key, or
among identical rows, too frequent for one range. The measured sizes then place
each record exactly: shard borders fall where the running size passes an equal
share, inside a range if need be.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tablerecon.llm.common import read_table, stored

#: Ranges are sorted in one task each; this is their intended size.
RANGE_BYTES = 256 << 20
RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 8
#: A range this many times its intended size is cut again.
OVERFULL = 2
_ORDER = ["_known", "_key", "_tie", "_row"]


def _sampled_keys(keyed: DataFrame, step: float, turn: int) -> list[tuple]:
    """Keys drawn with odds in proportion to size; a record larger than
    ``step`` is drawn once. The draw depends on the record and ``turn`` alone."""
    draw = F.pmod(F.xxhash64("_tie", "_row", F.lit(turn)), F.lit(1 << 40)) / float(1 << 40)
    rows = keyed.filter(draw < F.col("_size") / step).select(*_ORDER).toPandas()
    return sorted(zip(*(rows[c] for c in _ORDER)))


def _quantiles(sample: list[tuple], ranges: int) -> list[tuple]:
    return [sample[i] for i in np.linspace(0, len(sample), ranges, endpoint=False).astype(int)[1:]] if sample else []


def _range_of(spark: SparkSession, bounds: list[tuple]) -> Column:
    """The number of the range, between sorted ``bounds``, that holds a record."""
    shared = spark.sparkContext.broadcast(bounds)

    @F.pandas_udf(IntegerType())
    def find(known: pd.Series, key: pd.Series, tie: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(shared.value, record) for record in zip(known, key, tie, row)], dtype="int32")

    return find(*_ORDER)


def _measured_ranges(slim: DataFrame, total: int, ranges: int) -> tuple[list[tuple], dict[int, tuple[int, int]]]:
    """Bounds of ranges, none of them overfull but for a single large record,
    and the size and number of records of each range that has any."""
    spark, intended = slim.sparkSession, max(1.0, total / ranges)
    step = max(1.0, intended / SAMPLES_PER_RANGE)
    bounds, turn = _quantiles(_sampled_keys(slim, step, 0), ranges), 0
    while True:
        placed = slim.withColumn("_range", _range_of(spark, bounds))
        sums = placed.groupBy("_range").agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("n"), F.max("_size").alias("largest")).collect()
        overfull = {r["_range"]: r["size"] for r in sums if r["size"] - r["largest"] > OVERFULL * intended}
        if not overfull:
            return bounds, {r["_range"]: (r["size"], r["n"]) for r in sums}
        turn += 1
        within = spark.createDataFrame([(i,) for i in overfull], "_range int")
        further: dict[int, list[tuple]] = {}
        for record in _sampled_keys(placed.join(F.broadcast(within), "_range", "left_semi"), step, turn):
            further.setdefault(bisect_right(bounds, record), []).append(record)
        cuts = [cut for i, sample in further.items() for cut in _quantiles(sample, int(overfull[i] // intended) + 1)]
        bounds = sorted({*bounds, *cuts})


def shard_by_size(df: DataFrame, key: str, size: Column, shards: int = 8, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the
    shard, from 0 without gaps) to every record of ``df``.

    ``size`` gives a positive record size. Shards hold consecutive keys and
    their sizes differ by about one record. Null keys come first. Equal keys
    and identical rows, however many, are spread. Columns of ``df`` named
    ``shard`` or ``slot`` are replaced; others may have any names. An empty
    table gives no rows. The rows are stored once, so that their numbers stay
    the same whenever they are read.
    """
    content = F.xxhash64(*[F.to_json(F.struct(F.col(f"`{f.name}`"))) if "map" in f.dataType.simpleString() else F.col(f"`{f.name}`") for f in df.schema])
    numeric = df.schema[key].dataType.typeName() in ("byte", "short", "integer", "long")
    value = F.col(f"`{key}`").cast("long" if numeric else "string")
    keyed = stored(df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_record"),
        size.cast("long").alias("_size"),
        value.isNotNull().alias("_known"),
        F.coalesce(value, F.lit(0 if numeric else "")).alias("_key"),
        content.alias("_tie"),
        F.monotonically_increasing_id().alias("_row"),
    ), "keyed-records")
    slim = keyed.drop("_record")
    total = slim.agg(F.sum("_size")).first()[0] or 0
    bounds, measured = _measured_ranges(slim, total, shards * RANGES_PER_SHARD + total // range_bytes)
    in_range = _range_of(df.sparkSession, bounds)
    order = Window.partitionBy("_range").orderBy(*_ORDER)
    before, size_so_far, rows_so_far = [], 0, 0
    for i in range(len(bounds) + 1):
        before.append((i, size_so_far, rows_so_far))
        size_so_far += measured.get(i, (0, 0))[0]
        rows_so_far += measured.get(i, (0, 0))[1]
    starts = df.sparkSession.createDataFrame(before, "_range int, _size_before long, _rows_before long")
    middle = F.col("_size_before") + F.col("_upto") - F.col("_size") / 2
    shard = F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int")

    def with_shard(rows: DataFrame) -> DataFrame:
        """Running size and position within the range, then within all."""
        upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        placed = rows.withColumn("_range", in_range).withColumns({
            "_upto": F.sum("_size").over(upto), "_at": F.row_number().over(order).cast("long") - 1,
        })
        return placed.join(F.broadcast(starts), "_range").withColumns({"shard": shard, "slot": F.col("_rows_before") + F.col("_at")})

    firsts = with_shard(slim).groupBy("shard").agg(F.min("slot").alias("_first"))
    return with_shard(keyed).join(F.broadcast(firsts), "shard").select(
        *[F.col("_record")[c].alias(c) for c in df.columns if c not in ("shard", "slot")], "shard", (F.col("slot") - F.col("_first")).alias("slot")
    )


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, balanced by bytes of text."""
    docs = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return shard_by_size(docs.select("doc_id", "text"), "doc_id", size, shards).select(
        "doc_id",
        size.cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
