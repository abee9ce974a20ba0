"""Exact deduplication that shuffles only rows which may have a copy.

The first pass counts, for every row, a few slots given by its hash, and
keeps one bit for each slot that was hit more than once: a Bloom filter of
repeated hashes. In the second pass a row with an unset bit cannot have a copy
and is final where it stands; the others, true copies and a few false alarms,
are grouped by a digest of their text. Texts are read once; both passes work on
their stored digests.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tablerecon.llm.common import ASCII_SPACE, join_groups, read_table, stored

HASHES = 2
BITS_PER_ROW = 32
#: 2 ** 29 bits are 64 MB; with more rows the filter lets more rows shuffle.
MAX_BITS = 1 << 29


def without_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), f"{ASCII_SPACE}+", "")


def _slots(key: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits)) for seed in range(HASHES)]


def repeated_filter(keys: DataFrame, bits: int) -> bytes:
    """One bit per slot, set if at least two of the hashes in column ``h`` hit
    it. The result has ``bits`` / 8 bytes, whatever the number of rows."""
    hit = (
        keys.select(F.explode(F.array_distinct(F.array(*_slots(F.col("h"), bits)))).alias("slot"))
        .groupBy("slot").count().filter("count > 1")
        .groupBy(F.expr("bitmap_bucket_number(slot + 1)").alias("bucket"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot + 1))").alias("bitmap"))
    )
    table = np.zeros(bits // 8, dtype=np.uint8)
    for row in hit.toLocalIterator():
        at = (row["bucket"] - 1) * 4096
        table[at : at + 4096] = np.frombuffer(row["bitmap"], dtype=np.uint8)[: len(table) - at]
    return table.tobytes()


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the documents whose texts are equal without white space.

    Returns one row per input row: the id column, ``keep_id`` (the id of the
    row that stays: most characters in the original text, then smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white
    space. Null counts as empty, and all empty texts are copies of each other.
    If rows repeat an id, each of those with the id that stays is kept. Other
    columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    body = without_space(F.col(text_col))
    rows = stored(docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.length(F.col(text_col).cast("string")), F.lit(0)).alias("chars"),
        F.sha2(body, 256).alias("text_sha256"),
    ).withColumn("h", F.xxhash64("text_sha256")), "digests")
    total = rows.count()
    bits = min(MAX_BITS, 1 << max(15, (BITS_PER_ROW * total).bit_length()))
    table = spark.sparkContext.broadcast(repeated_filter(rows.select("h"), bits))

    @F.pandas_udf(BooleanType())
    def may_repeat(first: pd.Series, second: pd.Series) -> pd.Series:
        held = np.frombuffer(table.value, dtype=np.uint8)
        found = np.ones(len(first), dtype=bool)
        for slot in (first.to_numpy(), second.to_numpy()):
            found &= (held[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
        return pd.Series(found)

    checked = rows.withColumn("repeats", may_repeat(*_slots(F.col("h"), bits)))
    alone = checked.filter("not repeats").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    doubtful = checked.filter("repeats").select("id", "chars", "text_sha256")
    groups = doubtful.groupBy("text_sha256").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("chars")).alias("fewer"), F.col("id"))).alias("first"),
    )
    grouped = join_groups(doubtful, groups, "text_sha256", "group_size", total).select(
        "id", F.col("first.id").alias("keep_id"), "group_size", "text_sha256"
    )
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stands for its group."""
    return mark_copies(read_table(spark, data_dir, "documents"))
