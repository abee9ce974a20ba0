"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.workspace import fresh_path

#: ASCII white space: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = r"[\x20\x09-\x0D]"
#: Groups with at least this share of all rows are few enough to broadcast.
LARGE_SHARE = 1 / 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it
    back, so that later steps neither recompute it nor depend on executors
    that may be lost."""
    path = fresh_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, members: str, total: int) -> DataFrame:
    """Join each of the ``total`` rows with its group by ``key``; the column
    ``members`` of ``groups`` counts a group's rows. Rows of large groups, of
    which there are at most 1,024, stay where they are, so that no task
    receives a whole one. Keys are never null."""
    large = F.col(members) >= total * LARGE_SHARE
    few = F.broadcast(groups.filter(large))
    return rows.join(few, key).unionByName(rows.join(few, key, "left_anti").join(groups.filter(~large), key))


def split_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: a fixed split of
    documents that does not depend on their order or number."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: visible
    Latin-1 characters stand for themselves, others follow from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
