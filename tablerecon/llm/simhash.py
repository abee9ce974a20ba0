"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles. Fingerprints at most ``radius`` bits apart are linked. They
are found through 2 ** (radius + 1) - 1 bit masks: each bit position has a
random vector of radius + 1 bits, and a mask keeps the positions whose vector
has an odd overlap with the mask's own. For any ``radius`` positions some mask
leaves all of them out, so every pair to be linked shares a masked value there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.llm.common import read_table, stored
from tablerecon.llm.components import component_labels

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LINKS = "array<struct<a:bigint,b:bigint>>"


def fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit majority vote of a text's shingle hashes; 0 without words.
    A text shorter than a shingle is hashed as one."""
    from xxhash import xxh64_intdigest

    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()
    last = min(words_per_shingle, len(words)) - 1
    votes, n = np.zeros(64, dtype=np.int64), len(words) - last
    for at in range(0, n, 1 << 16):
        spans = zip(starts[at : min(at + (1 << 16), n)], ends[at + last :])
        hashes = np.array([xxh64_intdigest(line[i:j], HASH_SEED) for i, j in spans], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n).view(">u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """The id column and ``print``, the fingerprint as a signed 64-bit number."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint((t.as_py() or "").encode(), words_per_shingle) for t in batch.column(1)]
            prints = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=[id_col, "print"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(scan, f"`{id_col}` {id_type}, print long")


def covering_masks(radius: int, seed: int = 1) -> list[int]:
    """The masks as signed 64-bit numbers."""
    kinds = 1 << (radius + 1)
    # Position vectors are as even as possible over all values, in random order.
    vectors = np.random.default_rng(seed).permutation(np.arange(64) % kinds)
    odd = [[bin(int(v) & mask).count("1") & 1 for v in vectors] for mask in range(1, kinds)]
    return [int(np.packbits(np.array(bits, dtype=np.uint8)).view(">i8")[0]) for bits in odd]


def spanning_links(prints: np.ndarray, radius: int) -> list[dict]:
    """Links that connect the prints of one bucket as all pairs within
    ``radius`` would. Each print is compared with those not reached so far, so
    a dense group costs little and no pair list is built."""
    rest, links = np.unique(prints), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        root = int(queue[0])
        while queue and len(rest):
            near = np.bitwise_count((rest ^ queue.pop()).view(np.uint64)) <= radius
            if near.any():
                queue += list(rest[near])
                links += [{"a": int(b), "b": root} for b in rest[near]]
                rest = rest[~near]
    return links


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through
    others, at ``radius`` differing bits or fewer.

    Returns one row per input row: the id column, ``print`` (signed 64-bit)
    and ``component_id``, the smallest id of its group. Null texts and texts
    without words have print 0 and are linked like any other. Rows with null
    or repeated ids stay; other columns are ignored; an empty table gives no
    rows. Documents with one print are linked through it, never in pairs.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(covering_masks(radius))])
    buckets = (
        prints.select("print").distinct().select("print", F.inline(masks))
        .groupBy("mask", "part").agg(F.collect_list("print").alias("prints")).filter(F.size("prints") > 1)
    )

    @F.pandas_udf(LINKS)
    def links_of(groups: pd.Series) -> pd.Series:
        return pd.Series([spanning_links(np.asarray(g, dtype=np.int64), radius) for g in groups])

    links = buckets.select(F.inline(links_of("prints")))
    labels = component_labels(links)
    first = prints.groupBy("print").agg(F.min(id_col).alias("first")).join(
        labels.withColumnRenamed("node", "print"), "print", "left"
    ).withColumn("root", F.coalesce("root", "print"))
    smallest = first.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(first.select("print", "root").join(smallest, "root").drop("root"), "print").select(
        id_col, "print", "component_id"
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it is in."""
    return near_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
