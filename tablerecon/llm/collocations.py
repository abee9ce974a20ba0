"""Phrases whose words keep company more often than chance would have it.

Every word opens one window: itself and the words that lead on from it, padded
where its piece of text ends. Only these longest windows are counted. A
phrase occurs exactly where a window starts with it, so Spark's ROLLUP over the
window columns gives the counts of all shorter phrases, and no second pass
lists pairs and single words apart.

Tasks count the windows of their own documents and send them on in blocks of
many windows. A window too rare to be a phrase is shortened before the ROLLUP,
which changes no count that a phrase needs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerecon.llm.common import read_table, stored

LONGEST = 3
LEAST_COUNT = 10
#: A phrase is dropped if a longer one has this share of its occurrences.
COVERED_PERCENT = 50
TOP = 2000
UNKNOWN_GROUP = "und"
#: Ends a piece of text; UTF-8 has no such byte.
BREAK = b"\xff"
#: Lower-cases A-Z, turns marks and line ends into breaks and tabs into blanks.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + 10 * BREAK + b" ")
#: A long text is counted in parts of about so many bytes, cut at breaks.
PART_BYTES = 1 << 20
#: Different windows that a task counts before it sends them on.
HELD_WINDOWS = 400_000
#: Blocks of windows for each shuffle partition; one block is merged at a time.
BLOCKS_PER_PARTITION = 8
#: Rows of a group are ranked in so many parts before the final ranking.
RANKED_PARTS = 64


def windows_of(text: bytes, longest: int) -> Iterator[list[bytes]]:
    """The windows of ``text``, their words joined by blanks; where a piece
    ends, breaks stand for the missing words."""
    text, start = text.translate(FOLD), 0
    while start < len(text):
        end = text.find(BREAK, start + PART_BYTES) + 1 or len(text)
        pads = (longest - 1) * (b" " + BREAK)
        words = (text[start:end].replace(BREAK, pads + b" ") + pads).split()
        windows = map(b" ".join, zip(*(words[i:] for i in range(longest))))
        yield [window for window in windows if window[0] != BREAK[0]]
        start = end


def shortened(counts: dict[bytes, int], longest: int, least: int) -> list[tuple[bytes, int]]:
    """``counts`` with every window that occurs fewer than ``least`` times cut
    to its longest beginning that is frequent, or to its first word."""
    kept, held = [], set()
    for size in range(longest - 1, 0, -1):
        shorter, longer = defaultdict(int), set()
        for window, n in counts.items():
            start = window.rsplit(b" ", 1)[0]
            if n >= least or window in held:
                kept.append((window, n))
                longer.add(start)
            else:
                shorter[start] += n
        # A frequent window makes its beginnings frequent, whatever is left of them.
        counts, held = shorter, longer | {w.rsplit(b" ", 1)[0] for w in held}
    return kept + list(counts.items())


def count_windows(docs: DataFrame, group: Column, text: Column, longest: int, least: int) -> DataFrame:
    """``grp``, ``words`` and ``n``: how often each window occurs in a group,
    rare windows shortened. A window may have several rows."""
    spark = docs.sparkSession
    blocks = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def blocks_of(counts: dict[str, Counter]) -> pa.RecordBatch:
        rows = {}
        for name, held in counts.items():
            dealt = defaultdict(lambda: ([], []))
            for window, n in held.items():
                # The first byte of the second word spreads the followers of a frequent word.
                windows, numbers = dealt[crc32(window[: window.index(b" ") + 2]) % blocks]
                windows.append(window)
                numbers.append(n)
            rows |= {(block, name): held for block, held in dealt.items()}
        return pa.RecordBatch.from_arrays(
            [
                pa.array([block for block, _ in rows], pa.int32()),
                pa.array([name for _, name in rows], pa.string()),
                pa.array([b"\n".join(windows) for windows, _ in rows.values()], pa.binary()),
                pa.array([np.asarray(n, "<u4").tobytes() for _, n in rows.values()], pa.binary()),
            ],
            names=["block", "grp", "windows", "counts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held = counts[name]
                for windows in windows_of(text.as_py().encode(), longest):
                    held.update(windows)
                    if len(held) >= HELD_WINDOWS:
                        yield blocks_of({name: held})
                        held.clear()
            if sum(map(len, counts.values())) >= HELD_WINDOWS:
                yield blocks_of(counts)
                counts.clear()
        if counts:
            yield blocks_of(counts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i) for i in range(4))))
        for (_, name), block in groupby(rows, lambda row: (row[0].as_py(), row[1].as_py())):
            total = defaultdict(int)
            for _, _, windows, numbers in block:
                for window, n in zip(windows.as_py().split(b"\n"), np.frombuffer(numbers.as_py(), "<u4").tolist()):
                    total[window] += n
            words, n = zip(*((window.replace(b" " + BREAK, b""), n) for window, n in shortened(total, longest, least)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(n), pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())],
                names=["grp", "words", "n"],
            )

    parts = docs.select(group.alias("grp"), F.coalesce(text.cast("string"), F.lit("")).alias("text")).mapInArrow(
        count, "block int, grp string, windows binary, counts binary"
    )
    return parts.repartition("block").sortWithinPartitions("block", "grp").mapInArrow(merge, "grp string, words string, n long")


def phrase_counts(windows: DataFrame, longest: int) -> DataFrame:
    """The occurrences ``f`` of every phrase (``words``, an array) of a group.
    A row without words holds the number of all words of the group."""
    names = [f"w{i}" for i in range(longest)]
    words = F.split("words", " ")
    columns = [F.coalesce(F.get(words, F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(names)]
    summed = windows.select("grp", "n", *columns).rollup("grp", *names).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    # The sum over one more column left out belongs to a phrase one word shorter.
    size = F.lit(longest) - F.length(F.replace(F.bin("left_out"), F.lit("0"), F.lit("")))
    phrases = summed.filter("grp is not null").select("grp", F.array(*names).alias("all"), size.alias("size"), "f")
    return phrases.filter((F.col("size") == 0) | (F.element_at("all", F.greatest("size", F.lit(1))) != "")).select(
        "grp", F.slice("all", F.lit(1), F.col("size")).alias("words"), "f"
    )


def mine_phrases(
    docs: DataFrame,
    group_col: str = "lang",
    text_col: str = "text",
    longest: int = LONGEST,
    least: int = LEAST_COUNT,
    covered_percent: int = COVERED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each group of documents.

    Texts fold A-Z and break at ``.,;:!?`` and line ends; words are what blanks
    and tabs part. A phrase counts with at least ``least`` occurrences ``a``.
    Cut in two, its parts occur ``l`` and ``r`` times and it scores
    floor(1000000 * a * a / (l * r)); its lowest-scoring cut counts, the
    earliest if several do. A phrase inside a longer one that has
    ``covered_percent`` of its occurrences or more is dropped.

    Returns the group, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the group) and ``score``, ties in order of ``a`` descending, then
    ``phrase``. Null groups are ``und``; null and empty texts have no words;
    repeated rows count each. Other columns are ignored; an empty table gives
    no rows.
    """
    group = F.coalesce(F.col(group_col).cast("string"), F.lit(UNKNOWN_GROUP))
    windows = count_windows(docs, group, F.col(text_col), longest, least)
    known = stored(
        phrase_counts(windows, longest).filter((F.col("f") >= least) | (F.size("words") == 0))
        .withColumn("phrase", F.array_join("words", " ")),
        "phrase-counts",
    )
    found = known.filter("size(words) > 1").withColumnRenamed("f", "a")

    def part(name: str) -> DataFrame:
        return known.filter("size(words) > 0").select("grp", F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name))

    cut = found.select("grp", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cut = cut.select(
        "grp", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("l_part"),
        F.array_join(F.expr("slice(words, k + 1, size(words) - k)"), " ").alias("r_part"),
    ).join(part("l"), ["grp", "l_part"]).join(part("r"), ["grp", "r_part"])
    score = F.expr("(1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0))) div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0)))")
    scored = cut.groupBy("grp", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = found.filter("size(words) > 2").select(
        "grp", "words", F.col("a").alias("longer"), F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size")
    ).select("grp", "longer", F.explode(F.expr("transform(sequence(1, size(words) - size + 1), i -> array_join(slice(words, i, size), ' '))")).alias("phrase"))
    inner = inner.groupBy("grp", "phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(inner, ["grp", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )

    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    spread = free.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    first = spread.withColumn("rank", F.row_number().over(Window.partitionBy("grp", "part").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order))).filter(F.col("rank") <= top)
    totals = known.filter("size(words) = 0").select("grp", F.col("f").alias("n"))
    return ranked.join(totals, "grp").select(
        F.col("grp").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
