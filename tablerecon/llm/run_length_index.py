"""Cut passages that occurred earlier in the corpus, exact to the byte.

A passage of ``length`` bytes that starts at one of two equal places has the
same rarest gram there, by hash. Grams that occur once are ruled out first, so
only text around repeated grams moves. It meets in blocks by gram, copies of
the same stretch are set aside, and the rest of a block, very repetitive text,
gets a run-length index: its Burrows-Wheeler transform changes letter in few
places, and only at these run ends is a match measured. Streaming through the
text, a match shrinks by one letter a step until the next sampled run end.
Long matches mark what an earlier place already says.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.llm.common import read_table

LENGTH = 100
#: Bytes of the grams that bring equal passages together.
GRAM = 24
#: Window starts that are hashed at a time.
SLICE = 1 << 20
#: Grams, and different stretches, that a task holds before it sends them on.
HELD_GRAMS, HELD_STRETCHES = 1 << 20, 200_000
#: Blocks for each shuffle partition; one block is in memory at a time.
BLOCKS_PER_PARTITION = 8
#: Text of one index; a block with more has several.
INDEX_BYTES = 1 << 19
SEPARATOR = 255
BASE = 0x9E3779B97F4A7C15
PLACE = np.dtype([("id", "<i8"), ("doc", "<i8"), ("start", "<i8"), ("size", "<u2"), ("gram", "<u2")])


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place on."""
    def joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
        return left[: len(right)] * np.uint64(pow(BASE, size, 1 << 64)) + right

    one = text.astype(np.uint64) + np.uint64(1)
    two = joined(one, one[1:], 1)
    four = joined(two, two[2:], 2)
    eight = joined(four, four[4:], 4)
    sixteen = joined(eight, eight[8:], 8)
    h = joined(sixteen, eight[16:], 8)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def anchors(text: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Deal the starts of all passages of ``length`` bytes to grams: for each
    gram its hash, the first start, the number of starts, and its own place
    after the first start. Equal passages lie alike around equal grams."""
    whole = np.frombuffer(text, np.uint8)
    low = np.uint64((1 << 24) - 1)
    for begin in range(0, len(text) - length + 1, SLICE):
        hashes = _gram_hashes(whole[begin : begin + SLICE + length - 1])
        least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
        span, grams = 1, length - GRAM + 1
        while 2 * span <= grams:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < grams:
            least = np.minimum(least[: len(least) - (grams - span)], least[grams - span :])
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        at = (least[first] & low).astype(np.int64)
        yield hashes[at].view(np.int64), first + begin, np.diff(first, append=len(least)), at - first


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``text`` in the order of what follows them, and the rank
    of each place. Ranks by the first bytes are doubled until all differ."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key, known = np.zeros(n, np.uint64), 8
    for i in range(8):
        key = key << np.uint64(8) | padded[i : n + i]
    while True:
        order = np.argsort(key)
        changes = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = changes
        if changes[-1] == n - 1:
            return order, rank
        after = np.zeros(n, np.int64)
        after[: max(n - known, 0)] = rank[known:] + 1
        key, known = rank.astype(np.uint64) << np.uint64(32) | after.astype(np.uint64), 2 * known


class RunLengthIndex:
    """Stretches of text, which all differ, behind a run-compressed transform.

    ``samples`` are the run ends and the starts of stretches, as places in the
    text; ``sources`` and ``lengths`` tell the match measured at each.
    """

    def __init__(self, stretches: list[bytes]):
        self.text = np.frombuffer(b"".join(s + bytes([SEPARATOR]) for s in stretches), np.uint8)
        self.starts = np.cumsum([0, *(len(s) + 1 for s in stretches[:-1])])
        self.order, rank = suffix_order(self.text)
        transform = self.text[self.order - 1]
        run_ends = np.concatenate([[True], transform[1:] != transform[:-1]])
        sampled = np.zeros(len(self.text), bool)
        sampled[self.order[run_ends]] = True
        sampled[self.starts] = True
        # The text's first place follows nothing, so no match runs on from or to it.
        sampled[self.order[(rank[0] + 1) % len(rank)]] = True
        self.samples = np.flatnonzero(sampled)
        self.sources = self.order[rank[self.samples] - 1]
        self.lengths = np.where(rank[self.samples] > 0, self._common(self.samples, self.sources), 0)

    def _common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many letters agree from the places ``left`` and ``right`` on,
        up to the end of a stretch."""
        size, open_ = np.zeros(len(left), np.int64), np.arange(len(left))
        last = len(self.text) - 1
        while len(open_):
            a, b = self.text[np.minimum(left[open_] + size[open_], last)], self.text[np.minimum(right[open_] + size[open_], last)]
            open_ = open_[(a == b) & (a != SEPARATOR)]
            size[open_] += 1
        return size

    def matching_statistics(self) -> np.ndarray:
        """For each place, how far it matches the place before it in order."""
        since = np.zeros(len(self.text), np.int64)
        since[self.samples[1:]] = 1
        sample = np.cumsum(since)
        return self.lengths[sample] - (np.arange(len(self.text)) - self.samples[sample])

    def repeats(self, length: int) -> np.ndarray:
        """Whether the ``length`` letters from each place on have an earlier place."""
        linked = self.matching_statistics()[self.order] >= length
        groups = np.flatnonzero(~linked)
        earliest = np.minimum.reduceat(self.order, groups)
        found = np.zeros(len(self.text), bool)
        found[self.order] = earliest[np.cumsum(~linked) - 1] < self.order
        return found


def _blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[list]]]:
    """Rows of sorted batches by their first column, as lists of Python values."""
    values = ([column[i].as_py() for column in batch.columns] for batch in rows for i in range(len(batch)))
    return groupby(values, itemgetter(0))


def repeated_grams(texts: DataFrame, length: int, blocks: int) -> DataFrame:
    """``doc`` and ``places`` (packed start, number of starts and gram place)
    of every gram that has the same hash as another."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def rows() -> pa.RecordBatch:
            hashes, docs, places = map(np.concatenate, zip(*held))
            _, first, owner, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            # One of each gram asks the other tasks; those repeated here are known.
            known = np.flatnonzero(count[owner] > 1)
            block = (hashes[first] >> 20) % blocks
            order = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[order], prepend=-1))
            parts = [(int(block[part[0]]), hashes[first[part]], docs[first[part]], places[first[part]]) for part in np.split(order, cuts[1:])]
            parts.append((int(block[0]), np.zeros(0, np.int64), docs[known], places[known]))
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([part[0] for part in parts], pa.int32()), *(pa.array([part[i].tobytes() for part in parts], pa.binary()) for i in (1, 2, 3))],
                names=["block", "hashes", "docs", "places"],
            )

        size = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for hashes, first, count, at in anchors(text.as_py().encode(), length):
                    held.append((hashes, np.full(len(hashes), doc), first << 16 | count << 8 | at))
                    size += len(hashes)
                    if size >= HELD_GRAMS:
                        yield rows()
                        size = 0
        if held:
            yield rows()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _blocks(batches):
            known, asked = [], []
            for _, *columns in rows:
                hashes, docs, places = (np.frombuffer(column, "<i8") for column in columns)
                if len(hashes):
                    asked.append((hashes, docs, places))
                elif len(docs):
                    known.append((docs, places))
            if asked:
                hashes, docs, places = map(np.concatenate, zip(*asked))
                _, owner, count = np.unique(hashes, return_inverse=True, return_counts=True)
                known.append((docs[count[owner] > 1], places[count[owner] > 1]))
            for docs, places in known:
                yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(places)], names=["doc", "place"])

    sent = texts.select("doc", "text").mapInArrow(send, "block int, hashes binary, docs binary, places binary")
    found = sent.repartition("block").sortWithinPartitions("block").mapInArrow(find, "doc long, place long")
    return found.groupBy("doc").agg(F.collect_set("place").alias("places"))


def repeated_passages(stretches: DataFrame, length: int, blocks: int) -> DataFrame:
    """``doc``, ``first`` and ``last``: ranges of starts whose ``length`` bytes
    have an earlier place. ``stretches`` has the texts with their ``places``."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple] = {}
        copies: list[tuple[int, int, int]] = []

        def rows() -> pa.RecordBatch:
            dealt = defaultdict(lambda: ([], []))
            for stretch, place in held.items():
                texts, places = dealt[crc32(stretch[place[4] : place[4] + GRAM]) % blocks]
                texts.append(stretch)
                places.append(place)
            parts = [(block, b"".join(texts), np.array(places, PLACE).tobytes()) for block, (texts, places) in dealt.items()]
            parts.append((next(iter(dealt)), b"", np.array(copies, "<i8").tobytes()))
            held.clear()
            copies.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*parts), (pa.int32(), pa.binary(), pa.binary()))],
                names=["block", "texts", "places"],
            )

        for batch in batches:
            for id_, doc, text, places in zip(*(column.to_pylist() for column in batch.columns)):
                text = text.encode()
                for place in places:
                    start, count, at = place >> 16, place >> 8 & 255, place & 255
                    stretch, here = text[start : start + count + length - 1], (id_, doc, start, count + length - 1, at)
                    # Of equal stretches the earliest goes on; a later one repeats it whole.
                    if there := held.get(stretch):
                        here, later = min(here, there), max(here, there)
                        copies.append((later[1], later[2], later[2] + count))
                    held[stretch] = here
                if len(held) >= HELD_STRETCHES:
                    yield rows()
        if held:
            yield rows()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _blocks(batches):
            found: list[np.ndarray] = []
            first: dict[bytes, tuple] = {}
            for _, texts, places in rows:
                if not texts:
                    found.append(np.frombuffer(places, "<i8").reshape(-1, 3))
                    continue
                at, copies = 0, []
                for here in np.frombuffer(places, PLACE).tolist():
                    stretch = texts[at : at + here[3]]
                    at += here[3]
                    if there := first.get(stretch):
                        here, later = min(here, there), max(here, there)
                        copies.append((later[1], later[2], later[2] + later[3] - length + 1))
                    first[stretch] = here
                found.append(np.array(copies, np.int64).reshape(-1, 3))
            found += _matched(first, length)
            doc, begin, end = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(begin), pa.array(end)], names=["doc", "first", "last"])

    sent = stretches.select("id", "doc", "text", "places").mapInArrow(send, "block int, texts binary, places binary")
    return sent.repartition("block").sortWithinPartitions("block").mapInArrow(match, "doc long, first long, last long")


def _matched(stretches: dict[bytes, tuple], length: int) -> Iterator[np.ndarray]:
    """Ranges of repeated starts among different stretches around their grams."""
    by_gram = defaultdict(list)
    for stretch, place in stretches.items():
        by_gram[stretch[place[4] : place[4] + GRAM]].append((place, stretch))
    held, size = [], 0
    groups = [group for group in by_gram.values() if len(group) > 1]
    for i, group in enumerate(groups):
        held += group
        size += sum(len(stretch) for _, stretch in group)
        if size >= INDEX_BYTES or i == len(groups) - 1:
            # In the order of their places, so that an earlier place comes first.
            held.sort()
            index = RunLengthIndex([stretch for _, stretch in held])
            repeats = index.repeats(length).astype(np.int8)
            begin, end = np.flatnonzero(np.diff(repeats, prepend=0) == 1), np.flatnonzero(np.diff(repeats, append=0) == -1) + 1
            owner = np.searchsorted(index.starts, begin, "right") - 1
            docs, starts = (np.array([place[i] for place, _ in held], np.int64) for i in (1, 2))
            moved = starts[owner] - index.starts[owner]
            yield np.stack([docs[owner], begin + moved, end + moved], axis=1)
            held, size = [], 0


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by ``length`` bytes that also start earlier: in
    a row with a smaller id (integers; null is last) or earlier in the text.

    Returns the id column, ``n_bytes`` of the text in UTF-8, ``n_removed``,
    ``n_spans`` (runs cut out) and ``kept``, the other bytes joined. Null
    counts as empty. Rows that repeat both id and text are one document listed
    again and share its result; of different texts under one id, either may
    be the earlier. Other columns are ignored; an empty table gives no rows.
    """
    if not GRAM < length <= 255:
        raise ValueError(f"length must be above {GRAM} and at most 255")
    blocks = BLOCKS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("id", "text"))
    grams = repeated_grams(texts.filter(F.octet_length("text") >= length), length, blocks)
    known = F.coalesce(F.col("id").cast("long"), F.lit((1 << 63) - 1)).alias("id")
    again = texts.join(grams.hint("shuffle_hash"), "doc").select(known, "doc", "text", "places")
    found = repeated_passages(again, length, blocks).groupBy("doc").agg(
        F.collect_set(F.struct("first", "last")).alias("ranges")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                text, kept, spans, end = text.as_py().encode(), [], 0, 0
                for first, last in sorted((r["first"], r["last"]) for r in ranges.as_py() or ()):
                    if first > end or not spans:
                        kept.append(text[end:first])
                        spans += 1
                    end = max(end, last + length - 1)
                kept = b"".join([*kept, text[end:]])
                rows.append((len(text), len(text) - len(kept), spans, kept))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    joined = texts.join(found.hint("shuffle_hash"), "doc", "left").select("id", "text", "ranges")
    return joined.mapInArrow(cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are cut."""
    return cut_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
