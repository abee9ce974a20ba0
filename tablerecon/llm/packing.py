"""Pack token sequences into fixed-length training windows.

Every task keeps a fixed number of open windows. A document's tokens go to
the open window they fit most tightly; when none has room, the fullest window
is closed, topped up with the head of the document if that leaves two useful
pieces. The windows still open when a partition ends are merged end to end
across partitions. Memory is bounded by the open windows, and the documents
are never shuffled: only the leftovers are joined with their new places.
"""

from __future__ import annotations

import json
import os
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerecon.llm.common import byte_letters, read_table, stored

WINDOW_TOKENS = 2048
OPEN_WINDOWS = 64
#: A document is not cut to top up a window if a piece would be shorter.
MIN_PIECE = 32
END_OF_TEXT = 1
#: Leftover windows of so many neighbouring partitions are merged in one run.
MERGED_PARTITIONS = 256

PIECES = (
    "{id} {id_type}, start long, length long, doc_tokens long, ids binary, "
    "part long, window long, offset long, leftover boolean"
)


def _plain_word_encoding(path: str):
    """The same merges for words that end in a blank, and which ids end a word.
    The blank stands for the vocabulary's mark of a word's end."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    if (mark := model["end_of_word_suffix"]) is None:
        raise ValueError(f"{path}: the vocabulary does not mark the ends of words")
    letters = byte_letters()
    ranks, final = {}, np.zeros(max(model["vocab"].values()) + 1, bool)
    for token, i in model["vocab"].items():
        stem = token.removesuffix(mark)
        final[i] = stem != token
        if letters.keys() >= set(stem):
            ranks[bytes(map(letters.__getitem__, stem)) + (b" " if final[i] else b"")] = i
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}), final


class WordEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    The vocabulary ignores case and white space and never joins text across
    white space, so a text's ids are those of its words in order, and a mark
    after a letter has ids of its own. Words repeat, so the ids of up to
    ``max_words`` of them are kept.
    """

    def __init__(self, path: str, max_words: int = 700_000, max_chars: int = 48):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.plain, self.final = _plain_word_encoding(path)
        self.max_words, self.max_chars = max_words, max_chars
        self.marks = {"": b""} | {mark: self._ids([mark])[0] for mark in ".,"}
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, words: list[str]) -> list[bytes]:
        """Plain lower-case words need no normalising or splitting, which take
        most of the tokenizer's time, so they are encoded in one joined text."""
        plain = [w.islower() and w.isalpha() and (w.isascii() or is_normalized("NFC", w)) for w in words]
        joined = "".join([f"{w} " for w, p in zip(words, plain) if p])
        ids = np.array(self.plain.encode_ordinary(joined), dtype="<u4")
        packed, ends = ids.tobytes(), (4 * np.flatnonzero(self.final[ids]) + 4).tolist()
        parts = map(packed.__getitem__, map(slice, [0, *ends], ends))
        if len(ends) == len(words):
            return list(parts)
        others = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [next(parts) if p else struct.pack(f"<{len(ids := next(others).ids)}I", *ids) for p in plain]

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        known = self.known
        new = list(set(words).difference(known))
        if new:
            marks = [w[-1] if w[-1] in ".," and w[-2:-1].isalpha() else "" for w in new]
            stems = [_lowered(w[:-1] if mark else w) for w, mark in zip(new, marks)]
            unseen = list(set(stems).difference(known))
            known.update(zip(unseen, self._ids(unseen)))
            known.update(zip(new, [known[stem] + self.marks[mark] for stem, mark in zip(stems, marks)]))
        packed = b"".join(map(known.__getitem__, words))
        if new:
            for word in [w for w in (*new, *unseen) if len(w) > self.max_chars]:
                known.pop(word, None)
            if len(known) > self.max_words:
                known.clear()
                known[""] = b""
        return packed


def _lowered(word: str) -> str:
    """``word`` in lower case, unless the tokenizer may see it otherwise: it
    composes letters first and knows one small sigma only."""
    return word.lower() if word.isascii() or ("Σ" not in word and is_normalized("NFC", word)) else word


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(path)


class OpenWindows:
    """The open windows of one task, ordered by free room."""

    def __init__(self, size: int, most_open: int, min_piece: int):
        self.size, self.most_open, self.min_piece = size, most_open, min_piece
        self.free: list[tuple[int, int]] = []
        self.held: dict[int, list[tuple]] = {}
        self.next_window = 0
        self.closed: list[tuple] = []

    def add(self, doc, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.size:
            self._open()
            start = self._put(len(self.free) - 1, doc, ids, start, self.size, total)
        while start < total:
            rest = total - start
            at = bisect_left(self.free, (rest, -1))
            if at < len(self.free):
                start = self._put(at, doc, ids, start, rest, total)
            elif len(self.free) < self.most_open:
                self._open()
            else:
                room = self.free[0][0]
                if room >= self.min_piece and rest - room >= self.min_piece:
                    start = self._put(0, doc, ids, start, room, total)
                else:
                    self._close(0)

    def _open(self) -> None:
        insort(self.free, (self.size, self.next_window))
        self.held[self.next_window] = []
        self.next_window += 1

    def _put(self, at: int, doc, ids: bytes, start: int, length: int, total: int) -> int:
        room, window = self.free.pop(at)
        piece = ids[4 * start : 4 * (start + length)]
        self.held[window].append((doc, start, length, total, piece, window, self.size - room))
        insort(self.free, (room - length, window))
        if room == length:
            self._close(0)
        return start + length

    def _close(self, at: int) -> None:
        _, window = self.free.pop(at)
        self.closed += self.held.pop(window)

    def leftovers(self) -> list[tuple]:
        return [piece for pieces in self.held.values() for piece in pieces]


def pack_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = WINDOW_TOKENS,
    open_windows: int = OPEN_WINDOWS,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Tokenize ``text_col`` and pack all tokens into windows of ``size``.

    Returns one row per piece: the id column, ``start`` and ``length`` of the
    piece within the document's tokens, ``doc_tokens`` (with the closing
    ``end_id``), ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` of the piece in its sequence. Offsets have no gaps.

    Null and empty texts hold the closing id alone. Repeated rows are packed
    each on their own. Other columns are ignored; an empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = PIECES.format(id=f"`{id_col}`", id_type=id_type)
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        windows = OpenWindows(size, open_windows, MIN_PIECE)
        part, kind = TaskContext.get().partitionId(), None

        def rows(pieces: list[tuple], leftover: bool) -> pa.RecordBatch:
            cols = list(zip(*pieces))
            longs = [pa.array(c, pa.int64()) for c in (*cols[1:4], [part] * len(pieces), *cols[5:7])]
            return pa.RecordBatch.from_arrays(
                [pa.array(cols[0], kind), *longs[:3], pa.array(cols[4], pa.binary()), *longs[3:],
                 pa.array([leftover] * len(pieces))],
                names=[id_col, "start", "length", "doc_tokens", "ids", "part", "window", "offset", "leftover"],
            )

        for batch in batches:
            kind = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                windows.add(doc, encoder.encode(text.as_py() or "") + end)
                if len(windows.closed) >= 2000:
                    yield rows(windows.closed, False)
                    windows.closed = []
        if windows.closed:
            yield rows(windows.closed, False)
        if rest := windows.leftovers():
            yield rows(rest, True)

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    pieces = stored(texts.mapInArrow(pack, schema), "packed")
    closed = pieces.filter("not leftover").withColumn(
        "sequence_id", F.col("part") * F.lit(1 << 32) + F.col("window")
    )
    wanted = [id_col, "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
    return closed.select(wanted).unionByName(_merge_leftovers(pieces.filter("leftover"), size).select(wanted))


def _merge_leftovers(pieces: DataFrame, size: int) -> DataFrame:
    """Lay the leftover windows of neighbouring partitions end to end and cut
    the line into full windows; only the last one of a run can need padding."""
    run = F.floor(F.col("part") / MERGED_PARTITIONS)
    before = Window.partitionBy("run").orderBy("part", "window").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        pieces.groupBy("part", "window").agg(F.sum("length").alias("tokens"))
        .withColumn("run", run)
        .withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .drop("tokens")
    )
    at = F.col("base") + F.col("offset")
    laid = pieces.join(places, ["part", "window"]).withColumn("at", at).drop("offset")
    cut = laid.withColumn(
        "line", F.explode(F.expr(f"sequence(at div {size}, (at + length - 1) div {size})"))
    )
    first = F.greatest(F.col("at"), F.col("line") * size)
    last = F.least(F.col("at") + F.col("length"), (F.col("line") + 1) * size)
    skipped = first - F.col("at")
    return cut.withColumns({
        "ids": F.substring("ids", (skipped * 4 + 1).cast("int"), ((last - first) * 4).cast("int")),
        "start": F.col("start") + skipped,
        "length": last - first,
        "offset": first % size,
        "sequence_id": F.col("run") * F.lit(1 << 32) + F.lit(1 << 31) + F.col("line"),
    })


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each token of every document lies in the training sequences, with
    a checksum of each piece's token ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
