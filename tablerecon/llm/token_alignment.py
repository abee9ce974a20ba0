"""Align the tokens of two tokenizers and count which tokens go together.

Two tokens are linked where they end at the same byte of a text. One token's
bytes then end the other's, so the vocabularies alone tell every pair that can
ever be linked, a few for each token. A minimal perfect hash numbers these
pairs without gaps. The first pass counts links into one dense vector per
task, indexed by that hash, and the vectors are summed in a tree. The second
pass aligns the documents again and looks the counts up; the pair stored at
each number proves that a looked-up pair is the one that was counted.

Neither tokenizer joins text across the start of a run of blanks, so texts are
aligned word by word, and a word that repeats is aligned once for many texts.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.llm.byte_bpe import SPLIT_PATTERN
from tablerecon.llm.common import byte_letters, read_table, stored

#: A word with the blanks before it starts here; those at the end of a text
#: belong to its last word.
WORD_START = re.compile(r"(?<=\S)(?= +[^ ])")
#: A task holds at most about so many different words, and texts of so many
#: characters, before it counts or forgets them.
HELD_WORDS, HELD_CHARS = 600_000, 1 << 26
#: So many words are joined to one text for the tokenizers.
JOINED_WORDS = 4096
#: Pairs for each bucket of the perfect hash.
BUCKET_PAIRS = 4
#: Count vectors summed in one step.
TREE_WIDTH = 16
#: Counts are sent in parts of so many; parts without links are left out.
PART_COUNTS = 4096

#: Marks a seed that is itself the number of its bucket's only key.
ALONE = np.uint64(1 << 63)
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _scaled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Spread ``hashes`` over the numbers below ``size`` (less than 2**32)."""
    return ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def _mixed(keys: np.ndarray, seeds) -> np.ndarray:
    h = (keys ^ (np.asarray(seeds, np.uint64) * MIX[1])) * MIX[0]
    h = (h ^ (h >> np.uint64(31))) * MIX[1]
    return h ^ (h >> np.uint64(29))


class PairHash:
    """A minimal perfect hash: each of ``keys`` (distinct, unsigned 64-bit)
    has a number of its own below ``len(keys)``.

    Keys fall into small buckets. The fullest first, each bucket gets the
    first seed that sends all its keys to free numbers; a key alone in its
    bucket gets one of the numbers left over, kept as such.
    """

    def __init__(self, keys: np.ndarray):
        size = len(keys)
        self.seeds = np.zeros(size // BUCKET_PAIRS + 1, np.uint64)
        self.keys = np.zeros(size, np.uint64)
        bucket = self._bucket(keys)
        order = np.argsort(bucket, kind="stable")
        starts = np.searchsorted(bucket[order], np.arange(len(self.seeds) + 1))
        sizes = np.diff(starts)
        free = np.ones(size, bool)
        for count in range(sizes.max(initial=0), 1, -1):
            waiting = np.flatnonzero(sizes == count)
            held = keys[order[starts[waiting][:, None] + np.arange(count)]]
            seed = 1
            while len(waiting):
                # All waiting buckets try the same seed; of those that clash, the first stays.
                places = _scaled(_mixed(held, seed), size)
                fits = free[places].all(axis=1)
                ordered = np.sort(places, axis=1)
                fits &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                trial = np.flatnonzero(fits)
                _, first, owner = np.unique(places[trial], return_index=True, return_inverse=True)
                wins = (first[owner.reshape(-1)] // count == np.arange(len(trial)).repeat(count)).reshape(-1, count).all(axis=1)
                won = trial[wins]
                free[places[won]] = False
                self.keys[places[won]] = held[won]
                self.seeds[waiting[won]] = seed
                stay = np.ones(len(waiting), bool)
                stay[won] = False
                waiting, held = waiting[stay], held[stay]
                seed += 1
        alone, left = np.flatnonzero(sizes == 1), np.flatnonzero(free)
        self.keys[left] = keys[order[starts[alone]]]
        self.seeds[alone] = left.astype(np.uint64) | ALONE

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return _scaled(_mixed(keys, 0), len(self.seeds))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; raises if a key is none of the hashed ones."""
        if not len(keys):
            return np.zeros(0, np.int64)
        if not len(self.keys):
            raise KeyError("no pairs are hashed")
        seeds = self.seeds[self._bucket(keys)]
        found = _scaled(_mixed(keys, seeds), len(self.keys))
        alone = np.flatnonzero(seeds & ALONE)
        found[alone] = seeds[alone] ^ ALONE
        if not np.array_equal(self.keys[found], keys):
            raise KeyError("a linked pair is not among the hashed ones")
        return found


class Aligned(NamedTuple):
    """Aligned words: for each its token counts (None if the tokens do not spell
    it), where its links start and end in ``pairs``, and its groups as text."""

    words: list[str]
    n_a: list[int | None]
    n_b: list[int]
    starts: list[int]
    ends: list[int]
    groups: list[str]
    pairs: np.ndarray


class Aligner:
    """Two tokenizers and the pairs they can link."""

    def __init__(self, a_path: str, b_path: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(a_path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = byte_letters()
        merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
        tokens = sorted(letters, key=model["vocab"].__getitem__) + merged
        if [model["vocab"][token] for token in tokens] != list(range(len(tokens))):
            raise ValueError(f"{a_path}: ids do not follow the order of the merges")
        self.a_bytes = [bytes(map(letters.__getitem__, token)) for token in tokens]
        self.a = tiktoken.Encoding(
            "a", pat_str=SPLIT_PATTERN, mergeable_ranks={token: i for i, token in enumerate(self.a_bytes)}, special_tokens={}
        )
        self.b = SentencePieceProcessor(model_file=b_path)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in parts]) for parts in (self.a_bytes, self.b_bytes))
        self.a_texts, self.b_texts = (
            [np.array([f"{i}{mark}" for i in range(len(parts))], object) for mark in marks]
            for parts, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
        )
        self.hash = PairHash(self._possible_pairs())

    def _possible_pairs(self) -> np.ndarray:
        """All pairs of which one token ends with the other's bytes."""
        pairs = set()
        for long, short, key in (
            (self.a_bytes, self.b_bytes, lambda x, y: x << 32 | y),
            (self.b_bytes, self.a_bytes, lambda x, y: y << 32 | x),
        ):
            ends: dict[bytes, list[int]] = {}
            for i, token in enumerate(short):
                ends.setdefault(token, []).append(i)
            pairs.update(key(i, j) for i, token in enumerate(long) for at in range(len(token)) for j in ends.get(token[at:], ()))
        return np.sort(np.fromiter(pairs, np.uint64, len(pairs)))

    def align(self, words: list[str], with_groups: bool) -> Aligned:
        """Align ``words``, each of which starts with a blank, in any order."""
        found = Aligned([], [], [], [], [], [], np.zeros(0, np.int64))
        pairs = [np.zeros(0, np.int64)]
        joined = [word for word in words if not word.endswith(" ")]
        for start in range(0, len(joined), JOINED_WORDS):
            self._align(joined[start : start + JOINED_WORDS], found, pairs, with_groups)
        for word in words:
            # Blanks at the end of a text would join those before the next word.
            if word.endswith(" "):
                self._align([word], found, pairs, with_groups)
        return found._replace(pairs=np.concatenate(pairs))

    def _align(self, words: list[str], found: Aligned, pairs: list[np.ndarray], with_groups: bool) -> None:
        """Add ``words`` to ``found`` and the numbers of their links to ``pairs``."""
        before = found.ends[-1] if found.ends else 0
        text = "".join(words)
        spelled = text.encode()
        a, b = self.a.encode_ordinary(text), self.b.encode(text[1:])
        if b"".join(map(self.a_bytes.__getitem__, a)) != spelled or b"".join(map(self.b_bytes.__getitem__, b)) != spelled:
            if len(words) > 1:
                half = len(words) // 2
                self._align(words[:half], found, pairs, with_groups)
                self._align(words[half:], found, pairs, with_groups)
            else:
                for column, value in zip(found, (words[0], None, 0, before, before, "")):
                    column.append(value)
            return
        a, b = np.asarray(a), np.asarray(b)
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        word_ends = np.cumsum([len(word.encode()) for word in words])
        upto_a, upto_b, links = (np.searchsorted(places, word_ends, "right") for places in (ends_a, ends_b, ends))
        found.words.extend(words)
        found.n_a.extend(np.diff(upto_a, prepend=0).tolist())
        found.n_b.extend(np.diff(upto_b, prepend=0).tolist())
        found.ends.extend((links + before).tolist())
        found.starts.extend([before, *found.ends[-len(words) : -1]])
        pairs.append(self.hash.numbers((a[last_a] << 32 | b[last_b]).astype(np.uint64)))
        if with_groups:
            texts = self._group_texts(a, b, last_a, last_b)
            found.groups.extend("".join(texts[i:j]) for i, j in pairwise([0, *(upto_a + upto_b).tolist()]))

    def _group_texts(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """The ids of both sides as text with their marks, group after group;
        each group ends at one of the tokens ``last_a`` and ``last_b``."""
        texts = np.empty(len(a) + len(b), object)
        group_a, group_b = (np.searchsorted(last, np.arange(len(ids))) for ids, last in ((a, last_a), (b, last_b)))
        at_a = np.arange(len(a)) + np.concatenate([[0], last_b[:-1] + 1])[group_a]
        at_b = np.arange(len(b)) + last_a[group_b] + 1
        for ids, at, last, (inner, final) in ((a, at_a, last_a, self.a_texts), (b, at_b, last_b, self.b_texts)):
            texts[at] = inner[ids]
            texts[at[last]] = final[ids[last]]
        return texts.tolist()


def words_of(text: str) -> list[str]:
    """The parts of a blank and ``text`` that can be aligned on their own."""
    return WORD_START.split(" " + text) if text else []


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner for all tasks that a Python worker runs."""
    return Aligner(a_path, b_path)


def _added(parts: Iterator[tuple[int, bytes]]) -> pa.RecordBatch:
    total: dict[int, np.ndarray] = {}
    for part, counts in parts:
        more = np.frombuffer(counts, "<i8")
        total[part] = total[part] + more if part in total else more
    return pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()), pa.array([counts.tobytes() for counts in total.values()], pa.binary())],
        names=["part", "counts"],
    )


def link_counts(texts: DataFrame, a_path: str, b_path: str) -> np.ndarray:
    """How often each possible pair is linked in column ``text``, by its number.
    The vector's length follows from the vocabularies, not from the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_path, b_path)
        counts = np.zeros(-(-len(align.hash.keys) // PART_COUNTS) * PART_COUNTS, np.int64)
        seen: Counter[str] = Counter()
        held: list[str] = []

        def add_links() -> None:
            found = align.align(list(seen), with_groups=False)
            if bad := {word for word, n in zip(found.words, found.n_a) if n is None}:
                for text in held:
                    if not bad.isdisjoint(own := words_of(text)):
                        seen.subtract(own)
            times = np.repeat([seen[word] for word in found.words], np.subtract(found.ends, found.starts))
            np.add.at(counts, found.pairs, times)
            seen.clear()
            held.clear()

        chars = 0
        for batch in batches:
            for text in batch.column(0):
                held.append(text.as_py())
                seen.update(words_of(held[-1]))
                chars += len(held[-1])
                if len(seen) >= HELD_WORDS or chars >= HELD_CHARS:
                    add_links()
                    chars = 0
        if held:
            add_links()
        task = TaskContext.get().partitionId()
        found = [(i, part.tobytes()) for i, part in enumerate(counts.reshape(-1, PART_COUNTS)) if part.any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([task] * len(found), pa.int32()), pa.array([i for i, _ in found], pa.int32()), pa.array([c for _, c in found], pa.binary())],
            names=["task", "part", "counts"],
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _added((part.as_py(), counts.as_py()) for batch in batches for part, counts in zip(batch.column("part"), batch.column("counts")))

    vectors = stored(texts.select("text").mapInArrow(count, "task int, part int, counts binary"), "link-counts")
    tasks = (vectors.agg(F.max("task")).first()[0] or 0) + 1
    while tasks > TREE_WIDTH:
        tasks = -(-tasks // TREE_WIDTH)
        vectors = vectors.repartition(tasks, F.col("task") % tasks).mapInArrow(add, "part int, counts binary").withColumn(
            "task", F.spark_partition_id()
        )
    rows = vectors.select("part", "counts").coalesce(1).mapInArrow(add, "part int, counts binary").collect()
    total = np.zeros(-(-len(aligner(a_path, b_path).hash.keys) // PART_COUNTS) * PART_COUNTS, np.int64)
    for row in rows:
        total[row["part"] * PART_COUNTS :][:PART_COUNTS] = np.frombuffer(row["counts"], "<i8")
    return total


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align each text's byte-level tokens (``a_path``) with its pieces
    (``b_path``) and tell how usual the links are in the whole table.

    Both tokenizers read a blank and then the text. Returns the id column,
    ``n_a`` and ``n_b`` (tokens), ``groups`` (ids between places where tokens
    of both end, as ``a1,a2|b1;a3|b2,b3``), ``n_groups``, ``n_links``,
    ``n_best`` (links whose count is the highest of their piece) and
    ``count_sum`` (over the links' counts).

    Null and empty texts, and those that the tokens do not spell exactly, have
    no tokens: zeros and empty groups. Repeated rows count each; other columns
    are ignored; an empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counts = link_counts(texts.filter("text <> ''"), a_path, b_path)
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_path, b_path)
        pieces = (align.hash.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        times = shared.value[: len(pieces)]
        highest = np.zeros(len(align.b_bytes), np.int64)
        np.maximum.at(highest, pieces, times)
        best = times == highest[pieces]
        known: dict[str, tuple | None] = {}

        def learn(words: list[str]) -> None:
            found = align.align(words, with_groups=True)
            usual, total = ([0, *np.cumsum(of[found.pairs]).tolist()] for of in (best, times))
            for word, n_a, n_b, start, end, groups in zip(*found[:6]):
                known[word] = None if n_a is None else (
                    n_a, n_b, groups, end - start, usual[end] - usual[start], total[end] - total[start]
                )

        def summed(words: list[str]) -> tuple:
            found = list(map(known.__getitem__, words))
            if not found or None in found:
                return 0, 0, "", 0, 0, 0, 0
            n_a, n_b, groups, links, usual, total = zip(*found)
            return sum(n_a), sum(n_b), "".join(groups)[:-1], sum(links), sum(links), sum(usual), sum(total)

        for batch in batches:
            at = 0
            while at < len(batch):
                # As many texts at a time as the task may hold.
                texts, chars, start = [], 0, at
                while at < len(batch) and chars < HELD_CHARS // 8:
                    texts.append(words_of(batch.column(1)[at].as_py()))
                    chars += sum(map(len, texts[-1]))
                    at += 1
                if len(known) > HELD_WORDS:
                    known.clear()
                learn(list(set().union(*texts).difference(known)))
                columns = zip(*map(summed, texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, at - start), *(pa.array(c, pa.string() if i == 2 else pa.int64()) for i, c in enumerate(columns))],
                    names=["id", "n_a", "n_b", "groups", "n_groups", "n_links", "n_best", "count_sum"],
                )

    schema = f"id {id_type}, n_a long, n_b long, groups string, n_groups long, n_links long, n_best long, count_sum long"
    return texts.mapInArrow(look_up, schema).withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level tokens and the pieces of every document align, with a
    digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
