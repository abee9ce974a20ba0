"""Score texts with a hidden Markov language model.

Hidden states follow each other by a transition table and emit word classes.
The most frequent words are classes of their own; other words share a class by
their ending, and a word's chance within its class comes from its corpus
count, with a part set aside for unseen words. The state tables are trained by
Baum-Welch: every partition adds up expected counts, Spark sums them. A text's
likelihood is computed exactly by the scaled forward recursion.

All word counts stay distributed. Only the most frequent words, of a fixed
number, are sent to the tasks; the others of each text are joined with their
counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.llm.common import read_table, split_remainder, stored

STATES = 8
#: Words known to every task, those of them with a class of their own, and
#: classes by word ending for the rest.
FREQUENT_WORDS = 65_536
OWN_CLASSES = 8_192
ENDINGS = 1_024
END_BYTES = 3
LONGEST_FREQUENT = 64
#: Rounds on a bounded sample of texts to part the states, then on all texts.
START_TEXTS = 800
START_ROUNDS = 25
FULL_ROUNDS = 3
#: Longer texts are trained (never scored) in segments of so many tokens.
SEGMENT = 1_024
GROUP_TOKENS = 1 << 19
#: The end of a text, counted as a token; no word is empty.
END = b""
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWER).split()


def count_words(docs: DataFrame, text_col: str, most: int = 300_000) -> DataFrame:
    """``word`` (bytes) and ``c``, its count in all texts with one ``END``
    each. Tasks add up their words before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], names=["word", "c"])

        for batch in batches:
            for text in batch.column(0):
                held.update(words_of(text.as_py()))
                if len(held) > most:
                    yield rows()
                    held.clear()
            held[END] += batch.num_rows
        yield rows()

    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c")).filter("c > 0")


@dataclass
class StateTables:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def from_counts(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray, usual: np.ndarray) -> StateTables:
        """Shares of expected counts, each with a little of the ``usual``
        class shares so that no class is impossible in a state."""
        emits = emits + 20 * usual
        moves, start = moves + 0.1, start + 0.1
        return cls(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))


class Sequences:
    """Class sequences side by side, longest first, token by token in time, so
    that one step of the recursion serves all of them."""

    def __init__(self, parts: list[np.ndarray]):
        lengths = np.array([len(p) for p in parts])
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        times = np.concatenate([np.arange(n) for n in lengths])
        self.classes = np.concatenate([parts[i] for i in self.order])[np.argsort(times, kind="stable")]
        self.active = np.bincount(times)
        self.starts = np.concatenate([[0], np.cumsum(self.active)])

    def forward(self, tables: StateTables, first: np.ndarray | None = None, keep: bool = False):
        """log10 likelihood of each sequence in the order given; with ``keep``
        also the scaled state chances, scales and emissions. ``first`` marks
        sequences that begin a text; others may begin in any state."""
        emits, scales = tables.emits.T[self.classes], np.empty(len(self.classes))
        chances = np.empty_like(emits) if keep else None
        n = self.active[0]
        start = np.broadcast_to(tables.start, (n, len(tables.start)))
        if first is not None:
            start = np.where(first[self.order][:, None], start, 1 / len(tables.start))
        now = start * emits[:n]
        for t, n in enumerate(self.active):
            at = self.starts[t]
            if t:
                now = now[:n] @ tables.moves
                now *= emits[at : at + n]
            scale = now.sum(axis=1)
            now /= scale[:, None]
            scales[at : at + n] = scale
            if keep:
                chances[at : at + n] = now
        owner = np.arange(len(self.classes)) - np.repeat(self.starts[:-1], self.active)
        total = np.empty(len(self.order))
        total[self.order] = np.bincount(owner, np.log10(scales), minlength=len(self.order))
        return (total, chances, scales, emits) if keep else total

    def expected_counts(self, tables: StateTables, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions (one Baum-Welch step)."""
        _, chances, scales, emits = self.forward(tables, first, keep=True)
        moves = np.zeros_like(tables.moves)
        after = np.ones((self.active[-1], len(tables.start)))
        for t in range(len(self.active) - 1, 0, -1):
            at, n, before = self.starts[t], self.active[t], self.starts[t - 1]
            ahead = after * emits[at : at + n]
            ahead /= scales[at : at + n, None]
            moves += chances[before : before + n].T @ ahead
            chances[at : at + n] *= after
            after = np.ones((self.active[t - 1], len(tables.start)))
            after[:n] = ahead @ tables.moves.T
        chances[: self.active[0]] *= after
        emitted = np.stack([np.bincount(self.classes, weights=c, minlength=tables.emits.shape[1]) for c in chances.T])
        return chances[: self.active[0]][first[self.order]].sum(axis=0), moves * tables.moves, emitted


def _groups(parts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Positions of sequences of similar length, up to ``GROUP_TOKENS``."""
    order = np.argsort([-len(p) for p in parts], kind="stable")
    total = np.cumsum([len(parts[i]) for i in order])
    cuts = np.flatnonzero(np.diff(total // GROUP_TOKENS)) + 1
    return iter(np.split(order, cuts))


def _segments(parts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    cut = [(p[at : at + SEGMENT], at == 0) for p in parts for at in range(0, len(p), SEGMENT)]
    return [c for c, _ in cut], np.array([f for _, f in cut])


def _counts_of(parts: list[np.ndarray], tables: StateTables) -> list[np.ndarray]:
    pieces, first = _segments(parts)
    sums = [np.zeros_like(x) for x in (tables.start, tables.moves, tables.emits)]
    for rows in _groups(pieces):
        for total, part in zip(sums, Sequences([pieces[i] for i in rows]).expected_counts(tables, first[rows])):
            total += part
    return sums


def train_states(sequences: DataFrame, class_counts: np.ndarray, states: int = STATES, seed: int = 11) -> StateTables:
    """Baum-Welch over ``classes`` (little-endian unsigned 16-bit) of every
    row of ``sequences``."""
    usual = (class_counts + 0.5) / (class_counts + 0.5).sum()
    random = np.random.default_rng(seed)
    noise = random.gamma(1.0, size=(states, len(usual))) + 0.1
    tables = StateTables.from_counts(np.ones(states), np.ones((states, states)) + 20 * np.eye(states), 1e4 * noise * usual, usual)

    read = lambda column: [np.frombuffer(x.as_py() if hasattr(x, "as_py") else x, dtype="<u2") for x in column]
    n = sequences.count()
    hash_part = F.pmod(F.xxhash64("classes"), F.lit(1 << 20))
    sample = sequences.filter(hash_part <= START_TEXTS / max(n, 1) * (1 << 20)).select(F.substring("classes", 1, 2 * SEGMENT).alias("classes"))
    begin = read(sample.toPandas().sort_values("classes")["classes"])
    for _ in range(START_ROUNDS if begin else 0):
        tables = StateTables.from_counts(*_counts_of(begin, tables), usual)

    for _ in range(FULL_ROUNDS if n else 0):
        shared = sequences.sparkSession.sparkContext.broadcast(tables)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = None
            for batch in batches:
                if batch.num_rows:
                    found = _counts_of(read(batch.column(0)), shared.value)
                    sums = found if sums is None else [a + b for a, b in zip(sums, found)]
            if sums:
                table = np.concatenate([sums[0][None, :], sums[1], sums[2].T])
                rows = np.flatnonzero(table.any(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(c[rows]) for c in table.T)], names=["row", *names])

        names = [f"s{i}" for i in range(states)]
        schema = "row long, " + ", ".join(f"{s} double" for s in names)
        sums = sequences.select("classes").mapInArrow(expect, schema).groupBy("row").agg(*[F.sum(s).alias(s) for s in names]).toPandas()
        table = np.zeros((1 + states + len(usual), states))
        table[sums["row"]] = sums[names]
        tables = StateTables.from_counts(table[0], table[1 : 1 + states], table[1 + states :].T, usual)
    return tables


@dataclass
class FrequentWords:
    """``place`` of each frequent word in ``counts``; the first ``own`` have a
    class each."""

    place: dict[bytes, int]
    counts: np.ndarray
    own: int
    classes: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, most: int, own: int) -> FrequentWords:
        # Counts in steps of a 32nd of a power of two: the topmost steps that
        # hold ``most`` words or fewer are found without sorting the words.
        short = counts.filter(F.octet_length("word") <= LONGEST_FREQUENT).withColumn("step", F.floor(F.log2("c") * 32))
        held, least = 0, 1 << 20
        for step in short.groupBy("step").count().orderBy(F.desc("step")).collect():
            held += step["count"]
            if held > most:
                break
            least = step["step"]
        top = short.filter((F.col("step") >= least) | (F.col("word") == F.lit(END))).toPandas()
        top = top.assign(end=top["word"] != END).sort_values(["end", "c", "word"], ascending=[True, False, True])
        words = [bytes(w) for w in top["word"]]
        own = min(own, len(words))
        classes = np.array([i if i < own else ending_class(w, own) for i, w in enumerate(words)], dtype=np.int64)
        return cls({w: i for i, w in enumerate(words)}, top["c"].to_numpy(dtype=np.float64), own, classes)


def ending_class(word: bytes, own: int) -> int:
    return own + crc32(word[-END_BYTES:]) % ENDINGS


def ending_class_sql(word: Column, own: int) -> Column:
    return (F.lit(own) + F.crc32(F.substring(word, -END_BYTES, END_BYTES)) % ENDINGS).cast("int")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", states: int = STATES) -> DataFrame:
    """Train on the rows where ``training`` is true and score all of them.

    Returns one row per input row: the id column, ``trained`` (false if
    ``training`` is null), ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (log10 chance under
    smoothed word counts) and ``score`` (log10 chance under the model). Null
    counts as empty: the end alone. Repeated rows are scored each on their own.
    Other columns are ignored; an empty table gives no rows.
    """
    session = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("trained"), F.col(text_col).cast("string").alias("text"))
    counts = stored(count_words(rows.filter("trained"), "text"), "word-counts")
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)).first()
    n, types, once, twice = total
    spread = n + types + 1
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    frequent = FrequentWords.of(counts, FREQUENT_WORDS, OWN_CLASSES)
    own, size = frequent.own, frequent.own + ENDINGS
    class_counts, class_types = np.zeros(size), np.zeros(size)
    class_counts[:own] = frequent.counts[:own]

    owned = session.createDataFrame([(w,) for w, i in frequent.place.items() if i < own], "word binary")
    shared_classes = counts.join(F.broadcast(owned), "word", "left_anti").groupBy(ending_class_sql(F.col("word"), own).alias("class"))
    for row in shared_classes.agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("v")).collect():
        class_counts[row["class"]], class_types[row["class"]] = row["c"], row["v"]

    # log10 chance of each frequent word within its class, and under the base.
    inner = np.zeros(len(frequent.counts))
    inner[own:] = np.log10((frequent.counts[own:] - discount) / class_counts[frequent.classes[own:]])
    base = np.log10((frequent.counts + 1) / spread)
    shared = session.sparkContext.broadcast((frequent, inner, base))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_known, inner_of, base_of = shared.value
        place, key = words_known.place, TaskContext.get().partitionId() << 32
        end = [place.get(END, -1)]
        for batch in batches:
            out: list[list] = [[] for _ in range(6)]
            for text in batch.column(2):
                words = words_of(text.as_py())
                at = np.array([place.get(w, -1) for w in words] + end)
                rare = [words[i] for i in np.flatnonzero(at[:-1] < 0)]
                classes = words_known.classes[at] if len(words_known.classes) else np.zeros(len(at), dtype=np.int64)
                if rare:
                    classes[:-1][at[:-1] < 0] = [ending_class(w, own) for w in rare]
                if at[-1] < 0:
                    classes[-1] = own
                seen = at[at >= 0]
                times = Counter(rare)
                for column, value in zip(out, (
                    classes.astype("<u2").tobytes(), len(seen), float(inner_of[seen].sum()), float(base_of[seen].sum()),
                    list(times), list(times.values()),
                )):
                    column.append(value)
            kinds = [pa.binary(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            keys = pa.array(np.arange(key, key + batch.num_rows))
            key += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [keys, batch.column(0), batch.column(1), *(pa.array(c, kind) for c, kind in zip(out, kinds))],
                names=["key", "id", "trained", "classes", "n_seen", "inner", "base", "rare", "times"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    coded = stored(
        rows.mapInArrow(encode, f"key long, id {id_type}, trained boolean, classes binary, n_seen long, inner double, base double, rare array<binary>, times array<long>"),
        "word-classes",
    )
    tables = session.sparkContext.broadcast(train_states(coded.filter("trained").select("classes"), class_counts, states))

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(x.as_py(), dtype="<u2") for x in batch.column("classes")]
            found = np.zeros(len(parts))
            for group in _groups(parts) if parts else ():
                found[group] = Sequences([parts[i] for i in group]).forward(tables.value)
            kept = [batch.column(c) for c in ("key", "id", "trained", "n_seen", "inner", "base")]
            tokens = pa.array([len(p) for p in parts], pa.int64())
            yield pa.RecordBatch.from_arrays([*kept, tokens, pa.array(found)], names=["key", "id", "trained", "n_seen", "inner", "base", "n_tokens", "path"])

    by_states = coded.select("key", "id", "trained", "n_seen", "inner", "base", "classes").mapInArrow(
        likelihood, f"key long, id {id_type}, trained boolean, n_seen long, inner double, base double, n_tokens long, path double"
    )

    # Rare words: chance within the class, part of which is for unseen words.
    numbers = lambda values: F.array(*[F.lit(float(v)) for v in values])
    at = ending_class_sql(F.col("word"), 1)
    held, kinds = (F.element_at(numbers(x[own:]), at) for x in (class_counts, class_types))
    chance = F.when(held == 0, 1.0).otherwise(F.when(F.col("c").isNotNull(), F.col("c") - discount).otherwise(discount * kinds) / held)
    rare = coded.filter(F.size("rare") > 0).select("key", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("n"))))
    rare_scores = (
        rare.join(counts, "word", "left")
        .groupBy("key").agg(
            F.sum(F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0)).alias("more_seen"),
            F.sum(F.col("n") * F.log10(chance)).alias("more_inner"),
            F.sum(F.col("n") * F.log10((F.coalesce("c", F.lit(0)) + 1) / F.lit(float(spread)))).alias("more_base"),
        )
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return by_states.join(rare_scores, "key", "left").select(
        F.col("id").alias(id_col), "trained", "n_tokens", plus("n_seen", "more_seen").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), (F.col("path") + plus("inner", "more_inner")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document; a seventh is held out of training."""
    held_out = split_remainder(F.col("doc_id"), 7) == 2
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
