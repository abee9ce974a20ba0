"""Score texts for toxicity with a factorization machine over hashed terms.

Each distinct word of a text sets one of a fixed number of features. The model
adds a weight per feature and a weight per pair of features, the latter as the
inner product of two short vectors, so it learns that words are worse together
than apart. Every feature can carry weights, also one that is as common in
either class: it may only matter beside another. Regularisation silences those
that tell nothing. The model is fitted in numpy on a bounded sample of labelled
texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.llm.common import read_table
from tablerecon.llm.language import held_out

BUCKETS = 1 << 18
FACTORS = 6
#: The most labelled texts of each class for training.
TRAIN_TEXTS = 12_000
THRESHOLD = 0.3
WORD = re.compile(r"[^\W\d_]+")


def term_buckets(text: str) -> np.ndarray:
    """The distinct hashed words of a whole text, in lower case."""
    words = set(WORD.findall(text.lower()))
    return np.unique(np.fromiter((crc32(w.encode()) % BUCKETS for w in words), dtype=np.int32, count=len(words)))


@dataclass
class FactorizationMachine:
    """``linear`` and ``factors`` are by bucket, with a last row that weighs
    nothing. ``scale`` and ``shift`` make a chance of the weighted sum."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def score(self, buckets: list[np.ndarray]) -> np.ndarray:
        """The chance of class 1 for each set of buckets."""
        return _chance(self.scale * self.sums(buckets) + self.shift)

    def sums(self, buckets: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *(len(b) + 1 for b in buckets[:-1])])
        blank = np.array([BUCKETS], dtype=np.int32)
        slots = np.concatenate([part for b in buckets for part in (b, blank)])
        v = self.factors[slots]
        pairs = (np.add.reduceat(v, starts) ** 2 - np.add.reduceat(v * v, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.linear[slots], starts) + pairs


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _calibrate(sums: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Scale and shift by Newton's method on the weighted logistic loss, held
    near 1 and 0 where there are few texts."""
    x, at = np.stack([np.clip(sums, -30, 30), np.ones(len(sums))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = _chance(x @ at)
        slope = x.T @ (weights * (p - labels)) + (at - [1, 0])
        at = at - np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
    return (float(at[0]), float(at[1])) if np.isfinite(at).all() and at[0] > 0 else (1.0, 0.0)


def train_machine(
    buckets: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, epochs: int = 16, rate: float = 0.4, decay: float = 1e-4, pair_decay: float = 1e-2, seed: int = 3
) -> FactorizationMachine:
    """Fit by Adagrad on the weighted logistic loss, over all buckets.

    Each step touches only the buckets of its texts. The rarer a bucket, the
    stronger the decay of a step, so that all decay alike over an epoch. Texts
    fit better than unseen ones do, so every eighth is left out of the fit and
    tells how sums turn into chances."""
    random = np.random.default_rng(seed)
    weights = weights / weights.mean()
    order = random.permutation(len(buckets))
    apart, fitted = order[::8], np.delete(order, np.s_[::8]) if len(order) >= 16 else order
    base = float(np.clip((labels * weights).sum() / weights.sum(), 1e-4, 1 - 1e-4))
    bias, linear = np.log(base / (1 - base)), np.zeros(BUCKETS + 1)
    factors = random.normal(0, 0.01, (BUCKETS + 1, FACTORS))
    seen_bias, seen_linear, seen_factors = 1e-2, np.full_like(linear, 1e-2), np.full_like(factors, 1e-2)
    steps, touched = [], np.zeros(BUCKETS + 1)
    for rows in np.array_split(fitted, max(1, len(fitted) // 64)):
        terms, at = np.unique(np.concatenate([buckets[i] for i in rows]), return_inverse=True)
        touched[terms] += 1
        steps.append((rows, terms, at.astype(np.int32), np.repeat(np.arange(len(rows), dtype=np.int32), [len(buckets[i]) for i in rows])))
    rarity = len(steps) / np.maximum(touched, 1)
    for epoch in range(epochs):
        # Single features first: pairs then explain what these leave open.
        with_pairs = epoch >= epochs // 2
        for step in random.permutation(len(steps)):
            rows, terms, at, owner = steps[step]
            by_text = lambda x: np.bincount(owner, x[at], minlength=len(rows))
            by_term = lambda x: np.bincount(at, x[owner], minlength=len(terms))
            w, z = linear[terms], bias + by_text(linear[terms])
            if with_pairs:
                v = factors[terms]
                total = np.stack([by_text(column) for column in v.T], axis=1)
                z += ((total**2).sum(axis=1) - by_text((v * v).sum(axis=1))) / 2
            error = (_chance(z) - labels[rows]) * weights[rows] / len(rows)
            seen_bias += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(seen_bias)
            slope = by_term(error)
            seen_linear[terms] += slope**2
            pace = rate / np.sqrt(seen_linear[terms])
            linear[terms] = (w - pace * slope) / (1 + pace * decay * rarity[terms])
            if with_pairs:
                slopes = np.stack([by_term(column) for column in (error[:, None] * total).T], axis=1) - slope[:, None] * v
                seen_factors[terms] += slopes**2
                pace = rate / np.sqrt(seen_factors[terms])
                factors[terms] = (v - pace * slopes) / (1 + pace * pair_decay * rarity[terms][:, None])
    factors[touched == 0] = 0
    machine = FactorizationMachine(float(bias), linear.astype(np.float32), factors.astype(np.float32))
    if len(fitted) < len(order):
        machine.scale, machine.shift = _calibrate(machine.sums([buckets[i] for i in apart]), labels[apart], weights[apart])
    return machine


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", texts: int = TRAIN_TEXTS
) -> FactorizationMachine | None:
    """Train on at most about ``texts`` texts of each class, picked by a hash
    of the id and weighted by how many they stand for; None without labels.

    ``labels`` holds the ids to learn from. Only the ids picked there, about
    twice ``texts``, are sent to the tasks that read ``docs``, so no text is
    shuffled. Null texts count as empty; labels other than 0 and 1 and null
    ids are ignored."""
    known = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")
    )
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return None
    shares = {y: min(1.0, texts / n) for y, n in counts.items()}
    limit = F.when(F.col("label") == 1, shares.get(1, 1.0)).otherwise(shares.get(0, 1.0)) * (1 << 20)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([term_buckets(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["label", "buckets"])

    picked = known.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < limit).distinct()
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    sample = rows.join(F.broadcast(picked), "_id").select("label", "text").mapInArrow(terms, "label int, buckets binary").toPandas().sort_values(["label", "buckets"])
    if not len(sample):
        return None
    labels = sample["label"].to_numpy()
    return train_machine(
        [np.frombuffer(b, dtype=np.int32) for b in sample["buckets"]], labels, np.array([1 / shares[y] for y in labels])
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1). Null texts count as empty, whose
    score is the model's bias; without a model every score is 0. Repeated rows
    stay; other columns are ignored."""
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for at in range(0, batch.num_rows if shared.value else 0, 512):
                part = [term_buckets(t.as_py() or "") for t in batch.column(1).slice(at, 512)]
                scores[at : at + len(part)] = shared.value.score(part)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[id_col, "score"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(score, f"`{id_col}` {id_type}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it passes the
    threshold at which a document counts as toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    known = labels.filter(~held_out(F.col("doc_id")))
    return score_toxicity(docs, fit_toxicity(docs, known)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
