"""Identify the language of texts with a small convolutional network on bytes.

A text is cut into windows of fixed length. Filters of several widths slide
over a window's bytes, the strongest response of each filter is kept, and a
softmax over these gives the window's language. A text's probabilities are the
mean over all its windows. The network is trained in numpy on a bounded sample
of labelled texts and applied in batches on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.llm.common import read_table, split_remainder

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: The most labelled texts for training, of each language, and windows of each.
TRAIN_TEXTS = 1200
TRAIN_WINDOWS = 3
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether ``text`` has a letter; signs like ½, ² and Ⅳ are none."""
    return any(map(str.isalpha, text))


def byte_windows(text: str, size: int = WINDOW_BYTES) -> np.ndarray:
    """All windows of a text's lower-cased bytes, the last filled with zeros."""
    data = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    rows = max(1, -(-len(data) // size))
    return np.pad(data, (0, rows * size - len(data))).reshape(rows, size)


@dataclass
class ByteNetwork:
    """``filters``: for each width an array (width, 256, filters)."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> list[list[tuple[int, np.ndarray]]]:
        """For each width the responses to two bytes at once (offset, table)."""
        return [
            [(j, (f[j][None, :, :] + f[j + 1][:, None, :]).reshape(65536, -1)) if j + 1 < len(f) else (j, f[j]) for j in range(0, len(f), 2)]
            for f in self.filters
        ]

    def features(self, windows: np.ndarray, tables=None) -> np.ndarray:
        """The strongest response of each filter in each window, 0 at least."""
        tables = tables or self.pair_tables()
        pairs = windows[:, :-1].astype(np.uint16) | (windows[:, 1:].astype(np.uint16) << 8)
        found = []
        for f, parts in zip(self.filters, tables):
            places = windows.shape[1] - len(f) + 1
            total = None
            for offset, table in parts:
                codes = (pairs if len(table) > 256 else windows)[:, offset : offset + places]
                response = np.take(table, codes, axis=0, mode="clip")
                total = response if total is None else np.add(total, response, out=total)
            found.append(total.max(axis=1))
        return np.maximum(np.concatenate(found, axis=1), 0)

    def probabilities(self, windows: np.ndarray, tables=None) -> np.ndarray:
        return _softmax(self.features(windows, tables) @ self.weights + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 5, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit by Adam on the cross-entropy; gradients of the pooled responses
    reach only the bytes where each filter responded most."""
    random = np.random.default_rng(seed)
    filters = [random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] = 0
    weights = random.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    net = ByteNetwork(languages, filters, weights, np.zeros(len(languages), dtype=np.float32))
    params = [*filters, net.weights, net.bias]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(windows)), max(1, len(windows) // batch)):
            x, step = windows[rows], step + 1
            pooled, places = [], []
            for f in filters:
                n = x.shape[1] - len(f) + 1
                response = sum(f[j][x[:, j : j + n]] for j in range(len(f)))
                places.append(response.argmax(axis=1))
                pooled.append(response.max(axis=1))
            hidden = np.concatenate(pooled, axis=1)
            active = np.maximum(hidden, 0)
            error = _softmax(active @ net.weights + net.bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (hidden > 0)
            grads = []
            for k, f in enumerate(filters):
                grad, part = np.zeros_like(f), back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(len(f)):
                    np.add.at(grad[j], (np.take_along_axis(x, places[k] + j, axis=1), np.arange(FILTERS)[None, :]), part)
                grad[:, 0] = 0
                grads.append(grad)
            grads += [active.T @ error, error.sum(axis=0)]
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = TRAIN_TEXTS) -> ByteNetwork | None:
    """Train on at most about ``texts`` texts of each language, picked by a
    hash of the text, and a few windows of each; None without labelled text."""
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")
    )
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts / n))])
    picked = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = [], []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if has_letter(text.as_py()):
                    windows = byte_windows(text.as_py())
                    for at in np.unique(np.linspace(0, len(windows) - 1, TRAIN_WINDOWS).astype(int)):
                        langs.append(lang)
                        found.append(windows[at].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], names=["lang", "window"])

    sample = picked.mapInArrow(cut, "lang string, window binary").toPandas().sort_values(["lang", "window"])
    if not len(sample):
        return None
    languages = sorted(sample["lang"].unique())
    windows = np.frombuffer(b"".join(sample["window"]), dtype=np.uint8).reshape(-1, WINDOW_BYTES)
    return train_network(windows, np.searchsorted(languages, sample["lang"]), languages)


def language_of(spark: SparkSession, model: ByteNetwork | None):
    """A function from a text column to a struct of ``lang_pred`` and
    ``score`` (its probability, 0 to 1). Null texts, texts without a letter and
    all texts without a model get ``und`` and score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        net = shared.value
        tables = net.pair_tables() if net else None
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        held, owners, size = [], [], 0

        def flush() -> None:
            windows = np.concatenate(held)
            chances = np.concatenate([net.probabilities(windows[i : i + 256], tables) for i in range(0, len(windows), 256)])
            weight = (windows != 0).sum(axis=1, keepdims=True)
            starts = np.cumsum([0, *map(len, held[:-1])])
            mean = np.add.reduceat(chances * weight, starts) / np.add.reduceat(weight, starts)
            for row, p in zip(owners, mean):
                langs[row], scores[row] = net.languages[int(p.argmax())], min(1.0, float(p.max()))

        for row, text in enumerate(texts):
            if net and text and has_letter(text):
                held.append(byte_windows(text))
                owners.append(row)
                size += len(held[-1])
                if size >= 2048:
                    flush()
                    held, owners, size = [], [], 0
        if held:
            flush()
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    return predict


def predict_language(docs: DataFrame, model: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``lang_pred`` and ``score`` of every row, as
    ``language_of`` gives them. Repeated rows stay; other columns are ignored."""
    found = language_of(docs.sparkSession, model)(F.col(text_col).cast("string"))
    return docs.select(F.col(id_col), found.alias("found")).select(id_col, "found.lang_pred", "found.score")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no classifier learns from."""
    return split_remainder(doc_id, 4) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(F.col("doc_id"))))
    return predict_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
