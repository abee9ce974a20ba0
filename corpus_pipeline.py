"""Prepare a document table for training, from raw texts to packed tokens.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns they came with; the last returns packed token sequences.
``run`` writes every stage's result to the shared checkpoint folder before the
next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.llm.bloom_dedup import mark_copies
from tablerecon.llm.common import read_table, stored
from tablerecon.llm.language import UNKNOWN, fit_language_model, language_of
from tablerecon.llm.packing import pack_tokens
from tablerecon.llm.simhash import near_copies
from tablerecon.llm.surrogates import replace_personal_data, secret_key

#: A text is rejected if no language is at least this likely.
LEAST_CHANCE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter and those in no language that the labelled
    documents teach. Without any labels, nothing can be rejected."""
    model = fit_language_model(docs)
    if model is None:
        return docs
    found = docs.withColumn("_found", language_of(spark, model)(F.col("text")))
    return found.filter((F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.score") >= LEAST_CHANCE)).drop("_found")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, unique for each row and ordered by ``doc_id``,
    null ids last. It is stored, so that it stays the same when read again."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row"))
    return stored(docs.withColumn("_key", key), "row-keys")


def without_rows(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """``keyed`` without the rows whose ``_key`` is in ``dropped``, and without keys."""
    rows = dropped.select(F.col("_key.row").alias("_row"))
    return keyed.join(rows, F.col("_key.row") == F.col("_row"), "left_anti").drop("_key")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of those whose texts differ in white space at most."""
    keyed = with_row_keys(docs)
    return without_rows(keyed, mark_copies(keyed, id_col="_key").filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near copies."""
    keyed = with_row_keys(docs)
    return without_rows(keyed, near_copies(keyed, id_col="_key").filter("_key.row <> component_id.row"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and recount the characters."""
    clean = replace_personal_data(docs, key=secret_key())
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
