"""Encode texts with a byte-level BPE rank file and decode ids to bytes.

Texts are encoded by tiktoken. A long text is cut first, before a space that
follows a character other than white space: every match of the split pattern
ends there, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.llm.common import read_table

#: Words with a leading space, numbers, other signs and white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?= )")
CHUNK_CHARS = 65_536
#: A run of white space this long is one match, but exhausts the regex stack.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
WHOLE = r"(?s:.+)"


@lru_cache(maxsize=2)
def encoding(rank_path: str, pattern: str = SPLIT_PATTERN):
    import tiktoken

    with open(rank_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("rank_file", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """Cut ``text`` into parts of about ``size`` characters, only where the
    split pattern always ends a match; a run without such a place stays whole."""
    start = 0
    while len(text) - start > size:
        place = SAFE_BOUNDARY.search(text, start + size)
        if place is None:
            break
        yield text[start : place.start()]
        start = place.start()
    yield text[start:]


def encode_text(text: str, rank_path: str) -> bytes:
    """The ids of one text of any length, little-endian unsigned 32-bit."""
    parts, start = [], 0
    if len(text) > CHUNK_CHARS:
        for run in LONG_SPACE.finditer(text):
            # The last character of a run belongs to the word after it.
            end = run.end() - (run.end() < len(text))
            parts += [encoding(rank_path).encode_ordinary(part) for part in safe_chunks(text[start : run.start()])]
            parts.append(encoding(rank_path, WHOLE).encode_ordinary(text[run.start() : end]))
            start = end
    parts += [encoding(rank_path).encode_ordinary(part) for part in safe_chunks(text[start:])]
    return b"".join(np.asarray(ids, dtype="<u4").tobytes() for ids in parts)


def encode_texts(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``ids``: each text's token ids, little-endian
    unsigned 32-bit. Null and empty texts have no ids. Repeated rows stay;
    other columns are ignored."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [encode_text(text.as_py() or "", rank_path) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=[id_col, "ids"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        encode, f"`{id_col}` {id_type}, ids binary"
    )


def decode_ids(encoded: DataFrame, rank_path: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the raw bytes that ``ids`` stand for; they are whole
    UTF-8 only if the ids cover whole characters. Null ids decode to nothing."""
    id_type = encoded.schema[id_col].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(rank_path)
        for batch in batches:
            texts = [bpe.decode_bytes(np.frombuffer(ids.as_py() or b"", dtype="<u4").tolist()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.binary())], names=[id_col, "ids", "decoded"]
            )

    return encoded.select(id_col, "ids").mapInArrow(decode, f"`{id_col}` {id_type}, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every
    document: the decoded digest equals the text's own if nothing was lost."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    both = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
