"""Word splitting shared by the text operators."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

#: On UTF-8 bytes with A-Z in lower case: digits, letters and every byte of a non-ASCII character.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Letters of any script, in lower-case text.
LETTERS = re.compile(r"[^\W\d_]+")

_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Bytes of words, with A-Z in lower case; all others turn into blanks.
_WORDS_ONLY = bytes(32 if not _IS_WORD[c] else c + 32 if 65 <= c <= 90 else c for c in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Words of UTF-8 text, with A-Z in lower case."""
    return text.translate(_WORDS_ONLY).split()


def count_words(text: bytes) -> int:
    """Number of words of UTF-8 text, without building them."""
    inside = _IS_WORD[np.frombuffer(text, np.uint8)]
    return int(np.count_nonzero(inside[1:] > inside[:-1]) + inside[:1].sum())


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of UTF-8 text."""
    inside = np.zeros(len(text) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def strings(column: pa.Array) -> list[str]:
    """Values of a string column; null counts as empty."""
    return [x or "" for x in column.to_pylist()]


def utf8(column: pa.Array) -> list[bytes]:
    """Values of a string column as UTF-8; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def fold(doc_id: str | Column, n: int) -> Column:
    """Stable fold of a document, from 0 to n - 1."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % n


def stored(rows: DataFrame) -> DataFrame:
    """Rows written to the cluster's shared checkpoint folder and read from there, so lost executors lose none."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def small_batches(spark: SparkSession) -> None:
    """Sends rows to Python a thousand at a time. Texts are long, and a worker holds a batch of them at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
