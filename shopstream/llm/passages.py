"""Removal of passages that repeat across documents or within one.

A text is cut at its sentence ends, and long sentences also before the word of least hash in every window of words. So the
cuts within a passage do not depend on what surrounds it. Every run of consecutive parts that has enough words is hashed;
runs that occur more than once keep only their first occurrence, by document id and position. Parts that any other
occurrence covers are removed. A passage of 50 words always holds a whole run.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .words import WORD, small_batches, utf8, word_bounds

#: Least number of parts in a run, and of words.
RUN = 3
MIN_WORDS = 16
#: Words in a window, a power of two; no part has more.
WINDOW = 8

_END = re.compile(rb"[.!?\n]+\s*")
#: A word's hash is the sum of its bytes' numbers; bytes between words count nothing.
_NUMBERS = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)
_NUMBERS[[i for i in range(256) if not WORD.match(bytes([i]))]] = 0
_PLACE = np.uint64((1 << 32) - 1)


def _cuts(text: bytes, starts: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Numbers of the words before which sentences are cut: those of least hash in a window within one sentence.

    Words right after a blank come first, so that a cut rarely parts what is written together.
    """
    data = np.frombuffer(text, np.uint8)
    least = np.add.reduceat(_NUMBERS[data], starts) >> np.uint64(1) | (data[starts - 1] > 32).astype(np.uint64) << np.uint64(63)
    least = least & ~_PLACE | np.arange(len(starts), dtype=np.uint64)
    width = 1
    while width < WINDOW:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return (least & _PLACE).astype(np.int64)[sentence[WINDOW - 1 :] == sentence[: 1 - WINDOW]]


def parts(text: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offset and number of the first word of each part, then those of the text's end.

    ``text`` is in lower case, and ``starts`` has the offset of each of its words.
    """
    ends = np.array([m.end() for m in _END.finditer(text)], dtype=np.int64)
    heads = np.searchsorted(starts, ends)
    at, first = np.append(starts, len(text)), np.zeros(len(starts) + 1, dtype=bool)
    at[heads], first[heads] = ends, True
    if len(starts) >= WINDOW:
        first[_cuts(text, starts, np.cumsum(first[:-1]))] = True
    at[0], at[-1], first[0], first[-1] = 0, len(text), True, True
    return at[first], np.flatnonzero(first)


def runs(first: np.ndarray) -> np.ndarray:
    """First part and end of each run, in order: the shortest ones from each part on, and up to each part.

    ``first`` has the number of each part's first word, and the number of words at the end.
    """
    start = np.arange(len(first))
    end = np.maximum(start + RUN, np.searchsorted(first, first + MIN_WORDS))
    start, end = start[end < len(first)], end[end < len(first)]
    rest = np.ones(len(first), dtype=bool)
    rest[end] = False
    last = np.flatnonzero(rest)
    begin = np.minimum(last - RUN, np.searchsorted(first, first[last] - MIN_WORDS, "right") - 1)
    back = begin * len(first) + last
    return np.column_stack(np.divmod(np.sort(np.concatenate([start * len(first) + end, back[begin >= 0]])), len(first)))


def hashes(text: bytes) -> list[int]:
    """Hash of the words of each run."""
    text = text.lower()
    words = WORD.findall(text)
    if len(words) < MIN_WORDS:
        return []
    starts, ends = word_bounds(text)
    _, first = parts(text, starts)
    joined, at = b" ".join(words), np.append(0, np.cumsum(ends - starts + 1))[first]
    return [xxhash.xxh3_64_intdigest(joined[a : b - 1]) - (1 << 63) for a, b in at[runs(first)].tolist()]


def cut(text: str, repeats: list[dict]) -> str:
    """Text without the runs numbered ``at``. Where a run overlaps run ``own``, its first occurrence, that one stays whole."""
    data = text.encode()
    at, first = parts(data.lower(), word_bounds(data)[0])
    found, keep = runs(first).tolist(), np.ones(len(first) - 1, dtype=bool)
    for r in repeats:
        start, end = found[r["at"]]
        keep[start if r["own"] is None else max(start, found[r["own"]][1]) : end] = False
    return b"".join(data[at[i] : at[i + 1]] for i in np.flatnonzero(keep).tolist()).decode()


def _exploded(docs: DataFrame) -> DataFrame:
    def find(column: pa.Array) -> pa.Array:
        offsets, numbers, found = [0], [], []
        for text in utf8(column):
            own = hashes(text)
            numbers += range(len(own))
            found += own
            offsets.append(len(numbers))
        values = pa.StructArray.from_arrays([pa.array(numbers, pa.int32()), pa.array(found, pa.int64())], ["at", "hash"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    find.__annotations__ = {"column": pa.Array, "return": pa.Array}
    found = F.arrow_udf(find, "array<struct<at:int,hash:long>>")("text")
    return docs.select("doc_id", F.explode(found).alias("r")).select("doc_id", "r.at", "r.hash")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_removed`` runs and ``repeats``, the ids of the documents that have the
    first occurrences.

    Text without repeats stays as it is, null stays null. ``docs`` has a unique ``doc_id`` and ``text``; other columns
    are not read.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    place = F.struct("doc_id", "at")
    # A window sends each run through one shuffle; an aggregation and a join would take two.
    found = _exploded(docs).withColumn("first", F.min(place).over(W.partitionBy("hash"))).where(place != F.col("first"))
    run = F.struct("at", F.when(F.col("first.doc_id") == F.col("doc_id"), F.col("first.at")).alias("own"))
    gone = found.groupBy("doc_id").agg(F.collect_list(run).alias("at"), F.collect_set("first.doc_id").alias("repeats"))

    def shorten(text: pa.Array, at: pa.Array) -> pa.Array:
        return pa.array([cut(t, a) if a and t else t for t, a in zip(text.to_pylist(), at.to_pylist(), strict=True)],
                        pa.string())

    shorten.__annotations__ = {"text": pa.Array, "at": pa.Array, "return": pa.Array}
    return docs.join(gone, "doc_id", "left").select(
        "doc_id", F.arrow_udf(shorten, "string")("text", "at").alias("text"),
        F.coalesce(F.size("at"), F.lit(0)).alias("n_removed"),
        F.coalesce(F.array_sort("repeats"), F.array().cast("array<long>")).alias("repeats"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
