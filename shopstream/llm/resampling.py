"""Resampling of documents towards a target collection, by importance weights over hashed n-grams.

Every run of one to three words is a feature and falls into one of 10,000 buckets. A bucket's gain is the logarithm, in
thousandths, of how much more frequent it is in the target than in the documents. A document's weight is the sum of the
gains of its features. It is taken from bits: its bucket counts and the gains are both laid out in planes of one bit a
bucket, and each pair of planes adds the number of their common bits times a power of two. Such sums are exact, so
weights do not depend on the order or the partitioning of anything. With a noise that depends on the document's id alone,
the highest scores are a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .words import split_words, stored, utf8

BUCKETS = 10_000
LONGEST_RUN = 3
#: Buckets rounded up to whole 64-bit words.
WIDTH = -(-BUCKETS // 64) * 64


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words of UTF-8 text, and the bucket of each run of one to three words."""
    words = split_words(text)
    runs = [list(map(crc32, words))]
    following = [b" " + w for w in words]
    for n in range(1, LONGEST_RUN):  # a checksum goes on from that of the run without its last word
        runs.append(list(map(crc32, following[n:], runs[-1])))
    return len(words), np.concatenate([np.array(r, np.uint32) for r in runs]).astype(np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> DataFrame:
    """Features of all rows' ``text`` in each ``bucket``: every task adds up its own texts first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                total += np.bincount(feature_buckets(text)[1], minlength=BUCKETS)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Each bucket's gain; only the 10,000 sums of each side reach the driver."""
    counts = np.zeros((2, BUCKETS))
    for side, texts in enumerate((docs, target)):
        for bucket, n in bucket_counts(texts).collect():
            counts[side, bucket] = n
    own, wanted = counts.sum(axis=1) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * own / ((s + 1) * wanted))) for s, t in counts.T.tolist()])


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Planes of numbers from 0, a row for each bit from the lowest; a plane is WIDTH bits in 64-bit words."""
    most = int(values.max())
    wide = np.zeros(WIDTH, np.min_scalar_type(most))
    wide[: len(values)] = values
    bits = 1 << np.arange(most.bit_length()).astype(wide.dtype)[:, None]
    return np.packbits(wide & bits != 0, axis=1).view(np.uint64)


def importance(text: Column, gains: np.ndarray) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight``; texts without words, and null, have 0 of each."""
    up, down = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))
    planes = np.concatenate([up, down])
    worth = np.concatenate([1 << np.arange(len(up)), -(1 << np.arange(len(down)))]).astype(np.int64)

    def weigh(column: pa.Array) -> pa.Array:
        out = []
        for text in utf8(column):
            n_words, buckets = feature_buckets(text)
            counts = bit_planes(np.bincount(buckets, minlength=BUCKETS))
            common = np.bitwise_count(counts[:, None] & planes).sum(axis=2, dtype=np.int64)
            out.append((n_words, len(buckets), int((common * worth << np.arange(len(counts))[:, None]).sum())))
        return pa.StructArray.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(3)],
                                          ["n_words", "n_features", "weight"])

    weigh.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(weigh, "n_words long, n_features long, weight long")(text)


def noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the id; a null id counts as empty."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 2.0**32)))


def rank_highest(rows: DataFrame, eligible: Column, share: tuple[int, int]) -> DataFrame:
    """Adds ``rank``, from 1, to the given share of eligible rows that has the highest ``score``, ties to smaller doc_id.

    All other rows get null. Quantiles of the score cut the rows into parts that are ranked side by side, each from the
    number of rows above it. ``rows`` is read several times, so it should be stored.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = rows.where(eligible)
    cuts = wanted.approxQuantile("score", [i / parts for i in range(1, parts)], 1 / (4 * parts))
    part = F.size(F.filter(F.lit(sorted(set(cuts))).cast("array<double>"), lambda cut: cut > F.col("score")))
    sizes = dict(wanted.groupBy(part.alias("part")).agg(F.count("*")).collect())
    draw, above, first = sum(sizes.values()) * share[0] // share[1], {}, 0
    for number in sorted(sizes):
        if first < draw:
            above[number] = first
        first += sizes[number]
    if not above:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    drawn = F.coalesce(eligible & (part <= max(above)), F.lit(False))
    before = F.element_at(F.create_map(*(F.lit(x) for pair in above.items() for x in pair)), F.col("_part"))
    order = W.partitionBy("_part").orderBy(F.desc("score"), "doc_id")
    ranked = rows.where(drawn).withColumn("_part", part).withColumn("rank", before + F.row_number().over(order))
    return (ranked.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")).cast("long")).drop("_part")
            .unionByName(rows.where(~drawn).withColumn("rank", F.lit(None).cast("long"))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Weight, score and, for the drawn ones, rank of every document of ``docs`` (doc_id, text).

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down. ``target`` has a ``text`` too;
    other columns of both are left alone. Repeated rows count as often as they occur. Without any target text, or without
    documents, all gains come from the smoothing alone.
    """
    gains = bucket_gains(docs, target)
    weighed = docs.select("doc_id", importance(F.col("text"), gains).alias("f")).select("doc_id", "f.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise("doc_id", seed)))
    return rank_highest(scored, F.col("n_words") >= min_words, (percent, 100))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, a twentieth of them drawn to resemble the benchmark's texts."""
    found = resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
