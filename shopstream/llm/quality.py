"""Quality of documents, from word vectors and a small neural network.

Words and runs of marks get vectors by random indexing: each has a fixed sparse vector of signs, and its own vector is the
sum of those that stand near it anywhere in the corpus. A document is pooled from its words' vectors: their mean, their
spread, and how far the text moves from one word to the next, which tells prose from lists, noise and repetition. A
network with one hidden layer learns from labelled documents; a temperature, fitted on examples that it has not seen,
turns its output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import fold, utf8

#: On UTF-8 bytes with A-Z in lower case: a word, or a run of ASCII marks.
TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|[!-/:-@\[-`{-~]+")
#: Words share this many vectors, by their checksum.
SLOTS = 1 << 14
DIMENSIONS = 32
#: Signs in a slot's fixed vector, and how many words to each side count as near.
SIGNS = 4
REACH = 2
#: Tokens that are worked on at once, whatever the length of a text.
PIECE = 1 << 16
HIDDEN = 32
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def slots(text: bytes) -> np.ndarray:
    """Slot of each token of UTF-8 text."""
    return np.array(list(map(crc32, TOKEN.findall(text.translate(_LOWER)))), np.int64) % SLOTS


def fixed_signs() -> tuple[np.ndarray, np.ndarray]:
    """For each slot the dimensions of its signs, and the signs. The last row, which has none, separates texts."""
    pick = np.random.default_rng(1)
    at, sign = pick.integers(0, DIMENSIONS, (SLOTS + 1, SIGNS)), pick.choice([-1, 1], (SLOTS + 1, SIGNS))
    sign[SLOTS] = 0
    return at, sign


def add_contexts(total: np.ndarray, tokens: np.ndarray, at: np.ndarray, sign: np.ndarray) -> None:
    """Adds to each token's row of ``total``, which is flat, the signs of the tokens near it."""
    for start in range(0, len(tokens), PIECE):
        piece = tokens[start : start + PIECE + REACH]
        for step in range(1, REACH + 1):
            left, right = piece[:PIECE][: len(piece) - step], piece[step : step + PIECE]
            for own, near in ((left, right), (right, left)):
                total += np.bincount((own[:, None] * DIMENSIONS + at[near]).ravel(), sign[near].ravel(), len(total))


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Vectors of length 1, a row for each slot, from all rows' ``text``. Their sums are whole numbers, so no order counts."""
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (at, sign), total = fixed_signs(), np.zeros((SLOTS + 1) * DIMENSIONS)
        held, border = [], np.full(REACH, SLOTS)
        for batch in batches:
            for text in utf8(batch.column(0)):
                held += [slots(text), border]
                if sum(map(len, held)) >= PIECE:
                    add_contexts(total, np.concatenate(held), at, sign)
                    held = []
        add_contexts(total, np.concatenate([border, *held]), at, sign)
        sums = total.astype(np.int64).reshape(-1, DIMENSIONS)[:SLOTS]
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[used].T.copy())], ["slot", *names])

    sums = (texts.select("text").mapInArrow(count, "slot long, " + ", ".join(f"{n} long" for n in names))
            .groupBy("slot").agg(*(F.sum(n) for n in names)).collect())
    out = np.zeros((SLOTS, DIMENSIONS), np.float32)
    for slot, *vector in sums:
        out[slot] = vector / (np.linalg.norm(vector) or 1.0)
    return out


def pool(tokens: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Features of a document: mean and spread of its vectors, their mean steps, and the logarithm of its length."""
    total, squares, steps = np.zeros((3, DIMENSIONS))
    for start in range(0, len(tokens), PIECE):
        found = vectors[tokens[start : start + PIECE + 1]]
        steps += np.abs(np.diff(found, axis=0)).sum(axis=0)
        total += found[:PIECE].sum(axis=0)
        squares += (found[:PIECE] ** 2).sum(axis=0)
    n = max(len(tokens), 1)
    spread = np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0))
    return np.concatenate([total / n, spread, steps / max(n - 1, 1), [np.log1p(len(tokens))]])


@dataclass
class Network:
    """Two layers over standardised features; the temperature divides the output."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def output(self, features: np.ndarray) -> np.ndarray:
        into, shift, out, base = self.layers
        return (np.maximum((features - self.mean) / self.scale @ into + shift, 0) @ out + base[0]) / self.temperature

    def chance(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(features), -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray, steps: int = 800, rate: float = 0.01, decay: float = 1e-3) -> Network:
    """Trains on four fifths of the examples, by Adam, and sets the temperature on the rest."""
    rest = np.arange(len(labels)) % 5 == 4
    known, wanted, pick = features[~rest], labels[~rest], np.random.default_rng(2)
    net = Network(known.mean(axis=0), known.std(axis=0) + 1e-6,
                  [pick.normal(0, n ** -0.5, shape) for n, shape in ((features.shape[1], (features.shape[1], HIDDEN)),
                                                                     (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, 1))])
    net.layers[1] *= 0
    inputs, first, second = (known - net.mean) / net.scale, [0.0] * 4, [0.0] * 4
    for step in range(1, steps + 1):
        into, shift, out, base = net.layers
        rows = pick.integers(0, len(wanted), 256)
        hidden = np.maximum(inputs[rows] @ into + shift, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ out + base[0], -30, 30))) - wanted[rows]) / len(rows)
        back = np.outer(error, out) * (hidden > 0)
        slopes = [inputs[rows].T @ back + decay * into, back.sum(axis=0), hidden.T @ error + decay * out, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i], second[i] = 0.9 * first[i] + 0.1 * slope, 0.999 * second[i] + 0.001 * slope**2
            net.layers[i] = net.layers[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if rest.any():
        raw, sign = net.output(features[rest]), 2 * labels[rest] - 1
        net.temperature = float(min(np.geomspace(0.5, 20, 60), key=lambda t: np.logaddexp(0, -sign * raw / t).sum()))
    return net


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> tuple[np.ndarray, Network | None]:
    """Word vectors from all of ``docs`` (doc_id, text), and a network from ``labels`` (doc_id, quality 0 or 1).

    At most ``max_examples`` labels are used, picked by a hash of the id. Rows with a null id, text or label teach nothing;
    of several labels of one id, the largest counts. Without examples there is no network.
    """
    vectors = word_vectors(docs)
    usable = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    def features(column: pa.Array) -> pa.Array:
        return pa.array([pool(slots(t), vectors) for t in utf8(column)], pa.list_(pa.float64()))

    features.__annotations__ = {"column": pa.Array, "return": pa.Array}
    rows = (docs.where("text is not null").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "quality", F.arrow_udf(features, "array<double>")("text").alias("f")).collect())
    rows.sort(key=lambda r: (crc32(str(r.doc_id).encode()), r.doc_id, r.f))
    return vectors, fit(np.array([r.f for r in rows]), np.array([float(r.quality) for r in rows])) if rows else None


def quality(text: Column, vectors: np.ndarray, network: Network | None) -> Column:
    """Chance that a text is of good quality. Null counts as empty, which is scored too; without a network it is 0.5."""
    def score(column: pa.Array) -> pa.Array:
        texts = utf8(column)
        if network is None or not texts:
            return pa.array([0.5] * len(texts), pa.float64())
        return pa.array(network.chance(np.array([pool(slots(t), vectors) for t in texts])))

    score.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from the labelled two thirds that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    model = train(docs, labels.where(fold("doc_id", 3) != 1))
    found = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), quality(F.col("text"), *model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
