"""Toxicity scores from the nearest labelled examples.

Documents and labelled examples are vectors of TF-IDF weights over the words and word stems that toxic examples use far
more often than others. An inverted index with block maxima finds the examples of largest cosine exactly: blocks are
visited in the order of their upper bounds, until no further block can hold a nearer example. The neighbours' votes,
weighted by cosine, are calibrated on the examples themselves, each left out of its own search. Where toxic examples are
sampled more densely than others, or less, weights restore their share among all labels.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import LETTERS, fold, small_batches, stored, strings

STEMS = (4, 5, 6)
BLOCK = 64
#: Least log-likelihood ratio statistic of a feature's share of toxic examples; chance rarely reaches it.
MIN_SURPRISE = 22.0
_EMPTY: dict[int, int] = {}


def units(word: str) -> list[str]:
    """Features of a word: itself, and its first letters with a trailing star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


@dataclass
class ExampleIndex:
    """Inverted index over the examples' vectors, in blocks of examples."""

    features: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    k: int
    #: How many labels an example stands for, less or more than the average one: for clean and for toxic examples.
    shares: np.ndarray = field(default_factory=lambda: np.ones(2))
    slope: float = 1.0
    shift: float = 0.0
    no_neighbours: float = 0.0
    _words: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)
    _answers: dict = field(default_factory=dict, repr=False)

    def build(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Posting lists by feature: example numbers in order, their weights, and where each block starts."""
        blocks = len(vectors) // BLOCK + 1
        example = np.repeat(np.arange(len(vectors)), [len(f) for f, _ in vectors]).astype(np.int64)
        feature = np.concatenate([f for f, _ in vectors] or [np.zeros(0, int)]).astype(np.int64)
        weight = np.concatenate([w for _, w in vectors] or [np.zeros(0)])
        order = np.lexsort((example, feature))
        self.posting, self.weight = example[order], weight[order]
        cell = feature[order] * blocks + self.posting // BLOCK
        self.start = np.searchsorted(cell, np.arange(len(self.features) * blocks + 1))
        self.most = np.zeros(len(self.features) * blocks)
        np.maximum.at(self.most, cell, self.weight)
        self.most = self.most.reshape(-1, blocks)
        self.blocks = blocks

    def counts(self, text: str) -> dict[int, int]:
        """How often each feature occurs."""
        found: Counter[int] = Counter()
        known = self._words
        for word in LETTERS.findall(text.lower()):
            hits = known.get(word)
            if hits is None:
                if len(known) > 200_000:
                    known.clear()
                hits = known[word] = tuple(i for u in units(word) if (i := self.features.get(u)) is not None)
            if hits:
                found.update(hits)
        return found or _EMPTY

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers and weights of length 1."""
        numbers = np.array(sorted(counts), dtype=np.int64)
        weights = np.array([1 + math.log(counts[i]) for i in numbers.tolist()]) * self.idf[numbers]
        return numbers, weights / (np.linalg.norm(weights) or 1.0)

    def nearest(self, features: np.ndarray, weights: np.ndarray, skip: int = -1) -> list[tuple[float, int]]:
        """The k nearest examples as (cosine, number), nearest first, ties to the smaller number."""
        bound = weights @ self.most[features]
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(best) == self.k and bound[block] < best[-1][0] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for f, w in zip(features.tolist(), weights.tolist(), strict=True):
                a, b = self.start[f * self.blocks + block], self.start[f * self.blocks + block + 1]
                if a < b:
                    scores[self.posting[a:b] - block * BLOCK] += w * self.weight[a:b]
            found = [(round(float(scores[i]), 12), block * BLOCK + i) for i in np.flatnonzero(scores).tolist()]
            best = sorted([*best, *(x for x in found if x[1] != skip)], key=lambda x: (-x[0], x[1]))[: self.k]
        return best

    def vote(self, near: list[tuple[float, int]]) -> float:
        """Share of toxic neighbours, weighted by cosine and by what they stand for, and drawn a little towards none."""
        clean, toxic = self.shares.tolist()
        bad = toxic * sum(s for s, i in near if self.labels[i])
        return bad / (bad + clean * sum(s for s, i in near if not self.labels[i]) + 0.5)

    def score(self, text: str) -> tuple[float, list[int]]:
        """Calibrated score of a text, and the ids of its three nearest examples."""
        counts = self.counts(text)
        if not counts:
            return self.no_neighbours, []
        key = frozenset(counts.items())
        answer = self._answers.get(key)
        if answer is None:
            near = self.nearest(*self.vector(counts))
            chance = 1 / (1 + math.exp(-self.slope * self.vote(near) - self.shift)) if near else self.no_neighbours
            answer = chance, [int(self.ids[i]) for _, i in near[:3]]
            if len(self._answers) < 50_000:
                self._answers[key] = answer
        return answer


def _calibrate(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from votes to weighted labels, by Newton's method with a small penalty."""
    x, theta = np.column_stack([votes, np.ones_like(votes)]), np.array([4.0, -2.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - 0.05 * (theta - [4.0, -2.0])
        theta = theta + np.linalg.solve(x.T @ (x * (weights * p * (1 - p))[:, None]) + 0.05 * np.eye(2), slope)
    return max(float(theta[0]), 0.1), float(theta[1])


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 12_000, k: int = 15) -> ExampleIndex:
    """Index of labelled examples: ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1).

    At most ``max_examples`` labels are used, picked by a hash of the id, half of them toxic if there are enough; of
    texts that are near copies, the one with the smallest id counts. Votes and calibration weight each class by its share of all labels over its
    share of the picked ones. Rows with a null id, text or label teach nothing. Without toxic examples, every score is 0.
    """
    small_batches(docs.sparkSession)
    usable = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = usable.agg(F.count_if(F.col("toxic") != 1), F.count_if(F.col("toxic") == 1)).first()
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    picked = (usable.where("toxic = 1").orderBy(*order).limit(max_examples // 2)
              .unionByName(usable.where("toxic != 1").orderBy(*order).limit(max_examples // 2)))
    found = docs.where("text is not null").join(F.broadcast(picked), "doc_id").select(
        "doc_id", (F.col("toxic") == 1).alias("toxic"), _word_set(F.col("text")).alias("found"))
    first = F.min(F.struct("doc_id", "toxic", "found.units")).alias("first")
    rows = stored(found.groupBy("found.signature").agg(first).select("first.*"))
    sizes = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    use = (rows.select("toxic", F.explode("units").alias("unit")).groupBy("unit")
           .agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
           .where((F.col("bad") * (clean + 1) >= 4 * (F.col("good") + 1) * max(toxic, 1))
                  & (_surprise("bad", "good", toxic / max(toxic + clean, 1)) >= MIN_SURPRISE))
           .orderBy(F.desc(F.col("bad") / (F.col("good") + 1)), "unit").collect())
    idf = np.array([math.log((toxic + clean + 1) / (r.bad + r.good + 1)) + 1 for r in use])
    index = ExampleIndex({r.unit: i for i, r in enumerate(use)}, idf, np.zeros(0), np.zeros(0), k,
                         _shares(np.array(totals), max_examples // 2))
    wanted = F.broadcast(rows.select("doc_id", "toxic"))
    texts = docs.join(wanted, "doc_id").select("doc_id", "toxic", _feature_counts(F.col("text"), index).alias("counts"))
    examples = texts.orderBy("doc_id").collect()
    vectors = [dict(r.counts or {}) for r in examples]
    index.ids = np.array([r.doc_id for r in examples if r.counts])
    index.labels = np.array([float(r.toxic) for r in examples if r.counts])
    points = [index.vector(v) for v in vectors if v]
    index.build(points)
    harmless, insulting = (index.shares[int(x)] * sum(r.toxic == x for r in examples if not r.counts) for x in (False, True))
    index.no_neighbours = float(insulting + 0.01) / float(harmless + insulting + 1) if toxic else 0.0
    if points:
        votes = np.array([index.vote(index.nearest(*p, skip=i)) for i, p in enumerate(points)])
        index.slope, index.shift = _calibrate(votes, index.labels, index.shares[index.labels.astype(int)])
    return index


def _shares(totals: np.ndarray, most: int) -> np.ndarray:
    """Each class's share of all labels over its share of the picked ones, of which there are at most so many a class."""
    picked = np.minimum(totals, most)
    return totals / np.maximum(picked, 1) * picked.sum() / max(totals.sum(), 1)


def _surprise(bad: str, good: str, share: float) -> Column:
    """Log-likelihood ratio statistic of two counts, against a split by share."""
    def part(n: Column, expected: Column) -> Column:
        return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

    total = F.col(bad) + F.col(good)
    return 2 * (part(F.col(bad), total * share) + part(F.col(good), total * (1 - share)))


def _word_set(text: Column) -> Column:
    """Distinct features of a text, and a signature that near copies mostly share."""
    def collect(column: pa.Array) -> pa.Array:
        out = []
        for value in strings(column):
            words = LETTERS.findall(value.lower())
            runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
            out.append({"signature": min(runs, key=_mixed), "units": sorted({u for w in set(words) for u in units(w)})})
        return pa.array(out, pa.struct([("signature", pa.string()), ("units", pa.list_(pa.string()))]))

    collect.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(collect, "signature string, units array<string>")(text)


def _mixed(run: str) -> tuple[int, str]:
    data = run.encode()
    return int.from_bytes(data[-6:], "little") * 0x9E3779B97F4A7C15 % (1 << 61) ^ len(data), run


def _feature_counts(text: Column, index: ExampleIndex) -> Column:
    def count(column: pa.Array) -> pa.Array:
        return pa.array([list(index.counts(t).items()) for t in strings(column)], pa.map_(pa.int32(), pa.int32()))

    count.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "map<int,int>")(text)


def toxicity(text: Column, index: ExampleIndex) -> Column:
    """Struct of ``score`` (0 to 1) and ``evidence``, the ids of the nearest examples.

    Null, empty and harmless texts, which share nothing with toxic examples, get the share of toxic ones among such
    examples.
    """
    def score(column: pa.Array) -> pa.Array:
        found = [index.score(t) for t in strings(column)]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.float64()),
                                           pa.array([x for _, x in found], pa.list_(pa.int64()))], ["score", "evidence"])

    score.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "score double, evidence array<long>")(text)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled four fifths that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    index = train(docs, labels.where(fold("doc_id", 5) != 0))
    found = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity(F.col("text"), index).alias("f"))
    return found.select("doc_id", "held_out", "f.score", (F.col("f.score") >= 0.5).cast("int").alias("predicted"),
                        "f.evidence")
