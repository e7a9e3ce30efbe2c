"""Language identification: known words first, then ever shorter character n-grams for unseen words."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .words import fold, small_batches, strings

UNKNOWN = "und"
MAX_GRAM = 5
#: Letters of a word. Longer runs, as in scripts without blanks, count as several words.
LONGEST = 60

_WORDS = re.compile(r"[^\W\d_]{1,%d}" % LONGEST)


@dataclass
class LanguageModel:
    """Log frequencies per language; the tables of words and character n-grams map a unit to its row in ``scores``."""

    MOST_UNSEEN = 100_000

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray
    _unseen: dict[str, int] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self._rest = np.zeros((self.MOST_UNSEEN, len(self.languages)), dtype=np.float32)

    def __getstate__(self) -> tuple:
        return self.languages, self.words, self.grams, self.scores

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def _parts(self, word: str) -> list[int]:
        """Rows of the longest known n-grams of an unseen word."""
        word, known = f"<{word}>", self.grams
        for n in range(MAX_GRAM, 0, -1):
            rows = [known[g] for i in range(len(word) - n + 1) if (g := word[i : i + n]) in known]
            if rows:
                return rows
        return [0]

    def _total(self, words: list[str]) -> np.ndarray:
        """Sum of the words' scores; an unseen word scores the mean of its n-grams."""
        seen, rest, new, parts, sizes, kept = [], [], [], [], [], self._unseen
        for word in words:
            row = self.words.get(word)
            if row is not None:
                seen.append(row)
                continue
            at = kept.get(word)
            if at is None:
                rows = self._parts(word)
                parts += rows
                sizes.append(len(rows))
                at = len(kept)
                if at < self.MOST_UNSEEN:
                    kept[word] = at
                new.append(at)
            if at < self.MOST_UNSEEN:
                rest.append(at)
        total = self.scores[seen].sum(axis=0, dtype=np.float64)
        if new:
            size, at = np.array(sizes), np.array(new)
            means = np.add.reduceat(self.scores[parts], np.cumsum(size) - size) / size[:, None]
            self._rest[at[at < self.MOST_UNSEEN]] = means[at < self.MOST_UNSEEN]
            total += means[at == self.MOST_UNSEEN].sum(axis=0)
        return total + self._rest[rest].sum(axis=0, dtype=np.float64)

    def predict(self, text: str) -> tuple[str, float]:
        """Best language of a text and its share of the evidence."""
        words = _WORDS.findall(text.lower())
        if not self.languages or not any(c.isalpha() for word in words for c in word):  # numerals such as ½ are no letters
            return UNKNOWN, 0.0
        total = self._total(words) / math.sqrt(len(words))
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _scored(counts: list, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """Units counted per language, and their smoothed log frequencies less the mean over languages."""
    table: dict[str, np.ndarray] = {}
    for lang, unit, n in counts:
        table.setdefault(unit, np.zeros(len(languages)))[languages.index(lang)] = n
    if not table:
        return [], np.zeros((0, len(languages)), dtype=np.float32)
    rows = np.stack([*table.values()])
    totals = rows.sum(axis=0) + 1
    scores = np.log(rows / totals + 0.5 / totals)
    return [*table], (scores - scores.mean(axis=1, keepdims=True)).astype(np.float32)


def train(docs: DataFrame, max_docs: int = 4_000, max_words: int = 20_000, max_grams: int = 8_000) -> LanguageModel:
    """Learns from ``text`` and ``lang``.

    Of each language, about ``max_docs`` documents are read, picked by a hash of their id, or all if there are fewer; so
    rare languages are learned too. The most frequent ``max_words`` words and ``max_grams`` n-grams of each length are
    kept per language, however many languages there are. Rows without text or language teach nothing; without any rows,
    every prediction is ``und``.
    """
    small_batches(docs.sparkSession)
    known = docs.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    large = {lang: int(max_docs / n * 2**53) for lang, n in sizes.items() if n > max_docs}
    if large:
        most = F.create_map(*(F.lit(x) for pair in large.items() for x in pair))[F.col("lang")]
        known = known.where(most.isNull() | (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) < most))
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{1,%d}" % LONGEST), F.lit(0))
    lowered = known.select("lang", F.explode(found).alias("unit"))
    words = lowered.groupBy("lang", "unit").agg(F.count("*").alias("n"))
    top = W.partitionBy("lang", "size").orderBy(F.desc("n"), "unit")
    padded = F.concat(F.lit("<"), F.col("unit"), F.lit(">"))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(MAX_GRAM)), lambda k: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - k + 1, F.lit(1))), lambda i: F.substring(padded, i, k))))
    pieces = (words.select("lang", F.explode(grams).alias("unit"), "n").groupBy("lang", "unit")
              .agg(F.sum("n").alias("n")).withColumn("size", F.length("unit")))
    kept = (words.withColumn("size", F.lit(0)).unionByName(pieces).withColumn("rank", F.row_number().over(top))
            .where(F.col("rank") <= F.when(F.col("size") == 0, max_words).otherwise(max_grams)).collect())
    languages = sorted({r.lang for r in kept})
    words: dict[str, int] = {}
    grams: dict[str, int] = {}
    scores = [np.zeros((1, len(languages)), dtype=np.float32)]  # the first row is that of words without a known n-gram
    for size in range(MAX_GRAM + 1):
        units, rows = _scored([(r.lang, r.unit, r.n) for r in kept if r.size == size], languages)
        start = sum(map(len, scores))
        (grams if size else words).update({unit: start + i for i, unit in enumerate(units)})
        scores.append(rows)
    return LanguageModel(languages, words, grams, np.concatenate(scores))


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1). Null text and text without a letter give ``und`` and 0."""
    def predict(column: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in strings(column)]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()),
                                           pa.array([x for _, x in found], pa.float64())], ["lang_pred", "score"])

    predict.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(predict, "lang_pred string, score double")(text)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents with at least one letter, with ``lang`` filled in where it was null.

    Text without letters and null text go. The model learns from the documents' own languages; where none has one,
    ``lang`` stays null.
    """
    model, found = train(docs), docs.where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return found
    return found.withColumn("lang", F.coalesce("lang", identify(F.col("text"), model)["lang_pred"]))
