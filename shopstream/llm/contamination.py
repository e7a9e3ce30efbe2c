"""Benchmark passages in documents, found by winnowing.

Of every few consecutive word groups, the one with the smallest hash is a fingerprint. A passage as long as a benchmark
window therefore has a fingerprint in common with the document that repeats it. Where fingerprints meet, the windows
around them are compared word by word. Everything is one pass over the documents, without Python: only fingerprints that
meet leave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import stored

#: Words of a benchmark window, of a hashed group, and groups of which one is a fingerprint.
WINDOW = 13
GROUP = 8
REACH = WINDOW - GROUP + 1
#: Benchmark fingerprints that are broadcast at once; larger benchmarks are compared part by part.
PART = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Low bits of a packed fingerprint: its position, which no text's length exceeds.
_PLACES = 32
_MASK = (1 << _PLACES) - 1


def _joined(words: Column, start: Column, n: int | Column) -> Column:
    """n words from a start (from 0), with A-Z in lower case."""
    return F.translate(F.array_join(F.slice(words, start + 1, n), " "), _UPPER, _LOWER)


def _packed(driving: Column, n: int) -> Column:
    """Hash of the n words from each position, with the position in the low bits."""
    def group(first: Column, at: Column) -> Column:
        rest = [F.get("hashes", at + i) for i in range(1, n)]
        return F.xxhash64(F.lit(n), first, *rest).bitwiseAND(F.lit(~_MASK)).bitwiseOR(at.cast("long").bitwiseAND(F.lit(_MASK)))

    return F.transform(driving, group)


def fingerprints(texts: DataFrame, short: list[int]) -> DataFrame:
    """Adds ``words`` and ``packed``, the fingerprints of ``text`` with their positions.

    ``short`` lists lengths below a window for which every position counts.
    """
    def starts(n: int) -> Column:
        return F.slice("hashes", 1, F.greatest(F.size("hashes") - (n - 1), F.lit(0)))

    def least(first: Column, at: Column) -> Column:
        return F.least(first, *(F.get("groups", at + i) for i in range(1, REACH)))

    split = texts.withColumn("words", F.array_remove(F.split(F.coalesce("text", F.lit("")), _BETWEEN), ""))
    hashed = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(F.lower(w))))
    grouped = hashed.withColumn("groups", _packed(starts(GROUP), GROUP))
    chosen = F.array_distinct(F.transform("groups", least))
    return grouped.withColumn("packed", F.concat(chosen, *(_packed(starts(n), n) for n in short)))


def _windows(benchmark: DataFrame) -> tuple[DataFrame, list[int]]:
    """Benchmark fingerprints with the windows that hold them, and the lengths of items shorter than a window.

    ``windows`` has the distance from the window's start to the fingerprint, the window's length and its words.
    """
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), _BETWEEN), ""))
    items = benchmark.select("item_id", "text", words.alias("n")).where("n > 0")
    short = sorted(r.n for r in items.where(F.col("n") < WINDOW).select("n").distinct().collect())
    whole = fingerprints(items.where(F.col("n") >= WINDOW), []).withColumn("size", F.lit(WINDOW))
    for n in short:
        part = fingerprints(items.where(F.col("n") == n), [n]).withColumn("size", F.lit(n))
        at_start = F.filter("packed", lambda p: p.bitwiseAND(F.lit(_MASK)) == 0)
        whole = whole.unionByName(part.withColumn("packed", F.slice(F.reverse(at_start), 1, 1)))
    # An outer generator: for a plain one, Spark would compute the arrays again in a filter of its own.
    rows = (whole.select("item_id", "words", "n", "size", F.explode_outer("packed").alias("packed"))
            .where("packed is not null"))
    place = F.col("packed").bitwiseAND(F.lit(_MASK)).cast("int")
    before = F.filter(F.sequence(F.lit(0), F.lit(REACH - 1)), lambda s: (s <= place) & (place - s + F.col("size") <= F.col("n")))
    windows = F.transform(before, lambda s: F.struct(s.alias("before"), F.col("size").alias("size"),
                                                     _joined(F.col("words"), place - s, F.col("size")).alias("text")))
    return rows.select(F.shiftrightunsigned("packed", _PLACES).alias("hash"), "item_id", windows.alias("windows")), short


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document its words, those inside a benchmark window, and the items they come from.

    ``docs`` has a unique ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. Words are runs of digits,
    letters and non-ASCII characters. An item with fewer words than a window is one window. A document is contaminated
    if at least a twentieth of its words are hit. Null and empty texts have no words; null items match nothing, and the
    words of an item without an id count but the item does not.
    """
    windows, short = _windows(benchmark)
    windows = stored(windows)
    parts = max(1, -(-windows.count() // PART))
    texts = fingerprints(docs.select("doc_id", "text"), short)
    place = F.col("packed").bitwiseAND(F.lit(_MASK)).cast("int")
    # The words around a fingerprint go with it, and one row without a fingerprint keeps each document.
    each = (texts.select("doc_id", "words", F.explode_outer(F.concat("packed", F.array(F.lit(None).cast("long")))).alias("packed"))
            .select("doc_id", F.shiftrightunsigned("packed", _PLACES).alias("hash"), place.alias("place"),
                    F.slice("words", F.greatest(place - (REACH - 1), F.lit(0)) + 1, WINDOW + REACH - 1).alias("context"),
                    F.when(F.col("packed").isNull(), F.size("words")).alias("n_words")))
    at = F.least("place", F.lit(REACH - 1))
    same = F.filter("windows", lambda w: (F.col("place") >= w["before"]) & (
        _joined(F.col("context"), at - w["before"], w["size"]) == w["text"]))
    starts = F.transform(same, lambda w: F.struct((F.col("place") - w["before"]).alias("start"), w["size"].alias("size")))
    found = []
    for part in range(parts):
        side = windows.where(F.pmod("hash", F.lit(parts)) == part) if parts > 1 else windows
        met = each.join(F.broadcast(side), "hash", "left").where("windows is not null or n_words is not null")
        found.append(met.select("doc_id", "item_id", "n_words", F.coalesce(starts, F.array()).alias("starts")))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    rows = rows.select("doc_id", "n_words", F.when(F.size("starts") > 0, F.col("item_id").cast("string")).alias("item"),
                       F.explode_outer("starts").alias("start"))
    whole = rows.groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"), F.collect_set("start").alias("starts"),
                                       F.array_sort(F.collect_set("item")).alias("items"))
    inside = F.flatten(F.transform("starts", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    return (whole.select("doc_id", "n_words", F.size(F.array_distinct(inside)).cast("long").alias("n_hit"), "items")
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Contamination of every document by the benchmark, with a digest of the items found."""
    found = contamination(*(spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without those that are contaminated."""
    return docs.join(contamination(docs, benchmark).where("contaminated").select("doc_id"), "doc_id", "left_anti").select(
        *docs.columns)
