"""Personal data in text: candidate spans, judged by gradient-boosted trees.

Generators propose spans freely. Those of the four plain kinds hold if their own check does. Looser candidates, such as
numbers without a country code or addresses written out, are scored by boosted trees from their format and context and
reported above a threshold that was calibrated for precision. All steps are DataFrame functions and Spark's own trees.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Kinds and their patterns, in the order in which spans are listed. A search resumes where the last match ended, so a
#: candidate starts there or at the first character of a run; this finds the leftmost matches in linear time.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z+.,/#-])[(0-9][0-9](?:[\x20()./-]{0,2}[0-9]){5,13}(?![0-9A-Za-z.,/-][0-9])",
    "written_email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,40} ?[\[(]at[\])] ?[A-Za-z0-9-]{2,40}(?: ?[\[(.]d?o?t?[\])]? ?[A-Za-z]{2,10}){1,3}",
}
BASE = 4
CONTEXT = 24
FEATURES = ("digits", "size", "groups", "longest", "dashes", "dots", "slashes", "brackets", "year", "personal", "trade",
            "letters")
_PERSONAL = r"(?i)(phone|mobile|call|tel|fax|contact|ssn|social|whatsapp|reach|mail|write)\W*(\w+\W+)?$"
_TRADE = r"(?i)(order|invoice|version|isbn|item|page|build|ticket|ref|date|price|total|no|#|\$|€)\W*$"


def _holds(kind: Column, value: Column) -> Column:
    """The check of the plain kinds; looser candidates pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (F.when(kind == 1, ~value.rlike(r"(?:\A|\.)0*(?:[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]|[1-9][0-9]{3,})(?:\.|\z)"))
            .when(kind == 2, n.between(13, 19) & F.call_function("luhn_check", digits))
            .when(kind == 3, n.between(9, 15)).otherwise(True))


def _features(value: Column, before: Column) -> list[Column]:
    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{characters}]", ""))

    groups = F.split(F.regexp_replace(value, "^[^0-9]+|[^0-9]+$", ""), "[^0-9]+")
    found = [count("0-9"), F.length(value), F.size(groups), F.array_max(F.transform(groups, F.length)), count(r"\-"),
             count("."), count("/"), count(r"()\[\]"), value.rlike(r"(?:^|\D)(?:19|20)\d\d(?:\D|$)"),
             before.rlike(_PERSONAL), before.rlike(_TRADE), count("A-Za-z")]
    return [F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for c, n in zip(found, FEATURES, strict=True)]


def training_examples(spark: SparkSession, n: int = 6_000) -> DataFrame:
    """Invented candidates with their context; label 1 for personal data.

    No table marks personal data, so the trees learn from formats: telephone and social security numbers and written-out
    addresses against dates, versions, order numbers and other figures. A fifth comes with the other class's context.
    """
    def digits(n: int, salt: int) -> Column:
        return F.lpad((F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**n))).cast("string"), n, "0")

    def shaped(pattern: str) -> Column:
        parts, salt = [], 0
        for part in pattern.split("|"):
            salt += 1
            parts.append(digits(int(part), salt) if part.isdigit() else F.lit(part.lstrip("=")))
        return F.concat(*parts)

    good = [shaped(p) for p in ("(|3|) |3|-|4", "3|-|3|-|4", "0|4| |6", "3|.|3|.|4", "3|-|2|-|4", "name|2| [at] host|1|.org",
                                "user|3| (at) site (dot) net", "3| |3| |4")]
    bad = [shaped(p) for p in ("=20|2|-10-|2", "2|/12/20|2", "8", "10", "3| |3| |3| |3", "12", "1|-|4|-|4|-|1", "4|-|4|-|4", "16",
                               "2|.|2|.20|2", "4| |4| |4| |4", "=19|2|-20|2")]
    said = F.array(*map(F.lit, ("call me at ", "phone: ", "tel. ", "contact ", "my mobile is ", "ssn ", "write to ", "and ")))
    sold = F.array(*map(F.lit, ("order ", "invoice no. ", "version ", "isbn ", "ref ", "total ", "the ", "and ", "with ")))
    pick = F.xxhash64("id", F.lit("pick"))
    label = F.pmod("id", F.lit(2))
    likely = (label == 1) != (F.pmod(pick, F.lit(5)) == 0)
    rows = spark.range(0, n, 1, 2).select(
        "id", label.cast("double").alias("label"),
        F.when(label == 1, F.get(F.array(*good), F.pmod(pick, F.lit(len(good))).cast("int")))
        .otherwise(F.get(F.array(*bad), F.pmod(pick, F.lit(len(bad))).cast("int"))).alias("value"),
        F.when(likely, F.get(said, F.pmod(F.hash("id"), F.lit(8)))).otherwise(F.get(sold, F.pmod(F.hash("id"), F.lit(9))))
        .alias("before"))
    return rows.select("id", "label", *_features(F.col("value"), F.col("before")))


def train(spark: SparkSession, precision: float = 0.98) -> tuple[GBTClassificationModel, float]:
    """Boosted trees, and the lowest threshold that keeps the precision on a quarter of the examples."""
    examples = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(training_examples(spark))
    held_out = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=7).fit(examples.where(~held_out))
    scored = model.transform(examples.where(held_out)).select("label", vector_to_array("probability")[1].alias("p")).collect()
    ranked, threshold, right = sorted(((r.p, r.label) for r in scored), reverse=True), 1.0, 0.0
    for i, (p, label) in enumerate(ranked):
        right += label
        if right >= precision * (i + 1) and (i + 1 == len(ranked) or ranked[i + 1][0] < p):
            threshold = p
    return model, threshold


def find_personal(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, sorted: ``kind`` (index in ``KINDS``), ``start`` and ``end`` in characters, ``score``.

    Every document has a row; null and empty texts have no spans. Spans of the plain kinds have score 1. A looser one is
    left out where it overlaps a plain one. ``docs`` has a unique ``doc_id`` and ``text``.
    """
    model, threshold = train(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    kinds = [F.struct(F.lit(i).alias("kind"), F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("found"),
                      F.lit(p).alias("pattern")) for i, p in enumerate(KINDS.values())]
    each = (docs.select("doc_id", text.alias("text"), F.explode_outer(F.array(*kinds)).alias("k"))
            .where("size(k.found) > 0 or k.kind = 0")
            .select("doc_id", "k.kind", F.col("k.found").alias("found"),
                    F.when(F.size("k.found") > 0, F.call_function("split", "text", "k.pattern")).alias("gaps")))
    rows = each.select("doc_id", "kind", F.posexplode_outer(F.arrays_zip("found", "gaps")).alias("nth", "m"))
    there = F.length("m.found")
    rows = rows.select("doc_id", "kind", "nth", F.col("m.found").alias("value"), F.right("m.gaps", F.lit(CONTEXT)).alias("before"),
                       (F.length("m.gaps") + F.coalesce(there, F.lit(0))).alias("step")).repartition("doc_id")
    order = W.partitionBy("doc_id", "kind").orderBy("nth")
    spans = rows.withColumn("end", F.sum("step").over(order)).withColumn("start", F.col("end") - F.length("value"))
    scored = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        spans.select("doc_id", "kind", "start", "end", "value", *_features(F.col("value"), F.coalesce("before", F.lit(""))))))
    score = F.when(F.col("kind") < BASE, 1.0).otherwise(vector_to_array("probability")[1])
    keep = F.col("value").isNotNull() & _holds(F.col("kind"), F.col("value")) & (score >= threshold)
    found = scored.select("doc_id", F.when(keep, F.struct("kind", "start", "end", score.alias("score"))).alias("span"))
    whole = found.groupBy("doc_id").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    plain = F.filter("spans", lambda s: s["kind"] < BASE)
    free = F.filter("spans", lambda s: (s["kind"] < BASE) | ~F.exists(
        plain, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    loose = F.exists("spans", lambda s: s["kind"] >= BASE)
    return whole.select("doc_id", F.when(loose, free).otherwise(F.col("spans")).alias("spans"))


def _is_kind(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def personal_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts and digest of the plain kinds, and all spans as text."""
    names = F.array(*map(F.lit, KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", _is_kind(i))).cast("long").alias(f"n_{k}")
              for i, k in enumerate([*KINDS][:BASE])]
    found = find_personal(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", *counts, F.sha2(joined(F.filter("spans", lambda s: s["kind"] < BASE)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
