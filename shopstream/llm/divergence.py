"""How the sources of each language differ from each other in their words.

Counts of terms by source form one sparse matrix a language. It is dealt out in squares of sources by terms, and each
square becomes a quadtree: a quadrant splits in four until it is a single cell, and one without any count stays whole.
Pairs of sources walk down their quadtree together. Where both have an empty quadrant, every term of it has the same
share in each, so one price times the number of terms settles it; single terms are compared only where one of the two
has a count. Shares are whole numbers of billionths, so sums are exact in any order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .words import stored, utf8

MIN_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
#: Side of a square of the count matrix, a power of two; a pair of groups of sources shares one square.
SIDE = 128
#: Terms that are dealt to one task, about.
TERMS_A_TASK = 8_192
#: Cells that a task adds up before it hands them on.
HELD = 300_000
GROUP = ["lang", "source"]
#: ASCII letters in lower case and all bytes of other characters; the rest turns into blanks.
_LETTERS_ONLY = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term in each (lang, source); a null term marks the group itself."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)), utf8(batch.column(2)), strict=True):
                n, docs = found.setdefault((lang, source), (Counter(), Counter()))
                own = Counter(text.translate(_LETTERS_ONLY).split())
                n.update(own)
                docs.update(own.keys())
            if sum(len(n) for n, _ in found.values()) > HELD:
                yield from rows(found)
                found = {}
        yield from rows(found)

    def rows(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in found.items():
            terms = [None, *n]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *n.values()], pa.int64()),
                 pa.array([0, *map(docs.__getitem__, n)], pa.int64())], ["lang", "source", "term", "n", "docs"])

    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")))
    return (texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(n: str | Column, total: str, terms: str) -> Column:
    """A term's smoothed share of all occurrences, in billionths; 1 where no term is kept."""
    scaled = (F.col(n) if isinstance(n, str) else n).cast("decimal(20,0)") + 2
    every = F.greatest(F.col(total) + 2 * F.col(terms), F.lit(1)).cast("decimal(20,0)")
    return (F.lit(1) + F.call_function("div", scaled * F.lit(UNIT), every)).cast("long")


def gap(p: Column, q: Column) -> Column:
    """What a term with these two shares adds to the divergence."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def full_cells(filled: np.ndarray, sources: int, apart: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows a < b and a column, wherever one of the two has something in the column.

    ``filled`` is a square of truth values with a power of two as its side. Both rows of a pair come from the first
    ``sources`` ones; if ``apart`` is not 0, a lies before that row and b does not. Pairs of quadrants go down together
    from the whole square, and end where both are empty.
    """
    levels = [filled]
    while len(levels[-1]) > 1:
        half = len(levels[-1]) // 2
        levels.append(levels[-1].reshape(half, 2, half, 2).any(axis=(1, 3)))
    child_a, child_b, child_c = (np.arange(8) >> k & 1 for k in (2, 1, 0))
    a = b = c = np.zeros(int(levels[-1][0, 0]), np.int64)
    for depth in range(len(levels) - 2, -1, -1):
        a, b, c = ((2 * x[:, None] + child).ravel() for x, child in ((a, child_a), (b, child_b), (c, child_c)))
        keep = (a <= b) & (b << depth < sources) & (levels[depth][a, c] | levels[depth][b, c])
        if apart:
            keep &= (a << depth < apart) & ((b + 1) << depth > apart)
        a, b, c = a[keep], b[keep], c[keep]
    return a[a < b], b[a < b], c[a < b]


def compare(shares: np.ndarray, base: np.ndarray, apart: int) -> np.ndarray:
    """Divergence of each pair of rows over all columns: ``shares`` is 0 where a source lacks a term, for ``base``."""
    sources, terms = shares.shape
    total = np.zeros((sources, sources), np.int64)
    priced = np.full((sources, sources), terms, np.int64)
    for start in range(0, terms, SIDE):
        part = shares[:, start : start + SIDE]
        filled = np.zeros((SIDE, SIDE), bool)
        filled[:sources, : part.shape[1]] = part > 0
        a, b, c = full_cells(filled, sources, apart)
        p, q = (np.where(part[x, c] > 0, part[x, c], base[x]) for x in (a, b))
        np.add.at(total, (a, b), (p - q) ** 2 // (p + q))
        np.subtract.at(priced, (a, b), 1)
    p, q = base[:, None], base
    return total + priced * ((p - q) ** 2 // (p + q))


def _compare_square(table: pa.Table) -> pa.Table:
    """Partial divergences of the pairs of sources in one square. Rows without a term list its sources and their base.

    Terms that no source of the square has are not in it: they are to be priced once for all squares of a pair.
    """
    rows = table.to_pandas()
    listed = rows[rows.term.isna()].sort_values(["side", "source"])
    row_of = {s: i for i, s in enumerate(listed.source)}
    cells = rows[rows.term.notna()]
    terms, column = np.unique(cells.term.to_numpy(object), return_inverse=True)
    shares = np.zeros((len(listed), len(terms)), np.int64)
    shares[cells.source.map(row_of).to_numpy(np.int64), column] = cells.p
    apart = int((listed.side == 0).sum()) if (listed.side == 1).any() else 0
    a, b = np.triu_indices(len(listed), 1)
    if apart:
        a, b = (x[(a < apart) & (b >= apart)] for x in (a, b))
    base, names = listed.p.to_numpy(np.int64), listed.source.to_numpy(object)
    return pa.table({"lang": pa.array([rows.lang.iloc[0]] * len(a), pa.string()), "a": pa.array(names[a], pa.string()),
                     "b": pa.array(names[b], pa.string()), "value": pa.array(compare(shares, base, apart)[a, b], pa.int64()),
                     "price": pa.array((base[a] - base[b]) ** 2 // (base[a] + base[b]), pa.int64()),
                     "seen": pa.array(np.full(len(a), len(terms)), pa.int64())})


def pair_values(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence ``value`` of every two sources of a language, in both directions, as lang, source and item.

    ``cells`` has a row and share ``p`` for each term of a source, ``groups`` a row for each source, where ``p`` is the
    share of terms that it lacks. Both have lang, source, its number ``at`` from 0 in the language, and how many
    ``sources`` and ``terms`` the language has. Sources are compared in groups of half a square; a group's cells go to the
    tasks of all its pairs.
    """
    half = SIDE // 2
    band, last = F.floor(F.col("at") / half), F.floor((F.col("sources") - 1) / half)
    tasks = F.floor(F.col("terms") / TERMS_A_TASK) + 1
    other = F.explode(F.sequence(F.lit(0).cast("long"), last))

    def dealt(rows: DataFrame, block: Column) -> DataFrame:
        return (rows.withColumn("_band", band).withColumn("block", block).withColumn("_other", other)
                .select("lang", "source", "term", "p", "block", F.least("_band", "_other").alias("low"),
                        F.greatest("_band", "_other").alias("high"), (F.col("_band") > F.col("_other")).cast("int").alias("side")))

    listed = groups.withColumn("term", F.lit(None).cast("string"))
    squares = dealt(cells, F.pmod(F.xxhash64("term"), tasks)).unionByName(
        dealt(listed, F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1))))
    parts = squares.groupBy("lang", "block", "low", "high").applyInArrow(
        _compare_square, "lang string, a string, b string, value long, price long, seen long")
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    summed = (parts.groupBy("lang", "a", "b").agg(*(f(c).alias(c) for f, c in (
        (F.sum, "value"), (F.max, "price"), (F.sum, "seen")))).join(groups.select("lang", "terms").distinct(), "lang"))
    value = F.col("value") + F.col("price") * (F.col("terms") - F.col("seen"))
    return summed.select("lang", both.alias("x"), value.alias("value")).select("lang", "x.*", "value")


def audit(docs: DataFrame) -> DataFrame:
    """For each (lang, source): its divergence from each other source of the language, and its ten most typical terms.

    ``docs`` has text, lang and source; null counts as empty in each. Terms are runs of letters that at least ten
    documents of the language hold; repeated rows count as documents of their own. Rows of part ``pair`` name a source,
    those of part ``term`` a term that the source uses more than its language does. Both are ranked by value, ties by item.
    A language without such terms has pairs of value 0; one source alone has no pair, and no documents have no rows.
    """
    counts = stored(term_counts(docs))
    kept = (counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= MIN_DOCUMENTS).drop("docs"))
    langs = kept.groupBy("lang").agg(F.sum("n_lang").alias("total_lang"), F.count("*").alias("terms"))
    cells = counts.where("term is not null").drop("docs").join(kept, ["lang", "term"])
    totals = cells.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = (counts.where("term is null").select(*GROUP).join(totals, GROUP, "left").join(langs, "lang", "left")
              .fillna(0, ["total", "total_lang", "terms"])
              .withColumn("at", (F.row_number().over(W.partitionBy("lang").orderBy("source")) - 1).cast("long"))
              .withColumn("sources", F.count("*").over(W.partitionBy("lang"))))
    priced = cells.join(groups, GROUP).select(*GROUP, "at", "sources", "terms", "term",
                                              share("n", "total", "terms").alias("p"),
                                              share("n_lang", "total_lang", "terms").alias("q"))
    base = groups.withColumn("p", F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms")).otherwise(1))
    order = W.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    pairs = pair_values(priced, base).withColumn("rank", F.row_number().over(order))
    terms = (priced.where("p > q").select(*GROUP, F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS))
    columns = ["item", "value", "rank"]
    return (pairs.select(*GROUP, F.lit("pair").alias("part"), *columns)
            .unionByName(terms.select(*GROUP, F.lit("term").alias("part"), *columns)))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of all documents."""
    return audit(spark.read.parquet(f"{tables}/documents.parquet"))


#: The same figures in plain SQL, which compares every pair of sources term by term.
SOURCE_DIVERGENCE = r"""
WITH docs AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
              FROM documents),
words AS (SELECT row, lang, source, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x60\x7B-\x7F]+')) AS term
          FROM (SELECT *, row_number() OVER () AS row FROM docs)),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT row) >= 10),
langs AS (SELECT lang, sum(n)::HUGEINT AS total, count(*) AS terms FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sums AS (SELECT lang, source, sum(n)::HUGEINT AS total FROM counts GROUP BY ALL),
groups AS (SELECT lang, source, coalesce(total, 0) AS total FROM (SELECT DISTINCT lang, source FROM docs)
           LEFT JOIN sums USING (lang, source)),
shares AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
                  1 + 1000000000 * (coalesce(c.n, 0) + 2)::HUGEINT // (g.total + 2 * l.terms) AS p,
                  1 + 1000000000 * (k.n + 2)::HUGEINT // (l.total + 2 * l.terms) AS q
           FROM groups g JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
gaps AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
         FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN gaps g ON g.lang = a.lang AND g.source = a.source AND g.item = b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value
          FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM (FROM pairs UNION ALL FROM terms) QUALIFY part = 'pair' OR rank <= 10
"""
