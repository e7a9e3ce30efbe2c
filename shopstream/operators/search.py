"""Document search: exact filters, token match, BM25 scores, facets and pages.

Corpus statistics (document count, mean length and the document frequency of
each query token) come from one scan of the collection and enter the
per-document expression as one scalar subquery; nothing is collected to the
driver, and the scored rows never shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.text import dictionary_tokens, tokens

K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6


def scan_documents(docs: DataFrame, collection: str, doc_type: str = "_doc") -> DataFrame:
    """A collection's documents with their collection name and type."""
    return docs.select(F.lit(collection).alias("collection"), F.lit(doc_type).alias("doc_type"), "*")


def term_filter(docs: DataFrame, field: str, value) -> DataFrame:
    """Documents whose field equals ``value`` exactly; adds no score."""
    return docs.where(F.col(field) == F.lit(value))


def query_tokens(text: str) -> Column:
    """Tokens of a query text, by the same expression as documents."""
    return tokens(F.lit(text))


def text_match(docs: DataFrame, field: str, text: str) -> DataFrame:
    """Documents sharing at least one token with the query."""
    return docs.where(F.coalesce(F.arrays_overlap(tokens(field), query_tokens(text)), F.lit(False)))


def _with_scores(corpus_tokens: DataFrame, scored: DataFrame, doc_tokens: Column, q: Column) -> DataFrame:
    # each document once without a token, for the totals, and once for each query token that it holds
    marks = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(F.filter("_t", lambda x: F.array_contains(q, x))))
    counts = (corpus_tokens.where(F.size("_t") > 0).select(F.explode(marks).alias("tok"), F.size("_t").alias("len"))
              .groupBy("tok").agg(F.count("*").cast("double").alias("n"), F.avg("len").alias("avgdl")))
    every = F.col("tok").isNull()
    stats = counts.agg(F.struct(
        F.max(F.when(every, F.col("n"))).alias("n"), F.max(F.when(every, F.col("avgdl"))).alias("avg"),
        F.map_from_entries(F.collect_list(F.when(~every, F.struct("tok", "n")))).alias("df")).alias("s"))
    hits = (scored.withColumn("_dt", doc_tokens)
            .where(F.coalesce(F.arrays_overlap("_dt", q), F.lit(False))).withColumn("_s", stats.scalar()))

    def term(acc: Column, tok: Column) -> Column:
        tf = F.size(F.filter("_dt", lambda y: y == tok)).cast("double")
        n = F.coalesce(F.element_at("_s.df", tok), F.lit(0.0))
        idf = F.log(F.lit(1.0) + (F.col("_s.n") - n + F.lit(0.5)) / (n + F.lit(0.5)))
        norm = tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.size("_dt") / F.col("_s.avg"))
        return acc + idf * tf * F.lit(K1 + 1) / norm

    score = F.round(F.aggregate(q, F.lit(0.0), term), SCORE_DECIMALS)
    return hits.withColumn("score", score).drop("_dt", "_s")


def relevance_score(docs: DataFrame, field: str, text: str, within: DataFrame | None = None,
                    key: str = "doc_id") -> DataFrame:
    """BM25 score (k1 1.2, b 0.75) of each matching document.

    ``docs`` is the whole collection, which gives the corpus statistics;
    ``within`` (default ``docs``) holds the documents to score, so a filter
    never changes a score.  Returns ``within``'s matching rows with ``score``.
    """
    q = query_tokens(text)
    corpus = docs.select(tokens(field).alias("_t"))
    return _with_scores(corpus, within if within is not None else docs, tokens(field), q)


def bool_search(docs: DataFrame, filters: Mapping[str, object], must_field: str, must_text: str
                ) -> DataFrame:
    """AND of non-scoring exact filters and one scoring text match."""
    filtered = docs
    for f, v in filters.items():
        filtered = term_filter(filtered, f, v)
    return relevance_score(docs, must_field, must_text, within=filtered)


def hit_count(hits: DataFrame) -> DataFrame:
    """All hits, regardless of paging."""
    return hits.agg(F.count("*").alias("total"))


def terms_facet(hits: DataFrame, field: str) -> DataFrame:
    """One bucket per non-NULL value of ``field`` over all hits."""
    return (hits.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("key"))
            .agg(F.count("*").alias("doc_count")))


def terms_facet_max(hits: DataFrame, field: str, metric: str) -> DataFrame:
    """Buckets as ``terms_facet`` with the largest ``metric`` of each, as double."""
    return (hits.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("key"))
            .agg(F.count("*").alias("doc_count"), F.max(metric).cast("double").alias(f"max_{metric}")))


def _ranked(top: DataFrame, order: list[Column], start: int) -> DataFrame:
    # the frame is already cut to one page, so ranking it in one task is bounded
    w = Window.orderBy(*order)
    return top.withColumn("rank", (F.row_number().over(w) + F.lit(start)).cast("int"))


def search_page(hits: DataFrame, offset: int = 0, size: int = 2) -> DataFrame:
    """Hits ranked ``offset + 1`` to ``offset + size``: best score first, then
    ``doc_id``.  A top-k per partition, never a full sort."""
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    page = hits.orderBy(*order).offset(offset).limit(size)
    out = _ranked(page, order, offset)
    return out.select("rank", *[c for c in hits.columns])


def top_terms(buckets: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` largest buckets: by count, then key."""
    order = [F.col("doc_count").desc(), F.col("key").asc()]
    out = _ranked(buckets.orderBy(*order).limit(size), order, 0)
    return out.select("rank", *buckets.columns)


def dictionary_match(docs: DataFrame, words: DataFrame, field: str, text: str) -> DataFrame:
    """Token match where listed words stay whole tokens, longest first.

    Equal texts are split once.  The query's tokens are few and enter as a scalar.
    """
    query = docs.sparkSession.range(1).select(F.lit(text).alias("text"))
    wanted = dictionary_tokens(query, words).select("tokens").scalar()
    matching = dictionary_tokens(docs.select(F.col(field).alias("text")), words).where(F.arrays_overlap("tokens", wanted))
    return docs.join(matching.select(F.col("text").alias("_text")), F.col(field) == F.col("_text"), "left_semi")


def search_response(hits: DataFrame, facet_field: str, metric: str, offset: int = 0, size: int = 2,
                    buckets: int = 10) -> DataFrame:
    """One row: the hit count, one page of hits and the top buckets, as the
    search request returns them.  Each part is a bounded scalar subquery."""
    page = search_page(hits, offset, size)
    hit_cols = ["doc_id", "score", *(c for c in hits.columns if c not in ("doc_id", "score"))]
    page_arr = page.agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", *hit_cols))),
                                    lambda x: F.struct(*[x[c].alias(c) for c in hit_cols])).alias("hits"))
    top = top_terms(terms_facet_max(hits, facet_field, metric), buckets)
    bucket_cols = [c for c in top.columns if c != "rank"]
    top_arr = top.agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", *bucket_cols))),
                                  lambda x: F.struct(*[x[c].alias(c) for c in bucket_cols])).alias("buckets"))
    return hit_count(hits).select("total", page_arr.scalar().alias("hits"), top_arr.scalar().alias("buckets"))
