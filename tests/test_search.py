"""Search: exact filter, token match, BM25 scores, pages, facets, dictionary words."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstream.functions.text import dictionary_tokens, tokens
from shopstream.operators import search

DOCS_SCHEMA = "doc_id STRING, sex STRING, favo STRING, class_id STRING, age INT"
# invented student documents: 男 is male, 女 female; hobbies are ball games and swimming
STUDENTS = [("1", "男", "足球", "c1", 18), ("2", "男", "篮球,足球", "c1", 22), ("3", "女", "足球", "c1", 30),
            ("4", "男", "游泳", "c2", 40), ("5", "男", "乒乓球", "c2", 19), ("6", "男", None, "c2", 25),
            ("7", "男", "足球", None, 21)]
QUERY = "球,足球"


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(STUDENTS, DOCS_SCHEMA)


def test_tokens(spark):
    df = spark.createDataFrame([("Foot-Ball，足球 ab12、",), (None,), ("",)], "t STRING")
    assert [r.x for r in df.select(tokens("t").alias("x")).collect()] == [
        ["foot", "ball", "足", "球", "ab12"], None, []]


def test_scores_and_filter(spark, docs):
    hits = search.bool_search(docs, {"sex": "男"}, "favo", QUERY)
    got = {r.doc_id: r.score for r in hits.collect()}
    assert got == pytest.approx({"1": 1.006507, "2": 0.922196, "5": 0.445846, "7": 1.006507}, abs=1e-6)
    scored = {r.doc_id for r in search.relevance_score(docs, "favo", QUERY).collect()}
    assert scored == {"1", "2", "3", "5", "7"}


def test_page_count_and_buckets(spark, docs):
    hits = search.bool_search(docs, {"sex": "男"}, "favo", QUERY)
    assert search.hit_count(hits).first().total == 4
    page = [(r.rank, r.doc_id) for r in search.search_page(hits, 0, 2).collect()]
    assert page == [(1, "1"), (2, "7")]
    rest = [(r.rank, r.doc_id) for r in search.search_page(hits, 2, 2).collect()]
    assert rest == [(3, "2"), (4, "5")]
    buckets = sorted(tuple(r) for r in search.terms_facet_max(hits, "class_id", "age").collect())
    assert buckets == [("c1", 2, 22.0), ("c2", 1, 19.0)]
    top = [(r.rank, r.key) for r in search.top_terms(search.terms_facet_max(hits, "class_id", "age"), 1).collect()]
    assert top == [(1, "c1")]


def test_response_row(spark, docs):
    hits = search.bool_search(docs, {"sex": "男"}, "favo", QUERY)
    r = search.search_response(hits, "class_id", "age").first()
    assert r.total == 4
    assert [h.doc_id for h in r.hits] == ["1", "7"]
    assert [(b.key, b.doc_count, b.max_age) for b in r.buckets] == [("c1", 2, 22.0), ("c2", 1, 19.0)]


def test_no_hits_give_empty_response(spark, docs):
    hits = search.bool_search(docs, {"sex": "无"}, "favo", QUERY)
    r = search.search_response(hits, "class_id", "age").first()
    assert (r.total, r.hits, r.buckets) == (0, [], [])


def test_exact_filter_has_no_normalisation(spark):
    df = spark.createDataFrame([("1", " 男", "x", "c", 1), ("2", "男 ", "x", "c", 1), ("3", "M", "x", "c", 1),
                                ("4", "男", "x", "c", 1), ("5", None, "x", "c", 1)], DOCS_SCHEMA)
    assert [r.doc_id for r in search.term_filter(df, "sex", "男").collect()] == ["4"]


def test_dictionary_words_stay_whole(spark, docs):
    words = spark.createDataFrame([("乒乓球",), ("足球",), ("足球",)], "word STRING")
    got = sorted(r.doc_id for r in search.dictionary_match(docs, words, "favo", QUERY).collect())
    assert got == ["1", "2", "3", "7"]
    plain = sorted(r.doc_id for r in search.text_match(docs, "favo", QUERY).collect())
    assert plain == ["1", "2", "3", "5", "7"]


def test_dictionary_stops_letter_runs_at_a_word(spark):
    words = spark.createDataFrame([("ball",)], "word STRING")
    docs = spark.createDataFrame([("1", None, "Football", None, None), ("2", None, "balloon", None, None)],
                                 DOCS_SCHEMA)
    got = sorted(r.doc_id for r in search.dictionary_match(docs, words, "favo", "ball").collect())
    assert got == ["1", "2"]
    assert search.dictionary_match(docs, words, "favo", "foot").select(F.col("doc_id")).collect()[0].doc_id == "1"


def test_long_word_lists_split_texts_like_a_plain_scan(spark):
    """100,000 listed words, quoted marks and characters beyond 16 bits, against a scan in plain Python."""
    listed = {"foot", "football", "a\\e.b", "😀球", "足球", "ball", "x+"} | {f"w{i:05d}" for i in range(100_000)}
    texts = ["Football w00042w123", "A\\E.B xa\\e.b", "😀球足球球 x+x", "", "...", "footbal ball", None, "w0004 w00042"]

    def plain(text):
        out, at, text = [], 0, text.lower()
        while at < len(text):
            best = max((text[at : at + n] for n in range(1, 9) if text[at : at + n] in listed), key=len, default="")
            if not best and text[at].isalnum():
                end = at + 1
                while (not "一" <= text[at] <= "鿿" and end < len(text) and text[end].isalnum() and not "一" <= text[end] <= "鿿"
                       and not any(text[end : end + n] in listed for n in range(1, 9))):
                    end += 1
                best = text[at:end]
            out += [best] if best else []
            at += len(best) or 1
        return out

    words = spark.createDataFrame([(w.upper(),) for w in listed] + [(None,), ("",)], "word STRING")
    found = dictionary_tokens(spark.createDataFrame([(t,) for t in texts], "text STRING"), words).collect()
    assert {r.text: r.tokens for r in found} == {t: plain(t) for t in texts if t is not None}
    empty = dictionary_tokens(spark.createDataFrame([("ab 足球",)], "text STRING"), words.limit(0)).first()
    assert empty.tokens == ["ab", "足", "球"]
