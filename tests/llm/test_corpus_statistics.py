"""Resampling, source divergence and quality scores against plain versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import divergence, quality, resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = "amber birch cedar dune ember fjord grove heath islet juniper knoll lagoon meadow north ocean prairie".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, weight string, score string, rank string, n string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if pick.random() < 0.12 else "") for _ in range(n))


def frame(spark, rows):
    """Documents with further columns that are named like results."""
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], DOCUMENTS)


#: Invented texts: null, empty, without words, equal, in capitals and other scripts, and very long.
ODD = [None, "", " .,;\n", "One", "É ÉTÉ straße 9 Straße", prose(1, 60), prose(1, 60), prose(2, 25).upper(), "9 " * 40_000,
       "x" * 50_000, "a b", *(prose(k, 19 + k % 4) for k in range(40))]


def runs(text: str | None) -> tuple[int, list[str]]:
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def drawn(texts: list[str | None], target: list[str | None], percent: int) -> dict:
    def bucket(run: str) -> int:
        return zlib.crc32(run.encode()) % 10_000

    own, wanted = (Counter(bucket(r) for t in side for r in runs(t)[1]) for side in (texts, target))
    s, t = own.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    rows = []
    for i, text in enumerate(texts):
        n, found = runs(text)
        weight = sum(gain[bucket(r)] for r in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return {r[0]: (*r[2:], rank.get(r[0])) for r in rows}


@pytest.mark.parametrize("percent", [0, 5, 40, 100])
def test_resampling_equals_sums_over_features(spark, percent):
    target = [prose(3, 80), None, "", "One été"]
    found = resampling.resample(frame(spark, [(i, t, "en", "s") for i, t in enumerate(ODD)]),
                                spark.createDataFrame([(t, "x") for t in target], "text string, bucket string"), percent)
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()}
    assert got == drawn(ODD, target, percent)


def test_resampling_of_nothing_and_of_repeated_rows(spark):
    none = frame(spark, []).select("doc_id", "text")
    target = spark.createDataFrame([("north",)], "text string")
    assert resampling.resample(none, target).collect() == []
    same = frame(spark, [(None, prose(1, 30), "en", "s")] * 3 + [(7, prose(1, 30), "en", "s")] * 2)
    found = resampling.resample(same, target.limit(0), 100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4, 5]
    assert len({r.weight for r in found}) == 1


def test_bit_planes_hold_every_number():
    values = np.random.default_rng(0).integers(0, 70_000, 10_000)
    bits = np.unpackbits(resampling.bit_planes(values).view(np.uint8), axis=1)[:, :10_000].astype(np.int64)
    assert ((1 << np.arange(len(bits))) @ bits == values).all()


@pytest.mark.parametrize("apart", [0, 5])
def test_walking_down_quadtrees_equals_comparing_every_cell(apart):
    pick = np.random.default_rng(apart)
    shares = pick.integers(1, 10**9, (13, 300)) * (pick.random((13, 300)) < 0.05)
    shares[:, 128:256] = 0
    base = pick.integers(1, 1000, 13)
    full = np.where(shares > 0, shares, base[:, None])
    found = divergence.compare(shares, base, apart)
    for a in range(13):
        for b in range(max(a + 1, apart), 13 if not apart or a < apart else 0):
            assert found[a, b] == ((full[a] - full[b]) ** 2 // (full[a] + full[b])).sum()


def reference_rows(docs) -> set:
    con, documents = duckdb.connect(), docs.select("doc_id", "text", "lang", "source").toPandas()
    return set(con.execute(divergence.SOURCE_DIVERGENCE).fetchall())


def test_divergence_equals_plain_sql(spark):
    pick = random.Random(5)
    rows = [(i, t, lang, f"s{i % 3}") for lang in ("en", None) for i, t in enumerate(ODD)]
    rows += [(i, "seul", "fr", None) for i in range(3)] + [(1, None, "de", "b"), (2, "zu wenig", "de", "a"), (3, "", "", "")]
    # more sources than one square takes
    rows += [(i, f"{prose(i, 12)} {pick.choice(WORDS)}{i % 7}", "many", f"é{i % 75}") for i in range(300)]
    docs = frame(spark, rows)
    found = [tuple(r) for r in divergence.audit(docs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == reference_rows(docs)
    assert divergence.audit(docs.limit(0)).collect() == []


def noise(seed: int) -> str:
    """Made-up junk of four kinds: marks after words, lists, shouting and repetition."""
    words = prose(seed, 40).split()
    return [" ".join(w + "%%%" for w in words), " | ".join(words), " ".join(w.upper() + "!!" for w in words),
            " ".join(w for w in words[:5] for _ in range(12))][seed % 4]


def test_quality_of_documents_that_were_not_learned_from(spark, tmp_path):
    rows = [(i, noise(i) if i % 5 == 0 else prose(i, 15 + i % 90), "en", "s") for i in range(900)]
    odd = [(1000 + i, t, "en", "s") for i, t in enumerate(ODD[:11])]
    frame(spark, rows + odd).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 5 > 0), 0) for i in range(900)] + [(None, 1, 0), (1001, None, 0), (5000, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in quality.quality_scores(spark, str(tmp_path)).collect()}
    assert len(found) == 911
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found.values())
    unseen = [(r.predicted, int(i % 5 > 0)) for i, r in found.items() if r.held_out and i < 900]
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen)


def test_quality_does_not_depend_on_partitions_and_needs_no_labels(spark):
    docs = frame(spark, [(i, t, "en", "s") for i, t in enumerate(ODD)])
    one, many = (quality.word_vectors(docs.repartition(n)) for n in (1, 7))
    assert (one == many).all() and one.any()
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = docs.select(quality.quality(F.col("text"), *quality.train(docs, none)).alias("score")).distinct()
    assert [r.score for r in scored.collect()] == [0.5]


def test_long_texts_are_pooled_whole(monkeypatch):
    tokens, vectors = np.random.default_rng(3).integers(0, 50, 1000), np.random.default_rng(4).random((50, quality.DIMENSIONS))
    at, sign = quality.fixed_signs()
    whole, total = quality.pool(tokens, vectors), np.zeros((2, (quality.SLOTS + 1) * quality.DIMENSIONS))
    quality.add_contexts(total[0], tokens, at, sign)
    monkeypatch.setattr(quality, "PIECE", 64)
    quality.add_contexts(total[1], tokens, at, sign)
    assert np.allclose(quality.pool(tokens, vectors), whole)
    assert (total[0] == total[1]).all()
