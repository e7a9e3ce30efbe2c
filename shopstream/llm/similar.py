"""Groups of documents whose word shingles are alike, by a join of parity sketches.

Two sets of shingles that link differ in at most a ninth of their sizes' sum. A parity sketch XORs the hashes of a set's
shingles into blocks, so a differing shingle changes one block at most. With more blocks than possible differences, two
sets that link agree in a block: within a band of sizes, equal blocks are the join key. What meets there is compared by
the Hamming distance of bit sketches, which never exceeds the number of differences, and then exactly.

Copies are one set from the start. Sets that share a block meet at the smallest of them, and only enough links to hold a
group together leave a task, so a group of thousands never becomes millions of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import small_batches, stored, utf8

SHINGLE = 5
#: Blocks that are sorted together, and most members of a group that are compared in one task.
BUCKET = 2_000_000
MEMBERS = 1_500

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
                dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[3]
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes) -> np.ndarray:
    """Distinct hashes, sorted, of a text's runs of five words; of all its words if there are fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = min(SHINGLE, len(words))
    runs = sum(hashes[i : len(words) - n + 1 + i] * _ODD[i] for i in range(n)) + np.uint64(n)
    return np.unique(_mix(runs))


@lru_cache(maxsize=1)
def bands() -> list[tuple[int, int, int]]:
    """Bands of set sizes: the smallest size, the largest of a partner, and the number of blocks.

    A band serves pairs whose smaller set lies in it. It has so many blocks that hardly any set leaves all but the
    possible differences empty.
    """
    out, low = [], 1
    while low < 1 << 31:
        high = max(low + 1, int(low * 1.6))
        partner = (high - 1) * 5 // 4
        differences = (high - 1 + partner) // 9
        blocks = differences + 1
        while differences and blocks < 64 + low:
            empty = (1 - 1 / blocks) ** low
            if blocks * (1 - empty) - 5 * (blocks * empty * (1 - empty)) ** 0.5 > differences:
                break
            blocks += 1 + blocks // 50
        out.append((low, partner, blocks if differences else 0))
        low = high
    return out


def block_keys(found: np.ndarray) -> np.ndarray:
    """Join keys of a set: one for each block that is not empty, in each band that it may have partners in."""
    out = []
    for band, (low, partner, blocks) in enumerate(bands()):
        if low > len(found):
            break
        if len(found) > partner or not blocks:
            continue
        block = ((found >> np.uint64(16)) % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        there, start = np.unique(block[order], return_index=True)
        parity = np.bitwise_xor.reduceat(found[order], start)
        if len(there) <= (low * 8 // 5 + partner) // 9:  # too few to promise a meeting: the empty blocks count as well
            rest = np.setdiff1d(np.arange(blocks), there)
            there, parity = np.append(there, rest), np.append(parity, np.zeros(len(rest), np.uint64))
        out.append(_mix(parity + there.astype(np.uint64) * _ODD[0] + _ODD[1:2] * np.uint64(band)))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def bit_sketch(found: np.ndarray) -> bytes:
    """Parity of the shingles that fall on each of as many bits as there are shingles, rounded up to a power of two."""
    size = max(64, 1 << (len(found) - 1).bit_length())
    return np.packbits(np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).tobytes()


def _sketches(text: Column) -> Column:
    def sketch(column: pa.Array) -> pa.Array:
        found = [shingles(t) for t in utf8(column)]
        ids = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in found]
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(s) for s in found], pa.int64()),
             pa.array([bit_sketch(s) if len(s) else None for s in found], pa.binary())], ["set_id", "n", "bits"])

    sketch.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(sketch, "set_id long, n long, bits binary")(text)


def _shingle_bytes(text: Column) -> Column:
    def collect(column: pa.Array) -> pa.Array:
        return pa.array([shingles(t).tobytes() for t in utf8(column)], pa.binary())

    collect.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(collect, "binary")(text)


def _meetings(docs: DataFrame, buckets: int) -> DataFrame:
    """Pairs of set ids that share a block key: each set with the smallest of its key."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t) for t in utf8(batch.column("text"))]
            sets = {xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63): s for s in found if len(s)}
            keys = [block_keys(s) for s in sets.values()]
            owner = np.repeat(np.array([*sets], dtype=np.int64), [len(k) for k in keys])
            key = np.concatenate([*keys, np.zeros(0, np.uint64)])
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            there, start = np.unique(bucket[order], return_index=True)
            cuts = list(zip(start.tolist(), [*start[1:].tolist(), len(order)], strict=False))
            yield pa.RecordBatch.from_arrays(
                [pa.array(there, pa.int64()), pa.array([key[order[a:b]].tobytes() for a, b in cuts], pa.binary()),
                 pa.array([owner[order[a:b]].tobytes() for a, b in cuts], pa.binary())], ["bucket", "keys", "owners"])

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        key = np.frombuffer(b"".join(group["keys"]), np.uint64)
        owner = np.frombuffer(b"".join(group["owners"]), np.int64)
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        first = np.append(True, key[1:] != key[:-1])
        pairs = np.stack([owner[first][np.cumsum(first) - 1], owner], axis=1)
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        return pd.DataFrame({"star": pairs[:, 0], "set_id": pairs[:, 1]})

    dealt = docs.select("text").mapInArrow(deal, "bucket long, keys binary, owners binary")
    return dealt.groupBy("bucket").applyInPandas(meet, "star long, set_id long").distinct()


def _stars(linked: Callable[[int], np.ndarray], ids: np.ndarray) -> pd.DataFrame:
    """Links of each member of a connected group to its smallest; linked(i) gives the members before i that i links to."""
    label = np.arange(len(ids))
    for i in range(1, len(ids)):
        if len(near := linked(i)):
            joined = np.unique(np.append(label[near], label[i]))
            if len(joined) > 1:
                label[np.isin(label[: i + 1], joined).nonzero()[0]] = joined[0]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, ids)
    out = pd.DataFrame({"a": ids, "b": smallest[label]})
    return out[out["a"] != out["b"]]


def _alike_sketches(group: pd.DataFrame) -> pd.DataFrame:
    group = group.drop_duplicates("doc_id").sort_values("n", ignore_index=True)
    n, bits = group["n"].to_numpy(), [np.frombuffer(b, np.uint64) for b in group["bits"]]
    width = np.array([len(b) for b in bits])
    tables: dict[int, np.ndarray] = {}
    for w in np.unique(width).tolist():
        half = [b if len(b) == w else b[:w] if len(b) < w else b.reshape(-1, w) for b in bits]
        rows = [np.bitwise_xor.reduce(h, axis=0) if h.ndim == 2 else h for h in half]
        start = int(np.searchsorted(width, w))
        tables[w] = np.stack(rows[start:])

    def linked(i: int) -> np.ndarray:
        first = int(np.searchsorted(n[:i], -(-4 * n[i] // 5)))
        out = []
        for w in np.unique(width[first:i]).tolist():
            start = int(np.searchsorted(width, w))
            a, b = max(first, start), min(i, int(np.searchsorted(width, w, "right")))
            apart = np.bitwise_count(tables[w][a - start : b - start] ^ tables[w][i - start]).sum(axis=1, dtype=np.int64)
            out.append(a + np.flatnonzero(9 * apart <= n[a:b] + n[i]))
        return np.concatenate(out) if out else np.zeros(0, dtype=np.int64)

    return _stars(linked, group["doc_id"].to_numpy())


def _alike_exactly(group: pd.DataFrame) -> pd.DataFrame:
    group = group.drop_duplicates("doc_id").reset_index(drop=True)
    sets = [np.frombuffer(b, np.uint64) for b in group["found"]]
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(number, kind="stable")
    holders, start = owner[order], np.searchsorted(number[order], np.arange(number.max() + 2))
    first = np.concatenate([[0], np.cumsum(n)])

    def linked(i: int) -> np.ndarray:
        mine = number[first[i] : first[i + 1]]
        size = start[mine + 1] - start[mine]
        at = np.repeat(start[mine] - np.cumsum(size) + size, size) + np.arange(size.sum())
        common = np.bincount(holders[at], minlength=len(sets))[:i]
        return np.flatnonzero(100 * common >= 80 * (n[:i] + n[i] - common))

    return _stars(linked, group["doc_id"].to_numpy())


def _within(rows: DataFrame, key: str, compare: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Compares the members of each group; large groups are cut into parts, and every two parts meet in a task."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("_size")).where("_size > 1")
    parts = F.expr(f"div(_size - 1, {MEMBERS}) + 1")
    dealt = rows.join(sizes, key).withColumn("_parts", parts).withColumn("_part", F.pmod(F.xxhash64("doc_id"), "_parts"))
    meets = F.transform(F.sequence(F.lit(0), F.col("_parts") - 1), lambda other: F.struct(
        F.least("_part", other).alias("low"), F.greatest("_part", other).alias("high")))
    dealt = dealt.withColumn("_meet", F.explode(meets)).drop("_size", "_parts", "_part")
    return dealt.groupBy(key, "_meet").applyInPandas(compare, "a long, b long")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that the links ``a``, ``b`` lead to; for linked nodes only.

    Large and small stars alternate: every node hands its neighbours to the smallest of them until nothing changes.
    """
    def smallest(of: DataFrame) -> DataFrame:
        return of.groupBy("a").agg(F.min("b").alias("m"))

    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = smallest(both).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.join(smallest(large), "a")
        turned = stored(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .unionByName(small.select("a", F.col("m").alias("b"))).distinct())
        changed = turned.join(edges, ["a", "b"], "left_anti").limit(1).count() or turned.count() != edges.count()
        edges = turned
        if not changed:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links of similarity 0.8 or more lead to.

    Every document has a row. Null and empty texts have no shingles and are alone; equal texts are together. ``docs`` has
    a unique ``doc_id`` and ``text``.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sets = stored(docs.select("doc_id", _sketches(F.col("text")).alias("s")).select("doc_id", "s.*"))
    total = sets.agg(F.sum("n")).first()[0] or 0
    nodes = sets.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"),
                                                      F.first("bits").alias("bits"))
    meetings = stored(_meetings(docs, 1 + total // 2 // BUCKET))
    members = meetings.unionByName(meetings.select("star", F.col("star").alias("set_id")).distinct())
    likely = connected(_within(members.join(nodes, "set_id"), "star", _alike_sketches))
    likely = likely.unionByName(likely.select(F.col("component").alias("node"), "component").distinct())
    found = docs.join(likely.withColumnRenamed("node", "doc_id"), "doc_id").select(
        "doc_id", "component", _shingle_bytes(F.col("text")).alias("found"))
    groups = connected(_within(stored(found), "component", _alike_exactly)).withColumnRenamed("node", "first_id")
    first = sets.join(nodes.select("set_id", F.col("doc_id").alias("first_id")), "set_id", "left")
    return first.join(groups, "first_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of similar documents."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group of similar ones."""
    kept = similar_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
