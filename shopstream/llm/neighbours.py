"""Nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a sample; every row is then filed under its leaf. A query visits leaves best bin first: a priority
queue holds the unexplored branches, most promising first. The number of visits is widened on held-out sample vectors
until the wanted recall is reached. Rows are stored in shelves of neighbouring leaves, and a task compares one shelf
with the queries that visit it.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .words import stored

#: Most rows of a shelf, and most queries that a task compares with it.
SHELF = 8_192
QUERIES = 16_384


@dataclass
class Tree:
    """Nodes by number, 0 the root: centres, children and, for leaves, the leaf's number."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0
    visits: int = 1

    def grow(self, rows: np.ndarray, branches: int, most: int, random: np.random.Generator) -> int:
        """Adds the subtree of some rows and returns its root."""
        node = len(self.centres)
        self.centres.append(rows.mean(axis=0))
        self.children.append([])
        self.leaf.append(-1)
        groups = _k_means(rows, branches, random) if len(rows) > most else []
        if len(groups) < 2:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        else:
            self.children[node] = [self.grow(g, branches, most, random) for g in groups]
        return node

    def file(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of each row: the nearest centre, level by level."""
        out, todo = np.zeros(len(rows), dtype=np.int32), [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if not self.children[node]:
                out[at] = self.leaf[node]
            elif len(at):
                centres = np.stack([self.centres[c] for c in self.children[node]])
                best = np.argmin((centres**2).sum(axis=1) - 2 * rows[at] @ centres.T, axis=1)
                todo += [(c, at[best == i]) for i, c in enumerate(self.children[node])]
        return out

    def search(self, query: np.ndarray, visits: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first leaves that a best-bin-first search from the root visits; more, until they hold ``least`` rows.

        ``sizes`` has the number of rows by leaf.
        """
        likely = self.matrix @ query
        queue, found, rows = [(0.0, 0)], [], 0
        while queue and (len(found) < visits or rows < least):
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
                rows += sizes.get(self.leaf[node], 0) if sizes else 0
            for child in self.children[node]:
                heapq.heappush(queue, (-float(likely[child]), child))
        return found


def _k_means(rows: np.ndarray, k: int, random: np.random.Generator) -> list[np.ndarray]:
    centres = rows[random.choice(len(rows), k, replace=False)]
    for _ in range(8):
        nearest = np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)
        centres = np.stack([rows[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(k)])
    return [g for i in range(k) if len(g := rows[nearest == i])]


def fit_tree(sample: np.ndarray, k: int, recall: float = 0.97, branches: int = 8, most: int = 120) -> Tree:
    """Tree over sample vectors, with the number of visits that finds the wanted share of the k nearest.

    One vector in twenty, 400 at most, is a trial query; its true neighbours in the sample come from a full comparison.
    """
    random = np.random.default_rng(7)
    tree = Tree()
    tree.grow(sample, branches, most, random)
    tree.matrix = np.stack(tree.centres)
    leaf, trials = tree.file(sample), random.choice(len(sample), min(400, math.ceil(len(sample) / 20)), replace=False)
    positions = []
    for trial in trials.tolist():
        order = np.empty(tree.leaves, dtype=int)
        order[tree.search(sample[trial], tree.leaves)] = np.arange(tree.leaves)
        scores = sample @ sample[trial]
        scores[trial] = -np.inf
        positions.append(order[leaf[np.argsort(-scores)[:k]]])
    tree.visits = min(tree.leaves, int(np.quantile(np.concatenate(positions), recall)) + 1)
    return tree


def usable(vectors: Column) -> Column:
    """Whether a vector has neither null nor non-finite components, and is not zero."""
    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))

    return F.coalesce(F.forall(vectors, finite) & F.exists(vectors, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def search(vectors: DataFrame, queries: Column, k: int = 20, max_sample: int = 20_000) -> DataFrame:
    """The k rows nearest to each query row, as ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has a unique ``vec_id`` and ``embedding``; ``queries`` is a condition on its rows. Rows with unusable
    vectors, or with another number of components than most, take no part. Ties go to the smaller id. Of equal vectors,
    the k + 1 smallest ids are filed: no other can be among the k nearest. Without usable rows, the result is empty.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding", queries.alias("query"))
    size = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (size.n if size else 0))
    copies = W.partitionBy("embedding").orderBy("vec_id")
    filed = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "embedding")
    picked = rows.orderBy(F.xxhash64("vec_id")).limit(max_sample).select("embedding").toPandas()["embedding"]
    empty = "query_id long, rank int, vec_id long, score double"
    if not len(picked):
        return vectors.sparkSession.createDataFrame([], empty)
    tree = fit_tree(np.unique(_matrix(picked), axis=0), k)

    def leaf_of(column: pa.Array) -> pa.Array:
        return pa.array(tree.file(np.array(column.to_pylist(), dtype=np.float64)), pa.int32())

    leaf_of.__annotations__ = {"column": pa.Array, "return": pa.Array}
    placed = stored(filed.withColumn("leaf", F.arrow_udf(leaf_of, "int")("embedding")))
    counts = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}
    shelf, room, first, parts = -1, 0, {}, {}
    for leaf, count in sorted(counts.items()):
        parts[leaf] = -(-count // SHELF)
        if count > room:
            first[leaf], room = shelf + 1, parts[leaf] * SHELF
            shelf += parts[leaf]
        else:
            first[leaf] = shelf
        room = room - count if parts[leaf] == 1 else 0
    lookup = F.create_map(*(F.lit(x) for leaf in counts for x in (leaf, F.struct(F.lit(first[leaf]).alias("first"),
                                                                               F.lit(parts[leaf]).alias("parts")))))

    def visits(column: pa.Array) -> pa.Array:
        out = []
        for query in np.array(column.to_pylist(), dtype=np.float64):
            by: dict[int, list[int]] = {}
            for leaf in tree.search(query, tree.visits, counts, k + 1):
                for part in range(parts.get(leaf, 0)):
                    by.setdefault(first[leaf] + part, []).append(leaf)
            out.append([{"shelf": s, "leaves": found} for s, found in by.items()])
        return pa.array(out, pa.list_(pa.struct([("shelf", pa.int32()), ("leaves", pa.list_(pa.int32()))])))

    visits.__annotations__ = {"column": pa.Array, "return": pa.Array}
    asked = rows.where("query").select(F.col("vec_id").alias("query_id"), "embedding")
    deals = -(-asked.count() // QUERIES)
    asked = (asked.withColumn("v", F.explode(F.arrow_udf(visits, "array<struct<shelf:int,leaves:array<int>>>")("embedding")))
             .select("query_id", "embedding", "v.*", F.pmod(F.xxhash64("query_id"), F.lit(max(1, deals))).alias("deal")))
    place = lookup[F.col("leaf")]
    shelved = placed.select("vec_id", "embedding", "leaf",
                           (place["first"] + F.pmod(F.xxhash64("vec_id"), place["parts"])).cast("int").alias("shelf"),
                           F.explode(F.expr(f"sequence(0L, {max(0, deals - 1)}L)")).alias("deal"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[np.ndarray, ...]] = []
        if len(left) and len(right):
            right = right.sort_values("vec_id")
            rows, ids, leaf = _matrix(right["embedding"]), right["vec_id"].to_numpy(), right["leaf"].to_numpy()
            for start in range(0, len(left), 256):
                block = left.iloc[start : start + 256]
                asked = _matrix(block["embedding"])
                scores = asked @ rows.T
                for i, (query, leaves) in enumerate(zip(block["query_id"], block["leaves"], strict=True)):
                    at = np.flatnonzero(np.isin(leaf, leaves) & (ids != query))
                    if len(at) > k:
                        least = np.partition(scores[i, at], len(at) - k)[len(at) - k]
                        at = at[scores[i, at] >= least - 1e-9 * max(1.0, abs(least))]
                    exact = (rows[at] * asked[i]).sum(axis=1)
                    best = np.argsort(-exact, kind="stable")[:k]
                    out.append((np.full(len(best), query), ids[at[best]], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    near = (asked.groupBy("shelf", "deal").cogroup(shelved.groupBy("shelf", "deal"))
            .applyInPandas(compare, "query_id long, vec_id long, score double"))
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return search(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
