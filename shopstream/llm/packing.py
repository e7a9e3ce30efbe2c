"""Packing of tokenized documents into sequences of a fixed length.

The plan is made on the histogram of piece lengths, which has at most one row per length whatever the corpus holds.
Large lengths are rounded up within groups of equal cardinality; bins are filled from those few sizes; actual lengths
take the rounded ones' places; the room that this leaves is filled with small pieces, best fit first. Identical bins are
planned once, with a count. Pieces then find their place from their length and their rank among equal lengths.
"""

from __future__ import annotations

import bisect
import json
import math
import os
from array import array
from collections import defaultdict
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .words import small_batches, stored

CAPACITY = 2048
END = 0
#: Rows of one length that are ranked together.
RANKED = 20_000
#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks of the byte strings of a byte-level BPE file, and its special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    vocabulary = content["model"]["vocab"].items()
    return {bytes(letters[c] for c in t): i for t, i in vocabulary if t not in special}, special


class TokenBytes(dict):
    """Token ids of words that follow a blank, as little-endian 32-bit numbers."""

    MOST = 250_000

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int], content: str) -> None:
        super().__init__()
        self.special, self.content = special, content
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise LookupError("a blank before white space does not start a word")
        found = array("I", self.encoding.encode_ordinary(f" {word}")).tobytes()
        if len(self) < self.MOST and len(word) < 40:
            self[word] = found
        return found

    def _whole(self, text: str) -> bytes:
        try:
            ids = self.encoding.encode(text, allowed_special="all")
        except ValueError:  # its split pattern runs out of stack on hundreds of thousands of blanks in a row
            ids = self.patient.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    @cached_property
    def patient(self) -> Tokenizer:
        """Slower encoder of the same vocabulary, for any text."""
        return Tokenizer.from_str(self.content)

    def encode(self, text: str) -> bytes:
        """Ids of a text. A blank before a word always starts a token, so such words are looked up one by one."""
        if not any(s in text for s in self.special):
            first, *rest = text.split(" ")
            try:
                return self._whole(first) + b"".join(map(self.__getitem__, rest))
            except LookupError:
                pass
        return self._whole(text)


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: bytes) -> TokenBytes:
    ranks, special, content = json.loads(vocabulary)
    return TokenBytes({bytes.fromhex(t): i for t, i in ranks.items()}, special, content)


def token_pieces(text: Column, tokenizer_file: str, capacity: int = CAPACITY) -> Column:
    """Array of the token pieces of a text: ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit).

    A closing id 0 follows the text's own ids; null counts as empty. Texts longer than ``capacity`` are cut so that all
    pieces but the first are full.
    """
    ranks, special = read_vocabulary(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.dumps([{t.hex(): i for t, i in ranks.items()}, special, file.read()]).encode()
    end = np.array([END], dtype="<u4").tobytes()
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]

    def cut(column: pa.Array) -> pa.Array:
        encode, offsets, out = _tokenizer(vocabulary).encode, [0], ([], [], [], [])
        for value in column.to_pylist():
            ids = encode(value or "") + end
            total = len(ids) // 4
            edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
            for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                for to, item in zip(out, (i, a, b - a, ids[4 * a : 4 * b]), strict=True):
                    to.append(item)
            offsets.append(len(out[0]))
        values = pa.StructArray.from_arrays([pa.array(v, t) for v, (_, t) in zip(out, fields, strict=True)],
                                            [name for name, _ in fields])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    cut.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(cut, "array<struct<piece:int,start:long,length:long,ids:binary>>")(text)


def _fill(room: int, left: dict[int, int], reachable: int) -> list[int]:
    """Sizes with the largest sum up to room, of those left; reachable has a bit for each sum of sizes."""
    chosen: list[int] = []
    target = (reachable & ((1 << (room + 1)) - 1)).bit_length() - 1
    while target > 0:
        size = next((s for s in reversed(left) if s <= target and reachable >> (target - s) & 1
                     and left[s] > chosen.count(s)), None)
        if size is None:
            break
        chosen.append(size)
        target -= size
    return chosen


def _configurations(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Fills bins from a few sizes, the largest first, each with the sizes that fit best: (sizes, number of bins)."""
    left, out, reachable = dict(sorted(counts.items())), [], 0
    while left:
        if not reachable:
            reachable = 1
            for size in left:
                for _ in range(capacity // size):
                    reachable |= reachable << size
                reachable &= (1 << (capacity + 1)) - 1
        largest = next(reversed(left))
        left[largest] -= 1
        sizes = [largest, *_fill(capacity - largest, left, reachable)]
        left[largest] += 1
        times = min(left[s] // sizes.count(s) for s in set(sizes))
        out.append((sizes, times))
        for size in sizes:
            left[size] -= times
        if any(left[s] == 0 for s in sizes):
            left, reachable = {s: n for s, n in left.items() if n}, 0
    return out


def plan_bins(histogram: dict[int, int], capacity: int = CAPACITY, groups: int = 1000,
              small: int | None = None) -> list[tuple[list[int], int]]:
    """Bins for pieces counted by length, as (lengths in a bin, number of such bins)."""
    small = capacity // 3 if small is None else small
    large = sorted((n, c) for n, c in histogram.items() if n > small and c > 0)
    per_group = max(1, math.ceil(sum(c for _, c in large) / groups))
    actual: dict[int, list[list[int]]] = defaultdict(list)
    rounded: dict[int, int] = defaultdict(int)
    waiting: list[list[int]] = []
    for length, count in large:
        while count:
            take = min(count, per_group - sum(c for _, c in waiting))
            waiting.append([length, take])
            count -= take
            if sum(c for _, c in waiting) == per_group:
                actual[length] += waiting
                rounded[length] += per_group
                waiting = []
    if waiting:
        actual[waiting[-1][0]] += waiting
        rounded[waiting[-1][0]] += sum(c for _, c in waiting)

    bins: dict[tuple[int, ...], int] = defaultdict(int)
    for sizes, times in _configurations(rounded, capacity):
        while times:
            now = times
            for size in set(sizes):
                now = min(now, max(1, actual[size][-1][1] // sizes.count(size)))
            lengths = []
            for size in sizes:
                lengths.append(actual[size][-1][0])
                actual[size][-1][1] -= now
                if not actual[size][-1][1]:
                    actual[size].pop()
            bins[tuple(lengths)] += now
            times -= now

    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for lengths, count in bins.items():
        room[capacity - sum(lengths)].append((lengths, count))
    free = sorted(room)
    for length in sorted((n for n in histogram if n <= small), reverse=True):
        count = histogram[length]
        while count > 0:
            at = bisect.bisect_left(free, length)
            if at == len(free):
                lengths, there, gap = (), math.ceil(count / (capacity // length)), capacity
            else:
                gap = free[at]
                lengths, there = room[gap].pop()
                if not room[gap]:
                    free.pop(at)
            each = min(gap // length, count)
            used = min(there, count // each)
            for kept, n in ((lengths + (length,) * each, used), (lengths, there - used if lengths else 0)):
                if n:
                    rest = capacity - sum(kept)
                    if not room[rest]:
                        bisect.insort(free, rest)
                    room[rest].append((kept, n))
            count -= used * each
    return [(list(lengths), n) for same in room.values() for lengths, n in same]


def _slots(bins: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length, its slots in the order of ranks: first rank, first sequence, offset."""
    slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    sequence = 0
    for lengths, times in bins:
        offset = 0
        for length in lengths:
            slots[length].append((ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, dtype=np.int64) for length, rows in slots.items()}


def pack(pieces: DataFrame, keys: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    ``keys`` name the columns that tell pieces apart. The input is read twice, so it should be stored. Its other columns
    stay; columns named like the two new ones are replaced.
    """
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = _slots(plan_bins(counts, capacity))
    parts = F.element_at(F.create_map(*(F.lit(x) for n, c in counts.items() for x in (n, c // RANKED + 1))),
                         F.col("length")) if counts else F.lit(1)
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*keys), parts))
    before = (dealt.groupBy("length", "_part").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(W.partitionBy("length").orderBy("_part")) - F.col("_n")).drop("_n"))
    ranked = (dealt.withColumn("_row", F.row_number().over(W.partitionBy("length", "_part").orderBy(*keys)))
              .join(before, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_row") - 1))

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        out = np.zeros((2, len(lengths)), dtype=np.int64)
        for n in np.unique(lengths).tolist():
            rows, table = lengths == n, slots[n]
            slot = table[np.searchsorted(table[:, 0], ranks[rows], "right") - 1]
            out[0, rows], out[1, rows] = slot[:, 1] + ranks[rows] - slot[:, 0], slot[:, 2]
        return pa.StructArray.from_arrays([pa.array(x) for x in out], ["sequence_id", "offset"])

    place.__annotations__ = {"length": pa.Array, "rank": pa.Array, "return": pa.Array}
    placed = F.arrow_udf(place, "sequence_id long, offset long")("length", "_rank")
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return ranked.withColumn("_place", placed).select(*names, "_place.*")


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pieces of documents with a checksum of their ids and their place in the sequences."""
    small_batches(docs.sparkSession)
    pieces = stored(docs.select("doc_id", F.explode(token_pieces(F.col("text"), tokenizer_file)).alias("p"))
              .select("doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32")))
    return pack(pieces, ["doc_id", "piece"])


def packed_sequences(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents, packed. The vocabulary is ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``, unless a file is given."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_documents(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
