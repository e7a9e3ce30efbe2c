"""Document collections stored as parquet, keyed by document id.

A write appends its documents' new bodies and reads nothing, whatever the
collection's size; the reader keeps each document's newest write.  Rows lie in
hash buckets of ``doc_id``, so ``compact_collection`` can drop replaced bodies
bucket by bucket.  A single write is a one-row bulk write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.documents import bucket_of, latest_writes
from shopstream.sources import tables

DEFAULT_BUCKETS = 16


def collection_schema(body: Sequence[tuple[str, str]]) -> str:
    return ", ".join(["doc_id STRING", "write_id BIGINT", *[f"{n} {t}" for n, t in body], "bucket INT"])


def bulk_upsert_documents(spark: SparkSession, path: str, writes: DataFrame,
                          body: Sequence[tuple[str, str]], buckets: int = DEFAULT_BUCKETS) -> None:
    """Apply writes ``(doc_id, write_id, *body)`` to the collection at ``path``.

    Each document keeps the body of its largest ``write_id``; repeating a batch
    changes nothing.
    """
    newest = latest_writes(writes, [n for n, _ in body]).withColumn("bucket", bucket_of("doc_id", buckets))
    tables.append(newest, path, "bucket")


def compact_collection(spark: SparkSession, path: str, body: Sequence[tuple[str, str]], buckets: Sequence[int]) -> None:
    """Drop the bodies that later writes have replaced from some of the buckets."""
    def newest(rows: DataFrame) -> DataFrame:
        return tables.pick_per_key(rows, ["doc_id", "bucket"], ["write_id"], largest=True)

    tables.compact(spark, path, collection_schema(body), "bucket", buckets, newest)


def upsert_document(spark: SparkSession, path: str, doc_id: str, write_id: int, body: dict,
                    schema: Sequence[tuple[str, str]], buckets: int = DEFAULT_BUCKETS) -> None:
    """Write one document under an explicit id, replacing its whole body."""
    ddl = ", ".join(["doc_id STRING", "write_id BIGINT", *[f"{n} {t}" for n, t in schema]])
    row = spark.createDataFrame([(doc_id, write_id, *[body.get(n) for n, _ in schema])], ddl)
    bulk_upsert_documents(spark, path, row, schema, buckets)


def read_collection(spark: SparkSession, path: str, body: Sequence[tuple[str, str]]) -> DataFrame:
    """Current documents: ``doc_id`` and the body fields."""
    names = [n for n, _ in body]
    return latest_writes(tables.read_table(spark, path, collection_schema(body)), names).select("doc_id", *names)
