"""Document writes: each write replaces the whole body of its document id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.sources.tables import pick_per_key


def latest_writes(writes: DataFrame, body: list[str], key: str = "doc_id", order: str = "write_id"
                  ) -> DataFrame:
    """Per document: the body of its write with the largest ``order`` value,
    NULL fields included.  Applying writes batch by batch in write order gives
    the same result, so a whole history is merged in one aggregation."""
    return pick_per_key(writes.select(key, order, *body), [key], [order], largest=True)


def bucket_of(key: F.Column | str, buckets: int) -> F.Column:
    """Hash bucket of a document id; the collection is partitioned by it so an
    upsert rewrites only the buckets its documents fall in."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
