"""Change log to the order table, continuously.

Each micro-batch flattens the subscribed row changes and types the order inserts
(the same step as the batch backfill).  Streaming state keeps, for each order id,
the newest record by ``(seq, pos)`` and the creation days it has had: one row an
order, for as long as replays can come.  So a micro-batch knows which days hold
an older version without reading the table.  It appends the new version to its
day and a mark to the others, which the reader resolves.  Invalid records are
stored under the batch id (replacing that batch's files, so a retried batch
writes them once).  Nothing is dropped for lateness: an order lands under its own
creation day however late it comes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import changes
from shopstream.plans.jobs import write_order_versions
from shopstream.sources import tables
from shopstream.sources.changelog import DEFAULT_SUBSCRIPTION, read_change_log
from shopstream.streaming import DEFAULT_TRIGGER


def order_stream_job(spark: SparkSession, source: str, table: str, rejects: str, checkpoint: str,
                     *, pattern: str = DEFAULT_SUBSCRIPTION, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None,
                     after_batch: Callable[[SparkSession, list], None] | None = None
                     ) -> list[StreamingQuery]:
    """Start the order ingestion stream."""
    entries = changes.row_changes(read_change_log(spark, source, pattern, stream=True,
                                                  max_files_per_trigger=max_files_per_trigger))
    newest = changes.newest_orders(changes.classify_orders(changes.order_inserts(changes.flatten_after_images(entries))))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bad = batch.where(F.col("reason").isNotNull()).select(
                "seq", "pos", "id", "create_time", "reason", F.lit(batch_id).alias("batch_id"))
            tables.overwrite_partitions(spark, bad, rejects, "batch_id")
            touched = write_order_versions(batch.where(F.col("reason").isNull()), table)
        finally:
            batch.unpersist()
        if after_batch is not None:
            after_batch(spark, touched)

    return [newest.writeStream.outputMode("update").foreachBatch(store)
            .option("checkpointLocation", f"{checkpoint}/orders").trigger(**(trigger or DEFAULT_TRIGGER)).start()]
