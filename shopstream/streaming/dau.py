"""Launch topic to the active-device table, continuously.

Plan of each micro-batch:

* parse with the launch schema (the same step as the batch backfill) and set
  invalid messages aside;
* keep launches received within ``on_time`` of the start of their UTC day;
  later ones are set aside in an output of their own, from which
  ``jobs.merge_late_launches`` brings them into the table;
* keep the earliest launch per device and day in streaming state
  (``min`` of the ordered row, update mode).  A watermark on the day start
  with a delay of ``lateness`` evicts a day's state once later days arrive, so
  state holds only a few days of devices.  Since a valid ``ts`` is at most one
  day past its arrival, a delay of three days never drops an on-time launch;
* append each batch's changed device-days to the day-partitioned table, of
  which the reader keeps the earliest row; a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.calendar import MS_PER_DAY, utc_day_start_ms
from shopstream.operators import launches
from shopstream.plans.jobs import write_active_devices
from shopstream.sources import tables
from shopstream.sources.topics import read_topic
from shopstream.streaming import DEFAULT_TRIGGER

ON_TIME_MS = 2 * MS_PER_DAY
LATENESS = "3 days"
REJECT_COLUMNS = ["msg_offset", "value", "reason", "batch_id"]
LATE_COLUMNS = ["msg_offset", *launches.LAUNCH_COLUMNS, "batch_id"]
LATE_SCHEMA = launches.PARSED_SCHEMA + ", batch_id BIGINT"


def earliest_launch_stream(valid: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming first launch per ``(mid, log_date)`` with bounded state."""
    timed = valid.withColumn("day_start", F.timestamp_millis(utc_day_start_ms("ts")))
    packed = F.struct(*[F.col(c) for c in launches.FIRST_LAUNCH_ORDER], F.col("log_hour"))
    agg = (timed.withWatermark("day_start", lateness)
           .groupBy("mid", "log_date", "day_start").agg(F.min(packed).alias("_w")))
    return agg.select("mid", *[F.col(f"_w.{c}").alias(c) for c in launches.TEXT_FIELDS],
                      F.col("_w.ts").alias("ts"), "log_date", F.col("_w.log_hour").alias("log_hour"))


def dau_stream_job(spark: SparkSession, source: str | None, table: str, rejects: str, checkpoint: str,
                   *, late: str | None = None, kafka: dict[str, str] | None = None, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None, on_time_ms: int = ON_TIME_MS,
                   lateness: str = LATENESS,
                   after_batch: Callable[[SparkSession, list], None] | None = None
                   ) -> list[StreamingQuery]:
    """Start the active-device stream, and the one that sets messages aside.

    Invalid messages go to ``rejects``, valid launches that are too late to
    ``late``, where given.  ``after_batch(spark, touched_days)`` runs after each
    batch's write (the live summary uses it).
    """
    trig = trigger or DEFAULT_TRIGGER
    raw = read_topic(spark, source, stream=True, kafka=kafka, max_files_per_trigger=max_files_per_trigger)
    classified = launches.classify_launches(raw)
    valid = classified.where(F.col("reason").isNull())
    firsts = earliest_launch_stream(valid.where(launches.on_time(valid, on_time_ms)), lateness)

    def store(batch: DataFrame, batch_id: int) -> None:
        touched = write_active_devices(spark, batch, table)
        if after_batch is not None:
            after_batch(spark, touched)

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            bad = F.col("reason").isNotNull()
            tables.overwrite_partitions(spark, batch.where(bad).select(*REJECT_COLUMNS), rejects, "batch_id")
            if late:
                tables.overwrite_partitions(spark, batch.where(~bad).select(*LATE_COLUMNS), late, "batch_id")
        finally:
            batch.unpersist()

    aside = classified.where(F.col("reason").isNotNull() | ~launches.on_time(classified, on_time_ms))
    return [query.foreachBatch(act).option("checkpointLocation", f"{checkpoint}/{name}").trigger(**trig).start()
            for query, act, name in ((firsts.writeStream.outputMode("update"), store, "active_devices"),
                                     (aside.writeStream.outputMode("append"), set_aside, "set_aside"))]


def read_late_launches(spark: SparkSession, late: str) -> DataFrame:
    """Launches that the stream has set aside as too late."""
    return tables.read_table(spark, late, LATE_SCHEMA).drop("batch_id")
