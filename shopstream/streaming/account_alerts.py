"""Alerts on devices that are used with several accounts within minutes.

Who abuses offers that hold once per account signs in with one account after the
other on the same device.  The stream gathers the launches of a device by stretches
of time, each with the minutes before it, so every launch meets those of other
accounts in the minutes before it.  A message is parsed once.  State is one row per
device and stretch, which a watermark on the launch time evicts, and a device that
sends very many launches is spread over the tasks by its stretches.

Each micro-batch appends the alerts that it has raised or changed to a day-partitioned
table.  A launch that arrives late can add an account to an alert that is stored
already, so the reader unites the rows of an alert.  A repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.calendar import utc_day
from shopstream.operators import launches
from shopstream.plans.jobs import append_batch
from shopstream.sources import tables
from shopstream.sources.topics import read_topic
from shopstream.streaming import DEFAULT_TRIGGER
from shopstream.streaming.dau import LATENESS

MS_PER_MINUTE = 60_000
# length of a stretch in windows: state holds a launch twice only if it lies in the last window of its stretch
STRETCH = 12
ALERT_SCHEMA = "mid STRING, ts BIGINT, uids ARRAY<STRING>, log_date STRING"


def launches_together(valid: DataFrame, minutes: int = 5, lateness: str = LATENESS) -> DataFrame:
    """The launches (``ts``, ``uid``, and when they were ``seen``) of each device in each stretch of time and in the
    ``minutes`` before it.  Launches without an account take no part.
    """
    known = (valid.where(F.length("uid") > 0)
             .select("mid", F.timestamp_millis("ts").alias("at"), F.struct("ts", "uid", F.current_timestamp().alias("seen")).alias("launch"))
             .withWatermark("at", lateness))
    stretch = minutes * STRETCH
    return (known.groupBy("mid", F.window("at", f"{stretch + minutes} minutes", f"{stretch} minutes").alias("stretch"))
            .agg(F.collect_set("launch").alias("launches")))


def raised_alerts(together: DataFrame, minutes: int = 5) -> DataFrame:
    """Alerts (``mid``, ``ts``, ``uids``) out of the stretches that a micro-batch has changed: the accounts of all launches
    that are less than ``minutes`` older than a launch, or as old.  Windows without a launch that is new are left out.
    """
    shared = together.where(F.size(F.array_distinct("launches.uid")) > 1).select("mid", "stretch", F.explode("launches").alias("_l"))
    # a copy that comes later is no new launch
    rows = shared.groupBy("mid", "stretch", "_l.ts", "_l.uid").agg(F.min("_l.seen").alias("first"), F.max("_l.seen").alias("last"))
    device = Window.partitionBy("mid", "stretch")
    near = device.orderBy("ts").rangeBetween(1 - minutes * MS_PER_MINUTE, Window.currentRow)
    found = rows.select("mid", "stretch", "ts", F.collect_set("uid").over(near).alias("uids"),
                        (F.max("first").over(near) == F.max("last").over(device)).alias("new"))
    # launches of the minutes before the stretch have their alerts in the one before
    own = F.col("ts") >= F.unix_millis("stretch.start") + minutes * MS_PER_MINUTE
    return _united(found.where(F.col("new") & own & (F.size("uids") > 1)))


def _united(rows: DataFrame) -> DataFrame:
    """One row per device and time with the accounts of all its rows, in text order."""
    return rows.groupBy("mid", "ts").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("uids")))).alias("uids"))


def account_alert_stream_job(spark: SparkSession, source: str | None, table: str, checkpoint: str, *, minutes: int = 5,
                             kafka: dict[str, str] | None = None, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None, lateness: str = LATENESS) -> list[StreamingQuery]:
    """Start the alert stream from the launch topic to the alert table."""
    raw = read_topic(spark, source, stream=True, kafka=kafka, max_files_per_trigger=max_files_per_trigger)
    valid = launches.classify_launches(raw).where(F.col("reason").isNull())

    def store(batch: DataFrame, batch_id: int) -> None:
        append_batch(raised_alerts(batch, minutes).withColumn("log_date", utc_day("ts")), table, "log_date")

    return [launches_together(valid, minutes, lateness).writeStream.outputMode("update").foreachBatch(store)
            .option("checkpointLocation", f"{checkpoint}/account_alerts").trigger(**(trigger or DEFAULT_TRIGGER)).start()]


def read_account_alerts(spark: SparkSession, table: str, accounts: int = 2) -> DataFrame:
    """Stored alerts, one per device and launch time, with at least so many ``accounts``."""
    alerts = _united(tables.read_table(spark, table, ALERT_SCHEMA))
    return alerts.select("mid", "ts", F.size("uids").cast("bigint").alias("accounts"), "uids").where(F.col("accounts") >= accounts)


def compact_account_alerts(spark: SparkSession, table: str, days: list) -> None:
    """Leave one row per alert in the given days, once the stream has closed them."""
    tables.compact(spark, table, ALERT_SCHEMA, "log_date", days,
                   lambda rows: _united(rows).withColumn("log_date", utc_day("ts")))
