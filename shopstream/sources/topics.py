"""Message topics: Kafka when a broker is given, landed files otherwise.

A topic as landed on storage has the columns ``msg_offset``, ``msg_partition``,
``msg_time`` and ``value``; a Kafka subscription is mapped to the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TOPIC_SCHEMA = "msg_offset BIGINT, msg_partition INT, msg_time TIMESTAMP, value STRING"


def read_topic(spark: SparkSession, path: str | None = None, *, stream: bool = False,
               kafka: dict[str, str] | None = None, max_files_per_trigger: int | None = None
               ) -> DataFrame:
    """Read a topic as batch or stream, with the landed-topic columns.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``subscribe`` ...) the
    broker is read from the latest offset when none is stored, as the original
    job did; offsets then live in the streaming checkpoint, not in the broker.
    Otherwise ``path`` is a parquet folder or file of landed messages.
    """
    if kafka:
        reader = spark.readStream if stream else spark.read
        opts = {"startingOffsets": "latest" if stream else "earliest", **kafka}
        raw = reader.format("kafka").options(**opts).load()
        return raw.select(F.col("offset").alias("msg_offset"),
                          F.col("partition").alias("msg_partition"),
                          F.col("timestamp").alias("msg_time"),
                          F.col("value").cast("string").alias("value"))
    if path is None:
        raise ValueError("give a landed topic path or kafka options")
    if stream:
        reader = spark.readStream.schema(LANDED_TOPIC_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)
    return spark.read.parquet(path)


def write_topic_folders(df: DataFrame, path: str, checkpoint: str | None = None,
                        trigger: dict | None = None):
    """Write ``(topic, value, ...)`` rows to folders partitioned by topic.

    A batch DataFrame is appended; a streaming one starts a file-sink query whose
    checkpoint makes each row land exactly once.  Returns the query for streams.
    """
    if df.isStreaming:
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", checkpoint).partitionBy("topic")
                  .outputMode("append"))
        writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
        return writer.start()
    df.write.mode("append").partitionBy("topic").parquet(path)
    return None


def write_topic_kafka(df: DataFrame, servers: str, checkpoint: str | None = None,
                      trigger: dict | None = None):
    """Publish ``(topic, value)`` rows to Kafka, unkeyed, one message per row."""
    out = df.select("topic", F.col("value").cast("string").alias("value"))
    if out.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return None
