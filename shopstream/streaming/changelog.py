"""Change log to the order topic, continuously.

Subscribes to one database by pattern, keeps row data, routes order inserts
(by default) and writes each after-image as one flat JSON message.  The sink is
Kafka when brokers are given, otherwise parquet folders partitioned by topic;
both commit through the checkpoint, so a restart resumes after the last
written entry and each record lands once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import changes
from shopstream.sources.changelog import DEFAULT_SUBSCRIPTION, read_change_log
from shopstream.sources.topics import write_topic_folders, write_topic_kafka
from shopstream.streaming import DEFAULT_TRIGGER


def change_log_stream_job(spark: SparkSession, source: str, out: str, checkpoint: str, *,
                          pattern: str = DEFAULT_SUBSCRIPTION,
                          routes: Sequence[tuple[str, str, str]] = changes.DEFAULT_ROUTES,
                          kafka_servers: str | None = None, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start forwarding routed row changes as JSON messages."""
    entries = changes.row_changes(read_change_log(spark, source, pattern, stream=True,
                                                  max_files_per_trigger=max_files_per_trigger))
    messages = changes.encode_changes(changes.routed_records(entries, changes.route_table(spark, routes)))
    trig = trigger or DEFAULT_TRIGGER
    if kafka_servers:
        return [write_topic_kafka(messages, kafka_servers, f"{checkpoint}/topic", trig)]
    return [write_topic_folders(messages, out, f"{checkpoint}/topic", trig)]
