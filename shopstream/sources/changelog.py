"""The shop database's change log, landed as decoded entries.

Each entry has ``seq`` (write order), ``execute_time``, ``schema_name``,
``table_name``, ``entry_type``, ``event_type`` and ``rows``: an array of changed
rows, each its after-image as name/value pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHANGE_LOG_SCHEMA = ("seq BIGINT, execute_time TIMESTAMP, schema_name STRING, table_name STRING, "
                     "entry_type STRING, event_type STRING, "
                     "rows ARRAY<STRUCT<after: ARRAY<STRUCT<name: STRING, value: STRING>>>>")
DEFAULT_SUBSCRIPTION = r"mall_db\..*"


def load_change_log(spark: SparkSession, path: str, *, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed change-log entries as a batch or a stream."""
    if stream:
        reader = spark.readStream.schema(CHANGE_LOG_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)
    return spark.read.parquet(path)


def subscribe(entries: DataFrame, pattern: str = DEFAULT_SUBSCRIPTION) -> DataFrame:
    """Keep entries whose ``schema_name.table_name`` matches ``pattern`` wholly.

    A null table name counts as empty text, so the database's transaction
    markers pass.  Matching is case-sensitive.
    """
    target = F.concat(F.col("schema_name"), F.lit("."), F.coalesce(F.col("table_name"), F.lit("")))
    return entries.where(F.coalesce(target.rlike(f"^(?:{pattern})\\z"), F.lit(False)))


def read_change_log(spark: SparkSession, path: str, pattern: str = DEFAULT_SUBSCRIPTION,
                    *, stream: bool = False, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    """Subscribed entries of the landed change log, all columns unchanged."""
    return subscribe(load_change_log(spark, path, stream=stream,
                                     max_files_per_trigger=max_files_per_trigger), pattern)
