"""Inputs shared by the queries: landed tables and the derived frames every
report starts from (valid launches, the active-device table, orders)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import changes, launches, sales
from shopstream.session import table_path
from shopstream.sources.changelog import DEFAULT_SUBSCRIPTION, subscribe
from shopstream.sources.tables import spread


# session setting: number of tasks that raw inputs are dealt over before parsing (unset: as they are read)
PARTITIONS_SETTING = "spark.shopstream.input.partitions"


def input_partitions(spark: SparkSession) -> int | None:
    value = spark.conf.get(PARTITIONS_SETTING, None)
    return int(value) if value else None


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def launch_msgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(table(spark, tables_dir, "launch_msgs"), input_partitions(spark))


def valid_launches(spark: SparkSession, tables_dir: str, per_message: bool = True) -> DataFrame:
    return launches.valid_launches(launch_msgs(spark, tables_dir), per_message=per_message)


def active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The active-device table derived from the whole launch history."""
    return launches.first_launch(valid_launches(spark, tables_dir, per_message=False))


def first_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices per day with the hour of their first launch: all that device figures need."""
    return launches.first_hours(valid_launches(spark, tables_dir, per_message=False))


def subscribed_rows(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_SUBSCRIPTION
                    ) -> DataFrame:
    """Row-data entries of the subscribed database."""
    return changes.row_changes(subscribe(spread(table(spark, tables_dir, "binlog_entries"), input_partitions(spark)), pattern))


def change_records(spark: SparkSession, tables_dir: str, carry: Sequence[str] = ()) -> DataFrame:
    """After-image records of the subscribed database's row changes, with the named columns of their entries."""
    return changes.flatten_after_images(subscribed_rows(spark, tables_dir), carry)


def parsed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.parse_orders(change_records(spark, tables_dir))


def orders(spark: SparkSession, tables_dir: str, columns: Sequence[str] = changes.REVENUE_COLUMNS) -> DataFrame:
    """The order table: newest valid inserted record per order id, with the named columns."""
    return changes.latest_orders(parsed_orders(spark, tables_dir), columns)


def sale_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = change_records(spark, tables_dir)
    return sales.sale_detail(sales.order_lines(records), changes.latest_orders(changes.parse_orders(records), ["id", "user_id", "create_date"]),
                             changes.user_profiles_latest(records), table(spark, tables_dir, "sku_info"))


def students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "student_docs").select("doc_id", "sex", "favo", "class_id",
                                                           F.col("age").cast("int").alias("age"))
