"""Batch jobs that store tables: the active-device and order backfills, the
sale-detail table and the movie collection.

Each job has a form taking explicit paths, for scheduling, and a query form
taking ``(spark, tables_dir)`` that writes under a fresh folder in the shared
checkpoint folder and returns the stored table.  Reruns give the same table:
readers keep one row per key, or the partitions written are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import activity, changes, histories, launches, reports, sales
from shopstream.plans.inputs import input_partitions
from shopstream.session import new_run_dir, table_path
from shopstream.sources import documents, tables
from shopstream.sources.changelog import DEFAULT_SUBSCRIPTION, subscribe

FIRST_DAY_SCHEMA = "mid STRING, first_day STRING"
CORRECTION_SCHEMA = "log_hour STRING, dau_before BIGINT, dau_after BIGINT, log_date STRING"
MOVIE_BODY = [("id", "STRING"), ("name", "STRING")]


# table writers shared by batch and streaming jobs ---------------------------

def _append(rows: DataFrame, path: str, day: str) -> list:
    """Append rows to a table partitioned by the column ``day``; returns the days."""
    days = tables.touched_values(rows, day)
    if days:
        tables.append(rows, path, day)
    return days


def append_batch(rows: DataFrame, path: str, day: str) -> list:
    """Append a micro-batch, which is computed once and held meanwhile, by the column ``day``; returns the days."""
    rows = rows.persist()
    try:
        return _append(rows, path, day)
    finally:
        rows.unpersist()


def write_active_devices(spark: SparkSession, first_launches: DataFrame, path: str) -> list:
    """Append first launches to the active-device table (partitioned by
    ``log_date``).  Of a device-day's rows the reader keeps the earliest, so
    stored files stay as they are and a repeated batch changes nothing.
    Returns touched days."""
    return append_batch(first_launches.select(*launches.LAUNCH_COLUMNS), path, "log_date")


def read_active_devices(spark: SparkSession, path: str) -> DataFrame:
    """The active-device table: the earliest launch per device and day."""
    return launches.first_launch(tables.read_table(spark, path, launches.LAUNCH_TABLE_SCHEMA))


def read_first_hours(spark: SparkSession, path: str) -> DataFrame:
    """Devices of the active-device table with the hour of their first launch: all that device figures need."""
    return launches.first_hours(tables.read_table(spark, path, launches.LAUNCH_TABLE_SCHEMA))


def compact_active_devices(spark: SparkSession, path: str, days: list) -> None:
    """Leave one row per device in the given days, once the stream has closed them."""
    tables.compact(spark, path, launches.LAUNCH_TABLE_SCHEMA, "log_date", days, launches.first_launch)


def merge_late_launches(spark: SparkSession, late: DataFrame, path: str, corrections: str) -> list:
    """Merge launches that came too late for the stream into the active-device table, and store the published hourly
    figures that this changes (partitioned by ``log_date``).  Returns the changed days.

    The late launches are computed once and held meanwhile.  Only their days are read, and only device-days that are
    new or begin earlier than stored are appended: merging the same launches again appends nothing.
    """
    found = launches.first_launch(late).persist()
    try:
        days = tables.touched_values(found, "log_date")
        stored = read_active_devices(spark, path).where(F.col("log_date").isin(days))
        with tables.staged(spark, activity.earlier_launches(found, stored), path, "log_date") as folder:
            changed = spark.read.schema(launches.LAUNCH_TABLE_SCHEMA + ", old_hour STRING").parquet(folder)
            touched = tables.touched_values(changed, "log_date")
            if touched:
                tables.overwrite_partitions(spark, activity.corrected_hours(
                    stored.where(F.col("log_date").isin(touched)), changed), corrections, "log_date")
                tables.append(changed.drop("old_hour"), path, "log_date")
        return touched
    finally:
        found.unpersist()


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Hourly figures that a merge of late launches has changed."""
    return tables.read_table(spark, path, CORRECTION_SCHEMA).select("log_date", "log_hour", "dau_before", "dau_after")


def record_first_days(spark: SparkSession, batch: DataFrame, path: str) -> list:
    """Merge a batch of valid launches into the stored table of devices' first
    days (partitioned by ``first_day``).  Returns touched days.

    Only devices that are new, or active earlier than recorded, are written: an
    ordinary batch touches the latest days alone, and a repeated one nothing.
    """
    known = read_first_days(spark, path).withColumnRenamed("first_day", "known")
    earlier = activity.first_days(batch).join(known, "mid", "left").where("known IS NULL OR first_day < known")
    return tables.upsert(spark, earlier, path, FIRST_DAY_SCHEMA, "first_day", keys=["mid"], order=["first_day"],
                         reduced=True)


def read_first_days(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_table(spark, path, FIRST_DAY_SCHEMA).select("mid", "first_day")


def write_order_versions(newest: DataFrame, path: str) -> list:
    """Append new versions of orders, with the ``days`` that they have been stored under, to the order table
    (partitioned by ``create_date``).  Returns touched days."""
    return append_batch(changes.order_log_rows(newest), path, "create_date")


def _newer_than_stored(spark: SparkSession, newest: DataFrame, path: str) -> DataFrame:
    """Versions newer than those in the order table, with the ``days`` that the table has of them."""
    log = tables.read_table(spark, path, changes.ORDER_LOG_SCHEMA)
    known = log.groupBy("id").agg(F.max(F.struct("seq", "pos")).alias("_known"), F.collect_set("create_date").alias("_days"))
    return (newest.join(known, "id", "left").where(F.col("_known").isNull() | (F.struct("seq", "pos") > F.col("_known")))
            .withColumn("days", F.coalesce("_days", F.array("create_date"))))


def upsert_orders(spark: SparkSession, parsed: DataFrame, path: str) -> list:
    """Upsert a batch of parsed orders (with ``seq``, ``pos``) into the order table: per id the largest ``(seq, pos)``
    wins, so a replay never adds revenue.  Returns touched days.

    A batch job has no state that knows an order's day, so it looks up the ids, versions and days that are stored;
    records that are no newer are left out.  The stream has that state and reads nothing.
    """
    newest = changes.newest_orders(parsed.withColumn("reason", F.lit(None).cast("string")))
    return write_order_versions(_newer_than_stored(spark, newest, path), path)


def read_orders(spark: SparkSession, path: str, columns: Sequence[str] = changes.ORDER_COLUMNS) -> DataFrame:
    """The order table: one row per order, with the named columns."""
    return changes.stored_orders(tables.read_table(spark, path, changes.ORDER_LOG_SCHEMA), columns)


def compact_orders(spark: SparkSession, path: str, days: list) -> None:
    """Leave one row per order in the given creation days.  Marks of orders that have moved on go too: writers only
    append an order's newest version, so what a mark has hidden does not come back."""
    tables.compact(spark, path, changes.ORDER_LOG_SCHEMA, "create_date", days,
                   lambda log: changes.stored_orders(log, log.columns))


def write_launch_rejects(rejects: DataFrame, path: str) -> None:
    """Store rejected launch messages by arrival day, replacing those days."""
    tables.overwrite_partitions(rejects.sparkSession, rejects.select("msg_offset", "value", "reason", "arrival_date"), path,
                                "arrival_date")


def write_order_rejects(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Store rejected order records by reason, replacing those reasons' files."""
    tables.overwrite_partitions(spark, rejects.select("seq", "pos", "id", "create_time", "reason"),
                                path, "reason")


# jobs over explicit paths ----------------------------------------------------

def backfill_active_devices(spark: SparkSession, launch_path: str, table: str, rejects: str,
                            partitions: int | None = None) -> list:
    """Rebuild the active-device table from a whole launch history, including
    launches too late for the stream; invalid messages go to ``rejects``.

    The history is parsed once.  Device-days and rejects, which are few beside
    it, are staged and feed both outputs.  Days that were stored before are
    compacted, so a rerun leaves one row per device-day too.
    """
    msgs, rerun = tables.spread(spark.read.parquet(launch_path), partitions), tables.path_exists(spark, table)
    with tables.staged(spark, launches.first_or_rejected(launches.classify_launches(msgs)), table) as folder:
        rows = spark.read.parquet(folder)
        write_launch_rejects(rows.where("reason IS NOT NULL"), rejects)
        days = _append(rows.where("reason IS NULL").select(*launches.LAUNCH_COLUMNS), table, "log_date")
    if rerun:
        compact_active_devices(spark, table, days)
    return days


def backfill_orders(spark: SparkSession, change_log_path: str, table: str, rejects: str,
                    pattern: str = DEFAULT_SUBSCRIPTION, partitions: int | None = None) -> list:
    """Rebuild the order table from the whole change log; invalid order records
    go to ``rejects``.  The log is parsed once; a rerun finds no newer version
    of any order and appends nothing."""
    entries = changes.row_changes(subscribe(tables.spread(spark.read.parquet(change_log_path), partitions), pattern))
    classified = changes.classify_orders(changes.order_inserts(changes.flatten_after_images(entries)))
    with tables.staged(spark, changes.newest_orders(classified), table) as folder:
        rows = spark.read.parquet(folder)
        write_order_rejects(spark, rows.where("reason IS NOT NULL"), rejects)
        newest = rows.where("reason IS NULL")
        if tables.path_exists(spark, table):
            return write_order_versions(_newer_than_stored(spark, newest, table), table)
        return _append(changes.order_log_rows(newest.withColumn("days", F.array("create_date"))), table, "create_date")


def build_sale_detail(spark: SparkSession, change_log_path: str, sku_path: str, table: str,
                      pattern: str = DEFAULT_SUBSCRIPTION, partitions: int | None = None) -> None:
    """Build the sale-detail table, partitioned by ``dt``; a rerun replaces the
    days it writes."""
    entries = changes.row_changes(subscribe(tables.spread(spark.read.parquet(change_log_path), partitions), pattern))
    records = changes.flatten_after_images(entries)
    detail = sales.sale_detail(sales.order_lines(records), changes.latest_orders(changes.parse_orders(records), ["id", "user_id", "create_date"]),
                               changes.user_profiles_latest(records), spark.read.parquet(sku_path))
    tables.overwrite_partitions(spark, detail, table, "dt")


def build_daily_purchases(spark: SparkSession, sale_detail: str, sku_path: str, table: str) -> None:
    """Group the stored sale-detail table into purchases per day, buyer and
    product, partitioned by ``dt``; a rerun replaces the days it writes."""
    detail = tables.read_table(spark, sale_detail, sales.SALE_DETAIL_SCHEMA)
    tables.overwrite_partitions(spark, sales.daily_purchases(detail, spark.read.parquet(sku_path)), table, "dt")


def build_buyer_history(spark: SparkSession, change_log_path: str, table: str, pattern: str = DEFAULT_SUBSCRIPTION,
                        partitions: int | None = None) -> None:
    """Store every version of the buyers' profiles; a rerun replaces the table."""
    entries = changes.row_changes(subscribe(tables.spread(spark.read.parquet(change_log_path), partitions), pattern))
    histories.buyer_history(changes.flatten_after_images(entries, ["execute_time"])).write.mode("overwrite").parquet(table)


def load_movies(spark: SparkSession, writes_path: str, collection: str) -> None:
    """Apply movie document writes (single and bulk) to the collection."""
    writes = spark.read.parquet(writes_path).select("doc_id", "write_id", "id", "name")
    documents.bulk_upsert_documents(spark, collection, writes, MOVIE_BODY)


def stored_dashboard(spark: SparkSession, active: str, first_days: str, orders: str, day: str) -> DataFrame:
    """One dashboard refresh out of the stored tables; it reads two days of them and no history."""
    return reports.dashboard_refresh(read_active_devices(spark, active), read_orders(spark, orders, changes.REVENUE_COLUMNS),
                                     day, read_first_days(spark, first_days))


# query forms -----------------------------------------------------------------

def active_devices_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "active_devices_backfill")
    backfill_active_devices(spark, table_path(tables_dir, "launch_msgs"), f"{run}/active_devices",
                            f"{run}/launch_rejects", input_partitions(spark))
    return read_active_devices(spark, f"{run}/active_devices")


def scan_active_day(spark: SparkSession, tables_dir: str, day: str = "2026-03-15") -> DataFrame:
    """One day of the stored active-device table, as a dashboard request reads it."""
    run = new_run_dir(spark, "scan_day")
    backfill_active_devices(spark, table_path(tables_dir, "launch_msgs"), f"{run}/active_devices", f"{run}/rejects",
                            input_partitions(spark))
    return tables.scan_day(spark, f"{run}/active_devices", launches.LAUNCH_TABLE_SCHEMA, "log_date", day).select(
        *launches.LAUNCH_COLUMNS)


def orders_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "orders_backfill")
    backfill_orders(spark, table_path(tables_dir, "binlog_entries"), f"{run}/orders", f"{run}/order_rejects",
                    partitions=input_partitions(spark))
    return read_orders(spark, f"{run}/orders")


def sale_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "sale_detail")
    build_sale_detail(spark, table_path(tables_dir, "binlog_entries"), table_path(tables_dir, "sku_info"),
                      f"{run}/sale_detail", partitions=input_partitions(spark))
    return tables.read_table(spark, f"{run}/sale_detail", sales.SALE_DETAIL_SCHEMA).select(
        *sales.SALE_DETAIL_COLUMNS)


# the sale page's request: one day, a product keyword, the first page of five
SALE_SEARCH = ("2026-03-15", "runner", 0, 5)


def sale_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale page's search over the stored sale-detail table, of which it reads one day."""
    table = f"{new_run_dir(spark, 'sale_search')}/sale_detail"
    build_sale_detail(spark, table_path(tables_dir, "binlog_entries"), table_path(tables_dir, "sku_info"), table,
                      partitions=input_partitions(spark))
    return sales.sale_search(tables.read_table(spark, table, sales.SALE_DETAIL_SCHEMA), *SALE_SEARCH)


def buyer_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = f"{new_run_dir(spark, 'buyer_history')}/buyer_history"
    build_buyer_history(spark, table_path(tables_dir, "binlog_entries"), table, partitions=input_partitions(spark))
    return tables.read_table(spark, table, histories.HISTORY_SCHEMA)


def daily_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run, skus = new_run_dir(spark, "daily_purchases"), table_path(tables_dir, "sku_info")
    build_sale_detail(spark, table_path(tables_dir, "binlog_entries"), skus, f"{run}/sale_detail",
                      partitions=input_partitions(spark))
    build_daily_purchases(spark, f"{run}/sale_detail", skus, f"{run}/purchases")
    return tables.read_table(spark, f"{run}/purchases", sales.PURCHASE_SCHEMA).select(*sales.PURCHASE_COLUMNS)


def movie_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "movie_collection")
    load_movies(spark, table_path(tables_dir, "movie_writes"), f"{run}/movies")
    return documents.read_collection(spark, f"{run}/movies", MOVIE_BODY)

