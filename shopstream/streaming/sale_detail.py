"""Sale detail, continuously, from the change log.

A line can arrive before its order, and a buyer's profile can change after the
sale, so the job does not join streams inside a time window (which would drop
late partners).  Each micro-batch instead:

1. upserts three keyed state tables, newest ``(seq, pos)`` first: orders and
   order lines by a hash bucket of the order id, buyers by one of the user id.
   It also appends who placed which order to an index by buyer;
2. finds the orders the batch affects: new orders, orders of new lines, and,
   in the index, orders of buyers whose profile changed;
3. recomputes those orders' sale-detail rows from the state tables (reading
   only the touched buckets) and upserts them into the day-partitioned
   sale-detail table, where the latest computation of a line wins.

The final table equals the batch ``sale_detail`` over the same change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.calendar import parse_day
from shopstream.functions.values import field, integer
from shopstream.operators import changes, sales
from shopstream.operators.documents import bucket_of
from shopstream.sources import tables
from shopstream.sources.changelog import DEFAULT_SUBSCRIPTION, read_change_log
from shopstream.streaming import DEFAULT_TRIGGER

BUCKETS = 8
ORDER_SCHEMA = "id STRING, seq BIGINT, pos INT, user_id STRING, create_date STRING, bucket INT"
INDEX_SCHEMA = "user_id STRING, order_id STRING, bucket INT"
LINE_SCHEMA = ("order_detail_id STRING, seq BIGINT, pos INT, order_id STRING, sku_id STRING, sku_name STRING, "
               "order_price STRING, sku_num STRING, bucket INT")
USER_SCHEMA = "user_id STRING, seq BIGINT, pos INT, gender STRING, user_level INT, birthday DATE, bucket INT"
DETAIL_SCHEMA = sales.SALE_DETAIL_SCHEMA + ", version BIGINT"


def _line_rows(records: DataFrame) -> DataFrame:
    r = F.col("record")
    rows = changes.records_of(records, "order_detail", ["INSERT"]).select(
        field(r, "id").alias("order_detail_id"), "seq", "pos",
        *[field(r, c).alias(c) for c in ["order_id", "sku_id", "sku_name", "order_price", "sku_num"]])
    return rows.where(F.length("order_detail_id") > 0).withColumn("bucket", bucket_of("order_id", BUCKETS))


def _user_rows(records: DataFrame) -> DataFrame:
    r = F.col("record")
    rows = changes.records_of(records, "user_info", ["INSERT", "UPDATE"]).select(
        field(r, "id").alias("user_id"), "seq", "pos", field(r, "gender").alias("gender"),
        integer(field(r, "user_level"), "int").alias("user_level"),
        parse_day(field(r, "birthday")).alias("birthday"))
    return rows.where(F.length("user_id") > 0).withColumn("bucket", bucket_of("user_id", BUCKETS))


def _rows_of(spark: SparkSession, path: str, schema: str, keys: DataFrame) -> DataFrame:
    """Rows of a state table that match ``keys`` (one column), read from the buckets of those keys alone."""
    key = keys.columns[0]
    buckets = tables.touched_values(keys.select(bucket_of(key, BUCKETS).alias("bucket")), "bucket")
    return tables.read_table(spark, path, schema).where(F.col("bucket").isin(buckets)).join(keys, key, "left_semi")


def refresh_sale_detail(spark: SparkSession, records: DataFrame, root: str, skus: DataFrame, version: int) -> None:
    """Apply one batch of change records to the state tables and the sale-detail table."""
    orders_t, lines_t, users_t, index_t = (f"{root}/{name}" for name in ("orders", "lines", "users", "buyer_orders"))
    newest = {"order": ["seq", "pos"], "largest": True}
    new_orders = changes.parse_orders(records).select("id", "seq", "pos", "user_id", "create_date",
                                                      bucket_of("id", BUCKETS).alias("bucket"))
    new_lines, new_users = _line_rows(records), _user_rows(records)
    # the bucket of an order or a buyer follows from its id, so only a line can have been stored under another
    tables.upsert(spark, new_orders, orders_t, ORDER_SCHEMA, "bucket", keys=["id", "bucket"], **newest)
    tables.upsert(spark, new_lines, lines_t, LINE_SCHEMA, "bucket", keys=["order_detail_id"], **newest)
    tables.upsert(spark, new_users, users_t, USER_SCHEMA, "bucket", keys=["user_id", "bucket"], **newest)
    placed = new_orders.select("user_id", F.col("id").alias("order_id")).where(F.col("user_id").isNotNull()).distinct()
    tables.append(placed.withColumn("bucket", bucket_of("user_id", BUCKETS)), index_t, "bucket")
    affected = (new_orders.select(F.col("id").alias("order_id")).unionByName(new_lines.select("order_id"))
                .unionByName(_rows_of(spark, index_t, INDEX_SCHEMA, new_users.select("user_id").distinct()).select("order_id"))
                .distinct().persist())
    try:
        orders = _rows_of(spark, orders_t, ORDER_SCHEMA, affected.select(F.col("order_id").alias("id")))
        lines = _rows_of(spark, lines_t, LINE_SCHEMA, affected)
        buyers = _rows_of(spark, users_t, USER_SCHEMA, orders.select("user_id").distinct())
        detail = sales.sale_detail(lines, orders, buyers, skus)
        tables.upsert(spark, detail.withColumn("version", F.lit(version).cast("bigint")), f"{root}/sale_detail", DETAIL_SCHEMA,
                      "dt", keys=["order_detail_id"], order=["version"], largest=True)
    finally:
        affected.unpersist()


def sale_detail_stream_job(spark: SparkSession, source: str, sku_path: str, root: str, checkpoint: str, *,
                           pattern: str = DEFAULT_SUBSCRIPTION, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the sale-detail stream; tables live under ``root``."""
    entries = changes.row_changes(read_change_log(spark, source, pattern, stream=True,
                                                  max_files_per_trigger=max_files_per_trigger))
    records = changes.flatten_after_images(entries)
    skus = spark.read.parquet(sku_path)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            refresh_sale_detail(spark, batch, root, skus, batch_id)
        finally:
            batch.unpersist()

    return [records.writeStream.outputMode("append").foreachBatch(store)
            .option("checkpointLocation", f"{checkpoint}/sale_detail").trigger(**(trigger or DEFAULT_TRIGGER))
            .start()]


def read_sale_detail(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, f"{root}/sale_detail", DETAIL_SCHEMA).select(*sales.SALE_DETAIL_COLUMNS)
