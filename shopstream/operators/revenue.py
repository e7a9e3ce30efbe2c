"""Order revenue: per day, per hour, per province, and the replay audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.values import field, money
from shopstream.operators.changes import latest_fields, records_of


def gmv_by_day(orders: DataFrame) -> DataFrame:
    """Orders and revenue per creation day; the sum is exact in cents and cast
    to double last.  All-NULL amounts give NULL."""
    return orders.groupBy("create_date").agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast("double").alias("order_amount"))


def gmv_hourly(orders: DataFrame) -> DataFrame:
    """Revenue per creation day and hour; hours without orders absent."""
    return orders.groupBy("create_date", "create_hour").agg(
        F.sum("total_amount").cast("double").alias("order_amount"))


def province_sales(orders: DataFrame, provinces: DataFrame, band_size: int = 100) -> DataFrame:
    """Orders per province for the map, with shading bands of ``band_size``.

    Orders are counted per province text first (a short result), then matched
    to the province list by the id in plain decimal, so '05' or '' count nowhere.
    """
    counts = orders.groupBy("province_id").agg(F.count("*").alias("value"))
    dim = provinces.select("province_id", "name", F.col("province_id").cast("string").alias("_pid"))
    joined = dim.join(counts.withColumnRenamed("province_id", "_pid"), "_pid", "left")
    value = F.coalesce(F.col("value"), F.lit(0)).cast("bigint")
    return joined.select("province_id", "name", value.alias("value"),
                         F.floor(value / F.lit(band_size)).cast("bigint").alias("band"))


def province_sales_by_day(orders: DataFrame, provinces: DataFrame, band_size: int = 100) -> DataFrame:
    """Orders per day and province; a day with any order lists every province.

    Counts come first, at most one row per day and province text; each day then unfolds over the province list.
    """
    counts = orders.groupBy("create_date", "province_id").agg(F.count("*").alias("n"))
    days = counts.groupBy("create_date").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("province_id").isNotNull(), F.struct("province_id", "n")))).alias("by_province"))
    listed = provinces.agg(F.collect_list(F.struct("province_id", "name")).alias("p")).scalar()
    each = days.select("create_date", "by_province", F.explode(listed).alias("p"))
    value = F.coalesce(F.try_element_at("by_province", F.col("p.province_id").cast("string")), F.lit(0)).cast("bigint")
    return each.select("create_date", "p.province_id", "p.name", value.alias("value"),
                       F.floor(value / F.lit(band_size)).cast("bigint").alias("band"))


def payments(records: DataFrame) -> DataFrame:
    """Inserted payments that name an order, one per payment id (largest ``(seq, pos)``)."""
    inserted = records_of(records, "payment_info", ["INSERT"]).where(F.length(field("record", "order_id")) > 0)
    return latest_fields(inserted, ["order_id", "total_amount"]).select("order_id", money("total_amount").alias("amount"))


def payment_reconciliation(orders: DataFrame, paid: DataFrame) -> DataFrame:
    """Orders beside their payments; orders never paid and payments of unknown orders keep a row."""
    per_order = paid.groupBy("order_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("paid"))
    due = orders.select(F.col("id").alias("order_id"), "create_date", F.col("total_amount").cast("double").alias("order_amount"))
    return due.join(per_order, "order_id", "full").select(
        "order_id", "create_date", "order_amount", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.col("paid").cast("double").alias("paid_amount"))


def order_replay_audit(parsed: DataFrame, orders: DataFrame) -> DataFrame:
    """Per creation day: inserted records, distinct orders, replays, and the
    revenue with and without the replays."""
    per_day = parsed.groupBy("create_date").agg(
        F.count("*").alias("records"), F.count_distinct("id").alias("orders"),
        F.sum("total_amount").cast("double").alias("amount_records"))
    kept = gmv_by_day(orders).select("create_date", F.col("order_amount").alias("amount_orders"))
    return (per_day.join(kept, "create_date", "left")
            .select("create_date", "records", "orders", (F.col("records") - F.col("orders")).alias("replays"),
                    "amount_records", "amount_orders"))
