"""Orders traced to the app launch that came before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.calendar import text_ms, utc_day_number
from shopstream.operators.launches import FIRST_LAUNCH_ORDER

LAUNCH_FIELDS = ["mid", "ch", "area", "os", "vs"]
ORDER_FIELDS = ["id", "user_id", "create_date", "total_amount"]
# sorts an order behind all launches of its millisecond
AFTER_LAUNCHES = (1 << 63) - 1
# orders without a buyer or a time have no launch; they are dealt over so many groups
SPREAD = 1000


def channel_report(launches: DataFrame, orders: DataFrame, paid: DataFrame) -> DataFrame:
    """Per day and channel: active and new devices, and the orders, revenue and paid orders that its launches led to.

    A device counts for the channel of its first launch that day, an order for that of its buyer's last launch before
    it.  NULL stands for launches without a channel and orders without a launch.  ``paid`` has an ``order_id`` per payment.
    """
    order = FIRST_LAUNCH_ORDER[:FIRST_LAUNCH_ORDER.index("ch") + 1]
    firsts = launches.groupBy("mid", F.col("log_date").alias("day")).agg(F.min(F.struct(*order))["ch"].alias("ch"))
    new = F.col("day") == F.min("day").over(Window.partitionBy("mid"))
    devices = firsts.select("day", "ch", F.lit(1).alias("dau"), new.cast("int").alias("new_devices"))
    payments = paid.select(F.col("order_id").alias("id"), F.lit(1).alias("paid_orders")).distinct()
    sold = order_attribution(orders, launches).join(payments, "id", "left").select(
        F.col("create_date").alias("day"), "ch", F.lit(1).alias("orders"), "total_amount", "paid_orders")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)

    return devices.unionByName(sold, allowMissingColumns=True).groupBy("day", "ch").agg(
        total("dau"), total("new_devices"), total("orders"), F.sum("total_amount").cast("double").alias("order_amount"),
        total("paid_orders"))


def order_attribution(orders: DataFrame, launches: DataFrame) -> DataFrame:
    """Each order with its buyer's last launch at or before its creation time.

    Launches and orders are stacked, so each input is read once. A first window looks within each buyer's day. Only
    the last event of a day and orders that found no launch in theirs then meet in a window over the buyer's days; a
    buyer with very many launches or orders is thus split by day. Launches of one millisecond go by ``msg_offset``.
    """
    at = text_ms("create_time")
    known = (F.length("user_id") > 0) & at.isNotNull()
    asked = orders.select(
        F.when(known, F.col("user_id")).alias("who"),
        F.when(known, utc_day_number(at)).otherwise(F.pmod(F.hash("id"), F.lit(SPREAD))).alias("day"),
        at.alias("at"), F.lit(AFTER_LAUNCHES).alias("msg_offset"), F.struct(*ORDER_FIELDS).alias("order"))
    seen = launches.where(F.length("uid") > 0).select(
        F.col("uid").alias("who"), utc_day_number("ts").alias("day"), F.col("ts").alias("at"), "msg_offset",
        F.struct(*LAUNCH_FIELDS, F.col("ts").alias("launch_ts")).alias("launch"))
    events = seen.unionByName(asked, allowMissingColumns=True)

    within = Window.partitionBy("who", "day").orderBy("at", "msg_offset")
    latest = F.last("launch", ignorenulls=True)
    so_far = (Window.unboundedPreceding, Window.currentRow)
    found = events.select("who", "day", "at", "msg_offset", "order", latest.over(within.rowsBetween(*so_far)).alias("launch"),
                          F.lead(F.lit(1)).over(within).isNull().alias("closes_day"))
    settled = F.col("who").isNull() | (F.col("launch").isNotNull() & ~F.col("closes_day"))
    across = (Window.partitionBy("who", F.when(settled, F.col("day"))).orderBy("at", "msg_offset").rowsBetween(*so_far))
    return (found.where(F.col("order").isNotNull() | F.col("closes_day"))
            .select("order", latest.over(across).alias("launch")).where(F.col("order").isNotNull())
            .select("order.*", "launch.*"))
