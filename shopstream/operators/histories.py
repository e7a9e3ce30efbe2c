"""What the change log says about the past: order statuses at the end of each day, and buyers' earlier profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.calendar import parse_day, utc_day
from shopstream.functions.values import field, integer, money
from shopstream.operators.changes import records_of

PROFILE = ["user_level", "birthday", "gender"]
HISTORY_SCHEMA = ("user_id STRING, version INT, user_level INT, birthday DATE, gender STRING, valid_from TIMESTAMP, "
                  "valid_to TIMESTAMP")


def _entry_day() -> Column:
    return utc_day(F.unix_millis(F.col("execute_time").cast("timestamp")))


def order_backlog(records: DataFrame) -> DataFrame:
    """Orders in each status at the end of each day, and their amount.

    ``records`` carry their entry's ``execute_time``.  An order counts from its first record on, under the status of its
    newest record so far.  Only changes of status or amount are added up, so an order costs a row per day that it changes,
    not one per day that it exists.  Running totals per status then hold until the next day with a change.
    """
    r = F.col("record")
    own = records_of(records, "order_info", ["INSERT", "UPDATE"]).where(F.length(field(r, "id")) > 0)
    state = F.struct("seq", "pos", field(r, "order_status").alias("status"), money(field(r, "total_amount")).alias("amount"))
    daily = own.groupBy(field(r, "id").alias("id"), _entry_day().alias("day")).agg(F.max(state).alias("_s"))

    by_day = Window.partitionBy("id").orderBy("day")
    newest = daily.select("id", "day", F.max("_s").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("_s"))
    moved = newest.select("day", "_s", F.lag("_s").over(by_day).alias("_old"))

    def change(s: str, sign: int) -> Column:
        amount = F.col(f"{s}.amount")
        return F.when(F.col(s).isNotNull(), F.struct(
            F.col(f"{s}.status").alias("order_status"), F.lit(sign).alias("orders"),
            F.when(amount.isNotNull(), sign).otherwise(0).alias("priced"), (amount * sign).alias("amount")))

    changes = moved.select("day", F.explode(F.array(change("_s", 1), change("_old", -1))).alias("c")).where("c IS NOT NULL")
    sums = changes.groupBy("c.order_status", "day").agg(*[F.sum(f"c.{c}").alias(c) for c in ("orders", "priced", "amount")])

    by_status = Window.partitionBy("order_status").orderBy("day")
    so_far = by_status.rowsBetween(Window.unboundedPreceding, 0)
    totals = sums.select("order_status", "day", F.lead("day").over(by_status).alias("_until"),
                         *[F.sum(c).over(so_far).alias(c) for c in ("orders", "priced")],
                         F.sum(F.coalesce("amount", F.lit(0))).over(so_far).alias("amount"))
    # all days with a record: as many as the calendar has
    days = daily.agg(F.collect_set("day").alias("d")).scalar()
    lasting = F.filter("_days", lambda d: (d >= F.col("day")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    return totals.where("orders > 0").withColumn("_days", days).select(
        F.explode(lasting).alias("day"), "order_status", "orders",
        F.when(F.col("priced") > 0, F.col("amount").cast("double")).alias("order_amount"))


def buyer_history(records: DataFrame) -> DataFrame:
    """Every version of each buyer's level, birthday and gender, with the time it held.

    ``records`` carry their entry's ``execute_time``.  A version is a run of records, by ``(seq, pos)``, that agree in all
    three; a return to earlier values opens a new one.
    """
    r = F.col("record")
    own = records_of(records, "user_info", ["INSERT", "UPDATE"]).where(F.length(field(r, "id")) > 0).select(
        field(r, "id").alias("user_id"), "seq", "pos", F.col("execute_time").cast("timestamp").alias("valid_from"),
        integer(field(r, "user_level"), "int").alias("user_level"), parse_day(field(r, "birthday")).alias("birthday"),
        field(r, "gender").alias("gender"))
    order = Window.partitionBy("user_id").orderBy("seq", "pos")
    values = F.struct(*PROFILE)
    begins = own.withColumn("_before", F.lag(values).over(order)).where(~values.eqNullSafe(F.col("_before")))
    return begins.select("user_id", F.row_number().over(order).alias("version"), *PROFILE, "valid_from",
                         F.lead("valid_from").over(order).alias("valid_to"))
