"""The live summary table: hourly values per metric and day.

Stream jobs call ``refresh`` after each micro-batch with the days it touched;
the values are recomputed from the stored table, never from the raw stream,
and only those days' partitions are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import activity, revenue
from shopstream.sources import tables

SUMMARY_SCHEMA = "hour STRING, value DOUBLE, metric STRING, day STRING"


def refresh_dau(spark: SparkSession, active: DataFrame, days: list, summary: str) -> None:
    """Recompute devices by hour of first launch for ``days`` of the active table."""
    if not days:
        return
    hourly = activity.dau_hourly(active.where(F.col("log_date").isin(days)))
    out = hourly.select(F.col("log_hour").alias("hour"), F.col("dau").cast("double").alias("value"),
                        F.col("log_date").alias("day"))
    tables.overwrite_partitions(spark, out, f"{summary}/metric=dau", "day")


def refresh_revenue(spark: SparkSession, orders: DataFrame, days: list, summary: str) -> None:
    """Recompute revenue by creation hour for ``days`` of the order table."""
    if not days:
        return
    hourly = revenue.gmv_hourly(orders.where(F.col("create_date").isin(days)))
    out = hourly.select(F.col("create_hour").alias("hour"), F.col("order_amount").alias("value"),
                        F.col("create_date").alias("day"))
    tables.overwrite_partitions(spark, out, f"{summary}/metric=order_amount", "day")


def read_summary(spark: SparkSession, summary: str) -> DataFrame:
    return tables.read_table(spark, summary, SUMMARY_SCHEMA).select("metric", "day", "hour", "value")
