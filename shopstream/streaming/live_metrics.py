"""Live hourly metrics: both table streams, each refreshing the summary table
for the days its micro-batch touched."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.changes import REVENUE_COLUMNS
from shopstream.plans.jobs import read_first_hours, read_orders
from shopstream.streaming import summary
from shopstream.streaming.dau import dau_stream_job
from shopstream.streaming.orders import order_stream_job


def live_metrics_job(spark: SparkSession, launch_source: str | None, change_log_source: str, root: str,
                     *, kafka: dict[str, str] | None = None, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the active-device and order streams under ``root`` with summary
    refreshes; the summary table is ``root/summary``."""
    active_table, orders_table, summary_table = f"{root}/active_devices", f"{root}/orders", f"{root}/summary"

    def after_launches(s: SparkSession, days: list) -> None:
        summary.refresh_dau(s, read_first_hours(s, active_table), days, summary_table)

    def after_orders(s: SparkSession, days: list) -> None:
        summary.refresh_revenue(s, read_orders(s, orders_table, REVENUE_COLUMNS), days, summary_table)

    return [*dau_stream_job(spark, launch_source, active_table, f"{root}/launch_rejects", f"{root}/_checkpoints",
                            late=f"{root}/late_launches", kafka=kafka, trigger=trigger, max_files_per_trigger=max_files_per_trigger,
                            after_batch=after_launches),
            *order_stream_job(spark, change_log_source, orders_table, f"{root}/order_rejects",
                              f"{root}/_checkpoints", trigger=trigger,
                              max_files_per_trigger=max_files_per_trigger, after_batch=after_orders)]
