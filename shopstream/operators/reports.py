"""Dashboard reports: headline tiles, today against yesterday by hour, day over
day, the daily history row and one refresh of the dashboard.

Each report reads its expensive inputs (the active-device table, the order
table) once: pairing a day with the day before is done by emitting every value
twice, under its own day and under the next day, and grouping, rather than by
joining a result with itself, which would compute it twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.activity import dau_hourly, device_days, device_hours
from shopstream.operators.revenue import gmv_by_day, gmv_hourly

METRICS = ("dau", "new_mid", "order_amount")
HOURLY_METRICS = ("dau", "order_amount")
# tile labels shown on the dashboard, in display order:
# daily active devices, new devices, order revenue
TILE_NAMES = {"dau": "新增日活", "new_mid": "新增设备", "order_amount": "新增交易额"}
ZERO_WHEN_MISSING = ("dau", "new_mid")


def hourly_series(active: DataFrame | None, orders: DataFrame | None) -> DataFrame:
    """Hourly values as ``(metric, day, hour, value)``: devices by hour of first
    launch, and revenue by creation hour."""
    parts = []
    if active is not None:
        parts.append(dau_hourly(active).select(F.lit("dau").alias("metric"), F.col("log_date").alias("day"),
                                               F.col("log_hour").alias("hour"),
                                               F.col("dau").cast("double").alias("value")))
    if orders is not None:
        parts.append(gmv_hourly(orders).select(F.lit("order_amount").alias("metric"),
                                               F.col("create_date").alias("day"),
                                               F.col("create_hour").alias("hour"),
                                               F.col("order_amount").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _next_day(day: Column) -> Column:
    return F.date_add(F.try_to_date(day, "yyyy-MM-dd"), 1).cast("string")


def _own_and_next_day(df: DataFrame, day_col: str) -> DataFrame:
    """Each row twice: under its day (``_own`` true) and under the next day."""
    both = F.explode(F.array(F.struct(F.col(day_col).alias("_d"), F.lit(True).alias("_own")),
                             F.struct(_next_day(F.col(day_col)).alias("_d"), F.lit(False).alias("_own"))))
    return df.select("*", both.alias("_x")).where(F.col("_x._d").isNotNull())


def hourly_comparison(series: DataFrame, metric: str | None = None) -> DataFrame:
    """Each hour of a day beside the same hour of the day before.

    For each day with a value, hours where that day or the day before has one;
    absent values stay NULL.  ``metric`` limits the output to one metric, and
    an unknown metric yields no rows.
    """
    if metric is not None:
        series = series.where(F.col("metric") == metric) if metric in HOURLY_METRICS \
            else series.where(F.lit(False))
    doubled = _own_and_next_day(series, "day")
    # per metric and day at most 48 values (24 own hours, 24 of the day before)
    per_day = doubled.groupBy("metric", F.col("_x._d").alias("day")).agg(F.collect_list(
        F.struct("hour", F.col("_x._own").alias("own"), "value")).alias("vals"))
    per_day = per_day.where(F.exists("vals", lambda v: v["own"]))
    rows = per_day.select("metric", "day", "vals",
                          F.explode(F.array_distinct(F.transform("vals", lambda v: v["hour"]))).alias("hour"))

    def pick(own: bool) -> Column:
        match = F.filter("vals", lambda v: (v["hour"] == F.col("hour")) & (v["own"] == F.lit(own)))
        return F.try_element_at(match, F.lit(1))["value"].cast("double")

    return rows.select("metric", "day", "hour", pick(True).alias("today"), pick(False).alias("yesterday"))


def _hour_map(hour: Column, value: Column) -> Column:
    entries = F.collect_list(F.when(value.isNotNull() & hour.isNotNull(),
                                    F.struct(hour.alias("key"), value.alias("value"))))
    return F.map_from_entries(F.array_sort(entries))


def hourly_payload(comparison: DataFrame) -> DataFrame:
    """Fold comparison rows into ``{"yesterday": {HH: v}, "today": {HH: v}}``.

    A group holds at most 24 hours, so collecting it is bounded.
    """
    return comparison.groupBy("metric", "day").agg(F.to_json(F.struct(
        _hour_map(F.col("hour"), F.col("yesterday")).alias("yesterday"),
        _hour_map(F.col("hour"), F.col("today")).alias("today"))).alias("payload"))


def daily_metrics(active: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day (every launch day and order day): ``dau``, ``new_devices``,
    ``orders`` and ``order_amount``, each side read once."""
    devices = device_days(active).withColumnRenamed("log_date", "day")
    revenue = gmv_by_day(orders).withColumnRenamed("create_date", "day")
    return devices.join(revenue, "day", "full")


def _tile(pos: int, metric: str, value: Column) -> Column:
    return F.struct(F.lit(pos).alias("pos"), F.lit(metric).alias("id"),
                    F.lit(TILE_NAMES[metric]).alias("name"), value.cast("double").alias("value"))


def _tiles(dau: Column, new: Column, amount: Column) -> Column:
    return F.array(_tile(1, "dau", F.coalesce(dau, F.lit(0))),
                   _tile(2, "new_mid", F.coalesce(new, F.lit(0))),
                   _tile(3, "order_amount", amount))


def kpi_summary(active: DataFrame, orders: DataFrame) -> DataFrame:
    """Three headline rows per day: devices, new devices, revenue (NULL when none)."""
    wide = daily_metrics(active, orders)
    tiles = F.explode(_tiles(F.col("dau"), F.col("new_devices"), F.col("order_amount")))
    return wide.select("day", tiles.alias("t")).select("day", "t.pos", "t.id", "t.name", "t.value")


def metrics_history(active_with_launches: DataFrame, orders: DataFrame) -> DataFrame:
    """One report row per day: devices, new devices, raw launches, orders, revenue.

    ``active_with_launches`` is the active-device table with each device-day's
    ``launches`` (see ``launches.first_hours_with_counts``), so the launch log
    is parsed once for both figures.
    """
    devices = device_days(active_with_launches, ["launches"]).withColumnRenamed("log_date", "day")
    revenue = gmv_by_day(orders).withColumnRenamed("create_date", "day")
    out = devices.join(revenue, "day", "full")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select("day", zero("dau"), zero("new_devices"), zero("launches"), zero("orders"),
                      F.col("order_amount").cast("double").alias("order_amount"))


def day_over_day(active: DataFrame, orders: DataFrame) -> DataFrame:
    """Percent change of each headline metric on the calendar day before.

    Each metric runs over a gap-free calendar from its first to its last day
    (a missing day is 0 for device counts, NULL for revenue).  A metric's daily
    values fold into one map per metric, whose size is the number of days with
    data (bounded by the calendar, not by the data volume); the calendar then
    unfolds from it with each day's value and the value of the day before.
    """
    wide = daily_metrics(active, orders).withColumn("d", F.try_to_date("day", "yyyy-MM-dd"))
    values = F.explode(F.array(
        F.struct(F.lit("dau").alias("metric"), F.col("dau").cast("double").alias("value"),
                 F.col("dau").isNotNull().alias("present")),
        F.struct(F.lit("new_mid").alias("metric"), F.col("new_devices").cast("double").alias("value"),
                 F.col("new_devices").isNotNull().alias("present")),
        F.struct(F.lit("order_amount").alias("metric"), F.col("order_amount").alias("value"),
                 F.col("orders").isNotNull().alias("present"))))
    daily = (wide.where(F.col("d").isNotNull()).select("d", values.alias("v"))
             .where(F.col("v.present")).select("v.metric", "d", "v.value"))
    per_metric = daily.groupBy("metric").agg(
        F.min("d").alias("lo"), F.max("d").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("d", "value"))).alias("m"))
    cal = per_metric.select("metric", "lo", "m", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY")))
                            .alias("d"))
    zero = F.col("metric").isin(*ZERO_WHEN_MISSING)

    def value_on(d: Column) -> Column:
        v = F.element_at("m", d)
        return F.when(zero, F.coalesce(v, F.lit(0.0))).otherwise(v)

    prev = F.when(F.col("d") > F.col("lo"), value_on(F.date_sub("d", 1)))
    out = cal.select("metric", F.col("d").cast("string").alias("day"), value_on(F.col("d")).alias("value"),
                     prev.alias("prev"))
    pct = F.when(F.col("prev") != 0, F.lit(100.0) * (F.col("value") - F.col("prev")) / F.col("prev"))
    return out.select("metric", "day", "value", "prev", pct.alias("pct"))


def hours_with_new_devices(active: DataFrame, first_days: DataFrame) -> DataFrame:
    """``device_hours`` out of stored tables: new devices come from their recorded first days, as a row per day without
    an hour.  A filter on the day prunes both tables, so no history is read."""
    new = first_days.groupBy(F.col("first_day").alias("log_date")).agg(F.count("*").alias("new"))
    return (dau_hourly(active).withColumn("new", F.lit(0).cast("bigint"))
            .unionByName(new.select("log_date", F.lit(None).cast("string").alias("log_hour"),
                                    F.lit(0).cast("bigint").alias("dau"), "new")))


def dashboard_refresh(active: DataFrame, orders: DataFrame, day: str, first_days: DataFrame | None = None) -> DataFrame:
    """One refresh for ``day``: a ``total`` panel (JSON array of the three tiles)
    and ``dau`` / ``order_amount`` panels (JSON of yesterday's and today's hourly
    maps).

    Hourly device and revenue figures of the day and the day before are stacked
    and folded by one global aggregation, so each table is read once; the
    order table is filtered to the two days (partition pruning when stored).
    The device side needs the whole history to tell new devices, unless
    ``first_days`` holds each device's first active day.
    """
    yday = F.date_sub(F.to_date(F.lit(day)), 1).cast("string")
    hours = device_hours(active) if first_days is None else hours_with_new_devices(active, first_days)
    devices = hours.where((F.col("log_date") == day) | (F.col("log_date") == yday)).select(
        F.lit("dau").alias("metric"), F.col("log_date").alias("day"), F.col("log_hour").alias("hour"),
        F.col("dau").cast("double").alias("value"), F.col("new").cast("double").alias("new"),
        F.lit(None).cast("decimal(38,2)").alias("amount"))
    two_days = orders.where((F.col("create_date") == day) | (F.col("create_date") == yday))
    revenue = two_days.groupBy("create_date", "create_hour").agg(F.sum("total_amount").alias("amount")).select(
        F.lit("order_amount").alias("metric"), F.col("create_date").alias("day"),
        F.col("create_hour").alias("hour"), F.col("amount").cast("double").alias("value"),
        F.lit(None).cast("double").alias("new"), F.col("amount").cast("decimal(38,2)").alias("amount"))
    rows = devices.unionByName(revenue)

    def is_(metric: str, on: Column) -> Column:
        return (F.col("metric") == metric) & (F.col("day") == on)

    def hour_map(metric: str, on: Column) -> Column:
        return _hour_map(F.when(is_(metric, on), F.col("hour")), F.when(is_(metric, on), F.col("value")))

    today = F.lit(day)
    folded = rows.agg(
        F.coalesce(F.sum(F.when(is_("dau", today), F.col("value"))), F.lit(0.0)).alias("dau"),
        F.coalesce(F.sum(F.when(is_("dau", today), F.col("new"))), F.lit(0.0)).alias("new_mid"),
        F.sum(F.when(is_("order_amount", today), F.col("amount"))).cast("double").alias("order_amount"),
        hour_map("dau", yday).alias("dau_y"), hour_map("dau", today).alias("dau_t"),
        hour_map("order_amount", yday).alias("gmv_y"), hour_map("order_amount", today).alias("gmv_t"))
    tiles = F.transform(_tiles(F.col("dau"), F.col("new_mid"), F.col("order_amount")),
                        lambda t: F.struct(t["id"], t["name"], t["value"]))
    panels = F.explode(F.array(
        F.struct(F.lit("total").alias("panel"),
                 F.to_json(tiles, {"ignoreNullFields": "false"}).alias("payload")),
        F.struct(F.lit("dau").alias("panel"),
                 F.to_json(F.struct(F.col("dau_y").alias("yesterday"), F.col("dau_t").alias("today")))
                 .alias("payload")),
        F.struct(F.lit("order_amount").alias("panel"),
                 F.to_json(F.struct(F.col("gmv_y").alias("yesterday"), F.col("gmv_t").alias("today")))
                 .alias("payload"))))
    return folded.select(panels.alias("p")).select("p.panel", "p.payload")
