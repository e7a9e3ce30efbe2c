"""Active-device metrics over launches and the active-device table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.calendar import hours_of_day, local_day
from shopstream.operators.launches import FIRST_LAUNCH_ORDER

# log2 of the sketch's register count: relative standard error about 0.8%, so
# a 5% bound is six standard errors away; small groups stay exact lists
SKETCH_LG_K = 14


def dau_by_day(active: DataFrame) -> DataFrame:
    """Devices per day: the row count of the active-device table by ``log_date``."""
    return active.groupBy("log_date").agg(F.count("*").alias("dau"))


def dau_hourly(active: DataFrame) -> DataFrame:
    """Devices per day by the hour of their first launch; empty hours absent."""
    return active.groupBy("log_date", "log_hour").agg(F.count("*").alias("dau"))


def fill_hours(hourly: DataFrame, value_col: str = "dau") -> DataFrame:
    """Align an hourly series to all 24 hours of each day, missing hours as 0.

    Each day's hours (at most 24) fold into a map, which then unfolds over the
    fixed list of hours: one pass, no join against a spine.
    """
    by_day = hourly.groupBy("log_date").agg(
        F.map_from_entries(F.collect_list(F.struct("log_hour", value_col))).alias("_m"))
    hours = F.array(*[F.lit(h) for h in hours_of_day()])
    out = by_day.select("log_date", "_m", F.explode(hours).alias("log_hour"))
    return out.select("log_date", "log_hour",
                      F.coalesce(F.element_at("_m", F.col("log_hour")), F.lit(0)).cast("bigint").alias(value_col))


def cumulative_dau(filled: DataFrame) -> DataFrame:
    """Running device count through the hours of each day."""
    w = (Window.partitionBy("log_date").orderBy("log_hour")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select("log_date", "log_hour", F.sum("dau").over(w).cast("bigint").alias("dau_so_far"))


def launch_count(launches: DataFrame) -> DataFrame:
    """Valid launch messages per day, before any dedup (one per message)."""
    return launches.groupBy("log_date").agg(F.count_distinct("msg_offset").alias("launches"))


def hourly_active(launches: DataFrame) -> DataFrame:
    """Distinct devices per hour; a device counts in every hour it launched."""
    per_hour = launches.select("log_date", "log_hour", "mid").distinct()
    return per_hour.groupBy("log_date", "log_hour").agg(F.count("*").alias("devices"))


def device_hours(active: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """Per day and hour of first launch: devices (``dau``) and, of those, devices
    on their first recorded day (``new``).  ``sums`` names counts per device-day to add up beside them.

    A device's first day comes from a window over its own rows, at most one per
    day, so even the busiest device is a short partition; one pass then feeds
    every daily and hourly device figure.
    """
    first_day = F.min("log_date").over(Window.partitionBy("mid"))
    flagged = active.select("log_date", "log_hour", (F.col("log_date") == first_day).alias("_new"), *sums)
    return flagged.groupBy("log_date", "log_hour").agg(
        F.count("*").alias("dau"), F.sum(F.col("_new").cast("int")).cast("bigint").alias("new"),
        *[F.sum(c).cast("bigint").alias(c) for c in sums])


def device_days(active: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """Per active day: ``dau`` and ``new_devices``, and the sums of ``device_hours``."""
    return device_hours(active, sums).groupBy("log_date").agg(
        *[F.sum(c).cast("bigint").alias(name) for c, name in (("dau", "dau"), ("new", "new_devices"), *zip(sums, sums, strict=True))])


def new_devices(active: DataFrame) -> DataFrame:
    """Devices whose first active day is each day; every active day appears."""
    return device_days(active).select("log_date", "new_devices")


def earlier_launches(firsts: DataFrame, stored: DataFrame) -> DataFrame:
    """First launches that the active-device table lacks, or that are earlier than its own for that device and day.

    ``old_hour`` is the hour that the table has for the device now, NULL for a new one.
    """
    order = F.struct(*FIRST_LAUNCH_ORDER)
    known = stored.select("mid", "log_date", order.alias("_known"), F.col("log_hour").alias("old_hour"))
    found = firsts.withColumn("_own", order).join(known, ["mid", "log_date"], "left")
    return found.where(F.col("_known").isNull() | (F.col("_own") < F.col("_known"))).drop("_own", "_known")


def corrected_hours(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Hourly device figures that change once the rows of ``earlier_launches`` are stored, before and after it."""
    def count(rows: DataFrame, hour: str, before: int, change: int) -> DataFrame:
        return rows.select("log_date", F.col(hour).alias("log_hour"), F.lit(before).alias("before"), F.lit(change).alias("change"))

    counts = (count(stored, "log_hour", 1, 0).unionByName(count(changed, "log_hour", 0, 1))
              .unionByName(count(changed.where("old_hour IS NOT NULL"), "old_hour", 0, -1)))
    sums = counts.groupBy("log_date", "log_hour").agg(F.sum("before").alias("dau_before"), F.sum("change").alias("_change"))
    return sums.where("_change <> 0").select("log_date", "log_hour", "dau_before",
                                             (F.col("dau_before") + F.col("_change")).alias("dau_after"))


def first_days(launches: DataFrame) -> DataFrame:
    """Each device's first active day."""
    return launches.groupBy("mid").agg(F.min("log_date").alias("first_day"))


def new_devices_of(first_days: DataFrame) -> DataFrame:
    """New devices per day from stored first days alone; days without any are absent."""
    return first_days.groupBy(F.col("first_day").alias("log_date")).agg(F.count("*").alias("new_devices"))


def device_retention(active: DataFrame) -> DataFrame:
    """Of each day's new devices, how many are active so many days later.

    The first day comes from a window over a device's own days; the cohort's size is the count at day 0.
    """
    first_day = F.min("log_date").over(Window.partitionBy("mid"))
    number = F.datediff(F.to_date("log_date"), F.to_date("first_day"))
    counts = (active.select("log_date", first_day.alias("first_day")).groupBy("first_day", number.alias("day_number"))
              .agg(F.count("*").alias("devices")))
    cohort = F.max(F.when(F.col("day_number") == 0, F.col("devices"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort", cohort).withColumn("pct", F.lit(100.0) * F.col("devices") / F.col("cohort"))


def _distinct_estimate(mid, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(mid, lg_k)).cast("double")


def approx_dau_by_day(launches: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct devices per day from a mergeable HLL sketch, in one pass with
    no dedup: each task sketches its rows, and sketches merge after the shuffle.
    Small days are counted exactly by the sketch's list mode."""
    return launches.groupBy("log_date").agg(_distinct_estimate(F.col("mid"), lg_k).alias("dau_estimate"))


def approx_hourly_active(launches: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct devices per day and hour from a mergeable HLL sketch."""
    return launches.groupBy("log_date", "log_hour").agg(
        _distinct_estimate(F.col("mid"), lg_k).alias("devices_estimate"))


def dau_by_local_day(launches: DataFrame, tz: str = "Asia/Shanghai") -> DataFrame:
    """Distinct devices per calendar day of the zone ``tz``."""
    pairs = launches.select(local_day("ts", tz).alias("local_date"), "mid").distinct()
    return pairs.groupBy("local_date").agg(F.count("*").alias("dau"))
