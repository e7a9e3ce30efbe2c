"""App launch messages: parsing, rejects, first launch per device-day, seen sets.

A launch message's value is a JSON object with ``mid`` (device), ``uid``,
``appid``, ``area``, ``os``, ``ch`` (channel), ``type``, ``vs`` (version) and
``ts`` (epoch milliseconds).  The JSON is parsed once with an explicit schema;
``mid`` and ``ts`` are read as VARIANT so a JSON string can be told from a
number. The text is parsed as the first member of an array whose second member
is a fixed mark.  Only an object and nothing else leaves the mark in its place,
so text after the object, or a second one, makes the message invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.calendar import FIRST_MS, LAST_MS, MS_PER_DAY, utc_day, utc_day_start_ms, utc_hour

TEXT_FIELDS = ["uid", "appid", "area", "os", "ch", "type", "vs"]
LAUNCH_COLUMNS = ["mid", *TEXT_FIELDS, "ts", "log_date", "log_hour"]
PARSED_COLUMNS = ["msg_offset", *LAUNCH_COLUMNS]
# a launch's row order: earliest ts, then the text fields, NULL lowest
FIRST_LAUNCH_ORDER = ["ts", *TEXT_FIELDS]

LAUNCH_JSON_SCHEMA = ("mid VARIANT, uid STRING, appid STRING, area STRING, os STRING, ch STRING, "
                      "type STRING, vs STRING, ts VARIANT")
LAUNCH_TABLE_SCHEMA = ("mid STRING, uid STRING, appid STRING, area STRING, os STRING, ch STRING, "
                       "type STRING, vs STRING, ts BIGINT, log_hour STRING, log_date STRING")
PARSED_SCHEMA = ("msg_offset BIGINT, mid STRING, uid STRING, appid STRING, area STRING, os STRING, "
                 "ch STRING, type STRING, vs STRING, ts BIGINT, log_date STRING, log_hour STRING")
REJECT_REASONS = ["bad_json", "no_mid", "bad_ts", "future_ts"]

# a ts is usable up to one day after the broker received the message
FUTURE_SLACK_MS = MS_PER_DAY
# an object from the first character that is not white space to the last
_OBJECT = r"(?s)^\s*\{.*\}\s*\z"
# what follows the message's text in the array
_LAST = "message_ends_here"
_MARK = f',{{"{_LAST}":true}}]'
_INTEGRAL_DECIMAL = r"^DECIMAL\(\d+,0\)$"


def _is_integer_ts(ts_type: Column, ts_text: Column) -> Column:
    # A decimal without a fraction may have been written with one, as in 1.0: the text tells.
    written = F.get_json_object("value", "$.ts")
    return ((ts_type == "BIGINT") | (ts_type.rlike(_INTEGRAL_DECIMAL) & written.rlike(r"^-?[0-9]+\z"))
            | ((ts_type == "STRING") & ts_text.rlike(r"^[0-9]+\z")))


def classify_launches(msgs: DataFrame) -> DataFrame:
    """Parse every message and name the first failed check, if any.

    Output columns: the message columns, the parsed fields, ``ts`` as BIGINT
    and ``reason`` (NULL for a valid launch).  Stateless, so it serves the batch
    backfill and the stream alike.
    """
    found = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit(_MARK)), f"ARRAY<STRUCT<{LAUNCH_JSON_SCHEMA}, {_LAST} BOOLEAN>>",
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The parsed struct and the checked fields each come out of a one-element
    # generator: filters on the checks stay above it instead of being pushed down
    # with the JSON parse and the checks copied into every predicate, so each
    # message is parsed and checked once.
    parsed = msgs.select("*", F.explode(F.array(found)).alias("_found")).select(
        "*", F.when((F.size("_found") == 2) & F.get("_found", F.lit(1))[_LAST] & F.col("value").rlike(_OBJECT),
                    F.get("_found", F.lit(0))).alias("_j"))
    typed = parsed.select(
        "*", F.when(F.schema_of_variant(F.col("_j.mid")) == "STRING", F.try_variant_get(F.col("_j.mid"), "$", "string")).alias("_mid"),
        F.schema_of_variant(F.col("_j.ts")).alias("_ts_type"), F.try_variant_get(F.col("_j.ts"), "$", "string").alias("_ts_text"))
    typed = typed.withColumn("_ts", F.col("_ts_text").try_cast("decimal(38,0)"))
    ts_num = F.col("_ts")
    limit_ms = (F.unix_millis(F.col("msg_time").cast("timestamp")) + F.lit(FUTURE_SLACK_MS))
    reason = (F.when(F.col("value").isNull() | F.col("_j").isNull(), F.lit("bad_json"))
              .when(F.coalesce(F.length("_mid"), F.lit(0)) == 0, F.lit("no_mid"))
              .when(~F.coalesce(_is_integer_ts(F.col("_ts_type"), F.col("_ts_text")), F.lit(False))
                    | F.coalesce(ts_num < FIRST_MS, F.lit(False)), F.lit("bad_ts"))
              .when(F.coalesce(ts_num > limit_ms, F.lit(True)), F.lit("future_ts")))
    checked = F.struct(F.col("_mid").alias("mid"), F.when(ts_num.between(FIRST_MS, LAST_MS), ts_num.cast("bigint")).alias("ts"),
                       reason.alias("reason"))
    out = typed.select("msg_offset", "msg_partition", "msg_time", "value", "_j", F.explode(F.array(checked)).alias("_c")).select(
        "msg_offset", "msg_partition", "msg_time", "value", "_c.mid", *[F.col(f"_j.{c}").alias(c) for c in TEXT_FIELDS],
        "_c.ts", "_c.reason")
    return out.withColumn("log_date", utc_day("ts")).withColumn("log_hour", utc_hour("ts"))


def one_per_message(df: DataFrame) -> DataFrame:
    """Rows landed twice share a ``msg_offset``; keep one row per message.

    Copies are rare, so combining them before the shuffle would sort every task's whole rows for nothing: rows are
    dealt by message first and sorted once.
    """
    return df.repartition("msg_offset").dropDuplicates(["msg_offset"])


def valid_launches(msgs: DataFrame, *, per_message: bool = True) -> DataFrame:
    """Typed launches of valid messages, replays at other offsets included.

    Columns: ``msg_offset``, the launch fields, ``log_date``, ``log_hour`` and
    ``msg_time`` (kept for lateness rules; callers select what they need).
    ``per_message=False`` skips the copy removal for aggregates that a copy
    cannot change (distinct devices, earliest launch), saving a shuffle.
    """
    out = classify_launches(msgs).where(F.col("reason").isNull())
    out = out.select(*PARSED_COLUMNS, "msg_time")
    return one_per_message(out) if per_message else out


def parse_launches(msgs: DataFrame) -> DataFrame:
    """One typed row per valid launch message."""
    return valid_launches(msgs).select(*PARSED_COLUMNS)


def launch_rejects(msgs: DataFrame) -> DataFrame:
    """One row per invalid message: ``msg_offset``, the unchanged ``value`` and
    the reason of the first failed check."""
    bad = classify_launches(msgs).where(F.col("reason").isNotNull())
    return one_per_message(bad.select("msg_offset", "value", "reason"))


def first_launch(launches: DataFrame) -> DataFrame:
    """The earliest launch per ``(mid, log_date)``: the active-device table.

    Ties on ``ts`` go to the smallest ``uid``, then ``appid`` ... ``vs``, as
    text with NULL smallest.  Replays and copies cannot change the winner.
    """
    rows = launches.select(*LAUNCH_COLUMNS)
    packed = F.struct(*[F.col(c) for c in FIRST_LAUNCH_ORDER], F.col("log_hour"))
    best = rows.groupBy("mid", "log_date").agg(F.min(packed).alias("_w"))
    return best.select("mid", *[F.col(f"_w.{c}").alias(c) for c in TEXT_FIELDS],
                       F.col("_w.ts").alias("ts"), "log_date", F.col("_w.log_hour").alias("log_hour"))


def first_or_rejected(classified: DataFrame) -> DataFrame:
    """Of classified messages: ``first_launch`` of the valid ones, and each invalid one (``msg_offset``, ``value``,
    ``reason`` and its ``arrival_date``).  One aggregation for both, so the messages are parsed once."""
    bad = F.col("reason").isNotNull()
    keys = [F.when(bad, F.col("msg_offset")).alias("msg_offset"), *[F.when(~bad, F.col(c)).alias(c) for c in ("mid", "log_date")]]
    reject = F.struct("value", "reason", arrival_day().alias("arrival_date"))
    best = classified.groupBy(*keys).agg(
        F.min(F.when(~bad, F.struct(*FIRST_LAUNCH_ORDER, "log_hour"))).alias("_w"), F.min(F.when(bad, reject)).alias("_r"))
    return best.select("mid", "log_date", "_w.*", "msg_offset", "_r.*")


def arrival_day() -> Column:
    """Day on which the broker received a message."""
    return F.to_date(F.col("msg_time").cast("timestamp")).cast("string")


def first_hours(launches: DataFrame) -> DataFrame:
    """``mid``, ``log_date`` and the hour of the device's first launch that day.

    The device figures need no more of a launch, so one number per device-day is shuffled instead of the whole row.
    """
    first = launches.groupBy("mid", "log_date").agg(F.min("ts").alias("ts"))
    return first.select("mid", "log_date", utc_hour("ts").alias("log_hour"))


def first_hours_with_counts(launches: DataFrame) -> DataFrame:
    """``first_hours`` plus ``launches``: valid messages of each device-day.

    Copies of a message share its offset, so offsets are made distinct per
    device-day first; both aggregations combine partially before shuffling.
    """
    per_message = launches.groupBy("mid", "log_date", "msg_offset").agg(F.min("ts").alias("ts"))
    first = per_message.groupBy("mid", "log_date").agg(F.min("ts").alias("ts"), F.count("*").alias("launches"))
    return first.select("mid", "log_date", utc_hour("ts").alias("log_hour"), "launches")


def seen_pairs(launches: DataFrame) -> DataFrame:
    """The per-day seen set of a set of launches: distinct ``(log_date, mid)``."""
    return launches.select("log_date", "mid").distinct()


def drop_seen(logs: DataFrame, seen: DataFrame) -> DataFrame:
    """Launches whose device is not yet in the seen set of the launch's own day.

    An anti join on ``(log_date, mid)``; the planner broadcasts the seen set only
    when its measured size allows, since it grows with the active devices.
    """
    return logs.join(seen.select("log_date", "mid"), ["log_date", "mid"], "left_anti")


def record_seen(seen: DataFrame, logs: DataFrame) -> DataFrame:
    """Add the devices of a batch to the seen set under their event day."""
    return seen.select("log_date", "mid").unionByName(logs.select("log_date", "mid")).distinct()


def on_time(launches: DataFrame, lateness_ms: int = 2 * MS_PER_DAY) -> Column:
    """A launch is on time when the broker got it before its UTC day start plus
    ``lateness_ms``; later ones are left to the batch backfill."""
    return (F.unix_millis(F.col("msg_time").cast("timestamp"))
            < utc_day_start_ms(F.col("ts")) + F.lit(lateness_ms))
