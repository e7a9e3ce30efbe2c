"""Change-log entries: entry filters, routing, after-image records, JSON messages,
and the merged current state of orders and users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.calendar import is_create_time, parse_day, text_day
from shopstream.functions.values import field, integer, money

DEFAULT_ROUTES = [("order_info", "INSERT", "shop_order")]
ROUTE_SCHEMA = "table_name STRING, event_type STRING, topic STRING"


def row_changes(entries: DataFrame) -> DataFrame:
    """Row-data entries only; transaction markers and heartbeats go."""
    return entries.where(F.col("entry_type") == "ROWDATA")


def route_table(spark: SparkSession, routes: Sequence[tuple[str, str, str]] = DEFAULT_ROUTES
                ) -> DataFrame:
    """The routing rules as a small DataFrame: one row per rule."""
    return spark.createDataFrame(list(routes), ROUTE_SCHEMA)


def route_changes(entries: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per entry and route with equal ``table_name`` and ``event_type``.

    The rule table is a user-given list, so broadcasting it is bounded by
    construction.
    """
    return (entries.join(F.broadcast(routes), ["table_name", "event_type"])
            .select("seq", "table_name", "event_type", "topic", "rows"))


def _last_pair_wins(after):
    """Keep a name's last pair only; drop pairs without a name (no map key)."""
    return F.filter(after, lambda x, i: x["name"].isNotNull() & ~F.exists(
        F.slice(after, i + 2, F.greatest(F.size(after), F.lit(1))),
        lambda y: y["name"] == x["name"]))


def flatten_after_images(entries: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One record per changed row: ``seq``, ``table_name``, ``event_type``, ``pos``
    (0-based) and ``record``, a name-to-value map of its after-image.

    A repeated name keeps its later value; NULL values stay; an empty image is
    an empty map.  ``carry`` names further entry columns to keep.  Filters above
    this step move below the explode.
    """
    exploded = entries.select("seq", "table_name", "event_type", *carry,
                              F.posexplode("rows").alias("pos", "row"))
    after = F.coalesce(F.col("row.after"), F.array().cast("array<struct<name:string,value:string>>"))
    return exploded.select("seq", "table_name", "event_type", F.col("pos").cast("int").alias("pos"),
                           F.map_from_entries(_last_pair_wins(after)).alias("record"), *carry)


def encode_changes(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Each record as one flat JSON object of strings (numbers stay quoted)."""
    topic_col = F.lit(topic) if topic else F.col("topic")
    return records.select("seq", "pos", topic_col.alias("topic"), F.to_json("record").alias("value"))


def routed_records(entries: DataFrame, routes: DataFrame) -> DataFrame:
    """Records of routed entries, with their topic."""
    return flatten_after_images(route_changes(entries, routes), carry=["topic"])


def records_of(records: DataFrame, table: str, events: Sequence[str]) -> DataFrame:
    """Records of one table (exact name) and some event types."""
    return records.where((F.col("table_name") == table) & F.col("event_type").isin(list(events)))


ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
                "payment_way", "user_id", "img_url", "total_amount", "expire_time",
                "delivery_address", "create_time", "operate_time", "tracking_no",
                "parent_order_id", "out_trade_no", "trade_body"]
ORDER_COLUMNS = [*ORDER_FIELDS, "create_date", "create_hour"]
# what revenue figures need of an order
REVENUE_COLUMNS = ["total_amount", "create_date", "create_hour"]
ORDER_TABLE_SCHEMA = ("seq BIGINT, pos INT, " + ", ".join(
    f"{c} {'DECIMAL(18,2)' if c == 'total_amount' else 'STRING'}" for c in ORDER_FIELDS)
    + ", create_hour STRING, create_date STRING")
ORDER_REJECT_SCHEMA = "seq BIGINT, pos INT, id STRING, create_time STRING, reason STRING"


def classify_orders(records: DataFrame) -> DataFrame:
    """Typed order rows of ``order_info`` INSERT records, with ``reason`` NULL
    when valid, ``no_id`` or ``bad_create_time`` otherwise."""
    r = F.col("record")
    typed = records.select("seq", "pos", *[
        (money(field(r, c)) if c == "total_amount" else field(r, c)).alias(c) for c in ORDER_FIELDS])
    reason = (F.when(F.coalesce(F.length("id"), F.lit(0)) == 0, F.lit("no_id"))
              .when(~is_create_time("create_time"), F.lit("bad_create_time")))
    return (typed.withColumn("create_date", text_day("create_time"))
            .withColumn("create_hour", F.substring("create_time", 12, 2))
            .withColumn("reason", reason))


def order_inserts(records: DataFrame) -> DataFrame:
    """Order records: ``order_info`` INSERT records."""
    return records_of(records, "order_info", ["INSERT"])


def parse_orders(records: DataFrame) -> DataFrame:
    """Valid inserted orders (replays included) with creation day and hour."""
    c = classify_orders(order_inserts(records))
    return c.where(F.col("reason").isNull()).select("seq", "pos", *ORDER_COLUMNS)


def order_rejects(records: DataFrame) -> DataFrame:
    """Inserted order records without an id or a full creation time."""
    c = classify_orders(order_inserts(records))
    return c.where(F.col("reason").isNotNull()).select("seq", "pos", "id", "create_time", "reason")


def latest_fields(records: DataFrame, fields: Sequence[str], key_col: str = "id") -> DataFrame:
    """Per non-empty record id (as ``key_col``): the fields of the record with the largest ``(seq, pos)``, its
    ``last_seq`` and the number of records (``changes``).

    Only the named fields are shuffled, and partial aggregation keeps hot keys map-side.
    """
    values = F.struct(*[field("record", c).alias(c) for c in fields])
    keyed = records.select(field("record", "id").alias(key_col), "seq", "pos", values.alias("_v")).where(F.length(key_col) > 0)
    latest = keyed.groupBy(key_col).agg(F.max_by("_v", F.struct("seq", "pos")).alias("_v"),
                                        F.max("seq").alias("last_seq"), F.count("*").alias("changes"))
    return latest.select(key_col, "_v.*", "last_seq", "changes")


USER_TEXT_FIELDS = ["login_name", "nick_name", "name", "phone_num", "email"]


def user_profiles_latest(records: DataFrame) -> DataFrame:
    """Current profile per user from ``user_info`` inserts and updates."""
    latest = latest_fields(records_of(records, "user_info", ["INSERT", "UPDATE"]),
                           [*USER_TEXT_FIELDS, "user_level", "birthday", "gender", "create_time", "operate_time"], "user_id")
    return latest.select("user_id", *USER_TEXT_FIELDS, integer("user_level", "int").alias("user_level"),
                         parse_day("birthday").alias("birthday"), "gender", "create_time", "operate_time", "last_seq",
                         "changes")


def order_current_state(records: DataFrame) -> DataFrame:
    """Current state per order from ``order_info`` inserts and updates."""
    texts = ["order_status", "user_id", "operate_time", "tracking_no"]
    latest = latest_fields(records_of(records, "order_info", ["INSERT", "UPDATE"]), [*texts, "total_amount", "create_time"])
    return latest.select("id", *texts, money("total_amount").alias("total_amount"),
                         F.when(is_create_time("create_time"), text_day("create_time")).alias("create_date"), "last_seq",
                         "changes")


def latest_orders(parsed: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The order table: per id, the valid inserted record with the largest
    ``(seq, pos)``, so a replay counts once.

    ``columns`` names what to keep of an order; nothing else is shuffled.
    """
    kept = [c for c in columns if c != "id"]
    best = parsed.groupBy("id").agg(F.max(F.struct("seq", "pos", *kept)).alias("_w"))
    return best.select("id", *[F.col(f"_w.{c}").alias(c) for c in kept]).select(*columns)


ORDER_LOG_SCHEMA = ORDER_TABLE_SCHEMA.replace("create_hour STRING", "create_hour STRING, moved BOOLEAN")


def newest_orders(classified: DataFrame) -> DataFrame:
    """Of classified order records: the newest valid one per id, with all creation days that its id has had (``days``),
    and every invalid one.  One aggregation for both, so the records are parsed once; it runs on streams too, where its
    state is a row per order."""
    bad = F.col("reason").isNotNull()
    keys = ["reason", F.when(~bad, F.col("id")).alias("_id"), F.when(bad, F.struct("seq", "pos")).alias("_at")]
    newest = classified.groupBy(*keys).agg(F.max(F.struct("seq", "pos", *ORDER_COLUMNS)).alias("_w"),
                                           F.collect_set("create_date").alias("days"))
    return newest.select("_w.*", "reason", "days")


def order_log_rows(newest: DataFrame) -> DataFrame:
    """Rows to append for new versions of orders: each under its creation day, and a ``moved`` mark under every other of
    its ``days``, which hides older versions stored there."""
    rows = newest.select("*", F.explode(F.array_union("days", F.array("create_date"))).alias("_day"))
    moved = F.col("_day") != F.col("create_date")
    kept = ("id", "create_date")
    return rows.select("seq", "pos", "id", *[F.when(~moved, F.col(c)).alias(c) for c in ORDER_COLUMNS if c not in kept],
                       moved.alias("moved"), F.col("_day").alias("create_date"))


def stored_orders(log: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The order table out of its appended versions: per id and day the newest, unless the order has moved on.

    A filter on ``create_date`` prunes the table's folders; ``columns`` names all that is read of an order.
    """
    version = ["seq", "pos", "moved"]
    kept = [c for c in columns if c not in ("id", "create_date", *version)]
    best = log.groupBy("id", "create_date").agg(F.max(F.struct(*version, *kept)).alias("_w"))
    return best.where(~F.col("_w.moved")).select("id", "create_date", "_w.*").select(*columns)
