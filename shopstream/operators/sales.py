"""Sale detail: one wide row per order line, and the shares the sale page shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.calendar import whole_years
from shopstream.functions.values import integer, money
from shopstream.operators.changes import latest_fields, records_of
from shopstream.operators.search import text_match

SALE_DETAIL_COLUMNS = ["order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age",
                       "user_level", "sku_price", "sku_name", "sku_tm_id", "sku_num", "dt"]
SALE_DETAIL_SCHEMA = ("order_detail_id STRING, order_id STRING, user_id STRING, sku_id STRING, "
                      "user_gender STRING, user_age INT, user_level INT, sku_price DECIMAL(18,2), "
                      "sku_name STRING, sku_tm_id STRING, sku_num BIGINT, dt STRING")
PURCHASE_COLUMNS = ["dt", "user_id", "sku_id", "user_gender", "user_age", "user_level", "sku_name", "spu_id",
                    "sku_tm_id", "sku_category3_id", "sku_num", "order_count", "order_amount"]
PURCHASE_SCHEMA = ("user_id STRING, sku_id STRING, user_gender STRING, user_age INT, user_level INT, sku_name STRING, "
                   "spu_id STRING, sku_tm_id STRING, sku_category3_id STRING, sku_num BIGINT, order_count BIGINT, "
                   "order_amount DOUBLE, dt STRING")
AGE_BANDS = [("under_20", lambda a: a < 20),
             ("20_to_30", lambda a: (a >= 20) & (a <= 30)),
             ("over_30", lambda a: a > 30)]
# gender labels of the sale page: M is 男 (male), F is 女 (female)
GENDER_LABELS = [("男", "M"), ("女", "F")]


def order_lines(records: DataFrame) -> DataFrame:
    """Inserted order lines, one per line id (largest ``(seq, pos)``)."""
    fields = ["order_id", "sku_id", "sku_name", "order_price", "sku_num"]
    lines = latest_fields(records_of(records, "order_detail", ["INSERT"]), fields, "order_detail_id")
    return lines.select("order_detail_id", *fields)


def sale_detail(lines: DataFrame, orders: DataFrame, users: DataFrame, skus: DataFrame) -> DataFrame:
    """Lines of existing orders with the buyer's gender, age and level, the
    brand and the order's day.

    Lines meet orders on the order id (lines of unknown orders drop), then
    buyers and products by left joins.  The planner broadcasts the product
    dimension when its size allows; AQE splits hot users or products.
    """
    o = orders.select(F.col("id").alias("order_id"), "user_id", F.col("create_date").alias("dt"))
    u = users.select("user_id", F.col("gender").alias("user_gender"), "user_level", "birthday")
    s = skus.select(F.col("sku_id").cast("string").alias("sku_id"),
                    F.col("tm_id").cast("string").alias("sku_tm_id"))
    j = lines.join(o, "order_id").join(u, "user_id", "left").join(s, "sku_id", "left")
    age = whole_years(F.col("birthday"), F.try_to_date("dt", "yyyy-MM-dd"))
    return j.select("order_detail_id", "order_id", "user_id", "sku_id", "user_gender",
                    age.alias("user_age"), "user_level", money("order_price").alias("sku_price"),
                    "sku_name", "sku_tm_id", integer("sku_num").alias("sku_num"), "dt")


def _shares(counts: DataFrame, names: list[str]) -> DataFrame:
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"_{i}").alias("value"))
                               for i, n in enumerate(names)]))
    out = counts.select("dt", "total", rows.alias("r"))
    return out.select("dt", "r.name", F.col("r.value").cast("bigint").alias("value"), "total",
                      (F.lit(100.0) * F.col("r.value") / F.col("total")).alias("pct"))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0))


def age_band_share(sales: DataFrame) -> DataFrame:
    """Lines per day in the bands under 20, 20 to 30 and over 30, with shares of
    all the day's lines (lines without an age count only in the total)."""
    age = F.col("user_age")
    counts = sales.groupBy("dt").agg(F.count("*").alias("total"),
                                     *[_count_if(rule(age)).alias(f"_{i}") for i, (_, rule) in
                                       enumerate(AGE_BANDS)])
    return _shares(counts, [n for n, _ in AGE_BANDS])


def gender_share(sales: DataFrame) -> DataFrame:
    """Lines per day by buyer gender, with shares of all the day's lines."""
    g = F.col("user_gender")
    counts = sales.groupBy("dt").agg(F.count("*").alias("total"),
                                     *[_count_if(g == code).alias(f"_{i}") for i, (_, code) in
                                       enumerate(GENDER_LABELS)])
    return _shares(counts, [n for n, _ in GENDER_LABELS])


def sales_by_name(sales: DataFrame) -> DataFrame:
    """Units sold per exact product name."""
    return (sales.where(F.col("sku_name").isNotNull()).groupBy("sku_name")
            .agg(F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("num")))


def daily_purchases(sales: DataFrame, skus: DataFrame) -> DataFrame:
    """What each buyer bought of each product per day: units, orders and amount.

    A buyer's attributes are the same on all lines of a day; the product's come from ``skus``, which joins the grouped
    rows. Amounts are exact in cents and cast to double last; lines without a price or a number have none.
    """
    bought = sales.groupBy("dt", "user_id", "sku_id").agg(
        *[F.max(c).alias(c) for c in ("user_gender", "user_age", "user_level")], F.sum("sku_num").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(F.col("sku_price") * F.col("sku_num")).cast("double").alias("order_amount"))
    products = skus.select("sku_name", *[F.col(c).cast("string").alias(name) for c, name in (
        ("sku_id", "sku_id"), ("spu_id", "spu_id"), ("tm_id", "sku_tm_id"), ("category3_id", "sku_category3_id"))])
    return bought.join(products, "sku_id", "left").select(*PURCHASE_COLUMNS)


def bought_together(lines: DataFrame) -> DataFrame:
    """Products bought in the same order, ranked per product: an "also bought" list.

    ``lines`` holds ``order_id`` and ``sku_id``; several lines of a product count once, and lines without one not at all.
    An order's pairs are listed in one direction and counted before the shuffle; the counts are mirrored.
    """
    baskets = lines.where(F.length("sku_id") > 0).groupBy("order_id").agg(F.array_sort(F.collect_set("sku_id")).alias("skus"))
    single = baskets.select(F.explode("skus").alias("sku_id")).groupBy("sku_id").agg(F.count("*").alias("sku_orders"))
    firsts = baskets.where(F.size("skus") > 1).select("skus", F.posexplode("skus").alias("at", "a"))
    later = F.slice("skus", F.col("at") + 2, F.size("skus"))
    pairs = firsts.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count("*").alias("orders"))
    both = F.explode(F.array(F.struct(F.col("a").alias("sku_id"), F.col("b").alias("other_sku_id")),
                             F.struct(F.col("b").alias("sku_id"), F.col("a").alias("other_sku_id"))))
    rank = F.row_number().over(Window.partitionBy("sku_id").orderBy(F.desc("orders"), "other_sku_id"))
    return (pairs.select(both.alias("p"), "orders").select("p.*", "orders").join(single, "sku_id")
            .select("sku_id", "other_sku_id", "orders", "sku_orders",
                    (F.lit(100.0) * F.col("orders") / F.col("sku_orders")).alias("pct"), rank.alias("rank")))


def sale_search(sales: DataFrame, day: str, keyword: str, offset: int = 0, size: int = 5) -> DataFrame:
    """The sale page's search: one row with the day's matching lines.

    A line matches when its product name shares a token with ``keyword`` (an
    empty keyword matches every line of the day).  ``total`` counts all
    matches; ``detail`` is one page ordered by line id; ``age_share`` and
    ``gender_share`` are the shares of the matches.  The day filter prunes a
    day-partitioned table; page and shares are bounded arrays.
    """
    day_rows = sales.where(F.col("dt") == day)
    hits = day_rows if not keyword.strip() else text_match(day_rows, "sku_name", keyword)
    page = hits.orderBy("order_detail_id").offset(offset).limit(size)
    detail = page.agg(F.array_sort(F.collect_list(F.struct(*SALE_DETAIL_COLUMNS))).alias("detail"))
    age, gender = F.col("user_age"), F.col("user_gender")
    counts = [_count_if(rule(age)) for _, rule in AGE_BANDS] + [_count_if(gender == c) for _, c in GENDER_LABELS]
    folded = hits.agg(F.count("*").alias("total"), *[c.alias(f"_{i}") for i, c in enumerate(counts)])

    def shares(first: int, names: list[str]) -> Column:
        items = [F.struct(F.lit(n).alias("name"), F.col(f"_{first + i}").cast("bigint").alias("value"),
                          (F.lit(100.0) * F.col(f"_{first + i}") / F.col("total")).alias("pct"))
                 for i, n in enumerate(names)]
        return F.when(F.col("total") > 0, F.array(*items)).otherwise(F.array().cast(
            "array<struct<name:string,value:bigint,pct:double>>"))

    return folded.select("total", detail.scalar().alias("detail"),
                         shares(0, [n for n, _ in AGE_BANDS]).alias("age_share"),
                         shares(len(AGE_BANDS), [n for n, _ in GENDER_LABELS]).alias("gender_share"))
