"""Sale shares per day, and the sale-detail join."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopstream.operators import sales

SALES_SCHEMA = "dt STRING, user_gender STRING, user_age INT, sku_name STRING, sku_num BIGINT"


def test_age_and_gender_shares(spark):
    # invented sale lines of one day, plus one line with an unknown buyer
    rows = [("d", "M", 19, "a", 1), ("d", "M", 20, "a", 2), ("d", "M", 30, "b", None), ("d", "F", 31, "b", 4)]
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    ages = {r.name: (r.value, r.total, r.pct) for r in sales.age_band_share(df).collect()}
    assert ages == {"under_20": (1, 4, 25.0), "20_to_30": (2, 4, 50.0), "over_30": (1, 4, 25.0)}
    genders = {r.name: r.pct for r in sales.gender_share(df).collect()}
    assert genders == {"男": 75.0, "女": 25.0}
    unknown = spark.createDataFrame(rows + [("d", None, None, None, 1)], SALES_SCHEMA)
    ages = {r.name: (r.value, r.total) for r in sales.age_band_share(unknown).collect()}
    assert ages == {"under_20": (1, 5), "20_to_30": (2, 5), "over_30": (1, 5)}
    names = {r.sku_name: r.num for r in sales.sales_by_name(unknown).collect()}
    assert names == {"a": 3, "b": 4}


def test_detail_joins_orders_users_and_products(spark):
    # invented lines (one of an unknown order, one with a bad price), one order, one buyer, one product
    lines = spark.createDataFrame([("l1", "o1", "7", "x", "1.50", "2"), ("l2", "o9", "7", "x", "1.50", "2"),
                                   ("l3", "o1", "8", "y", "bad", "2.5")],
                                  "order_detail_id STRING, order_id STRING, sku_id STRING, sku_name STRING, "
                                  "order_price STRING, sku_num STRING")
    orders = spark.createDataFrame([("o1", "u1", "2024-03-01")], "id STRING, user_id STRING, create_date STRING")
    users = spark.createDataFrame([("u1", "M", 2, "2000-03-02")], "user_id STRING, gender STRING, user_level INT, "
                                                                  "birthday STRING").selectExpr(
        "user_id", "gender", "user_level", "to_date(birthday) AS birthday")
    skus = spark.createDataFrame([(7, 3)], "sku_id BIGINT, tm_id BIGINT")
    got = {r.order_detail_id: r for r in sales.sale_detail(lines, orders, users, skus).collect()}
    assert set(got) == {"l1", "l3"}
    assert (got["l1"].user_age, got["l1"].sku_tm_id, got["l1"].sku_num, float(got["l1"].sku_price)) == (23, "3", 2, 1.5)
    assert (got["l3"].sku_tm_id, got["l3"].sku_num, got["l3"].sku_price) == (None, None, None)


def test_sale_search_against_plain_filters(spark, small_dir):
    from shopstream.operators.search import text_match
    from shopstream.plans import queries
    detail = queries.sale_detail(spark, small_dir)
    day = detail.groupBy("dt").count().orderBy(F.desc("count"), "dt").first().dt
    hits = text_match(detail.where(F.col("dt") == day), "sku_name", "runner")
    r = sales.sale_search(detail, day, "runner", 0, 3).first()
    assert r.total == hits.count()
    ids = [x.order_detail_id for x in hits.orderBy("order_detail_id").limit(3).collect()]
    assert [x.order_detail_id for x in r.detail] == ids
    assert [a.name for a in r.age_share] == ["under_20", "20_to_30", "over_30"]
    assert sum(g.value for g in r.gender_share) <= r.total
    everything = sales.sale_search(detail, day, "", 0, 3).first()
    assert everything.total == detail.where(F.col("dt") == day).count()
    none = sales.sale_search(detail, "1999-01-01", "runner").first()
    assert (none.total, none.detail, none.age_share) == (0, [], [])
