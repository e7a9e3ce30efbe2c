"""Change-log filters, routing, after-image records, order typing and merges."""

from __future__ import annotations

import datetime as dt
import json

from shopstream.operators import changes, revenue
from shopstream.sources.changelog import CHANGE_LOG_SCHEMA, subscribe

T0 = dt.datetime(2022, 6, 26, 9, 0, 0)


def _order(oid, amount, created):
    pairs = [("id", oid), ("total_amount", amount), ("create_time", created), ("province_id", "1")]
    return {"after": [{"name": n, "value": v} for n, v in pairs]}


def _entries(spark, rows):
    """Invented change-log entries: (seq, schema, table, entry type, event type, rows)."""
    data = [(seq, T0 + dt.timedelta(seconds=seq), schema, table, etype, event, r)
            for seq, schema, table, etype, event, r in rows]
    return spark.createDataFrame(data, CHANGE_LOG_SCHEMA)


def _case_log(spark):
    return _entries(spark, [
        (1, "mall_db", None, "TRANSACTIONBEGIN", None, None),
        (2, "mall_db", "order_info", "ROWDATA", "INSERT",
         [_order("1", "10.10", "2022-06-26 09:05:00"), _order("2", "20.20", "2022-06-26 09:59:59")]),
        (3, "mall_db", "order_info", "ROWDATA", "UPDATE", [_order("1", "99.00", "2022-06-26 09:05:00")]),
        (4, "mall_db", "order_info", "ROWDATA", "DELETE", [{"after": []}]),
        (5, "mall_db", "ORDER_INFO", "ROWDATA", "INSERT", [_order("9", "1.00", "2022-06-26 09:00:00")]),
        (6, "mall_db", "order_info", "ROWDATA", "INSERT",
         [_order("3", "5.00", "2022-06-26 10:00:00"), _order("4", "", "2022-06-26 10:30:00")]),
        (7, "mall_db", "order_info", "ROWDATA", "INSERT", [_order("2", "20.20", "2022-06-26 09:59:59")]),
        (8, "mall_db", "order_info", "ROWDATA", "INSERT", [_order("5", "7.00", "2022-06-26")]),
        (9, "mall_db_bak", "order_info", "ROWDATA", "INSERT", [_order("6", "3.00", "2022-06-26 11:00:00")]),
    ])


def _records(spark):
    return changes.flatten_after_images(changes.row_changes(subscribe(_case_log(spark))))


def test_subscription_and_row_data(spark):
    entries = changes.row_changes(subscribe(_case_log(spark)))
    assert sorted(r.seq for r in entries.collect()) == [2, 3, 4, 5, 6, 7, 8]
    assert [r.seq for r in subscribe(_case_log(spark), r"mall_db_bak\..*").collect()] == [9]


def test_only_order_inserts_are_routed(spark):
    entries = changes.row_changes(subscribe(_case_log(spark)))
    routed = changes.route_changes(entries, changes.route_table(spark)).collect()
    assert sorted(r.seq for r in routed) == [2, 6, 7, 8]
    assert {r.topic for r in routed} == {"shop_order"}


def test_revenue_through_the_change_log(spark):
    parsed = changes.parse_orders(_records(spark))
    orders = changes.latest_orders(parsed)
    day = {r.create_date: (r.orders, r.order_amount) for r in revenue.gmv_by_day(orders).collect()}
    assert day == {"2022-06-26": (4, 35.30)}
    hours = {r.create_hour: r.order_amount for r in revenue.gmv_hourly(orders).collect()}
    assert hours == {"09": 30.30, "10": 5.00}
    rejects = [(r.seq, r.id, r.reason) for r in changes.order_rejects(_records(spark)).collect()]
    assert rejects == [(8, "5", "bad_create_time")]


def test_repeated_name_keeps_the_later_value_and_json_keeps_text(spark):
    row = {"after": [{"name": "id", "value": "1"}, {"name": "total_amount", "value": "1.00"},
                     {"name": "total_amount", "value": "2.50"}, {"name": "note", "value": None}]}
    entries = _entries(spark, [(1, "mall_db", "order_info", "ROWDATA", "INSERT", [row]),
                               (2, "mall_db", "order_info", "ROWDATA", "DELETE", [{"after": []}]),
                               (3, "mall_db", "order_info", "ROWDATA", "INSERT", [])])
    recs = {r.seq: r.record for r in changes.flatten_after_images(entries).collect()}
    assert recs == {1: {"id": "1", "total_amount": "2.50", "note": None}, 2: {}}
    msg = changes.encode_changes(changes.flatten_after_images(entries), "shop_order").where("seq = 1").first()
    assert json.loads(msg.value) == {"id": "1", "total_amount": "2.50", "note": None}


def test_current_state_and_profiles_take_the_newest_record(spark):
    def user(uid, level, bday):
        pairs = [("id", uid), ("user_level", level), ("birthday", bday), ("gender", "F")]
        return {"after": [{"name": n, "value": v} for n, v in pairs]}

    entries = _entries(spark, [
        (1, "mall_db", "user_info", "ROWDATA", "INSERT", [user("7", "1", "2000-02-29")]),
        (2, "mall_db", "user_info", "ROWDATA", "UPDATE", [user("7", "x", "2000-2-1")]),
        (3, "mall_db", "order_info", "ROWDATA", "INSERT", [_order("1", "10.00", "2022-06-26 09:05:00")]),
        (4, "mall_db", "order_info", "ROWDATA", "UPDATE", [_order("1", "12.00", "bad")]),
    ])
    recs = changes.flatten_after_images(entries)
    p = changes.user_profiles_latest(recs).first()
    assert (p.user_id, p.user_level, p.birthday, p.last_seq, p.changes) == ("7", None, None, 2, 2)
    o = changes.order_current_state(recs).first()
    assert (o.id, float(o.total_amount), o.create_date, o.last_seq, o.changes) == ("1", 12.0, None, 4, 2)
