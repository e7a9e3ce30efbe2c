"""Streams against the batch results, across micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from shopstream.operators import changes, launches
from shopstream.operators.documents import bucket_of
from shopstream.plans import jobs
from shopstream.sources.changelog import CHANGE_LOG_SCHEMA
from shopstream.streaming import await_all, sale_detail
from shopstream.streaming.account_alerts import account_alert_stream_job, compact_account_alerts, read_account_alerts
from shopstream.streaming.changelog import change_log_stream_job
from shopstream.streaming.dau import dau_stream_job, read_late_launches
from shopstream.streaming.orders import order_stream_job

DRAIN = {"availableNow": True}
TOPIC = "msg_offset BIGINT, msg_partition INT, msg_time TIMESTAMP, value STRING"


def _ms(text):
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _land(spark, path, rows):
    """Append one file of invented launch messages (offset, arrival, mid, event time)."""
    data = [(o, 0, dt.datetime.fromisoformat(arr), json.dumps({"mid": mid, "ts": _ms(ts), "uid": None}))
            for o, arr, mid, ts in rows]
    spark.createDataFrame(data, TOPIC).coalesce(1).write.mode("append").parquet(path)


def _run(spark, work):
    await_all(dau_stream_job(spark, f"{work}/in", f"{work}/active", f"{work}/rejects", f"{work}/cp",
                             late=f"{work}/late", trigger=DRAIN, max_files_per_trigger=1))


def _table(spark, work):
    return {(r.mid, r.log_date): r.log_hour for r in jobs.read_active_devices(spark, f"{work}/active").collect()}


def test_stream_keeps_earliest_launch_and_survives_restart(spark, work_dir):
    w = work_dir
    _land(spark, f"{w}/in", [(0, "2024-01-02 10:00:01", "a", "2024-01-02 10:00:00")])
    _land(spark, f"{w}/in", [(1, "2024-01-02 12:00:00", "a", "2024-01-02 08:00:00")])
    _land(spark, f"{w}/in", [(2, "2024-01-02 20:00:00", "b", "2024-01-02 20:00:00"),
                             (3, "2024-01-02 21:00:00", "bad", "2024-01-02 21:00:00")])
    _run(spark, w)
    assert _table(spark, w) == {("a", "2024-01-02"): "08", ("b", "2024-01-02"): "20", ("bad", "2024-01-02"): "21"}
    # after a stop: a later launch of a, a new day, a launch 12 hours late, one 3 days late
    _land(spark, f"{w}/in", [(4, "2024-01-02 23:00:00", "a", "2024-01-02 23:00:00"),
                             (5, "2024-01-03 00:10:00", "a", "2024-01-03 00:10:00"),
                             (6, "2024-01-03 09:00:00", "d", "2024-01-02 21:00:00")])
    _land(spark, f"{w}/in", [(7, "2024-01-06 00:00:00", "y", "2024-01-06 00:00:00")])
    _land(spark, f"{w}/in", [(8, "2024-01-06 01:00:00", "e", "2024-01-02 01:00:00")])
    _run(spark, w)
    assert _table(spark, w) == {("a", "2024-01-02"): "08", ("b", "2024-01-02"): "20",
                                ("bad", "2024-01-02"): "21", ("a", "2024-01-03"): "00",
                                ("d", "2024-01-02"): "21", ("y", "2024-01-06"): "00"}
    _run(spark, w)
    assert len(_table(spark, w)) == 6
    # the launch that was set aside reaches the table by a merge of its day alone
    late = read_late_launches(spark, f"{w}/late")
    assert [(r.msg_offset, r.mid) for r in late.collect()] == [(8, "e")]
    assert jobs.merge_late_launches(spark, late, f"{w}/active", f"{w}/corrections") == ["2024-01-02"]
    assert _table(spark, w)[("e", "2024-01-02")] == "01"
    assert {tuple(r) for r in jobs.read_corrections(spark, f"{w}/corrections").collect()} == {("2024-01-02", "01", 0, 1)}


def test_order_stream_follows_an_order_to_another_day(spark, work_dir):
    w = work_dir

    def land(*orders):
        """One file of invented order inserts: seq, id, creation day."""
        rows = [(seq, dt.datetime(2024, 1, 2), "mall_db", "order_info", "ROWDATA", "INSERT",
                 [{"after": [{"name": n, "value": v} for n, v in (("id", i), ("create_time", f"{day} 10:00:00"),
                                                                  ("total_amount", f"{seq}.50"))]}]) for seq, i, day in orders]
        spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{w}/in")
        await_all(order_stream_job(spark, f"{w}/in", f"{w}/orders", f"{w}/rej", f"{w}/cp", trigger=DRAIN))
        return {(r.id, r.create_date, float(r.total_amount)) for r in jobs.read_orders(spark, f"{w}/orders").collect()}

    assert land((1, "a", "2024-01-01"), (2, "b", "2024-01-01")) == {("a", "2024-01-01", 1.5), ("b", "2024-01-01", 2.5)}
    assert land((4, "a", "2024-01-02")) == {("a", "2024-01-02", 4.5), ("b", "2024-01-01", 2.5)}
    assert land((3, "a", "2024-01-03"), (5, "", "2024-01-03")) == {("a", "2024-01-02", 4.5), ("b", "2024-01-01", 2.5)}
    assert land((6, "a", "2024-01-01")) == {("a", "2024-01-01", 6.5), ("b", "2024-01-01", 2.5)}
    assert [r.seq for r in spark.read.parquet(f"{w}/rej").collect()] == [5]


def test_stream_table_equals_batch_when_all_on_time(spark, small_dir, work_dir):
    src = spark.read.parquet(f"{small_dir}/launch_msgs.parquet")
    valid = launches.valid_launches(src)
    ontime = valid.where(launches.on_time(valid))
    keys = {(r.mid, r.log_date) for r in ontime.select("mid", "log_date").distinct().collect()}
    src.write.parquet(f"{work_dir}/in")
    _run(spark, work_dir)
    got = {(r.mid, r.log_date): tuple(r) for r in jobs.read_active_devices(spark, f"{work_dir}/active").collect()}
    assert set(got) == keys
    late_keys = {(r.mid, r.log_date) for r in valid.where(~launches.on_time(valid)).collect()}
    batch = {(r.mid, r.log_date): tuple(r) for r in launches.first_launch(valid).collect()}
    for k in keys - late_keys:
        assert got[k] == batch[k]


def test_order_and_change_log_streams_match_batch(spark, small_dir, work_dir):
    src = spark.read.parquet(f"{small_dir}/binlog_entries.parquet")
    days = sorted(r[0] for r in src.selectExpr("to_date(execute_time) AS d").distinct().collect())
    for half in (days[: len(days) // 2], days[len(days) // 2:]):
        for d in half:
            src.where(f"to_date(execute_time) = DATE'{d}'").coalesce(1).write.mode("append").parquet(f"{work_dir}/in")
        await_all(order_stream_job(spark, f"{work_dir}/in", f"{work_dir}/orders", f"{work_dir}/rej",
                                   f"{work_dir}/cp", trigger=DRAIN, max_files_per_trigger=1))
        await_all(change_log_stream_job(spark, f"{work_dir}/in", f"{work_dir}/topics", f"{work_dir}/cp2",
                                        trigger=DRAIN, max_files_per_trigger=1))
    records = changes.flatten_after_images(changes.row_changes(
        spark.read.schema(CHANGE_LOG_SCHEMA).parquet(f"{small_dir}/binlog_entries.parquet")
        .where(r"schema_name = 'mall_db'")))
    batch = sorted((tuple(r) for r in changes.latest_orders(changes.parse_orders(records)).collect()), key=repr)
    assert sorted((tuple(r) for r in jobs.read_orders(spark, f"{work_dir}/orders").collect()), key=repr) == batch
    sent = spark.read.parquet(f"{work_dir}/topics")
    assert sent.count() == sent.select("seq", "pos").distinct().count()
    expected = changes.encode_changes(changes.routed_records(
        changes.row_changes(spark.read.parquet(f"{small_dir}/binlog_entries.parquet")
                            .where(r"schema_name = 'mall_db'")), changes.route_table(spark)))
    assert sent.count() == expected.count()


def test_account_alerts_name_the_accounts_of_each_window(spark, work_dir):
    """Invented launches of shared devices, in three runs: the last brings copies and a launch two hours late."""
    w = work_dir

    def land(*rows):
        data = [(0, 0, dt.datetime.fromisoformat(f"2024-01-02 {arrival}"),
                 json.dumps({"mid": mid, "uid": uid, "ts": _ms(f"2024-01-02 {at}")})) for arrival, mid, uid, at in rows]
        spark.createDataFrame(data, TOPIC).write.mode("append").parquet(f"{w}/in")
        await_all(account_alert_stream_job(spark, f"{w}/in", f"{w}/alerts", f"{w}/cp", trigger=DRAIN))
        return {(r.mid, r.ts - _ms("2024-01-02"), *r.uids) for r in read_account_alerts(spark, f"{w}/alerts").collect()}

    minute = 60_000
    first = {("a", 604 * minute, "1", "2")}
    assert land(("10:00:00", "a", "1", "10:00:00"), ("10:04:00", "a", "2", "10:04:00"), ("10:04:00", "b", "2", "10:04:00"),
                ("10:04:00", "b", "", "10:04:00"), ("10:04:00", "b", None, "10:04:00")) == first
    # a launch five minutes old has left the window; equal times share one
    second = first | {("a", 609 * minute, "3", "4")}
    assert land(("10:09:00", "a", "3", "10:09:00"), ("10:09:00", "a", "4", "10:09:00")) == second
    third = {("a", 604 * minute, "0", "1", "2"), ("a", 603 * minute, "0", "1"), ("a", 609 * minute, "3", "4")}
    late = ("12:00:00", "a", "0", "10:03:00")
    assert land(late, late, ("12:00:00", "a", "2", "10:04:00")) == third
    compact_account_alerts(spark, f"{w}/alerts", ["2024-01-02"])
    assert spark.read.parquet(f"{w}/alerts").count() == 3
    assert read_account_alerts(spark, f"{w}/alerts", accounts=3).count() == 1


def test_account_alerts_read_messages_once_and_are_stored_once(spark, work_dir):
    """Invented launches of one device, which arrive twice."""
    w = work_dir
    rows = [(i, 0, dt.datetime(2024, 1, 2, 10), json.dumps({"mid": "a", "uid": str(i), "ts": _ms(f"2024-01-02 09:5{i}:00")}))
            for i in (8, 9)]
    for _ in range(2):
        spark.createDataFrame(rows, TOPIC).write.mode("append").parquet(f"{w}/in")
        started = account_alert_stream_job(spark, f"{w}/in", f"{w}/alerts", f"{w}/cp", trigger=DRAIN)
        await_all(started)
        assert sum(p["numInputRows"] for q in started for p in q.recentProgress) == len(rows)
        assert spark.read.parquet(f"{w}/alerts").count() == 1


def test_a_changed_profile_updates_its_orders_from_their_buckets_alone(spark, work_dir):
    """Invented orders of two buyers. Before the profile changes, the buckets of other orders are made unreadable."""
    w = work_dir
    skus = spark.createDataFrame([(1, 7)], "sku_id INT, tm_id INT")

    def apply(version, *entries):
        rows = [(version * 10 + i, dt.datetime(2024, 1, 2), "mall_db", table, "ROWDATA", event,
                 [{"after": [{"name": n, "value": v} for n, v in values.items()]}])
                for i, (table, event, values) in enumerate(entries)]
        records = changes.flatten_after_images(spark.createDataFrame(rows, CHANGE_LOG_SCHEMA))
        sale_detail.refresh_sale_detail(spark, records, w, skus, version)
        return {(r.order_detail_id, r.user_id, r.user_gender) for r in sale_detail.read_sale_detail(spark, w).collect()}

    def order(i, buyer):
        line = {"id": f"line{i}", "order_id": i, "sku_id": "1", "order_price": "2.00", "sku_num": "1"}
        return [("order_info", "INSERT", {"id": i, "user_id": buyer, "create_time": "2024-01-02 10:00:00"}),
                ("order_detail", "INSERT", line)]

    buyer = ("user_info", "INSERT", {"id": "u", "gender": "M"})
    others = {(f"line{i}", "v", None) for i in range(20)}
    assert apply(0, buyer, *order("a", "u"), *(e for i in range(20) for e in order(str(i), "v"))) == {("linea", "u", "M"), *others}
    own = spark.range(1).select(bucket_of(F.lit("a"), sale_detail.BUCKETS)).first()[0]
    folders = [f for name in ("orders", "lines") for f in Path(w, name).glob("bucket=*") if f.name != f"bucket={own}"]
    assert folders
    for file in (f for folder in folders for f in folder.glob("*.parquet")):
        file.write_bytes(b"not a table")
    assert apply(1, ("user_info", "UPDATE", {"id": "u", "gender": "F"})) == {("linea", "u", "F"), *others}
