"""Partitioned upserts, document collections and the batch jobs' reruns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopstream.operators import activity, changes, launches
from shopstream.plans import jobs, queries
from shopstream.sources import documents, tables

SCHEMA = "k STRING, v BIGINT, day STRING"


def _files(path: str) -> dict[str, float]:
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                out[os.path.join(root, n)] = os.path.getmtime(os.path.join(root, n))
    return out


def test_upsert_keeps_the_winner_and_is_idempotent(spark, work_dir):
    path = f"{work_dir}/t"
    first = spark.createDataFrame([("a", 5, "d1"), ("a", 3, "d1"), ("b", 1, "d2")], SCHEMA)
    assert sorted(tables.upsert(spark, first, path, SCHEMA, "day", ["k", "day"], ["v"])) == ["d1", "d2"]
    before = _files(f"{path}/day=d2")
    batch = spark.createDataFrame([("a", 4, "d1"), ("c", 9, "d1")], SCHEMA)
    assert tables.upsert(spark, batch, path, SCHEMA, "day", ["k", "day"], ["v"]) == ["d1"]
    tables.upsert(spark, batch, path, SCHEMA, "day", ["k", "day"], ["v"])
    rows = sorted((tuple(r) for r in tables.read_table(spark, path, SCHEMA).collect()), key=repr)
    assert rows == [("a", 3, "d1"), ("b", 1, "d2"), ("c", 9, "d1")]
    assert _files(f"{path}/day=d2") == before


def test_largest_wins_when_asked(spark, work_dir):
    path = f"{work_dir}/t"
    tables.upsert(spark, spark.createDataFrame([("a", 5, "d1"), ("a", 7, "d1")], SCHEMA), path, SCHEMA, "day",
                  ["k"], ["v"], largest=True)
    tables.upsert(spark, spark.createDataFrame([("a", 6, "d1")], SCHEMA), path, SCHEMA, "day", ["k"], ["v"],
                  largest=True)
    assert [tuple(r) for r in tables.read_table(spark, path, SCHEMA).collect()] == [("a", 7, "d1")]


def test_a_key_moves_between_partitions(spark, work_dir):
    path = f"{work_dir}/t"
    for rows in ([("a", 1, "d1"), ("b", 1, "d2")], [("a", 2, "d3")], [("a", 1, "d2")]):
        tables.upsert(spark, spark.createDataFrame(rows, SCHEMA), path, SCHEMA, "day", ["k"], ["v"], largest=True)
    assert sorted(tuple(r) for r in tables.read_table(spark, path, SCHEMA).collect()) == [("a", 2, "d3"), ("b", 1, "d2")]


def test_one_stored_day_is_pruned(spark, small_dir):
    day = jobs.scan_active_day(spark, small_dir)
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan
    assert day.count() == queries.dau_by_day(spark, small_dir).where("log_date = '2026-03-15'").first().dau


def _active(spark, *rows):
    """Invented first launches: device, day, hour."""
    data = [(mid, int(h), day, h) for mid, day, h in rows]
    return spark.createDataFrame(data, "mid string, ts long, log_date string, log_hour string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in launches.TEXT_FIELDS])


def _hours(spark, path):
    return {(r.mid, r.log_date): r.log_hour for r in jobs.read_active_devices(spark, path).collect()}


def test_active_devices_are_appended_and_compacted(spark, work_dir):
    path = f"{work_dir}/active"
    jobs.write_active_devices(spark, _active(spark, ("a", "d1", "09"), ("b", "d1", "10"), ("a", "d2", "05")), path)
    before = _files(path)
    batch = _active(spark, ("a", "d1", "08"), ("b", "d1", "11"), ("c", "d1", "12"))
    expected = {("a", "d1"): "08", ("b", "d1"): "10", ("c", "d1"): "12", ("a", "d2"): "05"}
    for _ in range(2):
        assert jobs.write_active_devices(spark, batch, path) == ["d1"]
        assert _hours(spark, path) == expected
    assert before.items() <= _files(path).items()
    other_day = _files(f"{path}/log_date=d2")
    jobs.compact_active_devices(spark, path, ["d1"])
    assert _hours(spark, path) == expected
    assert spark.read.parquet(path).count() == 4
    assert _files(f"{path}/log_date=d2") == other_day


def test_late_launches_correct_the_hours_once(spark, work_dir):
    path = f"{work_dir}/active"
    jobs.write_active_devices(spark, _active(spark, ("a", "d1", "09"), ("b", "d1", "09"), ("a", "d2", "05")), path)
    before = _files(path)
    late = _active(spark, ("a", "d1", "07"), ("b", "d1", "10"), ("c", "d1", "07"), ("c", "d1", "09"), ("a", "d2", "06"))
    assert jobs.merge_late_launches(spark, late, path, f"{work_dir}/first") == ["d1"]
    assert {tuple(r) for r in jobs.read_corrections(spark, f"{work_dir}/first").collect()} == {
        ("d1", "07", 0, 2), ("d1", "09", 2, 1)}
    after = _files(path)
    assert before.items() <= after.items()
    assert jobs.merge_late_launches(spark, late, path, f"{work_dir}/second") == []
    assert jobs.read_corrections(spark, f"{work_dir}/second").count() == 0
    assert _files(path) == after


def test_orders_move_between_days(spark, work_dir):
    path = f"{work_dir}/orders"

    def upsert(*rows):
        """Invented orders: seq, id, creation day."""
        parsed = spark.createDataFrame([(seq, 0, i, day) for seq, i, day in rows], "seq long, pos int, id string, create_date string")
        others = [c for c in changes.ORDER_COLUMNS if c not in ("id", "create_date")]
        parsed = parsed.select("*", *[F.lit(None).cast("decimal(18,2)" if c == "total_amount" else "string").alias(c) for c in others])
        days = jobs.upsert_orders(spark, parsed, path)
        return sorted(days), {(r.id, r.create_date) for r in jobs.read_orders(spark, path).collect()}

    assert upsert((1, "a", "d1"), (2, "b", "d1"), (3, "b", "d2")) == (["d1", "d2"], {("a", "d1"), ("b", "d2")})
    before = _files(path)
    assert upsert((5, "a", "d3")) == (["d1", "d3"], {("a", "d3"), ("b", "d2")})
    assert upsert((5, "a", "d3"), (4, "a", "d1")) == ([], {("a", "d3"), ("b", "d2")})
    assert before.items() <= _files(path).items()
    jobs.compact_orders(spark, path, ["d1", "d2", "d3"])
    assert spark.read.parquet(path).count() == 2
    assert upsert((6, "a", "d1")) == (["d1", "d3"], {("a", "d1"), ("b", "d2")})


def test_dashboard_reads_two_stored_days(spark, small_dir, work_dir):
    active, orders, firsts = (f"{work_dir}/{t}" for t in ("active", "orders", "first_days"))
    jobs.backfill_active_devices(spark, f"{small_dir}/launch_msgs.parquet", active, f"{work_dir}/rej")
    jobs.backfill_orders(spark, f"{small_dir}/binlog_entries.parquet", orders, f"{work_dir}/orej")
    jobs.record_first_days(spark, jobs.read_active_devices(spark, active), firsts)
    for day in ("2026-03-15", "1999-01-01"):
        found = jobs.stored_dashboard(spark, active, firsts, orders, day)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("PartitionFilters: [") == 3 and "PartitionFilters: []" not in plan
        assert {tuple(r) for r in found.collect()} == {tuple(r) for r in queries.dashboard_refresh(spark, small_dir, day).collect()}


def test_backfills_parse_their_input_once(spark, small_dir):
    msgs = spark.read.parquet(f"{small_dir}/launch_msgs.parquet")
    plan = launches.first_or_rejected(launches.classify_launches(msgs))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1 and plan.count("launch_msgs.parquet") == 1


def test_movie_writes_replace_whole_bodies(spark, work_dir):
    path = f"{work_dir}/movies"
    body = jobs.MOVIE_BODY
    # invented movie documents: one single write, then a bulk write of five
    documents.upsert_document(spark, path, "1005", 1, {"id": "105", "name": "电影一"}, body)
    bulk = spark.createDataFrame([(f"10{n:02d}", n, f"1{n:02d}", f"电影{n}") for n in range(6, 11)],
                                 "doc_id STRING, write_id BIGINT, id STRING, name STRING")
    before = _files(path)
    documents.bulk_upsert_documents(spark, path, bulk, body)
    documents.bulk_upsert_documents(spark, path, bulk, body)
    assert before.items() <= _files(path).items()
    assert documents.read_collection(spark, path, body).count() == 6
    documents.upsert_document(spark, path, "1005", 20, {"id": "105"}, body)
    doc = documents.read_collection(spark, path, body).where("doc_id = '1005'").first()
    assert (doc.id, doc.name) == ("105", None)
    documents.compact_collection(spark, path, body, range(documents.DEFAULT_BUCKETS))
    assert spark.read.parquet(path).count() == documents.read_collection(spark, path, body).count() == 6


def test_backfill_rerun_and_stream_table_agree(spark, small_dir, work_dir):
    table, rejects = f"{work_dir}/active", f"{work_dir}/rejects"
    src = f"{small_dir}/launch_msgs.parquet"
    jobs.backfill_active_devices(spark, src, table, rejects)
    once = sorted((tuple(r) for r in jobs.read_active_devices(spark, table).collect()), key=repr)
    jobs.backfill_active_devices(spark, src, table, rejects)
    twice = sorted((tuple(r) for r in jobs.read_active_devices(spark, table).collect()), key=repr)
    expected = sorted((tuple(r) for r in launches.first_launch(
        launches.valid_launches(spark.read.parquet(src))).collect()), key=repr)
    assert once == twice == expected
    assert spark.read.parquet(rejects).count() == launches.launch_rejects(spark.read.parquet(src)).count()


def test_sale_detail_rerun_gives_the_same_table(spark, small_dir, work_dir):
    args = (f"{small_dir}/binlog_entries.parquet", f"{small_dir}/sku_info.parquet", f"{work_dir}/sale")
    jobs.build_sale_detail(spark, *args)
    first = sorted((tuple(r) for r in spark.read.parquet(f"{work_dir}/sale").collect()), key=repr)
    jobs.build_sale_detail(spark, *args)
    assert sorted((tuple(r) for r in spark.read.parquet(f"{work_dir}/sale").collect()), key=repr) == first


def test_first_days_move_back_but_never_forward(spark, work_dir):
    table = f"{work_dir}/first_days"

    def batch(*rows):
        return spark.createDataFrame(rows, "mid string, log_date string")

    late = batch(("a", "2026-03-01"), ("c", "2026-03-03"))
    jobs.record_first_days(spark, batch(("a", "2026-03-02"), ("a", "2026-03-04"), ("b", "2026-03-02")), table)
    assert jobs.record_first_days(spark, late, table)
    assert jobs.record_first_days(spark, late, table) == []
    assert jobs.record_first_days(spark, batch(("b", "2026-03-09")), table) == []
    found = jobs.read_first_days(spark, table)
    assert {tuple(r) for r in found.collect()} == {("a", "2026-03-01"), ("b", "2026-03-02"), ("c", "2026-03-03")}
    assert {tuple(r) for r in activity.new_devices_of(found).collect()} == {
        ("2026-03-01", 1), ("2026-03-02", 1), ("2026-03-03", 1)}


def test_late_launches_are_read_once(spark, work_dir):
    path, read = f"{work_dir}/active", spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(mid):
        read.add(1)
        return mid

    jobs.write_active_devices(spark, _active(spark, ("a", "d1", "09")), path)
    late = _active(spark, ("a", "d1", "07"), ("b", "d1", "10")).withColumn("mid", counted("mid"))
    assert jobs.merge_late_launches(spark, late, path, f"{work_dir}/corrections") == ["d1"]
    assert read.value == 2
