"""Reports whose output is JSON, checked against the row-level reports."""

from __future__ import annotations

import json

from shopstream.plans import queries


def test_payload_matches_the_comparison(spark, small_dir):
    comparison = queries.hourly_comparison(spark, small_dir).collect()
    expected: dict = {}
    for r in comparison:
        doc = expected.setdefault((r.metric, r.day), {"yesterday": {}, "today": {}})
        if r.yesterday is not None:
            doc["yesterday"][r.hour] = r.yesterday
        if r.today is not None:
            doc["today"][r.hour] = r.today
    got = {(r.metric, r.day): json.loads(r.payload) for r in queries.hourly_payload(spark, small_dir).collect()}
    assert got == expected


def test_comparison_by_metric(spark, small_dir):
    both = queries.hourly_comparison(spark, small_dir).count()
    dau = queries.hourly_comparison(spark, small_dir, "dau").count()
    gmv = queries.hourly_comparison(spark, small_dir, "order_amount").count()
    assert dau + gmv == both and dau > 0 and gmv > 0
    assert queries.hourly_comparison(spark, small_dir, "visits").count() == 0


def test_dashboard_matches_tiles_and_hourly_reports(spark, small_dir):
    day, yday = "2026-03-15", "2026-03-14"
    panels = {r.panel: json.loads(r.payload) for r in queries.dashboard_refresh(spark, small_dir, day).collect()}
    tiles = sorted((r.pos, r.id, r.name, r.value) for r in queries.kpi_summary(spark, small_dir).collect()
                   if r.day == day)
    assert panels["total"] == [{"id": i, "name": n, "value": v} for _, i, n, v in tiles]
    dau = {(r.log_date, r.log_hour): r.dau for r in queries.dau_hourly(spark, small_dir).collect()}
    assert panels["dau"] == {"yesterday": {h: float(v) for (d, h), v in dau.items() if d == yday},
                             "today": {h: float(v) for (d, h), v in dau.items() if d == day}}
    gmv = {(r.create_date, r.create_hour): r.order_amount for r in queries.gmv_hourly(spark, small_dir).collect()}
    assert panels["order_amount"] == {"yesterday": {h: v for (d, h), v in gmv.items() if d == yday},
                                      "today": {h: v for (d, h), v in gmv.items() if d == day}}


def test_dashboard_of_an_empty_day(spark, small_dir):
    panels = {r.panel: json.loads(r.payload) for r in queries.dashboard_refresh(spark, small_dir, "2031-01-01")
              .collect()}
    assert [t["value"] for t in panels["total"]] == [0.0, 0.0, None]
    assert panels["dau"] == {"yesterday": {}, "today": {}}


def test_retention_starts_with_the_new_devices(spark, small_dir):
    rows = queries.device_retention(spark, small_dir).collect()
    new = {r.log_date: r.new_devices for r in queries.new_devices(spark, small_dir).collect() if r.new_devices}
    assert {r.first_day: r.devices for r in rows if r.day_number == 0} == new
    assert all(r.cohort == new[r.first_day] and r.pct == 100.0 * r.devices / r.cohort for r in rows)


def test_daily_province_sales_add_up(spark, small_dir):
    days = queries.province_sales_by_day(spark, small_dir).groupBy("province_id").sum("value").collect()
    whole = {r.province_id: r.value for r in queries.province_sales(spark, small_dir).collect()}
    assert {r.province_id: r["sum(value)"] for r in days} == whole


def test_student_hits_list_their_score_second(spark, small_dir):
    hit = queries.student_search(spark, small_dir).schema["hits"].dataType.elementType
    assert hit.simpleString() == "struct<doc_id:string,score:double,sex:string,favo:string,class_id:string,age:int>"


def test_student_search_row(spark, small_dir):
    r = queries.student_search(spark, small_dir).first()
    assert r.total == queries.hit_count(spark, small_dir).first().total
    page = [(p.doc_id, p.score) for p in queries.search_page(spark, small_dir).orderBy("rank").collect()]
    assert [(h.doc_id, h.score) for h in r.hits] == page
    top = [(b.key, b.doc_count, b.max_age) for b in queries.top_terms(spark, small_dir).orderBy("rank").collect()]
    assert [(b.key, b.doc_count, b.max_age) for b in r.buckets] == top


def test_day_over_day_laws(spark, small_dir):
    rows = queries.day_over_day(spark, small_dir).collect()
    by_metric: dict = {}
    for r in rows:
        by_metric.setdefault(r.metric, []).append(r)
    for metric, rs in by_metric.items():
        rs.sort(key=lambda r: r.day)
        assert rs[0].prev is None
        for a, b in zip(rs, rs[1:]):
            assert b.prev == a.value
            if b.prev not in (None, 0) and b.value is not None:
                assert abs(b.pct - 100 * (b.value - b.prev) / b.prev) < 1e-9
