"""Launch parsing, rejects, first launch per device-day and the device reports."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shopstream.functions.calendar import local_day
from shopstream.operators import activity, launches

UTC = dt.timezone.utc
SCHEMA = "msg_offset BIGINT, msg_partition INT, msg_time TIMESTAMP, value STRING"


def _ms(text: str) -> int:
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1000)


def _msgs(spark, rows):
    """Invented launch messages: (offset, arrival time text, JSON value or raw text)."""
    out = []
    for off, arrival, value in rows:
        text = value if isinstance(value, str) or value is None else json.dumps(value)
        out.append((off, 0, dt.datetime.fromisoformat(arrival), text))
    return spark.createDataFrame(out, SCHEMA)


def launch(mid, ts, uid=None, **extra):
    return {"mid": mid, "uid": uid, "appid": "app", "area": "a1", "os": "ios", "ch": "web",
            "type": "startup", "vs": "1.0", "ts": ts, **extra}


def test_earliest_launch_of_the_day_wins(spark):
    rows = _msgs(spark, [(1, "2024-01-02 10:00:00", launch("a", _ms("2024-01-02 10:00:00"))),
                         (2, "2024-01-02 10:00:01", launch("a", _ms("2024-01-02 08:00:00")))])
    out = launches.first_launch(launches.parse_launches(rows)).collect()
    assert [(r.mid, r.log_date, r.log_hour) for r in out] == [("a", "2024-01-02", "08")]


def test_day_boundary_splits_device_days(spark):
    last = _ms("2024-01-02 23:59:59.999000")
    rows = _msgs(spark, [(1, "2024-01-03 00:00:00", launch("a", last)),
                         (2, "2024-01-03 00:00:00", launch("a", last + 1))])
    out = sorted((r.log_date, r.log_hour) for r in launches.first_launch(launches.parse_launches(rows)).collect())
    assert out == [("2024-01-02", "23"), ("2024-01-03", "00")]


def test_ties_go_to_smallest_uid_with_null_lowest(spark):
    ts = _ms("2024-01-02 09:00:00")
    rows = _msgs(spark, [(1, "2024-01-02 09:00:00", launch("a", ts, uid="7")),
                         (2, "2024-01-02 09:00:00", launch("a", ts, uid="3")),
                         (3, "2024-01-02 09:00:00", launch("b", ts, uid="5")),
                         (4, "2024-01-02 09:00:00", launch("b", ts, uid=None))])
    out = {r.mid: r.uid for r in launches.first_launch(launches.parse_launches(rows)).collect()}
    assert out == {"a": "3", "b": None}


def test_devices_not_users_are_counted(spark):
    ts = _ms("2024-01-02 09:00:00")
    rows = _msgs(spark, [(1, "2024-01-02 09:00:00", launch("a", ts, uid="1")),
                         (2, "2024-01-02 09:00:00", launch("b", ts, uid="1")),
                         (3, "2024-01-02 09:00:00", launch("b", ts + 5, uid="2"))])
    out = activity.dau_by_day(launches.first_launch(launches.parse_launches(rows))).collect()
    assert [(r.log_date, r.dau) for r in out] == [("2024-01-02", 2)]


def test_seconds_are_never_guessed(spark):
    rows = _msgs(spark, [(1, "2022-06-21 10:00:00", launch("a", 1655807398))])
    assert launches.parse_launches(rows).first().log_date == "1970-01-20"


def test_reject_reasons_in_order(spark):
    ok_ts = _ms("2024-01-02 09:00:00")
    rows = _msgs(spark, [
        (1, "2024-01-02 09:00:00", '{"mid":"a","ts":1'),                    # truncated JSON
        (2, "2024-01-02 09:00:00", None),
        (3, "2024-01-02 09:00:00", "[1, 2]"),
        (4, "2024-01-02 09:00:00", launch(None, ok_ts)),
        (5, "2024-01-02 09:00:00", launch("", ok_ts)),
        (6, "2024-01-02 09:00:00", {"mid": 12, "ts": ok_ts}),
        (7, "2024-01-02 09:00:00", {"mid": "a"}),
        (8, "2024-01-02 09:00:00", launch("a", "12x")),
        (9, "2024-01-02 09:00:00", launch("a", 1.5)),
        (10, "2024-01-02 09:00:00", launch("a", ok_ts + 2 * 86_400_000)),
        (11, "2024-01-02 09:00:00", launch("a", str(ok_ts))),
        (12, "2024-01-02 09:00:00", launch("a", ok_ts, ext={"k": "v" * 50})),
    ])
    got = {r.msg_offset: r.reason for r in launches.launch_rejects(rows).collect()}
    assert got == {1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "no_mid", 5: "no_mid", 6: "no_mid",
                   7: "bad_ts", 8: "bad_ts", 9: "bad_ts", 10: "future_ts"}
    valid = {r.msg_offset: r.ts for r in launches.parse_launches(rows).collect()}
    assert valid == {11: ok_ts, 12: ok_ts}


def test_text_around_an_object_makes_a_message_invalid(spark):
    good = json.dumps(launch("a", _ms("2024-01-02 09:00:00")))
    # made-up malformed texts: each holds a whole launch
    bad = [good + "] junk }", good + '],[{"a":1}', good + " junk", good + "," + good, "[" + good + "]", good + "]",
           good + ",{}", good + '],{"message_ends_here":true}', good + ',{"message_ends_here":true}', "{" + good + "}"]
    rows = _msgs(spark, [(i, "2024-01-02 09:00:00", v) for i, v in enumerate([*bad, good, f" {good}\n"])])
    assert {r.msg_offset for r in launches.parse_launches(rows).collect()} == {len(bad), len(bad) + 1}
    assert {r.reason for r in launches.launch_rejects(rows).collect()} == {"bad_json"}


def test_copies_of_a_message_count_once_and_replays_count(spark):
    ts = _ms("2024-01-02 09:00:00")
    value = launch("a", ts)
    rows = _msgs(spark, [(1, "2024-01-02 09:00:00", value), (1, "2024-01-02 09:00:00", value),
                         (2, "2024-01-02 09:05:00", value)])
    assert launches.parse_launches(rows).count() == 2
    counts = activity.launch_count(launches.valid_launches(rows, per_message=False)).collect()
    assert [(r.log_date, r.launches) for r in counts] == [("2024-01-02", 2)]


def test_text_fields_are_kept_exactly(spark):
    rows = _msgs(spark, [(1, "2024-01-02 09:00:00", launch(" A ", _ms("2024-01-02 09:00:00"), area="X y"))])
    r = launches.parse_launches(rows).first()
    assert (r.mid, r.area) == (" A ", "X y")


def test_local_day_uses_the_zone_at_that_instant(spark):
    df = spark.createDataFrame([(1656086400000,)], "ts BIGINT")
    r = df.select(local_day("ts", "Asia/Shanghai").alias("sh"), local_day("ts", "UTC").alias("utc")).first()
    assert (r.sh, r.utc) == ("2022-06-25", "2022-06-24")


def test_hourly_laws(spark, small_dir):
    from shopstream.plans import queries
    dau = {r.log_date: r.dau for r in queries.dau_by_day(spark, small_dir).collect()}
    hourly = queries.dau_hourly(spark, small_dir).groupBy("log_date").agg(F.sum("dau").alias("s")).collect()
    assert {r.log_date: r.s for r in hourly} == dau
    filled = queries.fill_hours(spark, small_dir).groupBy("log_date").agg(
        F.count("*").alias("n"), F.sum("dau").alias("s")).collect()
    assert all(r.n == 24 and r.s == dau[r.log_date] for r in filled)
    cum = queries.cumulative_dau(spark, small_dir).where(F.col("log_hour") == "23").collect()
    assert {r.log_date: r.dau_so_far for r in cum} == dau
    new = queries.new_devices(spark, small_dir).collect()
    assert all(r.new_devices <= dau[r.log_date] for r in new)
    devices = queries.parse_launches(spark, small_dir).select("mid").distinct().count()
    assert sum(r.new_devices for r in new) == devices


def test_sketch_estimates_within_five_percent(spark, small_dir):
    from shopstream.plans import queries
    exact = {r.log_date: r.dau for r in queries.dau_by_day(spark, small_dir).collect()}
    est = {r.log_date: r.dau_estimate for r in queries.approx_dau_by_day(spark, small_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    exact_h = {(r.log_date, r.log_hour): r.devices for r in queries.hourly_active(spark, small_dir).collect()}
    est_h = {(r.log_date, r.log_hour): r.devices_estimate
             for r in queries.approx_hourly_active(spark, small_dir).collect()}
    assert est_h.keys() == exact_h.keys()
    assert all(abs(est_h[k] - exact_h[k]) <= 0.05 * exact_h[k] for k in exact_h)


def test_seen_set_drops_only_same_day_devices(spark):
    ts = _ms("2024-01-02 09:00:00")
    old = launches.parse_launches(_msgs(spark, [(1, "2024-01-02 09:00:00", launch("a", ts))]))
    new = launches.parse_launches(_msgs(spark, [(2, "2024-01-03 09:00:00", launch("a", ts + 3600_000)),
                                                (3, "2024-01-03 09:00:00", launch("a", ts + 86_400_000)),
                                                (4, "2024-01-03 09:00:00", launch("b", ts))]))
    seen = launches.seen_pairs(old)
    kept = sorted(r.msg_offset for r in launches.drop_seen(new, seen).collect())
    assert kept == [3, 4]
    merged = sorted(tuple(r) for r in launches.record_seen(seen, new).collect())
    assert merged == [("2024-01-02", "a"), ("2024-01-02", "b"), ("2024-01-03", "a")]


def test_only_whole_json_objects_with_a_usable_time_are_valid(spark):
    # invented messages, most of them deliberately malformed
    good = '{"mid":"m1","ts":1772323200000}'
    cases = [(good, None), (' {"mid":"m1","ts":"1772323200000"} ', None), (good + " junk", "bad_json"),
             (good + good, "bad_json"), (good + "," + good, "bad_json"), ("{'mid':'m1','ts':1}", "bad_json"), ("[1]", "bad_json"),
             ('{"mid":"m1","ts":1,"x":NaN}', "bad_json"), ("", "bad_json"), ("7", "bad_json"), (None, "bad_json"),
             ('{"mid":"m1","ts":"1772323200000\\n"}', "bad_ts"), ('{"mid":"m1","ts":1.0}', "bad_ts"),
             ('{"mid":"m1","ts":-9000000000000000000}', "bad_ts"), ('{"mid":"m1","ts":9000000000000000000}', "future_ts")]
    msgs = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "msg_offset long, value string").selectExpr(
        "msg_offset", "0 as msg_partition", "timestamp'2026-03-02 00:00:00' as msg_time", "value")
    found = {r.msg_offset: r.reason for r in launches.classify_launches(msgs).collect()}
    assert [(v, found[i]) for i, (v, _) in enumerate(cases)] == cases
