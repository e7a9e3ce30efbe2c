"""Plan properties: no Python in the plans, pruning and pushdown reach the scan,
and the reports read each input once."""

from __future__ import annotations

import re

import pytest

from shopstream.operators import reports
from shopstream.plans import jobs, queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["dau_by_day", "hourly_comparison", "kpi_summary", "sale_detail",
                                  "bool_search", "dictionary_match", "day_over_day", "dashboard_refresh",
                                  "student_search", "encode_changes", "approx_hourly_active"])
def test_no_python_in_plans(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_json_is_parsed_once_per_message(spark, small_dir):
    plan = _plan(queries.dau_by_day(spark, small_dir))
    assert plan.count("from_json(") == 1


def test_fields_are_checked_once_per_message(spark, small_dir):
    # the type of the device and that of the time
    assert _plan(queries.parse_launches(spark, small_dir)).count("schemaOfVariant(") == 2


def test_copies_are_removed_by_one_sort(spark, small_dir):
    assert len(re.findall(r"\bSort \[", _plan(queries.parse_launches(spark, small_dir)).split("Initial Plan")[0])) == 1


def test_reports_scan_each_table_once(spark, small_dir):
    for fn in (queries.hourly_comparison, queries.kpi_summary, queries.day_over_day, queries.dashboard_refresh,
               queries.metrics_history):
        plan = _plan(fn(spark, small_dir))
        assert plan.count("launch_msgs.parquet") == 1, fn.__name__
        assert plan.count("binlog_entries.parquet") == 1, fn.__name__


def test_search_scans_the_collection_for_statistics_and_for_hits(spark, small_dir):
    assert _plan(queries.bool_search(spark, small_dir)).count("student_docs.parquet") == 2


def test_hours_of_first_launches_read_no_whole_launches(spark, small_dir, work_dir):
    jobs.backfill_active_devices(spark, f"{small_dir}/launch_msgs.parquet", f"{work_dir}/active", f"{work_dir}/lrej")
    hours = jobs.read_first_hours(spark, f"{work_dir}/active")
    assert re.search(r"ReadSchema: struct<mid:string,ts:bigint>", _plan(hours))
    active = jobs.read_active_devices(spark, f"{work_dir}/active")
    assert sorted(map(tuple, hours.collect())) == sorted(map(tuple, active.select(*hours.columns).collect()))


def test_day_filter_prunes_stored_partitions(spark, small_dir, work_dir):
    jobs.backfill_orders(spark, f"{small_dir}/binlog_entries.parquet", f"{work_dir}/orders", f"{work_dir}/rej")
    jobs.backfill_active_devices(spark, f"{small_dir}/launch_msgs.parquet", f"{work_dir}/active",
                                 f"{work_dir}/lrej")
    orders = jobs.read_orders(spark, f"{work_dir}/orders")
    active = jobs.read_active_devices(spark, f"{work_dir}/active")
    plan = _plan(reports.dashboard_refresh(active, orders, "2026-03-15"))
    assert re.search(r"PartitionFilters: \[[^\]]*create_date", plan)
    comparison = reports.hourly_comparison(reports.hourly_series(active, orders).where("day = '2026-03-15'"))
    assert re.search(r"PartitionFilters: \[[^\]]*log_date", _plan(comparison))


def test_column_pruning_reaches_the_scan(spark, small_dir):
    plan = _plan(queries.gmv_by_day(spark, small_dir))
    assert "execute_time" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name,partial", [("first_launch", "partial_min"), ("gmv_by_day", "partial_max"),
                                          ("order_current_state", "partial_max_by")])
def test_winners_combine_before_the_shuffle(spark, small_dir, name, partial):
    assert partial in _plan(getattr(queries, name)(spark, small_dir))
