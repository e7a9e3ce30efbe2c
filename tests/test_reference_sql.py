"""Each query against its DuckDB reference SQL, on small and on irregular tables."""

from __future__ import annotations

import pytest

from shopstream.plans import jobs, queries
from shopstream.plans import reference_sql as ref
from tests.support import diff, duck_rows, spark_rows

READ_ONLY = ["parse_launches", "launch_rejects", "first_launch", "dau_by_day", "dau_hourly", "fill_hours",
             "cumulative_dau", "launch_count", "hourly_active", "new_devices", "dau_by_local_day",
             "hourly_comparison", "kpi_summary", "day_over_day", "metrics_history", "read_change_log",
             "row_changes", "route_changes", "flatten_after_images", "encode_changes", "parse_orders",
             "order_rejects", "user_profiles_latest", "order_current_state", "gmv_by_day", "gmv_hourly",
             "province_sales", "order_replay_audit", "order_attribution", "payment_reconciliation", "sale_detail", "age_band_share", "gender_share",
             "sales_by_name", "scan_documents", "term_filter", "text_match", "relevance_score", "bool_search",
             "channel_report", "order_backlog", "bought_together", "hit_count", "terms_facet", "terms_facet_max", "search_page", "top_terms"]
STORING = ["active_devices_backfill", "orders_backfill", "sale_detail_job", "daily_purchases_job", "buyer_history_job", "movie_bulk_load"]


def _check(spark, name, fn, tables_dir):
    problem = diff(spark_rows(fn(spark, tables_dir)), duck_rows(getattr(ref, name.upper()), tables_dir))
    assert not problem, f"{name}: {problem}"


@pytest.mark.parametrize("name", READ_ONLY)
def test_small_tables(spark, small_dir, name):
    _check(spark, name, getattr(queries, name), small_dir)


@pytest.mark.parametrize("name", READ_ONLY)
def test_irregular_tables(spark, odd_dir, name):
    _check(spark, name, getattr(queries, name), odd_dir)


@pytest.mark.parametrize("name", STORING)
def test_stored_tables(spark, odd_dir, name):
    _check(spark, name, getattr(jobs, name), odd_dir)
