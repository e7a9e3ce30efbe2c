"""The read-only queries, each a function of ``(spark, tables_dir)``.

They read the landed tables (``launch_msgs``, ``binlog_entries``,
``sku_info``, ``province_dim``, ``student_docs``, ``movie_writes``,
``dict_words``) and return lazy DataFrames; nothing runs until an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import activity, attribution, changes, histories, launches, reports, revenue, sales, search
from shopstream.plans import inputs
from shopstream.sources.changelog import DEFAULT_SUBSCRIPTION, subscribe

# the student search request: men whose hobbies match 球,足球 (ball, football)
STUDENT_FILTERS = {"sex": "男"}
STUDENT_MATCH = ("favo", "球,足球")
STUDENT_FACET = ("class_id", "age")
STUDENT_PAGE = (0, 2)
STUDENT_BUCKETS = 10
DEFAULT_ZONE = "Asia/Shanghai"


# launches -----------------------------------------------------------------

def parse_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return launches.parse_launches(inputs.launch_msgs(spark, tables_dir))


def launch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return launches.launch_rejects(inputs.launch_msgs(spark, tables_dir))


def first_launch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.active_devices(spark, tables_dir)


def dau_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.dau_by_day(inputs.first_hours(spark, tables_dir))


def dau_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.dau_hourly(inputs.first_hours(spark, tables_dir))


def fill_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.fill_hours(activity.dau_hourly(inputs.first_hours(spark, tables_dir)))


def cumulative_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.cumulative_dau(activity.fill_hours(activity.dau_hourly(inputs.first_hours(spark, tables_dir))))


def launch_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.launch_count(inputs.valid_launches(spark, tables_dir, per_message=False))


def hourly_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_active(inputs.valid_launches(spark, tables_dir, per_message=False))


def new_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.new_devices(inputs.first_hours(spark, tables_dir))


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.device_retention(inputs.first_hours(spark, tables_dir))


def approx_dau_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_dau_by_day(inputs.valid_launches(spark, tables_dir, per_message=False))


def approx_hourly_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_hourly_active(inputs.valid_launches(spark, tables_dir, per_message=False))


def dau_by_local_day(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_ZONE) -> DataFrame:
    return activity.dau_by_local_day(inputs.valid_launches(spark, tables_dir, per_message=False), tz)


# reports ------------------------------------------------------------------

def hourly_comparison(spark: SparkSession, tables_dir: str, metric: str | None = None) -> DataFrame:
    series = reports.hourly_series(inputs.first_hours(spark, tables_dir), inputs.orders(spark, tables_dir))
    return reports.hourly_comparison(series, metric)


def hourly_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_payload(hourly_comparison(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_summary(inputs.first_hours(spark, tables_dir), inputs.orders(spark, tables_dir))


def day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.day_over_day(inputs.first_hours(spark, tables_dir), inputs.orders(spark, tables_dir))


def metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = inputs.valid_launches(spark, tables_dir, per_message=False)
    return reports.metrics_history(launches.first_hours_with_counts(valid), inputs.orders(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str, day: str = "2026-03-15") -> DataFrame:
    return reports.dashboard_refresh(inputs.first_hours(spark, tables_dir),
                                     inputs.orders(spark, tables_dir), day)


# change log ---------------------------------------------------------------

def read_change_log(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_SUBSCRIPTION
                    ) -> DataFrame:
    return subscribe(inputs.table(spark, tables_dir, "binlog_entries"), pattern)


def row_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.row_changes(inputs.table(spark, tables_dir, "binlog_entries"))


def route_changes(spark: SparkSession, tables_dir: str, routes=changes.DEFAULT_ROUTES) -> DataFrame:
    return changes.route_changes(inputs.subscribed_rows(spark, tables_dir), changes.route_table(spark, routes))


def flatten_after_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.change_records(spark, tables_dir)


def encode_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    routed = changes.routed_records(inputs.subscribed_rows(spark, tables_dir), changes.route_table(spark))
    return changes.encode_changes(routed)


def parse_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.parsed_orders(spark, tables_dir)


def order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.order_rejects(inputs.change_records(spark, tables_dir))


def user_profiles_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.user_profiles_latest(inputs.change_records(spark, tables_dir))


def order_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.order_current_state(inputs.change_records(spark, tables_dir))


# revenue and sales --------------------------------------------------------

def gmv_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.gmv_by_day(inputs.orders(spark, tables_dir))


def gmv_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.gmv_hourly(inputs.orders(spark, tables_dir))


def province_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.province_sales(inputs.orders(spark, tables_dir, ["province_id", "create_date"]),
                                  inputs.table(spark, tables_dir, "province_dim"))


def province_sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.province_sales_by_day(inputs.orders(spark, tables_dir, ["province_id", "create_date"]),
                                         inputs.table(spark, tables_dir, "province_dim"))


def order_replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = inputs.parsed_orders(spark, tables_dir)
    return revenue.order_replay_audit(parsed, changes.latest_orders(parsed, changes.REVENUE_COLUMNS))


def sale_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.sale_detail(spark, tables_dir)


def age_band_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.age_band_share(inputs.sale_detail(spark, tables_dir))


def gender_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.gender_share(inputs.sale_detail(spark, tables_dir))


def sales_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_by_name(inputs.sale_detail(spark, tables_dir))


def order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = inputs.orders(spark, tables_dir, ["id", "user_id", "create_date", "create_time", "total_amount"])
    return attribution.order_attribution(orders, inputs.valid_launches(spark, tables_dir, per_message=False))


def channel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = inputs.orders(spark, tables_dir, ["id", "user_id", "create_date", "create_time", "total_amount"])
    return attribution.channel_report(inputs.valid_launches(spark, tables_dir, per_message=False), orders,
                                      revenue.payments(inputs.change_records(spark, tables_dir)))


def order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.order_backlog(inputs.change_records(spark, tables_dir, ["execute_time"]))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = inputs.change_records(spark, tables_dir)
    known = changes.latest_orders(changes.parse_orders(records), ["id"]).withColumnRenamed("id", "order_id")
    return sales.bought_together(sales.order_lines(records).select("order_id", "sku_id").join(known, "order_id", "left_semi"))


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.payment_reconciliation(inputs.orders(spark, tables_dir, ["id", "create_date", "total_amount"]),
                                          revenue.payments(inputs.change_records(spark, tables_dir)))


# search -------------------------------------------------------------------

def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.scan_documents(inputs.students(spark, tables_dir), "student")


def term_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    (f, v), = STUDENT_FILTERS.items()
    return search.term_filter(inputs.students(spark, tables_dir), f, v)


def text_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.text_match(inputs.students(spark, tables_dir), *STUDENT_MATCH)


def relevance_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.relevance_score(inputs.students(spark, tables_dir), *STUDENT_MATCH).select("doc_id", "score")


def bool_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.bool_search(inputs.students(spark, tables_dir), STUDENT_FILTERS, *STUDENT_MATCH)


def hit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.hit_count(bool_search(spark, tables_dir))


def terms_facet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.terms_facet(bool_search(spark, tables_dir), STUDENT_FACET[0])


def terms_facet_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.terms_facet_max(bool_search(spark, tables_dir), *STUDENT_FACET)


def search_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.search_page(bool_search(spark, tables_dir), *STUDENT_PAGE)


def top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.top_terms(terms_facet_max(spark, tables_dir), STUDENT_BUCKETS)


def student_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = bool_search(spark, tables_dir)
    return search.search_response(hits, *STUDENT_FACET, *STUDENT_PAGE, STUDENT_BUCKETS)


def dictionary_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.dictionary_match(inputs.students(spark, tables_dir), inputs.table(spark, tables_dir, "dict_words"),
                                   *STUDENT_MATCH)
