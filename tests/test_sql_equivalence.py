"""Each job equals its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import pytest

from sql_views import duck
from uriage.plans import analytics_jobs, audit_jobs, core_jobs

PAIRS = {
    "clean_sales": (core_jobs.clean_sales, core_jobs.CLEAN_SALES_SQL),
    "merge_and_enrich": (core_jobs.merge_and_enrich, core_jobs.MERGE_AND_ENRICH_SQL),
    "clean_customers": (core_jobs.clean_customers, core_jobs.CLEAN_CUSTOMERS_SQL),
    "aggregate_reports": (core_jobs.aggregate_reports, core_jobs.AGGREGATE_REPORTS_SQL),
    "customer_summary": (core_jobs.customer_summary, core_jobs.CUSTOMER_SUMMARY_SQL),
    "category_summary": (core_jobs.category_summary, core_jobs.CATEGORY_SUMMARY_SQL),
    "daily_sales": (core_jobs.daily_sales, core_jobs.DAILY_SALES_SQL),
    "sort_by_amount_desc": (core_jobs.sort_by_amount_desc, core_jobs.SORT_BY_AMOUNT_DESC_SQL),
    "sort_by_date_asc": (core_jobs.sort_by_date_asc, core_jobs.SORT_BY_DATE_ASC_SQL),
    "fill_constant": (core_jobs.fill_constant, core_jobs.FILL_CONSTANT_SQL),
    "fill_median": (core_jobs.fill_median, core_jobs.FILL_MEDIAN_SQL),
    "exact_median": (core_jobs.exact_median, core_jobs.EXACT_MEDIAN_SQL),
    "cast_int_strict": (core_jobs.cast_int_strict, core_jobs.CAST_INT_STRICT_SQL),
    "parse_datetime": (core_jobs.parse_datetime, core_jobs.PARSE_DATETIME_SQL),
    "drop_null_rows": (core_jobs.drop_null_rows, core_jobs.DROP_NULL_ROWS_SQL),
    "project_columns": (core_jobs.project_columns, core_jobs.PROJECT_COLUMNS_SQL),
    "round_half_even": (core_jobs.round_half_even, core_jobs.ROUND_HALF_EVEN_SQL),
    "line_amount": (core_jobs.line_amount, core_jobs.LINE_AMOUNT_SQL),
    "distinct_keys": (core_jobs.distinct_keys, core_jobs.DISTINCT_KEYS_SQL),
    "semi_join_fk": (core_jobs.semi_join_fk, core_jobs.SEMI_JOIN_FK_SQL),
    "left_join_customers": (core_jobs.left_join_customers, core_jobs.LEFT_JOIN_CUSTOMERS_SQL),
    "left_join_products": (core_jobs.left_join_products, core_jobs.LEFT_JOIN_PRODUCTS_SQL),
    "customers_without_sales": (analytics_jobs.customers_without_sales, analytics_jobs.CUSTOMERS_WITHOUT_SALES_SQL),
    "products_never_sold": (analytics_jobs.products_never_sold, analytics_jobs.PRODUCTS_NEVER_SOLD_SQL),
    "distinct_customers_per_day": (
        analytics_jobs.distinct_customers_per_day,
        analytics_jobs.DISTINCT_CUSTOMERS_PER_DAY_SQL,
    ),
    "prefecture_sales": (analytics_jobs.prefecture_sales, analytics_jobs.PREFECTURE_SALES_SQL),
    "age_band_revenue": (analytics_jobs.age_band_revenue, analytics_jobs.AGE_BAND_REVENUE_SQL),
    "revenue_share_by_category": (
        analytics_jobs.revenue_share_by_category,
        analytics_jobs.REVENUE_SHARE_BY_CATEGORY_SQL,
    ),
    "amount_histogram": (analytics_jobs.amount_histogram, analytics_jobs.AMOUNT_HISTOGRAM_SQL),
    "monthly_category_pivot": (analytics_jobs.monthly_category_pivot, analytics_jobs.MONTHLY_CATEGORY_PIVOT_SQL),
    "top_products_per_category": (
        analytics_jobs.top_products_per_category,
        analytics_jobs.TOP_PRODUCTS_PER_CATEGORY_SQL,
    ),
    "median_age_by_prefecture": (
        analytics_jobs.median_age_by_prefecture,
        analytics_jobs.MEDIAN_AGE_BY_PREFECTURE_SQL,
    ),
    "category_prefecture_rollup": (
        analytics_jobs.category_prefecture_rollup,
        analytics_jobs.CATEGORY_PREFECTURE_ROLLUP_SQL,
    ),
    "customer_running_total": (analytics_jobs.customer_running_total, analytics_jobs.CUSTOMER_RUNNING_TOTAL_SQL),
    "top_customers_per_prefecture": (
        analytics_jobs.top_customers_per_prefecture,
        analytics_jobs.TOP_CUSTOMERS_PER_PREFECTURE_SQL,
    ),
    "basket_size_distribution": (analytics_jobs.basket_size_distribution, analytics_jobs.BASKET_SIZE_DISTRIBUTION_SQL),
    "purchase_intervals": (analytics_jobs.purchase_intervals, analytics_jobs.PURCHASE_INTERVALS_SQL),
    "exact_duplicate_purchases": (audit_jobs.exact_duplicate_purchases, audit_jobs.EXACT_DUPLICATE_PURCHASES_SQL),
    "new_vs_returning_daily": (analytics_jobs.new_vs_returning_daily, analytics_jobs.NEW_VS_RETURNING_DAILY_SQL),
    "rolling_7day_revenue": (analytics_jobs.rolling_7day_revenue, analytics_jobs.ROLLING_7DAY_REVENUE_SQL),
    "top_revenue_days": (analytics_jobs.top_revenue_days, analytics_jobs.TOP_REVENUE_DAYS_SQL),
    "year_over_year_category": (analytics_jobs.year_over_year_category, analytics_jobs.YEAR_OVER_YEAR_CATEGORY_SQL),
    "discount_impact_by_category": (
        analytics_jobs.discount_impact_by_category,
        analytics_jobs.DISCOUNT_IMPACT_BY_CATEGORY_SQL,
    ),
    "return_lines_report": (analytics_jobs.return_lines_report, analytics_jobs.RETURN_LINES_REPORT_SQL),
    "late_line_share_by_category": (
        analytics_jobs.late_line_share_by_category,
        analytics_jobs.LATE_LINE_SHARE_BY_CATEGORY_SQL,
    ),
}

# Jobs that price sale lines: the odd tables hold kept sales whose product has no
# price, and pricing such a line must fail with ValueError rather than yield NULL.
RAISES_ON_ODD = {
    "age_band_revenue",
    "aggregate_reports",
    "amount_histogram",
    "category_prefecture_rollup",
    "category_summary",
    "customer_running_total",
    "customer_summary",
    "daily_sales",
    "discount_impact_by_category",
    "late_line_share_by_category",
    "line_amount",
    "merge_and_enrich",
    "monthly_category_pivot",
    "new_vs_returning_daily",
    "prefecture_sales",
    "return_lines_report",
    "rolling_7day_revenue",
    "revenue_share_by_category",
    "round_half_even",
    "sort_by_amount_desc",
    "sort_by_date_asc",
    "top_customers_per_prefecture",
    "top_products_per_category",
    "top_revenue_days",
    "year_over_year_category",
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def _rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _check(spark, folder: str, name: str) -> None:
    job, sql = PAIRS[name]
    df = job(spark, folder)
    got = df.collect()
    rel = duck(folder).execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    assert _rows(got) == _rows(rel.fetchall())


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_on_small_tables(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_on_odd_tables(spark, data_root, name):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables in the test data folder")
    if name in RAISES_ON_ODD:
        with pytest.raises(ValueError):
            PAIRS[name][0](spark, folder).collect()
        return
    _check(spark, folder, name)
