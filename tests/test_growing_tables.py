"""Jobs whose shuffles or tasks must not grow faster than the sales lines. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from uriage.plans import analytics_jobs, revenue_jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("sales"))
    customers = spark.range(40).select(F.format_string("c%d", "id").alias("customer_id"), F.lit("n").alias("name"), F.lit("Tokyo").alias("prefecture"))
    customers.write.parquet(f"{base}/customers.parquet")
    products = spark.range(20).select(F.format_string("p%d", "id").alias("product_id"), F.lit("x").alias("product_name"),
                                      F.format_string("k%d", F.col("id") % 2).alias("category"), F.lit(100).cast("long").alias("unit_price"))
    products.write.parquet(f"{base}/products.parquet")
    sales = spark.range(4000).select(
        F.format_string("s%d", "id").alias("sale_id"), F.format_string("c%d", F.col("id") % 40).alias("customer_id"),
        F.format_string("p%d", F.col("id") % 19).alias("product_id"), F.lit(1.0).alias("quantity"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 90).cast("int")).cast("string").alias("sale_date"),
        F.lit(0.0).alias("discount_rate"), F.lit(dt.datetime(2024, 6, 1)).cast("timestamp_ntz").alias("received_at"),
    )
    sales.write.parquet(f"{base}/purchases.parquet")
    return base


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sample_is_drawn_before_the_joins(spark, folder):
    sample = analytics_jobs.stratified_sale_sample(spark, folder)
    plan = _optimized(sample)
    assert plan.rindex("Join") < plan.index("xxhash64")
    assert 10 <= sample.count() <= 70


def test_recommendations_clean_the_lines_once(spark, folder):
    offers = analytics_jobs.product_recommendations(spark, folder)
    assert not [f for f in offers.inputFiles() if "purchases.parquet" in f]
    assert offers.count() == 400


def test_lines_are_dealt_in_limited_pieces_before_days_are_counted(spark, folder):
    days = analytics_jobs.distinct_customers_per_day(spark, folder)
    assert "RebalancePartitions" in _optimized(days)
    assert {(r["buyers"] > 1, r["sales"] == r["distinct_sales"]) for r in days.collect()} == {(True, True)}


def test_lines_are_dealt_in_limited_pieces_before_repeats_are_looked_for(spark, folder):
    rates = revenue_jobs.repeat_purchase_rate(spark, folder)
    assert "RebalancePartitions" in _optimized(rates)
    assert {r["category"]: r["buyers"] for r in rates.collect()} == {"k0": 40, "k1": 40}
