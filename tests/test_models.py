"""Held-out quality of the recommendation and forecast jobs, and segment coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from uriage.operators import forecasting as FC
from uriage.plans import analytics_jobs as J


def test_recommendations_hit_at_least_as_often_as_popularity(spark, data_root):
    folder = f"{data_root}/sf0.01"
    train, held, _ = FC.split_by_last_days(J.cleaned_sales(spark, folder), 30)
    recs = J.product_recommendations(spark, folder)
    assert recs.groupBy("customer_id", "rank").count().filter("count > 1").count() == 0
    buyers = held.select("customer_id", "product_id").distinct().join(
        train.select("customer_id").distinct(), "customer_id", "left_semi")
    top = FC.popular_products(train, 10).select("product_id")
    hit = buyers.join(recs, ["customer_id", "product_id"], "left_semi").select("customer_id").distinct().count()
    base = buyers.join(top, "product_id", "left_semi").select("customer_id").distinct().count()
    assert hit >= base


def test_forecast_beats_seasonal_naive(spark, data_root):
    folder = f"{data_root}/sf0.01"
    fc = J.revenue_forecast(spark, folder)
    daily = FC.daily_category_revenue(J.enriched_sales(spark, folder))
    last = daily.agg(F.max("sale_day")).first()[0]
    cut = last - dt.timedelta(days=27)
    history = {(r.category, r.sale_day): r.amount for r in daily.filter(F.col("sale_day") < F.lit(cut)).collect()}
    ours, naive = 0.0, 0.0
    for r in fc.collect():
        back = r.sale_day - dt.timedelta(days=7 * ((r.sale_day - cut).days // 7 + 1))
        naive += abs(history.get((r.category, back), 0) - r.actual)
        ours += abs(r.forecast - r.actual)
    assert fc.count() == 28 * daily.select("category").distinct().count()
    assert ours <= naive


def test_every_customer_gets_one_segment(spark, data_root):
    folder = f"{data_root}/sf0.001"
    seg = J.customer_segments(spark, folder)
    rows = seg.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= {1, 2, 3, 4}
