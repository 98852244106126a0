"""Recommending products and forecasting category revenue from sales history.

Both models are aggregates over the history, computed where the data lives:

* Recommendations offer every customer the most bought products, ordered
  for that customer by their own lines of each. Customer-product counts are
  one partially aggregated group-by, so a bulk account contributes at most
  one row per product it bought; ranking is a window per customer over at
  most ``k`` candidate rows.
* The forecast for a held-out day is the mean of the category's revenue on
  the same weekday over the last few training weeks (a seasonal average),
  with days without sales counted as zero. Day grids come from
  ``sequence`` per category, never from a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uriage.functions.values import calendar_day


def split_by_last_days(df: DataFrame, days: int, ts: str = "sale_date") -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(train, held_out, bounds)``: rows before / within the last ``days`` days up to the latest day.

    ``bounds`` is one row with ``last_day`` and ``cut_day`` (the first held-out day).
    """
    dated = df.withColumn("_day", calendar_day(ts))
    bounds = dated.agg(F.max("_day").alias("last_day")).withColumn(
        "cut_day", F.date_sub("last_day", days - 1)
    ).withColumn("_one", F.lit(1))
    # ``bounds`` is one row; the constant-key join broadcasts it.
    judged = dated.withColumn("_one", F.lit(1)).join(F.broadcast(bounds), "_one")
    train = judged.filter(F.col("_day") < F.col("cut_day")).drop("_one", "last_day", "cut_day")
    held = judged.filter(F.col("_day") >= F.col("cut_day")).drop("_one", "last_day", "cut_day")
    return train, held, bounds.drop("_one")


def popular_products(train: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most training lines (ties by product id), with ``pop_rank``."""
    counts = train.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.desc("lines"), F.asc("product_id")).limit(k)
    return top.select("product_id", "lines", F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("product_id"))).alias("pop_rank"))


def recommend_products(train: DataFrame, k: int = 10, min_repeat: int | None = None) -> DataFrame:
    """Up to ``k`` ranked products for every customer with a training purchase.

    Candidates are the ``k`` most bought products, ranked per customer by the
    customer's own lines of each (then popularity). With ``min_repeat`` set, a
    customer's own product bought on at least that many lines also competes
    for the ``k`` places, ahead of products the customer never bought.
    """
    valid = train.filter(F.col("product_id").isNotNull())
    top = popular_products(train, k)
    # The top list has at most ``k`` rows, so it is attached to every customer as a literal array.
    top_rows = top.orderBy("pop_rank").collect()
    customers = valid.select("customer_id").distinct()
    if not top_rows:
        return customers.select("customer_id", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("product_id")).filter(F.lit(False))
    offers = F.array(*[F.struct(F.lit(r.product_id).alias("product_id"), F.lit(r.lines).alias("_pop")) for r in top_rows])
    candidates = customers.select("customer_id", F.explode(offers).alias("_c")).select(
        "customer_id", F.col("_c.product_id").alias("product_id"), F.col("_c._pop").alias("_pop")
    )
    # Without ``min_repeat``, lines of products that nobody is offered decide nothing.
    own = valid if min_repeat is not None else valid.filter(F.col("product_id").isin([r.product_id for r in top_rows]))
    mine = own.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("_mine"))
    if min_repeat is not None:
        popularity = valid.groupBy("product_id").agg(F.count(F.lit(1)).alias("_pop"))
        habits = mine.filter(F.col("_mine") >= min_repeat).join(popularity, "product_id").select("customer_id", "product_id", "_pop")
        candidates = candidates.unionByName(habits).groupBy("customer_id", "product_id").agg(F.max("_pop").alias("_pop"))
    scored = candidates.join(mine, ["customer_id", "product_id"], "left").withColumn("_mine", F.coalesce("_mine", F.lit(0)))
    order = Window.partitionBy("customer_id").orderBy(F.desc("_mine"), F.desc("_pop"), F.asc("product_id"))
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("customer_id", "rank", "product_id")


def daily_category_revenue(enriched: DataFrame) -> DataFrame:
    """Revenue per (category, calendar day) for rows with a category."""
    return (
        enriched.filter(F.col("category").isNotNull())
        .groupBy("category", calendar_day("sale_date").alias("sale_day"))
        .agg(F.sum("total_amount").cast("long").alias("amount"))
    )


def seasonal_average_forecast(daily: DataFrame, horizon: int = 28, weeks: int = 4) -> DataFrame:
    """Per category and each of the last ``horizon`` days: forecast from earlier days, and actual.

    The forecast is the mean amount of the same weekday over the last
    ``weeks`` weeks before the held-out period (zero-sales days count as 0).
    """
    bounds = daily.agg(F.max("sale_day").alias("last_day"), F.min("sale_day").alias("first_day")).withColumn(
        "cut_day", F.date_sub("last_day", horizon - 1)
    )
    cats = daily.select("category").distinct().withColumn("_one", F.lit(1))
    # ``bounds`` is one row; the constant-key join broadcasts it to every category.
    grid = cats.join(F.broadcast(bounds.withColumn("_one", F.lit(1))), "_one").select(
        "category", "cut_day", F.explode(F.sequence(F.greatest("first_day", F.date_sub("cut_day", 7 * weeks)), "last_day")).alias("sale_day")
    )
    series = grid.join(daily, ["category", "sale_day"], "left").withColumn("amount", F.coalesce("amount", F.lit(0)))
    history = series.filter(F.col("sale_day") < F.col("cut_day"))
    held = series.filter(F.col("sale_day") >= F.col("cut_day"))
    profile = history.groupBy("category", F.dayofweek("sale_day").alias("_dow")).agg(F.avg("amount").alias("forecast"))
    return (
        held.withColumn("_dow", F.dayofweek("sale_day"))
        .join(profile, ["category", "_dow"], "left")
        .select("category", "sale_day", F.coalesce("forecast", F.lit(0.0)).alias("forecast"), F.col("amount").cast("long").alias("actual"))
    )
