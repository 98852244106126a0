"""The chance that a customer buys in the coming weeks.

A logistic regression learns from the past: what was known about each customer at the start
of an earlier period of the same length, and whether they bought in it. It is then applied
to what is known now. Spark fits the model where the customer rows lie.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uriage.functions.values import calendar_day
from uriage.sources.scratch import fresh_dir, stored

RECENT = (15, 30, 60, 120, 240)  # days over which purchase days are counted
FEATURES = ("_recency", "_age", "_all", *[f"_last{n}" for n in RECENT])


def _known(days: DataFrame, until: date) -> DataFrame:
    """What is known about each customer at the end of the day ``until``."""
    ago = F.datediff(F.lit(until), "day")
    log = lambda c: F.log1p(c.cast("double"))
    return days.filter(F.col("day") <= F.lit(until)).groupBy("customer_id").agg(
        log(F.min(ago)).alias("_recency"), log(F.max(ago)).alias("_age"), log(F.count("day")).alias("_all"),
        *[log(F.count_if(ago < n)).alias(f"_last{n}") for n in RECENT],
    )


def _bought(known: DataFrame, days: DataFrame, after: date, until: date) -> DataFrame:
    buyers = days.filter((F.col("day") > F.lit(after)) & (F.col("day") <= F.lit(until))).select(F.col("customer_id").alias("_buyer")).distinct()
    joined = known.join(buyers, F.col("customer_id").eqNullSafe(F.col("_buyer")), "left")
    return joined.withColumn("bought", F.col("_buyer").isNotNull()).drop("_buyer")


def purchase_propensity(clean: DataFrame, horizon: int = 30) -> DataFrame:
    """``customer_id, score, bought`` for each customer seen before the last ``horizon`` days of ``clean``.

    ``score`` is the estimated chance of a purchase in those days, ``bought`` whether there was
    one. The model only sees earlier days. Without an earlier period to learn from, the
    score is the same for everyone: 0.5.
    """
    spark = clean.sparkSession
    days = clean.select("customer_id", calendar_day("sale_date").alias("day")).distinct()
    days = stored(days, fresh_dir(spark, "purchase-days"))  # training reads them many times
    last = days.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], "customer_id string, score double, bought boolean")
    now, before = last - timedelta(days=horizon), last - timedelta(days=2 * horizon)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw")
    past = _bought(_known(days, before), days, before, now).withColumn("label", F.col("bought").cast("double"))
    today = vectors.transform(_bought(_known(days, now), days, now, last))
    if past.isEmpty():
        return today.select("customer_id", F.lit(0.5).alias("score"), "bought")
    past = vectors.transform(past)
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True).fit(past)
    model = LogisticRegression(featuresCol="_x", regParam=0.01).fit(scaler.transform(past))
    scored = model.transform(scaler.transform(today))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("score"), "bought")
