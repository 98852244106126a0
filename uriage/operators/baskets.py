"""Products bought together: frequent product sets of customer-day baskets.

A basket is the set of distinct products one customer bought on one calendar
day. Frequent sets are mined with Spark ML's parallel FP-growth, which
partitions conditional pattern trees by item instead of listing every pair of
a basket, so a basket with many products does not multiply into all its
pairs and no basket or item list is gathered on the driver.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uriage.functions.values import calendar_day


def baskets(clean: DataFrame) -> DataFrame:
    """One row per (customer, sale day) with ``items``, its distinct non-null products."""
    return (
        clean.filter(F.col("product_id").isNotNull())
        .groupBy("customer_id", calendar_day("sale_date").alias("sale_day"))
        .agg(F.collect_set("product_id").alias("items"))
    )


def _support_fraction(min_count: int, basket_count: int) -> float:
    # FP-growth keeps sets in at least ceil(fraction * baskets) baskets; half a
    # basket below min_count makes that ceiling exactly min_count.
    return (min_count - 0.5) / basket_count


def frequent_itemsets(basket_table: DataFrame, min_count: int, basket_count: int) -> DataFrame:
    """Every product set in at least ``min_count`` baskets: sorted ``items``, ``size``, ``support``."""
    if basket_count == 0:
        spark = basket_table.sparkSession
        return spark.createDataFrame([], "items array<string>, size int, support bigint")
    model = FPGrowth(
        itemsCol="items", minSupport=_support_fraction(min_count, basket_count), minConfidence=1.0
    ).fit(basket_table.select("items"))
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("support"),
    ).filter(F.col("support") >= min_count)


def frequent_pairs(itemsets: DataFrame, basket_count: int) -> DataFrame:
    """Pairs ``a < b`` among frequent sets, with each product's support and the pair's lift."""
    singles = itemsets.filter(F.col("size") == 1).select(F.col("items")[0].alias("_p"), F.col("support").alias("_s"))
    pairs = itemsets.filter(F.col("size") == 2).select(
        F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"), "support"
    )
    a = singles.select(F.col("_p").alias("product_a"), F.col("_s").alias("support_a"))
    b = singles.select(F.col("_p").alias("product_b"), F.col("_s").alias("support_b"))
    return (
        pairs.join(a, "product_a")
        .join(b, "product_b")
        .select(
            "product_a",
            "product_b",
            "support",
            "support_a",
            "support_b",
            (F.col("support").cast("double") * F.lit(float(basket_count)) / (F.col("support_a") * F.col("support_b"))).alias("lift"),
        )
    )
