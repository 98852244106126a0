"""Dimension rows that no cleaned sale touches.

Both reports are a null-safe anti-join of a dimension against the distinct
keys of the cleaned sales, followed by one group-by on the dimension key. The
sales side is reduced to its distinct keys (partially aggregated map-side)
before it meets the dimension, so a key holding a large share of the sales
costs one row per partition in the shuffle, not one row per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uriage.functions.values import parse_datetime


def _unused_rows(dim: DataFrame, clean_sales: DataFrame, key: str) -> DataFrame:
    used = clean_sales.select(F.col(key).alias("_used")).distinct()
    return dim.join(used, dim[key].eqNullSafe(used["_used"]), "left_anti")


def customers_without_sales(customers: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Per customer id with no cleaned sale: earliest parsed ``registered_at`` and its row count."""
    return (
        _unused_rows(customers, clean_sales, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.min(parse_datetime("registered_at")).alias("registered_at"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def products_never_sold(products: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Per product id with no cleaned sale: category and price of its highest-priced row.

    Several catalog rows of one id are resolved by the greatest ``unit_price``
    (NULL last), then the least ``category``; ``has_price`` is false when every
    row of the id lacks a price.
    """
    unused = _unused_rows(products, clean_sales, "product_id")
    # min over (price missing, -price, category) picks the greatest price, NULL last, then least category.
    ranked = F.struct(
        F.col("unit_price").isNull().alias("no_price"),
        (-F.col("unit_price")).alias("neg_price"),
        F.col("category").alias("category"),
        F.col("unit_price").alias("unit_price"),
    )
    best = unused.groupBy("product_id").agg(
        F.min(ranked).alias("_best"),
        F.max(F.col("unit_price").isNotNull()).alias("has_price"),
    )
    return best.select(
        "product_id",
        F.col("_best.category").alias("category"),
        F.col("_best.unit_price").cast("long").alias("unit_price"),
        "has_price",
    )
