"""Reading the sales tables from a folder of Parquet files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class SalesTables(NamedTuple):
    customers: DataFrame
    products: DataFrame
    sales: DataFrame


def read_sales_tables(spark: SparkSession, folder: str) -> SalesTables:
    """The customer master, the product catalog and the sales fact (``purchases``) of ``folder``."""
    return SalesTables(
        read_table(spark, folder, "customers"),
        read_table(spark, folder, "products"),
        read_table(spark, folder, "purchases"),
    )
