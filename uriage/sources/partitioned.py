"""A table partitioned by sale month whose reruns replace only the months they carry.

The write uses Spark's dynamic partition overwrite: only the ``sale_month``
partitions present in the DataFrame being written are replaced, all other
months stay as they were, and writing the same rows again leaves the table
unchanged. Rows are dealt by month before the write, so a month has few files; a
large month is split over as many tasks as its size needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uriage.functions.values import year_month

PARTITION = "sale_month"


def with_sale_month(df: DataFrame, ts: str = "sale_date") -> DataFrame:
    """Add ``sale_month``, the text ``YYYY-MM`` of ``ts`` (NULL when ``ts`` is NULL)."""
    return df.withColumn(PARTITION, year_month(ts))


def write_monthly(df: DataFrame, path: str, ts: str = "sale_date") -> None:
    """Write ``df`` partitioned by sale month, replacing only the months it contains."""
    monthly = with_sale_month(df, ts)
    (
        monthly.hint("rebalance", PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    """The monthly table; a filter on ``sale_month`` prunes partitions at the scan."""
    return spark.read.parquet(path).withColumn(PARTITION, F.col(PARTITION).cast("string"))


def monthly_summary(table: DataFrame) -> DataFrame:
    """Per sale month of the table: row count and summed ``total_amount``."""
    return table.groupBy(PARTITION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_amount").cast("long").alias("total_amount"),
    )
