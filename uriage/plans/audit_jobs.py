"""Audit and delivery-quality jobs on a folder of sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uriage.operators import audit, versions
from uriage.plans import sales as steps
from uriage.sources.scratch import fresh_dir
from uriage.sources.tables import read_sales_tables, read_table


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return audit.reject_counts(t.sales, t.customers, t.products)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three inputs and the four outputs of the whole job.

    A report has one row per distinct non-null group key, so the four output
    counts come from one aggregate over the enriched rows: its row count and
    three distinct counts (``count(DISTINCT a, b)`` skips a NULL in either
    key, as the customer report does).
    """
    t = read_sales_tables(spark, folder)
    enriched = steps.clean_and_enrich(t.sales, t.customers, t.products)
    outputs = enriched.agg(
        F.count(F.lit(1)).alias("sales_enriched"),
        F.count_distinct("customer_id", "name").alias("customer_summary"),
        F.count_distinct("category").alias("category_summary"),
        F.count_distinct("sale_date").alias("daily_sales"),
    )
    outputs = outputs.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("table_name"), F.col(n).cast("long").alias("row_count")) for n in outputs.columns])
        ).alias("s")
    ).select("s.*")
    inputs = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in (("customers", t.customers), ("products", t.products), ("sales", t.sales))
    ]
    return inputs[0].unionByName(inputs[1]).unionByName(inputs[2]).unionByName(outputs)


def quarantine_rejected_sales(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every dropped sales row with its reason as a quarantine table and return it.

    The table goes to ``out_dir`` (a fresh folder under the checkpoint folder
    if not given) and is read back from there.
    """
    t = read_sales_tables(spark, folder)
    target = out_dir or fresh_dir(spark, "rejected-sales")
    audit.rejected_sales(t.sales, t.customers, t.products).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return audit.orphan_key_report(t.sales, t.customers, t.products)


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return audit.key_conflicts(t.customers, "customer_id", "customer").unionByName(
        audit.key_conflicts(t.products, "product_id", "product")
    )


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return (
        audit.column_profile(t.customers, "customers")
        .unionByName(audit.column_profile(t.products, "products"))
        .unionByName(audit.column_profile(t.sales, "purchases"))
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_arrivals(read_table(spark, folder, "purchases"))


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return audit.unparseable_dates(t.sales, t.customers, t.products)


def latest_sale_version(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_versions(read_table(spark, folder, "purchases"))


def exact_duplicate_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return versions.exact_duplicates(read_table(spark, folder, "purchases"))


def sale_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return versions.version_conflicts(read_table(spark, folder, "purchases"))


# Reference SQL (DuckDB dialect) over the purchases view: GROUP BY treats
# nulls (and NaN) as equal values, as the job does.
EXACT_DUPLICATE_PURCHASES_SQL = """
SELECT sale_id, customer_id, product_id, quantity, sale_date, discount_rate, received_at, count(*) AS copies
FROM purchases GROUP BY ALL HAVING count(*) >= 2"""
