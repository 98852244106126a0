"""The sales job's steps run on a folder of tables, one function per step.

Each function takes a ``SparkSession`` and the folder holding
``customers.parquet``, ``products.parquet`` and ``purchases.parquet``, and
returns the step's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uriage.functions.checks import raise_if_any
from uriage.functions import values as V
from uriage.operators import cleaning, joins, reports
from uriage.plans import sales as steps
from uriage.sources.tables import read_sales_tables, read_table


def enriched_sales(spark: SparkSession, folder: str, *, validate: bool = True) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return steps.clean_and_enrich(t.sales, t.customers, t.products, validate=validate)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return steps.clean_sales(t.sales, t.customers, t.products)


def merge_and_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_sales(spark, folder)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return steps.clean_customers(read_table(spark, folder, "customers"))


def aggregate_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stacked_reports(enriched_sales(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_summary(enriched_sales(spark, folder))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_summary(enriched_sales(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_sales(enriched_sales(spark, folder))


def sort_by_amount_desc(spark: SparkSession, folder: str) -> DataFrame:
    summary = reports.customer_summary(enriched_sales(spark, folder), ordered=False)
    return reports.sort_by_amount_desc(summary)


def sort_by_date_asc(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sort_by_date_asc(reports.daily_sales(enriched_sales(spark, folder), ordered=False))


def fill_constant(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_constant(read_table(spark, folder, "customers"), "email").select("customer_id", "email")


def fill_median(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_median(read_table(spark, folder, "customers"), "age").select("customer_id", "age")


def exact_median(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.exact_median(read_table(spark, folder, "customers"), "age")


def cast_int_strict(spark: SparkSession, folder: str) -> DataFrame:
    filled = cleaning.fill_median(read_table(spark, folder, "customers"), "age")
    out = filled.select("customer_id", V.cast_int_strict("age").alias("age"))
    raise_if_any(out, {"age is missing or not finite": F.col("age").isNull()})
    return out


def parse_datetime(spark: SparkSession, folder: str) -> DataFrame:
    customers = read_table(spark, folder, "customers")
    out = customers.select("customer_id", F.col("registered_at").alias("_raw"), V.parse_datetime("registered_at").alias("registered_at"))
    raise_if_any(out, {"registered_at unreadable": V.parse_datetime_failed("_raw", "registered_at")})
    return out.select("customer_id", "registered_at")


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_null_rows(read_table(spark, folder, "purchases"))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.project_columns(read_table(spark, folder, "products"))


def round_half_even(spark: SparkSession, folder: str) -> DataFrame:
    enriched = enriched_sales(spark, folder)
    raw = V.raw_line_amount("unit_price", "quantity", "discount_rate")
    return enriched.select("sale_id", raw.alias("raw_amount"), V.round_half_even(raw).alias("rounded"))


def line_amount(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_sales(spark, folder).select(
        "sale_id", "product_id", "quantity", "discount_rate", "unit_price", "total_amount"
    )


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    cust = joins.distinct_keys(t.customers, "customer_id").select(F.lit("customer").alias("dimension"), F.col("customer_id").alias("key"))
    prod = joins.distinct_keys(t.products, "product_id").select(F.lit("product").alias("dimension"), F.col("product_id").alias("key"))
    return cust.unionByName(prod)


def semi_join_fk(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return joins.semi_join_fk(t.sales, [(t.customers, "customer_id"), (t.products, "product_id")])


def left_join_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return joins.lookup_columns(t.sales, t.customers, "customer_id", ["name", "prefecture"])


def left_join_products(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return joins.lookup_columns(t.sales, t.products, "product_id", ["product_name", "category", "unit_price"])


# Reference SQL (DuckDB dialect) stating what the jobs above return, over
# views named customers, products and purchases. Joins use IS NOT DISTINCT
# FROM (a NULL key matches a NULL key); CAST(double AS BIGINT) rounds half to
# even; trunc() gives the truncating integer cast.
CLEAN_SALES_SQL_CTE = """
kept AS (
    SELECT s.* FROM purchases s
    WHERE s.quantity IS NOT NULL AND NOT isnan(s.quantity)
      AND s.sale_date IS NOT NULL
      AND s.discount_rate IS NOT NULL AND NOT isnan(s.discount_rate)
      AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id IS NOT DISTINCT FROM s.customer_id)
      AND EXISTS (SELECT 1 FROM products p WHERE p.product_id IS NOT DISTINCT FROM s.product_id)
),
clean AS (
    SELECT sale_id, customer_id, product_id, CAST(trunc(quantity) AS BIGINT) AS quantity,
           TRY_CAST(replace(sale_date, '/', '-') AS TIMESTAMP) AS sale_date, discount_rate, received_at
    FROM kept
)"""

ENRICHED_SALES_SQL_CTE = CLEAN_SALES_SQL_CTE + """,
enriched AS (
    SELECT k.*, c.name, c.prefecture, p.product_name, p.category, p.unit_price,
           CAST(CAST(p.unit_price * k.quantity AS DOUBLE) * (1 - k.discount_rate) AS BIGINT) AS total_amount
    FROM clean k
    LEFT JOIN customers c ON k.customer_id IS NOT DISTINCT FROM c.customer_id
    LEFT JOIN products p ON k.product_id IS NOT DISTINCT FROM p.product_id
)"""

CLEAN_SALES_SQL = "WITH " + CLEAN_SALES_SQL_CTE + " SELECT * FROM clean"

MERGE_AND_ENRICH_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + " SELECT * FROM enriched"

CUSTOMER_SUMMARY_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """
SELECT customer_id, name, count(sale_id) AS purchase_count,
       CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount,
       CAST(avg(total_amount) AS BIGINT) AS avg_amount
FROM enriched WHERE customer_id IS NOT NULL AND name IS NOT NULL
GROUP BY customer_id, name"""

CATEGORY_SUMMARY_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """
SELECT category, count(sale_id) AS sale_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount
FROM enriched WHERE category IS NOT NULL GROUP BY category"""

DAILY_SALES_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """
SELECT sale_date, count(sale_id) AS sale_count, CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount
FROM enriched WHERE sale_date IS NOT NULL GROUP BY sale_date"""

AGGREGATE_REPORTS_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """
SELECT 'customer' AS report, CAST(customer_id AS VARCHAR) AS customer_id, name, NULL::VARCHAR AS category,
       NULL::TIMESTAMP AS sale_date, count(sale_id) AS sale_count, NULL::BIGINT AS total_quantity,
       CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount, CAST(avg(total_amount) AS BIGINT) AS avg_amount
FROM enriched WHERE customer_id IS NOT NULL AND name IS NOT NULL GROUP BY customer_id, name
UNION ALL
SELECT 'category', NULL, NULL, category, NULL, count(sale_id), CAST(coalesce(sum(quantity), 0) AS BIGINT),
       CAST(coalesce(sum(total_amount), 0) AS BIGINT), NULL
FROM enriched WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'daily', NULL, NULL, NULL, sale_date, count(sale_id), NULL, CAST(coalesce(sum(total_amount), 0) AS BIGINT), NULL
FROM enriched WHERE sale_date IS NOT NULL GROUP BY sale_date"""

SORT_BY_AMOUNT_DESC_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """,
summary AS (
    SELECT customer_id, name, count(sale_id) AS purchase_count,
           CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount,
           CAST(avg(total_amount) AS BIGINT) AS avg_amount
    FROM enriched WHERE customer_id IS NOT NULL AND name IS NOT NULL GROUP BY customer_id, name
)
SELECT *, row_number() OVER (ORDER BY total_amount DESC, customer_id, name) AS position FROM summary"""

SORT_BY_DATE_ASC_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """,
daily AS (
    SELECT sale_date, count(sale_id) AS sale_count, CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount
    FROM enriched WHERE sale_date IS NOT NULL GROUP BY sale_date
)
SELECT *, row_number() OVER (ORDER BY sale_date) AS position FROM daily"""

CUSTOMER_MEDIAN_AGE_SQL_CTE = """
m AS (SELECT median(CASE WHEN isnan(age) THEN NULL ELSE age END) AS median_age FROM customers)"""

FILL_CONSTANT_SQL = "SELECT customer_id, coalesce(email, 'unknown@example.com') AS email FROM customers"

FILL_MEDIAN_SQL = "WITH " + CUSTOMER_MEDIAN_AGE_SQL_CTE + """
SELECT customer_id, coalesce(CASE WHEN isnan(age) THEN NULL ELSE age END, m.median_age) AS age FROM customers, m"""

EXACT_MEDIAN_SQL = "WITH " + CUSTOMER_MEDIAN_AGE_SQL_CTE + " SELECT CAST(median_age AS DOUBLE) AS median_age FROM m"

CAST_INT_STRICT_SQL = "WITH " + CUSTOMER_MEDIAN_AGE_SQL_CTE + """
SELECT customer_id, CAST(trunc(coalesce(CASE WHEN isnan(age) THEN NULL ELSE age END, m.median_age)) AS BIGINT) AS age
FROM customers, m"""

CLEAN_CUSTOMERS_SQL = "WITH " + CUSTOMER_MEDIAN_AGE_SQL_CTE + """
SELECT customer_id, name, coalesce(email, 'unknown@example.com') AS email,
       CAST(trunc(coalesce(CASE WHEN isnan(age) THEN NULL ELSE age END, m.median_age)) AS BIGINT) AS age,
       prefecture, TRY_CAST(replace(registered_at, '/', '-') AS TIMESTAMP) AS registered_at
FROM customers, m"""

PARSE_DATETIME_SQL = "SELECT customer_id, TRY_CAST(replace(registered_at, '/', '-') AS TIMESTAMP) AS registered_at FROM customers"

DROP_NULL_ROWS_SQL = """
SELECT * FROM purchases
WHERE quantity IS NOT NULL AND NOT isnan(quantity) AND sale_date IS NOT NULL
  AND discount_rate IS NOT NULL AND NOT isnan(discount_rate)"""

PROJECT_COLUMNS_SQL = "SELECT product_id, product_name, category, unit_price FROM products"

ROUND_HALF_EVEN_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """
SELECT sale_id, CAST(unit_price * quantity AS DOUBLE) * (1 - discount_rate) AS raw_amount, total_amount AS rounded
FROM enriched"""

LINE_AMOUNT_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """
SELECT sale_id, product_id, quantity, discount_rate, unit_price, total_amount FROM enriched"""

DISTINCT_KEYS_SQL = """
SELECT DISTINCT 'customer' AS dimension, CAST(customer_id AS VARCHAR) AS key FROM customers
UNION ALL
SELECT DISTINCT 'product', CAST(product_id AS VARCHAR) FROM products"""

SEMI_JOIN_FK_SQL = """
SELECT s.* FROM purchases s
WHERE EXISTS (SELECT 1 FROM customers c WHERE c.customer_id IS NOT DISTINCT FROM s.customer_id)
  AND EXISTS (SELECT 1 FROM products p WHERE p.product_id IS NOT DISTINCT FROM s.product_id)"""

LEFT_JOIN_CUSTOMERS_SQL = """
SELECT s.*, c.name, c.prefecture FROM purchases s
LEFT JOIN customers c ON s.customer_id IS NOT DISTINCT FROM c.customer_id"""

LEFT_JOIN_PRODUCTS_SQL = """
SELECT s.*, p.product_name, p.category, p.unit_price FROM purchases s
LEFT JOIN products p ON s.product_id IS NOT DISTINCT FROM p.product_id"""
