"""Jobs that explain revenue: over time, between runs, by channel, and what customers will do next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uriage.functions.values import calendar_day
from uriage.operators import propensity, restatement
from uriage.plans import sales as steps
from uriage.plans.core_jobs import ENRICHED_SALES_SQL_CTE, enriched_sales
from uriage.sources.tables import read_sales_tables, read_table


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How late lines and corrections changed each month's revenue after the month had closed."""
    t = read_sales_tables(spark, folder)
    return restatement.month_close_restatement(t.sales, t.customers, t.products)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Why reported revenue differs from revenue that counts every sale once."""
    t = read_sales_tables(spark, folder)
    return restatement.revenue_reconciliation(t.sales, t.customers, t.products)


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's chance of buying in the last 30 days, from what was known before."""
    t = read_sales_tables(spark, folder)
    return propensity.purchase_propensity(steps.clean_sales(t.sales, t.customers, t.products))


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, buyers and revenue per sales channel and store; sales that no channel is known for count as null."""
    channels = read_table(spark, folder, "sale_channels").select("sale_id", "channel", "store_id")
    return enriched_sales(spark, folder).join(channels, "sale_id", "left").groupBy("channel", "store_id").agg(
        F.count(F.lit(1)).alias("sale_count"), F.count_distinct("customer_id").alias("buyers"),
        F.sum("total_amount").cast("long").alias("total_amount"),
    )


REVENUE_BY_CHANNEL_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """
SELECT c.channel, c.store_id, count(*) AS sale_count, count(DISTINCT e.customer_id) AS buyers,
       CAST(sum(e.total_amount) AS BIGINT) AS total_amount
FROM enriched e LEFT JOIN sale_channels c ON c.sale_id = e.sale_id
GROUP BY c.channel, c.store_id"""


def repeat_purchase_rate(spark: SparkSession, folder: str, within_days: int = 90) -> DataFrame:
    """Per category, the share of buyers who buy the same product again within ``within_days`` days.

    Lines are reduced to days first, so a customer with very many purchases is few rows. They are
    dealt in pieces of limited size before that, since a task that reduces them holds all its days.
    """
    bought = enriched_sales(spark, folder).filter("category IS NOT NULL AND quantity >= 0")
    lines = bought.select("category", "customer_id", "product_id", calendar_day("sale_date").alias("day"))
    days = lines.hint("rebalance", "customer_id", "product_id", "day").distinct()
    before = F.lag("day").over(Window.partitionBy("category", "customer_id", "product_id").orderBy("day"))
    again = days.withColumn("again", F.coalesce(F.datediff("day", before) <= within_days, F.lit(False)))
    buyers = again.groupBy("category", "customer_id").agg(F.max("again").alias("again"))
    return buyers.groupBy("category").agg(
        F.count("customer_id").alias("buyers"), F.count_if(F.col("again") & F.col("customer_id").isNotNull()).alias("repeat_buyers")
    ).select("category", "buyers", "repeat_buyers", F.try_divide("repeat_buyers", "buyers").alias("repeat_rate"))


REPEAT_PURCHASE_RATE_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """,
d AS (
    SELECT DISTINCT category, customer_id, product_id, CAST(sale_date AS DATE) AS day
    FROM enriched WHERE category IS NOT NULL AND quantity >= 0
),
r AS (SELECT DISTINCT a.category, a.customer_id FROM d a JOIN d b USING (category, customer_id, product_id) WHERE b.day > a.day AND b.day <= a.day + 90)
SELECT category, count(DISTINCT d.customer_id) AS buyers, count(DISTINCT r.customer_id) AS repeat_buyers,
       count(DISTINCT r.customer_id) / count(DISTINCT d.customer_id) AS repeat_rate
FROM d LEFT JOIN r USING (category, customer_id) GROUP BY category"""


_ONCE = "(SELECT DISTINCT * FROM purchases)"
_LATEST = "(SELECT DISTINCT ON (sale_id) * FROM purchases ORDER BY sale_id, received_at DESC)"
_ONE_CUSTOMER = "(SELECT DISTINCT ON (customer_id) * FROM customers)"
_ONE_PRODUCT = "(SELECT DISTINCT ON (product_id) * FROM products ORDER BY product_id, unit_price)"


def _reconciliation_step(step: int, sales: str = _LATEST, customers: str = _ONE_CUSTOMER, products: str = _ONE_PRODUCT) -> str:
    """SQL for the rows and revenue of one step, with what it leaves of each table."""
    enriched = (
        ENRICHED_SALES_SQL_CTE.replace("FROM purchases s", f"FROM {sales} s")
        .replace("JOIN customers c", f"JOIN {customers} c").replace("JOIN products p", f"JOIN {products} p")
    )
    return f"""SELECT {step} AS step, '{restatement.STEPS[step - 1]}' AS name, count(*) AS enriched_rows,
        CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount
    FROM (WITH {enriched} SELECT * FROM enriched)"""


REVENUE_RECONCILIATION_SQL = "WITH steps AS (" + " UNION ALL ".join([
    _reconciliation_step(1, "purchases", "customers", "products"),
    _reconciliation_step(2, _ONCE, "customers", "products"),
    _reconciliation_step(3, _LATEST, "customers", "products"),
    _reconciliation_step(4, _LATEST, _ONE_CUSTOMER, "products"),
    _reconciliation_step(5),
]) + ") SELECT *, total_amount - lag(total_amount) OVER (ORDER BY step) AS change FROM steps"
