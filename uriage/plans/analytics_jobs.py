"""Revenue analytics jobs on a folder of sales tables.

Each function reads the tables of ``folder``, cleans and enriches them as the
sales job does, and returns one analysis as a DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uriage.operators import analytics as A
from uriage.operators import baskets as B
from uriage.operators import identity as I
from uriage.operators import coverage as C
from uriage.operators import forecasting as FC
from uriage.operators import reports
from uriage.operators import segments as SG
from uriage.operators import sketches as S
from uriage.plans import sales as steps
from uriage.plans.core_jobs import (
    CLEAN_SALES_SQL_CTE,
    CUSTOMER_MEDIAN_AGE_SQL_CTE,
    ENRICHED_SALES_SQL_CTE,
    enriched_sales,
)
from uriage.sources.scratch import ensure_checkpoint_dir, fresh_dir, stored
from uriage.sources.tables import read_sales_tables, read_table


def cleaned_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return steps.clean_sales(t.sales, t.customers, t.products)


def calendar_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return A.calendar_daily_sales(enriched_sales(spark, folder))


def monthly_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_category_long(enriched_sales(spark, folder))


def category_prefecture_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_prefecture_rollup(enriched_sales(spark, folder))


def top_customers_per_prefecture(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_customers_per_prefecture(enriched_sales(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_products_per_category(enriched_sales(spark, folder))


def customer_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return A.customer_running_total(enriched_sales(spark, folder))


def purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return A.purchase_intervals(cleaned_sales(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return A.customer_rfm(enriched_sales(spark, folder))


def new_vs_returning_daily(spark: SparkSession, folder: str) -> DataFrame:
    return A.new_vs_returning_daily(enriched_sales(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return A.cohort_retention(cleaned_sales(spark, folder))


def rolling_7day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return A.rolling_7day_revenue(calendar_daily_sales(spark, folder))


def year_over_year_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.year_over_year_category(enriched_sales(spark, folder))


def top_revenue_days(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_revenue_days(calendar_daily_sales(spark, folder))


def discount_impact_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.discount_impact_by_category(enriched_sales(spark, folder))


def late_line_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.late_line_share_by_category(enriched_sales(spark, folder), allowance_days=3)


def amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return A.amount_histogram(enriched_sales(spark, folder))


def revenue_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.revenue_share_by_category(reports.category_summary(enriched_sales(spark, folder), ordered=False))


def pareto_customers(spark: SparkSession, folder: str) -> DataFrame:
    return A.pareto_customers(enriched_sales(spark, folder))


def revenue_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    return A.revenue_anomaly_days(calendar_daily_sales(spark, folder))


def hot_customer_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.hot_customer_share(enriched_sales(spark, folder))


def return_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    sales = t.sales.withColumn("raw_quantity", F.col("quantity"))
    return A.return_lines_report(steps.clean_and_enrich(sales, t.customers, t.products))


def distinct_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.distinct_customers_per_day(cleaned_sales(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return A.basket_size_distribution(cleaned_sales(spark, folder))


def prefecture_sales(spark: SparkSession, folder: str) -> DataFrame:
    return A.prefecture_sales(enriched_sales(spark, folder))


def age_band_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    enriched = steps.clean_and_enrich(t.sales, t.customers, t.products)
    return A.age_band_revenue(enriched, steps.clean_customers(t.customers))


def median_age_by_prefecture(spark: SparkSession, folder: str) -> DataFrame:
    return A.median_age_by_prefecture(read_table(spark, folder, "customers"))


def customers_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    return C.customers_without_sales(read_table(spark, folder, "customers"), cleaned_sales(spark, folder))


def products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    return C.products_never_sold(read_table(spark, folder, "products"), cleaned_sales(spark, folder))


def approx_distinct_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_customers_per_day(cleaned_sales(spark, folder))


def approx_amount_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_amount_quantiles(enriched_sales(spark, folder))


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return S.heavy_hitters(cleaned_sales(spark, folder), "product_id", 0.01)


def stratified_sale_sample(spark: SparkSession, folder: str, seed: int = 17) -> DataFrame:
    line = read_table(spark, folder, "purchases").columns
    sample = S.stratified_sample(enriched_sales(spark, folder), 0.01, seed, by=line)
    return sample.select("sale_id", "customer_id", "product_id", "category", "total_amount")


# Reference SQL (DuckDB dialect) over views customers, products and purchases.
CUSTOMERS_WITHOUT_SALES_SQL = "WITH " + CLEAN_SALES_SQL_CTE + """
SELECT c.customer_id,
       min(TRY_CAST(replace(c.registered_at, '/', '-') AS TIMESTAMP)) AS registered_at,
       count(*) AS rows
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM clean k WHERE k.customer_id IS NOT DISTINCT FROM c.customer_id)
GROUP BY c.customer_id"""

PRODUCTS_NEVER_SOLD_SQL = "WITH " + CLEAN_SALES_SQL_CTE + """,
unused AS (
    SELECT p.* FROM products p
    WHERE NOT EXISTS (SELECT 1 FROM clean k WHERE k.product_id IS NOT DISTINCT FROM p.product_id)
),
ranked AS (
    SELECT product_id, category, unit_price,
           row_number() OVER (PARTITION BY product_id ORDER BY unit_price DESC NULLS LAST, category ASC NULLS LAST) AS rn,
           bool_or(unit_price IS NOT NULL) OVER (PARTITION BY product_id) AS has_price
    FROM unused
)
SELECT product_id, category, CAST(unit_price AS BIGINT) AS unit_price, has_price FROM ranked WHERE rn = 1"""


DISTINCT_CUSTOMERS_PER_DAY_SQL = "WITH " + CLEAN_SALES_SQL_CTE + """
SELECT CAST(sale_date AS DATE) AS sale_day, count(DISTINCT customer_id) AS buyers, count(*) AS sales,
       count(DISTINCT sale_id) AS distinct_sales
FROM clean WHERE sale_date IS NOT NULL GROUP BY 1"""

PREFECTURE_SALES_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """
SELECT prefecture, count(*) AS sale_count, count(DISTINCT customer_id) AS buyers,
       CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount, CAST(avg(total_amount) AS BIGINT) AS avg_amount
FROM enriched WHERE prefecture IS NOT NULL GROUP BY prefecture"""

AGE_BAND_REVENUE_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + ", " + CUSTOMER_MEDIAN_AGE_SQL_CTE + """,
ages AS (
    SELECT customer_id, CAST(trunc(coalesce(CASE WHEN isnan(age) THEN NULL ELSE age END, m.median_age)) AS BIGINT) AS age
    FROM customers, m
),
j AS (
    SELECT e.customer_id, e.total_amount, a.age FROM enriched e
    JOIN ages a ON e.customer_id IS NOT DISTINCT FROM a.customer_id WHERE a.age IS NOT NULL
)
SELECT CASE WHEN age < 0 THEN 'invalid' WHEN age >= 100 THEN '100+'
            ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS age_band,
       count(*) AS sales, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount
FROM j GROUP BY 1"""

REVENUE_SHARE_BY_CATEGORY_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """,
cs AS (
    SELECT category, CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount
    FROM enriched WHERE category IS NOT NULL GROUP BY category
),
s AS (
    SELECT category, total_amount, CAST(total_amount AS DOUBLE) / sum(total_amount) OVER () AS share,
           CAST(row_number() OVER (ORDER BY total_amount DESC, category ASC) AS INTEGER) AS rank
    FROM cs
)
SELECT category, total_amount, share, rank,
       sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM s"""


AMOUNT_HISTOGRAM_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """
SELECT CASE WHEN total_amount < 0 THEN 'negative' WHEN total_amount = 0 THEN 'zero'
            WHEN total_amount < 10 THEN '1-10' WHEN total_amount < 100 THEN '10-100'
            WHEN total_amount < 1000 THEN '100-1000' WHEN total_amount < 10000 THEN '1000-10000'
            WHEN total_amount < 100000 THEN '10000-100000' WHEN total_amount < 1000000 THEN '100000-1000000'
            WHEN total_amount < 10000000 THEN '1000000-10000000' ELSE '10000000+' END AS bucket,
       count(*) AS sales, CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount
FROM enriched WHERE total_amount IS NOT NULL GROUP BY 1"""

MONTHLY_CATEGORY_PIVOT_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """,
e AS (SELECT strftime(sale_date, '%Y-%m') AS sale_month, category, total_amount FROM enriched WHERE category IS NOT NULL),
months AS (SELECT DISTINCT sale_month FROM e),
cats AS (SELECT DISTINCT category FROM e),
totals AS (
    SELECT sale_month, category, CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount
    FROM e GROUP BY sale_month, category
)
SELECT m.sale_month, c.category, coalesce(t.total_amount, 0) AS total_amount
FROM months m CROSS JOIN cats c
LEFT JOIN totals t ON t.sale_month IS NOT DISTINCT FROM m.sale_month AND t.category = c.category"""

TOP_PRODUCTS_PER_CATEGORY_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """,
per AS (
    SELECT category, product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
           CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount
    FROM enriched WHERE category IS NOT NULL GROUP BY category, product_id
),
ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY category ORDER BY total_quantity DESC, total_amount DESC, product_id ASC NULLS FIRST
    ) AS INTEGER) AS rank
    FROM per
)
SELECT category, rank, product_id, total_quantity, total_amount FROM ranked WHERE rank <= 5"""

MEDIAN_AGE_BY_PREFECTURE_SQL = """
SELECT prefecture, count(*) AS customers, count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS missing_age,
       CAST(median(CASE WHEN isnan(age) THEN NULL ELSE age END) AS DOUBLE) AS median_age
FROM customers WHERE prefecture IS NOT NULL GROUP BY prefecture"""


CATEGORY_PREFECTURE_ROLLUP_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """
SELECT CAST(CASE grouping(category, prefecture) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       category, prefecture, count(*) AS sale_count, CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount
FROM enriched GROUP BY ROLLUP (category, prefecture)"""

CUSTOMER_RUNNING_TOTAL_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """,
d AS (
    SELECT customer_id, CAST(sale_date AS DATE) AS sale_day, CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS day_amount
    FROM enriched WHERE sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, sale_day, day_amount,
       CAST(sum(day_amount) OVER (
           PARTITION BY customer_id ORDER BY sale_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
       ) AS BIGINT) AS running_amount,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY sale_day) AS INTEGER) AS day_number
FROM d"""

TOP_CUSTOMERS_PER_PREFECTURE_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """,
per AS (
    SELECT prefecture, customer_id, CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount
    FROM enriched WHERE prefecture IS NOT NULL GROUP BY prefecture, customer_id
),
ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY prefecture ORDER BY total_amount DESC, customer_id ASC NULLS FIRST
    ) AS INTEGER) AS rank
    FROM per
)
SELECT prefecture, rank, customer_id, total_amount FROM ranked WHERE rank <= 10"""


BASKET_SIZE_DISTRIBUTION_SQL = "WITH " + CLEAN_SALES_SQL_CTE + """,
b AS (SELECT customer_id, CAST(sale_date AS DATE) AS d, count(*) AS n FROM clean WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT n AS basket_lines, count(*) AS baskets, n * count(*) AS lines FROM b GROUP BY n"""

PURCHASE_INTERVALS_SQL = "WITH " + CLEAN_SALES_SQL_CTE + """,
d AS (SELECT DISTINCT customer_id, CAST(sale_date AS DATE) AS day FROM clean WHERE sale_date IS NOT NULL),
g AS (SELECT customer_id, date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap FROM d)
SELECT customer_id, count(*) AS purchase_days, CAST(min(gap) AS INTEGER) AS min_gap, CAST(max(gap) AS INTEGER) AS max_gap,
       CAST(avg(gap) AS DOUBLE) AS mean_gap
FROM g GROUP BY customer_id HAVING count(*) >= 2"""


NEW_VS_RETURNING_DAILY_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """,
d AS (
    SELECT customer_id, CAST(sale_date AS DATE) AS sale_day, coalesce(sum(total_amount), 0) AS day_amount
    FROM enriched WHERE sale_date IS NOT NULL GROUP BY 1, 2
),
f AS (SELECT *, sale_day = min(sale_day) OVER (PARTITION BY customer_id) AS is_new FROM d)
SELECT sale_day, count(*) FILTER (WHERE is_new) AS new_buyers, count(*) FILTER (WHERE NOT is_new) AS returning_buyers,
       CAST(coalesce(sum(day_amount) FILTER (WHERE is_new), 0) AS BIGINT) AS new_amount,
       CAST(coalesce(sum(day_amount) FILTER (WHERE NOT is_new), 0) AS BIGINT) AS returning_amount
FROM f GROUP BY sale_day"""

# Every day from the first to the last sale day, 0 where a day has no sales.
CALENDAR_DAILY_SALES_SQL_CTE = ENRICHED_SALES_SQL_CTE + """,
d AS (
    SELECT CAST(sale_date AS DATE) AS sale_day, count(*) AS n, sum(total_amount) AS t
    FROM enriched WHERE sale_date IS NOT NULL GROUP BY 1
),
span AS (SELECT min(sale_day) AS lo, max(sale_day) AS hi FROM d),
cal AS (
    SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS sale_day
    FROM span WHERE lo IS NOT NULL
),
c AS (
    SELECT cal.sale_day, coalesce(d.n, 0) AS sale_count, CAST(coalesce(d.t, 0) AS BIGINT) AS total_amount
    FROM cal LEFT JOIN d ON cal.sale_day = d.sale_day
)"""

ROLLING_7DAY_REVENUE_SQL = "WITH " + CALENDAR_DAILY_SALES_SQL_CTE + """
SELECT sale_day, total_amount,
       CAST(sum(total_amount) OVER w AS BIGINT) AS total_7d,
       CAST(sum(total_amount) OVER w AS DOUBLE) / count(*) OVER w AS avg_7d
FROM c WINDOW w AS (ORDER BY sale_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


TOP_REVENUE_DAYS_SQL = "WITH " + CALENDAR_DAILY_SALES_SQL_CTE + """,
r AS (
    SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, sale_day ASC) AS INTEGER) AS rank,
           sale_day, sale_count, total_amount
    FROM c
)
SELECT * FROM r WHERE rank <= 20"""

YEAR_OVER_YEAR_CATEGORY_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """,
m AS (
    SELECT category, CAST(date_trunc('month', CAST(sale_date AS DATE)) AS DATE) AS mo,
           CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount
    FROM enriched WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT a.category, strftime(a.mo, '%Y-%m') AS sale_month, a.total_amount, p.total_amount AS prior_amount,
       CASE WHEN p.total_amount IS NULL OR p.total_amount = 0 THEN NULL
            ELSE CAST(a.total_amount - p.total_amount AS DOUBLE) / p.total_amount END AS growth
FROM m a LEFT JOIN m p ON p.category = a.category AND CAST(p.mo + INTERVAL 12 MONTH AS DATE) = a.mo"""


DISCOUNT_IMPACT_BY_CATEGORY_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """,
g AS (
    SELECT category, CAST(coalesce(sum(unit_price * quantity), 0) AS BIGINT) AS list_amount,
           CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS charged_amount,
           count(*) FILTER (WHERE discount_rate <> 0) AS discounted_sales
    FROM enriched WHERE category IS NOT NULL GROUP BY category
)
SELECT category, list_amount, charged_amount, list_amount - charged_amount AS discount_amount, discounted_sales FROM g"""


RETURN_LINES_REPORT_SQL = "WITH " + CLEAN_SALES_SQL_CTE + """,
r AS (
    SELECT p.category, k.quantity AS q, trunc(k.quantity) AS qt,
           CAST(CAST(p.unit_price * CAST(trunc(k.quantity) AS BIGINT) AS DOUBLE) * (1 - k.discount_rate) AS BIGINT)
               AS total_amount
    FROM kept k
    LEFT JOIN customers c ON k.customer_id IS NOT DISTINCT FROM c.customer_id
    LEFT JOIN products p ON k.product_id IS NOT DISTINCT FROM p.product_id
)
SELECT category, count(*) FILTER (WHERE q < 0) AS return_lines,
       CAST(coalesce(sum(total_amount) FILTER (WHERE q < 0), 0) AS BIGINT) AS return_amount,
       count(*) FILTER (WHERE q <> qt) AS fractional_lines,
       CAST(coalesce(sum(q - qt) FILTER (WHERE q <> qt), 0.0) AS DOUBLE) AS truncated_units
FROM r GROUP BY category"""


LATE_LINE_SHARE_BY_CATEGORY_SQL = "WITH " + ENRICHED_SALES_SQL_CTE + """,
delays AS (
    SELECT category, date_diff('day', CAST(sale_date AS DATE), CAST(received_at AS DATE)) AS delay
    FROM enriched WHERE category IS NOT NULL AND sale_date IS NOT NULL
)
SELECT category, count(*) AS lines, count(*) FILTER (WHERE delay > 3) AS late_lines,
       CAST(count(*) FILTER (WHERE delay > 3) AS DOUBLE) / count(*) AS late_share,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM delays GROUP BY category"""


def _basket_table(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    ensure_checkpoint_dir(spark)
    table = B.baskets(cleaned_sales(spark, folder)).checkpoint()
    return table, table.count()


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    table, n = _basket_table(spark, folder)
    return B.frequent_itemsets(table, max(20, math.ceil(0.0005 * n)), n)


def frequent_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    table, n = _basket_table(spark, folder)
    return B.frequent_pairs(B.frequent_itemsets(table, max(20, math.ceil(0.001 * n)), n), n)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return I.identity_clusters(read_table(spark, folder, "customers"))

FREQUENT_PRODUCT_PAIRS_SQL = "WITH " + CLEAN_SALES_SQL_CTE + """,
b AS (
    SELECT DISTINCT customer_id, CAST(sale_date AS DATE) AS d, product_id FROM clean WHERE product_id IS NOT NULL
),
nb AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, d FROM b)),
single AS (SELECT product_id, count(*) AS s FROM b GROUP BY 1),
pair AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS support
    FROM b x JOIN b y ON x.customer_id IS NOT DISTINCT FROM y.customer_id AND x.d = y.d AND x.product_id < y.product_id
    GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, p.support, sa.s AS support_a, sb.s AS support_b,
       CAST(p.support AS DOUBLE) * nb.n / (sa.s * sb.s) AS lift
FROM pair p, nb, single sa, single sb
WHERE sa.product_id = p.product_a AND sb.product_id = p.product_b
  AND p.support >= greatest(20, ceil(0.001 * nb.n))"""


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    # Stored first: the recommendations read the lines several times.
    lines = cleaned_sales(spark, folder).select("customer_id", "product_id", "sale_date")
    train, _, _ = FC.split_by_last_days(stored(lines, fresh_dir(spark, "cleaned-lines")), 30)
    return FC.recommend_products(train, 10)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return FC.seasonal_average_forecast(FC.daily_category_revenue(enriched_sales(spark, folder)), horizon=28, weeks=8)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return SG.customer_segments(A.customer_rfm(enriched_sales(spark, folder)))
