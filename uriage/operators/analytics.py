"""Revenue analytics over enriched or cleaned sales.

Design rules that keep these jobs whole and parallel at any size:

* Every aggregate is a built-in partial/final hash aggregate, so a hot key
  (the bulk corporate account, a big prefecture) is combined map-side.
* Per-customer windows run over per-(customer, day) pre-aggregates, so a
  window partition holds at most one row per calendar day.
* Windows without a partition key only ever see tables bounded by the
  calendar (one row per day) or by the category list, never by sales rows.
* Global positions and running sums over customers use
  ``uriage.operators.ordering.with_position``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uriage.functions.values import round_half_even
from uriage.operators.joins import keyed_join
from uriage.operators.ordering import with_position
from uriage.sources.scratch import ensure_checkpoint_dir


def _day(c: str = "sale_date") -> Column:
    return F.to_date(F.col(c))


def _month(c: str = "sale_date") -> Column:
    return F.date_format(F.col(c), "yyyy-MM")


def calendar_daily_sales(enriched: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last sale day: sale_count, total_quantity, total_amount.

    Days without sales are present with zeros. The calendar is generated from
    one (min, max) row, so its size is the date span, not the data size. The
    per-day totals (one row per day) are stored in the checkpoint folder, so
    the sales are aggregated once for both the span and the totals.
    """
    ensure_checkpoint_dir(enriched.sparkSession)
    daily = (
        enriched.withColumn("sale_day", _day())
        .filter(F.col("sale_day").isNotNull())
        .groupBy("sale_day")
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("total_amount"),
        )
        .checkpoint()
    )
    span = daily.agg(F.min("sale_day").alias("lo"), F.max("sale_day").alias("hi")).filter(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("sale_day"))
    return days.join(daily, "sale_day", "left").select(
        "sale_day",
        F.coalesce("sale_count", F.lit(0)).cast("long").alias("sale_count"),
        F.coalesce("total_quantity", F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce("total_amount", F.lit(0)).cast("long").alias("total_amount"),
    )


def monthly_category_long(enriched: DataFrame) -> DataFrame:
    """Revenue of every pair of a month and a category that occur, 0 where they don't occur together.

    The sales are summed once to a small stored table, and the grid is made from its
    array of categories.
    """
    ensure_checkpoint_dir(enriched.sparkSession)
    sums = (
        enriched.filter(F.col("category").isNotNull()).withColumn("sale_month", _month())
        .groupBy("sale_month", "category").agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("total_amount"))
        .checkpoint()
    )
    categories = sums.agg(F.collect_set("category")).scalar()
    grid = sums.select(F.col("sale_month").alias("_month")).distinct().withColumn("_all", categories).select("_month", F.explode("_all").alias("_name"))
    same = F.col("_month").eqNullSafe(F.col("sale_month")) & (F.col("_name") == F.col("category"))
    return grid.join(sums, same, "left").select(
        F.col("_month").alias("sale_month"), F.col("_name").alias("category"), F.coalesce("total_amount", F.lit(0)).cast("long").alias("total_amount")
    )


def category_prefecture_rollup(enriched: DataFrame) -> DataFrame:
    """Revenue by (category, prefecture), per category and overall; ``level`` 2, 1, 0."""
    g = enriched.rollup("category", "prefecture").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("sale_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("total_amount"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return g.select(level.alias("level"), "category", "prefecture", F.col("sale_count").cast("long"), "total_amount")


def top_customers_per_prefecture(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue in each prefecture.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so a large prefecture sends at most k rows per partition.
    """
    per = (
        enriched.filter(F.col("prefecture").isNotNull())
        .groupBy("prefecture", "customer_id")
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("total_amount"))
    )
    w = Window.partitionBy("prefecture").orderBy(F.desc("total_amount"), F.asc("customer_id"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("prefecture", F.col("rank").cast("int"), "customer_id", "total_amount")
    )


def top_products_per_category(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by quantity in each category (ties: amount, then id)."""
    per = (
        enriched.filter(F.col("category").isNotNull())
        .groupBy("category", "product_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("total_amount"),
        )
    )
    w = Window.partitionBy("category").orderBy(F.desc("total_quantity"), F.desc("total_amount"), F.asc("product_id"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "product_id", "total_quantity", "total_amount")
    )


def customer_days(sales: DataFrame, amount: str | None = "total_amount") -> DataFrame:
    """One row per (customer_id, sale_day) with that day's amount (if ``amount``) and rows."""
    aggs = [F.count(F.lit(1)).alias("lines")]
    if amount:
        aggs.append(F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias("day_amount"))
    return sales.withColumn("sale_day", _day()).filter(F.col("sale_day").isNotNull()).groupBy("customer_id", "sale_day").agg(*aggs)


def customer_running_total(enriched: DataFrame) -> DataFrame:
    """Per customer and sale day: the day's revenue, the cumulative revenue and the day's index."""
    days = customer_days(enriched)
    w = Window.partitionBy("customer_id").orderBy("sale_day")
    return days.select(
        "customer_id",
        "sale_day",
        "day_amount",
        F.sum("day_amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("running_amount"),
        F.row_number().over(w).cast("int").alias("day_number"),
    )


def purchase_intervals(clean: DataFrame) -> DataFrame:
    """Per customer with two or more purchase days: day count and min/max/mean gap in days."""
    days = customer_days(clean, amount=None)
    w = Window.partitionBy("customer_id").orderBy("sale_day")
    gaps = days.withColumn("_gap", F.datediff("sale_day", F.lag("sale_day").over(w)))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.min("_gap").cast("int").alias("min_gap"),
            F.max("_gap").cast("int").alias("max_gap"),
            F.avg("_gap").alias("mean_gap"),
        )
        .filter(F.col("purchase_days") >= 2)
        .select("customer_id", F.col("purchase_days").cast("long"), "min_gap", "max_gap", "mean_gap")
    )


def _quintile(position: str, n: Column) -> Column:
    return (F.lit(1) + F.floor(F.lit(5) * (F.col(position) - 1) / n)).cast("int")


def customer_rfm(enriched: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1–5 scores (5 best).

    Scores come from each customer's position among all customers, computed
    without a single-partition window.
    """
    as_of = enriched.select(F.max(_day())).scalar()
    per = enriched.groupBy("customer_id").agg(
        F.max(_day()).alias("_last"),
        F.count_distinct("sale_id").alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("monetary"),
    )
    # One row per customer, read by three rankings and a count: stored once
    # so the sales are aggregated a single time whatever the plan reuses.
    ensure_checkpoint_dir(enriched.sparkSession)
    per = per.select(
        "customer_id",
        F.datediff(as_of, F.col("_last")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long"),
        "monetary",
    ).checkpoint()
    n = per.select(F.count(F.lit(1))).scalar()
    m = with_position(per, [F.asc("monetary"), F.asc("customer_id")], position="_pm")
    f = with_position(per.select("customer_id", "frequency"), [F.asc("frequency"), F.asc("customer_id")], position="_pf")
    r = with_position(per.select("customer_id", "recency_days"), [F.desc("recency_days"), F.asc("customer_id")], position="_pr")
    out = m.join(f.select("customer_id", "_pf"), "customer_id").join(r.select("customer_id", "_pr"), "customer_id")
    return out.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _quintile("_pr", n).alias("r_score"),
        _quintile("_pf", n).alias("f_score"),
        _quintile("_pm", n).alias("m_score"),
    )


def new_vs_returning_daily(enriched: DataFrame) -> DataFrame:
    """Per sale day: buyers and revenue from first-time versus returning customers."""
    days = customer_days(enriched)
    first = Window.partitionBy("customer_id")
    days = days.withColumn("_new", F.col("sale_day") == F.min("sale_day").over(first))
    return days.groupBy("sale_day").agg(
        F.count_if("_new").alias("new_buyers"),
        F.count_if(~F.col("_new")).alias("returning_buyers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("day_amount"))), F.lit(0)).cast("long").alias("new_amount"),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col("day_amount"))), F.lit(0)).cast("long").alias("returning_amount"),
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Monthly cohorts by first purchase: members active in each later month, and the rate."""
    months = (
        clean.filter(F.col("sale_date").isNotNull())
        .select("customer_id", F.trunc(_day(), "month").alias("_m"))
        .distinct()
    )
    w = Window.partitionBy("customer_id")
    months = months.withColumn("_cohort", F.min("_m").over(w))
    months = months.withColumn("month_offset", F.months_between("_m", "_cohort").cast("int"))
    sizes = months.filter(F.col("month_offset") == 0).groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.groupBy("_cohort", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    return active.join(sizes, "_cohort").select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
        "month_offset",
        F.col("cohort_size").cast("long"),
        F.col("active").cast("long"),
        (F.col("active") / F.col("cohort_size")).cast("double").alias("rate"),
    )


def rolling_7day_revenue(calendar: DataFrame) -> DataFrame:
    """Each calendar day with its trailing seven-day total and average (fewer days at the start).

    ``calendar`` has one row per day, so the unpartitioned window sees only the date span.
    """
    w = Window.orderBy("sale_day").rowsBetween(-6, 0)
    return calendar.select(
        "sale_day",
        "total_amount",
        F.sum("total_amount").over(w).cast("long").alias("total_7d"),
        (F.sum("total_amount").over(w) / F.count(F.lit(1)).over(w)).cast("double").alias("avg_7d"),
    )


def year_over_year_category(enriched: DataFrame) -> DataFrame:
    """Monthly revenue per category against the same month a year earlier."""
    monthly = (
        enriched.filter(F.col("category").isNotNull())
        .withColumn("_m", F.trunc(_day(), "month"))
        .groupBy("category", "_m")
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("total_amount"))
    )
    prior = monthly.select(
        F.col("category").alias("_pc"), F.add_months("_m", 12).alias("_pm"), F.col("total_amount").alias("prior_amount")
    )
    out = monthly.join(prior, (monthly["category"] == prior["_pc"]) & (monthly["_m"] == prior["_pm"]), "left")
    growth = F.when(
        F.col("prior_amount").isNotNull() & (F.col("prior_amount") != 0),
        (F.col("total_amount") - F.col("prior_amount")) / F.col("prior_amount"),
    )
    return out.select(
        "category",
        F.date_format("_m", "yyyy-MM").alias("sale_month"),
        "total_amount",
        F.col("prior_amount").cast("long"),
        growth.cast("double").alias("growth"),
    )


def top_revenue_days(calendar: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` days with the highest revenue, ties by earlier day; a distributed top-k."""
    top = calendar.orderBy(F.desc("total_amount"), F.asc("sale_day")).limit(k)
    w = Window.orderBy(F.desc("total_amount"), F.asc("sale_day"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sale_day", "sale_count", "total_amount")


def discount_impact_by_category(enriched: DataFrame) -> DataFrame:
    """Per category: list value, charged amount, the difference, and discounted lines."""
    g = (
        enriched.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.coalesce(F.sum(F.col("unit_price") * F.col("quantity")), F.lit(0)).cast("long").alias("list_amount"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("charged_amount"),
            F.count_if(F.col("discount_rate") != 0).alias("discounted_sales"),
        )
    )
    return g.select(
        "category",
        "list_amount",
        "charged_amount",
        (F.col("list_amount") - F.col("charged_amount")).alias("discount_amount"),
        F.col("discounted_sales").cast("long"),
    )


def late_line_share_by_category(enriched: DataFrame, allowance_days: int = 3) -> DataFrame:
    """Per category: sale lines, lines received more than ``allowance_days``
    days after their sale day, their share, and the longest delay in days.

    Sizes the lateness allowance of an event-time report: a category whose
    late share is high loses that share of its lines to a watermark of
    ``allowance_days``. One partial aggregate per task, one shuffle on the
    category.
    """
    delay = F.datediff(F.to_date("received_at"), F.to_date("sale_date"))
    g = (
        enriched.filter(F.col("category").isNotNull() & F.col("sale_date").isNotNull())
        .withColumn("_delay", delay)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_delay") > allowance_days).alias("late_lines"),
            F.max("_delay").alias("max_delay_days"),
        )
    )
    return g.select(
        "category",
        F.col("lines").cast("long"),
        F.col("late_lines").cast("long"),
        (F.col("late_lines") / F.col("lines")).cast("double").alias("late_share"),
        F.col("max_delay_days").cast("int"),
    )


def amount_bucket(c: Column) -> Column:
    """'negative', 'zero', '1-10', '10-100', ..., '1000000-10000000' or '10000000+'."""
    expr = F.when(c < 0, F.lit("negative")).when(c == 0, F.lit("zero"))
    lo = 1
    while lo < 10_000_000:
        expr = expr.when(c < lo * 10, F.lit(f"{lo}-{lo * 10}"))
        lo *= 10
    return expr.otherwise(F.lit("10000000+"))


def amount_histogram(enriched: DataFrame) -> DataFrame:
    """Sale lines and revenue per power-of-ten amount bucket."""
    return (
        enriched.withColumn("bucket", amount_bucket(F.col("total_amount")))
        .filter(F.col("total_amount").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("total_amount"))
    )


def revenue_share_by_category(summary: DataFrame) -> DataFrame:
    """Each category's share of revenue and cumulative share, largest first (one row per category)."""
    whole = Window.partitionBy()
    order = Window.orderBy(F.desc("total_amount"), F.asc("category"))
    df = summary.select("category", "total_amount").withColumn(
        "share", (F.col("total_amount") / F.sum("total_amount").over(whole)).cast("double")
    )
    df = df.withColumn("rank", F.row_number().over(order).cast("int"))
    return df.withColumn(
        "cumulative_share", F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("double")
    ).select("category", "total_amount", "share", "rank", "cumulative_share")


def pareto_customers(enriched: DataFrame, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """The top customers whose cumulative revenue first reaches ``share`` (4/5 = 80%) of the total."""
    per = enriched.groupBy("customer_id").agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("total_amount"))
    ranked = with_position(
        per, [F.desc("total_amount"), F.asc("customer_id")], position="rank", running={"cumulative_amount": "total_amount"}
    )
    num, den = share
    grand = per.select(F.sum("total_amount")).scalar()
    cutoff = ranked.filter(F.col("cumulative_amount") * den >= grand * num).select(F.min("rank")).scalar()
    return ranked.filter(F.col("rank") <= cutoff).select(
        F.col("rank").cast("long"), "customer_id", "total_amount", F.col("cumulative_amount").cast("long")
    )


def revenue_anomaly_days(calendar: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` standard deviations from the previous ``window_days``."""
    w = Window.orderBy("sale_day").rowsBetween(-window_days, -1)
    df = calendar.select(
        "sale_day",
        "total_amount",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("total_amount").over(w).alias("baseline_mean"),
        F.stddev_pop("total_amount").over(w).alias("baseline_std"),
    ).filter(F.col("_n") == window_days)
    z = F.when(F.col("baseline_std") != 0, (F.col("total_amount") - F.col("baseline_mean")) / F.col("baseline_std"))
    return df.withColumn("z", z.cast("double")).filter(F.abs("z") > threshold).select(
        "sale_day", "total_amount", F.col("baseline_mean").cast("double"), F.col("baseline_std").cast("double"), "z"
    )


def hot_customer_share(enriched: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of the rows, with row and revenue shares."""
    total_rows = enriched.select(F.count(F.lit(1))).scalar()
    total_amount = enriched.select(F.sum("total_amount")).scalar()
    per = enriched.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("total_amount")
    )
    return per.filter(F.col("sales") >= total_rows * F.lit(min_share)).select(
        "customer_id",
        F.col("sales").cast("long"),
        (F.col("sales") / total_rows).cast("double").alias("row_share"),
        "total_amount",
        (F.col("total_amount") / total_amount).cast("double").alias("amount_share"),
    )


def return_lines_report(enriched_with_raw: DataFrame, raw_quantity: str = "raw_quantity") -> DataFrame:
    """Per category: return lines (quantity < 0), their revenue, fractional lines and truncated units."""
    q = F.col(raw_quantity)
    frac = q != F.when(q < 0, F.ceil(q)).otherwise(F.floor(q))
    return enriched_with_raw.groupBy("category").agg(
        F.count_if(q < 0).alias("return_lines"),
        F.coalesce(F.sum(F.when(q < 0, F.col("total_amount"))), F.lit(0)).cast("long").alias("return_amount"),
        F.count_if(frac).alias("fractional_lines"),
        F.coalesce(F.sum(F.when(frac, q - F.col("quantity"))), F.lit(0.0)).cast("double").alias("truncated_units"),
    )


def distinct_customers_per_day(clean: DataFrame) -> DataFrame:
    """Per calendar day: exact distinct buyers, rows and distinct sale ids.

    Hardly any two lines are equal, so a task that groups them holds all it is given. They are
    dealt in pieces of limited size first, however large the files or joins that they come from.
    """
    lines = clean.select(_day().alias("sale_day"), "customer_id", "sale_id")
    return (
        lines.hint("rebalance", "sale_day", "sale_id")
        .groupBy("sale_day")
        .agg(
            F.count_distinct("customer_id").alias("buyers"),
            F.count(F.lit(1)).alias("sales"),
            F.count_distinct("sale_id").alias("distinct_sales"),
        )
        .filter(F.col("sale_day").isNotNull())
    )


def basket_size_distribution(clean: DataFrame) -> DataFrame:
    """How many (customer, day) baskets have each number of lines."""
    baskets = customer_days(clean, amount=None)
    return baskets.groupBy(F.col("lines").alias("basket_lines")).agg(F.count(F.lit(1)).alias("baskets")).select(
        F.col("basket_lines").cast("long"),
        F.col("baskets").cast("long"),
        (F.col("basket_lines") * F.col("baskets")).cast("long").alias("lines"),
    )


def prefecture_sales(enriched: DataFrame) -> DataFrame:
    """Per prefecture: sale lines, distinct buyers, revenue and mean line amount (half-even)."""
    return (
        enriched.filter(F.col("prefecture").isNotNull())
        .groupBy("prefecture")
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.count_distinct("customer_id").alias("buyers"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("total_amount"),
            round_half_even(F.avg("total_amount")).alias("avg_amount"),
        )
    )


def age_band(age: Column) -> Column:
    """'invalid' below 0, '0-9' … '90-99' by decade, '100+' from 100."""
    decade = F.floor(age / 10) * 10
    return (
        F.when(age < 0, F.lit("invalid"))
        .when(age >= 100, F.lit("100+"))
        .otherwise(F.concat(decade.cast("long").cast("string"), F.lit("-"), (decade + 9).cast("long").cast("string")))
    )


def age_band_revenue(enriched: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Revenue by age band of the cleaned age; every customer row matching a sale counts."""
    ages = clean_customers.select("customer_id", F.col("age").alias("_age"))
    joined = keyed_join(enriched.select("customer_id", "total_amount"), ages, "customer_id", "inner")
    return (
        joined.withColumn("age_band", age_band(F.col("_age")))
        .filter(F.col("_age").isNotNull())
        .groupBy("age_band")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count_distinct("customer_id").alias("customers"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("total_amount"),
        )
    )


def median_age_by_prefecture(customers: DataFrame) -> DataFrame:
    """Per prefecture: customer rows, rows without an age, and the exact median raw age."""
    age = F.nanvl(F.col("age"), F.lit(None).cast("double"))
    return (
        customers.filter(F.col("prefecture").isNotNull())
        .groupBy("prefecture")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(age.isNull()).alias("missing_age"),
            F.median(age).cast("double").alias("median_age"),
        )
    )
