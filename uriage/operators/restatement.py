"""How reported revenue depends on when one looks and on what is counted.

Both reports give each received line a few weights first, so that one pass of
cleaning and pricing answers for several states of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uriage.functions.checks import raise_if_any
from uriage.functions.values import cast_int_strict, line_amount, parse_datetime, parse_datetime_failed, year_month
from uriage.operators.cleaning import drop_null_rows
from uriage.operators.joins import lookup_columns
from uriage.plans import sales as steps
from uriage.sources.scratch import fresh_dir, stored


def _versions(sales: DataFrame) -> DataFrame:
    """One row per sale id and time of receipt, with ``copies``; such rows are equal in every column."""
    others = [c for c in sales.columns if c not in ("sale_id", "received_at")]
    rows = sales.groupBy("sale_id", "received_at").agg(F.first(F.struct(*others)).alias("_row"), F.count(F.lit(1)).alias("copies"))
    return rows.select(*[F.col(f"_row.{c}").alias(c) if c in others else F.col(c) for c in sales.columns], "copies")


def month_close_restatement(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per sale month, revenue as known when the month closed, and what has changed it since.

    ``sale_month, closed_amount, late_amount, correction_amount, current_amount``. Late is what
    comes from sales of which nothing had arrived by then; the rest of the change is corrections.
    A version counts as known at the close if it came before it and the next version didn't.
    """
    close = F.add_months(F.trunc(parse_datetime("sale_date").cast("date"), "month"), 1).cast("timestamp_ntz")
    of_sale = Window.partitionBy("sale_id")
    following = F.lead("received_at").over(of_sale.orderBy("received_at"))
    known = _versions(sales).drop("copies").withColumn("_next", following).withColumn("_first", F.min("received_at").over(of_sale))
    marked = known.withColumns({
        "_closed": F.coalesce((F.col("received_at") < close) & (F.col("_next").isNull() | (F.col("_next") >= close)), F.lit(False)),
        "_current": F.col("_next").isNull(),
        "_late": F.coalesce(F.col("_first") >= close, F.lit(False)),
    }).drop("_next", "_first")
    counting = stored(marked.filter("_closed OR _current"), fresh_dir(sales.sparkSession, "month-close"))  # read several times
    enriched = steps.clean_and_enrich(counting, customers, products)
    amount = lambda when: F.coalesce(F.sum(F.when(when, F.col("total_amount"))), F.lit(0)).cast("long")
    months = enriched.groupBy(year_month("sale_date").alias("sale_month")).agg(
        amount(F.col("_closed")).alias("closed_amount"),
        amount(F.col("_current") & F.col("_late")).alias("late_amount"),
        amount(F.col("_current")).alias("current_amount"),
    )
    correction = F.col("current_amount") - F.col("closed_amount") - F.col("late_amount")
    return months.select("sale_month", "closed_amount", "late_amount", correction.alias("correction_amount"), "current_amount")


STEPS = ("reported", "repeats_removed", "latest_versions", "one_customer", "one_product")


def revenue_reconciliation(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """From reported revenue to revenue that counts every sale once: ``step, name, enriched_rows, total_amount, change``.

    Each step keeps the changes before it: repeated lines count once, then only the latest
    version of a sale, then one customer row, then one product row, the cheapest. Both dimensions
    are reduced to a row per key that says how often it occurs and at which prices.
    """
    latest = F.max("received_at").over(Window.partitionBy("sale_id"))
    lines = drop_null_rows(_versions(sales).withColumn("_latest", F.col("received_at") == latest), steps.COMPLETE_COLUMNS)
    lines = stored(lines, fresh_dir(sales.sparkSession, "reconciled-lines"))  # read several times
    buyers = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_customers"))
    prices = products.groupBy("product_id").agg(F.collect_list("unit_price").alias("_prices"), F.count(F.lit(1)).alias("_products"))
    found = lookup_columns(lines, prices, "product_id", ["_prices", "_products"], how="inner", counted=sales)
    found = lookup_columns(found, buyers, "customer_id", ["_customers"], how="inner", counted=sales)
    found = found.withColumn("_quantity", cast_int_strict("quantity"))
    amount = lambda price: line_amount(price, F.col("_quantity"), F.col("discount_rate"))
    found = found.withColumns({
        "_all": F.aggregate("_prices", F.lit(0).cast("long"), lambda done, price: done + amount(price)),
        "_one": amount(F.array_min("_prices")),
    })
    raise_if_any(found, {
        "sale_date unreadable": parse_datetime_failed("sale_date", parse_datetime("sale_date")),
        "quantity not finite": F.col("_quantity").isNull(),
        "line amount cannot be computed (missing price?)": F.col("_all").isNull() | (F.size("_prices") < F.col("_products")),
    })
    count, people, goods, once = F.col("copies"), F.col("_customers"), F.col("_products"), F.col("_latest").cast("long")
    weights = {  # how many rows a line gives at each step, and what they are worth
        "reported": (count * people * goods, count * people * F.col("_all")),
        "repeats_removed": (people * goods, people * F.col("_all")),
        "latest_versions": (once * people * goods, once * people * F.col("_all")),
        "one_customer": (once * goods, once * F.col("_all")),
        "one_product": (once, once * F.col("_one")),
    }
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    sums = found.agg(*[F.struct(total(n).alias("n"), total(a).alias("amount")).alias(name) for name, (n, a) in weights.items()])
    change = lambda i: F.col(f"{STEPS[i]}.amount") - F.col(f"{STEPS[i - 1]}.amount") if i else F.lit(None).cast("long")
    return sums.select(F.inline(F.array(*[
        F.struct(
            F.lit(i + 1).alias("step"), F.lit(name).alias("name"), F.col(f"{name}.n").alias("enriched_rows"),
            F.col(f"{name}.amount").alias("total_amount"), change(i).alias("change"),
        )
        for i, name in enumerate(STEPS)
    ])))
